"""Test tables and row comparison shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pandas as pd

TABLES = ("station_list", "responses", "records", "rms_csv", "rms_csv_bands", "rms_exports", "psd_npz", "run_requests")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


def duck(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con


def _norm(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float | np.floating):
        if math.isnan(value):
            return None
        return float(value)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_datetime64().astype("datetime64[us]").astype(np.int64).item()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return int((value - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    if isinstance(value, dt.date):
        return (value - dt.date(1970, 1, 1)).days * 86_400_000_000
    if isinstance(value, list | tuple | np.ndarray):
        return tuple(_norm(v) for v in value)
    if isinstance(value, np.integer):
        return int(value)
    if isinstance(value, np.bool_):
        return bool(value)
    return value


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def assert_same_rows(left: pd.DataFrame, right: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-12):
    """Same rows in any order; floats compared with a relative tolerance."""
    columns = list(left.columns)
    assert list(right.columns) == columns, (list(right.columns), columns)
    a, b = sorted(rows_of(left, columns), key=_key), sorted(rows_of(right, columns), key=_key)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for col, va, vb in zip(columns, ra, rb):
            if isinstance(va, float) and isinstance(vb, float | int):
                assert math.isclose(va, vb, rel_tol=rel, abs_tol=abs_tol), (col, ra, rb)
            elif isinstance(va, tuple) and isinstance(vb, tuple):
                assert len(va) == len(vb), col
                for x, y in zip(va, vb):
                    if isinstance(x, float) and isinstance(y, float):
                        assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (col, ra[:3])
                    else:
                        assert x == y, (col, ra[:3])
            else:
                assert va == vb, (col, ra, rb)
