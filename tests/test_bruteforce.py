"""Jobs without a SQL statement, checked against plain NumPy or pandas versions or round trips."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from groundhum.operators import kernels as K
from groundhum.plans import audits, history, signals, waveforms
from groundhum.sources import tables

from row_comparison import data_dir

GRID = [0.05, 0.5, 1.0, 5.0, 20.0]


def _stages(row):
    return [s.asDict(recursive=True) for s in row.stages]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_response_curve_matches_numpy(spark, scale):
    folder = data_dir(scale)
    responses = tables.table(spark, folder, "responses").collect()
    got = signals.response_curve(spark, folder, GRID).collect()
    by_key = {(r.network, r.station, r.location, r.channel, r.source, r.valid_from, r.output, r.freq_hz): r
              for r in got}
    for row in responses:
        for output in ("DISP", "VEL", "ACC"):
            h = K.response(_stages(row), row.input_unit, output, np.array(GRID))
            for f, value in zip(GRID, h):
                r = by_key[(row.network, row.station, row.location, row.channel, row.source, row.valid_from,
                            output, f)]
                assert r.amplitude == pytest.approx(abs(value), rel=1e-9)
                assert math.cos(r.phase - np.angle(value)) == pytest.approx(1.0, abs=1e-9)


def test_inverse_response_matches_numpy(spark, small_dir):
    rows = tables.table(spark, small_dir, "responses").collect()
    got = signals.inverse_response(spark, small_dir, GRID).collect()
    by_key = {(r.network, r.station, r.source, r.valid_from, r.channel, r.freq_hz): r for r in got}
    for row in rows:
        f = np.array(GRID)
        inv = K.inverse_filter(K.response(_stages(row), row.input_unit, "VEL", f), f, (0.01, 0.05, 28.0, 30.0), 60.0)
        for freq, value in zip(GRID, inv):
            r = by_key[(row.network, row.station, row.source, row.valid_from, row.channel, freq)]
            assert r.inv_re == pytest.approx(value.real, rel=1e-9, abs=1e-30)
            assert r.inv_im == pytest.approx(value.imag, rel=1e-9, abs=1e-30)


def test_approx_rms_quantiles_rank_error(spark, small_dir):
    history_rows = history.load_rms_history(spark, small_dir).where(F.col("rms").isNotNull()).toPandas()
    got = history.approx_rms_quantiles(spark, small_dir).toPandas()
    for r in got.itertuples():
        values = np.sort(history_rows[(history_rows.nslc == r.nslc) & (history_rows.fmin == r.fmin)
                                      & (history_rows.fmax == r.fmax)].rms.to_numpy())
        assert r.n == values.size
        target = math.ceil(r.percentile / 100 * values.size)
        ranks = np.flatnonzero(values == r.rms) + 1
        assert ranks.size and np.min(np.abs(ranks - target)) <= 0.01 * values.size + 1


def test_approx_waveform_bound_rank_error(spark, odd_dir):
    uniq = waveforms.unique_samples(spark, odd_dir).select("nslc", F.abs("value").alias("v")).toPandas()
    for r in waveforms.approx_waveform_ranges(spark, odd_dir).collect():
        values = np.sort(uniq[uniq.nslc == r.nslc].v.to_numpy())
        assert r.n == values.size
        exact = min(max(2.5 * np.quantile(values, 0.98), 10.0), 200.0)
        if 10.0 < exact < 200.0:
            q = r.bound / 2.5
            target = math.ceil(0.98 * values.size)
            lo, hi = np.searchsorted(values, q, "left") + 1, np.searchsorted(values, q, "right")
            assert lo - 0.001 * values.size - 1 <= target <= hi + 0.001 * values.size + 1


def test_record_quality_audit_matches_pandas(spark, odd_dir):
    records = tables.table(spark, odd_dir, "records").toPandas()
    records["nslc"] = records.network + "." + records.station + "." + records.location + "." + records.channel
    records["day"] = records.start_ts.dt.tz_localize(None).dt.date if records.start_ts.dt.tz is not None \
        else records.start_ts.dt.date
    size = records.samples.map(lambda s: 0 if s is None else len(s))
    invalid = ((size == 0) | (size != records.n) | ~(records.sampling_rate > 0)
               | ~records.quality.isin(["D", "R", "Q", "M"]))
    records["invalid"] = invalid
    got = {(r.nslc, r.day): r for r in audits.record_quality_audit(spark, odd_dir).collect()}
    distinct = records.drop_duplicates(["file_name", "byte_offset"])
    for (nslc, day), group in records.groupby(["nslc", "day"]):
        r = got[(nslc, day)]
        d = distinct[(distinct.nslc == nslc) & (distinct.day == day)]
        assert r.n_rows == len(group)
        assert r.n_repeats == len(group) - len(d)
        assert r.n_invalid == int(d.invalid.sum())
        assert r.n_zero == int(sum((~inv) and all(v == 0 for v in s) for inv, s in zip(d.invalid, d.samples)))
    # sample times given by several records, per channel
    valid = distinct[~distinct.invalid]
    start_us = valid.start_ts.astype("int64") // 1000 if str(valid.start_ts.dtype).startswith("datetime64[ns") \
        else valid.start_ts.astype("int64")
    rows = []
    for (nslc, fname, off, rate, samples), s0 in zip(valid[["nslc", "file_name", "byte_offset", "sampling_rate",
                                                             "samples"]].itertuples(index=False), start_us):
        i = np.arange(len(samples))
        ts = s0 + np.floor(i * 1e6 / rate + 0.5).astype(np.int64)
        rows.append(pd.DataFrame({"nslc": nslc, "rec": f"{fname}@{off}", "ts": ts, "v": np.asarray(samples)}))
    per_ts = pd.concat(rows).groupby(["nslc", "ts"]).agg(recs=("rec", "nunique"), vals=("v", "nunique"))
    multi = per_ts[per_ts.recs >= 2]
    want_dup = multi[multi.vals == 1].groupby("nslc").size().to_dict()
    want_conflict = multi[multi.vals >= 2].groupby("nslc").size().to_dict()
    got_dup, got_conflict = {}, {}
    for r in got.values():
        got_dup[r.nslc] = got_dup.get(r.nslc, 0) + r.n_dup_ts
        got_conflict[r.nslc] = got_conflict.get(r.nslc, 0) + r.n_conflict_ts
    assert {k: v for k, v in got_dup.items() if v} == want_dup
    assert {k: v for k, v in got_conflict.items() if v} == want_conflict


def test_export_rms_csv_round_trip(spark, small_dir, tmp_path):
    out = str(tmp_path / "csv")
    back = history.export_rms_csv(spark, small_dir, out=out).toPandas()
    src = history.load_rms_history(spark, small_dir).toPandas()
    assert len(back) == len(src)
    src_ts = (src.ts.astype("int64") // 1000 if str(src.ts.dtype).startswith("datetime64[ns") else
              src.ts.astype("int64")) / 1e6
    want = sorted(zip(src.nslc, src.fmin, src.fmax, np.round(src_ts, 6), src.rms.fillna(-1.0)))
    got = sorted(zip(back.nslc, back.fmin, back.fmax, np.round(back.Datetime, 6), back.rms.fillna(-1.0)))
    for a, b in zip(got, want):
        assert a[:4] == b[:4] and a[4] == pytest.approx(b[4], rel=1e-12)
    # a second export of the same rows leaves the same files
    again = history.export_rms_csv(spark, small_dir, out=out).count()
    assert again == len(src)
