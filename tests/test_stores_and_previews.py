"""Stores that keep other runs, previews across long gaps, and request parsing, on made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from groundhum.operators import kernels as K
from groundhum.sources import records as rec
from groundhum.sources import rms_store, waveform_store

DAY = dt.date(2024, 3, 30)
RMS = "nslc string, day date, unit string, fmin double, fmax double, window_s int, ts timestamp, rms double, n long"


def _rms(spark, unit="DISP", window=1800, fmin=2.0, fmax=6.0, value=1.0, nslc="A.B..C", day=DAY):
    ts = dt.datetime.combine(day, dt.time(1))
    return spark.createDataFrame([(nslc, day, unit, fmin, fmax, window, ts, value, 3)], RMS)


def _held(spark, path):
    return sorted((r.unit or "", r.window_s or 0, r.fmin, r.rms) for r in rms_store.read_rms_store(spark, path).collect())


def test_runs_with_other_unit_window_or_band_stay(spark, tmp_path):
    path = str(tmp_path / "rms")
    for rows in (_rms(spark), _rms(spark, unit="ACC", value=2.0), _rms(spark, window=600, value=3.0),
                 _rms(spark, fmin=2.04, value=4.0), _rms(spark, value=5.0)):
        rms_store.write_rms_store(rows, path)
    assert _held(spark, path) == [("ACC", 1800, 2.0, 2.0), ("DISP", 600, 2.0, 3.0), ("DISP", 1800, 2.0, 5.0),
                                  ("DISP", 1800, 2.04, 4.0)]


def test_run_without_rows_clears_what_was_stored(spark, tmp_path):
    path = str(tmp_path / "rms")
    rms_store.write_rms_store(_rms(spark).unionByName(_rms(spark, nslc="A.B..D", value=2.0)), path)
    rms_store.write_rms_store(_rms(spark).limit(0), path, _rms(spark))
    assert _held(spark, path) == [("DISP", 1800, 2.0, 2.0)]


def test_runs_replace_imported_rows_of_unknown_unit(spark, tmp_path):
    path = str(tmp_path / "rms")
    imported = _rms(spark, unit=None, window=None)
    rms_store.write_rms_store(imported, path)
    rms_store.write_rms_store(_rms(spark, value=7.0), path)
    assert _held(spark, path) == [("DISP", 1800, 2.0, 7.0)]


def test_quarantine_keeps_other_channels(spark, tmp_path):
    path = str(tmp_path / "bad")
    for channel in ("X", "Y"):
        waveform_store.write_quarantine(spark.createDataFrame(
            [("N", "S", "", channel, dt.datetime(2024, 3, 30, 5), "too short")],
            "network string, station string, location string, channel string, start_ts timestamp, reason string"), path)
    assert spark.read.parquet(path).count() == 2


def test_disputed_first_sample_does_not_anchor_the_grid():
    ts = np.array([0, 0, 400, 1_000_400], dtype=np.int64)
    grid, values, _ = K.fill_regular(ts, np.array([1.0, 2.0, 5.0, 6.0]), 1.0)
    assert grid.tolist() == [400, 1_000_400] and values.tolist() == [5.0, 6.0]


def test_scan_of_a_day_range_has_literal_limits(spark, small_dir):
    from groundhum.sources import tables
    near = rec.near_days(tables.table(spark, small_dir, "records"), DAY, DAY).select("start_ts")
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(start_ts" in plan and "LessThan(start_ts" in plan
