"""Jobs that keep a channel-day packed give the rows of the sample operators, without sorting or shuffling samples."""

from __future__ import annotations

import datetime as dt
import json
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from groundhum.operators import audits, daily, gaps, samples
from groundhum.plans import signals, waveforms
from groundhum.sources import tables

FIELDS = ("network string, station string, location string, channel string, quality string, source string, start_ts timestamp, "
          "sampling_rate double, n int, samples array<int>, file_name string, byte_offset long")


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Made-up records: gaps, an overlap that disagrees, a repeated row, two rates in a day and one across midnight."""
    rng = np.random.default_rng(4)
    midnight = dt.datetime(2024, 5, 2, tzinfo=dt.timezone.utc)
    rows = []
    for i, (station, second, rate, n, source) in enumerate([
            ("A", 10, 100.0, 400, "archive"), ("A", 13, 100.0, 300, "fallback"), ("A", 30, 100.0, 50, "archive"),
            ("A", 40, 50.0, 77, "archive"), ("A", 50, 100.0, 9, "archive"), ("B", -5, 20.0, 300, "archive"),
            ("B", 3_000, 20.0, 1, "archive"), ("B", 3_000, 20.0, 1, "archive")]):
        values = [int(v) for v in rng.integers(-99, 99, n)]
        rows.append(("XX", station, "", "HHZ", "D", source, midnight + dt.timedelta(seconds=second), rate, n, values, f"f{i}", i))
    out = str(tmp_path_factory.mktemp("packed"))
    spark.createDataFrame(rows + rows[:1], FIELDS).write.parquet(f"{out}/records.parquet")
    return out


def _rows(df):
    return sorted(tuple(round(v, 9) + 0.0 if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("job", ["decimate_preview", "fill_gaps", "fill_short_gaps", "demean_taper"])
def test_packed_days_match_sample_rows(spark, root, monkeypatch, capsys, job):
    monkeypatch.setattr(daily, "PACKED_SAMPLES", 1_000)
    filled = lambda most=None: gaps.fill_gaps(gaps.record_samples(tables.table(spark, root, "records")), most)
    got, want = {
        "decimate_preview": lambda: (waveforms.decimate_preview(spark, root), samples.decimate(waveforms.unique_samples(spark, root))),
        "fill_gaps": lambda: (waveforms.fill_gaps(spark, root), filled()),
        "fill_short_gaps": lambda: (waveforms.fill_gaps(spark, root, 15), filled(15)),
        "demean_taper": lambda: (waveforms.demean_taper(spark, root), gaps.demean_taper(filled())),
    }[job]()
    assert _rows(got) == _rows(want.select(*got.columns)) != []
    capsys.readouterr()
    got.explain()
    assert "Window" not in capsys.readouterr().out


def test_long_series_leave_a_day_in_pieces():
    series = np.arange(daily.PACKED_SAMPLES * 2 + 5)
    pieces = list(daily._packed(daily.COUNTS_SCHEMA, "x", None, 1.0, series, series * 0.5))
    assert [len(p["value"][0]) for p in pieces] == [daily.PACKED_SAMPLES, daily.PACKED_SAMPLES, 5]
    assert np.array_equal(np.concatenate([p["ts_us"][0] for p in pieces]), series)


def test_segments_leave_a_day_one_by_one(spark, root, monkeypatch):
    monkeypatch.setattr(signals, "profile_params", lambda mode: F.lit('{"length_s": 2, "overlap": 0.5, "halo_s": 0}'))
    resolved = signals.record_days(tables.table(spark, root, "records")).selectExpr(
        "nslc", "day", "'missing' as status", "'M/S' as input_unit", "array(1) as stages")
    monkeypatch.setattr(signals, "resolved_days", lambda *_: resolved)
    segments = signals.psd_segments(spark, root).collect()
    assert segments and all(len(r.samples) == 2 * r.sampling_rate for r in segments)
    assert {r.seg_start for r in signals.welch_psd(spark, root).collect()} == {r.seg_start for r in segments}


def _peak_mb(kernel, **params):
    """Most memory that ``kernel`` takes for two short records, a day apart at 250 Hz."""
    midnight = daily.day_micros(dt.date(2024, 4, 1))
    blocks = pd.DataFrame([("N.S..Z", dt.date(2024, 4, 1), name, 0, 0, midnight + at * 1_000_000, 250.0, np.arange(5.0))
                           for name, at in (("a", 0), ("b", 86_000))], columns=daily.BLOCK_FIELDS)
    work = pd.DataFrame([("N.S..Z", dt.date(2024, 4, 1), None, json.dumps(params))],
                        columns=["nslc", "day", "response", "params"])
    tracemalloc.start()
    rows = sum(len(found) for found in kernel(blocks, work))
    peak = tracemalloc.get_traced_memory()[1] / 1e6
    tracemalloc.stop()
    assert rows
    return peak


def test_segments_of_a_long_gap_are_made_one_by_one():
    assert _peak_mb(daily.segments_day, length_s=1800, overlap=0.5) < 100


def test_bandpassed_parts_of_a_long_gap_leave_one_by_one():
    assert _peak_mb(daily.bandpass_day, fmin=2.0, fmax=6.0) < 200


def test_spectra_of_a_long_gap_are_made_one_by_one():
    assert _peak_mb(daily.welch_day, length_s=1800, overlap=0.5) < 200


def _copied_day(rate: float, hours: int) -> pd.DataFrame:
    """Made-up records of ten minutes, each in an archive and, with other values, in a fallback file."""
    midnight, n = daily.day_micros(dt.date(2024, 4, 1)), int(600 * rate)
    return pd.DataFrame([("N.S..Z", dt.date(2024, 4, 1), source, i, rank, midnight + i * 600_000_000, rate,
                          np.arange(n, dtype=np.int32) * (1 + rank) + i)
                         for rank, source in enumerate(("archive", "fallback")) for i in range(6 * hours)],
                        columns=daily.BLOCK_FIELDS)


@pytest.mark.parametrize("rule", ["prefer", "agree"])
def test_days_merged_in_parts_equal_days_merged_whole(monkeypatch, rule):
    monkeypatch.setattr(daily, "PACKED_SAMPLES", 1_000)
    blocks = pd.concat([_copied_day(10.0, 1), _copied_day(4.0, 2).assign(file_name="slow")], ignore_index=True)
    blocks = blocks[(blocks.byte_offset != 3) | (blocks.sampling_rate != 10.0)]
    want = [(rate, ts, x) for rate, ts, x, _ in daily.day_series(blocks.copy(), dt.date(2024, 4, 1), 0, rule)]
    got = daily.day_grids(blocks.copy(), dt.date(2024, 4, 1), 0, rule)
    assert len(got) == len(want) > 0
    for series, (rate, ts, x) in zip(got, want):
        assert series.rate == rate and np.array_equal(series.times(0, series.size), ts)
        assert np.array_equal(series.all_values(), x)


def test_overlapping_records_are_merged_in_little_memory():
    blocks = _copied_day(100.0, 12)
    tracemalloc.start()
    series, = daily.day_grids(blocks, dt.date(2024, 4, 1), 1800)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert series.size == 12 * 360_000
    assert peak < 16 * series.size + 40e6


def test_filtered_series_leave_a_day_without_their_times(spark, root):
    midnight, work = daily.day_micros(dt.date(2024, 4, 1)), pd.DataFrame(
        [("N.S..Z", dt.date(2024, 4, 1), json.dumps({"fmin": 2.0, "fmax": 6.0}))], columns=["nslc", "day", "params"])
    parts = list(daily.bandpass_day(_copied_day(100.0, 1).query("rank == 0"), work))
    sent = sum(np.size(v) for part in parts for v in part.iloc[0])
    assert sent < 360_000 + 10 * len(parts) and {p["t0_us"][0] for p in parts} == {midnight}
    # the job gives them back
    times = lambda df: sorted((r.nslc, r.ts) for r in df.select("nslc", "ts").collect())
    assert times(signals.bandpass(spark, root)) == times(waveforms.fill_gaps(spark, root)) != []


def test_times_given_twice_are_counted_on_packed_records(spark, root, capsys):
    audit = audits.record_quality_audit(tables.table(spark, root, "records"))
    found = {(r.nslc, r.n_dup_ts + r.n_conflict_ts, r.n_repeats) for r in audit.where("day = '2024-05-02'").collect()}
    assert found == {("XX.A..HHZ", 100, 1), ("XX.B..HHZ", 1, 0)}
    capsys.readouterr()
    audit.explain()
    assert "posexplode" not in capsys.readouterr().out
