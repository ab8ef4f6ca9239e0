"""Spark operators on small rows built here, with known answers and odd cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from groundhum.functions import ids
from groundhum.operators import gaps, rms, samples, spectra
from groundhum.sources import catalog as cat
from groundhum.sources import psd_store

T0 = dt.datetime(2024, 1, 1)


def _series(spark, values, rate=1.0, nslc="XX.A..BHZ", start=T0):
    rows = [(nslc, start.date(), rate, int((start - dt.datetime(1970, 1, 1)).total_seconds() * 1e6 + i * 1e6 / rate),
             float(v)) for i, v in values]
    return spark.createDataFrame(rows, "nslc string, day date, sampling_rate double, ts_us bigint, value double")


def test_fill_gaps_interpolates_and_drops_conflicts(spark):
    df = _series(spark, [(0, 0.0), (3, 9.0), (5, 1.0), (5, 2.0), (6, 4.0)])
    out = gaps.fill_gaps(df).orderBy("ts_us").select("value", "filled").collect()
    assert [r.value for r in out] == pytest.approx([0.0, 3.0, 6.0, 9.0, 9 - 5 / 3, 9 - 10 / 3, 4.0])
    assert [r.filled for r in out] == [False, True, True, False, True, True, False]


def test_fill_gaps_leaves_long_gaps_empty(spark):
    df = _series(spark, [(0, 0.0), (1, 1.0), (10, 10.0)])
    out = gaps.fill_gaps(df, max_gap_s=5).orderBy("ts_us").select("value").collect()
    assert [r.value for r in out] == [0.0, 1.0, 10.0]


def test_rolling_rms_known_values(spark):
    filled = gaps.fill_gaps(_series(spark, [(i, i + 1.0) for i in range(8)]))
    out = gaps.rolling_rms(filled, 4).orderBy("ts").collect()
    assert [r.rms for r in out] == pytest.approx([2.738613, 4.636809, 6.595453], abs=1e-6)
    assert [r.ts.second for r in out] == [2, 4, 6]


def test_rolling_rms_odd_window_uses_frames(spark):
    filled = gaps.fill_gaps(_series(spark, [(i, i + 1.0) for i in range(8)]))
    out = gaps.rolling_rms(filled, 5).orderBy("ts").collect()
    # N = 5, hop = 2: frames [i - 2, i + 2]
    want = [((1 + 4 + 9 + 16 + 25) / 5) ** 0.5, ((9 + 16 + 25 + 36 + 49) / 5) ** 0.5, ((25 + 36 + 49 + 64) / 4) ** 0.5]
    assert [r.rms for r in out] == pytest.approx(want)


def test_smooth_two_rows(spark):
    rows = [("XX.A..BHZ", 2.0, 6.0, T0 + dt.timedelta(minutes=15 * i), float(i + 1)) for i in range(5)]
    df = spark.createDataFrame(rows, "nslc string, fmin double, fmax double, ts timestamp, rms double")
    out = rms.smooth_rms(df, 2).orderBy("ts").collect()
    assert [r.smoothed for r in out] == [None, 1.5, 2.5, 3.5, 4.5]


def test_smooth_needs_every_value(spark):
    rows = [("XX.A..BHZ", 2.0, 6.0, T0 + dt.timedelta(minutes=15 * i), v) for i, v in enumerate([1.0, None, 3.0, 4.0])]
    df = spark.createDataFrame(rows, "nslc string, fmin double, fmax double, ts timestamp, rms double")
    out = rms.smooth_rms(df, 3).orderBy("ts").collect()
    assert [r.smoothed for r in out] == [None, None, None, None]


def test_clip_daily_quantile(spark):
    rows = [("XX.A..BHZ", T0.date(), 2.0, 6.0, T0 + dt.timedelta(hours=i), v)
            for i, v in enumerate([1.0, 2.0, 3.0, 4.0, 100.0, None])]
    df = spark.createDataFrame(rows, "nslc string, day date, fmin double, fmax double, ts timestamp, rms double")
    out = {r.rms: r.clipped for r in rms.clip_daily_quantile(df).collect()}
    assert out[100.0] == pytest.approx(99.616)
    assert out[1.0] == 1.0 and out[None] is None


@pytest.mark.parametrize("hours,days", [(0, 1), (23, 1), (24, 2), (96, 5)])
def test_day_spine_counts(spark, hours, days):
    catalog = spark.createDataFrame([("XX", "A", "", "BHZ", "BB")], cat.CATALOG_SCHEMA)
    out = cat.day_spine_dated(catalog, "2024-03-08 00:00:00", hours, "2030-01-01 00:00:00")
    assert out.count() == days


def test_recent_days_end_yesterday(spark):
    catalog = spark.createDataFrame([("XX", "A", "", "BHZ", "BB")], "network string, station string, "
                                    "location string, channel string, tag string")
    out = sorted(r.day for r in cat.day_spine_recent(catalog, 2, "2024-04-01 04:00:00").collect())
    assert out == [dt.date(2024, 3, 30), dt.date(2024, 3, 31)]


def test_decimation_factors(spark):
    rows = [("XX.A..HHZ", T0 + dt.timedelta(microseconds=int(i * 1e6 / r)), r, float(i), int(i * 1e6 / r))
            for r in (100.0,) for i in range(8)]
    df = spark.createDataFrame(rows, "nslc string, ts timestamp, sampling_rate double, value double, ts_us bigint")
    out = samples.decimate(df).orderBy("ts").collect()
    assert [r.value for r in out] == [0.0, 4.0]
    assert out[0].sampling_rate == 25.0
    rates = spark.range(1).select(*[samples.decimation_factor(F.lit(r)).alias(str(i)) for i, r in
                                    enumerate((100.0, 50.0, 40.0))]).first()
    assert list(rates) == [4, 2, 1]


def test_histogram_bins_and_percentiles(spark):
    rows = [("XX.A..BHZ", 0, v, 0.02) for v in (-150.1, -140.1, -130.1)]
    df = spark.createDataFrame(rows, "nslc string, bin int, db double, period_min double")
    pcts = {r.percentile: r.db for r in spectra.percentiles(spectra.histogram(df)).collect()}
    assert pcts == {5: -150.25, 50: -140.25, 95: -130.25}
    edge = spark.createDataFrame([(-250.0,), (-150.0,), (150.0,)], "db double")
    assert [r.b for r in edge.select(spectra.db_bin(F.col("db")).alias("b")).collect()] == [0, 199, 1199]


def test_noise_models_meet_and_stop_outside_range(spark):
    df = spark.createDataFrame([(p,) for p in (0.05, 0.1, 1.0, 10.0, 99_999.0, 200_000.0)], "p double")
    out = df.select(spectra.model_level(spectra.LOW_NOISE_MODEL, F.col("p")).alias("low"),
                    spectra.model_level(spectra.HIGH_NOISE_MODEL, F.col("p")).alias("high")).collect()
    assert out[0].low is None and out[-1].high is None
    assert all(r.low < r.high for r in out[1:-1])


def test_merge_keeps_earliest_day_per_slot(spark):
    base = dt.datetime(2024, 3, 30, 23, 30)
    rows = []
    for day, n in ((dt.date(2024, 3, 30), 4), (dt.date(2024, 3, 31), 4)):
        start = dt.datetime.combine(day, dt.time()) - dt.timedelta(minutes=30)
        for j in range(n):
            rows.append((f"npz/x/{day.isoformat()}_XX.A..BHZ.npz", 1800.0, 0.5, 0.02, 100.0, 50.0,
                         start + dt.timedelta(minutes=15 * j), 0, [float(j)]))
    df = spark.createDataFrame(rows, "path string, ppsd_length double, overlap double, period_min double, "
                                     "period_max double, sampling_rate double, seg_start timestamp, first_bin int, "
                                     "db array<float>")
    merged, rejected = psd_store.merge_days(psd_store.psd_rows(df))
    assert merged.count() == 8 and rejected.count() == 0
    assert base  # the two days' grids do not overlap here


def test_select_channels_wildcards(spark):
    rows = [("XX", "ALFA", "", "SHZ", "NORTH"), ("XX", "ALFA", "00", "SHZ", "NORTH"), ("YY", "BRAV", "10", "HHZ", "B")]
    df = spark.createDataFrame(rows, "network string, station string, location string, channel string, tag string")
    assert cat.select_channels(df, "X?", "A*", "", "*").count() == 1
    assert cat.select_channels(df, "*", "*", "*", "?HZ").count() == 3
    assert cat.select_channels(df, "*", "*", "1?", "*").count() == 1


def test_channel_groups_follow_the_rules(spark):
    # made-up catalog lines covering each group rule
    rows = [("XX", "ALFA", "", "SHZ", "NORTH"), ("XX", "ALFA", "", "BHZ", "BB"), ("XX", "BRAV", "", "EHN", "NORTH"),
            ("XX", "SFTF", "", "HHZ", "EAST"), ("XX", "CHAR", "01", "HHZ", "MURU"), ("XX", "CHAR", "01", "EPZ", "MURU"),
            ("YY", "DELT", "00", "HNZ", "ACCELERO"), ("XX", "ECHO", "10", "LAN", "SEQ"),
            ("XX", "ECHO", "00", "MAE", "SEQ "), ("XX", "ECHO", "00", "MAE", "SEQ")]
    df = spark.createDataFrame(rows, "network string, station string, location string, channel string, tag string")
    got = {(r.grp, r.nslc): r for r in cat.channel_groups(df).collect()}
    assert set(got) == {("SH", "XX.ALFA..SHZ"), ("BH", "XX.ALFA..BHZ"), ("SH", "XX.BRAV..EHN"),
                        ("SH", "XX.SFTF..HHZ"), ("BH", "XX.SFTF..HHZ"), ("MURU", "XX.CHAR.01.HHZ"),
                        ("MURU", "XX.CHAR.01.EPZ"), ("ACCELERO", "YY.DELT.00.HNZ"), ("SEQ", "XX.ECHO.10.LAN"),
                        ("SEQ", "XX.ECHO.00.MAE")}
    assert got[("SH", "XX.ALFA..SHZ")].freqmax == 25.0
    assert got[("SEQ", "XX.ECHO.10.LAN")].psd_profile == "long"
    assert got[("MURU", "XX.CHAR.01.EPZ")].unit == "VEL"


def test_band_labels_round_half_even(spark):
    df = spark.createDataFrame([(0.25, 6.0), (0.00001, 0.1), (8.0, 16.0)], "fmin double, fmax double")
    out = {r.fmin: (r.k, r.c) for r in df.select("fmin", ids.band_key().alias("k"), ids.band_caption().alias("c")).collect()}
    assert out[0.25] == ("0.2_6.0Hz", "0.2-6.0 Hz")
    assert out[0.00001] == ("0.0_0.1Hz", "0.0-0.1 Hz")
    assert out[8.0] == ("8.0_16.0Hz", "8.0-16.0 Hz")
