"""Known answers and laws of the figure data, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from groundhum.operators import noise_levels, spectral_levels
from groundhum.plans import figures
from groundhum.sources import export_log

RMS = "path string, rms double, datetime double"
LOG = "export_id long, path string, unit string, fmin double, fmax double, window_s int, exported_ts timestamp"
SEGMENT = ("nslc string, seg_start timestamp, step_s double, ppsd_length double, overlap double, period_min double, "
           "period_max double, first_bin int, db array<float>")


def _path(day, nslc="XX.AAA..SHZ", band="2.0_6.0"):
    return f"csv/2024/03/{day:02}/2024-03-{day:02}_{nslc}_{band}Hz.csv"


def _at(day, hour=0):
    return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def exports(spark):
    replaced, unlogged, odd, plain = _path(1), _path(2), _path(3), _path(4)
    rows = [(p, v, _at(d, h).timestamp()) for p, d in ((replaced, 1), (unlogged, 2), (odd, 3), (plain, 4))
            for h, v in ((1, 1e-9), (2, 2e-9), (3, None))]
    # the next day's file repeats a time of the first with a larger value, and the first repeats itself
    rows += [(plain, 9e-9, _at(1, 2).timestamp()), (replaced, 1.5e-9, _at(1, 1).timestamp())]
    log = [(1, replaced, "DISP", 2.0, 6.0, 1800, _at(5)), (2, replaced, "VEL", 2.04, 6.0, 600, _at(6)),
           (3, replaced, "ACC", 2.04, 6.0, 600, _at(4)), (4, odd, "vel", 2.0, 6.0, 600, _at(6)),
           (5, plain, "DISP", 2.0, 6.0, 600, _at(6)), (6, plain, "VEL", 2.04, 6.0, 600, _at(6))]
    return export_log.export_rows([spark.createDataFrame(rows, RMS)], spark.createDataFrame(log, LOG))


def test_history_takes_the_latest_run_of_a_replaced_file(exports):
    history = noise_levels.numbered(noise_levels.one_per_time(exports[0])).orderBy("seq").collect()
    assert {(r.unit, r.fmin, r.display_unit) for r in history} == {("VEL", 2.04, "nm/s")}
    assert [(r.ts.day, r.ts.hour, r.value and round(r.value, 6)) for r in history] == [
        (1, 1, 1.5), (1, 2, 2.0), (1, 3, None), (4, 1, 1.0), (4, 2, 2.0), (4, 3, None)]


def test_files_without_a_known_unit_are_reported(exports):
    assert {(r.path, r.unit, r.n_rows, r.reason) for r in exports[1].collect()} == {
        (_path(2), None, 3, "not in the export log"), (_path(3), "vel", 3, "unknown unit")}


def test_three_bands_make_three_pairs(spark):
    rows = [("a", "DISP", fmin, 6.0, _at(1, h), "nm", float(fmin * h)) for fmin in (3.0, 1.0, 2.0) for h in (1, 2)]
    rows += [("a", "VEL", 1.0, 6.0, _at(1, 1), "nm/s", 5.0), ("a", "DISP", 1.0, 6.0, _at(1, 3), "nm", 5.0)]
    history = spark.createDataFrame(rows, "nslc string, unit string, fmin double, fmax double, ts timestamp, "
                                          "display_unit string, value double")
    got = sorted((r.fmin, r.fmin2, r.ts.hour, r.rms, r.rms2) for r in noise_levels.band_pairs(history).collect())
    assert got == sorted((a, b, h, a * h, b * h) for a, b in ((1.0, 2.0), (1.0, 3.0), (2.0, 3.0)) for h in (1, 2))


def test_daily_cycle_ignores_the_scale_of_a_series(spark):
    rows = [(name, "DISP", 2.0, 6.0, _at(day, hour), "nm", factor * (hour + day))
            for name, factor in (("a", 1.0), ("b", 7.5)) for day in (1, 2, 3, 4) for hour in range(24)]
    history = spark.createDataFrame(rows, "nslc string, unit string, fmin double, fmax double, ts timestamp, "
                                          "display_unit string, value double")
    levels = {n: {(r.weekend, r.hour): r.level_db for r in noise_levels.daily_cycle(history).where(F.col("nslc") == n).collect()}
              for n in "ab"}
    assert len(levels["a"]) == 48  # 2024-03-02 and 03 are a weekend
    assert levels["a"] == pytest.approx(levels["b"])
    assert levels["a"][True, 5] == pytest.approx(20 * math.log10(7.5 / 14))


HISTORY = "nslc string, unit string, fmin double, fmax double, ts timestamp, display_unit string, value double"


def test_bursts_chain_over_stations_and_midnight(spark):
    at = lambda day, minute: _at(day) + dt.timedelta(minutes=minute)
    high = {("N.A..Z", 1, 1430): 50.0, ("N.B..Z", 2, 10): 20.0, ("N.A..Z", 2, 40): 50.0, ("N.A..Z", 2, 71): 30.0, ("N.A..Y", 2, 71): 30.0}
    rows = [(n, "DISP", 2.0, 6.0, at(d, m), "nm", 1.0) for n in ("N.A..Z", "N.A..Y", "N.B..Z") for d in (1, 2) for m in range(200, 230)]
    rows += [(n, "DISP", 2.0, 6.0, at(d, m), "nm", v) for (n, d, m), v in high.items()]
    got = noise_levels.bursts(spark.createDataFrame(rows, HISTORY)).orderBy("start_ts").collect()
    assert [(r.kind, r.n_rows, r.n_channels, r.n_stations, r.peak_ratio, r.peak_nslc) for r in got] == [
        ("network", 3, 2, 2, 50.0, "N.A..Z"), ("local", 2, 2, 1, 30.0, "N.A..Y")]
    assert (got[0].end_ts - got[0].start_ts).total_seconds() == 3000


def test_changes_are_measured_against_the_weeks_before(spark):
    rows = [(n, "DISP", 2.0, 6.0, _at(1, 5) + dt.timedelta(days=d), "nm", f * (10.0 if d == 30 else 1 + d % 2))
            for n, f in (("a", 1.0), ("b", 3.0)) for d in (0, 1, 2, 3, 30)]
    history = spark.createDataFrame(rows, HISTORY)
    days = history.select("*", F.to_date("ts").alias("day")).where("nslc = 'a' or day > '2024-03-01'")
    got = {(r.nslc, r.day.day): r for r in noise_levels.daily_changes(history, days).collect()}
    assert ("b", 1) not in got and len(got) == 9
    last = got["a", 31]
    assert (last.n_baseline, last.baseline) == (2, 1.5) and got["b", 31].own_db == pytest.approx(0)
    assert last.change_db == pytest.approx(20 * math.log10(10 / 1.5)) == last.network_db
    assert got["a", 1].baseline is None and got["a", 1].change_db is None


def _segments(spark, components, first_bin=160, shift=0.0):
    nan = float("nan")
    rows = [(f"XX.AAA..SH{c}", _at(1, h), 900.0, 1800.0 if c != "2" else 3600.0, 0.5, 0.02, 100.0, first_bin,
             [nan, *(db + shift for _ in range(3)), nan, *(db + shift for _ in range(200)), nan])
            for c, db in components.items() for h in (1, 2)]
    return spark.createDataFrame(rows, SEGMENT)


def test_band_rms_of_a_flat_spectrum(spark):
    bands = spark.createDataFrame([("XX.AAA..SHZ", u, 2.0, 6.0) for u in ("DISP", "VEL", "ACC")],
                                  "nslc string, unit string, fmin double, fmax double")
    quiet, loud = ({r.unit: r for r in spectral_levels.band_rms(_segments(spark, {"Z": -120.0}, shift=s), bands)
                    .where(F.hour("seg_start") == 1).collect()} for s in (0.0, 20.0))
    inside = [f for f in (50 / 2 ** (0.0125 * j) for j in range(161, 365)) if 2 <= f <= 6]
    for unit, power in (("DISP", 4), ("VEL", 2), ("ACC", 0)):
        total = sum(1e-12 * f * (2**0.00625 - 2**-0.00625) / (2 * math.pi * f) ** power for f in inside)
        assert quiet[unit].rms == pytest.approx(math.sqrt(total))
        assert quiet[unit].n_bins == len(inside)
        assert loud[unit].rms == pytest.approx(10 * quiet[unit].rms)


def test_component_ratio_of_equal_components_is_one(spark):
    for shift in (0.0, 13.0):
        rows = spectral_levels.component_ratio(_segments(spark, {"Z": -120.0, "N": -120.0, "2": -80.0}, shift=shift)).collect()
        assert len(rows) == 203 and {r.n_segments for r in rows} == {2}
        assert [r.hv for r in rows] == pytest.approx([1.0] * 203)
    both = spectral_levels.component_ratio(_segments(spark, {"Z": -120.0, "N": -110.0, "E": -100.0})).first()
    assert both.hv == pytest.approx(math.sqrt((10 + 100) / 2))


def test_count_spectra_cover_channels_without_a_response(spark, small_dir):
    rows = figures.spectrogram_report_counts(spark, small_dir, selector="*.*.*.SHZ").cache()
    out = rows.agg(F.count("*").alias("n"), F.min("db").alias("low"), F.max("db").alias("high"), F.min("freq_hz").alias("f0"),
                   F.max("freq_hz").alias("f1"), F.count_if(F.expr("p5 > p50 or p50 > p95")).alias("unordered")).first()
    assert out.n > 0 and out.low >= 0 and out.high <= 80 and out.f0 >= 0.1 and out.f1 <= 50 and out.unordered == 0
    assert rows.select("nslc", "t0", "bin").distinct().count() == out.n


def test_report_panels_hold_every_band_of_a_channel(spark, small_dir):
    from groundhum.plans import history
    rows = history.spectrogram_report_panels(spark, small_dir).cache()
    counts = {r.panel: r["count"] for r in rows.groupBy("panel").count().collect()}
    assert counts["rms"] == history.spectrogram_report_rms(spark, small_dir).count() > 0
    bands = lambda panel: {(r.nslc, r.f_low, r.f_high) for r in rows.where(F.col("panel") == panel).collect()}
    assert bands("range") == bands("rms")
    assert rows.where("panel = 'spectrogram' and (value < -160 or value > -120 or t1 <= t0 or f_high <= f_low)").count() == 0
