"""Fast paths that must agree with their plain formulations on the test tables."""

from __future__ import annotations

import pytest

from groundhum.operators import quantiles, samples
from groundhum.sources import tables
from pyspark.sql import functions as F

from row_comparison import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_availability_from_records_equals_sample_union(spark, scale):
    records = tables.table(spark, data_dir(scale), "records")
    fast = {(r.nslc, r.day): r for r in samples.availability_from_records(records).collect()}
    plain = {(r.nslc, r.day): r for r in samples.data_availability(samples.unique_samples(records)).collect()}
    assert fast.keys() == plain.keys()
    for key, want in plain.items():
        got = fast[key]
        assert got.covered_s == pytest.approx(want.covered_s, abs=1e-6)
        assert got.n_gaps == want.n_gaps
        assert got.longest_gap_s == pytest.approx(want.longest_gap_s, abs=1e-6)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bucketed_quantile_equals_percentile(spark, scale):
    values = samples.unique_samples(tables.table(spark, data_dir(scale), "records")).select(
        "nslc", F.abs("value").alias("v"))
    fast = {r.nslc: r.q for r in quantiles.exact_quantile(values, ["nslc"], "v", 0.98, bucket_width=64).collect()}
    plain = {r.nslc: r.q for r in values.groupBy("nslc").agg(F.percentile("v", 0.98).alias("q")).collect()}
    assert fast.keys() == plain.keys()
    for key in plain:
        assert fast[key] == pytest.approx(plain[key], rel=1e-12)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rolling_rms_kernel_equals_sql_rows(spark, scale):
    from groundhum.plans import waveforms
    fast = {(r.nslc, r.day, r.ts): (r.rms, r.n) for r in waveforms.rolling_rms(spark, data_dir(scale)).collect()}
    plain = {(r.nslc, r.day, r.ts): (r.rms, r.n) for r in waveforms.rolling_rms_rows(spark, data_dir(scale)).collect()}
    assert fast.keys() == plain.keys()
    for key, (rms, n) in plain.items():
        assert fast[key][1] == n
        assert (fast[key][0] is None and rms is None) or fast[key][0] == pytest.approx(rms, rel=1e-9)


def test_period_bins_in_sql_equal_the_fused_kernel(spark, small_dir):
    from groundhum.operators import spectra
    from groundhum.plans import signals
    from groundhum.sources import catalog as cat
    lines = signals.psd_to_db(spark, small_dir)
    profile = F.split_part(F.col("nslc"), F.lit("."), F.lit(4)).substr(1, 1).isin("L", "M")
    outs = []
    for name, is_long in (("short", False), ("long", True)):
        _, _, tmin, tmax = cat.PSD_PROFILES[name]
        outs.append(spectra.period_bin_means(lines.where(profile == is_long), tmin, tmax))
    sql_bins = outs[0].unionByName(outs[1])
    fused = signals.psd_period_bins(spark, small_dir)
    a = {(r.nslc, r.seg_start, r.bin): (r.db, r.n_lines) for r in sql_bins.collect()}
    b = {(r.nslc, r.seg_start, r.bin): (r.db, r.n_lines) for r in fused.collect()}
    assert a.keys() == b.keys() and len(a) > 0
    for key, (db, n) in b.items():
        assert a[key][1] == n
        assert a[key][0] == pytest.approx(db, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("q", [0.0, 0.5, 0.9, 0.98, 1.0])
@pytest.mark.parametrize("acc", [50, 10_000])
def test_guided_quantile_equals_percentile(spark, scale, q, acc):
    from groundhum.plans import history
    rows = history.load_rms_history(spark, data_dir(scale))
    fast = {(r.nslc, r.fmin): r.q for r in
            quantiles.exact_quantile_guided(rows, ["nslc", "fmin"], "rms", q, accuracy=acc).collect()}
    plain = {(r.nslc, r.fmin): r.q for r in
             rows.where(F.col("rms").isNotNull()).groupBy("nslc", "fmin").agg(F.percentile("rms", q).alias("q")).collect()}
    assert fast.keys() == plain.keys()
    for key in plain:
        assert fast[key] == pytest.approx(plain[key], rel=1e-12)
