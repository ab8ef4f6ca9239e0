"""Levels derived from merged segment spectra: band RMS, component ratios, cells by ground-motion unit.

Input rows are merged segments (see :func:`groundhum.sources.psd_store.merge_days`)
with a ``db`` array over period bins.  The arithmetic stays on the arrays, inside
Spark's expressions; rows are made per bin only where the result has them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundhum.functions import ids
from groundhum.operators import spectra
from groundhum.session import small_join
from groundhum.sources import psd_store

# Lowest frequency (Hz) and decibel range shown for spectra of each ground-motion unit.
UNIT_AXES = {"DISP": (0.1, -160.0, -120.0), "VEL": (0.1, -155.0, -100.0), "ACC": (1.0, -135.0, -95.0)}

COUNTS_AXES = (0.1, 50.0, 0.0, 80.0)  # lowest and highest frequency (Hz) and decibel range of count-unit spectra


def by_unit(index: int, unit="unit") -> Column:
    """One entry of :data:`UNIT_AXES` for the row's unit."""
    expr = None
    for name, axes in UNIT_AXES.items():
        case = F.col(unit) == name
        expr = F.when(case, F.lit(axes[index])) if expr is None else expr.when(case, F.lit(axes[index]))
    return expr


def segment_end(start="seg_start", step="step_s") -> Column:
    return F.timestamp_micros(ids.micros(start) + F.round(F.col(step) * F.lit(1e6)).cast("bigint"))


def clamp(value: Column, low, high) -> Column:
    return F.least(F.greatest(value, low), high)


def unit_cells(merged: DataFrame, channels: DataFrame) -> DataFrame:
    """Spectrogram cells of each channel for each of its units, with the unit's frequency and decibel range.

    ``channels`` has ``nslc, unit, freqmax``; a channel appears once for every unit.
    """
    figures = small_join(merged, channels.select("nslc", "unit", "freqmax").distinct(), "nslc")
    long_rows = psd_store.long_form(figures.select("nslc", "unit", "freqmax", "seg_start", "step_s", "first_bin",
                                                   "period_min", "db"), keep_nan=False)
    shown = long_rows.where(F.col("freq_hz").between(by_unit(0), F.col("freqmax")))
    return shown.select("nslc", "unit", F.col("seg_start").alias("t0"), segment_end().alias("t1"), "bin", "freq_hz",
                        clamp(F.col("db"), by_unit(1), by_unit(2)).alias("db"))


def band_rms(merged: DataFrame, bands: DataFrame) -> DataFrame:
    """RMS ground motion of each segment in each band of its channel, from acceleration power.

    Power is summed over the bins inside the band, each as wide in frequency as
    the grid step.  Bins without a value between bins with one take the decibels
    interpolated between these; at either end they stay empty.  ``bands`` has
    ``nslc, unit, fmin, fmax``.
    """
    elements = F.transform("db", lambda v, i: F.struct((F.col("first_bin") + i).alias("j"), v.cast("double").alias("v")))
    held = merged.select("nslc", "seg_start", "period_min", F.filter(elements, lambda e: ~F.isnan(e.v)).alias("held"))
    # every bin with a value, and those up to the next one on the straight line between the two
    following = F.concat(F.slice("held", 2, F.greatest(F.size("held") - 1, F.lit(0))), F.slice("held", -1, 1))
    stretch = lambda a, b: F.transform(F.sequence(a.j, F.greatest(a.j, b.j - 1)), lambda j: F.struct(
        j.alias("j"), (a.v + (b.v - a.v) * (j - a.j) / F.greatest(b.j - a.j, F.lit(1))).alias("v")))
    whole = held.where(F.size("held") > 0).select(
        "nslc", "seg_start", "period_min", F.flatten(F.zip_with("held", following, stretch)).alias("bins"))
    half = psd_store.BIN_STEP_OCTAVE / 2
    width = 2.0**half - 2.0**-half
    freq = lambda j: F.lit(1.0) / (F.col("period_min") * F.pow(F.lit(2.0), F.lit(psd_store.BIN_STEP_OCTAVE) * j))
    integrations = F.when(F.col("unit") == "DISP", 4).when(F.col("unit") == "VEL", 2).otherwise(0)
    joined = small_join(whole, bands.select("nslc", "unit", "fmin", "fmax").distinct(), "nslc")
    inside = joined.withColumn("bins", F.filter("bins", lambda b: freq(b.j).between(F.col("fmin"), F.col("fmax"))))
    power = lambda b: (F.pow(F.lit(10.0), b.v / 10) * freq(b.j) * F.lit(width)
                       / F.pow(F.lit(2 * math.pi) * freq(b.j), integrations))
    total = F.aggregate("bins", F.lit(0.0), lambda so_far, b: so_far + power(b))
    return inside.where(F.size("bins") > 0).select("nslc", "unit", "fmin", "fmax", "seg_start",
                                                   F.sqrt(total).alias("rms"), F.size("bins").alias("n_bins"))


def component_ratio(merged: DataFrame) -> DataFrame:
    """Median horizontal-to-vertical amplitude ratio of each site and period bin.

    The components of a site meet per time slot, as arrays.  A horizontal
    counts only with the vertical's settings, and the horizontals present in a
    bin are averaged as power.
    """
    last = F.right(F.col("nslc"), F.lit(1))
    component = F.when(last == "Z", "V").when(last.isin("N", "E", "1", "2"), "H")
    values = F.struct(F.struct(*psd_store.SETTINGS).alias("setting"), "first_bin", "db")
    slot = F.floor(ids.epoch_seconds("seg_start") / F.col("step_s")).cast("bigint")
    parts = merged.select(F.expr("left(nslc, length(nslc) - 1)").alias("site"), slot.alias("slot"), component.alias("component"),
                          "period_min", values.alias("p")).where("component is not null")
    met = parts.groupBy("site", "slot").agg(
        F.max(F.when(F.col("component") == "V", F.col("p"))).alias("v"),
        F.collect_list(F.when(F.col("component") == "H", F.col("p"))).alias("h"),
        F.max(F.when(F.col("component") == "V", F.col("period_min"))).alias("period_min"))
    usable = met.where("v is not null").withColumn("h", F.filter("h", lambda p: p.setting == F.col("v.setting")))
    linear = lambda db: F.pow(F.lit(10.0), db.cast("double") / 10)
    per_bin = usable.where(F.size("h") > 0).select("site", "period_min", "h", F.col("v.first_bin").alias("_first"),
                                                   F.posexplode("v.db").alias("_k", "_v")).where(~F.isnan("_v"))
    bin_ = F.col("_first") + F.col("_k")
    there = F.filter(F.transform("h", lambda p: F.get(p.db, bin_ - p.first_bin)), lambda x: x.isNotNull() & ~F.isnan(x))
    ratios = per_bin.select("site", "period_min", bin_.cast("int").alias("bin"), "_v", there.alias("_h")).where(
        F.size("_h") > 0)
    horizontal = F.aggregate("_h", F.lit(0.0), lambda so_far, x: so_far + linear(x)) / F.size("_h")
    ratio = F.sqrt(horizontal / linear(F.col("_v")))
    return ratios.groupBy("site", "bin").agg(
        F.first("period_min").alias("period_min"), F.median(ratio).alias("hv"), F.count("*").alias("n_segments")).select(
        "site", "bin", (F.lit(1.0) / psd_store.bin_period()).alias("freq_hz"), "hv", "n_segments")


def merge_binned(binned: DataFrame) -> DataFrame:
    """Binned segments of overlapping days with one segment kept per channel and time slot.

    ``binned`` has a row per segment and bin, with ``step_s``.  The earliest day
    wins, then the earliest start, then the highest sampling rate.
    """
    slot = F.floor(ids.epoch_seconds("seg_start") / F.col("step_s")).cast("bigint")
    order = F.struct("day", "seg_start", (-F.col("sampling_rate")).alias("rate"))
    ranked = binned.withColumn("_slot", slot).withColumn("_order", order)
    first = F.min("_order").over(Window.partitionBy("nslc", "_slot"))
    return ranked.withColumn("_first", first).where("_order = _first").drop("_slot", "_order", "_first")


def cells_with_percentiles(segments: DataFrame, fmin: float, fmax: float, low: float, high: float) -> DataFrame:
    """Cells of binned segments in a frequency range, clamped, beside their bin's 5th, 50th and 95th percentile.

    The percentiles cover all segments and come from quarter-decibel counts,
    before clamping.
    """
    freq = F.lit(1.0) / F.col("period_s")
    shown = segments.where(F.col("db").isNotNull()).withColumn("freq_hz", freq).where(
        F.col("freq_hz").between(float(fmin), float(fmax)))
    curves = spectra.percentiles(spectra.histogram(shown)).groupBy("nslc", "bin").agg(
        *[F.max(F.when(F.col("percentile") == p, F.col("db"))).alias(f"p{p}") for p in (5, 50, 95)])
    return small_join(shown, curves, ["nslc", "bin"]).select(
        "nslc", F.col("seg_start").alias("t0"), segment_end().alias("t1"), "bin", "freq_hz",
        clamp(F.col("db"), F.lit(float(low)), F.lit(float(high))).alias("db"), "p5", "p50", "p95")
