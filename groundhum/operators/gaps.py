"""Regular series from record fragments: gap filling, demean and taper.

All steps share one hash partitioning on (nslc, day, sampling_rate), so the
groupings and windows after the first exchange need no further shuffle.  A
partition holds one channel-day, bounded by rate times the day length.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundhum.functions import ids
from groundhum.sources import records as rec

SERIES = ["nslc", "day", "sampling_rate"]
FILL_PIECE = 65_536  # grid points generated per row when a gap is filled


def record_samples(records: DataFrame) -> DataFrame:
    """Samples of valid records keyed by channel, record day and rate."""
    # copies give equal values at equal times, which fill_gaps keeps once
    valid = rec.valid_records(records)
    exploded = valid.select("nslc", "day", "sampling_rate", ids.micros("start_ts").alias("_start"),
                            F.posexplode("samples").alias("_i", "_v"))
    return exploded.select(*SERIES, (F.col("_start") + ids.sample_offset_us("_i", "sampling_rate")).alias("ts_us"),
                           F.col("_v").cast("double").alias("value"))


def fill_gaps(samples: DataFrame, max_gap_s: float | None = None, series=SERIES) -> DataFrame:
    """One regular series per (nslc, day, sampling_rate), gaps filled on straight lines.

    ``samples`` has ``series`` columns, ``ts_us`` and ``value``.  Samples at the
    same time keep one value if they agree and are dropped if they differ.
    The grid starts at the first remaining sample with step 1 / rate; later
    samples snap to the nearest grid point.  Nothing is added outside the data.
    """
    series = list(series)
    parted = samples.repartition(*series)
    same_time = (parted.groupBy(*series, "ts_us")
                 .agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
                 .where(F.col("_lo") == F.col("_hi")))
    whole = Window.partitionBy(*series)
    anchored = same_time.withColumn("_t0", F.min("ts_us").over(whole))
    rate = F.col("sampling_rate")
    grid_index = F.floor((F.col("ts_us") - F.col("_t0")).cast("double") * rate / F.lit(1e6) + F.lit(0.5)).cast("bigint")
    snapped = (anchored.withColumn("_g", grid_index)
               .groupBy(*series, "_t0", "_g").agg(F.min("_lo").alias("_lo"), F.max("_lo").alias("_hi"))
               .where(F.col("_lo") == F.col("_hi")))
    order = Window.partitionBy(*series).orderBy("_g")
    nxt = (snapped.withColumn("_ng", F.lead("_g").over(order))
           .withColumn("_nv", F.lead("_lo").over(order)))
    span = F.col("_ng") - F.col("_g")
    fill_to = F.when(F.col("_ng").isNull(), F.col("_g")).otherwise(F.col("_ng") - 1)
    if max_gap_s is not None:
        too_long = (span - 1).cast("double") / rate > F.lit(float(max_gap_s))
        fill_to = F.when(too_long, F.col("_g")).otherwise(fill_to)
    # long gaps are cut into pieces first, so no single array holds a whole gap
    piece = F.lit(FILL_PIECE)
    pieces = nxt.withColumn("_to", fill_to).withColumn(
        "_p", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_to") - F.col("_g")) / piece))))
    lo = F.col("_g") + F.col("_p") * piece
    hi = F.least(lo + piece - 1, F.col("_to"))
    exploded = pieces.withColumn("_k", F.explode(F.sequence(lo, hi)))
    frac = (F.col("_k") - F.col("_g")).cast("double") / span.cast("double")
    value = F.when(F.col("_k") == F.col("_g"), F.col("_lo")).otherwise(
        F.col("_lo") + (F.col("_nv") - F.col("_lo")) * frac)
    ts_us = F.col("_t0") + ids.sample_offset_us("_k", "sampling_rate")
    return exploded.select(*series, F.timestamp_micros(ts_us).alias("ts"), ts_us.alias("ts_us"),
                           value.alias("value"), (F.col("_k") != F.col("_g")).alias("filled"),
                           F.col("_k").alias("k"))


def demean_taper(filled: DataFrame, fraction: float = 0.05, series=SERIES) -> DataFrame:
    """Subtracts each series' mean and applies a quarter-sine taper over fraction / 2 at each end."""
    series = list(series)
    whole = Window.partitionBy(*series)
    order = Window.partitionBy(*series).orderBy("ts_us")
    staged = (filled.withColumn("_n", F.count("*").over(whole))
              .withColumn("_m", F.avg("value").over(whole))
              .withColumn("_k", F.row_number().over(order) - 1))
    length = F.floor(F.lit(fraction / 2) * F.col("_n"))
    k, n = F.col("_k"), F.col("_n")
    weight = (F.when(length == 0, F.lit(1.0))
              .when(k < length, F.sin(F.lit(math.pi / 2) * k / length))
              .when(k > n - 1 - length, F.sin(F.lit(math.pi / 2) * (n - 1 - k) / length))
              .otherwise(F.lit(1.0)))
    return staged.withColumn("value", (F.col("value") - F.col("_m")) * weight).drop("_n", "_m", "_k")


def rolling_rms(series_df: DataFrame, window_s: float, series=SERIES) -> DataFrame:
    """Centred moving RMS every half window, anchored at each series' first sample.

    N = floor(rate * W) and hop = floor(rate * floor(W / 2)).  Samples need
    their position ``k`` in the series (fill_gaps provides it; otherwise it
    is numbered here).  When N = 2 * hop, as for whole-number rates and even
    windows, row j is exactly hop blocks j - 1 and j: each sample goes to one
    block, squares are summed per block, and neighbouring blocks are added
    with a window over the (small) block table.  Otherwise each sample is
    sent to the few frames that contain it.  Both cases share one
    aggregation, so the input is computed once.
    """
    series = list(series)
    rate = F.col("sampling_rate")
    big_n = F.floor(rate * F.lit(float(window_s)) + F.lit(1e-9)).cast("bigint")
    hop = F.floor(rate * F.lit(float(math.floor(window_s / 2))) + F.lit(1e-9)).cast("bigint")
    if "k" in series_df.columns:
        staged = series_df.withColumn("_idx", F.col("k"))
    else:
        staged = series_df.withColumn("_idx", F.row_number().over(Window.partitionBy(*series).orderBy("ts_us")) - 1)
    staged = staged.withColumn("_N", big_n).withColumn("_hop", hop).where(F.col("_hop") > 0)
    idx, n_, h = F.col("_idx"), F.col("_N"), F.col("_hop")
    paired = n_ == 2 * h
    j_lo = F.greatest(F.lit(1).cast("bigint"), F.ceil((idx - F.floor((n_ - 1) / 2)) / h).cast("bigint"))
    j_hi = F.floor((idx + F.floor(n_ / 2)) / h).cast("bigint")
    frames = F.when(j_lo <= j_hi, F.sequence(j_lo, j_hi)).otherwise(F.array().cast("array<bigint>"))
    keys = F.when(paired, F.array(F.floor(idx / h).cast("bigint"))).otherwise(frames)
    exploded = staged.withColumn("_key", F.explode(keys))
    at_centre = F.col("_idx") == F.col("_key") * F.col("_hop")
    agg = exploded.groupBy(*series, "_key").agg(
        F.sum(F.col("value") * F.col("value")).alias("_ss"), F.count("*").alias("_c"),
        F.max(F.when(at_centre, F.col("ts"))).alias("ts"),
        F.first("_N").alias("_N"), F.first("_hop").alias("_hop"))
    by_key = Window.partitionBy(*series).orderBy("_key")
    adjacent = F.lag("_key").over(by_key) == F.col("_key") - 1
    with_prev = (agg.withColumn("_pss", F.when(adjacent, F.lag("_ss").over(by_key)))
                 .withColumn("_pc", F.when(adjacent, F.lag("_c").over(by_key))))
    is_paired = F.col("_N") == 2 * F.col("_hop")
    ss = F.when(is_paired, F.col("_ss") + F.coalesce("_pss", F.lit(0.0))).otherwise(F.col("_ss"))
    cnt = F.when(is_paired, F.col("_c") + F.coalesce("_pc", F.lit(0))).otherwise(F.col("_c"))
    kept = with_prev.where(F.col("ts").isNotNull() & (F.col("_key") >= 1))
    return kept.select(*series, "ts", F.when(cnt >= F.floor(F.col("_N") / 2), F.sqrt(ss / cnt)).alias("rms"),
                       cnt.cast("bigint").alias("n"))
