"""Exact quantiles that stay distributed when one key holds a large share of the rows.

A plain ``percentile`` keeps every distinct value of a group in one task.
Here the values are first counted per coarse bucket (a partial aggregation,
one small row per key and bucket); the running bucket counts locate the
bucket that holds each wanted order statistic, and only the values of those
one or two buckets per key are then counted exactly.  Memory per task is
bounded by the number of buckets and the values in one bucket, not by the
size of the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundhum.session import small_join


def exact_quantile(df: DataFrame, keys: list[str], value: str, q: float, bucket_width: float = 1024.0) -> DataFrame:
    """Linearly interpolated quantile ``q`` at position ``q * (n - 1)`` of non-NULL ``value`` per key.

    Returns ``keys``, ``q`` (the quantile) and ``n``.  ``bucket_width`` sets
    the coarse buckets; any positive width gives the same exact answer.
    """
    keys = list(keys)
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    bucket = F.floor(F.col("_v") / F.lit(float(bucket_width))).cast("bigint")
    per_bucket = vals.groupBy(*keys, bucket.alias("_b")).agg(F.count("*").alias("_c"))
    by_key = Window.partitionBy(*keys)
    running = by_key.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (per_bucket.withColumn("_cum", F.sum("_c").over(running))
              .withColumn("_n", F.sum("_c").over(by_key)))
    pos = F.lit(float(q)) * (F.col("_n") - F.lit(1))
    lo_rank, hi_rank = F.floor(pos).cast("bigint"), F.ceil(pos).cast("bigint")
    before = F.col("_cum") - F.col("_c")
    holds = lambda r: (before <= r) & (r < F.col("_cum"))
    # the one or two buckets holding the neighbouring order statistics
    wanted = ranked.where(holds(lo_rank) | holds(hi_rank)).select(
        *keys, "_b", before.alias("_before"), "_n", lo_rank.alias("_lo"), hi_rank.alias("_hi"),
        (pos - F.floor(pos)).alias("_frac"))
    inside = small_join(vals.withColumn("_b", bucket), wanted, [*keys, "_b"])
    counted = inside.groupBy(*keys, "_b", "_before", "_n", "_lo", "_hi", "_frac", "_v").agg(F.count("*").alias("_c"))
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding,
                                                                          Window.currentRow)
    cum = counted.withColumn("_cum", F.col("_before") + F.sum("_c").over(in_bucket))
    first = F.col("_cum") - F.col("_c")
    picked = cum.groupBy(*keys).agg(
        F.max(F.when((first <= F.col("_lo")) & (F.col("_lo") < F.col("_cum")), F.col("_v"))).alias("_vlo"),
        F.max(F.when((first <= F.col("_hi")) & (F.col("_hi") < F.col("_cum")), F.col("_v"))).alias("_vhi"),
        F.first("_frac").alias("_frac"), F.first("_n").alias("n"))
    return picked.select(*keys, (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias("q"), "n")


def exact_quantile_guided(df: DataFrame, keys: list[str], value: str, q: float, accuracy: int = 10_000,
                          max_rows: int | None = None) -> DataFrame:
    """Exact linearly interpolated quantile ``q`` of non-NULL ``value`` per key, for any value scale.

    A first pass takes ``percentile_approx`` bounds a few rank errors either
    side of ``q`` (a mergeable sketch per key, so map-side combined).  The
    sketch's rank guarantee puts the wanted order statistics between the
    bounds; the second pass counts the values below the lower bound and
    ranks only the values between the bounds, about ``6 n / accuracy`` per
    key.  Keys too small for the sketch's rank margin fall back to the plain
    exact aggregate.  Returns ``keys``, ``q`` and ``n``.
    """
    keys = list(keys)
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    margin = 3.0 / accuracy
    lo_p, hi_p = max(q - margin, 0.0), min(q + margin, 1.0)
    bounds = vals.groupBy(*keys).agg(
        F.count("*").alias("_n"),
        F.percentile_approx("_v", [lo_p, hi_p], accuracy).alias("_b"))
    bounds = bounds.select(*keys, "_n", F.when(F.lit(lo_p) == 0.0, F.lit(None)).otherwise(F.col("_b")[0]).alias("_lo"),
                           F.when(F.lit(hi_p) == 1.0, F.lit(None)).otherwise(F.col("_b")[1]).alias("_hi"))
    joined = (small_join(vals, bounds, keys) if max_rows is None else small_join(vals, bounds, keys, max_rows=max_rows))
    below = F.col("_lo").isNotNull() & (F.col("_v") < F.col("_lo"))
    inside = ((F.col("_lo").isNull() | (F.col("_v") >= F.col("_lo")))
              & (F.col("_hi").isNull() | (F.col("_v") <= F.col("_hi"))))
    under = joined.where(below).groupBy(*keys).agg(F.count("*").alias("_under"))
    window_vals = joined.where(inside).groupBy(*keys, "_v").agg(F.count("*").alias("_c"), F.first("_n").alias("_n"))
    running = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (window_vals.join(under, keys, "left")
              .withColumn("_cum", F.coalesce(F.col("_under"), F.lit(0)) + F.sum("_c").over(running)))
    pos = F.lit(float(q)) * (F.col("_n") - F.lit(1))
    lo_rank, hi_rank = F.floor(pos), F.ceil(pos)
    first = F.col("_cum") - F.col("_c")
    picked = ranked.groupBy(*keys).agg(
        F.max(F.when((first <= lo_rank) & (lo_rank < F.col("_cum")), F.col("_v"))).alias("_vlo"),
        F.max(F.when((first <= hi_rank) & (hi_rank < F.col("_cum")), F.col("_v"))).alias("_vhi"),
        F.first(pos - F.floor(pos)).alias("_frac"), F.first("_n").alias("n"))
    found = picked.where(F.col("_vlo").isNotNull() & F.col("_vhi").isNotNull()).select(
        *keys, (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias("q"), "n")
    # a key whose order statistics fall outside the bounds has fewer values than the sketch's
    # rank margin can cover; such small keys take the plain exact aggregate
    missed = picked.where(F.col("_vlo").isNull() | F.col("_vhi").isNull()).select(*keys)
    plain = (vals.join(missed, keys, "left_semi").groupBy(*keys)
             .agg(F.percentile("_v", F.lit(float(q))).alias("q"), F.count("*").alias("n")))
    return found.unionByName(plain)
