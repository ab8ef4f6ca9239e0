"""Order-dependent helpers that stay distributed on long series.

A window over a channel's whole history would put that history in one task,
and one channel may hold a large share of all rows.  These helpers work per
(series, chunk), where a chunk is a bounded slice such as a UTC day, and fix
up the chunk boundaries with a small per-chunk table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, keys: list[str], order: list[str], chunk: str, value, out: str) -> DataFrame:
    """Adds ``out``, the running sum of ``value`` per ``keys`` in ``order``.

    Rows must be ordered consistently with ``chunk`` (chunk is a
    non-decreasing function of the order), e.g. the day of a timestamp.
    """
    value = F.col(value) if isinstance(value, str) else value
    staged = df.withColumn("_v", value)
    local_w = (Window.partitionBy(*keys, chunk).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = staged.withColumn("_local", F.sum("_v").over(local_w))
    totals = staged.groupBy(*keys, chunk).agg(F.sum("_v").alias("_tot"))
    off_w = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, chunk, F.coalesce(F.sum("_tot").over(off_w), F.lit(0)).alias("_off"))
    joined = local.join(offsets, [*keys, chunk])
    return joined.withColumn(out, F.col("_local") + F.col("_off")).drop("_v", "_local", "_off")


def row_numbers(df: DataFrame, keys: list[str], order: list[str], chunk: str, out: str = "seq") -> DataFrame:
    """Adds ``out``: 1, 2, ... per ``keys`` in ``order``, computed chunk by chunk."""
    return running_sum(df, keys, order, chunk, F.lit(1).cast("bigint"), out)


def previous_value(df: DataFrame, keys: list[str], order: str, chunk: str, out: str) -> DataFrame:
    """Adds ``out``: the value of ``order`` on the previous row of the series, NULL on the first."""
    local_w = Window.partitionBy(*keys, chunk).orderBy(order)
    local = df.withColumn("_prev", F.lag(order).over(local_w))
    last = df.groupBy(*keys, chunk).agg(F.max(order).alias("_last"))
    chunk_w = Window.partitionBy(*keys).orderBy(chunk)
    carry = last.select(*keys, chunk, F.lag("_last").over(chunk_w).alias("_carry"))
    joined = local.join(carry, [*keys, chunk])
    return joined.withColumn(out, F.coalesce("_prev", "_carry")).drop("_prev", "_carry")


def exact_quantiles(df: DataFrame, keys: list[str], value: str, qs: dict[str, float]) -> DataFrame:
    """Exact linearly interpolated quantiles at position ``q * (n - 1)``, one row per key.

    Values are first counted per (key, value), so a group is only as large as
    its number of distinct values; ranks then come from running counts.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(*keys)
    ranked = (counts.withColumn("_cum", F.sum("_c").over(w))
              .withColumn("_n", F.sum("_c").over(total)))
    aggs = [F.first("_n").alias("n")]
    for name, q in qs.items():
        pos = F.lit(q) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        covers = lambda r: (F.col("_cum") - F.col("_c") <= r) & (r < F.col("_cum"))
        aggs.append(F.max(F.when(covers(lo), F.col(value))).alias(f"_lo_{name}"))
        aggs.append(F.max(F.when(covers(hi), F.col(value))).alias(f"_hi_{name}"))
        aggs.append(F.first(pos - lo).alias(f"_fr_{name}"))
    out = ranked.groupBy(*keys).agg(*aggs)
    for name in qs:
        lo, hi, fr = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.col(f"_fr_{name}")
        out = out.withColumn(name, lo + (hi - lo) * fr).drop(f"_lo_{name}", f"_hi_{name}", f"_fr_{name}")
    return out
