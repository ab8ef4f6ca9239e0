"""Raw waveform records: validation, quarantine and channel-day blocks.

A record is one decoded miniSEED record: codes, a start time, a rate and an
array of integer counts.  Records can be delivered twice (same file and byte
offset), and archive and fallback providers can both deliver the same time
span.  These functions are narrow (no shuffle) except :func:`distinct_records`
and :func:`record_facts`, which drop repeated deliveries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundhum.functions import ids

QUALITY_CODES = ["D", "R", "Q", "M"]  # miniSEED data quality letters that are accepted

BLOCK_COLUMNS = ["file_name", "byte_offset", "nslc", "day", "unit", "source", "start_ts",
                 "sampling_rate", "n", "samples"]


def invalid_reason() -> Column:
    """Why a record is unusable, or NULL when it is valid."""
    size = F.size("samples")
    return (
        F.when(F.col("samples").isNull() | (size <= 0), F.lit("empty samples"))
        .when(size != F.col("n"), F.lit("sample count differs from header"))
        .when(F.col("sampling_rate").isNull() | (F.col("sampling_rate") <= 0), F.lit("rate not positive"))
        .when(~F.col("quality").isin(QUALITY_CODES) | F.col("quality").isNull(), F.lit("unknown quality code"))
    )


def with_keys(records: DataFrame) -> DataFrame:
    """Adds ``nslc`` and ``day`` (UTC date of the first sample)."""
    return records.withColumn("nslc", ids.nslc()).withColumn("day", F.to_date("start_ts"))


def valid_records(records: DataFrame) -> DataFrame:
    """Valid records with ``nslc`` and ``day``; copies are still present."""
    return with_keys(records.where(invalid_reason().isNull()))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (file_name, byte_offset); repeated deliveries are exact copies."""
    return records.dropDuplicates(["file_name", "byte_offset"])


def quarantine(records: DataFrame) -> DataFrame:
    """Distinct invalid records, whole, with the reason they were refused."""
    bad = records.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())
    return distinct_records(bad)


def record_facts(records: DataFrame) -> DataFrame:
    """One slim row per distinct valid record: keys, times, rate, source, arrival and sample count.

    Copies are dropped after the sample arrays are reduced to a count, so the
    deduplication shuffles only these few columns.  The rows are hash
    partitioned by (nslc, day), which also serves the per channel-day
    groupings that follow, so they need no further shuffle.
    """
    slim = valid_records(records).select(
        "nslc", "day", "file_name", "byte_offset", "source", "start_ts", "sampling_rate", "n", "received_ts",
        F.size("samples").alias("n_samples"),
        F.coalesce(F.forall("samples", lambda x: x == 0), F.lit(False)).alias("all_zero"))
    last = ids.micros("start_ts") + ids.sample_offset_us(F.col("n_samples") - 1, "sampling_rate")
    return (slim.withColumn("first_us", ids.micros("start_ts")).withColumn("last_us", last)
            .repartition("nslc", "day").dropDuplicates(["nslc", "day", "file_name", "byte_offset"]))


def blocks(records: DataFrame, distinct: bool = True) -> DataFrame:
    """Valid records as channel-day blocks of counts (doubles, in order).

    With ``distinct=False`` repeated deliveries are kept; callers that later
    group by channel-day drop them there without a separate shuffle.
    """
    valid = valid_records(records)
    if distinct:
        valid = distinct_records(valid)
    return valid.select(
        "file_name", "byte_offset", "nslc", "day", F.lit("COUNTS").alias("unit"), "source",
        "start_ts", "sampling_rate", "n",
        F.transform("samples", lambda x: x.cast("double")).alias("samples"),
    )


def source_rank() -> Column:
    """Archive records win over fallback copies of the same sample."""
    return F.when(F.col("source") == "archive", 0).otherwise(1)


def record_span(records: DataFrame) -> DataFrame:
    """Adds ``first_us`` and ``last_us``: times of the first and last sample."""
    start = ids.micros("start_ts")
    last = start + ids.sample_offset_us(F.size("samples") - 1, "sampling_rate")
    return records.withColumn("first_us", start).withColumn("last_us", last)


def sweep_days(valid: DataFrame) -> DataFrame:
    """Valid records under each UTC day they touch (``on_day``), with ``overlaps``.

    ``overlaps`` tells whether the record's time span meets another record's,
    copies included.  One pass over a channel-day in start order finds this, so
    records move once, and what follows per channel-day needs no further
    shuffle.  A record crossing midnight appears on both days.
    """
    touched = record_span(valid).withColumn("_rank", source_rank()).withColumn("on_day", F.explode(F.sequence(
        F.to_date(F.timestamp_micros("first_us")), F.to_date(F.timestamp_micros("last_us")))))
    by_start = Window.partitionBy("nslc", "on_day").orderBy("first_us", "_rank", "file_name", "byte_offset")
    ended = F.max("last_us").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    following = F.lead("first_us").over(by_start)
    return touched.withColumn("overlaps", F.coalesce(F.col("first_us") <= ended, F.lit(False))
                              | F.coalesce(following <= F.col("last_us"), F.lit(False)))


def swept_samples(swept: DataFrame, *columns: str) -> DataFrame:
    """One row per sample of :func:`sweep_days` that lies on ``on_day``: ``ts_us``, ``value`` and ``columns``."""
    timed = swept.select("nslc", "on_day", "first_us", "sampling_rate", *columns,
                         F.posexplode("samples").alias("_i", "value")).withColumn(
        "ts_us", F.col("first_us") + ids.sample_offset_us("_i", "sampling_rate"))
    midnight = ids.day_start_us("on_day")
    return timed.where((F.col("ts_us") >= midnight) & (F.col("ts_us") < midnight + F.lit(86_400 * ids.US_PER_S))).select(
        "nslc", "on_day", "ts_us", "sampling_rate", "value", *columns)


def near_days(records: DataFrame, first, last) -> DataFrame:
    """Records that can reach into the UTC days ``first`` to ``last`` or their halos.

    The limits are literals on the stored start time, so the scan skips all
    other row groups.  A record is taken to last less than a day.
    """
    if first is None:
        return records.where(F.lit(False))
    return records.where((F.col("start_ts") >= F.lit(first - dt.timedelta(days=2)).cast("timestamp"))
                         & (F.col("start_ts") < F.lit(last + dt.timedelta(days=2)).cast("timestamp")))
