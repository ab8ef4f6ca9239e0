"""Sample-level operators: timing, day slices with halos, trims, decimation.

Records are exploded to one row per sample only where an operator's result
is per sample.  Every shuffle here is keyed on (channel, time) or
(channel, day), so a busy channel spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundhum.functions import ids
from groundhum.sources import records as rec

DAY_S = 86_400


def sample_times(blocks: DataFrame) -> DataFrame:
    """One row per record and sample index, with its time and epoch seconds."""
    exploded = blocks.select("file_name", "byte_offset", "nslc", "start_ts", "sampling_rate",
                             F.posexplode("samples").alias("i", "value"))
    return exploded.select(
        "file_name", "byte_offset", F.col("i").cast("int").alias("i"), "nslc",
        ids.sample_ts("start_ts", "i", "sampling_rate").alias("ts"),
        "value",
    ).withColumn("epoch_s", ids.epoch_seconds("ts")).select(
        "file_name", "byte_offset", "i", "nslc", "ts", "epoch_s", F.col("value").cast("double").alias("value"))


def pack_blocks(rows: DataFrame) -> DataFrame:
    """Inverse of :func:`sample_times`: one array of values per record, in index order."""
    packed = rows.groupBy("file_name", "byte_offset", "nslc").agg(
        F.array_sort(F.collect_list(F.struct("i", "value"))).alias("_s"),
        F.min("ts").alias("start_ts"))
    return packed.select("file_name", "byte_offset", "nslc", "start_ts",
                         F.transform("_s", lambda s: s["value"]).alias("samples"))


def unique_samples(records: DataFrame) -> DataFrame:
    """One sample per channel and time from valid records, with its UTC ``day``.

    When records overlap, the archive record's value wins, then the lower
    file name and byte offset.  Records are shuffled once, as blocks, by
    channel and day; only samples of overlapping ones are then grouped by time.
    """
    swept = rec.sweep_days(rec.valid_records(records))
    # repeated deliveries overlap their copies, so they are resolved with the other overlaps
    alone = rec.swept_samples(swept.where(~F.col("overlaps")))
    shared = rec.swept_samples(swept.where("overlaps"), "_rank", "file_name", "byte_offset")
    best = shared.groupBy("nslc", "on_day", "ts_us").agg(F.min_by(
        F.struct("sampling_rate", "value"), F.struct("_rank", "file_name", "byte_offset")).alias("_pick"))
    both = alone.unionByName(best.select("nslc", "on_day", "ts_us", "_pick.sampling_rate", "_pick.value"))
    return both.select("nslc", F.col("on_day").alias("day"), F.timestamp_micros("ts_us").alias("ts"), "ts_us",
                       "sampling_rate", F.col("value").cast("double").alias("value"))


def slice_days(samples: DataFrame, halo_s: int = 1800) -> DataFrame:
    """Each sample under every UTC day d with d - halo <= ts < d + 1 day + halo."""
    us = F.col("ts_us")
    first = F.date_add(F.to_date(F.timestamp_micros(us - F.lit((DAY_S + halo_s) * ids.US_PER_S))), 1)
    last = F.to_date(F.timestamp_micros(us + F.lit(halo_s * ids.US_PER_S)))
    return samples.withColumn("day", F.explode(F.sequence(first, last)))


def trim(samples: DataFrame, start, end) -> DataFrame:
    """Samples with start <= ts <= end; nothing is padded."""
    return samples.where((F.col("ts") >= F.lit(start).cast("timestamp")) & (F.col("ts") <= F.lit(end).cast("timestamp")))


def decimation_factor(rate) -> F.Column:
    r = F.col(rate) if isinstance(rate, str) else rate
    return F.when(r >= 100, 4).when(r >= 50, 2).otherwise(1)


def decimate(samples: DataFrame) -> DataFrame:
    """Every 4th sample at 100 Hz or more, every 2nd at 50 Hz or more; no anti-alias filter.

    Samples are numbered from 0 per channel and UTC day within each run of
    equal rate.  The output rate is divided by the factor.
    """
    day = samples if "day" in samples.columns else samples.withColumn("day", F.to_date("ts"))
    w = Window.partitionBy("nslc", "day").orderBy("ts")
    runs = (day.withColumn("_new", F.coalesce(F.lag("sampling_rate").over(w) != F.col("sampling_rate"), F.lit(True)))
            .withColumn("_run", F.sum(F.col("_new").cast("int")).over(w)))
    numbered = runs.withColumn("_k", F.row_number().over(Window.partitionBy("nslc", "day", "_run").orderBy("ts")) - 1)
    factor = decimation_factor("sampling_rate")
    return numbered.where(F.pmod("_k", factor) == 0).select(
        "nslc", "day", "ts", (F.col("sampling_rate") / factor).alias("sampling_rate"), "value")


DISPLAY_UNITS = {"DISP": ("nm", 1e9), "VEL": ("nm/s", 1e9), "ACC": ("um/s2", 1e6)}  # unit: (display unit, factor)


def display_unit(unit) -> F.Column:
    u = F.col(unit) if isinstance(unit, str) else unit
    expr = F.when(u == "DISP", "nm").when(u == "VEL", "nm/s").when(u == "ACC", "um/s2")
    return expr.otherwise(F.raise_error(F.concat(F.lit("unknown unit: "), u.cast("string"))))


def display_scale(unit) -> F.Column:
    u = F.col(unit) if isinstance(unit, str) else unit
    return F.when(u.isin("DISP", "VEL"), F.lit(1e9)).when(u == "ACC", F.lit(1e6))


def scale_units(df: DataFrame, value: str = "rms", unit: str = "unit") -> DataFrame:
    """Adds ``display_unit`` and ``value`` in nm, nm/s or um/s2."""
    return (df.withColumn("display_unit", display_unit(unit))
            .withColumn("value", F.col(value) * display_scale(unit)))


def peak_amplitude(samples: DataFrame) -> DataFrame:
    """Largest absolute value per channel and UTC day, also times 1e9 as it is printed."""
    return (samples.groupBy("nslc", "day")
            .agg(F.max(F.abs("value")).alias("peak"), F.count("*").alias("n"))
            .select("nslc", "day", "peak", (F.col("peak") * 1e9).alias("peak_scaled"), "n"))


def data_availability(samples: DataFrame) -> DataFrame:
    """Covered seconds of each UTC day, number of inner gaps and the longest gap.

    A sample covers [ts, ts + 1 / rate).  Gaps are found with a running
    maximum of interval ends over the day's samples in time order.
    """
    start = F.col("ts_us").cast("double")
    end = start + F.lit(1e6) / F.col("sampling_rate")
    day_end = (ids.day_start_us("day") + F.lit(DAY_S * ids.US_PER_S)).cast("double")
    w = Window.partitionBy("nslc", "day").orderBy("ts_us").rowsBetween(Window.unboundedPreceding, -1)
    marked = samples.withColumn("_end", end).withColumn("_prev_end", F.max("_end").over(w))
    lower = F.greatest(start, F.coalesce("_prev_end", start))
    covered = F.greatest(F.least("_end", day_end) - lower, F.lit(0.0))
    gap = F.when(F.col("_prev_end").isNotNull() & (start > F.col("_prev_end")), start - F.col("_prev_end"))
    out = marked.groupBy("nslc", "day").agg(
        (F.sum(covered) / 1e6).alias("covered_s"),
        F.count(gap).cast("int").alias("n_gaps"),
        F.coalesce(F.max(gap) / 1e6, F.lit(0.0)).alias("longest_gap_s"))
    return out.select("nslc", "day", "covered_s", (F.col("covered_s") / DAY_S).alias("fraction"),
                      "n_gaps", "longest_gap_s")


def availability_from_records(records: DataFrame) -> DataFrame:
    """:func:`data_availability` computed from record spans instead of samples.

    When the sample period is a whole number of microseconds, the samples of
    a record cover exactly ``[first, last + period)``; only records with
    another period are exploded to single samples.  The union per channel-day
    is then taken over a few intervals per record.  A record crossing
    midnight is split: the next day's part starts at its first sample on
    that day, since earlier samples belong to the day before.
    """
    # repeated deliveries add nothing to a union of intervals, so they need no deduplication
    valid = rec.record_span(rec.valid_records(records))
    period = F.lit(1e6) / F.col("sampling_rate")
    whole = period == F.floor(period)
    spans = valid.where(whole).select(
        "nslc", "sampling_rate", F.col("first_us").cast("double").alias("_s"),
        (F.col("last_us") + period).alias("_e"), period.alias("_p"), F.lit(True).alias("_grid"))
    single = valid.where(~whole).select(
        "nslc", "sampling_rate", ids.micros("start_ts").alias("_start"), F.posexplode("samples").alias("_i", "_v"))
    single = single.select(
        "nslc", "sampling_rate",
        (F.col("_start") + ids.sample_offset_us("_i", "sampling_rate")).cast("double").alias("_s"),
        ((F.col("_start") + ids.sample_offset_us("_i", "sampling_rate")) + F.lit(1e6) / F.col("sampling_rate"))
        .alias("_e"), (F.lit(1e6) / F.col("sampling_rate")).alias("_p"), F.lit(False).alias("_grid"))
    intervals = spans.unionByName(single)
    day_us = F.lit(float(DAY_S * ids.US_PER_S))
    last_sample = F.col("_e") - F.col("_p")
    per_day = intervals.withColumn("day", F.explode(F.sequence(
        F.to_date(F.timestamp_micros(F.col("_s").cast("bigint"))),
        F.to_date(F.timestamp_micros(last_sample.cast("bigint"))))))
    d0 = ids.day_start_us("day").cast("double")
    first_in_day = F.when(F.col("_s") >= d0, F.col("_s")).otherwise(
        F.col("_s") + F.ceil((d0 - F.col("_s")) / F.col("_p")) * F.col("_p"))
    clipped = per_day.select("nslc", "day", first_in_day.alias("start"), F.least(F.col("_e"), d0 + day_us).alias("end"))
    w = Window.partitionBy("nslc", "day").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    marked = clipped.withColumn("_prev_end", F.max("end").over(w))
    lower = F.greatest(F.col("start"), F.coalesce("_prev_end", F.col("start")))
    covered = F.greatest(F.col("end") - lower, F.lit(0.0))
    gap = F.when(F.col("_prev_end").isNotNull() & (F.col("start") > F.col("_prev_end")),
                 F.col("start") - F.col("_prev_end"))
    out = marked.groupBy("nslc", "day").agg(
        (F.sum(covered) / 1e6).alias("covered_s"),
        F.count(gap).cast("int").alias("n_gaps"),
        F.coalesce(F.max(gap) / 1e6, F.lit(0.0)).alias("longest_gap_s"))
    return out.select("nslc", "day", "covered_s", (F.col("covered_s") / DAY_S).alias("fraction"),
                      "n_gaps", "longest_gap_s")
