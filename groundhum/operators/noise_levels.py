"""RMS history of every channel, unit and exact band: one value per time, band pairs, daily cycles.

Input rows carry ``nslc, unit, fmin, fmax, day`` (of their file), ``ts`` and
``rms``.  A series is one channel, unit and band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from groundhum.operators import quantiles, series
from groundhum.operators.samples import display_scale, display_unit

SERIES = ["nslc", "unit", "fmin", "fmax"]


def one_per_time(rows: DataFrame) -> DataFrame:
    """One row per series and time, in display units.

    Neighbouring files repeat times around midnight.  The file whose day
    contains the time wins, then the larger value, NULL last.
    """
    own_day = (F.to_date("ts") == F.col("day")).cast("int")
    best = rows.groupBy(*SERIES, "ts").agg(
        F.max(F.struct(own_day.alias("own"), F.col("rms").isNotNull().alias("has"), "rms")).alias("_best"))
    return best.select(*SERIES, "ts", display_unit(F.col("unit")).alias("display_unit"),
                       (F.col("_best.rms") * display_scale("unit")).alias("value"))


def numbered(history: DataFrame) -> DataFrame:
    """Adds ``seq``, which counts each series from 1 in time order, day by day."""
    days = history.withColumn("_day", F.to_date("ts"))
    return series.row_numbers(days, SERIES, ["ts"], "_day", "seq").drop("_day")


def clip_files(rows: DataFrame, q: float = 0.999) -> DataFrame:
    """Clamps each file's rms into 0 to its own quantile ``q``; NULL stays NULL.

    A file holds one day of one channel, so its rows fit a window.
    """
    bound = F.percentile("rms", F.lit(float(q))).over(Window.partitionBy("path"))
    clipped = F.least(F.greatest("rms", F.lit(0.0)), F.col("_bound"))
    return rows.withColumn("_bound", bound).withColumn(
        "rms", F.when(F.col("rms").isNotNull(), clipped)).drop("_bound")


def band_pairs(history: DataFrame) -> DataFrame:
    """Every two bands of a channel and unit side by side at the times that both have.

    The band with the lower fmin, then the lower fmax comes first.  A channel has
    a few bands, so the values of one time form a short array; its pairs are made
    there, and no series is joined with itself.
    """
    bands = F.array_sort(F.collect_list(F.struct("fmin", "fmax", "value")))
    at_time = history.groupBy("nslc", "unit", "ts").agg(F.first("display_unit").alias("display_unit"),
                                                         bands.alias("bands"))
    first = at_time.where(F.size("bands") > 1).select("*", F.posexplode("bands").alias("_i", "a"))
    pairs = first.withColumn("b", F.explode(F.slice("bands", F.col("_i") + 2, F.size("bands"))))
    return pairs.select("nslc", "unit", F.col("a.fmin").alias("fmin"), F.col("a.fmax").alias("fmax"),
                        F.col("b.fmin").alias("fmin2"), F.col("b.fmax").alias("fmax2"), "ts", "display_unit",
                        F.col("a.value").alias("rms"), F.col("b.value").alias("rms2"))


def decibels(level, reference) -> F.Column:
    """20 log10 of a ratio of amplitudes; NULL unless both are positive."""
    level, reference = F.col(level), F.col(reference)
    return F.when((level > 0) & (reference > 0), F.lit(20.0) * F.log10(level / reference))


def daily_cycle(history: DataFrame) -> DataFrame:
    """Median level of each series by UTC hour, weekends apart, also in dB against the series' own median.

    The medians are exact.  An hour's median is a plain aggregate; that of a
    series, which may span decades, is selected without holding the series.
    """
    present = history.where("value is not null")
    whole = quantiles.exact_quantile_guided(present, SERIES, "value", 0.5).select(*SERIES, F.col("q").alias("_whole"))
    by_hour = present.groupBy(*SERIES, F.dayofweek("ts").isin(1, 7).alias("weekend"), F.hour("ts").alias("hour")).agg(
        F.first("display_unit").alias("display_unit"), F.count("*").alias("n"), F.median("value").alias("median_value"))
    return by_hour.join(whole, SERIES).select(
        *SERIES, "weekend", "hour", "display_unit", "n", "median_value",
        decibels("median_value", "_whole").alias("level_db"))


def bursts(history: DataFrame, least_ratio: float = 10.0, quiet_s: int = 1800) -> DataFrame:
    """Times at which levels rise far above their day's median, put together into events over the whole network.

    A value is high when it exceeds ``least_ratio`` times its series' median of the
    UTC date.  High values of any channels belong to one event as long as none is
    more than ``quiet_s`` after the one before.  Events seen by two stations or
    more are ``network`` events, such as earthquakes, others ``local``.
    """
    present = history.where("value is not null").withColumn("_day", F.to_date("ts"))
    median = present.groupBy(*SERIES, "_day").agg(F.median("value").alias("_median"))
    ratio = F.col("value") / F.col("_median")
    high = present.join(median, [*SERIES, "_day"]).where((F.col("_median") > 0) & (ratio > least_ratio)).select(
        "nslc", "ts", ratio.alias("ratio"))
    # only the distinct times are put in order, each day by itself
    times = high.select("ts", F.to_date("ts").alias("_day"), F.unix_micros("ts").alias("_us")).distinct()
    before = series.previous_value(times, [], "_us", "_day", "_before")
    starts = F.when(F.col("_before").isNull() | (F.col("_us") - F.col("_before") > quiet_s * 1_000_000), 1).otherwise(0)
    events = series.running_sum(before.withColumn("_starts", starts), [], ["_us"], "_day", "_starts", "event")
    station = F.struct(*(F.split_part("nslc", F.lit("."), F.lit(i)).alias(f"c{i}") for i in (1, 2)))
    peak = F.min(F.struct((-F.col("ratio")).alias("down"), "nslc"))
    found = high.join(events.select("ts", "event"), "ts").groupBy("event").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("n_rows"),
        F.count_distinct("nslc").alias("n_channels"), F.count_distinct(station).alias("n_stations"), peak.alias("_peak"))
    return found.select("start_ts", "end_ts", F.when(F.col("n_stations") > 1, "network").otherwise("local").alias("kind"),
                        "n_rows", "n_channels", "n_stations", (-F.col("_peak.down")).alias("peak_ratio"),
                        F.col("_peak.nslc").alias("peak_nslc"))


def daily_changes(history: DataFrame, file_days: DataFrame, weeks: int = 4) -> DataFrame:
    """Each day's median level of a series against the weeks before, and the part that the network shares.

    ``file_days`` lists the days of which a series (its columns and ``day``) has a
    file; values on other days are stray repeats around midnight.
    """
    present = history.where("value is not null").withColumn("day", F.to_date("ts"))
    days = present.join(file_days.select(*SERIES, "day").distinct(), [*SERIES, "day"], "left_semi").groupBy(*SERIES, "day").agg(
        F.first("display_unit").alias("display_unit"), F.count("*").alias("n"), F.median("value").alias("median_value"))
    preceding = Window.partitionBy(*SERIES).orderBy(F.unix_date("day")).rangeBetween(-7 * weeks, -1)
    levels = F.sort_array(F.collect_list("median_value").over(preceding))
    size = F.size("_levels")
    middle = (F.get("_levels", F.floor((size - 1) / 2).cast("int")) + F.get("_levels", F.floor(size / 2).cast("int"))) / 2
    changes = days.withColumn("_levels", levels).withColumn("n_baseline", size.cast("long")).withColumn(
        "baseline", F.when(size > 0, middle)).withColumn("change_db", decibels("median_value", "baseline")).drop("_levels")
    network = changes.groupBy("day").agg(F.median("change_db").alias("network_db"))
    return changes.join(network, "day").select(
        *SERIES, "day", "display_unit", "n", "median_value", "n_baseline", "baseline", "change_db", "network_db",
        (F.col("change_db") - F.col("network_db")).alias("own_db"))
