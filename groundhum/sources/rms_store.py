"""The RMS store: rows of ``rms,Datetime`` CSV exports keyed by their path.

Stored exports name day, channel and band in the file path
(``csv/YYYY/MM/DD/YYYY-MM-DD_<nslc>_<fmin>_<fmax>Hz.csv``) but neither the
ground-motion unit nor the RMS window, so callers supply those.  New exports
written here carry all keys, unit and window included, in folder names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groundhum.functions import ids
from groundhum.operators import series
from groundhum.session import small_join, stored
from groundhum.sources import tables

KEY_COLUMNS = ["nslc", "day", "fmin", "fmax", "unit", "window_s"]


def rms_rows(rms_csv: DataFrame) -> DataFrame:
    """Export rows with keys from the path and ``ts`` rounded to the microsecond."""
    ts_us = F.round(F.col("datetime") * F.lit(1e6)).cast("bigint")
    return rms_csv.select("path", *ids.rms_path_keys("path"), F.timestamp_micros(ts_us).alias("ts"),
                          "rms", "datetime")


def _prefer_own_day() -> F.Column:
    """Among rows of one time, the file whose day contains it, then the larger value, NULL last."""
    return F.struct(
        (F.to_date("ts") != F.col("day")).cast("int").alias("other_day"),
        F.col("rms").isNull().cast("int").alias("is_null"),
        (-F.col("rms")).alias("neg_rms"))


def concat_days(rows: DataFrame, dedupe: bool = True) -> DataFrame:
    """Daily files appended into one series per channel and band.

    With ``dedupe`` one row per (nslc, fmin, fmax, ts) remains, chosen by
    :func:`_prefer_own_day`; without it every row, repeats included, is kept.
    """
    out = rows.withColumnRenamed("day", "source_day")
    if not dedupe:
        return out
    order = _prefer_own_day()
    best = (rows.groupBy("nslc", "fmin", "fmax", "ts")
            .agg(F.min_by(F.struct("rms", F.col("day").alias("source_day")), order).alias("_p")))
    return best.select("nslc", "fmin", "fmax", "ts", "_p.source_day", "_p.rms")


def load_rms_history(rms_csv: DataFrame, unit: str, window_s: int, first_day=None, last_day=None,
                     selector: str | None = None, band: tuple[float, float] | None = None) -> DataFrame:
    """One time-ordered series per channel and band, numbered by ``seq`` from 1.

    ``selector`` (``NET.STA.LOC.CHA`` with wildcards) and ``band`` (fmin, fmax
    as written in the paths) narrow the channels and bands loaded.
    """
    from groundhum.sources.catalog import select_nslc
    rows = select_nslc(rms_rows(rms_csv), selector)
    if band is not None:
        rows = rows.where((F.col("fmin") == F.lit(float(band[0]))) & (F.col("fmax") == F.lit(float(band[1]))))
    if first_day is not None:
        rows = rows.where(F.col("day") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        rows = rows.where(F.col("day") <= F.lit(last_day).cast("date"))
    merged = concat_days(rows).withColumnRenamed("source_day", "day")
    chunked = merged.withColumn("_chunk", F.to_date("ts"))
    numbered = series.row_numbers(chunked, ["nslc", "fmin", "fmax"], ["ts"], "_chunk", "seq").drop("_chunk")
    return numbered.select("nslc", "day", "fmin", "fmax", F.lit(unit).alias("unit"),
                           F.lit(int(window_s)).cast("int").alias("window_s"), "ts", "rms", "seq")


EXPORT_SCHEMA = T.StructType([
    T.StructField("rms", T.DoubleType()), T.StructField("Datetime", T.DoubleType()),
    T.StructField("nslc", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("fmin", T.DoubleType()), T.StructField("fmax", T.DoubleType()),
    T.StructField("unit", T.StringType()), T.StructField("window_s", T.IntegerType()),
])


def write_rms_csv(rms: DataFrame, root: str) -> None:
    """Writes ``rms,Datetime`` CSV files, one folder per channel, day, band, unit and window.

    Datetime is epoch seconds with six decimals.  Partitions that are written
    again are replaced; other partitions stay as they are.
    """
    out = rms.select(
        F.col("rms"), (ids.micros("ts").cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(20,6)").cast("string").alias("Datetime"),
        *KEY_COLUMNS)
    (out.repartition(*KEY_COLUMNS).sortWithinPartitions("Datetime")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("header", True).partitionBy(*KEY_COLUMNS).csv(root))


def read_rms_csv(spark: SparkSession, root: str) -> DataFrame:
    """Reads exports written by :func:`write_rms_csv`; keys come from the folder names."""
    return spark.read.schema(EXPORT_SCHEMA).option("header", True).csv(root)


STORE_SCHEMA = T.StructType([
    T.StructField("unit", T.StringType()), T.StructField("fmin", T.DoubleType()),
    T.StructField("fmax", T.DoubleType()), T.StructField("window_s", T.IntegerType()),
    T.StructField("ts", T.TimestampType()), T.StructField("rms", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("day", T.DateType()), T.StructField("nslc", T.StringType()),
    T.StructField("band_key", T.StringType()),
])
STORE_PARTITIONS = ["day", "nslc", "band_key"]


RUN_KEYS = ["unit", "fmin", "fmax", "window_s"]


def write_rms_store(rms: DataFrame, root: str, runs: DataFrame | None = None) -> None:
    """Parquet RMS store partitioned by day, channel and band key (``2.0_6.0Hz``).

    A run is a channel-day with a unit, an exact band and a window.  The runs
    in ``rms`` replace the same ones in the store; other units, bands and
    windows stay, whether they share a partition or not.  Stored rows of
    unknown unit (imported exports) give way to any run of their band.
    ``runs`` names what was computed, so that a run without rows clears what
    the store held; a partition left empty keeps one row without a time, which
    readers never see.
    """
    spark = rms.sparkSession
    cols = [f.name for f in STORE_SCHEMA.fields]
    keyed = lambda df: df if "band_key" in df.columns else df.withColumn("band_key", ids.band_key("fmin", "fmax"))
    held = tables.read_if_present(spark, root, STORE_SCHEMA)
    if held is None:
        new = keyed(rms).select(*cols)
    else:
        new = stored(keyed(rms).select(*cols), "rms-new")
        replaced = new.select(*STORE_PARTITIONS, *RUN_KEYS).distinct()
        if runs is not None:
            replaced = replaced.unionByName(keyed(runs.select("nslc", "day", *RUN_KEYS).distinct())
                                            .select(*STORE_PARTITIONS, *RUN_KEYS)).distinct()
        replaced = stored(replaced, "rms-runs")
        touched = replaced.select(*STORE_PARTITIONS).distinct()
        others = (small_join(tables.on_days(held.where("ts is not null"), touched), touched, STORE_PARTITIONS, "left_semi").select(*cols)
                  .alias("held"))
        match = " AND ".join([*(f"held.{c} = run.{c}" for c in STORE_PARTITIONS),
                              "(held.unit IS NULL OR " + " AND ".join(f"held.{c} <=> run.{c}" for c in RUN_KEYS) + ")"])
        kept = stored(others.join(replaced.alias("run"), F.expr(match), "left_anti").select(*cols), "rms-kept")
        new = new.unionByName(kept)
        empty = touched.join(new.select(*STORE_PARTITIONS).distinct(), STORE_PARTITIONS, "left_anti")
        new = new.unionByName(empty, allowMissingColumns=True)
    (new.select(*cols).repartition(*STORE_PARTITIONS).sortWithinPartitions("ts")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*STORE_PARTITIONS).parquet(root))


def read_rms_store(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(root).where("ts is not null")


def store_rows_from_exports(rms_csv: DataFrame, unit: str | None = None, window_s: int | None = None) -> DataFrame:
    """Stored CSV exports as RMS store rows: one row per file and time, band as written in the path.

    Exact repeats inside a file collapse to one row (the larger value, NULL last).
    """
    rows = rms_rows(rms_csv).withColumn("band_key", F.regexp_extract(ids.file_name("path"), r"_([^_]+_[^_]+Hz)\.csv$", 1))
    best = rows.groupBy("nslc", "day", "band_key", "fmin", "fmax", "ts").agg(
        F.max("rms").alias("rms"))
    return best.select(F.lit(unit).cast("string").alias("unit"), "fmin", "fmax",
                       F.lit(window_s).cast("int").alias("window_s"), "ts", "rms",
                       F.lit(None).cast("bigint").alias("n"), "day", "nslc", "band_key")
