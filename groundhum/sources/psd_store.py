"""The spectra store: one row per segment of a channel-day, dB per period bin.

``db[k]`` belongs to period bin ``first_bin + k`` on the grid
``period_min * 2^(0.0125 j)``.  Settings (segment length, overlap and period
limits) are stored on every row, so files made with other settings can be
recognised and left out when days are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groundhum.functions import ids
from groundhum.sources import catalog as cat

BIN_STEP_OCTAVE = 0.0125
SETTINGS = ["ppsd_length", "overlap", "period_min", "period_max"]


def psd_rows(psd_npz: DataFrame) -> DataFrame:
    """Stored segments with ``nslc``, ``day``, ``profile`` and ``step_s``."""
    return psd_npz.select(
        "*", *ids.psd_path_keys("path"),
        F.when(F.col("ppsd_length") == 86400.0, F.lit("long")).otherwise(F.lit("short")).alias("profile"),
        (F.col("ppsd_length") * (F.lit(1.0) - F.col("overlap"))).alias("step_s"))


def select_rows(rows: DataFrame, first_day=None, last_day=None, selector: str | None = None) -> DataFrame:
    if first_day is not None:
        rows = rows.where(F.col("day") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        rows = rows.where(F.col("day") <= F.lit(last_day).cast("date"))
    return cat.select_nslc(rows, selector)


def bin_period(period_min="period_min", bin_col="bin") -> F.Column:
    return F.col(period_min) * F.pow(F.lit(2.0), F.lit(BIN_STEP_OCTAVE) * F.col(bin_col))


def long_form(rows: DataFrame, keep_nan: bool = True) -> DataFrame:
    """One row per segment and element; NaN elements become NULL (or are dropped)."""
    exploded = rows.select("*", F.posexplode("db").alias("_k", "_db")).drop("db")
    out = (exploded.withColumn("bin", (F.col("first_bin") + F.col("_k")).cast("int"))
           .withColumn("db", F.when(F.isnan("_db"), F.lit(None)).otherwise(F.col("_db").cast("double")))
           .withColumn("period_s", bin_period())
           .withColumn("freq_hz", F.lit(1.0) / F.col("period_s"))
           .drop("_k", "_db"))
    if not keep_nan:
        out = out.where(F.col("db").isNotNull())
    return out


def split_by_settings(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of files whose settings equal their channel's earliest day, and the rejected files.

    Settings are compared per file, a table of one row per channel-day, so
    the check costs no shuffle of spectra.
    """
    files = rows.select("path", "nslc", "day", *SETTINGS).distinct()
    reference = files.groupBy("nslc").agg(
        F.min_by(F.struct(*SETTINGS), F.struct("day", "path")).alias("_ref"))
    checked = files.join(reference, "nslc").withColumn("_ok", F.struct(*SETTINGS) == F.col("_ref"))
    rejected = checked.where(~F.col("_ok")).select(
        "path", "nslc", "day", *SETTINGS,
        F.lit("settings differ from the channel's earliest day").alias("reason"))
    accepted_files = checked.where(F.col("_ok")).select("path")
    return rows.join(accepted_files, "path", "left_semi"), rejected


def merge_days(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Union of daily spectra per channel with covered segments dropped.

    The reference setting of a channel is that of its earliest day; files with
    other settings are returned separately as rejected.  Segments are grouped
    by ``slot = floor(epoch seconds / step)``; the earliest day, then the
    earliest start, wins.  Returns ``(merged, rejected)``.
    """
    kept, rejected = split_by_settings(rows)
    slot = F.floor(ids.epoch_seconds("seg_start") / F.col("step_s")).cast("bigint")
    best = kept.withColumn("slot", slot).groupBy("nslc", "slot").agg(
        F.min_by(F.struct("day", "seg_start", "first_bin", "db", "path", "sampling_rate", *SETTINGS, "step_s"),
                 F.struct("day", "seg_start")).alias("_p"))
    merged = best.select("nslc", "_p.*")
    return merged, rejected


STORE_SCHEMA = T.StructType([
    T.StructField("profile", T.StringType()), T.StructField("sampling_rate", T.DoubleType()),
    T.StructField("seg_start", T.TimestampType()), T.StructField("bin", T.IntegerType()),
    T.StructField("period_s", T.DoubleType()), T.StructField("db", T.DoubleType()),
    T.StructField("n_lines", T.IntegerType()),
    T.StructField("day", T.DateType()), T.StructField("nslc", T.StringType()),
])


def write_psd_store(psd: DataFrame, root: str) -> None:
    """Parquet spectra store partitioned by day and channel; reruns replace those partitions only."""
    cols = [f.name for f in STORE_SCHEMA.fields]
    (psd.select(*cols).repartition("day", "nslc").sortWithinPartitions("seg_start", "bin")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "nslc").parquet(root))


def read_psd_store(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(root)
