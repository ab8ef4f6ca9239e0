"""The waveform store: channel-day blocks as Parquet, partitioned by unit, day and channel.

One folder per ``unit/day/nslc`` mirrors the archive's one file per
channel-day.  Writes use dynamic partition overwrite, so rewriting some
channel-days replaces exactly those folders and leaves every other channel
of the same day alone.  Reads prune folders by unit, day range and channel
pattern before any file is opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groundhum.sources import catalog as cat

BLOCK_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("byte_offset", T.LongType()),
    T.StructField("source", T.StringType()), T.StructField("start_ts", T.TimestampType()),
    T.StructField("sampling_rate", T.DoubleType()), T.StructField("n", T.IntegerType()),
    T.StructField("samples", T.ArrayType(T.DoubleType())),
    T.StructField("unit", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("nslc", T.StringType()),
])
PARTITIONS = ["unit", "day", "nslc"]


def write(blocks: DataFrame, root: str) -> None:
    """Writes blocks; the (unit, day, nslc) folders present in ``blocks`` are replaced.

    Repeated deliveries of a record are dropped inside the write's own
    partitioning, so storing costs one shuffle.
    """
    cols = [f.name for f in BLOCK_SCHEMA.fields]
    parted = blocks.select(*cols).repartition(*PARTITIONS).dropDuplicates([*PARTITIONS, "file_name", "byte_offset"])
    (parted.sortWithinPartitions("start_ts", "file_name", "byte_offset")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITIONS).parquet(root))


def read(spark: SparkSession, root: str, selector: str | None = None, first_day=None, last_day=None,
         unit: str | None = None) -> DataFrame:
    """Blocks of the selected channels, unit and day range; absent days are simply missing."""
    df = spark.read.schema(BLOCK_SCHEMA).parquet(root)
    if unit is not None:
        df = df.where(F.col("unit") == F.lit(unit))
    if first_day is not None:
        df = df.where(F.col("day") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        df = df.where(F.col("day") <= F.lit(last_day).cast("date"))
    return cat.select_nslc(df, selector)


def write_quarantine(bad: DataFrame, root: str) -> None:
    """Writes refused records whole, with their reason, partitioned by UTC day of their start and by channel."""
    channel = F.concat_ws(".", "network", "station", "location", "channel")
    (bad.withColumn("day", F.to_date("start_ts")).withColumn("nslc", channel).repartition("day", "nslc")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "nslc").parquet(root))
