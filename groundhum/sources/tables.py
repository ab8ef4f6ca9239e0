"""Loading the input tables of a deployment folder.

A deployment folder holds one Parquet dataset per input table
(``records.parquet``, ``responses.parquet``, ...).  Every job takes the folder
as an argument and reads only the columns and rows it needs; Catalyst pushes
projections and filters into the scans.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("station_list", "responses", "records", "rms_csv", "rms_csv_bands", "rms_exports", "psd_npz", "run_requests")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``root``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def on_days(stored: DataFrame, days: DataFrame) -> DataFrame:
    """The rows of a table partitioned by ``day`` for the dates in ``days``.

    The dates, at most one per day of history, become literals of the scan, so
    the folders of all other days are not even listed as input.
    """
    dates = [r.day for r in days.select("day").distinct().collect()]
    return stored.where(F.col("day").isin(dates))


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None before anything was written there."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None
