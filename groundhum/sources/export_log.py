"""The log of RMS export runs: which unit, exact band and window a stored file has.

Paths of RMS exports name the day, channel and a rounded band only.  A file that
was written again has several entries in the log; the latest one describes what
the file holds now.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundhum.session import small_join
from groundhum.sources import rms_store

UNITS = ("DISP", "VEL", "ACC")


def latest_runs(log: DataFrame) -> DataFrame:
    """One row per file: the run with the latest ``exported_ts``, then the highest ``export_id``."""
    run = F.struct("unit", "fmin", "fmax", "window_s", "exported_ts")
    last = log.groupBy("path").agg(F.max_by(run, F.struct("exported_ts", "export_id")).alias("_run"))
    return last.select("path", "_run.*")


def export_rows(tables: list[DataFrame], log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of RMS export tables with the unit, band and window of their file, and the files left out.

    A file is left out, with a reason, when the log does not know it or gives
    it an unknown unit.  The log has one row per file, a small part of the rows,
    and is broadcast while its size allows.
    """
    stored = reduce(DataFrame.unionByName, [t.select("path", "rms", "datetime") for t in tables])
    rows = rms_store.rms_rows(stored).drop("fmin", "fmax", "datetime")
    joined = small_join(rows, latest_runs(log), "path", "left")
    known = F.coalesce(F.col("unit").isin(*UNITS), F.lit(False))
    reason = F.when(F.col("exported_ts").isNull(), F.lit("not in the export log")).otherwise(F.lit("unknown unit"))
    refused = joined.where(~known).groupBy("path", "nslc", "day", "unit").agg(
        F.count("*").alias("n_rows"), F.first(reason).alias("reason"))
    return joined.where(known), refused
