"""Computing again what was stored before all its waveform had arrived."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundhum.functions import ids
from groundhum.operators import daily
from groundhum.operators.noise_levels import decibels
from groundhum.plans.figures import logged_exports
from groundhum.plans.requests import HALO_S, RUN, requested_runs, uncovered
from groundhum.session import scratch_path, small_join, stored
from groundhum.sources import records as rec
from groundhum.sources import rms_store, tables

FILE = ["path", *RUN]


class Reprocessed(NamedTuple):
    changes: DataFrame  # one row per file computed again
    errors: DataFrame  # channel-days that no response covers; their stored rows stay


def late_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Files with records that arrived after they were written, though their samples lie in the file's day or its halos.

    ``files`` has a row per file with its channel, day, run and ``exported_ts``.
    """
    facts = rec.record_facts(records).select("nslc", "file_name", "byte_offset", "received_ts", "first_us", "last_us")
    first = F.date_add(F.to_date(F.timestamp_micros(F.col("first_us") - (ids.US_PER_DAY + HALO_S * ids.US_PER_S))), 1)
    last = F.to_date(F.timestamp_micros(F.col("last_us") + HALO_S * ids.US_PER_S))
    feeds = facts.select("nslc", "received_ts", F.explode(F.sequence(first, last)).alias("day"))
    late = small_join(feeds, files, ["nslc", "day"]).where("received_ts > exported_ts")
    return late.groupBy(*FILE).agg(F.count("*").alias("n_late"), F.max("received_ts").alias("last_received"))


def reprocess(exports: DataFrame, records: DataFrame, responses: DataFrame, store: str) -> Reprocessed:
    """Computes the channel-days of late files from all records and replaces their rows in the RMS ``store``.

    ``exports`` has the rows of stored files with the run that the log gives them.
    Rows of other files stay, and so do those of files for which nothing can be
    computed.
    """
    files = exports.select(*FILE, "exported_ts").distinct()
    late = stored(late_files(files, records), "late-files")
    resolved, work = requested_runs(late, records, responses)
    near = rec.near_days(records, *work.agg(F.min("day"), F.max("day")).first())
    computed = stored(daily.with_ts(daily.run_per_day(daily.window_blocks(near, HALO_S), work, daily.rms_day, daily.RMS_SCHEMA)),
                      "late-rms")
    rms_store.write_rms_store(computed, store)
    old = small_join(exports.select("path", "ts", "rms"), late.select("path"), "path", "left_semi").distinct().groupBy("path").agg(
        F.median("rms").alias("old_median"))
    new = computed.groupBy(*RUN).agg(F.count("*").alias("n_rms"), F.median("rms").alias("new_median"))
    changes = late.join(old, "path", "left").join(new, RUN, "left").fillna(0, ["n_rms"]).select(
        *FILE, "n_late", "last_received", "old_median", "n_rms", "new_median", decibels("new_median", "old_median").alias("change_db"))
    return Reprocessed(changes, uncovered(resolved))


def _reprocessed(spark: SparkSession, root: str, store: str | None) -> Reprocessed:
    exports = logged_exports(spark, root)[0]
    if store is None:
        store = scratch_path(spark, "rms-store")
        rms_store.write_rms_store(exports.groupBy(*RUN, "ts").agg(F.max("rms").alias("rms")).withColumn(
            "n", F.lit(None).cast("long")), store)
    return reprocess(exports, tables.table(spark, root, "records"), tables.table(spark, root, "responses"), store)


def reprocess_late_days(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Stored RMS files written too early, computed again, with how much each changed.

    Without a ``store``, one is filled from the stored exports first.
    ``unlogged_rms_files`` lists the files whose run is not known.
    """
    return _reprocessed(spark, root, store).changes


def late_day_errors(spark: SparkSession, root: str) -> DataFrame:
    """Channel-days of files written too early that cannot be computed again for want of a response."""
    return _reprocessed(spark, root, None).errors
