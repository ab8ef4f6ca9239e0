"""Carrying out run requests: each requested channel-day from raw counts to stored RMS and spectra.

Requests overlap.  Their channel-days are put together first, so that each is
read, shuffled and corrected once, for all bands and windows that any request
wants of it, and gives its RMS and its spectra in the same pass.  The ledger then
says for every request what became of each of its channel-days.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundhum.operators import daily, response
from groundhum.plans.catalog import plan_requests
from groundhum.plans.signals import profile_params
from groundhum.session import scratch_path, small_join, stored
from groundhum.sources import psd_store, rms_store, tables
from groundhum.sources import records as rec

HALO_S = 1800  # seconds of data read on each side of a day
RUN = ["nslc", "day", "unit", "fmin", "fmax", "window_s"]


class Outcome(NamedTuple):
    ledger: DataFrame  # one row per request and channel-day
    rejected: DataFrame  # malformed requests, with the reason
    errors: DataFrame  # requested channel-days with data that no response covers


def requested_runs(plan: DataFrame, records: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The requested channel-days that have data, with their response, and one work row for each that can be computed."""
    first, last = plan.agg(F.min("day"), F.max("day")).first()
    present = response.channel_days(rec.valid_records(rec.near_days(records, first, last)))
    runs = plan.groupBy("nslc", "day").agg(
        F.to_json(F.array_sort(F.collect_set(F.struct("unit", "fmin", "fmax", "window_s")))).alias("bands"))
    resolved = stored(response.resolve_response(present.join(runs.select("nslc", "day"), ["nslc", "day"], "left_semi"),
                                                responses), "requested-days")
    work = runs.join(daily.response_work(resolved).where("response is not null"), ["nslc", "day"]).withColumn(
        "params", profile_params("acceleration", HALO_S))
    return resolved, stored(work, "requested-work")


def carry_out(requests: DataFrame, catalog: DataFrame, records: DataFrame, responses: DataFrame, out: str) -> Outcome:
    """Computes what ``requests`` ask for into the stores ``rms`` and ``spectra`` under ``out``.

    Running the same requests again replaces the same channel-days and leaves the
    rest of the stores alone.
    """
    plan, rejected = plan_requests(requests, catalog)
    plan = stored(plan, "run-plan")
    resolved, work = requested_runs(plan, records, responses)
    near = rec.near_days(records, *work.agg(F.min("day"), F.max("day")).first())
    computed = stored(daily.run_per_day(daily.window_blocks(near, HALO_S), work, daily.rms_and_spectra_day, daily.BOTH_SCHEMA),
                      "requested-results")
    rms = daily.with_ts(computed.where("unit is not null").select(*RUN, "ts_us", "rms", "n"))
    spectra = daily.seg_start(computed.where("profile is not null"))
    rms_store.write_rms_store(rms, os.path.join(out, "rms"), plan.select(*RUN).distinct())
    psd_store.write_psd_store(spectra, os.path.join(out, "spectra"))

    levels = rms.groupBy(*RUN).agg(F.count("*").alias("n_rms"), F.median("rms").alias("median_rms"))
    segments = spectra.groupBy("nslc", "day").agg(F.count_distinct("seg_start").alias("n_segments"))
    status = (F.when(F.col("response_status").isNull(), F.lit("no data"))
              .when(F.col("response_status") == "missing", F.lit("no response"))
              .when(F.col("n_rms") == 0, F.lit("no rms")).otherwise(F.lit("done")))
    ledger = (plan.join(resolved.select("nslc", "day", F.col("status").alias("response_status")), ["nslc", "day"], "left")
              .join(levels, RUN, "left").join(segments, ["nslc", "day"], "left").fillna(0, ["n_rms", "n_segments"])
              .select("request_id", "grp", "nslc", "day", "window_s", status.alias("status"), "n_rms", "median_rms", "n_segments"))
    return Outcome(ledger, rejected, uncovered(resolved))


def uncovered(resolved: DataFrame) -> DataFrame:
    return resolved.where("status = 'missing'").select("nslc", "day",
                                                       F.lit("no response covers the channel-day").alias("error"))


def run_requested_days(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Carries out every submitted request and returns what became of each channel-day.

    ``rejected_run_requests`` lists the malformed requests, ``requested_day_errors``
    the channel-days without a response.
    """
    inputs = (tables.table(spark, root, name) for name in ("run_requests", "station_list", "records", "responses"))
    return carry_out(*inputs, out or scratch_path(spark, "requested-runs")).ledger


def requested_day_errors(spark: SparkSession, root: str) -> DataFrame:
    """Requested channel-days with data that no instrument response covers."""
    plan, _ = plan_requests(tables.table(spark, root, "run_requests"), tables.table(spark, root, "station_list"))
    resolved, _ = requested_runs(stored(plan, "run-plan"), tables.table(spark, root, "records"),
                                 tables.table(spark, root, "responses"))
    return uncovered(resolved)
