"""Monitoring audits over raw records: latency, quality, overlaps, response coverage.

Record-level facts (latency, validity, repeats) are grouped per channel-day
straight from the record table.  Sample-level facts (times given twice) only
look at the records that actually overlap another record: overlap is found
first on record time spans.  Their samples stay packed and are compared hour
by hour within a channel-day.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundhum.functions import ids
from groundhum.operators import kernels as K
from groundhum.sources import records as rec

LATE_S = 3600  # records arriving more than an hour after their last sample count as late


def arrival_latency(records: DataFrame, late_s: float = LATE_S) -> DataFrame:
    """Per channel-day: record count, median, 95th percentile and largest lag, and late records."""
    valid = rec.record_facts(records)
    lag = (ids.micros("received_ts") - F.col("last_us")).cast("double") / F.lit(1e6)
    return valid.select("nslc", "day", lag.alias("lag_s")).groupBy("nslc", "day").agg(
        F.count("*").alias("n_records"),
        F.percentile("lag_s", F.lit(0.5)).alias("p50_s"),
        F.percentile("lag_s", F.lit(0.95)).alias("p95_s"),
        F.max("lag_s").alias("max_s"),
        F.count_if(F.col("lag_s") > F.lit(float(late_s))).alias("n_late"))


SHARED_TIMES = "nslc string, day_number int, n_dup_ts long, n_conflict_ts long"


def shared_times(records: pd.DataFrame) -> pd.DataFrame:
    """Sample times that several records of one channel and UTC day give, with one value or with differing ones.

    A time counts for the earliest day on which one of its records begins.
    Only one hour's samples are laid out at a time.
    """
    hour = 3_600 * ids.US_PER_S
    first, last = records["first_us"].to_numpy(), records["last_us"].to_numpy()
    days = records["day_number"].to_numpy()
    named = records["file_name"].notna() & records["byte_offset"].notna()
    numbers = np.where(named, records.groupby(["file_name", "byte_offset"], dropna=False).ngroup(), -1)
    found = []
    midnight = int(records["midnight_us"].iloc[0])
    for low in range(midnight, midnight + 24 * hour, hour):
        parts = []
        for i in np.flatnonzero((first < low + hour) & (last >= low)):
            samples = np.asarray(records["samples"].iloc[i], dtype=np.float64)
            times = first[i] + K.sample_offsets_us(samples.size, records["sampling_rate"].iloc[i])
            a, b = np.searchsorted(times, [low, low + hour])
            parts.append((times[a:b], samples[a:b], np.full(b - a, numbers[i]), np.full(b - a, days[i])))
        if len(parts) < 2:
            continue
        times, values, number, day = map(np.concatenate, zip(*parts))
        if not times.size:
            continue
        order = np.argsort(times, kind="stable")
        times, values, number, day = times[order], values[order], number[order], day[order]
        at = np.flatnonzero(np.concatenate(([True], times[1:] != times[:-1])))
        several = (np.minimum.reduceat(np.where(number < 0, len(records), number), at) < np.maximum.reduceat(number, at))
        lowest, highest = np.fmin.reduceat(values, at), np.fmax.reduceat(values, at)  # missing values do not count
        found.append(pd.DataFrame({"day_number": np.minimum.reduceat(day, at)[several],
                                   "n_dup_ts": (lowest == highest)[several].astype(np.int64),
                                   "n_conflict_ts": (lowest < highest)[several].astype(np.int64)}
                                  ).groupby("day_number", as_index=False).sum())
    out = pd.concat(found) if found else pd.DataFrame(columns=["day_number", "n_dup_ts", "n_conflict_ts"])
    return out.assign(nslc=records["nslc"].iloc[0])[["nslc", "day_number", "n_dup_ts", "n_conflict_ts"]]


def record_quality_audit(records: DataFrame) -> DataFrame:
    """Per channel-day: rows, repeats, invalid, all-zero, duplicated and conflicting sample times."""
    keyed = rec.with_keys(records).withColumn("_reason", rec.invalid_reason())
    per_row = keyed.groupBy("nslc", "day").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("file_name", "byte_offset").alias("_distinct"))
    flags = keyed.select("nslc", "day", "file_name", "byte_offset", F.col("_reason").isNotNull().alias("_bad"),
                         (F.col("_reason").isNull()
                          & F.coalesce(F.forall("samples", lambda x: x == 0), F.lit(False))).alias("_zero"))
    per_record = flags.dropDuplicates(["file_name", "byte_offset"]).groupBy("nslc", "day").agg(
        F.count_if("_bad").alias("n_invalid"), F.count_if("_zero").alias("n_zero"))
    # repeated deliveries overlap their copies; distinct counts below treat them as one record
    valid = keyed.where(F.col("_reason").isNull()).drop("_reason")
    shared = rec.sweep_days(valid).where("overlaps").select(
        "nslc", "on_day", F.unix_date("day").alias("day_number"), ids.day_start_us("on_day").alias("midnight_us"),
        "file_name", "byte_offset", "first_us", "last_us", "sampling_rate", "samples")
    multi = (shared.groupBy("nslc", "on_day").applyInPandas(shared_times, SHARED_TIMES)
             .groupBy("nslc", F.date_from_unix_date("day_number").alias("day"))
             .agg(F.sum("n_dup_ts").alias("n_dup_ts"), F.sum("n_conflict_ts").alias("n_conflict_ts")))
    out = (per_row.join(per_record, ["nslc", "day"], "left").join(multi, ["nslc", "day"], "left"))
    return out.select(
        "nslc", "day", "n_rows", (F.col("n_rows") - F.col("_distinct")).alias("n_repeats"),
        F.coalesce("n_invalid", F.lit(0)).cast("bigint").alias("n_invalid"),
        F.coalesce("n_zero", F.lit(0)).cast("bigint").alias("n_zero"),
        F.coalesce("n_dup_ts", F.lit(0)).cast("bigint").alias("n_dup_ts"),
        F.coalesce("n_conflict_ts", F.lit(0)).cast("bigint").alias("n_conflict_ts"))


def epoch_change_days(days: DataFrame, responses: DataFrame) -> DataFrame:
    """Channel-days inside which a site epoch starts or ends (strictly after midnight)."""
    site = responses.where(F.col("source") == "site").select(ids.nslc().alias("nslc"), "valid_from", "valid_to")
    edges = site.select("nslc", F.explode(F.array("valid_from", "valid_to")).alias("edge")).where(
        F.col("edge").isNotNull())
    inside = edges.where(F.col("edge") != F.to_timestamp(F.to_date("edge"))).select(
        "nslc", F.to_date("edge").alias("day")).distinct()
    return days.join(inside, ["nslc", "day"], "left_semi")


def response_coverage(catalog: DataFrame, records: DataFrame, responses: DataFrame,
                      resolved: DataFrame) -> DataFrame:
    """Per channel: data and response presence, days without a response, epoch changes, source ratio."""
    valid_days = rec.valid_records(records).select("nslc", "day").distinct()
    channels = (catalog.select(ids.nslc().alias("nslc"))
                .unionByName(valid_days.select("nslc")).distinct())
    with_resp = responses.select(ids.nslc().alias("nslc")).distinct().withColumn("has_response", F.lit(True))
    with_data = valid_days.select("nslc").distinct().withColumn("has_data", F.lit(True))
    missing = resolved.where(F.col("status") == "missing").groupBy("nslc").agg(F.count("*").alias("missing_for_days"))
    changes = epoch_change_days(valid_days, responses).groupBy("nslc").agg(F.count("*").alias("epoch_change_days"))
    keyed = responses.select(ids.nslc().alias("nslc"), "source", "valid_from", "sensitivity")
    site = keyed.where(F.col("source") == "site").select("nslc", "valid_from", F.col("sensitivity").alias("_site"))
    centre = keyed.where(F.col("source") == "datacenter").select("nslc", "valid_from", F.col("sensitivity").alias("_dc"))
    ratio = (site.join(centre, ["nslc", "valid_from"])
             .groupBy("nslc").agg(F.max(F.try_divide(F.col("_dc"), F.col("_site"))).alias("sens_ratio")))
    out = (channels.join(with_data, "nslc", "left").join(with_resp, "nslc", "left")
           .join(missing, "nslc", "left").join(changes, "nslc", "left").join(ratio, "nslc", "left"))
    return out.select(
        "nslc", F.coalesce("has_data", F.lit(False)).alias("has_data"),
        F.coalesce("has_response", F.lit(False)).alias("has_response"),
        F.coalesce("missing_for_days", F.lit(0)).cast("bigint").alias("missing_for_days"),
        F.coalesce("epoch_change_days", F.lit(0)).cast("bigint").alias("epoch_change_days"),
        "sens_ratio")
