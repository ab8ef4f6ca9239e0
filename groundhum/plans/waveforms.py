"""Jobs over raw waveform records: ingest, store, index, samples and their summaries.

Records are read once per job with only the columns it needs.  Sample-level
results explode record arrays on the executors; groupings are per channel-day
or per (channel, time), never per channel over all time, except where a
bounded sketch or a two-level selection keeps the group small.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundhum.operators import daily, gaps, samples
from groundhum.operators import quantiles
from groundhum import sql
from groundhum.session import scratch_path
from groundhum.sources import records as rec
from groundhum.sources import tables, waveform_store

INGEST_COLUMNS = ["file_name", "byte_offset", "nslc", "day", "unit", "source", "start_ts", "sampling_rate", "n",
                  "samples"]


def ingest(records: DataFrame, store: str, quarantine: str) -> None:
    """Validates records, stores each distinct valid record as a block and quarantines the rest."""
    waveform_store.write(rec.blocks(records, distinct=False), store)
    waveform_store.write_quarantine(rec.quarantine(records), quarantine)


def ingest_archive_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stores valid records as COUNTS blocks (and quarantines invalid ones); returns the stored blocks."""
    out = out or scratch_path(spark, "ingest")
    store, bad = os.path.join(out, "blocks"), os.path.join(out, "quarantine")
    ingest(tables.table(spark, root, "records"), store, bad)
    return waveform_store.read(spark, store).select(*INGEST_COLUMNS)


def quarantined_records(spark: SparkSession, root: str) -> DataFrame:
    """Invalid records with the reason they were refused."""
    return rec.quarantine(tables.table(spark, root, "records"))


def write_waveform_store(spark: SparkSession, root: str, selector: str = "*.*.*.*", first_day=None,
                         last_day=None, unit: str = "COUNTS", out: str | None = None) -> DataFrame:
    """Writes the validated blocks and reads the selected channels, unit and days back."""
    out = out or scratch_path(spark, "waveforms")
    waveform_store.write(rec.blocks(tables.table(spark, root, "records"), distinct=False), out)
    back = waveform_store.read(spark, out, selector, first_day, last_day, unit)
    return back.select("file_name", "byte_offset", "nslc", "day", "unit", "start_ts", "sampling_rate", "n",
                       "samples")


def trace_index(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, day and rate: first and last sample time, samples, records and sources."""
    facts = rec.record_facts(tables.table(spark, root, "records"))
    return facts.groupBy("nslc", "day", "sampling_rate").agg(
        F.timestamp_micros(F.min("first_us")).alias("first_ts"),
        F.timestamp_micros(F.max("last_us")).alias("last_ts"),
        F.sum("n_samples").cast("bigint").alias("n_samples"),
        F.count("*").alias("n_records"),
        F.size(F.collect_set("source")).cast("int").alias("n_sources"))


def prefer_source(spark: SparkSession, root: str) -> DataFrame:
    """Archive records of each channel-day, or its fallback records where the archive has none."""
    slim = rec.record_facts(tables.table(spark, root, "records")).select(
        "file_name", "byte_offset", "nslc", "day", "source", "start_ts", "sampling_rate", "n")
    has_archive = slim.groupBy("nslc", "day").agg(
        F.max((F.col("source") == "archive").cast("int")).alias("_has_archive"))
    joined = slim.join(has_archive, ["nslc", "day"])
    keep = F.when(F.col("_has_archive") == 1, F.col("source") == "archive").otherwise(F.col("source") != "archive")
    return joined.where(keep).select("file_name", "byte_offset", "nslc", "day", "source", "start_ts",
                                     "sampling_rate", "n")


def unique_samples(spark: SparkSession, root: str) -> DataFrame:
    return samples.unique_samples(tables.table(spark, root, "records"))


def slice_days(spark: SparkSession, root: str, halo_s: int = 1800) -> DataFrame:
    """Samples of each channel-day window, halos included (halo samples belong to two days)."""
    sliced = samples.slice_days(unique_samples(spark, root), halo_s)
    return sliced.select("nslc", "day", "ts", "sampling_rate", "value")


def trim_series(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Samples with start <= ts <= end, both ends included, nothing padded.

    Without a range, the UTC day of the latest record start is taken, its
    closing midnight included.
    """
    if start is None or end is None:
        day = tables.table(spark, root, "records").agg(F.to_date(F.max("start_ts"))).first()[0]
        start = start or f"{day.isoformat()} 00:00:00"
        end = end or f"{(day + dt.timedelta(days=1)).isoformat()} 00:00:00"
    first, last = (dt.datetime.fromisoformat(str(t)).date() for t in (start, end))
    near = rec.near_days(tables.table(spark, root, "records"), first, last)
    # the limit on days is applied before records are shuffled
    touched = samples.unique_samples(near).where(F.col("day").between(F.lit(first), F.lit(last)))
    return samples.trim(touched, start, end).select("nslc", "ts", "sampling_rate", "value")


def decimate_preview(spark: SparkSession, root: str) -> DataFrame:
    """Every 4th sample at 100 Hz or more, every 2nd at 50 Hz or more, per channel-day and rate run.

    Records stay packed until their samples are thinned; the same result as
    :func:`groundhum.operators.samples.decimate` over :func:`unique_samples`.
    """
    records = tables.table(spark, root, "records")
    blocks = daily.window_blocks(records, 0)
    out = daily.run_per_day(blocks, blocks.select("nslc", "day").distinct(), daily.thinned_day, daily.COUNTS_SCHEMA)
    return daily.unpack(out, ["nslc", "day", "sampling_rate"]).select("nslc", "day", "ts", "sampling_rate", "value")


def counts_per_day(spark: SparkSession, root: str, kernel, schema: str, **params) -> DataFrame:
    """Result of ``kernel`` for each record day: one shuffle of record blocks, NumPy inside."""
    records = tables.table(spark, root, "records")
    work = rec.valid_records(records).select("nslc", "day").distinct().withColumn("params", F.lit(json.dumps(params)))
    return daily.run_per_day(daily.window_blocks(records, None), work, kernel, schema)


def fill_gaps(spark: SparkSession, root: str, max_gap_s: float | None = None) -> DataFrame:
    """Regular series per channel, record day and rate with gaps filled on straight lines.

    Samples become rows only after filling, so none are sorted or shuffled; the
    same result as :func:`groundhum.operators.gaps.fill_gaps`.
    """
    filled = counts_per_day(spark, root, daily.filled_day, daily.FILLED_SCHEMA, max_gap_s=max_gap_s)
    return daily.unpack(filled, ["nslc", "day", "sampling_rate"], "filled").select(
        "nslc", "day", "sampling_rate", "ts", "value", "filled")


def sample_times(spark: SparkSession, root: str) -> DataFrame:
    """One row per record sample with its time and epoch seconds."""
    return samples.sample_times(rec.blocks(tables.table(spark, root, "records")))


def peak_amplitude(spark: SparkSession, root: str) -> DataFrame:
    """Largest absolute sample per channel-day, in counts and times 1e9."""
    return samples.peak_amplitude(unique_samples(spark, root))


def demean_taper(spark: SparkSession, root: str, fraction: float = 0.05) -> DataFrame:
    """Each filled channel-day series minus its mean, tapered over ``fraction`` of its length.

    The same result as :func:`groundhum.operators.gaps.demean_taper` over filled rows.
    """
    tapered = counts_per_day(spark, root, daily.tapered_day, daily.COUNTS_SCHEMA, fraction=fraction)
    return daily.unpack(tapered, ["nslc", "day"]).select("nslc", "day", "ts", "value")


def data_availability(spark: SparkSession, root: str) -> DataFrame:
    """Covered share of each channel-day, number of inner gaps and the longest one."""
    return samples.availability_from_records(tables.table(spark, root, "records"))


def waveform_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Display bound per channel: min(max(2.5 * q98(|x|), 10), 200), q98 exact."""
    uniq = unique_samples(spark, root).select("nslc", F.abs("value").alias("v"))
    q = quantiles.exact_quantile(uniq, ["nslc"], "v", 0.98)
    return q.select("nslc", F.least(F.greatest(F.lit(2.5) * F.col("q"), F.lit(10.0)), F.lit(200.0)).alias("bound"))


def approx_waveform_ranges(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Display bound per channel from an approximate q98 (rank error below 1 / accuracy)."""
    uniq = unique_samples(spark, root).select("nslc", F.abs("value").alias("v"))
    agg = uniq.groupBy("nslc").agg(F.percentile_approx("v", 0.98, accuracy).alias("_q"), F.count("*").alias("n"))
    return agg.select("nslc", F.least(F.greatest(F.lit(2.5) * F.col("_q"), F.lit(10.0)), F.lit(200.0)).alias("bound"),
                      "n")


def rolling_rms(spark: SparkSession, root: str, window_s: float = 600) -> DataFrame:
    """Centred moving RMS of each filled channel-day series of counts, every half window.

    Runs per channel-day on record blocks (one shuffle of blocks, NumPy
    inside), so only the RMS rows leave the task; the same result as
    :func:`groundhum.operators.gaps.rolling_rms` over :func:`fill_gaps`.
    """
    out = counts_per_day(spark, root, daily.counts_rms_day, daily.COUNTS_RMS_SCHEMA, window_s=window_s)
    return daily.with_ts(out).select("nslc", "day", "ts", "rms", "n")


def rolling_rms_rows(spark: SparkSession, root: str, window_s: float = 600) -> DataFrame:
    """:func:`rolling_rms` computed entirely in Spark SQL over the filled sample rows."""
    filled = gaps.fill_gaps(gaps.record_samples(tables.table(spark, root, "records")))
    return gaps.rolling_rms(filled, window_s).select("nslc", "day", "ts", "rms", "n")


def record_days(spark: SparkSession, root: str) -> DataFrame:
    return rec.valid_records(tables.table(spark, root, "records")).select("nslc", "day").distinct()


# Reference SQL (DuckDB) restating the jobs above, for tests -------------------

TRACE_INDEX_SQL = "WITH " + sql.VALID_RECORDS + """
SELECT nslc, day, sampling_rate, make_timestamp(min(first_us)) AS first_ts, make_timestamp(max(last_us)) AS last_ts,
       sum(len(samples)) AS n_samples, count(*) AS n_records, CAST(count(DISTINCT source) AS INTEGER) AS n_sources
FROM valid GROUP BY nslc, day, sampling_rate
"""

PREFERRED_SOURCE_SQL = "WITH " + sql.VALID_RECORDS + """
SELECT file_name, byte_offset, nslc, day, source, start_ts, sampling_rate, n
FROM valid v
WHERE source = 'archive'
   OR NOT EXISTS (SELECT 1 FROM valid a WHERE a.nslc = v.nslc AND a.day = v.day AND a.source = 'archive')
"""

DAILY_PEAK_SQL = "WITH " + sql.UNIQUE_SAMPLES + """
SELECT nslc, CAST(make_timestamp(ts_us) AS DATE) AS day, max(abs(value)) AS peak, max(abs(value)) * 1e9 AS peak_scaled,
       count(*) AS n
FROM uniq GROUP BY ALL
"""

DAY_COVERAGE_SQL = "WITH " + sql.UNIQUE_SAMPLES + """,
intervals AS (
    SELECT nslc, CAST(make_timestamp(ts_us) AS DATE) AS day, CAST(ts_us AS DOUBLE) AS s,
           ts_us + 1e6 / sampling_rate AS e
    FROM uniq
),
marked AS (
    SELECT *, max(e) OVER (PARTITION BY nslc, day ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              AS prev_end,
           CAST(epoch_us(CAST(day AS TIMESTAMP)) AS DOUBLE) + 86400e6 AS day_end
    FROM intervals
)
SELECT nslc, day,
       sum(greatest(least(e, day_end) - greatest(s, coalesce(prev_end, s)), 0)) / 1e6 AS covered_s,
       sum(greatest(least(e, day_end) - greatest(s, coalesce(prev_end, s)), 0)) / 1e6 / 86400 AS fraction,
       CAST(count(*) FILTER (WHERE prev_end IS NOT NULL AND s > prev_end) AS INTEGER) AS n_gaps,
       coalesce(max(s - prev_end) FILTER (WHERE prev_end IS NOT NULL AND s > prev_end) / 1e6, 0) AS longest_gap_s
FROM marked GROUP BY nslc, day
"""

DISPLAY_BOUND_SQL = "WITH " + sql.UNIQUE_SAMPLES + """
SELECT nslc, least(greatest(2.5 * quantile_cont(abs(value), 0.98), 10.0), 200.0) AS bound FROM uniq GROUP BY nslc
"""

HALO_DAYS_SQL = "WITH " + sql.UNIQUE_SAMPLES + """,
days AS (
    SELECT nslc, ts_us, value, sampling_rate,
           unnest(generate_series(CAST(make_timestamp(ts_us - CAST((86400 + 1800) * 1e6 AS BIGINT)) AS DATE) + 1,
                                  CAST(make_timestamp(ts_us + CAST(1800 * 1e6 AS BIGINT)) AS DATE),
                                  INTERVAL 1 DAY)) AS d
    FROM uniq
)
SELECT nslc, CAST(d AS DATE) AS day, make_timestamp(ts_us) AS ts, sampling_rate, value FROM days
"""

LATEST_DAY_SAMPLES_SQL = "WITH " + sql.UNIQUE_SAMPLES + """,
latest AS (SELECT CAST(max(timezone('UTC', start_ts)) AS DATE) AS d FROM records)
SELECT nslc, make_timestamp(ts_us) AS ts, sampling_rate, value FROM uniq, latest
WHERE make_timestamp(ts_us) BETWEEN CAST(latest.d AS TIMESTAMP) AND CAST(latest.d AS TIMESTAMP) + INTERVAL 1 DAY
"""

RECORD_SAMPLES_SQL = "WITH " + sql.VALID_RECORDS + """,
one AS (
    SELECT file_name, byte_offset, nslc, first_us, sampling_rate,
           unnest(generate_series(0, len(samples) - 1)) AS i, unnest(samples) AS v
    FROM valid
)
SELECT file_name, byte_offset, CAST(i AS INTEGER) AS i, nslc,
       make_timestamp(first_us + CAST(floor(i * 1e6 / sampling_rate + 0.5) AS BIGINT)) AS ts,
       (first_us + CAST(floor(i * 1e6 / sampling_rate + 0.5) AS BIGINT)) / 1e6 AS epoch_s, CAST(v AS DOUBLE) AS value
FROM one
"""

DECIMATED_SQL = "WITH " + sql.UNIQUE_SAMPLES + """,
daily AS (
    SELECT nslc, CAST(make_timestamp(ts_us) AS DATE) AS day, ts_us, sampling_rate, value,
           CASE WHEN lag(sampling_rate) OVER w IS NULL OR lag(sampling_rate) OVER w <> sampling_rate THEN 1 ELSE 0 END
               AS new_run
    FROM uniq WINDOW w AS (PARTITION BY nslc, CAST(make_timestamp(ts_us) AS DATE) ORDER BY ts_us)
),
runs AS (
    SELECT *, sum(new_run) OVER (PARTITION BY nslc, day ORDER BY ts_us ROWS UNBOUNDED PRECEDING) AS run FROM daily
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY nslc, day, run ORDER BY ts_us) - 1 AS k,
           CASE WHEN sampling_rate >= 100 THEN 4 WHEN sampling_rate >= 50 THEN 2 ELSE 1 END AS factor
    FROM runs
)
SELECT nslc, day, make_timestamp(ts_us) AS ts, sampling_rate / factor AS sampling_rate, value
FROM numbered WHERE k % factor = 0
"""

STORED_BLOCKS_SQL = "WITH " + sql.VALID_RECORDS + """
SELECT file_name, byte_offset, nslc, day, 'COUNTS' AS unit, source, start_ts, sampling_rate, n,
       list_transform(samples, lambda x: CAST(x AS DOUBLE)) AS samples
FROM valid
"""
