"""Monitoring jobs: arrival latency, record quality, response coverage and a channel-day overview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundhum import sql
from groundhum.functions import ids
from groundhum.operators import audits, samples
from groundhum.plans import signals
from groundhum.sources import tables


def arrival_latency(spark: SparkSession, root: str) -> DataFrame:
    """How late records arrive after their last sample, per channel-day."""
    return audits.arrival_latency(tables.table(spark, root, "records"))


def record_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Repeated, invalid, all-zero and overlapping records per channel-day."""
    return audits.record_quality_audit(tables.table(spark, root, "records"))


def response_coverage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Channels lacking a response, changing response within a day, or with disagreeing sources."""
    return audits.response_coverage(tables.table(spark, root, "station_list"), tables.table(spark, root, "records"),
                                    tables.table(spark, root, "responses"), signals.resolved_days(spark, root))


def channel_day_overview(spark: SparkSession, root: str) -> DataFrame:
    """Availability, peak, response status and stored products of every channel-day with data."""
    uniq = samples.unique_samples(tables.table(spark, root, "records"))
    avail = samples.availability_from_records(tables.table(spark, root, "records")).select("nslc", "day", "fraction")
    peak = samples.peak_amplitude(uniq).select("nslc", "day", "peak")
    status = signals.resolved_days(spark, root).select("nslc", "day", F.col("status").alias("response_status"))
    rms_files = (tables.table(spark, root, "rms_csv").select("path").distinct()
                 .select(*ids.rms_path_keys("path")).select("nslc", "day").distinct()
                 .withColumn("has_rms", F.lit(True)))
    psd_files = (tables.table(spark, root, "psd_npz").select("path").distinct()
                 .select(*ids.psd_path_keys("path")).distinct().withColumn("has_psd", F.lit(True)))
    out = (status.join(avail, ["nslc", "day"], "left").join(peak, ["nslc", "day"], "left")
           .join(rms_files, ["nslc", "day"], "left").join(psd_files, ["nslc", "day"], "left"))
    return out.select("nslc", "day", "fraction", "peak", "response_status",
                      F.coalesce("has_rms", F.lit(False)).alias("has_rms"),
                      F.coalesce("has_psd", F.lit(False)).alias("has_psd"))


# Reference SQL (DuckDB) restating the jobs above, for tests -------------------

ARRIVAL_LAG_SQL = "WITH " + sql.VALID_RECORDS + """,
lags AS (SELECT nslc, day, (epoch_us(received_ts) - last_us) / 1e6 AS lag_s FROM valid)
SELECT nslc, day, count(*) AS n_records, quantile_cont(lag_s, 0.5) AS p50_s, quantile_cont(lag_s, 0.95) AS p95_s,
       max(lag_s) AS max_s, count(*) FILTER (WHERE lag_s > 3600) AS n_late
FROM lags GROUP BY nslc, day
"""

RECORD_QUALITY_SQL = """
WITH keyed AS (
    SELECT *, network || '.' || station || '.' || location || '.' || channel AS nslc,
           CAST(timezone('UTC', start_ts) AS DATE) AS day,
           file_name || '@' || CAST(byte_offset AS VARCHAR) AS rec,
           (samples IS NULL OR len(samples) = 0 OR len(samples) <> n OR sampling_rate IS NULL OR sampling_rate <= 0
            OR quality IS NULL OR quality NOT IN ('D', 'R', 'Q', 'M')) AS invalid
    FROM records
),
per_row AS (SELECT nslc, day, count(*) AS n_rows, count(DISTINCT rec) AS d FROM keyed GROUP BY nslc, day),
distinct_recs AS (SELECT DISTINCT ON (rec) * FROM keyed),
per_record AS (
    SELECT nslc, day, count(*) FILTER (WHERE invalid) AS n_invalid,
           count(*) FILTER (WHERE NOT invalid AND len(list_filter(samples, lambda x: x <> 0)) = 0) AS n_zero
    FROM distinct_recs GROUP BY nslc, day
),
samples AS (
    SELECT nslc, day, rec, epoch_us(start_ts) + CAST(floor(i * 1e6 / sampling_rate + 0.5) AS BIGINT) AS ts_us, v
    FROM (SELECT nslc, day, rec, start_ts, sampling_rate, unnest(generate_series(0, len(samples) - 1)) AS i,
                 unnest(samples) AS v
          FROM distinct_recs WHERE NOT invalid)
),
per_ts AS (
    SELECT nslc, ts_us, min(day) AS day, count(DISTINCT rec) AS recs, count(DISTINCT v) AS vals
    FROM samples GROUP BY nslc, ts_us
),
multi AS (
    SELECT nslc, day, count(*) FILTER (WHERE vals = 1) AS n_dup_ts, count(*) FILTER (WHERE vals >= 2) AS n_conflict_ts
    FROM per_ts WHERE recs >= 2 GROUP BY nslc, day
)
SELECT p.nslc, p.day, p.n_rows, p.n_rows - p.d AS n_repeats, coalesce(r.n_invalid, 0) AS n_invalid,
       coalesce(r.n_zero, 0) AS n_zero, coalesce(m.n_dup_ts, 0) AS n_dup_ts,
       coalesce(m.n_conflict_ts, 0) AS n_conflict_ts
FROM per_row p LEFT JOIN per_record r USING (nslc, day) LEFT JOIN multi m USING (nslc, day)
"""

CHANNEL_DAY_OVERVIEW_SQL = "WITH " + sql.UNIQUE_SAMPLES + """,
days AS (SELECT nslc, day, min(start_ts) AS first_ts FROM valid GROUP BY nslc, day),
resp AS (
    SELECT network || '.' || station || '.' || location || '.' || channel AS nslc, valid_from, valid_to
    FROM responses
),
status AS (
    SELECT d.nslc, d.day, CASE WHEN EXISTS (
        SELECT 1 FROM resp r WHERE r.nslc = d.nslc AND r.valid_from <= d.first_ts
                                 AND (r.valid_to IS NULL OR r.valid_to > d.first_ts)) THEN 'ok' ELSE 'missing' END
        AS response_status
    FROM days d
),
intervals AS (
    SELECT nslc, CAST(make_timestamp(ts_us) AS DATE) AS day, CAST(ts_us AS DOUBLE) AS s,
           ts_us + 1e6 / sampling_rate AS e, value
    FROM uniq
),
marked AS (
    SELECT *, max(e) OVER (PARTITION BY nslc, day ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              AS prev_end,
           CAST(epoch_us(CAST(day AS TIMESTAMP)) AS DOUBLE) + 86400e6 AS day_end
    FROM intervals
),
per_day AS (
    SELECT nslc, day, sum(greatest(least(e, day_end) - greatest(s, coalesce(prev_end, s)), 0)) / 1e6 / 86400
           AS fraction, max(abs(value)) AS peak
    FROM marked GROUP BY nslc, day
),
rms_days AS (
    SELECT DISTINCT
        regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(\\d{4}-\\d{2}-\\d{2})_(.*)_([^_]+)_([^_]+)Hz\\.csv$', 2) AS nslc,
        CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(\\d{4}-\\d{2}-\\d{2})_(.*)_([^_]+)_([^_]+)Hz\\.csv$', 1) AS DATE) AS day
    FROM rms_csv
),
psd_days AS (
    SELECT DISTINCT
        regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(\\d{4}-\\d{2}-\\d{2})_(.*)\\.npz$', 2) AS nslc,
        CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(\\d{4}-\\d{2}-\\d{2})_(.*)\\.npz$', 1) AS DATE) AS day
    FROM psd_npz
)
SELECT s.nslc, s.day, p.fraction, p.peak, s.response_status,
       EXISTS (SELECT 1 FROM rms_days r WHERE r.nslc = s.nslc AND r.day = s.day) AS has_rms,
       EXISTS (SELECT 1 FROM psd_days q WHERE q.nslc = s.nslc AND q.day = s.day) AS has_psd
FROM status s LEFT JOIN per_day p USING (nslc, day)
"""

RESPONSE_COVERAGE_SQL = "WITH " + sql.VALID_RECORDS + """,
days AS (SELECT nslc, day, min(start_ts) AS first_ts FROM valid GROUP BY nslc, day),
resp AS (
    SELECT network || '.' || station || '.' || location || '.' || channel AS nslc, source, valid_from, valid_to,
           sensitivity
    FROM responses
),
channels AS (
    SELECT network || '.' || station || '.' || location || '.' || channel AS nslc FROM station_list
    UNION SELECT nslc FROM days
),
missing AS (
    SELECT d.nslc, count(*) AS missing_for_days FROM days d
    WHERE NOT EXISTS (SELECT 1 FROM resp r WHERE r.nslc = d.nslc AND r.valid_from <= d.first_ts
                                             AND (r.valid_to IS NULL OR r.valid_to > d.first_ts))
    GROUP BY d.nslc
),
edges AS (
    SELECT nslc, valid_from AS edge FROM resp WHERE source = 'site'
    UNION SELECT nslc, valid_to FROM resp WHERE source = 'site' AND valid_to IS NOT NULL
),
changes AS (
    SELECT d.nslc, count(*) AS epoch_change_days FROM days d
    WHERE EXISTS (SELECT 1 FROM edges e WHERE e.nslc = d.nslc AND CAST(timezone('UTC', e.edge) AS DATE) = d.day
                                         AND timezone('UTC', e.edge) <> CAST(d.day AS TIMESTAMP))
    GROUP BY d.nslc
),
ratio AS (
    SELECT s.nslc, max(c.sensitivity / s.sensitivity) AS sens_ratio
    FROM resp s JOIN resp c ON c.nslc = s.nslc AND c.valid_from = s.valid_from
    WHERE s.source = 'site' AND c.source = 'datacenter' GROUP BY s.nslc
)
SELECT c.nslc, c.nslc IN (SELECT nslc FROM days) AS has_data, c.nslc IN (SELECT nslc FROM resp) AS has_response,
       coalesce(m.missing_for_days, 0) AS missing_for_days, coalesce(g.epoch_change_days, 0) AS epoch_change_days,
       r.sens_ratio
FROM channels c LEFT JOIN missing m USING (nslc) LEFT JOIN changes g USING (nslc) LEFT JOIN ratio r USING (nslc)
"""
