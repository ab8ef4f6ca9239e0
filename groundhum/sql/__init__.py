"""Shared pieces of the DuckDB reference SQL that restates several jobs.

The jobs' reference SQL lives beside each job as a module constant; these
common table expressions are the parts they share: valid distinct records,
their samples, stored RMS rows and merged spectra.  They read the input
tables registered as views under their own names.
"""

# Distinct valid records with channel id, UTC day and sample time span (microseconds).
VALID_RECORDS = """
valid AS (
    SELECT DISTINCT ON (file_name, byte_offset)
        file_name, byte_offset, network, station, location, channel, quality, start_ts, sampling_rate, n,
        source, received_ts, samples,
        network || '.' || station || '.' || location || '.' || channel AS nslc,
        CAST(timezone('UTC', start_ts) AS DATE) AS day,
        epoch_us(start_ts) AS first_us,
        epoch_us(start_ts) + CAST(floor((len(samples) - 1) * 1e6 / sampling_rate + 0.5) AS BIGINT) AS last_us
    FROM records
    WHERE samples IS NOT NULL AND len(samples) > 0 AND len(samples) = n AND sampling_rate > 0
      AND quality IN ('D', 'R', 'Q', 'M')
)"""

# One sample per channel and time: the archive record wins, then the lower file name and offset.
UNIQUE_SAMPLES = VALID_RECORDS + """,
exploded AS (
    SELECT nslc, file_name, byte_offset, CASE WHEN source = 'archive' THEN 0 ELSE 1 END AS rnk, sampling_rate,
           unnest(generate_series(0, len(samples) - 1)) AS i, unnest(samples) AS v, first_us
    FROM valid
),
timed AS (
    SELECT nslc, first_us + CAST(floor(i * 1e6 / sampling_rate + 0.5) AS BIGINT) AS ts_us, rnk, file_name,
           byte_offset, sampling_rate, CAST(v AS DOUBLE) AS value
    FROM exploded
),
uniq AS (
    SELECT nslc, ts_us, first(value ORDER BY rnk, file_name, byte_offset) AS value,
           first(sampling_rate ORDER BY rnk, file_name, byte_offset) AS sampling_rate
    FROM timed GROUP BY nslc, ts_us
)"""

# Stored RMS export rows with day, channel and band from the path and ts to the microsecond.
RMS_ROWS = """
rms_rows AS (
    SELECT
        CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(\\d{4}-\\d{2}-\\d{2})_(.*)_([^_]+)_([^_]+)Hz\\.csv$', 1) AS DATE) AS day,
        regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(\\d{4}-\\d{2}-\\d{2})_(.*)_([^_]+)_([^_]+)Hz\\.csv$', 2) AS nslc,
        CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(\\d{4}-\\d{2}-\\d{2})_(.*)_([^_]+)_([^_]+)Hz\\.csv$', 3) AS DOUBLE) AS fmin,
        CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(\\d{4}-\\d{2}-\\d{2})_(.*)_([^_]+)_([^_]+)Hz\\.csv$', 4) AS DOUBLE) AS fmax,
        CAST(round(datetime * 1e6) AS BIGINT) AS ts_us,
        rms
    FROM rms_csv
)"""

# RMS history: midnight repeats removed (own day first, then larger value, NULL last), numbered.
RMS_HISTORY = RMS_ROWS + """,
ranked_rows AS (
    SELECT *, row_number() OVER (
        PARTITION BY nslc, fmin, fmax, ts_us
        ORDER BY CASE WHEN CAST(make_timestamp(ts_us) AS DATE) = day THEN 0 ELSE 1 END, rms DESC NULLS LAST) AS pick
    FROM rms_rows
),
history AS (
    SELECT nslc, day, fmin, fmax, make_timestamp(ts_us) AS ts, ts_us, rms,
           row_number() OVER (PARTITION BY nslc, fmin, fmax ORDER BY ts_us) AS seq
    FROM ranked_rows WHERE pick = 1
)"""

# Stored spectra merged per channel: files with the earliest day's settings, one segment per slot.
MERGED_PSD = """
psd AS (
    SELECT *,
        CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(\\d{4}-\\d{2}-\\d{2})_(.*)\\.npz$', 1) AS DATE) AS day,
        regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(\\d{4}-\\d{2}-\\d{2})_(.*)\\.npz$', 2) AS nslc,
        ppsd_length * (1 - overlap) AS step_s
    FROM psd_npz
),
reference_setting AS (
    SELECT nslc, arg_min((ppsd_length, overlap, period_min, period_max), (day, path)) AS setting
    FROM psd GROUP BY nslc
),
accepted AS (
    SELECT p.* FROM psd p JOIN reference_setting r USING (nslc)
    WHERE (p.ppsd_length, p.overlap, p.period_min, p.period_max) = r.setting
),
slotted AS (
    SELECT *, row_number() OVER (
        PARTITION BY nslc, CAST(floor(epoch_us(seg_start) / 1e6 / step_s) AS BIGINT) ORDER BY day, seg_start) AS pick
    FROM accepted
),
merged AS (SELECT * EXCLUDE (pick) FROM slotted WHERE pick = 1)"""

# Merged spectra in long form without NaN elements.
MERGED_LONG = MERGED_PSD + """,
merged_long AS (
    SELECT nslc, seg_start, period_min, first_bin + k AS bin, CAST(v AS DOUBLE) AS db
    FROM (SELECT nslc, seg_start, period_min, first_bin,
                 unnest(generate_series(0, len(db) - 1)) AS k, unnest(db) AS v FROM merged)
    WHERE NOT isnan(v)
),
hist AS (
    SELECT nslc, bin, least(greatest(CAST(ceil((db + 200) / 0.25) AS BIGINT) - 1, 0), 1199) AS db_bin,
           count(*) AS n, any_value(period_min) AS period_min
    FROM merged_long GROUP BY ALL
),
hist_cum AS (
    SELECT *, sum(n) OVER (PARTITION BY nslc, bin) AS total,
           sum(n) OVER (PARTITION BY nslc, bin ORDER BY db_bin ROWS UNBOUNDED PRECEDING) AS cum_n
    FROM hist
),
pct AS (
    SELECT h.nslc, h.bin, p.percentile, any_value(h.period_min) AS period_min, any_value(h.total) AS n_segments,
           min(h.db_bin) FILTER (WHERE 100 * h.cum_n >= p.percentile * h.total) AS b
    FROM hist_cum h CROSS JOIN (VALUES (5), (50), (95)) p(percentile)
    GROUP BY h.nslc, h.bin, p.percentile
)"""

# Rows of both tables of RMS exports with the latest log entry of their file.
LOGGED_ROWS = """
latest_run AS (
    SELECT path, unit, fmin, fmax, window_s, exported_ts FROM rms_exports
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY exported_ts DESC, export_id DESC) = 1
),
logged_rows AS (
    SELECT r.path, r.rms, CAST(round(r.datetime * 1e6) AS BIGINT) AS ts_us, e.exported_ts IS NOT NULL AS logged,
        CAST(regexp_extract(r.path, '(\\d{4}-\\d{2}-\\d{2})_[^/]*$', 1) AS DATE) AS day,
        regexp_extract(r.path, '\\d{4}-\\d{2}-\\d{2}_([^/]*)_[^_/]+_[^_/]+Hz\\.csv$', 1) AS nslc,
        e.unit, e.fmin, e.fmax, e.window_s, e.exported_ts
    FROM (SELECT * FROM rms_csv UNION ALL SELECT * FROM rms_csv_bands) r LEFT JOIN latest_run e USING (path)
)"""


def one_per_time(rows: str, name: str) -> str:
    """One value per channel, unit, band and time of ``rows``, in display units, as the expression ``name``."""
    return f"""
{name} AS (
    SELECT nslc, unit, fmin, fmax, ts_us, CASE unit WHEN 'DISP' THEN 'nm' WHEN 'VEL' THEN 'nm/s' ELSE 'um/s2' END AS display_unit,
           rms * CASE unit WHEN 'ACC' THEN 1e6 ELSE 1e9 END AS value
    FROM {rows} WHERE unit IN ('DISP', 'VEL', 'ACC')
    QUALIFY row_number() OVER (
        PARTITION BY nslc, unit, fmin, fmax, ts_us
        ORDER BY CASE WHEN CAST(make_timestamp(ts_us) AS DATE) = day THEN 0 ELSE 1 END, rms DESC NULLS LAST) = 1
)"""


NOISE_HISTORY = LOGGED_ROWS + "," + one_per_time("logged_rows", "noise_history")
