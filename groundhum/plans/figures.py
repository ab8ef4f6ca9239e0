"""The data behind each channel's figures: RMS history, band pairs, daily cycles, spectrograms and site ratios.

Stored RMS exports are read with the unit, exact band and window that the export
log gives their files; stored spectra are merged over days first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundhum import sql
from groundhum.operators import daily, noise_levels, quantiles, response, spectra, spectral_levels
from groundhum.plans import history, products, signals
from groundhum.plans.catalog import CHANNEL_GROUPS_SQL
from groundhum.session import small_join, stored
from groundhum.sources import catalog as cat
from groundhum.sources import export_log, psd_store, tables
from groundhum.sources import records as rec

HALO_S = 1800  # seconds of data read on each side of a day


# RMS history ------------------------------------------------------------------


def logged_exports(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Rows of all stored RMS exports with what the log says of their files, and the files left out."""
    files = [tables.table(spark, root, name) for name in ("rms_csv", "rms_csv_bands")]
    return export_log.export_rows(files, tables.table(spark, root, "rms_exports"))


def noise_rms_history_report(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's whole RMS history per unit and band, in display units and numbered in time order."""
    rows = noise_levels.numbered(noise_levels.one_per_time(logged_exports(spark, root)[0]))
    return rows.select("nslc", "unit", "fmin", "fmax", "ts", "seq", "display_unit", "value")


def unlogged_rms_files(spark: SparkSession, root: str) -> DataFrame:
    """Stored RMS files that no report can use, because their unit is not known."""
    return logged_exports(spark, root)[1]


def two_band_report(spark: SparkSession, root: str, clip_q: float = 0.999) -> DataFrame:
    """Every two bands of a channel side by side at common times, spikes clamped file by file."""
    clipped = noise_levels.clip_files(logged_exports(spark, root)[0], clip_q)
    return noise_levels.band_pairs(noise_levels.one_per_time(clipped))


def diurnal_noise_profile(spark: SparkSession, root: str) -> DataFrame:
    """Median noise of each series by hour of day, working days apart from weekends.

    People move by day and rest at weekends, so a level that follows this cycle
    is man-made.
    """
    return noise_levels.daily_cycle(stored(noise_levels.one_per_time(logged_exports(spark, root)[0]), "rms-history"))


def disturbance_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Bursts in the RMS history, those that several stations saw apart from local ones."""
    return noise_levels.bursts(stored(noise_levels.one_per_time(logged_exports(spark, root)[0]), "rms-history"))


def noise_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily noise level of each series against its preceding four weeks, less what the whole network shares."""
    rows = logged_exports(spark, root)[0]
    return noise_levels.daily_changes(noise_levels.one_per_time(rows), rows)


# spectra ----------------------------------------------------------------------


def _channels(spark: SparkSession, root: str) -> DataFrame:
    return cat.channel_groups(tables.table(spark, root, "station_list"))


def spectrogram_by_unit(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's spectrogram with the frequency and decibel range of its ground-motion unit.

    Files with settings other than their channel's are left out; ``rejected_psd_files`` lists them.
    """
    return spectral_levels.unit_cells(history.merged(spark, root)[0], _channels(spark, root))


def rms_from_spectra(spark: SparkSession, root: str) -> DataFrame:
    """RMS ground motion of each stored segment in its channel's bands, without reading waveforms."""
    return spectral_levels.band_rms(history.merged(spark, root)[0], _channels(spark, root))


def hv_spectral_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Horizontal-to-vertical spectral ratio of each site; its peaks show where the ground resonates."""
    return spectral_levels.component_ratio(history.merged(spark, root)[0])


def spectrogram_report_counts(spark: SparkSession, root: str, selector: str | None = None, first_day=None,
                              last_day=None) -> DataFrame:
    """Spectrogram and percentile curves in counts, made from raw records of any channel, responses or not."""
    records = tables.table(spark, root, "records")
    days = cat.select_nslc(signals.record_days(records), selector)
    if first_day is not None:
        days = days.where(F.col("day") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        days = days.where(F.col("day") <= F.lit(last_day).cast("date"))
    work = stored(days.select("nslc", "day", F.lit(None).cast("string").alias("response"),
                              signals.profile_params("counts", HALO_S).alias("params")), "count-spectra-work")
    near = rec.near_days(records, *work.agg(F.min("day"), F.max("day")).first())
    binned = daily.seg_start(daily.run_per_day(daily.window_blocks(near, HALO_S), work, daily.binned_day,
                                               daily.BINNED_SCHEMA))
    by_profile = lambda value: (F.when(F.col("profile") == "long", F.lit(value(*cat.PSD_PROFILES["long"])))
                                .otherwise(F.lit(value(*cat.PSD_PROFILES["short"]))))
    timed = (binned.withColumn("step_s", by_profile(lambda length, overlap, *_: length * (1 - overlap)))
             .withColumn("period_min", by_profile(lambda length, overlap, tmin, tmax: tmin)))
    segments = stored(spectral_levels.merge_binned(timed), "count-spectra")
    return spectral_levels.cells_with_percentiles(segments, *spectral_levels.COUNTS_AXES)


# axes -------------------------------------------------------------------------


def waveform_limits(records: DataFrame, responses: DataFrame, figures: DataFrame) -> DataFrame:
    """Display bound of the band-passed waveform of each figure (``nslc, unit, fmin, fmax``).

    It is 2.5 times the 98th percentile of the absolute values, kept within 10 to
    200.  The bands are those of the processing groups, a handful; each is one
    job over its own channels.
    """
    days = stored(response.channel_days(rec.valid_records(records)), "record-days")
    limits = []
    for unit, fmin, fmax in sorted({(unit, fmin, fmax) for _, fmin, fmax, unit in cat.GROUP_BANDS}):
        same = (F.col("unit") == unit) & (F.col("fmin") == fmin) & (F.col("fmax") == fmax)
        own = small_join(days, figures.where(same).select("nslc"), "nslc", "left_semi")
        series = stored(products.preview_series(records, responses, own, unit, fmin, fmax).select("nslc", "value"), "preview-values")
        levels = series.select("nslc", F.explode(F.transform("value", F.abs)).alias("level"))
        limits.append(quantiles.exact_quantile_guided(levels, ["nslc"], "level", 0.98).select(
            "nslc", F.lit(unit).alias("unit"), F.lit(fmin).alias("fmin"), F.lit(fmax).alias("fmax"),
            spectral_levels.clamp(F.lit(2.5) * F.col("q"), F.lit(10.0), F.lit(200.0)).alias("wave_max")))
    return reduce(DataFrame.unionByName, limits)


def figure_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Axes of every channel's figure: time span, frequency and decibel limits, RMS and waveform limits.

    A figure is a channel with a unit and band of its processing groups.  One
    without any stored or recorded product has no row; limits of a missing
    product are NULL.
    """
    figure = ["nslc", "unit", "fmin", "fmax"]
    figures = stored(_channels(spark, root).select(*figure, "freqmax").distinct(), "figures")
    span = spectra.extent(history.merged(spark, root)[0]).select("nslc", "t_first", "t_last")
    series = small_join(noise_levels.one_per_time(logged_exports(spark, root)[0]), figures.select(*figure), figure, "left_semi")
    levels = quantiles.exact_quantile_guided(stored(series.select(*figure, (F.lit(1.5) * F.col("value")).alias("level")), "figure-rms"),
                                             figure, "level", 0.9)
    waves = waveform_limits(tables.table(spark, root, "records"), tables.table(spark, root, "responses"), figures)
    joined = (figures.join(span, "nslc", "left")
              .join(levels.select(*figure, F.greatest("q", F.lit(1.0)).alias("rms_max")), figure, "left")
              .join(waves, figure, "left"))
    axis = spectral_levels.by_unit
    return joined.where("t_first is not null or rms_max is not null or wave_max is not null").select(
        *figure, "t_first", "t_last", axis(0).alias("freq_low"), F.col("freqmax").alias("freq_high"), axis(1).alias("db_low"),
        axis(2).alias("db_high"), "rms_max", "wave_max")


# Reference SQL (DuckDB) restating the jobs above, for tests -------------------

NOISE_HISTORY_SQL = "WITH " + sql.NOISE_HISTORY + """
SELECT nslc, unit, fmin, fmax, make_timestamp(ts_us) AS ts,
       row_number() OVER (PARTITION BY nslc, unit, fmin, fmax ORDER BY ts_us) AS seq, display_unit, value
FROM noise_history
"""

UNUSABLE_FILES_SQL = "WITH " + sql.LOGGED_ROWS + """
SELECT path, nslc, day, unit, count(*) AS n_rows,
       CASE WHEN any_value(logged) THEN 'unknown unit' ELSE 'not in the export log' END AS reason
FROM logged_rows WHERE unit IS NULL OR unit NOT IN ('DISP', 'VEL', 'ACC') GROUP BY path, nslc, day, unit
"""

PAIRED_BANDS_SQL = "WITH " + sql.LOGGED_ROWS + """,
bounds AS (SELECT path, quantile_cont(rms, 0.999) AS q FROM logged_rows WHERE rms IS NOT NULL GROUP BY path),
clipped AS (
    SELECT r.* REPLACE (CASE WHEN r.rms IS NOT NULL THEN least(greatest(r.rms, 0.0), b.q) END AS rms)
    FROM logged_rows r LEFT JOIN bounds b USING (path)
),
""" + sql.one_per_time("clipped", "clipped_history") + """
SELECT a.nslc, a.unit, a.fmin, a.fmax, b.fmin AS fmin2, b.fmax AS fmax2, make_timestamp(a.ts_us) AS ts, a.display_unit,
       a.value AS rms, b.value AS rms2
FROM clipped_history a JOIN clipped_history b USING (nslc, unit, ts_us)
WHERE (a.fmin, a.fmax) < (b.fmin, b.fmax)
"""

HOURLY_LEVELS_SQL = "WITH " + sql.NOISE_HISTORY + """,
present AS (SELECT *, make_timestamp(ts_us) AS ts FROM noise_history WHERE value IS NOT NULL),
whole AS (SELECT nslc, unit, fmin, fmax, median(value) AS m FROM present GROUP BY ALL),
hours AS (
    SELECT nslc, unit, fmin, fmax, dayofweek(ts) IN (0, 6) AS weekend, CAST(hour(ts) AS INTEGER) AS hour, display_unit,
           count(*) AS n, median(value) AS median_value
    FROM present GROUP BY ALL
)
SELECT h.*, CASE WHEN median_value > 0 AND m > 0 THEN 20 * log10(median_value / m) END AS level_db
FROM hours h JOIN whole USING (nslc, unit, fmin, fmax)
"""

BURSTS_SQL = "WITH " + sql.NOISE_HISTORY + """,
present AS (SELECT *, CAST(make_timestamp(ts_us) AS DATE) AS day FROM noise_history WHERE value IS NOT NULL),
levels AS (SELECT *, median(value) OVER (PARTITION BY nslc, unit, fmin, fmax, day) AS m FROM present),
high AS (SELECT nslc, ts_us, value / m AS ratio FROM levels WHERE m > 0 AND value / m > 10),
marked AS (
    SELECT ts_us, CASE WHEN ts_us - lag(ts_us) OVER (ORDER BY ts_us) <= 1800000000 THEN 0 ELSE 1 END AS starts
    FROM (SELECT DISTINCT ts_us FROM high)
),
events AS (SELECT ts_us, sum(starts) OVER (ORDER BY ts_us) AS event FROM marked)
SELECT make_timestamp(min(ts_us)) AS start_ts, make_timestamp(max(ts_us)) AS end_ts,
       CASE WHEN count(DISTINCT split_part(nslc, '.', 1) || '.' || split_part(nslc, '.', 2)) > 1 THEN 'network' ELSE 'local' END AS kind,
       count(*) AS n_rows, count(DISTINCT nslc) AS n_channels,
       count(DISTINCT split_part(nslc, '.', 1) || '.' || split_part(nslc, '.', 2)) AS n_stations,
       max(ratio) AS peak_ratio, first(nslc ORDER BY ratio DESC, nslc) AS peak_nslc
FROM high JOIN events USING (ts_us) GROUP BY event
"""

DAILY_CHANGES_SQL = "WITH " + sql.NOISE_HISTORY + """,
days AS (
    SELECT h.nslc, h.unit, h.fmin, h.fmax, CAST(make_timestamp(ts_us) AS DATE) AS day, display_unit, count(*) AS n,
           median(value) AS median_value
    FROM noise_history h WHERE value IS NOT NULL GROUP BY ALL
),
own AS (SELECT d.* FROM days d SEMI JOIN logged_rows r USING (nslc, unit, fmin, fmax, day)),
changes AS (
    SELECT *, count(*) OVER before AS n_baseline, median(median_value) OVER before AS baseline FROM own
    WINDOW before AS (PARTITION BY nslc, unit, fmin, fmax ORDER BY day
                      RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
),
in_db AS (
    SELECT *, CASE WHEN median_value > 0 AND baseline > 0 THEN 20 * log10(median_value / baseline) END AS change_db FROM changes
),
with_network AS (SELECT *, median(change_db) OVER (PARTITION BY day) AS network_db FROM in_db)
SELECT *, change_db - network_db AS own_db FROM with_network
"""

FIGURE_UNITS = """
figures AS (SELECT DISTINCT nslc, unit, fmin, fmax, freqmax FROM (""" + CHANNEL_GROUPS_SQL + """)),
axes(unit, freqmin, low, high) AS (
    VALUES ('DISP', 0.1::DOUBLE, -160.0::DOUBLE, -120.0::DOUBLE), ('VEL', 0.1, -155.0, -100.0), ('ACC', 1.0, -135.0, -95.0)
)"""

UNIT_CELLS_SQL = "WITH " + sql.MERGED_PSD + "," + FIGURE_UNITS + """,
elements AS (
    SELECT nslc, seg_start, step_s, period_min, first_bin + k AS bin, CAST(v AS DOUBLE) AS db
    FROM (SELECT nslc, seg_start, step_s, period_min, first_bin, unnest(generate_series(0, len(db) - 1)) AS k,
                 unnest(db) AS v FROM merged)
    WHERE NOT isnan(v)
),
placed AS (SELECT *, 1 / (period_min * pow(2, 0.0125 * bin)) AS freq_hz FROM elements)
SELECT p.nslc, f.unit, seg_start AS t0, make_timestamp(epoch_us(seg_start) + CAST(round(step_s * 1e6) AS BIGINT)) AS t1,
       bin, freq_hz, least(greatest(db, a.low), a.high) AS db
FROM placed p JOIN (SELECT DISTINCT nslc, unit, freqmax FROM figures) f USING (nslc) JOIN axes a USING (unit)
WHERE freq_hz BETWEEN a.freqmin AND f.freqmax
"""

INTEGRATED_SPECTRA_SQL = "WITH " + sql.MERGED_PSD + "," + FIGURE_UNITS + """,
elements AS (
    SELECT nslc, seg_start, period_min, j, CASE WHEN NOT isnan(v) THEN CAST(v AS DOUBLE) END AS v
    FROM (SELECT nslc, seg_start, period_min, first_bin + unnest(generate_series(0, len(db) - 1)) AS j, unnest(db) AS v
          FROM merged)
),
around AS (
    SELECT *, last_value(v IGNORE NULLS) OVER before AS v0, last_value(CASE WHEN v IS NOT NULL THEN j END IGNORE NULLS) OVER before AS j0,
           first_value(v IGNORE NULLS) OVER after AS v1, first_value(CASE WHEN v IS NOT NULL THEN j END IGNORE NULLS) OVER after AS j1
    FROM elements
    WINDOW before AS (PARTITION BY nslc, seg_start ORDER BY j ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           after AS (PARTITION BY nslc, seg_start ORDER BY j ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
placed AS (
    SELECT nslc, seg_start, 1 / (period_min * pow(2, 0.0125 * j)) AS f,
           CASE WHEN j0 = j1 THEN v0 ELSE v0 + (v1 - v0) * (j - j0) / (j1 - j0) END AS db
    FROM around WHERE v0 IS NOT NULL AND v1 IS NOT NULL
)
SELECT p.nslc, b.unit, b.fmin, b.fmax, seg_start,
       sqrt(sum(pow(10, db / 10) * f * (pow(2, 0.00625) - pow(2, -0.00625))
                / pow(2 * pi() * f, CASE b.unit WHEN 'DISP' THEN 4 WHEN 'VEL' THEN 2 ELSE 0 END))) AS rms,
       CAST(count(*) AS INTEGER) AS n_bins
FROM placed p JOIN (SELECT DISTINCT nslc, unit, fmin, fmax FROM figures) b USING (nslc)
WHERE f BETWEEN b.fmin AND b.fmax
GROUP BY ALL
"""

COMPONENT_RATIO_SQL = "WITH " + sql.MERGED_PSD + """,
elements AS (
    SELECT left(nslc, length(nslc) - 1) AS site, right(nslc, 1) AS part, CAST(floor(epoch_us(seg_start) / 1e6 / step_s) AS BIGINT) AS slot,
           ppsd_length, overlap, period_min, period_max, first_bin + unnest(generate_series(0, len(db) - 1)) AS bin,
           CAST(unnest(db) AS DOUBLE) AS v
    FROM merged
),
ratios AS (
    SELECT site, bin, period_min, sqrt(avg(pow(10, v / 10)) FILTER (WHERE part IN ('N', 'E', '1', '2'))
                                       / max(pow(10, v / 10)) FILTER (WHERE part = 'Z')) AS ratio
    FROM elements WHERE NOT isnan(v) GROUP BY site, slot, bin, ppsd_length, overlap, period_min, period_max
)
SELECT site, CAST(bin AS INTEGER) AS bin, 1 / (any_value(period_min) * pow(2, 0.0125 * bin)) AS freq_hz,
       median(ratio) AS hv, count(*) AS n_segments
FROM ratios WHERE ratio IS NOT NULL GROUP BY site, bin
"""
