"""Jobs over stored products: RMS exports and per-day spectra from earlier runs.

Keys (channel, day, band) come from the stored file paths.  Series-ordered
steps number rows day by day; spectra are merged per (channel, time slot)
and histogrammed per (channel, period bin), so no job holds a channel's
whole history in one task except the explicitly order-dependent merge,
which moves only segment start times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundhum import sql
from groundhum.operators import rms as rmsops
from groundhum.operators import spectra
from groundhum.session import scratch_path
from groundhum.sources import catalog as cat
from groundhum.sources import psd_store, rms_store
from groundhum.sources import tables

DEFAULT_UNIT = "DISP"  # unit of stored exports when the caller does not say; the paths do not record it
DEFAULT_WINDOW_S = 1800  # RMS window of dated runs


# RMS exports ------------------------------------------------------------------


def export_rows(spark: SparkSession, root: str) -> DataFrame:
    """Export rows with day, channel and band from the path, midnight repeats kept."""
    return rms_store.rms_rows(tables.table(spark, root, "rms_csv"))


def load_rms_history(spark: SparkSession, root: str, unit: str = DEFAULT_UNIT, window_s: int = DEFAULT_WINDOW_S,
                     first_day=None, last_day=None, selector: str | None = None, band=None) -> DataFrame:
    """One time-ordered series per channel and band, repeats around midnight removed, numbered by seq."""
    return rms_store.load_rms_history(tables.table(spark, root, "rms_csv"), unit, window_s, first_day, last_day,
                                      selector, band)


def smooth_rms(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    """Centred mean of ``n`` rows of each RMS series, NULL unless all ``n`` rows are present."""
    return rmsops.smooth_rms(load_rms_history(spark, root), n)


def clip_daily_quantile(spark: SparkSession, root: str, q: float = 0.999) -> DataFrame:
    """RMS clamped into [0, the channel-day-band quantile q], midnight repeats kept."""
    return rmsops.clip_daily_quantile(export_rows(spark, root), q)


def join_bands(spark: SparkSession, root: str, band_a=(2.0, 6.0), band_b=(0.0, 0.1)) -> DataFrame:
    """Two bands of a channel side by side at their common times."""
    return rmsops.join_bands(load_rms_history(spark, root), band_a, band_b)


def rms_stride(spark: SparkSession, root: str, step: int = 4, offset: int = 0) -> DataFrame:
    """Every ``step``-th row of each RMS series."""
    return rmsops.stride(load_rms_history(spark, root), step, offset)


def concat_days(spark: SparkSession, root: str, dedupe: bool = True) -> DataFrame:
    """Daily RMS files appended per channel and band, with or without the midnight repeats."""
    return rms_store.concat_days(export_rows(spark, root), dedupe).select(
        "nslc", "fmin", "fmax", "ts", "source_day", "rms")


def scale_units(spark: SparkSession, root: str, unit: str = DEFAULT_UNIT) -> DataFrame:
    """RMS history in display units: nm, nm/s or um/s2."""
    return rmsops.scale_rows(load_rms_history(spark, root, unit))


def robust_ranges(spark: SparkSession, root: str, unit: str = DEFAULT_UNIT) -> DataFrame:
    """Display bounds of each channel's scaled RMS: q90 based and peak based."""
    return rmsops.robust_ranges(rmsops.scale_rows(load_rms_history(spark, root, unit)))


def rms_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs, median, minimum and maximum of stored RMS per channel, day and band."""
    return rmsops.daily_summary(load_rms_history(spark, root))


def approx_rms_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5, 50 and 95 percent RMS levels per channel and band over all history."""
    return rmsops.approx_quantiles(load_rms_history(spark, root))


def export_rms_csv(spark: SparkSession, root: str, out: str | None = None, unit: str = DEFAULT_UNIT,
                   window_s: int = DEFAULT_WINDOW_S) -> DataFrame:
    """Writes the RMS history as ``rms,Datetime`` CSV folders and returns what reading them back gives."""
    out = out or scratch_path(spark, "rms-csv")
    rms_store.write_rms_csv(load_rms_history(spark, root, unit, window_s), out)
    back = rms_store.read_rms_csv(spark, out)
    return back.select("nslc", "day", "fmin", "fmax", "unit", "window_s", "Datetime", "rms")


# spectra ----------------------------------------------------------------------


def psd_rows(spark: SparkSession, root: str, first_day=None, last_day=None, selector: str | None = None) -> DataFrame:
    return psd_store.select_rows(psd_store.psd_rows(tables.table(spark, root, "psd_npz")), first_day, last_day, selector)


def load_psd_store(spark: SparkSession, root: str, first_day=None, last_day=None,
                   selector: str | None = None) -> DataFrame:
    """Stored spectra in long form, one row per segment and period bin (NaN kept as NULL)."""
    long_rows = psd_store.long_form(psd_rows(spark, root, first_day, last_day, selector))
    return long_rows.select("nslc", "day", "profile", "seg_start", "bin", "period_s", "freq_hz", "db")


def merged(spark: SparkSession, root: str, first_day=None, last_day=None, selector: str | None = None):
    return psd_store.merge_days(psd_rows(spark, root, first_day, last_day, selector))


def merge_psd(spark: SparkSession, root: str) -> DataFrame:
    """One segment per channel and time slot, the earliest day winning; mismatched files left out."""
    return merged(spark, root)[0].select("nslc", "day", "seg_start", "first_bin", "db")


def rejected_psd_files(spark: SparkSession, root: str) -> DataFrame:
    """Stored spectra files whose settings differ from their channel's earliest day."""
    return merged(spark, root)[1]


def merge_psd_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Segments accepted in day order when they overlap accepted ones by at most the overlap."""
    kept, _ = psd_store.split_by_settings(psd_rows(spark, root))
    return spectra.merge_ordered(kept)


def psd_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Merged segments per channel, period bin and quarter-dB bin, with shares."""
    hist = spectra.histogram(spectra.merged_long(merged(spark, root)[0]))
    return hist.select("nslc", "bin", "db_bin", "db_low", "n", "probability", "cumulative")


def psd_percentiles(spark: SparkSession, root: str, ps=(5, 50, 95)) -> DataFrame:
    """Percentile dB of each period bin read from the histogram as lower bin edges."""
    hist = spectra.histogram(spectra.merged_long(merged(spark, root)[0]))
    return spectra.percentiles(hist, ps).select("nslc", "bin", "percentile", "period_s", "freq_hz", "db")


def noise_percentiles(spark: SparkSession, root: str, first_day=None, last_day=None,
                      selector: str | None = None) -> DataFrame:
    """5th, 50th and 95th percentile noise curves of every channel from its merged spectra."""
    hist = spectra.histogram(spectra.merged_long(merged(spark, root, first_day, last_day, selector)[0]))
    return spectra.percentiles(hist, (5, 50, 95))


def psd_extent(spark: SparkSession, root: str) -> DataFrame:
    """Time span and dB range of each channel's merged spectra."""
    return spectra.extent(merged(spark, root)[0])


def gapless_runs(spark: SparkSession, root: str, step_s: float | None = None) -> DataFrame:
    """Run number of each merged segment; a new run starts wherever neighbours are not one step apart."""
    return spectra.gapless_runs(merged(spark, root)[0], step_s).select("nslc", "seg_start", "run_id")


def spectrogram_cells(spark: SparkSession, root: str, fmin: float = 0.5, fmax: float = 20.0,
                      clim=(-160.0, -120.0)) -> DataFrame:
    """Drawable cells of each merged segment and period bin within [fmin, fmax], dB clamped."""
    return spectra.cells(spectra.gapless_runs(merged(spark, root)[0]), fmin, fmax, clim)


def channel_axes(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog channel, the lowest figure frequency of its groups and its freqmax."""
    groups = cat.channel_groups(tables.table(spark, root, "station_list"))
    return groups.groupBy("nslc").agg(F.min(cat.group_freqmin(F.col("grp"))).alias("freqmin"),
                                      F.first("freqmax").alias("freqmax"))


def spectral_axis(spark: SparkSession, root: str) -> DataFrame:
    """Percentile curves on each channel's figure axis: frequency or period."""
    return spectra.spectral_axis(psd_percentiles(spark, root), channel_axes(spark, root))


def compare_noise_models(spark: SparkSession, root: str) -> DataFrame:
    """Percentile points beside the low and high noise models, with margins."""
    return spectra.compare_noise_models(psd_percentiles(spark, root))


def noise_model_exceedance(spark: SparkSession, root: str) -> DataFrame:
    """Share of merged segments above the high or below the low noise model per channel and bin."""
    return spectra.noise_model_exceedance(spectra.merged_long(merged(spark, root)[0]))


# report -------------------------------------------------------------------------


def spectrogram_report(spark: SparkSession, root: str, unit: str = DEFAULT_UNIT, fmin: float = 0.5,
                       fmax: float = 20.0, clim=(-160.0, -120.0), bands=None, clip_q: float | None = 0.999,
                       smooth_n: int = 1, step: int = 1) -> dict[str, DataFrame]:
    """The panels behind each channel's spectrogram-with-RMS figure.

    ``cells``: spectrogram cells; ``rms``: the ``bands`` (all that a channel has,
    unless given), clipped per channel-day, deduplicated, scaled, smoothed and
    thinned, cut to the spectra time span; ``ranges``: display bounds of each band.
    """
    merged_rows = merged(spark, root)[0]
    cells = spectra.cells(spectra.gapless_runs(merged_rows), fmin, fmax, clim)
    span = spectra.extent(merged_rows).select("nslc", "t_first", "t_last")
    rows = export_rows(spark, root)
    if clip_q is not None:
        rows = rmsops.clip_daily_quantile(rows, clip_q).select(
            "nslc", "day", "fmin", "fmax", "ts", F.col("clipped").alias("rms"))
    deduped = rms_store.concat_days(rows.select("nslc", "day", "fmin", "fmax", "ts", "rms"))
    series = rmsops.number_series(deduped.withColumnRenamed("source_day", "day"))
    smooth = rmsops.smooth_rms(series, smooth_n).withColumn("unit", F.lit(unit))
    wanted = F.lit(True) if bands is None else None
    for fmin_b, fmax_b in bands or ():
        cond = (F.col("fmin") == fmin_b) & (F.col("fmax") == fmax_b)
        wanted = cond if wanted is None else wanted | cond
    in_span = smooth.where(wanted).join(span, "nslc").where(F.col("ts").between(F.col("t_first"), F.col("t_last")))
    scaled = rmsops.scale_rows(in_span.select("nslc", "fmin", "fmax", "ts", "unit",
                                              F.col("smoothed").alias("rms")))
    numbered = rmsops.number_series(scaled)
    thinned = numbered.where(F.pmod(F.col("seq") - 1, F.lit(step)) == 0)
    ranges = rmsops.robust_ranges(scaled)
    return {"cells": cells, "rms": thinned, "ranges": ranges}


def spectrogram_report_rms(spark: SparkSession, root: str) -> DataFrame:
    """The RMS panel of the spectrogram report: scaled band values per channel and time."""
    return spectrogram_report(spark, root)["rms"].select("nslc", "fmin", "fmax", "seq", "ts", "display_unit",
                                                         "value")


def spectrogram_report_panels(spark: SparkSession, root: str) -> DataFrame:
    """All panels of the spectrogram report as one table, told apart by ``panel``.

    ``spectrogram`` rows are cells from t0 to t1 between two frequencies, with
    their decibels as value; ``rms`` rows are values of a band at t0; ``range``
    rows give a band's display bound as value.
    """
    report = spectrogram_report(spark, root)
    panel = lambda name, rows, **columns: rows.select(F.lit(name).alias("panel"), "nslc", *[
        F.col(source).cast(kind).alias(column) if (source := columns.get(column)) else F.lit(None).cast(kind).alias(column)
        for column, kind in (("f_low", "double"), ("f_high", "double"), ("t0", "timestamp"), ("t1", "timestamp"), ("bin", "int"),
                             ("display_unit", "string"), ("value", "double"))])
    return (panel("spectrogram", report["cells"], f_low="f_low", f_high="f_high", t0="t0", t1="t1", bin="bin", value="db")
            .unionByName(panel("rms", report["rms"], f_low="fmin", f_high="fmax", t0="ts", display_unit="display_unit", value="value"))
            .unionByName(panel("range", report["ranges"], f_low="fmin", f_high="fmax", value="ylim_q90")))



# Reference SQL (DuckDB) restating the jobs above, for tests -------------------

RMS_HISTORY_SQL = "WITH " + sql.RMS_HISTORY + """
SELECT nslc, day, fmin, fmax, 'DISP' AS unit, 1800 AS window_s, ts, rms, seq FROM history
"""

DEDUPED_DAYS_SQL = "WITH " + sql.RMS_HISTORY + """
SELECT nslc, fmin, fmax, ts, day AS source_day, rms FROM history
"""

CLIPPED_RMS_SQL = "WITH " + sql.RMS_ROWS + """,
q AS (SELECT nslc, day, fmin, fmax, quantile_cont(rms, 0.999) AS q_value FROM rms_rows
      WHERE rms IS NOT NULL GROUP BY ALL)
SELECT r.nslc, r.day, r.fmin, r.fmax, make_timestamp(r.ts_us) AS ts, r.rms, q.q_value,
       CASE WHEN r.rms IS NULL THEN NULL ELSE least(greatest(r.rms, 0.0), q.q_value) END AS clipped
FROM rms_rows r LEFT JOIN q USING (nslc, day, fmin, fmax)
"""

# centred mean of three rows
SMOOTHED_RMS_SQL = "WITH " + sql.RMS_HISTORY + """,
framed AS (
    SELECT *, avg(rms) OVER w AS m, count(rms) OVER w AS c, max(seq) OVER (PARTITION BY nslc, fmin, fmax) AS last_seq
    FROM history
    WINDOW w AS (PARTITION BY nslc, fmin, fmax ORDER BY seq ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
)
SELECT nslc, fmin, fmax, ts, rms, CASE WHEN seq >= 2 AND seq + 1 <= last_seq AND c = 3 THEN m END AS smoothed
FROM framed
"""

EVERY_FOURTH_RMS_SQL = "WITH " + sql.RMS_HISTORY + """
SELECT nslc, fmin, fmax, seq, ts, rms FROM history WHERE (seq - 1) % 4 = 0
"""

DISPLAY_BOUNDS_SQL = "WITH " + sql.RMS_HISTORY + """
SELECT nslc, fmin, fmax, greatest(quantile_cont(1.5 * rms * 1e9, 0.9), 1.0) AS ylim_q90,
       1.05 * max(abs(rms * 1e9)) AS ylim_peak
FROM history WHERE rms IS NOT NULL GROUP BY nslc, fmin, fmax
"""

DAILY_RMS_SUMMARY_SQL = "WITH " + sql.RMS_HISTORY + """
SELECT nslc, CAST(ts AS DATE) AS day, fmin, fmax, count(*) AS n_rows, count(*) FILTER (WHERE rms IS NULL) AS n_null,
       quantile_cont(rms, 0.5) AS median, min(rms) AS min, max(rms) AS max
FROM history GROUP BY ALL
"""

MERGED_SEGMENTS_SQL = "WITH " + sql.MERGED_PSD + """
SELECT nslc, day, seg_start, first_bin, db FROM merged
"""

SEGMENT_HISTOGRAM_SQL = "WITH " + sql.MERGED_LONG + """
SELECT nslc, bin, db_bin, -200 + 0.25 * db_bin AS db_low, n, n / total AS probability, cum_n / total AS cumulative
FROM hist_cum
"""

PERCENTILE_CURVES_SQL = "WITH " + sql.MERGED_LONG + """
SELECT nslc, bin, percentile, period_min * pow(2, 0.0125 * bin) AS period_s,
       1 / (period_min * pow(2, 0.0125 * bin)) AS freq_hz, -200 + 0.25 * b AS db
FROM pct
"""

NOISE_PERCENTILES_SQL = "WITH " + sql.MERGED_LONG + """
SELECT nslc, bin, percentile, period_min * pow(2, 0.0125 * bin) AS period_s,
       1 / (period_min * pow(2, 0.0125 * bin)) AS freq_hz, -200 + 0.25 * b AS db, n_segments
FROM pct
"""

SPECTRA_EXTENT_SQL = "WITH " + sql.MERGED_PSD + """,
finite AS (SELECT nslc, unnest(db) AS v FROM merged)
SELECT m.nslc, min(seg_start) AS t_first,
       make_timestamp(epoch_us(max(seg_start)) + CAST(round(arg_max(step_s, seg_start) * 1e6) AS BIGINT)) AS t_last,
       (SELECT min(CAST(v AS DOUBLE)) FROM finite f WHERE f.nslc = m.nslc AND NOT isnan(v)) AS db_min,
       (SELECT max(CAST(v AS DOUBLE)) FROM finite f WHERE f.nslc = m.nslc AND NOT isnan(v)) AS db_max
FROM merged m GROUP BY m.nslc
"""

SEGMENT_RUNS_SQL = "WITH " + sql.MERGED_PSD + """,
marked AS (
    SELECT nslc, seg_start, CASE WHEN lag(seg_start) OVER w IS NULL
        OR epoch_us(seg_start) - epoch_us(lag(seg_start) OVER w) <> CAST(round(step_s * 1e6) AS BIGINT) THEN 1 ELSE 0 END AS new_run
    FROM merged WINDOW w AS (PARTITION BY nslc ORDER BY seg_start)
)
SELECT nslc, seg_start, CAST(sum(new_run) OVER (PARTITION BY nslc ORDER BY seg_start ROWS UNBOUNDED PRECEDING) AS INTEGER) AS run_id
FROM marked
"""

LONG_SPECTRA_SQL = """
WITH psd AS (
    SELECT *,
        CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(\\d{4}-\\d{2}-\\d{2})_(.*)\\.npz$', 1) AS DATE) AS day,
        regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(\\d{4}-\\d{2}-\\d{2})_(.*)\\.npz$', 2) AS nslc
    FROM psd_npz
),
elements AS (
    SELECT nslc, day, CASE WHEN ppsd_length = 86400 THEN 'long' ELSE 'short' END AS profile, seg_start, period_min,
           first_bin, unnest(generate_series(0, len(db) - 1)) AS k, unnest(db) AS v
    FROM psd
)
SELECT nslc, day, profile, seg_start, first_bin + k AS bin, period_min * pow(2, 0.0125 * (first_bin + k)) AS period_s,
       1 / (period_min * pow(2, 0.0125 * (first_bin + k))) AS freq_hz,
       CASE WHEN isnan(v) THEN NULL ELSE CAST(v AS DOUBLE) END AS db
FROM elements
"""

BAND_PAIRS_SQL = "WITH " + sql.RMS_HISTORY + """
SELECT a.nslc, a.ts, a.rms, b.rms AS rms2
FROM history a JOIN history b ON a.nslc = b.nslc AND a.ts_us = b.ts_us
WHERE a.fmin = 2.0 AND a.fmax = 6.0 AND b.fmin = 0.0 AND b.fmax = 0.1
"""

DISPLAY_VALUES_SQL = "WITH " + sql.RMS_HISTORY + """
SELECT nslc, fmin, fmax, ts, 'DISP' AS unit, 'nm' AS display_unit, rms * 1e9 AS value FROM history
"""

CLAMPED_CELLS_SQL = "WITH " + sql.MERGED_PSD + """,
runs AS (
    SELECT *, sum(new_run) OVER (PARTITION BY nslc ORDER BY seg_start ROWS UNBOUNDED PRECEDING) AS run_id
    FROM (SELECT *, CASE WHEN lag(seg_start) OVER w IS NULL
                 OR epoch_us(seg_start) - epoch_us(lag(seg_start) OVER w) <> CAST(round(step_s * 1e6) AS BIGINT)
                 THEN 1 ELSE 0 END AS new_run
          FROM merged WINDOW w AS (PARTITION BY nslc ORDER BY seg_start))
),
elements AS (
    SELECT nslc, run_id, seg_start, step_s, period_min, first_bin + k AS bin, v
    FROM (SELECT nslc, run_id, seg_start, step_s, period_min, first_bin,
                 unnest(generate_series(0, len(db) - 1)) AS k, unnest(db) AS v FROM runs)
    WHERE NOT isnan(v)
),
centred AS (SELECT *, period_min * pow(2, 0.0125 * bin) AS c FROM elements)
SELECT nslc, CAST(run_id AS INTEGER) AS run_id, seg_start AS t0,
       make_timestamp(epoch_us(seg_start) + CAST(round(step_s * 1e6) AS BIGINT)) AS t1, CAST(bin AS INTEGER) AS bin,
       1 / (c * pow(2, 0.00625)) AS f_low, 1 / (c / pow(2, 0.00625)) AS f_high,
       least(greatest(CAST(v AS DOUBLE), -160.0), -120.0) AS db
FROM centred WHERE 1 / c BETWEEN 0.5 AND 20.0
"""


def _model_pieces_sql() -> str:
    rows = []
    for name, model in (("low", spectra.LOW_NOISE_MODEL), ("high", spectra.HIGH_NOISE_MODEL)):
        for i, (start, a, b) in enumerate(model):
            last = i + 1 == len(model)
            end = spectra.MODEL_PERIOD_MAX if last else model[i + 1][0]
            rows.append(f"('{name}', {start!r}, {end!r}, {a!r}, {b!r}, {str(last).upper()})")
    return "noise_models(model, t_from, t_to, a, b, last_piece) AS (VALUES " + ", ".join(rows) + ")"


_MODEL_AT = """LEFT JOIN noise_models {m} ON {m}.model = '{name}' AND {p} >= {m}.t_from
    AND ({p} < {m}.t_to OR ({m}.last_piece AND {p} <= {m}.t_to))"""

NOISE_MODEL_MARGINS_SQL = "WITH " + sql.MERGED_LONG + ",\n" + _model_pieces_sql() + """,
curves AS (SELECT nslc, bin, percentile, period_min * pow(2, 0.0125 * bin) AS period_s, -200 + 0.25 * b AS db FROM pct),
levels AS (
    SELECT c.*, lo.a + lo.b * log10(c.period_s) AS low_db, hi.a + hi.b * log10(c.period_s) AS high_db
    FROM curves c
    """ + _MODEL_AT.format(m="lo", name="low", p="c.period_s") + """
    """ + _MODEL_AT.format(m="hi", name="high", p="c.period_s") + """
)
SELECT nslc, bin, percentile, period_s, db, low_db, high_db, db - low_db AS above_low, high_db - db AS below_high
FROM levels
"""

MODEL_EXCEEDANCE_SQL = "WITH " + sql.MERGED_LONG + ",\n" + _model_pieces_sql() + """,
valued AS (
    SELECT r.nslc, r.bin, r.period_min * pow(2, 0.0125 * r.bin) AS period_s, r.db FROM merged_long r
),
levels AS (
    SELECT v.*, lo.a + lo.b * log10(v.period_s) AS low_db, hi.a + hi.b * log10(v.period_s) AS high_db
    FROM valued v
    """ + _MODEL_AT.format(m="lo", name="low", p="v.period_s") + """
    """ + _MODEL_AT.format(m="hi", name="high", p="v.period_s") + """
    WHERE v.period_s BETWEEN 0.1 AND 100000
)
SELECT nslc, bin, any_value(period_s) AS period_s, count(*) AS n,
       count(*) FILTER (WHERE db > high_db) / count(*) AS frac_above_high,
       count(*) FILTER (WHERE db < low_db) / count(*) AS frac_below_low
FROM levels GROUP BY nslc, bin
"""

REPORT_RMS_PANEL_SQL = "WITH " + sql.RMS_ROWS + ", " + sql.MERGED_PSD + """,
q AS (SELECT nslc, day, fmin, fmax, quantile_cont(rms, 0.999) AS q FROM rms_rows WHERE rms IS NOT NULL GROUP BY ALL),
clipped AS (
    SELECT r.nslc, r.day, r.fmin, r.fmax, r.ts_us,
           CASE WHEN r.rms IS NULL THEN NULL ELSE least(greatest(r.rms, 0.0), q.q) END AS rms
    FROM rms_rows r LEFT JOIN q USING (nslc, day, fmin, fmax)
),
picked AS (
    SELECT *, row_number() OVER (PARTITION BY nslc, fmin, fmax, ts_us ORDER BY
        CASE WHEN CAST(make_timestamp(ts_us) AS DATE) = day THEN 0 ELSE 1 END, rms DESC NULLS LAST) AS pick
    FROM clipped
),
span AS (
    SELECT nslc, epoch_us(min(seg_start)) AS first_us,
           epoch_us(max(seg_start)) + CAST(round(arg_max(step_s, seg_start) * 1e6) AS BIGINT) AS last_us
    FROM merged GROUP BY nslc
),
cut AS (
    SELECT p.* FROM picked p JOIN span s USING (nslc)
    WHERE p.pick = 1 AND p.ts_us BETWEEN s.first_us AND s.last_us
)
SELECT nslc, fmin, fmax, row_number() OVER (PARTITION BY nslc, fmin, fmax ORDER BY ts_us) AS seq,
       make_timestamp(ts_us) AS ts, 'nm' AS display_unit, rms * 1e9 AS value
FROM cut
"""
