"""Jobs for the single signal steps: responses, deconvolution, band-pass, segments, spectra.

Response evaluation is Spark SQL over the stage arrays.  The steps that need
an FFT or a recursive filter run per channel-day on record blocks (see
:mod:`groundhum.operators.daily`): one shuffle of blocks on ``(nslc, day)``,
NumPy inside the group, rows out.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundhum import sql
from groundhum.operators import daily, response
from groundhum.sources import catalog as cat
from groundhum.sources import records as rec
from groundhum.sources import tables

# Default evaluation grid: 0.01 to 100 Hz, four points per decade.
DEFAULT_FREQS = [10.0 ** (k / 4.0) for k in range(-8, 9)]


def record_days(records: DataFrame) -> DataFrame:
    return response.channel_days(rec.valid_records(records))


def resolved_days(spark: SparkSession, root: str) -> DataFrame:
    """Every channel-day of valid records with its covering response epoch (or status 'missing')."""
    return response.resolve_response(record_days(tables.table(spark, root, "records")),
                                     tables.table(spark, root, "responses"))


def resolve_response(spark: SparkSession, root: str) -> DataFrame:
    """Response epoch chosen for each channel-day: site before data centre, then the latest epoch."""
    return resolved_days(spark, root).select("nslc", "day", "status", "source", "valid_from", "input_unit",
                                             "sensitivity")


def missing_responses(spark: SparkSession, root: str) -> DataFrame:
    """Channel-days whose data no response epoch covers; the signal jobs list these as errors."""
    return resolved_days(spark, root).where(F.col("status") == "missing").select(
        "nslc", "day", F.lit("no response covers the channel-day").alias("error"))


def response_curve(spark: SparkSession, root: str, freqs=None, outputs=("DISP", "VEL", "ACC")) -> DataFrame:
    """Amplitude and phase of every response epoch on a frequency grid, per output."""
    curve = response.response_curve(tables.table(spark, root, "responses"), freqs or DEFAULT_FREQS, outputs)
    return curve.select("network", "station", "location", "channel", "source", "valid_from", "output",
                        "freq_hz", "amplitude", "phase")


def channel_sensitivity(spark: SparkSession, root: str, freq: float = 5.0) -> DataFrame:
    """Ground motion per count of every response epoch at ``freq`` Hz."""
    return response.channel_sensitivity(tables.table(spark, root, "responses"), freq)


def inverse_response(spark: SparkSession, root: str, freqs=None, output: str = "VEL",
                     pre_filt=daily.DEFAULT_PRE_FILT, water_level: float = daily.DEFAULT_WATER_LEVEL) -> DataFrame:
    """Deconvolution filter of every epoch on a grid: pre-filter over the water-levelled response."""
    return response.inverse_response(tables.table(spark, root, "responses"), freqs or DEFAULT_FREQS, output,
                                     pre_filt, water_level)


def _work(resolved: DataFrame, params) -> DataFrame:
    """Work rows with the response and JSON parameters (a literal or a per-row column)."""
    p = F.lit(json.dumps(params)) if isinstance(params, dict) else params
    return daily.response_work(resolved).withColumn("params", p)


def remove_response(spark: SparkSession, root: str, output: str = "VEL", halo_s: int = 1800,
                    pre_filt=daily.DEFAULT_PRE_FILT, water_level: float = daily.DEFAULT_WATER_LEVEL) -> DataFrame:
    """Counts of every channel-day with halos turned into DISP, VEL or ACC by spectral division."""
    records = tables.table(spark, root, "records")
    work = _work(resolved_days(spark, root).where(F.col("status") == "ok"),
                 {"output": output, "halo_s": halo_s, "pre_filt": list(pre_filt), "water_level": water_level})
    out = daily.run_per_day(daily.window_blocks(records, halo_s), work, daily.motion_day, daily.MOTION_SCHEMA)
    return daily.unpack_grid(out, ["nslc", "day", "unit"]).select("nslc", "day", "unit", "ts", "value")


def bandpass_rows(spark: SparkSession, root: str, fmin: float, fmax: float) -> DataFrame:
    records = tables.table(spark, root, "records")
    work = record_days(records).select("nslc", "day", F.lit(json.dumps({"fmin": fmin, "fmax": fmax})).alias("params"))
    return daily.run_per_day(daily.window_blocks(records, None), work, daily.bandpass_day, daily.FILTERED_SCHEMA)


def bandpass(spark: SparkSession, root: str, fmin: float = 2.0, fmax: float = 6.0) -> DataFrame:
    """Causal fourth-order Butterworth band-pass of each filled channel-day series, from rest."""
    out = bandpass_rows(spark, root, fmin, fmax).where(F.col("error").isNull())
    return daily.unpack_grid(out, ["nslc", "day"]).select("nslc", "day", "ts", "value")


def bandpass_errors(spark: SparkSession, root: str, fmin: float = 2.0, fmax: float = 6.0) -> DataFrame:
    """Series whose Nyquist frequency lies below ``fmin``, which cannot be band-passed."""
    return bandpass_rows(spark, root, fmin, fmax).where(F.col("error").isNotNull()).select(
        "nslc", "day", "sampling_rate", "error")


def profile_params(mode: str | None = None, halo_s: int = 1800) -> F.Column:
    """JSON parameters of each channel's spectral profile, chosen by its band code."""
    def as_json(name):
        length, overlap, tmin, tmax = cat.PSD_PROFILES[name]
        d = {"profile": name, "length_s": length, "overlap": overlap, "tmin": tmin, "tmax": tmax, "halo_s": halo_s}
        if mode is not None:
            d["mode"] = mode
        return F.lit(json.dumps(d))
    channel = F.split_part(F.col("nslc"), F.lit("."), F.lit(4))
    first = F.substring(channel, 1, 1)
    freqmax = F.when(first.isin("B", "S"), 25.0).when(first.isin("L", "M"), 1.0).otherwise(50.0)
    return F.when(freqmax > 1, as_json("short")).otherwise(as_json("long"))


def _spectra(spark: SparkSession, root: str, kernel, schema: str, mode: str | None, needs_response: bool) -> DataFrame:
    records = tables.table(spark, root, "records")
    resolved = resolved_days(spark, root)
    if needs_response:
        resolved = resolved.where(F.col("status") == "ok")
    work = _work(resolved, profile_params(mode))
    return daily.seg_start(daily.run_per_day(daily.window_blocks(records, 1800), work, kernel, schema))


def psd_segments(spark: SparkSession, root: str) -> DataFrame:
    """Complete overlapping segments of every channel-day (1800 s or 86400 s by profile)."""
    return _spectra(spark, root, daily.segments_day, daily.SEGMENT_SCHEMA, None, False).select(
        "nslc", "day", "seg_start", "sampling_rate", "samples")


def welch_psd(spark: SparkSession, root: str) -> DataFrame:
    """Averaged periodogram of raw counts for every segment, one row per frequency line."""
    return _spectra(spark, root, daily.welch_day, daily.WELCH_SCHEMA, None, False).select(
        "nslc", "day", "seg_start", "k", "freq_hz", "power")


def psd_to_db(spark: SparkSession, root: str, mode: str = "acceleration") -> DataFrame:
    """Segment power in dB: acceleration after removing the response, or raw counts."""
    return _spectra(spark, root, daily.db_day, daily.DB_SCHEMA, mode, mode != "counts").select(
        "nslc", "day", "seg_start", "k", "freq_hz", "unit", "db")


def psd_period_bins(spark: SparkSession, root: str) -> DataFrame:
    """Acceleration dB of every segment averaged on overlapping log-period bins."""
    return _spectra(spark, root, daily.binned_day, daily.BINNED_SCHEMA, "acceleration", True).select(
        "nslc", "day", "seg_start", "bin", "period_s", "db", "n_lines")


# Reference SQL (DuckDB) restating the jobs above, for tests -------------------

CHOSEN_RESPONSE_SQL = "WITH " + sql.VALID_RECORDS + """,
days AS (SELECT nslc, day, min(start_ts) AS first_ts FROM valid GROUP BY nslc, day),
resp AS (
    SELECT network || '.' || station || '.' || location || '.' || channel AS nslc, source, valid_from, valid_to,
           upper(input_unit) AS input_unit, sensitivity
    FROM responses
),
ranked AS (
    SELECT d.nslc, d.day, r.source, r.valid_from, r.input_unit, r.sensitivity,
           row_number() OVER (PARTITION BY d.nslc, d.day ORDER BY
               CASE r.source WHEN 'site' THEN 0 WHEN 'datacenter' THEN 1 ELSE 2 END, r.valid_from DESC) AS rn
    FROM days d JOIN resp r
      ON r.nslc = d.nslc AND r.valid_from <= d.first_ts AND (r.valid_to IS NULL OR r.valid_to > d.first_ts)
)
SELECT d.nslc, d.day, CASE WHEN k.nslc IS NULL THEN 'missing' ELSE 'ok' END AS status,
       k.source, k.valid_from, k.input_unit, k.sensitivity
FROM days d LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) k ON k.nslc = d.nslc AND k.day = d.day
"""
