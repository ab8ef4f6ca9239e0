"""Per channel-day signal processing: Spark groups record blocks, NumPy runs the kernels.

The unit of work is the channel-day.  Spark assigns each record block (an
array of up to a few thousand samples, never single samples) to every day
whose window it touches, shuffles blocks once on ``(nslc, day)``, and pairs
each group with a one-row work table holding the resolved response and the
parameters.  The kernel then merges the blocks into unique samples, fills
gaps on the rate's grid and runs the FFT-based steps Spark has no operator
for.  A group is bounded by sampling rate times the window length (25 hours
with halos), whatever the size of the archive, so a busy channel is split
into as many groups as it has days.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundhum.functions import ids
from groundhum.operators import kernels as K
from groundhum.session import small_join
from groundhum.sources import records as rec

US = 1_000_000
DAY_US = 86_400 * US
EPOCH = dt.date(1970, 1, 1)
DEFAULT_PRE_FILT = (0.01, 0.05, 28.0, 30.0)  # Hz, four corners of the cosine pre-filter
DEFAULT_WATER_LEVEL = 60.0  # dB
EDGE_TOLERANCE = 1e-9  # relative, of the edges of period bins

PACKED_SAMPLES = 1 << 18  # in one row of packed arrays

BLOCK_FIELDS = ["nslc", "day", "file_name", "byte_offset", "rank", "start_us", "sampling_rate", "samples"]


def day_micros(day) -> int:
    return (pd.Timestamp(day).date() - EPOCH).days * DAY_US


def _schema_names(schema: str) -> list[str]:
    return [c.strip().split()[0] for c in schema.split(",")]


# ------------------------------------------------------------------ Spark side


def window_blocks(records: DataFrame, halo_s: int | None) -> DataFrame:
    """Distinct valid record blocks keyed by the channel-days they feed.

    With ``halo_s`` a block goes to every UTC day d whose window
    ``[d - halo, d + 1 day + halo)`` its span touches (one or two days);
    without it, to the UTC day of its first sample.  Only block rows move;
    samples stay packed in their arrays.
    """
    # repeated deliveries travel with their channel-day and are dropped inside the group
    valid = rec.record_span(rec.valid_records(records))
    base = valid.select("nslc", "day", "file_name", "byte_offset", rec.source_rank().alias("rank"),
                        F.col("first_us").alias("start_us"), "last_us", "sampling_rate", "samples")
    if halo_s is None:
        return base.drop("last_us")
    halo_us = int(halo_s) * US
    first = F.date_add(F.to_date(F.timestamp_micros(F.col("start_us") - F.lit(DAY_US + halo_us))), 1)
    last = F.to_date(F.timestamp_micros(F.col("last_us") + F.lit(halo_us)))
    return base.withColumn("day", F.explode(F.sequence(first, last))).drop("last_us")


def response_work(resolved: DataFrame) -> DataFrame:
    """Work rows ``(nslc, day, response)`` with the response as JSON, NULL when missing or in an unknown unit."""
    known = F.upper("input_unit").isin(*sorted({unit for unit, _ in K._UNIT_POWER}))
    payload = F.when((F.col("status") == "ok") & known, F.to_json(F.struct("input_unit", "stages")))
    return resolved.select("nslc", "day", payload.alias("response"))


def run_per_day(blocks: DataFrame, work: DataFrame, kernel, schema: str) -> DataFrame:
    """Brings blocks and work rows together on ``(nslc, day)`` and applies ``kernel(blocks, work)``.

    Only channel-days present in ``work`` produce output, so blocks of other
    channel-days are dropped before the one shuffle of blocks.  A kernel returns
    one frame, or yields several, which leave the task one after the other.
    """
    wanted = small_join(blocks.select(*BLOCK_FIELDS), work.select("nslc", "day").distinct(), ["nslc", "day"], "left_semi")
    numbers = {c: F.lit(0).cast(blocks.schema[c].dataType) for c in ("byte_offset", "rank", "start_us", "sampling_rate")}
    job_fields = work.columns
    rows = wanted.select(*BLOCK_FIELDS, F.lit(False).alias("is_job")).unionByName(
        work.withColumns(numbers | {"is_job": F.lit(True)}), allowMissingColumns=True)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        day = pd.concat(list(frames), ignore_index=True)
        own, jobs = day.loc[~day["is_job"], BLOCK_FIELDS], day.loc[day["is_job"], job_fields]
        del day  # so that a kernel can let go of the samples
        found = kernel(own, jobs)
        yield from [found] if isinstance(found, pd.DataFrame) else found

    return rows.groupBy("nslc", "day").applyInPandas(run, schema)


# ------------------------------------------------------------------ NumPy side


def _block_arrays(blocks: pd.DataFrame, rule: str):
    """Starts, rates, samples and ranks of a channel-day's distinct blocks; the lowest rank is preferred."""
    ordered = blocks.drop_duplicates(["file_name", "byte_offset"]).sort_values(
        ["rank", "file_name", "byte_offset"], kind="stable")
    ranks = np.arange(len(ordered)) if rule == "prefer" else np.zeros(len(ordered), dtype=np.int64)
    return ordered["start_us"].to_numpy(), ordered["sampling_rate"].to_numpy(), ordered["samples"].to_list(), ranks


def _window(day, halo_s: int | None) -> tuple[int | None, int | None]:
    d0 = day_micros(day)
    return (None, None) if halo_s is None else (d0 - halo_s * US, d0 + DAY_US + halo_s * US)


def day_samples(blocks: pd.DataFrame, day, halo_s: int | None, rule: str = "prefer"):
    """``(ts_us, values, rates)`` of the samples of one channel-day in time order, by the ``rule`` of :func:`day_series`."""
    return K.assemble_slice(*_block_arrays(blocks, rule), *_window(day, halo_s), unique=(rule == "prefer"))


def day_grids(blocks: pd.DataFrame, day, halo_s: int | None, rule: str = "prefer") -> list[K.FilledSeries]:
    """Filled regular series of one channel-day, one for each rate, computed where they are read.

    ``rule`` is that of :func:`day_series`.  Samples are merged in parts of about
    ``PACKED_SAMPLES``, so overlapping records need no sort of the whole day.
    They are taken out of ``blocks``, which would otherwise hold them a second time.
    """
    starts, rates, samples, ranks = _block_arrays(blocks, rule)
    blocks.pop("samples")
    sizes = np.array([len(block) for block in samples], dtype=np.int64)
    ends = starts + np.ceil(sizes * 1e6 / rates).astype(np.int64)
    in_time = np.argsort(starts, kind="stable")
    part = np.cumsum(sizes[in_time]) // PACKED_SAMPLES
    borders = np.unique(starts[in_time][1:][part[1:] != part[:-1]]).tolist()
    low, high = _window(day, halo_s)
    grids = {rate: K.GridSamples(float(rate)) for rate in np.unique(rates)}
    for a, b in zip([None, *borders], [*borders, None]):
        a = low if a is None else a if low is None else max(a, low)
        b = high if b is None else b if high is None else min(b, high)
        near = np.flatnonzero((a is None or ends >= a) & (b is None or starts < b) & (sizes > 0))
        ts, values, own_rates = K.assemble_slice(starts[near], rates[near], [samples[i] for i in near], ranks[near], a, b,
                                                 unique=(rule == "prefer"))
        for rate, grid in grids.items():
            chosen = slice(None) if len(grids) == 1 else own_rates == rate
            grid.add(ts[chosen], values[chosen])
    del samples
    return [series for grid in grids.values() if (series := grid.series()).size]


def day_series(blocks: pd.DataFrame, day, halo_s: int | None, rule: str = "prefer", max_gap_s: float | None = None):
    """Filled regular series ``(rate, ts_us, values, filled)`` of one channel-day.

    ``rule='prefer'``: one sample per time, the archive record winning, then
    the lower file name and offset (the day window with halos).
    ``rule='agree'``: samples that agree are kept once, differing ones are
    dropped and become gaps (the record day without halos).
    """
    ts, val, rate = day_samples(blocks, day, halo_s, rule)
    rates = np.unique(blocks["sampling_rate"])
    for r in rates:
        sel = slice(None) if len(rates) == 1 else rate == r
        ts_r, x_r, filled = K.fill_regular(ts[sel], val[sel], r, max_gap_s)
        if ts_r.size:
            yield float(r), ts_r, x_r, filled


def _empty(schema: str) -> pd.DataFrame:
    return pd.DataFrame(columns=_schema_names(schema))


def _packed(schema: str, *values) -> Iterator[pd.DataFrame]:
    """A series as packed rows of up to ``PACKED_SAMPLES``: the arrays among ``values`` are cut, the others repeated."""
    size = next(v.size for v in values if isinstance(v, np.ndarray))
    for a in range(0, size, PACKED_SAMPLES):
        row = tuple(v[a: a + PACKED_SAMPLES] if isinstance(v, np.ndarray) else v for v in values)
        yield pd.DataFrame([row], columns=_schema_names(schema))


def _on_grid(schema: str, nslc: str, day, series: K.FilledSeries, first: int, values: np.ndarray, last) -> Iterator[pd.DataFrame]:
    """``values`` of ``series`` from point ``first`` on, as packed rows for :func:`unpack_grid`."""
    for a in range(0, values.size, PACKED_SAMPLES):
        row = (nslc, day, series.rate, series.t0_us, series.first + first + a, values[a: a + PACKED_SAMPLES], last)
        yield pd.DataFrame([row], columns=_schema_names(schema))


def _job(work: pd.DataFrame):
    job = work.iloc[0]
    params = json.loads(job["params"]) if "params" in work.columns and job["params"] is not None else {}
    response = json.loads(job["response"]) if "response" in work.columns and job["response"] is not None else None
    return job["nslc"], job["day"], params, response


# remove_response -------------------------------------------------------------

MOTION_SCHEMA = "nslc string, day date, sampling_rate double, t0_us bigint, place bigint, value array<double>, unit string"


def motion_day(blocks: pd.DataFrame, work: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Ground motion of one channel-day with halos, by spectral division."""
    if blocks.empty or work.empty:
        return
    nslc, day, params, response = _job(work)
    if response is None:
        return
    for series in day_grids(blocks, day, params.get("halo_s", 1800)):
        y = K.remove_response(series.all_values(), series.rate, response["stages"], response["input_unit"],
                              params["output"], tuple(params.get("pre_filt", DEFAULT_PRE_FILT)),
                              params.get("water_level", DEFAULT_WATER_LEVEL))
        yield from _on_grid(MOTION_SCHEMA, nslc, day, series, 0, y, params["output"])


# filled, tapered and thinned counts --------------------------------------------

FILLED_SCHEMA = "nslc string, day date, sampling_rate double, ts_us array<bigint>, value array<double>, filled array<boolean>"
COUNTS_SCHEMA = "nslc string, day date, sampling_rate double, ts_us array<bigint>, value array<double>"


def filled_day(blocks: pd.DataFrame, work: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Each filled series of one record day."""
    if blocks.empty or work.empty:
        return
    nslc, day, params, _ = _job(work)
    for rate, ts, x, filled in day_series(blocks, day, None, rule="agree", max_gap_s=params["max_gap_s"]):
        yield from _packed(FILLED_SCHEMA, nslc, day, rate, ts, x, filled)


def tapered_day(blocks: pd.DataFrame, work: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Each filled series of one record day without its mean, tapered at both ends."""
    if blocks.empty or work.empty:
        return
    nslc, day, params, _ = _job(work)
    for rate, ts, x, _ in day_series(blocks, day, None, rule="agree"):
        yield from _packed(COUNTS_SCHEMA, nslc, day, rate, ts, K.demean_taper(x, params["fraction"]))


def thinned_day(blocks: pd.DataFrame, work: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Every 4th, 2nd or single sample of each run of equal rate within one UTC day."""
    if blocks.empty or work.empty:
        return
    nslc, day, _, _ = _job(work)
    ts, x, rates = day_samples(blocks, day, 0)
    borders = np.concatenate(([0], np.flatnonzero(rates[1:] != rates[:-1]) + 1, [ts.size]))
    for a, b in zip(borders[:-1], borders[1:]):
        if b > a:
            factor = 4 if rates[a] >= 100 else 2 if rates[a] >= 50 else 1
            yield from _packed(COUNTS_SCHEMA, nslc, day, float(rates[a]) / factor, ts[a:b:factor], x[a:b:factor])


# bandpass --------------------------------------------------------------------

FILTERED_SCHEMA = "nslc string, day date, sampling_rate double, t0_us bigint, place bigint, value array<double>, error string"


def bandpass_day(blocks: pd.DataFrame, work: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Causal Butterworth band-pass of each filled series of one record day."""
    if blocks.empty or work.empty:
        return
    nslc, day, params, _ = _job(work)
    for series in day_grids(blocks, day, None, rule="agree"):
        try:
            h = K.bandpass_impulse(series.size, series.rate, params["fmin"], params["fmax"], params.get("corners", 4))
        except ValueError as err:
            yield pd.DataFrame([(nslc, day, series.rate, None, None, None, str(err))], columns=_schema_names(FILTERED_SCHEMA))
            continue
        for a, y in K.convolved_parts(series.values, series.size, h):
            yield from _on_grid(FILTERED_SCHEMA, nslc, day, series, a, y, None)


# spectra ---------------------------------------------------------------------

SEGMENT_SCHEMA = "nslc string, day date, seg_start_us bigint, sampling_rate double, samples array<double>"
WELCH_SCHEMA = "nslc string, day date, seg_start_us bigint, k int, freq_hz double, power double"
DB_SCHEMA = "nslc string, day date, seg_start_us bigint, k int, freq_hz double, unit string, db double"
BINNED_SCHEMA = ("nslc string, day date, profile string, sampling_rate double, seg_start_us bigint, "
                 "bin int, period_s double, db double, n_lines int")


def _segments(grids: Iterable[K.FilledSeries], params):
    """Complete segments ``(rate, start_us, values)`` of one channel-day with halos."""
    for series in grids:
        t0_us = int(series.times(0, 1)[0])
        for start, a, b in K.segment_starts(series.size, series.rate, params["length_s"], params["overlap"], t0_us, series):
            yield series.rate, start, series.values(a, b)


def segments_day(blocks: pd.DataFrame, work: pd.DataFrame) -> Iterator[pd.DataFrame]:
    if blocks.empty or work.empty:
        return
    nslc, day, params, _ = _job(work)
    for rate, start, x in _segments(day_grids(blocks, day, params.get("halo_s", 1800)), params):
        yield pd.DataFrame([(nslc, day, start, rate, x)], columns=_schema_names(SEGMENT_SCHEMA))


def _welch(segs):
    """``(rate, start, freqs, power)`` of each segment."""
    for rate, start, x in segs:
        yield rate, start, *K.welch_power(x, rate)


def welch_day(blocks: pd.DataFrame, work: pd.DataFrame) -> Iterator[pd.DataFrame]:
    if blocks.empty or work.empty:
        return
    nslc, day, params, _ = _job(work)
    for rate, start, freqs, power in _welch(_segments(day_grids(blocks, day, params.get("halo_s", 1800)), params)):
        yield pd.DataFrame({"nslc": nslc, "day": day, "seg_start_us": start,
                            "k": np.arange(1, freqs.size + 1, dtype=np.int32), "freq_hz": freqs, "power": power})


def power_to_db(power: np.ndarray, freqs: np.ndarray, response, mode: str) -> np.ndarray:
    """dB of segment power: counts, or acceleration after removing the velocity response."""
    if mode == "counts":
        value = power
    else:
        h = K.response(response["stages"], response["input_unit"], "VEL", freqs)
        with np.errstate(divide="ignore", invalid="ignore"):
            value = power * (2 * np.pi * freqs) ** 2 / np.abs(h) ** 2
        value = np.nan_to_num(value, nan=K.SMALLEST_NORMAL, posinf=np.finfo(np.float64).max)
    return 10.0 * np.log10(np.maximum(value, K.SMALLEST_NORMAL))


def db_day(blocks: pd.DataFrame, work: pd.DataFrame) -> Iterator[pd.DataFrame]:
    if blocks.empty or work.empty:
        return
    nslc, day, params, response = _job(work)
    mode = params.get("mode", "acceleration")
    if mode != "counts" and response is None:
        return
    unit = "COUNTS" if mode == "counts" else "ACC"
    for rate, start, freqs, power in _welch(_segments(day_grids(blocks, day, params.get("halo_s", 1800)), params)):
        yield pd.DataFrame({"nslc": nslc, "day": day, "seg_start_us": start,
                            "k": np.arange(1, freqs.size + 1, dtype=np.int32), "freq_hz": freqs,
                            "unit": unit, "db": power_to_db(power, freqs, response, mode)})


def period_bins(freqs: np.ndarray, tmin: float, tmax: float, width: float = 0.025, step: float = 0.0125):
    """Centres and line ranges ``[a, b)`` (lines in ascending period) of each period bin.

    Bin j is centred on ``tmin * 2^(step * j)``, up to and including the first
    centre at or beyond ``tmax``, and takes the lines whose period lies within
    a factor ``2^(width / 2)`` of the centre, ends included.  Edges get
    ``EDGE_TOLERANCE``, since a line exactly on one differs from it by rounding.
    """
    periods = 1.0 / freqs[::-1]
    n_bins = int(np.floor(np.log2(tmax / tmin) / step + 1e-9))
    centres = tmin * 2.0 ** (step * np.arange(n_bins + 2))
    last = int(np.flatnonzero(centres >= tmax)[0])
    centres = centres[: last + 1]
    lo = centres * 2.0 ** (-width / 2) * (1 - EDGE_TOLERANCE)
    hi = centres * 2.0 ** (width / 2) * (1 + EDGE_TOLERANCE)
    a = np.searchsorted(periods, lo, side="left")
    b = np.searchsorted(periods, hi, side="right")
    return centres, a, b


def bin_means(db: np.ndarray, freqs: np.ndarray, tmin: float, tmax: float):
    """Mean dB per period bin with lines; returns ``(bins, centres, means, counts)``."""
    db_asc = db[..., ::-1]
    centres, lo, hi = period_bins(freqs, tmin, tmax)
    has = np.flatnonzero(hi > lo)
    counts = (hi - lo)[has]
    cs = np.concatenate([np.zeros(db_asc.shape[:-1] + (1,)), np.cumsum(db_asc, axis=-1)], axis=-1)
    means = (cs[..., hi[has]] - cs[..., lo[has]]) / counts
    return has.astype(np.int32), centres[has], means, counts.astype(np.int32)


def binned_day(blocks: pd.DataFrame, work: pd.DataFrame) -> pd.DataFrame:
    """Acceleration dB of every complete segment averaged on log-period bins."""
    if blocks.empty or work.empty:
        return _empty(BINNED_SCHEMA)
    nslc, day, params, response = _job(work)
    if params.get("mode", "acceleration") != "counts" and response is None:
        return _empty(BINNED_SCHEMA)
    return binned_series(nslc, day, params, response, day_grids(blocks, day, params.get("halo_s", 1800)))


def binned_series(nslc: str, day, params: dict, response: dict | None,
                  grids: Iterable[K.FilledSeries]) -> pd.DataFrame:
    mode = params.get("mode", "acceleration")
    parts = []
    for rate, start, freqs, power in _welch(_segments(grids, params)):
        db = power_to_db(power, freqs, response, mode)
        bins, centres, means, counts = bin_means(db, freqs, params["tmin"], params["tmax"])
        parts.append(pd.DataFrame({"nslc": nslc, "day": day, "profile": params["profile"], "sampling_rate": rate,
                                   "seg_start_us": start, "bin": bins, "period_s": centres, "db": means,
                                   "n_lines": counts}))
    return pd.concat(parts, ignore_index=True) if parts else _empty(BINNED_SCHEMA)


# rolling RMS of ground motion -----------------------------------------------

RMS_SCHEMA = ("nslc string, day date, unit string, fmin double, fmax double, window_s int, "
              "ts_us bigint, rms double, n bigint")


def rms_day(blocks: pd.DataFrame, work: pd.DataFrame) -> pd.DataFrame:
    """Rolling RMS of every band of one channel-day: counts, ground motion, band-pass, trim.

    Each work row is one band (unit, fmin, fmax, window) of the channel-day;
    the deconvolution is shared by the bands of one unit.
    """
    if blocks.empty or work.empty:
        return _empty(RMS_SCHEMA)
    nslc, day, params, response = _job(work)
    if response is None:
        return _empty(RMS_SCHEMA)
    return rms_series(nslc, day, params, response, json.loads(work.iloc[0]["bands"]),
                      day_grids(blocks, day, params.get("halo_s", 1800)))


def rms_series(nslc: str, day, params: dict, response: dict, bands: list[dict], grids: Iterable[K.FilledSeries]) -> pd.DataFrame:
    d0 = day_micros(day)
    trim_us = params.get("trim_s", 600) * US
    parts = []
    for series in grids:
        motion, rate = {}, series.rate
        first, last = series.searchsorted(d0 - trim_us), series.searchsorted(d0 + DAY_US + trim_us + 1)
        for band in sorted(bands, key=lambda b: b["unit"]):
            unit = band["unit"]
            if band["fmin"] > rate / 2:
                continue
            if unit not in motion:
                motion.clear()  # one unit is held at a time
                motion[unit] = K.remove_response(series.all_values(), rate, response["stages"], response["input_unit"], unit,
                                                 tuple(params.get("pre_filt", DEFAULT_PRE_FILT)),
                                                 params.get("water_level", DEFAULT_WATER_LEVEL))
            y = K.bandpass(motion[unit], rate, band["fmin"], band["fmax"])
            idx, rms, n = K.rolling_rms(y[first:last], rate, band["window_s"])
            parts.append(pd.DataFrame({
                "nslc": nslc, "day": day, "unit": unit, "fmin": band["fmin"], "fmax": band["fmax"],
                "window_s": int(band["window_s"]), "ts_us": series.times_at(first + idx),
                "rms": np.where(np.isnan(rms), None, rms), "n": n}))
    return pd.concat(parts, ignore_index=True) if parts else _empty(RMS_SCHEMA)


# RMS and spectra together ----------------------------------------------------------

BOTH_SCHEMA = RMS_SCHEMA + BINNED_SCHEMA.removeprefix("nslc string, day date")


def rms_and_spectra_day(blocks: pd.DataFrame, work: pd.DataFrame) -> pd.DataFrame:
    """Rows of :func:`rms_day` and of :func:`binned_day` from one assembly of the day's samples.

    RMS rows have no ``profile``, rows of spectra no ``unit``.
    """
    if blocks.empty or work.empty:
        return _empty(BOTH_SCHEMA)
    nslc, day, params, response = _job(work)
    if response is None:
        return _empty(BOTH_SCHEMA)
    grids = list(day_grids(blocks, day, params.get("halo_s", 1800)))
    rms = rms_series(nslc, day, params, response, json.loads(work.iloc[0]["bands"]), grids)
    spectra = binned_series(nslc, day, params, response, grids)
    return pd.concat([rms, spectra], ignore_index=True).reindex(columns=_schema_names(BOTH_SCHEMA))


# rolling RMS of counts ----------------------------------------------------------

COUNTS_RMS_SCHEMA = "nslc string, day date, sampling_rate double, ts_us bigint, rms double, n bigint"


def counts_rms_day(blocks: pd.DataFrame, work: pd.DataFrame) -> pd.DataFrame:
    """Rolling RMS of each filled series of one record day, every half window."""
    if blocks.empty or work.empty:
        return _empty(COUNTS_RMS_SCHEMA)
    nslc, day, params, _ = _job(work)
    parts = []
    for rate, ts, x, _ in day_series(blocks, day, None, rule="agree"):
        idx, rms, n = K.rolling_rms(x, rate, params["window_s"])
        parts.append(pd.DataFrame({"nslc": nslc, "day": day, "sampling_rate": rate, "ts_us": ts[idx],
                                   "rms": np.where(np.isnan(rms), None, rms), "n": n}))
    return pd.concat(parts, ignore_index=True) if parts else _empty(COUNTS_RMS_SCHEMA)


# preview ---------------------------------------------------------------------

PREVIEW_SCHEMA = "nslc string, day date, sampling_rate double, ts_us array<bigint>, value array<double>"


def preview_day(blocks: pd.DataFrame, work: pd.DataFrame) -> pd.DataFrame:
    """Corrected series of one channel-day cut to the day, decimated and scaled for display.

    Returns one packed row (time and value arrays) per sampling rate, so the
    day travels to the next step as a few arrays rather than as rows.
    """
    if blocks.empty or work.empty:
        return _empty(PREVIEW_SCHEMA)
    nslc, day, params, response = _job(work)
    if response is None:
        return _empty(PREVIEW_SCHEMA)
    d0 = day_micros(day)
    rows = []
    for series in day_grids(blocks, day, params.get("halo_s", 1800)):
        rate = series.rate
        first, last = series.searchsorted(d0), series.searchsorted(d0 + DAY_US)
        if first == last:
            continue
        y = K.remove_response(series.all_values(), rate, response["stages"], response["input_unit"], params["unit"],
                              tuple(params.get("pre_filt", DEFAULT_PRE_FILT)),
                              params.get("water_level", DEFAULT_WATER_LEVEL))
        factor = 4 if rate >= 100 else 2 if rate >= 50 else 1
        rows.append((nslc, day, rate / factor, series.times_at(np.arange(first, last, factor)),
                     y[first:last:factor] * params["scale"]))
    if not rows:
        return _empty(PREVIEW_SCHEMA)
    return pd.DataFrame(rows, columns=_schema_names(PREVIEW_SCHEMA))


STATE_SCHEMA = "nslc string, sampling_rate double, day date, n long, state_re array<double>, state_im array<double>"


def _state(row) -> np.ndarray:
    return np.asarray(row.state_re) + 1j * np.asarray(row.state_im)


def _filled_day(pieces: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Times and values of one day of a channel's merged series.

    The pieces hold the day's samples and the nearest sample on either side,
    so gaps are filled as in the whole series, on its one grid, even when the
    day itself has no sample.
    """
    ts = np.concatenate([np.asarray(v, dtype=np.int64) for v in pieces["ts_us"]])
    x = np.concatenate([np.asarray(v, dtype=np.float64) for v in pieces["value"]])
    ts, once = np.unique(ts, return_index=True)
    ts, x, _ = K.fill_regular(ts, x[once], float(pieces["sampling_rate"].iloc[0]),
                              anchor_us=int(pieces["anchor_us"].max()))
    d0 = day_micros(pieces["out_day"].iloc[0])
    used = (ts >= d0) & (ts < d0 + DAY_US)
    return ts[used], x[used]


def state_left(fmin: float, fmax: float):
    """Kernel for one day of a series: what it leaves in a filter at rest."""
    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        nslc, rate, day = pieces[["nslc", "sampling_rate", "out_day"]].iloc[0]
        if fmin > rate / 2:
            return _empty(STATE_SCHEMA)
        x = _filled_day(pieces)[1]
        state = K.BandpassMemory(rate, fmin, fmax).after(x)
        return pd.DataFrame([(nslc, rate, day, x.size, state.real, state.imag)], columns=_schema_names(STATE_SCHEMA))
    return run


def states_before(fmin: float, fmax: float):
    """Kernel for the days of one series: the filter's state at the beginning of each, a few numbers a day."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        memory = K.BandpassMemory(float(pdf["sampling_rate"].iloc[0]), fmin, fmax)
        state, rows = np.zeros(memory.poles.size, np.complex128), []
        for row in pdf.sort_values("day").itertuples():
            rows.append((row.nslc, row.sampling_rate, row.day, row.n, state.real, state.imag))
            state = memory.join(state, row.n, _state(row))
        return pd.DataFrame(rows, columns=_schema_names(STATE_SCHEMA))
    return run


def filter_day(fmin: float, fmax: float):
    """Kernel for one day of a series, band-passed from the state in which the day before left the filter."""
    def run(pieces: pd.DataFrame, states: pd.DataFrame) -> pd.DataFrame:
        if states.empty:
            return _empty(PREVIEW_SCHEMA)
        before = next(states.itertuples())
        ts, x = _filled_day(pieces)
        echo = K.BandpassMemory(before.sampling_rate, fmin, fmax).echo(_state(before), x.size)
        return pd.DataFrame([(before.nslc, before.day, before.sampling_rate, ts,
                              K.bandpass(x, before.sampling_rate, fmin, fmax) + echo)],
                            columns=_schema_names(PREVIEW_SCHEMA))
    return run


def unpack(df: DataFrame, keys: list[str], *more: str) -> DataFrame:
    """One row per element of the packed ``ts_us``, ``value`` and ``more`` arrays, with ``ts``."""
    rows = df.select(*keys, "ts_us", *more, F.posexplode("value").alias("_i", "value"))
    return with_ts(rows.select(*keys, "value", *[F.col(c)[F.col("_i")].alias(c) for c in ("ts_us", *more)]))


def unpack_grid(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per element of packed ``value`` arrays, with ``ts`` from its place on the grid that starts at ``t0_us``."""
    rows = df.select(*keys, "t0_us", "place", "sampling_rate", F.posexplode("value").alias("_i", "value"))
    ts_us = F.col("t0_us") + ids.sample_offset_us(F.col("place") + F.col("_i"), "sampling_rate")
    return rows.select(*keys, F.timestamp_micros(ts_us).alias("ts"), "value")


def with_ts(df: DataFrame, name: str = "ts", source: str = "ts_us") -> DataFrame:
    """Replaces a microsecond column by a timestamp column."""
    return df.withColumn(name, F.timestamp_micros(F.col(source))).drop(source)


def seg_start(df: DataFrame) -> DataFrame:
    return df.withColumn("seg_start", F.timestamp_micros("seg_start_us")).drop("seg_start_us")

