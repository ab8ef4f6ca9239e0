"""Analytics over stored segment spectra: histograms, percentiles, cells, noise models.

Spectra are stored one row per segment with a ``db`` array over period
bins.  Most operators here work on the array with higher-order functions
and only explode to one row per element where the result is per bin.  The
dB histogram of a period bin has at most 1,200 cells, so every grouping
after it is bounded regardless of how many segments were stored.
"""

from __future__ import annotations

import bisect
import math

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groundhum.functions import ids
from groundhum.operators import series
from groundhum.operators.daily import EDGE_TOLERANCE
from groundhum.session import small_join
from groundhum.sources import psd_store

DB_MIN, DB_MAX, DB_STEP = -200.0, 100.0, 0.25  # dB histogram range and bin width
N_DB_BINS = int(round((DB_MAX - DB_MIN) / DB_STEP))  # 1,200 bins, closed on the right
CELL_HALF_OCTAVE = 0.00625  # spectrogram cell edges lie this many octaves either side of a bin centre

# Peterson (1993) new low noise model: (period from, s; a; b), level a + b * log10(T) dB
# re 1 (m/s^2)^2/Hz; each piece holds up to the next, the last up to 100,000 s.
LOW_NOISE_MODEL = [
    (0.10, -162.36, 5.64), (0.17, -166.70, 0.00), (0.40, -170.00, -8.30), (0.80, -166.40, 28.90),
    (1.24, -168.60, 52.48), (2.40, -159.98, 29.81), (4.30, -141.10, 0.00), (5.00, -71.36, -99.77),
    (6.00, -97.26, -66.49), (10.00, -132.18, -31.57), (12.00, -205.27, 36.16), (15.60, -37.65, -104.33),
    (21.90, -114.37, -47.10), (31.60, -160.58, -16.28), (45.00, -187.50, 0.00), (70.00, -216.47, 15.70),
    (101.00, -185.00, 0.00), (154.00, -168.34, -7.61), (328.00, -217.43, 11.90), (600.00, -258.28, 26.60),
    (10000.00, -346.88, 48.75),
]
# Peterson (1993) new high noise model, same layout.
HIGH_NOISE_MODEL = [
    (0.10, -108.73, -17.23), (0.22, -150.34, -80.50), (0.32, -122.31, -23.87), (0.80, -116.85, 32.51),
    (3.80, -108.48, 18.08), (4.60, -74.66, -32.95), (6.30, 0.66, -127.18), (7.90, -93.37, -22.42),
    (15.40, 73.54, -162.98), (20.00, -151.52, 10.01), (354.80, -206.66, 31.63),
]
MODEL_PERIOD_MIN, MODEL_PERIOD_MAX = 0.1, 100_000.0


def model_level(model, period: Column) -> Column:
    """Level of a piecewise noise model at ``period`` seconds; NULL outside 0.1 to 100,000 s."""
    logt = F.log10(period)
    expr = None
    for i, (start, a, b) in enumerate(model):
        end = model[i + 1][0] if i + 1 < len(model) else MODEL_PERIOD_MAX
        cond = (period >= F.lit(start)) & ((period < F.lit(end)) if i + 1 < len(model) else (period <= F.lit(end)))
        level = F.lit(a) + F.lit(b) * logt
        expr = F.when(cond, level) if expr is None else expr.when(cond, level)
    return expr


def db_bin(db: Column) -> Column:
    """Histogram bin of a dB value, closed on the right: ceil((db + 200) / 0.25) - 1 in 0..1199."""
    raw = F.ceil((db + F.lit(-DB_MIN)) / F.lit(DB_STEP)).cast("int") - F.lit(1)
    return F.least(F.greatest(raw, F.lit(0)), F.lit(N_DB_BINS - 1))


def merged_long(merged: DataFrame) -> DataFrame:
    """Merged segments in long form without NaN elements, with ``period_s``."""
    return psd_store.long_form(merged, keep_nan=False)


def histogram(long_rows: DataFrame) -> DataFrame:
    """Segments per (nslc, period bin, dB bin) with probability and cumulative share.

    Counting is a partial/final aggregation; the running share then uses a
    window over one period bin, at most 1,200 rows.
    """
    counted = long_rows.groupBy("nslc", "bin", db_bin(F.col("db")).alias("db_bin")).agg(
        F.count("*").alias("n"), F.first("period_min").alias("period_min"))
    per_bin = Window.partitionBy("nslc", "bin")
    running = per_bin.orderBy("db_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (counted.withColumn("total", F.sum("n").over(per_bin))
            .withColumn("cum_n", F.sum("n").over(running))
            .select("nslc", "bin", "db_bin", (F.lit(DB_MIN) + F.lit(DB_STEP) * F.col("db_bin")).alias("db_low"),
                    "n", (F.col("n") / F.col("total")).alias("probability"),
                    (F.col("cum_n") / F.col("total")).alias("cumulative"),
                    "cum_n", "total", "period_min"))


def percentiles(hist: DataFrame, ps=(5, 50, 95)) -> DataFrame:
    """Lower edge of the first dB bin whose running count reaches p percent, per period bin."""
    aggs = [F.min(F.when(F.lit(100) * F.col("cum_n") >= F.lit(int(p)) * F.col("total"), F.col("db_bin")))
            .alias(f"_b{int(p)}") for p in ps]
    grouped = hist.groupBy("nslc", "bin").agg(F.first("period_min").alias("period_min"),
                                               F.first("total").alias("n_segments"), *aggs)
    pairs = F.array(*[F.struct(F.lit(int(p)).alias("percentile"), F.col(f"_b{int(p)}").alias("b")) for p in ps])
    out = grouped.select("nslc", "bin", "period_min", "n_segments", F.explode(pairs).alias("_p"))
    period = psd_store.bin_period("period_min", "bin")
    return out.select("nslc", "bin", F.col("_p.percentile").alias("percentile"), period.alias("period_s"),
                      (F.lit(1.0) / period).alias("freq_hz"),
                      (F.lit(DB_MIN) + F.lit(DB_STEP) * F.col("_p.b")).alias("db"), "n_segments")


def finite_db() -> Column:
    return F.filter("db", lambda x: ~F.isnan(x))


def extent(merged: DataFrame) -> DataFrame:
    """First segment start, last start plus one step, and the dB range, per channel."""
    staged = merged.select("nslc", "seg_start", "step_s", finite_db().alias("_db"))
    agg = staged.groupBy("nslc").agg(
        F.min("seg_start").alias("t_first"),
        F.max_by(F.col("step_s"), F.col("seg_start")).alias("_step"),
        F.max("seg_start").alias("_last"),
        F.min(F.array_min("_db")).alias("db_min"), F.max(F.array_max("_db")).alias("db_max"))
    t_last = F.timestamp_micros(ids.micros("_last") + F.round(F.col("_step") * F.lit(1e6)).cast("bigint"))
    return agg.select("nslc", "t_first", t_last.alias("t_last"),
                      F.col("db_min").cast("double").alias("db_min"), F.col("db_max").cast("double").alias("db_max"))


def gapless_runs(merged: DataFrame, step_s: float | None = None) -> DataFrame:
    """Adds ``run_id``: 1, then one more at each segment not exactly one step after the previous."""
    step = F.col("step_s") if step_s is None else F.lit(float(step_s))
    staged = merged.withColumn("_chunk", F.to_date("seg_start")).withColumn("_us", ids.micros("seg_start"))
    prev = series.previous_value(staged, ["nslc"], "_us", "_chunk", "_before")
    diff_us = F.col("_us") - F.col("_before")
    new_run = F.when(F.col("_before").isNull() | (diff_us != F.round(step * F.lit(1e6)).cast("bigint")), 1).otherwise(0)
    runs = series.running_sum(prev.withColumn("_new", new_run), ["nslc"], ["_us"], "_chunk", "_new", "run_id")
    return runs.withColumn("run_id", F.col("run_id").cast("int")).drop("_chunk", "_us", "_before", "_new")


def cells(runs: DataFrame, fmin: float, fmax: float, clim: tuple[float, float] | None = None) -> DataFrame:
    """One drawable cell per segment and period bin inside [fmin, fmax] Hz."""
    exploded = runs.select("nslc", "run_id", "seg_start", "step_s", "first_bin", "period_min",
                           F.posexplode("db").alias("_k", "_db")).where(~F.isnan("_db"))
    j = F.col("first_bin") + F.col("_k")
    centre = F.col("period_min") * F.pow(F.lit(2.0), F.lit(0.0125) * j)
    staged = exploded.select("nslc", "run_id", "seg_start", "step_s", j.cast("int").alias("bin"),
                             centre.alias("_c"), F.col("_db").cast("double").alias("db"))
    kept = staged.where((F.lit(1.0) / F.col("_c") >= F.lit(float(fmin))) & (F.lit(1.0) / F.col("_c") <= F.lit(float(fmax))))
    db = F.col("db")
    if clim is not None:
        db = F.least(F.greatest(db, F.lit(float(clim[0]))), F.lit(float(clim[1])))
    t1 = F.timestamp_micros(ids.micros("seg_start") + F.round(F.col("step_s") * F.lit(1e6)).cast("bigint"))
    edge = 2.0 ** CELL_HALF_OCTAVE
    return kept.select("nslc", "run_id", F.col("seg_start").alias("t0"), t1.alias("t1"), "bin",
                       (F.lit(1.0) / (F.col("_c") * F.lit(edge))).alias("f_low"),
                       (F.lit(1.0) / (F.col("_c") / F.lit(edge))).alias("f_high"), db.alias("db"))


def spectral_axis(pcts: DataFrame, channels: DataFrame) -> DataFrame:
    """Percentile points on the axis of each channel's figure (frequency or period).

    ``channels`` has one row per nslc with ``freqmin`` and ``freqmax``; it is
    broadcast once its size is checked.
    """
    joined = small_join(pcts, channels.select("nslc", "freqmin", "freqmax"), "nslc")
    fmin_, fmax_ = F.col("freqmin"), F.col("freqmax")
    freq_axis = fmax_ > F.lit(1.0)
    x = F.when(freq_axis, F.col("freq_hz")).otherwise(F.col("period_s"))
    lo = F.when(freq_axis, fmin_).otherwise(F.floor(F.try_divide(F.lit(1.0), fmax_)))
    hi = F.when(freq_axis, fmax_).otherwise(F.floor(F.try_divide(F.lit(1.0), fmin_)))
    out = joined.select("nslc", "bin", "percentile",
                        F.when(freq_axis, F.lit("frequency")).otherwise(F.lit("period")).alias("axis"),
                        x.alias("x"), "db", lo.alias("_lo"), hi.alias("_hi"))
    return out.where(F.col("x").isNotNull() & F.col("_lo").isNotNull() & F.col("_hi").isNotNull()
                     & (F.col("x") >= F.col("_lo")) & (F.col("x") <= F.col("_hi"))).drop("_lo", "_hi")


def compare_noise_models(pcts: DataFrame) -> DataFrame:
    """Low and high noise model levels beside each percentile point, with the margins."""
    period = F.col("period_s")
    low = model_level(LOW_NOISE_MODEL, period)
    high = model_level(HIGH_NOISE_MODEL, period)
    staged = pcts.select("nslc", "bin", "percentile", "period_s", "db", low.alias("low_db"), high.alias("high_db"))
    return staged.select("*", (F.col("db") - F.col("low_db")).alias("above_low"),
                         (F.col("high_db") - F.col("db")).alias("below_high"))


def noise_model_exceedance(long_rows: DataFrame) -> DataFrame:
    """Share of segments above the high model or below the low one, per channel and period bin."""
    period = F.col("period_s")
    inside = (period >= F.lit(MODEL_PERIOD_MIN)) & (period <= F.lit(MODEL_PERIOD_MAX))
    staged = long_rows.where(inside).select(
        "nslc", "bin", "period_s", "db",
        model_level(LOW_NOISE_MODEL, period).alias("_low"), model_level(HIGH_NOISE_MODEL, period).alias("_high"))
    agg = staged.groupBy("nslc", "bin").agg(
        F.first("period_s").alias("period_s"), F.count("*").alias("n"),
        F.count_if(F.col("db") > F.col("_high")).alias("_above"),
        F.count_if(F.col("db") < F.col("_low")).alias("_below"))
    return agg.select("nslc", "bin", "period_s", "n", (F.col("_above") / F.col("n")).alias("frac_above_high"),
                      (F.col("_below") / F.col("n")).alias("frac_below_low"))


ORDERED_SCHEMA = "nslc string, day date, seg_start timestamp"


def _accept_in_order(pdf: pd.DataFrame) -> pd.DataFrame:
    """Greedy acceptance of one channel's segments in (day, seg_start) order.

    All segments of a channel have one length, so among those accepted only the
    next on either side can share the most time with a new one.
    """
    pdf = pdf.sort_values(["day", "seg_us"], kind="stable")
    length = int(round(pdf["ppsd_length"].iloc[0] * 1e6))
    gap = length - pdf["overlap"].iloc[0] * pdf["ppsd_length"].iloc[0] * 1e6 - 1e-6  # least distance of two starts
    accepted: list[int] = []
    keep = np.zeros(len(pdf), dtype=bool)
    for i, start in enumerate(pdf["seg_us"].tolist()):
        at = bisect.bisect_left(accepted, start)
        if (at == 0 or start - accepted[at - 1] >= gap) and (at == len(accepted) or accepted[at] - start >= gap):
            accepted.insert(at, start)
            keep[i] = True
    out = pdf[keep]
    return pd.DataFrame({"nslc": out["nslc"], "day": out["day"],
                         "seg_start": pd.to_datetime(out["seg_us"], unit="us", utc=True)})


def merge_ordered(rows: DataFrame) -> DataFrame:
    """Segments accepted in day order when they overlap accepted ones by at most the overlap.

    The rule depends on the visiting order, so each channel is one group;
    only (day, start, length, overlap) travel to it, a few bytes per segment.
    """
    slim = rows.select("nslc", "day", ids.micros("seg_start").alias("seg_us"), "ppsd_length", "overlap")
    return slim.groupBy("nslc").applyInPandas(_accept_in_order, ORDERED_SCHEMA)



def period_bin_means(lines: DataFrame, tmin: float, tmax: float, width: float = 0.025,
                     step: float = 0.0125) -> DataFrame:
    """Mean dB of the frequency lines in each overlapping log-period bin, in Spark SQL.

    ``lines`` has ``nslc, day, seg_start, freq_hz, db``.  Bin j is centred on
    ``tmin * 2^(step * j)`` (up to the first centre at or beyond ``tmax``) and
    takes the lines whose period is within ``2^(width / 2)`` of it.  A line
    belongs to the few bins ``j`` with ``|log2(T / tmin) / step - j| <=
    width / (2 * step)``, so it is sent to exactly those bins and averaged
    there: no bin table is joined.
    """
    last_bin = int(math.ceil(math.log2(tmax / tmin) / step - 1e-9))
    pos = F.log2((F.lit(1.0) / F.col("freq_hz")) / F.lit(tmin)) / F.lit(step)
    half = width / (2 * step)
    lo = F.greatest(F.ceil(pos - F.lit(half) - F.lit(1e-9)), F.lit(0)).cast("int")
    hi = F.least(F.floor(pos + F.lit(half) + F.lit(1e-9)), F.lit(last_bin)).cast("int")
    spread = lines.where(F.col("freq_hz") > 0).withColumn(
        "bin", F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))))
    centre = F.lit(tmin) * F.pow(F.lit(2.0), F.lit(step) * F.col("bin"))
    edge = 2.0 ** (width / 2) * (1 + EDGE_TOLERANCE)
    period = F.lit(1.0) / F.col("freq_hz")
    inside = (period >= centre / F.lit(edge)) & (period <= centre * F.lit(edge))
    return (spread.where(inside).groupBy("nslc", "day", "seg_start", "bin")
            .agg(F.avg("db").alias("db"), F.count("*").cast("int").alias("n_lines"))
            .withColumn("period_s", F.lit(tmin) * F.pow(F.lit(2.0), F.lit(step) * F.col("bin")))
            .select("nslc", "day", "seg_start", "bin", "period_s", "db", "n_lines"))
