"""Analytics over stored RMS series: smoothing, clipping, band joins, thinning, ranges.

Inputs are rows of the RMS store or of loaded CSV exports, one series per
channel and band.  Order-dependent steps (smoothing, thinning) number rows
day by day (see :mod:`groundhum.operators.series`), so a channel with a long
history is never held by one task; per-day groups are bounded by the number
of RMS rows in a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundhum.operators import quantiles, series

BAND = ["nslc", "fmin", "fmax"]


def smooth_rms(rows: DataFrame, n: int = 1) -> DataFrame:
    """Centred mean of ``n`` rows, NULL unless the whole frame exists and holds no NULL.

    The frame of row k is k - n // 2 .. k + (n - 1) // 2.  Rows are numbered
    per series with ``seq``; the frame is then an equi-join on shifted
    sequence numbers, so no window spans a whole series.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    if "seq" not in rows.columns:
        rows = series.row_numbers(rows.withColumn("_chunk", F.to_date("ts")), BAND, ["ts"], "_chunk", "seq").drop("_chunk")
    before, after = n // 2, (n - 1) // 2
    if n == 1:
        return rows.select(*BAND, "ts", "rms", F.col("rms").alias("smoothed"))
    offsets = F.sequence(F.col("seq") - F.lit(after), F.col("seq") + F.lit(before))
    # each row is sent to the n frames that contain it (n is small)
    members = rows.select(*BAND, F.explode(offsets).alias("seq"), "rms")
    frames = members.groupBy(*BAND, "seq").agg(
        F.count("*").alias("_n"), F.count("rms").alias("_nn"), F.avg("rms").alias("_avg"))
    total = rows.groupBy(*BAND).agg(F.max("seq").alias("_last"))
    joined = rows.join(frames, [*BAND, "seq"], "left").join(total, BAND, "left")
    inside = ((F.col("seq") - before >= 1) & (F.col("seq") + after <= F.col("_last"))
              & (F.col("_nn") == n))
    return joined.select(*BAND, "ts", "rms", F.when(inside, F.col("_avg")).alias("smoothed"))


def clip_daily_quantile(rows: DataFrame, q: float = 0.999) -> DataFrame:
    """Clamps rms into [0, Q], Q the linearly interpolated quantile q of its (nslc, day, band).

    Exact ``percentile`` is a bounded aggregate here: a channel-day-band holds
    at most a few hundred RMS rows.
    """
    keys = ["nslc", "day", "fmin", "fmax"]
    qv = rows.where(F.col("rms").isNotNull()).groupBy(*keys).agg(
        F.percentile(F.col("rms"), F.lit(float(q))).alias("q_value"))
    joined = rows.join(qv, keys, "left")
    clipped = F.least(F.greatest(F.col("rms"), F.lit(0.0)), F.col("q_value"))
    return joined.select(*keys, "ts", "rms", "q_value",
                         F.when(F.col("rms").isNotNull(), clipped).alias("clipped"))


def join_bands(rows: DataFrame, band_a: tuple[float, float], band_b: tuple[float, float]) -> DataFrame:
    """Inner join of two bands of a channel on time: ``rms`` from a, ``rms2`` from b."""
    a = rows.where((F.col("fmin") == band_a[0]) & (F.col("fmax") == band_a[1])).select("nslc", "ts", "rms")
    b = rows.where((F.col("fmin") == band_b[0]) & (F.col("fmax") == band_b[1])).select(
        "nslc", "ts", F.col("rms").alias("rms2"))
    return a.join(b, ["nslc", "ts"], "inner")


def stride(rows: DataFrame, step: int, offset: int = 0) -> DataFrame:
    """Keeps rows with (seq - 1) mod step = offset mod step."""
    if step < 1 or offset < 0:
        raise ValueError("step must be >= 1 and offset >= 0")
    return rows.where(F.pmod(F.col("seq") - 1, F.lit(step)) == F.lit(offset % step)).select(
        *BAND, "seq", "ts", "rms")


def robust_ranges(scaled: DataFrame, value: str = "value") -> DataFrame:
    """Display bounds per channel and band: max(q90(1.5 v), 1) and 1.05 max|v|.

    A channel's whole history feeds its bounds, so the exact q90 comes from
    the sketch-guided selection rather than from one group holding every
    value.
    """
    v = F.col(value)
    present = scaled.where(v.isNotNull()).select(*BAND, (F.lit(1.5) * v).alias("_x"), F.abs(v).alias("_a"))
    q90 = quantiles.exact_quantile_guided(present, BAND, "_x", 0.9)
    peak = present.groupBy(*BAND).agg(F.max("_a").alias("_peak"))
    return (q90.join(peak, BAND)
            .select(*BAND, F.greatest(F.col("q"), F.lit(1.0)).alias("ylim_q90"),
                    (F.lit(1.05) * F.col("_peak")).alias("ylim_peak")))


def daily_summary(rows: DataFrame) -> DataFrame:
    """Count, NULL count, median, minimum and maximum per channel, UTC day of ts and band."""
    return rows.groupBy("nslc", F.to_date("ts").alias("day"), "fmin", "fmax").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("rms").isNull()).alias("n_null"),
        F.percentile("rms", F.lit(0.5)).alias("median"),
        F.min("rms").alias("min"), F.max("rms").alias("max"))


def approx_quantiles(rows: DataFrame, percentiles=(5, 50, 95), accuracy: int = 1000) -> DataFrame:
    """Approximate percentiles of non-NULL rms per channel and band, rank error below 1 / accuracy.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches map-side, so a channel with years of history costs no more
    memory than a short one.
    """
    ps = [int(p) for p in percentiles]
    agg = rows.where(F.col("rms").isNotNull()).groupBy(*BAND).agg(
        F.percentile_approx("rms", [p / 100.0 for p in ps], accuracy).alias("_q"),
        F.count("*").alias("n"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("_q").alias("v"))
    return agg.select(*BAND, "n", F.inline(pairs)).select(
        *BAND, F.col("p").cast("int").alias("percentile"), F.col("v").alias("rms"), "n")


def scale_rows(rows: DataFrame) -> DataFrame:
    """RMS rows in display units (see :func:`groundhum.operators.samples.scale_units`)."""
    from groundhum.operators.samples import scale_units
    return scale_units(rows, "rms", "unit").select(*BAND, "ts", "unit", "display_unit", "value")


def number_series(rows: DataFrame, keys=BAND) -> DataFrame:
    """Adds ``seq`` 1, 2, ... per series in ts order, computed day by day."""
    staged = rows.withColumn("_chunk", F.to_date("ts"))
    return series.row_numbers(staged, list(keys), ["ts"], "_chunk", "seq").drop("_chunk")

