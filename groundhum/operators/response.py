"""Instrument responses: epoch resolution and evaluation on frequency grids.

Responses are evaluated in Spark SQL with higher-order functions over the
stage, pole, zero and coefficient arrays, so grids of any size stay in the
JVM.  The NumPy twin in :mod:`groundhum.operators.kernels` serves the
deconvolution kernel and is tested to agree with this one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groundhum.functions import ids
from groundhum.session import small_join

EPOCH_KEYS = ["network", "station", "location", "channel", "source", "valid_from"]
OUTPUT_LEVEL = {"DISP": 0, "VEL": 1, "ACC": 2}  # power of s between displacement and the output

_TWO_PI = 2.0 * math.pi

# Complex response of one stage at angular frequency w, as amplitude and phase.
_STAGE_AMP = """
CASE WHEN upper({st}.kind) = 'PAZ' THEN
    abs(coalesce({st}.gain, 1D) * coalesce({st}.a0, 1D))
    * aggregate(coalesce({st}.zeros, array()), 1D, (acc_z, z) -> acc_z * hypot(-z.re, {w} - z.im))
    / aggregate(coalesce({st}.poles, array()), 1D, (acc_p, p) -> acc_p * hypot(-p.re, {w} - p.im))
WHEN upper({st}.kind) = 'FIR' THEN
    abs(coalesce({st}.gain, 1D)) * hypot(
      aggregate(transform(coalesce({st}.coefficients, array()), (c, k) -> c * cos({w} * k / {st}.input_rate)), 0D, (a, b) -> a + b),
      aggregate(transform(coalesce({st}.coefficients, array()), (c, k) -> -c * sin({w} * k / {st}.input_rate)), 0D, (a, b) -> a + b))
ELSE abs(coalesce({st}.gain, 1D)) END
"""

_STAGE_PHASE = """
(CASE WHEN coalesce({st}.gain, 1D) * (CASE WHEN upper({st}.kind) = 'PAZ' THEN coalesce({st}.a0, 1D) ELSE 1D END) < 0
      THEN pi() ELSE 0D END)
+ CASE WHEN upper({st}.kind) = 'PAZ' THEN
    aggregate(coalesce({st}.zeros, array()), 0D, (acc_z, z) -> acc_z + atan2({w} - z.im, -z.re))
    - aggregate(coalesce({st}.poles, array()), 0D, (acc_p, p) -> acc_p + atan2({w} - p.im, -p.re))
WHEN upper({st}.kind) = 'FIR' THEN
    atan2(
      aggregate(transform(coalesce({st}.coefficients, array()), (c, k) -> -c * sin({w} * k / {st}.input_rate)), 0D, (a, b) -> a + b),
      aggregate(transform(coalesce({st}.coefficients, array()), (c, k) -> c * cos({w} * k / {st}.input_rate)), 0D, (a, b) -> a + b))
    + {w} * (size(coalesce({st}.coefficients, array())) - 1) / (2D * {st}.input_rate)
ELSE 0D END
"""


def unit_level(input_unit: Column) -> Column:
    u = F.upper(input_unit)
    return F.when(u == "M", 0).when(u == "M/S", 1).when(u.isin("M/S**2", "M/S2"), 2)


def response_at(stages: str, input_unit: str, freq: str, output: str) -> tuple[Column, Column]:
    """Amplitude and phase in (-pi, pi] of the response to ``output`` at ``freq`` Hz."""
    w = f"({_TWO_PI}D * {freq})"
    amp = F.expr(f"aggregate({stages}, 1D, (acc_s, st) -> acc_s * ({_STAGE_AMP.format(st='st', w=w)}))")
    phase = F.expr(f"aggregate({stages}, 0D, (acc_s, st) -> acc_s + ({_STAGE_PHASE.format(st='st', w=w)}))")
    power = unit_level(F.col(input_unit)) - F.lit(OUTPUT_LEVEL[output]) if isinstance(output, str) else None
    wcol = F.lit(_TWO_PI) * F.col(freq)
    amp = amp * F.pow(wcol, power.cast("double"))
    phase = phase + power.cast("double") * F.lit(math.pi / 2)
    wrapped = F.atan2(F.sin(phase), F.cos(phase))
    wrapped = F.when(wrapped == F.lit(-math.pi), F.lit(math.pi)).otherwise(wrapped)
    return amp, wrapped


def response_curve(responses: DataFrame, freqs, outputs=("DISP", "VEL", "ACC")) -> DataFrame:
    """Amplitude and phase of every response epoch at each frequency and output."""
    grid = responses.select(*EPOCH_KEYS, "stages", "input_unit",
                            F.explode(F.array(*[F.lit(float(f)) for f in freqs])).alias("freq_hz"))
    parts = []
    for out in outputs:
        amp, phase = response_at("stages", "input_unit", "freq_hz", out)
        parts.append(grid.select(*EPOCH_KEYS, F.lit(out).alias("output"), "freq_hz",
                                 amp.alias("amplitude"), phase.alias("phase")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def channel_sensitivity(responses: DataFrame, freq: float = 5.0) -> DataFrame:
    """Ground motion per count at ``freq``: nm, nm/s and nm/s2 per count."""
    staged = responses.select(*EPOCH_KEYS, "stages", "input_unit", F.lit(float(freq)).alias("_f"))
    cols = []
    for out, name in (("DISP", "disp_nm_per_count"), ("VEL", "vel_nm_s_per_count"), ("ACC", "acc_nm_s2_per_count")):
        amp, _ = response_at("stages", "input_unit", "_f", out)
        cols.append(F.when(amp != 0, F.lit(1e9) / amp).alias(name))
    return staged.select(*EPOCH_KEYS, *cols)


def inverse_response(responses: DataFrame, freqs, output: str = "VEL",
                     pre_filt=(0.01, 0.05, 28.0, 30.0), water_level: float = 60.0) -> DataFrame:
    """Cosine pre-filter times the water-levelled inverse response on a grid."""
    f1, f2, f3, f4 = (float(x) for x in pre_filt)
    grid = responses.select(*EPOCH_KEYS, "stages", "input_unit",
                            F.explode(F.array(*[F.lit(float(f)) for f in freqs])).alias("freq_hz"))
    amp, phase = response_at("stages", "input_unit", "freq_hz", output)
    staged = grid.select(*EPOCH_KEYS, "freq_hz", amp.alias("_a"), phase.alias("_ph"))
    from pyspark.sql import Window
    peak = F.max("_a").over(Window.partitionBy(*EPOCH_KEYS))
    f = F.col("freq_hz")
    taper = (F.when((f < f1) | (f > f4), F.lit(0.0))
             .when(f <= f2, F.lit(0.5) * (F.lit(1.0) - F.cos(F.lit(math.pi) * (f - f1) / F.lit(f2 - f1))))
             .when(f < f3, F.lit(1.0))
             .otherwise(F.lit(0.5) * (F.lit(1.0) + F.cos(F.lit(math.pi) * (f - f3) / F.lit(f4 - f3)))))
    floor = peak * F.lit(10.0 ** (-water_level / 20.0))
    mag = F.greatest(F.col("_a"), floor)
    ok = (F.col("_a") > 0) & F.col("_a").isNotNull()
    inv_re = F.when(ok, taper / mag * F.cos(-F.col("_ph"))).otherwise(F.lit(0.0))
    inv_im = F.when(ok, taper / mag * F.sin(-F.col("_ph"))).otherwise(F.lit(0.0))
    return staged.select(*EPOCH_KEYS, "freq_hz", (inv_re + F.lit(0.0)).alias("inv_re"), (inv_im + F.lit(0.0)).alias("inv_im"))


def channel_days(valid: DataFrame) -> DataFrame:
    """Distinct (nslc, day) of valid records with the day's first sample time."""
    return valid.groupBy("nslc", "day").agg(F.min("start_ts").alias("first_ts"))


def resolve_response(days: DataFrame, responses: DataFrame) -> DataFrame:
    """The response epoch covering each channel-day's first sample.

    Site responses win over data-centre copies, then the latest epoch.  Rows
    without a covering epoch get ``status = 'missing'``.  The response table
    is broadcast only after its size is checked.
    """
    epochs = responses.select(
        ids.nslc().alias("nslc"), "source", "valid_from", "valid_to",
        F.upper("input_unit").alias("input_unit"), "sensitivity", "stages")
    joined = small_join(days, epochs, "nslc", "left")
    covers = ((F.col("valid_from") <= F.col("first_ts"))
              & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("first_ts"))))
    candidate = F.when(covers, F.struct("source", "valid_from", "input_unit", "sensitivity", "stages"))
    priority = F.when(covers, F.struct(
        F.when(F.col("source") == "site", 0).when(F.col("source") == "datacenter", 1).otherwise(2).alias("r"),
        (-ids.micros("valid_from")).alias("v")))
    best = joined.groupBy("nslc", "day", "first_ts").agg(F.min_by(candidate, priority).alias("_r"))
    return best.select(
        "nslc", "day", "first_ts",
        F.when(F.col("_r").isNull(), F.lit("missing")).otherwise(F.lit("ok")).alias("status"),
        "_r.source", "_r.valid_from", "_r.input_unit", "_r.sensitivity", "_r.stages")
