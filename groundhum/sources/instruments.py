"""Nominal pole/zero sensor responses, usable where no instrument metadata is stored.

Each entry becomes one response row with a single PAZ stage, so the same
response operators evaluate it (for example to compare a channel with a
sensor type's nominal curve).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

# Nominal sensor poles and zeros (rad/s) and normalisation gain of three common sensors:
# L22 and ZM500 geophones (unit gain) and the T120 broadband seismometer.
POLES_AND_ZEROS = {
    "L22": {"poles": [-8.886 + 8.886j, -8.886 - 8.886j], "zeros": [0j, 0j], "gain": 1.0},
    "T120": {"poles": [-0.03859 + 0.03649j, -0.03859 - 0.03649j, -32.55 + 0j, -142 + 0j, -364 + 404j, -364 - 404j,
                       -1260 + 0j, -4900 + 5200j, -4900 - 5200j, -7100 + 1700j, -7100 - 1700j],
             "zeros": [0j, 0j, -31.63 + 0j, -160 + 0j, -350 + 0j, -3177 + 0j], "gain": 8.31871e17},
    "ZM500": {"poles": [-4.44 - 4.44j, -4.44 + 4.44j], "zeros": [0j, 0j], "gain": 1.0},
}

RESPONSE_SCHEMA = (
    "network string, station string, location string, channel string, source string, valid_from timestamp, "
    "valid_to timestamp, input_unit string, output_unit string, sensitivity double, sensitivity_freq double, "
    "stages array<struct<kind string, gain double, a0 double, poles array<struct<re double, im double>>, "
    "zeros array<struct<re double, im double>>, coefficients array<double>, input_rate double>>")


def paz_stage(name: str, a0: float | None = None) -> dict:
    spec = POLES_AND_ZEROS[name]
    roots = lambda xs: [{"re": float(z.real), "im": float(z.imag)} for z in xs]
    return {"kind": "PAZ", "gain": 1.0, "a0": float(spec["gain"] if a0 is None else a0),
            "poles": roots(spec["poles"]), "zeros": roots(spec["zeros"]), "coefficients": None, "input_rate": None}


def nominal_responses(spark: SparkSession, names=tuple(POLES_AND_ZEROS), input_unit: str = "M/S") -> DataFrame:
    """One response row per named sensor (network ``NOMINAL``, station = sensor name)."""
    start = dt.datetime(1970, 1, 1)
    rows = [("NOMINAL", name, "", "PAZ", "nominal", start, None, input_unit, "COUNTS", 1.0, 1.0, [paz_stage(name)])
            for name in names]
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)
