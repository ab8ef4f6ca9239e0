"""Scalar column functions: channel ids, band labels, day keys, wildcards, times."""

from __future__ import annotations

import re

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

US_PER_S = 1_000_000
US_PER_DAY = 86_400 * US_PER_S


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nslc(network="network", station="station", location="location", channel="channel",
         strip_wildcards: bool = False) -> Column:
    """``network.station.location.channel``; an empty location stays empty (``XR.ABC..SHZ``)."""
    parts = [col(c) for c in (network, station, location, channel)]
    if strip_wildcards:
        parts = [F.translate(p, "*?", "") for p in parts]
    return F.concat_ws(".", *parts)


def nslc_parts(nslc_col="nslc") -> list[Column]:
    """The four codes of a dotted id, in order."""
    c = col(nslc_col)
    return [F.split_part(c, F.lit("."), F.lit(i)).alias(name)
            for i, name in enumerate(("network", "station", "location", "channel"), start=1)]


def file_name(path="path") -> Column:
    return F.regexp_extract(col(path), r"([^/]*)$", 1)


def rms_path_keys(path="path") -> list[Column]:
    """Day, channel id and band written in an RMS export path.

    ``csv/YYYY/MM/DD/YYYY-MM-DD_<nslc>_<fmin>_<fmax>Hz.csv``: the id is
    everything between the first ``_`` and the band.
    """
    pattern = r"^(\d{4}-\d{2}-\d{2})_(.*)_([^_]+)_([^_]+)Hz\.csv$"
    name = file_name(path)
    return [
        F.to_date(F.regexp_extract(name, pattern, 1)).alias("day"),
        F.regexp_extract(name, pattern, 2).alias("nslc"),
        F.regexp_extract(name, pattern, 3).cast("double").alias("fmin"),
        F.regexp_extract(name, pattern, 4).cast("double").alias("fmax"),
    ]


def psd_path_keys(path="path") -> list[Column]:
    """Day and channel id of a stored spectra path ``npz/.../YYYY-MM-DD_<nslc>.npz``."""
    pattern = r"^(\d{4}-\d{2}-\d{2})_(.*)\.npz$"
    name = file_name(path)
    return [
        F.to_date(F.regexp_extract(name, pattern, 1)).alias("day"),
        F.regexp_extract(name, pattern, 2).alias("nslc"),
    ]


@F.pandas_udf(T.StringType())
def _one_decimal(values: pd.Series) -> pd.Series:
    # Python's formatting rounds the exact binary value half to even (0.25 -> 0.2,
    # 0.15 -> 0.1); Spark's decimal casts and Java's formatter round a shortened
    # decimal string half up instead.
    return values.map(lambda v: None if pd.isna(v) else "%.1f" % v)


def one_decimal(x) -> Column:
    """A double written with one decimal, rounding half to even on its exact value."""
    return _one_decimal(col(x))


def band_key(fmin="fmin", fmax="fmax") -> Column:
    return F.concat(one_decimal(fmin), F.lit("_"), one_decimal(fmax), F.lit("Hz"))


def band_caption(fmin="fmin", fmax="fmax") -> Column:
    return F.concat(one_decimal(fmin), F.lit("-"), one_decimal(fmax), F.lit(" Hz"))


def wildcard_regex(pattern: str) -> str:
    """A whole-value regular expression for a pattern with ``*`` and ``?``."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def matches(c, pattern: str) -> Column:
    """Whole-value, case-sensitive match of ``*`` / ``?`` patterns; exact patterns use equality."""
    if "*" not in pattern and "?" not in pattern:
        return col(c) == F.lit(pattern)
    return col(c).rlike(wildcard_regex(pattern))


def micros(c) -> Column:
    return F.unix_micros(col(c))


def sample_offset_us(i, rate) -> Column:
    """Offset of sample i: ``i * 1e6 / rate`` microseconds, rounded half up."""
    return F.floor(col(i).cast("double") * F.lit(1e6) / col(rate) + F.lit(0.5)).cast("bigint")


def sample_ts(start, i, rate) -> Column:
    return F.timestamp_micros(micros(start) + sample_offset_us(i, rate))


def epoch_seconds(ts) -> Column:
    return micros(ts).cast("double") / F.lit(1e6)


def day_start_us(day) -> Column:
    return micros(F.to_timestamp(col(day)))
