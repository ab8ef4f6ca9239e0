"""Channel catalog: loading, processing groups and their presets.

The catalog is a pipe-separated list of ``network|station|location|channel|tag``
lines.  Each processing group selects channels by tag and channel-code
patterns and fixes the frequency band and ground-motion unit of its RMS.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from groundhum.functions import ids

CATALOG_SCHEMA = T.StructType([
    T.StructField("network", T.StringType()), T.StructField("station", T.StringType()),
    T.StructField("location", T.StringType()), T.StructField("channel", T.StringType()),
    T.StructField("tag", T.StringType()),
])

# Processing groups: (group, fmin Hz, fmax Hz, RMS unit).
GROUP_BANDS = [
    ("MURU", 8.0, 16.0, "VEL"),
    ("SEQ", 0.00001, 0.1, "ACC"),
    ("ACCELERO", 2.0, 6.0, "ACC"),
    ("SH", 2.0, 6.0, "DISP"),
    ("BH", 2.0, 6.0, "DISP"),
]
GROUPS = [g for g, *_ in GROUP_BANDS]

# Lowest frequency, Hz, shown on a group's spectrum figures.
GROUP_FREQMIN = {"MURU": 0.1, "SEQ": 0.001, "ACCELERO": 1.0, "SH": 0.1, "BH": 0.1}

# RMS window in seconds for a dated run and for a "last N days" run.
WINDOW_S = {"dated": 1800, "recent": 600}

# Spectral profiles: segment length s, overlap fraction, shortest and longest period s.
PSD_PROFILES = {
    "short": (1800.0, 0.5, 0.02, 100.0),
    "long": (86400.0, 0.1, 1.0, 1000.0),
}


def read_catalog_text(spark: SparkSession, path: str) -> DataFrame:
    """Reads pipe-separated catalog lines; an empty location stays the empty string."""
    df = spark.read.csv(path, sep="|", schema=CATALOG_SCHEMA, header=False)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CATALOG_SCHEMA.fieldNames()])


def _full(c: str, pattern: str) -> Column:
    return F.col(c).rlike(f"^{pattern}$")


def group_membership() -> dict[str, Column]:
    """Predicate of each processing group on a catalog row (tag compared trimmed)."""
    tag = F.trim(F.col("tag"))
    not_muru = tag != "MURU"
    return {
        "MURU": (tag == "MURU") & _full("channel", "[HE][HP][ZNE]"),
        "SEQ": (tag == "SEQ") & _full("channel", "[LM]A[NE]"),
        "ACCELERO": not_muru & (_full("channel", "[BH]N[ZNE]") | (F.col("station") == "SMFF")),
        "SH": not_muru & (_full("channel", "[ES]H[ZNE]") | (F.col("station") == "SFTF")),
        "BH": not_muru & _full("channel", "[BH]H[ZNE]"),
    }


def freqmax() -> Column:
    """Upper frequency by the channel's band code: B, S 25 Hz; L, M 1 Hz; else 50 Hz."""
    first = F.substring("channel", 1, 1)
    return (F.when(first.isin("B", "S"), F.lit(25.0))
            .when(first.isin("L", "M"), F.lit(1.0)).otherwise(F.lit(50.0)))


def _preset(grp: Column, index: int) -> Column:
    expr = None
    for row in GROUP_BANDS:
        value = F.lit(row[index])
        expr = F.when(grp == row[0], value) if expr is None else expr.when(grp == row[0], value)
    return expr


def group_freqmin(grp: Column) -> Column:
    expr = None
    for g, v in GROUP_FREQMIN.items():
        expr = F.when(grp == g, F.lit(v)) if expr is None else expr.when(grp == g, F.lit(v))
    return expr


def channel_groups(catalog: DataFrame, mode: str = "dated", groups=None) -> DataFrame:
    """One row per processing group and distinct channel, with band, unit and profile."""
    if mode not in WINDOW_S:
        raise ValueError(f"mode must be one of {sorted(WINDOW_S)}, not {mode!r}")
    wanted = list(groups) if groups is not None else GROUPS
    unknown = [g for g in wanted if g not in GROUPS]
    if unknown:
        raise ValueError(f"unknown processing group(s): {unknown}")
    member = group_membership()
    tagged = catalog.select(
        "network", "station", "location", "channel", F.trim("tag").alias("tag"),
        ids.nslc(strip_wildcards=True).alias("nslc"),
        F.array_compact(F.array(*[F.when(member[g], F.lit(g)) for g in wanted])).alias("_groups"))
    rows = tagged.select("*", F.explode("_groups").alias("grp")).drop("_groups")
    one = rows.groupBy("grp", "nslc").agg(
        F.first("network").alias("network"), F.first("station").alias("station"),
        F.first("location").alias("location"), F.first("channel").alias("channel"),
        F.min("tag").alias("tag"))
    fmax_ch = freqmax()
    return one.select(
        "grp", "nslc", "network", "station", "location", "channel", "tag",
        _preset(F.col("grp"), 1).alias("fmin"), _preset(F.col("grp"), 2).alias("fmax"),
        _preset(F.col("grp"), 3).alias("unit"), fmax_ch.alias("freqmax"),
        F.when(fmax_ch > 1, F.lit("short")).otherwise(F.lit("long")).alias("psd_profile"),
        F.lit(WINDOW_S[mode]).cast("int").alias("window_s"))


def select_channels(df: DataFrame, net: str = "*", sta: str = "*", loc: str = "*", cha: str = "*") -> DataFrame:
    """Rows whose four codes match ``*`` / ``?`` patterns (whole value, case-sensitive)."""
    cond = (ids.matches("network", net) & ids.matches("station", sta)
            & ids.matches("location", loc) & ids.matches("channel", cha))
    return df.where(cond)


def select_nslc(df: DataFrame, selector: str | None, nslc_col: str = "nslc") -> DataFrame:
    """Filter on a dotted ``NET.STA.LOC.CHA`` selector with wildcards; None keeps all."""
    if not selector:
        return df
    parts = selector.split(".")
    if len(parts) != 4:
        raise ValueError(f"selector must have four dot-separated codes: {selector!r}")
    codes = ids.nslc_parts(nslc_col)
    cond = None
    for code, pattern in zip(codes, parts):
        c = ids.matches(code, pattern)
        cond = c if cond is None else cond & c
    return df.where(cond)


def catalog_page(catalog: DataFrame, first: int, count: int) -> DataFrame:
    """Catalog lines of ``count`` stations from 1-based position ``first`` (network, station order)."""
    if first < 1 or count < 0:
        raise ValueError("first must be >= 1 and count >= 0")
    stations = catalog.select("network", "station").distinct()
    page = stations.orderBy("network", "station").offset(first - 1).limit(count)
    # the page is at most ``count`` rows, so numbering and broadcasting it is safe
    numbered = page.withColumn("position", (F.row_number().over(
        Window.orderBy("network", "station")) + first - 1).cast("int"))
    lines = catalog.select("network", "station", "location", "channel", "tag").distinct()
    return F.broadcast(numbered).join(lines, ["network", "station"]).select(
        "position", "network", "station", "location", "channel", "tag")


def day_spine_dated(catalog: DataFrame, start, hours: int, now) -> DataFrame:
    """Channel-days from date(start) to date(least(start + hours, now)), ends included."""
    if hours < 0:
        raise ValueError("hours must not be negative")
    start_c = F.lit(start).cast("timestamp")
    end = F.least(start_c + F.make_dt_interval(F.lit(0), F.lit(hours)), F.lit(now).cast("timestamp"))
    days = F.sequence(F.to_date(start_c), F.to_date(end))
    channels = catalog.select(ids.nslc(strip_wildcards=True).alias("nslc")).distinct()
    return channels.select("nslc", F.explode(F.when(F.to_date(end) >= F.to_date(start_c), days)
                                              .otherwise(F.array().cast("array<date>"))).alias("day"))


def day_spine_recent(catalog: DataFrame, n_days: int, now) -> DataFrame:
    """Channel-days of the ``n_days`` dates ending the day before date(now)."""
    if n_days < 0:
        raise ValueError("n_days must not be negative")
    today = F.to_date(F.lit(now).cast("timestamp"))
    channels = catalog.select(ids.nslc(strip_wildcards=True).alias("nslc")).distinct()
    if n_days == 0:
        return channels.select("nslc", F.lit(None).cast("date").alias("day")).where(F.lit(False))
    days = F.sequence(F.date_sub(today, n_days), F.date_sub(today, 1))
    return channels.select("nslc", F.explode(days).alias("day"))
