"""Streams on few arriving records: days that lose their rows, and scans of the touched days only."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from groundhum.operators import spectra
from groundhum.sources import tables


def test_stored_records_are_scanned_by_literal_days(spark, tmp_path):
    rows = [(i, dt.date(2024, 3, d)) for i, d in enumerate((1, 2, 3))]
    spark.createDataFrame(rows, "v int, day date").write.partitionBy("day").parquet(str(tmp_path / "t"))
    some = tables.on_days(spark.read.parquet(str(tmp_path / "t")), spark.createDataFrame(rows[1:2], "v int, day date"))
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "2024-03-02" in plan
    assert [r.v for r in some.collect()] == [1]


def test_ordered_merge_equals_a_plain_loop():
    rng = np.random.default_rng(6)
    starts = rng.integers(0, 400, 300) * 450_000_000
    rows = pd.DataFrame({"nslc": "a", "day": [dt.date(2024, 1, 1 + d) for d in rng.integers(0, 9, 300)], "seg_us": starts,
                         "ppsd_length": 1800.0, "overlap": 0.5})
    accepted = []
    for day, s in sorted(zip(rows["day"], rows["seg_us"])):
        if all(min(s, a) + 1_800_000_000 - max(s, a) <= 900_000_000 for _, a in accepted):
            accepted.append((day, s))
    got = spectra._accept_in_order(rows)
    assert list(zip(got["day"], got["seg_start"].astype("datetime64[us, UTC]").astype("int64"))) == accepted
