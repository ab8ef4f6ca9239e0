"""Physical plans: pruned scans, partition filters and round trips through the stores."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from groundhum.operators import samples
from groundhum.plans import waveforms
from groundhum.sources import records as rec
from groundhum.sources import tables, waveform_store


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trace_index_reads_only_needed_columns(spark, small_dir):
    plan = _plan(waveforms.trace_index(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("encoding" not in line and "received_ts" not in line for line in scan)


def test_store_read_prunes_partitions(spark, small_dir):
    out = tempfile.mkdtemp(prefix="groundhum-test-store-")
    blocks = rec.blocks(tables.table(spark, small_dir, "records"))
    waveform_store.write(blocks, out)
    back = waveform_store.read(spark, out, "YT.QSKT0.*.BH?", dt.date(2024, 4, 1), dt.date(2024, 4, 1), "COUNTS")
    plan = _plan(back)
    assert "PartitionFilters: [" in plan and "day" in plan.split("PartitionFilters: [")[1].split("]")[0]
    want = blocks.where("nslc like 'YT.QSKT0..BH%' and day = date'2024-04-01'").count()
    assert back.count() == want > 0
    # writing a day again for one channel leaves the other channels of that day
    one = blocks.where("nslc = 'YT.QSKT0..BHZ' and day = date'2024-04-01'")
    waveform_store.write(one, out)
    assert waveform_store.read(spark, out, None, "2024-04-01", "2024-04-01").count() == \
        blocks.where("day = date'2024-04-01'").count()
    assert os.path.isdir(os.path.join(out, "unit=COUNTS"))


def test_sample_rows_pack_back_into_records(spark, odd_dir):
    blocks = rec.blocks(tables.table(spark, odd_dir, "records"))
    packed = samples.pack_blocks(samples.sample_times(blocks))
    got = {(r.file_name, r.byte_offset): list(r.samples) for r in packed.collect()}
    want = {(r.file_name, r.byte_offset): list(r.samples) for r in blocks.collect()}
    assert got == want


def test_overlapping_records_give_each_time_once(spark):
    """Made-up records: a copy, a fallback record across midnight, and one that meets nothing."""
    start = dt.datetime(2024, 3, 31, 23, 59, 50)
    schema = ("network string, station string, location string, channel string, quality string, start_ts timestamp, "
              "sampling_rate double, n int, source string, file_name string, byte_offset bigint, samples array<int>")

    def record(at, source, name, values):
        return ("XX", "A", "", "BHZ", "D", start + dt.timedelta(seconds=at), 1.0, len(values), source, name, 0, values)

    archive = record(0, "archive", "a", list(range(8)))
    rows = [archive, archive, record(4, "fallback", "b", list(range(104, 116))), record(60, "archive", "c", [7])]
    got = samples.unique_samples(spark.createDataFrame(rows, schema)).orderBy("ts").collect()
    want = [(i, i) for i in range(8)] + [(i, 100 + i) for i in range(8, 16)] + [(60, 7)]
    assert [((r.ts - start).total_seconds(), r.value) for r in got] == want
    assert all(r.day == r.ts.date() for r in got)
