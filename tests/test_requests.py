"""Run requests carried out on the small tables, with made-up requests and channels for the rarer outcomes."""

from __future__ import annotations

import datetime as dt
from statistics import median

import pytest
from pyspark.sql import functions as F

from groundhum.plans import requests
from groundhum.sources import psd_store, rms_store, tables

REQUESTS = "request_id long, submitted_ts timestamp, argv string"
NOW = dt.datetime(2024, 4, 2, 12, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    """Channels of the small tables, a 1 Hz channel under a broadband code, and no response for BHN."""
    renamed = lambda df: df.where("channel = 'LHZ'").withColumn("channel", F.lit("BHE"))
    records, responses = (tables.table(spark, small_dir, name) for name in ("records", "responses"))
    records = records.unionByName(renamed(records).withColumn("file_name", F.concat("file_name", F.lit("E"))))
    responses = responses.where("channel <> 'BHN'").unionByName(renamed(responses))
    codes = "network string, station string, location string, channel string, tag string"
    catalog = spark.createDataFrame([("YT", "QSKT0", "", c, "x") for c in ("BHZ", "BHN", "BHE")]
                                    + [("XR", "Q247H", "", "SHZ", "x")], codes)
    asked = spark.createDataFrame([(1, NOW, "2024 03 31 24 BH"), (2, NOW, "2024 3 31 30 BH"), (3, NOW, "2 BH"),
                                   (4, NOW, "2024 04 03 24 SH"), (5, NOW, "2024 04 01 1 XX"), (6, NOW, "3 SH")], REQUESTS)
    return asked, catalog, records, responses


def test_requests_share_channel_days_and_report_each(spark, inputs, tmp_path):
    done = requests.carry_out(*inputs, str(tmp_path))
    ledger = {(r.request_id, r.nslc, str(r.day)): r for r in done.ledger.collect()}
    status = lambda request, nslc, day: ledger[request, nslc, day].status
    assert len(ledger) == 6 + 6 + 6 + 3
    assert status(1, "YT.QSKT0..BHZ", "2024-03-31") == "done"
    assert status(2, "YT.QSKT0..BHN", "2024-04-01") == "no response"
    assert status(3, "YT.QSKT0..BHE", "2024-03-31") == "no rms"
    assert status(6, "XR.Q247H..SHZ", "2024-03-30") == "no data"
    assert [r.request_id for r in done.rejected.collect()] == [5]
    assert {(r.nslc, str(r.day)) for r in done.errors.collect()} == {("YT.QSKT0..BHN", d) for d in ("2024-03-31", "2024-04-01")}
    key = ("YT.QSKT0..BHZ", "2024-03-31")
    same = [(ledger[(i, *key)].n_rms, ledger[(i, *key)].median_rms, ledger[(i, *key)].n_segments) for i in (1, 2, 3)]
    assert same[0] == same[1] and same[2][0] > same[0][0] and same[2][2] == same[0][2] > 0

    # each channel-day is one piece of work, with both windows
    plan, _ = requests.plan_requests(*inputs[:2])
    _, work = requests.requested_runs(plan, *inputs[2:])
    assert work.count() == work.select("nslc", "day").distinct().count()
    assert {r.bands.count("window_s") for r in work.where("nslc = 'YT.QSKT0..BHZ' and day = '2024-03-31'").collect()} == {2}

    rows = lambda: (sorted(map(tuple, rms_store.read_rms_store(spark, str(tmp_path / "rms")).collect()), key=repr),
                    sorted(map(tuple, psd_store.read_psd_store(spark, str(tmp_path / "spectra")).collect()), key=repr))
    before = rows()
    requests.carry_out(inputs[0].where("request_id = 2"), *inputs[1:], str(tmp_path))
    assert rows() == before
