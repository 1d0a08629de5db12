"""Payments loaded run by run as they land."""

from __future__ import annotations

import datetime

import pytest

from membermart.plans import loads, reports, restatements
from membermart.sources import feeds
from membermart.sources.storage import partition_file_counts
from membermart.sources.warehouse import Warehouse

from .conftest import duckdb_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_and_table_equal_one_load_of_everything(spark, request, folder):
    src, wh = request.getfixturevalue(folder), Warehouse.fresh(spark, "test-restate-all")
    got = restatements.load_as_landed(spark, wh, restatements.arrange_by_run(spark, feeds.payment_feed(spark, src)))
    cols, expected = duckdb_rows(src, restatements.RESTATE_LATE_DAYS_SQL, ["payment_feed"])
    assert got.columns == cols
    assert spark_rows(got)[1] == expected
    table = wh.read(spark, "payment")
    assert spark_rows(table)[1] == spark_rows(loads.loaded(spark, src, "payment"))[1]
    assert partition_file_counts(spark, wh.path("payment")).where("files > 2").isEmpty()
    last = got.groupBy("time", "website").agg({"payments": "max"})
    assert spark_rows(last)[1] == spark_rows(reports.daily_revenue_by_website(table).select("time", "website", "payments"))[1]


def _feed(spark, rows):
    """Made-up payments: member, website, amount, load date, and when the row landed (UTC)."""
    at = [(*r[:4], int(datetime.datetime.fromisoformat(f"{r[4]}+00:00").timestamp())) for r in rows]
    return spark.createDataFrame(at, "uid string, dn string, paymoney string, load_date string, s long").selectExpr(
        "uid", "dn", "paymoney", "'1' AS siteid", "'2' AS vip_id", "load_date", "timestamp_seconds(s) AS landed_at")


ROWS = [
    ("a", "mall", "10", "20260601", "2026-06-02T00:00:00"),  # at midnight: the next day's run
    ("b", "edu", "n/a", "20260601", "2026-06-01T23:59:59"),
    ("b", "edu", "4", "20260601", "2026-06-03T05:00:00"),
    ("a", "mall", "-2.5", "20260601", "2026-06-03T06:00:00"),
    (None, "mall", "7", "20260601", "2026-06-03T06:00:00"),
    ("c", "mall", "1", "20260602", "2026-06-03T07:00:00"),
]


def test_late_rows_restate_their_day_only(spark):
    wh, landed = Warehouse.fresh(spark, "test-restate"), restatements.arrange_by_run(spark, _feed(spark, ROWS))
    files = lambda: {(r.path, r.modificationTime) for r in spark.read.format("binaryFile").option(
        "recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(wh.path("payment")).collect()}
    restatements.load_run(spark, wh, landed, "2026-06-02")
    restatements.load_run(spark, wh, landed, "2026-06-03")
    early = files()
    restatements.load_run(spark, wh, landed.where("dn = 'edu' OR run_date < '2026-06-04'"), "2026-06-04")
    mall = {f for f in early if "website=mall" in f[0]}
    assert mall and mall <= files() and not early <= files()  # only the other website's day was written

    # The last run is done again with all its rows, as after a stop; finished runs stay as they are.
    restatements.load_run(spark, wh, landed, "2026-06-04")
    before = files()
    got = [(str(r.run_date), r.time, r.website, r.new_payments, r.payments, r.revenue and float(r.revenue), float(r.change), r.restated)
           for r in restatements.load_as_landed(spark, wh, landed).orderBy("run_date", "time", "website").collect()]
    assert files() == before
    assert got == [
        ("2026-06-02", "20260601", "edu", 1, 1, None, 0.0, False),
        ("2026-06-03", "20260601", "mall", 1, 1, 10.0, 10.0, False),
        ("2026-06-04", "20260601", "edu", 1, 2, 4.0, 4.0, True),
        ("2026-06-04", "20260601", "mall", 1, 2, 7.5, -2.5, True),
        ("2026-06-04", "20260602", "mall", 1, 1, 1.0, 1.0, False),
    ]
