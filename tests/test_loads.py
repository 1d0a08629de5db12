"""Feed loads against reference SQL, plus partition and file-count rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from membermart.plans import loads
from membermart.sources.storage import partition_file_counts
from membermart.sources.warehouse import Warehouse

from .conftest import FEED_TABLES, duckdb_rows, spark_rows


@pytest.mark.parametrize("table", ["member", "registration", "payment", "vip_level", "ad",
                                   "website", "wxtype"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_load_matches_reference_sql(spark, request, folder, table):
    src = request.getfixturevalue(folder)
    wh = Warehouse.fresh(spark, "test-load")
    got = loads.run_load(spark, src, wh, table)
    cols, expected = duckdb_rows(src, loads.LOAD_SQL[table], FEED_TABLES)
    assert got.columns == cols
    assert spark_rows(got)[1] == expected


def test_rejected_rows_are_set_aside(spark, odd):
    wh = Warehouse.fresh(spark, "test-reject")
    loads.run_load(spark, odd, wh, "payment")
    rejected = spark.read.parquet(wh.quarantine_path("payment"))
    raw = spark.read.parquet(f"{odd}/payment_feed.parquet")
    assert rejected.count() == raw.filter(F.col("uid").isNull() | F.col("dn").isNull()).count()
    assert rejected.count() > 0


def test_fact_partitions_hold_at_most_two_files(spark, sf001):
    wh = Warehouse.fresh(spark, "test-files")
    loads.run_load(spark, sf001, wh, "payment")
    counts = [r.files for r in partition_file_counts(spark, wh.path("payment")).collect()]
    assert counts and max(counts) <= 2
    loads.run_load(spark, sf001, wh, "ad")
    counts = [r.files for r in partition_file_counts(spark, wh.path("ad")).collect()]
    assert counts and max(counts) == 1


def test_reload_of_one_day_keeps_other_days(spark, sf001):
    wh = Warehouse.fresh(spark, "test-reload")
    full = loads.run_load(spark, sf001, wh, "payment")
    before = spark_rows(full)[1]
    loads.run_load(spark, sf001, wh, "payment", load_date="20260615")
    loads.run_load(spark, sf001, wh, "payment", load_date="20260615")
    assert spark_rows(wh.read(spark, "payment"))[1] == before
    days = {r.time for r in wh.read(spark, "payment").select("time").distinct().collect()}
    assert len(days) > 20


def test_partition_values_keep_their_text(spark, odd):
    wh = Warehouse.fresh(spark, "test-text")
    got = {r.website for r in loads.run_load(spark, odd, wh, "member").select("website").distinct().collect()}
    raw = {r.dn for r in spark.read.parquet(f"{odd}/member_feed.parquet").select("dn").distinct().collect()}
    assert got == raw - {None}
    assert any(w != w.strip() or w != w.lower() for w in got)


def test_compaction_changes_no_rows(spark, sf001):
    wh = Warehouse.fresh(spark, "test-compact-feed")
    loads.run_load(spark, sf001, wh, "payment")
    got = loads.compact_table(spark, wh, "payment")
    cols, expected = duckdb_rows(sf001, loads.LOAD_PAYMENT_SQL, FEED_TABLES)
    assert spark_rows(got)[1] == expected
    path = got.inputFiles()[0].split("/time=")[0]
    counts = [r.files for r in partition_file_counts(spark, path).collect()]
    assert max(counts) <= 2


def test_feed_preview(spark, odd):
    got = loads.feed_preview_job(spark, odd)
    cols, expected = duckdb_rows(odd, loads.FEED_PREVIEW_SQL, FEED_TABLES)
    assert spark_rows(got)[1] == expected


def test_loads_read_only_the_columns_they_write(spark, sf001):
    plan = loads.loaded(spark, sf001, "payment")._jdf.queryExecution().executedPlan().toString()
    assert "landed_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert os.path.isdir(sf001)
