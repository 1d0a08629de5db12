"""Stored tables: empty text, reloads, compaction, erasure, catalog names and loads from files."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from membermart import schemas
from membermart.functions import OPEN_END
from membermart.plans import catalog, loads
from membermart.plans.erasure import erase_member
from membermart.plans.files import load_files
from membermart.plans.history import close_open_versions
from membermart.sources.storage import partition_file_counts, rewrite_table, write_table
from membermart.sources.warehouse import Warehouse

FEED = "uid string, dn string, paymoney string, siteid string, vip_id string, load_date string"


def load(spark, wh, rows, day=None):
    feed = spark.createDataFrame([(u, dn, m, "1", "1", d) for u, dn, m, d in rows], FEED)
    loads.write_load(spark, wh, "payment", *loads.load_payment(feed), batch=day)


def stored(spark, wh):
    return sorted((r.uid, r.website, r.paymoney, r.time) for r in wh.read(spark, "payment").collect())


def test_reload_leaves_exactly_the_reloaded_rows(spark):
    wh = Warehouse.fresh(spark, "test-reload")
    load(spark, wh, [("a", "mall", "1", "20260601"), ("b", "", "2", "20260601"), ("a", "mall", "3", "20260602")])
    assert stored(spark, wh) == [("a", "mall", "1", "20260601"), ("a", "mall", "3", "20260602"), ("b", "", "2", "20260601")]
    load(spark, wh, [("b", "", "4", "20260601")], "20260601")
    assert stored(spark, wh) == [("a", "mall", "3", "20260602"), ("b", "", "4", "20260601")]
    load(spark, wh, [], "20260601")
    assert stored(spark, wh) == [("a", "mall", "3", "20260602")]


def test_compaction_merges_small_files(spark):
    wh = Warehouse.fresh(spark, "test-compact")
    for i in range(4):
        rows = spark.createDataFrame([("a", str(i), "1", "1", "20260601", "mall")], ", ".join(f"{c} string" for c in schemas.PAYMENT_COLUMNS))
        write_table(rows, wh.path("payment"), wh.partitioning("payment"), 1, replace="append")
    before = stored(spark, wh)
    assert [r.files for r in partition_file_counts(spark, wh.path("payment")).collect()] == [4]
    loads.compact_table(spark, wh, "payment")
    assert max(r.files for r in partition_file_counts(spark, wh.path("payment")).collect()) <= 2
    assert stored(spark, wh) == before


def test_erasure_reaches_older_versions_and_keeps_other_partitions(spark):
    wh = Warehouse.fresh(spark, "test-erase")
    load(spark, wh, [("a", "mall", "1", "20260601"), ("a b", "mall", "2", "20260601"), ("a", "x y", "3", "20260601"),
                     ("b", "edu", "4", "20260602"), ("a", None, "5", "20260602")])
    table = wh.read(spark, "payment")
    rewrite_table(spark, table, wh.path("payment"), wh.schema("payment"), wh.partitioning("payment"))
    untouched = {r.p for r in wh.read(spark, "payment").where("website = 'edu'").select(F.input_file_name().alias("p")).collect()}
    report = {r.table_name: (r.removed_rows, r.remaining_rows) for r in erase_member(spark, wh, "a").collect()}
    assert report["payment"] == (2, 2) and report["wide"] == (0, 0)
    everything = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(wh.root)
    assert {r.uid for r in everything.select("uid").distinct().collect()} == {"a b", "b"}
    assert untouched == {r.p for r in wh.read(spark, "payment").where("website = 'edu'").select(F.input_file_name().alias("p")).collect()}
    assert {r.table_name: r.removed_rows for r in erase_member(spark, wh, "a").collect()}["payment"] == 0


def test_tables_are_readable_by_name(spark):
    for n in (1, 2):  # a rerun replaces the rows
        wh = Warehouse.fresh(spark, "test-catalog")
        load(spark, wh, [("a", "", str(n), "20260601"), ("b", "mall", None, "20260601")])
        catalog.register_table(spark, wh, "payment", "test_bdl.payment")
    assert sorted((r.uid, r.website, r.paymoney, r.time) for r in spark.table("test_bdl.payment").collect()) == [
        ("a", "", "2", "20260601"), ("b", "mall", None, "20260601")]
    about = {r.column_name: r for r in catalog.describe_table(spark, "test_bdl.payment", wh.partitioning("payment")).collect()}
    assert [about[c].position for c in schemas.PAYMENT_COLUMNS] == [1, 2, 3, 4, 5, 6]
    assert (about["website"].filled, about["website"].is_partition, about["paymoney"].filled) == (2, True, 1)


def test_files_are_loaded_line_by_line(spark, tmp_path):
    # Made-up lines, some of them broken on purpose.
    lines = ['{"uid": "a", "dn": "mall", "paymoney": 1.50}', '{"uid": "b"}', '{"dn": "mall"}', '{"uid": "c", "dn"', " ", "[" * 100_000]
    for name, content in {"payment/20260601/payment-0.log": lines, "payment/20260602/payment-0.log": ["", " "],
                          "ad/20260601/ad-0.log": ['{"adid": "1", "dn": "mall"}']}.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(content) + "\n")
    wh = Warehouse.fresh(spark, "test-files")
    for _ in range(2):
        got = {r.file_name: tuple(r[2:]) for r in load_files(spark, str(tmp_path), wh).collect()}
        assert got == {"payment/20260601/payment-0.log": (5, 2, 1, 1, 1), "payment/20260602/payment-0.log": (0, 0, 0, 0, 0),
                       "ad/20260601/ad-0.log": (1, 0, 0, 0, 1)}
        assert stored(spark, wh) == [("a", "mall", "1.50", "20260601")]
        assert wh.read(spark, "ad").count() == 1


def test_open_versions_are_closed(spark):
    day = datetime.date
    rows = [("a", Decimal(1), "1", day(2026, 3, 1), OPEN_END, "mall"), ("a", Decimal(2), "1", day(2026, 3, 1), OPEN_END, "mall"),
            ("a", Decimal(3), "1", day(2026, 3, 9), day(2026, 3, 5), "mall"), ("a", Decimal(3), "1", day(2026, 4, 1), OPEN_END, "mall"),
            ("a", Decimal(4), "1", None, OPEN_END, "mall"), (None, None, None, day(2026, 3, 1), OPEN_END, None)]
    repaired, aside = close_open_versions(spark.createDataFrame(rows, schemas.HISTORY_SCHEMA))
    ends = sorted(((r.uid, r.paymoney, r.end_time) for r in repaired.collect()), key=str)
    assert ends == sorted([("a", Decimal(2), day(2026, 3, 9)), ("a", Decimal(3), day(2026, 3, 5)), ("a", Decimal(3), OPEN_END),
                           ("a", Decimal(4), day(2026, 3, 1)), (None, None, OPEN_END)], key=str)
    assert [r.paymoney for r in aside.collect()] == [Decimal(1)]
    again, none = close_open_versions(repaired)
    assert again.exceptAll(repaired).isEmpty() and none.isEmpty()
