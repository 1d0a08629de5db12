"""Erasing one member from the warehouse on request."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from membermart.plans.batch import build_warehouse, wide_work_tables
from membermart.plans.loads import FACT_FILES
from membermart.sources.storage import erase_rows
from membermart.sources.waiting import day_folders
from membermart.sources.warehouse import Warehouse

# Tables that hold a member id; the current-member table is only there where its job runs.
REPORTED = ("member", "registration", "payment", "wide", "history")
FACTS = ("member", "registration", "payment")


def erase_member(spark: SparkSession, wh: Warehouse, uid: str) -> DataFrame:
    """Remove every row of a member, on all websites and dates; rows removed and left per table.

    The member also goes from rows set aside, older table versions and what the incremental
    wide table keeps. Partitions without the member are not written again.
    """
    doomed = F.col("uid") == uid

    def erase(table: str) -> tuple[str, int, int]:
        rows, schema, parts = wh.read(spark, table), wh.schema(table), wh.partitioning(table)
        found = rows.agg(F.count_if(doomed).alias("removed"), F.count("*").alias("n")).first()
        erase_rows(spark, wh.path(table), schema, parts, doomed, FACT_FILES if table in FACTS else None)
        if table in FACTS:
            erase_rows(spark, wh.quarantine_path(table), schema, ("time",), doomed)
        return table, found["removed"], found["n"] - found["removed"]

    with ThreadPoolExecutor(max_workers=len(REPORTED) + 1) as pool:  # no table needs another one
        report = [r for r in pool.map(erase, (*REPORTED, "member_current")) if r[0] in REPORTED]
    for folder in (wh.quarantine_path("history"), *day_folders(spark, wh.path("history"))):
        erase_rows(spark, folder, wh.schema("history"), (), doomed)
    for folder, schema, parts in wide_work_tables(wh):
        erase_rows(spark, folder, schema, parts, doomed)
    return spark.createDataFrame(report, "table_name string, removed_rows long, remaining_rows long")


def erase_member_job(spark: SparkSession, source_dir: str, uid: str = "10000001") -> DataFrame:
    """Build the warehouse and erase one member from it."""
    return erase_member(spark, build_warehouse(spark, source_dir, "erasure"), uid)
