"""Reconciling loaded payments with the totals of the wide table and the payment history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from membermart import functions as MF
from membermart.plans import history, loads, wide

# Amounts from here on, above or below zero, do not fit the wide table's money column.
LARGE = 1_000_000
PARTS = ("loaded", "wide_total", "large", "no_member", "history_total", "unknown_tier")


def revenue_reconciliation(payments: DataFrame, members: DataFrame, tiers: DataFrame,
                           wide_table: DataFrame, versions: DataFrame) -> DataFrame:
    """Per website: money loaded, money in the two derived tables, and what explains the difference.

    ``versions`` are those that the payments add to the history. The query fails when a
    website's totals do not add up.
    """
    amount = MF.parse_money("paymoney", 28, 4)
    is_large = F.abs(amount) >= LARGE
    sums = payments.groupBy("website", "uid", "vip_id").agg(
        F.sum(amount).alias("loaded"), F.sum(F.when(is_large, amount)).alias("large"),
        F.sum(F.when(~is_large, amount)).alias("usual"))

    def total(rows: DataFrame, **columns: str) -> DataFrame:
        return rows.groupBy("website").agg(*[F.sum(c).cast("decimal(38,4)").alias(name) for name, c in columns.items()])

    by_uid = sums.groupBy("website", "uid").agg(F.sum("usual").alias("usual"))
    parts = [
        total(sums, loaded="loaded", large="large"),
        total(wide_table, wide_total="paymoney"),
        total(by_uid.join(members.select("uid", "website"), ["website", "uid"], "left_anti"), no_member="usual"),
        total(versions, history_total="paymoney"),
        total(sums.join(tiers.select("vip_id", "website"), ["website", "vip_id"], "left_anti"), unknown_tier="loaded"),
    ]
    joined = reduce(lambda a, b: a.join(b, "website", "left"), parts).select(
        "website", *[F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,4)").alias(c) for c in PARTS])
    adds_up = ((F.col("loaded") == F.col("wide_total") + F.col("large") + F.col("no_member"))
               & (F.col("loaded") == F.col("history_total") + F.col("unknown_tier")))
    error = F.raise_error(F.concat(F.lit("payments do not add up on website "), "website")).cast("decimal(38,4)")
    return joined.withColumn("loaded", F.when(adds_up, F.col("loaded")).otherwise(error))


def revenue_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the loaded payments with a newly built wide table and history."""
    names = ("member", "registration", "ad", "website", "payment", "vip_level")
    t = {n: loads.loaded(spark, source_dir, n) for n in names}
    return revenue_reconciliation(
        t["payment"], t["member"], t["vip_level"], wide.member_wide_latest(*t.values()),
        history.day_versions(t["payment"], history.reduce_tiers(t["vip_level"])))
