"""Payments loaded as they land, and how late rows restate the revenue of earlier days.

A run takes place every day at 00:00 UTC and takes the payment rows that landed since the
run before. Most belong to the day that just ended, some to earlier days. Each run reloads the
partitions that its rows belong to, from everything that has landed so far, and reports them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from membermart import functions as MF
from membermart.plans import loads
from membermart.session import new_work_dir
from membermart.sources import feeds
from membermart.sources.storage import partition_key, read_table, write_table
from membermart.sources.warehouse import Warehouse

PARTITION = ("time", "website")
# What each run found in the partitions that it reloaded.
TOTALS = T.StructType([
    T.StructField("run_date", T.StringType()), T.StructField("time", T.StringType()),
    T.StructField("website", T.StringType()), T.StructField("new_payments", T.LongType()),
    T.StructField("payments", T.LongType()), T.StructField("revenue", T.DecimalType(20, 4))])


def run_date(landed_at: str) -> Column:
    """The day, as yyyy-MM-dd text, whose run takes a row: the first one that begins after it landed."""
    days = F.floor(F.unix_seconds(F.col(landed_at)) / F.lit(86_400)).cast("int")
    return F.date_add(F.lit("1970-01-02").cast("date"), days).cast("string")


def arrange_by_run(spark: SparkSession, feed: DataFrame) -> DataFrame:
    """The feed with each row's ``run_date``, stored so that a run reads only its own rows and the days it reloads."""
    by, path = ("run_date", "load_date"), new_work_dir(spark, "payments-by-run")
    rows = feed.withColumn("run_date", run_date("landed_at"))
    write_table(rows, path, by)
    return read_table(spark, path, rows.schema, by)


def _totals_path(wh: Warehouse) -> str:
    return wh.path("payment_restatements")


def load_run(spark: SparkSession, wh: Warehouse, landed: DataFrame, day: str) -> None:
    """One run: reload the partitions that have new rows, then record their totals.

    Partitions come from the rows landed so far, not from the table, so a run that stopped
    midway can simply be done again. Its totals are written last and mark it as finished.
    """
    new, new_rejected = loads.load_payment(landed.where(F.col("run_date") == day))
    taken = new.groupBy(*PARTITION).agg(F.count("*").alias("new_payments"))
    keys = new.select("time", partition_key(PARTITION).alias("key")).union(new_rejected.select("time", F.lit(None)))
    found = keys.distinct().collect()  # one row for each partition folder that the run touches
    touched = partition_key(PARTITION).isin([r.key for r in found if r.key])
    good, rejected = loads.load_payment(landed.where((F.col("run_date") <= day) & F.col("load_date").isin({r.time for r in found})))
    write_table(good.where(touched), wh.path("payment"), PARTITION, loads.FACT_FILES, replace="partitions")
    if not all(r.key for r in found):
        write_table(rejected, wh.quarantine_path("payment"), ("time",), replace="partitions")
    totals = wh.read(spark, "payment").where(touched).groupBy(*PARTITION).agg(
        F.count("*").alias("payments"), F.sum(MF.parse_money("paymoney")).cast("decimal(20,4)").alias("revenue"))
    write_table(totals.join(taken, list(PARTITION)).withColumn("run_date", F.lit(day)).select(*TOTALS.names),
                _totals_path(wh), ("run_date",), 1, replace="partitions")


def restatements(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """What each run changed: a row for every day and website of which it took payments.

    ``change`` is the revenue's difference from the run before, where no usable amount counts as
    0. ``restated`` tells days that an earlier run had already loaded.
    """
    before = Window.partitionBy(*PARTITION).orderBy("run_date")
    amount, zero = F.coalesce("revenue", F.lit(0)), F.lit(0).cast("decimal(20,4)")
    return read_table(spark, _totals_path(wh), TOTALS, ("run_date",)).select(
        F.col("run_date").cast("date").alias("run_date"), *PARTITION, "new_payments", "payments", "revenue",
        (amount - F.coalesce(F.lag(amount).over(before), zero)).cast("decimal(20,4)").alias("change"),
        F.lag("payments").over(before).isNotNull().alias("restated"))


def load_as_landed(spark: SparkSession, wh: Warehouse, landed: DataFrame) -> DataFrame:
    """Do every run that isn't finished, in order; returns the restatements of all runs."""
    done = {r.run_date for r in read_table(spark, _totals_path(wh), TOTALS, ("run_date",)).select("run_date").distinct().collect()}
    for day in sorted(r.run_date for r in landed.select("run_date").distinct().collect()):
        if day not in done:
            load_run(spark, wh, landed, day)
    return restatements(spark, wh)


def restate_late_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the payment feed into a new warehouse, one run after the other, and report every restated day."""
    landed = arrange_by_run(spark, feeds.payment_feed(spark, source_dir))
    return load_as_landed(spark, Warehouse.fresh(spark, "restate-late-days"), landed)


# Reference SQL of the report over the raw feed.
RESTATE_LATE_DAYS_SQL = """
WITH taken AS (
  SELECT DATE '1970-01-02' + CAST(epoch_us(landed_at) // 86400000000 AS INTEGER) AS run_date, load_date AS time,
         dn AS website, count(*) AS new_payments, sum(TRY_CAST(paymoney AS DECIMAL(10,4))) AS amount
  FROM payment_feed WHERE uid IS NOT NULL AND dn IS NOT NULL GROUP BY ALL)
SELECT CAST(run_date AS DATE) AS run_date, time, website, new_payments,
       CAST(sum(new_payments) OVER so_far AS BIGINT) AS payments, CAST(sum(amount) OVER so_far AS DECIMAL(20,4)) AS revenue,
       CAST(coalesce(amount, 0) AS DECIMAL(20,4)) AS change, row_number() OVER so_far > 1 AS restated
FROM taken WINDOW so_far AS (PARTITION BY time, website ORDER BY run_date)
"""
