"""Each member's last two payment versions, kept up to date while payments stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from membermart import functions as MF
from membermart.operators.versions import close_versions, last_two_versions
from membermart.plans import history as H
from membermart.plans import loads
from membermart.sources.storage import read_table, write_table
from membermart.streaming.jobs import PAYMENT_FEED_SCHEMA, StreamFolders, foreach_batch, landed

KEYS = ["uid", "website"]
DAYS = "uid string, website string, start_time date, paymoney decimal(38,4), vip_level string, batch string"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_last_two_versions(spark: SparkSession, folders: StreamFolders, tiers: DataFrame) -> DataFrame:
    """For every member with two paying days or more: the latest version (rank 1) and the one before.

    The money and tier of each member's day are kept in the stream's state, and every batch
    stores the days that it changed. So a late payment counts towards its own day, whatever days
    have been seen since, and a restart goes on where the last run stopped.
    """
    good, _ = loads.load_payment(landed(spark, folders, PAYMENT_FEED_SCHEMA))
    rows = good.join(H.reduce_tiers(tiers).select("vip_id", "website", "vip_level"), ["vip_id", "website"])
    days = rows.groupBy(*KEYS, MF.load_day("time").alias("start_time")).agg(
        F.sum(MF.parse_money("paymoney", *H.HISTORY_MONEY)).cast("decimal(38,4)").alias("paymoney"), F.max("vip_level").alias("vip_level"))
    path, schema = folders.output("last_two_versions"), T.StructType.fromDDL(DAYS)

    def keep(batch: DataFrame, batch_id: int) -> None:
        write_table(batch.withColumn("batch", F.lit(f"{batch_id:012d}")), path, ("batch",), replace="partitions")

    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)  # keeps state on disk, not in memory
    try:
        foreach_batch(days, folders, "last_two_versions", keep, "update")
    finally:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", before)
    newest = Window.partitionBy(*KEYS, "start_time").orderBy(F.desc("batch"))
    now = read_table(spark, path, schema, ("batch",)).withColumn("_n", F.row_number().over(newest)).where("_n = 1")
    versions = close_versions(now.select(*KEYS, "start_time", "paymoney", "vip_level", F.lit(MF.OPEN_END).alias("end_time")), KEYS)
    return last_two_versions(versions, KEYS, ["start_time"]).select(
        "rank", "uid", "paymoney", "vip_level", "start_time", "end_time", "website")
