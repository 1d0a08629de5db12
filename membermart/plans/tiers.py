"""Revenue by the VIP tier and member level that held on the day of each payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from membermart import functions as MF
from membermart import schemas
from membermart.operators.validity import join_valid
from membermart.plans import loads
from membermart.plans.members import member_level_history


def revenue_by_valid_tier(payments: DataFrame, tiers: DataFrame, levels: DataFrame) -> DataFrame:
    """Payments and revenue by website, valid tier and level; every payment counts once.

    Payments are summed by member and day before they meet the levels, and by tier and day
    before they meet the tiers, so that neither a member who pays often nor a common tier
    brings many rows together.
    """
    def summed(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("payments").alias("payments"), F.sum("revenue").alias("revenue"))

    single = payments.select("uid", "website", "vip_id", MF.load_day("time").alias("day"),
                             F.lit(1).cast("long").alias("payments"), MF.parse_money("paymoney").alias("revenue"))
    by_member = join_valid(summed(single, "uid", "website", "vip_id", "day"), levels, ["uid", "website"], "day",
                           "start_date", "end_date", ["start_date"])
    by_tier = summed(by_member.withColumn("memberlevel", F.col("version.memberlevel")), "website", "vip_id", "day", "memberlevel")
    dated = tiers.withColumns({"first_day": MF.parse_date("start_time"), "last_day": MF.parse_date("end_time")})
    order = ["first_day", "last_modify_time", *[c for c in schemas.VIP_LEVEL_COLUMNS if c not in ("vip_id", "website", "last_modify_time")]]
    found = join_valid(by_tier, dated, ["vip_id", "website"], "day", "first_day", "last_day", order)
    tier = {"vip_id": F.when(F.col("version").isNotNull(), F.col("vip_id")), "vip_level": F.col("version.vip_level")}
    return summed(found.withColumns(tier), "website", "vip_id", "vip_level", "memberlevel").withColumn(
        "revenue", F.col("revenue").cast("decimal(20,4)"))


def revenue_by_valid_tier_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report over all loaded payments."""
    levels = member_level_history(loads.loaded(spark, source_dir, "member"))
    return revenue_by_valid_tier(loads.loaded(spark, source_dir, "payment"), loads.loaded(spark, source_dir, "vip_level"), levels)
