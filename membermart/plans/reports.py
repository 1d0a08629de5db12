"""Revenue and membership reports over the loaded tables.

Payments are always aggregated on the narrowest useful key before they meet
any other table, so the shuffle carries partial sums rather than payment
rows, and a member holding a large share of all payments collapses to one
row per map task.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from membermart import functions as MF
from membermart.operators.transforms import latest_row_per_key
from membermart.plans import loads
from membermart.plans.wide import reduce_members, reduce_registrations

SPAN_START = datetime.date(2026, 6, 1)
SPAN_END = datetime.date(2026, 6, 30)


def _amount():
    return MF.parse_money("paymoney")


def payments_by_member_day(payments: DataFrame) -> DataFrame:
    """Payment rows, revenue and unusable amounts per (uid, website, time)."""
    return payments.groupBy("uid", "website", "time").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(_amount()).alias("revenue"),
        F.count(F.when(_amount().isNull(), 1)).alias("unusable"))


def daily_revenue_by_website(payments: DataFrame) -> DataFrame:
    """Per (time, website): payment rows, distinct payers, revenue and unusable amounts."""
    return _revenue_by_day(payments_by_member_day(payments), F.count(F.lit(1)))


def daily_revenue_of_members(sums: DataFrame) -> DataFrame:
    """The same from rows of ``payments_by_member_day``, of which a member's day may have several."""
    return _revenue_by_day(sums, F.count_distinct("uid"))


def _revenue_by_day(sums: DataFrame, payers: Column) -> DataFrame:
    return sums.groupBy("time", "website").agg(
        F.sum("payments").cast("bigint").alias("payments"),
        payers.cast("bigint").alias("payers"),
        F.sum("revenue").cast("decimal(20,4)").alias("revenue"),
        F.sum("unusable").cast("bigint").alias("unusable"))


def payment_amount_profile(payments: DataFrame) -> DataFrame:
    """Per (time, website): usable amounts, their least, greatest and mean, and the share below zero."""
    n = F.count(_amount())
    some = F.nullif(n, F.lit(0))
    return payments.groupBy("time", "website").agg(
        n.alias("amounts"), F.min(_amount()).alias("min_amount"), F.max(_amount()).alias("max_amount"),
        (F.sum(_amount()).cast("double") / some).alias("mean_amount"),
        (F.count(F.when(_amount() < 0, 1)) / some).alias("negative_share"))


def payment_amount_profile_job(spark: SparkSession, src: str) -> DataFrame:
    return payment_amount_profile(loads.loaded(spark, src, "payment"))


def bind_source_mix(accounts: DataFrame) -> DataFrame:
    """WeChat accounts per website and bind source, with their share of the website's accounts."""
    per = accounts.groupBy("website", "bind_source").agg(F.count("*").alias("accounts"))
    return per.withColumn("share", F.col("accounts") / F.sum("accounts").over(Window.partitionBy("website")))


def bind_source_mix_job(spark: SparkSession, src: str) -> DataFrame:
    return bind_source_mix(loads.loaded(spark, src, "wxtype"))


def member_payment_totals(payments: DataFrame) -> DataFrame:
    """Per (uid, website): payments, revenue, first and last paying day, paying days."""
    per = payments_by_member_day(payments)
    return per.groupBy("uid", "website").agg(
        F.sum("payments").cast("bigint").alias("payments"),
        F.sum("revenue").cast("decimal(20,4)").alias("revenue"),
        MF.load_day(F.min("time")).alias("first_day"),
        MF.load_day(F.max("time")).alias("last_day"),
        F.count(F.lit(1)).cast("bigint").alias("paying_days"))


def top_payers(totals: DataFrame, n: int = 10) -> DataFrame:
    """The n members with the most revenue per website; ties by uid ascending."""
    w = Window.partitionBy("website").orderBy(F.col("revenue").desc(), F.col("uid").asc())
    ranked = totals.filter(F.col("revenue").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= n).select("website", "rank", "uid", "revenue")


def revenue_by_vip_level(payments: DataFrame, tiers: DataFrame) -> DataFrame:
    """Payment rows and revenue per website and the VIP level of the tier each payment names."""
    per_tier = payments.groupBy("website", "vip_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum(_amount()).alias("revenue"))
    v = latest_row_per_key(tiers, ["vip_id", "website"])
    levels = v.select("vip_id", "website", "vip_level")
    joined = per_tier.join(levels, ["vip_id", "website"], "left")
    return joined.groupBy("website", "vip_level").agg(
        F.sum("payments").cast("bigint").alias("payments"),
        F.sum("revenue").cast("decimal(20,4)").alias("revenue"))


def registration_channel_mix(regs: DataFrame) -> DataFrame:
    """Share of registered members per channel on each website (latest registration per member)."""
    latest = reduce_registrations(regs)
    counts = latest.groupBy("website", "regsourcename").agg(F.count(F.lit(1)).alias("members"))
    total = F.sum("members").over(Window.partitionBy("website"))
    return counts.select("website", "regsourcename", "members",
                         (F.col("members") / total).cast("double").alias("share"))


def payer_conversion_by_channel(members: DataFrame, regs: DataFrame, payments: DataFrame) -> DataFrame:
    """Share of members who paid at least once, per website and registration channel."""
    keys = members.select("uid", "website").distinct()
    channel = reduce_registrations(regs).select("uid", "website", "regsourcename")
    payers = payments.select("uid", "website").distinct().withColumn("_paid", F.lit(1))
    joined = keys.join(channel, ["uid", "website"], "left").join(payers, ["uid", "website"], "left")
    out = joined.groupBy("website", "regsourcename").agg(
        F.count(F.lit(1)).alias("members"), F.count("_paid").alias("payers"))
    return out.select("website", "regsourcename", "members", "payers",
                      (F.col("payers") / F.col("members")).cast("double").alias("conversion"))


def ad_revenue_attribution(members: DataFrame, ads: DataFrame, payments: DataFrame) -> DataFrame:
    """Members, payers and revenue per advert the member came from (latest member row)."""
    m = reduce_members(members).select("uid", "website", "ad_id")
    per_member = payments.groupBy("uid", "website").agg(F.sum(_amount()).alias("revenue"))
    joined = m.join(per_member.withColumn("_paid", F.lit(1)), ["uid", "website"], "left")
    agg = joined.groupBy("website", "ad_id").agg(
        F.count(F.lit(1)).alias("members"), F.count("_paid").alias("payers"),
        F.sum("revenue").cast("decimal(20,4)").alias("revenue"))
    names = latest_row_per_key(ads, ["adid", "website"]).select(F.col("adid").alias("ad_id"), "website", "adname")
    return agg.join(names, ["ad_id", "website"], "left").select(
        "website", "ad_id", "adname", "members", "payers", "revenue")


def site_registration_counts(regs: DataFrame, sites: DataFrame) -> DataFrame:
    """Registrations per registration site on each website, with the site's name and delete flag."""
    latest = reduce_registrations(regs)
    counts = latest.groupBy("website", F.col("websiteid").alias("siteid")).agg(
        F.count(F.lit(1)).alias("registrations"))
    s = latest_row_per_key(sites, ["siteid", "website"]).select(
        "siteid", "website", "sitename", F.col("delete").alias("site_delete"))
    return counts.join(s, ["siteid", "website"], "left").select(
        "website", "siteid", "sitename", "site_delete", "registrations")


def website_daily_kpis(members: DataFrame, regs: DataFrame, payments: DataFrame) -> DataFrame:
    """Per website and day: new members, new registrations, payers, revenue, revenue per payer."""
    def first_seen(df, name):
        firsts = df.groupBy("uid", "website").agg(F.min("time").alias("time"))
        return firsts.groupBy("website", "time").agg(F.count(F.lit(1)).alias(name))

    day = daily_revenue_by_website(payments).select(
        "website", "time", F.col("payers"), F.col("revenue"))
    parts = (first_seen(members, "new_members")
             .unionByName(first_seen(regs, "new_registrations"), allowMissingColumns=True)
             .unionByName(day, allowMissingColumns=True))
    out = parts.groupBy("website", "time").agg(
        F.coalesce(F.sum("new_members"), F.lit(0)).cast("bigint").alias("new_members"),
        F.coalesce(F.sum("new_registrations"), F.lit(0)).cast("bigint").alias("new_registrations"),
        F.coalesce(F.sum("payers"), F.lit(0)).cast("bigint").alias("payers"),
        F.sum("revenue").cast("decimal(20,4)").alias("revenue"))
    out = out.filter((F.col("new_members") > 0) | (F.col("new_registrations") > 0)
                     | (F.col("payers") > 0))
    return out.select("website", MF.load_day("time").alias("day"), "new_members",
                      "new_registrations", "payers", "revenue",
                      (F.col("revenue").cast("double") / F.col("payers")).alias("arppu"))


def _every_day(daily: DataFrame, value: str, start: datetime.date, end: datetime.date) -> DataFrame:
    """website, day and ``value`` for every day of the span, null on days that ``daily`` lacks.

    A website's days are gathered in one row, at most one value for each day of the span, so
    the payments are read once for both the websites and the values.
    """
    inside = F.when(F.col("day").between(start, end), F.struct("day", value))
    known = daily.groupBy("website").agg(F.map_from_entries(F.collect_list(inside)).alias("_known"))
    return known.select("website", "_known", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")).select(
        "website", "day", F.try_element_at("_known", F.col("day")).alias(value))


def rolling_7day_revenue(payments: DataFrame, start: datetime.date = SPAN_START,
                         end: datetime.date = SPAN_END) -> DataFrame:
    """Daily revenue per website and its trailing seven-day sum within the span."""
    daily = payments.groupBy("website", MF.load_day("time").alias("day")).agg(F.sum(_amount()).alias("revenue"))
    filled = _every_day(daily, "revenue", start, end).withColumn(
        "revenue_day", F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(20,4)"))
    w = Window.partitionBy("website").orderBy("day").rowsBetween(-6, 0)
    return filled.select("website", "day", "revenue_day",
                         F.sum("revenue_day").over(w).cast("decimal(20,4)").alias("revenue_7d"))


def revenue_anomaly_days(rolling: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Days whose revenue is more than ``threshold`` trailing standard deviations from
    the mean of the seven previous days."""
    w = Window.partitionBy("website").orderBy("day").rowsBetween(-7, -1)
    x = F.col("revenue_day").cast("double")
    stats = rolling.select(
        "website", "day", "revenue_day",
        F.count(x).over(w).alias("_n"),
        F.avg(x).over(w).alias("trailing_mean"),
        F.stddev_pop(x).over(w).alias("trailing_std"))
    z = (x - F.col("trailing_mean")) / F.col("trailing_std")
    out = stats.filter((F.col("_n") == 7) & (F.col("trailing_std") > 0)).withColumn("zscore", z)
    return out.filter(F.abs(F.col("zscore")) > threshold).select(
        "website", "day", "revenue_day", "trailing_mean", "trailing_std", "zscore")


def payment_day_gaps(payments: DataFrame, start: datetime.date = SPAN_START,
                     end: datetime.date = SPAN_END) -> DataFrame:
    """Days of the span on which a website received no payment rows."""
    daily = payments.groupBy("website", MF.load_day("time").alias("day")).agg(F.count("*").alias("payments"))
    return _every_day(daily, "payments", start, end).where("payments is null").select("website", "day")


def member_repeat_purchase_gaps(payments: DataFrame) -> DataFrame:
    """Per member and website with two or more paying days: the gaps between them."""
    days = payments.select("uid", "website", MF.load_day("time").alias("day")).distinct()
    w = Window.partitionBy("uid", "website").orderBy("day")
    gaps = days.withColumn("_gap", F.datediff(F.col("day"), F.lag("day").over(w)))
    out = gaps.groupBy("uid", "website").agg(
        F.count(F.lit(1)).alias("paying_days"),
        F.avg("_gap").alias("mean_gap_days"),
        F.max("_gap").cast("int").alias("max_gap_days"))
    return out.filter(F.col("paying_days") >= 2)


def vip_tier_changes(payments: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per member and website: days with a VIP level, and level ups and downs between them."""
    levels = latest_row_per_key(tiers, ["vip_id", "website"]).select("vip_id", "website", "vip_level")
    per_day = payments.select("uid", "website", "time", "vip_id") \
        .join(levels, ["vip_id", "website"], "inner") \
        .groupBy("uid", "website", "time").agg(F.max("vip_level").alias("level")) \
        .filter(F.col("level").isNotNull())
    w = Window.partitionBy("uid", "website").orderBy("time")
    prev = F.lag("level").over(w)
    marked = per_day.select("uid", "website", F.when(F.col("level") > prev, 1).alias("_up"),
                            F.when(F.col("level") < prev, 1).alias("_down"))
    return marked.groupBy("uid", "website").agg(
        F.count(F.lit(1)).alias("days_with_level"),
        F.count("_up").alias("upgrades"), F.count("_down").alias("downgrades"))


def payer_cohort_retention(payments: DataFrame) -> DataFrame:
    """Payers grouped by first paying day, counted again on each following day."""
    days = payments.select("uid", "website", MF.load_day("time").alias("day")).distinct()
    active = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("uid", "website")))
    counts = active.groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_offset")) \
        .agg(F.count(F.lit(1)).alias("payers"))
    size = F.max(F.when(F.col("day_offset") == 0, F.col("payers"))).over(Window.partitionBy("cohort_day"))
    return counts.select("cohort_day", "day_offset", "payers", size.alias("cohort_size"))


# Jobs over the feeds in a source folder.

def _p(spark, src):
    return loads.loaded(spark, src, "payment")


def daily_revenue_by_website_job(spark: SparkSession, src: str) -> DataFrame:
    return daily_revenue_by_website(_p(spark, src))


def member_payment_totals_job(spark: SparkSession, src: str) -> DataFrame:
    return member_payment_totals(_p(spark, src))


def top_payers_per_website_job(spark: SparkSession, src: str) -> DataFrame:
    return top_payers(member_payment_totals(_p(spark, src)))


def revenue_by_vip_level_job(spark: SparkSession, src: str) -> DataFrame:
    return revenue_by_vip_level(_p(spark, src), loads.loaded(spark, src, "vip_level"))


def registration_channel_mix_job(spark: SparkSession, src: str) -> DataFrame:
    return registration_channel_mix(loads.loaded(spark, src, "registration"))


def payer_conversion_by_channel_job(spark: SparkSession, src: str) -> DataFrame:
    return payer_conversion_by_channel(loads.loaded(spark, src, "member"),
                                       loads.loaded(spark, src, "registration"), _p(spark, src))


def ad_revenue_attribution_job(spark: SparkSession, src: str) -> DataFrame:
    return ad_revenue_attribution(loads.loaded(spark, src, "member"), loads.loaded(spark, src, "ad"),
                                  _p(spark, src))


def site_registration_counts_job(spark: SparkSession, src: str) -> DataFrame:
    return site_registration_counts(loads.loaded(spark, src, "registration"),
                                    loads.loaded(spark, src, "website"))


def website_daily_kpis_job(spark: SparkSession, src: str) -> DataFrame:
    return website_daily_kpis(loads.loaded(spark, src, "member"),
                              loads.loaded(spark, src, "registration"), _p(spark, src))


def rolling_7day_revenue_job(spark: SparkSession, src: str) -> DataFrame:
    return rolling_7day_revenue(_p(spark, src))


def revenue_anomaly_days_job(spark: SparkSession, src: str) -> DataFrame:
    return revenue_anomaly_days(rolling_7day_revenue(_p(spark, src)))


def payment_day_gaps_job(spark: SparkSession, src: str) -> DataFrame:
    return payment_day_gaps(_p(spark, src))


def member_repeat_purchase_gaps_job(spark: SparkSession, src: str) -> DataFrame:
    return member_repeat_purchase_gaps(_p(spark, src))


def vip_tier_changes_job(spark: SparkSession, src: str) -> DataFrame:
    return vip_tier_changes(_p(spark, src), loads.loaded(spark, src, "vip_level"))


def payer_cohort_retention_job(spark: SparkSession, src: str) -> DataFrame:
    return payer_cohort_retention(_p(spark, src))


# Reference SQL of the simpler reports over the raw feed tables, for checking
# them with an independent engine.
_PAYMENTS = f"({loads.LOAD_PAYMENT_SQL})"
_AMOUNT = "TRY_CAST(paymoney AS DECIMAL(10,4))"

DAILY_REVENUE_BY_WEBSITE_SQL = f"""
SELECT time, website, count(*) AS payments, count(DISTINCT uid) AS payers,
       CAST(sum({_AMOUNT}) AS DECIMAL(20,4)) AS revenue,
       count(*) FILTER (WHERE {_AMOUNT} IS NULL) AS unusable
FROM {_PAYMENTS} p GROUP BY time, website
"""

MEMBER_PAYMENT_TOTALS_SQL = f"""
SELECT uid, website, count(*) AS payments, CAST(sum({_AMOUNT}) AS DECIMAL(20,4)) AS revenue,
       CAST(strptime(min(time), '%Y%m%d') AS DATE) AS first_day,
       CAST(strptime(max(time), '%Y%m%d') AS DATE) AS last_day,
       count(DISTINCT time) AS paying_days
FROM {_PAYMENTS} p GROUP BY uid, website
"""

TOP_PAYERS_PER_WEBSITE_SQL = f"""
SELECT website, rank, uid, revenue FROM (
  SELECT website, uid, revenue,
         row_number() OVER (PARTITION BY website ORDER BY revenue DESC, uid ASC) AS rank
  FROM ({MEMBER_PAYMENT_TOTALS_SQL}) t WHERE revenue IS NOT NULL) r
WHERE rank <= 10
"""

REVENUE_BY_VIP_LEVEL_SQL = f"""
WITH v AS (
  SELECT vip_id, website, vip_level FROM (
    SELECT *, row_number() OVER (PARTITION BY vip_id, website ORDER BY
      vip_level DESC NULLS LAST, start_time DESC NULLS LAST, end_time DESC NULLS LAST,
      last_modify_time DESC NULLS LAST, max_free DESC NULLS LAST, min_free DESC NULLS LAST,
      next_level DESC NULLS LAST, operator DESC NULLS LAST) AS rn
    FROM ({loads.LOAD_VIP_LEVEL_SQL}) x) y WHERE rn = 1)
SELECT p.website, v.vip_level, count(*) AS payments, CAST(sum({_AMOUNT}) AS DECIMAL(20,4)) AS revenue
FROM {_PAYMENTS} p LEFT JOIN v ON p.vip_id = v.vip_id AND p.website = v.website
GROUP BY p.website, v.vip_level
"""
