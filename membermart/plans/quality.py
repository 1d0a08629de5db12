"""Data-quality checks on the raw feeds and the loaded tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from membermart import functions as MF
from membermart import schemas
from membermart.plans import loads
from membermart.sources import feeds

GROWING_FEEDS = ("member_feed", "regtype_feed", "payment_feed")


def feed_quality(feed: DataFrame, name: str) -> DataFrame:
    """Profile each load date of one feed: rows, keyless, repeats, late, odd website codes,
    unusable amounts (payments only).

    Rows are first collapsed to distinct contents with a copy count, so
    repeats cost one shuffle and later counts weigh each content by its copies.
    """
    content = [c for c in feed.columns if c != "landed_at"]
    late = MF.is_late("landed_at", "load_date")
    per = feed.groupBy(*content).agg(F.count(F.lit(1)).alias("_copies"),
                                     F.count(F.when(late, 1)).alias("_late"))
    c = F.col("_copies")
    keyless = F.col("uid").isNull() | F.col("dn").isNull()
    odd = F.col("dn").isNull() | ~F.col("dn").isin(*schemas.WEBSITE_CODES)
    if "paymoney" in content and name == "payment_feed":
        bad = F.sum(F.when(MF.parse_money("paymoney").isNull(), c).otherwise(0)).cast("bigint")
    else:
        bad = F.lit(None).cast("bigint")
    return per.groupBy("load_date").agg(
        F.sum(c).cast("bigint").alias("rows"),
        F.sum(F.when(keyless, c).otherwise(0)).cast("bigint").alias("keyless_rows"),
        (F.sum(c) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.sum("_late").cast("bigint").alias("late_rows"),
        F.sum(F.when(odd, c).otherwise(0)).cast("bigint").alias("odd_website"),
        bad.alias("bad_money"),
    ).select(F.lit(name).alias("feed"), "load_date", "rows", "keyless_rows", "repeated_rows",
             "late_rows", "odd_website", "bad_money")


def feed_quality_report_job(spark: SparkSession, src: str) -> DataFrame:
    out = None
    for name in GROWING_FEEDS:
        part = feed_quality(feeds.source_table(spark, src, name), name)
        out = part if out is None else out.unionByName(part)
    return out


# What masking leaves of empty text, and the text that stands for no date.
UNFILLED = {"phone": "*****", "fullname": "XX", "birthday": "0000-00-00"}


def is_filled(c: str) -> Column:
    """Whether a profile field holds more than blank text or what stands for it once masked."""
    some = F.col(c).rlike(r"(?U)\S")
    return some & (F.col(c) != UNFILLED[c]) if c in UNFILLED else some


def profile_completeness(members: DataFrame) -> DataFrame:
    """Per website and profile field: member rows, rows with the field filled in, and their share.

    Null, empty and blank text is not filled in, nor is what stands for it in masked fields.
    """
    fields = [c for c in schemas.MEMBER_COLUMNS if c not in ("uid", "password", "time", "website")]
    per = members.groupBy("website").agg(F.count("*").alias("member_rows"), *[F.count_if(is_filled(c)).alias(c) for c in fields])
    return per.unpivot(["website", "member_rows"], fields, "field", "filled_rows").select(
        "website", "field", "member_rows", "filled_rows", (F.col("filled_rows") / F.col("member_rows")).alias("share"))


def profile_completeness_job(spark: SparkSession, src: str) -> DataFrame:
    return profile_completeness(loads.loaded(spark, src, "member"))


def late_batches(feed: DataFrame, name: str, days: int = 2) -> DataFrame:
    """Per load date with late rows: how many, the largest delay, first and last late arrival."""
    late = feed.select("load_date", "landed_at").filter(MF.is_late("landed_at", "load_date", days))
    return late.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max(MF.hours_after_load_day("landed_at", "load_date")).alias("max_delay_hours"),
        F.min("landed_at").alias("first_late"), F.max("landed_at").alias("last_late"),
    ).select(F.lit(name).alias("feed"), "load_date", "late_rows", "max_delay_hours",
             "first_late", "last_late")


def late_batch_report_job(spark: SparkSession, src: str) -> DataFrame:
    out = None
    for name in GROWING_FEEDS:
        part = late_batches(feeds.source_table(spark, src, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_payments(feed: DataFrame) -> DataFrame:
    """Payment rows sent more than once: copies and distinct deliveries (landing times)."""
    cols = ["uid", "dn", "paymoney", "siteid", "vip_id", "load_date"]
    per_delivery = feed.groupBy(*cols, "landed_at").agg(F.count(F.lit(1)).alias("_n"))
    out = per_delivery.groupBy(*cols).agg(F.sum("_n").cast("bigint").alias("copies"),
                                          F.count(F.lit(1)).cast("bigint").alias("deliveries"))
    return out.filter(F.col("copies") > 1)


def duplicate_payments_job(spark: SparkSession, src: str) -> DataFrame:
    return duplicate_payments(feeds.payment_feed(spark, src))


def vip_tier_conflicts(feed: DataFrame) -> DataFrame:
    """VIP tiers (vip_id, dn) sent with more than one distinct content."""
    per_content = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_n"))
    out = per_content.groupBy("vip_id", "dn").agg(F.sum("_n").cast("bigint").alias("rows"),
                                                  F.count(F.lit(1)).cast("bigint").alias("versions"))
    return out.filter(F.col("versions") > 1)


def vip_tier_conflicts_job(spark: SparkSession, src: str) -> DataFrame:
    return vip_tier_conflicts(feeds.vip_level_feed(spark, src))


def orphan_keys(members, regs, ads, sites, payments, tiers) -> DataFrame:
    """Per website: references to adverts, sites, tiers and members that match nothing.

    Each fact is first counted per (website, reference), so the anti joins
    run on distinct references, never on raw rows; null references match
    nothing and count.
    """
    def orphans(fact, ref_col, dim, dim_col, name):
        per = fact.groupBy("website", F.col(ref_col).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
        d = dim.select("website", F.col(dim_col).alias("_ref")).distinct()
        miss = per.join(d, ["website", "_ref"], "left_anti")
        return miss.groupBy("website").agg(F.sum("_n").cast("bigint").alias(name))

    parts = [
        orphans(members, "ad_id", ads, "adid", "members_unknown_ad"),
        orphans(regs, "websiteid", sites, "siteid", "registrations_unknown_site"),
        orphans(payments, "vip_id", tiers, "vip_id", "payments_unknown_tier"),
    ]
    per_member = payments.groupBy("website", "uid").agg(F.count(F.lit(1)).alias("_n"))
    known = members.select("website", "uid").distinct()
    parts.append(per_member.join(known, ["website", "uid"], "left_anti")
                 .groupBy("website").agg(F.sum("_n").cast("bigint").alias("payments_unknown_member")))
    sites_seen = (members.select("website").union(regs.select("website"))
                  .union(payments.select("website")).distinct())
    out = sites_seen
    for part in parts:
        out = out.join(part, "website", "left")
    names = ["members_unknown_ad", "registrations_unknown_site", "payments_unknown_tier",
             "payments_unknown_member"]
    return out.select("website", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
                                   for n in names])


def orphan_key_report_job(spark: SparkSession, src: str) -> DataFrame:
    t = {n: loads.loaded(spark, src, n) for n in
         ("member", "registration", "ad", "website", "payment", "vip_level")}
    return orphan_keys(t["member"], t["registration"], t["ad"], t["website"], t["payment"],
                       t["vip_level"])


# Checks of the personal-data scan: table, column, and the condition of an exposed value.
def _pii_checks():
    def nonempty(c):
        return F.col(c).isNotNull() & (F.col(c) != "")
    return {
        "member": [
            ("phone", F.col("phone").rlike("[0-9]{7}")),
            ("fullname", F.col("fullname").isNotNull() & ~F.col("fullname").endswith("XX")),
            ("password", F.col("password").isNull() | (F.col("password") != "******")),
            ("email", nonempty("email")), ("mailaddr", nonempty("mailaddr")),
            ("userip", nonempty("userip")), ("qq", nonempty("qq")),
        ],
        "wxtype": [("token_secret", nonempty("token_secret"))],
    }


def pii_exposure(members: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count values in the loaded member and account tables that still expose personal
    data or secrets; one pass over each table."""
    checks = _pii_checks()
    out = None
    for table, df in (("member", members), ("wxtype", accounts)):
        aggs = [F.count(F.when(cond, 1)).alias(col) for col, cond in checks[table]]
        counts = df.agg(*aggs)
        pairs = ", ".join(f"'{col}', `{col}`" for col, _ in checks[table])
        part = counts.selectExpr(f"stack({len(checks[table])}, {pairs}) as (column_name, exposed_rows)") \
            .select(F.lit(table).alias("table_name"), "column_name",
                    F.col("exposed_rows").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


def pii_exposure_scan_job(spark: SparkSession, src: str) -> DataFrame:
    return pii_exposure(loads.loaded(spark, src, "member"), loads.loaded(spark, src, "wxtype"))


# Reference SQL of two checks over the raw feeds (GROUP BY treats nulls as equal).
DUPLICATE_PAYMENTS_SQL = """
SELECT uid, dn, paymoney, siteid, vip_id, load_date, count(*) AS copies,
       count(DISTINCT landed_at) AS deliveries
FROM payment_feed GROUP BY uid, dn, paymoney, siteid, vip_id, load_date HAVING count(*) > 1
"""

VIP_TIER_CONFLICTS_SQL = """
SELECT vip_id, dn, sum(n) AS rows, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM vip_level_feed GROUP BY ALL) t
GROUP BY vip_id, dn HAVING count(*) > 1
"""
