"""Member-level jobs: the current member table, change reports, level history,
multi-site members and identity clusters."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from membermart import functions as MF
from membermart import schemas
from membermart.functions import OPEN_END
from membermart.operators.graph import connected_components
from membermart.operators.transforms import latest_per_key, latest_row_per_key
from membermart.plans import loads
from membermart.plans.quality import is_filled
from membermart.plans.reports import member_payment_totals
from membermart.sources import feeds
from membermart.sources.storage import rewrite_table
from membermart.sources.warehouse import Warehouse

KEYS = ["uid", "website"]
# Member columns compared between deliveries, in table order.
PROFILE_COLUMNS = [c for c in schemas.MEMBER_COLUMNS if c not in ("uid", "website", "time")]


def merge_current(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge loaded member rows into the current table.

    Each (uid, website) keeps the row with the greatest time, then the
    greatest remaining columns, so merging is idempotent and order-free: a
    rerun of a day changes nothing and a late older delivery never replaces
    a newer profile.
    """
    both = current.select(*schemas.MEMBER_COLUMNS).unionByName(updates.select(*schemas.MEMBER_COLUMNS))
    return latest_row_per_key(both, KEYS, first=["time"])


def upsert_member_current(spark: SparkSession, wh: Warehouse, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into the stored current member table as a new version."""
    merged = merge_current(wh.read(spark, "member_current"), updates)
    return rewrite_table(spark, merged, wh.path("member_current"),
                         wh.schema("member_current"), ("website",))


def member_current_upsert_job(spark: SparkSession, src: str) -> DataFrame:
    """Merge every loaded member batch into an empty current member table."""
    wh = Warehouse.fresh(spark, "member-current")
    return upsert_member_current(spark, wh, loads.loaded(spark, src, "member"))


def member_feed_diff(members: DataFrame) -> DataFrame:
    """Per load date: members that are new, or changed since their previous delivery."""
    per_day = latest_per_key(members, KEYS + ["time"], PROFILE_COLUMNS)
    w = Window.partitionBy(*KEYS).orderBy("time")
    prev = F.lag(F.struct(*[F.col(c) for c in PROFILE_COLUMNS])).over(w)
    with_prev = per_day.withColumn("_prev", prev)
    diffs = F.filter(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col("_prev." + c)), F.lit(c)) for c in PROFILE_COLUMNS]),
        lambda x: x.isNotNull())
    out = with_prev.select(
        *KEYS, "time",
        F.when(F.col("_prev").isNull(), F.lit("new")).otherwise(F.lit("changed")).alias("change_type"),
        F.when(F.col("_prev").isNull(), F.array().cast("array<string>")).otherwise(diffs)
        .alias("changed_columns"))
    return out.filter((F.col("change_type") == "new") | (F.size("changed_columns") > 0))


def member_feed_diff_job(spark: SparkSession, src: str) -> DataFrame:
    return member_feed_diff(loads.loaded(spark, src, "member"))


def member_level_history(members: DataFrame) -> DataFrame:
    """Dated versions of each member's level: consecutive load dates with the same level
    form one version, ending where the next begins."""
    per_day = members.groupBy(*KEYS, "time").agg(F.max("memberlevel").alias("memberlevel"))
    w = Window.partitionBy(*KEYS).orderBy("time")
    starts = per_day.withColumn("_prev", F.lag("memberlevel").over(w)) \
        .withColumn("_first", F.row_number().over(w) == 1) \
        .filter(F.col("_first") | ~F.col("memberlevel").eqNullSafe(F.col("_prev")))
    v = Window.partitionBy(*KEYS).orderBy("time")
    return starts.select(
        *KEYS, "memberlevel", MF.load_day("time").alias("start_date"),
        F.coalesce(MF.load_day(F.lead("time").over(v)), F.lit(OPEN_END)).alias("end_date"))


def member_level_history_job(spark: SparkSession, src: str) -> DataFrame:
    return member_level_history(loads.loaded(spark, src, "member"))


def multi_site_members(members: DataFrame) -> DataFrame:
    """Member ids with rows on two or more distinct website values (compared exactly)."""
    keys = members.select("uid", "website").distinct()
    out = keys.groupBy("uid").agg(F.sort_array(F.collect_list("website")).alias("websites"))
    return out.select("uid", "websites", F.size("websites").cast("bigint").alias("sites")) \
        .filter(F.col("sites") >= 2)


def multi_site_members_job(spark: SparkSession, src: str) -> DataFrame:
    return multi_site_members(loads.loaded(spark, src, "member"))


def normalized_phone(c) -> F.Column:
    """Digits of a phone; a leading 86 is dropped from 13 digits; null under 8 digits."""
    digits = F.regexp_replace(F.col(c), "[^0-9]", "")
    national = F.when((F.length(digits) == 13) & digits.startswith("86"), F.substring(digits, 3, 11)) \
        .otherwise(digits)
    return F.when(F.length(national) >= 8, national)


def normalized_email(c) -> F.Column:
    """Trimmed, lower-cased email; null when empty."""
    e = F.lower(F.trim(F.col(c)))
    return F.when(e != "", e)


def identity_clusters(member_rows: DataFrame) -> DataFrame:
    """Cluster member ids that share a phone number or an email (as sent, before masking)."""
    rows = member_rows.filter(F.col("uid").isNotNull() & (F.col("uid") != ""))
    phones = rows.select(F.col("uid").alias("node"),
                         F.concat(F.lit("p:"), normalized_phone("phone")).alias("ident"))
    emails = rows.select(F.col("uid").alias("node"),
                         F.concat(F.lit("e:"), normalized_email("email")).alias("ident"))
    edges = phones.unionByName(emails).filter(F.col("ident").isNotNull())
    labels = connected_components(rows.select(F.col("uid").alias("node")), edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("uid"), F.col("component").alias("cluster_id"), "cluster_size")


def identity_clusters_job(spark: SparkSession, src: str) -> DataFrame:
    return identity_clusters(feeds.member_feed(spark, src))


def person_profiles(clusters: DataFrame, members: DataFrame, totals: DataFrame) -> DataFrame:
    """One profile for each likely person: their memberships on all websites and what they paid.

    Name, phone and email are each the latest that is filled in. Totals join on exactly the
    person's memberships.
    """
    rows = members.join(clusters.select("uid", "cluster_id"), "uid")
    latest = [F.max(F.when(is_filled(c), F.struct("time", c)))[c].alias(c) for c in ("fullname", "phone", "email")]
    about = rows.groupBy("cluster_id").agg(F.sort_array(F.collect_set("uid")).alias("uids"),
                                           F.sort_array(F.collect_set("website")).alias("websites"), *latest)
    paid = rows.select("cluster_id", *KEYS).distinct().join(totals, KEYS, "left").groupBy("cluster_id").agg(
        F.count("*").alias("memberships"), F.coalesce(F.sum("payments"), F.lit(0)).alias("payments"),
        F.sum("revenue").cast("decimal(20,4)").alias("revenue"))
    return about.join(paid, "cluster_id").select("cluster_id", "uids", "websites", "memberships", "fullname", "phone", "email",
                                                 "payments", "revenue")


def person_profiles_job(spark: SparkSession, src: str) -> DataFrame:
    """Profiles of all likely persons among the loaded members."""
    return person_profiles(identity_clusters_job(spark, src), loads.loaded(spark, src, "member"),
                           member_payment_totals(loads.loaded(spark, src, "payment")))
