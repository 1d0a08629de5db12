"""The seven feed loads: raw feed rows to base tables.

Every load keeps text exactly as sent, renames the tenant column ``dn`` to
``website``, sets aside rows that lack their key or tenant, and writes a
partitioned table. Member loads mask phone, name and password; registration
loads decode the channel code. Fact tables (members, registrations,
payments) are partitioned by load date and website, and loading a day
replaces only that day's partitions; dimension tables are partitioned by
website and replaced whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from membermart import functions as MF
from membermart import schemas
from membermart.operators.transforms import split_rejects
from membermart.sources import feeds
from membermart.sources.storage import compact_partitions, current_path, write_table
from membermart.sources.warehouse import Warehouse

# Files per partition: facts are written by at most two tasks per partition,
# dimensions by one.
FACT_FILES = 2
DIMENSION_FILES = 1


def _time(load_date):
    return F.col("load_date") if load_date is None else F.lit(load_date)


def load_member(raw: DataFrame, load_date: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Member feed rows to base member rows; returns (loaded, rejected).

    ``load_date`` stamps every row; by default each row's own ``load_date``.
    """
    rules = {
        "fullname": MF.mask_name("fullname"),
        "password": MF.redact("password"),
        "phone": MF.mask_phone("phone"),
        "time": _time(load_date),
        "website": F.col("dn"),
    }
    projected = raw.withColumns(rules)
    good, bad = split_rejects(projected, ["uid", "dn"])
    return good.select(*schemas.MEMBER_COLUMNS), bad.select(*schemas.MEMBER_COLUMNS)


def load_registration(raw: DataFrame, load_date: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Registration feed rows to base rows with the decoded channel name."""
    projected = raw.withColumns({
        "regsourcename": MF.decode_code("regsource"),
        "time": _time(load_date),
        "website": F.col("dn"),
    })
    good, bad = split_rejects(projected, ["uid", "dn"])
    return (good.select(*schemas.REGISTRATION_COLUMNS),
            bad.select(*schemas.REGISTRATION_COLUMNS))


def load_payment(raw: DataFrame, load_date: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Payment feed rows to base rows; amounts stay text and repeats stay."""
    projected = raw.withColumns({"time": _time(load_date), "website": F.col("dn")})
    good, bad = split_rejects(projected, ["uid", "dn"])
    return good.select(*schemas.PAYMENT_COLUMNS), bad.select(*schemas.PAYMENT_COLUMNS)


def _dimension(raw: DataFrame, key: str | None, columns) -> tuple[DataFrame, DataFrame]:
    projected = raw.withColumn("website", F.col("dn"))
    good, bad = split_rejects(projected, ([key] if key else []) + ["dn"])
    return good.select(*columns), bad.select(*columns)


def load_vip_level(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """VIP tier feed to the tier table; ``discountval`` is dropped."""
    return _dimension(raw, "vip_id", schemas.VIP_LEVEL_COLUMNS)


def load_ad(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Advert feed to the advert table."""
    return _dimension(raw, "adid", schemas.AD_COLUMNS)


def load_website(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Registration-site feed to the site table; ``delete`` is data, not a filter."""
    return _dimension(raw, "siteid", schemas.WEBSITE_COLUMNS)


def load_wxtype(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """WeChat account feed to its table; ``token_secret`` is kept as sent."""
    return _dimension(raw, None, schemas.WXTYPE_COLUMNS)


# Feed table, load function and target table of each load.
LOADS = {
    "member": ("member_feed", load_member, True),
    "registration": ("regtype_feed", load_registration, True),
    "payment": ("payment_feed", load_payment, True),
    "vip_level": ("vip_level_feed", load_vip_level, False),
    "ad": ("ad_feed", load_ad, False),
    "website": ("website_feed", load_website, False),
    "wxtype": ("wxtype_feed", load_wxtype, False),
}


def loaded(spark: SparkSession, source_dir: str, table: str,
           load_date: str | None = None) -> DataFrame:
    """The rows a load writes, computed from the feed without writing.

    For fact tables, ``load_date`` restricts the feed to that batch.
    """
    feed, fn, is_fact = LOADS[table]
    raw = feeds.source_table(spark, source_dir, feed)
    if is_fact:
        if load_date is not None:
            raw = raw.filter(F.col("load_date") == F.lit(load_date))
        return fn(raw)[0]
    return fn(raw)[0]


def write_load(spark: SparkSession, wh: Warehouse, table: str, good: DataFrame,
               rejected: DataFrame, batch: str | None = None) -> None:
    """Write a load's rows and set its rejected rows aside.

    Dimensions replace the whole table. Facts replace the folder of their ``batch``, so
    websites that a reload no longer has are gone too; without a batch they replace the
    partitions that they have rows for. Rejected rows (already masked where the load masks)
    go to the quarantine folder, by batch for facts.
    """
    _, _, is_fact = LOADS[table]
    if is_fact and batch is not None:
        write_table(good.drop("time"), f"{current_path(spark, wh.path(table))}/time={batch}", ("website",), FACT_FILES)
        write_table(rejected.drop("time"), f"{wh.quarantine_path(table)}/time={batch}")
    elif is_fact:
        write_table(good, wh.path(table), ("time", "website"), FACT_FILES, replace="partitions")
        write_table(rejected, wh.quarantine_path(table), ("time",), None, replace="partitions")
    else:
        write_table(good, wh.path(table), ("website",), DIMENSION_FILES, replace="table")
        write_table(rejected, wh.quarantine_path(table), (), None, replace="table")


def run_load(spark: SparkSession, source_dir: str, wh: Warehouse, table: str,
             load_date: str | None = None) -> DataFrame:
    """Load one feed (all batches, or one ``load_date``) into ``wh``; return the table."""
    feed, fn, is_fact = LOADS[table]
    raw = feeds.source_table(spark, source_dir, feed)
    if is_fact and load_date is not None:
        raw = raw.filter(F.col("load_date") == F.lit(load_date))
    good, rejected = fn(raw)
    write_load(spark, wh, table, good, rejected, load_date if is_fact else None)
    return wh.read(spark, table)


def _load_job(table: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return run_load(spark, source_dir, Warehouse.fresh(spark, f"load-{table}"), table)
    job.__name__ = f"load_{table}_job"
    job.__doc__ = f"Load the {LOADS[table][0]} feed into a new warehouse and read the table back."
    return job


load_member_job = _load_job("member")
load_registration_job = _load_job("registration")
load_payment_job = _load_job("payment")
load_vip_level_job = _load_job("vip_level")
load_ad_job = _load_job("ad")
load_website_job = _load_job("website")
load_wxtype_job = _load_job("wxtype")


def reload_payment_day_job(spark: SparkSession, source_dir: str, day: str = "20260615") -> DataFrame:
    """Load every payment batch, then load ``day`` again.

    The reload replaces only that day's partitions, so the table afterwards
    equals a single load: the day appears once and other days are untouched.
    """
    wh = Warehouse.fresh(spark, "reload-payment")
    run_load(spark, source_dir, wh, "payment")
    run_load(spark, source_dir, wh, "payment", load_date=day)
    return wh.read(spark, "payment")


def compact_table(spark: SparkSession, wh: Warehouse, table: str) -> DataFrame:
    """Give each partition of a fact table at most two files; no row changes.

    Partitions that have no more keep their files. A run that stops midway loses no rows, and
    the next one goes on with the partitions that are left.
    """
    compact_partitions(spark, wh.path(table), wh.schema(table), wh.partitioning(table), FACT_FILES)
    return wh.read(spark, table)


def feed_preview_job(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first 20 loaded payment rows ordered by time, website, uid, paymoney, siteid, vip_id.

    Spark plans the ordered limit as a per-partition top-n followed by a
    merge, so no full sort of the table happens.
    """
    from membermart.operators.transforms import preview
    rows = loaded(spark, source_dir, "payment")
    return preview(rows, ["time", "website", "uid", "paymoney", "siteid", "vip_id"], n) \
        .select(*schemas.PAYMENT_COLUMNS)


# Reference SQL of each load over the raw feed tables, for checking the loads
# with an independent engine (standard SQL; '||' propagates nulls).
LOAD_MEMBER_SQL = """
SELECT uid, ad_id, birthday, email, substring(fullname, 1, 1) || 'XX' AS fullname, iconurl,
       lastlogin, mailaddr, memberlevel, '******' AS password, paymoney,
       substring(phone, 1, 3) || '*****' || substring(phone, 9) AS phone, qq, register,
       regupdatetime, unitname, userip, zipcode, load_date AS time, dn AS website
FROM member_feed WHERE uid IS NOT NULL AND dn IS NOT NULL
"""

LOAD_REGISTRATION_SQL = """
SELECT uid, appkey, appregurl, bdp_uuid, createtime, domain, isranreg, regsource,
       CASE regsource WHEN '1' THEN 'PC' WHEN '2' THEN 'MOBILE' WHEN '3' THEN 'APP'
                      WHEN '4' THEN 'WECHAT' ELSE 'OTHER' END AS regsourcename,
       websiteid, load_date AS time, dn AS website
FROM regtype_feed WHERE uid IS NOT NULL AND dn IS NOT NULL
"""

LOAD_PAYMENT_SQL = """
SELECT uid, paymoney, siteid, vip_id, load_date AS time, dn AS website
FROM payment_feed WHERE uid IS NOT NULL AND dn IS NOT NULL
"""

LOAD_VIP_LEVEL_SQL = """
SELECT vip_id, vip_level, start_time, end_time, last_modify_time, max_free, min_free,
       next_level, operator, dn AS website
FROM vip_level_feed WHERE vip_id IS NOT NULL AND dn IS NOT NULL
"""

LOAD_AD_SQL = """
SELECT adid, adname, dn AS website FROM ad_feed WHERE adid IS NOT NULL AND dn IS NOT NULL
"""

LOAD_WEBSITE_SQL = """
SELECT siteid, sitename, siteurl, "delete", createtime, creator, dn AS website
FROM website_feed WHERE siteid IS NOT NULL AND dn IS NOT NULL
"""

LOAD_WXTYPE_SQL = """
SELECT bind_source, app_id, token_secret, wx_name, wx_no, createtor, createtime, dn AS website
FROM wxtype_feed WHERE dn IS NOT NULL
"""

FEED_PREVIEW_SQL = f"""
SELECT * FROM ({LOAD_PAYMENT_SQL}) p
ORDER BY time NULLS FIRST, website NULLS FIRST, uid NULLS FIRST, paymoney NULLS FIRST,
         siteid NULLS FIRST, vip_id NULLS FIRST
LIMIT 20
"""

# Reference SQL of every load, by target table.
LOAD_SQL = {
    "member": LOAD_MEMBER_SQL, "registration": LOAD_REGISTRATION_SQL, "payment": LOAD_PAYMENT_SQL,
    "vip_level": LOAD_VIP_LEVEL_SQL, "ad": LOAD_AD_SQL, "website": LOAD_WEBSITE_SQL,
    "wxtype": LOAD_WXTYPE_SQL,
}
