"""What analysts read by name: the payment view, the member cube, and the warehouse's rules as SQL functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from membermart import schemas
from membermart.functions import REGSOURCE_DEFAULT, REGSOURCE_NAMES
from membermart.plans import loads
from membermart.plans import wide as W
from membermart.plans.catalog import CATALOG_NAMES, register_table
from membermart.sources.storage import write_table
from membermart.sources.warehouse import Warehouse

#: Signature, type and body of each function; they give what the column functions of the same rule give.
SQL_FUNCTIONS = {
    "mask_phone(phone STRING)": ("STRING", "concat(substring(phone, 1, 3), '*****', substring(phone, 9))"),
    "mask_name(name STRING)": ("STRING", "concat(substring(name, 1, 1), 'XX')"),
    "mask_password(password STRING)": ("STRING", "'******'"),
    "decode_channel(code STRING)": ("STRING", "CASE code " + " ".join(
        f"WHEN '{code}' THEN '{name}'" for code, name in REGSOURCE_NAMES.items()) + f" ELSE '{REGSOURCE_DEFAULT}' END"),
    "parse_amount(amount STRING)": ("DECIMAL(10,4)", "try_cast(amount AS DECIMAL(10,4))"),
}
PAYMENT_VIEW = "adl.payment"
CUBE = "adl.member_cube"
DIMENSIONS = ("website", "regsourcename", "memberlevel", "vip_level")


def register_functions(spark: SparkSession, database: str = "bdl") -> None:
    """Make the masks, the channel decoding and the amount parsing callable in SQL as ``database.name``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for signature, (kind, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE FUNCTION {database}.{signature} RETURNS {kind} RETURN {body}")


def _latest(table: str, columns, keys, first=()) -> str:
    """SQL for one row per key of a named table: the greatest by ``first``, then the other columns."""
    order = [*first, *(c for c in columns if c not in keys and c not in first)]
    return (f"(SELECT {', '.join(keys)}, max(struct({', '.join(f'`{c}`' for c in order)})) AS latest "
            f"FROM {CATALOG_NAMES[table]} GROUP BY {', '.join(keys)})")


def publish_payment_view(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """One row per loaded payment with its amount as a number and the member, tier, advert and channel it belongs to.

    The view reads the named base tables, so it follows every later load. Members come masked,
    as they were loaded.
    """
    register_functions(spark)
    for table in ("payment", "member", "registration", "ad", "vip_level"):
        register_table(spark, wh, table, CATALOG_NAMES[table])
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {PAYMENT_VIEW.partition('.')[0]}")
    spark.sql(f"""
        CREATE OR REPLACE VIEW {PAYMENT_VIEW} AS
        SELECT p.uid, p.website, try_to_date(p.time, 'yyyyMMdd') AS day, bdl.parse_amount(p.paymoney) AS amount, p.vip_id,
               v.latest.vip_level, m.latest.memberlevel, m.latest.fullname, m.latest.phone, a.latest.adname, r.latest.regsourcename
        FROM {CATALOG_NAMES["payment"]} p
        LEFT JOIN {_latest("vip_level", schemas.VIP_LEVEL_COLUMNS, ["vip_id", "website"])} v
               ON v.vip_id = p.vip_id AND v.website = p.website
        LEFT JOIN {_latest("member", schemas.MEMBER_COLUMNS, W.KEYS, ["time"])} m ON m.uid = p.uid AND m.website = p.website
        LEFT JOIN {_latest("ad", schemas.AD_COLUMNS, ["adid", "website"])} a
               ON a.adid = m.latest.ad_id AND a.website = m.website
        LEFT JOIN {_latest("registration", schemas.REGISTRATION_COLUMNS, W.KEYS, ["time"])} r
               ON r.uid = p.uid AND r.website = p.website""")
    return spark.table(PAYMENT_VIEW)


def analyst_payment_view_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the tables that the view needs and publish it."""
    wh = Warehouse.fresh(spark, "payment-view")
    for table in ("payment", "member", "registration", "ad", "vip_level"):
        loads.run_load(spark, source_dir, wh, table)
    return publish_payment_view(spark, wh)


def member_cube(wide: DataFrame) -> DataFrame:
    """Members and revenue for every combination of the dimensions, with all subtotals.

    ``grouped_by`` names the dimensions of a row, so a subtotal differs from a group without a value.
    """
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in DIMENSIONS]).alias("grouped_by")
    totals = wide.cube(*DIMENSIONS).agg(names, F.count("*").alias("members"), F.count("paymoney").alias("members_with_revenue"),
                                        F.sum("paymoney").cast("decimal(38,4)").alias("revenue"))
    return totals.select("grouped_by", *DIMENSIONS, "members", "members_with_revenue", "revenue")


def publish_member_cube(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Compute the cube from the wide table by its name, and store it as a named table."""
    register_table(spark, wh, "wide", CATALOG_NAMES["wide"])
    write_table(member_cube(spark.table(CATALOG_NAMES["wide"])), wh.path("cube"), wh.partitioning("cube"))
    register_table(spark, wh, "cube", CUBE)
    return spark.table(CUBE)


def member_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the latest-row wide table and its cube."""
    wh = Warehouse.fresh(spark, "cube")
    tables = [loads.loaded(spark, source_dir, t) for t in ("member", "registration", "ad", "website", "payment", "vip_level")]
    W.write_wide(spark, wh, W.member_wide_latest(*tables))
    return publish_member_cube(spark, wh)
