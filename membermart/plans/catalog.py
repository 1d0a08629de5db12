"""The warehouse tables in the session's catalog, under their database names."""

from __future__ import annotations

import hashlib
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from membermart.plans.batch import build_warehouse
from membermart.plans.history import fold_days
from membermart.sources.storage import EMPTY_VALUE, current_path, stored_schema
from membermart.sources.warehouse import Warehouse

# Warehouse table and its name in the catalog.
CATALOG_NAMES = {
    "member": "bdl.bdl_member",
    "registration": "bdl.bdl_member_regtype",
    "payment": "bdl.bdl_pcentermempaymoney",
    "vip_level": "bdl.bdl_vip_level",
    "ad": "bdl.bdl_base_ad",
    "website": "bdl.bdl_base_website",
    "wxtype": "bdl.bdl_wxtype",
    "wide": "idl.idl_member",
    "history": "idl.idl_member_zipper",
}


def register_table(spark: SparkSession, wh: Warehouse, table: str, name: str) -> None:
    """Make a warehouse table readable by name, or let the name follow a newer version of it.

    The files are declared as a partitioned external table of their own, so filters still
    prune folders. The name is a view on it that gives empty text back as it was loaded.
    A name that already belongs to a real table is an error. Declarations of older versions
    are dropped; their files stay.
    """
    if table == "history":
        fold_days(spark, wh)  # the name reads the table's own files only
    path, schema, parts = current_path(spark, wh.path(table)), wh.schema(table), wh.partitioning(table)
    files = f"{name}_{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.partition('.')[0]}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored_schema(schema, parts))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {files} ({columns}) USING parquet "
              f"PARTITIONED BY ({', '.join(parts)}) LOCATION '{path}'")
    spark.sql(f"MSCK REPAIR TABLE {files} SYNC PARTITIONS")
    shown = ", ".join(f"IF(`{f.name}` = '{EMPTY_VALUE}', '', `{f.name}`) AS `{f.name}`" if f.name in parts
                      else f"`{f.name}`" for f in schema)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {shown} FROM {files}")
    database, _, short = name.partition(".")
    for row in spark.sql(f"SHOW TABLES IN {database}").collect():
        if re.fullmatch(f"{short}_[0-9a-f]{{12}}", row["tableName"]) and f"{database}.{row['tableName']}" != files:
            spark.sql(f"DROP TABLE {database}.{row['tableName']}")


def describe_table(spark: SparkSession, name: str, partition_by) -> DataFrame:
    """One row per column of a catalog table: place, type, the table's rows and those with a value."""
    rows = spark.table(name)
    counts = rows.agg(F.count("*").alias("_rows"), *[F.count(c).alias(c) for c in rows.columns])
    columns = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.lit(kind).alias("column_type"),
                                 F.lit(c in partition_by).alias("is_partition"), F.col("_rows").alias("row_count"),
                                 F.col(c).alias("filled")) for i, (c, kind) in enumerate(rows.dtypes, 1)])
    return counts.select(F.inline(columns)).select(F.lit(name).alias("table_name"), "*")


def warehouse_catalog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all warehouse tables, register them by name and describe what the names return."""
    wh = build_warehouse(spark, source_dir, "catalog")
    for table, name in CATALOG_NAMES.items():
        register_table(spark, wh, table, name)
    return reduce(DataFrame.unionByName, [describe_table(spark, name, wh.partitioning(table))
                                          for table, name in CATALOG_NAMES.items()])
