"""Table locations of one warehouse: a root folder with a base, an integration and a
quarantine layer."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from membermart import schemas
from membermart.session import new_work_dir
from membermart.sources.storage import read_table
from membermart.sources.waiting import with_waiting

# Table name -> (layer, schema, partition columns). Those outside the schema only arrange the files.
TABLES = {
    "member": ("bdl", schemas.text_schema(schemas.MEMBER_COLUMNS), ("time", "website")),
    "registration": ("bdl", schemas.text_schema(schemas.REGISTRATION_COLUMNS), ("time", "website")),
    "payment": ("bdl", schemas.text_schema(schemas.PAYMENT_COLUMNS), ("time", "website")),
    "vip_level": ("bdl", schemas.text_schema(schemas.VIP_LEVEL_COLUMNS), ("website",)),
    "ad": ("bdl", schemas.text_schema(schemas.AD_COLUMNS), ("website",)),
    "website": ("bdl", schemas.text_schema(schemas.WEBSITE_COLUMNS), ("website",)),
    "wxtype": ("bdl", schemas.text_schema(schemas.WXTYPE_COLUMNS), ("website",)),
    "wide": ("idl", schemas.WIDE_SCHEMA, ("website",)),
    "history": ("idl", schemas.HISTORY_SCHEMA, ("website", "bucket")),
    "cube": ("adl", schemas.CUBE_SCHEMA, ("grouped_by",)),
    "member_current": ("idl", schemas.text_schema(schemas.MEMBER_COLUMNS), ("website",)),
}


@dataclass(frozen=True)
class Warehouse:
    """A warehouse rooted at one folder on shared storage.

    A website's history is spread over ``history_buckets`` folders by member, so that a change of
    few members leaves most files alone. A large history wants more of them; the number can't
    change once the table has rows.
    """

    root: str
    history_buckets: int = 4

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse under the session's shared work folder."""
        return cls(new_work_dir(spark, name))

    def path(self, table: str) -> str:
        layer = TABLES[table][0] if table in TABLES else "work"
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def quarantine_path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/quarantine/{table}"

    def staging_path(self, table: str, tag: str) -> str:
        return f"{self.root.rstrip('/')}/staging/{table}/{tag}"

    def schema(self, table: str) -> T.StructType:
        return TABLES[table][1]

    def partitioning(self, table: str) -> tuple:
        return TABLES[table][2]

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        rows = read_table(spark, self.path(table), self.schema(table), self.partitioning(table))
        return with_waiting(spark, rows, self.path(table)) if table == "history" else rows

    def bucketed(self, history: DataFrame) -> DataFrame:
        """History rows with the bucket that keeps all versions of their member and website."""
        bucket = F.pmod(F.xxhash64("uid", "website"), F.lit(self.history_buckets))
        return history.withColumn("bucket", F.lpad(bucket.cast("string"), 4, "0"))
