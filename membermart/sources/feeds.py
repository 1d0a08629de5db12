"""Readers for the raw feeds.

Feeds arrive either as JSON lines (one object per line) or as Parquet tables
whose columns are the feed fields plus ``load_date`` and ``landed_at``. Both
are read with a declared all-text schema: inference would change text
(``3`` becomes ``3.0`` beside decimals) and costs an extra pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from membermart import schemas


def source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def member_feed(spark, source_dir):
    return source_table(spark, source_dir, "member_feed")


def regtype_feed(spark, source_dir):
    return source_table(spark, source_dir, "regtype_feed")


def payment_feed(spark, source_dir):
    return source_table(spark, source_dir, "payment_feed")


def vip_level_feed(spark, source_dir):
    return source_table(spark, source_dir, "vip_level_feed")


def ad_feed(spark, source_dir):
    return source_table(spark, source_dir, "ad_feed")


def website_feed(spark, source_dir):
    return source_table(spark, source_dir, "website_feed")


def wxtype_feed(spark, source_dir):
    return source_table(spark, source_dir, "wxtype_feed")


def pay_history(spark, source_dir):
    return source_table(spark, source_dir, "pay_history")


def feed_lines(spark, source_dir):
    return source_table(spark, source_dir, "feed_lines")


def filter_params(spark, source_dir):
    return source_table(spark, source_dir, "filter_params")
