"""Loading folders of JSON-line files into the base tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from membermart import schemas
from membermart.functions.jsonlines import normalize_lines
from membermart.plans.lines import classify_lines
from membermart.plans.loads import LOADS, write_load
from membermart.session import written
from membermart.sources.storage import write_table
from membermart.sources.warehouse import Warehouse


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """file_name (feed/yyyyMMdd/name), feed, load_date and text of every line in a folder of files."""
    name = F.regexp_extract("_metadata.file_path", "([^/]+/[^/]+/[^/]+)$", 1)
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    part = F.split("file_name", "/")
    return lines.select(name.alias("file_name"), F.col("value").alias("line")).select(
        "file_name", part[0].alias("feed"), part[1].alias("load_date"), "line")


def load_files(spark: SparkSession, folder: str, wh: Warehouse) -> DataFrame:
    """Load every file into the base table of its feed; per file, lines loaded and set aside.

    Each line is parsed once. Lines that are no object or lack the feed's key are kept apart
    as they are, with their file and the reason. Loading a folder again changes no table.
    """
    parsed = read_lines(spark, folder).withColumn("_j", normalize_lines("line"))
    lines = written(classify_lines(parsed), "parsed-lines")
    is_line = F.col("_j.status") != "blank"
    accepted = is_line & F.col("reason").isNull()
    for table, (feed_table, load, _) in LOADS.items():
        feed = feed_table.removesuffix("_feed")
        record = F.from_json("_j.doc", schemas.text_schema(schemas.FEEDS[feed][0]))
        rows = lines.where(accepted & (F.col("feed") == feed)).select(record.alias("r"), "load_date").select("r.*", "load_date")
        write_load(spark, wh, table, *load(rows))
    rejected = lines.where(is_line & F.col("reason").isNotNull())
    write_table(rejected.select("file_name", "reason", "line", "feed"), wh.quarantine_path("lines"), ("feed",))
    website = F.try_element_at(F.from_json("_j.doc", "map<string,string>"), F.lit("dn"))
    return lines.groupBy("file_name", "feed").agg(
        F.count_if(is_line).alias("lines"), F.count_if(is_line & (F.col("reason") == "malformed")).alias("malformed"),
        F.count_if(is_line & (F.col("reason") == "no_key")).alias("no_key"),
        F.count_if(accepted & website.isNull()).alias("no_website"),
        F.count_if(accepted & website.isNotNull()).alias("loaded"))
