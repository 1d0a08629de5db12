"""Partitioned Parquet tables: writes with a file cap, partition overwrite, staging.

A table is a folder of Parquet files partitioned by string columns. Reads use
a declared schema, so partition values come back as the text that was
written (``20260601`` stays a string, not an integer).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from membermart.session import hadoop_path, new_work_dir, path_exists, written


# Folder value that stands for empty text: Spark itself would read an empty partition value back as null.
EMPTY_VALUE = "__empty__"
# Versions of a rewritten table that stay, the current one included; table versions made in this run.
KEPT_VERSIONS = 3
_made: set[str] = set()


def _replaced(df: DataFrame, columns, old: str, new: str) -> DataFrame:
    texts = [c for c in columns if isinstance(df.schema[c].dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) == old, new).otherwise(F.col(c)) for c in texts})


def to_folders(df: DataFrame, partition_by) -> DataFrame:
    """Rows with their partition columns as they are stored in folder names."""
    return _replaced(df, partition_by, "", EMPTY_VALUE)


def from_folders(df: DataFrame, partition_by) -> DataFrame:
    """Rows with the partition columns that folder names give, as they were written."""
    return _replaced(df, partition_by, EMPTY_VALUE, "")


def _spread(df: DataFrame, partition_by, files_per_partition: int | None) -> DataFrame:
    """Arrange rows so each table partition is written by at most N tasks.

    With a cap of N, rows are hash-partitioned on the partition columns plus a
    deterministic salt in [0, N): a partition value then lands in at most N
    shuffle partitions, hence at most N files, while a large partition is
    still written by N tasks in parallel. The salt hashes the whole row, so a
    recomputed task after an executor loss sends every row to the same place.
    Without a cap, a rebalance lets adaptive execution split large partitions.
    """
    cols = [F.col(c) for c in partition_by]
    if files_per_partition is None:
        return df.hint("rebalance", *partition_by) if partition_by else df.hint("rebalance")
    if files_per_partition == 1:
        return df.repartition(*cols) if cols else df.coalesce(1)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_partition))
    return df.repartition(*(cols + [salt]))


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the finished versions that rewrites have made of a table, oldest first."""
    where, store = hadoop_path(spark, f"{path.rstrip('/')}.versions")
    names = [f.getPath().getName() for f in store.listStatus(where)] if store.exists(where) else []
    return [n for n in sorted(names) if path_exists(spark, f"{path.rstrip('/')}.versions/{n}/_SUCCESS")]


def current_path(spark: SparkSession, path: str) -> str:
    """The folder that holds a table's rows now: its newest finished version, or the table's own."""
    done = _versions(spark, path)
    return f"{path.rstrip('/')}.versions/{done[-1]}" if done else path


def write_table(df: DataFrame, path: str, partition_by=(), files_per_partition: int | None = None,
                replace: str = "table") -> None:
    """Write a table.

    replace="table" overwrites the whole folder; replace="partitions" replaces
    only the partitions present in ``df`` and keeps all others;
    replace="append" adds files.
    """
    _write(df, current_path(df.sparkSession, path), partition_by, files_per_partition, replace)


def _write(df: DataFrame, path: str, partition_by, files_per_partition: int | None, replace: str) -> None:
    out = _spread(to_folders(df, partition_by), list(partition_by), files_per_partition)
    writer = out.write.option("maxRecordsPerFile", 0)
    if replace == "partitions":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif replace == "table":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    elif replace == "append":
        writer = writer.mode("append")
    else:
        raise ValueError(f"unknown replace mode {replace!r}")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType, partition_by=()) -> DataFrame:
    """Read a table with its declared schema; a missing table reads as empty.

    Partition columns outside the schema only arrange the files and are left out.
    """
    return read_stored(spark, path, schema, partition_by).select(*schema.names)


def stored_schema(schema: T.StructType, partition_by) -> T.StructType:
    """The schema with the text columns that only arrange a table's files."""
    return T.StructType([*schema, *(T.StructField(c, T.StringType()) for c in partition_by if c not in schema.names)])


def read_stored(spark: SparkSession, path: str, schema: T.StructType, partition_by=()) -> DataFrame:
    """A table with all its partition columns.

    Where a replacement of partitions stopped midway, their new rows come from its staged copy.
    """
    folder = current_path(spark, path)
    rows = _read(spark, folder, schema, partition_by)
    for _, change in _unfinished(spark, folder):
        staged = spark.read.schema(rows.schema).parquet(change["staged"])
        rows = rows.where(~partition_key(partition_by).isin(change["partitions"])).unionByName(staged)
    return rows


def _read(spark: SparkSession, folder: str, schema: T.StructType, partition_by) -> DataFrame:
    whole = stored_schema(schema, partition_by)
    if not path_exists(spark, folder):
        return spark.createDataFrame([], whole)
    return from_folders(spark.read.schema(whole).parquet(folder), partition_by)


def partition_key(partition_by) -> Column:
    """A row's partition as text; filters on it prune folders."""
    return F.to_json(F.struct(*partition_by))


def _unfinished(spark: SparkSession, folder: str) -> list[tuple[str, dict]]:
    """Replacements of partitions that were recorded and not finished: (record, its content)."""
    where, store = hadoop_path(spark, f"{folder.rstrip('/')}.changes")
    names = {f.getPath().getName() for f in store.listStatus(where)} if store.exists(where) else set()
    open_ones = [n for n in sorted(names) if not n.endswith(".done") and f"{n}.done" not in names]
    records = [f"{where.toString()}/{n}" for n in open_ones if path_exists(spark, f"{where.toString()}/{n}/_SUCCESS")]
    return [(r, json.loads(spark.read.text(r).first()[0])) for r in records]


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str, schema: T.StructType, partition_by,
                       touched: Iterable[str], files_per_partition: int | None = None) -> None:
    """Replace whole partitions by rows that may come from the same table; no other file changes.

    ``touched`` has the ``partition_key`` of every partition to replace, also of those that have no
    rows any more. The rows are staged and the change recorded before any file goes. From then
    on readers see the new rows, and after a stop the next change finishes this one first.
    """
    _replace(spark, rows, current_path(spark, path), schema, partition_by, touched, files_per_partition)


def _replace(spark: SparkSession, rows: DataFrame, folder: str, schema: T.StructType, partition_by,
             touched: Iterable[str], files_per_partition: int | None) -> None:
    whole = stored_schema(schema, partition_by)
    for record, change in _unfinished(spark, folder):
        _apply(spark, folder, schema, partition_by, change)
        hadoop_path(spark, folder)[1].mkdirs(hadoop_path(spark, f"{record}.done")[0])
    staged, record = new_work_dir(spark, "partitions"), f"{folder.rstrip('/')}.changes/{uuid.uuid4().hex}"
    rows.select(*whole.names).write.parquet(staged)
    change = {"staged": staged, "partitions": sorted(touched), "files": files_per_partition}
    spark.createDataFrame([(json.dumps(change),)], "change string").coalesce(1).write.text(record)
    _apply(spark, folder, schema, partition_by, change)
    for own in (record, staged):  # both were made above
        where, store = hadoop_path(spark, own)
        store.delete(where, True)


def _apply(spark: SparkSession, folder: str, schema: T.StructType, partition_by, change: dict) -> None:
    """Put staged rows in the place of a table's partitions; doing it again changes nothing."""
    whole, key = stored_schema(schema, partition_by), partition_key(partition_by)
    rows = spark.read.schema(whole).parquet(change["staged"])
    filled = {r["key"] for r in rows.select(*partition_by).distinct().select(key.alias("key")).collect()}
    emptied = sorted(set(change["partitions"]) - filled)
    if filled:
        _write(rows, folder, partition_by, change["files"], "partitions")
    if emptied and path_exists(spark, folder):
        place = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]+$", "").alias("place")
        stored = to_folders(spark.createDataFrame([(k,) for k in emptied], "key string").select(
            F.from_json("key", T.StructType([whole[c] for c in partition_by])).alias("k")).select("k.*"), partition_by)
        keys = [r["key"] for r in stored.select(key.alias("key")).collect()]
        rest = T.StructType([f for f in whole if f.name not in partition_by])
        for r in spark.read.schema(whole).parquet(folder).where(key.isin(keys)).select(place).distinct().collect():
            spark.createDataFrame([], rest).write.mode("overwrite").parquet(unquote(r["place"]))


def erase_rows(spark: SparkSession, path: str, schema: T.StructType, partition_by, doomed: Column,
               files_per_partition: int | None = None) -> None:
    """Remove rows from a table and from all its older versions, in place.

    Only partitions that hold such rows are written again.
    """
    doomed, key = F.coalesce(doomed, F.lit(False)), partition_key(partition_by) if partition_by else F.lit("")
    for folder in [path, *(f"{path.rstrip('/')}.versions/{n}" for n in _versions(spark, path))]:
        rows = _read(spark, folder, schema, partition_by)
        # A member is in few partitions, whatever the size of the table.
        touched = [r["key"] for r in rows.where(doomed).select(key.alias("key")).distinct().collect()]
        if touched and partition_by:
            stay = rows.where(key.isin(touched) & ~doomed)
            _replace(spark, stay, folder, schema, partition_by, touched, files_per_partition)
        elif touched:
            _write(written(rows.where(~doomed), "erase"), folder, (), files_per_partition, "table")


def compact_partitions(spark: SparkSession, path: str, schema: T.StructType, partition_by, files_per_partition: int = 2,
                       bytes_at_once: int = 1 << 40) -> list[str]:
    """Rewrite only partitions with too many files, in groups of bounded size; returns their keys.

    A finished group stays as it is after a stop, so a new call goes on with the rest.
    """
    folder = current_path(spark, path)
    name = "__HIVE_DEFAULT_PARTITION__"
    def value(c: str) -> Column:
        text = F.regexp_extract("path", f"/{c}=([^/]*)/", 1)
        return F.when(text != name, F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))).alias(c)
    files = _data_files(spark, folder).select(*[value(c) for c in partition_by], "length")
    crowded = (from_folders(files, partition_by).groupBy(partition_key(partition_by).alias("key"))
               .agg(F.count("*").alias("files"), F.sum("length").alias("bytes")).where(F.col("files") > files_per_partition))
    group, size, done = [], 0, []
    for r in [*crowded.orderBy("key").collect(), None]:
        if group and (r is None or size + r["bytes"] > bytes_at_once):
            rows = read_stored(spark, path, schema, partition_by).where(partition_key(partition_by).isin(group))
            replace_partitions(spark, rows, path, schema, partition_by, group, files_per_partition)
            done, group, size = done + group, [], 0
        if r:
            group, size = [*group, r["key"]], size + r["bytes"]
    return done


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds a finished write (its commit marker exists)."""
    return path_exists(spark, f"{current_path(spark, path).rstrip('/')}/_SUCCESS")


def rewrite_table(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType, partition_by=(),
                  files_per_partition: int | None = None) -> DataFrame:
    """Replace a table by a result that may read the same table.

    The result goes to a folder of its own beside the table. It becomes the table in one
    step, when its write is finished; a write that stops midway is never read, and the
    table stays as it was. Of the versions made in this run only the last few stay; removing
    those of earlier runs is left to the operator.
    """
    version = _next_version(spark, path)
    write_table(df.select(*stored_schema(schema, partition_by).names), version, partition_by, files_per_partition)
    _made.add(version)
    for name in _versions(spark, path)[:-KEPT_VERSIONS]:
        old = f"{path.rstrip('/')}.versions/{name}"
        if old in _made:
            where, store = hadoop_path(spark, old)
            store.delete(where, True)
            _made.remove(old)
    return read_table(spark, path, schema, partition_by)


def _next_version(spark: SparkSession, path: str) -> str:
    done = _versions(spark, path)
    number = int(done[-1].partition("-")[0]) + 1 if done else 1
    return f"{path.rstrip('/')}.versions/{number:08d}-{uuid.uuid4().hex[:8]}"


def _data_files(spark: SparkSession, folder: str) -> DataFrame:
    """path and length of a table's data files."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true") \
        .option("pathGlobFilter", "*.parquet").load(folder).select("path", "length")


def partition_file_counts(spark: SparkSession, path: str) -> DataFrame:
    """Number of data files in each partition folder of a table."""
    folder = F.regexp_replace(F.col("path"), "/[^/]+$", "")
    return _data_files(spark, current_path(spark, path)).groupBy(folder.alias("partition")).agg(F.count(F.lit(1)).alias("files"))
