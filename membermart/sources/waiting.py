"""Days merged into a stored history whose rows still wait beside it.

Ending superseded versions changes rows all over the history. So the versions of a day are first
stored in a folder of their own (``<table>.days/``), and readers see them merged. Any number of
days is then folded into the table's own files at once.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from membermart.operators.versions import close_versions
from membermart.session import hadoop_path, path_exists

KEYS = ["uid", "website"]
_made: set[str] = set()


def _names(spark: SparkSession, path: str) -> list[str]:
    where, store = hadoop_path(spark, f"{path}.days")
    return sorted(f.getPath().getName() for f in store.listStatus(where)) if store.exists(where) else []


def day_folders(spark: SparkSession, path: str) -> list[str]:
    """Every folder that may hold rows of merged days, folded ones too."""
    return [f"{path}.days/{n}" for n in _names(spark, path) if not n.endswith(".done")]


def waiting_days(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The finished folders of each day (yyyyMMdd) that isn't folded, oldest first; the last one counts."""
    names, found = _names(spark, path), {}
    for n in names:
        if not n.endswith(".done") and f"{n}.done" not in names and path_exists(spark, f"{path}.days/{n}/_SUCCESS"):
            found.setdefault(n.split("-")[1], []).append(f"{path}.days/{n}")
    return found


def add_day(versions: DataFrame, path: str, day: str) -> None:
    """Store a day's versions in place of those that started on it before."""
    spark = versions.sparkSession
    number = max((int(n.split("-")[0]) for n in _names(spark, path)), default=0) + 1
    folder = f"{path}.days/{number:08d}-{day}-{uuid.uuid4().hex[:8]}"
    versions.write.parquet(folder)
    _made.add(folder)


def versions_of(spark: SparkSession, waiting: dict[str, list[str]], schema) -> DataFrame:
    """The versions of all waiting days."""
    return spark.read.schema(schema).parquet(*[folders[-1] for folders in waiting.values()])


def starts_on(days) -> Column:
    """Whether a version starts on one of the days."""
    starts = [datetime.datetime.strptime(d, "%Y%m%d").date() for d in days]
    return F.col("start_time").isNotNull() & F.col("start_time").isin(*starts)


def with_waiting(spark: SparkSession, history: DataFrame, path: str) -> DataFrame:
    """The history as it is when all waiting days are merged."""
    waiting = waiting_days(spark, path)
    if not waiting:
        return history
    return close_versions(history.where(~starts_on(waiting)).unionByName(versions_of(spark, waiting, history.schema)), KEYS)


def forget(spark: SparkSession, waiting: dict[str, list[str]]) -> None:
    """Mark days as folded into the table. Their folders go, except those that an earlier run made."""
    for folder in [f for folders in waiting.values() for f in folders]:
        where, store = hadoop_path(spark, folder)
        store.mkdirs(hadoop_path(spark, f"{folder}.done")[0])
        if folder in _made:
            store.delete(where, True)
            _made.remove(folder)
