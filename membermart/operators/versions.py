"""Dated versions: open, close, number and pick the latest versions of a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from membermart.functions import OPEN_END


def close_versions(df: DataFrame, keys, start: str = "start_time", end: str = "end_time") -> DataFrame:
    """Set each version's end to the least later start of its key, else 9999-12-31.

    Keys compare null-equal, and versions with equal starts share an end. Versions without
    a start stay open. One window pass over the rows, latest first, finds every end.
    """
    later = Window.partitionBy(*keys).orderBy(F.unix_date(start).desc_nulls_last()).rangeBetween(Window.unboundedPreceding, -1)
    found = F.when(F.col(start).isNotNull(), F.min(start).over(later))
    return df.withColumn(end, F.coalesce(found, F.lit(OPEN_END))).select(*df.columns)


def number_versions(df: DataFrame, keys, order, name: str = "version") -> DataFrame:
    """Number each key's rows from 1 in ascending order of ``order`` (nulls first)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumn(name, F.row_number().over(w))


def last_two_versions(df: DataFrame, keys, order, name: str = "rank") -> DataFrame:
    """For keys with at least two rows, the greatest two rows by ``order`` (nulls lowest).

    The rank filter lets Spark keep only the top two rows per key on each map
    task before the shuffle; the count of survivors then tells which keys had
    more than one row.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    top = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= 2)
    counted = top.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    return counted.filter(F.col("_n") >= 2).drop("_n")
