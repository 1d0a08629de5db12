"""Row-level and per-key operators on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_rejects(df: DataFrame, required) -> tuple[DataFrame, DataFrame]:
    """Split rows into (good, rejected): rejected rows lack a required column."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond), df.filter(~cond)


def latest_per_key(df: DataFrame, keys, order) -> DataFrame:
    """One row per key: the greatest row by ``order`` columns, nulls lowest.

    Implemented as a max over a struct of the order columns followed by the
    rest of the row, so Spark aggregates partially on the map side and a hot
    key never gathers its rows in one place.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    reduced = df.groupBy(*keys).agg(F.max(packed).alias("_row"))
    return reduced.select(*keys, *[F.col("_row." + c).alias(c) for c in order + rest]) \
        .select(*df.columns)


def latest_row_per_key(df: DataFrame, keys, first=()) -> DataFrame:
    """One row per key, greatest by ``first`` then the other columns in their order."""
    first = list(first)
    order = first + [c for c in df.columns if c not in keys and c not in first]
    return latest_per_key(df, keys, order)


def preview(df: DataFrame, order, n: int = 20) -> DataFrame:
    """The first n rows in a fixed order (ascending, nulls first)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
