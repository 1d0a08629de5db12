"""Versions valid on a day: an as-of join in one sorted pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def valid_periods(versions: DataFrame, keys, start: str, end: str, order) -> DataFrame:
    """Periods without overlap: keys, from, and the version that counts from then on (null for a gap).

    A version counts from ``start`` until before ``end``; rows without a key or date, or that end
    before they start, never do. Of several at once the greatest by ``order`` counts, nulls lowest.
    """
    known = versions.dropna(subset=[*keys, start, end]).where(F.col(start) < F.col(end))
    dates = known.select(*keys, F.explode(F.array(start, end)).alias("from")).distinct()
    best = F.max(F.struct(*order, *[c for c in versions.columns if c not in order and c not in keys])).alias("version")
    covering = known.join(dates, list(keys)).where((F.col(start) <= F.col("from")) & (F.col("from") < F.col(end)))
    return dates.join(covering.groupBy(*keys, "from").agg(best), [*keys, "from"], "left")


def join_valid(events: DataFrame, versions: DataFrame, keys, day: str, start: str, end: str, order) -> DataFrame:
    """Every event with the ``version`` of its keys that is valid on its ``day``, null if none is.

    Events and periods of a key are sorted together, and each event takes the last period before
    it, so an event is never compared with all versions. A key's events meet in one task: reduce
    them to one for each day, or a few, first.
    """
    periods = valid_periods(versions, keys, start, end, order)
    both = events.withColumn("_period", F.lit(None)).unionByName(
        periods.select(*keys, F.col("from").alias(day), F.struct("version").alias("_period")), allowMissingColumns=True)
    earlier = Window.partitionBy(*keys).orderBy(day, F.col("_period").isNull())
    found = both.withColumn("_last", F.last("_period", ignorenulls=True).over(earlier)).where("_period IS NULL")
    return found.select(*events.columns, F.col("_last.version").alias("version"))
