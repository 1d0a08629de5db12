"""Jobs over the saved filter parameter sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from membermart.operators.conditions import filter_by_conditions, read_params
from membermart.plans import loads
from membermart.sources import feeds


def read_filter_params_job(spark: SparkSession, src: str) -> DataFrame:
    """Each saved parameter set as one row of text columns."""
    return read_params(feeds.filter_params(spark, src))


def filter_by_conditions_job(spark: SparkSession, src: str) -> DataFrame:
    """Apply each saved parameter set to the loaded payments."""
    return filter_by_conditions(read_params(feeds.filter_params(spark, src)),
                                loads.loaded(spark, src, "payment"))
