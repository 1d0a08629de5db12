"""Approximate statistics with bounded error, computed in one aggregation each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from membermart.plans import loads
from membermart.plans.reports import member_payment_totals

# Registers (as a power of two) of the distinct-count sketch: a standard error of 0.6%, so that three
# of them stay inside 2%. Sketches of few members stay small and are nearly exact.
SKETCH_SIZE = 15
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_payers(payments: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Estimated distinct payers per (time, website) from a mergeable sketch.

    The sketch leaves out empty text, so every id gets a character in front.
    """
    return payments.groupBy("time", "website").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("u"), "uid"), size)).cast("double").alias("payers_estimate"))


def frequent_payers(payments: DataFrame, share: float = 0.01) -> DataFrame:
    """Members holding more than ``share`` of a website's payment rows.

    Rows are counted per (website, uid) with map-side partial counts, which
    is exact and costs one shuffle of distinct pairs; the estimate column is
    therefore the exact count.
    """
    per = payments.groupBy("website", "uid").agg(F.count(F.lit(1)).alias("_n"))
    totals = per.groupBy("website").agg(F.sum("_n").alias("_total"))
    return per.join(totals, "website").filter(F.col("_n") > F.col("_total") * F.lit(share)) \
        .select("website", "uid", F.col("_n").cast("double").alias("payments_estimate"))


def spend_quantiles(totals: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of member revenue per website."""
    paid = totals.filter(F.col("revenue").isNotNull())
    q = F.percentile_approx(F.col("revenue").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return paid.groupBy("website").agg(F.count(F.lit(1)).alias("members"), q.alias("_q")).select(
        "website", "members", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def approx_distinct_payers_job(spark: SparkSession, src: str) -> DataFrame:
    return approx_distinct_payers(loads.loaded(spark, src, "payment"))


def approx_frequent_payers_job(spark: SparkSession, src: str) -> DataFrame:
    return frequent_payers(loads.loaded(spark, src, "payment"))


def approx_member_spend_quantiles_job(spark: SparkSession, src: str) -> DataFrame:
    return spend_quantiles(member_payment_totals(loads.loaded(spark, src, "payment")))
