"""How far visitors follow the page flow that a saved parameter set aims at."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from membermart.operators.conditions import items, matching_days, valid_sets


def page_flow_conversion(params: DataFrame, views: DataFrame) -> DataFrame:
    """For every step of each valid set's page flow: views of its page, and those that led on to the next.

    ``views`` has user_id, viewed_at, event_id and page. A set sees only views dated within its range,
    and a user's views follow each other in time. A step without views has no conversion.
    """
    sets = matching_days(params).select("param_id", "day")
    order = Window.partitionBy("param_id", "user_id").orderBy("viewed_at", "event_id", "page")
    seen = views.withColumn("day", F.to_date("viewed_at")).join(sets, "day").select(
        "param_id", F.col("page").alias("from_page"), F.lead("page").over(order).alias("next_page"))
    moves = seen.groupBy("param_id", "from_page", "next_page").agg(F.count("*").alias("n"))
    flow = items("target_page_flow")
    pairs = F.transform(F.slice(flow, 1, F.size(flow) - 1), lambda page, i: F.struct(page.alias("from_page"), F.get(flow, i + 1).alias("to_page")))
    steps = valid_sets(params).where(F.size(flow) > 1).select("param_id", F.posexplode(pairs).alias("i", "pair")).select(
        "param_id", (F.col("i") + 1).alias("step"), "pair.*")
    led_on = F.sum(F.when(F.col("next_page") == F.col("to_page"), F.col("n")))
    counted = steps.join(moves, ["param_id", "from_page"], "left").groupBy("param_id", "step", "from_page", "to_page").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("views"), F.coalesce(led_on, F.lit(0)).alias("moves"))
    return counted.withColumn("conversion", F.try_divide(F.col("moves").cast("double"), F.col("views").cast("double")))
