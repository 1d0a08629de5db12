"""Saved filter parameter sets: parsing and applying them to payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from membermart import functions as MF

# Output column and source key of each saved parameter.
PARAMETER_KEYS = {
    "start_date": "startDate", "end_date": "endDate", "start_age": "startAge",
    "end_age": "endAge", "professionals": "professionals", "city": "city", "gender": "gender",
    "keywords": "keywords", "category_ids": "categoryIds", "target_page_flow": "targetPageFlow",
}


def read_params(params: DataFrame, column: str = "params") -> DataFrame:
    """One text column per known key; field names may be unquoted; missing keys give null."""
    parsed = F.from_json(F.col(column), "map<string,string>", {"allowUnquotedFieldNames": "true"})
    cols = [F.try_element_at(F.col("_m"), F.lit(key)).alias(name) for name, key in PARAMETER_KEYS.items()]
    return params.withColumn("_m", parsed).select("param_id", *cols)


def items(c):
    """Trimmed comma-separated items of a non-empty text, else null (no constraint)."""
    return F.when(F.col(c).isNotNull() & (F.col(c) != ""),
                  F.transform(F.split(F.col(c), ","), lambda x: F.trim(x)))


def _is_valid():
    return MF.parse_date("start_date").isNotNull() & MF.parse_date("end_date").isNotNull()


def valid_sets(params: DataFrame) -> DataFrame:
    """The sets whose dates both can be read."""
    return params.where(_is_valid())


def matching_days(params: DataFrame) -> DataFrame:
    """param_id, sites and tiers of each valid set, once for every day of its range."""
    start, end = MF.parse_date("start_date"), MF.parse_date("end_date")
    return params.where(_is_valid() & (start <= end)).select(
        "param_id", items("keywords").alias("sites"), items("category_ids").alias("tiers"),
        F.explode(F.sequence(start, end)).alias("day"))


def filter_by_conditions(params: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments and money matching each saved parameter set.

    A set is valid when both dates parse. A payment matches when its batch
    date lies in [start_date, end_date], its website is one of ``keywords``
    and its vip_id one of ``category_ids`` (an empty list is no constraint).

    Payments are summed per day for each website and tier, and for any website or
    tier. A set looks up the running totals of its websites and tiers twice: on its
    last day, and on the day before its first. Its cost doesn't depend on its length.
    """
    sums = payments.groupBy("time", "website", "vip_id").agg(
        F.count("*").alias("n"), F.count(MF.parse_money("paymoney")).alias("priced"),
        F.sum(MF.parse_money("paymoney")).alias("money"))
    anything = F.array().cast("array<string>")  # stands for any website or tier
    days = (sums.withColumn("day", MF.load_day("time")).where("day is not null")
            .withColumn("site", F.explode(F.array(anything, F.array("website"))))
            .withColumn("tier", F.explode(F.array(anything, F.array("vip_id"))))
            .groupBy("site", "tier", "day").agg(*[F.sum(c).alias(c) for c in ("n", "priced", "money")]))

    def choices(name: str):
        each = F.transform(F.array_distinct(items(name)), lambda x: F.array(x))
        return F.explode(F.coalesce(each, F.array(anything)))

    start, end = MF.parse_date("start_date"), MF.parse_date("end_date")
    ends = F.array(F.struct(F.date_sub(start, 1).alias("day"), F.lit(-1).alias("sign")),
                   F.struct(end.alias("day"), F.lit(1).alias("sign")))
    lookups = (params.where(start <= end).select("param_id", choices("keywords").alias("site"), "category_ids", ends.alias("ends"))
               .select("param_id", "site", choices("category_ids").alias("tier"), F.inline("ends")))

    until = Window.partitionBy("site", "tier").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = days.unionByName(lookups, allowMissingColumns=True).select(
        "param_id", "sign", *[F.sum(c).over(until).alias(c) for c in ("n", "priced", "money")]).where("sign is not null")
    per = totals.groupBy("param_id").agg(*[
        F.sum(F.when(F.col("sign") > 0, F.col(c)).otherwise(-F.col(c))).alias(c) for c in ("n", "priced", "money")])
    return params.select("param_id", _is_valid().alias("valid")).join(per, "param_id", "left").select(
        "param_id", "valid", F.coalesce("n", F.lit(0)).cast("bigint").alias("payments"),
        F.when(F.col("priced") > 0, F.col("money")).cast("decimal(20,4)").alias("paymoney"))
