"""Choosing members by saved parameter sets: age, profession, city, gender and payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from membermart import functions as MF
from membermart.operators.conditions import items, matching_days, read_params
from membermart.plans import loads
from membermart.plans.members import upsert_member_current
from membermart.sources.feeds import source_table
from membermart.sources.warehouse import Warehouse

KEYS = ["uid", "website"]


def completed_years(birthday: Column, day: Column) -> Column:
    """Age on a day. Someone born on 29 February completes a year on 1 March in common years."""
    def place(d: Column) -> Column:
        return F.month(d) * 100 + F.dayofmonth(d)
    return F.year(day) - F.year(birthday) - F.when(place(day) < place(birthday), 1).otherwise(0)


def _limit(name: str) -> Column:
    """A whole number, or null where a bound sets no limit."""
    text = F.trim(F.col(name))
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def member_audiences(params: DataFrame, traits: DataFrame, members: DataFrame, payments: DataFrame) -> DataFrame:
    """Members that meet each valid parameter set, with their matching payments and money.

    Conditions that are missing or empty always hold. Profession, city and gender must match
    in one row of a member's traits. Payments are summed per member and day before they meet
    the sets, and only members who paid are looked at further.
    """
    sets = matching_days(params)
    sums = payments.groupBy(*KEYS, "time", "vip_id").agg(
        F.count("*").alias("n"), F.sum(MF.parse_money("paymoney")).alias("money")).withColumn("day", MF.load_day("time"))
    fits = ((F.col("sites").isNull() | F.array_contains("sites", F.col("website")))
            & (F.col("tiers").isNull() | F.array_contains("tiers", F.col("vip_id"))))
    paid = sums.join(sets, "day").where(fits).groupBy("param_id", *KEYS).agg(
        F.sum("n").alias("payments"), F.sum("money").cast("decimal(20,4)").alias("paymoney"))

    born = F.coalesce(MF.parse_date("birthday"), MF.load_day(F.col("birthday")))
    codes = traits.groupBy("uid", F.col("dn").alias("website")).agg(
        F.collect_set(F.struct("professional", "city", "gender")).alias("traits"))
    people = members.select(*KEYS, born.alias("born")).join(codes, KEYS, "left")
    wanted = params.select("param_id", MF.parse_date("end_date").alias("end"), _limit("start_age").alias("least"),
                           _limit("end_age").alias("most"), items("professionals").alias("professions"),
                           items("city").alias("cities"), items("gender").alias("genders"))
    age = completed_years(F.col("born"), F.col("end"))
    age_fits = ((F.col("least").isNull() | (age >= F.col("least"))) & (F.col("most").isNull() | (age <= F.col("most"))))

    def listed(name: str, value: Column) -> Column:
        return F.col(name).isNull() | F.coalesce(F.array_contains(name, value), F.lit(False))

    any_trait = F.col("professions").isNull() & F.col("cities").isNull() & F.col("genders").isNull()
    traits_fit = any_trait | F.exists("traits", lambda t: listed("professions", t["professional"])
                                      & listed("cities", t["city"]) & listed("genders", t["gender"]))
    return (paid.join(people, KEYS).join(wanted, "param_id")
            .where(age_fits & traits_fit).select("param_id", *KEYS, "payments", "paymoney"))


def member_audiences_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the saved audience sets to the current members."""
    wh = Warehouse.fresh(spark, "audiences")
    members = upsert_member_current(spark, wh, loads.loaded(spark, source_dir, "member"))
    return member_audiences(read_params(source_table(spark, source_dir, "audience_params")),
                            source_table(spark, source_dir, "member_traits"), members,
                            loads.loaded(spark, source_dir, "payment"))
