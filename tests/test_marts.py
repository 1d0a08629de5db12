"""As-of joins, and what analysts read by name."""

from __future__ import annotations

import datetime
import random
from collections import Counter

from pyspark.sql import functions as F

from membermart import functions as MF
from membermart import schemas
from membermart.operators.validity import join_valid
from membermart.plans import approx, loads, marts, reports, tiers

from .conftest import spark_rows

DAY = datetime.date(2026, 6, 1)


def test_valid_version_equals_range_join(spark):
    rng, day = random.Random(4), lambda n: None if n > 28 else DAY + datetime.timedelta(days=n)
    versions = [(rng.choice(["a", "b", None]), day(rng.randint(0, 29)), day(rng.randint(0, 29)), rng.choice([None, 1, 2]), i) for i in range(40)]
    events = [(rng.choice(["a", "b", "c", None]), day(rng.randint(0, 29)), i) for i in range(200)]
    found = join_valid(spark.createDataFrame(events, "k string, day date, id int"),
                       spark.createDataFrame(versions, "k string, s date, e date, m int, v int"), ["k"], "day", "s", "e", ["s", "m"])
    got = {r.id: r.version and r.version.v for r in found.collect()}
    assert len(got) == found.count() == len(events) and len(set(got.values())) > 5
    for k, d, i in events:
        valid = [(s, m or 0, e, v) for kk, s, e, m, v in versions if k and d and kk == k and s and e and s <= d < e]
        assert got[i] == (max(valid)[3] if valid else None)


def test_every_payment_counts_once_by_valid_tier(spark, odd):
    payments = loads.loaded(spark, odd, "payment")
    rows = tiers.revenue_by_valid_tier_job(spark, odd)
    keys = Counter(tuple(r)[:4] for r in rows.collect())
    assert max(keys.values()) == 1
    total = payments.agg(F.count("*"), F.sum(MF.parse_money("paymoney"))).first()
    assert tuple(rows.agg(F.sum("payments"), F.sum("revenue")).first()) == tuple(total)


def test_tier_and_level_of_the_day(spark):
    text = lambda columns, rows: spark.createDataFrame(rows, schemas.text_schema(columns))
    payments = text(schemas.PAYMENT_COLUMNS, [("1", "5", "0", "2", "20260609", "w"), ("1", "7", "0", "2", "20260610", "w"),
                                              ("1", "x", "0", "2", "20260620", "w"), ("1", "1", "0", "9", "20260610", "w")])
    tier = lambda level, start, end: ("2", level, start, end, None, None, None, None, None, "w")
    tiers_table = text(schemas.VIP_LEVEL_COLUMNS, [tier("old", "2026-01-01", "2026-06-15"), tier("new", "2026-06-10", "2026-06-15")])
    levels = spark.createDataFrame([("1", "w", "3", DAY, DAY + datetime.timedelta(days=9))],
                                   "uid string, website string, memberlevel string, start_date date, end_date date")
    got = {tuple(r)[:5]: r.revenue for r in tiers.revenue_by_valid_tier(payments, tiers_table, levels).collect()}
    assert got == {("w", "2", "old", "3", 1): 5, ("w", "2", "new", None, 1): 7, ("w", None, None, None, 2): 1}


def test_sql_functions_equal_the_column_functions(spark):
    marts.register_functions(spark)
    values = [None, "", "1", "4", " 2", "张三丰", "13812345678", "+8613812345678", "12", "\U0001F600ab", " 12.50 ", "1e3", "n/a", "1,200.00", "NaN", "9999999"]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    pairs = {"mask_phone": MF.mask_phone("v"), "mask_name": MF.mask_name("v"), "mask_password": MF.redact("v"),
             "decode_channel": MF.decode_code("v"), "parse_amount": MF.parse_money("v")}
    for r in rows.select(*[F.struct(F.expr(f"bdl.{n}(v)"), c).alias(n) for n, c in pairs.items()]).collect():
        assert all(a == b for a, b in r)


def test_payment_view_keeps_every_payment(spark, odd):
    view = marts.analyst_payment_view_job(spark, odd)
    payments = loads.loaded(spark, odd, "payment")
    assert view.count() == payments.count()
    daily = reports.daily_revenue_by_website(payments).select("website", MF.load_day("time").alias("day"), "revenue")
    summed = view.groupBy("website", "day").agg(F.sum("amount").cast("decimal(20,4)").alias("revenue"))
    assert spark_rows(summed)[1] == spark_rows(daily)[1]
    assert view.where("fullname IS NOT NULL AND fullname NOT LIKE '%XX'").isEmpty() and not view.where("adname IS NOT NULL").isEmpty()


def test_empty_id_is_a_payer(spark):
    rows = spark.createDataFrame([("", "d", "w"), ("a", "d", "w"), ("a", "d", "w")], "uid string, time string, website string")
    assert approx.approx_distinct_payers(rows).first().payers_estimate == 2
