"""Choosing members by saved sets, and reconciling payments, on small made-up rows."""

from __future__ import annotations

from decimal import Decimal

import pytest

from membermart import schemas
from membermart.operators.conditions import PARAMETER_KEYS
from membermart.plans.audiences import member_audiences
from membermart.plans.reconciliation import revenue_reconciliation

PAYMENT = ", ".join(f"{c} string" for c in schemas.PAYMENT_COLUMNS)


def chosen(spark, traits=(), birthday="2000-02-29", **fields):
    """Whether a set chooses the one member, who paid twice in June."""
    fields = {"start_date": "2026-06-01", "end_date": "2026-06-30", **fields}
    params = spark.createDataFrame([(1, *[fields.get(c) for c in PARAMETER_KEYS])],
                                   "param_id long, " + ", ".join(f"{c} string" for c in PARAMETER_KEYS))
    payments = spark.createDataFrame([("u", "5", "1", "3", "20260601", "mall"), ("u", "x", "1", None, "20260630", "mall")], PAYMENT)
    rows = member_audiences(
        params, spark.createDataFrame(list(traits), "uid string, dn string, professional string, city string, gender string"),
        spark.createDataFrame([("u", "mall", birthday)], "uid string, website string, birthday string"), payments).collect()
    return [(r.uid, r.payments, r.paymoney) for r in rows]


def test_conditions(spark):
    both, one = [("u", 2, Decimal(5))], [("u", 1, Decimal(5))]
    assert chosen(spark) == both
    assert chosen(spark, category_ids="2, 3") == one
    assert chosen(spark, keywords="edu") == []
    assert chosen(spark, start_date="2026-07-01") == []
    two = [("u", "mall", "1", "7", "0"), ("u", "mall", "2", "8", "1")]
    assert chosen(spark, two, professionals="5, 1", city="7") == both
    assert chosen(spark, two, professionals="1", city="8") == []  # no single row has both
    assert chosen(spark, professionals="1") == []


def test_age_on_a_leap_day_birthday(spark):
    both = [("u", 2, Decimal(5))]
    assert chosen(spark, start_age="26", end_age="26") == both
    assert chosen(spark, end_age="25") == []
    assert chosen(spark, start_age="young") == both
    assert chosen(spark, birthday="0000-00-00", start_age="1") == []
    assert chosen(spark, birthday="20000701", end_age="25") == both


def test_payments_are_reconciled(spark):
    payments = spark.createDataFrame([("u", "5", "1", "3", "20260601", "mall"), ("x", "7", "1", "9", "20260601", "mall"),
                                      ("u", "-1000000", "1", None, "20260601", "mall"), ("u", "n/a", "1", "3", "20260601", "edu")], PAYMENT)
    members = spark.createDataFrame([("u", "mall")], "uid string, website string")
    tiers = spark.createDataFrame([("3", "mall"), ("3", "mall")], "vip_id string, website string")

    def run(wide_total):
        totals = spark.createDataFrame([("mall", Decimal(wide_total))], "website string, paymoney decimal(20,4)")
        versions = spark.createDataFrame([("mall", Decimal(5))], "website string, paymoney decimal(38,4)")
        return {r.website: tuple(map(int, r[1:])) for r in revenue_reconciliation(payments, members, tiers, totals, versions).collect()}

    assert run(5) == {"mall": (-999988, 5, -1000000, 7, 5, -999993), "edu": (0,) * 6}
    with pytest.raises(Exception, match="do not add up on website mall"):
        run(6)
