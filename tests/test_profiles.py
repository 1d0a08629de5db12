"""Amount profiles, profile completeness and account shares on small made-up rows."""

from __future__ import annotations

from decimal import Decimal

from membermart import schemas
from membermart.plans.quality import profile_completeness
from membermart.plans.reports import bind_source_mix, payment_amount_profile

PAYMENT = ", ".join(f"{c} string" for c in schemas.PAYMENT_COLUMNS)


def test_amount_profile_counts_usable_amounts_only(spark):
    day = [("u", m, "1", "1", "20260601", "mall") for m in (" 12.00", "-2", "-0", "1e3", "n/a", "1000000", "1,200.00", None)]
    bad = [("u", "NaN", "1", "1", "20260601", "edu")]
    rows = {r.website: r for r in payment_amount_profile(spark.createDataFrame(day + bad, PAYMENT)).collect()}
    mall, edu = rows["mall"], rows["edu"]
    assert (mall.amounts, mall.min_amount, mall.max_amount) == (4, Decimal(-2), Decimal(1000))
    assert (mall.mean_amount, mall.negative_share) == (252.5, 0.25)
    assert (edu.amounts, edu.min_amount, edu.max_amount, edu.mean_amount, edu.negative_share) == (0, None, None, None, None)


def test_blank_and_masked_empty_text_is_not_filled(spark):
    def member(**fields):
        return tuple({"website": "mall", **fields}.get(c) for c in schemas.MEMBER_COLUMNS)
    rows = [member(phone="*****", fullname="XX", birthday="0000-00-00", email="　 ", qq=""),
            member(phone="138*****1", fullname="李XX", birthday="never", email="x", qq=" 1"), member()]
    found = {r.field: r for r in profile_completeness(
        spark.createDataFrame(rows, ", ".join(f"{c} string" for c in schemas.MEMBER_COLUMNS))).collect()}
    assert len(found) == 16 and not {"uid", "password", "time", "website"} & set(found)
    for field in ("phone", "fullname", "birthday", "email", "qq"):
        assert (found[field].member_rows, found[field].filled_rows, found[field].share) == (3, 1, 1 / 3)
    assert found["zipcode"].filled_rows == 0


def test_bind_source_shares_keep_null_apart_from_empty(spark):
    rows = [("mall", None), ("mall", ""), ("mall", "1"), ("mall", "1"), ("MALL", "1")]
    got = {(r.website, r.bind_source): (r.accounts, r.share)
           for r in bind_source_mix(spark.createDataFrame(rows, "website string, bind_source string")).collect()}
    assert got == {("mall", None): (1, 0.25), ("mall", ""): (1, 0.25), ("mall", "1"): (2, 0.5), ("MALL", "1"): (1, 1.0)}
