"""Rules of the reports on small made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from membermart import schemas
from membermart.plans import approx, members, quality, reports

FIRST, LAST = datetime.date(2026, 6, 1), datetime.date(2026, 6, 30)


def june(day: int) -> datetime.date:
    return datetime.date(2026, 6, day)


def table(spark, columns, *rows):
    """A table of text columns from dicts; columns that a row leaves out are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schemas.text_schema(columns))


def payments(spark, *rows):
    """Payments given as (uid, website, day of June, amount, vip_id)."""
    return table(spark, schemas.PAYMENT_COLUMNS, *[
        {"uid": u, "website": w, "time": f"202606{d:02d}", "paymoney": m, "vip_id": v} for u, w, d, m, v in rows])


def tuples(df) -> set:
    rows = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture(scope="module")
def member_rows(spark):
    return table(spark, schemas.MEMBER_COLUMNS,
                 {"uid": "1", "website": "mall", "time": "20260601", "ad_id": "7", "memberlevel": "9"},
                 {"uid": "1", "website": "mall", "time": "20260602", "ad_id": "5", "memberlevel": "9"},
                 {"uid": "1", "website": "mall", "time": "20260604", "ad_id": "5", "memberlevel": "10"},
                 {"uid": "2", "website": "mall", "time": "20260601", "ad_id": "8"},
                 {"uid": "1", "website": "edu", "time": "20260603"})


@pytest.fixture(scope="module")
def registration_rows(spark):
    return table(spark, schemas.REGISTRATION_COLUMNS,
                 {"uid": "1", "website": "mall", "time": "20260601", "regsourcename": "PC", "websiteid": "0"},
                 {"uid": "1", "website": "mall", "time": "20260603", "regsourcename": "APP", "websiteid": "3"},
                 {"uid": "9", "website": "mall", "time": "20260603", "regsourcename": "PC"},
                 {"uid": "8", "website": "mall", "time": "20260603", "regsourcename": "PC", "websiteid": "99"})


def test_channels_count_latest_registrations(spark, member_rows, registration_rows):
    assert tuples(reports.registration_channel_mix(registration_rows)) == {
        ("mall", "APP", 1, 1 / 3), ("mall", "PC", 2, 2 / 3)}
    paid = payments(spark, ("1", "mall", 1, "n/a", None), ("9", "mall", 1, "1", None))
    assert tuples(reports.payer_conversion_by_channel(member_rows, registration_rows, paid)) == {
        ("mall", "APP", 1, 1, 1.0), ("mall", None, 1, 0, 0.0), ("edu", None, 1, 0, 0.0)}


def test_revenue_goes_to_the_latest_advert(spark, member_rows):
    ads = table(spark, schemas.AD_COLUMNS, {"adid": "5", "adname": "a", "website": "mall"},
                {"adid": "5", "adname": "b", "website": "mall"}, {"adid": "8", "adname": "c", "website": "edu"})
    paid = payments(spark, ("1", "mall", 1, "2.5", None), ("1", "mall", 2, "1000000", None), ("2", "mall", 2, "n/a", None))
    assert tuples(reports.ad_revenue_attribution(member_rows, ads, paid)) == {
        ("mall", "5", "b", 1, 1, Decimal("2.5")), ("mall", "8", None, 1, 1, None), ("edu", None, None, 1, 0, None)}


def test_sites_keep_unknown_and_missing_ids(spark, registration_rows):
    sites = table(spark, schemas.WEBSITE_COLUMNS, {"siteid": "3", "sitename": "s", "delete": "1", "website": "mall"})
    assert tuples(reports.site_registration_counts(registration_rows, sites)) == {
        ("mall", "3", "s", "1", 1), ("mall", None, None, None, 1), ("mall", "99", None, None, 1)}


def test_daily_figures_count_first_appearances(spark, member_rows, registration_rows):
    paid = payments(spark, ("1", "mall", 1, "3", None), ("1", "mall", 1, "5", None), ("4", "mall", 1, "2", None),
                    ("4", "edu", 9, "x", None))
    assert tuples(reports.website_daily_kpis(member_rows, registration_rows, paid)) == {
        ("mall", june(1), 2, 1, 2, Decimal(10), 5.0), ("mall", june(3), 0, 2, 0, None, None),
        ("edu", june(3), 1, 0, 0, None, None), ("edu", june(9), 0, 0, 1, None, None)}


def test_every_day_of_the_span_has_a_row(spark):
    paid = payments(spark, ("1", "mall", 1, "1", None), ("2", "mall", 7, "2", None), ("1", "mall", 8, "4", None),
                    ("1", "edu", 2, "n/a", None)).unionByName(
        table(spark, schemas.PAYMENT_COLUMNS, {"uid": "1", "website": "kids", "time": "20260701", "paymoney": "9"}))
    rolling = {(r.website, r.day.day): (int(r.revenue_day), int(r.revenue_7d))
               for r in reports.rolling_7day_revenue(paid).collect()}
    assert len(rolling) == 90
    assert [rolling["mall", d] for d in (1, 2, 7, 8, 14, 15)] == [(1, 1), (0, 1), (2, 3), (4, 6), (0, 4), (0, 0)]
    assert {v for (w, _), v in rolling.items() if w != "mall"} == {(0, 0)}
    gaps = tuples(reports.payment_day_gaps(paid))
    assert len(gaps) == 27 + 29 + 30
    assert ("edu", june(2)) not in gaps and ("mall", june(2)) in gaps and ("kids", june(30)) in gaps


def test_anomalies_need_seven_earlier_days_and_some_spread(spark):
    series = [("mall", d, 10 + d % 2) for d in range(1, 8)] + [("mall", 8, 13), ("mall", 9, 10)]
    series += [("edu", d, 5) for d in range(1, 8)] + [("edu", 8, 500)] + [("kids", 1, 1), ("kids", 2, 900)]
    rolling = spark.createDataFrame([(w, june(d), Decimal(v)) for w, d, v in series],
                                    "website string, day date, revenue_day decimal(20,4)")
    found = reports.revenue_anomaly_days(rolling).collect()
    assert [(r.website, r.day) for r in found] == [("mall", june(8))]
    assert found[0].trailing_mean == pytest.approx(74 / 7)
    assert found[0].zscore == pytest.approx((13 - 74 / 7) / (12 / 49) ** 0.5)


def test_gaps_levels_and_cohorts_of_payers(spark):
    tiers = table(spark, schemas.VIP_LEVEL_COLUMNS, *[
        {"vip_id": v, "vip_level": level, "website": "mall"} for v, level in (("1", "9"), ("2", "10"), ("3", None))])
    paid = payments(spark, ("1", "mall", 1, "1", "1"), ("1", "mall", 1, "1", "2"), ("1", "mall", 3, "1", "2"),
                    ("1", "mall", 5, "1", "3"), ("1", "mall", 9, "1", "1"), ("2", "mall", 1, "1", "77"), ("3", "edu", 3, "1", "1"))
    assert tuples(reports.member_repeat_purchase_gaps(paid)) == {("1", "mall", 4, 8 / 3, 4)}
    # '9' is greater than '10' as text: one step down on the 3rd, one up on the 9th.
    assert tuples(reports.vip_tier_changes(paid, tiers)) == {("1", "mall", 3, 1, 1)}
    assert tuples(reports.payer_cohort_retention(paid)) == {
        (june(1), 0, 2, 2), (june(1), 2, 1, 2), (june(1), 4, 1, 2), (june(1), 8, 1, 2), (june(3), 0, 1, 1)}


def test_member_changes_levels_and_sites(member_rows):
    assert tuples(members.member_feed_diff(member_rows)) == {
        ("1", "mall", "20260601", "new", ()), ("1", "mall", "20260602", "changed", ("ad_id",)),
        ("1", "mall", "20260604", "changed", ("memberlevel",)), ("2", "mall", "20260601", "new", ()),
        ("1", "edu", "20260603", "new", ())}
    end = datetime.date(9999, 12, 31)
    assert tuples(members.member_level_history(member_rows)) == {
        ("1", "mall", "9", june(1), june(4)), ("1", "mall", "10", june(4), end), ("2", "mall", None, june(1), end),
        ("1", "edu", None, june(3), end)}
    assert tuples(members.multi_site_members(member_rows)) == {("1", ("edu", "mall"), 2)}


def test_feed_checks_use_the_second_midnight(spark):
    rows = [("1", "mall", "5", "20260601", "2026-06-02 23:59:59"), ("1", "mall", "5", "20260601", "2026-06-03 00:00:00"),
            (None, "MALL", "x", "20260601", "2026-06-02 01:00:00"), ("2", None, "1000000", "20260601", "2026-06-04 12:00:00")]
    feed = spark.createDataFrame(rows, "uid string, dn string, paymoney string, load_date string, landed_at string") \
        .selectExpr("uid", "dn", "paymoney", "load_date", "timestamp(landed_at) landed_at")
    assert tuples(quality.feed_quality(feed, "payment_feed")) == {("payment_feed", "20260601", 4, 2, 1, 2, 2, 2)}
    assert tuples(quality.feed_quality(feed, "member_feed")) == {("member_feed", "20260601", 4, 2, 1, 2, 2, None)}
    late = quality.late_batches(feed, "payment_feed").collect()
    assert [(r.late_rows, r.max_delay_hours) for r in late] == [(2, 84.0)]
    assert late[0].first_late < late[0].last_late


def test_orphans_and_exposed_values(spark, member_rows, registration_rows):
    ads = table(spark, schemas.AD_COLUMNS, {"adid": "5", "website": "mall"}, {"adid": "7", "website": "edu"})
    sites = table(spark, schemas.WEBSITE_COLUMNS, {"siteid": "3", "website": "mall"})
    tiers = table(spark, schemas.VIP_LEVEL_COLUMNS, {"vip_id": "1", "website": "mall"})
    paid = payments(spark, ("1", "mall", 1, "1", "1"), ("1", "mall", 1, "1", None), ("7", "kids", 1, "1", "1"))
    assert tuples(quality.orphan_keys(member_rows, registration_rows, ads, sites, paid, tiers)) == {
        ("mall", 2, 3, 1, 0), ("edu", 1, 0, 0, 0), ("kids", 0, 0, 1, 1)}
    # Made-up values for the test, some of them badly masked.
    people = table(spark, schemas.MEMBER_COLUMNS, {"phone": "138*****678", "fullname": "LXX", "password": "******", "email": ""},
                   {"phone": "1234567", "fullname": "Lee", "password": "x", "email": "a@b", "qq": "1"})
    accounts = table(spark, schemas.WXTYPE_COLUMNS, {"token_secret": "made-up"}, {"token_secret": ""}, {})
    found = {(t, c): n for t, c, n in tuples(quality.pii_exposure(people, accounts))}
    assert found == {("member", "phone"): 1, ("member", "fullname"): 1, ("member", "password"): 1, ("member", "email"): 1,
                     ("member", "mailaddr"): 0, ("member", "userip"): 0, ("member", "qq"): 1, ("wxtype", "token_secret"): 1}


def test_estimates_stay_within_their_bounds(spark):
    rows = spark.range(60_000).selectExpr(
        "if(id % 50 = 0, 'hot', string(id % 20000)) uid", "'mall' website", "'20260601' time", "'1' paymoney")
    exact = rows.select("uid").distinct().count()
    estimate = approx.approx_distinct_payers(rows).collect()[0].payers_estimate
    assert abs(estimate - exact) <= 0.02 * exact
    assert tuples(approx.frequent_payers(rows)) == {("mall", "hot", 1200.0)}
    totals = spark.range(1, 1001).selectExpr("'mall' website", "cast(id as decimal(20,4)) revenue")
    (site, n, p50, p90, p99), = tuples(approx.spend_quantiles(totals))
    assert (site, n) == ("mall", 1000)
    assert abs(p50 - 500) <= 10 and abs(p90 - 900) <= 10 and abs(p99 - 990) <= 10
