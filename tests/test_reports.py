"""Reports and checks against reference SQL and brute force."""

from __future__ import annotations

import pytest

from membermart.plans import members, quality, reports

from .conftest import FEED_TABLES, duckdb_rows, spark_rows

CASES = [
    (reports.daily_revenue_by_website_job, reports.DAILY_REVENUE_BY_WEBSITE_SQL),
    (reports.member_payment_totals_job, reports.MEMBER_PAYMENT_TOTALS_SQL),
    (reports.top_payers_per_website_job, reports.TOP_PAYERS_PER_WEBSITE_SQL),
    (reports.revenue_by_vip_level_job, reports.REVENUE_BY_VIP_LEVEL_SQL),
    (quality.duplicate_payments_job, quality.DUPLICATE_PAYMENTS_SQL),
    (quality.vip_tier_conflicts_job, quality.VIP_TIER_CONFLICTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_reference_sql(spark, request, folder, job, sql):
    src = request.getfixturevalue(folder)
    got = job(spark, src)
    cols, expected = duckdb_rows(src, sql, FEED_TABLES)
    assert got.columns == cols
    assert spark_rows(got)[1] == expected


def test_identity_clusters_by_union_find(spark):
    # Made-up member rows for the test: shared phones in different formats and shared emails.
    rows = [("1", "+86 138-1234-5678", "A@x.com"), ("2", "13812345678", None),
            ("3", None, " a@x.com "), ("4", "12", "b@y.com"), ("5", "999", "b@y.com"),
            ("6", None, None), ("7", "8613800000000", ""), ("8", "13800000000", None), ("", "1", "c")]
    df = spark.createDataFrame(rows, "uid string, phone string, email string")
    got = {r.uid: (r.cluster_id, r.cluster_size) for r in members.identity_clusters(df).collect()}
    assert got == {"1": ("1", 3), "2": ("1", 3), "3": ("1", 3), "4": ("4", 2), "5": ("4", 2),
                   "6": ("6", 1), "7": ("7", 2), "8": ("7", 2)}


def test_member_current_merge_is_order_free(spark, sf001):
    from membermart.plans import loads
    m = loads.loaded(spark, sf001, "member")
    days = sorted(r.time for r in m.select("time").distinct().collect())
    empty = m.limit(0)
    forward = empty
    for d in days[:6]:
        forward = members.merge_current(forward, m.filter(m.time == d))
    forward = members.merge_current(forward, m.filter(m.time > days[5]))
    backward = members.merge_current(members.merge_current(empty, m.filter(m.time >= days[15])),
                                     m.filter(m.time < days[15]))
    once = members.merge_current(empty, m)
    assert spark_rows(forward.select(*once.columns))[1] == spark_rows(once)[1] == \
        spark_rows(members.merge_current(backward, m.filter(m.time == days[3])))[1]
