"""Profiles of persons, and the page flows that visitors follow."""

from __future__ import annotations

from datetime import datetime

from membermart.operators.conditions import PARAMETER_KEYS
from membermart.plans import loads, members, reports
from membermart.plans.page_flow import page_flow_conversion
from membermart.plans.quality import UNFILLED


def test_profiles_by_brute_force(spark, odd):
    found = {r.cluster_id: r for r in members.person_profiles_job(spark, odd).collect()}
    cluster = {r.uid: r.cluster_id for r in members.identity_clusters_job(spark, odd).collect()}
    totals = {(r.uid, r.website): r for r in reports.member_payment_totals_job(spark, odd).collect()}
    people = {}
    for r in loads.loaded(spark, odd, "member").where("uid != ''").collect():
        people.setdefault(cluster[r.uid], []).append(r)
    assert set(found) == set(people) and max(len(r.uids) for r in found.values()) > 1
    for c, rows in people.items():
        keys, r = {(m.uid, m.website) for m in rows}, found[c]
        paid = [totals[k] for k in keys if k in totals]
        assert (r.uids, r.websites) == (sorted({u for u, _ in keys}), sorted({w for _, w in keys}))
        assert (r.memberships, r.payments) == (len(keys), sum(t.payments for t in paid))
        assert r.revenue == (sum(t.revenue for t in paid if t.revenue is not None) if any(t.revenue is not None for t in paid) else None)
        for name in ("fullname", "phone", "email"):
            filled = [(m.time, m[name]) for m in rows if m[name] and m[name].strip() and m[name] != UNFILLED.get(name)]
            assert r[name] == (max(filled)[1] if filled else None)


def test_steps_of_a_page_flow(spark):
    def saved(i, start, end, flow):
        known = {"start_date": start, "end_date": end, "target_page_flow": flow}
        return (i, *(known.get(c) for c in PARAMETER_KEYS))

    params = spark.createDataFrame([saved(1, "2026-06-01", "2026-06-02", "1, 2,1,3"), saved(2, "2026-06-02", "2026-06-02", "1,2"),
                                    saved(3, "2026-06-01", None, "1,2"), saved(4, "2026-06-01", "2026-06-02", "1"), saved(5, "2026-06-02", "2026-06-01", "1,2")],
                                   "param_id long, " + ", ".join(f"{c} string" for c in PARAMETER_KEYS))
    at = lambda day, hour: datetime(2026, 6, day, hour)
    views = [(7, at(1, 1), 1, "1"), (7, at(1, 2), 2, "2"), (7, at(2, 1), 3, "1"), (7, at(2, 1), 4, "2"), (7, at(3, 1), 5, "1"),
             (8, at(2, 1), 6, "1"), (8, at(2, 2), 7, "9")]
    rows = spark.createDataFrame(views, "user_id long, viewed_at timestamp, event_id long, page string")
    assert {tuple(r) for r in page_flow_conversion(params, rows).collect()} == {
        (1, 1, "1", "2", 3, 2, 2 / 3), (1, 2, "2", "1", 2, 1, 0.5), (1, 3, "1", "3", 3, 0, 0.0),
        (2, 1, "1", "2", 2, 1, 0.5), (5, 1, "1", "2", 0, 0, None)}
