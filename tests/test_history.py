"""Payment history: the source job, the SCD2 merge laws, replay and restart."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from membermart import schemas
from membermart.functions import OPEN_END
from membermart.operators.versions import close_versions, last_two_versions, number_versions
from membermart.plans import history as H
from membermart.plans import loads
from membermart.sources import waiting
from membermart.sources.warehouse import Warehouse

from .conftest import spark_rows

D9, D10 = datetime.date(2019, 7, 9), datetime.date(2019, 7, 10)


def _case(spark):
    hist = spark.createDataFrame([("1", Decimal(10), "1", D9, OPEN_END, "web0")],
                                 "uid string, paymoney decimal(38,4), vip_level string, "
                                 "start_time date, end_time date, website string")
    pays = spark.createDataFrame(
        [("1", "5", "0", "2", "20190710", "web0"), ("1", "7", "0", "2", "20190710", "web0"),
         ("1", "3", "0", "2", "20190710", "web1")], schemas.text_schema(schemas.PAYMENT_COLUMNS))
    tiers = spark.createDataFrame(
        [("2", "2", None, None, None, None, None, None, None, w) for w in ("web0", "web1")],
        schemas.text_schema(schemas.VIP_LEVEL_COLUMNS))
    return hist, pays, tiers


def _view(df):
    return sorted((r.website, int(r.paymoney), r.start_time, r.end_time) for r in df.collect())


def test_history_append_as_source_job(spark):
    hist, pays, tiers = _case(spark)
    once = H.history_append(hist, pays, tiers, "20190710")
    assert _view(once) == [("web0", 10, D9, OPEN_END), ("web0", 15, D10, OPEN_END)]
    twice = H.history_append(once, pays, tiers, "20190710")
    assert len(_view(twice)) == 3


def test_scd2_merge_closes_and_reruns_cleanly(spark):
    hist, pays, tiers = _case(spark)
    once = H.scd2_merge(hist, pays, tiers, "20190710")
    assert _view(once) == [("web0", 10, D9, D10), ("web0", 12, D10, OPEN_END), ("web1", 3, D10, OPEN_END)]
    assert _view(H.scd2_merge(once, pays, tiers, "20190710")) == _view(once)


def test_keys_with_underscores_stay_apart(spark):
    df = spark.createDataFrame([("a_b", "c", D9), ("a", "b_c", D10), (None, "x", D9), (None, "x", D10)],
                               "uid string, website string, start_time date") \
        .withColumn("end_time", F.lit(None).cast("date"))
    got = sorted((r.uid or "", r.website, r.start_time, r.end_time)
                 for r in close_versions(df, ["uid", "website"]).collect())
    assert got == [("", "x", D9, D10), ("", "x", D10, OPEN_END), ("a", "b_c", D10, OPEN_END),
                   ("a_b", "c", D9, OPEN_END)]


def test_replay_order_free_and_resumable(spark, sf001):
    hist = H.read_history(spark.read.parquet(f"{sf001}/pay_history.parquet"))
    pays = loads.loaded(spark, sf001, "payment")
    tiers = loads.loaded(spark, sf001, "vip_level")
    one_pass = spark_rows(H.scd2_replay(hist, pays, tiers))[1]
    days = H.batch_days(pays)
    backwards = hist
    for d in reversed(days[-4:]):
        backwards = H.scd2_merge(backwards, pays, tiers, d)
    forward = H.scd2_merge_days(hist, pays, tiers, days[:-4])
    assert spark_rows(H.scd2_merge_days(forward, pays, tiers, days[-4:]))[1] == one_pass
    # Stop after a few days, then restart from what was written.
    wh = Warehouse.fresh(spark, "test-replay")
    H.import_history(spark, sf001, wh, closed=True)
    loads.run_load(spark, sf001, wh, "payment")
    loads.run_load(spark, sf001, wh, "vip_level")
    p, v = wh.read(spark, "payment"), wh.read(spark, "vip_level")
    H.replay_days(spark, wh, p, v, days[:3])
    resumed = H.replay_days(spark, wh, p, v, days)
    assert spark_rows(resumed)[1] == one_pass
    assert spark_rows(H.replay_days(spark, wh, p, v, days))[1] == one_pass
    late = p.filter(p.time == days[1]).limit(3)
    with_late = p.unionByName(late)
    again = H.replay_days(spark, wh, with_late, v, days)
    assert spark_rows(again)[1] == spark_rows(H.scd2_replay(hist, with_late, v).select(*again.columns))[1]


def test_a_merge_leaves_untouched_buckets(spark):
    hist, pays, tiers = _case(spark)
    wh = Warehouse.fresh(spark, "test-buckets")
    others = spark.range(100, 200).select(F.col("id").cast("string").alias("uid"), F.lit(1).cast("decimal(38,4)").alias("paymoney"),
                                          F.lit("1").alias("vip_level"), F.lit(D9).alias("start_time"),
                                          F.lit(OPEN_END).alias("end_time"), F.lit("web0").alias("website"))
    H.store_history(spark, wh, hist.union(others))

    def files():
        return {r.f for r in spark.read.parquet(wh.path("history")).select(F.input_file_name().alias("f")).distinct().collect()}

    before = files()
    expected = H.scd2_merge(wh.read(spark, "history"), pays, tiers, "20190710").collect()
    for _ in range(2):
        H.merge_days(spark, wh, pays, tiers, ["20190710"])
        assert sorted(wh.read(spark, "history").collect()) == sorted(expected)
        assert len(before - files()) == 1 and len(before) == wh.history_buckets
    # A rerun without the day's payments takes its versions back.
    H.merge_days(spark, wh, pays.limit(0), tiers, ["20190710"])
    assert sorted(wh.read(spark, "history").collect()) == sorted(hist.union(others).collect())


def test_merged_days_are_read_at_once_and_written_once(spark):
    hist, pays, tiers = _case(spark)
    pays = pays.union(pays.withColumn("time", F.lit("20190711")))
    wh = Warehouse.fresh(spark, "test-waiting")
    H.store_history(spark, wh, hist)

    def files():
        return {r.f for r in spark.read.parquet(wh.path("history")).select(F.input_file_name().alias("f")).distinct().collect()}

    before, days = files(), ["20190711", "20190710"]
    for i, day in enumerate(days, 1):
        for rows in (pays.limit(0), pays):  # the last merge of a day counts
            H.merge_day(spark, wh, rows, tiers, day)
        assert _view(wh.read(spark, "history")) == _view(H.scd2_merge_days(hist, pays, tiers, days[:i]))
    assert files() == before
    expected = _view(wh.read(spark, "history"))
    for _ in range(2):
        H.fold_days(spark, wh)
        assert _view(wh.read(spark, "history")) == expected
    assert before.isdisjoint(files()) and spark.read.parquet(wh.path("history")).count() == len(expected)
    assert not waiting.day_folders(spark, wh.path("history"))


def test_one_stored_merge_ends_versions_of_all_members(spark, sf001):
    hist = H.read_history(spark.read.parquet(f"{sf001}/pay_history.parquet"))
    tables = [loads.loaded(spark, sf001, t) for t in ("payment", "vip_level")]
    expected = H.scd2_merge(hist, *tables, "20260615")
    assert spark_rows(H.scd2_merge_job(spark, sf001))[1] == spark_rows(expected)[1]


def test_merged_versions_never_overlap(spark, odd):
    hist = H.read_history(spark.read.parquet(f"{odd}/pay_history.parquet"))
    out = H.scd2_replay(hist, loads.loaded(spark, odd, "payment"), loads.loaded(spark, odd, "vip_level"))
    rows = out.filter(F.col("start_time").isNotNull()).select("uid", "website", "start_time", "end_time").collect()
    by_key = {}
    for r in rows:
        by_key.setdefault((r.uid, r.website), set()).add((r.start_time, r.end_time))
    for spans in by_key.values():
        spans = sorted(spans)
        for (s1, e1), (s2, e2) in zip(spans, spans[1:]):
            assert e1 == s2
        assert spans[-1][1] == OPEN_END


def test_last_two_and_numbering(spark):
    rows = [("1", "5", "1", "2026-03-02", "9999-12-31", "mall"), ("1", "5", None, "2026-03-02", "9999-12-31", "mall"),
            ("1", " 12345678901234567890123456789012.5 ", "1", "2026-03-02", "9999-12-31", "mall"),
            ("1", "9", "1", None, "9999-12-31", "mall"), (None, "1", "1", "2026-03-02", None, "mall"),
            (None, "n/a", "1", "2026-03-02", None, "mall"), ("2", "1", "1", "2026-03-02", None, "mall")]
    typed = H.read_history(spark.createDataFrame(rows, schemas.text_schema(schemas.HISTORY_COLUMNS)))
    large = Decimal("12345678901234567890123456789012.5")

    def view(df, number):
        return sorted(((r.uid or "", r[number], r.paymoney, r.vip_level) for r in df.collect()), key=lambda r: r[:2])

    assert view(last_two_versions(typed, H.KEYS, H.VERSION_ORDER), "rank") == [
        ("", 1, 1, "1"), ("", 2, None, "1"), ("1", 1, large, "1"), ("1", 2, 5, "1")]
    assert view(number_versions(typed, H.KEYS, H.VERSION_ORDER), "version") == [
        ("", 1, None, "1"), ("", 2, 1, "1"), ("1", 1, 9, "1"), ("1", 2, 5, None), ("1", 3, 5, "1"), ("1", 4, large, "1"),
        ("2", 1, 1, "1")]


def test_compound_keys_collide_only_between_histories(spark):
    keys = [("a_b", "c"), ("a", "b_c"), ("a", "b_c"), (None, "x"), ("null", "x"), ("1", "mall"), ("1", None)]
    got = {tuple(r) for r in H.history_compound_keys(spark.createDataFrame(keys, "uid string, website string")).collect()}
    assert got == {("a_b", "c", "a_b_c", "a", "b", True), ("a", "b_c", "a_b_c", "a", "b", True),
                   (None, "x", "null_x", "null", "x", True), ("null", "x", "null_x", "null", "x", True),
                   ("1", "mall", "1_mall", "1", "mall", False), ("1", None, "1_null", "1", "null", False)}


def test_versions_on_a_date(spark):
    day = datetime.timedelta(days=1)
    rows = [("1", D9, D10), ("2", D10, OPEN_END), ("3", D10, D10 + day), ("3", D10, D10 + day), ("4", D10 + day, OPEN_END)]
    df = spark.createDataFrame(rows, "uid string, start_time date, end_time date")
    assert sorted(r.uid for r in H.history_as_of(df, D10).collect()) == ["2", "3", "3"]


def _date(text):
    try:
        return datetime.datetime.strptime(text, "%Y-%m-%d").date() if text else None
    except ValueError:
        return None


def test_integrity_counts_by_brute_force(spark, odd):
    import pandas as pd
    raw = pd.read_parquet(f"{odd}/pay_history.parquet").astype(object).where(lambda d: d.notna(), None)
    got = {(r.uid, r.website): tuple(r)[2:] for r in H.history_integrity_check_job(spark, odd).collect()}
    groups = {}
    for row in raw.itertuples(index=False):
        groups.setdefault((row.uid, row.website), []).append(tuple(row))
    expected = {}
    for key, rows in groups.items():
        spans = [(_date(r[3]), _date(r[4])) for r in rows]
        opened = sum(1 for r in rows if r[4] == "9999-12-31")
        bad = sum(1 for s, e in spans if s is None or e is None or e <= s)
        rep = len(rows) - len(set(rows))
        dated = sorted((s, e) for s, e in spans if s is not None and e is not None)
        ov = sum(1 for (s1, e1), (s2, e2) in zip(dated, dated[1:]) if s2 < e1)
        if opened > 1 or bad or rep or ov:
            expected[key] = (len(rows), opened, bad, rep, ov)
    assert got == expected
