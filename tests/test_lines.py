"""Raw JSON lines and saved filter sets on small made-up rows."""

from __future__ import annotations

from decimal import Decimal

from membermart import schemas
from membermart.operators.conditions import filter_by_conditions, read_params

# Made up for the test; several lines are deliberately broken.
PAYMENT_LINES = [
    ' {"uid": "1", "dn": "mall", "paymoney": 1.50, "extra": true} ', '{"uid": "2", "dn": null, "paymoney": "\\u0031"}',
    '{"dn": "mall"}', '{"uid": null}', '{"uid": "3", "dn"', "null", "[1]", "", "  ", '{"uid": "4"} {}', "[" * 5000]


def _lines(spark, feed, texts):
    return spark.createDataFrame([(i, feed, f"{feed}/20260603/{feed}-1.log", t) for i, t in enumerate(texts)],
                                 "line_id bigint, feed string, file_name string, line string")


def test_saved_filters_combine(spark):
    sets = ['{startDate: "2026-06-01", endDate: "2026-06-02", keywords: " mall , edu", categoryIds: ""}',
            '{"startDate": "2026-06-01", "endDate": "2026-06-30", "categoryIds": "2"}',
            '{startDate: "2026-06-02", endDate: "2026-06-01"}', '{startDate: "2026-06-01", city: ""}']
    params = read_params(spark.createDataFrame(list(enumerate(sets)), "param_id bigint, params string"))
    last = params.where("param_id = 3").collect()[0]
    assert (last.start_date, last.end_date, last.city, last.keywords) == ("2026-06-01", None, "", None)
    rows = [("1", "5", None, "1", "20260602", "mall"), ("1", "n/a", None, "2", "20260602", "edu"),
            ("1", "7", None, "2", "20260603", "mall"), ("1", "9", None, None, "20260601", "kids")]
    paid = spark.createDataFrame(rows, schemas.text_schema(schemas.PAYMENT_COLUMNS))
    got = {tuple(r) for r in filter_by_conditions(params, paid).collect()}
    assert got == {(0, True, 2, Decimal(5)), (1, True, 2, Decimal(7)), (2, True, 0, None), (3, False, 0, None)}


def test_long_ranges_cost_two_lookups(spark):
    sets = [(1, '{startDate: "1100-01-01", endDate: "2900-12-31", keywords: "mall,mall, edu", categoryIds: "1,2"}'),
            (2, '{startDate: "0001-01-01", endDate: "9999-12-31"}'), (3, '{startDate: "2026-06-02", endDate: "2026-06-02"}')]
    params = read_params(spark.createDataFrame(sets, "param_id bigint, params string"))
    rows = [("1", "5", None, "1", "20260602", "mall"), ("1", "-2.5", None, "2", "20260603", "edu"),
            ("1", "7", None, None, "20260603", "mall"), ("1", "n/a", None, "3", "20260601", "kids"), ("1", "1", None, "3", "never", "kids")]
    paid = spark.createDataFrame(rows, schemas.text_schema(schemas.PAYMENT_COLUMNS))
    found = filter_by_conditions(params, paid)
    assert {tuple(r) for r in found.collect()} == {(1, True, 2, Decimal("2.5")), (2, True, 4, Decimal("9.5")), (3, True, 1, Decimal(5))}
    assert "sequence(" not in found._jdf.queryExecution().optimizedPlan().toString()
