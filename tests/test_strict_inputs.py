"""Inputs that must not lose or change data without a trace. All rows are made up for the tests."""

import datetime as dt

from shopflow import jobs
from shopflow.operators import catalog, orders, reports
from shopflow.plans import ingest
from shopflow.sources.api import parse_api_payloads, response_summary

import helpers

BODY = """
 [{"product_id": "12E3", "name": "7E2", "price": 12345678.50, "rating": 4.0, "reviews_count": 4},
  7, {"item_id": 5, "cost": null, "price": 1.5e25}, "text"] """


def _responses(spark):
    rows = [(1, dt.datetime(2024, 1, 1), 200, BODY), (2, dt.datetime(2024, 1, 2), 200, '{"product_id": "P"}'),
            (3, dt.datetime(2024, 1, 3), 200, "[{"), (4, dt.datetime(2024, 1, 4), 500, "[]"), (5, None, None, None)]
    return spark.createDataFrame(rows, "seq bigint, fetched_at timestamp, status int, body string")


def test_response_values_keep_their_text(spark):
    rows = parse_api_payloads(_responses(spark)).orderBy("seq", "pos").collect()
    got = [(r.seq, r.pos, r.product_id, r.name, r.price, r.rating, r.reviews_count) for r in rows]
    assert got == [(1, 0, "12E3", "7E2", "12345678.5", "4.0", "4"), (1, 1, *[None] * 5),
                   (1, 2, "5", None, "15000000000000000000000000.0", None, None), (1, 3, *[None] * 5)]


def test_only_arrays_count_as_responses(spark):
    got = {r.outcome: r.n_fetches for r in response_summary(_responses(spark)).collect()}
    assert got == {"ok": 1, "not_an_array": 2, "http_error": 1, "connection_failed": 1}


def test_numbers_too_large_reject_the_batch(spark):
    schema = "feed_rank int, file_name string, pos bigint, product_id string, name string, category string, brand string, " \
             "price string, rating string, reviews_count string"
    good = (1, "f", 0, "P1", "One", None, None, "1.50", "4", "12.9")
    for bad in [(1, "f", 1, "P2", "Two", None, None, "1" * 40, "4", "1"), (1, "f", 1, "P2", "Two", None, None, "1", "4", "-" + "9" * 20)]:
        wide = catalog.clean_catalog_wide(spark.createDataFrame([good, bad], schema))
        assert ingest.check_catalog_batch(wide) == (2, 1)


def test_rejected_files_say_why(spark):
    at = dt.datetime(2024, 1, 1)
    lines = spark.createDataFrame([("a", at, 2, None), ("a", at, 4, "bad_quantity"), ("a", at, 3, "too_long"), ("b", at, 2, None)],
                                  "file_name string, landed_at timestamp, line_no bigint, violation string")
    got = {r.file_name: (r.status, r.reject_reason, r.reject_line_no) for r in orders.file_verdicts(lines).collect()}
    assert got == {"a": ("rejected", "too_long", 3), "b": ("loaded", None, None)}


def test_gaps_are_filled_per_key(spark):
    day = dt.date(2024, 2, 28)
    rows = [("x", day, 1), ("x", day + dt.timedelta(3), 2), ("y", day, 5), ("y", None, 7)]
    daily = spark.createDataFrame(rows, "k string, order_date date, n bigint")
    got = sorted((r.k, (r.order_date - day).days, r.n) for r in reports.gap_fill_days(daily, ["k"], {"n": (0, "bigint")}).collect())
    assert got == [("x", 0, 1), ("x", 1, 0), ("x", 2, 0), ("x", 3, 2), ("y", 0, 5)]


def test_totals_read_lines_and_headers_once_and_no_products(spark):
    jvm = spark.sparkContext._jvm
    for job in (jobs.sales_kpis, jobs.daily_revenue, jobs.daily_orders):
        df = job(spark, helpers.tables_dir("sf0.001"))
        plan = jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")
        assert plan.count("FileScan parquet") == 2 and "products.parquet" not in plan
