"""Order-line operators checked against brute-force versions on small rows.

The order lines built here are made up for the tests.
"""

import datetime as dt
import random

from pyspark.sql import functions as F

import fixture_data as fx
from shopflow.operators import approx, orders


def test_dense_line_ids_match_a_global_sort(spark, monkeypatch):
    # Small buckets, so files span several of them.
    monkeypatch.setattr(orders, "LINES_PER_BUCKET", 1000)
    rnd = random.Random(7)
    rows = [(f"f{rnd.randint(0, 9)}.csv", rnd.randint(0, 10 ** 6), dt.datetime(2024, 1, rnd.randint(1, 5)))
            for _ in range(3000)]
    rows = list({(r[0], r[1]): r for r in rows}.values())
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, landed_at timestamp").repartition(9)
    got = {(r.file_name, r.line_no): r.order_item_id
           for r in orders.dense_line_ids(df, 100, "order_item_id").collect()}
    expected = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    assert got == {(r[0], r[1]): 101 + i for i, r in enumerate(expected)}


def test_replayed_files(spark):
    base = [r[1:] for r in fx.ORDER_LINES]
    t0 = dt.datetime(2024, 3, 3)
    rows = [("a.csv", *r) for r in base]
    rows += [("b.csv", r[0], t0 + dt.timedelta(days=1), *r[2:]) for r in base]          # exact replay of a
    rows += [("c.csv", r[0], t0 + dt.timedelta(days=2), *r[2:]) for r in base[:-1]]     # shorter: no replay
    changed = list(base)
    changed[2] = (changed[2][0], changed[2][1], "O2", None, "2024-02-28", "P3", "4")     # a NULL customer
    rows += [("d.csv", r[0], t0 + dt.timedelta(days=3), *r[2:]) for r in changed]
    rows += [("e.csv", r[0], t0 + dt.timedelta(days=4), *r[2:]) for r in changed]       # replay of d
    got = {(r.file_name, r.original_file_name, r.n_lines)
           for r in orders.replayed_files(fx.lines(spark, rows)).collect()}
    assert got == {("b.csv", "a.csv", 7), ("e.csv", "d.csv", 7)}


def test_header_conflicts(spark):
    heads = spark.createDataFrame([("O1", "C1", dt.date(2024, 2, 27)), ("O9", "C5", dt.date(2024, 1, 1))],
                                  "order_id string, customer_id string, order_date date")
    got = {r.order_id: (r.n_variants, r.stored, r.winning_customer_id, r.winning_order_date)
           for r in orders.header_conflicts(fx.lines(spark), heads).collect()}
    # O2's lines disagree; O1 agrees with its stored header; O3 agrees with itself.
    assert got == {"O2": (2, False, "C2", dt.date(2024, 2, 28))}


def test_approx_distinct_is_exact_for_small_groups(spark):
    rows = [(f"c{i % 5}", f"o{i % 700}") for i in range(7000)]
    df = spark.createDataFrame(rows, "category string, order_id string")
    got = {r.category: r.approx for r in approx.approx_distinct_by(df, ["category"], "order_id").collect()}
    exact = {r.category: r.n for r in df.groupBy("category").agg(F.countDistinct("order_id").alias("n")).collect()}
    assert got == exact


def test_approx_distinct_accuracy_on_large_groups(spark):
    df = spark.range(0, 300000).select((F.col("id") % 3).cast("string").alias("g"),
                                       F.col("id").cast("string").alias("k"))
    got = {r.g: r.approx for r in approx.approx_distinct_by(df, ["g"], "k").collect()}
    for g, est in got.items():
        assert abs(est - 100000) / 100000 < 0.05


def test_heavy_products(spark):
    rows = [(i, "hot", 5) for i in range(100)] + [(1000 + i, f"p{i}", 1) for i in range(400)] \
        + [(5000, "neg", -50), (5001, "mid", 4)]
    items = spark.createDataFrame(rows, "order_item_id bigint, product_id string, quantity int")
    got = {r.product_id: r.approx_units for r in approx.heavy_products(items).collect()}
    # N = 500 + 400 + 4 = 904; 'hot' has 55%; 'mid' 0.44% is below the cut.
    assert got == {"hot": 500}


def test_violations_follow_the_rule_order(spark):
    rows = [("f.csv", 2, dt.datetime(2024, 1, 1), None, None, "bad", None, "x"),
            ("f.csv", 3, dt.datetime(2024, 1, 1), "O1", "C1", "2024-01-01", "P1", "2.5"),
            ("f.csv", 4, dt.datetime(2024, 1, 1), "O" * 51, "C1", "2024-01-01", "P1", "1"),
            ("f.csv", 5, dt.datetime(2024, 1, 1), "O2", "C1", "2024-01-01 10:00:00", "P1", "-1")]
    got = [r.violation for r in orders.typed_lines(fx.lines(spark, rows)).orderBy("line_no").collect()]
    assert got == ["missing_order_id", "bad_quantity", "too_long", None]
    assert set(got) - {None} <= set(orders.LINE_RULES)
