"""Catalog versions, prices as of a day, restated revenue, baskets and cohorts on made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal as D
from itertools import combinations

import pytest

import helpers
from shopflow import jobs
from shopflow.operators import customers, history, requests
from shopflow.schemas import PRODUCT_FIELDS

PRODUCT = "product_id string, name string, category string, brand string, price decimal(10,2), rating decimal(3,2), reviews_count int"
LINE = "file_name string, line_no bigint, landed_at timestamp, order_id string, customer_id string, order_date string, product_id string, quantity string"
DAY = dt.date(2024, 1, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def product(key, price, name="x"):
    return (key, name, None, "b", D(price) if price is not None else None, None, 1)


def writes_of(spark, stored, feeds, runs):
    """``runs``: (seq, day number, products)."""
    rows = [(seq, dt.datetime(2024, 1, 1, 23, 59) + dt.timedelta(days=d), *p) for seq, d, ps in runs for p in ps]
    return history.catalog_writes(spark.createDataFrame(stored, PRODUCT), spark.createDataFrame(feeds, PRODUCT) if feeds else None,
                                  spark.createDataFrame(rows, "seq bigint, fetched_at timestamp, " + PRODUCT))


def test_only_real_changes_make_versions(spark):
    writes = writes_of(spark, [product("P1", "1"), product("P2", None)], [product("P1", "1"), product("P3", "3")], [
        (4, 0, [product("P1", "2"), product("P2", None)]), (5, 1, [product("P1", "2")]), (9, 2, [product("P1", "1"), product("p1", "7")]),
        (10, 3, [product("P2", None, "y")])])
    got = [(r.product_id, r.version, r.set_by, r.seq, r.price, r.is_current) for r in history.catalog_history(writes).collect()]
    assert sorted(got, key=lambda r: r[:2]) == [
        ("P1", 1, "stored", None, D(1), False), ("P1", 2, "api", 4, D(2), False), ("P1", 3, "api", 9, D(1), True),
        ("P2", 1, "stored", None, None, False), ("P2", 2, "api", 10, None, True),
        ("P3", 1, "feeds", None, D(3), True), ("p1", 1, "api", 9, D(7), True)]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_current_versions_are_the_ingested_catalog(spark, folder):
    where = helpers.tables_dir(folder)
    current = jobs.catalog_history(spark, where).where("is_current").select(*PRODUCT_FIELDS).collect()
    assert sorted(map(tuple, current), key=repr) == sorted(map(tuple, jobs.catalog_from_all_sources(spark, where).collect()), key=repr)


def test_prices_as_of_the_order_day_with_a_hot_product(spark):
    rng = random.Random(8)
    keys = [f"P{k}" for k in range(30)]
    # Some fetches land before ones with a smaller number; the highest number of all until a day counts.
    runs = [(seq, max(0, seq // 2 - rng.choice([0, 0, 5])), [product(k, rng.choice([None, seq])) for k in rng.sample(keys, 8)]) for seq in range(1, 60)]
    stored, feeds = [product(k, "0.50") for k in keys[:15]], [product(k, "0.75") for k in keys[10:20]]
    lines = [("f", n, dt.datetime(2024, 2, 1), f"O{n}", "C", str(day(rng.randint(-3, 33))), "P0" if n % 10 == 0 else rng.choice(keys + ["P99"]), "1")
             for n in range(3000)] + [("f", 9000, None, None, None, None, "P1", None), ("f", 9001, None, None, None, "soon", "P1", None)]
    base = {p[0]: p[4] for p in stored} | {p[0]: p[4] for p in feeds}
    want = set()
    for _, n, _, _, _, text, key, _ in lines[:3000]:
        until = [(seq, p[4]) for seq, d, ps in runs for p in ps if p[0] == key and str(day(d)) <= text]
        seq, price = max(until, key=lambda u: u[0], default=(None, base.get(key)))
        want.add((n, key, text, price, "api" if seq else "catalog" if key in base else None, seq))
    got = history.price_at_order_date(spark.createDataFrame(lines, LINE), writes_of(spark, stored, feeds, runs)).collect()
    assert len(got) == 3000 and {(r.line_no, r.product_id, str(r.order_date), r.price, r.set_by, r.seq) for r in got} == want


def test_last_restatement_is_the_daily_revenue(spark):
    where = helpers.tables_dir("sf0.001")
    last = {}
    for r in sorted(jobs.revenue_restatements(spark, where).collect(), key=lambda r: r.reported_on):
        assert r.revenue_before == last.get(r.order_date, r.revenue_before) and r.revenue_after == r.revenue_before + r.revenue_added
        last[r.order_date] = r.revenue_after
    daily = {r.order_date: r.revenue for r in jobs.daily_revenue_after_load(spark, where).collect()}
    assert last and all(daily[d] == revenue for d, revenue in last.items())


def test_baskets_with_a_very_large_order(spark, monkeypatch):
    monkeypatch.setattr(customers, "PAIR_BLOCK", 40)
    rng = random.Random(2)
    orders = {"huge": [f"P{k}" for k in range(900)], **{f"O{k}": rng.choices([f"P{j}" for j in range(40)] + ["p1", "é"], k=rng.randint(1, 6))
                                                         for k in range(300)}}
    lines = spark.createDataFrame([(o, p) for o, ps in orders.items() for p in ps], "order_id string, product_id string")
    pairs, single = Counter(), Counter()
    for products in orders.values():
        single.update(set(products))
        pairs.update(combinations(sorted(set(products)), 2))
    got = customers.products_bought_together(lines).collect()
    assert len(got) == len(pairs)
    assert all(pairs[r.product_a, r.product_b] == r.n_orders and (single[r.product_a], single[r.product_b]) == (r.orders_a, r.orders_b) for r in got)


def test_facets_like_one_query_per_request(spark):
    rng = random.Random(3)
    sales = [(rng.choice(["brand", "category"]), rng.choice("abcdeé"), day(rng.randint(0, 60))) for _ in range(60)]
    asked = [(k, day(a) if a is not None else None, day(b) if b is not None else None)
             for k, (a, b) in enumerate((rng.choice([None, *range(-5, 70)]), rng.choice([None, *range(-5, 70)])) for _ in range(200))]
    want = {(k, f, v) for k, start, end in asked for f, v, d in sales if (start is None or d >= start) and (end is None or d <= end)}
    table = spark.createDataFrame(sales, "facet string, value string, order_date date")
    logged = spark.createDataFrame(asked, "request_id bigint, start_date date, end_date date")
    got = requests.facets_by_window(logged, table).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert requests.facets_by_window(logged, table.limit(0)).count() == 0


def test_cohorts_add_up(spark):
    where = helpers.tables_dir("odd")
    rows, totals = jobs.customer_cohorts(spark, where).collect(), jobs.sales_kpis(spark, where).first()
    assert sum(r.n_orders for r in rows) == totals.total_orders and sum(r.revenue for r in rows) == totals.total_revenue
    sizes = defaultdict(set)
    for r in rows:
        sizes[r.cohort_month].add(r.cohort_size)
        assert r.months_since > 0 or r.n_customers == r.cohort_size
    assert all(len(s) == 1 for s in sizes.values())


def test_dashboard_without_a_choice_and_without_a_match(spark):
    where = helpers.tables_dir("sf0.001")
    everything = jobs.filtered_dashboard(spark, where, None, None, None, None)
    assert sorted(map(tuple, everything.collect())) == sorted(map(tuple, jobs.sales_dashboard(spark, where).collect()))
    nothing = jobs.filtered_dashboard(spark, where, category="no such category").where("section NOT IN ('facet', 'bounds')").collect()
    assert sorted(map(tuple, nothing)) == [("kpi", "", "total_orders", "0"), ("kpi", "", "total_products_sold", "0"),
                                           ("kpi", "", "total_revenue", "0.00")]


def test_best_products_of_date_ranges(spark):
    """Ties, sums below zero and beyond 64 bits, and ranges partly or wholly outside the sales (made-up lines)."""
    day, huge = dt.date(2024, 5, 1), D("99999999999999999999.00")
    sales = [(f"P{i}", "A", "x" if i % 2 else None, day + dt.timedelta(days=i % 4), D(v), 1, f"O{i}")
             for i, v in enumerate([5, 5, -3, huge, 7, 5, -1, 2])] + [("P3", "A", "x", day, huge, 2, "O9")]
    fact = spark.createDataFrame(sales, "product_id string, category string, brand string, order_date date, "
                                        "item_revenue decimal(31,2), quantity int, order_id string")
    asked = [(1, None, None, None, None), (2, "A", "x", day, day), (3, None, "x", None, day + dt.timedelta(days=1)),
             (4, "A", None, day + dt.timedelta(days=2), dt.date(2030, 1, 1)), (5, "", None, None, None),
             (6, None, None, dt.date(2030, 1, 1), None), (7, None, None, None, None)]
    logged = spark.createDataFrame(asked, "request_id long, category string, brand string, start_date date, end_date date")
    want = []
    for number, category, brand, start, end in asked:
        sums = {}
        for p, c, b, d, revenue, units, _ in sales:
            if category in (None, c) and brand in (None, b) and (start or d) <= d <= (end or d):
                before = sums.get(p, (0, 0))
                sums[p] = (before[0] + revenue, before[1] + units)
        best = sorted(sums.items(), key=lambda x: (-x[1][0], x[0]))[:3]
        want += [(number, rank, p, *both) for rank, (p, both) in enumerate(best, start=1)]
    assert sorted(map(tuple, requests.request_top_products(logged, fact, 3).collect())) == want
