"""The hand-worked data set end to end: catalog, one load, reports, reloads."""

from decimal import Decimal as D
import datetime as dt

import pytest

import fixture_data as fx
from shopflow.operators import catalog, fact as fact_ops, reports
from shopflow.operators.requests import request_kpis
from shopflow.plans import ingest
from shopflow.sources.store import TableStore


def _d(s):
    return dt.date.fromisoformat(s)


@pytest.fixture()
def raw(spark):
    f1, f2 = fx.feeds(spark)
    return catalog.raw_feed_union(f1, f2)


def test_clean_catalog(raw):
    rows = {r.product_id: tuple(r) for r in catalog.clean_catalog(raw).collect()}
    assert rows == {
        "P1": ("P1", "Kettle", "Kitchen", "Aster", D("19.99"), D("4.50"), 120),
        "P2": ("P2", "Laptop", "Computing", "Birch", D("1200.50"), None, 12),
        "P3": ("P3", "Mug", "Kitchen", "Birch", D("7.25"), D("4.00"), 8),
        "P4": ("P4", "Cable", None, None, D("5.00"), None, 0),
        "P5": ("P5", "Mouse", "Computing", "Aster", None, None, 0),
        "P6": ("P6", "Rake", "Garden", "Cedar", D("12.00"), None, 0),
    }


def test_clean_catalog_independent_of_partitioning(raw):
    one = sorted(map(tuple, catalog.clean_catalog(raw.repartition(1)).collect()))
    many = sorted(map(tuple, catalog.clean_catalog(raw.repartition(7, "pos")).collect()))
    assert one == many


def test_lookup_returns_first_raw_record(spark, raw):
    req = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), "P3"), (2, dt.datetime(2024, 1, 1), "P9"),
                                 (3, dt.datetime(2024, 1, 2), "p3")],
                                "request_id bigint, requested_at timestamp, product_id string")
    got = catalog.lookup_products(req, raw).collect()
    assert [(r.request_id, r.name, r.price) for r in got] == [(1, None, "1")]
    misses = {r.product_id: r.n_requests for r in catalog.lookup_misses(req, raw).collect()}
    assert misses == {"P9": 1, "p3": 1}


def _empty_store(spark, scratch) -> TableStore:
    store = TableStore(spark, scratch)
    store.reset()
    return store


def _loaded(spark, scratch, raw):
    store = _empty_store(spark, scratch)
    report = ingest.full_ingest(store, raw, fx.lines(spark))
    return store, report


def _fact(store):
    return fact_ops.sales_fact(store.read("order_items"), store.read("products"), store.read("order_headers"))


def test_one_load(spark, scratch, raw):
    store, report = _loaded(spark, scratch, raw)
    rep = {r.table_name: (r.rows_in, r.rows_written, r.status) for r in report.collect()}
    assert rep == {"products": (9, 6, "ok"), "order_headers": (4, 3, "ok"), "order_items": (7, 7, "ok")}
    heads = {r.order_id: (r.customer_id, r.order_date) for r in store.read("order_headers").collect()}
    assert heads == {"O1": ("C1", _d("2024-02-27")), "O2": ("C2", _d("2024-02-28")),
                     "O3": ("C1", _d("2024-03-02"))}
    items = sorted((r.order_item_id, r.product_id, r.unit_price_at_order) for r in store.read("order_items").collect())
    assert [i[0] for i in items] == [1, 2, 3, 4, 5, 6, 7]
    assert items[6] == (7, "P5", None)


def test_reports_after_one_load(spark, scratch, raw):
    store, _ = _loaded(spark, scratch, raw)
    fact = _fact(store)
    k = reports.sales_kpis(fact).first()
    assert (k.total_revenue, k.total_orders, k.total_products_sold) == (D("1324.46"), 3, 18)
    f = reports.formatted_kpis(fact).first()
    assert (f.total_revenue, f.total_orders, f.total_products_sold) == ("$1,324.46", "3", "18")
    daily = [(r.order_date.isoformat(), r.revenue) for r in reports.daily_revenue(fact).orderBy("order_date").collect()]
    assert daily == [("2024-02-27", D("1240.48")), ("2024-02-28", D("44.00")), ("2024-02-29", D("0.00")),
                     ("2024-03-01", D("0.00")), ("2024-03-02", D("39.98"))]
    top = [(r.product_id, r.total_revenue) for r in reports.top_products(fact).orderBy("rank").collect()]
    assert top == [("P2", D("1200.50")), ("P1", D("79.96")), ("P3", D("29.00")), ("P4", D("15.00")),
                   ("P5", D("0.00"))]
    shares = {r.category: round(r.share, 6) for r in reports.category_share(fact).collect()}
    assert shares == {"Computing": 0.91679, "Kitchen": 0.08321}
    summary = {r.product_id: r for r in reports.product_summary(fact).collect()}
    assert (summary["P1"].total_quantity_sold, summary["P1"].number_of_orders, summary["P1"].total_reviews) == (4, 2, 120)
    assert (summary["P5"].price, summary["P5"].average_rating) == (D("0.00"), D("0.00"))
    facets = sorted((r.facet, r.value, r.rank) for r in reports.report_facets(fact).collect())
    assert facets == [("brand", "Aster", 1), ("brand", "Birch", 2),
                      ("category", "Computing", 1), ("category", "Kitchen", 2)]
    b = reports.date_bounds(fact).first()
    assert (b.min_date, b.max_date) == (_d("2024-02-27"), _d("2024-03-02"))


def test_filtered_kpis(spark, scratch, raw):
    store, _ = _loaded(spark, scratch, raw)
    fact = _fact(store)

    def kpis(**kw):
        r = reports.sales_kpis(fact_ops.filter_fact(fact, **kw)).first()
        return (r.total_revenue, r.total_orders, r.total_products_sold)

    assert kpis(category="Kitchen", brand="Aster") == (D("79.96"), 2, 4)
    assert kpis(start="2024-02-27", end="2024-02-28") == (D("1284.48"), 2, 10)
    assert kpis(start="2024-02-28") == (D("83.98"), 2, 15)
    assert kpis(category="Garden") == (D("0.00"), 0, 0)
    assert kpis(category="kitchen") == (D("0.00"), 0, 0)
    # The same filters as logged requests, answered in one pass.
    req = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), "Kitchen", "Aster", None, None),
         (2, dt.datetime(2024, 1, 1), None, None, _d("2024-02-27"), _d("2024-02-28")),
         (3, dt.datetime(2024, 1, 1), None, None, _d("2024-02-28"), None),
         (4, dt.datetime(2024, 1, 1), "Garden", None, None, None),
         (5, dt.datetime(2024, 1, 1), None, None, _d("2024-03-01"), _d("2024-02-01"))],
        "request_id bigint, requested_at timestamp, category string, brand string, start_date date, end_date date")
    got = {r.request_id: (r.total_revenue, r.total_orders, r.total_products_sold)
           for r in request_kpis(req, fact).collect()}
    assert got == {1: (D("79.96"), 2, 4), 2: (D("1284.48"), 2, 10), 3: (D("83.98"), 2, 15),
                   4: (D("0.00"), 0, 0), 5: (D("0.00"), 0, 0)}


def test_reload_under_new_name_duplicates_lines(spark, scratch, raw):
    store, _ = _loaded(spark, scratch, raw)
    resent = [("orders-resent.csv", *r[1:]) for r in fx.ORDER_LINES]
    ingest.full_ingest(store, raw, fx.lines(spark, resent))
    fact = _fact(store)
    k = reports.sales_kpis(fact).first()
    assert (k.total_revenue, k.total_orders, k.total_products_sold) == (D("2648.92"), 3, 36)
    assert store.read("products").count() == 6
    assert store.read("order_items").count() == 14


def test_same_file_is_not_loaded_twice(spark, scratch, raw):
    store, _ = _loaded(spark, scratch, raw)
    ingest.load_order_files(store, fx.lines(spark), catalog.clean_catalog(raw))
    assert store.read("order_items").count() == 7


def test_price_change_and_default_price(spark, scratch, raw):
    store, _ = _loaded(spark, scratch, raw)
    f1 = spark.createDataFrame([("g1.json", 0, "P1", "Kettle", "Kitchen", None, "29.99", None, None, None)],
                               fx.FEED_1_SCHEMA)
    f2 = spark.createDataFrame([], fx.FEED_2_SCHEMA)
    raw2 = catalog.raw_feed_union(f1, f2)
    later = dt.datetime(2024, 4, 2)
    new_lines = [("orders-2.csv", 2, later, "O3", "C7", "2024-04-01", "P1", "1"),
                 ("orders-2.csv", 3, later, "O4", "C2", "2024-04-01", "P3", "2")]
    ingest.full_ingest(store, raw2, fx.lines(spark, new_lines))
    p1 = store.read("products").where("product_id = 'P1'").first()
    assert p1.brand is None and p1.price == D("29.99")
    heads = {r.order_id: (r.customer_id, r.order_date) for r in store.read("order_headers").collect()}
    assert heads["O3"] == ("C1", _d("2024-03-02"))
    items = {r.order_item_id: r.unit_price_at_order for r in store.read("order_items").collect()}
    assert items[8] == D("29.99") and items[9] == D("0.00")
    k = reports.sales_kpis(_fact(store)).first()
    assert (k.total_revenue, k.total_orders, k.total_products_sold) == (D("1354.45"), 4, 21)


def test_orphan_rejects_whole_file(spark, scratch, raw):
    store, _ = _loaded(spark, scratch, raw)
    f1 = spark.createDataFrame([("g1.json", 0, "P1", "Kettle", "Kitchen", None, "29.99", None, None, None)],
                               fx.FEED_1_SCHEMA)
    raw2 = catalog.raw_feed_union(f1, spark.createDataFrame([], fx.FEED_2_SCHEMA))
    later = dt.datetime(2024, 4, 3)
    bad = [("orders-3.csv", 2, later, "O5", "C1", "2024-04-02", "P1", "1"),
           ("orders-3.csv", 3, later, "O5", "C1", "2024-04-02", "P9", "1")]
    rep = {r.table_name: r.status for r in ingest.full_ingest(store, raw2, fx.lines(spark, bad)).collect()}
    assert rep == {"products": "ok", "order_headers": "failed", "order_items": "failed"}
    assert store.read("order_headers").count() == 3
    assert store.read("order_items").count() == 7
    assert store.read("products").where("product_id = 'P1'").first().price == D("29.99")


def test_empty_catalog_aborts_everything(spark, scratch):
    store = _empty_store(spark, scratch)
    f1 = spark.createDataFrame([], fx.FEED_1_SCHEMA)
    f2 = spark.createDataFrame([], fx.FEED_2_SCHEMA)
    rep = ingest.full_ingest(store, catalog.raw_feed_union(f1, f2), fx.lines(spark)).collect()
    assert {r.status for r in rep} == {"aborted"}
    assert store.read("order_items").count() == 0 and store.read("products").count() == 0


def test_impossible_date_rejects_file(spark, scratch, raw):
    store = _empty_store(spark, scratch)
    rows = list(fx.ORDER_LINES) + [("orders.csv", 9, fx.LANDED, "O6", "C1", "2024-02-30", "P1", "1")]
    rep = {r.table_name: r.rows_written for r in ingest.full_ingest(store, raw, fx.lines(spark, rows)).collect()}
    assert rep["order_items"] == 0 and rep["order_headers"] == 0
    assert store.read("order_items").count() == 0


def test_restart_between_headers_and_lines(spark, scratch, raw):
    class Stop(Exception):
        pass

    def stop():
        raise Stop()

    price_catalog = catalog.clean_catalog(raw)
    later = dt.datetime(2024, 4, 1)
    more = list(fx.ORDER_LINES) + [("orders-b.csv", 2, later, "O7", "C3", "2024-03-30", "P6", "2"),
                                   ("orders-b.csv", 3, later, "O1", "C8", "2024-03-30", "P2", "1")]
    straight = _empty_store(spark, scratch + "-a")
    ingest.ingest_feed_catalog(straight, raw)
    ingest.load_order_files(straight, fx.lines(spark, more), price_catalog)

    resumed = _empty_store(spark, scratch + "-b")
    ingest.ingest_feed_catalog(resumed, raw)
    with pytest.raises(Stop):
        ingest.load_order_files(resumed, fx.lines(spark, more), price_catalog, max_files=1, after_headers=stop)
    ingest.load_order_files(resumed, fx.lines(spark, more), price_catalog)
    for table in ("order_headers", "order_items"):
        assert sorted(map(tuple, straight.read(table).collect())) == sorted(map(tuple, resumed.read(table).collect()))


def test_file_by_file_equals_one_load(spark, scratch, raw):
    price_catalog = catalog.clean_catalog(raw)
    later = dt.datetime(2024, 4, 1)
    more = list(fx.ORDER_LINES) + [("orders-b.csv", 2, later, "O7", "C3", "2024-03-30", "P6", "2"),
                                   ("orders-c.csv", 2, later + dt.timedelta(days=1), "O8", "C3", "2024-03-31", "P9", "1"),
                                   ("orders-d.csv", 2, later + dt.timedelta(days=2), "O1", "C8", "2024-03-30", "P2", "1")]
    once = _empty_store(spark, scratch + "-a")
    ingest.ingest_feed_catalog(once, raw)
    ingest.load_order_files(once, fx.lines(spark, more), price_catalog)

    stepwise = _empty_store(spark, scratch + "-b")
    ingest.ingest_feed_catalog(stepwise, raw)
    for _ in range(4):
        ingest.load_order_files(stepwise, fx.lines(spark, more), price_catalog, max_files=1)
    assert ingest.load_order_files(stepwise, fx.lines(spark, more), price_catalog).segment is None
    for table in ("order_headers", "order_items"):
        assert sorted(map(tuple, once.read(table).collect())) == sorted(map(tuple, stepwise.read(table).collect()))
    assert ingest.stored_max_item_id(stepwise) == 9
