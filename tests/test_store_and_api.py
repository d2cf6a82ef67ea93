"""The table store, the API response parser, upserts and the product service.

API bodies and product rows below are made up for the tests.
"""

import datetime as dt
import json
import os
import tracemalloc
from decimal import Decimal as D

import pyarrow as pa
from pyspark.sql import functions as F

import fixture_data as fx
from shopflow.operators import catalog
from shopflow.plans import ingest
from shopflow.plans.service import ProductService
from shopflow.sources.api import parse_api_payloads, response_summary
from shopflow.sources.jsontext import products_of_array
from shopflow.sources.store import TableStore

PRODUCT = "product_id string, name string, category string, brand string, price decimal(10,2), " \
          "rating decimal(3,2), reviews_count int"


def test_uncommitted_segment_is_invisible(spark, scratch):
    store = TableStore(spark, scratch)
    store.reset()
    rows = spark.createDataFrame([("P1", "A", None, None, D("1.00"), None, 0)], PRODUCT)
    store.write("products", rows, "append", "pending", commit=False)
    assert store.read("products").count() == 0
    store.commit("products", "append", "pending")
    assert store.read("products").count() == 1
    store.reset()
    assert store.read("products").count() == 0
    assert [f.name for f in store.read("order_items").schema.fields] == \
        ["order_item_id", "order_id", "product_id", "quantity", "unit_price_at_order"]


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    stored = spark.createDataFrame([("P1", "Old", "Kitchen", "Aster", D("5.00"), D("4.00"), 3),
                                    ("P2", "Keep", None, None, None, None, 0)], PRODUCT)
    batch = spark.createDataFrame([("P1", "New", None, None, D("6.00"), None, 0),
                                   ("p1", "Lower", None, None, None, None, 0)], PRODUCT)
    once = catalog.upsert_products(stored, batch)
    twice = catalog.upsert_products(once, batch)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    got = {r.product_id: tuple(r)[1:] for r in once.collect()}
    assert got == {"P1": ("New", None, None, D("6.00"), None, 0), "P2": ("Keep", None, None, None, None, 0),
                   "p1": ("Lower", None, None, None, None, 0)}
    changes = {r.product_id: (r.action, r.changed_columns) for r in catalog.upsert_changes(stored, batch).collect()}
    assert changes == {"P1": ("updated", ["name", "category", "brand", "price", "rating", "reviews_count"]),
                       "P2": ("kept", []), "p1": ("inserted", [])}


RESPONSES = [
    (1, dt.datetime(2024, 1, 1), 200, json.dumps([
        {"product_id": "A1", "name": "Lamp", "price": 12.5, "rating": 4.0, "reviews_count": 3, "tags": ["x"]},
        {"item_id": "A2", "product_title": "Mug", "cost": "n/a"},
        {"item_id": "A3", "product_id": None, "name": "Both keys", "price": 12345678.5},
    ])),
    (2, dt.datetime(2024, 1, 2), 503, "<html><body>Service Unavailable</body></html>"),
    (3, dt.datetime(2024, 1, 3), None, None),
    (4, dt.datetime(2024, 1, 4), 200, json.dumps({"message": "not an array"})),
    (5, dt.datetime(2024, 1, 5), 200, "[]"),
    (6, dt.datetime(2024, 1, 6), 200, json.dumps([{"product_id": "A1", "name": "Lamp v2", "rating": 12}])),
    (7, dt.datetime(2024, 1, 7), 200, json.dumps([{"product_id": "A1", "name": "Lamp v3", "price": "9.99"},
                                                 {"name": "no id"}])),
]
RESPONSE_SCHEMA = "seq bigint, fetched_at timestamp, status int, body string"


def test_api_payloads_and_outcomes(spark):
    responses = spark.createDataFrame(RESPONSES, RESPONSE_SCHEMA)
    rows = {(r.seq, r.pos): (r.product_id, r.name, r.price, r.rating, r.reviews_count)
            for r in parse_api_payloads(responses).collect()}
    assert rows[(1, 0)] == ("A1", "Lamp", "12.5", "4.0", "3")
    assert rows[(1, 1)] == ("A2", "Mug", "n/a", None, None)
    assert rows[(1, 2)] == ("A3", "Both keys", "12345678.5", None, None)
    assert set(s for s, _ in rows) == {1, 6, 7}
    summary = {r.outcome: (r.n_fetches, r.n_objects) for r in response_summary(responses).collect()}
    assert summary == {"ok": (4, 6), "http_error": (1, 0), "connection_failed": (1, 0), "not_an_array": (1, 0)}


def test_api_runs_apply_in_order_and_skip_invalid(spark, scratch):
    store = TableStore(spark, scratch)
    store.reset()
    responses = spark.createDataFrame(RESPONSES, RESPONSE_SCHEMA)
    ingest.ingest_api_fetches(store, responses.where(F.col("seq") <= 3))
    ingest.ingest_api_fetches(store, responses)   # seq 1-3 are recorded and skipped
    got = {r.product_id: (r.name, r.price) for r in store.read("products").collect()}
    # Run 6 breaks the rating rule and writes nothing; run 7 replaces A1.
    assert got == {"A1": ("Lamp v3", D("9.99")), "A2": ("Mug", None), "A3": ("Both keys", D("12345678.50"))}
    applied = {r.seq: r.applied for r in store.progress("api_fetches", ingest.FETCH_PROGRESS_SCHEMA).collect()}
    assert applied == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False, 7: True}


def test_product_service(spark):
    f1, f2 = fx.feeds(spark)
    service = ProductService(catalog.raw_feed_union(f1, f2))
    assert service.list_all().count() == 9
    assert [r.name for r in service.get("P1").collect()] == ["Kettle"]
    assert service.get("p1").count() == 0
    req = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), "P3"), (2, dt.datetime(2024, 1, 1), " P3")],
                                "request_id bigint, requested_at timestamp, product_id string")
    got = {r.request_id: (r.status, r.name) for r in service.answer(req).collect()}
    assert got == {1: (200, None), 2: (404, None)}


def test_each_valid_api_run_is_a_version(spark, scratch):
    responses = spark.createDataFrame(RESPONSES, RESPONSE_SCHEMA)
    store = TableStore(spark, scratch)
    store.reset()
    before = len(store.versions("products"))
    ingest.ingest_api_fetches(store, responses)
    versions = store.versions("products")[before:]
    assert len(versions) == 2  # runs 1 and 7
    names = [{r.product_id: r.name for r in store.read("products", v).collect()} for v in versions]
    assert names == [{"A1": "Lamp", "A2": "Mug", "A3": "Both keys"}, {"A1": "Lamp v3", "A2": "Mug", "A3": "Both keys"}]
    seqs = sorted(r.seq for r in store.progress("api_fetches", ingest.FETCH_PROGRESS_SCHEMA).collect())
    assert seqs == [1, 2, 3, 4, 5, 6, 7]


def test_upserts_are_merged_into_whole_tables(spark, scratch, monkeypatch):
    monkeypatch.setattr("shopflow.sources.store.COMPACT_AFTER", 2)
    store = TableStore(spark, scratch)
    store.reset()
    for k in range(5):
        rows = spark.createDataFrame([(f"P{k}", "new", D(k), 1), ("P0", f"round {k}", D(k), 1), ("P0", "later", D(k), 2)],
                                     "product_id string, name string, price decimal(10,2), run int")
        full = rows.selectExpr("product_id", "name", "'c' category", "'b' brand", "price", "cast(null as decimal(3,2)) rating",
                               "0 reviews_count", "run").where("product_id <> 'P0' OR name <> 'new'")
        store.upsert_runs("products", full, "run", f"k{k}")
        store.upsert_runs("products", full, "run", f"k{k}")  # again: nothing more to do
    got = {r.product_id: (r.name, r.price) for r in store.read("products").collect()}
    assert got == {"P0": ("later", D(4)), **{f"P{k}": ("new", D(k)) for k in range(1, 5)}}
    assert sum("@" in s for s in store.committed_segments("products")) == 10
    assert any(s.startswith("whole-") for s in store.live_segments("products"))


def test_api_values_keep_their_text(spark):
    body = """ [{"product_id": "12E3", "name": "{\\"a\\": 1}", "price": 1e-20, "rating": 4.0, "reviews_count": 1e3},
        "{\\"product_id\\": \\"X\\", \\"name\\": \\"text\\"}", 5, null,
        {"item_id": 4, "price": 1234567890123456789.1250, "name": true, "brand": [1.50, "x"], "category": "\\ud83d"},
        {"price": 1e999999999, "rating": -2.50e1, "reviews_count": -0.0}] """
    rows = [(1, None, 200, body), (2, None, 200, '[{"name": "x"}] trailing'), (3, None, 200, "[NaN]"), (4, None, 200, "[" * 100_000),
            (5, None, 200, '{"a": []}'), (6, None, 404, "[]")]
    responses = spark.createDataFrame(rows, RESPONSE_SCHEMA)
    got = [tuple(r)[3:] for r in parse_api_payloads(responses).orderBy("seq", "pos").collect()]
    nothing = (None,) * 7
    assert got[:5] == [("12E3", '{"a": 1}', None, None, "0.00000000000000000001", "4.0", "1000"), nothing, nothing, nothing,
                       ("4", "true", "?", '[1.5,"x"]', "1234567890123456789.125", None, None)]
    assert got[5][4:] == ("9" * 1000, "-25.0", "-0.0") and len(got) == 6
    assert {r.outcome: r.n_fetches for r in response_summary(responses).collect()} == {"ok": 1, "not_an_array": 4, "http_error": 1}


def test_many_runs_are_committed_with_one_marker(spark, scratch):
    store = TableStore(spark, scratch)
    store.reset()
    before, markers = len(store.versions("products")), len(os.listdir(f"{scratch}/_log/products"))
    rows = spark.range(1, 41).selectExpr("'P' product_id", "concat('run ', id) name", "'c' category", "'b' brand", "cast(1 as decimal(10,2)) price",
                                         "cast(null as decimal(3,2)) rating", "0 reviews_count", "id run")
    store.upsert_runs("products", rows, "run", "many")
    versions = store.versions("products")[before:]
    assert len(versions) == 40 and len([f for f in os.listdir(f"{scratch}/_log/products") if not f.startswith(".")]) <= markers + 1
    assert [store.read("products", v).first().name for v in (versions[0], versions[6], versions[-1])] == ["run 1", "run 7", "run 40"]
    assert [r.name for r in TableStore(spark, scratch).read("products").collect()] == ["run 40"]


def test_one_response_at_a_time_is_held_as_python_objects():
    body = json.dumps([{"item_id": f"made up {i}", "product_title": f"thing {i}"} for i in range(300)])

    def peak(n):
        texts = pa.array([body] * n)
        tracemalloc.start()
        try:
            assert len(products_of_array.func(texts)) == n
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    peak(1)
    assert peak(100) < 5 * peak(1)
