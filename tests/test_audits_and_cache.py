"""Rule audits on small made-up tables, and the fact cache's time to live."""

from decimal import Decimal as D
import datetime as dt

from shopflow.operators import quality
from shopflow.plans.dashboard import FactCache

PRODUCT = "product_id string, name string, category string, brand string, price decimal(10,2), " \
          "rating decimal(3,2), reviews_count int"
ITEMS = "order_item_id bigint, order_id string, product_id string, quantity int, unit_price_at_order decimal(10,2)"
HEADERS = "order_id string, customer_id string, order_date date"


def test_constraint_audit_counts_each_rule(spark):
    products = spark.createDataFrame([
        ("P1", "A", None, None, None, None, 0),
        ("P1", "B", None, None, None, None, 0),          # duplicate key
        (None, "C", None, None, None, None, 0),          # NULL key
        ("P" * 51, None, "c" * 101, "b" * 101, None, None, 0),   # long id, no name, long texts
        ("P4", "n" * 256, None, None, None, None, 0),    # long name
        ("P5", "é" * 255, None, None, None, None, 0),   # 255 characters is fine
    ], PRODUCT)
    got = {r.constraint_name: r.n_violations for r in quality.constraint_audit(products, "products").collect()}
    # The NULL key and the second P1, each counted once.
    assert got == {"pk_product_id": 2, "nn_name": 1, "len_product_id": 1, "len_name": 1,
                   "len_category": 1, "len_brand": 1}


def test_foreign_keys_and_dropped_fact_rows(spark):
    items = spark.createDataFrame([
        (1, "O1", "P1", 2, D("1.50")), (2, "O9", "P1", 1, D("2.00")), (3, "O9", "P9", 3, None),
        (4, "O1", "P9", 1, D("4.00")), (5, None, "P1", 1, D("1.00"))], ITEMS)
    headers = spark.createDataFrame([("O1", "C1", dt.date(2024, 1, 1))], HEADERS)
    products = spark.createDataFrame([("P1", "A", None, None, None, None, 0)], PRODUCT)
    fk = {(r.constraint_name, r.missing_key): r.n_lines
          for r in quality.foreign_key_audit(items, headers, products).collect()}
    assert fk == {("fk_order", "O9"): 2, ("fk_product", "P9"): 2}
    dropped = {r.reason: (r.n_lines, r.revenue) for r in quality.fact_rows_dropped(items, headers, products).collect()}
    assert dropped == {"no_order_header": (3, D("3.00")), "no_product": (2, D("4.00"))}


def test_fact_cache_rebuilds_only_after_its_time_to_live(spark, scratch):
    builds = []

    def build():
        builds.append(1)
        return spark.createDataFrame([(1, dt.date(2024, 1, 1))], "order_item_id bigint, order_date date")

    cache = FactCache(spark, scratch, build, ttl_seconds=3600)
    assert cache.get(now=1_000_000).count() == 1
    cache.get(now=1_000_000 + 3599)
    assert len(builds) == 1
    cache.get(now=1_000_000 + 3600)
    assert len(builds) == 2
