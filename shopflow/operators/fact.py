"""The denormalized sales fact and the dashboard's row filters.

One fact row per stored order line whose order has a header, carrying the
product's current attributes and the order's customer and date. Lines of a
product missing from the catalog stay, with NULL attributes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACT_COLUMNS = [
    "order_item_id", "order_id", "product_id", "quantity", "unit_price_at_order",
    "name", "category", "brand", "price", "rating", "reviews_count",
    "customer_id", "order_date", "item_revenue",
]


def line_revenue(quantity="quantity", unit_price="unit_price_at_order"):
    """quantity x unit price as decimal(21,2); an unpriced line earns 0."""
    price = F.coalesce(F.col(unit_price), F.lit(0).cast("decimal(10,2)"))
    return (F.col(quantity).cast("int") * price).cast("decimal(21,2)")


def sales_fact(items: DataFrame, products: DataFrame, headers: DataFrame) -> DataFrame:
    """Join lines to their order header (inner) and product (left) in one lazy plan.

    The header join drops lines without a header; the product join keeps
    lines of unknown products. Spark broadcasts the product side when its
    size (known from file statistics, or at run time under adaptive
    execution) is under the broadcast threshold, and otherwise sort-merges
    with skewed product keys split across tasks.
    """
    lines = items.select("order_item_id", "order_id", "product_id", "quantity", "unit_price_at_order")
    heads = headers.select("order_id", "customer_id", "order_date")
    prods = products.select("product_id", "name", "category", "brand", "price", "rating", "reviews_count")
    j = lines.join(heads, "order_id", "inner").join(prods, "product_id", "left")
    return j.select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price_at_order",
        "name", "category", "brand",
        F.coalesce(F.col("price"), F.lit(0).cast("decimal(10,2)")).alias("price"),
        F.coalesce(F.col("rating"), F.lit(0).cast("decimal(3,2)")).alias("rating"),
        F.coalesce(F.col("reviews_count"), F.lit(0)).cast("int").alias("reviews_count"),
        "customer_id", "order_date",
        line_revenue().alias("item_revenue"),
    )


def order_lines(items: DataFrame, headers: DataFrame, also: list[str] | None = None) -> DataFrame:
    """Fact rows without product attributes: lines with a header, their order
    date and revenue. Reports keyed by product aggregate these first and
    attach attributes afterwards, so the product join sees one row per
    product instead of one per line. ``also`` names further line columns to keep."""
    lines = items.select("order_item_id", "order_id", "product_id", "quantity", "unit_price_at_order", *(also or []))
    heads = headers.select("order_id", "customer_id", "order_date")
    return lines.join(heads, "order_id", "inner").withColumn("item_revenue", line_revenue())


def with_product_attributes(per_product: DataFrame, products: DataFrame) -> DataFrame:
    """Attach current product attributes to per-product rows, as the fact shows
    them: NULL text for unknown products, 0 for missing price, rating, reviews."""
    prods = products.select("product_id", "name", "category", "brand", "price", "rating", "reviews_count")
    j = per_product.join(prods, "product_id", "left")
    return (j.withColumn("price", F.coalesce(F.col("price"), F.lit(0).cast("decimal(10,2)")))
            .withColumn("rating", F.coalesce(F.col("rating"), F.lit(0).cast("decimal(3,2)")))
            .withColumn("reviews_count", F.coalesce(F.col("reviews_count"), F.lit(0)).cast("int")))


def _as_date(value):
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def filter_fact(fact: DataFrame, category: str | None = None, brand: str | None = None,
                start=None, end=None) -> DataFrame:
    """Rows matching one dashboard filter choice; None means no filter.

    Category and brand match exact text (a NULL value never matches a set
    filter). Both dates are inclusive; a start alone means "from that day
    on". The predicates are plain comparisons, so they reach the Parquet
    scans of a materialized fact.
    """
    out = fact
    if category is not None:
        out = out.where(F.col("category") == F.lit(category))
    if brand is not None:
        out = out.where(F.col("brand") == F.lit(brand))
    start, end = _as_date(start), _as_date(end)
    if start is not None:
        out = out.where(F.col("order_date") >= F.lit(start))
    if end is not None:
        out = out.where(F.col("order_date") <= F.lit(end))
    return out
