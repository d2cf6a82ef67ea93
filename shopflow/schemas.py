"""Stored table schemas, their rules, and the feed field names."""

from __future__ import annotations

from pyspark.sql import types as T

# The stored catalog: one row per product_id.
PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("rating", T.DecimalType(3, 2)),
    T.StructField("reviews_count", T.IntegerType()),
])

# Stored order headers: one row per order_id.
ORDER_HEADERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
])

# Stored order lines: one row per order_item_id.
ORDER_ITEMS_SCHEMA = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price_at_order", T.DecimalType(10, 2)),
])

STORED_SCHEMAS = {
    "products": PRODUCTS_SCHEMA,
    "order_headers": ORDER_HEADERS_SCHEMA,
    "order_items": ORDER_ITEMS_SCHEMA,
}

# The catalog's canonical product fields, in stored order.
PRODUCT_FIELDS = ["product_id", "name", "category", "brand", "price", "rating", "reviews_count"]
# The six non-key product fields an upsert replaces.
PRODUCT_ATTRIBUTES = PRODUCT_FIELDS[1:]

# Feed 2 (and some API objects) name the product fields differently:
# alias key -> canonical key.
FEED_ALIASES = {
    "item_id": "product_id",
    "product_title": "name",
    "department": "category",
    "manufacturer": "brand",
    "cost": "price",
    "avg_review_score": "rating",
    "num_reviews": "reviews_count",
}
CANONICAL_TO_ALIAS = {canonical: alias for alias, canonical in FEED_ALIASES.items()}

# Maximum text lengths, in characters, of the stored string columns.
MAX_LENGTHS = {
    "products": {"product_id": 50, "name": 255, "category": 100, "brand": 100},
    "order_headers": {"order_id": 50, "customer_id": 50},
    "order_items": {"order_id": 50, "product_id": 50},
}

# Columns that may not be NULL, besides the primary key.
NOT_NULL = {
    "products": ["name"],
    "order_headers": ["customer_id", "order_date"],
    "order_items": ["order_id", "product_id", "quantity"],
}

PRIMARY_KEYS = {
    "products": "product_id",
    "order_headers": "order_id",
    "order_items": "order_item_id",
}

# Fields of a landed order CSV line, as text.
ORDER_CSV_FIELDS = ["order_id", "customer_id", "order_date", "product_id", "quantity"]

# Largest absolute value each stored decimal holds: decimal(10,2) and decimal(3,2).
PRICE_LIMIT = 10 ** 8
RATING_LIMIT = 10
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
