"""Delivered folders of raw files ("drops"), given as one row of file texts each.

A drop holds up to two JSON product feeds and one order CSV:
``drop_id, landed_at, products_source_1, products_source_2, orders`` and
``date_format``, how its sender writes order dates (NULL: ISO).

Stored texts compress well, so one file split holds very many of them. They are
dealt anew by their size before they are read, and each feed is parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.parsing import parse_int, parse_order_date
from shopflow.schemas import ORDER_CSV_FIELDS, PRODUCT_FIELDS
from shopflow.sources.jsontext import products_of_feed
from shopflow.sources.records import csv_records

FEEDS = ["products_source_1", "products_source_2"]


def read_drop_folders(spark: SparkSession, path: str, date_format: str | None = None) -> DataFrame:
    """All folders below a path as drops, one row each.

    A folder may hold ``products_source_1.json``, ``products_source_2.json`` and
    ``orders.csv``. It is known by a hash of its name and landed when its last
    file did. ``date_format`` is how the order dates are written.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        "value", F.col("_metadata.file_modification_time").alias("landed_at"),
        F.regexp_extract("_metadata.file_path", r"([^/]+)/[^/]+$", 1).alias("folder"),
        F.regexp_extract("_metadata.file_name", r"^(.*?)\.(json|csv)$", 1).alias("name"))
    texts = [F.max(F.when(F.col("name") == name, F.col("value"))).alias(name) for name in (*FEEDS, "orders")]
    drops = files.where(F.col("name").isin(*FEEDS, "orders")).groupBy("folder").agg(F.max("landed_at").alias("landed_at"), *texts)
    return drops.select(F.xxhash64("folder").alias("drop_id"), "landed_at", *FEEDS, "orders",
                        F.lit(date_format).cast("string").alias("date_format"))


def drop_records(drops: DataFrame) -> DataFrame:
    """(drop_id, record_no, order_id, ...) of all order CSVs, every field as text."""
    lines = drops.where("orders IS NOT NULL").select("drop_id", "orders").hint("rebalance").select(
        F.col("drop_id").alias("file_name"), F.posexplode(F.split("orders", "\n")).alias("line", "value"))
    return csv_records(lines, ORDER_CSV_FIELDS).withColumnRenamed("file_name", "drop_id").drop("line")


def drop_orders(drops: DataFrame) -> DataFrame:
    """Order lines of all drops, with the order date as its sender's format gives it."""
    formats = drops.select("drop_id", "date_format")
    return drop_records(drops).join(formats, "drop_id").select(
        "drop_id", "record_no", "order_id", "customer_id", F.col("order_date").alias("order_date_text"),
        parse_order_date("order_date", F.col("date_format")).alias("order_date"), "product_id",
        parse_int("quantity").alias("quantity"))


def drop_products(drops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw product rows of all feeds (drop_id, feed_rank, pos, fields), and the drops with a broken feed (drop_id).

    A feed is a JSON array of objects or holds one object per line.
    """
    files = drops.select("drop_id", F.posexplode(F.array(*FEEDS)).alias("feed_rank", "text")).where("text IS NOT NULL").hint("rebalance")
    read = files.select("drop_id", (F.col("feed_rank") + 1).alias("feed_rank"), products_of_feed.asNondeterministic()("text").alias("products"))
    rows = read.select("drop_id", "feed_rank", F.posexplode("products").alias("pos", "p"))
    return (rows.select("drop_id", "feed_rank", "pos", *[F.col(f"p.{f}").alias(f) for f in PRODUCT_FIELDS]),
            read.where("products IS NULL").select("drop_id").distinct())
