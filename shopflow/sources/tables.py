"""Readers of the input tables in a folder of Parquet files.

A tables folder holds one ``<name>.parquet`` per table: the raw feeds, the
landed API responses and order CSV lines, the request logs, and the stored
``products``, ``order_headers`` and ``order_items`` as they stand before a
run. Readers select columns by name so the scans read only what they need.
Those of catalog and order tables also apply the settings that their jobs expect.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.catalog import conform_raw, harmonize_feed, raw_feed_union
from shopflow.schemas import STORED_SCHEMAS
from shopflow.session import ensure_settings


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table conformed to its fixed schema (column order and types)."""
    ensure_settings(spark)
    df = read_table(spark, tables_dir, name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STORED_SCHEMAS[name].fields])


def read_raw_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both raw product feeds as one text table in arrival order."""
    ensure_settings(spark)
    return raw_feed_union(read_table(spark, tables_dir, "feed_primary"),
                          read_table(spark, tables_dir, "feed_secondary"))


def read_feed(spark: SparkSession, tables_dir: str, which: int) -> DataFrame:
    """One raw feed, harmonized to canonical names, with its feed rank."""
    name = "feed_primary" if which == 1 else "feed_secondary"
    return conform_raw(harmonize_feed(read_table(spark, tables_dir, name)), feed_rank=which)


def read_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed order CSV lines with their file, line number and landing time."""
    ensure_settings(spark)
    return read_table(spark, tables_dir, "order_csv_lines").select(
        "file_name", F.col("line_no").cast("bigint").alias("line_no"), "landed_at",
        "order_id", "customer_id", "order_date", "product_id", "quantity")
