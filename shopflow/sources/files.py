"""Readers of the raw files as they land: JSON product feeds and order CSVs.

They produce the same tables the rest of the package works on:

* ``read_json_feed``  -> ``file_name, pos`` + every field as text (like ``feed_primary``);
* ``read_order_csv``  -> ``file_name, line_no, landed_at`` + the five CSV
  fields as text (like ``order_csv_lines``).

Arrival order is captured on the scan. A file scan's partitions are fixed
by the file listing, so ``monotonically_increasing_id`` is the same on every
recomputation; a row's position in its file is its id minus the smallest id
of its split, plus the row count of the earlier splits of the same file
(a small table with one row per split).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.schemas import ORDER_CSV_FIELDS
from shopflow.sources.records import csv_records


def _positions(df: DataFrame) -> DataFrame:
    """Add ``_pos``, the 0-based position of each row within its file."""
    marked = (df.withColumn("_id", F.monotonically_increasing_id())
              .withColumn("_split", F.col("_metadata.file_block_start")))
    splits = (marked.groupBy("file_name", "_split")
              .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (marked.join(splits, ["file_name", "_split"])
            .withColumn("_pos", (F.col("_offset") + F.col("_id") - F.col("_first")).cast("bigint"))
            .drop("_id", "_split", "_first", "_offset"))


def _missing_path(error: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error)


def read_json_feed(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    """Objects of JSON-array feed files, one row each, with every field as text.

    ``fields`` names the keys to keep; absent keys give NULL and other keys
    are dropped. A missing path gives no rows. Each file is one JSON array,
    which Spark reads whole in one task, so large feeds should arrive as
    many files.
    """
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    try:
        df = (spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST")
              .json(path))
        df = df.select("*", F.col("_metadata.file_path").alias("file_name"), "_metadata")
        df.schema  # resolve now, so a missing path is reported here
    except Exception as error:
        if _missing_path(error):
            return spark.createDataFrame([], T.StructType(
                [T.StructField("file_name", T.StringType()), T.StructField("pos", T.LongType())] + schema.fields))
        raise
    return _positions(df).select("file_name", F.col("_pos").alias("pos"), *fields)


def read_order_csv(spark: SparkSession, path: str) -> DataFrame:
    """Data records of headered order CSV files, fields bound by header name.

    Each file's own header decides which position holds which field, so
    files may order their columns differently. Only an empty field is NULL
    (no 'NA'/'null' tokens). Quoted fields may hold commas, doubled quotes and
    line breaks. ``line_no`` is the line of the file where the record starts
    (2 for the first data line; blank lines are skipped but counted) and
    ``landed_at`` the file's modification time.
    """
    try:
        text = spark.read.option("lineSep", "\n").text(path)
        text.schema
    except Exception as error:
        if _missing_path(error):
            return spark.createDataFrame([], "file_name string, line_no bigint, landed_at timestamp, "
                                         + ", ".join(f"{c} string" for c in ORDER_CSV_FIELDS))
        raise
    lines = _positions(text.select("value", F.col("_metadata.file_path").alias("file_name"),
                                   F.col("_metadata.file_modification_time").alias("landed_at"), "_metadata"))
    records = csv_records(lines.withColumnRenamed("_pos", "line"), ORDER_CSV_FIELDS)
    landed = text.select(F.col("_metadata.file_path").alias("file_name"),
                         F.col("_metadata.file_modification_time").alias("landed_at")).distinct()
    return records.join(landed, "file_name").select(
        "file_name", (F.col("line") + 1).alias("line_no"), "landed_at", *ORDER_CSV_FIELDS)


def read_jdbc_table(spark: SparkSession, url: str, table: str, columns: list[str] | None = None,
                    partition_column: str | None = None, lower_bound=None, upper_bound=None,
                    num_partitions: int | None = None, properties: dict | None = None) -> DataFrame:
    """A stored table from a database over JDBC, read in parallel ranges of a
    numeric column when ``partition_column`` and bounds are given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism)))
    df = reader.load()
    return df.select(*columns) if columns else df
