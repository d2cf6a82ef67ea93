"""The sales dashboard: a materialized fact, its refresh cache, and the
reports for one filter choice.

The joined fact is built once and written as Parquet partitioned by order
month, so every report reads it instead of re-joining the stored tables,
and a date filter prunes whole month folders as well as row groups.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators import fact as fact_ops
from shopflow.operators import reports
from shopflow.schemas import STORED_SCHEMAS

MONTH = "order_month"
_TYPES = {f.name: f.dataType for fields in STORED_SCHEMAS.values() for f in fields} | {"item_revenue": T.DecimalType(21, 2)}
FACT_SCHEMA = T.StructType([T.StructField(c, _TYPES[c]) for c in fact_ops.FACT_COLUMNS])


def materialize_fact(fact: DataFrame, path: str) -> DataFrame:
    """Write the fact partitioned by order month and return it read back.

    Rows are clustered by month before the write so each task writes few
    month folders; the rebalance hint lets adaptive execution split a heavy
    month across several tasks instead of one.
    """
    dated = fact.withColumn(MONTH, F.date_format("order_date", "yyyy-MM"))
    dated.hint("rebalance", MONTH).write.mode("overwrite").partitionBy(MONTH).parquet(path)
    return fact.sparkSession.read.schema(dated.schema).parquet(path)  # an empty fact leaves no file to take it from


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """A materialized fact, keeping the month column for partition pruning."""
    schema = T.StructType(FACT_SCHEMA.fields + [T.StructField(MONTH, T.StringType())])
    return spark.read.schema(schema).parquet(path)


def filter_materialized(fact: DataFrame, category=None, brand=None, start=None, end=None) -> DataFrame:
    """``filter_fact`` on a materialized fact, adding month predicates that
    prune partition folders (Spark does not derive them from the date)."""
    out = fact_ops.filter_fact(fact, category, brand, start, end)
    if MONTH in fact.columns:
        if start is not None:
            out = out.where(F.col(MONTH) >= F.lit(str(start)[:7]))
        if end is not None:
            out = out.where(F.col(MONTH) <= F.lit(str(end)[:7]))
    return out


def fact_columns(fact: DataFrame) -> DataFrame:
    """The fact's own columns, in order (drops the partition column)."""
    return fact.select(*fact_ops.FACT_COLUMNS)


class FactCache:
    """Serve the materialized fact, rebuilding it at most once per ``ttl_seconds``.

    Each build is written to ``<root>/built-<epoch seconds>``; a request
    uses the newest build younger than the time-to-live, otherwise it builds
    a new one. Folder names carry the build time, so several processes can
    share one cache folder on a shared file system.
    """

    def __init__(self, spark: SparkSession, root: str, build, ttl_seconds: int = 3600):
        self.spark = spark
        self.root = root.rstrip("/")
        self.build = build
        self.ttl = ttl_seconds
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.builds = 0

    def _newest(self) -> tuple[int, str] | None:
        p = self._Path(self.root)
        if not self._fs.exists(p):
            return None
        found = []
        for status in self._fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("built-") and self._fs.exists(self._Path(f"{self.root}/{name}/_SUCCESS")):
                found.append((int(name[len("built-"):]), f"{self.root}/{name}"))
        return max(found) if found else None

    def get(self, now: float | None = None) -> DataFrame:
        """The cached fact, rebuilt first when the newest build has expired."""
        now = int(time.time() if now is None else now)
        newest = self._newest()
        if newest is not None and now - newest[0] < self.ttl:
            return read_fact(self.spark, newest[1])
        self.builds += 1
        return materialize_fact(self.build(), f"{self.root}/built-{now}")


def sales_report(fact: DataFrame, category=None, brand=None, start=None, end=None) -> dict:
    """Every table behind the dashboard for one filter choice.

    Facets and date bounds describe the unfiltered fact; everything else
    uses the filtered rows.
    """
    filtered = fact_columns(filter_materialized(fact, category, brand, start, end))
    unfiltered = fact_columns(fact)
    return {
        "facets": reports.report_facets(unfiltered),
        "bounds": reports.date_bounds(unfiltered),
        "kpis": reports.sales_kpis(filtered),
        "daily": reports.daily_revenue(filtered),
        "categories": reports.category_share(filtered),
        "top": reports.top_products(filtered, 10),
        "products": reports.product_summary(filtered),
    }


def _plain_share(c) -> F.Column:
    """A share rounded to six places as plain text without trailing zeros ('0.28952', '1')."""
    text = F.round(c, 6).cast("decimal(20,6)").cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")


def stack_report(parts: dict) -> DataFrame:
    """The report tables stacked as (section, item, metric, value) text rows."""
    def rows(df: DataFrame, section: str, item, metrics: dict) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(section).alias("section"), item.alias("item"), F.lit(m).alias("metric"),
                     v.cast("string").alias("value")) for m, v in metrics.items()
        ])).alias("r")).select("r.*")

    empty = F.lit("")
    pieces = [
        rows(parts["facets"], "facet", F.col("facet"), {"value": F.col("value")}),
        rows(parts["bounds"], "bounds", empty, {"min_date": F.col("min_date"), "max_date": F.col("max_date")}),
        rows(parts["kpis"], "kpi", empty, {"total_revenue": F.col("total_revenue"),
                                           "total_orders": F.col("total_orders"),
                                           "total_products_sold": F.col("total_products_sold")}),
        rows(parts["daily"], "daily", F.col("order_date").cast("string"), {"revenue": F.col("revenue")}),
        rows(parts["categories"], "category", F.col("category"),
             {"total_revenue": F.col("total_revenue"), "share": _plain_share(F.col("share"))}),
        rows(parts["top"], "top", F.col("product_id"), {"total_revenue": F.col("total_revenue"),
                                                        "total_quantity": F.col("total_quantity")}),
        rows(parts["products"], "product", F.col("product_id"),
             {"total_quantity_sold": F.col("total_quantity_sold"), "total_revenue": F.col("total_revenue"),
              "number_of_orders": F.col("number_of_orders")}),
    ]
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out
