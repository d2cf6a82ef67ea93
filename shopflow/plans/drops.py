"""Ingest delivered folders of raw files into a lasting store.

Each drop is one run: its product feeds update the catalog, then its orders are
judged against the catalog as it stands after that drop and stored at the
drop's own prices. A drop with a broken feed, no products or an unreadable order
date writes nothing.

All pending drops are judged in one pass. What a drop's orders are judged
against depends only on the drops before it: a product is known from the first
run that wrote it. The judged rows are staged in the store before any table
changes, so an ingest that is stopped goes on from there and ends the same.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators import catalog as cat
from shopflow.operators import orders as ords
from shopflow.plans.ingest import append_lines
from shopflow.schemas import PRODUCTS_SCHEMA
from shopflow.sources.drops import drop_products, drop_records
from shopflow.sources.store import TableStore


def _schema(**columns: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


_RUN = {"drop_id": T.LongType(), "landed_at": T.TimestampType(), "run": T.LongType(), "file_name": T.StringType()}
# What each staged drop held, and why it may write nothing.
PLAN_SCHEMA = _schema(**_RUN, failure=T.StringType(), products_read=T.LongType(), catalog_rows=T.LongType(),
                      catalog_valid=T.BooleanType(), lines_read=T.LongType())
STAGED_PRODUCTS = T.StructType(PRODUCTS_SCHEMA.fields + [T.StructField("run", T.LongType())])
STAGED_LINES = _schema(
    file_name=T.StringType(), landed_at=T.TimestampType(), line_no=T.LongType(), order_id=T.StringType(), customer_id=T.StringType(),
    product_id=T.StringType(), order_date_parsed=T.DateType(), quantity_parsed=T.IntegerType(), violation=T.StringType(),
    unit_price_at_order=T.DecimalType(10, 2))
# The record of each drop: what was read and written, and why something was not.
DROP_REPORT = _schema(
    drop_id=T.LongType(), landed_at=T.TimestampType(), status=T.StringType(), products_read=T.LongType(), products_written=T.LongType(),
    lines_read=T.LongType(), headers_written=T.LongType(), lines_written=T.LongType(), reason=T.StringType(), reason_record_no=T.LongType())


def _numbered(store: TableStore, drops: DataFrame) -> DataFrame:
    """Pending drops with their run number, by landing time, then id."""
    done = store.progress("drops", DROP_REPORT)
    last = done.count()
    waiting = drops.select("drop_id", "landed_at").join(done.select("drop_id"), "drop_id", "left_anti")
    order = Window.orderBy("landed_at", "drop_id")
    return waiting.withColumn("run", F.row_number().over(order).cast("bigint") + last).withColumn(
        "file_name", F.format_string("drop-%019d", "run"))


def _stage(store: TableStore, drops: DataFrame, batch: str) -> bool:
    """Read and judge all pending drops, and keep the outcome in the store; whether there are any."""
    runs = _numbered(store, drops).persist()
    if not runs.count():
        return False
    pending = drops.join(runs.select("drop_id"), "drop_id", "left_semi")
    raw, broken = drop_products(pending)
    raw = raw.persist()
    wide = cat.clean_catalog_wide(raw, keys=["drop_id", "product_id"], order=["feed_rank", "pos"]).persist()
    formats = drops.select("drop_id", "date_format").join(runs, "drop_id")
    typed = ords.typed_lines(drop_records(pending).join(formats, "drop_id").withColumnRenamed("record_no", "line_no")).persist()

    catalogs = wide.groupBy("drop_id").agg(F.count("*").alias("catalog_rows"), F.max(cat.catalog_violations(wide)).alias("worst"))
    undated = F.col("order_date").isNotNull() & F.col("order_date_parsed").isNull()
    lines = typed.groupBy("drop_id").agg(F.count("*").alias("lines_read"), F.max(undated).alias("undated"))
    read = raw.groupBy("drop_id").agg(F.count("*").alias("products_read"))
    plan = runs.join(broken.withColumn("broken", F.lit(True)), "drop_id", "left")
    for part in (read, catalogs, lines):
        plan = plan.join(part, "drop_id", "left")
    failure = (F.when(F.col("broken"), "broken_feed").when(F.col("catalog_rows").isNull(), "empty_catalog")
               .when(F.col("undated"), "unreadable_order_date"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("products_read", "catalog_rows", "lines_read")]
    plan = plan.withColumn("failure", failure).withColumn("catalog_valid", F.coalesce(F.col("worst") == 0, F.lit(False)))
    plan = plan.select("drop_id", "landed_at", "run", "file_name", "failure", counts[0], counts[1], "catalog_valid", counts[2]).persist()

    open_runs = plan.where("failure IS NULL").select("drop_id", "run", "catalog_valid")
    priced = cat.narrow_catalog(wide, ["drop_id"]).join(open_runs, "drop_id").persist()
    written = priced.where("catalog_valid")
    store.record_progress("drops_products", written.select(*[f.name for f in STAGED_PRODUCTS]), batch)

    # A product is known to every drop from the run that first wrote it; run 0 stands for the store.
    known = (written.select("product_id", "run").unionByName(store.read("products").select("product_id", F.lit(0).cast("bigint").alias("run")))
             .groupBy("product_id").agg(F.min("run").alias("known_from")))
    own = priced.select("drop_id", "product_id", F.col("price").alias("own_price"), F.lit(True).alias("offered"))
    judged = typed.join(open_runs.select("drop_id"), "drop_id", "left_semi").join(known, "product_id", "left").join(
        own, ["drop_id", "product_id"], "left")
    unknown = F.when(F.col("known_from").isNull() | (F.col("known_from") > F.col("run")), "unknown_product")
    price = F.when(F.col("offered"), F.col("own_price")).otherwise(F.lit(0).cast("decimal(10,2)"))
    judged = judged.withColumn("violation", F.coalesce("violation", unknown)).withColumn("unit_price_at_order", price)
    store.record_progress("drops_lines", judged.select(*[f.name for f in STAGED_LINES]), batch)
    store.record_progress("drops_plan", plan, batch)  # last: now the batch is complete
    for df in (runs, raw, wide, typed, plan, priced):
        df.unpersist()
    return True


def _apply(store: TableStore, batch: str, after_products=None, after_headers=None) -> None:
    """Write a staged batch: products, then headers and lines, then the record of its drops."""
    plan = store.progress_batch("drops_plan", batch, PLAN_SCHEMA)
    store.upsert_runs("products", store.progress_batch("drops_products", batch, STAGED_PRODUCTS), "run", f"drops-{batch}")
    if after_products is not None:
        after_products()
    judged = store.progress_batch("drops_lines", batch, STAGED_LINES)
    files = append_lines(store, judged, lambda lines: lines, batch, after_headers).report.drop("landed_at")
    stored = F.col("failure").isNull() & F.col("catalog_valid")
    status = (F.when(F.col("failure").isNotNull(), "failed").when(~stored & (F.coalesce("status", F.lit("")) != "loaded"), "rejected")
              .when(~stored | (F.col("status") == "rejected"), "partial").otherwise("loaded"))
    reason = F.coalesce("failure", F.when(~stored, "catalog_breaks_rule"), "reject_reason")
    none = F.lit(0).cast("bigint")
    report = plan.join(files, "file_name", "left").select(
        "drop_id", "landed_at", status.alias("status"), "products_read",
        F.when(stored, F.col("catalog_rows")).otherwise(none).alias("products_written"), "lines_read",
        F.coalesce("headers_written", none).alias("headers_written"), F.coalesce("lines_written", none).alias("lines_written"),
        reason.alias("reason"), F.col("reject_line_no").alias("reason_record_no"))
    store.record_progress("drops", report, batch)


def ingest_drops(store: TableStore, drops: DataFrame, after_products=None, after_headers=None) -> DataFrame:
    """Apply every drop that the store has not seen, by landing time and id; returns the record of all drops.

    ``drops`` is a table as described in ``shopflow.sources.drops``. The two
    hooks are called between the writes of the stored tables.
    """
    finished = set(store.progress_batches("drops"))
    for batch in store.progress_batches("drops_plan"):
        if batch not in finished:
            _apply(store, batch)
    batch = uuid.uuid4().hex[:16]
    if _stage(store, drops, batch):
        _apply(store, batch, after_products, after_headers)
    return store.progress("drops", DROP_REPORT)


def ingested_lines(store: TableStore) -> DataFrame:
    """The order lines that drops have added, each with its drop and its order's stored header."""
    plans = store.progress("drops_plan", PLAN_SCHEMA).select("file_name", "drop_id")
    lines = store.read("order_items", also="file_name string").join(plans, "file_name")
    return lines.join(store.read("order_headers"), "order_id").select(
        "order_item_id", "drop_id", "order_id", "customer_id", "order_date", "product_id", "quantity", "unit_price_at_order")
