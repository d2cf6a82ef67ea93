"""Ingest jobs: load the catalog and landed order files into the stored tables.

Every load is computed set-based over all pending inputs and then written
in a fixed order, so each stored table only ever changes by one committed
segment:

* catalog loads validate the cleaned batch first and write nothing when it
  is empty or breaks a stored rule;
* order loads judge every pending file at once (a file with one bad line is
  rejected whole), then append the new headers, then the new lines, then a
  durable record of the files applied. A restart skips recorded files and
  commits a lines segment whose files were recorded but whose marker was
  never written.

The sequential semantics of "one file (or fetch) at a time" are kept
exactly: a file's verdict depends only on its own lines and the catalog;
"first line wins" and "ids continue in load order" are expressed with the
load-order key ``(landed_at, file_name, line_no)``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators import catalog as cat
from shopflow.operators import orders as ords
from shopflow.sources.api import classify_fetches, parse_api_payloads, products_of_fetches
from shopflow.sources.store import TableStore

FILE_REPORT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("lines_in", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("headers_written", T.LongType()),
    T.StructField("lines_written", T.LongType()),
    T.StructField("reject_reason", T.StringType()),
    T.StructField("reject_line_no", T.LongType()),
])

ITEM_IDS_SCHEMA = T.StructType([T.StructField("max_order_item_id", T.LongType())])

FETCH_PROGRESS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("applied", T.BooleanType()),
])

INGEST_REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_in", T.LongType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("status", T.StringType()),
])


def _token() -> str:
    return uuid.uuid4().hex[:16]


@dataclass
class OrderLoad:
    """One order load: its per-file report and the segment its rows went to
    (None when there was nothing to load)."""
    report: DataFrame
    segment: str | None


@dataclass
class CatalogLoad:
    """Outcome of one catalog batch: 'loaded', 'empty' or 'invalid'."""
    status: str
    rows_in_batch: int
    rows_written: int


def check_catalog_batch(wide: DataFrame) -> tuple[int, int]:
    """(rows, rows breaking a stored rule) of a wide cleaned catalog, in one pass."""
    row = wide.agg(F.count(F.lit(1)).alias("n"),
                   F.sum((cat.catalog_violations(wide) > 0).cast("int")).alias("bad")).first()
    return int(row["n"]), int(row["bad"] or 0)


def load_catalog_batch(store: TableStore, wide: DataFrame, segment: str) -> CatalogLoad:
    """Validate a cleaned catalog batch and upsert it into stored products.

    Nothing is written when the batch is empty or any row breaks a rule.
    The caller may cache ``wide``; it is read twice (check, then write).
    """
    n, bad = check_catalog_batch(wide)
    if n == 0:
        return CatalogLoad("empty", 0, 0)
    if bad:
        return CatalogLoad("invalid", n, 0)
    batch = cat.narrow_catalog(wide)
    store.write("products", cat.upsert_products(store.read("products"), batch), "overwrite", segment)
    return CatalogLoad("loaded", n, n)


def ingest_feed_catalog(store: TableStore, raw_feeds: DataFrame) -> CatalogLoad:
    """Clean both raw feeds as one batch and upsert it into stored products."""
    wide = cat.clean_catalog_wide(raw_feeds).persist()
    try:
        return load_catalog_batch(store, wide, f"feeds-{_token()}")
    finally:
        wide.unpersist()


def valid_api_rows(responses: DataFrame) -> DataFrame:
    """The cleaned products of every fetch that would be applied, with seq and fetched_at."""
    runs = cat.clean_catalog_wide(parse_api_payloads(responses), keys=["seq", "product_id"], order=["seq", "pos"])
    # Counted beside the rows rather than joined to them: a join would parse every body twice.
    worst = F.max(cat.catalog_violations(runs)).over(Window.partitionBy("seq"))
    return cat.narrow_catalog(runs.withColumn("_worst", worst).where("_worst = 0"), ["seq", "fetched_at"])


def valid_feed_catalog(raw_feeds: DataFrame) -> DataFrame | None:
    """The cleaned feed catalog, or None if the ingest would refuse it."""
    wide = cat.clean_catalog_wide(raw_feeds)
    rows, bad = check_catalog_batch(wide)
    return cat.narrow_catalog(wide) if rows and not bad else None


def ingest_api_fetches(store: TableStore, responses: DataFrame) -> DataFrame:
    """Apply every pending landed API fetch, in seq order, to stored products.

    A fetch is one run: failed, non-array, empty or rule-breaking runs write
    nothing; a valid run replaces all six attributes of each of its products
    and makes one version of the table. Validity depends only on the run
    itself, so all runs are judged and written in one job and then committed
    one by one. Applied fetches are recorded, so a restart never reapplies
    one. Returns all progress rows.
    """
    done = store.progress("api_fetches", FETCH_PROGRESS_SCHEMA).select("seq")
    fetches = classify_fetches(responses.join(done, "seq", "left_anti")).drop("body").persist()
    try:
        runs = cat.clean_catalog_wide(products_of_fetches(fetches), keys=["seq", "product_id"], order=["seq", "pos"]).persist()
        valid = (runs.groupBy("seq").agg(F.max(cat.catalog_violations(runs)).alias("worst")).where("worst = 0")
                 .select("seq", F.lit(True).alias("applied")))
        progress = (fetches.join(valid, "seq", "left")
                    .select("seq", "outcome", F.coalesce("applied", F.lit(False)).alias("applied"))).persist()
        rows = cat.narrow_catalog(runs.join(progress.where("applied"), "seq", "left_semi"), ["seq"])
        token = _token()
        store.upsert_runs("products", rows, "seq", f"api-{token}")
        store.record_progress("api_fetches", progress, token)
        for df in (runs, progress):
            df.unpersist()
        return store.progress("api_fetches", FETCH_PROGRESS_SCHEMA)
    finally:
        fetches.unpersist()


def _recover_half_written(store: TableStore) -> None:
    """Commit lines segments whose files were recorded as applied but whose
    commit marker was never written (the job stopped in between)."""
    for batch in store.progress_batches("order_files"):
        segment = f"load-{batch}"
        if store.exists("order_items", segment, "_SUCCESS") and not store.is_committed("order_items", segment):
            store.commit("order_items", "append", segment)


def stored_max_item_id(store: TableStore) -> int:
    """The largest stored line id, without scanning the lines when possible.

    Each load records the largest id of its lines segment (or the id it
    started after, when it wrote none), so every record is at least the
    maximum of the lines stored before it. When every load segment of the
    current table has a record, the answer is the largest record; otherwise
    (the first load, or lines written some other way) the id column of the
    stored lines is scanned once.
    """
    live = store.live_segments("order_items")
    loads = [seg[len("load-"):] for seg in live if seg.startswith("load-")]
    recorded = set(store.progress_batches("order_item_ids"))
    if loads and all(b in recorded for b in loads):
        ids = store.progress_rows("order_item_ids", loads, ITEM_IDS_SCHEMA)
        return int(ids.agg(F.max("max_order_item_id")).first()[0] or 0)
    return int(store.read("order_items").agg(F.max("order_item_id")).first()[0] or 0)


def load_order_files(store: TableStore, lines: DataFrame, price_catalog: DataFrame,
                     max_files: int | None = None, after_headers=None) -> OrderLoad:
    """Load pending landed order files into stored headers and lines.

    ``lines`` are the landed CSV lines (file_name, line_no, landed_at and the
    five text fields). ``price_catalog`` is this run's cleaned catalog; the
    products that make a line valid are the stored products. Each file is
    all-or-nothing. ``max_files`` bounds one run to the first pending files
    in landing order; ``after_headers`` is called between the two table
    writes. Returns the per-file report of this run and the segment name
    under which its headers and lines were stored.
    """
    _recover_half_written(store)
    token = _token()
    done = store.progress("order_files", FILE_REPORT_SCHEMA).select("file_name")
    pending = lines.join(done, "file_name", "left_anti")
    if max_files is not None:
        first = (pending.select("file_name", "landed_at").distinct()
                 .orderBy("landed_at", "file_name").limit(max_files))
        pending = pending.join(first.select("file_name"), "file_name", "left_semi")

    judged = ords.judge_lines(pending, store.read("products")).persist()
    try:
        return append_lines(store, judged, lambda lines: ords.price_stamp(lines, price_catalog), token, after_headers)
    finally:
        judged.unpersist()


def append_lines(store: TableStore, judged: DataFrame, priced: Callable[[DataFrame], DataFrame], token: str,
                 after_headers=None) -> OrderLoad:
    """Append the lines of all files without a violation, and the new headers they bring.

    ``priced`` adds the price that accepted lines are stored at. Segments are
    named by ``token``: a repeated call after a stop goes on with what is
    missing. Stored lines keep their file and landing time as further columns.
    """
    verdicts = ords.file_verdicts(judged).persist()
    try:
        if verdicts.limit(1).count() == 0:
            return OrderLoad(store.spark.createDataFrame([], FILE_REPORT_SCHEMA), None)
        loaded = verdicts.where(F.col("status") == "loaded")
        accepted = judged.join(loaded.select("file_name"), "file_name", "left_semi")
        segment = f"load-{token}"

        firsts = ords.first_headers(accepted)
        # Only stored headers within the batch's id range can match. Order ids
        # rise over time, so this range filter reaches the Parquet scan and
        # skips the row groups of older headers.
        lo, hi = accepted.agg(F.min("order_id"), F.max("order_id")).first()
        stored_ids = store.read("order_headers").select("order_id")
        if lo is not None:
            stored_ids = stored_ids.where(F.col("order_id").between(F.lit(lo), F.lit(hi)))
        new_headers = (firsts.join(stored_ids, "order_id", "left_anti")
                       .select("order_id", "customer_id", F.col("order_date_parsed").alias("order_date"), "file_name"))
        # Sorted by id, so the segment's own statistics stay narrow for later loads.
        store.write("order_headers", new_headers.sortWithinPartitions("order_id"), "append", segment, also=("file_name",))
        if after_headers is not None:
            after_headers()

        if not store.is_committed("order_items", segment):
            start = stored_max_item_id(store)
            items = ords.dense_line_ids(priced(accepted), int(start), "order_item_id", files=loaded).select(
                "order_item_id", "order_id", "product_id",
                F.col("quantity_parsed").alias("quantity"), "unit_price_at_order", "file_name", "landed_at")
            store.write("order_items", items, "append", segment, commit=False, also=("file_name", "landed_at"))
            # Ids have no gaps, so the count of accepted lines gives the largest.
            n_items = loaded.agg(F.sum("lines_in")).first()[0] or 0
            store.record_progress("order_item_ids", store.spark.createDataFrame(
                [(int(start) + int(n_items),)], ITEM_IDS_SCHEMA), token)

        headers_per_file = (store.read_segments("order_headers", [segment], also="file_name string")
                            .groupBy("file_name").agg(F.count(F.lit(1)).alias("headers_written")))
        report = (verdicts.join(headers_per_file, "file_name", "left")
                  .select("file_name", "landed_at", F.col("lines_in").cast("bigint"), "status",
                          F.coalesce("headers_written", F.lit(0)).cast("bigint").alias("headers_written"),
                          F.when(F.col("status") == "loaded", F.col("lines_in")).otherwise(0)
                          .cast("bigint").alias("lines_written"), "reject_reason", "reject_line_no"))
        store.record_progress("order_files", report, token)
        store.commit("order_items", "append", segment)
    finally:
        verdicts.unpersist()
    return OrderLoad(store.progress_batch("order_files", token, FILE_REPORT_SCHEMA), segment)


def full_ingest(store: TableStore, raw_feeds: DataFrame, lines: DataFrame) -> DataFrame:
    """One complete ingest: the feed catalog first, then every landed order file.

    An empty cleaned catalog aborts everything. Products are committed
    before any order table and stay even if every order file is rejected.
    Returns one report row per stored table.
    """
    spark = store.spark
    wide = cat.clean_catalog_wide(raw_feeds).persist()
    counts = lines.agg(F.count(F.lit(1)).alias("lines"),
                       F.countDistinct(F.struct("order_id", "customer_id", "order_date")).alias("headers")).first()
    rows_in = {
        "products": raw_feeds.count(),
        "order_headers": int(counts["headers"]),
        "order_items": int(counts["lines"]),
    }
    product_load = load_catalog_batch(store, wide, f"feeds-{_token()}")
    if product_load.status == "empty":
        wide.unpersist()
        rows = [(t, rows_in[t], 0, "aborted") for t in ("products", "order_headers", "order_items")]
        return spark.createDataFrame(rows, INGEST_REPORT_SCHEMA)
    price_catalog = cat.narrow_catalog(wide)
    report = load_order_files(store, lines, price_catalog).report
    totals = report.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum((F.col("status") == "rejected").cast("int")).alias("rejected"),
        F.sum("headers_written").alias("headers"),
        F.sum("lines_written").alias("lines")).first()
    wide.unpersist()
    files, rejected = int(totals["files"]), int(totals["rejected"] or 0)
    order_status = "ok" if rejected == 0 else ("failed" if rejected == files else "partial")
    rows = [
        ("products", rows_in["products"], product_load.rows_written,
         "ok" if product_load.status == "loaded" else "failed"),
        ("order_headers", rows_in["order_headers"], int(totals["headers"] or 0), order_status),
        ("order_items", rows_in["order_items"], int(totals["lines"] or 0), order_status),
    ]
    return spark.createDataFrame(rows, INGEST_REPORT_SCHEMA)
