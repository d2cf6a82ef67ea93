"""One function per named query, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``
(see ``shopflow.sources.tables``). Each function reads what it needs, runs
the operators and returns a lazy DataFrame; nothing is collected here.
Jobs that write (the loaders) work in a fresh store folder under the
session's checkpoint root, so the input tables are never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import approx, catalog, customers, fact as fact_ops, history, orders, quality, reports, requests
from shopflow.plans import dashboard, ingest
from shopflow.plans.drops import ingest_drops, ingested_lines
from shopflow.plans.service import ProductService
from shopflow.session import ensure_settings, scratch_folder
from shopflow.sources import api, drops, tables
from shopflow.sources.store import TableStore


# ---------------------------------------------------------------- catalog

def raw_feed_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both raw feeds, feed 2 renamed to canonical names, every row kept."""
    return tables.read_raw_feeds(spark, tables_dir)


def catalog_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per product, feed 1 winning over feed 2."""
    return catalog.clean_catalog(tables.read_raw_feeds(spark, tables_dir))


def product_lookup_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged lookup answered with the first raw record of that exact id."""
    requests = tables.read_table(spark, tables_dir, "lookup_requests")
    return catalog.lookup_products(requests, tables.read_raw_feeds(spark, tables_dir))


def lookup_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged lookups that find no product, grouped by the requested text."""
    requests = tables.read_table(spark, tables_dir, "lookup_requests")
    return catalog.lookup_misses(requests, tables.read_raw_feeds(spark, tables_dir))


def api_payload_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw product rows from every successful landed API response."""
    parsed = api.parse_api_payloads(tables.read_table(spark, tables_dir, "api_responses"))
    return parsed.drop("fetched_at")


def api_response_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed API fetches counted by outcome."""
    return api.response_summary(tables.read_table(spark, tables_dir, "api_responses"))


def incomplete_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed rows dropped for lacking a product id or a name."""
    return catalog.incomplete_products(tables.read_raw_feeds(spark, tables_dir))


def duplicate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids with several complete raw rows: kept row and drop counts."""
    return catalog.duplicate_products(tables.read_raw_feeds(spark, tables_dir))


def unparsable_product_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw numeric feed values that cleaning turns into NULL or zero."""
    return catalog.unparsable_values(tables.read_raw_feeds(spark, tables_dir))


def catalog_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: raw, incomplete and complete rows, distinct products, unparsable values, products won."""
    return catalog.catalog_quality_summary(tables.read_raw_feeds(spark, tables_dir))


def feed_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products offered by both feeds, with their disagreeing cleaned values."""
    return catalog.feed_conflicts(tables.read_feed(spark, tables_dir, 1),
                                  tables.read_feed(spark, tables_dir, 2))


def products_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored products after upserting the cleaned feed catalog (no validation)."""
    batch = catalog.clean_catalog(tables.read_raw_feeds(spark, tables_dir))
    return catalog.upsert_products(tables.read_stored(spark, tables_dir, "products"), batch)


def catalog_upsert_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What upserting the cleaned feed catalog does to each product."""
    batch = catalog.clean_catalog(tables.read_raw_feeds(spark, tables_dir))
    return catalog.upsert_changes(tables.read_stored(spark, tables_dir, "products"), batch)


# ---------------------------------------------------------------- sales fact and reports

def stored_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales fact over the stored tables of a tables folder (lazy)."""
    return fact_ops.sales_fact(tables.read_stored(spark, tables_dir, "order_items"),
                               tables.read_stored(spark, tables_dir, "products"),
                               tables.read_stored(spark, tables_dir, "order_headers"))


def stored_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with a header, their date and revenue, without product attributes."""
    return fact_ops.order_lines(tables.read_stored(spark, tables_dir, "order_items"),
                                tables.read_stored(spark, tables_dir, "order_headers"))


def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_stored(spark, tables_dir, "products")


def fact_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows for one example filter: Kitchen, any brand, March to August 2023."""
    return fact_ops.filter_fact(stored_fact(spark, tables_dir), category="Kitchen", brand=None,
                                start="2023-03-01", end="2023-08-31")


def report_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category and brand choices of the dashboard: distinct values of the unfiltered fact, ranked in code-point order."""
    sold = stored_lines(spark, tables_dir).select("product_id").distinct()
    return reports.report_facets(_products(spark, tables_dir).join(sold, "product_id", "left_semi"))


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last order date of the unfiltered fact (the dashboard's default range)."""
    return reports.date_bounds(stored_lines(spark, tables_dir))


def sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline totals: revenue, distinct orders and units over the whole fact."""
    return reports.sales_kpis(stored_lines(spark, tables_dir))


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per day from the first to the last sale, 0.00 on days without sales."""
    return reports.daily_revenue(stored_lines(spark, tables_dir))


def daily_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders, lines and units per day, zeros on days without sales."""
    return reports.daily_orders(stored_lines(spark, tables_dir))


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per category, largest first; lines without a category are left out."""
    return reports.revenue_by_from_lines(stored_lines(spark, tables_dir), _products(spark, tables_dir),
                                         "category")


def revenue_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and units per brand, largest first; lines without a brand are left out."""
    return reports.revenue_by_from_lines(stored_lines(spark, tables_dir), _products(spark, tables_dir),
                                         "brand", with_quantity=True).select(
        "brand", "total_revenue", "total_quantity", "rank")


def category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of the revenue of all categorized lines."""
    return reports.category_share_from_lines(stored_lines(spark, tables_dir), _products(spark, tables_dir))


def product_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sold product: current attributes, units, revenue and distinct orders."""
    return reports.product_summary_from_lines(stored_lines(spark, tables_dir), _products(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the most revenue (ties by product id)."""
    return reports.top_products_from_lines(stored_lines(spark, tables_dir), _products(spark, tables_dir), 10)


def formatted_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline totals as display text ('$1,324.46', '1,234')."""
    return reports.formatted_kpis(stored_lines(spark, tables_dir))


def formatted_product_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product summary with money and ratings as display text."""
    return reports.format_product_summary(
        reports.product_summary_from_lines(stored_lines(spark, tables_dir), _products(spark, tables_dir)))


def kpis_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline totals under each category filter, all categories at once."""
    return reports.kpis_by_category(stored_fact(spark, tables_dir))


def daily_revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-filled daily revenue per category, each over its own span of days."""
    return reports.daily_revenue_by_category(stored_fact(spark, tables_dir))


def top_products_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-revenue products within each category."""
    return reports.top_products_by_category(stored_fact(spark, tables_dir), 10)


def revenue_by_category_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units and distinct orders per (category, brand) pair."""
    return reports.revenue_by_category_brand(stored_fact(spark, tables_dir))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-filled revenue, orders and units per order month."""
    return reports.monthly_revenue(stored_lines(spark, tables_dir))


def customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, lines, units, revenue and first/last order date per customer."""
    return reports.customer_summary(stored_lines(spark, tables_dir))


def price_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored product: how the prices its lines were stored at compare with its current price."""
    return reports.price_drift(tables.read_stored(spark, tables_dir, "order_items"),
                               tables.read_stored(spark, tables_dir, "products"))


# ---------------------------------------------------------------- landed order lines

def order_csv_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed order lines with typed date and quantity and their first broken rule."""
    typed = orders.typed_lines(tables.read_order_lines(spark, tables_dir))
    return typed.select("file_name", "line_no", "order_id", "customer_id", "product_id",
                        "order_date_parsed", "quantity_parsed", "violation")


def _catalog_after_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored products after the feed catalog's validated upsert (lazy: no write)."""
    wide = catalog.clean_catalog_wide(tables.read_raw_feeds(spark, tables_dir))
    stored = tables.read_stored(spark, tables_dir, "products")
    n, bad = ingest.check_catalog_batch(wide)
    if n == 0 or bad:
        return stored
    return catalog.upsert_products(stored, catalog.narrow_catalog(wide))


def order_batch_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file, the lines that would make the loader reject it, by rule."""
    return orders.batch_violations(tables.read_order_lines(spark, tables_dir),
                                   _catalog_after_feed_ingest(spark, tables_dir))


def order_header_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct order headers each landed file proposes."""
    return orders.header_extract(tables.read_order_lines(spark, tables_dir)).select(
        "file_name", "order_id", "customer_id", "order_date", "first_line_no", "n_lines")


def header_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose landed lines disagree on customer or date, with the winning values."""
    return orders.header_conflicts(tables.read_order_lines(spark, tables_dir),
                                   tables.read_stored(spark, tables_dir, "order_headers"))


def line_price_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line with the price it would be stored at from this run's catalog."""
    lines = tables.read_order_lines(spark, tables_dir).where("product_id IS NOT NULL")
    price_catalog = catalog.clean_catalog(tables.read_raw_feeds(spark, tables_dir))
    return orders.price_stamp(lines, price_catalog).select(
        "file_name", "line_no", "product_id", "in_catalog", "unit_price_at_order")


def order_item_id_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense line ids for all landed lines in load order, after the stored maximum."""
    start = tables.read_stored(spark, tables_dir, "order_items").agg({"order_item_id": "max"}).first()[0] or 0
    lines = tables.read_order_lines(spark, tables_dir).select(*orders.LOAD_ORDER)
    return orders.dense_line_ids(lines, int(start), "order_item_id").select(
        "file_name", "line_no", "order_item_id")


def replayed_order_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files whose content repeats an earlier file."""
    return orders.replayed_files(tables.read_order_lines(spark, tables_dir))


def duplicate_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated lines within one landed file."""
    return orders.duplicate_lines(tables.read_order_lines(spark, tables_dir))


def late_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines counted by days between order date and landing."""
    return orders.late_lines(tables.read_order_lines(spark, tables_dir))


def default_priced_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored products missing from this run's catalog, whose lines get 0.00."""
    return orders.default_priced_lines(tables.read_order_lines(spark, tables_dir),
                                       tables.read_stored(spark, tables_dir, "products"),
                                       catalog.clean_catalog(tables.read_raw_feeds(spark, tables_dir)))


def order_headers_insert_ignore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New headers the landed lines would add if every file were accepted."""
    return orders.insert_ignore_headers(tables.read_order_lines(spark, tables_dir),
                                        tables.read_stored(spark, tables_dir, "order_headers"))


# ---------------------------------------------------------------- loaders (write to a fresh store)

def open_store(spark: SparkSession, tables_dir: str) -> TableStore:
    """A new store under the checkpoint root whose first version of each stored
    table is the tables folder's file (linked, not copied)."""
    ensure_settings(spark)
    store = TableStore(spark, scratch_folder(spark, "store"))
    store.link_initial({name: tables.table_path(tables_dir, name)
                        for name in ("products", "order_headers", "order_items")})
    return store


def store_reset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty the three stored tables with their fixed schemas; list their columns."""
    store = open_store(spark, tables_dir)
    store.reset()
    store.reset()
    rows = []
    for name in ("products", "order_headers", "order_items"):
        df = store.read(name)
        if df.limit(1).count():
            raise RuntimeError(f"{name} is not empty after a reset")
        for pos, field in enumerate(df.schema.fields, start=1):
            rows.append((name, pos, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def catalog_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored products after loading both raw feeds as one validated catalog batch."""
    store = open_store(spark, tables_dir)
    ingest.ingest_feed_catalog(store, tables.read_raw_feeds(spark, tables_dir))
    return store.read("products")


def catalog_api_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored products after applying every landed API fetch in seq order."""
    store = open_store(spark, tables_dir)
    ingest.ingest_api_fetches(store, tables.read_table(spark, tables_dir, "api_responses"))
    return store.read("products")


def catalog_from_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored products after the feed ingest followed by every landed API fetch."""
    store = open_store(spark, tables_dir)
    ingest.ingest_feed_catalog(store, tables.read_raw_feeds(spark, tables_dir))
    ingest.ingest_api_fetches(store, tables.read_table(spark, tables_dir, "api_responses"))
    return store.read("products")


def _loaded_store(spark: SparkSession, tables_dir: str) -> tuple[TableStore, DataFrame]:
    """A store after the feed ingest and the load of every landed order file."""
    store = open_store(spark, tables_dir)
    raw = tables.read_raw_feeds(spark, tables_dir)
    ingest.ingest_feed_catalog(store, raw)
    load = ingest.load_order_files(store, tables.read_order_lines(spark, tables_dir),
                                   catalog.clean_catalog(raw))
    return store, load.report


def order_file_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines read, verdict, headers and lines written."""
    return _loaded_store(spark, tables_dir)[1].drop("reject_reason", "reject_line_no")


def order_headers_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored order headers after every landed file is loaded."""
    return _loaded_store(spark, tables_dir)[0].read("order_headers")


def order_items_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored order lines after every accepted landed file is appended."""
    return _loaded_store(spark, tables_dir)[0].read("order_items")


def full_ingest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One complete ingest, reported per stored table."""
    store = open_store(spark, tables_dir)
    return ingest.full_ingest(store, tables.read_raw_feeds(spark, tables_dir),
                              tables.read_order_lines(spark, tables_dir))


def _ingested_store(spark: SparkSession, tables_dir: str) -> TableStore:
    store = open_store(spark, tables_dir)
    ingest.full_ingest(store, tables.read_raw_feeds(spark, tables_dir),
                       tables.read_order_lines(spark, tables_dir))
    return store


def _ingested_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _ingested_store(spark, tables_dir)
    return fact_ops.sales_fact(store.read("order_items"), store.read("products"),
                               store.read("order_headers"))


def _ingested_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _ingested_store(spark, tables_dir)
    return fact_ops.order_lines(store.read("order_items"), store.read("order_headers"))


def sales_kpis_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline totals over the stored tables after a full ingest."""
    return reports.sales_kpis(_ingested_lines(spark, tables_dir))


def daily_revenue_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-filled daily revenue over the stored tables after a full ingest."""
    return reports.daily_revenue(_ingested_lines(spark, tables_dir))


def drop_orders_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines read from the raw CSV files of all delivered folders."""
    return drops.drop_orders(tables.read_table(spark, tables_dir, "drops"))


def drop_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines added by ingesting every delivered folder of raw files, one run per folder."""
    store = open_store(spark, tables_dir)
    ingest_drops(store, tables.read_table(spark, tables_dir, "drops"))
    return ingested_lines(store)


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each order day's revenue changed as later files landed, after a full ingest."""
    store = _ingested_store(spark, tables_dir)
    landed = store.read("order_items", also="landed_at timestamp")
    return history.revenue_restatements(fact_ops.order_lines(landed, store.read("order_headers"), also=["landed_at"]))


def _catalog_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.catalog_writes(_products(spark, tables_dir), ingest.valid_feed_catalog(tables.read_raw_feeds(spark, tables_dir)),
                                  ingest.valid_api_rows(tables.read_table(spark, tables_dir, "api_responses")))


def catalog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each product over the stored catalog, the feeds and all API runs, with the run that set it."""
    return history.catalog_history(_catalog_writes(spark, tables_dir))


def price_at_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed order line with its product's catalog price at the end of the order date."""
    return history.price_at_order_date(tables.read_order_lines(spark, tables_dir), _catalog_writes(spark, tables_dir))


# ---------------------------------------------------------------- audits

def constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the stored schema's rules in the three stored tables."""
    parts = [quality.constraint_audit(tables.read_stored(spark, tables_dir, t), t)
             for t in ("products", "order_headers", "order_items")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def foreign_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored order lines whose order or product does not exist."""
    return quality.foreign_key_audit(tables.read_stored(spark, tables_dir, "order_items"),
                                     tables.read_stored(spark, tables_dir, "order_headers"),
                                     tables.read_stored(spark, tables_dir, "products"))


def fact_rows_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lines the sales fact leaves out or keeps without product data."""
    return quality.fact_rows_dropped(tables.read_stored(spark, tables_dir, "order_items"),
                                     tables.read_stored(spark, tables_dir, "order_headers"),
                                     tables.read_stored(spark, tables_dir, "products"))


# ---------------------------------------------------------------- approximate aggregates

def approx_orders_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct orders (exact when small) and exact revenue per category."""
    return approx.approx_orders_by_category(stored_fact(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-selling products by units from one pass over the stored lines."""
    return approx.heavy_products(tables.read_stored(spark, tables_dir, "order_items"))


def approx_daily_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct orders per order date across the landed lines."""
    return approx.approx_daily_orders(orders.typed_lines(tables.read_order_lines(spark, tables_dir)))


# ---------------------------------------------------------------- per-request reports

def request_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline totals for every logged dashboard request."""
    return requests.request_kpis(tables.read_table(spark, tables_dir, "report_requests"),
                                 stored_fact(spark, tables_dir))


def request_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-filled daily revenue for every logged dashboard request."""
    return requests.request_daily_revenue(tables.read_table(spark, tables_dir, "report_requests"),
                                          stored_fact(spark, tables_dir))


def request_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-revenue products for every logged dashboard request."""
    return requests.request_top_products(tables.read_table(spark, tables_dir, "report_requests"),
                                         stored_fact(spark, tables_dir))


# ---------------------------------------------------------------- dashboard and service

def sales_fact_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales fact over the stored tables, materialized by order month."""
    path = scratch_folder(spark, "sales-fact")
    return dashboard.fact_columns(dashboard.materialize_fact(stored_fact(spark, tables_dir), path))


def sales_fact_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales fact rebuilt after a full ingest, materialized by order month."""
    path = scratch_folder(spark, "sales-fact")
    return dashboard.fact_columns(dashboard.materialize_fact(_ingested_fact(spark, tables_dir), path))


def sales_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every figure of the unfiltered dashboard, stacked into one long table."""
    fact = dashboard.materialize_fact(stored_fact(spark, tables_dir), scratch_folder(spark, "sales-fact"))
    return dashboard.stack_report(dashboard.sales_report(fact))


def fact_cache_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact as the dashboard's hourly cache serves it: built on the first
    request, then served from the cached copy while it is under an hour old."""
    cache = dashboard.FactCache(spark, scratch_folder(spark, "fact-cache"),
                                lambda: stored_fact(spark, tables_dir), ttl_seconds=3600)
    cache.get()
    served = cache.get()
    if cache.builds != 1:
        raise RuntimeError("the cache rebuilt a fresh fact")
    return dashboard.fact_columns(served)


def product_api_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product service's answers to every logged lookup (200 with the record, or 404)."""
    service = ProductService(tables.read_raw_feeds(spark, tables_dir))
    return service.answer(tables.read_table(spark, tables_dir, "lookup_requests"))


def filtered_dashboard(spark: SparkSession, tables_dir: str, category: str | None = "Kitchen", brand: str | None = None,
                       start: str | None = "2023-03-01", end: str | None = "2023-08-31") -> DataFrame:
    """Every figure of the dashboard for a choice of category, brand and dates (None: no filter)."""
    fact = dashboard.materialize_fact(stored_fact(spark, tables_dir), scratch_folder(spark, "sales-fact"))
    return dashboard.stack_report(dashboard.sales_report(fact, category, brand, start, end))


def request_facets_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The categories and brands sold in the date window of every logged dashboard request."""
    days = stored_lines(spark, tables_dir).select("product_id", "order_date").distinct()
    sales = days.join(_products(spark, tables_dir), "product_id").select(
        "order_date", F.explode(F.create_map(F.lit("category"), "category", F.lit("brand"), "brand")).alias("facet", "value"))
    return requests.facets_by_window(tables.read_table(spark, tables_dir, "report_requests"), sales.where("value IS NOT NULL").distinct())


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that share orders, with the number of orders of both and of each."""
    return customers.products_bought_together(stored_lines(spark, tables_dir))


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by first order month: who comes back how many months later, and what they spend."""
    return customers.customer_cohorts(stored_lines(spark, tables_dir))
