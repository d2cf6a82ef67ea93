"""Each job equals its reference SQL, run in DuckDB over the same tables."""

import pytest

import helpers
from shopflow import jobs
from shopflow import reference_sql as ref

# Job name -> the reference SQL stating its result.
PAIRS = {
    "raw_feed_union": ref.RAW_FEED_UNION,
    "catalog_clean": ref.CATALOG_CLEAN,
    "product_lookup_batch": ref.PRODUCT_LOOKUP_BATCH,
    "incomplete_products": ref.INCOMPLETE_PRODUCTS,
    "duplicate_products": ref.DUPLICATE_PRODUCTS,
    "unparsable_product_values": ref.UNPARSABLE_PRODUCT_VALUES,
    "catalog_upsert_changes": ref.CATALOG_UPSERT_CHANGES,
    "feed_conflicts": ref.FEED_CONFLICTS,
    "lookup_misses": ref.LOOKUP_MISSES,
    "products_upsert": ref.PRODUCTS_UPSERT,
    "api_response_summary": ref.API_RESPONSE_SUMMARY,
    "sales_fact_build": ref.SALES_FACT,
    "fact_filter": ref.FACT_FILTER,
    "report_facets": ref.REPORT_FACETS,
    "date_bounds": ref.DATE_BOUNDS,
    "sales_kpis": ref.SALES_KPIS,
    "daily_revenue": ref.DAILY_REVENUE,
    "daily_orders": ref.DAILY_ORDERS,
    "revenue_by_category": ref.REVENUE_BY_CATEGORY,
    "revenue_by_brand": ref.REVENUE_BY_BRAND,
    "category_share": ref.CATEGORY_SHARE,
    "product_summary": ref.PRODUCT_SUMMARY,
    "top_products": ref.TOP_PRODUCTS,
    "formatted_kpis": ref.FORMATTED_KPIS,
    "kpis_by_category": ref.KPIS_BY_CATEGORY,
    "daily_revenue_by_category": ref.DAILY_REVENUE_BY_CATEGORY,
    "top_products_by_category": ref.TOP_PRODUCTS_BY_CATEGORY,
    "revenue_by_category_brand": ref.REVENUE_BY_CATEGORY_BRAND,
    "price_drift": ref.PRICE_DRIFT,
    "constraint_audit": ref.CONSTRAINT_AUDIT,
    "foreign_key_audit": ref.FOREIGN_KEY_AUDIT,
    "fact_rows_dropped": ref.FACT_ROWS_DROPPED,
    "order_csv_typed": ref.ORDER_CSV_TYPED,
    "order_header_extract": ref.ORDER_HEADER_EXTRACT,
    "line_price_stamp": ref.LINE_PRICE_STAMP,
    "order_item_id_assign": ref.ORDER_ITEM_ID_ASSIGN,
    "duplicate_order_lines": ref.DUPLICATE_ORDER_LINES,
    "late_order_lines": ref.LATE_ORDER_LINES,
    "default_priced_lines": ref.DEFAULT_PRICED_LINES,
    "order_headers_insert_ignore": ref.ORDER_HEADERS_INSERT_IGNORE,
    "request_kpis": ref.REQUEST_KPIS,
    "catalog_feed_ingest": ref.CATALOG_FEED_INGEST,
    "order_batch_violations": ref.ORDER_BATCH_VIOLATIONS,
    "order_file_load": ref.ORDER_FILE_LOAD,
    "order_headers_after_load": ref.ORDER_HEADERS_AFTER_LOAD,
    "order_items_after_load": ref.ORDER_ITEMS_AFTER_LOAD,
    "full_ingest_run": ref.FULL_INGEST_RUN,
    "sales_fact_after_load": ref.SALES_FACT_AFTER_LOAD,
    "sales_kpis_after_load": ref.SALES_KPIS_AFTER_LOAD,
    "daily_revenue_after_load": ref.DAILY_REVENUE_AFTER_LOAD,
    "api_payload_parse": ref.API_PAYLOAD_PARSE,
    "catalog_api_ingest": ref.CATALOG_API_INGEST,
    "catalog_from_all_sources": ref.CATALOG_FROM_ALL_SOURCES,
    "request_daily_revenue": ref.REQUEST_DAILY_REVENUE,
    "request_top_products": ref.REQUEST_TOP_PRODUCTS,
    "formatted_product_summary": ref.FORMATTED_PRODUCT_SUMMARY,
    "header_conflicts": ref.HEADER_CONFLICTS,
    "replayed_order_files": ref.REPLAYED_ORDER_FILES,
    "sales_dashboard": ref.SALES_DASHBOARD,
    "store_reset": ref.STORE_RESET,
    "fact_cache_refresh": ref.SALES_FACT,
    "monthly_revenue": ref.MONTHLY_REVENUE,
    "customer_summary": ref.CUSTOMER_SUMMARY,
    "product_api_service": ref.PRODUCT_API_SERVICE,
    "catalog_quality_summary": ref.CATALOG_QUALITY_SUMMARY,
    "filtered_dashboard": ref.FILTERED_DASHBOARD,
    "catalog_history": ref.CATALOG_HISTORY,
    "price_at_order_date": ref.PRICE_AT_ORDER_DATE,
    "revenue_restatements": ref.REVENUE_RESTATEMENTS,
    "request_facets_by_window": ref.REQUEST_FACETS_BY_WINDOW,
    "products_bought_together": ref.PRODUCTS_BOUGHT_TOGETHER,
    "customer_cohorts": ref.CUSTOMER_COHORTS,
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, name, folder):
    d = helpers.tables_dir(folder)
    diff = helpers.compare(getattr(jobs, name)(spark, d), PAIRS[name], d)
    assert diff is None, diff
