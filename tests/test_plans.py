"""Physical-plan properties that matter at scale."""

from shopflow import jobs
from shopflow.operators import orders
from shopflow.plans import dashboard
from shopflow.session import scratch_folder

import fixture_data as fx
import helpers


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_no_python_evaluation_in_reports(spark):
    d = helpers.tables_dir("sf0.001")
    for name in ("sales_kpis", "daily_revenue", "top_products", "catalog_clean", "order_csv_typed",
                 "request_kpis", "product_summary"):
        plan = _plan(getattr(jobs, name)(spark, d))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_filters_reach_the_parquet_scan(spark):
    d = helpers.tables_dir("sf0.001")
    fact = dashboard.materialize_fact(jobs.stored_fact(spark, d), scratch_folder(spark, "plan"))
    df = dashboard.filter_materialized(fact, category="Kitchen", start="2023-03-01", end="2023-03-31")
    plan = _plan(df)
    assert "EqualTo(category,Kitchen)" in plan and "GreaterThanOrEqual(order_date,2023-03-01)" in plan
    assert "(order_month#" in plan and "PartitionFilters: [isnotnull(order_month" in plan


def test_scans_read_only_needed_columns(spark):
    d = helpers.tables_dir("sf0.001")
    plan = _plan(jobs.late_order_lines(spark, d))
    assert "ReadSchema: struct<file_name:string,landed_at:timestamp,order_date:string>" in plan


def test_no_sort_based_aggregation_or_nested_loops(spark):
    d = helpers.tables_dir("sf0.001")
    for name in ("header_conflicts", "duplicate_products", "product_summary", "request_top_products",
                 "order_item_id_assign", "price_drift", "foreign_key_audit", "replayed_order_files"):
        plan = _plan(getattr(jobs, name)(spark, d))
        for word in ("SortAggregate", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert word not in plan, (name, word)


def test_product_reports_aggregate_before_the_product_join(spark):
    d = helpers.tables_dir("sf0.001")
    plan = _plan(jobs.product_summary(spark, d))
    # The product table is joined above the per-product aggregation.
    assert plan.index("LeftOuter") < plan.index("HashAggregate")


def test_top_products_of_requests_are_ranked_before_requests_join(spark):
    """No row is made for a request and a product that isn't among its best."""
    plan = _plan(jobs.request_top_products(spark, helpers.tables_dir("sf0.001")))
    assert "FlatMapCoGroupsInArrow" in plan
    assert "request_id" not in plan[plan.index("FlatMapCoGroupsInArrow ("):].split("\n\n")[0]


def test_small_cached_tables_take_few_partitions(spark):
    cached = jobs.catalog_clean(spark, helpers.tables_dir("sf0.001")).persist()
    try:
        cached.count()
        assert cached.rdd.getNumPartitions() == 1
    finally:
        cached.unpersist()


def test_file_verdicts_do_not_sort_the_lines(spark):
    # The broken lines are made up for the test.
    day = fx.LANDED
    lines = fx.lines(spark, [("a.csv", 7, day, None, "C1", "2024-02-27", "P1", "2"), ("a.csv", 5, day, "O1", "C1", "2024-02-27", "P1", "x"),
                             ("b.csv", 2, day, "O1", "C1", "2024-02-27", "P1", "2")])
    verdicts = orders.file_verdicts(orders.typed_lines(lines))
    assert "SortAggregate" not in _plan(verdicts)
    assert sorted((r.file_name, r.status, r.reject_reason, r.reject_line_no) for r in verdicts.collect()) == [
        ("a.csv", "rejected", "bad_quantity", 5), ("b.csv", "loaded", None, None)]


def test_line_scans_are_split_into_small_tasks(spark):
    """Also in a session that someone else has set up with Spark's usual sizes."""
    for name in ("files.maxPartitionBytes", "adaptive.advisoryPartitionSizeInBytes"):
        spark.conf.set(f"spark.sql.{name}", "128m")
    jobs.duplicate_order_lines(spark, helpers.tables_dir("sf0.001"))
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "8m"
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8m"
