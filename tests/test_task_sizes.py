"""No task reads or parses much more because the tables have grown."""

import contextlib
import json
import random

from pyspark.sql import functions as F

from shopflow.operators.orders import typed_lines
from shopflow.plans.ingest import valid_api_rows
from shopflow.session import ensure_settings
from shopflow.sources.api import classify_fetches
from shopflow.sources.drops import drop_records


@contextlib.contextmanager
def settings(spark, **conf):
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


SMALL = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


def _fetches(spark, n):
    """Made-up product responses in one partition, with names that do not compress."""
    rng = random.Random(1)
    rows = [(i, 200, json.dumps([{"product_id": f"P{k}", "name": rng.randbytes(500).hex()} for k in range(5)])) for i in range(n)]
    df = spark.createDataFrame(rows, "seq bigint, status int, body string")
    return df.withColumn("fetched_at", F.timestamp_seconds("seq")).coalesce(1)


def test_response_bodies_are_dealt_to_tasks_by_size(spark):
    with settings(spark, **SMALL):
        tasks = classify_fetches(_fetches(spark, 60)).select("seq", "outcome", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.seq for r in tasks) == list(range(60))
    assert {r.outcome for r in tasks} == {"ok"}
    assert len({r.task for r in tasks}) > 2


def test_order_csvs_are_dealt_to_tasks_by_size(spark):
    rng = random.Random(2)  # made-up order ids
    rows = [(i, "order_id\n" + "\n".join(rng.randbytes(20).hex() for _ in range(100))) for i in range(40)]
    drops = spark.createDataFrame(rows, "drop_id bigint, orders string").coalesce(1)
    assert drop_records(drops).count() == 4000
    assert "REBALANCE" in drop_records(drops)._jdf.queryExecution().executedPlan().toString()


def test_bodies_are_parsed_once_to_find_the_valid_runs(spark):
    rows = [(1, 200, '[{"product_id": "A", "name": "a"}, {"product_id": "B", "name": "b"}]'),
            (2, 200, json.dumps([{"product_id": "C", "name": "c"}, {"product_id": "D" * 51, "name": "too long an id"}])),
            (3, 200, '[{"product_id": "A", "name": "new"}]')]
    fetches = spark.createDataFrame(rows, "seq bigint, status int, body string").withColumn("fetched_at", F.timestamp_seconds("seq"))
    valid = valid_api_rows(fetches)
    assert sorted((r.seq, r.product_id, r.name) for r in valid.collect()) == [(1, "A", "a"), (1, "B", "b"), (3, "A", "new")]
    assert valid._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_tables_are_read_in_small_splits(spark, scratch):
    spark.range(2_000_000).select(F.rand(1)).coalesce(1).write.parquet(scratch + "/numbers")
    with settings(spark, **{"spark.sql.files.minPartitionNum": "1"}):
        ensure_settings(spark)
        assert spark.read.parquet(scratch + "/numbers").rdd.getNumPartitions() >= 2


def test_order_lines_are_judged_without_parsing_them_again(spark):
    """Made-up lines, of which the second has no real day and the third no whole number."""
    lines = spark.range(3).select(
        *[F.concat(F.lit("X"), "id").alias(c) for c in ("order_id", "customer_id", "product_id")],
        F.when(F.col("id") == 1, "2024-02-30").otherwise(F.concat(F.lit("2024-01-0"), F.col("id") + 1)).alias("order_date"),
        F.when(F.col("id") == 2, "1.5").otherwise(F.col("id").cast("string")).alias("quantity"))
    typed = typed_lines(lines)
    assert typed._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 2
    assert [r.violation for r in typed.orderBy("order_id").collect()] == [None, "bad_order_date", "bad_quantity"]
