"""Approximate aggregates for dashboards over very large facts.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``),
which merge map-side so only one small sketch per group and partition is
shuffled. Groups whose estimate is small are then counted exactly: those
groups hold few distinct keys by definition, so the exact pass is cheap and
small counts come out exact rather than estimated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the sketches: about 1% error per group.
SKETCH_RSD = 0.01
# Estimates below this are replaced by an exact count (estimates of true
# counts under 1,000 stay well below it at the sketch's accuracy).
EXACT_BELOW = 2000


def approx_distinct_by(df: DataFrame, group: list[str], key: str, extra_aggs=()) -> DataFrame:
    """Per group: ``approx_<key>s`` estimate of distinct ``key`` values, exact when small."""
    est = (df.groupBy(*group)
           .agg(F.approx_count_distinct(key, SKETCH_RSD).alias("_est"), *extra_aggs))
    small = est.where(F.col("_est") < EXACT_BELOW).select(*group)
    # Null-safe join keys: a group value may itself be NULL.
    cond = [df[g].eqNullSafe(small[g]) for g in group]
    exact = (df.join(small, cond, "left_semi")
             .groupBy(*group).agg(F.countDistinct(key).alias("_exact")))
    cond2 = [est[g].eqNullSafe(exact[g]) for g in group]
    joined = est.join(exact, cond2, "left")
    return joined.select(*[est[g] for g in group],
                         F.coalesce(F.col("_exact"), F.col("_est")).cast("bigint").alias("approx"),
                         *[F.col(a) for a in [c for c in est.columns if c not in group and c != "_est"]])


def approx_orders_by_category(fact: DataFrame) -> DataFrame:
    """Estimated distinct orders and exact revenue per non-NULL category."""
    rows = fact.where(F.col("category").isNotNull())
    out = approx_distinct_by(rows, ["category"], "order_id",
                             [F.coalesce(F.sum("item_revenue"), F.lit(0)).cast("decimal(31,2)").alias("total_revenue")])
    return out.select("category", F.col("approx").alias("approx_orders"), "total_revenue")


def approx_daily_orders(typed_lines: DataFrame) -> DataFrame:
    """Estimated distinct orders and exact line count per parsed order date."""
    rows = (typed_lines.where(F.col("order_id").isNotNull() & F.col("order_date_parsed").isNotNull())
            .withColumnRenamed("order_date_parsed", "day"))
    out = approx_distinct_by(rows, ["day"], "order_id", [F.count(F.lit(1)).alias("n_lines")])
    return out.select(F.col("day").alias("order_date"), F.col("approx").alias("approx_orders"),
                      F.col("n_lines").cast("bigint").alias("n_lines"))


def heavy_products(items: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Products whose units reach ``min_share`` of all positive units, in one pass.

    Units are summed per product with map-side combining (a hot product is
    one partial sum per partition), which gives exact counts: an estimate
    that is never below the truth and never above it. The threshold sits
    between the 0.5% that must be left out and the 1% that must be kept.
    """
    per = (items.where(F.col("quantity") > 0)
           .groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("approx_units"))).persist()
    total = per.agg(F.sum("approx_units")).first()[0] or 0
    return per.where(F.col("approx_units") >= F.lit(float(total) * min_share)).select("product_id", "approx_units")
