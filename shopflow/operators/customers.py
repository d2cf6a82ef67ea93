"""What customers buy together, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.quality import MONEY

# Products of one order that are paired with each other in one task.
PAIR_BLOCK = 500


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Each pair of products that share an order, with the orders of both and of each.

    The products of a large order are split into blocks, and each pair of blocks
    is a join key of its own, so one order with thousands of products is paired
    by many tasks.
    """
    bought = lines.select("order_id", "product_id").distinct()
    sizes = bought.groupBy("order_id").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / PAIR_BLOCK).cast("int")
    dealt = (bought.join(sizes, "order_id").withColumn("blocks", blocks)
             .withColumn("block", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")))
    one = dealt.select("order_id", F.col("block").alias("i"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("j"),
                       F.col("product_id").alias("a"))
    other = dealt.select("order_id", F.explode(F.sequence(F.lit(0), "block")).alias("i"), F.col("block").alias("j"),
                         F.col("product_id").alias("b"))
    pairs = one.join(other, ["order_id", "i", "j"]).where("i < j OR a < b")
    counted = pairs.groupBy(F.least("a", "b").alias("product_a"), F.greatest("a", "b").alias("product_b")).agg(
        F.count("*").alias("n_orders"))
    orders = bought.groupBy("product_id").agg(F.count("*").alias("n"))
    for side in ("a", "b"):
        counted = counted.join(orders.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    return counted.select("product_a", "product_b", "n_orders", "orders_a", "orders_b")


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Customers by the month of their first order: how many order again so many months later, and what they spend.

    Lines are summed per customer and month first, so what follows sees at most
    one row per customer and month.
    """
    month = F.trunc("order_date", "month")
    months = lines.groupBy("customer_id", month.alias("month")).agg(
        F.countDistinct("order_id").alias("n_orders"), F.sum("item_revenue").cast(MONEY).alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    months = months.withColumn("cohort_month", first)
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    cohorts = months.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count("*").alias("n_customers"), F.sum("n_orders").cast("bigint").alias("n_orders"), F.sum("revenue").cast(MONEY).alias("revenue"))
    # Every customer of a cohort ordered in its first month.
    size = F.max("n_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_since", size.alias("cohort_size"), "n_customers", "n_orders", "revenue")
