"""Cross-report consistency on the given tables, including the odd ones."""

import pytest
from pyspark.sql import functions as F

import helpers
from shopflow import jobs
from shopflow.operators.requests import daily_slices


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_reports_add_up_to_the_headline_totals(spark, folder):
    d = helpers.tables_dir(folder)
    k = jobs.sales_kpis(spark, d).first()
    daily = jobs.daily_revenue(spark, d).agg(F.sum("revenue")).first()[0]
    products = jobs.product_summary(spark, d).agg(F.sum("total_revenue"), F.sum("total_quantity_sold")).first()
    by_cat = jobs.revenue_by_category(spark, d).agg(F.sum("total_revenue")).first()[0] or 0
    fact = jobs.stored_fact(spark, d)
    uncategorized = fact.where(F.col("category").isNull()).agg(F.sum("item_revenue")).first()[0] or 0
    months = jobs.monthly_revenue(spark, d).agg(F.sum("revenue"), F.sum("n_orders")).first()
    assert daily == k.total_revenue
    assert products[0] == k.total_revenue and products[1] == k.total_products_sold
    assert by_cat + uncategorized == k.total_revenue
    assert months[0] == k.total_revenue and months[1] == k.total_orders
    shares = jobs.category_share(spark, d).agg(F.sum("share")).first()[0]
    assert abs(shares - 1.0) < 1e-9


def test_orders_of_a_slice_are_counted_without_keeping_their_ids(spark):
    """Made-up lines: one order with two categories and brands, and another that shares one of each."""
    rows = [("O1", "Toys", "A", 1), ("O1", "Toys", "B", 2), ("O1", "Garden", "A", 3), ("O1", None, None, 4), ("O2", "Toys", "A", 5)]
    fact = spark.createDataFrame(rows, "order_id string, category string, brand string, quantity int").withColumns(
        {"order_date": F.lit("2024-01-05").cast("date"), "item_revenue": F.col("quantity").cast("decimal(21,2)")})
    slices = daily_slices(fact)
    assert "distinct" not in slices._jdf.queryExecution().executedPlan().toString()
    found = {(r.shape, r.k_category, r.k_brand): (int(r.revenue), r.units, r.orders) for r in slices.collect()}
    assert found == {
        (0, None, None): (15, 15, 2),
        (1, None, "A"): (9, 9, 2), (1, None, "B"): (2, 2, 1), (1, None, None): (4, 4, 1),
        (2, "Toys", None): (8, 8, 2), (2, "Garden", None): (3, 3, 1), (2, None, None): (4, 4, 1),
        (3, "Toys", "A"): (6, 6, 2), (3, "Toys", "B"): (2, 2, 1), (3, "Garden", "A"): (3, 3, 1), (3, None, None): (4, 4, 1)}
