"""Reports for every logged dashboard request at once.

A request filters the fact by category, brand (NULL = no filter, exact
text) and an inclusive date range. Running one filtered query per request
would scan the fact once per request; instead the fact is reduced once to
daily slices for the four filter shapes -- (category, brand), (category),
(brand), () -- and each request joins the one slice shape it uses on an
equality key, with the date range as a join condition. The join output is
bounded by the days each request covers, not by fact rows.

Distinct orders stay exact under this reduction: an order has a single
order date, so its distinct count over a range is the sum of its per-day
distinct counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.reports import MONEY, gap_fill_days, top_per_group
from shopflow.operators.toplists import TOP_SCHEMA, best_of_block

FILTER = ["shape", "k_category", "k_brand"]
# Products of one filter choice that are ranked in one task.
PRODUCT_BLOCK = 16_000
_SHAPES = [(True, True), (True, False), (False, True), (False, False)]


def _shape_id(has_category: Column, has_brand: Column) -> Column:
    return has_category.cast("int") * 2 + has_brand.cast("int")


def _expand_shapes(df: DataFrame) -> DataFrame:
    """Each row once per filter shape, with the unused dimensions blanked."""
    variants = [F.struct(F.lit(c * 2 + b).alias("shape"),
                         (F.col("category") if c else F.lit(None).cast("string")).alias("k_category"),
                         (F.col("brand") if b else F.lit(None).cast("string")).alias("k_brand"))
                for c, b in _SHAPES]
    return df.withColumn("_v", F.explode(F.array(*variants))).select("*", "_v.*").drop("_v")


def _requests_side(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id",
        _shape_id(F.col("category").isNotNull(), F.col("brand").isNotNull()).alias("shape"),
        F.col("category").alias("k_category"), F.col("brand").alias("k_brand"),
        "start_date", "end_date")


def _match(slices: DataFrame, req: DataFrame) -> DataFrame:
    """Join requests to the slices of their filter shape within their date range."""
    cond = [slices["shape"] == req["shape"],
            slices["k_category"].eqNullSafe(req["k_category"]),
            slices["k_brand"].eqNullSafe(req["k_brand"]),
            req["start_date"].isNull() | (slices["order_date"] >= req["start_date"]),
            req["end_date"].isNull() | (slices["order_date"] <= req["end_date"])]
    return slices.join(req, cond)


def daily_slices(fact: DataFrame) -> DataFrame:
    """Revenue, units and distinct orders per (shape, category, brand, day).

    An order counts once in each slice: at the first of its rows there. So the
    orders are summed up like revenue, and no task holds the ids of a slice's orders.
    """
    per_order = (fact.groupBy("order_id", "category", "brand", "order_date")
                 .agg(F.sum("item_revenue").alias("rev"), F.sum("quantity").alias("units")))

    def first_of(*keys: str) -> Column:
        return (F.row_number().over(Window.partitionBy("order_id", "order_date", *keys).orderBy("category", "brand")) == 1).cast("int")

    firsts = per_order.select("*", F.array(first_of(), first_of("brand"), first_of("category"), F.lit(1)).alias("firsts"))
    return (_expand_shapes(firsts)
            .groupBy("shape", "k_category", "k_brand", "order_date")
            .agg(F.sum("rev").alias("revenue"), F.sum("units").alias("units"), F.sum(F.get("firsts", "shape")).alias("orders")))


def request_kpis(requests: DataFrame, fact: DataFrame) -> DataFrame:
    """Headline totals for every request; a request matching nothing gets zeros."""
    return kpis_of_slices(requests, daily_slices(fact))


def kpis_of_slices(requests: DataFrame, slices: DataFrame) -> DataFrame:
    """``request_kpis`` from the fact's daily slices."""
    m = _match(slices, _requests_side(requests))
    per = m.groupBy("request_id").agg(F.sum("revenue").alias("r"), F.sum("orders").alias("o"),
                                       F.sum("units").alias("u"))
    return (requests.select("request_id").join(per, "request_id", "left")
            .select("request_id",
                    F.coalesce("r", F.lit(0)).cast(MONEY).alias("total_revenue"),
                    F.coalesce("o", F.lit(0)).cast("bigint").alias("total_orders"),
                    F.coalesce("u", F.lit(0)).cast("bigint").alias("total_products_sold")))


def request_daily_revenue(requests: DataFrame, fact: DataFrame) -> DataFrame:
    """Gap-filled daily revenue per request, over the span of its matching days."""
    req = _requests_side(requests)
    m = _match(daily_slices(fact), req)
    daily = m.groupBy("request_id", "order_date").agg(F.sum("revenue").cast(MONEY).alias("revenue"))
    return gap_fill_days(daily, ["request_id"], {"revenue": (0, MONEY)}).select(
        "request_id", "order_date", "revenue")


def _asked_slices(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows once for each of the given filters that they pass; '' stands for no filter."""
    shaped = _expand_shapes(df).where("(shape < 2 OR k_category IS NOT NULL) AND (shape % 2 = 0 OR k_brand IS NOT NULL)")
    return shaped.fillna("", ["k_category", "k_brand"]).join(keys, FILTER)


def request_top_products(requests: DataFrame, fact: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-revenue products for every request.

    Each choice of filters and dates is answered once, however many requests
    make it; dates outside the fact's days don't count as a difference. The
    products that pass a filter are dealt into blocks, and each block gives its
    k best for every date range (``shopflow.operators.toplists``), so no row is
    made for a request and a product that isn't among them.
    """
    first, last = fact.agg(F.min("order_date"), F.max("order_date")).first()
    asked = (_requests_side(requests).fillna("", ["k_category", "k_brand"])
             .withColumn("start_date", F.greatest("start_date", F.lit(first).cast("date")))
             .withColumn("end_date", F.least("end_date", F.lit(last).cast("date"))).where("start_date <= end_date"))
    choices = asked.select(*FILTER, "start_date", "end_date").distinct()
    blocks = (_asked_slices(fact.select("product_id", "category", "brand").distinct(), choices.select(*FILTER).distinct())
              .groupBy(*FILTER).agg(F.ceil(F.count("*") / PRODUCT_BLOCK).cast("int").alias("blocks")))
    days = fact.groupBy("product_id", "category", "brand", "order_date").agg(
        (F.sum("item_revenue").cast(MONEY) * 100).cast("decimal(38,0)").alias("cents"), F.sum("quantity").cast("bigint").alias("units"))
    sales = _asked_slices(days, blocks).select(
        *FILTER, F.pmod(F.xxhash64("product_id"), "blocks").cast("int").alias("block"), "product_id", "order_date", "cents", "units")
    ranges = choices.join(blocks, FILTER).select(
        *FILTER, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "start_date", "end_date")
    best = sales.groupBy(*FILTER, "block").cogroup(ranges.groupBy(*FILTER, "block")).applyInArrow(best_of_block(k), TOP_SCHEMA)
    best = best.withColumn("total_revenue", (F.col("cents") / 100).cast(MONEY)).withColumnRenamed("units", "total_quantity")
    choice = [*FILTER, "start_date", "end_date"]
    return asked.join(top_per_group(best, choice, k), choice).select(
        "request_id", "rank", "product_id", "total_revenue", "total_quantity")


def next_sale_index(sales: DataFrame, first_day: dt.date | None) -> DataFrame:
    """(facet, value, day, next_sold): the next day on or after each day on which a value was sold.

    ``sales`` holds (facet, value, order_date). The index covers all days from
    ``first_day`` to the last sale of each value, however many lines there are.
    """
    before = F.lag("order_date").over(Window.partitionBy("facet", "value").orderBy("order_date"))
    start = F.coalesce(F.date_add(before, 1), F.lit(first_day))
    return sales.distinct().withColumn("_start", start).select(
        "facet", "value", F.explode(F.sequence("_start", "order_date")).alias("day"), F.col("order_date").alias("next_sold"))


def facets_by_window(requests: DataFrame, sales: DataFrame) -> DataFrame:
    """The facet values sold in each request's date window: one look at the index, on the day the window starts."""
    first_day = sales.agg(F.min("order_date")).first()[0]
    windows = requests.select("request_id", "end_date", F.greatest("start_date", F.lit(first_day)).alias("day"))
    found = windows.join(next_sale_index(sales, first_day), "day")
    return found.where("end_date IS NULL OR next_sold <= end_date").select("request_id", "facet", "value")
