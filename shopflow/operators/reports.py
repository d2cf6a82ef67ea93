"""The sales dashboard's reports, each a DataFrame over the sales fact.

All aggregations are plain ``groupBy`` / ``agg`` calls, so Spark combines
them map-side before the shuffle; windows only ever run over aggregated
rows (days, categories, products), never over fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.formatting import count_text, money_text, rating_text
from shopflow.operators.fact import with_product_attributes

MONEY = "decimal(31,2)"


def _money_sum(c: str = "item_revenue") -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def _units_sum(c: str = "quantity") -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def report_facets(fact: DataFrame) -> DataFrame:
    """Distinct non-NULL categories and brands of the unfiltered fact, ranked in
    code-point order within each facet."""
    values = fact.select("category", "brand").distinct().select(F.explode(F.array(
        F.struct(F.lit("category").alias("facet"), F.col("category").alias("value")),
        F.struct(F.lit("brand").alias("facet"), F.col("brand").alias("value")),
    )).alias("f")).select("f.facet", "f.value")
    distinct = values.where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("facet").orderBy("value")
    return distinct.withColumn("rank", F.row_number().over(w).cast("int"))


def date_bounds(fact: DataFrame) -> DataFrame:
    """First and last order date; both NULL for an empty fact."""
    return fact.agg(F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date"))


def sales_kpis(fact: DataFrame) -> DataFrame:
    """Revenue, distinct orders and units; zeros for an empty fact."""
    return fact.agg(
        _money_sum().alias("total_revenue"),
        F.countDistinct("order_id").cast("bigint").alias("total_orders"),
        _units_sum().alias("total_products_sold"),
    )


def gap_fill_days(daily: DataFrame, keys: list[str], fills: dict, date: str = "order_date", unit: str = "DAY") -> DataFrame:
    """Add a zero row for every missing day between each key's first and last day.

    ``daily`` holds one row per (keys, date) and is read once: each row also
    yields the days up to the next one. ``unit`` may be another step, such as
    MONTH for rows per month.
    """
    step = F.expr(f"INTERVAL 1 {unit}")
    later = F.lead(date).over(Window.partitionBy(*keys).orderBy(date))
    last = F.coalesce((later - step).cast("date"), F.col(date))
    out = (daily.where(F.col(date).isNotNull()).withColumn("_last", last)
           .withColumn("_day", F.explode(F.sequence(date, "_last", step))))
    for name, (zero, dtype) in fills.items():
        own = F.when(F.col("_day") == F.col(date), F.col(name))
        out = out.withColumn(name, F.coalesce(own, F.lit(zero)).cast(dtype))
    return out.withColumn(date, F.col("_day")).drop("_day", "_last")


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per day from the first to the last sale, 0.00 on days without sales."""
    daily = fact.groupBy("order_date").agg(_money_sum().alias("revenue"))
    return gap_fill_days(daily, [], {"revenue": (0, MONEY)}).select("order_date", "revenue")


def daily_orders(fact: DataFrame) -> DataFrame:
    """Distinct orders, lines and units per day, zeros on days without rows."""
    daily = fact.groupBy("order_date").agg(
        F.countDistinct("order_id").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
        _units_sum().alias("units"))
    fills = {"n_orders": (0, "bigint"), "n_lines": (0, "bigint"), "units": (0, "bigint")}
    return gap_fill_days(daily, [], fills).select("order_date", "n_orders", "n_lines", "units")


def revenue_by(fact: DataFrame, dim: str = "category", with_quantity: bool = False) -> DataFrame:
    """Revenue per non-NULL value of one dimension, ranked largest first
    (ties by the value ascending). Lines without the dimension are left out."""
    aggs = [_money_sum().alias("total_revenue")]
    if with_quantity:
        aggs.append(_units_sum().alias("total_quantity"))
    per = fact.where(F.col(dim).isNotNull()).groupBy(dim).agg(*aggs)
    w = Window.orderBy(F.desc("total_revenue"), F.asc(dim))
    return per.withColumn("rank", F.row_number().over(w).cast("int"))


def category_share(fact: DataFrame) -> DataFrame:
    """Each category's share of the revenue of all categorized lines."""
    return _share(revenue_by(fact, "category"))


def _share(per: DataFrame) -> DataFrame:
    """Add each row's share of the summed total_revenue (rows are per category)."""
    total = F.sum("total_revenue").over(Window.partitionBy())
    # Divide in double: a decimal quotient would keep only six decimals.
    share = F.when(total != 0, F.col("total_revenue").cast("double") / total.cast("double"))
    return per.select("category", "total_revenue", share.alias("share"))


PRODUCT_ATTRS = ["name", "category", "brand", "price", "rating", "reviews_count"]


def product_summary(fact: DataFrame) -> DataFrame:
    """Per sold product: current attributes, units, revenue and distinct orders.

    Attributes depend only on product_id, so grouping by them equals taking
    their first value and keeps the aggregation hash-based.
    """
    per = fact.groupBy("product_id", *PRODUCT_ATTRS).agg(
        _units_sum().alias("total_quantity_sold"),
        _money_sum().alias("total_revenue"),
        F.countDistinct("order_id").cast("bigint").alias("number_of_orders"))
    return per.select(
        "product_id", F.col("name").alias("product_name"), "category", "brand", "price",
        F.col("rating").alias("average_rating"), F.col("reviews_count").alias("total_reviews"),
        "total_quantity_sold", "total_revenue", "number_of_orders")


def product_summary_from_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``product_summary`` computed by aggregating order lines per product
    before attaching attributes (one product row per sold product)."""
    per = lines.groupBy("product_id").agg(
        _units_sum().alias("total_quantity_sold"),
        _money_sum().alias("total_revenue"),
        F.countDistinct("order_id").cast("bigint").alias("number_of_orders"))
    j = with_product_attributes(per, products)
    return j.select(
        "product_id", F.col("name").alias("product_name"), "category", "brand", "price",
        F.col("rating").alias("average_rating"), F.col("reviews_count").alias("total_reviews"),
        "total_quantity_sold", "total_revenue", "number_of_orders")


def top_products_from_lines(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """``top_products`` from order lines: rank per-product totals, then look up
    the attributes of the k winners only."""
    per = lines.groupBy("product_id").agg(_money_sum().alias("total_revenue"),
                                          _units_sum().alias("total_quantity"))
    top = per.orderBy(F.desc("total_revenue"), F.asc("product_id")).limit(k)
    prods = products.select("product_id", F.col("name").alias("product_name"), "category", "brand")
    w = Window.orderBy(F.desc("total_revenue"), F.asc("product_id"))
    return top.join(prods, "product_id", "left").select(
        F.row_number().over(w).cast("int").alias("rank"), "product_id", "total_revenue",
        "total_quantity", "product_name", "category", "brand")


def revenue_by_from_lines(lines: DataFrame, products: DataFrame, dim: str = "category",
                          with_quantity: bool = False) -> DataFrame:
    """``revenue_by`` from order lines: sums per product first, then per
    attribute value. Sums are exact decimals, so the two steps equal one."""
    per = lines.groupBy("product_id").agg(_money_sum().alias("r"), _units_sum().alias("u"))
    j = per.join(products.select("product_id", dim), "product_id")
    aggs = [_money_sum("r").alias("total_revenue")]
    if with_quantity:
        aggs.append(_units_sum("u").alias("total_quantity"))
    out = j.where(F.col(dim).isNotNull()).groupBy(dim).agg(*aggs)
    w = Window.orderBy(F.desc("total_revenue"), F.asc(dim))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def category_share_from_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``category_share`` from order lines via per-product sums."""
    return _share(revenue_by_from_lines(lines, products, "category"))


def product_totals(fact: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Revenue and units per product (and any extra keys), with name, category, brand."""
    keys = (extra_keys or []) + ["product_id", "name", "category", "brand"]
    return fact.groupBy(*keys).agg(_money_sum().alias("total_revenue"),
                                   _units_sum().alias("total_quantity"))


def top_products(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most revenue, ties by product_id; rank 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one
    merge of at most k rows per partition.
    """
    per = product_totals(fact)
    top = per.orderBy(F.desc("total_revenue"), F.asc("product_id")).limit(k)
    w = Window.orderBy(F.desc("total_revenue"), F.asc("product_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "product_id", "total_revenue",
        "total_quantity", F.col("name").alias("product_name"), "category", "brand")


def top_per_group(per: DataFrame, group: list[str], k: int = 10) -> DataFrame:
    """Top k rows by total_revenue within each group, ties by product_id, with rank.

    ``row_number() <= k`` lets Spark keep only k rows per group in each
    partition before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(F.desc("total_revenue"), F.asc("product_id"))
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k)


def top_products_by_category(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-revenue products within each non-NULL category."""
    per = (fact.where(F.col("category").isNotNull())
           .groupBy("category", "product_id")
           .agg(_money_sum().alias("total_revenue"), _units_sum().alias("total_quantity")))
    return top_per_group(per, ["category"], k).select(
        "category", "rank", "product_id", "total_revenue", "total_quantity")


def kpis_by_category(fact: DataFrame) -> DataFrame:
    """The headline totals under each category filter, all categories at once."""
    return (fact.where(F.col("category").isNotNull()).groupBy("category").agg(
        _money_sum().alias("total_revenue"),
        F.countDistinct("order_id").cast("bigint").alias("total_orders"),
        _units_sum().alias("total_products_sold")))


def daily_revenue_by_category(fact: DataFrame) -> DataFrame:
    """Gap-filled daily revenue per category, each over its own span of days."""
    daily = (fact.where(F.col("category").isNotNull())
             .groupBy("category", "order_date").agg(_money_sum().alias("revenue")))
    return gap_fill_days(daily, ["category"], {"revenue": (0, MONEY)}).select(
        "category", "order_date", "revenue")


def revenue_by_category_brand(fact: DataFrame) -> DataFrame:
    """Revenue, units and distinct orders per (category, brand) pair."""
    return (fact.where(F.col("category").isNotNull() & F.col("brand").isNotNull())
            .groupBy("category", "brand").agg(
                _money_sum().alias("total_revenue"),
                _units_sum().alias("total_quantity"),
                F.countDistinct("order_id").cast("bigint").alias("number_of_orders")))


def formatted_kpis(fact: DataFrame) -> DataFrame:
    """The headline totals as display text."""
    k = sales_kpis(fact)
    return k.select(money_text("total_revenue").alias("total_revenue"),
                    count_text("total_orders").alias("total_orders"),
                    count_text("total_products_sold").alias("total_products_sold"))


def formatted_product_summary(fact: DataFrame) -> DataFrame:
    """The product list with money and ratings as display text."""
    return format_product_summary(product_summary(fact))


def format_product_summary(s: DataFrame) -> DataFrame:
    """Render a product summary's money and ratings as display text."""
    return s.select(
        "product_id", "product_name", "category", "brand",
        money_text("price").alias("price"),
        rating_text("average_rating").alias("average_rating"),
        "total_reviews", "total_quantity_sold",
        money_text("total_revenue").alias("total_revenue"),
        "number_of_orders")


def price_drift(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per stored product: how the prices its lines were stored at compare with
    its current price.

    Lines are first reduced to one row per (product, stored price), which
    bounds the join input by the number of distinct prices, not lines.
    """
    per_price = (items.groupBy("product_id", "unit_price_at_order")
                 .agg(F.count(F.lit(1)).alias("n"), _units_sum().alias("units")))
    cur = products.select("product_id", F.col("price").alias("current_price"))
    j = per_price.join(cur, "product_id")
    p = F.col("unit_price_at_order")
    c = F.col("current_price")
    n = F.col("n")
    return j.groupBy("product_id", "current_price").agg(
        F.sum(n).cast("bigint").alias("n_lines"),
        F.sum(F.when(p.isNotNull() & c.isNotNull() & (p != c), n).otherwise(0)).cast("bigint").alias("n_differing"),
        F.sum(F.when(p == 0, n).otherwise(0)).cast("bigint").alias("n_zero_priced"),
        F.sum(F.when(p.isNull(), n).otherwise(0)).cast("bigint").alias("n_unpriced"),
        F.coalesce(F.sum(F.when(p.isNotNull(), F.col("units") * p)), F.lit(0)).cast(MONEY).alias("revenue_at_order"),
        F.sum(F.col("units")).alias("_units"),
    ).select(
        "product_id", "n_lines", "n_differing", "n_zero_priced", "n_unpriced", "current_price",
        "revenue_at_order", (F.col("_units") * c).cast(MONEY).alias("revenue_at_current"))


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Revenue, distinct orders and units per order month ('yyyy-MM'), every
    month from the first to the last included, zeros for months without
    sales. Needs no product attributes, so it reads order lines only."""
    monthly = (lines.withColumn("month_start", F.trunc("order_date", "month"))
               .groupBy("month_start")
               .agg(_money_sum().alias("revenue"),
                    F.countDistinct("order_id").cast("bigint").alias("n_orders"),
                    _units_sum().alias("units")))
    fills = {"revenue": (0, MONEY), "n_orders": (0, "bigint"), "units": (0, "bigint")}
    return gap_fill_days(monthly, [], fills, "month_start", "MONTH").select(
        F.date_format("month_start", "yyyy-MM").alias("order_month"), "revenue", "n_orders", "units")


def customer_summary(lines: DataFrame) -> DataFrame:
    """Per customer with sales: distinct orders, lines, units, revenue and the
    first and last order dates. A customer with a large share of the lines is
    combined map-side like any other key."""
    return lines.groupBy("customer_id").agg(
        F.countDistinct("order_id").cast("bigint").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
        _units_sum().alias("units"),
        _money_sum().alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
