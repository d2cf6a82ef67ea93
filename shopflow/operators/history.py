"""How the catalog and reported revenue changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.parsing import utc_date
from shopflow.operators.orders import typed_lines
from shopflow.operators.quality import MONEY
from shopflow.schemas import PRODUCT_ATTRIBUTES, PRODUCT_FIELDS


def catalog_writes(stored: DataFrame, feeds: DataFrame | None, fetches: DataFrame) -> DataFrame:
    """What each run wrote for each product: PRODUCT_FIELDS with step (0: stored, 1: feeds, 2: fetches), seq and fetched_at.

    ``feeds`` is the cleaned feed catalog, or None when it was refused;
    ``fetches`` holds the cleaned rows of all valid product-API runs.
    """
    def step(df: DataFrame, number: int) -> DataFrame:
        fetched = ["seq", "fetched_at"] if number == 2 else [
            F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("timestamp").alias("fetched_at")]
        return df.select(F.lit(number).alias("step"), *fetched, *PRODUCT_FIELDS)

    writes = step(stored, 0).unionByName(step(fetches, 2))
    return writes if feeds is None else writes.unionByName(step(feeds, 1))


def catalog_history(writes: DataFrame) -> DataFrame:
    """Every version of each product: a run makes one when it adds the product or changes any of its values."""
    runs = Window.partitionBy("product_id").orderBy("step", "seq")
    values = F.struct(*PRODUCT_ATTRIBUTES)
    changed = writes.withColumn("_before", F.lag(values).over(runs)).where(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(values))
    source = F.element_at(F.array(*map(F.lit, ("stored", "feeds", "api"))), F.col("step") + 1)
    return changed.select(
        "product_id", F.row_number().over(runs).alias("version"), source.alias("set_by"), "seq", "fetched_at",
        *PRODUCT_ATTRIBUTES, F.lead("step").over(runs).isNull().alias("is_current"))


def price_at_order_date(lines: DataFrame, writes: DataFrame) -> DataFrame:
    """Landed lines with the price their product had at the end of the order date (UTC), and the run that set it.

    The price depends on the product and day alone. So prices are looked up for
    each distinct pair, by carrying the last write of each product forward over
    its days, and then joined to the lines: a product on a tenth of all lines is
    spread over all of its days.
    """
    dated = typed_lines(lines).where("product_id IS NOT NULL AND order_date_parsed IS NOT NULL")
    dated = dated.select("file_name", "line_no", "product_id", F.col("order_date_parsed").alias("order_date"))
    # Catalog rows count from the beginning, and the feeds' replace the stored ones.
    write = F.struct("step", "seq", "price")
    prices = writes.select("product_id", utc_date("fetched_at").alias("order_date"), write.alias("write"))
    asked = dated.select("product_id", "order_date").distinct().withColumn("write", F.lit(None).cast(prices.schema["write"].dataType))
    # Of all fetches until a day, the one with the highest seq counts; a day's own fetches come first.
    until = Window.partitionBy("product_id").orderBy("order_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    marked = prices.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)))
    answers = marked.withColumn("write", F.max("write").over(until)).where("asked").select(
        "product_id", "order_date", F.col("write.price").alias("price"),
        F.when(F.col("write.step") == 2, "api").when(F.col("write.step") < 2, "catalog").alias("set_by"), F.col("write.seq").alias("seq"))
    return dated.join(answers, ["product_id", "order_date"]).select(
        "file_name", "line_no", "product_id", "order_date", "price", "set_by", "seq")


def revenue_restatements(lines: DataFrame) -> DataFrame:
    """How each order day's revenue changed on the days on which files with its lines landed.

    ``lines`` are order lines with order_date, item_revenue and landed_at, which
    is NULL for lines known from the start. They are summed per pair of days
    before anything is put in order.
    """
    days = lines.groupBy("order_date", utc_date("landed_at").alias("reported_on")).agg(
        F.count("*").alias("n_lines"), F.sum("item_revenue").cast(MONEY).alias("revenue_added"))
    earlier = Window.partitionBy("order_date").orderBy(F.asc_nulls_first("reported_on")).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("revenue_added").over(earlier), F.lit(0)).cast(MONEY)
    return days.withColumn("revenue_before", before).where("reported_on IS NOT NULL").select(
        "order_date", "reported_on", "n_lines", "revenue_before", "revenue_added",
        (F.col("revenue_before") + F.col("revenue_added")).cast(MONEY).alias("revenue_after"))
