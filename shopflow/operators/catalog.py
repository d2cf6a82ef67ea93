"""Catalog operators: merge the raw feeds, clean them, and upsert the result.

Arrival order matters in the catalog: the earliest complete row of a product
wins. Spark tables are unordered, so every raw row carries its arrival-order
key ``(feed_rank, file_name, pos)`` and "first" always means the smallest key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.parsing import (
    is_number_text, null_safe_differs, parse_count, parse_decimal)
from shopflow.schemas import (
    FEED_ALIASES, PRICE_LIMIT, PRODUCT_ATTRIBUTES, PRODUCT_FIELDS, RATING_LIMIT,
    INT_MAX, INT_MIN, MAX_LENGTHS)

ARRIVAL_ORDER = ["feed_rank", "file_name", "pos"]
RAW_COLUMNS = ARRIVAL_ORDER + PRODUCT_FIELDS
NUMERIC_FIELDS = ["price", "rating", "reviews_count"]


def harmonize_feed(feed: DataFrame, aliases: dict | None = None) -> DataFrame:
    """Rename alias columns to canonical names; canonical columns win when both exist.

    Columns outside the mapping are kept, so extra keys survive until the
    catalog's own projection drops them.
    """
    aliases = FEED_ALIASES if aliases is None else aliases
    present = set(feed.columns)
    out = feed
    for alias, canonical in aliases.items():
        if alias not in present:
            continue
        if canonical in present:
            out = out.withColumn(canonical, F.coalesce(F.col(canonical), F.col(alias))).drop(alias)
        else:
            out = out.withColumnRenamed(alias, canonical)
    return out


def conform_raw(feed: DataFrame, feed_rank: int | None = None) -> DataFrame:
    """Project a harmonized feed onto the raw catalog columns, all text.

    Missing product fields become NULL; other columns are dropped.
    """
    cols = []
    for name in RAW_COLUMNS:
        if name == "feed_rank" and feed_rank is not None:
            cols.append(F.lit(feed_rank).cast("int").alias(name))
        elif name in feed.columns:
            target = {"feed_rank": "int", "pos": "bigint"}.get(name, "string")
            cols.append(F.col(name).cast(target).alias(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    return feed.select(*cols)


def raw_feed_union(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """Both raw feeds as one table of text rows, feed 2 under canonical names.

    Feed 1 ranks before feed 2. Every row is kept, duplicates and incomplete
    rows included: this is also the product listing the API serves.
    """
    first = conform_raw(harmonize_feed(primary), feed_rank=1)
    second = conform_raw(harmonize_feed(secondary), feed_rank=2)
    return first.unionByName(second)


def parse_product_values(raw: DataFrame) -> DataFrame:
    """Type the numeric text fields; unparsable price or rating becomes NULL,
    an unparsable review count 0. Prices and ratings stay wide (decimal(38,2))
    so range checks can run before they are narrowed to the stored types; a
    number too large even for that becomes one that no stored type holds."""
    def wide(name: str) -> Column:
        return F.coalesce(parse_decimal(name, 2), F.when(is_number_text(name), F.lit("9" * 36).cast("decimal(38,2)")))

    return (raw
            .withColumn("price", wide("price"))
            .withColumn("rating", wide("rating"))
            .withColumn("reviews_count", parse_count("reviews_count")))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows lacking a product_id or a name. Empty text is not missing."""
    return df.where(F.col("product_id").isNotNull() & F.col("name").isNotNull())


def keep_first(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep the earliest whole row per key.

    ``row_number() == 1`` lets Spark trim each partition to one row per key
    before the shuffle, so even a key holding a third of the rows moves only
    one row per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def clean_catalog_wide(raw: DataFrame, keys: list[str] | None = None,
                       order: list[str] | None = None) -> DataFrame:
    """Cleaned catalog with wide numeric types, keeping the order columns.

    Steps, in the order that matters: parse numbers, drop incomplete rows,
    then keep the first remaining row per product (so a nameless early row
    loses to a complete later one).
    """
    keys = keys or ["product_id"]
    order = order or ARRIVAL_ORDER
    return keep_first(drop_incomplete(parse_product_values(raw)), keys, order)


def narrow_catalog(wide: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Narrow a wide catalog to the stored types; values out of range become NULL."""
    extra = extra or []
    return wide.select(
        *extra,
        "product_id", "name", "category", "brand",
        F.col("price").try_cast("decimal(10,2)").alias("price"),
        F.col("rating").try_cast("decimal(3,2)").alias("rating"),
        F.col("reviews_count").try_cast("int").alias("reviews_count"),
    )


def clean_catalog(raw: DataFrame) -> DataFrame:
    """One typed row per product_id, from raw rows in arrival order."""
    return narrow_catalog(clean_catalog_wide(raw))


def catalog_violations(wide: DataFrame) -> Column:
    """Per-row count of broken stored rules on a wide catalog row."""
    limits = MAX_LENGTHS["products"]
    checks = [F.length(c) > n for c, n in limits.items()]
    checks += [
        F.abs(F.col("price")) >= F.lit(PRICE_LIMIT),
        F.abs(F.col("rating")) >= F.lit(RATING_LIMIT),
        ~F.col("reviews_count").between(INT_MIN, INT_MAX),
    ]
    return sum((F.coalesce(c, F.lit(False)).cast("int") for c in checks), F.lit(0))


def upsert_products(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert new keys; a batch key replaces all six other columns, NULLs included.

    Stored rows whose key is absent from the batch stay as they were.
    """
    batch = batch.select(*PRODUCT_FIELDS)
    kept = existing.select(*PRODUCT_FIELDS).join(batch.select("product_id"), "product_id", "left_anti")
    return kept.unionByName(batch)


def upsert_changes(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """What an upsert does to each stored or incoming product.

    action is 'inserted', 'kept', 'unchanged' or 'updated'; changed_columns
    names the differing attributes of an update, in stored column order.
    """
    e = existing.select(F.col("product_id"), *[F.col(c).alias(f"e_{c}") for c in PRODUCT_ATTRIBUTES],
                        F.lit(True).alias("_in_store"))
    b = batch.select(F.col("product_id"), *[F.col(c).alias(f"b_{c}") for c in PRODUCT_ATTRIBUTES],
                     F.lit(True).alias("_in_batch"))
    j = e.join(b, "product_id", "full_outer")
    flags = [F.when(null_safe_differs(f"e_{c}", f"b_{c}"), F.lit(c)) for c in PRODUCT_ATTRIBUTES]
    changed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    in_store = F.col("_in_store").isNotNull()
    in_batch = F.col("_in_batch").isNotNull()
    action = (F.when(~in_store, F.lit("inserted"))
              .when(~in_batch, F.lit("kept"))
              .when(F.size(changed) == 0, F.lit("unchanged"))
              .otherwise(F.lit("updated")))
    empty = F.array().cast("array<string>")
    return j.select(
        "product_id",
        action.alias("action"),
        F.when(in_store & in_batch & (F.size(changed) > 0), changed).otherwise(empty).alias("changed_columns"),
    )


def incomplete_products(raw: DataFrame) -> DataFrame:
    """Raw rows the catalog drops for lacking a product id or a name."""
    reason = (F.when(F.col("product_id").isNull(), F.lit("missing_product_id"))
              .otherwise(F.lit("missing_name")))
    return (raw.where(F.col("product_id").isNull() | F.col("name").isNull())
            .select(*ARRIVAL_ORDER, reason.alias("reason"), "product_id", "name"))


def duplicate_products(raw: DataFrame) -> DataFrame:
    """Per product id with several complete rows: the kept row and the drop counts.

    Rows are counted per distinct value combination (NULLs group together)
    with hash aggregations, the kept row comes from a keep-first window that
    Spark trims per partition before the shuffle, and rows equal to the kept
    one are found by joining the (few) value combinations, so a product
    repeated millions of times never lands whole in one task.
    """
    value_cols = PRODUCT_ATTRIBUTES
    complete = drop_incomplete(raw)
    variants = complete.groupBy("product_id", *value_cols).agg(F.count(F.lit(1)).alias("n"))
    per_id = variants.groupBy("product_id").agg(F.sum("n").alias("n_rows")).where(F.col("n_rows") >= 2)
    kept = keep_first(complete, ["product_id"], ARRIVAL_ORDER).select(
        "product_id", *ARRIVAL_ORDER, *[F.col(c).alias(f"k_{c}") for c in value_cols])
    same = [variants[c].eqNullSafe(kept[f"k_{c}"]) for c in value_cols]
    kept_n = (variants.join(kept, [variants["product_id"] == kept["product_id"], *same])
              .select(variants["product_id"], F.col("n").alias("n_kept")))
    return (per_id.join(kept, "product_id").join(kept_n, "product_id")
            .select("product_id",
                    F.col("feed_rank").alias("kept_feed_rank"),
                    F.col("file_name").alias("kept_file_name"),
                    F.col("pos").alias("kept_pos"),
                    F.col("n_rows").cast("bigint").alias("n_rows"),
                    (F.col("n_rows") - F.col("n_kept")).cast("bigint").alias("n_conflicting")))


def unparsable_values(raw: DataFrame) -> DataFrame:
    """Raw numeric text that cleaning turns into NULL or zero, counted by value."""
    stacked = raw.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_value")) for f in NUMERIC_FIELDS
    ])).alias("v")).select("v.field", "v.raw_value")
    return (stacked.where(F.col("raw_value").isNotNull() & ~is_number_text("raw_value"))
            .groupBy("field", "raw_value").agg(F.count(F.lit(1)).alias("n_rows")))


def feed_conflicts(primary_raw: DataFrame, secondary_raw: DataFrame) -> DataFrame:
    """Products both feeds offer, with flags for each disagreeing cleaned value."""
    one = clean_catalog(primary_raw)
    two = clean_catalog(secondary_raw)
    a = one.select("product_id", *[F.col(c).alias(f"a_{c}") for c in PRODUCT_ATTRIBUTES])
    b = two.select("product_id", *[F.col(c).alias(f"b_{c}") for c in PRODUCT_ATTRIBUTES])
    j = a.join(b, "product_id")
    names = {"name": "name_differs", "category": "category_differs", "brand": "brand_differs",
             "price": "price_differs", "rating": "rating_differs", "reviews_count": "reviews_differs"}
    return j.select(
        "product_id",
        *[null_safe_differs(f"a_{c}", f"b_{c}").alias(alias) for c, alias in names.items()],
        (F.col("b_price") - F.col("a_price")).cast("decimal(11,2)").alias("price_diff"),
    )


def first_record_by_id(raw: DataFrame) -> DataFrame:
    """The earliest raw row for each exact product id (incomplete rows included)."""
    return keep_first(raw.where(F.col("product_id").isNotNull()), ["product_id"], ARRIVAL_ORDER)


def lookup_products(requests: DataFrame, raw: DataFrame) -> DataFrame:
    """Answer each lookup with the first raw record carrying exactly that id.

    A request with no match gives no row. Ids compare as exact text.
    """
    first = first_record_by_id(raw)
    return (requests.select("request_id", "product_id")
            .join(first, "product_id")
            .select("request_id", *PRODUCT_FIELDS))


def lookup_misses(requests: DataFrame, raw: DataFrame) -> DataFrame:
    """Lookups that find no product, grouped by the requested text.

    Requests are counted per text first, so the anti-join sees one row per
    distinct text however often a missing id is asked for.
    """
    per_text = (requests.groupBy("product_id")
                .agg(F.count(F.lit(1)).alias("n_requests"),
                     F.min("requested_at").alias("first_requested_at")))
    known = raw.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return per_text.join(known, "product_id", "left_anti")


def catalog_quality_summary(raw: DataFrame) -> DataFrame:
    """Per feed: raw rows, rows lacking an id or a name, complete rows, distinct
    products, unparsable numeric values per field, and the products whose
    cleaned catalog row came from that feed. One aggregation pass over the raw
    rows plus one over the cleaned catalog."""
    def unparsable(c: str) -> Column:
        return F.count_if(F.col(c).isNotNull() & ~is_number_text(c))

    complete = F.col("product_id").isNotNull() & F.col("name").isNotNull()
    per_feed = raw.groupBy("feed_rank").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("product_id").isNull()).alias("missing_product_id"),
        F.count_if(F.col("product_id").isNotNull() & F.col("name").isNull()).alias("missing_name"),
        F.count_if(complete).alias("complete_rows"),
        F.countDistinct(F.when(complete, F.col("product_id"))).alias("distinct_products"),
        unparsable("price").alias("unparsable_price"),
        unparsable("rating").alias("unparsable_rating"),
        unparsable("reviews_count").alias("unparsable_reviews_count"))
    won = clean_catalog_wide(raw).groupBy("feed_rank").agg(F.count(F.lit(1)).alias("products_won"))
    out = per_feed.join(won, "feed_rank", "left")
    return out.select("feed_rank", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in [
        "raw_rows", "missing_product_id", "missing_name", "complete_rows", "distinct_products",
        "unparsable_price", "unparsable_rating", "unparsable_reviews_count", "products_won"]])
