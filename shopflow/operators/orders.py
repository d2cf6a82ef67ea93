"""Order-line operators: type landed CSV lines, judge them, and prepare what
the loader writes.

Landed lines arrive as text, one row per CSV data line, with the landed
``file_name``, its ``landed_at`` time and the ``line_no`` in the file. Load
order is ``(landed_at, file_name, line_no)``; "first" always means the
smallest such key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.parsing import parse_int, parse_order_date, utc_date
from shopflow.operators.catalog import keep_first

LOAD_ORDER = ["landed_at", "file_name", "line_no"]
LINE_FIELDS = ["order_id", "customer_id", "order_date", "product_id", "quantity"]
MAX_KEY_LENGTH = 50

# Rules a landed line can break, in the order they are judged.
LINE_RULES = ["missing_order_id", "missing_customer_id", "missing_product_id",
              "bad_order_date", "bad_quantity", "too_long"]
UNKNOWN_PRODUCT = "unknown_product"


def typed_lines(lines: DataFrame) -> DataFrame:
    """Lines with parsed date and quantity and the first broken rule (or NULL).

    Order dates are ISO unless the lines have a column ``date_format`` that
    says otherwise. Unknown products are not judged here; see ``judge_lines``.
    """
    date = parse_order_date("order_date", F.col("date_format") if "date_format" in lines.columns else None)
    qty = parse_int("quantity")
    too_long = ((F.length("order_id") > MAX_KEY_LENGTH)
                | (F.length("customer_id") > MAX_KEY_LENGTH)
                | (F.length("product_id") > MAX_KEY_LENGTH))
    violation = (F.when(F.col("order_id").isNull(), F.lit("missing_order_id"))
                 .when(F.col("customer_id").isNull(), F.lit("missing_customer_id"))
                 .when(F.col("product_id").isNull(), F.lit("missing_product_id"))
                 .when(F.col("order_date_parsed").isNull(), F.lit("bad_order_date"))
                 .when(F.col("quantity_parsed").isNull(), F.lit("bad_quantity"))
                 .when(too_long, F.lit("too_long")))
    # The rules look at the parsed columns, so that no text is parsed again for them.
    return (lines
            .withColumns({"order_date_parsed": date, "quantity_parsed": qty})
            .withColumn("violation", violation))


def known_flag(df: DataFrame, catalog: DataFrame, flag: str = "_known") -> DataFrame:
    """Add a boolean: the line's product_id is in the catalog (exact text)."""
    ids = catalog.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    marked = ids.withColumn(flag, F.lit(True))
    return (df.join(marked, "product_id", "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def judge_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Typed lines whose violation also covers products missing from the catalog."""
    typed = known_flag(typed_lines(lines), catalog)
    violation = F.coalesce(F.col("violation"),
                           F.when(~F.col("_known"), F.lit(UNKNOWN_PRODUCT)))
    return typed.withColumn("violation", violation).drop("_known")


def batch_violations(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per file and broken rule: how many lines break it and the first of them."""
    judged = judge_lines(lines, catalog)
    return (judged.where(F.col("violation").isNotNull())
            .groupBy("file_name", "violation")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line_no")))


def file_verdicts(judged: DataFrame) -> DataFrame:
    """One row per landed file: lines_in, 'loaded' or 'rejected', and the rule
    that the first bad line breaks.

    A bad line is one number, its line number and then its rule: Spark sums up
    numbers by hashing, but would sort all lines for the least of a text.
    """
    rules = F.array(*map(F.lit, sorted([*LINE_RULES, UNKNOWN_PRODUCT])))
    bad = F.col("line_no").cast("bigint") * 16 + F.array_position(rules, F.col("violation"))
    return (judged.groupBy("file_name", "landed_at")
            .agg(F.count(F.lit(1)).alias("lines_in"), F.min(bad).alias("_bad"))
            .select("file_name", "landed_at", "lines_in",
                    F.when(F.col("_bad").isNotNull(), F.lit("rejected")).otherwise(F.lit("loaded")).alias("status"),
                    F.get(rules, (F.col("_bad").bitwiseAND(15) - 1).cast("int")).alias("reject_reason"),
                    F.shiftright("_bad", 4).alias("reject_line_no")))


def header_extract(lines: DataFrame) -> DataFrame:
    """Distinct (order_id, customer_id, order_date text) per file, NULLs as values."""
    return (lines.groupBy("file_name", "order_id", "customer_id", "order_date")
            .agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("n_lines")))


def first_headers(lines: DataFrame) -> DataFrame:
    """The first line of each order_id in load order, as a header proposal.

    Lines must have a non-NULL order_id and a parsed order date.
    """
    return keep_first(lines, ["order_id"], LOAD_ORDER)


def insert_ignore_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Headers the lines would add: first line per new order_id wins; stored headers never change."""
    t = typed_lines(lines).where(F.col("order_id").isNotNull() & F.col("order_date_parsed").isNotNull())
    first = first_headers(t).select("order_id", "customer_id",
                                    F.col("order_date_parsed").alias("order_date"))
    return first.join(headers.select("order_id"), "order_id", "left_anti")


def header_conflicts(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Orders whose lines disagree on customer or date, or differ from the stored header.

    Built from hash aggregations over the distinct (order, customer, day)
    pairs and a keep-first window for each order's first line, so no step
    sorts or gathers all lines of an order in one task.
    """
    t = typed_lines(lines).where(F.col("order_id").isNotNull())
    # Parsed dates compare as calendar days; unparsable text stays its own value.
    date_key = F.coalesce(F.col("order_date_parsed").cast("string"),
                          F.concat(F.lit("raw:"), F.col("order_date")))
    pairs = t.select("order_id", "customer_id", date_key.alias("_date_key")).distinct()
    stored = headers.select("order_id", F.col("customer_id").alias("s_customer"),
                            F.col("order_date").alias("s_date"))
    differs = (F.col("s_date").isNotNull()
               & ~(F.col("customer_id").eqNullSafe(F.col("s_customer"))
                   & F.col("_date_key").eqNullSafe(F.col("s_date").cast("string"))))
    per = (pairs.join(stored, "order_id", "left")
           .groupBy("order_id")
           .agg(F.count(F.lit(1)).alias("n_variants"),
                F.max(differs.cast("int")).alias("_differs")))
    flagged = per.where((F.col("n_variants") > 1) | (F.col("_differs") > 0))
    first = first_headers(t).select("order_id", F.col("customer_id").alias("f_customer"),
                                    F.col("order_date_parsed").alias("f_date"))
    j = flagged.join(first, "order_id").join(stored, "order_id", "left")
    is_stored = F.col("s_date").isNotNull()
    return j.select(
        "order_id", F.col("n_variants").cast("bigint").alias("n_variants"), is_stored.alias("stored"),
        F.when(is_stored, F.col("s_customer")).otherwise(F.col("f_customer")).alias("winning_customer_id"),
        F.when(is_stored, F.col("s_date")).otherwise(F.col("f_date")).alias("winning_order_date"))


def price_stamp(lines: DataFrame, price_catalog: DataFrame) -> DataFrame:
    """Stamp each line with the price it would be stored at.

    The catalog's price when the product is in it (NULL stays NULL), 0.00
    when it is not. A match flag, not ``coalesce``, tells the two apart.
    """
    prices = price_catalog.select("product_id", F.col("price").alias("_price"), F.lit(True).alias("_in"))
    j = lines.join(prices, "product_id", "left")
    in_catalog = F.col("_in").isNotNull()
    stamp = F.when(in_catalog, F.col("_price")).otherwise(F.lit(0).cast("decimal(10,2)"))
    return (j.withColumn("in_catalog", in_catalog)
            .withColumn("unit_price_at_order", stamp.cast("decimal(10,2)"))
            .drop("_price", "_in"))


# Lines per numbering bucket: a bucket is (file, line_no div LINES_PER_BUCKET),
# so no bucket holds more lines than this whatever the size of one file.
LINES_PER_BUCKET = 1 << 17


def dense_line_ids(lines: DataFrame, start: int, id_col: str = "order_item_id",
                   files: DataFrame | None = None) -> DataFrame:
    """Number lines start+1, start+2, ... in load order (landed_at, file_name, line_no).

    No global sort: files are numbered on the (small) table of distinct
    files, lines are grouped into buckets of at most ``LINES_PER_BUCKET``
    consecutive line numbers of one file, a running total over the bucket
    sizes (one row per bucket) gives each bucket's offset, and a window
    within each bucket numbers its lines. Every step is deterministic, so a
    recomputation after a lost executor yields the same ids. ``files`` may
    give the distinct (landed_at, file_name) pairs when the caller has them.
    """
    if files is None:
        files = lines.select("landed_at", "file_name").distinct()
    files = files.select("landed_at", "file_name")
    files = files.withColumn("_file", F.row_number().over(Window.orderBy("landed_at", "file_name")))
    keyed = (lines.join(files, ["landed_at", "file_name"])
             .withColumn("_bucket", F.floor(F.col("line_no") / F.lit(LINES_PER_BUCKET))))
    sizes = keyed.groupBy("_file", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = Window.partitionBy("_file", "_bucket").orderBy("line_no")
    return (keyed.join(offsets, ["_file", "_bucket"])
            .withColumn(id_col, (F.lit(start) + F.col("_offset") + F.row_number().over(within)).cast("bigint"))
            .drop("_file", "_bucket", "_offset"))


def replayed_files(lines: DataFrame) -> DataFrame:
    """Files whose whole content repeats an earlier file in load order.

    Each file is reduced to a content signature (line count and two sums of
    64-bit line hashes, line numbers included), so comparing files costs one
    aggregation rather than pairwise line comparisons. Files sharing a
    signature are then confirmed line by line against the earliest of them.
    """
    cols = ["line_no"] + LINE_FIELDS
    marked = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")) for c in cols]
    h1 = F.xxhash64(*marked).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second"), *marked).cast("decimal(38,0)")
    sig = (lines.groupBy("file_name", "landed_at")
           .agg(F.count(F.lit(1)).alias("n_lines"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2")))
    w = Window.partitionBy("n_lines", "_h1", "_h2").orderBy("landed_at", "file_name")
    ranked = sig.withColumn("_first", F.first("file_name").over(w)).withColumn("_rn", F.row_number().over(w))
    candidates = ranked.where(F.col("_rn") > 1).select("file_name", F.col("_first").alias("original_file_name"), "n_lines")
    # Confirm: every line of the candidate equals the original's line with the same number.
    a = lines.select("file_name", *cols)
    b = lines.select(F.col("file_name").alias("original_file_name"), "line_no",
                     *[F.col(c).alias(f"o_{c}") for c in LINE_FIELDS], F.lit(True).alias("_o"))
    pairs = candidates.join(a, "file_name").join(b, ["original_file_name", "line_no"], "left")
    same = F.col("_o").isNotNull()
    for c in LINE_FIELDS:
        same = same & F.col(c).eqNullSafe(F.col(f"o_{c}"))
    confirmed = (pairs.groupBy("file_name", "original_file_name", "n_lines")
                 .agg(F.min(F.coalesce(same, F.lit(False))).alias("_all")))
    return confirmed.where("_all").select("file_name", "original_file_name",
                                          F.col("n_lines").cast("bigint").alias("n_lines"))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Exactly repeated lines within one file, NULLs equal."""
    return (lines.groupBy("file_name", *LINE_FIELDS)
            .agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") >= 2)
            .select("file_name", "first_line_no", "order_id", "product_id", "n_copies"))


def late_lines(lines: DataFrame) -> DataFrame:
    """Lines counted by days between their order date and the UTC landing day."""
    t = typed_lines(lines).where(F.col("order_date_parsed").isNotNull())
    days = F.datediff(utc_date(F.col("landed_at")), F.col("order_date_parsed")).cast("int")
    return (t.withColumn("days_late", days).groupBy("days_late")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.countDistinct("file_name").alias("n_files")))


def default_priced_lines(lines: DataFrame, stored_products: DataFrame, price_catalog: DataFrame) -> DataFrame:
    """Products the store knows but this run's catalog lacks: their lines get 0.00.

    Lines are reduced to one row per product first, so the joins see each
    product once however many lines it has.
    """
    per = (lines.where(F.col("product_id").isNotNull())
           .groupBy("product_id")
           .agg(F.count(F.lit(1)).alias("n_lines"), F.countDistinct("file_name").alias("n_files")))
    stored = stored_products.select("product_id", F.col("price").alias("stored_price"))
    return (per.join(stored, "product_id")
            .join(price_catalog.select("product_id"), "product_id", "left_anti")
            .select("product_id", "n_lines", "n_files", "stored_price"))
