"""Audits of the stored tables: the rules a database would have enforced.

Parquet enforces neither keys nor NOT NULL nor string lengths, so the
loader checks them itself. Each audit is a single aggregation pass; the
foreign-key audits count lines per key before the anti-joins, so a key
referenced by millions of lines is one row in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.fact import line_revenue
from shopflow.schemas import MAX_LENGTHS, NOT_NULL, PRIMARY_KEYS

MONEY = "decimal(31,2)"

# The rules audited per table, in report order.
CONSTRAINTS = {
    "products": ["pk_product_id", "nn_name", "len_product_id", "len_name", "len_category", "len_brand"],
    "order_headers": ["pk_order_id", "nn_customer_id", "nn_order_date", "len_order_id", "len_customer_id"],
    "order_items": ["pk_order_item_id", "nn_order_id", "nn_product_id", "nn_quantity",
                    "len_order_id", "len_product_id"],
}


def constraint_audit(df: DataFrame, table: str) -> DataFrame:
    """(table_name, constraint_name, n_violations) for every rule of one table.

    A primary key counts rows with a NULL key, and those beyond the first of each key.
    Lengths count characters.
    """
    key = PRIMARY_KEYS[table]
    aggs = {
        f"pk_{key}": F.count(F.lit(1)) - F.countDistinct(key),
    }
    for c in NOT_NULL[table]:
        aggs[f"nn_{c}"] = F.count_if(F.col(c).isNull())
    for c, n in MAX_LENGTHS[table].items():
        aggs[f"len_{c}"] = F.count_if(F.length(c) > n)
    names = CONSTRAINTS[table]
    row = df.agg(*[aggs[n].cast("bigint").alias(n) for n in names])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(n).alias("constraint_name"),
                 F.col(n).alias("n_violations")) for n in names
    ])).alias("r")).select("r.*")


def foreign_key_audit(items: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose order or product does not exist, counted per missing key."""
    def missing(col: str, parent: DataFrame, name: str) -> DataFrame:
        per_key = items.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_lines"))
        keys = parent.select(col).where(F.col(col).isNotNull()).distinct()
        return (per_key.join(keys, col, "left_anti")
                .select(F.lit(name).alias("constraint_name"), F.col(col).alias("missing_key"), "n_lines"))
    return missing("order_id", headers, "fk_order").unionByName(missing("product_id", products, "fk_product"))


def fact_rows_dropped(items: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Lines the sales fact leaves out (no header) or keeps without product data."""
    def reason(col: str, parent: DataFrame, name: str) -> DataFrame:
        per_key = (items.groupBy(col)
                   .agg(F.count(F.lit(1)).alias("n"), F.sum(line_revenue()).alias("rev")))
        keys = parent.select(col).where(F.col(col).isNotNull()).distinct()
        return (per_key.join(keys, col, "left_anti")
                .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_lines"),
                     F.coalesce(F.sum("rev"), F.lit(0)).cast(MONEY).alias("revenue"))
                .select(F.lit(name).alias("reason"), "n_lines", "revenue"))
    return reason("order_id", headers, "no_order_header").unionByName(
        reason("product_id", products, "no_product"))
