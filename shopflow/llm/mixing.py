"""Mix sources to target weights.

Every source gets a budget of words. Its documents are put in a random but
repeatable order by a hash key; running totals of their sizes say which ones
fit the budget. A source smaller than its budget is gone through several
times (epochs), the last time in part.

The running totals are computed in two levels, so that no task sees a whole
source: the keys of a source are cut into ranges, the totals of the ranges
are summed up first, and each range is then summed up on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.tables import free_name, words

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
KEY_RANGES = 4096


def source_budgets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """`source_size` and `target` for each row (source, source_size).

    Sources take the weights in code-point order, null last, starting over
    when the weights run out, and share the sum of all sizes. A target stops
    at `max_epochs` times its source's size; what is over goes to the others
    by weight. Going through the sources by how soon they reach their limit,
    one is limited exactly if its share of what is left would exceed it.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    sized = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    limit = F.col("source_size") * F.lit(float(max_epochs))
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = soonest.rowsBetween(Window.unboundedPreceding, -1), soonest.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    shared = (sized.withColumn("limit", limit)
              .withColumn("share", left / F.sum("weight").over(rest))
              .withColumn("limited", F.col("share") * F.col("weight") >= F.col("limit")))
    # Behind the first source below its limit, shares only fall.
    level = F.max(F.when(~F.col("limited"), F.col("share"))).over(everything)
    return shared.select("source", "source_size",
                         F.when(F.col("limited"), F.col("limit")).otherwise(level * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: float = MAX_EPOCHS,
                key_ranges: int = KEY_RANGES) -> DataFrame:
    """Add `size`, `source_size`, `target` and `taken` to documents (doc_id, text, source, ...).

    `size` counts the words of the text (null: 0). `taken` is how many words
    the mix takes from the document, repeats counted; a source's `taken` adds
    up to its target, rounded to whole words, so the last document reached may
    be taken in part. Input columns of these four names are replaced. Rows
    that repeat, ids included, each count as a document of their own; rows
    alike in id, source and text are interchangeable. A null source is a
    source. An empty table gives an empty result.
    """
    docs = docs.drop("size", "source_size", "target", "taken")
    columns = docs.columns
    key, part, start, of, at, before = (free_name(docs, f"mix_{c}") for c in ("key", "part", "start", "of", "at", "before"))
    keyed = (docs.withColumn("size", F.size(words(F.col("text"))).cast("long"))
             .withColumn(key, F.xxhash64("doc_id", "text"))
             .withColumn(part, F.pmod(F.shiftrightunsigned(key, 40), F.lit(key_ranges)).cast("int")))
    parts = keyed.groupBy("source", part).agg(F.sum("size").alias("part_size"))
    budgets = source_budgets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, max_epochs)
    earlier = Window.partitionBy("source").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(F.col("source").alias(of), F.col(part).alias(at),
                          F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias(start))
    starts = starts.join(budgets, F.col(of).eqNullSafe(F.col("source"))).drop("source")

    within = Window.partitionBy("source", part).orderBy(key, "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (keyed.withColumn(before, F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(starts, F.col("source").eqNullSafe(F.col(of)) & (F.col(part) == F.col(at))))
    budget = F.round("target").cast("long")
    epochs = F.coalesce(F.floor(F.try_divide(budget, F.col("source_size"))), F.lit(0)).cast("long")
    rest = budget - epochs * F.col("source_size") - F.col(start) - F.col(before)
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return placed.select(*columns, "size", "source_size", "target", taken.cast("long").alias("taken"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Write out a mix: each document as often as it is taken, without the four columns of the mix.

    The document that a source's budget ends in stays whole, so a source may
    exceed its target by less than one document.
    """
    times = F.ceil(F.try_divide(F.col("taken"), F.col("size"))).cast("int")
    again = free_name(mixed, "again")
    return (mixed.where(F.col("taken") > 0)
            .withColumn(again, F.explode(F.sequence(F.lit(1), times)))
            .drop("size", "source_size", "target", "taken", again))
