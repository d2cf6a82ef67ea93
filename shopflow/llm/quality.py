"""Quality rules: fixed floors, then outliers against robust statistics.

A few counts per document (word length, symbols, repeated lines, repeated
phrases) form a vector. For every language and source, the minimum covariance
determinant method estimates where ordinary documents lie: it fits mean and
covariance to the most compact three quarters of the documents, so that junk
does not widen the limits meant to catch it. Documents too far from that
centre, by Mahalanobis distance, are rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.tables import free_name, stored, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

# Features with the least spread that counts as such: a feature that hardly
# varies in some group must not turn small differences into outliers.
LEAST_SPREAD = {"word_length": 0.08, "symbols": 0.25, "repeated_lines": 0.15, "repeated_phrases": 0.08}
COMPACT_SHARE = 0.75
REFINEMENTS = 3
# Squared distance that one in a million ordinary documents exceeds, and the
# median one (chi-square with four degrees of freedom).
MAX_DISTANCE = 33.38
MEDIAN_DISTANCE = 3.357

SIZE = len(LEAST_SPREAD)


def measure(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules use, and `base_failed`, to documents with a `text`.

    n_words; word_chars, characters in words; n_symbols; n_lines, lines with a
    word; n_dup_lines, those equal to an earlier one; n_repeat_words, words
    inside a three-word phrase that the text has at least twice. Input columns
    of these names are replaced; a null text counts as empty.
    """
    docs = docs.drop(*COUNTS, "base_failed")
    tokens, lines, phrases, placed, at = (free_name(docs, c) for c in ("tokens", "lines", "phrases", "placed", "at"))
    text, n = F.coalesce(F.col("text"), F.lit("")), F.size(tokens)

    def phrase(i: Column) -> Column:
        return F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2))

    def placed_again(p: Column, k: Column) -> Column:
        return F.coalesce(p.h == F.get(placed, k - 1).h, F.lit(False)) | F.coalesce(p.h == F.get(placed, k + 1).h, F.lit(False))

    # Each step is a column of its own, so that no step is worked out once per element of the next.
    # Phrases are put in order only where a text repeats one; their places then tell how many words they cover.
    steps = (docs.withColumn(tokens, words(F.col("text")))
             .withColumn(lines, F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
             .withColumn(phrases, F.when(n >= 3, F.transform(F.sequence(F.lit(0), n - 3), phrase)))
             .withColumn(placed, F.when(F.size(phrases) > F.size(F.array_distinct(phrases)), F.array_sort(
                 F.transform(phrases, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
             .withColumn(at, F.sort_array(F.transform(F.filter(placed, placed_again), lambda p: p.i))))
    covered = F.aggregate(at, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")), lambda s, i: F.struct(
        i.alias("last"), (s.n + F.least(F.lit(3), i - s["last"])).alias("n")), lambda s: s.n)
    values = [n, F.length(F.translate(text, " \t\n\x0b\f\r", "")),
              F.length(text) - F.length(F.translate(text, SYMBOLS, "")), F.size(lines),
              F.size(lines) - F.size(F.array_distinct(lines)), F.coalesce(covered, F.lit(0))]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (steps.select(*docs.columns, *[v.cast("long").alias(c) for c, v in zip(COUNTS, values)])
            .withColumn("base_failed", failed))


def _vector() -> Column:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return F.array(F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n), F.log1p(10 * F.col("n_symbols") / n),
                   F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), F.col("n_repeat_words") / n)


def _distance(vector: Column, centre: Column, factor: Column) -> Column:
    """Squared Mahalanobis distance; `factor` is the inverse of the covariance's Cholesky factor, row by row."""
    off = [F.get(vector, F.lit(i)) - F.get(centre, F.lit(i)) for i in range(SIZE)]
    rows = [[F.get(factor, F.lit(i * (i + 1) // 2 + k)) * off[k] for k in range(i + 1)] for i in range(SIZE)]
    return reduce(lambda a, b: a + b, [F.pow(reduce(lambda a, b: a + b, row), F.lit(2)) for row in rows])


def _factored(groups: DataFrame) -> DataFrame:
    """Add `factor` for the covariance whose entries are columns c00, c10, c11, ..."""
    for i in range(SIZE):
        for j in range(i + 1):
            rest = reduce(lambda a, b: a - b, [F.col(f"f{i}{k}") * F.col(f"f{j}{k}") for k in range(j)], F.col(f"c{i}{j}"))
            groups = groups.withColumn(f"f{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"f{j}{j}"))
    for i in range(SIZE):
        for j in range(i + 1):
            rest = reduce(lambda a, b: a - b, [F.col(f"f{i}{k}") * F.col(f"i{k}{j}") for k in range(j, i)], F.lit(float(i == j)))
            groups = groups.withColumn(f"i{i}{j}", rest / F.col(f"f{i}{i}"))
    return groups.withColumn("factor", F.array(*[f"i{i}{j}" for i in range(SIZE) for j in range(i + 1)]))


def _with_limits(rows: DataFrame, limits: DataFrame, by: Sequence[str]) -> DataFrame:
    """Left-join each row with its group's limits, nulls matching nulls, as one struct column `limits`."""
    right = limits.select(*[F.col(c).alias(f"of_{c}") for c in by], F.struct("centre", "factor", "widening").alias("limits"))
    match = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in by])
    return rows.join(right, match, "left").drop(*[f"of_{c}" for c in by])


def ordinary_limits(measured: DataFrame, by: Sequence[str] = ("lang", "source")) -> DataFrame:
    """Fit centre and covariance to the compact part of every group of measured documents.

    Starts from medians and absolute deviations, then refines: take the
    closest documents, fit mean and covariance to them, measure again. Only
    documents that pass the fixed floors take part. Returns one row per group:
    its `by` columns, `centre`, `factor` and `widening`, which makes up for the
    spread lost by fitting to the compact part.
    """
    points = stored(measured.select(*by, _vector().alias("vector"), "base_failed"), "quality-vectors").where("NOT base_failed")
    value = [F.get("vector", F.lit(i)) for i in range(SIZE)]
    floor = [F.lit(s) for s in LEAST_SPREAD.values()]

    medians = points.groupBy(*by).agg(F.array(*[F.percentile_approx(v, 0.5) for v in value]).alias("centre"))
    medians = medians.withColumns({"factor": F.lit(None).cast("array<double>"), "widening": F.lit(1.0)})
    away = [F.abs(v - F.get("limits.centre", F.lit(i))) for i, v in enumerate(value)]
    spread = [F.greatest(1.4826 * F.percentile_approx(a, 0.5), s) for a, s in zip(away, floor)]
    start = _with_limits(points, medians, by).groupBy(*by, F.col("limits.centre").alias("centre")).agg(
        *[(spread[i] * spread[i] if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i in range(SIZE) for j in range(i + 1)])
    limits = stored(_factored(start).select(*by, "centre", "factor", F.lit(1.0).alias("widening")), "quality-limits")

    distance = _distance(F.col("vector"), F.col("limits.centre"), F.col("limits.factor"))
    for _ in range(REFINEMENTS):
        placed = _with_limits(points, limits, by).withColumn("distance", distance)
        reach = placed.groupBy(*by).agg(F.percentile_approx("distance", COMPACT_SHARE).alias("widening"))
        reach = reach.withColumns({"centre": F.lit(None).cast("array<double>"), "factor": F.lit(None).cast("array<double>")})
        near = _with_limits(placed.drop("limits"), reach, by).where(F.col("distance") <= F.col("limits.widening"))
        fitted = near.groupBy(*by).agg(F.array(*map(F.avg, value)).alias("centre"), *[
            (F.covar_pop(value[i], value[j]) + (floor[i] * floor[i] if i == j else F.lit(0.0))).alias(f"c{i}{j}")
            for i in range(SIZE) for j in range(i + 1)])
        limits = stored(_factored(fitted).select(*by, "centre", "factor", F.lit(1.0).alias("widening")), "quality-limits")
    middle = (_with_limits(points, limits, by).withColumn("distance", distance)
              .groupBy(*by, F.col("limits.centre").alias("centre"), F.col("limits.factor").alias("factor"))
              .agg(F.greatest(F.lit(1.0), F.percentile_approx("distance", 0.5) / MEDIAN_DISTANCE).alias("widening")))
    return stored(middle, "quality-limits")


def judge(measured: DataFrame, limits: DataFrame, by: Sequence[str] = ("lang", "source")) -> DataFrame:
    """Add `distance` from ordinary documents of the same group and the verdict `kept`.

    A document that fails the fixed floors is not kept, whatever its distance.
    """
    clashing = free_name(measured, "limits")
    measured = measured.drop("distance", "kept")
    if clashing != "limits":
        measured = measured.withColumnRenamed("limits", clashing)
    judged = _with_limits(measured, limits, by)
    distance = _distance(_vector(), F.col("limits.centre"), F.col("limits.factor")) / F.col("limits.widening")
    return (judged.withColumn("distance", distance)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(True)))
            .drop("limits").withColumnsRenamed({clashing: "limits"} if clashing != "limits" else {}))


def quality_rules(docs: DataFrame, by: Sequence[str] = ("lang", "source")) -> DataFrame:
    """Documents (text, lang, source, ...) with the counts of `measure`, `distance` and `kept`.

    Null languages and sources form groups of their own; null and empty texts
    are not kept. Repeated rows are judged alike. An empty table gives an
    empty result. Input columns of the names added are replaced. The counts
    are stored without the texts and joined to them by a hash, which also
    says which of the `by` columns are null: hashing passes over nulls.
    """
    added = [*COUNTS, "base_failed", "distance", "kept"]
    docs = docs.drop(*added)
    key = free_name(docs, "quality_key")
    keyed = docs.withColumn(key, F.xxhash64(*by, *[F.col(c).isNull() for c in by], "text"))
    measured = stored(measure(keyed.select(key, *by, "text")).select(key, *by, *COUNTS, "base_failed"), "quality-counts")
    judged = judge(measured, ordinary_limits(measured, by), by).dropDuplicates([key])
    return keyed.join(judged.select(key, *added), key).select(*docs.columns, *added)
