"""Hard negatives: rows of another label that are almost as close to an anchor as its positives.

Closeness is the inner product of whole-number vectors, and it is exact. Scores
are computed as float32 matrix products, which are fast but hold whole numbers
only up to 2**24. So vectors are taken modulo several small primes, each product
stays small enough to be exact, and the score is put together from its residues
(Chinese remainder theorem, by Garner's scheme).

Anchors and rows are dealt to the cells of a grid. A cell compares its anchors
with its rows block by block and passes on only the best few of each anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.tables import shards, stored

POSITIVES, NEGATIVES = 5, 3
# A negative's score lies between these percentages of the positive's score.
LEAST_PERCENT, MOST_PERCENT = 50, 95
# The most anchors and rows of a cell of the grid, and how many are multiplied at once.
CELL = 1 << 16
ANCHOR_BLOCK, ROW_BLOCK = 512, 2048
# float32 holds whole numbers up to _EXACT. Scores stay below _LONGEST, so that percentages of them fit 64 bits.
_EXACT, _LONGEST, _NONE = 1 << 24, 1 << 55, np.iinfo(np.int64).min


def primes_for(width: int, largest: int) -> list[int]:
    """Primes whose products of `width` residues stay exact in float32, enough for scores up to `largest`."""
    most = 2 * int(((_EXACT - 4096) / max(width, 1)) ** 0.5)
    chosen, product, p = [], 1, min(most, 4093)
    while product <= 2 * largest + 4 * p:
        while p > 2 and any(p % d == 0 for d in range(2, int(p**0.5) + 1)):
            p -= 1
        if p < 3:
            raise ValueError(f"vectors of {width} components are too long for exact scores up to {largest}")
        chosen.append(p)
        product *= p
        p -= 1
    return chosen


def residues(vectors: np.ndarray, p: int) -> np.ndarray:
    """Whole numbers modulo p, between -p/2 and p/2."""
    return ((vectors + p // 2) % p - p // 2).astype(np.float32)


def _reduced(x: np.ndarray, p: int) -> np.ndarray:
    return x - np.rint(x * np.float32(1 / p)) * np.float32(p)


def exact_scores(one: list[np.ndarray], other: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """All inner products between two sets of vectors, each given by its residues modulo every prime."""
    digits, factor, total = [], 1, None
    for a, b, p in zip(one, other, primes):
        digit, known = _reduced(a @ b.T, p), 1
        for d, q in zip(digits, primes):  # take off what the digits so far stand for, then divide by their primes
            digit = _reduced(digit - _reduced(d * np.float32(known), p), p)
            known = _symmetric(known * q, p)
        digit = _reduced(digit * np.float32(_symmetric(pow(factor, -1, p), p)), p)
        digits.append(digit)
        part = digit.astype(np.int64) * factor
        total = part if total is None else total + part
        factor *= p
    return total


def _symmetric(x: int, p: int) -> int:
    return (x + p // 2) % p - p // 2


def best_rows(anchors: tuple, rows: tuple, same_label: bool, keep: int) -> tuple[np.ndarray, ...]:
    """The `keep` best rows for each anchor and each of its windows, as (anchor, window, row, score) indexes and scores.

    `anchors` is (ids, labels, vectors, least, most), where column w of least and
    most bounds the scores of window w; `rows` is (ids, labels, vectors). Higher
    scores come first, then smaller ids. Rows are read in blocks by rising id. A
    row counts only if it beats what its window holds already, and blocks start
    small, so few scores have to be sorted.
    """
    ids, labels, vectors, least, most = anchors
    order = np.argsort(rows[0], kind="stable")
    row_ids, row_labels, row_vectors = (x[order] for x in rows)
    width = vectors.shape[1]
    largest = width * int(np.abs(vectors).max(initial=1)) * int(np.abs(row_vectors).max(initial=1))
    if largest >= _LONGEST:
        raise OverflowError("scores may exceed 2**55")
    primes = primes_for(width, largest)
    row_parts = [residues(row_vectors, p) for p in primes]
    found = []
    for a in range(0, len(ids), ANCHOR_BLOCK):
        own = slice(a, a + ANCHOR_BLOCK)
        parts = [residues(vectors[own], p) for p in primes]
        low, high = least[own] - 1, most[own]
        n, windows = low.shape
        best, best_row = np.full((n, windows, keep), _NONE), np.zeros((n, windows, keep), np.int64)
        at, size = 0, 128
        while at < len(row_ids):
            block = slice(at, at + size)
            scores = exact_scores(parts, [p[block] for p in row_parts], primes)
            fits = (labels[own][:, None] == row_labels[None, block]) == same_label
            fits &= ids[own][:, None] != row_ids[None, block]
            for w in range(windows):
                floor = np.maximum(low[:, w], best[:, w, -1])
                x, y = np.nonzero(fits & (scores > floor[:, None]) & (scores <= high[:, w, None]))
                if len(x):
                    _insert(best[:, w], best_row[:, w], x, y + at, scores[x, y])
            at, size = at + size, min(2 * size, ROW_BLOCK)
        x, w, k = np.nonzero(best > _NONE)
        found.append((x + a, w, order[best_row[x, w, k]], best[x, w, k]))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def _insert(best: np.ndarray, best_row: np.ndarray, x: np.ndarray, y: np.ndarray, score: np.ndarray) -> None:
    """Merge candidates (anchor x, row y) into the best rows of each anchor; earlier rows win ties."""
    touched, n = np.unique(x), best.shape[1]
    x = np.append(np.repeat(touched, n), x)
    y = np.append(best_row[touched].ravel(), y)
    score = np.append(best[touched].ravel(), score)
    order = np.lexsort((y, -score.clip(_NONE + 1), x))
    x, y, score = x[order], y[order], score[order]
    first = np.searchsorted(x, touched)[:, None] + np.arange(n)
    best[touched], best_row[touched] = score[first], y[first]


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Lists of numbers as rows; shorter ones are filled up with zeros."""
    lists = vectors.combine_chunks()
    size = np.diff(np.asarray(lists.offsets))
    out = np.zeros((len(size), max(size.max(initial=1), 1)), np.int64)
    out[np.arange(out.shape[1]) < size[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _wide(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def _compared(anchors: DataFrame, rows: DataFrame, same_label: bool, keep: int, percents: tuple[int, int] | None = None) -> DataFrame:
    """(anchor_id, window, id, score): the best rows that each cell of the grid has for each anchor and window.

    `anchors` and `rows` have id, label and vector. With `percents`, anchors also
    have `scores`, and each gives a window from the first to the second percentage of it.
    """
    n_rows, n_anchors = rows.count(), anchors.count()
    high = -(-n_anchors // CELL) or 1
    # More columns than needed serve small inputs, as long as copies of the anchors are no more than the rows.
    wide = max(-(-n_rows // CELL), min(shards(rows), n_rows // max(n_anchors, 1)), 1)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ("anchor_id", "window", "id", "score")
        if not len(left) or not len(right):
            return pa.table({c: np.zeros(0, np.int64) for c in names}).cast(schema)
        (ids, labels), (row_ids, row_labels) = ([t[c].to_numpy() for c in ("id", "label")] for t in (left, right))
        vectors, row_vectors = _matrix(left["vector"]), _matrix(right["vector"])
        width = max(vectors.shape[1], row_vectors.shape[1])
        if percents:
            scores = _matrix(left["scores"])
            least, most = -(-scores * percents[0] // 100), scores * percents[1] // 100
            most[np.arange(scores.shape[1]) >= left["n_scores"].to_numpy()[:, None]] = -_LONGEST
        else:
            least, most = np.full((len(ids), 1), -_LONGEST), np.full((len(ids), 1), _LONGEST)
        x, w, y, score = best_rows((ids, labels, _wide(vectors, width), least, most),
                                   (row_ids, row_labels, _wide(row_vectors, width)), same_label, keep)
        return pa.table(dict(zip(names, (ids[x], w, row_ids[y], score)))).cast(schema)

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        part = df.toDF(*df.columns).withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)))
        copied = part.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
        return copied.groupBy(F.col("row") * wide + F.col("column"))

    schema = pa.schema([("anchor_id", pa.int64()), ("window", pa.int32()), ("id", pa.int64()), ("score", pa.int64())])
    return (dealt(anchors, "row", high, "column", wide).cogroup(dealt(rows, "column", wide, "row", high))
            .applyInArrow(compare, "anchor_id long, window int, id long, score long"))


def _first(found: DataFrame, keys: list[str], keep: int) -> DataFrame:
    """The best rows over all cells with their `rank`, from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for vectors (vec_id, label, embedding).

    Each component x counts as floor(scale * x), and a score is the inner product
    with the anchor. Anchors are the rows that meet `is_anchor`. The positives of
    an anchor are the best `positives` other rows of its label; for each of them,
    the best `negatives` rows of other labels follow whose score lies between the
    two percentages of the positive's. Higher scores come first, then smaller ids.

    Rows with a null id, label, vector or component, or a component that is no
    finite number, take no part. Of rows that share an id, the one with the
    smallest label, then vector, counts. Shorter vectors are filled up with
    zeros. Scores beyond 2**55 end the job with an error. Other columns are ignored.
    """
    def whole(x: Column) -> Column:
        return F.floor(x.cast("double") * scale)

    def finite(x: Column) -> Column:
        return x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))

    rows = vectors.where(F.expr("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL") & F.forall("embedding", finite))
    rows = rows.select(F.col("vec_id").cast("long").alias("id"), F.struct(
        F.col("label").cast("long").alias("label"), F.transform("embedding", whole).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).alias("row"))
    rows = stored(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "vectors")
    anchors = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")

    chosen = stored(_first(_compared(anchors, rows, True, positives), ["anchor_id"], positives), "positives")
    scores = chosen.groupBy(F.col("anchor_id").alias("id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda p: p.score).alias("scores"))
    judged = anchors.join(scores, "id").withColumn("n_scores", F.size("scores"))
    found = _first(_compared(judged, rows, False, negatives, (least_percent, most_percent)), ["anchor_id", "window"], negatives)
    found = found.select("anchor_id", (F.col("window") + 1).alias("place"), "rank", F.col("id").alias("negative_id"),
                         F.col("score").alias("negative_score"))
    chosen = chosen.select("anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(chosen, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
