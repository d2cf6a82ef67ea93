"""Document fingerprints from spots: common words and the words that follow.

Prose is full of small words (the, de, und). Each starts a chain of the next
content words, and the set of these chains says what a text is about, whatever
its layout, links or punctuation. Two texts are as alike as the share of
chains they have in common (Jaccard). Sets whose lengths differ much cannot be
alike, so such pairs need not be compared at all.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shopflow.llm.tables import free_name, shards
from shopflow.llm.textarrays import Texts, chunks, mix, pieces, texts_of

# The most common words of English, French, German and Spanish.
ANCHORS = """
the of and to a in is that for it was on are as with be by at this have from or an not
le la les de des du et un une est dans que qui pour pas sur au par avec il elle en
der die das und ist von zu den mit ein eine nicht auf im für sich dem auch es als
el los las y del se una por con no su para al lo como más
""".split()
CHAIN = 2
# After so many words without an anchor, as in lists and tables, every word is one.
PATIENCE = 8

_LETTERS = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of each run of letters and digits."""
    inside = _LETTERS[texts.data]
    joined = inside.copy()
    joined[1:] &= inside[:-1]
    joined[:1] = False
    joined[texts.bounds[:-1][texts.bounds[:-1] < len(inside)]] = False
    start = np.flatnonzero(inside & ~joined)
    ends = inside.copy()
    ends[:-1] &= ~joined[1:]
    return texts.hash_ranges(start, np.flatnonzero(ends) + 1), np.searchsorted(texts.bounds, start, "right") - 1


def _anchor_hashes() -> np.ndarray:
    words = texts_of(pa.array(ANCHORS))
    return np.unique(words.hash_ranges(words.bounds[:-1], words.bounds[1:]))


def spots(array: pa.Array) -> np.ndarray:
    """The distinct chains of all texts in rising order: index of the text times 2**32 plus a 32-bit hash.

    A text without any word has one chain, a hash of the whole text.
    """
    texts = texts_of(array, lower=True)
    word, text = _tokens(texts)
    place = np.arange(len(word))
    first = np.searchsorted(text, np.arange(len(texts)))
    common = np.isin(word, _anchor_hashes())
    last = np.maximum.accumulate(np.where(common, place, -1)) if len(word) else place
    anchor = common | (place - np.maximum(last, first[text] - 1) > PATIENCE)
    content = np.flatnonzero(~common)
    at, code = np.flatnonzero(anchor | (place == first[text])), None
    follow = np.searchsorted(content, at, "right")
    code = word[at].copy()
    for k in range(CHAIN):
        next_word = content[np.minimum(follow + k, len(content) - 1)] if len(content) else np.zeros(len(at), np.int64)
        there = (follow + k < len(content)) & (text[next_word] == text[at]) if len(content) else np.zeros(len(at), bool)
        code = mix(code) + np.where(there, word[next_word], np.uint64(k)) if len(word) else code
    bare = np.setdiff1d(np.arange(len(texts)), text)
    whole = texts.hash_ranges(texts.bounds[bare], texts.bounds[bare + 1])
    owner, code = np.concatenate([text[at], bare]), np.concatenate([mix(code), whole])
    return np.unique(owner.astype(np.uint64) << np.uint64(32) | code >> np.uint64(32))


def _fingerprint(array: pa.Array) -> pa.Array:
    found = spots(array)
    cut = np.searchsorted(found, np.arange(len(array) + 1).astype(np.uint64) << np.uint64(32))
    codes = found.astype("<u4")
    return pa.array([f"{b - a}:{base64.b64encode(codes[a:b]).decode()}" for a, b in zip(cut, cut[1:])], pa.string())


@F.arrow_udf(StringType())
def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A text's fingerprint: the number of its chains, a colon, and their hashes in rising order (base64).

    Equal texts have equal fingerprints. A null text counts as empty.
    """
    for batch in batches:
        done = [_fingerprint(piece) for piece in pieces(batch)]
        yield pa.concat_arrays(done) if done else pa.array([], pa.string())


def _sets(prints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Length of each fingerprint's set, and all hashes, each with its row in the upper half."""
    blobs = [base64.b64decode(p.partition(":")[2]) for p in prints.to_pylist()]
    size = np.array([len(b) // 4 for b in blobs], np.int64)
    codes = np.frombuffer(b"".join(blobs), "<u4").astype(np.uint64)
    return size, np.repeat(np.arange(len(size)).astype(np.uint64) << np.uint64(32), size) | codes


def _likeness(one: pa.Array, other: pa.Array, floor: float = 0.0) -> np.ndarray:
    (size_a, all_a), (size_b, all_b) = _sets(pc.fill_null(one, "0:")), _sets(pc.fill_null(other, "0:"))
    longer, shorter = np.maximum(np.maximum(size_a, size_b), 1), np.minimum(size_a, size_b)
    open_ = shorter >= floor * longer
    both = np.intersect1d(all_a[np.repeat(open_, size_a)], all_b[np.repeat(open_, size_b)], assume_unique=True)
    shared = np.bincount((both >> np.uint64(32)).astype(np.int64), minlength=len(size_a))
    return shared / np.maximum(size_a + size_b - shared, 1)


def likeness(one: Column, other: Column, floor: float = 0.0) -> Column:
    """Jaccard likeness of two fingerprints, 0 to 1.

    With a `floor`, pairs that cannot reach it by the lengths of their sets
    are not compared and get 0. Null fingerprints give 0.
    """
    @F.arrow_udf("double")
    def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for a, b in batches:
            yield pa.array(_likeness(a, b, floor))

    return compare(one, other)


def compare_in_order(rows: DataFrame, version: str, copy: str) -> DataFrame:
    """Fingerprint each text once and compare it with another version of it and with the text of the row after it.

    `rows` has text, a column `version` with the other text, and the marks and
    order that `with_next` leaves with `copies`. The three give way to
    fingerprint, version_fingerprint, to_version and to_next, the last two being
    likenesses. One Python step does it all, so fingerprints are never moved.
    """
    others = [c for c in rows.columns if c not in ("text", version, copy)]

    def finished(batch: pa.RecordBatch, own: pa.Array, after: pa.Array) -> pa.RecordBatch:
        other = _fingerprint(batch.column(version))
        done = [own, other, pa.array(_likeness(own, other)), pa.array(_likeness(own, pa.concat_arrays([own[1:], after[:1]])))]
        names = ["fingerprint", "version_fingerprint", "to_version", "to_next"]
        whole = pa.RecordBatch.from_arrays([batch.column(c) for c in others] + done, others + names)
        return whole.filter(pc.invert(batch.column(copy)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in chunks(batches, "text"):
            own = _fingerprint(batch.column("text"))
            if last:
                yield finished(*last, own)
            last = batch, own
        if last:
            yield finished(*last, last[1])  # the last row is a copy

    kinds = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in others)
    return rows.mapInArrow(compare, f"{kinds}, fingerprint string, version_fingerprint string, to_version double, to_next double")


def with_next(docs: DataFrame, copies: str | None = None, blocks_per_shard: int = 4) -> DataFrame:
    """Documents (doc_id, text, ...) with `next_text`, the text of the next one by descending id.

    The last document's next is the first. Ids are cut into blocks of about
    equal size. Each block also gets a copy of the first document of the block
    after it, so every text is moved once and blocks are worked on alone. A null
    id counts as the smallest; documents that share an id are ordered by a hash
    of their text. An input column named next_text is replaced. With `copies`,
    the copied rows stay, in order behind their block, marked in a column of that name.
    """
    docs = docs.drop("next_text")
    block, guest, place = (free_name(docs, c) for c in ("block", "guest", "place"))
    number = F.coalesce(F.col("doc_id"), F.lit(-2**63))
    n = blocks_per_shard * shards(docs)
    found = docs.agg(F.percentile_approx(number, [k / n for k in range(1, n)] or [0.5], 20 * n), F.max(number)).first()
    # Each limit is the largest id of its block, and so the first document of it.
    limits = sorted({*(found[0] or []), *([found[1]] if found[1] is not None else [])})
    first = F.array(*map(F.lit, limits)) if limits else F.array(F.lit(0))
    own = F.size(F.filter(first, lambda limit: limit < number))
    blocks = F.when(F.get(first, own) == number, F.array(own, F.pmod(own + 1, F.lit(max(len(limits), 1))))).otherwise(F.array(own))

    dealt = docs.select("*", F.posexplode(blocks).alias(guest, block)).withColumn(place, F.xxhash64("text"))
    order = [F.col(guest), F.col("doc_id").desc_nulls_last(), F.col(place)]
    line = Window.partitionBy(block).orderBy(*order)
    # Sorted here, so that the order holds even where next_text is not used.
    rows = dealt.repartition(block).sortWithinPartitions(block, *order)
    rows = rows.withColumn("next_text", F.lead(F.coalesce("text", F.lit(""))).over(line))
    if copies:
        return rows.withColumn(copies, F.col(guest) > 0).drop(block, guest, place)
    return rows.where(F.col(guest) == 0).drop(block, guest, place)
