"""Near duplicates by MinHash, with an inverted join over signature coordinates.

Each document is a set of shingles (runs of words). Its MinHash signature has
COORDINATES numbers; two documents agree in about as many of them as their sets
have in common. Every document is posted under its coordinates' values, and
those that meet under enough of them are compared exactly.

Most postings are never read. Two documents that agree in MATCHES of n
coordinates also agree in one of the n - MATCHES + 1 rarest, so only those are
joined (prefix), and documents without enough shared values are left out
before (skip).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.components import components
from shopflow.llm.occurrences import dealt, identity, known, per_shard
from shopflow.llm.tables import free_name, shards, stored
from shopflow.llm.textarrays import binary_array, chunks, mix, texts_of, windows, words_of

# Documents that share 80 of 100 shingles agree in 32 of 40 coordinates on
# average, and in fewer than 22 about once in ten thousand pairs.
COORDINATES, MATCHES = 40, 22
SHINGLE, PERCENT = 5, 80
# Those that meet are looked at more closely before their sets are fetched: in
# a longer signature of one byte a number, such pairs agree in 192 of 240 on
# average, and in fewer than 167 about once in thirty thousand.
LONG_COORDINATES, LONG_MATCHES = 240, 167
# A set's parity bits, 64 to a number: each shingle flips one. Two sets differ in
# at least as many shingles as bits, which rules out pairs without losing any.
PARITY_BITS = 2048
# How many sets of a posting all its others are compared with first.
CENTRES = 4

# To sort the shingles of many texts at once, a text's place in the batch takes the upper bits of a hash.
OWNER_BITS, HASH_BITS = np.uint64(16), np.uint64(48)

_FACTORS = mix(np.arange(1, COORDINATES + LONG_COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def _sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of each text's shingle set, and the sets' hashes in rising order."""
    words, n = words_of(texts_of(texts, lower=True)), len(texts)
    hashes, count = words.hashes(), np.bincount(words.text, minlength=len(texts))
    owner, shingles = [], []
    for length in range(1, size + 1):  # a text with fewer words than a shingle is one shingle as a whole
        at, found = windows(hashes, words.text, length)
        if length < size:
            at, found = at[own := count[words.text[at]] == length], found[own] + np.uint64(length)
        owner.append(words.text[at])
        shingles.append(found)
    codes = np.concatenate(owner).astype(np.uint64) << HASH_BITS | np.concatenate(shingles) >> OWNER_BITS
    codes = np.sort(codes)
    codes = codes[np.append(True, codes[1:] != codes[:-1])[:len(codes)]]
    bounds = np.searchsorted(codes, np.arange(n).astype(np.uint64) << HASH_BITS)
    return np.append(bounds, len(codes)), codes << OWNER_BITS


def _least(codes: np.ndarray, bounds: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """MinHash numbers, 32 bits each: a row per non-empty set, a column per factor."""
    return np.stack([np.minimum.reduceat(codes * f, bounds) >> np.uint64(32) for f in factors], 1).astype(np.uint32)


def _parities(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Parity bits of each set: a row per non-empty set, a column per 64 bits."""
    width = np.uint64(PARITY_BITS // 64)
    bit = codes >> np.uint64(65 - PARITY_BITS.bit_length())
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    place = owner * width + (bit >> np.uint64(6))  # rises, as a set's hashes do
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1])[:len(place)])
    found = np.zeros((len(bounds) - 1) * int(width), np.uint64)
    if len(first):
        found[place[first]] = np.bitwise_xor.reduceat(np.uint64(1) << (bit & np.uint64(63)), first)
    return found.reshape(-1, int(width)).view(np.int64)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per document its place (doc, mark), and size, identity (node) and MinHash signature of its shingle set."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            bounds, codes = _sets(batch.column("text"), size)
            n, full = np.diff(bounds), np.flatnonzero(np.diff(bounds))
            numbers, node = np.zeros((len(n), COORDINATES), np.int32), np.zeros(len(n), np.uint64)
            if len(full):
                node[full] = mix(np.add.reduceat(mix(codes), bounds[full]))
                numbers[full] = _least(codes, bounds[full], _FACTORS[:COORDINATES]).view(np.int32)
            offsets = pa.array(np.arange(len(n) + 1) * COORDINATES, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("mark"), pa.array(n, pa.int64()), pa.array(node.view(np.int64)),
                 pa.ListArray.from_arrays(offsets, pa.array(numbers.ravel()))], ["doc", "mark", "n", "node", "signature"])

    return known(docs).mapInArrow(sign, "doc long, mark int, n long, node long, signature array<int>")


def postings(sets: DataFrame) -> DataFrame:
    """(value, node): each set under those of its rarest coordinate values that any partner must share one of."""
    posted = sets.select("node", F.posexplode("signature").alias("k", "number"))
    posted = posted.select("node", (F.shiftleft(F.col("k").cast("long"), 32) + F.col("number")).alias("value"))
    often = posted.withColumn("often", F.count("*").over(Window.partitionBy("value"))).where("often > 1")
    each = Window.partitionBy("node")
    ranked = (often.withColumn("shared", F.count("*").over(each)).where(F.col("shared") >= MATCHES)
              .withColumn("rank", F.row_number().over(each.orderBy("often", "value"))))
    return ranked.where(F.col("rank") <= F.col("shared") - MATCHES + 1).select("value", "node")


def shingles_of(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(node, shingles, long_signature, parity) of the documents in `wanted` (node, doc, mark), which have words."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            bounds, codes = _sets(batch.column("text"), size)
            numbers = _least(codes, bounds[:-1], _FACTORS[COORDINATES:]).astype(np.uint8).view(np.int8)
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))
                     for x in (numbers, _parities(codes, bounds))]
            yield pa.RecordBatch.from_arrays([batch.column("node"), binary_array(codes.view(np.uint8), bounds * 8), *lists],
                                             ["node", "shingles", "long_signature", "parity"])

    rows = known(docs).join(wanted, ["doc", "mark"]).select("node", "text").mapInArrow(
        collect, "node long, shingles binary, long_signature array<tinyint>, parity array<long>")
    return rows.dropDuplicates(["node"])


def common_shingles(sets: DataFrame) -> DataFrame:
    """(node, common, usual): how many of a set's shingles any other set has, too, and how central the set is.

    `usual` says how many sets of the same batch have a shingle of this one, in
    thousandths and on average. Of the variants of one text, the one with the
    fewest changes has the most.
    """
    n = shards(sets)
    # Both travel as one number: `usual` in the upper half.
    upper = np.int64(32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "shingles"):
            texts, node = texts_of(batch.column("shingles")), batch.column("node").to_numpy()
            codes, owner = texts.data.copy().view(np.uint64), np.repeat(node, np.diff(texts.bounds) // 8)
            order = np.argsort(codes, kind="stable")
            codes, owner = codes[order], owner[order]
            new = np.append(True, codes[1:] != codes[:-1])
            again = ~new | np.append(~new[1:], False)
            group = np.cumsum(new) - 1
            found, at, times = np.unique(owner[again], return_inverse=True, return_counts=True)
            usual = np.bincount(at, np.bincount(group)[group[again]], len(found)) * 1000 / times
            times = times + (usual.astype(np.int64) << upper)
            rows = [(k, None, found[own].tobytes(), times[own].astype(np.int64).tobytes())
                    for k, own in dealt((mix(found.view(np.uint64)) % np.uint64(n)).astype(np.int64), n)]
            # One entry per shingle goes on; where sets of this batch share it, they have been counted.
            codes, owner, counted = codes[new], owner[new], again[new]
            rows += [(k, codes[own].tobytes(), owner[own].tobytes(), (~counted[own]).astype(np.int64).tobytes())
                     for k, own in dealt((mix(codes) % np.uint64(n)).astype(np.int64), n)]
            yield pa.RecordBatch.from_pylist([dict(zip(("shard", "codes", "nodes", "counts"), r)) for r in rows], schema)

    def judge(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        done, rows = [r for r in rows if r["codes"] is None], [r for r in rows if r["codes"] is not None]
        codes = np.frombuffer(b"".join(r["codes"] for r in rows), np.uint64)
        _, at, times = np.unique(codes, return_inverse=True, return_counts=True)
        node = np.frombuffer(b"".join(r["nodes"] for r in rows + done), np.int64)
        count = np.frombuffer(b"".join(r["counts"] for r in rows + done), np.int64).copy()
        count[:len(codes)] *= times[at] > 1
        return added(node, count, deal=True)

    def added(node: np.ndarray, count: np.ndarray, deal: bool = False) -> pa.Table:
        found, at = np.unique(node, return_inverse=True)
        total = np.zeros(len(found), np.int64)
        np.add.at(total, at, count)
        if not deal:
            return pa.table({"node": found, "common": total & np.int64(2**32 - 1), "usual": total >> upper})
        rows = [(k, found[own].tobytes(), total[own].tobytes())
                for k, own in dealt((mix(found.view(np.uint64)) % np.uint64(n)).astype(np.int64), n)]
        return pa.Table.from_pylist([dict(zip(("shard", "nodes", "counts"), r)) for r in rows], pa.schema(
            [("shard", pa.int32()), ("nodes", pa.binary()), ("counts", pa.binary())]))

    def total(rows: pa.Table) -> pa.Table:
        return added(*[np.frombuffer(b"".join(rows[c].to_pylist()), np.int64) for c in ("nodes", "counts")])

    schema = pa.schema([("shard", pa.int32()), ("codes", pa.binary()), ("nodes", pa.binary()), ("counts", pa.binary())])
    counted = sets.mapInArrow(count, "shard int, codes binary, nodes binary, counts binary")
    return per_shard(per_shard(counted, judge, "shard int, nodes binary, counts binary"), total, "node long, common long, usual long")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are alike enough."""
    @F.arrow_udf("long")
    def shared(one: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array([len(np.intersect1d(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64),
                                            assume_unique=True)) for x, y in zip(one, other)], pa.int64())

    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b"))
    together = (F.octet_length("of_a") + F.octet_length("of_b")) / 8
    return (both.select("a", "b", together.alias("n"), shared("of_a", "of_b").alias("shared"))
            .where(100 * F.col("shared") >= percent * (F.col("n") - F.col("shared"))).select("a", "b"))


def _possible(percent: int) -> Column:
    """Whether sets x and y can be alike enough, by their sizes and how much of them others have."""
    most = F.least("x.common", "y.common")
    return 100 * most >= percent * (F.col("x.n") + F.col("y.n") - most)


def _met(some: DataFrame, others: DataFrame, percent: int, condition: Column) -> DataFrame:
    """Pairs (a, b) that meet in a posting, may be alike by their sizes and parity bits, and agree in enough coordinates."""
    differ = F.aggregate(F.zip_with("x.parity", "y.parity", lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda s, v: s + v)
    near = (100 + percent) * differ <= (100 - percent) * (F.col("x.n") + F.col("y.n"))
    agree = F.aggregate(F.zip_with("x.long_signature", "y.long_signature", lambda p, q: (p == q).cast("int")),
                        F.lit(0), lambda s, v: s + v)
    meet = (F.col("x.value") == F.col("y.value")) & condition & _possible(percent) & near & (agree >= LONG_MATCHES)
    return some.alias("x").join(others.alias("y"), meet).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def linked_sets(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """(node, component) of every set that is linked, directly or not, to one with a smaller number.

    A posting may hold thousands of variants of one text. So its sets are first
    compared with a few of them only: the most central one, whose shingles most
    of the others have, and some drawn by hash, which differ from posting to
    posting. That joins nearly all. Sets that are still apart from most of
    their posting are then compared with each of the others, so no link is lost.
    """
    posted = stored(postings(sets), "postings")
    wanted = posted.select("node").distinct().join(sets.select("node", "doc", "mark"), "node")
    shingles = stored(shingles_of(docs, wanted, size), "shingles")
    facts = (shingles.select("node", (F.octet_length("shingles") / 8).alias("n"), "long_signature", "parity")
             .join(common_shingles(shingles.select("node", "shingles")), "node")
             .where(100 * F.col("common") >= percent * F.col("n"))
             .join(posted.groupBy("node").agg(F.collect_list("value").alias("posted")), "node"))
    posted = stored(posted.join(facts, "node"), "postings")

    central = F.max(F.struct("usual", F.col("common") / F.col("n"), "node"))["node"]
    drawn = [F.max(F.struct(F.xxhash64("node", "value", F.lit(i)), "node"))["node"] for i in range(1, CENTRES)]
    centres = posted.groupBy("value").agg(F.array_distinct(F.array(central, *drawn)).alias("nodes"))
    centres = posted.join(centres.select("value", F.explode("nodes").alias("node")), ["value", "node"])
    met = _met(posted, centres, percent, F.expr("x.node <> y.node"))
    met = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    joined = components(confirmed(met, shingles, percent))

    apart = posted.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = apart.groupBy("value", "component").count()
    most = parts.groupBy("value").agg(F.max(F.struct("count", "component"))["component"].alias("most"), F.count("*").alias("parts"))
    apart = stored(apart.join(most.where("parts > 1").select("value", "most"), "value"), "postings")
    # Each pair counts in the first posting that it shares, and in no other.
    once = F.expr("x.component <> y.component AND (x.node < y.node OR y.component = y.most)"
                  " AND array_min(array_intersect(x.posted, y.posted)) = x.value")
    rest = _met(apart.where("component <> most"), apart, percent, once)
    return components(confirmed(rest, shingles, percent).union(joined.toDF("a", "b")))


def near_groups(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """(doc, mark, n_shingles, component) for each document (doc_id, text): the smallest id it is linked to.

    Texts are compared by their sets of `size`-word shingles, A to Z in lower
    case; a text of fewer words is one shingle. Two are linked if they have at
    least `percent` of 100 shingles of both in common, and a component is what
    links connect. A text without words is linked with nothing. `doc` is the
    id, with the largest number for null, and `mark` a hash of the text;
    rows that share an id but not a text are documents of their own.
    """
    signed = stored(signatures(docs, size), "signatures")
    sets = (signed.where("n > 0").groupBy("node").agg(F.min(F.struct("doc", "mark", "n", "signature")).alias("first"))
            .select("node", "first.*"))
    sets = stored(sets, "sets")
    grouped = (sets.select("node", "doc").join(linked_sets(docs, sets, size, percent), "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    smallest = grouped.groupBy("component").agg(F.min("doc").alias("smallest"))
    labels = grouped.join(smallest, "component").select("node", "smallest")
    return (signed.join(labels, "node", "left")
            .select("doc", "mark", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("doc")).alias("component")))


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Documents (doc_id, text, ...) without near duplicates of one with a smaller id.

    Columns stay as they are. Rows that repeat both id and text are kept or
    dropped together; of different texts that share an id and are linked, all
    are kept if any is. Null and empty texts are kept, and so is an empty table.
    """
    own_doc, own_mark = identity(docs)
    kept = near_groups(docs, size, percent).where("doc = component").select("doc", "mark").distinct()
    doc, mark = free_name(docs, "doc"), free_name(docs, "mark")
    kept = kept.toDF(doc, mark)
    return docs.join(kept, (own_doc == F.col(doc)) & (own_mark == F.col(mark)), "left_semi")
