"""Cut passages that an earlier document has word for word.

A passage is any run of `size` words. Most passages of a corpus occur once, so
a count-min sketch goes first: every task counts its passages in cells chosen
by hashes, and the cells of all tasks are added up. A passage whose cells say
"once" is unique, for cells never count too little. Only the others are
compared exactly, by a full hash, in a second pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.occurrences import PLACE_ROWS, Places, dealt, earliest, known, per_shard, place_rows, spans_of, with_places
from shopflow.llm.tables import free_name, shards
from shopflow.llm.textarrays import Texts, binary_array, chunks, mix, pack, pieces, texts_of, unpack, windows, words_of

WORDS = 13
# The sketch has two rows of 2**28 cells. What tasks get of it, one bit a cell,
# takes 64 MB for any input; beyond some hundred million passages it lets more
# of them through to the exact comparison, and loses none.
CELL_BITS = 28
PART_BITS = 24
FLUSH = 4_000_000


def _cells(passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The passages' cells in each row of the sketch; those of the second row follow the first's."""
    shift = np.uint64(64 - CELL_BITS)
    return passages >> shift, (mix(passages) >> shift) + np.uint64(1 << CELL_BITS)


def _passages(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word (counted within the text) and hash of each passage."""
    words = words_of(texts_of(texts))
    at, passages = windows(words.hashes(), words.text, size)
    text = words.text[at]
    return text, at - np.searchsorted(words.text, np.arange(len(texts)))[text], passages


def repeated_cells(docs: DataFrame, size: int = WORDS) -> np.ndarray:
    """The merged sketch of all passages, as one bit per cell: set if it counted two or more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in chunks(batches, "text"):
            waiting.append(_passages(batch.column("text"), size)[2])
            held += len(waiting[-1])
            if held >= FLUSH:
                yield from counted(np.concatenate(waiting))
                waiting, held = [], 0
        if held:
            yield from counted(np.concatenate(waiting))

    def counted(passages: np.ndarray) -> Iterator[pa.RecordBatch]:
        for cells in _cells(passages):
            cells = np.sort(cells)
            again = np.append(False, cells[1:] == cells[:-1])
            for part, own in dealt((cells >> np.uint64(PART_BITS)).astype(np.int64), 1 << (CELL_BITS + 1 - PART_BITS)):
                own, more = cells[own], again[own]
                blob = pack(own[~more].astype(np.int32) & ((1 << PART_BITS) - 1),
                            np.unique(own[more]).astype(np.int32) & ((1 << PART_BITS) - 1))
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "cells": [blob]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, counts = None, np.zeros(1 << PART_BITS, np.uint8)

        def done() -> pa.RecordBatch:
            bits = zstandard.compress(np.packbits(counts > 1).tobytes(), 1)
            return pa.RecordBatch.from_pydict({"part": pa.array([at], pa.int32()), "cells": [bits]})

        for batch in batches:
            for part, blob in zip(batch.column("part").to_pylist(), batch.column("cells")):
                if part != at:
                    if at is not None:
                        yield done()
                    at = part
                    counts[:] = 0
                once, twice = unpack(blob.as_py(), np.int32, np.int32)
                counts[once] += counts[once] < 2
                counts[twice] = 2
        if at is not None:
            yield done()

    parts = 1 << (CELL_BITS + 1 - PART_BITS)
    schema = "part int, cells binary"
    sketch = known(docs).select("text").mapInArrow(count, schema).repartition(parts, "part").sortWithinPartitions("part")
    bits = np.zeros((parts, 1 << (PART_BITS - 3)), np.uint8)
    for row in sketch.mapInArrow(merge, schema).toLocalIterator():
        bits[row.part] = np.frombuffer(zstandard.decompress(row.cells), np.uint8)
    return bits.ravel()


def repeated_passages(docs: DataFrame, size: int = WORDS) -> DataFrame:
    """Places, in words, of passages that also start in a document with a smaller id."""
    bits = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, size))
    n = 2 * shards(docs)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = bits.value
        for batch in chunks(batches, "text"):
            text, at, passages = _passages(batch.column("text"), size)
            maybe = np.ones(len(passages), bool)
            for cells in _cells(passages):
                maybe &= (sketch[cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
            text, at, passages = text[maybe], at[maybe], passages[maybe]
            places = Places(batch.column("doc").to_numpy()[text], batch.column("mark").to_numpy()[text], at,
                            np.full(len(at), size))
            # What repeats within the batch is settled here, so a passage that is everywhere reaches its shard once a batch.
            first = earliest(passages, places, whole_documents=True)
            rows = [(k, passages[first][own].tobytes(), places[first][own].packed())
                    for k, own in dealt((mix(passages[first]) % np.uint64(n)).astype(np.int64), n)]
            if not first.all():
                rows.append((int(passages[0] % np.uint64(n)), None, places[~first].packed()))
            if rows:
                shard, keys, blobs = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), pa.array(keys, pa.binary()),
                                                  pa.array(blobs, pa.binary())], ["shard", "keys", "places"])

    def judge(rows: pa.Table) -> pa.Table:
        keys, blobs = rows["keys"].to_pylist(), rows["places"].to_pylist()
        settled = Places.unpacked([b for k, b in zip(keys, blobs) if k is None])
        places = Places.unpacked([b for k, b in zip(keys, blobs) if k is not None])
        passages = np.frombuffer(b"".join(k for k in keys if k is not None), np.uint64)
        return place_rows(Places.joined([settled, places[~earliest(passages, places, whole_documents=True)]]), n)

    return per_shard(known(docs).mapInArrow(find, "shard int, keys binary, places binary"), judge, PLACE_ROWS)


def _without(texts: Texts, found: list[bytes | None]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts without the words in the places found, left words joined by one space; words before and cut."""
    words = words_of(texts)
    first = np.searchsorted(words.text, np.arange(len(texts) + 1))
    cover = np.zeros(len(words.start) + 1, np.int64)
    for k, value in enumerate(found):
        if value:
            spans = spans_of(value)
            np.add.at(cover, first[k] + spans[:, 0], 1)
            np.add.at(cover, first[k] + spans[:, 0] + spans[:, 1], -1)
    kept = np.cumsum(cover[:-1]) == 0
    start, end, text = words.start[kept], words.end[kept], words.text[kept]
    # Keep one character after each word but a text's last: it is white space and becomes the space between.
    end = end + np.append(text[1:] == text[:-1], False)[:len(text)]
    data, inside = texts.data.copy(), np.zeros(len(texts.data) + 1, np.int8)
    data[end[:-1][text[1:] == text[:-1]] - 1] = 32
    inside[start] += 1
    inside[end] -= 1
    mask = np.cumsum(inside[:-1], dtype=np.int8) > 0
    bounds = np.append(0, np.cumsum(mask))[texts.bounds]
    count = np.diff(first)
    return binary_array(data[mask], bounds, pa.string()), count, count - np.bincount(text, minlength=len(texts))


def drop_repeated_passages(docs: DataFrame, size: int = WORDS) -> DataFrame:
    """Documents (doc_id, text, ...) without words covered by a passage that starts in a document with a smaller id.

    Words are runs of characters other than white space, compared exactly;
    passages are judged on the texts as they came, not on what is left. `text`
    becomes the remaining words joined by one space; `n_words` and `n_removed`
    count words before and removed, and replace input columns of these names.
    A null text counts as empty, a null id as the largest. Documents that
    share an id do not remove each other's words. An empty table stays empty.
    """
    docs = docs.drop("n_words", "n_removed")

    @F.arrow_udf("text string, n_words long, n_removed long")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])
        for texts, places in batches:
            done, at = [], 0
            for piece in pieces(texts):
                text, count, removed = _without(texts_of(piece), places.slice(at, len(piece)).to_pylist())
                done.append(pa.StructArray.from_arrays([text, pa.array(count, pa.int64()), pa.array(removed, pa.int64())],
                                                       fields=list(kind)))
                at += len(piece)
            yield pa.concat_arrays(done) if done else pa.array([], kind)

    name = free_name(docs, "places")
    found = with_places(docs, repeated_passages(docs, size), name)
    done = found.withColumn(name, cut(F.col("text"), F.col(name)))
    return done.select(*[F.col(name)["text"].alias("text") if c == "text" else F.col(c) for c in docs.columns],
                       F.col(name)["n_words"].alias("n_words"), F.col(name)["n_removed"].alias("n_removed"))
