"""Cut byte strings that occurred before, by prefix-free parsing.

Sorting every suffix of a corpus finds all its repeats, but highly repetitive
text makes most of that work repeat, too. Prefix-free parsing avoids it. A
rolling hash picks trigger positions by content alone, so copies of a passage
are cut into the same phrases wherever they stand. The phrases that differ
form a dictionary; where they occur is the parse.

- The parse settles whole phrases: every string of a phrase that occurred
  before, occurred before.
- What is left are first occurrences of phrases that have the same core but
  differ around it, as at the edges of a copied passage. Only their strings
  are compared one by one. Each is dealt by a hash of all its bytes, so equal
  strings meet, while those that merely share a core spread over all tasks,
  however many documents have it.

A phrase here covers all strings of `size` bytes that share a trigger: the one
whose hash is the smallest among the positions they can start from. Equal
strings thus always meet at equal cores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.occurrences import (PLACE_ROWS, Places, dealt, earliest, known, per_document, per_shard, place_rows, spans_of,
                                      with_places)
from shopflow.llm.tables import free_name, shards, stored
from shopflow.llm.textarrays import OTHER_CODES, Texts, binary_array, chunks, mix, pieces, ranges, texts_of

SIZE = 100
ROLL = 8
REACH = 64


def phrases(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of strings, trigger and text of each phrase; positions count over all texts.

    A phrase's strings start at its `count` first positions, and its trigger
    lies less than REACH positions after each of them.
    """
    lengths = np.diff(texts.bounds)
    starts = ranges(texts.bounds[:-1], np.maximum(lengths - size + 1, 0))
    if not len(starts):
        return starts, starts, starts, starts
    n = len(texts.data) - ROLL + 1
    rolled = np.ndarray(n, "<u8", np.ascontiguousarray(texts.data), strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    least = rolled >> np.uint64(32) << np.uint64(32) | np.arange(n, dtype=np.uint64)
    step = 1
    while step < REACH:
        least = np.append(np.minimum(least[:-step], least[step:]), least[-step:])
        step *= 2
    trigger = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.append(True, trigger[1:] != trigger[:-1]))
    start = starts[new]
    return start, np.diff(np.append(new, len(starts))), trigger[new], np.searchsorted(texts.bounds, start, "right") - 1


def _parsed(texts: Texts, size: int) -> tuple[np.ndarray, ...]:
    """Phrases with hashes of their core and of all their bytes."""
    start, count, trigger, text = phrases(texts, size)
    core = texts.hash_ranges(trigger, trigger + size - REACH + 1)
    whole = texts.hash_ranges(start, start + count + size - 1) + mix(trigger - start)
    return start, count, text, core, whole


PARSE_ROWS = PLACE_ROWS + ", contested boolean"


def parse_repeats(docs: DataFrame, size: int) -> DataFrame:
    """Phrases by place: those that occurred before, and contested ones, whose core also occurs in another phrase."""
    n = 2 * shards(docs)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            texts = texts_of(batch.column("text"))
            start, count, text, core, whole = _parsed(texts, size)
            places = Places(batch.column("doc").to_numpy()[text], batch.column("mark").to_numpy()[text],
                            start - texts.bounds[text], count)
            first = earliest(whole, places, whole_documents=False)
            rows = [(k, whole[first][own].tobytes(), (core[first][own] >> np.uint64(32)).astype("<u4").tobytes(),
                     places[first][own].packed()) for k, own in dealt((core[first] % np.uint64(n)).astype(np.int64), n)]
            if not first.all():
                rows.append((int(whole[0] % np.uint64(n)), None, None, places[~first].packed()))
            if rows:
                shard, *blobs = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), *[pa.array(b, pa.binary()) for b in blobs]],
                                                 ["shard", "whole", "core", "places"])

    def judge(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        again = Places.unpacked([r["places"] for r in rows if r["whole"] is None])
        rows = [r for r in rows if r["whole"] is not None]
        places = Places.unpacked([r["places"] for r in rows])
        whole = np.frombuffer(b"".join(r["whole"] for r in rows), np.uint64)
        core = np.frombuffer(b"".join(r["core"] for r in rows), "<u4")
        first = earliest(whole, places, whole_documents=False)
        again, places, core = Places.joined([again, places[~first]]), places[first], core[first]
        _, at, phrases_of_core = np.unique(core, return_inverse=True, return_counts=True)
        tables = [(again, False), (places[phrases_of_core[at] > 1], True)]
        return pa.concat_tables([t.append_column("contested", pa.array(np.full(len(t), flag)))
                                 for t, flag in ((place_rows(p, n), flag) for p, flag in tables)])

    return per_shard(known(docs).mapInArrow(parse, "shard int, whole binary, core binary, places binary"), judge, PARSE_ROWS)


def _ranks(key: np.ndarray, check: np.ndarray) -> np.ndarray:
    """A number for each pair of hashes, the same for equal pairs only."""
    order = np.lexsort((check, key))
    new = (np.diff(key[order]) != 0) | (np.diff(check[order]) != 0)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(np.append(False, new)[:len(order)])
    return rank


def string_repeats(docs: DataFrame, contested: DataFrame, size: int) -> DataFrame:
    """Places of strings in contested phrases that occurred before, found by comparing each string.

    Strings count as equal if two independent hashes of them are, 96 bits in all.
    """
    n = 2 * shards(docs)

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            texts = texts_of(batch.column("text"))
            spans = [spans_of(v) for v in batch.column("open").to_pylist()]
            text = np.repeat(np.arange(len(texts)), list(map(len, spans)))
            at, count = np.concatenate(spans).T
            text, at = np.repeat(text, count), ranges(at, count)
            start = at + texts.bounds[text]
            key = texts.hash_ranges(start, start + size)
            check = (texts.hash_ranges(start, start + size, OTHER_CODES) >> np.uint64(32)).astype("<u4")
            places = Places(batch.column("doc").to_numpy()[text], batch.column("mark").to_numpy()[text], at,
                            np.ones(len(at), np.int32))
            first = earliest(_ranks(key, check), places, whole_documents=False)
            rows = [(k, key[first][own].tobytes(), check[first][own].tobytes(), places[first][own].packed())
                    for k, own in dealt((key[first] % np.uint64(n)).astype(np.int64), n)]
            if not first.all():
                rows.append((int(key[0] % np.uint64(n)), None, None, places[~first].packed()))
            shard, *blobs = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), *[pa.array(b, pa.binary()) for b in blobs]],
                                             ["shard", "key", "check", "places"])

    def judge(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        again = Places.unpacked([r["places"] for r in rows if r["key"] is None])
        rows = [r for r in rows if r["key"] is not None]
        places = Places.unpacked([r["places"] for r in rows])
        rank = _ranks(np.frombuffer(b"".join(r["key"] for r in rows), np.uint64),
                      np.frombuffer(b"".join(r["check"] for r in rows), "<u4"))
        return place_rows(Places.joined([again, places[~earliest(rank, places, whole_documents=False)]]), n)

    opened = per_document(contested).withColumnRenamed("places", "open")
    rows = known(docs).join(opened, ["doc", "mark"]).mapInArrow(strings, "shard int, key binary, check binary, places binary")
    return per_shard(rows, judge, PLACE_ROWS)


def repeated_substrings(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """Places whose strings all start earlier, too: a place's strings start at its first, second, ... byte."""
    parse = stored(parse_repeats(docs, size), "parse")
    settled = parse.where(~F.col("contested")).drop("contested")
    return settled.union(string_repeats(docs, parse.where("contested").drop("contested"), size))


def _without(texts: Texts, found: list[bytes | None], size: int) -> pa.StructArray:
    cover = np.zeros(len(texts.data) + 1, np.int32)
    for k, value in enumerate(found):
        if value:
            spans = spans_of(value)
            np.add.at(cover, texts.bounds[k] + spans[:, 0], 1)
            np.add.at(cover, texts.bounds[k] + spans[:, 0] + spans[:, 1] + size - 1, -1)
    gone = np.cumsum(cover[:-1]) > 0
    begun = gone.copy()
    begun[1:] &= ~gone[:-1]
    heads = texts.bounds[:-1][np.diff(texts.bounds) > 0]
    begun[heads] = gone[heads]
    removed, runs = (np.diff(np.append(0, np.cumsum(flags))[texts.bounds]) for flags in (gone, begun))
    kept = binary_array(texts.data[~gone], np.append(0, np.cumsum(~gone))[texts.bounds])
    return pa.StructArray.from_arrays([kept, *[pa.array(c, pa.int64()) for c in (np.diff(texts.bounds), removed, runs)]],
                                      fields=list(_RESULT))


_RESULT = pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])


def drop_repeated_substrings(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """Documents (doc_id, text, ...) with `kept`: the text's bytes without those in a string that starts earlier, too.

    Strings of `size` bytes count, within one document's UTF-8 text. Earlier
    means in a document with a smaller id, or further ahead in the same one;
    overlaps count. Strings are judged on the texts as they came, not on what
    is left. `kept` is binary, since a cut may split a character; `n_bytes`,
    `n_removed` and `n_spans` count bytes before, bytes cut and cuts. The four
    replace input columns of these names. A null text counts as empty, a null
    id as the largest; texts that share an id are ordered by a hash, and rows
    that are equal in both are treated alike. An empty table stays empty.
    """
    docs = docs.drop(*_RESULT.names)

    @F.arrow_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, places in batches:
            done, at = [], 0
            for piece in pieces(texts):
                done.append(_without(texts_of(piece), places.slice(at, len(piece)).to_pylist(), size))
                at += len(piece)
            yield pa.concat_arrays(done) if done else pa.array([], _RESULT)

    name = free_name(docs, "places")
    found = with_places(docs, repeated_substrings(docs, size), name).withColumn(name, cut(F.col("text"), F.col(name)))
    return found.select(*docs.columns, *[F.col(name)[c].alias(c) for c in _RESULT.names])
