"""Places in documents, sent to the tasks that compare them and back.

Operators that look for repeated passages deal hashes of passages to shards,
one task each, which say where a passage occurred before. Places travel in
compact blobs; what comes back is gathered per document and joined to its
text. A document is known by its id and a short hash of its text, so rows
that share an id but not a text stay apart. A null id counts as the largest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.tables import free_name
from shopflow.llm.textarrays import binary_array, mix, pack, unpack


@dataclass
class Places:
    """Spans of documents: id and text hash of the document, start and length of the span."""

    doc: np.ndarray
    mark: np.ndarray
    at: np.ndarray
    size: np.ndarray

    def __getitem__(self, chosen: np.ndarray) -> Places:
        return Places(self.doc[chosen], self.mark[chosen], self.at[chosen], self.size[chosen])

    def __len__(self) -> int:
        return len(self.doc)

    def packed(self) -> bytes:
        """As a blob; small if the places are in order of document and start."""
        new = np.flatnonzero(np.append(True, (np.diff(self.doc) != 0) | (np.diff(self.mark) != 0))[:len(self)])
        count = np.diff(np.append(new, len(self)))
        return pack(self.doc[new].astype(np.int64), self.mark[new].astype(np.int32), count.astype(np.int32),
                    self.at.astype(np.int32), self.size.astype(np.int32))

    @classmethod
    def unpacked(cls, blobs: list[bytes]) -> Places:
        parts = [unpack(b, np.int64, np.int32, np.int32, np.int32, np.int32) for b in blobs]
        if not parts:
            return cls(np.zeros(0, np.int64), *[np.zeros(0, np.int32)] * 3)
        doc, mark, count, at, size = map(np.concatenate, zip(*parts))
        return cls(np.repeat(doc, count), np.repeat(mark, count), at, size)

    @classmethod
    def joined(cls, parts: list[Places]) -> Places:
        return cls(*[np.concatenate([getattr(p, c) for p in parts]) for c in ("doc", "mark", "at", "size")])


def earliest(keys: np.ndarray, places: Places, whole_documents: bool) -> np.ndarray:
    """Whether each place is the earliest with its key.

    By document id, then by start; with `whole_documents`, every place in the
    document with the smallest id is.
    """
    order = np.lexsort((places.at, places.mark, places.doc, keys))
    key, doc = keys[order], places.doc[order]
    new = np.append(True, key[1:] != key[:-1])[:len(key)]
    if whole_documents:
        group = np.cumsum(new) - 1
        first = doc == doc[new][group] if len(key) else new
    else:
        first = new
    out = np.empty(len(keys), bool)
    out[order] = first
    return out


def known(docs: DataFrame) -> DataFrame:
    """(doc, mark, text) of documents (doc_id, text)."""
    return docs.select(*identity(docs), F.coalesce(F.col("text"), F.lit("")).alias("text"))


def identity(docs: DataFrame) -> tuple[Column, Column]:
    return (F.coalesce(docs["doc_id"].cast("long"), F.lit(2**63 - 1)).alias("doc"),
            F.hash(F.coalesce(docs["text"], F.lit(""))).alias("mark"))


PLACE_ROWS = "shard int, places binary"


def place_rows(places: Places, n: int) -> pa.Table:
    """Places as a few blobs, dealt to `n` shards by document."""
    places = places[np.lexsort((places.at, places.mark, places.doc))]
    rows = [(k, places[own].packed()) for k, own in dealt((mix(places.doc) % np.uint64(n)).astype(np.int64), n)]
    return pa.table({"shard": pa.array([k for k, _ in rows], pa.int32()), "places": pa.array([b for _, b in rows], pa.binary())})


def per_document(rows: DataFrame) -> DataFrame:
    """(doc, mark, places): start and length of all places of each document, from the results of several tasks."""
    def join(table: pa.Table) -> pa.Table:
        places = Places.unpacked(table["places"].to_pylist())
        places = places[np.lexsort((places.at, places.mark, places.doc))]
        new = np.flatnonzero(np.append(True, (np.diff(places.doc) != 0) | (np.diff(places.mark) != 0))[:len(places)])
        spans = np.ascontiguousarray(np.stack([places.at, places.size], 1).astype("<i4")).view(np.uint8).ravel()
        return pa.table({"doc": places.doc[new], "mark": places.mark[new].astype(np.int32),
                         "places": binary_array(spans, np.append(new, len(places)) * 8)})

    return per_shard(rows, join, "doc long, mark int, places binary")


def spans_of(value: bytes | None) -> np.ndarray:
    """Start and length, as rows, of the places found for one document."""
    return np.frombuffer(value or b"", "<i4").reshape(-1, 2).astype(np.int64)


def with_places(docs: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """Add the places found for each document as a column, null for none."""
    doc, mark = (free_name(docs, c) for c in ("doc", "mark"))
    own_doc, own_mark = identity(docs)
    found = per_document(rows).toDF(doc, mark, name)
    return docs.join(found, (own_doc == F.col(doc)) & (own_mark == F.col(mark)), "left").drop(doc, mark)


def per_shard(rows: DataFrame, judge: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Give each shard's rows to one call of `judge`."""
    return rows.groupBy("shard").applyInArrow(judge, schema)


def dealt(shard: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the indexes of what is dealt to it, in their order."""
    order = np.argsort(shard, kind="stable")
    cut = np.searchsorted(shard[order], np.arange(n + 1))
    return ((k, order[a:b]) for k, (a, b) in enumerate(zip(cut, cut[1:])) if b > a)
