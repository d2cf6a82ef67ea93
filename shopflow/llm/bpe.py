"""Byte-level BPE: texts to token ids and back.

The vocabulary is a file of ranks in the format of the tiktoken library: one
line per token, base64 of its bytes and its rank, which is also its id. A text
is first cut by a pattern into pre-tokens. Most pre-tokens are tokens
themselves; those are looked up in a minimal perfect hash table, a whole batch
at a time. The others are merged byte by byte: the neighbours with the lowest
rank first, kept in a heap over a linked list.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.textarrays import Texts, binary_array, mix, pieces, ranges, texts_of

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Merged pre-tokens that a task remembers before it starts afresh.
REMEMBERED = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks file at `path`, on the machine that starts the job."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _heads(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Up to eight bytes from each start, as one number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[start]
    cut = (8 - np.minimum(end - start, 8)).astype(np.uint64) * np.uint64(8)
    return (eight << cut) >> cut


@dataclass
class TokenTable:
    """A minimal perfect hash from tokens to ids, with the tokens' bytes for decoding.

    Each hash falls into a group; the group's number says how its members go
    to slots of their own. A negative number is the slot itself.
    """

    group: np.ndarray
    ids: np.ndarray
    hashes: np.ndarray
    heads: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def build(cls, ranks: dict[bytes, int]) -> TokenTable:
        tokens = sorted(ranks, key=ranks.get)
        ids = np.array([ranks[t] for t in tokens], np.int64)
        texts = texts_of(pa.array(tokens, pa.binary()))
        start, end, n = texts.bounds[:-1], texts.bounds[1:], len(tokens)
        hashes, heads = texts.hash_ranges(start, end), _heads(texts.data, start, end)
        group, slot = np.zeros(n + 1, np.int64), np.full(n, -1)
        members = [[] for _ in group]
        for k, g in enumerate((hashes % np.uint64(len(group))).tolist()):
            members[g].append(k)
        free = np.ones(n, bool)
        for g in sorted(range(len(group)), key=lambda g: -len(members[g])):
            own = members[g]
            if len(own) < 2:
                break
            while True:
                group[g] += 1
                to = _spread(hashes[own], group[g], n)
                if free[to].all() and len(set(to.tolist())) == len(own):
                    free[to], slot[own] = False, to
                    break
        for (own, g), to in zip(((m[0], g) for g, m in enumerate(members) if len(m) == 1), np.flatnonzero(free)):
            group[g], slot[own] = -1 - to, to
        order = np.argsort(slot)
        size = int(ids.max(initial=-1)) + 1
        by_id = np.zeros(size, np.int64)
        by_id[ids] = end - start
        bounds = np.concatenate([[0], np.cumsum(by_id)])
        data = np.zeros(len(texts.data), np.uint8)
        data[ranges(bounds[ids], end - start)] = texts.data
        return cls(group, ids[order], hashes[order], heads[order], data, bounds)

    def look_up(self, texts: Texts, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The id of each byte range that is a token, else -1; and the ranges' hashes."""
        hashes = texts.hash_ranges(start, end)
        to = self.group[hashes % np.uint64(len(self.group))]
        slot = np.where(to < 0, -1 - to, _spread(hashes, to, len(self.ids)))
        found = (self.hashes[slot] == hashes) & (self.heads[slot] == _heads(texts.data, start, end))
        return np.where(found, self.ids[slot], -1), hashes

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the tokens end to end, and each token's length."""
        size = self.bounds[ids + 1] - self.bounds[ids]
        return self.data[ranges(self.bounds[ids], size)], size


def _spread(hashes: np.ndarray, number: np.ndarray | int, slots: int) -> np.ndarray:
    step = np.asarray(number, np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mix(hashes ^ step) % np.uint64(slots)).astype(np.int64)


class Merger:
    """Joins the bytes of pre-tokens into tokens.

    A heap entry is one number: the rank of a pair of neighbours, then the
    place where it starts. The rank names the token, so it also gives the end.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = [0] * (max(ranks.values(), default=-1) + 1)
        self.of_byte = [ranks.get(bytes([b]), 0) for b in range(256)]
        self.of_pair = np.full(1 << 16, -1, np.int64)
        for token, rank in ranks.items():
            self.size[rank] = len(token)
            if len(token) == 2:
                self.of_pair[token[0] << 8 | token[1]] = rank

    def merge_all(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[list[int]]:
        """Token ids of each byte range."""
        if not len(start):
            return []
        pairs = end - start - 1
        at = ranges(start, pairs)
        rank = self.of_pair[data[at].astype(np.int64) << 8 | data[at + 1]]
        known = rank >= 0
        heaps = (rank << 32 | at - np.repeat(start, pairs))[known].tolist()
        bounds = np.concatenate([[0], np.cumsum(known)])[np.concatenate([[0], np.cumsum(pairs)])].tolist()
        raw = data.tobytes()
        return [self._merge(raw[a:b], heaps[lo:hi])
                for a, b, lo, hi in zip(start.tolist(), end.tolist(), bounds, bounds[1:])]

    def _merge(self, piece: bytes, heap: list[int]) -> list[int]:
        """Join the pair of neighbours with the lowest rank, leftmost first, until none is left."""
        length, rank_of, size = len(piece), self.ranks.get, self.size
        ids = [self.of_byte[b] for b in piece]
        ends, before = [*range(1, length + 1)], [*range(-1, length - 1)]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            end, middle = i + size[rank], ends[i]
            if not i < middle < end or ends[middle] != end:
                continue  # one of the two has been joined to another since
            ids[i], ends[i], ends[middle] = rank, end, 0
            if end < length:
                before[end] = i
                if (rank := rank_of(piece[i:ends[end]])) is not None:
                    heappush(heap, rank << 32 | i)
            if i and (rank := rank_of(piece[(left := before[i]):end])) is not None:
                heappush(heap, rank << 32 | left)
        return [rank for rank, end in zip(ids, ends) if end]


class Encoder:
    def __init__(self, ranks: dict[bytes, int], table: TokenTable, pattern: str = PATTERN):
        self.merger, self.table, self.cut = Merger(ranks), table, regex.compile(pattern).findall
        self.merged: dict[bytes, bytes] = {}

    def _merged(self, texts: Texts, start: np.ndarray, end: np.ndarray) -> list[bytes]:
        """Token ids of each byte range, four bytes each; short ranges are remembered."""
        raw = texts.data.tobytes()
        found = [raw[a:b] for a, b in zip(start.tolist(), end.tolist())]
        done = list(map(self.merged.get, found))
        new = np.array([k for k, ids in enumerate(done) if ids is None], np.int64)
        if len(self.merged) + len(new) > REMEMBERED:
            self.merged.clear()
        for k, ids in zip(new.tolist(), self.merger.merge_all(texts.data, start[new], end[new])):
            done[k] = pack(f"<{len(ids)}I", *ids)
            if len(found[k]) < 100:
                self.merged[found[k]] = done[k]
        return done

    def encode(self, array: pa.Array) -> pa.Array:
        """Token ids of each text as little-endian unsigned 32-bit numbers."""
        texts = texts_of(array)
        cut = [list(map(len, self.cut(text))) if text else [] for text in array.to_pylist()]
        counts = np.array(list(map(len, cut)), np.int64)
        characters = np.append(np.flatnonzero((texts.data & 0xC0) != 0x80), len(texts.data))
        end = characters[np.cumsum(np.fromiter((n for sizes in cut for n in sizes), np.int64, int(counts.sum())))]
        start = np.concatenate([[0], end[:-1]]) if len(end) else end
        ids, hashes = self.table.look_up(texts, start, end)
        size = np.ones(len(ids), np.int64)
        rest = np.flatnonzero(ids < 0)
        _, first, same = np.unique(hashes[rest], return_index=True, return_inverse=True)
        merged = self._merged(texts, start[rest[first]], end[rest[first]])
        long = np.array(list(map(len, merged)), np.int64) // 4
        size[rest] = long[same]
        at = np.cumsum(size) - size
        out = np.zeros(int(size.sum()), "<u4")
        out[at[ids >= 0]] = ids[ids >= 0]
        source = np.cumsum(long) - long
        out[ranges(at[rest], size[rest])] = np.frombuffer(b"".join(merged), "<u4")[ranges(source[same], size[rest])]
        ends = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(counts)])]
        return binary_array(out.view(np.uint8), ends * 4)


class Bpe:
    """Column functions `encode` and `decode` for one vocabulary, which is sent to every machine once."""

    def __init__(self, spark: SparkSession, ranks_path: str, pattern: str = PATTERN):
        ranks = read_ranks(ranks_path)
        table = TokenTable.build(ranks)
        arrays = [getattr(table, f.name) for f in fields(table)]
        self._shared, self._pattern = spark.sparkContext.broadcast((ranks, arrays)), pattern

    def encode(self, text: Column) -> Column:
        """Binary column of token ids, four bytes each, lowest first; a null text counts as empty."""
        shared, pattern = self._shared, self._pattern

        @F.arrow_udf("binary")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            ranks, arrays = shared.value
            encoder = Encoder(ranks, TokenTable(*arrays), pattern)
            for batch in batches:
                yield _in_pieces(batch, encoder.encode)

        return encode_texts(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids in the form of `encode` stand for; null gives none."""
        shared = self._shared

        @F.arrow_udf("binary")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            table = TokenTable(*shared.value[1])
            for batch in batches:
                yield _in_pieces(batch, lambda part: _decoded(table, part))

        return decode_ids(ids)


def _decoded(table: TokenTable, part: pa.Array) -> pa.Array:
    texts = texts_of(part)
    data, size = table.decode(texts.data.copy().view("<u4").astype(np.int64))
    return binary_array(data, np.concatenate([[0], np.cumsum(size)])[texts.bounds // 4])


def _in_pieces(batch: pa.Array, function: Callable[[pa.Array], pa.Array]) -> pa.Array:
    done = [function(part) for part in pieces(batch, 1 << 20)]
    return pa.concat_arrays(done) if done else pa.array([], pa.binary())


def default_ranks_path() -> str:
    """The multilingual ranks in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Documents with `tokens`, the ids of the whole text, and `n_tokens`.

    Without a path, takes `default_ranks_path`. Null and empty texts have no
    tokens. Input columns of these two names are replaced; all other columns
    and repeated rows stay as they are; an empty table stays empty.
    """
    tokens = Bpe(docs.sparkSession, ranks_path or default_ranks_path()).encode(F.col("text"))
    return docs.withColumn("tokens", tokens).withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("long"))
