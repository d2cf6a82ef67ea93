"""Whole batches of texts as numpy arrays: bytes, words, and hashes of both.

Spark hands Python tasks Arrow batches. These helpers work on the batch's
byte buffer as one array instead of looping over texts, words or characters.
A word is a run of characters other than space and U+0009 to U+000D; those
are single bytes in UTF-8, so words can be cut on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

CHUNK_BYTES = 2 << 20
CHUNK_TEXTS = 50_000

_BYTE = np.arange(256)
_IS_WORD = ~((_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13)))
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one (the finalizer of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BASE = 0x9E3779B97F4A7C15
_CODES = mix((_BYTE.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))
# For a second hash that is independent of the first.
OTHER_CODES = mix(_CODES)


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base & (2**64 - 1), np.uint64)
    p[:1] = 1
    return np.multiply.accumulate(p)


class _PowerTable:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(0, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(self.base, n), _powers(self.inverse, n)
        return self.up[:n], self.down[:n]

    def __reduce__(self):  # tasks grow their own
        return _PowerTable, (self.base,)


_TABLE = _PowerTable(_BASE)


@dataclass
class Texts:
    """The UTF-8 bytes of several texts end to end; text i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hash_ranges(self, start: np.ndarray, end: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
        """A 64-bit hash of each byte range, from one running sum over the bytes."""
        up, down = _TABLE.get(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(codes[self.data] * up[:-1], out=total[1:])
        return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of several texts: byte range and text index of each, in order."""

    texts: Texts
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    def hashes(self) -> np.ndarray:
        return self.texts.hash_ranges(self.start, self.end)


def texts_of(array: pa.Array, lower: bool = False) -> Texts:
    """The bytes of an Arrow string or binary array; null counts as empty."""
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    array = pc.fill_null(array.cast(pa.large_binary()), b"")
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, np.int64)[array.offset:array.offset + len(array) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.zeros(0, np.uint8)
    return Texts(_LOWER[data] if lower else data, bounds - bounds[0])


def words_of(texts: Texts) -> Words:
    inside, bounds = _IS_WORD[texts.data], texts.bounds
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = bounds[1:] > bounds[:-1]
    heads, tails = bounds[:-1][full], bounds[1:][full] - 1
    first[heads] = inside[heads]
    last[tails] = inside[tails]
    start = np.flatnonzero(first)
    return Words(texts, start, np.flatnonzero(last) + 1, np.searchsorted(bounds, start, "right") - 1)


def windows(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and a hash for every run of `size` words within one text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(_powers(0xD6E8FEB86659FD93, size)):
        total += hashes[k:k + n] * factor
    at = np.flatnonzero(text[:n] == text[size - 1:])
    return at, mix(total[at])


def _cuts(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Offset and length of runs that hold about `max_bytes`, one whole text at least, CHUNK_TEXTS at most."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(total):
        to = int(np.searchsorted(total, (total[at - 1] if at else 0) + max_bytes, "right"))
        to = min(max(at + 1, to), at + CHUNK_TEXTS)
        yield at, to - at
        at = to


def pieces(array: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Parts of an array of texts, small enough to work on as numpy arrays."""
    return (array.slice(*cut) for cut in _cuts(array, max_bytes))


def chunks(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of record batches, cut by the sizes of the texts in one column."""
    return (batch.slice(*cut) for batch in batches for cut in _cuts(batch.column(column), max_bytes))


def pack(*columns: np.ndarray) -> bytes:
    """Arrays of whole numbers as one compact blob: differences, byte planes, Zstandard."""
    parts = []
    for column in columns:
        gaps = np.diff(column, prepend=column.dtype.type(0))
        parts += [len(column).to_bytes(4, "little"), gaps.view(np.uint8).reshape(len(column), column.itemsize).T.tobytes()]
    return zstandard.compress(b"".join(parts), 1)


def unpack(blob: bytes, *kinds: type) -> list[np.ndarray]:
    """The arrays given to `pack`, whose element types are `kinds`."""
    data, at, columns = zstandard.decompress(blob), 0, []
    for kind in map(np.dtype, kinds):
        size = int.from_bytes(data[at:at + 4], "little")
        planes = np.frombuffer(data, np.uint8, size * kind.itemsize, at + 4).reshape(kind.itemsize, size)
        columns.append(np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind))
        at += 4 + size * kind.itemsize
    return columns


def binary_array(data: np.ndarray, bounds: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """Arrow binary (or string) array whose value i is data[bounds[i]:bounds[i + 1]]."""
    offsets = np.ascontiguousarray(bounds, np.int32)
    return pa.Array.from_buffers(kind or pa.binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers start[i], start[i] + 1, ... (size[i] of them), for all i in a row."""
    before = np.cumsum(size) - size
    return np.repeat(start - before, size) + np.arange(int(size.sum()))
