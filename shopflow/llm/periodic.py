"""Periodic runs of words: stretches that repeat with a fixed distance.

Generated and scraped texts get stuck: a phrase, a table row or a whole section
comes again and again. A run is a stretch of words whose smallest period is at
most half its length, extended as far as the period holds.

Each word of a run occurs in it at least twice. So a word that occurs only once
within a segment of a text belongs to no run there and splits the segment, which
makes more words rare in the parts. This is repeated until nothing changes.
Ordinary prose falls apart within a few steps, and only what is left is
searched for runs, one lag (distance between equal words) after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.tables import free_name
from shopflow.llm.textarrays import chunks, mix, ranges

MIN_LENGTH = 12
# How many pairs of words are compared at once; bounds the memory of long segments.
PAIRS = 1 << 20
# Runs of so many words are remembered while longer lags are compared.
LONG_RUN = 1000

_TO_SPACE = np.arange(256, dtype=np.uint8)
_TO_SPACE[9:14] = 32


def word_lists(texts: pa.Array) -> pa.ListArray:
    """The words of each text; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    data = _TO_SPACE[np.frombuffer(data or b"", np.uint8)]
    spaced = pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, pa.py_buffer(data)], offset=texts.offset)
    split = pc.split_pattern(spaced.cast(pa.string()), " ")
    full = pc.not_equal(pc.binary_length(split.flatten()), 0).to_numpy(zero_copy_only=False)
    return chosen(split, full)


def chosen(lists: pa.ListArray, keep: np.ndarray) -> pa.ListArray:
    """The lists without the values not to keep (one flag for each value of all lists)."""
    bounds = np.append(0, np.cumsum(keep))[np.asarray(lists.offsets) - lists.offsets[0].as_py()]
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), lists.flatten().filter(pa.array(keep)))


def surviving_segments(words: np.ndarray, text: np.ndarray, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the parts in which each word occurs at least twice, from numbered words and their texts."""
    place, segment = np.arange(len(words)), text
    while len(place):
        order = np.lexsort((words[place], segment))
        word, part = words[place][order], segment[order]
        new = np.append(True, (word[1:] != word[:-1]) | (part[1:] != part[:-1]))
        often = np.empty(len(place), bool)
        often[order] = ~(new & np.append(new[1:], True))
        left, part = place[often], segment[often]
        starts = np.append(True, (np.diff(left) != 1) | (np.diff(part) != 0))[:len(left)]
        part = np.cumsum(starts) - 1
        long = np.bincount(part)[part] >= min_length if len(part) else part.astype(bool)
        if long.all() and len(left) == len(place):
            first = np.flatnonzero(starts)
            return left[first], left[np.append(first[1:], len(left)) - 1] + 1
        place, segment = left[long], part[long]
    return np.zeros(0, np.int64), np.zeros(0, np.int64)


class _Matches:
    """How far two places of a segment agree, forwards and backwards, by hashes of 2**k words."""

    def __init__(self, words: np.ndarray):
        self.levels, code = [], mix(words.astype(np.uint64) + np.uint64(1))
        while True:
            self.levels.append(code)
            step = 1 << (len(self.levels) - 1)
            if 2 * step > len(words):
                break
            code = mix(code[:-step] * np.uint64(0x9E3779B97F4A7C15) + code[step:])

    def forwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from a and b (a < b) on."""
        n, lag, end = len(self.levels[0]), b - a, b.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            code, last = self.levels[k], len(self.levels[k]) - 1
            same = code[np.minimum(end, last)] == code[np.minimum(end - lag, last)]
            end += (same & (end + (1 << k) <= n)) * (1 << k)
        return end - b

    def backwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words before a and b."""
        end, lag = a.copy(), b - a
        for k in range(len(self.levels) - 1, -1, -1):
            code, at = self.levels[k], end - (1 << k)
            same = code[np.maximum(at, 0)] == code[np.minimum(np.maximum(at, 0) + lag, len(code) - 1)]
            end -= (same & (at >= 0)) * (1 << k)
        return a - end


def runs_of(words: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """Start, length and smallest period of every run in one segment of numbered words, as rows in that order.

    A run of period q holds two neighbouring multiples of q. So for each lag q
    only the words at its multiples are compared, and those that are equal are
    extended both ways: n * log(n) comparisons for all lags of n words.
    """
    n, matches, found = len(words), _Matches(words), []
    period, known = np.ones(n, np.int64), np.arange(n)  # of a run found before, for the words in it
    lags = np.arange(1, n // 2 + 1)
    checks = (n - 1) // lags  # pairs (0, q), (q, 2q), ... within the segment
    total = np.cumsum(checks)
    at = 0
    while at < len(lags):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + PAIRS, "right")))
        lag = np.repeat(lags[at:to], checks[at:to])
        a = ranges(np.zeros(to - at, np.int64), checks[at:to]) * lag
        # Both in one run whose period divides the lag: that gives the same stretch again.
        fresh = (words[a] == words[a + lag]) & ((known[a] != known[a + lag]) | (lag % period[a] != 0))
        a, lag = a[fresh], lag[fresh]
        start = a - matches.backwards(a, a + lag)
        length = a + matches.forwards(a, a + lag) - start + lag
        good = length >= np.maximum(min_length, 2 * lag)
        if good.any():
            found.append(np.unique(np.stack([start[good], length[good], lag[good]], 1), axis=0))
            for first, size, q in found[-1][found[-1][:, 1] >= LONG_RUN]:
                period[first:first + size], known[first:first + size] = q, n + first
        at = to
    if not found:
        return np.zeros((0, 3), np.int64)
    # A multiple of a run's period gives the same stretch again; the smallest comes first.
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeats(runs: np.ndarray, size: int) -> np.ndarray:
    """Whether some run holds a word after its first period, for `size` words."""
    depth = np.zeros(size + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(depth)[:-1] > 0


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Documents (text, ...) with `runs` (start, length, period), and `collapsed`, the text with one period of each run.

    Runs have at least `min_length` words and twice their period, and are listed
    by start, then period; words are numbered from 0. `collapsed` joins the words
    that are left by one space. A null or empty text has no runs and collapses to
    an empty one. Repeated rows are judged alike, an empty table stays empty, and
    input columns named runs or collapsed are replaced.
    """
    docs = docs.drop("runs", "collapsed")
    found = free_name(docs, "found")
    kind = pa.struct([("runs", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
                      ("collapsed", pa.string())])

    def judge(texts: pa.Array) -> pa.Array:
        lists = word_lists(texts)
        bounds = np.asarray(lists.offsets).astype(np.int64)
        words = lists.flatten().dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
        text = np.repeat(np.arange(len(lists)), np.diff(bounds))
        runs = [np.zeros((0, 3), np.int64)]
        for a, b in zip(*surviving_segments(words, text, min_length)):
            runs.append(runs_of(words[a:b], min_length) + [a, 0, 0])
        runs = np.concatenate(runs)
        kept = chosen(lists, ~_repeats(runs, len(words)))
        owner = np.searchsorted(bounds, runs[:, 0], "right") - 1
        columns = [pa.array(c) for c in (runs[:, 0] - bounds[owner], runs[:, 1], runs[:, 2])]
        listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(lists) + 1)), pa.int32()),
                                          pa.StructArray.from_arrays(columns, fields=list(kind.field("runs").type.value_type)))
        return pa.StructArray.from_arrays([listed, pc.binary_join(kept, " ").cast(pa.string())], fields=list(kind))

    @F.arrow_udf("struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            done = [judge(part.column(0)) for part in chunks([pa.RecordBatch.from_arrays([batch], ["text"])], "text")]
            yield pa.concat_arrays(done) if done else pa.array([], kind)

    return docs.withColumn(found, judged(F.col("text"))).select(*docs.columns, f"{found}.runs", f"{found}.collapsed")
