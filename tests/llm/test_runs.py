"""Periodic runs of words against a plain search."""

import random
import re

import numpy as np
import pytest

from shopflow.llm import periodic


def plain_runs(words, least):
    """Every run as (start, length, smallest period), found by trying each period at each place."""
    found = set()
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            size, part = end - at + q, words[at:end + q]
            if size >= max(least, 2 * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                found.add((at, size, q))
            at = max(end, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {k for start, size, q in runs for k in range(start + q, start + size)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


@pytest.mark.parametrize("long_run", [13, 1000])
def test_runs_like_a_plain_search(monkeypatch, long_run):
    monkeypatch.setattr(periodic, "LONG_RUN", long_run)
    monkeypatch.setattr(periodic, "PAIRS", 40)
    rng = random.Random(4)
    for _ in range(800):
        words = [rng.randrange(rng.choice([1, 2, 4, 15])) for _ in range(rng.randint(0, 50))]
        if words:
            start, period = rng.randrange(len(words)), rng.randint(1, 9)
            words[start:] = [words[start:start + period][k % len(words[start:start + period])] for k in range(len(words) - start)]
        least, numbers, got = rng.choice([2, 5, 12]), np.array(words, np.int64), []
        for a, b in zip(*periodic.surviving_segments(numbers, np.zeros(len(words), np.int64), least)):
            got += (periodic.runs_of(numbers[a:b], least) + [a, 0, 0]).tolist()
        assert [tuple(r) for r in got] == plain_runs(words, least)


def test_documents_with_odd_rows(spark, docs, no_docs, rows):
    stuck = [(900, "so " * 30 + "it goes on"), (901, "a b c\td\n" * 4), (902, "x " * 11), (902, "x " * 12), (903, "one two " * 40_000)]
    more = spark.createDataFrame(stuck, "doc_id long, text string")
    both = docs.withColumn("runs", docs.doc).unionByName(more, allowMissingColumns=True)
    got = periodic.collapse_runs(both).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in got) == sorted((r[0] or 0, r[1] or "") for r in [*rows, *stuck])
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        want = [(0, 80_000, 2)] if r.doc_id == 903 else plain_runs(words, 12) if len(words) < 2000 else []
        assert [tuple(x) for x in r.runs] == want
        assert r.collapsed == collapsed(words, want)
    assert periodic.collapse_runs(no_docs).count() == 0
