"""Repeated passages, repeated strings and near duplicates against brute force."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shopflow.llm import near, passages, substrings
from shopflow.llm.components import components

LAST = 2**63 - 1


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def in_order(rows):
    return sorted(rows, key=lambda r: LAST if r[0] is None else r[0])


def test_passages_like_brute_force(docs, rows):
    first = {}
    for doc, text, *_ in in_order(rows):
        w = words(text)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), LAST if doc is None else doc)
    want = Counter()
    for doc, text, *_ in rows:
        w = words(text)
        gone = [False] * len(w)
        for k in range(len(w) - 12):
            if first[tuple(w[k:k + 13])] < (LAST if doc is None else doc):
                gone[k:k + 13] = [True] * 13
        want[doc, " ".join(x for x, g in zip(w, gone) if not g), len(w), sum(gone)] += 1
    got = passages.drop_repeated_passages(docs)
    assert got.columns == [*docs.columns, "n_words", "n_removed"]
    assert Counter((r.doc_id, r.text, r.n_words, r.n_removed) for r in got.collect()) == want


def test_substrings_like_brute_force(docs, rows):
    distinct = {(LAST if r[0] is None else r[0], r[1] or "") for r in rows}
    seen, want = {}, {}
    for doc, text in sorted(distinct):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if seen.setdefault(data[k:k + 100], (doc, k)) != (doc, k):
                gone[k:k + 100] = True
        want[doc, text] = (np.frombuffer(data, np.uint8)[~gone].tobytes(), len(data), int(gone.sum()),
                           int((np.diff(np.append(False, gone).astype(int)) == 1).sum()))
    got = substrings.drop_repeated_substrings(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) == want[LAST if r.doc_id is None else r.doc_id, r.text or ""]


def test_strings_around_a_shared_core_are_dealt_to_all_tasks(spark, monkeypatch):
    """A passage shorter than a string, with other neighbours in each document: nothing repeats, and no task gets it all."""
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz "
    shared = "".join(rng.choices(letters, k=90))
    texts = [(i, "".join(rng.choices(letters, k=150)) + shared + "".join(rng.choices(letters, k=150))) for i in range(300)]
    docs, dealt, per_shard = spark.createDataFrame(texts, "doc_id long, text string"), [], substrings.per_shard

    def watched(rows, judge, schema):
        size = sum(F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in rows.dtypes if kind == "binary")
        dealt.append([r.size for r in rows.groupBy("shard").agg(F.sum(size).alias("size")).collect()])
        return per_shard(rows, judge, schema)

    monkeypatch.setattr(substrings, "per_shard", watched)
    got = substrings.drop_repeated_substrings(docs).collect()
    assert {r.n_removed for r in got} == {0}
    assert max(dealt[-1]) < sum(dealt[-1]) / 4


def shingles(text, size):
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(zip(*[w[k:] for k in range(size)])) if len(w) >= size else frozenset([tuple(w)] if w else [])


def test_near_groups_like_brute_force(docs, rows):
    sets = {(LAST if r[0] is None else r[0], r[1]): shingles(r[1], 4) for r in rows}
    group = {k: k for k in sets}
    for _ in range(len(sets)):
        for a, s in sets.items():
            for b, t in sets.items():
                if s and t and 100 * len(s & t) >= 80 * len(s | t):
                    group[a] = group[b] = min(group[a], group[b], key=lambda k: k[0])
    want = Counter((k[0], len(sets[k]), group[k][0]) for k in [(LAST if r[0] is None else r[0], r[1]) for r in rows])
    got = near.near_groups(docs, size=4, percent=80).collect()
    assert Counter((r.doc, r.n_shingles, r.component) for r in got) == want


def test_variants_that_only_chains_connect(spark):
    """A chain of texts, each a little further from the first: all one group, though its ends have little in common."""
    w = [f"word{k}" for k in range(400)]
    chain = [(i, " ".join([f"new{k}" for k in range(10 * i)] + w[10 * i:])) for i in range(20)]
    got = near.near_groups(spark.createDataFrame(chain, "doc_id long, text string")).collect()
    assert {r.component for r in got} == {0}


def test_many_variants_around_the_limit_like_brute_force(spark, monkeypatch):
    """Variants of one text, most of them a little too far from each other: few pairs are compared in full, no link is lost."""
    rng, base = random.Random(8), [f"word{k}" for k in range(150)]
    texts = []
    for i in range(300):
        w = list(base)
        for k in rng.sample(range(150), rng.choice([2, 4, 5, 6])):
            w[k] = f"other{i}x{k}"
        texts.append((i, " ".join(w)))
    sets, group = {i: shingles(t, 4) for i, t in texts}, {i: i for i, _ in texts}

    def top(i):
        return i if group[i] == i else top(group[i])

    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and top(a) != top(b):
                group[max(top(a), top(b))] = min(top(a), top(b))
    compared, confirmed = [], near.confirmed

    def watched(pairs, *rest):
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(near, "confirmed", watched)
    got = near.near_groups(spark.createDataFrame(texts, "doc_id long, text string"), size=4, percent=80).collect()
    assert {r.doc: r.component for r in got} == {i: top(i) for i in group}
    assert len({top(i) for i in group}) > 1
    assert sum(compared) < 300 * 299 / 2 / 5


def test_parity_bits_differ_no_more_than_the_sets():
    rng = np.random.default_rng(4)
    for n in (1, 40, 3000):
        pool = np.unique(rng.integers(0, 2**63, 2 * n, dtype=np.uint64) << np.uint64(16))
        one, other = (np.sort(rng.choice(pool, n, replace=False)) for _ in range(2))
        parities = near._parities(np.concatenate([one, other]), np.array([0, n, 2 * n])).view(np.uint64)
        assert np.bitwise_count(parities[0] ^ parities[1]).sum() <= len(np.setxor1d(one, other))
        assert not np.any(near._parities(np.concatenate([one, one]), np.array([0, n, 2 * n])) - near._parities(one, np.array([0, n])))


def test_shingle_counts_of_a_batch_are_dealt_to_all_tasks(spark, monkeypatch):
    """Sets that share all shingles within their batch: each is counted, and no task gets all the counts."""
    codes = np.arange(1, 6, dtype=np.uint64).tobytes()
    sets = spark.createDataFrame([(i, codes) for i in range(2000)], "node long, shingles binary").coalesce(1)
    dealt, per_shard = [], near.per_shard

    def watched(rows, judge, schema):
        dealt.append([r.size for r in rows.groupBy("shard").agg(F.sum(F.octet_length("nodes")).alias("size")).collect()])
        return per_shard(rows, judge, schema)

    monkeypatch.setattr(near, "per_shard", watched)
    assert {r.common for r in near.common_shingles(sets).collect()} == {5}
    assert max(dealt[0]) < sum(dealt[0]) / 2


def test_near_duplicates_keep_columns_and_one_of_each(docs):
    kept = near.drop_near_duplicates(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns
    assert 1 in ids and 4 not in ids and 7 not in ids and {22, 25, 500} <= set(ids)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = dict(components(links).collect())
    assert got == {i: 0 for i in range(1, 41)} | {101: 100}


def test_empty_tables(no_docs):
    assert passages.drop_repeated_passages(no_docs).count() == 0
    assert substrings.drop_repeated_substrings(no_docs).count() == 0
    assert near.drop_near_duplicates(no_docs).count() == 0
