"""Hard negatives against all exact scores."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.llm import negatives

COLUMNS = "vec_id long, label int, embedding array<float>, id long, score string, window int"


def plain_negatives(rows, positives=5, keep=3):
    """All of (vec_id, label, whole-number vector), scored one by one."""
    out = set()
    for anchor in (r for r in rows if r[0] % 50 == 0):
        scored = sorted((-sum(x * y for x, y in zip(anchor[2], r[2])), r[0], r[1]) for r in rows if r[0] != anchor[0])
        for best, positive, _ in [s for s in scored if s[2] == anchor[1]][:positives]:
            fits = [(s, i) for s, i, label in scored if label != anchor[1] and -50 * best <= -100 * s <= -95 * best]
            out |= {(anchor[0], positive, k + 1, i, -best, -s) for k, (s, i) in enumerate(fits[:keep])}
    return out


def made_up_vectors():
    rng = random.Random(3)
    rows = [(k, rng.randrange(3), [rng.gauss(0.1, 0.3) for _ in range(8)]) for k in range(400)]
    rows += [(400 + k, k % 3, rows[0][2]) for k in range(40)]  # many equal scores
    rows += [(450, 1, []), (451, 2, [0.5]), (500, 1, [9e3] * 8)]
    return [(i, label, [float(np.float32(x)) for x in v]) for i, label, v in rows]


@pytest.mark.parametrize("cell", [negatives.CELL, 64])
def test_negatives_like_all_scores(spark, monkeypatch, cell):
    monkeypatch.setattr(negatives, "CELL", cell)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 4)
    rows = made_up_vectors()
    odd = [(None, 1, [1.0]), (550, None, [1.0]), (600, 1, None), (650, 1, [1.0, None]), (700, 1, [math.nan]), (750, 1, [math.inf]), rows[5]]
    table = spark.createDataFrame([(*r, 1, "x", 2) for r in rows + odd], COLUMNS)
    got = negatives.hard_negatives(table, F.expr("vec_id % 50 = 0"))
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in got.collect()]
    want = plain_negatives([(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows])
    assert len(got) == len(want) > 50 and set(got) == want


def test_no_vectors_and_no_anchors(spark):
    table = spark.createDataFrame([(1, 1, [1.0], 1, "x", 2)], COLUMNS)
    assert negatives.hard_negatives(table, F.lit(False)).count() == 0
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_scores_from_residues_are_exact():
    rng = np.random.default_rng(1)
    for width, size in ((1, 2**26), (64, 300), (1000, 5), (2000, 2**20)):
        a, b = rng.integers(-size, size + 1, (20, width)), rng.integers(-size, size + 1, (30, width))
        a[0], b[0] = size, -size
        primes = negatives.primes_for(width, width * size * size)
        got = negatives.exact_scores([negatives.residues(a, p) for p in primes], [negatives.residues(b, p) for p in primes], primes)
        assert (got == a @ b.T).all()
    with pytest.raises(OverflowError):
        one = np.array([[2**40]])
        negatives.best_rows((np.array([1]), np.array([1]), one, one, one), (np.array([2]), np.array([1]), one), True, 1)
