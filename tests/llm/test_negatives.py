"""Hard negatives against a comparison of all pairs. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


@given(st.integers(0, 10**6), st.sampled_from([1, 3, 64, 70, 200]), st.sampled_from([1.0, 300.0, 1e7]))
@settings(max_examples=100, deadline=None)
def test_intervals_hold_the_scores(seed, size, scale):
    pick = np.random.default_rng(seed)
    vectors = np.floor(pick.normal(size=(40, size)) * scale * pick.choice([0, 1, 50], size=(40, 1)))
    turn = negatives.rotation(size)
    lower, upper = negatives.intervals(vectors[:7], turn, *negatives.encode(vectors, turn))
    scores = vectors[:7] @ vectors.T
    assert (lower <= scores).all() and (scores <= upper).all()


def all_pairs(rows, anchors, k, percent):
    """The same result from every pair, with exact integers."""
    good = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
            if None not in (i, v, label) and len(v) == 6 and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in set(anchors) & set(good):
        scored = sorted((-sum(x * y for x, y in zip(good[a][0], v)), i, label == good[a][1]) for i, (v, label) in good.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2]][:k]:
            near = [s for s in scored if not s[2] and -percent * p <= -100 * s[0] <= -100 * p][:k]
            out += [(a, positive, n, i, -p, -s) for n, (s, i, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [7, 20_000])
def test_negatives_of_odd_rows(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    pick = np.random.default_rng(3)
    rows = [(i, pick.normal(size=6).round(1).tolist(), int(i % 3), "x") for i in range(90)]
    same = rows[4][1]
    rows += [(100 + i, same, i % 2, "x") for i in range(30)]  # equal vectors: ties by id
    rows += [(2**60 + 1, rows[9][1], 0, "x"), (200, [1e4] * 6, 1, "x"), (201, [9e3] * 6, 2, "x"), (202, [0.0] * 6, 1, "x"), (203, [-1.0] * 6, 7, "x"),
             (204, None, 1, "x"), (205, [1.0] * 6, None, "x"), (206, [math.nan] * 6, 1, "x"), (207, [math.inf] * 6, 1, "x"),
             (208, [1.0] * 5 + [None], 1, "x"), (209, [1.0] * 3, 1, "x"), (210, [], 1, "x"), (None, [1.0] * 6, 1, "x")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    asked = vectors.where("vec_id % 4 = 0 or vec_id > 200")
    found = negatives.hard_negatives(vectors, asked, 3, 3, 70)
    assert sorted(map(tuple, found.collect())) == all_pairs(rows, [r["vec_id"] for r in asked.collect()], 3, 70)


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(none, none).count() == 0
