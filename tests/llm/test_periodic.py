"""Periodic runs against a word-by-word search. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.llm import periodic


def by_hand(words, shortest):
    """Every maximal run: each period is tried at each place, the smallest one of a stretch counts."""
    runs = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(shortest, 3 * q):
                runs.setdefault((start, end + q - start), q)
            start = max(end, start + 1)
    return sorted((s, length, q) for (s, length), q in runs.items())


loops = st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 40)).map(lambda x: (x[0] * x[1])[:x[1] + len(x[0])])


@given(st.lists(st.one_of(loops, st.lists(st.integers(0, 3), max_size=12)), max_size=4), st.sampled_from([1, 6, 24]))
@settings(max_examples=500, deadline=None)
def test_runs_are_those_found_by_hand(parts, shortest):
    words = [w for part in parts for w in part]
    found = periodic.find_runs(np.array(words, dtype=np.int64), shortest)
    assert list(zip(*(x.tolist() for x in found))) == by_hand(words, shortest)


def test_rows_of_every_kind(spark):
    loop = "one two three " * 400_000
    rows = [(1, "a " * 30 + "b", "x"), (1, "a " * 30 + "b", "x"), (2**60 + 1, None, "x"), (None, " \t", "x"), (3, loop, "x"),
            (4, " a\x1c " + "b\u0085c\x0b" * 24, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").coalesce(1)
    found = sorted((r["doc_id"] or 0, [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic.periodic_runs(docs).collect())
    assert found == [(0, [], ""), (1, [(0, 30, 1)], "a b"), (1, [(0, 30, 1)], "a b"), (3, [(0, 1_200_000, 3)], "one two three"),
                     (4, [(1, 24, 1)], " a\x1c b\u0085c"), (2**60 + 1, [], "")]
    assert periodic.periodic_runs(docs.limit(0)).count() == 0


def test_report_names_the_run_with_most_repeats(spark):
    text = " ".join(["x"] * 24 + ["-"] + ["a", "b"] * 24 + ["."] + ["y"] * 24)  # 24 repeats each: the first counts
    row = periodic.run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert tuple(row)[1:6] == (3, 0, 24, 1, 24_000)
