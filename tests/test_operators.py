"""Operators on small hand-made frames, odd rows included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanlens.operators.longform import by_each_dimension, measures_long
from loanlens.operators.shares import share_of_total
from loanlens.operators.topk import page, page_after, ranked_top


@pytest.fixture()
def frame(spark):
    rows = [("a", 1, 10.0), ("a", 2, None), ("b", 1, 5.0), (None, 3, 5.0), ("c", None, -20.0),
            ("b", 1, 5.0)]
    return spark.createDataFrame(rows, "k string, d int, v double")


def test_share_of_total_sums_to_100_and_keeps_negative_values(frame):
    g = frame.groupBy("k").agg(F.sum("v").alias("s"), F.count("*").alias("n"))
    out = {r["k"]: r for r in g.select("k", share_of_total("s").alias("ss"),
                                       share_of_total("n", None).alias("ns")).collect()}
    assert abs(sum(r["ns"] for r in out.values()) - 100.0) < 1e-9
    assert out["c"]["ss"] == round(100 * -20 / 5.0, 2)


def test_share_of_zero_total_is_null(spark):
    g = spark.createDataFrame([("x", 1.0), ("y", -1.0)], "k string, s double")
    assert {r[0] for r in g.select(share_of_total("s")).collect()} == {None}


def test_ranked_top_orders_ties_and_nulls(frame):
    g = frame.groupBy("k").agg(F.count("*").alias("n"))
    top = ranked_top(g, 3, [F.desc("n"), F.asc_nulls_last("k")]).collect()
    assert [(r["rank"], r["k"], r["n"]) for r in top] == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_by_each_dimension_counts_partition_the_table(frame):
    wide = by_each_dimension(frame, {"k": F.col("k"), "d": F.col("d")}, [F.count("*").alias("n")])
    per_dim = {}
    for r in wide.collect():
        per_dim.setdefault(r["dimension"], {})[r["dimension_value"]] = r["n"]
    assert per_dim["k"] == {"a": 2, "b": 2, None: 1, "c": 1}
    assert per_dim["d"] == {"1": 3, "2": 1, "3": 1, None: 1}
    long = measures_long(wide, ["dimension", "dimension_value"], ["n"]).collect()
    assert {r["measure"] for r in long} == {"n"} and len(long) == 8


def test_pages_cover_rows_once(spark):
    df = spark.range(23).withColumnRenamed("id", "x")
    seen = []
    for p in range(1, 5):
        seen += [r["x"] for r in page(df, [F.col("x")], p, 7).collect()]
    assert seen == list(range(23))
    with pytest.raises(ValueError):
        page(df, [F.col("x")], 0, 7)


def test_keyset_pages_cover_rows_once(spark):
    df = spark.range(23).withColumnRenamed("id", "x")
    seen, after = [], None
    while True:
        rows = [r["x"] for r in page_after(df, "x", after, 7).collect()]
        if not rows:
            break
        seen += rows
        after = rows[-1]
    assert seen == list(range(23))
