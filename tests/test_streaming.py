"""Streaming jobs: full results, and restarts that neither lose nor double-count rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from loanlens.sources.tables import table_path
from loanlens.streaming import card_spend, performance_append
from tests.oracle import assert_same, duck


def test_card_spend_stream_matches_sql(spark, sf_mid):
    assert_same(card_spend.card_spend_stream(spark, sf_mid), duck(sf_mid), card_spend.CARD_SPEND_STREAM_SQL)


def test_card_spend_stream_on_odd_rows(spark, odd_dir):
    assert_same(card_spend.card_spend_stream(spark, odd_dir), duck(odd_dir), card_spend.CARD_SPEND_STREAM_SQL)


def _write_slices(df, folder, bounds, name):
    for i, cond in enumerate(bounds):
        df.where(cond).coalesce(1).write.parquet(os.path.join(folder, f"{name}{i}"))


def _brute_force_spend(rows):
    """(day, category) -> [transactions, spend] computed in plain Python, UTC days."""
    out, seen = {}, set()
    for r in rows:
        if r["transaction_id"] in seen:
            continue
        seen.add(r["transaction_id"])
        day = r["transaction_date"].astimezone(dt.timezone.utc).date()
        cell = out.setdefault((day, r["merchant_category_code"]), [0, None])
        cell[0] += 1
        if r["amount"] is not None:
            cell[1] = (cell[1] or 0.0) + r["amount"]
    return out


def test_card_spend_restart_and_redelivery(spark, sf_small, scratch):
    feed = spark.read.parquet(table_path(sf_small, "card_txns"))
    source, state = os.path.join(scratch, "feed"), os.path.join(scratch, "state")
    os.makedirs(source)
    first = F.col("received_at") < F.lit("2024-01-01 00:00:00+00:00").cast("timestamp")
    feed.where(first).write.parquet(os.path.join(source, "part0"))
    card_spend.run(spark, os.path.join(source, "*"), state)
    # After a stop: the next delivery, then a full re-delivery of the first one.
    feed.where(~first).write.parquet(os.path.join(source, "part1"))
    feed.where(first).write.parquet(os.path.join(source, "part2"))
    card_spend.run(spark, os.path.join(source, "*"), state)
    got = {(r["day"], r["merchant_category_code"]): [r["transactions"], r["total_spend"]]
           for r in card_spend.read_table(spark, state).collect()}
    want = _brute_force_spend(feed.collect())
    assert got.keys() == want.keys()
    for k, (n, spend) in want.items():
        assert got[k][0] == n
        assert (spend is None and got[k][1] is None) or abs(got[k][1] - spend) < 1e-6 * max(1, abs(spend))


def test_card_spend_newest_file_first(spark, sf_small, scratch):
    feed = spark.read.parquet(table_path(sf_small, "card_txns"))
    source, state = os.path.join(scratch, "feed"), os.path.join(scratch, "state")
    os.makedirs(source)
    early = F.col("received_at") < F.lit("2024-01-01 00:00:00+00:00").cast("timestamp")
    for name, part in (("newest", ~early), ("older", early), ("again", ~early)):
        feed.where(part).coalesce(1).write.parquet(os.path.join(source, name))
        card_spend.run(spark, os.path.join(source, "*"), state)
    got = {(r["day"], r["merchant_category_code"]): r["transactions"] for r in card_spend.read_table(spark, state).collect()}
    assert got == {k: n for k, (n, _) in _brute_force_spend(feed.collect()).items()}


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_performance_stream_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    out = performance_append.performance_stream_append(spark, root)
    assert_same(out.select(*sorted(out.columns)), duck(root), _sorted_sql(out.columns))


def _sorted_sql(cols):
    return ("SELECT " + ", ".join(sorted(cols)) + " FROM (" +
            performance_append.PERFORMANCE_STREAM_APPEND_SQL + ")")


def test_performance_stream_restart_and_redelivery(spark, sf_small, scratch):
    perf = spark.read.parquet(table_path(sf_small, "loan_performance"))
    source, state = os.path.join(scratch, "files"), os.path.join(scratch, "state")
    os.makedirs(source)
    early = F.col("monthly_reporting_period") < F.lit("2022-01-01").cast("date")
    perf.where(early).coalesce(1).write.parquet(os.path.join(source, "m0"))
    performance_append.run(spark, os.path.join(source, "*"), state)
    perf.where(~early).coalesce(1).write.parquet(os.path.join(source, "m1"))
    perf.where(early).coalesce(1).write.parquet(os.path.join(source, "m0_again"))
    performance_append.run(spark, os.path.join(source, "*"), state)
    table = performance_append.read_table(spark, os.path.join(state, "table"))
    keys = ["loan_sequence_number", "monthly_reporting_period"]
    assert table.count() == perf.select(*keys).distinct().count()
    assert table.select(*keys).distinct().count() == table.count()
    assert dict(table.dtypes)["yyyymm"] == "string"


def test_performance_first_load_is_not_cached(spark, sf_small, scratch, monkeypatch):
    perf = spark.read.parquet(table_path(sf_small, "loan_performance"))
    path = os.path.join(scratch, "table")

    def refuse(*_):
        raise AssertionError("a first load can hold the whole history")

    monkeypatch.setattr(type(perf), "persist", refuse)
    monkeypatch.setattr(type(perf), "cache", refuse)
    performance_append.append_new(spark, perf, path)
    keys = ["loan_sequence_number", "monthly_reporting_period"]
    assert performance_append.read_table(spark, path).count() == perf.select(*keys).distinct().count()


def test_performance_append_keeps_one_whole_row_of_each_loan_month(spark, scratch):
    # Made up for this test: repeated keys, with and without nulls, whose other values differ.
    month = dt.date(2024, 5, 1)
    keys = [("A", month), ("A", month), ("A", None), ("A", None), (None, month), (None, month), (None, None), ("B", month)]
    schema = performance_append.PERFORMANCE_SCHEMA
    rows = [dict.fromkeys(schema.names) | {"loan_sequence_number": loan, "monthly_reporting_period": period, "loan_age": i, "estimated_ltv": i}
            for i, (loan, period) in enumerate(keys)]
    path = os.path.join(scratch, "table")
    performance_append.append_new(spark, spark.createDataFrame([tuple(r.values()) for r in rows], schema), path)
    got = performance_append.read_table(spark, path).collect()
    assert sorted(map(str, {(r["loan_sequence_number"], r["monthly_reporting_period"]) for r in got})) == sorted(map(str, set(keys)))
    assert len(got) == len(set(keys))
    for r in got:
        assert r["loan_age"] == r["estimated_ltv"]
        assert keys[r["loan_age"]] == (r["loan_sequence_number"], r["monthly_reporting_period"])


def test_card_spend_compaction_keeps_totals(spark, sf_small, scratch):
    feed = spark.read.parquet(table_path(sf_small, "card_txns"))
    source, state = os.path.join(scratch, "feed"), os.path.join(scratch, "state")
    os.makedirs(source)
    first = F.col("received_at") < F.lit("2024-01-01 00:00:00+00:00").cast("timestamp")
    feed.where(first).write.parquet(os.path.join(source, "part0"))
    card_spend.run(spark, os.path.join(source, "*"), state)
    assert card_spend.compact(spark, state) is not None
    feed.where(~first).write.parquet(os.path.join(source, "part1"))
    card_spend.run(spark, os.path.join(source, "*"), state)
    before = card_spend.read_table(spark, state)
    upto = card_spend.compact(spark, state)
    assert card_spend._snapshot_batches(spark, state)[-1] == upto
    after = card_spend.read_table(spark, state)
    want = _brute_force_spend(feed.collect())
    for table in (before, after):
        got = {(r["day"], r["merchant_category_code"]): r["transactions"] for r in table.collect()}
        assert got == {k: v[0] for k, v in want.items()}
