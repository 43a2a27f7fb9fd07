"""Approximate aggregates stay within their stated error against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from loanlens.plans import cards, performance
from loanlens.sources.tables import table_path


def _within(approx: int, exact: int, rel: float) -> bool:
    return abs(approx - exact) <= rel * max(exact, 1)


def test_approx_customers_by_city(spark, sf_mid):
    txns = spark.read.parquet(table_path(sf_mid, "card_txns"))
    exact = {r[0]: (r[1], r[2]) for r in txns.groupBy("customer_city").agg(
        F.count_distinct("customer_id"), F.count("*")).collect()}
    got = cards.approx_customers_by_city(spark, sf_mid).collect()
    assert {r[0] for r in got} == set(exact)
    ok = sum(_within(r["approx_customers"], exact[r[0]][0], 0.02) for r in got)
    assert ok >= 0.95 * len(got)
    assert all(r["transactions"] == exact[r[0]][1] for r in got)


def test_approx_active_loans_by_month(spark, sf_mid):
    perf = spark.read.parquet(table_path(sf_mid, "loan_performance"))
    exact = {r[0]: (r[1], r[2]) for r in perf.groupBy("monthly_reporting_period").agg(
        F.count_distinct("loan_sequence_number"), F.count("*")).collect()}
    got = performance.approx_active_loans_by_month(spark, sf_mid).collect()
    assert len(got) == len(exact)
    assert sum(_within(r["approx_loans"], exact[r[0]][0], 0.02) for r in got) >= 0.95 * len(got)
    assert all(r["records"] == exact[r[0]][1] for r in got)


def test_amount_quantiles_rank_error(spark, sf_mid):
    txns = spark.read.parquet(table_path(sf_mid, "card_txns")).where(F.col("amount").isNotNull())
    amounts: dict = {}
    for code, amount in txns.select("merchant_category_code", "amount").collect():
        amounts.setdefault(code, []).append(amount)
    for r in cards.approx_amount_quantiles_by_category(spark, sf_mid).collect():
        values = sorted(amounts[r["merchant_category_code"]])
        n = len(values)
        assert r["transactions"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            below = sum(x < v for x in values)
            at_or_below = sum(x <= v for x in values)
            target = q * n
            assert below - 0.01 * n - 1 <= target <= at_or_below + 0.01 * n + 1
