"""Movements over time on small hand-made tables."""

from __future__ import annotations

from loanlens.plans import cohorts


def test_roll_rates_skip_gaps_and_count_copies_once(spark):
    rows = [("a", "2024-01-01", "0", None, 10.0), ("a", "2024-02-01", "1", None, 9.0), ("a", "2024-02-01", "1", None, 9.0),
            ("a", "2024-03-01", None, "", 8.0), ("b", "2024-01-01", "0", None, None), ("b", "2024-03-01", "0", None, 5.0),
            ("b", "2024-04-01", "", None, 5.0)]
    perf = spark.createDataFrame(rows, "loan_sequence_number string, m string, current_loan_delinquency_status string, "
                                       "zero_balance_code string, current_actual_upb double").selectExpr(
        "*", "cast(m as date) as monthly_reporting_period")
    got = {(r.from_state, r.to_state): (r.transitions, r.from_upb, r.share) for r in cohorts.delinquency_roll_rates.build(perf).collect()}
    assert got == {("0", "1"): (1, 10.0, 50.0), ("1", "resolved"): (1, 9.0, 100.0), ("0", "unknown"): (1, 5.0, 50.0)}


def test_default_curve_counts_loans_without_age(spark):
    rows = [(2020, 5, "03"), (2020, 9, None), (2020, 9, "09"), (2020, None, "03"), (None, 1, "01")]
    loans = spark.createDataFrame(rows, "first_payment_year int, loan_age int, zero_balance_code string")
    got = {(r[0], r[1]): tuple(r[2:]) for r in cohorts.cumulative_default_curve.build(loans).collect()}
    assert got == {(2020, 5): (4, 1, 25.0), (2020, 9): (4, 2, 50.0), (None, 1): (1, 0, 0.0)}


def test_retention_follows_the_first_month(spark):
    rows = [("x", "2024-01-31 23:30:00"), ("x", "2024-03-01 00:00:00"), ("y", "2024-01-05 00:00:00"), ("z", "2024-03-31 23:59:59")]
    txns = spark.createDataFrame(rows, "customer_id string, t string").selectExpr(
        "customer_id", "cast(t || '+00:00' as timestamp) as transaction_date")
    got = {(str(r[0]), r[1]): tuple(r[2:]) for r in cohorts.card_customer_retention.build(txns).collect()}
    assert got == {("2024-01-01", 0): (2, 2, 100.0), ("2024-01-01", 2): (2, 1, 50.0), ("2024-03-01", 0): (1, 1, 100.0)}
