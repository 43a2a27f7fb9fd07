"""Column semantics on hand-made rows: parsing, bands, guarded ratios, NULL propagation."""

from __future__ import annotations

from pyspark.sql import functions as F

from loanlens.functions import loans as L
from loanlens.plans import final_status, performance, scoping


def test_delinquency_number(spark):
    df = spark.createDataFrame([("0",), ("3",), ("RA",), ("",), (None,), (" 2",), ("12",)], "s string")
    got = [r[0] for r in df.select(L.dlq(F.col("s"))).collect()]
    assert got == [0, 3, None, None, None, None, 12]


def test_zero_balance_dates(spark):
    df = spark.createDataFrame([("202306",), ("2023-06-15",), ("bad",), ("",), (None,), ("202313",)], "s string")
    got = [str(r[0]) if r[0] else None for r in df.select(L.zb_date(F.col("s"))).collect()]
    assert got == ["2023-06-01", "2023-06-15", None, None, None, None]


def test_band_edges_first_match_and_null(spark):
    df = spark.createDataFrame([(5.0, None, 999), (7.0, 12, 95), (2.9, 61, None)],
                               "current_interest_rate float, loan_age int, estimated_ltv int")
    rows = df.select(L.rate_band(), L.age_band_years(), L.ltv_risk_band(), L.resolved_ltv_band()).collect()
    assert [tuple(r) for r in rows] == [
        ("3–5%%", "5+ Years", "High (>95%)", ">95%%"),
        ("5–7%%", "1–5 Years", "Medium (80–95%)", "80–95%%"),
        ("<3%%", "5+ Years", "High (>95%)", ">95%%"),
    ]


def _loans(spark, rows):
    cols = ("loan_sequence_number string, property_state string, original_upb double, actual_loss double, "
            "legal_costs double, maintenance_preservation_costs double, taxes_insurance double, "
            "original_ltv int, original_dti_ratio int, loan_age int, current_actual_upb double")
    return spark.createDataFrame(rows, cols)


def test_zero_balance_and_null_parts_leave_averages(spark):
    loans = _loans(spark, [
        ("a", "CA", 0.0, 100.0, 1.0, 1.0, 1.0, 95, 50, 10, 1.0),      # zero upb: severity NULL
        ("b", "CA", 1000.0, 100.0, None, 2.0, 1.0, None, None, None, None),  # NULL cost part
        ("c", "CA", 1000.0, 300.0, 4.0, 6.0, 1.0, 80, 30, 20, 2.0),
    ])
    loans = loans.withColumn("original_interest_rate", F.lit(4.0)).withColumn("zero_balance_code", F.lit(None).cast("string"))
    r = final_status.state_kpis.build(loans).first()
    assert r["avg_loss_severity"] == 0.2          # (0.1 + 0.3) / 2, loan a left out
    assert r["avg_property_management_cost"] == 6.0   # (2 + 10) / 2, loan b left out
    assert r["high_ltv_loans"] == 1 and r["high_ltv_ratio"] == 33.33


def test_visible_entities_selection(spark):
    users = spark.createDataFrame([(1, "superadmin ", True), (2, "Admin", True), (3, "USER", None)],
                                  "user_id bigint, role string, is_active boolean")
    members = spark.createDataFrame([(1, 10, 2), (2, 11, 2), (3, 11, 3), (4, 11, 3)],
                                    "entity_user_map_id bigint, entity_id bigint, user_id bigint")
    everyone = {tuple(r) for r in scoping.visible_entities_per_viewer.build(users, members).collect()}
    assert everyone == {(1, 10), (1, 11), (2, 10), (2, 11)}, "inactive user 3 sees nothing"
    picked = {tuple(r) for r in scoping.visible_entities_per_viewer.build(
        users, members, selection={1: 11, 2: 10}).collect()}
    assert picked == {(1, 11), (2, 10), (2, 11)}, "selection narrows only a SUPERADMIN"
    zero = {tuple(r) for r in scoping.visible_entities_per_viewer.build(users, members, selection={1: 0}).collect()}
    assert zero == everyone


def test_expense_sum_skips_rows_with_a_null_part(spark):
    cols = ["legal_costs", "maintenance_preservation_costs", "taxes_insurance", "misc_expenses", "expenses"]
    perf = spark.createDataFrame([(1.0, 1.0, 1.0, 1.0, 1.0, "01"), (5.0, None, 1.0, 1.0, 1.0, None)],
                                 ", ".join(f"{c} double" for c in cols) + ", zero_balance_code string")
    r = performance.expense_totals.build(perf).first()
    assert r["total_expenses"] == 5.0 and r["total_legal"] == 6.0 and r["avg_expense_per_resolved_loan"] == 5.0
