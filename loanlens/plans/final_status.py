"""Portfolio reports over the one-row-per-loan table (origination terms + last known state).

Each report is one grouped aggregate: a single scan of the needed columns, partial
aggregation before the shuffle, and a final aggregate per key. Rounding is decimal
half-up. Averages and sums skip NULLs (NULL when a group has no values); rates are
``100 x matching rows / rows``.

Every function has a SQL twin (``*_SQL``) stating the same result over a view of the
table, used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions import loans as L
from loanlens.functions.cards import as_of_date
from loanlens.plans.registry import named_query
from loanlens.sources.tables import FINAL_STATUS

R = L.round_half_up
C = F.col


def _default_rate() -> F.Column:
    return R(L.pct(L.count_where(L.is_default()), F.count("*")), 2)


def _severity(digits: int = 3) -> F.Column:
    return R(F.avg(L.loss_severity()), digits)


def _avg(c: str | F.Column, digits: int = 2) -> F.Column:
    return R(F.avg(c), digits)


@named_query(FINAL_STATUS, group="property_state", chart="Bar")
def state_kpis(loans: DataFrame) -> DataFrame:
    """Per property state: loan count, balances, losses, age, DTI, costs, severity and
    high-LTV share."""
    high_ltv = L.count_where(C("original_ltv") > 90)
    return loans.groupBy("property_state").agg(
        F.count("*").alias("total_loans"),
        F.avg("original_upb").alias("avg_original_upb"),
        F.sum("current_actual_upb").alias("total_current_balance"),
        _avg("actual_loss").alias("avg_actual_loss"),
        _avg("loan_age").alias("avg_loan_age"),
        _avg("original_dti_ratio").alias("avg_dti"),
        _avg("legal_costs").alias("avg_legal_costs"),
        _avg(L.property_cost()).alias("avg_property_management_cost"),
        F.sum("maintenance_preservation_costs").alias("total_maintenance_cost"),
        _severity().alias("avg_loss_severity"),
        high_ltv.alias("high_ltv_loans"),
        R(L.pct(high_ltv, F.count("*")), 2).alias("high_ltv_ratio"),
    )


STATE_KPIS_SQL = """
SELECT property_state, count(*) AS total_loans, avg(original_upb) AS avg_original_upb,
  sum(current_actual_upb) AS total_current_balance, round(avg(actual_loss), 2) AS avg_actual_loss,
  round(avg(loan_age), 2) AS avg_loan_age, round(avg(original_dti_ratio), 2) AS avg_dti,
  round(avg(legal_costs), 2) AS avg_legal_costs,
  round(avg(legal_costs + maintenance_preservation_costs), 2) AS avg_property_management_cost,
  sum(maintenance_preservation_costs) AS total_maintenance_cost,
  round(avg(actual_loss / nullif(original_upb, 0)), 3) AS avg_loss_severity,
  count(*) FILTER (WHERE original_ltv > 90) AS high_ltv_loans,
  round(100.0 * count(*) FILTER (WHERE original_ltv > 90) / count(*), 2) AS high_ltv_ratio
FROM final_loan_status GROUP BY property_state
"""


@named_query(FINAL_STATUS, group="property_type", chart="Bar")
def property_type_kpis(loans: DataFrame) -> DataFrame:
    """Per property type: loan count, rate, LTV, taxes and insurance, default rate and loss
    severity."""
    return loans.groupBy("property_type").agg(
        F.count("*").alias("total_loans"),
        _avg("original_interest_rate").alias("avg_interest_rate"),
        _avg("original_ltv").alias("avg_ltv"),
        F.sum("taxes_insurance").alias("total_taxes_insurance"),
        _default_rate().alias("default_rate_percent"),
        _severity().alias("avg_loss_severity"),
    )


PROPERTY_TYPE_KPIS_SQL = """
SELECT property_type, count(*) AS total_loans, round(avg(original_interest_rate), 2) AS avg_interest_rate,
  round(avg(original_ltv), 2) AS avg_ltv, sum(taxes_insurance) AS total_taxes_insurance,
  round(100.0 * count(*) FILTER (WHERE zero_balance_code IN ('03', '09')) / count(*), 2) AS default_rate_percent,
  round(avg(actual_loss / nullif(original_upb, 0)), 3) AS avg_loss_severity
FROM final_loan_status GROUP BY property_type
"""


@named_query(FINAL_STATUS, group="property_state", chart="Stacked Bar")
def state_property_type_mix(loans: DataFrame) -> DataFrame:
    """Per state and property type: loans, averages and the type's share of the state's
    loans."""
    from pyspark.sql import Window
    pairs = loans.groupBy("property_state", "property_type").agg(
        F.count("*").alias("total_loans"),
        _avg("original_upb").alias("avg_loan_amount"),
        _avg("original_interest_rate").alias("avg_rate"),
        _avg("original_ltv").alias("avg_ltv"),
    )
    # The window runs over the aggregated pairs, partitioned by state: a handful of rows each.
    state_total = F.sum("total_loans").over(Window.partitionBy("property_state"))
    return pairs.withColumn("pct_within_state", R(L.pct(C("total_loans"), state_total), 2))


STATE_PROPERTY_TYPE_MIX_SQL = """
SELECT property_state, property_type, count(*) AS total_loans,
  round(avg(original_upb), 2) AS avg_loan_amount, round(avg(original_interest_rate), 2) AS avg_rate,
  round(avg(original_ltv), 2) AS avg_ltv,
  round(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY property_state), 2) AS pct_within_state
FROM final_loan_status GROUP BY property_state, property_type
"""


@named_query(FINAL_STATUS, group="loan_purpose", chart="Bar")
def purpose_kpis(loans: DataFrame) -> DataFrame:
    """Per loan purpose: volume, terms, default and delinquency rates, severity, costs and
    high-risk share."""
    high_risk = L.count_where((C("original_dti_ratio") > 45) | (C("original_ltv") > 90))
    return loans.groupBy("loan_purpose").agg(
        F.count("*").alias("total_loans"),
        _avg("original_upb").alias("avg_original_upb"),
        _avg("current_actual_upb").alias("avg_current_upb"),
        _avg("original_interest_rate").alias("avg_interest_rate"),
        _avg("original_ltv").alias("avg_ltv"),
        _avg("original_dti_ratio").alias("avg_dti"),
        _avg("loan_age").alias("avg_loan_age"),
        _avg(L.property_cost()).alias("avg_total_property_costs"),
        _default_rate().alias("default_rate_percent"),
        R(L.pct(L.count_where(C("current_loan_delinquency_status") != "0"), F.count("*")), 2)
        .alias("delinquency_rate_percent"),
        high_risk.alias("high_risk_loans"),
        R(L.pct(high_risk, F.count("*")), 2).alias("high_risk_ratio"),
        _severity().alias("avg_loss_severity"),
    )


PURPOSE_KPIS_SQL = """
SELECT loan_purpose, count(*) AS total_loans, round(avg(original_upb), 2) AS avg_original_upb,
  round(avg(current_actual_upb), 2) AS avg_current_upb, round(avg(original_interest_rate), 2) AS avg_interest_rate,
  round(avg(original_ltv), 2) AS avg_ltv, round(avg(original_dti_ratio), 2) AS avg_dti,
  round(avg(loan_age), 2) AS avg_loan_age,
  round(avg(legal_costs + maintenance_preservation_costs), 2) AS avg_total_property_costs,
  round(100.0 * count(*) FILTER (WHERE zero_balance_code IN ('03', '09')) / count(*), 2) AS default_rate_percent,
  round(100.0 * count(*) FILTER (WHERE current_loan_delinquency_status <> '0') / count(*), 2) AS delinquency_rate_percent,
  count(*) FILTER (WHERE original_dti_ratio > 45 OR original_ltv > 90) AS high_risk_loans,
  round(100.0 * count(*) FILTER (WHERE original_dti_ratio > 45 OR original_ltv > 90) / count(*), 2) AS high_risk_ratio,
  round(avg(actual_loss / nullif(original_upb, 0)), 3) AS avg_loss_severity
FROM final_loan_status GROUP BY loan_purpose
"""


@named_query(FINAL_STATUS, group="origination_year", chart="Line")
def origination_year_kpis(loans: DataFrame) -> DataFrame:
    """Per first-payment year: volume, terms, default, delinquency, severity, recovery,
    costs and risk-adjusted yield."""
    return loans.groupBy("first_payment_year").agg(
        F.count("*").alias("total_loans"),
        _avg("original_upb").alias("avg_original_upb"),
        _avg("original_interest_rate").alias("avg_interest_rate"),
        _avg("original_ltv").alias("avg_ltv"),
        _avg("original_dti_ratio").alias("avg_dti"),
        _avg(L.property_cost()).alias("avg_total_property_costs"),
        _default_rate().alias("default_rate_percent"),
        R(L.pct(L.count_where(L.dlq() > 0), F.count("*")), 2).alias("delinquency_rate_percent"),
        _severity().alias("avg_loss_severity"),
        R(F.avg(L.recovery_ratio()), 3).alias("avg_recovery_rate"),
        R(L.risk_adjusted_yield(), 2).alias("risk_adjusted_yield"),
    )


ORIGINATION_YEAR_KPIS_SQL = """
SELECT first_payment_year, count(*) AS total_loans, round(avg(original_upb), 2) AS avg_original_upb,
  round(avg(original_interest_rate), 2) AS avg_interest_rate, round(avg(original_ltv), 2) AS avg_ltv,
  round(avg(original_dti_ratio), 2) AS avg_dti,
  round(avg(legal_costs + maintenance_preservation_costs), 2) AS avg_total_property_costs,
  round(100.0 * count(*) FILTER (WHERE zero_balance_code IN ('03', '09')) / count(*), 2) AS default_rate_percent,
  round(100.0 * count(*) FILTER (WHERE CASE WHEN regexp_full_match(current_loan_delinquency_status, '[+-]?[0-9]+')
        THEN TRY_CAST(current_loan_delinquency_status AS INTEGER) END > 0) / count(*), 2) AS delinquency_rate_percent,
  round(avg(actual_loss / nullif(original_upb, 0)), 3) AS avg_loss_severity,
  round(avg((original_upb - actual_loss) / nullif(original_upb, 0)), 3) AS avg_recovery_rate,
  round(avg(original_interest_rate) - avg(actual_loss / nullif(original_upb, 0)) * 100, 2) AS risk_adjusted_yield
FROM final_loan_status GROUP BY first_payment_year
"""


@named_query(FINAL_STATUS, group="maturity_year", chart="Line")
def maturity_year_kpis(loans: DataFrame) -> DataFrame:
    """Per maturity year: volume, balance, rate, default rate, severity and property
    costs."""
    return loans.groupBy("maturity_year").agg(
        F.count("*").alias("total_loans"),
        F.sum("current_actual_upb").alias("total_balance"),
        _avg("original_interest_rate").alias("avg_interest_rate"),
        _default_rate().alias("default_rate_percent"),
        _severity().alias("avg_loss_severity"),
        _avg(L.property_cost()).alias("avg_total_property_costs"),
    )


MATURITY_YEAR_KPIS_SQL = """
SELECT maturity_year, count(*) AS total_loans, sum(current_actual_upb) AS total_balance,
  round(avg(original_interest_rate), 2) AS avg_interest_rate,
  round(100.0 * count(*) FILTER (WHERE zero_balance_code IN ('03', '09')) / count(*), 2) AS default_rate_percent,
  round(avg(actual_loss / nullif(original_upb, 0)), 3) AS avg_loss_severity,
  round(avg(legal_costs + maintenance_preservation_costs), 2) AS avg_total_property_costs
FROM final_loan_status GROUP BY maturity_year
"""


@named_query(FINAL_STATUS, group="maturity_year", chart="Bar")
def remaining_term_kpis(loans: DataFrame) -> DataFrame:
    """Per remaining-term band: loans, average age, LTV and DTI."""
    return loans.groupBy(L.remaining_term_band().alias("remaining_term_bucket")).agg(
        F.count("*").alias("loan_count"),
        _avg("loan_age").alias("avg_loan_age"),
        _avg("original_ltv").alias("avg_ltv"),
        _avg("original_dti_ratio").alias("avg_dti"),
    )


REMAINING_TERM_KPIS_SQL = """
SELECT CASE WHEN remaining_months_to_legal_maturity <= 60 THEN '≤5 yrs'
            WHEN remaining_months_to_legal_maturity <= 120 THEN '6-10 yrs'
            WHEN remaining_months_to_legal_maturity <= 180 THEN '11-15 yrs' ELSE '>15 yrs' END AS remaining_term_bucket,
  count(*) AS loan_count, round(avg(loan_age), 2) AS avg_loan_age, round(avg(original_ltv), 2) AS avg_ltv,
  round(avg(original_dti_ratio), 2) AS avg_dti
FROM final_loan_status GROUP BY 1
"""


@named_query(FINAL_STATUS, group="loan_age", chart="Bar")
def loan_age_band_kpis(loans: DataFrame) -> DataFrame:
    """Per loan-age band: loans, balances, severity, default rate, rate, cost ratio and
    risk-adjusted yield."""
    return loans.groupBy(L.loan_age_band().alias("loan_age_bucket")).agg(
        F.count("*").alias("total_loans"),
        _avg("current_actual_upb").alias("avg_current_upb"),
        _avg("original_upb").alias("avg_original_upb"),
        _avg("original_interest_rate").alias("avg_interest_rate"),
        _default_rate().alias("default_rate_percent"),
        _severity().alias("avg_loss_severity"),
        R(F.avg(L.cost_ratio()), 4).alias("avg_cost_ratio"),
        R(L.risk_adjusted_yield(), 2).alias("risk_adjusted_yield"),
    )


LOAN_AGE_BAND_KPIS_SQL = """
SELECT CASE WHEN loan_age < 12 THEN '0-1 yr' WHEN loan_age BETWEEN 12 AND 36 THEN '1-3 yr'
            WHEN loan_age BETWEEN 37 AND 60 THEN '3-5 yr' ELSE '5+ yr' END AS loan_age_bucket,
  count(*) AS total_loans, round(avg(current_actual_upb), 2) AS avg_current_upb,
  round(avg(original_upb), 2) AS avg_original_upb, round(avg(original_interest_rate), 2) AS avg_interest_rate,
  round(100.0 * count(*) FILTER (WHERE zero_balance_code IN ('03', '09')) / count(*), 2) AS default_rate_percent,
  round(avg(actual_loss / nullif(original_upb, 0)), 3) AS avg_loss_severity,
  round(avg((legal_costs + maintenance_preservation_costs + taxes_insurance) / nullif(original_upb, 0)), 4) AS avg_cost_ratio,
  round(avg(original_interest_rate) - avg(actual_loss / nullif(original_upb, 0)) * 100, 2) AS risk_adjusted_yield
FROM final_loan_status GROUP BY 1
"""


@named_query(FINAL_STATUS, group="delinquency_status", chart="Bar")
def final_status_delinquency_kpis(loans: DataFrame) -> DataFrame:
    """Per last delinquency status text: loans, balances, severity, LTV, DTI, costs and
    risk-adjusted yield."""
    return loans.groupBy("current_loan_delinquency_status").agg(
        F.count("*").alias("total_loans"),
        _avg("current_actual_upb").alias("avg_current_upb"),
        _avg("original_upb").alias("avg_original_upb"),
        _avg("original_ltv").alias("avg_ltv"),
        _avg("original_dti_ratio").alias("avg_dti"),
        _avg("legal_costs").alias("avg_legal_costs"),
        _avg("maintenance_preservation_costs").alias("avg_maintenance_costs"),
        _avg("taxes_insurance").alias("avg_taxes_insurance"),
        _avg(L.carrying_cost()).alias("avg_total_cost"),
        _severity().alias("avg_loss_severity"),
        R(L.risk_adjusted_yield(), 2).alias("risk_adjusted_yield"),
    )


FINAL_STATUS_DELINQUENCY_KPIS_SQL = """
SELECT current_loan_delinquency_status, count(*) AS total_loans,
  round(avg(current_actual_upb), 2) AS avg_current_upb, round(avg(original_upb), 2) AS avg_original_upb,
  round(avg(original_ltv), 2) AS avg_ltv, round(avg(original_dti_ratio), 2) AS avg_dti,
  round(avg(legal_costs), 2) AS avg_legal_costs, round(avg(maintenance_preservation_costs), 2) AS avg_maintenance_costs,
  round(avg(taxes_insurance), 2) AS avg_taxes_insurance,
  round(avg(legal_costs + maintenance_preservation_costs + taxes_insurance), 2) AS avg_total_cost,
  round(avg(actual_loss / nullif(original_upb, 0)), 3) AS avg_loss_severity,
  round(avg(original_interest_rate) - avg(actual_loss / nullif(original_upb, 0)) * 100, 2) AS risk_adjusted_yield
FROM final_loan_status GROUP BY current_loan_delinquency_status
"""


@named_query(FINAL_STATUS, group="loan_status", chart="Bar")
def step_modification_kpis(loans: DataFrame) -> DataFrame:
    """Per step-modification flag: loans, default rate, rate, severity and costs."""
    return loans.groupBy("step_modification_flag").agg(
        F.count("*").alias("total_loans"),
        _default_rate().alias("default_rate_percent"),
        _avg("original_interest_rate").alias("avg_interest_rate"),
        _avg("legal_costs").alias("avg_legal_costs"),
        _avg("maintenance_preservation_costs").alias("avg_maintenance_costs"),
        _avg("taxes_insurance").alias("avg_taxes_insurance"),
        _avg(L.carrying_cost()).alias("avg_total_cost"),
        _severity().alias("avg_loss_severity"),
    )


STEP_MODIFICATION_KPIS_SQL = """
SELECT step_modification_flag, count(*) AS total_loans,
  round(100.0 * count(*) FILTER (WHERE zero_balance_code IN ('03', '09')) / count(*), 2) AS default_rate_percent,
  round(avg(original_interest_rate), 2) AS avg_interest_rate, round(avg(legal_costs), 2) AS avg_legal_costs,
  round(avg(maintenance_preservation_costs), 2) AS avg_maintenance_costs,
  round(avg(taxes_insurance), 2) AS avg_taxes_insurance,
  round(avg(legal_costs + maintenance_preservation_costs + taxes_insurance), 2) AS avg_total_cost,
  round(avg(actual_loss / nullif(original_upb, 0)), 3) AS avg_loss_severity
FROM final_loan_status GROUP BY step_modification_flag
"""


@named_query(FINAL_STATUS, group="loan_status", chart="Pie")
def loan_status_counts(loans: DataFrame) -> DataFrame:
    """Loans per overall status (active, paid off, defaulted) and per zero-balance code."""
    return loans.groupBy("loan_status", "zero_balance_code").agg(F.count("*").alias("total_loans"))


LOAN_STATUS_COUNTS_SQL = """
SELECT loan_status, zero_balance_code, count(*) AS total_loans
FROM final_loan_status GROUP BY loan_status, zero_balance_code
"""


@named_query(FINAL_STATUS, group="risk_segment", chart="Bar")
def ltv_band_kpis(loans: DataFrame) -> DataFrame:
    """Per original-LTV band: loans, rate, default rate and loss severity."""
    return loans.groupBy(L.original_ltv_band().alias("ltv_band")).agg(
        F.count("*").alias("total_loans"),
        _avg("original_interest_rate").alias("avg_interest_rate"),
        _default_rate().alias("default_rate_percent"),
        _severity().alias("avg_loss_severity"),
    )


_LTV_BAND_SQL = ("CASE WHEN original_ltv <= 60 THEN '≤60' WHEN original_ltv <= 80 THEN '61-80' "
                 "WHEN original_ltv <= 90 THEN '81-90' ELSE '>90' END")
_DTI_BAND_SQL = ("CASE WHEN original_dti_ratio <= 35 THEN '≤35' WHEN original_dti_ratio <= 45 "
                 "THEN '36-45' ELSE '>45' END")

LTV_BAND_KPIS_SQL = f"""
SELECT {_LTV_BAND_SQL} AS ltv_band, count(*) AS total_loans,
  round(avg(original_interest_rate), 2) AS avg_interest_rate,
  round(100.0 * count(*) FILTER (WHERE zero_balance_code IN ('03', '09')) / count(*), 2) AS default_rate_percent,
  round(avg(actual_loss / nullif(original_upb, 0)), 3) AS avg_loss_severity
FROM final_loan_status GROUP BY 1
"""


@named_query(FINAL_STATUS, group="risk_segment", chart="Bar")
def dti_band_kpis(loans: DataFrame) -> DataFrame:
    """Per DTI band: loans and default rate."""
    return loans.groupBy(L.dti_band().alias("dti_band")).agg(
        F.count("*").alias("total_loans"),
        _default_rate().alias("default_rate_percent"),
    )


DTI_BAND_KPIS_SQL = f"""
SELECT {_DTI_BAND_SQL} AS dti_band, count(*) AS total_loans,
  round(100.0 * count(*) FILTER (WHERE zero_balance_code IN ('03', '09')) / count(*), 2) AS default_rate_percent
FROM final_loan_status GROUP BY 1
"""


@named_query(FINAL_STATUS, group="risk_segment", chart="Heatmap")
def ltv_dti_cost_ratio(loans: DataFrame) -> DataFrame:
    """Per LTV band and DTI band: loans and average cost ratio, plus the count of loans
    high-risk on both."""
    return loans.groupBy(L.original_ltv_band().alias("ltv_band"), L.dti_band().alias("dti_band")).agg(
        F.count("*").alias("loan_count"),
        R(F.avg(L.cost_ratio()), 4).alias("avg_cost_ratio"),
        L.count_where((C("original_ltv") > 90) & (C("original_dti_ratio") > 45)).alias("high_risk_loans"),
    )


LTV_DTI_COST_RATIO_SQL = f"""
SELECT {_LTV_BAND_SQL} AS ltv_band, {_DTI_BAND_SQL} AS dti_band, count(*) AS loan_count,
  round(avg((legal_costs + maintenance_preservation_costs + taxes_insurance) / nullif(original_upb, 0)), 4) AS avg_cost_ratio,
  count(*) FILTER (WHERE original_ltv > 90 AND original_dti_ratio > 45) AS high_risk_loans
FROM final_loan_status GROUP BY 1, 2
"""


@named_query(FINAL_STATUS, group="temporal_trend", chart="Line")
def final_status_monthly_trend(loans: DataFrame) -> DataFrame:
    """Per last reporting month: loans, balance, default rate, severity, LTV, DTI, cost
    totals and risk-adjusted yield."""
    return loans.groupBy("monthly_reporting_period").agg(
        F.count("*").alias("total_loans"),
        F.sum("current_actual_upb").alias("total_current_upb"),
        _default_rate().alias("default_rate_percent"),
        _severity().alias("avg_loss_severity"),
        _avg("original_ltv").alias("avg_ltv"),
        _avg("original_dti_ratio").alias("avg_dti"),
        R(F.sum("legal_costs"), 2).alias("total_legal_costs"),
        R(F.sum("maintenance_preservation_costs"), 2).alias("total_maintenance_costs"),
        R(F.sum("taxes_insurance"), 2).alias("total_taxes_insurance"),
        R(F.sum(L.carrying_cost()), 2).alias("total_expense"),
        R(L.risk_adjusted_yield(), 2).alias("risk_adjusted_yield"),
    )


FINAL_STATUS_MONTHLY_TREND_SQL = """
SELECT monthly_reporting_period, count(*) AS total_loans, sum(current_actual_upb) AS total_current_upb,
  round(100.0 * count(*) FILTER (WHERE zero_balance_code IN ('03', '09')) / count(*), 2) AS default_rate_percent,
  round(avg(actual_loss / nullif(original_upb, 0)), 3) AS avg_loss_severity,
  round(avg(original_ltv), 2) AS avg_ltv, round(avg(original_dti_ratio), 2) AS avg_dti,
  round(sum(legal_costs), 2) AS total_legal_costs, round(sum(maintenance_preservation_costs), 2) AS total_maintenance_costs,
  round(sum(taxes_insurance), 2) AS total_taxes_insurance,
  round(sum(legal_costs + maintenance_preservation_costs + taxes_insurance), 2) AS total_expense,
  round(avg(original_interest_rate) - avg(actual_loss / nullif(original_upb, 0)) * 100, 2) AS risk_adjusted_yield
FROM final_loan_status GROUP BY monthly_reporting_period
"""


@named_query(FINAL_STATUS, group="combined_kpi", chart="Bar")
def property_type_purpose_portfolio(loans: DataFrame) -> DataFrame:
    """Per property type and loan purpose: loans, amount, rate, LTV, DTI and loss
    severity."""
    return loans.groupBy("property_type", "loan_purpose").agg(
        F.count("*").alias("total_loans"),
        _avg("original_upb").alias("avg_loan_amount"),
        _avg("original_interest_rate").alias("avg_interest_rate"),
        _avg("original_ltv").alias("avg_ltv"),
        _avg("original_dti_ratio").alias("avg_dti"),
        _severity().alias("avg_loss_severity"),
    )


PROPERTY_TYPE_PURPOSE_PORTFOLIO_SQL = """
SELECT property_type, loan_purpose, count(*) AS total_loans, round(avg(original_upb), 2) AS avg_loan_amount,
  round(avg(original_interest_rate), 2) AS avg_interest_rate, round(avg(original_ltv), 2) AS avg_ltv,
  round(avg(original_dti_ratio), 2) AS avg_dti, round(avg(actual_loss / nullif(original_upb, 0)), 3) AS avg_loss_severity
FROM final_loan_status GROUP BY property_type, loan_purpose
"""


@named_query(FINAL_STATUS, group="combined_kpi", chart="Line")
def year_property_type_portfolio(loans: DataFrame) -> DataFrame:
    """Per origination year and property type: loans, amount, rate, severity and total
    cost."""
    return loans.groupBy(C("first_payment_year").alias("origination_year"), "property_type").agg(
        F.count("*").alias("total_loans"),
        _avg("original_upb").alias("avg_loan_amount"),
        _avg("original_interest_rate").alias("avg_interest_rate"),
        _severity().alias("avg_loss_severity"),
        _avg(L.carrying_cost()).alias("avg_total_cost"),
    )


YEAR_PROPERTY_TYPE_PORTFOLIO_SQL = """
SELECT first_payment_year AS origination_year, property_type, count(*) AS total_loans,
  round(avg(original_upb), 2) AS avg_loan_amount, round(avg(original_interest_rate), 2) AS avg_interest_rate,
  round(avg(actual_loss / nullif(original_upb, 0)), 3) AS avg_loss_severity,
  round(avg(legal_costs + maintenance_preservation_costs + taxes_insurance), 2) AS avg_total_cost
FROM final_loan_status GROUP BY first_payment_year, property_type
"""


@named_query(FINAL_STATUS, group="combined_kpi", chart="Heatmap")
def state_year_kpis(loans: DataFrame) -> DataFrame:
    """Per state and origination year: rate, default rate, loss severity and cost ratio."""
    return loans.groupBy("property_state", C("first_payment_year").alias("origination_year")).agg(
        F.count("*").alias("total_loans"),
        _avg("original_interest_rate").alias("avg_interest_rate"),
        _default_rate().alias("default_rate_percent"),
        _severity().alias("avg_loss_severity"),
        R(F.avg(L.cost_ratio()), 4).alias("avg_cost_ratio"),
    )


STATE_YEAR_KPIS_SQL = """
SELECT property_state, first_payment_year AS origination_year, count(*) AS total_loans,
  round(avg(original_interest_rate), 2) AS avg_interest_rate,
  round(100.0 * count(*) FILTER (WHERE zero_balance_code IN ('03', '09')) / count(*), 2) AS default_rate_percent,
  round(avg(actual_loss / nullif(original_upb, 0)), 3) AS avg_loss_severity,
  round(avg((legal_costs + maintenance_preservation_costs + taxes_insurance) / nullif(original_upb, 0)), 4) AS avg_cost_ratio
FROM final_loan_status GROUP BY property_state, first_payment_year
"""


@named_query(FINAL_STATUS, group="combined_kpi", chart="Line")
def vintage_loss_curve(loans: DataFrame) -> DataFrame:
    """Average loss severity by origination year and loan age."""
    return loans.groupBy(C("first_payment_year").alias("origination_year"), "loan_age").agg(
        _severity().alias("avg_loss_severity"),
        F.count("*").alias("loan_count"),
    )


VINTAGE_LOSS_CURVE_SQL = """
SELECT first_payment_year AS origination_year, loan_age,
  round(avg(actual_loss / nullif(original_upb, 0)), 3) AS avg_loss_severity, count(*) AS loan_count
FROM final_loan_status GROUP BY first_payment_year, loan_age
"""


@named_query(FINAL_STATUS, group="loan_status", chart="Table")
def matured_loans_as_of(loans: DataFrame, as_of=None) -> DataFrame:
    """Number of loans whose maturity date has passed on a given date (default today)."""
    return loans.agg(L.count_where(C("maturity_date") <= as_of_date(as_of)).alias("matured_loans"))


MATURED_LOANS_AS_OF_SQL = """
SELECT count(*) FILTER (WHERE maturity_date <= current_date) AS matured_loans FROM final_loan_status
"""


@named_query(FINAL_STATUS, group="property_state", chart="Bar")
def total_loss_by_state(loans: DataFrame) -> DataFrame:
    """Total actual loss and number of loans with a recorded loss, per property state."""
    return loans.groupBy("property_state").agg(
        F.sum("actual_loss").alias("total_loss"),
        F.count("actual_loss").alias("loans_with_loss"),
    )


TOTAL_LOSS_BY_STATE_SQL = """
SELECT property_state, sum(actual_loss) AS total_loss, count(actual_loss) AS loans_with_loss
FROM final_loan_status GROUP BY property_state
"""


@named_query(FINAL_STATUS, group="loan_status", chart="Table")
def paid_off_loans(loans: DataFrame) -> DataFrame:
    """Loans whose last state is zero balance code '01' (prepaid or matured), with their
    terms and last reported month."""
    return loans.where(C("zero_balance_code") == L.PAID_OFF_CODE).select(
        "loan_sequence_number", "property_state", "loan_purpose", "original_upb",
        "original_interest_rate", "first_payment_year", "loan_age", "monthly_reporting_period")


PAID_OFF_LOANS_SQL = """
SELECT loan_sequence_number, property_state, loan_purpose, original_upb, original_interest_rate,
  first_payment_year, loan_age, monthly_reporting_period
FROM final_loan_status WHERE zero_balance_code = '01'
"""
