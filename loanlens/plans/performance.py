"""Reports over the monthly loan-performance table (one row per loan per month).

Rules shared by all reports:

* every stored row counts, exact repeats included (the feed's own duplicates are part of
  what is reported; de-duplication is the job of the load path);
* ``dlq`` is the delinquency status read as a whole number, NULL for 'RA', '' and NULL;
  a row is delinquent when ``dlq > 0``;
* a row is resolved when it carries a zero-balance code (an empty code counts);
* a row's total expense is the plain sum of its five expense parts (NULL if one is NULL);
* the resolution month/year comes from the zero-balance effective date text read as
  'yyyy-MM-dd' or 'yyyyMM'.

All reports are grouped aggregates with partial aggregation before the shuffle, so a hot
key (one month, one code) costs no more than a cold one. Each has a SQL twin (``*_SQL``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions import loans as L
from loanlens.operators.shares import share_of_total
from loanlens.operators.topk import ranked_all, ranked_top
from loanlens.plans.registry import named_query
from loanlens.sources.tables import FINAL_STATUS, PERFORMANCE

C = F.col
MONTH = "monthly_reporting_period"


def _delinquent() -> F.Column:
    return L.count_where(L.dlq() > 0)


def _rate(cond_count: F.Column) -> F.Column:
    return L.pct(cond_count, F.count("*"))


# Common table expression of the SQL twins: the table plus its parsed columns.
_DLQ_SQL = ("CASE WHEN regexp_full_match(current_loan_delinquency_status, '[+-]?[0-9]+') "
            "THEN TRY_CAST(current_loan_delinquency_status AS INTEGER) END")
_ZB_SQL = ("CASE WHEN regexp_full_match(zero_balance_effective_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
           "THEN TRY_CAST(zero_balance_effective_date AS DATE) "
           "WHEN regexp_full_match(zero_balance_effective_date, '[0-9]{6}') "
           "THEN TRY_CAST(substr(zero_balance_effective_date, 1, 4) || '-' || "
           "substr(zero_balance_effective_date, 5, 2) || '-01' AS DATE) END")
_EXP_SQL = "(legal_costs + maintenance_preservation_costs + taxes_insurance + misc_expenses + expenses)"
_P = (f"WITH p AS (SELECT *, {_DLQ_SQL} AS dlq, {_ZB_SQL} AS zb_date, {_EXP_SQL} AS total_expense "
      "FROM loan_performance)\n")
_AGE3_SQL = ("CASE WHEN loan_age < 12 THEN '0–1 Year' WHEN loan_age BETWEEN 12 AND 60 "
             "THEN '1–5 Years' ELSE '5+ Years' END")


# ----- portfolio ------------------------------------------------------------------------

@named_query(PERFORMANCE, group="portfolio_overview", chart="Table")
def active_portfolio_summary(perf: DataFrame) -> DataFrame:
    """Size, balance, rate and age of the loans still on the book."""
    return perf.where(C("zero_balance_code").isNull()).agg(
        F.count_distinct("loan_sequence_number").alias("total_loans"),
        F.sum("current_actual_upb").alias("total_upb"),
        F.avg("current_actual_upb").alias("avg_upb"),
        F.avg("current_interest_rate").alias("avg_interest_rate"),
        F.avg("loan_age").alias("avg_loan_age"),
    )


ACTIVE_PORTFOLIO_SUMMARY_SQL = """
SELECT count(DISTINCT loan_sequence_number) AS total_loans, sum(current_actual_upb) AS total_upb,
  avg(current_actual_upb) AS avg_upb, avg(current_interest_rate) AS avg_interest_rate, avg(loan_age) AS avg_loan_age
FROM loan_performance WHERE zero_balance_code IS NULL
"""


@named_query(PERFORMANCE, group="operational_metrics", chart="Table")
def operational_metrics(perf: DataFrame) -> DataFrame:
    """Headline servicing metrics: remaining term, interest-bearing balance, modification
    cost, disaster flags."""
    return perf.agg(
        F.avg("remaining_months_to_legal_maturity").alias("avg_remaining_term"),
        F.avg("interest_bearing_upb").alias("avg_interest_bearing_upb"),
        F.avg("current_month_modification_cost").alias("avg_mod_cost"),
        L.count_where(C("delinquency_due_to_disaster") == "Y").alias("disaster_related_loans"),
    )


OPERATIONAL_METRICS_SQL = """
SELECT avg(remaining_months_to_legal_maturity) AS avg_remaining_term,
  avg(interest_bearing_upb) AS avg_interest_bearing_upb, avg(current_month_modification_cost) AS avg_mod_cost,
  count(*) FILTER (WHERE delinquency_due_to_disaster = 'Y') AS disaster_related_loans
FROM loan_performance
"""


@named_query(PERFORMANCE, group="portfolio_overview", chart="Bar")
def portfolio_by_rate_band(perf: DataFrame) -> DataFrame:
    """Rows and balance by current interest-rate band."""
    return perf.groupBy(L.rate_band().alias("rate_band")).agg(
        F.count("*").alias("loan_count"), F.sum("current_actual_upb").alias("total_upb"))


PORTFOLIO_BY_RATE_BAND_SQL = """
SELECT CASE WHEN current_interest_rate < 3 THEN '<3%%' WHEN current_interest_rate BETWEEN 3 AND 5 THEN '3–5%%'
            WHEN current_interest_rate BETWEEN 5 AND 7 THEN '5–7%%' ELSE '>7%%' END AS rate_band,
  count(*) AS loan_count, sum(current_actual_upb) AS total_upb
FROM loan_performance GROUP BY 1
"""


@named_query(PERFORMANCE, group="portfolio_overview", chart="Bar")
def portfolio_by_upb_bucket(perf: DataFrame) -> DataFrame:
    """Rows and balance by current balance size band."""
    return perf.groupBy(L.upb_band().alias("upb_bucket")).agg(
        F.count("*").alias("loan_count"), F.sum("current_actual_upb").alias("total_upb"))


PORTFOLIO_BY_UPB_BUCKET_SQL = """
SELECT CASE WHEN current_actual_upb < 100000 THEN '<100K' WHEN current_actual_upb BETWEEN 100000 AND 300000 THEN '100K–300K'
            WHEN current_actual_upb BETWEEN 300000 AND 600000 THEN '300K–600K' ELSE '>600K' END AS upb_bucket,
  count(*) AS loan_count, sum(current_actual_upb) AS total_upb
FROM loan_performance GROUP BY 1
"""


@named_query(PERFORMANCE, group="portfolio_overview", chart="Bar")
def loans_by_remaining_maturity(perf: DataFrame) -> DataFrame:
    """Rows and balance by remaining term band."""
    return perf.groupBy(L.remaining_maturity_band().alias("maturity_bucket")).agg(
        F.count("*").alias("loan_count"), F.sum("current_actual_upb").alias("total_upb"))


LOANS_BY_REMAINING_MATURITY_SQL = """
SELECT CASE WHEN remaining_months_to_legal_maturity <= 60 THEN 'Short Term (<=5yrs)'
            WHEN remaining_months_to_legal_maturity BETWEEN 61 AND 180 THEN 'Medium Term (5–15yrs)'
            ELSE 'Long Term (>15yrs)' END AS maturity_bucket,
  count(*) AS loan_count, sum(current_actual_upb) AS total_upb
FROM loan_performance GROUP BY 1
"""


@named_query(PERFORMANCE, group="portfolio_overview", chart="Bar")
def loans_by_delinquency_status(perf: DataFrame) -> DataFrame:
    """Rows and balance per stored delinquency status text."""
    return perf.groupBy("current_loan_delinquency_status").agg(
        F.count("*").alias("loan_count"), F.sum("current_actual_upb").alias("total_upb"))


LOANS_BY_DELINQUENCY_STATUS_SQL = """
SELECT current_loan_delinquency_status, count(*) AS loan_count, sum(current_actual_upb) AS total_upb
FROM loan_performance GROUP BY 1
"""


@named_query(PERFORMANCE, group="time_series", chart="Line")
def monthly_portfolio_trend(perf: DataFrame) -> DataFrame:
    """Per reporting month: balance, average rate, average age, deferred balance and row
    count."""
    return perf.groupBy(MONTH).agg(
        F.sum("current_actual_upb").alias("total_upb"),
        F.avg("current_interest_rate").alias("avg_interest_rate"),
        F.avg("loan_age").alias("avg_loan_age"),
        F.sum("current_deferred_upb").alias("deferred_upb"),
        F.count("*").alias("records"),
    )


MONTHLY_PORTFOLIO_TREND_SQL = """
SELECT monthly_reporting_period, sum(current_actual_upb) AS total_upb, avg(current_interest_rate) AS avg_interest_rate,
  avg(loan_age) AS avg_loan_age, sum(current_deferred_upb) AS deferred_upb, count(*) AS records
FROM loan_performance GROUP BY 1
"""


@named_query(PERFORMANCE, group="time_series", chart="Line")
def performance_record_counts(perf: DataFrame) -> DataFrame:
    """Stored performance rows per reporting month, the month's average balance and its
    share of all rows."""
    monthly = perf.groupBy(MONTH).agg(F.count("*").alias("records"),
                                      F.avg("current_actual_upb").alias("avg_upb"))
    return monthly.withColumn("share_of_all", share_of_total("records", digits=None))


PERFORMANCE_RECORD_COUNTS_SQL = """
SELECT monthly_reporting_period, count(*) AS records, avg(current_actual_upb) AS avg_upb,
  100.0 * count(*) / (SELECT count(*) FROM loan_performance) AS share_of_all
FROM loan_performance GROUP BY 1
"""


@named_query(PERFORMANCE, group="risk_exposure", chart="Table")
def top_loans_by_upb(perf: DataFrame) -> DataFrame:
    """The ten loan-month rows with the largest current balance."""
    order = [F.desc_nulls_last("current_actual_upb"), F.asc_nulls_last("loan_sequence_number"),
             F.asc_nulls_last(MONTH)]
    cols = ["loan_sequence_number", MONTH, "current_actual_upb", "estimated_ltv",
            "current_loan_delinquency_status"]
    return ranked_top(perf.select(*cols), 10, order).select("rank", *cols)


TOP_LOANS_BY_UPB_SQL = """
SELECT CAST(row_number() OVER (ORDER BY current_actual_upb DESC NULLS LAST, loan_sequence_number, monthly_reporting_period) AS INTEGER) AS rank,
  loan_sequence_number, monthly_reporting_period, current_actual_upb, estimated_ltv, current_loan_delinquency_status
FROM loan_performance ORDER BY current_actual_upb DESC NULLS LAST, loan_sequence_number, monthly_reporting_period LIMIT 10
"""


# ----- delinquency ----------------------------------------------------------------------

@named_query(PERFORMANCE, group="delinquency", chart="Table")
def delinquency_overview(perf: DataFrame) -> DataFrame:
    """Count and share of delinquent loan-months and their average balance."""
    return perf.agg(
        _delinquent().alias("delinquent_loans"),
        L.pct_of_all(_delinquent(), F.count("*")).alias("delinquency_rate"),
        F.avg(F.when(L.dlq() > 0, C("current_actual_upb"))).alias("avg_delinquent_upb"),
    )


DELINQUENCY_OVERVIEW_SQL = _P + """
SELECT count(*) FILTER (WHERE dlq > 0) AS delinquent_loans,
  100.0 * count(*) FILTER (WHERE dlq > 0) / count(*) AS delinquency_rate,
  avg(current_actual_upb) FILTER (WHERE dlq > 0) AS avg_delinquent_upb
FROM p
"""


@named_query(PERFORMANCE, group="delinquency", chart="Bar")
def delinquency_by_bucket(perf: DataFrame) -> DataFrame:
    """Delinquent loan-months and balance by how far behind they are."""
    return perf.where(L.dlq() > 0).groupBy(L.dlq_bucket().alias("delinquency_bucket")).agg(
        F.count("*").alias("loan_count"), F.sum("current_actual_upb").alias("upb"))


DELINQUENCY_BY_BUCKET_SQL = _P + """
SELECT CASE WHEN dlq BETWEEN 1 AND 2 THEN '30 Days' WHEN dlq BETWEEN 3 AND 4 THEN '60 Days'
            WHEN dlq BETWEEN 5 AND 6 THEN '90 Days' ELSE '120+ Days' END AS delinquency_bucket,
  count(*) AS loan_count, sum(current_actual_upb) AS upb
FROM p WHERE dlq > 0 GROUP BY 1
"""


@named_query(PERFORMANCE, group="delinquency", chart="Line")
def monthly_delinquency_rate(perf: DataFrame) -> DataFrame:
    """Share of delinquent rows in each reporting month."""
    return perf.groupBy(MONTH).agg(_rate(_delinquent()).alias("delinquency_rate"))


MONTHLY_DELINQUENCY_RATE_SQL = _P + """
SELECT monthly_reporting_period, 100.0 * count(*) FILTER (WHERE dlq > 0) / count(*) AS delinquency_rate
FROM p GROUP BY 1
"""


@named_query(PERFORMANCE, group="delinquency", chart="Table")
def newly_delinquent_loans(perf: DataFrame) -> DataFrame:
    """Loan-months that are delinquent in the loan's first month of age."""
    return perf.where((L.dlq() > 0) & (C("loan_age") == 1)).select(
        "loan_sequence_number", MONTH, "current_loan_delinquency_status")


NEWLY_DELINQUENT_LOANS_SQL = _P + """
SELECT loan_sequence_number, monthly_reporting_period, current_loan_delinquency_status
FROM p WHERE dlq > 0 AND loan_age = 1
"""


@named_query(PERFORMANCE, group="delinquency", chart="Bar")
def delinquency_by_age_bucket(perf: DataFrame) -> DataFrame:
    """Average delinquency depth and estimated LTV by loan-age band."""
    return perf.groupBy(L.age_band_years().alias("age_bucket")).agg(
        F.avg(L.dlq()).alias("avg_delinquency"), F.avg("estimated_ltv").alias("avg_ltv"))


DELINQUENCY_BY_AGE_BUCKET_SQL = _P + f"""
SELECT {_AGE3_SQL} AS age_bucket, avg(dlq) AS avg_delinquency, avg(estimated_ltv) AS avg_ltv
FROM p GROUP BY 1
"""


@named_query(PERFORMANCE, group="modification", chart="Bar")
def delinquency_rate_by_modification(perf: DataFrame) -> DataFrame:
    """Delinquency rate of modified versus unmodified rows, with NULL status counted as
    current and with it skipped."""
    return perf.groupBy("modification_flag").agg(
        _rate(_delinquent()).alias("rate_null_as_current"),
        (F.avg((L.dlq() > 0).cast("double")) * F.lit(100.0)).alias("rate_null_skipped"),
    )


DELINQUENCY_RATE_BY_MODIFICATION_SQL = _P + """
SELECT modification_flag, 100.0 * count(*) FILTER (WHERE dlq > 0) / count(*) AS rate_null_as_current,
  100.0 * count(*) FILTER (WHERE dlq > 0) / nullif(count(dlq), 0) AS rate_null_skipped
FROM p GROUP BY 1
"""


@named_query(PERFORMANCE, group="vintage", chart="Line")
def delinquency_rate_by_loan_age(perf: DataFrame) -> DataFrame:
    """Share of delinquent rows at each loan age in months."""
    return perf.groupBy("loan_age").agg(F.count("*").alias("records"),
                                        _rate(_delinquent()).alias("delinquency_rate"))


DELINQUENCY_RATE_BY_LOAN_AGE_SQL = _P + """
SELECT loan_age, count(*) AS records, 100.0 * count(*) FILTER (WHERE dlq > 0) / count(*) AS delinquency_rate
FROM p GROUP BY 1
"""


@named_query(PERFORMANCE, group="vintage", chart="Line")
def monthly_avg_delinquency(perf: DataFrame) -> DataFrame:
    """Average delinquency depth per reporting month."""
    return perf.groupBy(MONTH).agg(F.avg(L.dlq()).alias("avg_delinquency")).select(
        MONTH, F.year(MONTH).alias("vintage_year"), "avg_delinquency")


MONTHLY_AVG_DELINQUENCY_SQL = _P + """
SELECT monthly_reporting_period, CAST(year(monthly_reporting_period) AS INTEGER) AS vintage_year,
  avg(dlq) AS avg_delinquency
FROM p GROUP BY 1
"""


@named_query(PERFORMANCE, group="delinquency", chart="Table")
def delinquent_in_latest_month(perf: DataFrame) -> DataFrame:
    """Number of delinquent rows in the latest reporting month."""
    # One scan: delinquent rows per month, then the latest month's count. The second step is
    # a global aggregate over one row per month, so it always yields exactly one row.
    monthly = perf.groupBy(MONTH).agg(_delinquent().alias("delinquent_loans"))
    return monthly.agg(
        F.max(MONTH).alias("latest_month"),
        F.coalesce(F.max_by("delinquent_loans", MONTH), F.lit(0).cast("bigint")).alias("delinquent_loans"))


DELINQUENT_IN_LATEST_MONTH_SQL = _P + """
SELECT max(monthly_reporting_period) AS latest_month,
  count(*) FILTER (WHERE dlq > 0) AS delinquent_loans
FROM p WHERE monthly_reporting_period = (SELECT max(monthly_reporting_period) FROM loan_performance)
"""


# ----- exposure -------------------------------------------------------------------------

@named_query(PERFORMANCE, group="risk_exposure", chart="Bar")
def exposure_by_ltv_band(perf: DataFrame) -> DataFrame:
    """Exposure, average delinquency and average balance by estimated LTV band."""
    return perf.groupBy(L.ltv_risk_band().alias("ltv_bucket")).agg(
        F.count("*").alias("loan_count"),
        F.sum("current_actual_upb").alias("total_exposure"),
        F.avg("current_actual_upb").alias("avg_upb"),
        F.avg(L.dlq()).alias("avg_delinquency"),
    )


EXPOSURE_BY_LTV_BAND_SQL = _P + """
SELECT CASE WHEN estimated_ltv < 80 THEN 'Low (<80%)' WHEN estimated_ltv BETWEEN 80 AND 95 THEN 'Medium (80–95%)'
            ELSE 'High (>95%)' END AS ltv_bucket,
  count(*) AS loan_count, sum(current_actual_upb) AS total_exposure, avg(current_actual_upb) AS avg_upb,
  avg(dlq) AS avg_delinquency
FROM p GROUP BY 1
"""


@named_query(PERFORMANCE, group="risk_exposure", chart="Bar")
def exposure_by_delinquency_bucket(perf: DataFrame) -> DataFrame:
    """Rows and balance by delinquency bucket including current loans."""
    return perf.groupBy(L.dlq_bucket_with_current().alias("delinquency_bucket")).agg(
        F.count("*").alias("loan_count"), F.sum("current_actual_upb").alias("total_upb"))


EXPOSURE_BY_DELINQUENCY_BUCKET_SQL = _P + """
SELECT CASE WHEN dlq = 0 THEN 'Current' WHEN dlq BETWEEN 1 AND 2 THEN '30 Days' WHEN dlq BETWEEN 3 AND 4 THEN '60 Days'
            WHEN dlq BETWEEN 5 AND 6 THEN '90 Days' ELSE '120+ Days' END AS delinquency_bucket,
  count(*) AS loan_count, sum(current_actual_upb) AS total_upb
FROM p GROUP BY 1
"""


@named_query(PERFORMANCE, group="risk_exposure", chart="Table")
def high_risk_exposure(perf: DataFrame) -> DataFrame:
    """Count and balance of rows with high estimated LTV that are delinquent."""
    return perf.where((C("estimated_ltv") > 90) & (L.dlq() > 0)).agg(
        F.count("*").alias("high_risk_loans"), F.sum("current_actual_upb").alias("exposure_upb"))


HIGH_RISK_EXPOSURE_SQL = _P + """
SELECT count(*) AS high_risk_loans, sum(current_actual_upb) AS exposure_upb
FROM p WHERE estimated_ltv > 90 AND dlq > 0
"""


@named_query(PERFORMANCE, group="risk_exposure", chart="Bar")
def exposure_by_age_bucket(perf: DataFrame) -> DataFrame:
    """Rows, balance and delinquency rate by loan-age band."""
    return perf.groupBy(L.age_band_years().alias("age_bucket")).agg(
        F.count("*").alias("loan_count"),
        F.sum("current_actual_upb").alias("total_upb"),
        _rate(_delinquent()).alias("delinquency_rate"),
    )


EXPOSURE_BY_AGE_BUCKET_SQL = _P + f"""
SELECT {_AGE3_SQL} AS age_bucket, count(*) AS loan_count, sum(current_actual_upb) AS total_upb,
  100.0 * count(*) FILTER (WHERE dlq > 0) / count(*) AS delinquency_rate
FROM p GROUP BY 1
"""


# ----- expenses -------------------------------------------------------------------------

@named_query(PERFORMANCE, group="expense", chart="Table")
def expense_totals(perf: DataFrame) -> DataFrame:
    """Total servicing expenses by type, plus total expense and average expense of resolved
    rows."""
    return perf.agg(
        F.sum("legal_costs").alias("total_legal"),
        F.sum("maintenance_preservation_costs").alias("total_maintenance"),
        F.sum("taxes_insurance").alias("total_taxes"),
        F.sum("misc_expenses").alias("total_misc"),
        F.sum("expenses").alias("total_other_expenses"),
        F.sum(L.total_expense()).alias("total_expenses"),
        F.avg(F.when(L.is_resolved(), L.total_expense())).alias("avg_expense_per_resolved_loan"),
    )


EXPENSE_TOTALS_SQL = _P + """
SELECT sum(legal_costs) AS total_legal, sum(maintenance_preservation_costs) AS total_maintenance,
  sum(taxes_insurance) AS total_taxes, sum(misc_expenses) AS total_misc, sum(expenses) AS total_other_expenses,
  sum(total_expense) AS total_expenses,
  avg(total_expense) FILTER (WHERE zero_balance_code IS NOT NULL) AS avg_expense_per_resolved_loan
FROM p
"""


@named_query(PERFORMANCE, group="expense", chart="Line")
def monthly_expense_trend(perf: DataFrame) -> DataFrame:
    """Total servicing expense per reporting month."""
    return perf.groupBy(MONTH).agg(F.sum(L.total_expense()).alias("total_expenses"))


MONTHLY_EXPENSE_TREND_SQL = _P + """
SELECT monthly_reporting_period, sum(total_expense) AS total_expenses FROM p GROUP BY 1
"""


@named_query(PERFORMANCE, group="expense", chart="Bar")
def expense_by_resolution_code(perf: DataFrame) -> DataFrame:
    """Servicing expense of resolved rows split by zero-balance code."""
    return perf.where(L.is_resolved()).groupBy("zero_balance_code").agg(
        F.count("*").alias("resolved_loans"), F.sum(L.total_expense()).alias("total_expenses"))


EXPENSE_BY_RESOLUTION_CODE_SQL = _P + """
SELECT zero_balance_code, count(*) AS resolved_loans, sum(total_expense) AS total_expenses
FROM p WHERE zero_balance_code IS NOT NULL GROUP BY 1
"""


@named_query(PERFORMANCE, group="expense", chart="Table")
def expense_per_upb(perf: DataFrame) -> DataFrame:
    """Ratio of all servicing expense to all current balance."""
    return perf.agg(L.safe_div(F.sum(L.total_expense()), F.sum("current_actual_upb"))
                    .alias("expense_per_upb"))


EXPENSE_PER_UPB_SQL = _P + """
SELECT sum(total_expense) / nullif(sum(current_actual_upb), 0) AS expense_per_upb FROM p
"""


@named_query(PERFORMANCE, group="expense", chart="Bar")
def expenses_by_modification_flag(perf: DataFrame) -> DataFrame:
    """Expense parts and exposure split by modification flag."""
    return perf.groupBy("modification_flag").agg(
        F.sum("legal_costs").alias("legal_costs"),
        F.sum("maintenance_preservation_costs").alias("maintenance_costs"),
        F.sum("taxes_insurance").alias("taxes"),
        F.sum("misc_expenses").alias("misc"),
        F.count("*").alias("loan_count"),
        F.sum("current_actual_upb").alias("total_upb"),
        F.avg("estimated_ltv").alias("avg_ltv"),
    )


EXPENSES_BY_MODIFICATION_FLAG_SQL = """
SELECT modification_flag, sum(legal_costs) AS legal_costs, sum(maintenance_preservation_costs) AS maintenance_costs,
  sum(taxes_insurance) AS taxes, sum(misc_expenses) AS misc, count(*) AS loan_count,
  sum(current_actual_upb) AS total_upb, avg(estimated_ltv) AS avg_ltv
FROM loan_performance GROUP BY 1
"""


_DRIVERS = ["legal_costs", "maintenance_preservation_costs", "taxes_insurance", "misc_expenses"]


@named_query(PERFORMANCE, group="expense", chart="Bar")
def expense_drivers(perf: DataFrame) -> DataFrame:
    """Four expense types ranked by their total over all performance rows."""
    totals = perf.agg(*[F.sum(c).alias(c) for c in _DRIVERS])
    long = totals.unpivot([], _DRIVERS, "driver", "total")
    ranked = ranked_all(long, [F.desc_nulls_last("total"), F.asc("driver")])
    return ranked.select("rank", "driver", "total")


EXPENSE_DRIVERS_SQL = """
WITH t AS (
  SELECT 'legal_costs' AS driver, sum(legal_costs) AS total FROM loan_performance
  UNION ALL SELECT 'maintenance_preservation_costs', sum(maintenance_preservation_costs) FROM loan_performance
  UNION ALL SELECT 'taxes_insurance', sum(taxes_insurance) FROM loan_performance
  UNION ALL SELECT 'misc_expenses', sum(misc_expenses) FROM loan_performance)
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, driver) AS INTEGER) AS rank, driver, total FROM t
"""


# ----- losses and resolutions -----------------------------------------------------------

@named_query(PERFORMANCE, group="loss_recovery", chart="Table")
def loss_and_recovery_totals(perf: DataFrame) -> DataFrame:
    """Total loss, loss ratio, recoveries and expense parts over resolved rows."""
    return perf.where(L.is_resolved()).agg(
        F.sum("actual_loss").alias("total_loss"),
        L.safe_div(F.sum("actual_loss"), F.sum("zero_balance_removal_upb")).alias("loss_ratio"),
        F.avg("actual_loss").alias("avg_loss_per_loan"),
        F.sum("mi_recoveries").alias("total_mi_recoveries"),
        F.sum("non_mi_recoveries").alias("total_non_mi_recoveries"),
        F.sum(C("mi_recoveries") + C("non_mi_recoveries")).alias("total_recoveries"),
        F.sum("legal_costs").alias("legal_costs"),
        F.sum("maintenance_preservation_costs").alias("maintenance_costs"),
        F.sum("taxes_insurance").alias("tax_costs"),
        F.sum("misc_expenses").alias("misc_costs"),
    )


LOSS_AND_RECOVERY_TOTALS_SQL = """
SELECT sum(actual_loss) AS total_loss, sum(actual_loss) / nullif(sum(zero_balance_removal_upb), 0) AS loss_ratio,
  avg(actual_loss) AS avg_loss_per_loan, sum(mi_recoveries) AS total_mi_recoveries,
  sum(non_mi_recoveries) AS total_non_mi_recoveries, sum(mi_recoveries + non_mi_recoveries) AS total_recoveries,
  sum(legal_costs) AS legal_costs, sum(maintenance_preservation_costs) AS maintenance_costs,
  sum(taxes_insurance) AS tax_costs, sum(misc_expenses) AS misc_costs
FROM loan_performance WHERE zero_balance_code IS NOT NULL
"""


@named_query(PERFORMANCE, group="resolution", chart="Line")
def monthly_resolution_trend(perf: DataFrame) -> DataFrame:
    """Per resolution month: resolved count, removed balance, loss, expense and
    loss-to-expense ratio."""
    out = perf.where(L.is_resolved()).groupBy(L.zb_month().alias("month")).agg(
        F.count("*").alias("resolved_loans"),
        F.sum("zero_balance_removal_upb").alias("resolved_upb"),
        F.sum("actual_loss").alias("total_loss"),
        F.sum(L.total_expense()).alias("total_expense"),
    )
    return out.withColumn("loss_to_expense_ratio", L.safe_div(C("total_loss"), C("total_expense")))


MONTHLY_RESOLUTION_TREND_SQL = _P + """
SELECT CAST(date_trunc('month', zb_date) AS DATE) AS month, count(*) AS resolved_loans,
  sum(zero_balance_removal_upb) AS resolved_upb, sum(actual_loss) AS total_loss, sum(total_expense) AS total_expense,
  sum(actual_loss) / nullif(sum(total_expense), 0) AS loss_to_expense_ratio
FROM p WHERE zero_balance_code IS NOT NULL GROUP BY 1
"""


@named_query(PERFORMANCE, group="loss_recovery", chart="Bar")
def loss_by_delinquency_status(perf: DataFrame) -> DataFrame:
    """Average loss of resolved rows by stored delinquency status text."""
    return perf.where(L.is_resolved()).groupBy("current_loan_delinquency_status").agg(
        F.avg("actual_loss").alias("avg_loss"))


LOSS_BY_DELINQUENCY_STATUS_SQL = """
SELECT current_loan_delinquency_status, avg(actual_loss) AS avg_loss
FROM loan_performance WHERE zero_balance_code IS NOT NULL GROUP BY 1
"""


@named_query(PERFORMANCE, group="loss_recovery", chart="Bar")
def loss_by_age_bucket(perf: DataFrame) -> DataFrame:
    """Total loss of resolved rows by loan-age band."""
    return perf.where(L.is_resolved()).groupBy(L.age_band_years().alias("loan_age_bucket")).agg(
        F.sum("actual_loss").alias("total_loss"))


LOSS_BY_AGE_BUCKET_SQL = f"""
SELECT {_AGE3_SQL} AS loan_age_bucket, sum(actual_loss) AS total_loss
FROM loan_performance WHERE zero_balance_code IS NOT NULL GROUP BY 1
"""


@named_query(PERFORMANCE, group="resolution", chart="Bar")
def resolution_by_code(perf: DataFrame) -> DataFrame:
    """Count, removed balance and average loss of resolved rows per zero-balance code."""
    return perf.where(L.is_resolved()).groupBy("zero_balance_code").agg(
        F.count("*").alias("resolved_loans"),
        F.sum("zero_balance_removal_upb").alias("total_upb"),
        F.avg("actual_loss").alias("avg_loss"),
    )


RESOLUTION_BY_CODE_SQL = """
SELECT zero_balance_code, count(*) AS resolved_loans, sum(zero_balance_removal_upb) AS total_upb,
  avg(actual_loss) AS avg_loss
FROM loan_performance WHERE zero_balance_code IS NOT NULL GROUP BY 1
"""


@named_query(PERFORMANCE, group="resolution", chart="Pie")
def resolved_by_ltv_band(perf: DataFrame) -> DataFrame:
    """Resolved rows by estimated LTV band."""
    return perf.where(L.is_resolved()).groupBy(L.resolved_ltv_band().alias("ltv_band")).agg(
        F.count("*").alias("loan_count"))


RESOLVED_BY_LTV_BAND_SQL = """
SELECT CASE WHEN estimated_ltv < 80 THEN '<80%%' WHEN estimated_ltv BETWEEN 80 AND 95 THEN '80–95%%' ELSE '>95%%' END AS ltv_band,
  count(*) AS loan_count
FROM loan_performance WHERE zero_balance_code IS NOT NULL GROUP BY 1
"""


@named_query(PERFORMANCE, group="resolution", chart="Line")
def monthly_resolution_rate(perf: DataFrame) -> DataFrame:
    """Share of rows carrying a zero-balance code in each reporting month."""
    return perf.groupBy(MONTH).agg(_rate(L.count_where(L.is_resolved())).alias("resolution_rate"))


MONTHLY_RESOLUTION_RATE_SQL = """
SELECT monthly_reporting_period,
  100.0 * count(*) FILTER (WHERE zero_balance_code IS NOT NULL) / count(*) AS resolution_rate
FROM loan_performance GROUP BY 1
"""


@named_query(PERFORMANCE, group="loss_recovery", chart="Line")
def recovery_rate_by_resolution_year(perf: DataFrame) -> DataFrame:
    """Recovery rate of resolved rows per resolution year, with paid-off counts."""
    recovered = C("mi_recoveries") + C("non_mi_recoveries")
    return perf.where(L.is_resolved()).groupBy(F.year(L.zb_date()).alias("resolution_year")).agg(
        L.safe_div(F.sum(recovered), F.sum(C("actual_loss") + recovered)).alias("recovery_rate"),
        L.count_where(C("zero_balance_code") == L.PAID_OFF_CODE).alias("paid_off"),
    )


RECOVERY_RATE_BY_RESOLUTION_YEAR_SQL = _P + """
SELECT CAST(year(zb_date) AS INTEGER) AS resolution_year,
  sum(mi_recoveries + non_mi_recoveries) / nullif(sum(actual_loss + mi_recoveries + non_mi_recoveries), 0) AS recovery_rate,
  count(*) FILTER (WHERE zero_balance_code = '01') AS paid_off
FROM p WHERE zero_balance_code IS NOT NULL GROUP BY 1
"""


@named_query(PERFORMANCE, group="resolution", chart="Line")
def resolutions_by_effective_date(perf: DataFrame) -> DataFrame:
    """Resolved rows per zero-balance effective date."""
    return perf.where(L.is_resolved()).groupBy(L.zb_date().alias("effective_date")).agg(
        F.count("*").alias("resolved"))


RESOLUTIONS_BY_EFFECTIVE_DATE_SQL = _P + """
SELECT zb_date AS effective_date, count(*) AS resolved FROM p WHERE zero_balance_code IS NOT NULL GROUP BY 1
"""


# ----- modifications --------------------------------------------------------------------

@named_query(PERFORMANCE, group="modification", chart="Bar")
def modification_summary(perf: DataFrame) -> DataFrame:
    """Rows per modification flag, with deferred balance, step modifications and
    modification cost."""
    return perf.groupBy("modification_flag").agg(
        F.count("*").alias("modified_loans"),
        F.sum("current_deferred_upb").alias("total_deferred_upb"),
        F.avg("current_deferred_upb").alias("avg_deferred_upb"),
        F.avg("current_month_modification_cost").alias("avg_modification_cost"),
        L.count_where(C("step_modification_flag") == "Y").alias("step_mod_count"),
    )


MODIFICATION_SUMMARY_SQL = """
SELECT modification_flag, count(*) AS modified_loans, sum(current_deferred_upb) AS total_deferred_upb,
  avg(current_deferred_upb) AS avg_deferred_upb, avg(current_month_modification_cost) AS avg_modification_cost,
  count(*) FILTER (WHERE step_modification_flag = 'Y') AS step_mod_count
FROM loan_performance GROUP BY 1
"""


@named_query(PERFORMANCE, group="modification", chart="Pie")
def borrower_assistance_summary(perf: DataFrame) -> DataFrame:
    """Rows per borrower assistance status code."""
    return perf.groupBy("borrower_assistance_status_code").agg(F.count("*").alias("loan_count"))


BORROWER_ASSISTANCE_SUMMARY_SQL = """
SELECT borrower_assistance_status_code, count(*) AS loan_count FROM loan_performance GROUP BY 1
"""


@named_query(PERFORMANCE, group="modification", chart="Line")
def monthly_modifications(perf: DataFrame) -> DataFrame:
    """Per reporting month: modified rows and their balance."""
    modified = C("modification_flag") == "Y"
    return perf.groupBy(MONTH).agg(
        L.count_where(modified).alias("modifications"),
        F.sum(F.when(modified, C("current_actual_upb")).otherwise(F.lit(0.0))).alias("modified_upb"),
    )


MONTHLY_MODIFICATIONS_SQL = """
SELECT monthly_reporting_period, count(*) FILTER (WHERE modification_flag = 'Y') AS modifications,
  sum(CASE WHEN modification_flag = 'Y' THEN current_actual_upb ELSE 0.0 END) AS modified_upb
FROM loan_performance GROUP BY 1
"""


@named_query(PERFORMANCE, group="vintage", chart="Line")
def reporting_year_kpis(perf: DataFrame) -> DataFrame:
    """Per reporting year: loan age, balance, modification rate and cost, rate, and loss
    rate of resolved rows."""
    resolved = L.is_resolved()
    return perf.groupBy(F.year(MONTH).alias("vintage_year")).agg(
        F.avg("loan_age").alias("avg_loan_age"),
        F.avg("current_actual_upb").alias("avg_upb"),
        F.avg("current_interest_rate").alias("avg_interest_rate"),
        _rate(L.count_where(C("modification_flag") == "Y")).alias("modification_rate"),
        F.sum("modification_cost").alias("modification_cost"),
        L.safe_div(F.sum(F.when(resolved, C("actual_loss"))),
                   F.sum(F.when(resolved, C("zero_balance_removal_upb")))).alias("loss_rate"),
    )


REPORTING_YEAR_KPIS_SQL = """
SELECT CAST(year(monthly_reporting_period) AS INTEGER) AS vintage_year, avg(loan_age) AS avg_loan_age,
  avg(current_actual_upb) AS avg_upb, avg(current_interest_rate) AS avg_interest_rate,
  100.0 * count(*) FILTER (WHERE modification_flag = 'Y') / count(*) AS modification_rate,
  sum(modification_cost) AS modification_cost,
  sum(actual_loss) FILTER (WHERE zero_balance_code IS NOT NULL)
    / nullif(sum(zero_balance_removal_upb) FILTER (WHERE zero_balance_code IS NOT NULL), 0) AS loss_rate
FROM loan_performance GROUP BY 1
"""


@named_query(PERFORMANCE, group="operational_metrics", chart="Table")
def distinct_loan_flags(perf: DataFrame) -> DataFrame:
    """Numbers of distinct loans ever modified, with interest-bearing balance, with
    deferred balance, or in borrower assistance.

    One shuffle on the loan id: each loan's rows collapse (map-side first) into one row of
    "ever" flags, which are then counted. This avoids four distinct-aggregate expansions.
    """
    per_loan = perf.groupBy("loan_sequence_number").agg(
        F.max(C("modification_flag") == "Y").alias("m"),
        F.max(C("interest_bearing_upb") > 0).alias("i"),
        F.max(C("current_deferred_upb") > 0).alias("d"),
        F.max(C("borrower_assistance_status_code").isNotNull()).alias("a"),
    )
    return per_loan.agg(
        L.count_where(C("m")).alias("modified_loans"),
        L.count_where(C("i")).alias("interest_bearing_loans"),
        L.count_where(C("d")).alias("deferred_loans"),
        L.count_where(C("a")).alias("assisted_loans"),
    )


DISTINCT_LOAN_FLAGS_SQL = """
SELECT count(DISTINCT loan_sequence_number) FILTER (WHERE modification_flag = 'Y') AS modified_loans,
  count(DISTINCT loan_sequence_number) FILTER (WHERE interest_bearing_upb > 0) AS interest_bearing_loans,
  count(DISTINCT loan_sequence_number) FILTER (WHERE current_deferred_upb > 0) AS deferred_loans,
  count(DISTINCT loan_sequence_number) FILTER (WHERE borrower_assistance_status_code IS NOT NULL) AS assisted_loans
FROM loan_performance
"""


@named_query(PERFORMANCE, group="time_series", chart="Line")
def approx_active_loans_by_month(perf: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct loans reported in each month, with exact row counts.

    One HyperLogLog sketch (Apache DataSketches, 2^lg_k buckets, about 0.8% standard error
    at lg_k=14) per month, merged map-side; its size is bounded by lg_k, not by the data.
    """
    return perf.groupBy(MONTH).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("loan_sequence_number", lg_k)).alias("approx_loans"),
        F.count("*").alias("records"),
    )


@named_query(PERFORMANCE, group="delinquency", chart="Table")
def delinquent_status_records(perf: DataFrame) -> DataFrame:
    """Loan-months whose stored delinquency status is anything but '0' ('RA' and '' included,
    NULL excluded), with balance, age and LTV."""
    return perf.where(C("current_loan_delinquency_status") != "0").select(
        "loan_sequence_number", MONTH, "current_loan_delinquency_status", "current_actual_upb",
        "loan_age", "estimated_ltv")


DELINQUENT_STATUS_RECORDS_SQL = """
SELECT loan_sequence_number, monthly_reporting_period, current_loan_delinquency_status, current_actual_upb,
  loan_age, estimated_ltv
FROM loan_performance WHERE current_loan_delinquency_status <> '0'
"""


@named_query(PERFORMANCE, FINAL_STATUS, group="portfolio_overview", chart="Table")
def overall_average_balances(perf: DataFrame, loans: DataFrame) -> DataFrame:
    """Average current balance over all performance records and average original balance over
    all loans; NULLs are skipped."""
    balances = perf.select("current_actual_upb").unionByName(loans.select("original_upb"), allowMissingColumns=True)
    return balances.agg(F.avg("current_actual_upb").alias("avg_current_upb"),
                        F.avg("original_upb").alias("avg_original_upb"))


OVERALL_AVERAGE_BALANCES_SQL = """
SELECT (SELECT avg(current_actual_upb) FROM loan_performance) AS avg_current_upb,
  (SELECT avg(original_upb) FROM final_loan_status) AS avg_original_upb
"""
