"""Dimension x measure templates in long form: (dimension, dimension_value, measure, value).

A dashboard picks a dimension and a measure; these jobs compute every pair at once. Each
table is scanned once per job: the dimensions of one table are aggregated together with
GROUPING SETS and the measure columns are unpivoted afterwards.

The performance table has no state column; its state dimension comes from the loan table.
Rather than join every monthly row to the loan table, the monthly rows are first reduced
to one row per loan (partial sums and counts), and that loan-grain frame is joined and
re-aggregated by state. The join then moves loans, not loan-months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions import loans as L
from loanlens.operators.longform import by_each_dimension, measures_long
from loanlens.plans.registry import named_query
from loanlens.sources.tables import FINAL_STATUS, ORIGINATIONS, PERFORMANCE

C = F.col
LONG = ["dimension", "dimension_value", "measure", "value"]


def _origination_measures() -> list[Column]:
    return [
        F.count("*").alias("loan_count"),
        F.avg("original_upb").alias("avg_loan_amount"),
        F.avg("original_interest_rate").alias("avg_interest_rate"),
        L.count_where(C("original_ltv") > 80).alias("high_ltv_loans"),
        F.sum("original_upb").alias("total_upb"),
        F.avg("credit_score").alias("avg_credit_score"),
        L.count_where(C("loan_purpose") == "P").alias("purchase_loans"),
        L.count_where(C("first_time_homebuyer_flag") == "Y").alias("first_time_buyers"),
        F.count_distinct("seller_name").alias("unique_sellers"),
        F.avg("original_dti_ratio").alias("avg_dti"),
        L.count_where(C("property_type") == "SF").alias("single_family"),
    ]


ORIGINATION_MEASURES = ["loan_count", "avg_loan_amount", "avg_interest_rate", "high_ltv_loans",
                        "total_upb", "avg_credit_score", "purchase_loans", "first_time_buyers",
                        "unique_sellers", "avg_dti", "single_family"]


@named_query(ORIGINATIONS, group="templates", chart="Bar")
def template_origination_measures(orig: DataFrame) -> DataFrame:
    """Eleven origination measures, each by property state, first-payment year and
    first-payment month, in long form."""
    wide = by_each_dimension(
        orig,
        {"property_state": C("property_state"), "year": F.year("first_payment_date"),
         "month": F.month("first_payment_date")},
        _origination_measures())
    return measures_long(wide, ["dimension", "dimension_value"], ORIGINATION_MEASURES)


def _long_sql(source: str, dims: list[tuple[str, str]], measures: list[tuple[str, str]]) -> str:
    """Long-form SQL: one grouped select per dimension, each measure as its own row."""
    parts = []
    for dim, expr in dims:
        for name, agg in measures:
            parts.append(f"SELECT '{dim}' AS dimension, CAST({expr} AS VARCHAR) AS dimension_value, "
                         f"'{name}' AS measure, CAST({agg} AS DOUBLE) AS value FROM {source} GROUP BY 2")
    return "\nUNION ALL ".join(parts)


_ORIG_MEASURES_SQL = [
    ("loan_count", "count(*)"), ("avg_loan_amount", "avg(original_upb)"),
    ("avg_interest_rate", "avg(original_interest_rate)"),
    ("high_ltv_loans", "count(*) FILTER (WHERE original_ltv > 80)"), ("total_upb", "sum(original_upb)"),
    ("avg_credit_score", "avg(credit_score)"), ("purchase_loans", "count(*) FILTER (WHERE loan_purpose = 'P')"),
    ("first_time_buyers", "count(*) FILTER (WHERE first_time_homebuyer_flag = 'Y')"),
    ("unique_sellers", "count(DISTINCT seller_name)"), ("avg_dti", "avg(original_dti_ratio)"),
    ("single_family", "count(*) FILTER (WHERE property_type = 'SF')"),
]

TEMPLATE_ORIGINATION_MEASURES_SQL = _long_sql(
    "loan_originations",
    [("property_state", "property_state"), ("year", "year(first_payment_date)"),
     ("month", "month(first_payment_date)")],
    _ORIG_MEASURES_SQL)


PERFORMANCE_MEASURES = ["total_mi_recoveries", "avg_current_upb", "delinquent_loans",
                        "total_losses", "avg_loan_age", "paid_off_loans", "avg_mod_cost",
                        "modified_loans", "total_expenses"]


def _performance_parts() -> list[Column]:
    """Additive parts of the performance measures (sums and counts), so they can be
    combined across partial groups: an average is sum / count of non-NULL values."""
    return [
        F.sum("mi_recoveries").alias("s_mi"),
        F.sum("current_actual_upb").alias("s_upb"), F.count("current_actual_upb").alias("n_upb"),
        L.count_where(C("current_loan_delinquency_status") != "0").alias("n_dlq"),
        F.sum("actual_loss").alias("s_loss"),
        F.sum("loan_age").alias("s_age"), F.count("loan_age").alias("n_age"),
        L.count_where(C("zero_balance_code") == L.PAID_OFF_CODE).alias("n_paid"),
        F.sum("modification_cost").alias("s_mod"), F.count("modification_cost").alias("n_mod"),
        L.count_where(C("modification_flag") == "Y").alias("n_modified"),
        F.sum("expenses").alias("s_exp"),
    ]


def _performance_measures_from_parts() -> list[Column]:
    return [
        C("s_mi").alias("total_mi_recoveries"),
        L.safe_div(C("s_upb"), C("n_upb")).alias("avg_current_upb"),
        C("n_dlq").alias("delinquent_loans"),
        C("s_loss").alias("total_losses"),
        L.safe_div(C("s_age"), C("n_age")).alias("avg_loan_age"),
        C("n_paid").alias("paid_off_loans"),
        L.safe_div(C("s_mod"), C("n_mod")).alias("avg_mod_cost"),
        C("n_modified").alias("modified_loans"),
        C("s_exp").alias("total_expenses"),
    ]


def _summed_parts() -> list[Column]:
    """The additive parts of a coarser group from those of finer ones."""
    names = ["s_mi", "s_upb", "n_upb", "n_dlq", "s_loss", "s_age", "n_age", "n_paid", "s_mod",
             "n_mod", "n_modified", "s_exp"]
    return [F.sum(n).alias(n) for n in names]


@named_query(PERFORMANCE, FINAL_STATUS, group="templates", chart="Bar")
def template_performance_measures(perf: DataFrame, loans: DataFrame) -> DataFrame:
    """Nine performance measures, each by property state (of the loan), reporting year and
    reporting month, in long form. Rows of loans missing from the loan table are left out
    of the state dimension only."""
    month = "monthly_reporting_period"
    # One row per reporting month, rolled up to years and to months of the year.
    calendar = by_each_dimension(perf.groupBy(month).agg(*_performance_parts()),
                                 {"year": F.year(month), "month": F.month(month)}, _summed_parts())
    per_loan = perf.groupBy("loan_sequence_number").agg(*_performance_parts())
    states = loans.select("loan_sequence_number", C("property_state").alias("dimension_value"))
    by_state = per_loan.join(states, "loan_sequence_number").groupBy("dimension_value").agg(*_summed_parts())
    by_state = by_state.select(F.lit("property_state").alias("dimension"), "*")
    wide = calendar.unionByName(by_state).select("dimension", "dimension_value",
                                                 *_performance_measures_from_parts())
    return measures_long(wide, ["dimension", "dimension_value"], PERFORMANCE_MEASURES)


_PERF_MEASURES_SQL = [
    ("total_mi_recoveries", "sum(mi_recoveries)"), ("avg_current_upb", "avg(current_actual_upb)"),
    ("delinquent_loans", "count(*) FILTER (WHERE current_loan_delinquency_status <> '0')"),
    ("total_losses", "sum(actual_loss)"), ("avg_loan_age", "avg(loan_age)"),
    ("paid_off_loans", "count(*) FILTER (WHERE zero_balance_code = '01')"),
    ("avg_mod_cost", "avg(modification_cost)"), ("modified_loans", "count(*) FILTER (WHERE modification_flag = 'Y')"),
    ("total_expenses", "sum(expenses)"),
]

TEMPLATE_PERFORMANCE_MEASURES_SQL = (
    _long_sql("loan_performance", [("year", "year(monthly_reporting_period)"),
                                   ("month", "month(monthly_reporting_period)")], _PERF_MEASURES_SQL)
    + "\nUNION ALL " + _long_sql(
        "(SELECT p.*, f.property_state FROM loan_performance p JOIN final_loan_status f "
        "USING (loan_sequence_number))", [("property_state", "property_state")], _PERF_MEASURES_SQL))


LOAN_PURPOSE_MEASURES = ["loan_count", "avg_loan_amount", "avg_interest_rate", "high_ltv_loans",
                         "total_upb", "avg_credit_score", "avg_dti", "first_time_buyers",
                         "unique_sellers", "single_family"]
AMORTIZATION_MEASURES = ["loan_count", "avg_loan_amount", "avg_interest_rate", "total_upb",
                         "avg_credit_score"]
ZERO_BALANCE_MEASURES = ["resolution_count", "total_losses", "avg_loan_age", "modified_loans",
                         "total_expenses"]


@named_query(ORIGINATIONS, PERFORMANCE, group="templates", chart="Bar")
def template_loan_type_measures(orig: DataFrame, perf: DataFrame) -> DataFrame:
    """Measures by loan purpose and amortization type on originations, and by zero-balance
    code on performance, in long form."""
    by_type = by_each_dimension(
        orig, {"loan_purpose": C("loan_purpose"), "amortization_type": C("amortization_type")},
        _origination_measures())
    type_long = measures_long(by_type, ["dimension", "dimension_value"], LOAN_PURPOSE_MEASURES)
    type_long = type_long.where((C("dimension") == "loan_purpose")
                                | C("measure").isin(*AMORTIZATION_MEASURES))
    by_code = perf.groupBy(C("zero_balance_code").alias("dimension_value")).agg(
        F.count("*").alias("resolution_count"),
        F.sum("actual_loss").alias("total_losses"),
        F.avg("loan_age").alias("avg_loan_age"),
        L.count_where(C("modification_flag") == "Y").alias("modified_loans"),
        F.sum("expenses").alias("total_expenses"),
    ).select(F.lit("zero_balance_code").alias("dimension"), "*")
    code_long = measures_long(by_code, ["dimension", "dimension_value"], ZERO_BALANCE_MEASURES)
    return type_long.unionByName(code_long)


TEMPLATE_LOAN_TYPE_MEASURES_SQL = (
    _long_sql("loan_originations", [("loan_purpose", "loan_purpose")],
              [m for m in _ORIG_MEASURES_SQL if m[0] in LOAN_PURPOSE_MEASURES])
    + "\nUNION ALL " + _long_sql("loan_originations", [("amortization_type", "amortization_type")],
                                 [m for m in _ORIG_MEASURES_SQL if m[0] in AMORTIZATION_MEASURES])
    + "\nUNION ALL " + _long_sql("loan_performance", [("zero_balance_code", "zero_balance_code")], [
        ("resolution_count", "count(*)"), ("total_losses", "sum(actual_loss)"),
        ("avg_loan_age", "avg(loan_age)"),
        ("modified_loans", "count(*) FILTER (WHERE modification_flag = 'Y')"),
        ("total_expenses", "sum(expenses)")]))
