"""How loans and customers move over time: roll rates, default curves and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import cards as K
from loanlens.functions import loans as L
from loanlens.plans.registry import named_query
from loanlens.sources.tables import CARDS, FINAL_STATUS, PERFORMANCE

C = F.col


@named_query(PERFORMANCE, group="delinquency", chart="Heatmap")
def delinquency_roll_rates(perf: DataFrame) -> DataFrame:
    """How loans move between delinquency states from one month to the next.

    A resolved loan is in state 'resolved', one without a status in 'unknown'. One shuffle by
    loan: each row looks at the row before it. Of a month's repeated rows only the first has the
    month before as its neighbour, so a move counts once.
    """
    status = C("current_loan_delinquency_status")
    state = F.when(L.is_resolved(), "resolved").when(status.isNull() | (status == ""), "unknown").otherwise(status)
    rows = perf.select("loan_sequence_number", C("monthly_reporting_period").alias("month"), state.alias("state"),
                       C("current_actual_upb").alias("upb"))
    before = F.lag(F.struct("month", "state", "upb")).over(Window.partitionBy("loan_sequence_number").orderBy("month"))
    moves = (rows.withColumn("before", before).where(F.add_months("before.month", 1) == C("month"))
             .groupBy(C("before.state").alias("from_state"), C("state").alias("to_state"))
             .agg(F.count("*").alias("transitions"), F.sum("before.upb").alias("from_upb")))
    of_state = F.sum("transitions").over(Window.partitionBy("from_state"))
    return moves.withColumn("share", L.pct(C("transitions"), of_state))


DELINQUENCY_ROLL_RATES_SQL = """
WITH s AS (
  SELECT DISTINCT ON (loan_sequence_number, monthly_reporting_period) loan_sequence_number AS loan,
    monthly_reporting_period AS month, current_actual_upb AS upb,
    CASE WHEN zero_balance_code IS NOT NULL THEN 'resolved'
         ELSE coalesce(nullif(current_loan_delinquency_status, ''), 'unknown') END AS state
  FROM loan_performance),
moves AS (SELECT a.state AS from_state, b.state AS to_state, count(*) AS transitions, sum(a.upb) AS from_upb
  FROM s a JOIN s b ON b.loan = a.loan AND b.month = a.month + INTERVAL 1 MONTH GROUP BY 1, 2)
SELECT *, 100.0 * transitions / sum(transitions) OVER (PARTITION BY from_state) AS share FROM moves
"""


@named_query(FINAL_STATUS, group="loan_status", chart="Line")
def cumulative_default_curve(loans: DataFrame) -> DataFrame:
    """Per origination year, the share of its loans that had defaulted by each loan age.

    Loans without an age count as loans of their year, but not as defaults. The running sums
    go over one row for each year and age.
    """
    by_age = loans.groupBy(C("first_payment_year").alias("origination_year"), "loan_age").agg(
        F.count("*").alias("n"), L.count_where(L.is_default() & C("loan_age").isNotNull()).alias("defaults"))
    year = Window.partitionBy("origination_year")
    return (by_age.withColumn("loans", F.sum("n").over(year))
            .withColumn("defaulted_loans", F.sum("defaults").over(year.orderBy("loan_age")))
            .where("loan_age is not null")
            .select("origination_year", "loan_age", "loans", "defaulted_loans",
                    L.pct(C("defaulted_loans"), C("loans")).alias("cumulative_default_rate")))


CUMULATIVE_DEFAULT_CURVE_SQL = """
WITH years AS (SELECT first_payment_year AS y, count(*) AS loans FROM final_loan_status GROUP BY 1),
ages AS (SELECT DISTINCT first_payment_year AS y, loan_age FROM final_loan_status WHERE loan_age IS NOT NULL),
curve AS (SELECT a.y, a.loan_age, count(f.loan_sequence_number) AS defaulted
  FROM ages a LEFT JOIN final_loan_status f ON f.first_payment_year IS NOT DISTINCT FROM a.y
    AND f.loan_age <= a.loan_age AND f.zero_balance_code IN ('03', '09') GROUP BY 1, 2)
SELECT c.y AS origination_year, loan_age, loans, defaulted AS defaulted_loans, 100.0 * defaulted / loans AS cumulative_default_rate
FROM curve c JOIN years ON years.y IS NOT DISTINCT FROM c.y
"""


@named_query(CARDS, group="customer_profile", chart="Heatmap")
def card_customer_retention(txns: DataFrame) -> DataFrame:
    """Per month of first card use, how many of those customers are active in each later month.

    A customer's months are combined before the single shuffle by customer; the calendar bounds
    their number.
    """
    month = K.utc_month(txns, "transaction_date")
    customers = txns.groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    active = (customers.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
              .agg(F.count("*").alias("active_customers")))
    # Everyone is active in the first month, so its count is the cohort's size.
    size = F.max(F.when(C("months_since") == 0, C("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_customers", size).select(
        "cohort_month", "months_since", "cohort_customers", "active_customers",
        L.pct(C("active_customers"), C("cohort_customers")).alias("retention_rate"))


CARD_CUSTOMER_RETENTION_SQL = """
WITH t AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date AT TIME ZONE 'UTC') AS DATE) AS month FROM card_txns),
first AS (SELECT customer_id, min(month) AS cohort_month FROM t GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM first GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_customers,
  count(*) AS active_customers, 100.0 * count(*) / cohort_customers AS retention_rate
FROM t JOIN first USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3
"""
