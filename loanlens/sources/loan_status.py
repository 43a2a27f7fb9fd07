"""Build the table of one row per loan from the origination and performance tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import loans as L
from loanlens.plans.registry import named_query
from loanlens.sources import storage
from loanlens.sources.tables import ORIGINATIONS, PERFORMANCE, table_path

C = F.col
LOAN = "loan_sequence_number"
MONTH = "monthly_reporting_period"
TERMS = ["original_upb", "original_interest_rate", "maturity_date", "original_dti_ratio", "original_ltv", "ppm_flag",
         "property_state", "property_type", "loan_purpose"]
LATEST = ["current_actual_upb", "actual_loss", "current_loan_delinquency_status", "remaining_months_to_legal_maturity",
          "zero_balance_code", "loan_age", "legal_costs", "maintenance_preservation_costs", "taxes_insurance",
          "misc_expenses", "step_modification_flag"]
COLUMNS = [LOAN, *TERMS[:6], *LATEST[:6], MONTH, "first_payment_year", "first_payment_month", "maturity_year",
           "maturity_month", *TERMS[6:], *LATEST[6:], "loan_status"]


@named_query(ORIGINATIONS, PERFORMANCE, batch=False)
def loan_status(originations: DataFrame, performance: DataFrame) -> DataFrame:
    """Each loan's terms with its state in the latest month that was reported.

    Values come from that month's row as stored, nulls too. A loan that was never reported is
    'Active'; one with a zero-balance code is 'Paid Off' unless it defaulted. Both tables are reduced to a row per loan before they are joined.
    """
    terms = originations.dropDuplicates([LOAN]).select(
        LOAN, *TERMS, F.year("first_payment_date").alias("first_payment_year"),
        F.month("first_payment_date").alias("first_payment_month"), F.year("maturity_date").alias("maturity_year"),
        F.month("maturity_date").alias("maturity_month"))
    latest = (performance.groupBy(LOAN).agg(F.max_by(F.struct(MONTH, *LATEST), MONTH).alias("latest"))
              .select(LOAN, "latest.*"))
    code = C("zero_balance_code")
    status = F.when(code.isNull() | (code == ""), "Active").when(L.is_default(), "Defaulted").otherwise("Paid Off")
    return terms.join(latest, LOAN, "left").withColumn("loan_status", status).select(*COLUMNS)


LOAN_STATUS_SQL = f"""
WITH o AS (SELECT DISTINCT ON ({LOAN}) * FROM loan_originations),
p AS (SELECT DISTINCT ON ({LOAN}) * FROM loan_performance ORDER BY {LOAN}, {MONTH} DESC)
SELECT {", ".join(f"o.{c}" for c in [LOAN, *TERMS[:6]])}, {", ".join(f"p.{c}" for c in [*LATEST[:6], MONTH])},
  CAST(year(first_payment_date) AS INTEGER) AS first_payment_year, CAST(month(first_payment_date) AS INTEGER) AS first_payment_month,
  CAST(year(maturity_date) AS INTEGER) AS maturity_year, CAST(month(maturity_date) AS INTEGER) AS maturity_month,
  {", ".join(f"o.{c}" for c in TERMS[6:])}, {", ".join(f"p.{c}" for c in LATEST[6:])},
  CASE WHEN coalesce(zero_balance_code, '') = '' THEN 'Active' WHEN zero_balance_code IN ('03', '09') THEN 'Defaulted'
       ELSE 'Paid Off' END AS loan_status
FROM o LEFT JOIN p ON p.{LOAN} = o.{LOAN}
"""


FINAL_LOAN_STATUS_BUILD_SQL = LOAN_STATUS_SQL


def final_loan_status_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the loan status table as the next version below the job's folder and return it."""
    path = storage.new_folder(spark, "loan_status", table_path(root, ORIGINATIONS))
    loan_status(spark, root).write.parquet(path)
    return spark.read.parquet(path)
