"""Table names, typed schemas and readers.

Every table is one Parquet dataset ``{root}/{name}.parquet``. Readers return lazy
DataFrames, so Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PERFORMANCE = "loan_performance"
FINAL_STATUS = "final_loan_status"
ORIGINATIONS = "loan_originations"
ORIGINATION_LINES = "origination_lines"
CARDS = "card_txns"
GENERAL_QUERIES = "general_queries"
APP_USERS = "app_users"
ENTITY_USER_MAP = "entity_user_map"
ENTITY_CONTEXT_MAP = "entity_context_map"
CONTEXT_NAVIGATION_MAP = "context_navigation_map"
NAVIGATION_QUERY_MAP = "navigation_query_map"
ANALYSES = "analyses"
DASHBOARDS = "dashboards"
SAVED_QUERIES = "saved_queries"
QUERY_RESULTS = "query_results"
ACCESS_REQUESTS = "access_requests"

# Context ids of the catalog and the fact table each one queries.
CONTEXT_TABLES = {1: PERFORMANCE, 2: FINAL_STATUS, 3: CARDS}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


# Origination record layout: the 32 pipe-separated fields of a delivery line, in order,
# with the type each is loaded as.
ORIGINATION_FIELDS: list[tuple[str, T.DataType]] = [
    ("credit_score", T.IntegerType()),
    ("first_payment_date", T.DateType()),
    ("first_time_homebuyer_flag", T.StringType()),
    ("maturity_date", T.DateType()),
    ("msa_or_metro_division", T.IntegerType()),
    ("mi_pct", T.DoubleType()),
    ("number_of_units", T.IntegerType()),
    ("occupancy_status", T.StringType()),
    ("original_cltv", T.IntegerType()),
    ("original_dti_ratio", T.IntegerType()),
    ("original_upb", T.DoubleType()),
    ("original_ltv", T.IntegerType()),
    ("original_interest_rate", T.DoubleType()),
    ("channel", T.StringType()),
    ("ppm_flag", T.StringType()),
    ("amortization_type", T.StringType()),
    ("property_state", T.StringType()),
    ("property_type", T.StringType()),
    ("postal_code", T.LongType()),
    ("loan_sequence_number", T.StringType()),
    ("loan_purpose", T.StringType()),
    ("original_loan_term", T.IntegerType()),
    ("number_of_borrowers", T.IntegerType()),
    ("seller_name", T.StringType()),
    ("servicer_name", T.StringType()),
    ("super_conforming_flag", T.StringType()),
    ("preharp_loan_sequence_number", T.StringType()),
    ("program_indicator", T.StringType()),
    ("harp_indicator", T.StringType()),
    ("property_valuation_method", T.IntegerType()),
    ("interest_only_indicator", T.StringType()),
    ("mi_cancellation_indicator", T.StringType()),
]
ORIGINATION_COLUMNS = [name for name, _ in ORIGINATION_FIELDS]
ORIGINATION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ORIGINATION_FIELDS])

# Monthly performance record: one row per loan per reporting month.
PERFORMANCE_FIELDS: list[tuple[str, T.DataType]] = [
    ("loan_sequence_number", T.StringType()),
    ("monthly_reporting_period", T.DateType()),
    ("current_actual_upb", T.DoubleType()),
    ("current_loan_delinquency_status", T.StringType()),
    ("loan_age", T.IntegerType()),
    ("remaining_months_to_legal_maturity", T.IntegerType()),
    ("defect_settlement_date", T.StringType()),
    ("modification_flag", T.StringType()),
    ("zero_balance_code", T.StringType()),
    ("zero_balance_effective_date", T.StringType()),
    ("current_interest_rate", T.FloatType()),
    ("current_deferred_upb", T.DoubleType()),
    ("ddlpi", T.StringType()),
    ("mi_recoveries", T.DoubleType()),
    ("net_sale_proceeds", T.StringType()),
    ("non_mi_recoveries", T.DoubleType()),
    ("expenses", T.DoubleType()),
    ("legal_costs", T.DoubleType()),
    ("maintenance_preservation_costs", T.DoubleType()),
    ("taxes_insurance", T.DoubleType()),
    ("misc_expenses", T.DoubleType()),
    ("actual_loss", T.DoubleType()),
    ("modification_cost", T.DoubleType()),
    ("step_modification_flag", T.StringType()),
    ("deferred_payment_plan", T.StringType()),
    ("estimated_ltv", T.IntegerType()),
    ("zero_balance_removal_upb", T.DoubleType()),
    ("delinquent_accrued_interest", T.DoubleType()),
    ("delinquency_due_to_disaster", T.StringType()),
    ("borrower_assistance_status_code", T.StringType()),
    ("current_month_modification_cost", T.DoubleType()),
    ("interest_bearing_upb", T.DoubleType()),
]
PERFORMANCE_COLUMNS = [name for name, _ in PERFORMANCE_FIELDS]
PERFORMANCE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PERFORMANCE_FIELDS])

# Card transaction feed as delivered.
CARD_FIELDS: list[tuple[str, T.DataType]] = [
    ("transaction_id", T.StringType()),
    ("transaction_date", T.TimestampType()),
    ("amount", T.DoubleType()),
    ("currency", T.StringType()),
    ("merchant_category_code", T.StringType()),
    ("merchant_name", T.StringType()),
    ("merchant_city", T.StringType()),
    ("terminal_id", T.StringType()),
    ("channel", T.StringType()),
    ("transaction_status", T.StringType()),
    ("card_number_masked", T.StringType()),
    ("card_type", T.StringType()),
    ("card_network", T.StringType()),
    ("customer_id", T.StringType()),
    ("customer_age_group", T.StringType()),
    ("customer_gender", T.StringType()),
    ("customer_city", T.StringType()),
    ("customer_segment", T.StringType()),
    ("received_at", T.TimestampType()),
]
CARD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CARD_FIELDS])
