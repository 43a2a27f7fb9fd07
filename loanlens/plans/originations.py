"""Reports over the loaded origination table (one row per delivered record).

The table was loaded with fill values (0 for missing numbers, '' for missing text, 9999
credit score, 999 DTI); reports use the stored values as they are. Every stored row
counts, including the occasional exact re-delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions import loans as L
from loanlens.operators.longform import by_each_dimension
from loanlens.operators.topk import ranked_top
from loanlens.plans.registry import named_query
from loanlens.sources.tables import ORIGINATIONS

C = F.col


@named_query(ORIGINATIONS, group="origination", chart="Bar")
def loans_by_state_raw(orig: DataFrame) -> DataFrame:
    """Loan count per property state on the loaded origination table."""
    return orig.groupBy("property_state").agg(F.count("*").alias("total_loans"))


LOANS_BY_STATE_RAW_SQL = """
SELECT property_state, count(*) AS total_loans FROM loan_originations GROUP BY 1
"""


@named_query(ORIGINATIONS, group="origination", chart="Line")
def origination_year_profile(orig: DataFrame) -> DataFrame:
    """Per first-payment year: volume, score, amount, DTI, first-time buyers, MI and
    interest-only loans."""
    return orig.groupBy(F.year("first_payment_date").alias("year")).agg(
        F.count("*").alias("loan_count"),
        F.avg("credit_score").alias("avg_credit_score"),
        F.avg("original_upb").alias("avg_loan_amount"),
        F.avg("original_dti_ratio").alias("avg_dti"),
        F.avg("mi_pct").alias("avg_mi_pct"),
        F.sum("original_upb").alias("total_upb"),
        L.count_where(C("first_time_homebuyer_flag") == "Y").alias("first_time_buyers"),
        L.count_where(C("interest_only_indicator") == "Y").alias("io_loans"),
    )


ORIGINATION_YEAR_PROFILE_SQL = """
SELECT CAST(year(first_payment_date) AS INTEGER) AS year, count(*) AS loan_count,
  avg(credit_score) AS avg_credit_score, avg(original_upb) AS avg_loan_amount, avg(original_dti_ratio) AS avg_dti,
  avg(mi_pct) AS avg_mi_pct, sum(original_upb) AS total_upb,
  count(*) FILTER (WHERE first_time_homebuyer_flag = 'Y') AS first_time_buyers,
  count(*) FILTER (WHERE interest_only_indicator = 'Y') AS io_loans
FROM loan_originations GROUP BY 1
"""


@named_query(ORIGINATIONS, group="origination", chart="Bar")
def origination_channel_profile(orig: DataFrame) -> DataFrame:
    """Loan characteristics per origination channel."""
    return orig.groupBy("channel").agg(
        F.count("*").alias("loans"),
        F.avg("original_upb").alias("avg_upb"),
        F.avg("original_interest_rate").alias("avg_rate"),
        F.avg("original_ltv").alias("avg_ltv"),
        F.avg("original_dti_ratio").alias("avg_dti"),
        F.avg("credit_score").alias("avg_credit_score"),
    )


ORIGINATION_CHANNEL_PROFILE_SQL = """
SELECT channel, count(*) AS loans, avg(original_upb) AS avg_upb, avg(original_interest_rate) AS avg_rate,
  avg(original_ltv) AS avg_ltv, avg(original_dti_ratio) AS avg_dti, avg(credit_score) AS avg_credit_score
FROM loan_originations GROUP BY 1
"""


@named_query(ORIGINATIONS, group="origination", chart="Bar")
def origination_mix_counts(orig: DataFrame) -> DataFrame:
    """Loan counts by amortization type, number of units and occupancy status, in long
    form (one pass over the table)."""
    return by_each_dimension(
        orig,
        {"amortization_type": C("amortization_type"), "number_of_units": C("number_of_units"),
         "occupancy_status": C("occupancy_status")},
        [F.count("*").alias("loan_count")])


ORIGINATION_MIX_COUNTS_SQL = """
SELECT 'amortization_type' AS dimension, amortization_type AS dimension_value, count(*) AS loan_count
FROM loan_originations GROUP BY 2
UNION ALL SELECT 'number_of_units', CAST(number_of_units AS VARCHAR), count(*) FROM loan_originations GROUP BY 2
UNION ALL SELECT 'occupancy_status', occupancy_status, count(*) FROM loan_originations GROUP BY 2
"""


@named_query(ORIGINATIONS, group="origination", chart="Bar")
def top_sellers(orig: DataFrame) -> DataFrame:
    """The ten sellers with the most loans in the loaded origination table."""
    grouped = orig.groupBy("seller_name").agg(F.count("*").alias("loan_count"))
    return ranked_top(grouped, 10, [F.desc("loan_count"), F.asc_nulls_last("seller_name")]).select(
        "rank", "seller_name", "loan_count")


TOP_SELLERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, seller_name NULLS LAST) AS INTEGER) AS rank,
  seller_name, count(*) AS loan_count
FROM loan_originations GROUP BY seller_name ORDER BY rank LIMIT 10
"""
