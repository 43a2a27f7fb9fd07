"""Exact numbers of distinct loans over any range of reporting months, from a small stored summary.

Distinct counts of single months don't add up, as a loan is reported in many of them. But within a
range each loan has exactly one first month: the one whose previous report lies before the range.
So it is enough to know, for every month, how many of its loans were last reported in which earlier
month. These numbers are additive, and there are as many as pairs of months, whatever the number of loans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions import loans as L
from loanlens.sources import storage
from loanlens.sources.tables import PERFORMANCE, read_table

MONTH = "monthly_reporting_period"


def month_summary(perf: DataFrame) -> DataFrame:
    """month, previous (null for a loan's first report), loans and delinquent_loans: loans of the
    month by their previous report, and its delinquent loans by their previous delinquent report."""
    monthly = perf.groupBy("loan_sequence_number", MONTH).agg(F.max(L.dlq() > 0).alias("late"))
    before = Window.partitionBy("loan_sequence_number").orderBy(MONTH).rowsBetween(Window.unboundedPreceding, -1)
    reports = monthly.select(F.col(MONTH).alias("month"), "late", F.max(MONTH).over(before).alias("seen"),
                             F.max(F.when(F.col("late"), F.col(MONTH))).over(before).alias("seen_late"))
    kinds = F.explode(F.array(F.struct(F.col("seen").alias("previous"), F.lit(1).alias("any"), F.lit(0).alias("late")),
                              F.struct(F.col("seen_late").alias("previous"), F.lit(0).alias("any"),
                                       F.coalesce(F.col("late"), F.lit(False)).cast("int").alias("late"))))
    return (reports.select("month", kinds.alias("r")).groupBy("month", "r.previous")
            .agg(F.sum("r.any").alias("loans"), F.sum("r.late").alias("delinquent_loans")))


def loans_in_ranges(summary: DataFrame) -> DataFrame:
    """Distinct loans, and loans ever delinquent, for every range of months in the summary."""
    months = summary.agg(F.collect_set("month").alias("months"))  # one row of calendar months
    counts = ["loans", "delinquent_loans"]
    rows = summary.join(F.broadcast(months))
    # A loan is new to a range that starts after its previous report, and by its month at the latest.
    starts = F.filter("months", lambda m: (m <= F.col("month")) & (F.col("previous").isNull() | (m > F.col("previous"))))
    new = rows.select(F.explode(starts).alias("from_month"), "month", *counts)
    every = (months.select(F.explode("months").alias("month"), "months")
             .select(F.explode(F.filter("months", lambda m: m <= F.col("month"))).alias("from_month"), "month", *[F.lit(0).alias(c) for c in counts]))
    so_far = Window.partitionBy("from_month").orderBy("month")
    return (new.union(every).groupBy("from_month", "month").agg(*[F.sum(c).alias(c) for c in counts])
            .select("from_month", F.col("month").alias("to_month"), *[F.sum(c).over(so_far).alias(c) for c in counts]))


def distinct_loans_by_month_range(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct loans of every range of reporting months; the summary is stored for later questions."""
    path = f"{storage.new_folder(spark, 'loans_by_month', root)}/summary"
    month_summary(read_table(spark, root, PERFORMANCE)).coalesce(1).write.parquet(path)
    return loans_in_ranges(spark.read.parquet(path))


DISTINCT_LOANS_BY_MONTH_RANGE_SQL = """
WITH p AS (SELECT loan_sequence_number AS loan, monthly_reporting_period AS month,
             coalesce(CASE WHEN regexp_full_match(current_loan_delinquency_status, '[+-]?[0-9]+')
                      THEN TRY_CAST(current_loan_delinquency_status AS INTEGER) END > 0, false) AS late FROM loan_performance),
m AS (SELECT DISTINCT month FROM p)
SELECT a.month AS from_month, b.month AS to_month, count(DISTINCT loan) AS loans,
  count(DISTINCT loan) FILTER (WHERE late) AS delinquent_loans
FROM m a JOIN m b ON a.month <= b.month JOIN p ON p.month BETWEEN a.month AND b.month GROUP BY 1, 2
"""
