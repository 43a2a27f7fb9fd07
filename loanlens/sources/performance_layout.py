"""Month-partitioned layout of the monthly performance table.

Rows are written under ``yyyymm=<yyyyMM>`` folders so that a filter on the month prunes
whole folders, and sorted by month then loan inside each file so Parquet min/max
statistics prune row groups on loan lookups. Rewriting a month replaces only that
month's folder (dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.plans.registry import named_query
from loanlens.session import job_folder
from loanlens.sources.tables import PERFORMANCE, PERFORMANCE_COLUMNS, PERFORMANCE_SCHEMA, table_path

MONTH = "monthly_reporting_period"


def with_month_key(perf: DataFrame) -> DataFrame:
    """All performance columns unchanged plus ``yyyymm`` (six-digit month text)."""
    return perf.select(*PERFORMANCE_COLUMNS, F.date_format(MONTH, "yyyyMM").alias("yyyymm"))


@named_query(PERFORMANCE, chart="Table", batch=False)
def month_tagged_performance(perf: DataFrame) -> DataFrame:
    """Monthly performance rows tagged with their yyyyMM partition value, as stored
    (repeated rows kept)."""
    return with_month_key(perf)


def write_months(rows: DataFrame, path: str) -> None:
    """Write rows carrying ``yyyymm`` to the month-partitioned table at ``path``.

    Range partitioning on (month, loan) gives balanced write tasks even when one month
    holds far more rows than the others, and each task writes a contiguous, sorted slice.
    Months present in ``rows`` are replaced; other months are left as they are.
    """
    (rows.repartitionByRange("yyyymm", "loan_sequence_number")
     .sortWithinPartitions("yyyymm", MONTH, "loan_sequence_number")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("yyyymm").parquet(path))


def read_months(spark: SparkSession, path: str) -> DataFrame:
    """The month-partitioned table at ``path``; the month stays text."""
    return spark.read.schema(T.StructType([*PERFORMANCE_SCHEMA, T.StructField("yyyymm", T.StringType())])).parquet(path)


def performance_month_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the monthly performance rows into the month-partitioned table below the job's folder
    and return the table. A rerun replaces the months it brings."""
    source = table_path(root, PERFORMANCE)
    path = f"{job_folder(spark, 'performance_month_load', source)}/months"
    write_months(month_tagged_performance(spark, root), path)
    return read_months(spark, path)


MONTH_TAGGED_PERFORMANCE_SQL = PERFORMANCE_MONTH_LOAD_SQL = """
SELECT *, strftime(monthly_reporting_period, '%Y%m') AS yyyymm FROM loan_performance
"""
