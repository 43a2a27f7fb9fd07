"""Ingest of raw pipe-delimited origination deliveries.

A delivery arrives as text lines (file name, line number, line). Each line is split on
'|' into the 32 origination fields, in layout order. Lines with any other field count are
quarantined with their file name, line number and field count. Accepted lines are typed
the way the loaded table expects them:

* a number is decimal text with an optional sign, decimal point, exponent and spaces around it;
* integer and bigint fields: the number if it is whole and fits, else 0 (empty or junk);
* ``mi_pct``, ``original_upb``, ``original_interest_rate``: the number, else 0.0;
* ``first_payment_date``, ``maturity_date``: 'yyyyMM' (first of that month) or
  'yyyy-MM-dd', else NULL;
* all other fields: the text unchanged ('' stays ''), neither trimmed nor re-cased.

Parsing is a projection over the lines (no shuffle). The write paths cluster rows by
loan id so that later lookups by loan prune Parquet row groups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.plans.registry import named_query
from loanlens.sources.tables import (ORIGINATION_COLUMNS, ORIGINATION_FIELDS, ORIGINATION_LINES,
                                     ORIGINATIONS)

C = F.col
FIELD_COUNT = len(ORIGINATION_FIELDS)
LINE_KEYS = ["file_name", "line_number"]


NUMBER = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$"


def _typed(field: Column, dtype: T.DataType) -> Column:
    number = F.when(field.rlike(NUMBER), F.trim(field))
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        exact = number.try_cast("decimal(38,18)")
        return F.coalesce(F.when(exact == F.floor(exact), exact.try_cast(dtype)), F.lit(0).cast(dtype))
    if isinstance(dtype, T.DoubleType):
        return F.coalesce(number.try_cast("double"), F.lit(0.0))
    if isinstance(dtype, T.DateType):
        return F.coalesce(F.try_to_date(field, "yyyyMM"), F.try_to_date(field, "yyyy-MM-dd"))
    return field


def split_lines(lines: DataFrame, *more: str) -> DataFrame:
    """(file_name, line_number, fields, field_count) for every line, and ``more`` of its columns."""
    fields = F.split(C("line"), r"\|", -1)
    return lines.select(*LINE_KEYS, *more, fields.alias("fields"), F.size(fields).alias("field_count"))


def typed_records(split: DataFrame) -> DataFrame:
    """Accepted lines (exactly 32 fields) as typed origination rows, keyed by line."""
    accepted = split.where(C("field_count") == FIELD_COUNT)
    cols = [_typed(C("fields")[i], dtype).alias(name)
            for i, (name, dtype) in enumerate(ORIGINATION_FIELDS)]
    return accepted.select(*LINE_KEYS, *cols)


def quarantined(split: DataFrame) -> DataFrame:
    """Lines with the wrong number of fields."""
    return split.where(C("field_count") != FIELD_COUNT).select(*LINE_KEYS, "field_count")


@named_query(ORIGINATION_LINES, chart="Table", batch=False)
def parsed_delivery(lines: DataFrame) -> DataFrame:
    """Parse a raw pipe-delimited origination delivery into typed rows (malformed lines
    are left out here and reported by ``ingest_delivery``)."""
    return typed_records(split_lines(lines))


def read_text_delivery(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the raw text files at ``path`` (a file, folder or glob) with their file name
    and a number that is unique in the delivery and grows within each file. Empty lines are left out."""
    # The name comes as part of a URI, in which only '+' stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return (spark.read.text(path).select(name.alias("file_name"), F.monotonically_increasing_id().alias("line_number"),
                                         F.col("value").alias("line")).where("line <> ''"))


@dataclass(frozen=True)
class IngestReport:
    lines_read: int
    accepted: int
    rejected: int


class RejectedLinesError(RuntimeError):
    pass


def clustered(df: DataFrame) -> DataFrame:
    """Range-partition by loan id and sort within files: files cover disjoint loan ranges."""
    return df.repartitionByRange("loan_sequence_number").sortWithinPartitions("loan_sequence_number")


def ingest_delivery(lines: DataFrame, table_path: str, quarantine_path: str,
                    fail_on_reject: bool = False) -> IngestReport:
    """Parse a delivery, quarantine malformed lines and append the accepted rows to the
    origination table at ``table_path`` (clustered by loan id).

    With ``fail_on_reject`` the run stops before writing anything when a line is
    rejected. The parsed lines are persisted for the run (memory and disk, recomputed
    from the source if an executor is lost) so that the counts, the quarantine and the
    append read the delivery once.
    """
    split = split_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = split.agg(F.count("*").alias("n"),
                           F.count_if(C("field_count") == FIELD_COUNT).alias("ok")).first()
        report = IngestReport(lines_read=counts["n"], accepted=counts["ok"],
                              rejected=counts["n"] - counts["ok"])
        if report.rejected and fail_on_reject:
            raise RejectedLinesError(f"{report.rejected} of {report.lines_read} lines rejected")
        quarantined(split).write.mode("append").parquet(quarantine_path)
        rows = typed_records(split).select(*ORIGINATION_COLUMNS)
        clustered(rows).write.mode("append").parquet(table_path)
        return report
    finally:
        split.unpersist()


def latest_delivered(lines: DataFrame) -> DataFrame:
    """Per loan, the accepted record from the line with the greatest line number.

    Only raw lines go through the aggregate, which combines them before the shuffle on the loan
    id; the one line that is left of each loan is then parsed.
    """
    split = split_lines(lines).where(C("field_count") == FIELD_COUNT)
    loan = C("fields")[ORIGINATION_COLUMNS.index("loan_sequence_number")]
    latest = split.groupBy(loan.alias("loan")).agg(F.max_by(F.struct(*split.columns), C("line_number")).alias("r"))
    return typed_records(latest.select("r.*")).select(*ORIGINATION_COLUMNS)


@named_query(ORIGINATIONS, ORIGINATION_LINES, chart="Table", batch=False)
def merged_originations(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge a parsed delivery into the loaded origination table: one row per loan, the
    delivery winning; loans not in the delivery keep their stored row (copies collapse)."""
    key = "loan_sequence_number"
    old = stored.dropDuplicates([key]).select(key, F.struct(*ORIGINATION_COLUMNS).alias("old"))
    new = latest_delivered(lines).select(key, F.struct(*ORIGINATION_COLUMNS).alias("new"))
    both = old.join(new, key, "full_outer")
    return both.select(*[F.when(C("new").isNotNull(), C("new")[c]).otherwise(C("old")[c]).alias(c) for c in ORIGINATION_COLUMNS])


def upsert_delivery(spark: SparkSession, stored_path: str, lines: DataFrame, out_path: str,
                    quarantine_path: str) -> None:
    """Write the merged origination table as a new version at ``out_path``.

    The stored table is read, never overwritten in place (a job cannot safely overwrite
    the files it reads); ``out_path`` and ``quarantine_path`` must be new folders, and the
    caller switches readers to ``out_path``. Running again with the same delivery on the
    merged table writes the same rows again.
    """
    stored = spark.read.parquet(stored_path)
    quarantined(split_lines(lines)).write.mode("errorifexists").parquet(quarantine_path)
    clustered(merged_originations.build(stored, lines)).write.mode("errorifexists").parquet(out_path)


def _field_sql(i: int, dtype: T.DataType) -> str:
    f = f"f[{i + 1}]"
    number = f"CASE WHEN regexp_full_match({f}, '{NUMBER[1:-1]}') THEN trim({f}) END"
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        kind = "INTEGER" if isinstance(dtype, T.IntegerType) else "BIGINT"
        exact = f"TRY_CAST({number} AS DECIMAL(38, 18))"
        return f"coalesce(CASE WHEN {exact} = floor({exact}) THEN TRY_CAST({exact} AS {kind}) END, 0)"
    if isinstance(dtype, T.DoubleType):
        return f"coalesce(TRY_CAST({number} AS DOUBLE), 0.0)"
    if isinstance(dtype, T.DateType):
        return (f"CASE WHEN regexp_full_match({f}, '[0-9]{{6}}') THEN TRY_CAST(substr({f}, 1, 4) || '-' || "
                f"substr({f}, 5, 2) || '-01' AS DATE) WHEN regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN TRY_CAST({f} AS DATE) END")
    return f


_PARSED_SQL = ("SELECT file_name, line_number, "
               + ", ".join(f"{_field_sql(i, t)} AS {n}" for i, (n, t) in enumerate(ORIGINATION_FIELDS))
               + " FROM (SELECT *, string_split(line, '|') AS f FROM origination_lines) "
               f"WHERE len(f) = {FIELD_COUNT}")

PARSED_DELIVERY_SQL = _PARSED_SQL

MERGED_ORIGINATIONS_SQL = f"""
WITH acc AS ({_PARSED_SQL}),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_sequence_number ORDER BY line_number DESC) AS rn
           FROM acc) WHERE rn = 1)
SELECT {", ".join(ORIGINATION_COLUMNS)} FROM latest
UNION ALL
SELECT DISTINCT {", ".join(ORIGINATION_COLUMNS)} FROM loan_originations
WHERE loan_sequence_number NOT IN (SELECT loan_sequence_number FROM latest)
"""
