"""The lasting origination table: what was stored at first, and every load since.

Each load gets a numbered folder below the job's shared state. Appended rows lie in its
``added`` folder, a whole merged table in ``table``. Rejected lines are in ``quarantine``. The
report of the load's files is written last and completes the load: readers skip a load without
one, so an interrupted load adds nothing and can be run again.

Files are known by their name and content, whatever the order of their lines. A file that was
loaded before is not loaded again; its first report is returned. Loads run one after another.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.session import job_folder
from loanlens.sources import storage
from loanlens.sources.origination_ingest import (FIELD_COUNT, MERGED_ORIGINATIONS_SQL, PARSED_DELIVERY_SQL, RejectedLinesError,
                                                 clustered, merged_originations, parsed_delivery, read_text_delivery, split_lines,
                                                 typed_records)
from loanlens.sources.tables import ORIGINATION_COLUMNS, ORIGINATION_LINES, ORIGINATIONS, read_table, table_path

JOB = "originations"
REPORT = ("file_name string, lines_read bigint, accepted_lines bigint, rejected_lines bigint, known_loans bigint, "
          "new_loans bigint, content decimal(38,0)")
FILE = ["file_name", "lines_read", "content"]
LOAN = ORIGINATION_COLUMNS.index("loan_sequence_number")

ORIGINATION_FILE_INGEST_SQL = PARSED_DELIVERY_SQL
ORIGINATION_UPSERT_SQL = MERGED_ORIGINATIONS_SQL


def loads(spark: SparkSession, root: str) -> list[str]:
    """The folders of all complete loads, oldest first."""
    state = job_folder(spark, JOB, table_path(root, ORIGINATIONS))
    numbers = sorted(int(name[1:]) for name in storage.list_names(spark, state) if name.startswith("v"))
    return [f"{state}/v{n}" for n in numbers if storage.exists(spark, f"{state}/v{n}/files/_SUCCESS")]


def current_originations(spark: SparkSession, root: str) -> DataFrame:
    """The origination table as it stands: the latest merged table (or the one first stored) and
    the rows that were appended since."""
    done = loads(spark, root)
    merged = [i for i, load in enumerate(done) if storage.exists(spark, f"{load}/table")]
    whole = spark.read.parquet(f"{done[merged[-1]]}/table") if merged else read_table(spark, root, ORIGINATIONS)
    later = done[merged[-1] + 1:] if merged else done
    rows = whole.select(*ORIGINATION_COLUMNS)
    return rows.union(spark.read.parquet(*[f"{load}/added" for load in later])) if later else rows


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """One report row for each file that was ever loaded."""
    done = [f"{load}/files" for load in loads(spark, root)]
    return spark.read.schema(REPORT).parquet(*done) if done else spark.createDataFrame([], REPORT)


def file_report(split: DataFrame, stored: DataFrame) -> DataFrame:
    """Lines and distinct loans of each file; known loans are those that ``stored`` holds."""
    accepted = F.col("field_count") == FIELD_COUNT
    files = split.groupBy("file_name").agg(
        F.count("*").alias("lines_read"), F.count_if(accepted).alias("accepted_lines"), F.count_if(~accepted).alias("rejected_lines"),
        F.sum(F.xxhash64("line").cast("decimal(20,0)")).cast("decimal(38,0)").alias("content"))
    loans = split.where(accepted).select("file_name", F.col("fields")[LOAN].alias("loan_sequence_number")).distinct()
    held = stored.select("loan_sequence_number").distinct().withColumn("known", F.lit(True))
    counts = (loans.join(held, "loan_sequence_number", "left").groupBy("file_name")
              .agg(F.count("known").alias("known_loans"), F.count_if(F.col("known").isNull()).alias("new_loans")))
    return files.join(counts, "file_name", "left").fillna(0, ["known_loans", "new_loans"]).select(*[f.split()[0] for f in REPORT.split(", ")])


def load_delivery(spark: SparkSession, root: str, lines: DataFrame, merge: bool = False, fail_on_reject: bool = False) -> DataFrame:
    """Append a delivery's accepted rows to the origination table, or ``merge`` them by loan, and
    return the report of its files.

    With ``fail_on_reject`` nothing is loaded if a line of a new file is rejected. The split lines
    are kept in memory and on disk during the run, so that the delivery is read once.
    """
    split = split_lines(lines, "line").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = file_report(split, current_originations(spark, root)).checkpoint()
        new = report.join(loaded_files(spark, root), FILE, "left_anti").select(*report.columns)
        rejected = new.agg(F.sum("rejected_lines")).first()[0]  # null without a new file
        if rejected and fail_on_reject:
            raise RejectedLinesError(f"{rejected} lines rejected")
        if merge or rejected is not None:
            load = storage.new_folder(spark, JOB, table_path(root, ORIGINATIONS))
            chosen = split.join(new.select("file_name"), "file_name", "left_semi")
            chosen.where(F.col("field_count") != FIELD_COUNT).drop("fields").write.parquet(f"{load}/quarantine")
            if merge:
                clustered(merged_originations.build(current_originations(spark, root), lines)).write.parquet(f"{load}/table")
            else:
                clustered(typed_records(chosen).select(*ORIGINATION_COLUMNS)).write.parquet(f"{load}/added")
            new.write.parquet(f"{load}/files")
        return loaded_files(spark, root).join(report.select(*FILE), FILE, "left_semi")
    finally:
        split.unpersist()


def load_text_files(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Load the raw text files at ``path`` into the origination table: lines and loans per file."""
    return load_delivery(spark, root, read_text_delivery(spark, path)).drop("content")


def origination_file_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Append the stored delivery to the origination table and return its accepted rows with their lines."""
    lines = read_table(spark, root, ORIGINATION_LINES)
    load_delivery(spark, root, lines)
    return parsed_delivery.build(lines)


def origination_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the stored delivery into the origination table, one row per loan, and return the table."""
    load_delivery(spark, root, read_table(spark, root, ORIGINATION_LINES), merge=True)
    return current_originations(spark, root)
