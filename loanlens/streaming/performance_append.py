"""Append monthly performance files, arriving one after another, to the month-partitioned
table, dropping exact re-deliveries.

Each micro-batch (as many new files as its size allows) is handled in ``foreachBatch``:

1. rows repeated inside the batch collapse on (loan, month);
2. rows already in the table are removed with a left-anti join against the table's rows of
   the months present in the batch only (partition pruning on ``yyyymm``, key columns
   only);
3. the remaining rows are appended under ``yyyymm=<month>``.

Because step 2 checks against what is committed, replaying a batch after a failure adds
nothing twice, and a re-delivered file adds nothing at all. No per-key streaming state is
kept, so memory does not grow with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.session import job_folder
from loanlens.sources import storage
from loanlens.sources.performance_layout import MONTH, with_month_key
from loanlens.sources.tables import PERFORMANCE, PERFORMANCE_SCHEMA, table_path
from loanlens.streaming.common import file_stream

KEYS = ["loan_sequence_number", MONTH]
# Size of the files that share a batch; the stored months are looked up once for each batch.
BATCH_BYTES = 64 * 1024 ** 3
TABLE_SCHEMA = T.StructType(PERFORMANCE_SCHEMA.fields + [T.StructField("yyyymm", T.StringType())])


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The month-partitioned table, with ``yyyymm`` kept as text."""
    return spark.read.schema(TABLE_SCHEMA).parquet(path)


def one_per_key(rows: DataFrame) -> DataFrame:
    """One of the rows of each loan month. Numbering passes whole rows on; ``dropDuplicates``
    would aggregate every column on its own, which costs far more for rows this wide."""
    same_key = Window.partitionBy(*KEYS).orderBy(MONTH)
    return rows.withColumn("copy", F.row_number().over(same_key)).where("copy = 1").drop("copy")


def append_new(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Add the batch's loan months that the table at ``path`` lacks. The batch is read once; it is
    kept for a second step only where there is a table to compare it with."""
    new = rows = one_per_key(with_month_key(batch))
    try:
        if storage.exists(spark, path):
            rows.persist()
            # The months of one batch: a handful of values, bounded by the calendar.
            months = [r[0] for r in rows.select("yyyymm").distinct().collect()]
            stored = read_table(spark, path).where(F.col("yyyymm").isin(months)).select(*KEYS)
            new = rows.join(stored, KEYS, "left_anti")
        # Rebalancing keeps a month's rows in few files and splits a large month over many tasks.
        # Range partitioning would compute all rows once more to sample them.
        (new.hint("rebalance", "yyyymm")
         .sortWithinPartitions("yyyymm", MONTH, "loan_sequence_number")
         .write.mode("append").partitionBy("yyyymm").parquet(path))
    finally:
        rows.unpersist()


def run(spark: SparkSession, source: str, state: str, batch_bytes: int = BATCH_BYTES) -> None:
    """Append everything available at ``source`` to ``{state}/table`` and stop."""
    path = f"{state}/table"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_new(spark, batch, path)

    stream = file_stream(spark, source, PERFORMANCE_SCHEMA, bytes_per_batch=batch_bytes)
    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", f"{state}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def performance_stream_append(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored performance rows into the month-partitioned table (resuming any
    earlier run over the same source) and return the table."""
    source = table_path(root, PERFORMANCE)
    state = job_folder(spark, "performance_stream_append", source)
    run(spark, source, state)
    return read_table(spark, f"{state}/table")


PERFORMANCE_STREAM_APPEND_SQL = """
SELECT DISTINCT *, strftime(monthly_reporting_period, '%Y%m') AS yyyymm FROM loan_performance
"""
