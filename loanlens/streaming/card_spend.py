"""Running spend and volume per merchant category and UTC day, maintained from the card
feed read as a stream in arrival order.

Each micro-batch drops the transactions that are already stored, writes the ids of the new ones
in order of the day they were received, and writes their totals per (UTC day of the transaction,
category) as additions. Copies of a transaction share ``received_at``, so a batch looks only for
ids of its own days, however old those are and in whatever order the files arrive. Stored ids lie
in a few files a batch, and the statistics in them tell which parts hold these days.

Ids and additions lie in folders of their batch. A batch that is replayed after a failure
ignores and overwrites its own, so a restart neither loses nor double-counts rows. The result
table is the sum of all additions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.cards import utc_date
from loanlens.session import job_folder
from loanlens.sources import storage
from loanlens.sources.tables import CARD_SCHEMA, CARDS, table_path
from loanlens.streaming.common import file_stream

C = F.col
KEYS = ["day", "merchant_category_code"]
ID_SCHEMA = "transaction_id string, received_day date, batch_id bigint"


def new_transactions(batch: DataFrame, stored_ids: DataFrame | None) -> DataFrame:
    """Each transaction of ``batch`` once, without those in ``stored_ids``."""
    rows = (batch.select("transaction_id", "amount", "merchant_category_code", utc_date(batch, "received_at").alias("received_day"),
                         utc_date(batch, "transaction_date").alias("day"))
            .dropDuplicates(["received_day", "transaction_id"]))
    if stored_ids is None:
        return rows
    days = [r[0] for r in rows.select("received_day").distinct().collect()]  # calendar days
    known = stored_ids.where(C("received_day").isin(days)).select("received_day", "transaction_id")
    return rows.join(known, ["received_day", "transaction_id"], "left_anti")


def run(spark: SparkSession, source: str, state: str, files_per_batch: int | None = None,
        bytes_per_batch: int = 16 << 30) -> None:
    """Process everything available at ``source`` and stop; resumable from ``state``."""
    ids, additions = f"{state}/table/ids", f"{state}/table/additions"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stored = None
        if storage.list_names(batch.sparkSession, ids):
            stored = batch.sparkSession.read.schema(ID_SCHEMA).parquet(ids).where(C("batch_id") != batch_id)
        new = new_transactions(batch, stored).persist(StorageLevel.MEMORY_AND_DISK)
        # The batch's own folders in the job's state: a replay after a failure rewrites them.
        (new.select("transaction_id", "received_day").repartitionByRange("received_day", "transaction_id")
         .sortWithinPartitions("received_day").write.mode("overwrite").parquet(f"{ids}/batch_id={batch_id}"))
        (new.groupBy(*KEYS).agg(F.count("*").alias("transactions"), F.sum("amount").alias("total_spend"))
         .write.mode("overwrite").parquet(f"{additions}/batch_id={batch_id}"))
        new.unpersist()

    feed = file_stream(spark, source, CARD_SCHEMA, files_per_batch, bytes_per_batch)
    (feed.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{state}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def _totals(additions: DataFrame) -> DataFrame:
    return additions.groupBy(*KEYS).agg(F.sum("transactions").alias("transactions"), F.sum("total_spend").alias("total_spend"))


def _snapshot_batches(spark: SparkSession, state: str) -> list[int]:
    """Batch ids covered by the completed snapshots (folders upto=<id> with a _SUCCESS mark)."""
    folder = f"{state}/table/snapshots"
    return sorted(int(n.split("=", 1)[1]) for n in storage.list_names(spark, folder)
                  if n.startswith("upto=") and storage.exists(spark, f"{folder}/{n}/_SUCCESS"))


def _covered(spark: SparkSession, state: str, upto: int | None = None) -> DataFrame:
    """All additions (up to batch ``upto``), those before the latest snapshot summed in it."""
    additions = spark.read.parquet(f"{state}/table/additions")
    if upto is not None:
        additions = additions.where(C("batch_id") <= upto)
    snapshots = _snapshot_batches(spark, state)
    if snapshots:
        snapshot = spark.read.parquet(f"{state}/table/snapshots/upto={snapshots[-1]}")
        additions = additions.where(C("batch_id") > snapshots[-1]).drop("batch_id").unionByName(snapshot)
    return additions


def read_table(spark: SparkSession, state: str) -> DataFrame:
    """Current totals: the latest snapshot and the additions since."""
    return _totals(_covered(spark, state))


def compact(spark: SparkSession, state: str) -> int | None:
    """Write the current totals as a snapshot covering every batch so far and return the last
    batch id it covers (None when there is nothing to compact).

    Older additions are left in place; readers skip those covered by the snapshot.
    """
    batches = [int(n.split("=", 1)[1]) for n in storage.list_names(spark, f"{state}/table/additions")
               if n.startswith("batch_id=")]
    if not batches:
        return None
    upto = max(batches)
    if _snapshot_batches(spark, state)[-1:] != [upto]:
        # Only an unfinished snapshot of this job (no _SUCCESS mark) can be in the way.
        _totals(_covered(spark, state, upto)).write.mode("overwrite").parquet(f"{state}/table/snapshots/upto={upto}")
    return upto


def card_spend_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream over the stored card feed (resuming any earlier run over the same
    source) and return the maintained table."""
    source = table_path(root, CARDS)
    state = job_folder(spark, "card_spend_stream", source)
    run(spark, source, state)
    return read_table(spark, state)


CARD_SPEND_STREAM_SQL = """
SELECT CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS day, merchant_category_code, count(*) AS transactions,
  sum(amount) AS total_spend
FROM (SELECT DISTINCT * FROM card_txns) GROUP BY 1, 2
"""
