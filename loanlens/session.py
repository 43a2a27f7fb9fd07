"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings that matter for every job in this package: ANSI semantics (the queries guard
# every division and cast), UTC session clock, and adaptive execution so that shuffle
# partitions coalesce on small inputs and skewed join partitions split on large ones.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


# Additional settings for large clusters and tables in the tens of terabytes: larger scan
# splits (fewer, fuller tasks), a high initial shuffle partition count that adaptive
# execution coalesces to ~128 MB per reducer, and skew splitting for joins on hot keys.
CLUSTER_CONF = {
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.shuffle.partitions": "2000",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "loanlens", master: str | None = None,
                  conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with the package defaults (plus ``CLUSTER_CONF`` when
    ``cluster``), overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**DEFAULT_CONF, **(CLUSTER_CONF if cluster else {}), **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Taken from ``SparkContext.setCheckpointDir`` or the ``spark.checkpoint.dir`` setting.
    Jobs that must survive a lost executor or a restart keep their state below it.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    raise RuntimeError(
        "No checkpoint folder is set: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder every executor can reach")

def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """The job's state folder for one source, under the shared checkpoint folder."""
    key = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/{job}/{key}"
