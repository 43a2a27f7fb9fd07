"""A registry that gives each report group a lasting id.

A batch of reports creates the groups that the registry lacks and leaves the others as they are. The
result is written as a new version and counts once it is complete, so a batch's groups appear all
together or not at all. A batch without new groups writes nothing. Batches are published one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.sources import storage

SCHEMA = "group_name string, group_id bigint, created_in int"


def group_of(path: str) -> F.Column:
    """The folder that holds a report's file: the text between the last two '/' of its path, or null."""
    return F.regexp_extract(path, r"(?s)/([^/]+)/[^/]*$", 1)


def _versions(spark: SparkSession, registry: str) -> list[int]:
    names = [n[1:] for n in storage.list_names(spark, registry) if n.startswith("v")]
    return sorted(int(n) for n in names if storage.exists(spark, f"{registry}/v{n}/_SUCCESS"))


def read_groups(spark: SparkSession, registry: str) -> DataFrame:
    """All groups: group_name, group_id and the batch that created each."""
    done = _versions(spark, registry)
    return spark.read.parquet(f"{registry}/v{done[-1]}") if done else spark.createDataFrame([], SCHEMA)


def publish_groups(spark: SparkSession, registry: str, reports: DataFrame, batch: int) -> DataFrame:
    """Create the groups of ``reports`` (csv_file_path) that the registry lacks; return all groups.

    New ids follow the highest one so far, in order of name. There are few groups, so one task
    numbers them.
    """
    known = read_groups(spark, registry)
    names = reports.select(group_of("csv_file_path").alias("group_name")).where("group_name <> ''").distinct()
    new = names.join(known, "group_name", "left_anti")
    if not new.isEmpty():
        highest = known.agg(F.coalesce(F.max("group_id"), F.lit(0))).first()[0]
        number = F.row_number().over(Window.orderBy("group_name")) + F.lit(highest).cast("bigint")
        version = max([int(n[1:]) for n in storage.list_names(spark, registry) if n.startswith("v")], default=0) + 1
        (known.union(new.select("group_name", number.alias("group_id"), F.lit(batch).alias("created_in")))
         .coalesce(1).write.parquet(f"{registry}/v{version}"))
    return read_groups(spark, registry)


def grouped_reports(groups: DataFrame, reports: DataFrame) -> DataFrame:
    """The groups with their number of ``reports``."""
    counts = reports.groupBy(group_of("csv_file_path").alias("group_name")).agg(F.count("*").alias("reports"))
    return groups.join(counts, "group_name", "left").fillna(0, "reports")
