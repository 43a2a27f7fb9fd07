"""Helpers shared by the streaming jobs."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loanlens.sources import storage


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                files_per_batch: int | None = None, bytes_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path``: a folder of files, or a single file.

    Files are taken in arrival (modification time) order, ``files_per_batch`` at a time or as
    many as ``bytes_per_batch`` allows.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if storage.is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        # A glob matching exactly this file, based at its folder.
        return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)
