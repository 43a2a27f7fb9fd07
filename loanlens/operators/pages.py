"""Pages of a long sorted list that can be opened directly.

The list is sorted once, by ranges that go to tasks of their own, and stored with the range and the
place in it of every row. Running totals of the ranges say where each begins in the whole list, so
that a page is read from the one or two ranges that hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PAGE_ROWS = 100


def write_pages(rows: DataFrame, order: list[Column], path: str) -> None:
    """Store ``rows`` in ``order``, which must not leave ties, below the new folder ``path``."""
    number = F.monotonically_increasing_id()  # the range in the upper bits, the place in it below
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .select(F.shiftright(number, 33).cast("int").alias("_range"), number.bitwiseAND((1 << 33) - 1).alias("_place"), *rows.columns)
     .write.parquet(f"{path}/rows"))
    stored = rows.sparkSession.read.parquet(f"{path}/rows")
    totals = stored.groupBy("_range").agg(F.count("*").alias("_rows"))  # one row for each range
    before = F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")
    totals.select("_range", "_rows", before.alias("_before")).coalesce(1).write.parquet(f"{path}/ranges")


def _numbered(rows: DataFrame, ranges: DataFrame, page_rows: int) -> DataFrame:
    position = F.col("_before") + F.col("_place") + 1
    columns = [c for c in rows.columns if c not in ("_range", "_place")]
    return (rows.join(ranges, "_range").withColumn("position", position)
            .select("position", F.expr(f"(position - 1) div {page_rows} + 1").alias("page"), *columns))


def all_pages(spark: SparkSession, path: str, page_rows: int = PAGE_ROWS) -> DataFrame:
    """Every row with its position in the list and its page, both from 1."""
    return _numbered(spark.read.parquet(f"{path}/rows"), spark.read.parquet(f"{path}/ranges"), page_rows)


def read_page(spark: SparkSession, path: str, page: int, page_rows: int = PAGE_ROWS) -> DataFrame:
    """One page. File statistics leave only the ranges that hold it to be read."""
    first = (page - 1) * page_rows
    ranges = spark.read.parquet(f"{path}/ranges").where((F.col("_before") < first + page_rows) & (F.col("_before") + F.col("_rows") > first))
    held = [r[0] for r in ranges.select("_range").collect()]  # at most one for each row of a page
    rows = spark.read.parquet(f"{path}/rows").where(F.col("_range").isin(held))
    return _numbered(rows, ranges, page_rows).where(F.col("page") == page).orderBy("position")
