"""Ranked top-k.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task keeps only its
best k rows, so just k rows per task reach the final merge. The rank is numbered after the
limit, over at most k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked_top(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order`` (which must be a total order), with
    their 1-based position in ``rank_col``."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def ranked_all(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """All rows of a small, bounded frame (a handful of aggregates) with their rank."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def page(df: DataFrame, order: list[Column], number: int, size: int) -> DataFrame:
    """Rows of page ``number`` (1-based) of ``size`` rows under ``order``, which must end
    in a unique key so that pages neither overlap nor skip rows.

    Meant for listing pages of catalog-sized frames: a deep page of a large frame sorts
    everything before it. For large frames page by key instead (``page_after``), which
    keeps only ``size`` rows per task.
    """
    if number < 1 or size < 1:
        raise ValueError("page number and size start at 1")
    return df.orderBy(*order).offset((number - 1) * size).limit(size)


def page_after(df: DataFrame, key: str, after, size: int) -> DataFrame:
    """The ``size`` rows following ``after`` in ascending ``key`` order (the first page when
    ``after`` is None). ``key`` must be unique. Each task keeps at most ``size`` rows, so
    any page of a large frame costs the same."""
    rest = df if after is None else df.where(F.col(key) > F.lit(after))
    return rest.orderBy(F.asc(key)).limit(size)
