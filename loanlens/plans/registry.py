"""Named queries.

A named query is a function of the DataFrames it reads. Decorating it with
``@named_query(table, ...)`` makes it callable as ``query(spark, root, **params)``: the
tables are read from ``{root}/{table}.parquet`` and passed in order. ``query.build(...)``
runs the same function on frames the caller already has (in-memory test rows, a cached
table, a stream's micro-batch).

Queries registered with ``batch=True`` are plain reports over the stored tables; the batch
runner writes each of them to its own headed CSV.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanlens.sources.tables import read_table

BATCH_QUERIES: dict[str, "NamedQuery"] = {}


class NamedQuery:
    def __init__(self, fn: Callable[..., DataFrame], reads: tuple[str, ...], group: str,
                 chart: str):
        self._fn = fn
        self.reads = reads
        self.group = group
        self.chart = chart
        functools.update_wrapper(self, fn)

    @property
    def name(self) -> str:
        return self._fn.__name__

    @property
    def question(self) -> str:
        doc = (self._fn.__doc__ or "").strip()
        return doc.splitlines()[0] if doc else self.name

    def __call__(self, spark: SparkSession, root: str, **params) -> DataFrame:
        frames = [read_table(spark, root, t) for t in self.reads]
        return self._fn(*frames, **params)

    def build(self, *frames: DataFrame, **params) -> DataFrame:
        return self._fn(*frames, **params)

    def __repr__(self) -> str:
        return f"NamedQuery({self.name}, reads={self.reads})"


def named_query(*reads: str, group: str = "", chart: str = "Table", batch: bool = True):
    """Register ``fn`` as a named query over the tables ``reads``."""
    def wrap(fn: Callable[..., DataFrame]) -> NamedQuery:
        query = NamedQuery(fn, tuple(reads), group or fn.__module__.rsplit(".", 1)[-1], chart)
        if batch:
            if query.name in BATCH_QUERIES:
                raise ValueError(f"duplicate query name {query.name}")
            BATCH_QUERIES[query.name] = query
        return query
    return wrap
