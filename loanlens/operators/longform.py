"""Wide-to-long reshaping of measure columns and dimension grouping sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def measures_long(df: DataFrame, ids: list[str], measures: list[str],
                  measure_col: str = "measure", value_col: str = "value") -> DataFrame:
    """One row per (ids, measure) with the measure's value as a double."""
    typed = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in measures])
    return typed.unpivot(ids, measures, measure_col, value_col)


def by_each_dimension(df: DataFrame, dimensions: dict[str, Column],
                      aggs: list[Column]) -> DataFrame:
    """Aggregate ``df`` once per dimension in a single pass (GROUPING SETS).

    Returns (dimension, dimension_value, *aggs): ``dimension`` is the dimension's name and
    ``dimension_value`` its value as text. Spark expands each input row once per dimension
    and aggregates partially before the shuffle, so the table is scanned once.
    """
    names = list(dimensions)
    keyed = df.select(*[c.cast("string").alias(f"__d{i}") for i, c in enumerate(dimensions.values())],
                      *[F.col(c) for c in df.columns])
    keys = [f"__d{i}" for i in range(len(names))]
    grouped = keyed.groupingSets([[F.col(k)] for k in keys], *[F.col(k) for k in keys]).agg(
        F.grouping_id(*[F.col(k) for k in keys]).alias("__gid"), *aggs)
    # grouping_id has bit (n-1-i) clear for the column of set i.
    full = (1 << len(names)) - 1
    dim_name = None
    dim_value = None
    for i, name in enumerate(names):
        gid = full ^ (1 << (len(names) - 1 - i))
        hit = F.col("__gid") == gid
        dim_name = F.when(hit, F.lit(name)) if dim_name is None else dim_name.when(hit, F.lit(name))
        dim_value = F.when(hit, F.col(keys[i])) if dim_value is None else dim_value.when(hit, F.col(keys[i]))
    agg_names = [c for c in grouped.columns if c not in keys and c != "__gid"]
    return grouped.select(dim_name.alias("dimension"), dim_value.alias("dimension_value"),
                          *agg_names)
