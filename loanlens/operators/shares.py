"""Share of a grand total.

The share is computed after the grouped aggregate, as ``measure / sum(measure) OVER ()``
over the aggregated frame. The window therefore sees one row per group (one per channel,
card type, category, month ...), never the underlying rows, and the table is scanned once.
A scalar subquery for the total would read the table a second time: Spark does not reuse
the aggregate's shuffle across the main plan and the subquery.

Shares are only taken over dimensions with a bounded set of values; the grouped frame
they run on is small by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def grand_total(measure: str) -> Column:
    """Sum of ``measure`` over all rows of the (aggregated) frame."""
    return F.sum(measure).over(Window.partitionBy())


def share_of_total(measure: str, digits: int | None = 2) -> Column:
    """100 x measure / total of measure, rounded half up; NULL when the total is 0."""
    share = F.lit(100.0) * F.col(measure) / F.nullif(grand_total(measure), F.lit(0))
    return share if digits is None else F.round(share, digits)
