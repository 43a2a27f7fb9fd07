"""Rows of numbers that stay on the executors while a model is fitted to all of them.

A fit takes many short passes. Each one measures every block and adds the measures up, so that
only arrays whose size doesn't depend on the number of rows reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20


class Block:
    """Rows of one array, in memory."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows

    def total(self, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return measure(self.rows)

    def change(self, step: Callable[[np.ndarray], np.ndarray]) -> None:
        self.rows = step(self.rows)

    def release(self) -> None:
        """Nothing is kept elsewhere."""


class Blocks:
    """All rows of a frame of numeric columns, in arrays of about ``BLOCK_BYTES``."""

    def __init__(self, rows: DataFrame):
        width = len(rows.columns)

        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame({"block": [batch.to_numpy(float).tobytes()]})

        packed = rows.mapInPandas(pack, "block binary").checkpoint()
        size = packed.agg(F.sum(F.length("block"))).first()[0]
        if size:
            self.blocks = packed.coalesce(-(-size // BLOCK_BYTES)).rdd.mapPartitions(
                lambda parts: [np.frombuffer(b"".join(part["block"] for part in parts)).reshape(-1, width)])
        else:
            self.blocks = rows.sparkSession.sparkContext.parallelize([np.empty((0, width))], 1)
        self.blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self.outdated = []

    def total(self, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of ``measure`` over all blocks."""
        found = self.blocks.map(measure).treeReduce(np.add)
        self._forget()
        return found

    def change(self, step: Callable[[np.ndarray], np.ndarray]) -> None:
        """Replace each block by what ``step`` makes of it."""
        self.outdated.append(self.blocks)
        self.blocks = self.blocks.map(step).persist(StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        self.outdated.append(self.blocks)
        self._forget()

    def _forget(self) -> None:
        while self.outdated:
            self.outdated.pop().unpersist()
