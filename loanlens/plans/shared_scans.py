"""Reports that share a scan.

Many reports group the same table by the same keys and differ only in their measures. Planned one
by one, each reads the table again. Here every report is first planned over a stand-in for its
tables that notes which aggregates it takes. Aggregates with the same filters and keys become one,
which is computed once, written, and handed to the reports in place of their own.

Reports aren't changed for this. Whatever they do before or after an aggregate stays theirs; a
report whose aggregates nobody shares, or that counts distinct values, reads its table itself.
"""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame


class SharedAggregates:
    """The aggregates of a group of reports: noted in a first planning, shared in a second."""

    def __init__(self):
        self._lock = threading.Lock()
        self._noted: dict[tuple, list[tuple[DataFrame, tuple, tuple, tuple]]] = defaultdict(list)
        self._results: dict[tuple, tuple[DataFrame, str]] = {}

    def take(self, report: str, number: int, group: tuple, rows: DataFrame, keys: tuple, measures: tuple) -> DataFrame:
        own = (report, number)
        columns = rows.groupBy(*keys).agg(*measures)
        if own in self._results:
            shared, prefix = self._results[own]
            names = columns.columns
            return shared.select(*[shared[f"k{i}"].alias(name) for i, name in enumerate(names[:len(keys)])],
                                 *[shared[f"{prefix}_{i}"].alias(name) for i, name in enumerate(names[len(keys):])])
        if "distinct" not in str(measures).lower():  # would make the others wait for a shuffle of all values
            with self._lock:  # reports may be planned by several threads
                self._noted[group].append((rows, keys, measures, own))
        return columns

    def compute(self, store: Callable[[DataFrame, int], DataFrame], each: Callable = map) -> int:
        """Compute every aggregate that several reports take, and return how many there are.

        ``store`` writes a result under a number and returns it as read back. ``each`` applies a
        function to a list, as ``map`` does; that of a thread pool computes several at once.
        """
        shared = [takers for takers in self._noted.values() if len({own[0] for *_, own in takers}) > 1]

        def run(number: int) -> DataFrame:
            rows, keys, _, _ = shared[number][0]
            named = [measure.alias(f"m{taker}_{i}") for taker, (_, _, measures, _) in enumerate(shared[number])
                     for i, measure in enumerate(measures)]
            result = rows.groupBy(*keys).agg(*named)
            return store(result.toDF(*[f"k{i}" for i in range(len(keys))], *result.columns[len(keys):]), number)

        for takers, result in zip(shared, each(run, range(len(shared)))):
            self._results.update({own: (result, f"m{taker}") for taker, (*_, own) in enumerate(takers)})
        return len(shared)


class SharedTable:
    """A table as one report sees it: a DataFrame whose aggregates may be shared."""

    def __init__(self, name: str, rows: DataFrame, aggregates: SharedAggregates, report: str, filters: tuple = (), taken: list | None = None):
        self._name, self._rows, self._aggregates, self._report = name, rows, aggregates, report
        self._filters, self._taken = filters, [] if taken is None else taken

    def where(self, condition: Column | str) -> SharedTable:
        return SharedTable(self._name, self._rows.where(condition), self._aggregates, self._report, (*self._filters, str(condition)), self._taken)

    filter = where

    def groupBy(self, *keys: Column | str) -> SharedGroups:
        return SharedGroups(self, keys)

    def agg(self, *measures: Column) -> DataFrame:
        return self.groupBy().agg(*measures)

    def __getattr__(self, name: str):
        return getattr(self._rows, name)

    def __getitem__(self, column):
        return self._rows[column]


class SharedGroups:
    def __init__(self, table: SharedTable, keys: tuple):
        self._table, self._keys = table, keys

    def agg(self, *measures: Column) -> DataFrame:
        table = self._table
        table._taken.append(self._keys)
        group = (table._name, table._filters, tuple(map(str, self._keys)))
        return table._aggregates.take(table._report, (table._name, len(table._taken)), group, table._rows, self._keys, measures)

    def __getattr__(self, name: str):
        return getattr(self._table._rows.groupBy(*self._keys), name)
