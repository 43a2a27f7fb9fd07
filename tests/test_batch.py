"""The batch runner writes every report, records its rows, and isolates failures."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from loanlens.plans import batch
from loanlens.plans.registry import NamedQuery
from loanlens.plans.shared_scans import SharedAggregates, SharedTable
from tests.oracle import assert_same_rows


def test_stored_statements_run_in_spark(spark, sf_small, scratch):
    """Every stored statement gives its report's result."""
    views = spark.newSession()
    views.conf.set("spark.sql.session.timeZone", "America/New_York")
    for table in batch.FACT_TABLES:
        views.read.parquet(f"{sf_small}/{table}.parquet").createOrReplaceTempView(table)
    reports = batch.analytical_queries()
    stated = {name: sql for name, query in reports.items() if (sql := batch.sql_statement(query, views))}
    assert len(stated) >= 0.9 * len(reports)
    for name, sql in stated.items():
        assert_same_rows([tuple(r) for r in reports[name](spark, sf_small).collect()], [tuple(r) for r in views.sql(sql).collect()], name)


def test_shared_scans_change_no_result(spark, sf_mid, scratch):
    aggregates = SharedAggregates()
    tables = {t: spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in batch.FACT_TABLES}

    def plan(query):
        return query.build(*[SharedTable(t, tables[t], aggregates, query.name) for t in query.reads])

    reports = batch.analytical_queries()
    for query in reports.values():
        plan(query)

    def store(result, number):
        result.write.parquet(f"{scratch}/{number}")
        return spark.read.parquet(f"{scratch}/{number}")

    assert aggregates.compute(store) >= 8
    sharing = {report for report, _ in aggregates._results}
    assert {"monthly_delinquency_rate", "monthly_expense_trend", "expense_totals", "expense_drivers"} <= sharing
    for name in sharing:
        assert_same_rows([tuple(r) for r in reports[name](spark, sf_mid).collect()], [tuple(r) for r in plan(reports[name]).collect()], name)
        assert plan(reports[name]).columns == reports[name](spark, sf_mid).columns


def test_failing_report_is_isolated(spark, sf_small, scratch, monkeypatch):
    def broken(perf):
        """A report that cannot be analysed."""
        return perf.select(F.col("no_such_column"))

    bad = NamedQuery(broken, ("loan_performance",), "test", "Table")
    catalog = dict(batch.analytical_queries())
    catalog["broken"] = bad
    monkeypatch.setattr(batch, "analytical_queries", lambda: catalog)
    status = {r["query_name"]: r for r in
              batch.run_batch(spark, sf_small, scratch, names=["broken", "hourly_pattern"]).collect()}
    assert status["broken"]["ok"] is False and "no_such_column" in status["broken"]["error"]
    assert status["hourly_pattern"]["ok"] is True and status["hourly_pattern"]["rows"] > 0
