"""Batch runner for the named analytical queries.

For every report over the fact tables the runner writes the result as one headed CSV
file ``{out}/results/general_query_{id}_{name}.csv``, records one catalog row per success and
one status row per query (ok flag, whole error text, row count, seconds, path), and a table of
the reports' navigation groups. A failing query is recorded and the others continue.

Reports that group a table alike share one scan of it (see ``plans.shared_scans``). Reports are
submitted from a few driver threads so the cluster stays busy with many small jobs. Nothing is
collected but the per-query status.
"""

from __future__ import annotations

import importlib
import re
import sys
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.plans.registry import BATCH_QUERIES, NamedQuery
from loanlens.plans.shared_scans import SharedAggregates, SharedTable
from loanlens.session import job_folder
from loanlens.sources import storage
from loanlens.sources.tables import CARDS, CONTEXT_TABLES, FINAL_STATUS, ORIGINATIONS, PERFORMANCE, read_table

REPORT_MODULES = ["loanlens.plans.performance", "loanlens.plans.final_status",
                  "loanlens.plans.cards", "loanlens.plans.cohorts", "loanlens.plans.originations",
                  "loanlens.plans.templates"]
FACT_TABLES = {PERFORMANCE, FINAL_STATUS, CARDS, ORIGINATIONS}
STATUS_SCHEMA = ("query_name string, query_group string, ok boolean, error string, rows bigint, "
                 "seconds double, csv_path string")
# Catalog rows have the stored catalog's columns (so the SQL guard and summary parsing
# apply to them) plus the report's name, group and context.
CATALOG_SCHEMA = ("query_id bigint, query_sql string, query_str string, description string, "
                  "csv_file_path string, chart_type string, suggested_chart_types string, "
                  "summary string, query_name string, query_group string, context_id bigint")
CONTEXT_OF_TABLE = {table: cid for cid, table in CONTEXT_TABLES.items()}
CONTEXT_OF_TABLE[ORIGINATIONS] = 2


# What the reports' statements write in another dialect, and Spark's form of it.
SPARK_FORMS = [(r"regexp_full_match\((\w+), '([^']*)'\)", r"\1 RLIKE '^(\2)$'"), (r"\bVARCHAR\b", "STRING"),
               (r"\b(\w+) AT TIME ZONE 'UTC'", r"to_utc_timestamp(\1, current_timezone())"),
               (r"strftime\((.*), '%b %Y'\)", r"date_format(\1, 'MMM yyyy')")]


def sql_statement(query: NamedQuery, session: SparkSession) -> str | None:
    """The report's statement in Spark SQL, if the module states one that Spark can run over the
    views of ``session``."""
    sql = getattr(sys.modules[query.__wrapped__.__module__], query.name.upper() + "_SQL", None)
    if sql:
        for other, own in SPARK_FORMS:
            sql = re.sub(other, own, sql)
        try:
            session.sql(sql)
        except PySparkException:
            return None
    return sql


def analytical_queries() -> dict[str, NamedQuery]:
    """All registered reports that read only the fact tables, by name."""
    for module in REPORT_MODULES:
        importlib.import_module(module)
    return {n: q for n, q in sorted(BATCH_QUERIES.items()) if set(q.reads) <= FACT_TABLES}


def run_batch(spark: SparkSession, root: str, out: str, names: list[str] | None = None,
              parallelism: int = 8) -> DataFrame:
    """Run the reports (all, or ``names``) over the tables at ``root`` into ``out``.

    ``out`` must be a new folder: nothing that exists is replaced. Returns the status rows;
    the status and catalog tables are also written under ``out``.
    """
    catalog = analytical_queries()
    chosen = [catalog[n] for n in (names or list(catalog))]
    ids = {name: i + 1 for i, name in enumerate(catalog)}
    views = spark.newSession()
    tables = {table: read_table(views, root, table) for table in sorted({t for q in chosen for t in q.reads})}
    for table, rows in tables.items():
        rows.createOrReplaceTempView(table)
    aggregates = SharedAggregates()

    def plan(query: NamedQuery) -> DataFrame:
        return query.build(*[SharedTable(t, tables[t], aggregates, query.name) for t in query.reads])

    def store(result: DataFrame, number: int) -> DataFrame:
        result.write.mode("errorifexists").parquet(f"{out}/shared/{number}")
        return views.read.parquet(f"{out}/shared/{number}")

    def run(query: NamedQuery) -> tuple:
        path = f"{out}/results/general_query_{ids[query.name]}_{query.name}.csv"
        start = time.perf_counter()
        try:
            rows = storage.write_csv_file(plan(query), path)
            return query.name, query.group, True, None, rows, time.perf_counter() - start, path
        except Exception as error:  # a failing report must not stop the batch
            return query.name, query.group, False, f"{type(error).__name__}: {error}", None, time.perf_counter() - start, None

    def note(query: NamedQuery) -> None:
        with suppress(Exception):  # reported when the report is run
            plan(query)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(note, chosen))
        aggregates.compute(store, pool.map)
        statuses = list(pool.map(run, chosen))
        statements = dict(zip([q.name for q in chosen], pool.map(lambda q: sql_statement(q, views), chosen)))
    status = spark.createDataFrame(statuses, STATUS_SCHEMA)
    status.write.mode("errorifexists").parquet(f"{out}/status")
    rows = []
    for name, group, ok, _, _, _, path in statuses:
        if not ok:
            continue
        q = catalog[name]
        rows.append((ids[name], statements[name], q.question, (q.__doc__ or "").strip(), path,
                     q.chart, ",".join(dict.fromkeys([q.chart, "Table"])), None, name, group,
                     CONTEXT_OF_TABLE[q.reads[0]]))
    catalog_rows = spark.createDataFrame(rows, CATALOG_SCHEMA)
    catalog_rows.write.mode("errorifexists").parquet(f"{out}/catalog")
    report_groups(catalog_rows).write.mode("errorifexists").parquet(f"{out}/groups")
    return spark.read.parquet(f"{out}/status")


def report_groups(catalog_rows: DataFrame) -> DataFrame:
    """The navigation groups of the catalog: one row per group with a display title, its
    context (NULL when the group spans several) and its number of reports."""
    contexts = F.collect_set("context_id")
    return catalog_rows.groupBy("query_group").agg(
        F.initcap(F.regexp_replace("query_group", "_", " ")).alias("title"),
        F.when(F.size(contexts) == 1, F.element_at(contexts, 1)).alias("context_id"),
        F.count("*").alias("reports"))


def named_query_batch(spark: SparkSession, root: str) -> DataFrame:
    """Run every named analytical report over the tables at ``root`` into a new run folder
    under the shared checkpoint folder, and return the status rows."""
    run = f"run-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    return run_batch(spark, root, f"{job_folder(spark, 'named_query_batch', root)}/{run}")
