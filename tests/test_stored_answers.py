"""Jobs that store what later questions need: pages, month summaries, the catalog's index, group ids."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanlens.operators import pages
from loanlens.plans import cards, catalog_search, loan_ranges
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("query,sql", [
    (cards.card_txn_pages, cards.CARD_TXN_PAGES_SQL),
    (loan_ranges.distinct_loans_by_month_range, loan_ranges.DISTINCT_LOANS_BY_MONTH_RANGE_SQL),
    (catalog_search.catalog_search, catalog_search.CATALOG_SEARCH_SQL),
], ids=["pages", "ranges", "search"])
def test_results_match_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_same(query(spark, root), duck(root), sql)


def test_a_page_is_read_from_the_ranges_that_hold_it(spark, scratch):
    rows = spark.range(1050).select(F.expr("id * 7919 % 1050").alias("n"), F.lit("x").alias("page_text")).repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pages.write_pages(rows, [F.desc("n")], f"{scratch}/list")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spark.read.parquet(f"{scratch}/list/ranges").count() > 3
    for page, size in ((1, 100), (5, 100), (11, 50), (12, 0)):
        found = [(r["position"], r["page"], r["n"]) for r in pages.read_page(spark, f"{scratch}/list", page).collect()]
        assert found == [(i + 1, page, 1049 - i) for i in range(100 * page - 100, 100 * page - 100 + size)]


def test_search_takes_every_character_as_it_stands(spark):
    # Made-up questions and search texts.
    queries = spark.createDataFrame([(1, "Share of 100% LTV_loans", None), (2, "ÄRGER über Kosten", "a.b"), (3, "aaa", "AAAA"), (4, None, None)],
                                    "query_id long, query_str string, description string")
    texts = spark.createDataFrame([(x,) for x in ("%", "_", "0%", "v_L", "ärger Ü", ".", "aaaa", "b", "share of 100% ltv_loans", "nowhere", "", None)],
                                  "search_text string")
    found = {tuple(r) for r in catalog_search.find_queries(queries, texts).collect()}
    assert found == {("%", 1, True, False), ("_", 1, True, False), ("0%", 1, True, False), ("v_L", 1, True, False),
                     ("ärger Ü", 2, True, False), (".", 2, False, True), ("aaaa", 3, False, True), ("b", 2, True, True),
                     ("share of 100% ltv_loans", 1, True, False)}
