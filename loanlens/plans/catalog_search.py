"""Search in the catalog: queries whose question or description contains a text, whatever its case.

An index lists the pieces of up to three characters of every text. A search text is looked up by
its rarest piece, and only the catalog texts that hold this piece are compared with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.plans.registry import named_query
from loanlens.sources.tables import ANALYSES, GENERAL_QUERIES

PIECE = 3


def pieces(text: Column, size: Column) -> Column:
    """The distinct pieces of ``size`` characters of a text."""
    last = F.length(text) - size + 1
    return F.when(last > 0, F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda at: F.substring(text, at, size))))


def piece_index(queries: DataFrame) -> DataFrame:
    """piece, query_id: where each piece of one to three characters stands."""
    texts = queries.select("query_id", F.explode(F.array("query_str", "description")).alias("text")).where("text is not null")
    sizes = texts.select("query_id", F.lower("text").alias("text"), F.explode(F.sequence(F.lit(1), F.lit(PIECE))).alias("size"))
    return sizes.select("query_id", F.explode(pieces(F.col("text"), F.col("size"))).alias("piece")).distinct()


def find_queries(queries: DataFrame, texts: DataFrame) -> DataFrame:
    """search_text, query_id, in_question and in_description for every text in ``texts`` (search_text)
    and every query that contains it. All characters stand for themselves; empty texts find nothing."""
    index = piece_index(queries)
    asked = texts.select("search_text").distinct().where("search_text <> ''").withColumn("wanted", F.lower("search_text"))
    parts = asked.select("*", F.explode(pieces(F.col("wanted"), F.least(F.length("wanted"), F.lit(PIECE)))).alias("piece"))
    uses = index.groupBy("piece").agg(F.count("*").alias("uses"))
    # A piece that stands nowhere has no uses; its text can't be found.
    rarest = (parts.join(uses, "piece", "left").groupBy("search_text", "wanted")
              .agg(F.min_by("piece", F.coalesce("uses", F.lit(0))).alias("piece")))
    found = rarest.join(index, "piece").join(queries.select("query_id", "query_str", "description"), "query_id")
    inside = [F.coalesce(F.contains(F.lower(column), F.col("wanted")), F.lit(False)).alias(name)
              for column, name in (("query_str", "in_question"), ("description", "in_description"))]
    return found.select("search_text", "query_id", *inside).where("in_question or in_description")


@named_query(GENERAL_QUERIES, ANALYSES, chart="Table", batch=False)
def catalog_search(queries: DataFrame, analyses: DataFrame) -> DataFrame:
    """Catalog queries related to the saved analyses: those that contain a word of an analysis title."""
    words = analyses.select(F.explode(F.split(F.lower("title"), " ")).alias("search_text"))
    return find_queries(queries, words)


CATALOG_SEARCH_SQL = """
WITH t AS (SELECT DISTINCT unnest(string_split(lower(title), ' ')) AS search_text FROM analyses),
f AS (SELECT search_text, query_id, coalesce(contains(lower(query_str), search_text), false) AS in_question,
        coalesce(contains(lower(description), search_text), false) AS in_description
      FROM t JOIN general_queries ON search_text <> '')
SELECT * FROM f WHERE in_question OR in_description
"""
