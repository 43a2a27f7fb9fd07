"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame. All but the last
return the columns of ``docs``; the last returns where each piece of a document is packed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loanlens.llm import mixing, packing, quality, simhash, toxicity
from loanlens.session import checkpoint_root
from loanlens.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the fixed limits or the learned quality rules."""
    return quality.keep_good(docs, read_table(spark, root, "labels"))


def toxicity_filter(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop toxic documents."""
    return toxicity.keep_clean(docs, read_table(spark, root, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.mixed_documents(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' tokens into sequences of equal length."""
    return packing.pack(packing.token_pieces(docs, packing.tokenizer_file()))


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxicity_filter),
    ("near-duplicates", near_duplicates),
    ("source mixing", source_mixing),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table.

    Every stage's result is written as Parquet below the shared checkpoint folder, in a new
    folder for each run, and read again by the next stage.
    """
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
