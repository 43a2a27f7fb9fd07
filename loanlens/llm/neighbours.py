"""Approximate nearest neighbours by adaptive dimension scans of probed lists.

Vectors are normalised, turned by a random rotation and dealt to the lists of their nearest
centroids. A query scans its nearest lists column block by column block: after each block a
hypothesis test on the partial distance drops the candidates that are very unlikely to come
among the nearest, so that most are left after a fraction of their dimensions. The survivors are
measured exactly, in double precision, on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.sources.tables import read_table

SAMPLE_VECTORS = 20_000
ROWS_PER_LIST = 1_000
MAX_LISTS = 4_096
LISTS_RECALL = 0.96      # share of the nearest that the probed lists must hold, measured on the sample
BLOCK_ROWS = 20_000      # vectors of one list that are scanned in one task
QUERY_ROWS = 20_000      # queries of one list that are searched in one task
COLUMNS = 16             # dimensions per step of a scan
DOUBT = 2.1              # the larger, the later a candidate is dropped


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows that can be compared: neither null, all components
    finite, not all zero, and of the most frequent length."""
    good = (F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists("embedding", lambda x: x != 0))
    found = vectors.where("vec_id is not null").where(good).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    length = found.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.where(F.size("embedding") == (length["n"] if length else 0))


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of extreme values stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Spherical k-means; a centroid without vectors keeps its place."""
    centroids = sample[np.random.default_rng(seed).permutation(len(sample))[:lists]].copy()
    for _ in range(rounds):
        own = (sample @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, sample)
        filled = np.abs(sums).max(axis=1) > 1e-12
        centroids[filled] = unit(sums[filled])
    return centroids


def probes_needed(sample: np.ndarray, centroids: np.ndarray, k: int, recall: float = LISTS_RECALL, queries: int = 500) -> int:
    """How many lists a query must scan so that they hold ``recall`` of its nearest.

    Measured with some of the sample as queries against all of it. Clustered vectors need few
    lists, vectors without structure need most.
    """
    near = sample[:queries] @ sample.T
    np.fill_diagonal(near, -np.inf)
    neighbours = np.argsort(-near, axis=1)[:, :min(k, len(sample) - 1)]
    turn = np.argsort(np.argsort(-(sample[:queries] @ centroids.T), axis=1), axis=1)
    own = (sample @ centroids.T).argmax(axis=1)
    turns = np.take_along_axis(turn, own[neighbours], axis=1)
    return int(np.quantile(turns, recall, method="higher")) + 1 if turns.size else len(centroids)


def scan(query: np.ndarray, columns: np.ndarray, k: int) -> np.ndarray:
    """Positions of the likely ``k`` nearest among ``columns`` (dimension x vector), unordered.

    The first few vectors set the bound: the k-th smallest distance known.
    """
    size, count = columns.shape
    first = min(count, max(4 * k, 32))
    known = ((columns[:, :first] - query[:, None]) ** 2).sum(axis=0)
    bound = np.partition(known, k - 1)[k - 1] if first >= k else np.inf
    left = np.arange(first, count)
    partial = np.zeros(len(left))
    for at in range(0, size, COLUMNS):
        partial += ((columns[at:at + COLUMNS, left] - query[at:at + COLUMNS, None]) ** 2).sum(axis=0)
        seen = min(at + COLUMNS, size)
        # Under a random rotation a part of the dimensions holds its share of the distance, give
        # or take DOUBT / sqrt(seen).
        slack = 1 + DOUBT / np.sqrt(seen) if seen < size else 1 + 1e-9
        keep = partial <= bound * slack ** 2 * seen / size
        left, partial = left[keep], partial[keep]
    places, distances = np.concatenate([np.arange(first), left]), np.concatenate([known, partial])
    if len(places) > k:  # ties of the k-th stay
        places = places[distances <= np.partition(distances, k - 1)[k - 1] * (1 + 1e-9) + 1e-12]
    return places


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, sample_vectors: int = SAMPLE_VECTORS,
            rows_per_list: int = ROWS_PER_LIST, query_rows: int = QUERY_ROWS, seed: int = 7) -> DataFrame:
    """The ``k`` nearest found for each query: query_id, rank, vec_id, score (cosine).

    ``vectors`` and ``queries`` have vec_id and embedding; a query isn't its own neighbour.
    Ties go to the smaller vec_id. Equal vectors are searched once: only the k + 1 smallest ids
    of a group can ever be among the nearest, which is exact however large the group is. The
    centroids are fitted on at most ``sample_vectors`` vectors; all vectors are indexed. Each task
    searches a block of a list for about ``query_rows`` of the queries that probe it.
    """
    spark = vectors.sparkSession
    same = Window.partitionBy("embedding").orderBy("vec_id")
    groups = (usable(vectors).withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
              .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
              .withColumn("group", F.col("ids")[0]).checkpoint())
    asked = usable(queries).join(groups.select("embedding", "group"), "embedding").select("vec_id", "group").checkpoint()

    sample = groups.orderBy(F.xxhash64("group"), "group").select("embedding").limit(sample_vectors).toPandas()["embedding"]
    if not len(sample):
        return spark.createDataFrame([], f"query_id {vectors.schema['vec_id'].dataType.simpleString()}, rank int, "
                                         f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, score double")
    sample = unit(np.array(sample.tolist()))
    lists = int(np.clip(groups.count() // rows_per_list, 1, min(MAX_LISTS, len(sample))))
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(sample.shape[1],) * 2))[0]
    centroids = fit_centroids(sample, lists)
    probes = probes_needed(sample, centroids, k)
    centroids = centroids @ rotation
    id_type = groups.schema["group"].dataType.simpleString()

    def assign(count: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    near = unit(np.array(batch["embedding"].tolist())) @ rotation @ centroids.T
                    best = np.argsort(-near, axis=1, kind="stable")[:, :count]
                    yield pd.DataFrame({"group": batch["group"], "embedding": batch["embedding"], "lists": best.tolist()})
        return run

    def placed(rows: DataFrame, count: int) -> DataFrame:
        found = rows.select("group", "embedding").mapInPandas(assign(count), f"group {id_type}, embedding array<double>, lists array<int>")
        return found.select("group", "embedding", F.explode("lists").alias("list"))

    stored = placed(groups, 1).checkpoint()
    blocks = stored.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))  # a row per list
    stored = stored.join(blocks, "list").withColumn("block", F.pmod(F.hash("group"), "blocks"))
    wanted = groups.join(asked.select("group").distinct(), "group", "left_semi")
    wanted = placed(wanted, probes).checkpoint()
    parts = wanted.groupBy("list").agg(F.ceil(F.count("*") / query_rows).cast("int").alias("parts"))  # a row per list
    wanted = (wanted.join(parts, "list").withColumn("part", F.pmod(F.hash("group"), "parts"))
              .join(blocks, "list").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    stored = stored.join(parts, "list").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(queries):
            originals = np.array(candidates["embedding"].tolist())
            columns = np.ascontiguousarray((unit(originals) @ rotation).T)
            lengths = np.sqrt((originals * originals).sum(axis=1))
            ids = candidates["group"].to_numpy()
            for group, vector in zip(queries["group"], queries["embedding"]):
                at = scan(unit(vector[None, :])[0] @ rotation, columns, k + 1)
                scores = (originals[at] * vector).sum(axis=1) / (lengths[at] * np.sqrt((vector * vector).sum()))
                found += zip([group] * len(at), ids[at], scores)
        return pd.DataFrame(found, columns=["asked", "group", "score"])

    keys = ["list", "block", "part"]
    found = (stored.select(*keys, "group", "embedding").groupBy(*keys).cogroup(wanted.select(*keys, "group", "embedding").groupBy(*keys))
             .applyInPandas(search, f"asked {id_type}, group {id_type}, score double"))
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    found = (found.join(groups.select("group", "ids"), "group").select("asked", "score", F.explode("ids").alias("vec_id"))
             .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("place"))
    return (asked.select(F.col("vec_id").alias("query_id"), F.col("group").alias("asked")).join(found, "asked")
            .where("query_id <> vec_id").withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
