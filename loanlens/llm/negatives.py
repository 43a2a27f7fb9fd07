"""Hard negatives for contrastive training: rows of another label that score nearly as high as a
positive, exactly ranked by integer inner products.

Every vector gets a one-bit code, the signs of its randomly rotated components, and its length
along that code; what is left of it gets the next code. An anchor's product with a code is counted
from bits. The Cauchy-Schwarz inequality bounds its product with the rest that has no code, so
each candidate has an interval that is certain to hold its score. Only candidates whose interval
reaches the scores sought are scored with their integers.

Anchors meet all vectors in blocks of bounded size, each pair of blocks in a task of its own.
Only the best few of a block leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 20_000     # vectors, and anchors, that meet in one task at most
LEAST_BLOCKS = 12       # smaller tables are dealt to so many tasks
STEP_ANCHORS = 32       # anchors that are compared with a block at once
CODES = 4               # codes of a vector; each leaves about half of the length before it
LEVEL_BITS = 6          # bits for each of an anchor's components
SLACK = 1e-9            # for rounding, as a share of the largest product possible


def rotation(size: int, seed: int = 5) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    raw = np.packbits(bits, axis=1)
    return np.pad(raw, ((0, 0), (0, -raw.shape[1] % 8))).view(np.uint64)


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """The codes of all vectors, their lengths along each, and the length that is left."""
    rest = vectors @ turn
    codes, along = [], []
    for _ in range(CODES):
        codes.append(packed(rest > 0))
        along.append(np.abs(rest).sum(axis=1) / np.sqrt(len(turn)))
        rest = rest - np.where(rest > 0, 1, -1) * along[-1][:, None] / np.sqrt(len(turn))
    return codes, along, np.linalg.norm(rest, axis=1)


def intervals(anchors: np.ndarray, turn: np.ndarray, codes: list[np.ndarray], along: list[np.ndarray],
              rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the inner product of every anchor with every coded vector (anchor x vector)."""
    turned = anchors @ turn
    size, top = len(turn), (1 << LEVEL_BITS) - 1
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - low) / top, 1e-300)
    levels = np.rint((turned - low) / step).astype(np.uint8)
    planes = [packed(levels >> bit & 1)[:, None] for bit in range(LEVEL_BITS)]
    total = levels.sum(axis=1, keepdims=True, dtype=np.int64)
    doubt = np.abs(turned - low - step * levels).sum(axis=1, keepdims=True)

    middle, width = 0, np.linalg.norm(anchors, axis=1, keepdims=True) * (rest + SLACK * (rest + sum(along)))
    for code, length in zip(codes, along):
        counted = sum(np.bitwise_count(plane & code).sum(axis=2, dtype=np.int64) << bit for bit, plane in enumerate(planes))
        ones = np.bitwise_count(code).sum(axis=1, dtype=np.int64)
        middle = middle + (step * (2 * counted - total) + low * (2 * ones - size)) * length / np.sqrt(size)
        width = width + doubt * length / np.sqrt(size)
    return middle - width, middle + width


def integer_scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors."""
    largest = int(np.abs(anchors).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * anchors.shape[1]
    if largest < 1 << 53:  # doubles hold every sum on the way
        return (anchors.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return anchors @ vectors.T


def first(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, ties by smaller id."""
    if len(ids) > count:
        near = np.flatnonzero(scores >= np.partition(scores, len(ids) - count)[len(ids) - count])
        return near[np.lexsort((ids[near], -scores[near]))[:count]]
    return np.lexsort((ids, -scores))


def _integers(rows: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(rows["vector"]), dtype="<i4").reshape(len(rows), -1).astype(np.int64)


def best_of_block(rows: pd.DataFrame, anchors: pd.DataFrame, positives: int, negatives: int, percent: int) -> Iterator[tuple]:
    """(anchor_id, vec_id, score) of the rows of one block that can be among an anchor's results.

    Anchors without ``scores`` get their positives, others the negatives for these scores.
    """
    ids, labels, vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _integers(rows)
    turn = rotation(vectors.shape[1])
    coded = encode(vectors.astype(np.float64), turn)
    wanted = _integers(anchors)
    for at in range(0, len(anchors), STEP_ANCHORS):
        some, asked = anchors.iloc[at:at + STEP_ANCHORS], wanted[at:at + STEP_ANCHORS]
        own, kin = some["vec_id"].to_numpy()[:, None], some["label"].to_numpy()[:, None]
        lower, upper = intervals(asked.astype(np.float64), turn, *coded)
        if "scores" in some:
            known = [[int(p) for p in x if p >= 0] for x in some["scores"]]  # below 0 the range is empty
            least = np.array([min(x, default=np.inf) for x in known])[:, None] * (percent / 100)
            most = np.array([max(x, default=-np.inf) for x in known])[:, None]
            kept = (labels != kin) & (upper >= least * (1 - SLACK)) & (lower <= most)
        else:
            kept = (labels == kin) & (ids != own)
            if len(ids) > positives:  # so many are certain to score no less than this
                sure = np.partition(np.where(kept, lower, -np.inf), len(ids) - positives, axis=1)[:, len(ids) - positives]
                kept &= upper >= sure[:, None]
        some_rows = np.flatnonzero(kept.any(axis=0))
        scores = integer_scores(asked, vectors[some_rows])
        for n, anchor in enumerate(own[:, 0]):
            mine = kept[n, some_rows]
            found, score = ids[some_rows[mine]], scores[n, mine]
            if "scores" not in some:
                chosen = first(found, score, positives)
            else:
                inside = [np.flatnonzero((score >= -(-percent * p // 100)) & (score <= p)) for p in set(known[n])]
                chosen = np.unique(np.concatenate([x[first(found[x], score[x], negatives)] for x in inside] or [np.empty(0, int)]))
            yield from zip([anchor] * len(chosen), found[chosen], score[chosen])


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id (long, unique), embedding and label, ``anchors`` the vec_id of some of
    them. A component x counts as floor(scale * x), a score is the inner product with the anchor;
    higher scores come first, then smaller ids. An anchor's positives are the first other rows of
    its label. A positive's negatives are the first rows of other labels that score at least
    ``percent`` of its score and no more than it.

    Rows with a null, infinite or NaN value take no part, nor do vectors of another length than
    most, or so large that a score might not fit a long. Anchors without positives, and positives
    without negatives, give no row. All results are exact.
    """
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where("vec_id is not null and label is not null and size(embedding) > 0").where(good)
    length = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size, count = (length["n"], length["count"]) if length else (1, 0)
    largest = min(isqrt((1 << 63) // size) - 1, (1 << 31) - 1)
    usable = usable.where((F.size("embedding") == size) & F.forall("embedding", lambda x: F.abs(x.cast("double") * scale) < largest))

    def integers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = [np.floor(np.asarray(x, dtype=np.float64) * scale).astype("<i4").tobytes() for x in batch.pop("embedding")]
            yield batch.assign(vector=whole)

    types = {name: vectors.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    stored = (usable.select("vec_id", "label", "embedding")
              .mapInPandas(integers, f"vec_id {types['vec_id']}, label {types['label']}, vector binary").checkpoint())
    asked = stored.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi").toDF(*stored.columns).checkpoint()
    blocks = max(LEAST_BLOCKS, -(-count // BLOCK_ROWS))
    parts = max(1, -(-asked.count() // BLOCK_ROWS))

    def every(number: int):
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    def search(wanted: DataFrame) -> DataFrame:
        """The best rows of each block for the anchors in ``wanted``."""
        def run(rows: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
            both = len(rows) and len(some)
            return pd.DataFrame(best_of_block(rows, some, positives, negatives, percent) if both else [], columns=["anchor_id", "vec_id", "score"])

        rows = stored.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("part", every(parts))
        some = wanted.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn("block", every(blocks))
        return (rows.groupBy("block", "part").cogroup(some.groupBy("block", "part"))
                .applyInPandas(run, f"anchor_id {types['vec_id']}, vec_id {types['vec_id']}, score long"))

    order = [F.desc("score"), "vec_id"]
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(*order))
    best = search(asked).withColumn("place", place).where(F.col("place") <= positives).drop("place").checkpoint()
    scores = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("scores"))  # a few each
    others = search(asked.join(scores, "vec_id"))

    exact = "decimal(38,0)"
    pairs = (best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
             .join(others, "anchor_id")
             .where((F.col("score") <= F.col("positive_score"))
                    & (F.col("score").cast(exact) * 100 >= F.col("positive_score").cast(exact) * percent)))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(*order))
    return (pairs.withColumn("rank", rank).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
