"""Stupid-backoff scores of documents under an n-gram model of the whole corpus.

Documents are numbered into blocks of words. Every block sends its distinct n-grams with their
counts to shares of a count table that is partitioned by hash: one task sums the counts of its
share and joins them back to the n-grams of every block. The blocks then score their documents.
An n-gram crosses the network once per block, however many documents hold it, so very frequent
ones are no burden.

Words and pairs come first, then one length at a time: a longer n-gram can only occur often
enough if both n-grams one word shorter do, so only such n-grams are sent.

The score of a word after its history is its n-gram's count over the history's, if the n-gram
occurs often enough, and otherwise a fixed factor times the score after a shorter history.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.sources.tables import read_table

ORDER = 3
BACKOFF = 0.4
MIN_COUNT = 2            # n-grams of two or more words that occur less often count as unseen
BLOCK_WORDS = 1_000_000  # a block ends with the document that reaches this many
SHARE_WORDS = 4_000_000  # words of the corpus for each share of the n-grams of one length
HASH_BITS = 56           # of a trillion n-grams, about one in 70,000 shares its number with another

BLOCK_SCHEMA = "block long, doc_ids array<{id}>, sizes array<int>, words binary, hashes binary"


def _squeezed(numbers: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second bytes and so on: the high bytes
    of small numbers take next to no room once compressed."""
    return zstandard.compress(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def _restored(raw: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(raw), np.uint8).reshape(size, -1).T).view(kind).ravel()


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents as numbers of their distinct words, and the hashes of those."""
    numbers: dict[bytes, int] = {}
    ids, parts = [], []

    def block() -> pd.DataFrame:
        words = np.concatenate(parts) if parts else np.empty(0, np.int32)
        hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in numbers), np.uint64, len(numbers))
        sizes = [len(p) for p in parts]
        return pd.DataFrame({"block": [0], "doc_ids": [ids], "sizes": [sizes], "words": [_squeezed(words)], "hashes": [hashes.tobytes()]})

    total = 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            words = (text or "").encode("utf-8", "surrogatepass").lower().split()
            parts.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words)))
            ids.append(None if pd.isna(doc_id) else doc_id)
            total += len(words) + 1
            if total >= BLOCK_WORDS:
                yield block()
                numbers, ids, parts, total = {}, [], [], 0
    if ids:
        yield block()


def _grams(words: bytes, hashes: bytes, sizes: list[int], order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For n = 1 to ``order``: the n-gram that ends at each word, as a hash, and whether its
    document has enough words before it."""
    own = np.frombuffer(hashes, np.uint64)[_restored(words, np.int32)]
    sizes = np.asarray(sizes, np.int64)
    place = np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams = [(own, np.ones(len(own), bool))]
    for n in range(1, order):
        longer = own.copy()
        mixed = grams[-1][0][:-1] * np.uint64(0x9E3779B97F4A7C15)
        longer[1:] = (own[1:] ^ (mixed >> np.uint64(29)) ^ mixed) * np.uint64(0xBF58476D1CE4E5B9) + np.uint64(n)
        grams.append((longer, place >= n))
    return [(gram >> np.uint64(64 - HASH_BITS), enough) for gram, enough in grams]


def _counted(block, answers: list[np.ndarray], order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The counts of the n-grams that end at each word, for the lengths answered so far, and the
    n-grams to ask for next. An answer holds the counts of what was asked, in order of the hashes."""
    grams = _grams(block.words, block.hashes, block.sizes, order)
    counts: list[np.ndarray] = []
    for answer in [*answers, None]:
        asked = grams[len(counts):max(2, len(counts) + 1)]
        if counts:
            often = counts[-1] >= MIN_COUNT
            asked = [(gram, enough & often & np.concatenate([[False], often[:-1]])[:len(often)]) for gram, enough in asked]
        wanted = np.concatenate([gram[use] for gram, use in asked]) if asked else np.empty(0, np.uint64)
        if answer is not None:
            found = answer[np.unique(wanted, return_inverse=True)[1]]
            for gram, use in asked:
                count = np.zeros(len(gram), np.int64)
                count[use], found = found[:use.sum()], found[use.sum():]
                counts.append(count)
    return counts, wanted


def _answers(rows: pd.DataFrame, steps: int) -> list[np.ndarray]:
    """The counts that a block was sent, one array for each step."""
    rows = rows.sort_values(["step", "share"])
    return [np.concatenate([np.empty(0, np.int64), *(_restored(t, np.int64) for t in rows["totals"][rows["step"] == step])])
            for step in range(steps)]


def _word_logs(counts: list[np.ndarray], enough: list[np.ndarray], total: int) -> np.ndarray:
    """The logarithm of every word's score after its history."""
    logs = np.log(counts[0] / total)
    for history, count, long_enough in zip(counts, counts[1:], enough[1:]):
        before = np.maximum(np.concatenate([[1], history[:-1]])[:len(count)], 1)
        logs = np.where(count >= MIN_COUNT, np.log(np.maximum(count, 1) / before), logs + np.log(BACKOFF) * long_enough)
    return logs


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """doc_id, n_words, log_score (sum of natural logarithms over the words) and perplexity.

    Words are separated by white space and ASCII letters lower-cased. Null and empty texts have
    no words, a log_score of 0 and no perplexity. Repeated rows count, and are scored, each.

    ``docs`` should be read from a stored table: when an executor is lost, its blocks are made
    again and must hold the same documents.
    """
    id_type = docs.schema["doc_id"].dataType
    block_schema = BLOCK_SCHEMA.format(id="string")  # pandas would round large numbers beside a null
    blocks = (docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(_blocks, block_schema)
              .withColumn("block", F.monotonically_increasing_id()).repartition("block"))  # one shuffle, read by every step
    total = docs.agg(F.sum(F.regexp_count("text", F.lit(r"[^ \t\n\x0B\f\r]+")))).first()[0] or 0
    steps = max(1, order - 1)
    asked_schema, answer_schema = "share int, block long, grams binary, counts binary", "block long, step int, share int, totals binary"

    def questions(block, wanted: np.ndarray, shares: int) -> pd.DataFrame:
        grams, counts = np.unique(wanted, return_counts=True)
        edges = np.array([(i << HASH_BITS) // shares for i in range(1, shares)], np.uint64)
        cuts = [0, *np.searchsorted(grams, edges), len(grams)]
        return pd.DataFrame([(i, block.block, _squeezed(np.diff(grams[a:b], prepend=np.uint64(0))), _squeezed(counts[a:b]))
                             for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a], columns=["share", "block", "grams", "counts"])

    def ask_first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                yield questions(block, _counted(block, [], order)[1], shares * 2)

    def ask_next(step: int):
        def ask(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
            return pd.concat([questions(block, _counted(block, _answers(answers, step), order)[1], shares) for block in blocks.itertuples()])
        return ask

    def answer(step: int):
        def join(asked: pd.DataFrame) -> pd.DataFrame:
            grams = [np.cumsum(_restored(g, np.uint64), dtype=np.uint64) for g in asked["grams"]]
            which = np.unique(np.concatenate(grams), return_inverse=True)[1]
            table = np.bincount(which, np.concatenate([_restored(c, np.int64) for c in asked["counts"]])).astype(np.int64)
            found = np.split(table[which], np.cumsum([len(g) for g in grams])[:-1])
            return pd.DataFrame({"block": asked["block"], "step": step, "share": asked["share"], "totals": [_squeezed(f) for f in found]})
        return join

    def score(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"doc_id": [], "n_words": [], "log_score": []})]
        for block in blocks.itertuples():
            counts = _counted(block, _answers(answers, steps), order)[0][:order]
            sizes = np.asarray(block.sizes, np.int64)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            place = np.arange(ends[-1]) - np.repeat(ends[:-1], sizes)
            logs = _word_logs(counts, [place >= n for n in range(order)], total)
            sums = np.diff(np.concatenate([[0.0], np.cumsum(logs)])[ends])
            out.append(pd.DataFrame({"doc_id": list(block.doc_ids), "n_words": sizes, "log_score": np.where(sizes > 0, sums, 0.0)}))
        return pd.concat(out[1:] or out)

    shares = max(1, -(-total // SHARE_WORDS))
    asked = blocks.mapInPandas(ask_first, asked_schema)  # all columns, or the shuffle would not be the same one
    answers = asked.groupBy("share").applyInPandas(answer(0), answer_schema)
    for step in range(1, steps):
        asked = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(ask_next(step), asked_schema)
        answers = answers.union(asked.groupBy("share").applyInPandas(answer(step), answer_schema))
    scored = (blocks.groupBy("block").cogroup(answers.groupBy("block"))
              .applyInPandas(score, "doc_id string, n_words long, log_score double"))
    return scored.withColumn("doc_id", F.col("doc_id").cast(id_type)).withColumn("perplexity", F.when(F.col("n_words") > 0, F.exp(-F.col("log_score") / F.col("n_words"))))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is under the n-gram counts of all documents."""
    return score_documents(read_table(spark, root, "documents"))
