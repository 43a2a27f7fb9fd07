"""Best-two-fit packing of tokenised documents into fixed-length training sequences.

A packing plan depends only on how many pieces there are of each length, and a piece is
never longer than a sequence. The plan is therefore made from at most ``capacity`` counts,
whatever the size of the corpus, and then carried out as joins: every piece gets its rank
among the pieces of its length, and the plan says where that rank goes.

One bin is filled greedily, longest fitting piece first. Its smallest piece is then taken out
if two pieces that are still unpacked fill the widened gap more tightly. The finished bin is
repeated as often as the counts allow.
"""

from __future__ import annotations

import os
import string
import struct
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
# Pieces of one length that are ranked in one task.
RANK_BLOCK_ROWS = 50_000
# Words whose ids a task remembers; others are encoded again when they return.
REMEMBERED_WORDS = 600_000

_PUNCTUATION = string.punctuation.encode()


class _WordIds(dict):
    """Token ids of white-space separated words, as little-endian 32-bit integers.

    The tokenizer splits at white space, between letters and punctuation, and ignores case,
    so ids of ASCII-lower-cased words, joined, are the ids of the text.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)

    def _encode(self, word: bytes) -> bytes:
        if word.isalpha():  # ASCII letters: one unit of the vocabulary's merges
            ids = [token.id for token in self.tokenizer.model.tokenize(word.decode())]
        else:
            core = word.rstrip(_PUNCTUATION)
            if core != word and core[-1:].isalnum():
                return self[core] + self[word[len(core):]]
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: bytes) -> bytes:
        ids = self._encode(word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = ids
        return ids


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                 keep_ids: bool = False) -> DataFrame:
    """Token pieces of every document: doc_id, piece, start, length, ids_crc32 and, on
    request, ids (little-endian 32-bit integers).

    A document's tokens are its text's ids and one end-of-text id, so a null or empty text is
    a single token. Only documents longer than ``capacity`` are cut. ``tokenizer_path`` must
    be readable on every executor, and name a tokenizer that ignores ASCII case and splits
    words at white space and punctuation.
    """
    end = struct.pack("<I", END_OF_TEXT)
    step = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordIds(tokenizer_path)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch["text"]):
                raw = (text.as_py() or "").encode("utf-8", "surrogatepass")
                if b"<|" not in raw:  # names of special tokens are case-sensitive
                    raw = raw.lower()
                ids = b"".join(map(words.__getitem__, raw.split())) + end
                for at in range(0, len(ids), step):
                    piece = ids[at:at + step]
                    rows.append((row, at // step, at // 4, len(piece) // 4, zlib.crc32(piece), piece if keep_ids else None))
            row, *columns = zip(*rows) if rows else [()] * 6
            columns = [batch["doc_id"].take(pa.array(row, pa.int64())), *map(pa.array, columns, kinds)]
            yield pa.RecordBatch.from_arrays(columns[:len(names)], names)

    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema + (", ids binary" if keep_ids else ""))


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[list[tuple[int, int]], int]]:
    """Bins for ``counts`` pieces of each length: ([(length, uses)], times) per kind of bin.

    Tight bins can leave pieces that no longer fit together. If so, and bins that are only filled
    greedily come out fewer, those are the plan.
    """
    plans = [_fill_bins(counts, capacity, replace) for replace in (True, False)]
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def _fill_bins(counts: dict[int, int], capacity: int, replace: bool) -> list[tuple[list[tuple[int, int]], int]]:
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    lengths = np.arange(capacity + 1)
    plan = []
    while left.any():
        # fits[g]: the longest unpacked piece that fits a gap of g tokens.
        fits = np.maximum.accumulate(np.where(left > 0, lengths, 0))
        used: Counter[int] = Counter()
        gap = capacity
        while longest := _longest(fits, left, used, gap):
            uses = int(min(left[longest] - used[longest], gap // longest))
            used[longest] += uses
            gap -= uses * longest
        smallest = min(used)
        two = _tightest_pair(left, used, gap + smallest) if replace else ()
        if sum(two) > smallest:
            used[smallest] -= 1
            used.update(two)
        used = +used
        times = int(min(left[length] // uses for length, uses in used.items()))
        for length, uses in used.items():
            left[length] -= times * uses
        plan.append((sorted(used.items(), reverse=True), times))
    return plan


def _longest(fits: np.ndarray, left: np.ndarray, used: Counter, gap: int) -> int:
    length = int(fits[gap])
    while length and left[length] <= used[length]:
        length = int(fits[length - 1])
    return length


def _tightest_pair(left: np.ndarray, used: Counter, gap: int) -> tuple[int, ...]:
    """Two lengths, unpacked beside ``used``, with the largest sum up to ``gap``."""
    free = left.copy()
    for length, uses in used.items():
        free[length] -= uses
    first = np.flatnonzero(free[:gap] > 0)
    if not len(first):
        return ()
    fits = np.maximum.accumulate(np.where(free > 0, np.arange(len(free)), 0))
    second = fits[gap - first]
    alone = (second == first) & (free[first] < 2)
    second[alone] = fits[first[alone] - 1]
    sums = np.where(second > 0, first + second, 0)
    best = int(sums.argmax())
    return (int(first[best]), int(second[best])) if sums[best] else ()


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (columns doc_id, piece, length and any others).

    Sequences hold at most ``capacity`` tokens and have no gaps before their end. An empty
    frame gives an empty frame; repeated rows are separate pieces. ``pieces`` is written to the
    checkpoint folder once, because counting, ranking and placing each read it.
    """
    spark = pieces.sparkSession
    pieces = pieces.checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    blocks = max(1, -(-max(counts.values(), default=0) // RANK_BLOCK_ROWS))

    slots, sequence = [], 0
    taken: Counter[int] = Counter()
    for items, times in plan_bins(counts, capacity):
        offset = 0
        for length, uses in items:
            slots.append((length, taken[length], taken[length] + times * uses, uses, sequence, offset))
            taken[length] += times * uses
            offset += uses * length
        sequence += times
    own = {name: f"_pack_{name}" for name in ("block", "before", "rank", "length", "first", "end", "uses", "sequence", "at")}
    plan = spark.createDataFrame(slots, ", ".join(f"{own[n]} long" for n in ("length", "first", "end", "uses", "sequence", "at")))
    length = F.col("length")
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]  # of an earlier packing

    def at(name: str) -> Column:
        return F.col(own[name])

    pieces = pieces.withColumn(own["block"], F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    earlier = Window.partitionBy("length").orderBy(own["block"])
    before = (pieces.groupBy("length", own["block"]).agg(F.count("*").alias(own["before"]))
              .withColumn(own["before"], F.sum(own["before"]).over(earlier) - at("before")))
    in_block = F.row_number().over(Window.partitionBy("length", own["block"]).orderBy("doc_id", "piece"))
    ranked = (pieces.withColumn(own["rank"], in_block - 1).join(before, ["length", own["block"]])
              .withColumn(own["rank"], at("rank") + at("before")))
    # At most one row for each length in each kind of bin: bounded by the capacity.
    placed = ranked.join(F.broadcast(plan), (length == at("length")) & (at("rank") >= at("first")) & (at("rank") < at("end")))
    within = at("rank") - at("first")
    return placed.select(
        *columns, (at("sequence") + F.floor(within / at("uses"))).cast("long").alias("sequence_id"),
        (at("at") + within % at("uses") * length).cast("long").alias("offset"))


def assemble(packed: DataFrame) -> DataFrame:
    """The training sequences: sequence_id, length and ids, for pieces packed with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    return (packed.groupBy("sequence_id").agg(parts.alias("parts"))  # at most one sequence of tokens
            .select("sequence_id", F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["length"]).alias("length"),
                    F.aggregate("parts", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids")))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the TOKENIZER_DIR environment variable names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens: where each piece goes."""
    return pack(token_pieces(read_table(spark, root, "documents"), tokenizer_path or tokenizer_file()))
