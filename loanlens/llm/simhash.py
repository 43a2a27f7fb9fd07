"""Near-duplicates by SimHash fingerprints and multi-index hashing.

A fingerprint of 64 bits is cut into segments. If two fingerprints differ in at most k bits,
then at least one segment differs in few enough bits to lie in a small Hamming ball around the
other's. Each distinct fingerprint is stored under its segments and looks up every value in the
balls around them that is above its own; fingerprints with smaller segments look up theirs. A
match counts only if the complete distance is small enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.components import connected_components
from loanlens.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = (22, 22, 20)
HASH_SEED = 42


def text_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles: bit i is set if it is set in over half their hashes.

    ASCII letters are lower-cased. A text with fewer words is one shingle, a text without words
    has fingerprint 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.fromiter(map(len, found), np.int64, len(found)).cumsum() + np.arange(len(found))
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[words - 1:] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each whole text as a signed 64-bit number."""

    @F.pandas_udf("long")
    def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([text_fingerprint(t, words) for t in batch], dtype=np.uint64).view(np.int64))

    return fingerprint(text)


def ball_masks(start: int, width: int, radius: int) -> list[int]:
    """Bit patterns with at most ``radius`` ones among the ``width`` bits from ``start`` on."""
    return [sum(1 << (start + bit) for bit in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]


def _lookups(distinct: DataFrame, name: str, flips: list[tuple[int, int, int]]) -> DataFrame:
    """Each fingerprint with the segment values that ``flips`` (segment, its bits, changed bits) gives,
    apart from those below its own segment: from there, this fingerprint is looked up."""
    signed = np.array([f[1:] for f in flips], dtype=np.uint64).view(np.int64).tolist()
    spots = F.array(*[F.struct(F.lit(f[0]).alias("segment"), F.lit(inside).alias("inside"), F.lit(changed).alias("changed"))
                      for f, (inside, changed) in zip(flips, signed)])
    own = F.col(name).bitwiseAND(F.col("at.inside"))
    value = own.bitwiseXOR(F.col("at.changed"))
    return (distinct.select(F.col("fingerprint").alias(name), F.explode(spots).alias("at")).where(value >= own)
            .select(name, F.col("at.segment").alias("segment"), value.alias("value")))


def near_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS, segments: tuple[int, ...] = SEGMENTS) -> DataFrame:
    """Pairs (a, b) of the distinct values in column fingerprint that differ in 1 to ``max_bits`` bits.

    The radii of the segments, plus one for each segment, add up to ``max_bits`` + 1: two
    fingerprints outside all balls would differ in more bits than allowed.
    """
    stored, asked, start = [], [], 0
    for k, width in enumerate(segments):
        radius = (max_bits + len(segments) - k) // len(segments) - 1
        inside = ((1 << width) - 1) << start
        if radius >= 0:
            stored.append((k, inside, 0))
            asked += [(k, inside, mask) for mask in ball_masks(start, width, radius)]
        start += width
    table, probes = _lookups(distinct, "b", stored), _lookups(distinct, "a", asked)
    changed = F.col("a").bitwiseXOR(F.col("b"))
    same = (probes["segment"] == table["segment"]) & (probes["value"] == table["value"])
    # Fingerprints with equal segments find each other, and themselves.
    insides = np.array([inside for _, inside, _ in stored], dtype=np.uint64).view(np.int64).tolist()
    once = (F.col("a") < F.col("b")) | (changed.bitwiseAND(F.array(*map(F.lit, insides))[table["segment"]]) != 0)
    # Spark's size estimate misses that each fingerprint becomes dozens of rows, so it would broadcast them.
    return (probes.join(table.hint("merge"), same & (F.bit_count(changed) <= max_bits) & once)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (signed) and component_id (smallest doc_id that links reach) per row.

    Equal fingerprints are linked, so repeated rows and all texts without words are. Links are
    sought between distinct fingerprints only, whatever the number of copies.
    """
    marked = docs.select("doc_id", fingerprints(F.col("text"), words).alias("fingerprint")).checkpoint()
    groups = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_fingerprints(groups.select("fingerprint"), max_bits))
    groups = (groups.join(roots, groups["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")))
    least = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(groups.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns.

    The one with the smallest doc_id stays, once if its row is repeated. Rows without a doc_id
    can't be told apart and stay.
    """
    named = docs.where("doc_id is not null")
    first = near_duplicates(named).where("doc_id = component_id").select("doc_id").distinct()
    return named.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(docs.where("doc_id is null"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
