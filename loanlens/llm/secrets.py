"""Secrets in whole texts: passwords and keys by their written form, and random strings.

Random strings show in how badly a tokenizer's vocabulary fits them: a token of ordinary writing
or of a program's names covers several characters, one of a random string hardly two. Digests
and identifiers look the same but give nothing away, so their known forms are left out first.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.packing import tokenizer_file
from loanlens.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary's training text was split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A name, a sign and a value; values of fewer than 8 characters are no secrets.
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGNED_VALUE = 8
NAMES = ("passw", "secret", "token", "api")  # one of these stands in every match
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ["assign", "access", "hex", "random"]  # in the order in which spans with one start are listed

# Strings without a space that may be random. Random ones have up to 1.9 characters a token, and
# 99 of 100 names made of words have over 2.4; shorter strings can't be told apart.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
RANDOM_BELOW = 2.05
# Digests by their length in hex digits, UUIDs, and numbers, dates and times.
KNOWN = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                   r"|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}|[0-9+/_=TZ-]+)", re.IGNORECASE | re.ASCII)

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


class Vocabulary:
    """Characters per token of strings under a tiktoken vocabulary."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("characters-per-token", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def looks_random(self, string: str) -> bool:
        # Capitals are rare in the vocabulary's tokens, so NAMES_LIKE_THIS would look random.
        return len(string) < RANDOM_BELOW * len(self.encoding.encode_ordinary(string.lower()))


def find_secrets(text: str, vocabulary: Vocabulary) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets, by start and kind. Random strings that lie within
    another secret aren't listed again."""
    spans = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        spans += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_VALUE]
    spans += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    spans.sort(key=lambda span: span[1])
    starts = [span[1] for span in spans]
    reach = list(accumulate((span[2] for span in spans), max, initial=0))  # of the first so many spans
    for m in CANDIDATE.finditer(text):
        if reach[bisect_right(starts, m.start())] < m.end() and not KNOWN.fullmatch(m[0]) and vocabulary.looks_random(m[0]):
            spans.append(("random", *m.span()))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def secrets(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """doc_id and spans (kind, start, end) of the secrets in every document's text.

    Kinds are assign (a named password, token or key with its value), access (access key ids),
    hex (32 hex digits or more) and random. Places count code points, the end is exclusive. A
    null or empty text has no spans. Every row gives one row, repeated rows and rows without a
    doc_id included; other columns are ignored. ``vocabulary_path`` must be readable on every
    executor.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(vocabulary_path)
        names = SPANS.value_type.names
        for batch in batches:
            found = [[dict(zip(names, span)) for span in find_secrets(text.as_py() or "", vocabulary)] for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, SPANS)], ["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, spans array<struct<kind: string, start: long, end: long>>")


def secret_report(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """Secrets of every document: counts by written form, a digest of their places, and all spans."""
    found = secrets(read_table(spark, root, "documents"), vocabulary_path or tokenizer_file(VOCABULARY))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), listed(F.col("spans")).alias("spans"),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"))
