"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit, a naive Bayes classifier over hashed
three-byte sequences tells the languages with a 1 from those with a 0. A text gets the language
whose codeword costs least, where each bit costs more the more surely it contradicts; a close
second marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.sources.tables import read_table

BUCKETS = 1 << 14
# About so many documents per language are what the classifiers are learned from.
SAMPLE_PER_LANGUAGE = 4_000
SHARPNESS = 4.0
AMBIGUOUS_BELOW = 0.6
UNKNOWN = "und"

# ASCII letters lower-cased; other ASCII characters are white space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def gram_counts(text: str) -> np.ndarray:
    """How many three-byte sequences of the whole text fall into each bucket."""
    raw = np.frombuffer(b" " + text.encode("utf-8", "surrogatepass").translate(_LETTERS) + b" ", np.uint8).astype(np.uint32)
    grams = (raw[:-2] << 16) | (raw[1:-1] << 8) | raw[2:]
    return np.bincount((grams * np.uint32(2654435761)) >> np.uint32(18), minlength=BUCKETS)


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A row of +1 and -1 for each language. Up to seven languages get every way to part them;
    more get random codes, the best of many by their smallest distance."""
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 7:
        splits = np.arange(1, 1 << (languages - 1))
        return np.array([1 - 2.0 * ((splits >> i) & 1) for i in range(languages)])
    random = np.random.default_rng(seed)
    length = int(np.ceil(10 * np.log2(languages)))
    tries = [random.choice([-1.0, 1.0], (languages, length)) for _ in range(200)]
    return max(tries, key=lambda code: -(code @ code.T - 2 * length * np.eye(languages)).max())


@dataclass(frozen=True)
class Model:
    languages: list[str]
    code: np.ndarray     # language x bit
    weights: np.ndarray  # bucket x bit: log odds of a 1
    middle: np.ndarray   # mean log odds between those of the two sides, per bit
    reach: np.ndarray    # half the distance of the two sides, per bit

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, certainty from 0 to 1, and whether another one is nearly as likely."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0, False
        counts = gram_counts(text)
        bits = (counts @ self.weights / counts.sum() - self.middle) / self.reach
        costs = np.logaddexp(0, -SHARPNESS * self.code * bits).sum(axis=1)
        shares = np.exp(costs.min() - costs)
        certainty = float(1 / shares.sum())
        return self.languages[int(costs.argmin())], certainty, certainty < AMBIGUOUS_BELOW


def fit(languages: list[str], counts: np.ndarray) -> Model:
    """The model from bucket counts (language x bucket)."""
    code = codewords(len(languages))
    if len(languages) < 2:
        one = np.ones(code.shape[1])
        return Model(languages, code, np.zeros((BUCKETS, code.shape[1])), 0 * one, one)
    share = (counts + 0.5 / len(languages)) / (counts.sum(axis=1, keepdims=True) + 0.5 * BUCKETS / len(languages))
    sides = [np.stack([share[code[:, b] == side].mean(axis=0) for b in range(code.shape[1])], axis=1) for side in (1, -1)]
    weights = np.log(sides[0] / sides[1])
    high, low = ((side * weights).sum(axis=0) for side in sides)
    return Model(languages, code, weights, (high + low) / 2, (high - low) / 2)


def _sum_by_language(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            sums[lang] = sums.get(lang, 0) + gram_counts(text)
    yield pd.DataFrame({"lang": list(sums), "counts": [x.tolist() for x in sums.values()]}, columns=["lang", "counts"])


def sample(docs: DataFrame, per_language: int) -> DataFrame:
    """lang and text of about ``per_language`` documents of each language, or all if it has fewer.

    Of a larger language, the documents whose hash lies below the needed share are taken, so no
    task has to see a whole language. Rows with a null text, language or doc_id are ignored."""
    named = docs.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "lang", "text")
    sizes = named.groupBy("lang").agg(F.count("*").alias("documents"))  # as few rows as the model has languages
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    return named.join(F.broadcast(sizes), "lang").where(place * F.col("documents") < per_language).select("lang", "text")


def learn(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """Learn from a ``sample`` of the documents of each language in column lang."""
    sums = (sample(docs, per_language).repartition(8)
            .mapInPandas(_sum_by_language, "lang string, counts array<long>").collect())
    languages = sorted({r["lang"] for r in sums})
    counts = np.zeros((len(languages), BUCKETS))
    for r in sums:
        counts[languages.index(r["lang"])] += r["counts"]
    return fit(languages, counts)


def language(model: Model, text: Column) -> Column:
    """lang_pred, score and ambiguous of each whole text. Null texts and those without a letter
    are ``und``."""

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([model.predict(t) for t in batch], columns=["lang_pred", "score", "ambiguous"])

    return predict(text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; the others are held out
    to measure it."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = docs.select("doc_id", held_out.alias("held_out"), language(learn(docs.where(~held_out)), F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
