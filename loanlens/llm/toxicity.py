"""Toxicity scores that see through disguised spelling.

Words written with digits and symbols for letters, with letters drawn out or with separators
between them are restored first: the written characters form a lattice of possible letters, and
Viterbi decoding picks the likeliest path under a character language model. The restored words
are then looked up among the word forms and word beginnings that mark labelled toxic documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.blocks import Blocks
from loanlens.sources.tables import read_table

# Letters that a written character may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e"}
SEPARATORS = " .-_*'~/,"
# Costs of the noisy channel, in nats, beside those of the letters.
LOOKALIKE_COST, REPEAT_COST, SEPARATOR_COST, OTHER_COST = 0.5, 0.3, 0.3, 12.0

_EDGES = ".,;:?\"'()[]{}<>*%#&=~`/\\-_…»«“”‘’"
_ENDS = _EDGES + "!"
_LETTER = re.compile(r"[^\W\d_]")
_AFTER_LETTER = re.compile(r"[ \d@$!|+(€.\-_*'~/,]")
_BEFORE_LETTER = re.compile(r"[\d@$!|+(€]")
_THRICE = re.compile(r"([^\W\d_])\1\1")
# The same for words that are all letters, and faster.
_SAME_THRICE = re.compile(r"(.)\1\1")
_SPACED = re.compile(r"(?<!\S)\S(?:[ ._*-]\S){3,}(?!\S)")
# Part of every match of _SPACED, and faster to rule out.
_PARTED = re.compile(r"[ ._*-]\S[ ._*-]\S[ ._*-]\S")

PREFIXES = (4, 5)
# Word forms that are kept: at least this toxic share, and this much evidence (in nats) that it
# isn't chance; at most so many forms, those with most evidence first.
MIN_SHARE, MIN_EVIDENCE, MAX_FORMS = 0.5, 14.0, 50_000
TOXIC_FROM = 0.3
# Written words whose meaning a task remembers, so that its memory has a bound.
MAX_REMEMBERED = 300_000
# Bits that mark the ids of labelled documents: 8 MB, however many labels there are.
LABEL_BITS = 1 << 26
N_FEATURES = 5


@dataclass
class Model:
    """Toxic share by word form, letter trigrams, and the weights of a text's features."""

    forms: dict[str, float]
    grams: dict[str, int]
    weights: np.ndarray
    pairs: Counter = field(default_factory=Counter, init=False)

    def __post_init__(self):
        for gram, n in self.grams.items():
            self.pairs[gram[:2]] += n

    def letter_cost(self, before: str, letter: str) -> float:
        return -math.log((self.grams.get(before + letter, 0) + 0.05) / (self.pairs[before] + 0.05 * 27))


def disguised(text: str) -> bool:
    """Whether a text may hide a word: a letter with a lookalike or separator somewhere after it or a
    lookalike before it, or a letter written three times."""
    if text.isalpha():
        return bool(_SAME_THRICE.search(text))
    letter = _LETTER.search(text)
    if not letter:
        return False
    sign = _BEFORE_LETTER.search(text)
    return bool(_AFTER_LETTER.search(text, letter.end()) or sign and _LETTER.search(text, sign.end()) or _THRICE.search(text))


def _spelled(letters: tuple | None) -> str:
    """The letters of a path, which are linked from the last to the first."""
    out = []
    while letters:
        letters, letter = letters
        out.append(letter)
    return "".join(reversed(out))


def restore(token: str, model: Model, parts: bool = False) -> str:
    """The likeliest letters behind a written token; with ``parts``, a separator may also end a
    word, and the words have a space between them."""
    # (last two letters, last written character) -> cost, (letters before, letter)
    paths: dict[tuple[str, str], tuple[float, tuple | None]] = {("^^", ""): (0.0, None)}
    for written in token:
        nexts: dict[tuple[str, str], tuple[float, tuple | None]] = {}

        def step(key: tuple[str, str], cost: float, letters: tuple | None) -> None:
            if key not in nexts or cost < nexts[key][0]:
                nexts[key] = cost, letters

        for (last, before), (cost, letters) in paths.items():
            own = written if written.isalpha() else LOOKALIKES.get(written, "")
            for letter in own:
                step((last[1] + letter, written),
                     cost + model.letter_cost(last, letter) + LOOKALIKE_COST * (letter != written), (letters, letter))
            if written == before and letters:
                step((last, written), cost + REPEAT_COST, letters)
            elif written in SEPARATORS:
                step((last, before), cost + SEPARATOR_COST, letters)
                if parts and last[1] != "^":
                    step(("^^", ""), cost + SEPARATOR_COST + model.letter_cost(last, "$"), (letters, " "))
            elif not own.isalpha() or written in "!|(+$@":
                step((last, before), cost + OTHER_COST, letters)
        paths = nexts
    return min((cost + model.letter_cost(last, "$"), _spelled(letters)) for (last, _), (cost, letters) in paths.items())[1]


def word_forms(word: str) -> list[str]:
    """The word in full and its beginnings."""
    return [word + "$"] + [word[:n] for n in PREFIXES if len(word) >= n]


class _ByWord(dict):
    """What some word forms say about written words. Most words have none of the forms; they are
    remembered apart, so that a text's words are freed of them at once."""

    def __init__(self, forms: Iterable[str]):
        super().__init__()
        self.without: set[str] = set()
        self.heads = {form.rstrip("$")[:PREFIXES[0]] for form in forms}

    def look_up(self, written: str):
        raise NotImplementedError

    def __missing__(self, written: str):
        found = self.look_up(written)
        if len(self) + len(self.without) < MAX_REMEMBERED:
            if found:
                self[written] = found
            else:
                self.without.add(written)
        return found

    def among(self, words: set[str]) -> dict:
        """Those of the words that have a form, with what it says."""
        return {word: found for word in words - self.without if (found := self[word])}


class _WordScores(_ByWord):
    """Toxic share by written word; plain words and disguised ones alike."""

    def __init__(self, model: Model):
        super().__init__(model.forms)
        self.model = model
        self.longest = max(map(len, model.forms), default=0)

    def look_up(self, written: str) -> float:
        core = written.lstrip(_EDGES).rstrip(_ENDS)
        word = core.lstrip(_ENDS)
        forms = self.model.forms
        share = max([forms[f] for f in word_forms(word) if f in forms], default=0.0) if word[:PREFIXES[0]] in self.heads else 0.0
        if not share and disguised(core):
            share = max(forms.get(f, 0.0) for f in word_forms(restore(core, self.model)))
        return share

    def spelled_out(self, run: str) -> list[float]:
        """Toxic shares of the words in a run of single characters.

        Nothing marks where its words begin, and letters alone part them poorly ("youi diot"), so
        forms are looked up from every letter on. Those too short for that, which many clean words
        contain, count where the likeliest parting has them as words.
        """
        words = restore(run, self.model, parts=True).split() if disguised(run) else []
        shares = [self[w] for w in words if len(w) < PREFIXES[0]]
        letters, at = "".join(words), 0
        while at < len(letters):
            ends = range(min(at + self.longest, len(letters)), at + PREFIXES[0] - 1, -1)
            share, end = next(((max(found), end) for end in ends if (found := [
                self.model.forms[f] for f in word_forms(letters[at:end]) if f in self.model.forms and len(f) >= end - at])), (0.0, at + 1))
            shares.append(share)
            at = end
        return [s for s in shares if s] or [self[run]]


def text_features(text: str | None, words: _WordScores) -> tuple:
    """What a text's distinct toxic words say: the strongest, their sum, and how many there are."""
    text = (text or "").lower()
    shares = [*words.among(set(text.split())).values()]
    if _PARTED.search(text):
        shares += [s for m in _SPACED.finditer(text) for s in words.spelled_out(m[0])]
    odds = [math.log(share / (1 - share)) for share in shares if share]
    # The exact sum doesn't depend on the order of the words.
    return 1.0, max(odds, default=0.0), math.log1p(math.fsum(max(0.0, x) for x in odds)), math.log1p(len(odds)), float(bool(odds))


def _features(model: Model, text: Column) -> Column:
    """The features of each whole text, as an array."""

    @F.pandas_udf("array<double>")
    def features(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = _WordScores(model)
        for batch in texts:
            yield pd.Series([text_features(t, words) for t in batch], dtype=object)

    return features(text)


def toxicity(model: Model, text: Column) -> Column:
    """Score from 0 to 1 for each whole text. Null and empty texts score like texts without any
    toxic word."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = _WordScores(model)
        for batch in texts:
            features = np.array([text_features(t, words) for t in batch]).reshape(-1, N_FEATURES)
            yield pd.Series(1 / (1 + np.exp(-features @ model.weights)))

    return score(text)


def _slope_and_curve(block: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sums for one step of Newton's method: the curve's columns, then the slope."""
    features, toxic = block[:, :-1], block[:, -1]
    chance = 1 / (1 + np.exp(-features @ weights))
    return np.column_stack([(features.T * (chance * (1 - chance))) @ features, features.T @ (toxic - chance)])


def fit_weights(rows: Blocks, ridge: float = 0.1, rounds: int = 25) -> np.ndarray:
    """Logistic regression by Newton's method over rows of features and label; the ridge keeps
    separable classes finite."""
    weights = np.zeros(N_FEATURES)
    for _ in range(rounds):
        sums = rows.total(partial(_slope_and_curve, weights=weights))
        step = np.clip(np.linalg.solve(sums[:, :-1] + ridge * np.eye(N_FEATURES), sums[:, -1] - ridge * weights), -2, 2)
        weights = weights + step
        if np.abs(step).max() < 1e-10:
            break
    rows.release()
    return weights.round(8)  # the order in which blocks are added up doesn't show


def _count_trigrams(words: list[str], n: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Letter trigrams of words that end in "$", and how often they occur if each word does ``n`` times."""
    letters = np.frombuffer("".join([f"^^{word}" for word in words]).encode("utf-32-le"), np.uint32).astype(np.int64)
    n = np.repeat(n, [len(word) + 2 for word in words])
    inside = (letters[:-2] != ord("$")) & (letters[1:-1] != ord("$"))
    # A letter takes 21 bits at most.
    codes, grams = pd.factorize((letters[:-2] << 42 | letters[1:-1] << 21 | letters[2:])[inside])
    return ["".join(chr(gram >> bits & 0x1FFFFF) for bits in (42, 21, 0)) for gram in grams.tolist()], \
        np.bincount(codes, n[:-2][inside], len(grams)).astype(np.int64)


def _count_forms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents and toxic documents per word form, and letter trigrams, of each batch. Only words
    that are all letters without their edges have forms here."""
    for batch in batches:
        # Words and forms are numbered as they turn up; form 0 is that of no word.
        written, forms = defaultdict(count().__next__), defaultdict(count().__next__)
        texts = [np.fromiter(map(written.__getitem__, set((text or "").lower().split())), np.int64) for text in batch["text"]]
        none = forms["$"]
        words = [word if (word := w.strip(_ENDS)).isalpha() else "" for w in written]
        # What word_forms() gives, for all words at once.
        own = np.array([[forms[w + "$"] for w in words],
                        *([forms[w[:n]] if len(w) >= n else none for w in words] for n in PREFIXES)], np.int64)
        seen, toxic = np.zeros((2, len(forms)), np.int64)
        for text, bad in zip(texts, batch["toxic"]):
            found = own[:, text]
            seen[found] += 1  # once, however many words of the text have the form
            if bad:
                toxic[found] += 1
        keys = list(forms)
        whole = [i for i, form in enumerate(keys) if i and form[-1] == "$"]
        grams, n = _count_trigrams([keys[i] for i in whole], seen[whole])
        yield pd.DataFrame({"key": keys[1:], "n": seen[1:], "toxic": toxic[1:], "words": 0})
        yield pd.DataFrame({"key": grams, "n": 0, "toxic": 0, "words": n})


class _FormsAmong(_ByWord):
    """Which of some forms a word has, by written word."""

    def __init__(self, forms: set[str]):
        super().__init__(forms)
        self.forms = forms

    def look_up(self, written: str) -> tuple[str, ...]:
        word = written.strip(_ENDS)
        return tuple([f for f in word_forms(word) if f in self.forms]) if word[:PREFIXES[0]] in self.heads else ()


def text_contexts(text: str | None, among: _FormsAmong) -> list[str]:
    """Each form that a text holds with the words before and after it, parted by spaces."""
    words = ["", *(text or "").lower().split(), ""]
    forms = among.among(set(words))
    found = set()
    for i, word in enumerate(words if forms else []):
        if word in forms:
            before, after = words[i - 1].strip(_ENDS), words[i + 1].strip(_ENDS)
            found.update(f"{form} {before} {after}" for form in forms[word])
    return list(found)


def _contexts(forms: set[str], text: Column) -> Column:
    """Occurrences of ``forms`` in each whole text, with the words around them."""

    @F.pandas_udf("array<string>")
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            among = _FormsAmong(forms)
            yield pd.Series([text_contexts(t, among) for t in batch], dtype=object)

    return find(text)


def _telling(counts: DataFrame, rate: float) -> DataFrame:
    """The forms whose toxic share is high, and too high to be chance."""
    share = F.col("toxic") / F.col("n")
    clean = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - rate))).otherwise(0.0)
    return (counts.where("toxic > 0")
            .withColumn("evidence", F.col("n") * (share * F.log(share / rate) + clean))
            .where((share >= MIN_SHARE) & (share > rate) & (F.col("evidence") >= MIN_EVIDENCE))
            .orderBy(F.desc("evidence"), "key").limit(MAX_FORMS))


def _may_have_label(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose doc_id is among those of the labels, and few others.

    A bit for each hashed id says so, and all bits are small enough to broadcast. The more labels
    there are, the more other documents pass, so a join must still follow.
    """
    spot = F.xxhash64(F.col("doc_id").cast("string")).bitwiseAND(LABEL_BITS - 1)
    bit = F.bitmap_bit_position(spot)
    marks = (labels.groupBy(F.bitmap_bucket_number(spot).alias("bucket"))
             .agg(F.bitmap_construct_agg(bit).alias("bitmap")).checkpoint())
    byte = F.conv(F.hex(F.substring("bitmap", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = (F.bitmap_bucket_number(spot) == F.col("bucket")) & (F.getbit(byte, bit % 8) == 1)
    return docs.join(F.broadcast(marks), marked, "left_semi")


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn toxic word forms, letter trigrams and weights from all labelled documents. Null labels
    are ignored; without labels nothing is toxic.

    A form must be telling twice: by the documents that hold it, and by the different words
    that stand around it, so that a passage copied into many toxic documents proves nothing.

    Only the first count needs texts and labels side by side: it shuffles the labelled texts once.
    Later steps join labels to what they found in the texts, which is far smaller.
    """
    labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    docs = _may_have_label(docs.select("doc_id", "text"), labels)
    total = labels.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    rate = (total["toxic"] + 0.5) / (total["n"] + 1)

    # Merged at any number of labels, so that the cost of this step follows the texts.
    counts = (docs.join(labels.hint("merge"), "doc_id").select("text", "toxic")
              .mapInPandas(_count_forms, "key string, n long, toxic long, words long")
              .groupBy("key").agg(*[F.sum(c).alias(c) for c in ("n", "toxic", "words")]))
    # Both parts have all columns and filter by sums alone, so that Spark counts once for both.
    forms = _telling(counts, rate).drop("evidence").withColumn("kind", F.lit("form"))
    grams = counts.where("words > 0").orderBy(F.desc("words"), "key").limit(MAX_FORMS).withColumn("kind", F.lit("gram"))
    rows = forms.union(grams).collect()
    grams = {r["key"]: r["words"] for r in rows if r["kind"] == "gram"}
    unweighted = np.array([-3.0, 0, 0, 0, 0])
    if not total["toxic"]:
        return Model({}, grams, unweighted)

    found = docs.select("doc_id", _contexts({r["key"] for r in rows if r["kind"] == "form"}, F.col("text")).alias("found"))
    # For explode(), Spark would search texts once more, to leave out those without any context.
    contexts = (found.select("doc_id", F.explode_outer("found").alias("context")).where("context is not null").join(labels, "doc_id")
                .groupBy("context").agg(F.max("toxic").alias("toxic"))
                .groupBy(F.substring_index("context", " ", 1).alias("key")).agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")))
    varied = {r["key"] for r in _telling(contexts, rate).collect()}
    forms = {r["key"]: (r["toxic"] + rate) / (r["n"] + 1) for r in rows if r["key"] in varied and r["kind"] == "form"}
    model = Model(forms, grams, unweighted)

    known = docs.select("doc_id", _features(model, F.col("text")).alias("x")).join(labels, "doc_id")
    return replace(model, weights=fit_weights(Blocks(known.select(*[F.col("x")[i].alias(f"x{i}") for i in range(N_FEATURES)], "toxic"))))


def keep_clean(docs: DataFrame, labels: DataFrame, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The documents that score below ``toxic_from``, with all their columns."""
    return docs.where(toxicity(learn(docs, labels), F.col("text")) < toxic_from)


def _fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 4


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels; the others are
    held out to measure it."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(_fold(F.col("doc_id")) != 2)
    score = toxicity(learn(docs, labels), F.col("text"))
    return (docs.select("doc_id", (_fold(F.col("doc_id")) == 2).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))
