"""Licence scan: notice phrases and SPDX identifier tags in whole texts.

One Aho-Corasick automaton finds all phrases in a single pass over a text's words. Where it
finds an identifier tag, a shunting-yard parser evaluates the tag's licence expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.sources.tables import read_table

# Phrases that are counted, each with its label.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Further notices that add a label.
NOTICES = {
    "affero general public license": "agpl", "apache license": "apache", "bsd license": "bsd", "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd", "cc by sa": "cc-by-sa", "creative commons attribution": "cc-by", "isc license": "isc",
    "lesser general public license": "lgpl", "mit license": "mit", "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit", "public domain": "public-domain",
    "redistribution and use in source and binary forms": "bsd",
}
TAG = "spdx license identifier"
# How freely a text under the licence may be used, from 0 to 1, by the start of its label.
FREEDOM = {"agpl": 0.3, "apache": 1.0, "bsd": 1.0, "cc-by": 0.9, "cc-by-nc": 0.2, "cc-by-nd": 0.2, "cc-by-sa": 0.5, "cc0": 1.0,
           "gpl": 0.4, "isc": 1.0, "lgpl": 0.6, "mit": 1.0, "mpl": 0.6, "public-domain": 1.0, "reserved": 0.0, "unlicense": 1.0}
UNKNOWN = 0.5
WITH_EXCEPTION = 0.6

# ASCII letters lower-cased; all other ASCII characters but digits part words.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_TAGGED = re.compile(r"SPDX-License-Identifier[^\w(]*+([(\w][\w.+() \t-]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[\w.+-]+")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}

SCHEMA = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double, expressions array<string>")


def freedom(label: str) -> float:
    """The freedom of a licence by the longest known start of its label."""
    known = [k for k in FREEDOM if label == k or label.startswith((k + "-", k + "v"))]
    return FREEDOM[max(known, key=len)] if known else UNKNOWN


def evaluate(expression: str) -> tuple[float, list[str]] | None:
    """Freedom and licences of an expression such as ``(MIT OR GPL-2.0) AND BSD-3-Clause``.

    OR lets the user choose the freer side, AND binds to both, WITH adds an exception to a
    licence. WITH binds tightest, then AND. A malformed expression gives None.
    """
    values: list[float] = []
    operators: list[str] = []
    licences: list[str] = []

    def apply() -> None:
        operator, right, left = operators.pop(), values.pop(), values.pop()
        values.append({"or": max, "and": min}.get(operator, lambda a, _: max(a, WITH_EXCEPTION))(left, right))

    operand_next = True
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if word == ")" or word in _PRECEDENCE:
            if operand_next:
                return None
            while operators and operators[-1] != "(" and (word == ")" or _PRECEDENCE[operators[-1]] >= _PRECEDENCE[word]):
                apply()
            if word == ")":
                if not operators:
                    return None
                operators.pop()
            else:
                operators.append(word)
                operand_next = True
        elif not operand_next:
            return None
        elif word == "(":
            operators.append(word)
        else:
            if not operators or operators[-1] != "with":
                licences.append(word)
            values.append(freedom(word))
            operand_next = False
    if operand_next or "(" in operators:
        return None
    while operators:
        apply()
    return values[0], licences


def complete(tokens: list[str]) -> int:
    """How many of the first tokens make the longest complete expression."""
    depth, operand_next, longest = 0, True, 0
    for place, token in enumerate(map(str.lower, tokens), 1):
        closes, joins = token == ")", token in _PRECEDENCE
        if operand_next == (closes or joins) or closes and not depth:
            break
        depth += (token == "(") - closes
        operand_next = joins or token == "("
        if not operand_next and not depth:
            longest = place
    return longest


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *NOTICES, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    """The licence notices of one text, in the order of the schema."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").translate(_WORDS).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    starts, base, labels, expressions = [], set(), set(), []
    tagged, read, spaces = False, 0, 0  # one space stands before every word
    for end, phrase in automaton.iter(line):
        if phrase in BASE_PHRASES:
            spaces += line.count(" ", read, end + 1)
            read = end + 1
            starts.append(spaces - phrase.count(" ") - 2)
            base.add(BASE_PHRASES[phrase])
        elif phrase == TAG:
            tagged = True
        else:
            labels.add(NOTICES[phrase])
    scores = [freedom(label) for label in base | labels]
    for written in _TAGGED.findall(text) if tagged else []:
        # Words after a complete expression on the same line aren't part of it.
        tokens = _TOKEN.findall(written)
        if count := complete(tokens):
            score, licences = evaluate(" ".join(tokens[:count]))
            expressions.append(written.strip())
            scores.append(score)
            labels.update(licences)
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | labels)), reduce(min, scores) if scores else UNKNOWN, expressions)


def licences(text: Column) -> Column:
    """Words, counted phrases and their places, labels, freedom and expressions of a text column.

    The score is that of the strictest notice, or 0.5 for a text without any. Null is empty.
    """

    @F.pandas_udf(SCHEMA)
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = _automaton()
        columns = [field.split()[0] for field in SCHEMA.split(", ")]
        for batch in texts:
            out = pd.DataFrame([scan_text(t, automaton) for t in batch], columns=columns)
            yield out.astype({"first_word": "Int64", "last_word": "Int64"})

    return scan(text)


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document."""
    found = read_table(spark, root, "documents").select("doc_id", licences(F.col("text")).alias("found"))
    return found.select("doc_id", "found.*")
