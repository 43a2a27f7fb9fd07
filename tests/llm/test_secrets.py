"""The secret scan against plain statements of its rules.

All passwords, keys, tokens and texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlens.llm import secrets
from loanlens.llm.packing import tokenizer_file

WORDS = ("load config file path table column value index count parse format string number request response handler "
         "server client error message default option service account manager database connection").split()


@pytest.fixture(scope="module")
def vocabulary():
    return secrets.Vocabulary(tokenizer_file(secrets.VOCABULARY))


def written(text):
    """Spans by their written form, one character at a time where the patterns are simple."""
    spans = [("assign", m.start(), m.end()) for m in re.finditer(
        r"""(?a:(?i:(password|passwd|secret|token|api_?key)))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) > 7]
    for kind, letters, least in (("access", string.ascii_uppercase + string.digits, 16), ("hex", "0123456789abcdef", 32)):
        at = 0
        while at < len(text):
            at = text.find("AKIA", at) if kind == "access" else at
            end = at if at >= 0 else len(text)
            while end < len(text) and text[end] in letters:
                end += 1
            if 0 <= at <= end - least:
                spans.append((kind, at, end))
            at = max(end, at + 1)
    return sorted(spans, key=lambda s: (s[1], secrets.KINDS.index(s[0])))


parts = st.sampled_from(["token", "SECRET", "ſecret", "api_key", "APIKEY", "passwd", "=", ":", " ", "'", '"', "abc", "12345678", "AKIA",
                         "ABCDEF123456", "0123456789abcdef", "\n", "é", "\U0001f511", ".", "x" * 9])


@given(st.lists(parts, max_size=25).map("".join))
@settings(max_examples=500, deadline=None)
def test_written_forms(vocabulary, text):
    found = secrets.find_secrets(text, vocabulary)
    assert [s for s in found if s[0] != "random"] == written(text)


def test_random_strings_are_told_from_names(vocabulary):
    pick = random.Random(11)
    letters = string.ascii_letters + string.digits
    strings = ["".join(pick.choices(letters, k=pick.randint(20, 60))) for _ in range(500)]
    names = ["_".join(pick.choices(WORDS, k=5)) for _ in range(250)]
    names += [name.upper() for name in names]
    names += ["".join(w.title() for w in pick.choices(WORDS, k=5)) for _ in range(250)]
    found = [secrets.find_secrets(f"see {s} here", vocabulary) == [("random", 4, 4 + len(s))] for s in strings]
    assert sum(found) >= 0.99 * len(strings)
    assert sum(bool(secrets.find_secrets(f"see {s} here", vocabulary)) for s in names) <= 0.02 * len(names)


def test_known_forms_and_assigned_values_are_not_random(vocabulary):
    digest = "9F86D081884C7D659A2FEAA0C55AD015A3BF4F1B"
    for known in (digest, "123e4567-e89b-12d3-a456-426614174000", "2024-01-31T10-22-33Z_0012345678", "1" * 25, "-" * 90):
        assert secrets.find_secrets(f"id {known}.", vocabulary) == []
    value = "q7Zt0XbLw9RkPv3mYc8NfHs2"
    assert secrets.find_secrets(f"{value} token={value}", vocabulary) == [("random", 0, 24), ("assign", 25, 55)]


def test_every_row_gives_one_row(spark):
    long = "word " * 200_000 + "password: hunter2hunter2"
    rows = [(1, None, "x"), (1, None, "x"), (2**60 + 1, "", "x"), (None, "secret=abcdefgh", "x"), (3, long, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], secrets.VOCABULARY)
    found = sorted((r["doc_id"] or 0, [tuple(s) for s in r["spans"]]) for r in secrets.secrets(docs, path).collect())
    assert found == [(0, [("assign", 0, 15)]), (1, []), (1, []), (3, [("assign", 10**6, 10**6 + 24)]), (2**60 + 1, [])]
    assert secrets.secrets(docs.limit(0), path).count() == 0
