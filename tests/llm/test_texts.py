"""The per-text and numeric parts of the corpus operators against plain statements of their rules.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import sys
import time
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from loanlens.llm import language, licenses, lm_scores, neighbours, packing, quality, quotes, simhash, toxicity

SPACE = r"[^\x20\x09-\x0D]+"
texts = st.text(st.sampled_from("abAB éß \t\n\r\x0b\x1c\x85 #*|.,'1$́"), max_size=120)


@given(texts)
@settings(max_examples=300, deadline=None)
def test_statistics_follow_their_definitions(text):
    words = re.findall(SPACE, text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(SPACE, x)]
    want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
    assert quality.text_statistics(text)[:5] == want


@given(texts)
@settings(max_examples=300, deadline=None)
def test_joined_word_ids_are_the_text_s_ids(text):
    words = _word_ids()
    got = b"".join(map(words.__getitem__, text.encode().lower().split()))
    assert np.frombuffer(got, "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def _word_ids(cache=[]):
    if not cache:
        cache.append(packing._WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    return cache[0]


@given(st.dictionaries(st.integers(1, 20), st.integers(1, 40), max_size=12))
@example({6: 6, 7: 12, 8: 4})  # the tightest bins leave pieces that fill two bins more
@settings(max_examples=200, deadline=None)
def test_bins_hold_every_piece_once(counts):
    packed, bins = Counter(), 0
    for items, times in packing.plan_bins(counts, 20):
        assert sum(length * uses for length, uses in items) <= 20
        packed.update({length: uses * times for length, uses in items})
        bins += times
    assert packed == Counter(counts) and bins <= first_fit(counts, 20)


def first_fit(counts, capacity):
    """Bins of first-fit decreasing."""
    gaps: list[int] = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        at = next((i for i, gap in enumerate(gaps) if gap >= length), len(gaps))
        gaps[at:at + 1] = [(gaps[at] if at < len(gaps) else capacity) - length]
    return len(gaps)


def test_two_shorter_pieces_replace_the_smallest():
    # Greedy fills 10 with 6 and 3; then 2 and 2 fill the gap of 4 better than 3.
    assert packing.plan_bins({6: 1, 3: 1, 2: 2}, 10)[0] == ([(6, 1), (2, 2)], 1)


def test_trees_learn_and_keep_their_directions():
    random = np.random.default_rng(1)
    x = random.random((3000, 2))
    bad = ((x[:, 0] > 0.6) ^ (random.random(3000) < 0.05)).astype(float)
    trees = quality.fit_trees(x, bad, [1, -1])
    assert ((trees.risk(x) > 0.5) == (x[:, 0] > 0.6)).mean() > 0.97
    grid = np.linspace(0, 1, 60)
    for other in (0.1, 0.9):
        rising = trees.risk(np.stack([grid, np.full(60, other)], axis=1))
        falling = trees.risk(np.stack([np.full(60, other), grid], axis=1))
        assert (np.diff(rising) >= -1e-12).all() and (np.diff(falling) <= 1e-12).all()
    assert len(quality.fit_trees(np.empty((0, 2)), np.empty(0), [0, 0]).risk(x[:5])) == 5


def test_disguised_words_are_restored():
    plain = "the idiot clown thinks that trash and other words are stupid or moronic".split()
    grams = Counter(f"^^{w}$"[i:i + 3] for w in plain for i in range(len(w) + 1))
    model = toxicity.Model({"idiot$": 0.9}, {g: 50 * n for g, n in grams.items()}, np.zeros(toxicity.N_FEATURES))
    for written, word in {"1d10t": "idiot", "i.d.i.o.t": "idiot", "cl0wn": "clown", "tr@sh": "trash", "$tuuuupid": "stupid", "": ""}.items():
        assert toxicity.restore(written, model) == word
    scores = toxicity._WordScores(model)
    assert scores["1d1ot!"] == scores["idiot,"] == 0.9 and scores["words"] == 0
    assert toxicity.text_features("an i d i o t here", scores)[-1] == 1 and toxicity.text_features(None, scores)[-1] == 0


def test_spaced_out_words_are_parted():
    plain = "such a stupid person you idiot the classic glass is a class of a kind you thank".split()
    grams = Counter(f"^^{w}$"[i:i + 3] for w in plain for i in range(len(w) + 1))
    model = toxicity.Model({"idiot$": 0.9, "stupid$": 0.9, "ass$": 0.9}, {g: 50 * n for g, n in grams.items()}, np.zeros(toxicity.N_FEATURES))
    scores = toxicity._WordScores(model)
    for text, found in {"such a s t u p i d person": 1, "y o u i d i o t": 1, "y o u s t u p 1 d i d i o t": 2, "a c l a s s i c": 0}.items():
        assert round(np.expm1(toxicity.text_features(text, scores)[3])) == found


@pytest.mark.parametrize("expression,value", [
    ("MIT OR GPL-3.0", (1.0, ["mit", "gpl-3.0"])), ("MIT AND GPL-3.0", (0.4, ["mit", "gpl-3.0"])),
    ("GPL-2.0 WITH Classpath-exception-2.0", (0.6, ["gpl-2.0"])), ("GPL-2.0 OR MIT AND AGPL-3.0", (0.4, ["gpl-2.0", "mit", "agpl-3.0"])),
    ("(GPL-2.0 OR MIT) AND AGPL-3.0", (0.3, ["gpl-2.0", "mit", "agpl-3.0"])), ("MIT AND", None), ("(MIT", None), ("MIT)", None), ("", None),
])
def test_licence_expressions(expression, value):
    assert licenses.evaluate(expression) == value


def test_licence_scan():
    automaton = licenses._automaton()
    text = "Licensed CC-BY, cc by!\nAll rights\nreserved. # SPDX-License-Identifier: MIT OR Apache-2.0\ncode"
    found = licenses.scan_text(text, automaton)
    assert found[:5] == (17, 3, 1, 5, "cc-by,reserved") and found[5] == "apache-2.0,cc-by,mit,reserved" and found[6] == 0.0
    assert licenses.scan_text(None, automaton)[:6] == (0, 0, None, None, "", "")


def test_codewords_and_decoding():
    for n in (2, 4, 7, 12):
        code = language.codewords(n)
        distance = (code[:, None] != code[None]).sum(axis=2) + 99 * np.eye(n)
        assert distance.min() >= max(1, code.shape[1] // 4)
    # Languages of made-up letters.
    counts = np.stack([language.gram_counts(t * 50) for t in ("abba bab ", "cddc dcd ", "xyyx yxy ")])
    model = language.fit(["a", "c", "x"], counts)
    assert [model.predict(t)[0] for t in ("bab abba", "DCD cddc", "yxy", "12 !", None)] == ["a", "c", "x", "und", "und"]
    assert model.predict("bab cddc")[1] < model.predict("bab abba")[1]
    assert language.fit([], np.empty((0, language.BUCKETS))).predict("text")[0] == "und"


def test_fingerprints_follow_their_definition():
    import xxhash
    for text in ("One two THREE four five six five six five six", "short text", "x"):
        words = text.lower().split()
        shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or [" ".join(words)]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert simhash.text_fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.text_fingerprint(None) == simhash.text_fingerprint(" \n") == 0


def test_scan_finds_what_brute_force_finds():
    random = np.random.default_rng(3)
    rows = neighbours.unit(random.normal(size=(4000, 64)))
    rows[100:110] = rows[0]  # ties
    rotation = np.linalg.qr(random.normal(size=(64, 64)))[0]
    hits = 0
    for q in range(0, 400, 10):
        found = neighbours.scan(rows[q] @ rotation, np.ascontiguousarray((rows @ rotation).T), 5)
        best = np.sort(rows @ rows[q])[-5:]
        hits += (np.sort(rows[found] @ rows[q])[-5:] > best - 1e-9).sum()
    assert hits / 200 > 0.95


def test_quote_levels():
    text = "> > first\n> answer\nmine\n\n>\n>> deep\nend"
    assert quotes.quote_levels(text) == [(2, "first"), (1, "answer"), (0, "mine"), (2, "deep"), (0, "end")]
    assert quotes.quote_levels(None) == quotes.quote_levels("") == []
    assert quotes.passage_hash("Some  TEXT ") == quotes.passage_hash("some text") and quotes.passage_hash("  ") is None


def test_squeezed_numbers_are_restored():
    for numbers in (np.array([0, 3, 255, 70_000, 1 << 40]), np.empty(0, np.int64)):
        assert (lm_scores._restored(lm_scores._squeezed(numbers), np.int64) == numbers).all()


def test_long_texts_take_time_in_proportion():
    automaton = licenses._automaton()
    start = time.perf_counter()
    found = licenses.scan_text("cc by " * 170_000, automaton)
    assert found[:4] == (340_000, 170_000, 0, 339_998)
    assert licenses.scan_text("SPDX-License-Identifier: MIT or" + " apache mit" * 50_000, automaton)[6] == 1.0
    assert licenses.scan_text("SPDX-License-Identifier:" + " \t" * 500_000, automaton)[0] == 3
    model = toxicity.Model({}, {}, np.zeros(toxicity.N_FEATURES))
    assert not toxicity.disguised("汉字" * 500_000)
    assert toxicity.restore("ab" * 20_000, model) == "ab" * 20_000
    assert time.perf_counter() - start < 30


def test_word_forms_are_counted_by_document():
    texts = pd.DataFrame({"text": ["Glass, glassy (glass) x1 ab", None, "glas! ab ab é漢", "..."], "toxic": [1, 0, 0, 1]})
    counted = pd.concat(toxicity._count_forms(iter([texts, texts[1:2]]))).groupby("key").sum()
    forms, grams = counted[counted["n"] > 0], counted[counted["words"] > 0]
    assert dict(zip(forms.index, zip(forms["n"], forms["toxic"]))) == {
        "glass$": (1, 1), "glassy$": (1, 1), "glas$": (1, 0), "ab$": (2, 1), "é漢$": (1, 0), "glas": (2, 1), "glass": (1, 1)}
    words = ["glass", "glassy", "glas", "ab", "ab", "é漢"]
    assert dict(grams["words"]) == Counter(f"^^{w}$"[i:i + 3] for w in words for i in range(len(w) + 1))


def test_counting_word_forms_costs_little_more_than_finding_words():
    pick = random.Random(4)
    texts = [" ".join("".join(pick.choices("aeiorstnlm", k=pick.randint(3, 12))) for _ in range(300)) for _ in range(200)]
    calls = Counter()
    before = sys.getprofile()
    sys.setprofile(lambda frame, event, arg: calls.update([event]))
    try:
        list(toxicity._count_forms(iter([pd.DataFrame({"text": texts, "toxic": 0})])))
    finally:
        sys.setprofile(before)
    # No Python function is called for each word.
    assert calls["call"] < len({w for t in texts for w in t.split()}) / 2


@given(st.text(st.sampled_from("abc 1$.é漢(_\n"), max_size=12))
@settings(max_examples=500, deadline=None)
def test_disguises_are_found_as_defined(text):
    pattern = r"[^\W\d_].*[ \d@$!|+(€.\-_*'~/,]|[\d@$!|+(€].*[^\W\d_]|([^\W\d_])\1\1"
    assert toxicity.disguised(text) == bool(re.search(pattern, text, re.DOTALL))


@given(st.lists(st.sampled_from(["(", ")", "and", "OR", "with", "MIT", "x"]), max_size=9))
@settings(max_examples=500, deadline=None)
def test_longest_complete_expression(tokens):
    whole = [n for n in range(len(tokens), 0, -1) if licenses.evaluate(" ".join(tokens[:n]))]
    assert licenses.complete(tokens) == max(whole, default=0)


def test_score_is_that_of_the_strictest_notice():
    automaton = licenses._automaton()
    assert licenses.scan_text("CC BY-NC", automaton)[6] == licenses.scan_text("SPDX-License-Identifier: MIT\nCC BY-NC", automaton)[6] == 0.2
