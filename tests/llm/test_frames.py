"""The corpus operators over small frames: nulls, empty and very long texts, ties, repeated rows,
empty tables and further columns. All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.llm import components, language, licenses, lm_scores, mixing, neighbours, packing, quality, quotes, simhash, toxicity
from tests.llm.test_texts import first_fit

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, length string, score double"


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    words = ["".join(pick.choices("aeiorstnl", k=pick.randint(2, 8))) for _ in range(400)]
    body = [" ".join(pick.choices(words, k=pick.randint(60, 160))) for _ in range(60)]
    texts = [*body, body[0], body[0] + " end", None, "", "   ", "one", " ".join(pick.choices(words, k=9000)), "x" * 50_000]
    out = [(i, t, "en", f"s{i % 3}" if i % 7 else None, 1, 2, "3", 4.0) for i, t in enumerate(texts)]
    return [*out, out[5], out[5], (None, body[3], None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 5 > 0), int(i % 9 == 0)) for i in range(40)] + [(None, 1, 1), (41, None, None)],
                                 "doc_id long, quality int, toxic int")


def test_packing_round_trip(docs, rows):
    pieces = packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 512, keep_ids=True)
    packed = packing.pack(pieces, 512)
    found = packed.collect()
    assert len({(r["sequence_id"], r["offset"]) for r in found}) == len(found)
    sequences = {r["sequence_id"]: r for r in packing.assemble(packed).collect()}
    for r in found:
        ids = sequences[r["sequence_id"]]["ids"]
        assert bytes(ids[4 * r["offset"]:4 * (r["offset"] + r["length"])]) == bytes(r["ids"])
    assert all(s["length"] <= 512 and len(s["ids"]) == 4 * s["length"] for s in sequences.values())
    assert len(sequences) <= first_fit(Counter(r["length"] for r in found), 512)
    assert {r["doc_id"] for r in found} == {r[0] for r in rows}


def test_packing_keeps_ids_and_further_columns(spark):
    docs = spark.createDataFrame([(2**60 + 1, "a b c"), (None, "d"), (3, None)], "doc_id long, text string").coalesce(1)
    pieces = packing.token_pieces(docs, packing.tokenizer_file())
    assert {r["doc_id"] for r in pieces.collect()} == {2**60 + 1, None, 3}
    names = ["first", "end", "uses", "sequence", "at", "_rank", "block", "sequence_id"]
    more = pieces.select("*", *[F.lit(i).alias(name) for i, name in enumerate(names)])
    packed = packing.pack(more)
    assert packed.columns == [*pieces.columns, *names[:-1], "sequence_id", "offset"]
    assert sorted((r["offset"], r["at"], r["sequence_id"]) for r in packed.collect())[0] == (0, 4, 0) and packed.count() == 3


def test_near_duplicates_match_brute_force(docs, rows):
    got = simhash.near_duplicates(docs).collect()
    prints = {r[0]: simhash.text_fingerprint(r[1]) for r in rows if r[0] is not None}
    for r in got:
        if r["doc_id"] is not None:
            reach, grown = {r["doc_id"]}, True
            while grown:
                more = {b for a in reach for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4}
                grown, reach = not more <= reach, reach | more
            assert r["component_id"] == min(reach)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(ids, key=str) == sorted({r["component_id"] for r in got if r["doc_id"] is not None} | {None}, key=str)


def test_near_fingerprints_find_every_pair(spark):
    pick = random.Random(2)
    centre = [pick.getrandbits(64) for _ in range(20)]
    values = sorted({c ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 3))) for c in centre for _ in range(12)})
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    got = {frozenset((r["a"], r["b"])) for r in simhash.near_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()}
    want = {frozenset((signed[i], signed[j])) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 4}
    assert got == want and want


@pytest.mark.parametrize("max_bits, segments", [(4, (22, 22, 20)), (4, (32, 32)), (3, (16, 16, 16, 16)), (1, (20, 20, 24)), (2, (64,))])
def test_each_segment_finds_a_pair_once(spark, max_bits, segments):
    pick = random.Random(3)
    centre = [0, 2**64 - 1, *(pick.getrandbits(64) for _ in range(4))]
    values = sorted({c ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 3))) for c in centre for _ in range(9)})
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    got = Counter((r["a"], r["b"]) for r in simhash.near_fingerprints(rows, max_bits, segments).collect())
    want = {(min(a, b), max(a, b)) for a in signed for b in signed if 0 < ((a ^ b) & 2**64 - 1).bit_count() <= max_bits}
    assert set(got) == want and max(got.values()) <= len(segments)


def test_half_of_the_neighbouring_segments_are_looked_up(spark):
    pick = random.Random(4)
    rows = spark.createDataFrame([(pick.getrandbits(63),) for _ in range(500)], "fingerprint long")
    flips = [(0, (1 << 22) - 1, mask) for mask in simhash.ball_masks(0, 22, 1)]
    assert 11 * 500 < simhash._lookups(rows, "a", flips).count() < 13 * 500


def test_fingerprint_lookups_are_shuffled_not_broadcast(spark):
    pairs = simhash.near_fingerprints(spark.range(40).selectExpr("id as fingerprint"))
    assert pairs.count() == len(pairs.collect()) > 0
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (102, 101), (7, 7), (200, 200), (None, 3), (5, 4)]
    got = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100, 102: 100}


def test_mix_meets_its_targets(docs):
    sizes = mixing.document_sizes(docs).checkpoint()
    mix = mixing.mix(sizes, block_documents=4, shard_words=2_000).collect()
    targets = {r["source"]: r for r in mixing.source_targets(sizes).collect()}
    assert math.isclose(sum(t["target"] for t in targets.values()), sum(t["source_size"] for t in targets.values()))
    own = {r["doc_id"]: r for r in sizes.collect()}
    taken = Counter()
    for r in mix:
        taken[own[r["doc_id"]]["source"]] += r["size"]
    largest = {s: max(r["size"] for r in own.values() if r["source"] == s) for s in targets}
    assert all(t["target"] - largest[s] < taken[s] <= t["target"] + 1e-6 for s, t in targets.items())
    assert max(Counter(r["doc_id"] for r in mix).values()) <= 3
    assert sorted(mix) == sorted(mixing.mix(sizes.repartition(5), block_documents=4, shard_words=2_000).collect())
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_mix_keeps_rows_without_an_id(spark, scratch):
    rows = [(None, "a b", "s"), (None, "a b", "s"), (None, "c", None), (2**60 + 1, "d", "s"), (5, None, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = mixing.source_mix(spark, scratch)
    assert sorted((r["doc_id"] or 0, r["size"]) for r in found.collect()) == [(0, 1), (0, 2), (5, 0), (2**60 + 1, 1)]
    assert all(len(r["places"] or []) * r["size"] == r["taken"] for r in found.collect())
    taken = {r["doc_id"] for r in found.where("taken > 0").collect()}
    assert None in taken and {r["doc_id"] for r in mixing.mixed_documents(docs).where("text <> ''").collect()} == taken


def test_quotas_split_without_loss(spark):
    quotas = {0: 37, 1: 5, 2: 0, 3: 400}
    rows = mixing.shard_quotas(spark.createDataFrame(list(quotas.items()), "source_no long, blocks long"), 7).collect()
    assert len(rows) == 28 and min(r["blocks"] for r in rows) >= 0
    totals, shards = Counter(), Counter()
    for r in rows:
        totals[r["source_no"]] += r["blocks"]
        shards[r["shard"]] += r["blocks"]
    assert totals == Counter(quotas) and max(shards.values()) - min(shards.values()) <= 3


def test_quality_and_toxicity_keep_all_columns(docs, labels, rows):
    for kept in (quality.keep_good(docs, labels), toxicity.keep_clean(docs, labels)):
        assert kept.columns == docs.columns and kept.count() <= len(rows)
    assert toxicity.keep_clean(docs, labels.limit(0)).count() == len(rows)


def test_toxic_words_are_learned(spark):
    pick = random.Random(8)
    plain = ["".join(pick.choices("aeiorstnlm", k=pick.randint(3, 7))) for _ in range(300)]
    texts = [(i, " ".join(pick.choices(plain, k=50) + ["badword"] * (i % 4 == 0) + pick.choices(plain, k=20))) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.learn(docs, labels)
    asked = spark.createDataFrame([("you badword",), ("you b4dw0rd",), ("hello there",), (None,), ("",)], "t string")
    scores = [r[0] for r in asked.coalesce(1).select(toxicity.toxicity(model, F.col("t"))).collect()]
    assert min(scores[:2]) > 0.5 and max(scores[2:]) < 0.3


def test_toxicity_learns_with_one_shuffle_of_texts(spark, monkeypatch, capsys):
    def fit(rows):
        rows.explain("formatted")
        return rows.rdd.map(lambda r: [*r]).collect()

    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def as_read(text):
        read.add(1)
        return text

    docs = spark.createDataFrame([(i, f"some{i} words" + " badword" * (i % 4 == 0)) for i in range(200)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 4 = 0 as int) as toxic")
    monkeypatch.setattr(toxicity, "Blocks", fit)
    monkeypatch.setattr(toxicity, "fit_weights", np.array)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        known = toxicity.learn(docs.withColumn("text", as_read("text")), labels).weights
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert known.shape == (200, toxicity.N_FEATURES + 1) and known[:, -1].sum() == 50
    # Texts are read to count forms, to find contexts and to measure features; only the first joins them to labels.
    assert read.value == 3 * 200
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert shuffled and not any("text#" in columns for columns in shuffled)


def test_toxicity_reads_few_texts_without_a_label(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def as_read(text):
        read.add(1)
        return text

    docs = spark.createDataFrame([(f"d{i}", "some words" + " badword" * (i % 2)) for i in range(3000)], "doc_id string, text string")
    labels = docs.where("doc_id like '%00'").selectExpr("doc_id", "cast(doc_id like '%500' as int) as toxic")
    model = toxicity.learn(docs.withColumn("text", as_read("text")), labels)
    assert model.grams["^^s"] == labels.count() == 29
    assert read.value < 3 * 100


def test_labelled_documents_pass_whatever_their_ids(spark):
    ids = [None, "", " ", "a", "a", "ä", "0", "-1", *map(str, range(5000))]
    docs = spark.createDataFrame([(i, None) for i in ids], "doc_id string, text string")
    assert toxicity._may_have_label(docs, docs.where("doc_id is not null")).count() == len(ids) - 1
    assert toxicity._may_have_label(docs, docs.limit(0)).count() == 0
    numbers = docs.selectExpr("try_cast(doc_id as long) as doc_id", "text").where("doc_id is not null")
    assert toxicity._may_have_label(numbers, numbers.selectExpr("cast(doc_id as int) as doc_id")).count() == numbers.count()


def test_contexts_of_forms():
    among = toxicity._FormsAmong({"bad$", "badw"})
    assert sorted(toxicity.text_contexts("Bad, (badword) bad\nBAD!", among)) == ["bad$  badword", "bad$ bad ", "bad$ badword bad", "badw bad bad"]
    assert toxicity.text_contexts(None, among) == toxicity.text_contexts("all is well", among) == []


def test_every_labelled_document_is_learned_from(spark):
    docs = spark.range(24_000).selectExpr("id as doc_id", "'plain words' as text")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 9 = 0 as int) as toxic")
    assert toxicity.learn(docs, labels).grams["^^p"] == 24_000
    # A tenth of the documents with symbols is good, and so are all others.
    texts = docs.selectExpr("doc_id", "if(doc_id % 4 = 0, 'a # b', 'a b') as text")
    labels = docs.selectExpr("doc_id", "if(doc_id % 4 = 0 and doc_id % 40 > 0, 0, 1) as quality")
    trees = quality.learn(texts, labels)
    risks = trees.risk(np.array([quality.text_statistics(t)[len(quality.STATISTICS):] for t in ("a # b", "a b")]))
    assert abs(risks[0] - 0.9) < 0.01 and risks[1] < 0.01
    assert math.isclose(trees.base, math.log(5400.5 / 18600.5), rel_tol=1e-9)


def test_language_is_learned(docs):
    model = language.learn(docs)
    assert model.languages == ["en"]
    found = docs.select("text", language.language(model, F.col("text")).alias("f")).select("text", "f.*").collect()
    assert all((r["lang_pred"] == "und") == (not (r["text"] or "").strip()) for r in found)


def test_language_sample_is_bounded_for_large_languages_only(spark):
    docs = (spark.range(20_000).selectExpr("id as doc_id", "case when id % 100 = 0 then 'fr' when id % 100 = 1 then null else 'en' end as lang", "'x' as text")
            .union(spark.createDataFrame([(None, "fr", "x"), (1, "fr", None)], "doc_id long, lang string, text string")))
    taken = {r["lang"]: r["count"] for r in language.sample(docs, 1_000).groupBy("lang").count().collect()}
    assert set(taken) == {"en", "fr"} and taken["fr"] == 200 and 850 < taken["en"] < 1_150


@pytest.mark.parametrize("order", [3, 4])
def test_longer_histories_match_brute_force(docs, rows, order):
    words = [(r[0], (r[1] or "").lower().split()) for r in rows]
    counts = Counter(tuple(w[i:i + n]) for _, w in words for n in range(1, order + 1) for i in range(len(w) - n + 1))
    total = sum(len(w) for _, w in words)

    def score(gram):
        if len(gram) == 1:
            return math.log(counts[gram] / total)
        return math.log(counts[gram] / counts[gram[:-1]]) if counts[gram] >= 2 else math.log(0.4) + score(gram[1:])

    want = sorted((str(i), len(w), round(sum(score(tuple(w[max(0, k + 1 - order):k + 1])) for k in range(len(w))), 5)) for i, w in words)
    got = lm_scores.score_documents(docs, order=order).collect()
    assert sorted((str(r["doc_id"]), r["n_words"], round(r["log_score"], 5)) for r in got) == want


def test_scores_match_brute_force(docs, rows):
    words = [(r[0], (r[1] or "").lower().split()) for r in rows]
    ones, twos = Counter(), Counter()
    for _, w in words:
        ones.update(w)
        twos.update(zip(w, w[1:]))
    total = sum(ones.values())

    def score(w):
        return sum(math.log(twos[w[i - 1], x] / ones[w[i - 1]]) if i and twos[w[i - 1], x] >= 2
                   else math.log(ones[x] / total) + (math.log(0.4) if i else 0) for i, x in enumerate(w))

    want = sorted((str(i), len(w), round(score(w), 5)) for i, w in words)
    got = lm_scores.score_documents(docs, order=2).collect()
    assert sorted((str(r["doc_id"]), r["n_words"], round(r["log_score"], 5)) for r in got) == want
    assert all((r["perplexity"] is None) == (r["n_words"] == 0) for r in got)


def test_neighbours_on_odd_vectors(spark):
    pick = np.random.default_rng(4)
    vectors = [(i, v) for i, v in enumerate(pick.normal(size=(60, 8)).tolist())]
    vectors += [(100 + i, vectors[0][1]) for i in range(9)]  # one vector ten times
    odd = [(200, None), (201, []), (202, [0.0] * 8), (203, [float("nan")] + [1.0] * 7), (204, [None] + [1.0] * 7), (205, [1.0]), (None, [1.0] * 8)]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest(frame, frame.where("vec_id in (0, 7, 105, 202)")).orderBy("query_id", "rank").collect()
    parted = neighbours.nearest(frame, frame.where("vec_id in (0, 7, 105, 202)"), query_rows=1).orderBy("query_id", "rank").collect()
    assert parted == got
    rows = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors}
    for query in (0, 7, 105):
        best = sorted((-round(float(rows[query] @ v), 12), i) for i, v in rows.items() if i != query)[:5]
        assert [r["vec_id"] for r in got if r["query_id"] == query] == [i for _, i in best]
    assert {r["query_id"] for r in got} == {0, 7, 105}


def test_conversations(spark):
    mails = [(1, "a", "Shall we meet?\nThanks"), (2, "b", "> Shall we meet?\nYes, at noon"), (3, "a", "> > Shall we meet?\n> Yes, at noon\nFine\nThanks"),
             (4, "c", "Other matter\nThanks"), (5, "b", "> Other matter\n> Thanks\nNoted"), (6, "c", None), (2, "b", "> Shall we meet?\nYes, at noon"), (None, "a", "x")]
    frame = spark.createDataFrame(mails, "message_id long, role string, text string")
    got = {r["message_id"]: (r["conversation_id"], r["parent_id"], r["depth"], r["text"]) for r in quotes.conversations(frame).collect()}
    assert got == {1: (1, None, 0, "Shall we meet?\nThanks"), 2: (1, 1, 1, "Yes, at noon"), 3: (1, 2, 2, "Fine\nThanks"),
                   4: (4, None, 0, "Other matter\nThanks"), 5: (4, 4, 1, "Noted"), 6: (6, None, 0, "")}


def _parents(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts, 1)), "message_id long, text string").withColumn("role", F.lit("a"))
    return {r["message_id"]: r["parent_id"] for r in quotes.conversations(frame).collect()}


def test_replies_find_the_message_quoted_among_similar_ones(spark):
    # Mail made up for this test.
    first, second = "Hi Bob,\nShall we move the launch?\nRegards,", "Hi Bob,\nLunch?\nRegards,"
    whole, trimmed = ("> " + "\n> ".join(lines) + "\nYes" for lines in (first.split("\n"), ["Hi Bob,", "Shall we move the launch?"]))
    assert _parents(spark, [first, second, whole, trimmed]) == {1: None, 2: None, 3: 1, 4: 1}
    # Equal answers in two threads differ in what they quote.
    assert _parents(spark, ["Red?", "Blue?", "> Red?\nYes", "> Blue?\nYes", "> > Red?\n> Yes\nGood"]) == {1: None, 2: None, 3: 1, 4: 2, 5: 3}


def test_deeper_quotes_count_when_the_parent_is_missing(spark):
    # Mail made up for this test; nobody wrote "Lost words".
    mails = ["Red?", "Blue?", "> > Red?\n> Lost words\nYes", "> > Blue?\nNo", "> > > Red?\n> > Lost words\n> Yes\nGood"]
    assert _parents(spark, mails) == {1: None, 2: None, 3: 1, 4: 2, 5: 3}


def test_empty_tables_give_empty_results(spark, empty, labels):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    mails = spark.createDataFrame([], "message_id long, role string, text string")
    tokens = packing.token_pieces(empty, packing.tokenizer_file())
    for frame in (packing.pack(tokens), simhash.near_duplicates(empty), simhash.keep_one_of_each(empty), mixing.mixed_documents(empty),
                  quality.keep_good(empty, labels), toxicity.keep_clean(empty, labels), lm_scores.score_documents(empty),
                  neighbours.nearest(vectors, vectors), quotes.conversations(mails), empty.select(licenses.licences(F.col("text"))),
                  empty.select(language.language(language.learn(empty), F.col("text")))):
        assert frame.count() == 0
