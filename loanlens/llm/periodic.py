"""Periodic runs of words in whole texts: passages that repeat themselves back to back.

Factors are named level by level, as in a dictionary of basic factors: a factor of 2L words gets
its name from the names of its halves. At each level the next occurrence of every factor is
looked up. Within twice a factor's length, occurrences form arithmetic progressions, whose step
is a period; positions in a row with the same step extend it to a whole run.

A run of period q that is long enough shows at several levels. It is taken at the one level with
L/2 < q <= L only: there q is always the distance to the next occurrence, so that each run comes
once, with its smallest period and its exact ends. Factors without a second occurrence leave the
search, so texts without repeats cost a few levels only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHORTEST = 24          # words in the shortest run that counts
REPEATS = 3            # periods that a run must hold
STEP_BYTES = 16 << 20  # texts that are searched together; a longer text is searched alone

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def find_runs(words: np.ndarray, shortest: int = SHORTEST, repeats: int = REPEATS,
              longest: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every maximal run in an array of word numbers.

    Runs have at least ``shortest`` words and ``repeats`` (3 or more) periods. They are in order
    of start, then period. ``longest`` bounds the length of a run, where that is known.
    """
    total = len(words)
    longest = total if longest is None else longest
    found = [np.empty((3, 0), dtype=np.int64)]
    places, names, length = np.arange(total), words, 1
    while len(places) and repeats * (length // 2 + 1) <= longest:
        order = np.argsort(names, kind="stable")
        at, name = places[order], names[order]
        same = name[1:] == name[:-1]
        step = at[1:] - at[:-1]

        near = same & (step <= length) & (2 * step > length)
        steps = np.zeros(total + 1, dtype=np.int64)
        steps[at[:-1][near]] = step[near]
        edges = np.flatnonzero(np.diff(steps, prepend=0))  # the last of ``steps`` is 0
        first, period = edges[:-1], steps[edges[:-1]]
        size = edges[1:] - first + period + length - 1
        whole = (period > 0) & (size >= np.maximum(shortest, repeats * period))
        found.append(np.stack([first, size, period])[:, whole])

        again = np.append(same, False) | np.append(False, same)
        named = np.full(total + length, -1, dtype=np.int64)
        named[at[again]] = np.append(0, np.cumsum(~same))[again]
        places = np.flatnonzero(named[:total] >= 0)
        places = places[named[places + length] >= 0]
        names = named[places] * total + named[places + length]
        length *= 2
    start, size, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], size[order], period[order]


def search_texts(texts: pa.Array, shortest: int = SHORTEST, repeats: int = REPEATS) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and each text without the repeats; all texts are searched at once."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, owner = split.flatten(), pc.list_parent_indices(split).to_numpy()
    filled = pc.greater(pc.binary_length(words), 0)
    words, owner = words.filter(filled), owner[filled.to_numpy(zero_copy_only=False)]
    # Equal words of different texts get different numbers, so that no run crosses texts.
    numbers = words.dictionary_encode()
    codes = numbers.indices.to_numpy().astype(np.int64) + owner.astype(np.int64) * max(1, len(numbers.dictionary))
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    start, size, period = find_runs(codes, shortest, repeats, int(np.diff(first).max(initial=0)))

    text = owner[start]
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - first[text], size, period)], fields=list(RUNS.value_type))
    runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), runs)

    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + size, -1)
    kept = np.cumsum(change)[:-1] == 0
    ends = np.append(0, np.cumsum(kept))[first]
    once = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(pa.array(kept)))
    return runs.cast(RUNS), pc.binary_join(once, " ")


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST, repeats: int = REPEATS) -> DataFrame:
    """doc_id, runs (start, length and period in words, by start, then period) and collapsed: the
    text's words without the repeats of any run, joined by single spaces.

    Words are separated by ASCII white space and compare exactly. A null text is an empty one; a
    text without words has no runs. Every row of ``docs`` gives one row, repeated rows and rows
    without a doc_id included; other columns of ``docs`` are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            at = 0
            while at < len(batch):
                read = sizes[at - 1] if at else 0
                end = max(at + 1, int(np.searchsorted(sizes, read + STEP_BYTES, side="right")))
                part = batch.slice(at, end - at)
                runs, collapsed = search_texts(part["text"], shortest, repeats)
                yield pa.RecordBatch.from_arrays([part["doc_id"], runs, collapsed], ["doc_id", "runs", "collapsed"])
                at = end

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the run that repeats most often, and digests of all runs
    and of the text without repeats."""
    longest = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return periodic_runs(docs).withColumn("top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
