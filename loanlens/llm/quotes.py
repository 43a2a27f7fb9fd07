"""Conversations from messages that quote each other.

A reply repeats the passages it answers behind ``>`` marks, one mark for each level. Whole quoted
passages are matched by hash with the messages that wrote them, and single lines where a passage
was trimmed or changed. Conversations follow from these links, and each message keeps only its
own words.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Stretches of time that quoted passages are looked up in.
SPANS = 64
# A line that at most so many messages wrote leads to all of them, others to the latest before.
RARE_WRITERS = 50


def quote_levels(text: str | None) -> list[tuple[int, str]]:
    """The passages of a text with their quote level: runs of lines with equally many marks.

    White space before, between and after the marks doesn't matter; null and empty texts have
    no passage.
    """
    passages: list[tuple[int, list[str]]] = []
    for line in (text or "").split("\n"):
        level, rest = 0, line
        while (bare := rest.lstrip(" \t"))[:1] == ">":
            level, rest = level + 1, bare[1:]
        if level:
            rest = rest.removeprefix(" ")
        if passages and passages[-1][0] == level:
            passages[-1][1].append(rest)
        else:
            passages.append((level, [rest]))
    joined = [(level, "\n".join(lines).strip()) for level, lines in passages]
    return [p for p in joined if p[1]]


def passage_hash(passage: str) -> int | None:
    """Hash of a passage without regard to case and white space; none for a blank one."""
    words = passage.lower().split()
    return xxhash.xxh64_intdigest(" ".join(words).encode("utf-8", "surrogatepass")) - (1 << 63) if words else None


def _line_hashes(passages: list[str]) -> list[int]:
    return sorted({h for p in passages for line in p.split("\n") if (h := passage_hash(line)) is not None})


def _level_keys(levels: dict[int, list[str]], level: int) -> dict[int, tuple[int, int]]:
    """Hashes that a level's passages are found by, with the number of lines each stands for and
    whether it includes the next level: all passages together, that with the level behind them,
    and each passage alone."""
    passages = levels.get(level, [])
    if not passages:
        return {}
    keys = {passage_hash(p): (len(_line_hashes([p])), 0) for p in passages}
    size = len(_line_hashes(passages))
    together, behind = (passage_hash("\n".join(levels.get(n, []))) for n in (level, level + 1))
    return keys | {together: (size, 0), passage_hash(f"{together} > {behind}"): (size, 1)}


def parsed(text: Column) -> Column:
    """What each whole text says and quotes.

    own: the text without quotes; lines and keys: hashes of its lines and passages; quoted: for
    each quote level its lines, and the keys that its passages are looked up by.
    """

    @F.pandas_udf("own string, lines array<long>, keys array<long>, "
                  "quoted array<struct<level int, lines array<long>, keys array<struct<key long, covered int, context int>>>>")
    def parse(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                levels: dict[int, list[str]] = {}
                for level, passage in quote_levels(text):
                    levels.setdefault(level, []).append(passage)
                own = levels.get(0, [])
                quoted = [{"level": n, "lines": _line_hashes(levels[n]),
                           "keys": [{"key": k, "covered": c, "context": x} for k, (c, x) in _level_keys(levels, n).items()]}
                          for n in sorted(levels) if n]
                rows.append(("\n".join(own), _line_hashes(own), list(_level_keys(levels, 0)), quoted))
            yield pd.DataFrame(rows, columns=["own", "lines", "keys", "quoted"])

    return parse(text)


def _latest_writers(written: DataFrame, asked: DataFrame, cuts: Column) -> DataFrame:
    """``asked`` (message_id, key and more) with parent_id, the latest earlier message that wrote
    the key; rows without one are left out.

    Time is cut into spans, so that a key which very many messages share is looked up span by
    span and not in one task.
    """
    seen = (written.withColumn("writer", F.col("message_id")).unionByName(asked, allowMissingColumns=True)
            .withColumn("span", F.size(F.filter(cuts, lambda cut: cut < F.col("message_id")))))
    earlier = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    before = seen.groupBy("key", "span").agg(F.max("writer").alias("last")).withColumn("before", F.max("last").over(earlier))
    within = Window.partitionBy("key", "span").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    return (seen.withColumn("within", F.max("writer").over(within)).where("writer is null")
            .join(before.select("key", "span", "before"), ["key", "span"])
            .withColumn("parent_id", F.coalesce("within", "before")).where("parent_id is not null")
            .select(*asked.columns, "parent_id"))


def reply_links(messages: DataFrame, spans: int = SPANS, rare_writers: int = RARE_WRITERS) -> DataFrame:
    """message_id and parent_id: the earlier message that wrote what is quoted.

    ``messages`` has message_id and the columns of ``parsed``. Passages are looked up whole. Where
    that doesn't account for all lines of a level, its lines are looked up too, and each message
    found is compared with the whole level. The shallowest level counts of which a message wrote at
    least half of the lines, or else any; in it the message that wrote most lines, then one that
    also quotes the same, then the latest.
    """
    cuts = F.array(*[F.lit(int(c)) for c in sorted(set(messages.approxQuantile("message_id", [i / spans for i in range(1, spans)], 0.001)))])
    levels = messages.select("message_id", F.explode("quoted").alias("q")).select("message_id", "q.*").withColumn("size", F.size("lines"))
    asked = levels.select("message_id", "level", "size", F.explode("keys").alias("k")).select("message_id", "level", "size", "k.*")
    whole = (_latest_writers(messages.select("message_id", F.explode("keys").alias("key")), asked, cuts)
             .groupBy("message_id", "level", "size", "parent_id")
             .agg(F.least(F.sum("covered"), "size").alias("covered"), F.max("context").alias("context")).checkpoint())

    settled = whole.where("covered = size").groupBy("message_id").agg(F.min("level").alias("settled"))
    open_levels = levels.join(settled, "message_id", "left").where("settled is null or level < settled").drop("settled", "keys")
    asked = open_levels.select("message_id", "level", F.explode("lines").alias("key")).checkpoint()
    written = messages.select("message_id", F.explode("lines").alias("key"))
    # One writer more than allowed tells that a line isn't rare, however many there are.
    nth = F.row_number().over(Window.partitionBy("key").orderBy("message_id"))
    rare = (written.withColumn("nth", nth).where(F.col("nth") <= rare_writers + 1)
            .groupBy("key").agg(F.collect_list("message_id").alias("writers")).where(F.size("writers") <= rare_writers))
    found = (asked.join(rare, "key").select("message_id", "level", F.explode("writers").alias("parent_id")).where("parent_id < message_id")
             .unionByName(_latest_writers(written, asked, cuts).drop("key"))
             .unionByName(whole.select("message_id", "level", "parent_id")).distinct())
    lines = (found.join(open_levels, ["message_id", "level"])
             .join(messages.select(F.col("message_id").alias("parent_id"), F.col("lines").alias("wrote")), "parent_id")
             .select("message_id", "level", "size", "parent_id", F.size(F.array_intersect("lines", "wrote")).alias("covered"), F.lit(0).alias("context")))
    best = F.struct(F.col("covered") * 2 >= F.col("size"), -F.col("level"), "covered", "context", "parent_id")
    return whole.unionByName(lines).groupBy("message_id").agg(F.max_by("parent_id", best).alias("parent_id"))


def conversations(messages: DataFrame) -> DataFrame:
    """Reply-ordered conversations of ``messages`` (message_id, role, text; ids grow with time).

    Returns conversation_id (the id of its first message), message_id, parent_id, depth (0 for
    the first message), role and text without quotes. In the order of message_id, a reply comes
    after what it answers. A message without a match starts a conversation. Rows without a message_id are left out, and
    rows that repeat one are one message.
    """
    known = (messages.where("message_id is not null").select("message_id", "role", "text").dropDuplicates(["message_id"])
             .select("message_id", "role", parsed(F.col("text")).alias("p")).select("message_id", "role", "p.*").checkpoint())
    links = reply_links(known).checkpoint()
    # Each message points to an ancestor; every round doubles the distance of those that may not
    # have reached the first message yet.
    paths = (known.select("message_id").join(links, "message_id", "left")
             .select("message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("ancestor"),
                     F.col("parent_id").isNotNull().cast("int").alias("depth"), F.col("parent_id").isNotNull().alias("under_way")).checkpoint())
    while not paths.where("under_way").isEmpty():
        further = paths.select(F.col("message_id").alias("ancestor"), F.col("ancestor").alias("next"), F.col("depth").alias("more"),
                               F.col("under_way").alias("still"))
        moved = (paths.where("under_way").join(further, "ancestor")
                 .select("message_id", "parent_id", F.col("next").alias("ancestor"), (F.col("depth") + F.col("more")).alias("depth"),
                         F.col("still").alias("under_way")))
        paths = paths.where("not under_way").unionByName(moved).checkpoint()
    return known.join(paths, "message_id").select(
        F.col("ancestor").alias("conversation_id"), "message_id", "parent_id", "depth", "role",
        F.col("own").alias("text"))
