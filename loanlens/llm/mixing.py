"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Each source's documents are dealt to blocks. A source's target says how many of its blocks are
drawn: whole passes over the source, then a part of one more. These block quotas are split
between the halves of the output shards, and again between the halves of those, each time as a
random draw without replacement would split them, until every shard has its own quotas. The
shards then take disjoint runs of each source's permuted blocks, and order their documents by a
hash. Everything is decided by hashes of the seed, so that reruns and repeated tasks agree.

All steps are DataFrame and SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_DOCUMENTS = 256
SHARD_WORDS = 10_000_000
SEED = 7
WORD = r"[^\x20\x09-\x0D]+"


def document_key() -> Column:
    """A text that names a document: its doc_id, or else its text and source."""
    return F.coalesce(F.concat(F.lit("="), F.col("doc_id").cast("string")), F.concat(F.lit("~"), F.xxhash64("source", "text").cast("string")))


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id (as ``document_key`` writes it), source and size in words (null text: 0). Rows that repeat
    a doc_id are one document, and so are rows without one that agree in text and source."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return (docs.select(document_key().alias("doc_id"), "source", size.alias("size"))
            .groupBy("doc_id").agg(F.min("source").alias("source"), F.max("size").alias("size")))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source: source, source_size, documents, target.

    Sources in code point order, null last, take ``weights`` in turn, and share all words by
    them. No target exceeds ``max_repeats`` times its source; the excess goes to the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    # In order of size for weight: the sources that fill up first. ``level`` is the share of one
    # unit of weight if exactly the sources before this one were full.
    filled = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").isNull(), "source")
    before, rest = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("full").over(before), F.lit(0)))
             / F.sum("weight").over(rest))
    open_at = F.when(F.col("full") >= F.col("level") * F.col("weight"), F.col("place"))
    return (totals.withColumn("weight", weight).withColumn("full", F.col("source_size") * float(max_repeats))
            .withColumn("level", level).withColumn("place", F.row_number().over(filled)).withColumn("open_at", open_at)
            .withColumn("level", F.min_by("level", "open_at").over(Window.partitionBy()))
            .select("source", "source_size", "documents",
                    F.least("full", F.coalesce(F.col("level") * F.col("weight"), "full")).alias("target")))


def _drawn(total: str, marked: str, draws: str, chance: str) -> str:
    """SQL: how many of ``marked`` among ``total`` items are in ``draws`` random ones.

    Inverts the hypergeometric distribution at ``chance``, over eight standard deviations on
    either side of its mean.
    """
    mean = f"({draws} * {marked} / greatest({total}, 1D))"
    spread = f"(8 * sqrt({mean} * greatest(1 - {marked} / greatest({total}, 1D), 0D)) + 2)"
    first = f"greatest(0D, {draws} - ({total} - {marked}), floor({mean} - {spread}))"
    last = f"least({draws}, {marked}, ceil({mean} + {spread}))"
    span = f"sequence(cast({first} as bigint), cast({last} as bigint))"
    ratio = f"({marked} - x) * ({draws} - x) / ((x + 1) * greatest({total} - {marked} - {draws} + x + 1, 1D))"
    mass = f"aggregate({span}, struct(1D as w, 0D as mass), (a, x) -> struct(a.w * {ratio} as w, a.mass + a.w as mass)).mass"
    return (f"aggregate({span}, struct(1D as w, {chance} * {mass} as left, {first} as n), (a, x) -> struct("
            f"a.w * {ratio} as w, a.left - a.w as left, if(a.left > 0, cast(x as double), a.n) as n)).n")


def shard_quotas(quotas: DataFrame, shards: int, seed: int = SEED) -> DataFrame:
    """Split each source's blocks (columns source_no, blocks) among shards: shard, source_no, blocks.

    The number of sources must be small enough for one row to hold a number for each.
    """
    chance = f"(shiftrightunsigned(xxhash64({seed}L, low, high, size(s.waiting)), 11) / {float(2 ** 53)!r}D)"
    total = "aggregate(quota, 0D, (n, q) -> n + q)"
    # The left half's draws, dealt to one source after the other; ``waiting`` notes how many were
    # still to be dealt before each source.
    left = f"""aggregate(quota, struct({total} as total, 0D + floor({total} * (middle - low) / (high - low)) as draws,
                                    cast(array() as array<double>) as waiting),
               (s, q) -> struct(s.total - q as total, s.draws - {_drawn("s.total", "q", "s.draws", chance)} as draws,
                                array_append(s.waiting, s.draws) as waiting),
               s -> array_append(s.waiting, s.draws))"""
    nodes = (quotas.agg(F.array_sort(F.collect_list(F.struct("source_no", "blocks"))).alias("all"))
             .selectExpr("0L as low", f"{shards}L as high", "transform(all, q -> q.source_no) as numbers",
                         "transform(all, q -> q.blocks + 0D) as quota"))
    for depth in range((shards - 1).bit_length()):
        nodes = (nodes.withColumn("middle", F.expr("(low + high) div 2")).withColumn("waiting", F.expr(left))
                 .withColumn("own", F.expr("transform(quota, (q, i) -> waiting[i] - waiting[i + 1])"))
                 .withColumn("half", F.explode(F.expr("""if(high - low = 1, array(struct(low, high, quota)), array(
                     struct(low, middle as high, own as quota),
                     struct(middle as low, high, transform(quota, (q, i) -> q - own[i]) as quota)))""")))
                 .select("half.low", "half.high", "numbers", "half.quota"))
        if depth % 6 == 5:
            nodes = nodes.repartition("low")
    return (nodes.select(F.col("low").alias("shard"), F.explode(F.arrays_zip("numbers", "quota")).alias("q"))
            .select("shard", F.col("q.numbers").alias("source_no"), F.col("q.quota").cast("long").alias("blocks")))


def mix(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS,
        block_documents: int = BLOCK_DOCUMENTS, shard_words: int = SHARD_WORDS, seed: int = SEED) -> DataFrame:
    """The mix of documents given as doc_id, source, size: one row per document and pass in it.

    Returns doc_id, size, pass (from 0), shard and position; the documents of a shard are read in
    the order of position. A source's last, partial pass ends inside a block: the block's largest
    documents that still fit are taken, so its words end below the target by less than a document.
    """
    sizes = sizes.withColumn("source", F.concat(F.lit("="), "source"))  # keeps null apart in joins
    key = F.coalesce("source", F.lit(""))
    targets = source_targets(sizes, weights, max_repeats)
    order = Window.orderBy(F.col("source").isNull(), "source")
    targets = targets.select(
        key.alias("key"), F.row_number().over(order).cast("long").alias("source_no"), "target",
        F.ceil(F.col("documents") / block_documents).alias("n_blocks"),
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(1).alias("passes"),
        "source_size").withColumn("part", F.greatest(F.lit(0.0), F.col("target") - F.col("passes") * F.col("source_size")))

    placed = (sizes.select("doc_id", "size", key.alias("key")).join(targets.select("key", "source_no", "n_blocks"), "key")
              .select("doc_id", "size", "source_no", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "n_blocks").alias("block")))
    shuffled = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(seed), "source_no", "block"), "block")
    blocks = (placed.groupBy("source_no", "block").agg(F.sum("size").alias("words"))
              .join(targets.select("source_no", "passes", "part"), "source_no")
              .withColumn("room", F.col("part") - F.sum("words").over(shuffled) + F.col("words"))
              .select("source_no", "block", "passes", "words",
                      F.when(F.col("room") > 0, F.col("room")).alias("room")))

    # One draw per block and pass; the last pass takes a block whole or as far as there is room.
    last = F.when(F.col("room").isNotNull(), F.col("passes")).otherwise(F.col("passes") - 1)
    draws = (blocks.where(last >= 0).withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))))
             .withColumn("room", F.when(F.col("pass") == F.col("passes"), F.col("room"))))
    turn = Window.partitionBy("source_no").orderBy("pass", F.xxhash64(F.lit(seed), "pass", "block"), "block")
    draws = draws.withColumn("turn", F.row_number().over(turn) - 1).checkpoint()

    quotas = draws.groupBy("source_no").agg(F.count("*").alias("blocks"))
    words = draws.agg(F.sum(F.least("words", F.coalesce("room", "words")))).first()[0] or 0
    shards = shard_quotas(quotas, max(1, round(words / shard_words)), seed)
    upto = F.sum("blocks").over(Window.partitionBy("source_no").orderBy("shard"))
    turns = (shards.withColumn("upto", upto).where("blocks > 0")
             .select("shard", "source_no", F.explode(F.sequence(F.col("upto") - F.col("blocks"), F.col("upto") - 1)).alias("turn")))
    draws = draws.join(turns, ["source_no", "turn"]).select("source_no", "block", "pass", "shard", "words", "room")

    whole = placed.join(draws.where("room is null or room >= words"), ["source_no", "block"])
    fits = """aggregate(documents, struct(room as room, cast(array() as array<struct<size: bigint, doc_id: bigint>>) as taken),
                        (s, d) -> if(d.size <= s.room, struct(s.room - d.size as room, array_append(s.taken, d) as taken), s)).taken"""
    cut = (placed.join(draws.where("room < words"), ["source_no", "block"]).groupBy("source_no", "block", "pass", "shard", "room")
           .agg(F.reverse(F.array_sort(F.collect_list(F.struct("size", "doc_id")))).alias("documents"))  # one block's
           .select("pass", "shard", F.explode(F.expr(fits.replace("bigint>>", f"{sizes.schema['doc_id'].dataType.simpleString()}>>"))).alias("d"))
           .select("d.doc_id", "d.size", "pass", "shard"))
    return (whole.select("doc_id", "size", "pass", "shard").union(cut)
            .withColumn("position", F.xxhash64(F.lit(seed), "pass", "doc_id")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` in the mix: each document as often as it is taken, or not at all, with all its columns."""
    taken = mix(document_sizes(docs).checkpoint()).groupBy(F.col("doc_id").alias("_key")).agg(F.count("*").cast("int").alias("_times"))
    own = docs.columns
    once = docs.withColumn("_key", document_key()).join(taken, "_key").dropDuplicates(["_key"])
    return once.withColumn("_times", F.explode(F.sequence(F.lit(1), "_times"))).select(own)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's size and target, and where
    each of its passes is read: the output shard and the position in it."""
    docs = read_table(spark, root, "documents")
    sizes = document_sizes(docs).checkpoint()
    doc_id = F.when(F.col("doc_id").startswith("="), F.substring("doc_id", 2, 1 << 30)).cast(docs.schema["doc_id"].dataType)
    places = F.array_sort(F.collect_list(F.struct("pass", "shard", "position")))  # one for each time it is taken
    taken = mix(sizes).groupBy("doc_id").agg(F.sum("size").alias("taken"), places.alias("places"))
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_key")
    targets = source_targets(sizes).select(key, "source_size", "target")
    return (sizes.select("doc_id", "size", key).join(targets, "_key").join(taken, "doc_id", "left")
            .select(doc_id.alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "places"))
