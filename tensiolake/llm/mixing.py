"""Mixing sources to target weights, in blocks of words.

Each source's texts are laid end to end and cut into blocks of equally many words. A source's
target is a number of words; it takes whole passes over its blocks and, for the rest, part of one
more pass. Each pass visits the blocks in a pseudorandom order of its own (a permutation of block
numbers, keyed by source and pass), so a partial pass is an even sample. Every slot taken falls to one of the output shards at random
(a hash), which makes the counts of sources in a shard a multinomial draw given the totals. Slots
and texts are joined by source and block number. All choices are hashes of numbers, so reruns agree.

Everything is DataFrame functions. Positions within a source come from running totals over
``BINS`` hashed bins, so a source that holds most rows is not sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tensiolake.llm.components import stored

WORD = "[^\\x20\\x09-\\x0D]+"
BLOCK_WORDS = 256
SHARD_SLOTS = 4096
BINS = 1024
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
CHUNK = 1 << 14
SHUFFLES = 24


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words each source gives to the mix; ``sizes`` has key, source and source_size, one row a source.

    Sources by code point, null last, weigh WEIGHTS in turn and share all words by weight. None
    gives more than MOST_COPIES times its size: what it cannot give is shared among the others, until
    all fit. The targets are min(cap, weight * level) for the one level at which they add up, found by
    filling up sources in the order in which they reach their caps. One row a source is all that
    meets in one task.
    """
    name_order = [F.col("source").isNull(), F.col("source")]
    place = F.row_number().over(Window.orderBy(*name_order)) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int")).cast("double")
    by_cap = Window.orderBy("full_at", *name_order)
    before = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything)
    # the first source that is not full at the level its predecessors leave gives the level for all
    level = F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "level"))).over(everything)["level"]
    return (sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * MOST_COPIES)
            .withColumn("full_at", F.col("cap") / F.col("weight")).withColumn("level", (total - before) / after)
            .withColumn("level", level).withColumn("target", F.least("cap", F.col("weight") * F.col("level")))
            .withColumn("all_words", total)
            .select("key", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"), "all_words"))


def shuffled(place: str, count: str, *key: str) -> str:
    """SQL for the number that ``place`` gets in a pseudorandom permutation of 0 to ``count`` - 1 chosen by ``key``.

    Each step pairs all numbers, x with (pivot - x) modulo the count, and swaps a pair or not by a hash of its larger number. So
    every step is a permutation for any count, and nothing has to be sorted.
    """
    count, key = f"greatest({count}, 1L)", ", ".join(key)
    partner = f"pmod(pmod(xxhash64({key}, i), {count}) - x, {count})"
    return f"""aggregate(sequence(1, {SHUFFLES}), {place}, (x, i) ->
               if(xxhash64({key}, i, greatest(x, {partner})) % 2 = 0, x, {partner}))"""


def _slots(targets: DataFrame) -> DataFrame:
    """(key, block, words, shard, slot) for each slot of the mix; a slot takes a block's first ``words``."""
    slots = (targets.where("source_size > 0").selectExpr(
        "key", "source_size", "cast(round(target) as long) as target",
        f"cast(ceil(source_size / {BLOCK_WORDS}) as long) as blocks", f"source_size div {BLOCK_WORDS} as full",
        f"1 + all_words div {BLOCK_WORDS * SHARD_SLOTS} as shards")
        .selectExpr("*", "target div source_size as passes", "target % source_size as rest")
        .selectExpr("*", f"passes * blocks + cast(ceil(rest / {BLOCK_WORDS}) as long) - 1 as last").where("last >= 0"))
    # slots are numbered in two steps, so that no task makes all of a source's; as the chunks are small rows that
    # grow a lot, Spark must not merge them into few tasks, which it does unless their number is given
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = (slots.selectExpr("*", f"explode(sequence(0L, last div {CHUNK})) as chunk").repartition(tasks, "key", "chunk")
             .selectExpr("*", f"explode(sequence(chunk * {CHUNK}, least(last, chunk * {CHUNK} + {CHUNK - 1}))) as slot")
             .selectExpr("*", "slot % blocks as place", "slot div blocks as turn"))
    # the short block at the end comes last
    visited = f"if(place < full, {shuffled('place', 'full', 'key', 'turn')}, full)"
    words = f"if(turn < passes, {BLOCK_WORDS}L, least({BLOCK_WORDS}L, rest - place * {BLOCK_WORDS}))"
    return slots.selectExpr("key", f"{visited} as block", f"{words} as words", "slot",
                            "pmod(xxhash64(key, slot, 'shard'), shards) as shard")


def mix_sources(docs: DataFrame, texts: bool = True) -> DataFrame:
    """Mix all documents to target weights: one row for each part of a document in a slot of the mix.

    ``docs`` needs doc_id, source and text. Returns row (the document's columns but its text; only doc_id
    and source without ``texts``), part_of (a key of the document's row), size (its words), source_size, target,
    shard, slot, n_words (words the slot takes of this part) and, with ``texts``, held and part (all
    words of the part and their text, with the white space behind each). Documents the mix does not take have one row with a null slot and no words,
    as have those without words. A null source is a source of its own. Repeated rows are documents of
    their own. An empty table gives an empty result.
    """
    kept = [c for c in docs.columns if c != "text"] if texts else ["doc_id", "source"]
    rows = docs.select(
        F.struct(*(docs[c] for c in kept)).alias("row"), *(["text"] if texts else []), "source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id").alias("at"), F.xxhash64("text").alias("mark"))
    rows = rows.withColumn("bin", F.pmod(F.xxhash64("at", "mark"), F.lit(BINS)))
    # both tables are small and used twice; storing them saves reading the texts again
    bins = stored(rows.groupBy("key", "bin").agg(F.sum("size").alias("bin_size"), F.first("source").alias("source")))
    targets = stored(source_targets(bins.groupBy("key").agg(F.sum("bin_size").alias("source_size"), F.first("source").alias("source"))))
    earlier = Window.partitionBy("key").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.select("key", "bin", F.coalesce(F.sum("bin_size").over(earlier), F.lit(0)).alias("bin_first"))

    inside = Window.partitionBy("key", "bin").orderBy("at", "mark")
    rows = (rows.withColumn("number", F.row_number().over(inside))
            .withColumn("before", F.coalesce(F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .join(bins, ["key", "bin"]).join(targets.drop("all_words"), "key")
            .withColumn("first", F.col("bin_first") + F.col("before")))
    # the blocks a document lies in, with the words it has there; one without words lies in none
    part = f"""struct(b as block, greatest(0L, first - b * {BLOCK_WORDS}) as skipped,
               greatest(0L, b * {BLOCK_WORDS} - first) as start,
               least(first + size, (b + 1) * {BLOCK_WORDS}) - greatest(first, b * {BLOCK_WORDS}) as held"""
    if texts:
        rows = rows.withColumn("words", F.regexp_extract_all("text", F.lit(f"[\\x20\\x09-\\x0D]*{WORD}[\\x20\\x09-\\x0D]*"), F.lit(0)))
        part += f""", array_join(slice(words, cast(greatest(0L, b * {BLOCK_WORDS} - first) as int) + 1,
                 cast(least(first + size, (b + 1) * {BLOCK_WORDS}) - greatest(first, b * {BLOCK_WORDS}) as int)), '') as part"""
    blocks = f"if(size > 0, sequence(first div {BLOCK_WORDS}, (first + size - 1) div {BLOCK_WORDS}), array())"
    rows = rows.withColumn("p", F.explode_outer(F.expr(f"transform({blocks}, b -> {part}))"))).drop("words", "text")
    rows = rows.withColumn("block", F.col("p.block"))
    taken = F.when(F.col("slot").isNotNull(), F.greatest(F.lit(0), F.least(F.col("p.held"), F.col("words") - F.col("p.skipped"))))
    found = rows.join(_slots(targets), ["key", "block"], "left").withColumn("n_words", F.coalesce(taken, F.lit(0)))
    return found.select("row", F.struct("key", "bin", "number").alias("part_of"), "size", "source_size", "target", "shard",
                        F.when(F.col("n_words") > 0, F.col("slot")).alias("slot"), "n_words", *(["p.held", "p.part"] if texts else []))


def words_taken(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target and taken (words in the mix)."""
    return (mix_sources(docs, texts=False).groupBy("part_of")
            .agg(*(F.first(c).alias(c) for c in ("row", "size", "source_size", "target")), F.sum("n_words").alias("taken"))
            .select("row.doc_id", "row.source", "size", "source_size", "target", "taken"))
