"""Mixing sources to target weights, in blocks of a fixed number of words.

The documents of a source, one after the other, are its stream of words. The stream is cut into
blocks of BLOCK_WORDS; the last block may be shorter. A source with a target of so many words gets
slots for as many blocks. Each slot is dealt to an output shard at random, so the counts of a source
over the shards follow a multinomial distribution whose sum is the source's target. Slots walk through
the blocks in rounds: each round is a pseudorandom permutation of the block numbers, computed from
the slot's number alone. The last slot is cut so that the source meets its target to the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paytide.llm.running import earlier_sum
from paytide.llm.words import WORD
from paytide.session import freeze

#: Words of a block, slots of an output shard on average, and slots made from one row.
BLOCK_WORDS, SHARD_SLOTS, SLOT_ROWS = 2048, 4096, 10_000

#: Swaps that make up a permutation.
SWAPS = 24


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """(source, source_no, source_size, target) from (source, size).

    Sources by code point, null last, take the weights in turn. Together they get share times all
    words. No source gets more than most times its own; what is over goes to the others by weight.
    The table has one row for each source, and only such rows are ordered in one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "source_no")
    everything = Window.partitionBy()
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_no", F.row_number().over(by_name))
    table = table.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights) + 1)).withColumn("most", most * F.col("source_size")).withColumn("room", F.col("most") / F.col("weight"))
    filled = F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    table = table.withColumn("level", (share * F.sum("source_size").over(everything) - filled) / open_weight)
    level = F.min(F.when(F.col("room") >= F.col("level"), F.struct("room", "level"))).over(everything)["level"]
    return table.withColumn("level", level).select("source", "source_no", "source_size", F.coalesce(F.least("most", F.col("weight") * F.col("level")), "most").alias("target"))


def permuted(x: Column, count: Column, *seed: Column) -> Column:
    """The place of x in a pseudorandom permutation of 0 to count - 1 that the seed columns choose.

    Each swap pairs the numbers whose sum is the same modulo count and exchanges about half the pairs.
    """
    def swap(at: Column, k: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*seed, k), count) - at, count)
        return F.when(F.xxhash64(*seed, k, F.greatest(at, partner)) % 2 == 0, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SWAPS)), x, swap)


def block_slots(targets: DataFrame, seed: int = 0) -> DataFrame:
    """(source_no, slot, shard, round, block, words): the blocks that the mix takes, words from each."""
    size, whole, want = F.col("source_size"), F.floor(F.col("source_size") / BLOCK_WORDS), F.round("target").cast("long")
    rounds = F.floor(want / F.greatest(size, F.lit(1)))
    plan = targets.where(size > 0).select("source_no", "source_size", whole.alias("whole"), F.ceil(size / BLOCK_WORDS).alias("blocks"), want.alias("want"), rounds.alias("rounds"))
    plan = plan.withColumn("slots", F.col("rounds") * F.col("blocks") + F.ceil((F.col("want") - F.col("rounds") * F.col("source_size")) / BLOCK_WORDS))
    shards = F.floor(F.sum("slots").over(Window.partitionBy()) / SHARD_SLOTS) + 1
    rows = plan.withColumn("shards", shards).where("slots > 0").withColumn("row", F.explode(F.expr(f"sequence(0L, (slots - 1) div {SLOT_ROWS})"))).repartition("source_no", "row")
    slots = rows.withColumn("slot", F.explode(F.expr(f"sequence(row * {SLOT_ROWS}, least(slots, (row + 1) * {SLOT_ROWS}) - 1)")))
    slots = slots.withColumn("round", F.expr("slot div blocks")).withColumn("at", F.expr("slot % blocks"))
    block = F.when(F.col("at") < F.col("whole"), permuted(F.col("at"), F.greatest("whole", F.lit(1)), F.lit(seed), F.col("source_no"), F.col("round"))).otherwise(F.col("at"))
    left = F.least("want", (F.col("round") + 1) * F.col("source_size")) - F.col("round") * F.col("source_size") - F.col("at") * BLOCK_WORDS
    return slots.select("source_no", "slot", F.pmod(F.xxhash64(F.lit(seed), "source_no", "slot"), "shards").alias("shard"), "round", block.alias("block"), F.least(F.lit(BLOCK_WORDS), left).alias("words"))


def placed_documents(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Documents with their place in the stream of their source; texts are only read, not kept.

    (doc_id, text_hash, copy, source_no, source_size, target, size, start)
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = freeze(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(source_col).alias("source"), size.alias("size")))
    targets = freeze(source_targets(sizes, weights, share, most))
    numbered = freeze(sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("source", "name"))
    return freeze(earlier_sum(numbered, "source_no", ["doc_id", "text_hash"], "size", "start"))


def taken_words(placed: DataFrame, seed: int = 0) -> DataFrame:
    """(source_no, start, size, shard, round, first, last): words first to last - 1 of the document at start."""
    targets = placed.select("source_no", "source_size", "target").distinct()
    blocks = F.explode(F.expr(f"sequence(start div {BLOCK_WORDS}, (start + size - 1) div {BLOCK_WORDS})"))
    pieces = placed.where("size > 0").select("source_no", "start", "size", blocks.alias("block"))
    first = F.greatest(F.lit(0), F.col("block") * BLOCK_WORDS - F.col("start"))
    last = F.least("size", F.col("block") * BLOCK_WORDS + F.col("words") - F.col("start"))
    return pieces.join(block_slots(targets, seed), ["source_no", "block"]).select("source_no", "start", "size", "shard", "round", first.alias("first"), last.alias("last")).where("last > first")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """What the mix takes of every document: (id_col, size, source_size, target, taken), in words.

    target is that of the document's source (see source_targets). taken counts repeats and never
    exceeds most times the size, rounded up. The same input and seed always give the same mix.

    A null or blank text has size 0 and gives nothing. A null source is a source of its own. Null and
    repeated ids are allowed; each row counts for itself. Other columns are ignored. An empty table gives an
    empty result.
    """
    placed = placed_documents(docs, id_col, text_col, source_col, weights, share, most)
    taken = taken_words(placed, seed).groupBy("source_no", "start").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    return placed.join(taken, ["source_no", "start"], "left").select(F.col("doc_id").alias(id_col), "size", "source_size", "target", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """The mix itself: rows of docs, once for each round that takes words of them.

    A document taken whole keeps its text. Of one that a block boundary cuts, the words taken remain,
    joined by one space. Documents of which nothing is taken go. Other columns stay as they are.
    """
    key = ["doc_id", "text_hash"]
    ranges = F.sort_array(F.collect_list(F.struct("first", "last")))
    placed = placed_documents(docs, id_col, text_col, source_col, weights, share, most)
    takes = taken_words(placed, seed).groupBy("source_no", "start", "size", "round").agg(ranges.alias("ranges"), F.sum(F.col("last") - F.col("first")).alias("taken"))
    copies = Window.partitionBy(*key).orderBy("start")
    takes = placed.where("size > 0").withColumn("copy", F.row_number().over(copies)).select(*key, "copy", "source_no", "start").join(takes, ["source_no", "start"])
    takes = takes.select(*(F.col(x).alias(f"taken_{x}") for x in (*key, "copy", "ranges", "taken", "size")))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"))
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy(*key).orderBy(F.lit(1))))
    same = F.col("doc_id").eqNullSafe(F.col("taken_doc_id")) & (F.col("text_hash") == F.col("taken_text_hash")) & (F.col("copy") == F.col("taken_copy"))
    text = F.col("row")[text_col]
    words = F.transform(F.array(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))), lambda w: F.array_join(F.flatten(F.transform("taken_ranges", lambda x: F.slice(w, x["first"].cast("int") + 1, (x["last"] - x["first"]).cast("int")))), " "))[0]
    return rows.join(takes, same).select(*(F.when(F.col("taken_taken") == F.col("taken_size"), text).otherwise(words).alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
