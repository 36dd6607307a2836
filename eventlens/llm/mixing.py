"""Mixing sources to target weights in fixed-length blocks.

Each source is one long stream of words, cut into blocks of equal length. The
mix is a set of slots in output shards, each filled with one block:

* A source gets as many slots as its target asks for, and each slot lands in a
  random shard. The shards' counts per source are thereby multinomial draws, given
  the totals, and every source meets its target to a block.
* A source's slot numbers go through a pseudorandom permutation of its block
  numbers. The first pass over the permutation takes every block once before a
  second one, of another order, takes any of them again.
* Slots meet their blocks by a join on source and block number, so a large
  source spreads over all tasks.

Everything follows from hashes of ids and numbers; a rerun draws the same mix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.corpus import materialize, read_table

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 128
SHARD_SLOTS = 4096
# Rounds of the block permutation.
ROUNDS = 24
# Documents whose running word count one task adds up.
CELL_ROWS = 200_000


@dataclass
class Mix:
    """``documents (id, source_no, size)``, ``sources`` and ``takes``.

    ``takes`` has a row for every run of a document's words in a slot of the
    mix: ``(id, shard, source_no, turn, from_word, n_words)``; ``turn`` is 0 when a
    block is taken for the first time and 1 for the second.
    """

    documents: DataFrame
    sources: DataFrame
    takes: DataFrame


def source_targets(sized: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Words to take from each source: ``share`` of all words by weight, ``most`` times its size at most.

    What a full source cannot take is shared by weight among the others. With the
    sources ordered by the level at which they are full, the full ones come
    first, and one pass finds them. Weights repeat over the sources in code point order, null last.
    The work is one row per source.
    """
    by_name, by_level = Window.orderBy(F.asc_nulls_last("source")), Window.orderBy("level", "source_no")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")) \
        .withColumn("source_no", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("source_no") % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    sources = sources.withColumn("weight", weight).withColumn("cap", most * F.col("source_size")) \
        .withColumn("level", F.col("cap") / F.col("weight")) \
        .withColumn("budget", share * F.sum("source_size").over(everything))
    earlier, onward = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    sources = sources.withColumn("fair", left / F.sum("weight").over(onward)) \
        .withColumn("full", F.col("level") <= F.col("fair"))
    common = F.min(F.when(~F.col("full"), F.struct("level", "source_no", "fair"))).over(everything)["fair"]
    return sources.withColumn("common", common).select(
        "source", "source_no", "source_size",
        F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * F.col("common")).alias("target"))


def permuted(number: Column, n: Column, *key: Column) -> Column:
    """A pseudorandom permutation of ``0 .. n - 1`` chosen by ``key`` (swap-or-not shuffle).

    In each round a number's partner is a random constant minus the number; a
    coin tossed for the pair decides whether they swap.
    """
    rounds = F.array(*[F.lit(r) for r in range(ROUNDS)])

    def step(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(r, n, *key), n) - x, n)
        coin = F.xxhash64(r, F.greatest(x, partner), *key) % 2 == 0
        return F.when(coin, partner).otherwise(x)

    return F.aggregate(rounds, number.cast("long"), step)


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = 0) -> Mix:
    """Draw a mix of all documents.

    Rows that repeat an id are one document, the one of least content hash; a
    null id is an id like any other. Null and empty texts have no words and are
    never taken. Null sources form a source of their own. ``most`` is a whole number of turns.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
                        F.xxhash64(text).alias("content"))
    sized = sized.groupBy("id").agg(F.min(F.struct("content", "source", "size")).alias("doc")) \
        .select("id", "doc.source", "doc.size")
    sized = materialize(sized, "sizes")
    sources = source_targets(sized, weights, share, most)
    blocks = F.ceil(F.col("source_size") / block_words)
    fill = F.try_divide("source_size", blocks)  # null for a source without words
    sources = materialize(sources.withColumn("blocks", blocks).withColumn(
        "slots", F.coalesce(F.least(most * blocks, F.round(F.try_divide("target", fill))), F.lit(0)).cast("long")), "sources")

    # A document's place in its source's stream: cells of documents, then documents in a cell.
    cells = max(1, sized.count() // CELL_ROWS)
    numbered = sized.join(sources.select(F.col("source").alias("name"), "source_no"),
                          F.col("source").eqNullSafe(F.col("name"))) \
        .select("id", "source_no", "size", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(cells)).alias("cell"))
    in_order = Window.partitionBy("source_no").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = numbered.groupBy("source_no", "cell").agg(F.sum("size").alias("words")) \
        .select("source_no", "cell", F.coalesce(F.sum("words").over(in_order), F.lit(0)).alias("offset"))
    in_cell = Window.partitionBy("source_no", "cell").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    placed = numbered.where("size > 0").withColumn("upto", F.sum("size").over(in_cell)) \
        .join(offsets, ["source_no", "cell"]) \
        .select("id", "source_no", "size", (F.col("offset") + F.col("upto") - F.col("size")).alias("start"))
    first, last = F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}")
    pieces = placed.withColumn("block", F.explode(F.sequence(first, last))) \
        .withColumn("from_word", F.greatest(F.lit(0), F.col("block") * block_words - F.col("start"))) \
        .withColumn("n_words", F.least("size", (F.col("block") + 1) * block_words - F.col("start")) - F.col("from_word"))

    # Runs of slot numbers are dealt to tasks before they become single slots. The number of
    # tasks is fixed: by their few bytes, adaptive execution would put all runs into one.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = sources.where("slots > 0").withColumn(
        "run", F.explode(F.sequence(F.lit(0), F.expr(f"(slots - 1) div {shard_slots}")))) \
        .repartition(tasks, "source_no", "run")
    slots = runs.withColumn("slot", F.explode(F.sequence(
        F.col("run") * shard_slots, F.least("slots", (F.col("run") + 1) * shard_slots) - 1)))
    shards = F.greatest(F.lit(1), F.expr(f"total div {shard_slots}"))
    total = sources.agg(F.sum("slots").alias("total"))
    turn = F.expr("slot div blocks")
    slots = slots.join(F.broadcast(total)).select(
        "source_no", turn.alias("turn"),
        F.pmod(F.xxhash64("source_no", "slot", F.lit(seed)), shards).alias("shard"),
        permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.col("source_no"), turn, F.lit(seed)).alias("block"))
    # Slots grow with the corpus, but are estimated by the few rows they come from: never broadcast them.
    takes = pieces.join(slots.hint("merge"), ["source_no", "block"]) \
        .select("id", "shard", "source_no", "turn", "from_word", "n_words")
    return Mix(numbered.select("id", "source_no", "size"), sources, takes)


def mixed_texts(docs: DataFrame, mix: Mix, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mix as documents: a row of ``docs`` for each unbroken run of words taken from its text.

    Neighbouring blocks of a turn join into one run, so words that were apart in the text never
    meet. A document all of whose blocks are taken comes whole, from its first word on, once
    for every turn. Rows that repeat an id are each cut where their common document is.
    """
    order = Window.partitionBy("id", "turn").orderBy("from_word")
    follows = F.col("from_word") == F.lag(F.col("from_word") + F.col("n_words")).over(order)
    runs = mix.takes.withColumn("breaks", F.when(follows, 0).otherwise(1)) \
        .withColumn("run", F.sum("breaks").over(order)) \
        .groupBy("id", "turn", "run").agg(F.min("from_word").alias("from_word"), F.sum("n_words").alias("n_words"))
    parts = runs.groupBy(F.col("id").alias("_taken_id")) \
        .agg(F.sort_array(F.collect_list(F.struct("turn", "from_word", "n_words"))).alias("_parts"))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    units = F.regexp_extract_all(text, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    # The one-element array makes Spark split each text once, not once per run.
    cut = F.transform(F.array(units), lambda u: F.transform("_parts", lambda p: F.array_join(
        F.slice(u, (p["from_word"] + 1).cast("int"), p["n_words"].cast("int")), "")))[0]
    others = [c for c in docs.columns if c != text_col]
    return docs.join(parts, F.col(id_col).eqNullSafe(F.col("_taken_id"))) \
        .select(*others, F.explode(cut).alias(text_col)).select(*docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and how many words a mix takes from it."""
    mix = mix_sources(read_table(spark, data_dir, "documents"), weights=[5, 2, 1])
    taken = mix.takes.groupBy(F.col("id").alias("taken_id")).agg(F.sum("n_words").alias("taken"))
    return mix.documents.join(mix.sources.select("source_no", "source_size", "target"), "source_no") \
        .join(taken, F.col("id").eqNullSafe(F.col("taken_id")), "left") \
        .select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                F.coalesce("taken", F.lit(0)).alias("taken"))
