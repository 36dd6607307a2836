"""The trie of conversations that begin alike, and what sharing their beginnings saves.

A node stands for a distinct sequence of first turns. Each turn is a short token,
so a stretch of a conversation is a string of tokens. The trie comes from halving
stretches: each is cut in the middle, the part before the cut gets a name, and the
part after it goes on as a stretch below that name. Equal stretches below equal
names merge with their counts. All parts are halved in the same rounds, until each
is a single turn, which is a node; six rounds do for stretches of 64 turns. Longer
conversations are first cut into such stretches.

Totals of subtrees climb in doubling steps: once a node knows the total of the levels
next to it, it passes that to the node as many levels above, which then knows twice
as many.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.corpus import materialize, read_table
from eventlens.operators.scan import keyed_row_number

# A token is the digest of role and text, then the text's length in bytes.
DIGEST_BYTES, LENGTH_BYTES = 16, 4
TOKEN_BYTES = DIGEST_BYTES + LENGTH_BYTES
STRETCH_TURNS = 64
TOP = bytes(DIGEST_BYTES)
# Conversation ids are joined in runs of this many neighbouring numbers at most.
ID_RUN_BITS = 10


def turn_tokens(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text") -> DataFrame:
    """``(conv_id, position, token)``: each conversation's turns in order, counted from 0.

    A null turn number comes first; equal ones are ordered by their tokens. Null roles and
    texts are empty. Turns without a conversation are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    length = F.octet_length(text)
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    tokens = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"),
        F.coalesce(F.col(turn_col).cast("long"), F.lit(-(1 << 62))).alias("turn"),
        F.unhex(F.concat(digest, F.lpad(F.hex(length), 2 * LENGTH_BYTES, "0"))).alias("token"))
    return keyed_row_number(tokens, ["conv_id"], ["turn", "token"], "number") \
        .select("conv_id", (F.col("number") - 1).cast("int").alias("position"), "token")


def _name(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def _stretches(tokens: DataFrame) -> DataFrame:
    """Conversations as stretches of tokens below the name of all that comes before them.

    ``below`` names the stretch's end for the stretch that follows, ``stop`` the
    end of a conversation.
    """
    stretch = F.floor(F.col("position") / STRETCH_TURNS).cast("int")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", F.hex("token").alias("hex")))),
                                      lambda t: t["hex"]), "")
    parts = tokens.groupBy("conv_id", stretch.alias("stretch")).agg(F.unhex(joined).alias("turns"))
    in_order = Window.partitionBy("conv_id").orderBy("stretch")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    so_far = [F.bit_xor(F.xxhash64(F.lit(k), "stretch", "turns")).over(earlier) for k in (0, 1)]
    above = F.when(F.col("stretch") > 0, _name(F.concat_ws(":", *[s.cast("string") for s in so_far]).cast("binary"))) \
        .otherwise(F.lit(TOP))
    parts = parts.withColumn("above", above).withColumn("below", F.lead("above").over(in_order))
    return parts.select("conv_id", "above", "turns", "below",
                        F.when(F.col("below").isNull(), _name(F.col("above"), F.col("turns"))).alias("stop"),
                        (F.col("stretch") * STRETCH_TURNS).alias("depth"))


def _halved(parts: DataFrame, turns: int) -> DataFrame:
    """Cut every part after ``turns`` turns and merge equal ones below the same name."""
    size = turns * TOKEN_BYTES
    rest = F.octet_length("turns") - size
    first = F.substring("turns", 1, size)
    cut = _name(F.col("above"), first)
    upper = F.struct("above", first.alias("turns"), F.when(rest > 0, cut).otherwise(F.col("below")).alias("below"),
                     F.when(rest <= 0, F.col("stop")).alias("stop"), "depth")
    lower = F.struct(cut.alias("above"), F.expr(f"substring(turns, {size + 1})").alias("turns"), "below", "stop",
                     (F.col("depth") + turns).alias("depth"))
    halves = parts.select("conv_id", "n_convs", F.explode(F.array_compact(F.array(upper, F.when(rest > 0, lower)))).alias("half"))
    return _merged(halves.select("conv_id", "n_convs", "half.*"))


def _merged(parts: DataFrame) -> DataFrame:
    return parts.groupBy("above", "turns").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.max("below").alias("below"),
        F.max("stop").alias("stop"), F.min("depth").alias("depth"))


def _totals(nodes: DataFrame, depth: int) -> DataFrame:
    """Per inner node: its children, and the leaves and saved bytes below it."""
    climbing = nodes.where("above is not null").select("below", "above", "leaves", "saved")
    sums, distance = [], 1
    while distance <= depth:
        passed = climbing.groupBy("above").agg(F.count("*").alias("n"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        sums.append(passed.select("above", F.expr("n" if distance == 1 else "0L").alias("children"), "leaves", "saved"))
        distance *= 2
        if distance <= depth:
            higher = climbing.where("below is not null").select(F.col("below").alias("above"), F.col("above").alias("higher"))
            gained = passed.select(F.col("above").alias("below"), F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
            climbing = materialize(
                climbing.join(higher, "above").join(gained, "below", "left").select(
                    "below", F.col("higher").alias("above"),
                    (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
                    (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")), "trie-totals")
    if not sums:
        return nodes.sparkSession.createDataFrame([], "below binary, n_children long, more_leaves long, more_saved long")
    every = sums[0]
    for more in sums[1:]:
        every = every.unionByName(more)
    return every.groupBy(F.col("above").alias("below")).agg(
        F.sum("children").alias("n_children"), F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))


def _id_digests(stops: DataFrame) -> DataFrame:
    """Per ``stop``: the SHA-256 of its conversation ids in rising order, joined by commas.

    Ids are joined in bounded runs first, so that the task that digests a node
    with very many conversations reads few rows and holds few at a time.
    """
    run = F.shiftright("conv_id", ID_RUN_BITS)
    runs = stops.groupBy("stop", run.alias("run")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stop, state = None, None
        for batch in batches:
            done = []
            for at, ids in zip(batch.column("stop").to_pylist(), batch.column("ids").to_pylist()):
                if at == stop:
                    state.update(b",")
                else:
                    if stop is not None:
                        done.append((stop, state.hexdigest()))
                    stop, state = at, sha256()
                state.update(ids.encode())
            yield _digest_rows(done)
        if stop is not None:
            yield _digest_rows([(stop, state.hexdigest())])

    return runs.repartition("stop").sortWithinPartitions("stop", "run").select("stop", "ids") \
        .mapInArrow(digest, "stop binary, ends_sha256 string")


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      ["stop", "ends_sha256"])


def prefix_trie(tokens: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie over ``tokens``, as ``turn_tokens`` returns them.

    ``conversations`` lists every ``conv_id``, once, if some have no turns. A node is
    ``(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens,
    ends_sha256)``: the smallest conversation that passes it and the number of its turns
    identify it. ``saved_tokens`` are the text bytes that need no second encoding when
    the subtree's shared turns are stored once. The top of the trie has depth 0; without any
    conversation there are no nodes.
    """
    if conversations is None:
        conversations = tokens.select("conv_id").distinct()
    stretches = materialize(_stretches(tokens), "trie-stretches")
    parts, turns = _merged(stretches.withColumn("n_convs", F.lit(1).cast("long"))), STRETCH_TURNS // 2
    while turns:
        parts, turns = _halved(parts, turns), turns // 2
    length = F.conv(F.hex(F.substring("turns", DIGEST_BYTES + 1, LENGTH_BYTES)), 16, 10).cast("long")
    inner = parts.select("above", "below", "stop", (F.col("depth") + 1).alias("depth"), "conv_id", "n_convs",
                         ((F.col("n_convs") - 1) * length).alias("saved"))
    top = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0") \
        .select(F.lit(None).cast("binary").alias("above"), F.lit(TOP).alias("below"), F.lit(TOP).alias("stop"),
                F.lit(0).alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("saved"))
    nodes = materialize(inner.unionByName(top).withColumn("leaves", F.col("below").isNull().cast("long")), "trie-nodes")

    depth = nodes.agg(F.max("depth")).first()[0] or 0
    stops = stretches.where("stop is not null").select("stop", "conv_id")
    turnless = conversations.join(stops, "conv_id", "left_anti").select(F.lit(TOP).alias("stop"), "conv_id")
    parents = nodes.where("below is not null").select(F.col("below").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    leaves = F.col("leaves") + F.coalesce("more_leaves", F.lit(0))
    return nodes.join(_totals(nodes, depth), "below", "left").join(parents, "above", "left") \
        .join(_id_digests(stops.unionByName(turnless)), "stop", "left").select(
            "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.when((F.col("depth") == 0) & F.col("n_children").isNull(), 1).otherwise(leaves).cast("long").alias("n_leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all conversations as they are."""
    return prefix_trie(turn_tokens(read_table(spark, data_dir, "conversations")))
