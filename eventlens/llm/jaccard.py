"""Exact set-similarity join of documents on word shingles.

Two documents link when the Jaccard similarity of their sets of distinct word
shingles reaches a threshold. The join keeps an index from shingles to the sets
that hold them among their rarest ones (a similar pair always shares such a
shingle) and avoids most of its work by relations between sets:

* Equal sets are one entry; copies are never compared.
* Each index list compares its members with one hub only. Sets similar to the
  hub inherit its component, so links among them need no comparison of their own.
* Only members outside the hub's component search the list again. Lists are cut
  into blocks that know their members' sizes and the positions their sets can
  still match from; a search skips blocks and members that cannot reach the
  threshold.

Every pair that none of these relations decides is compared on its whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.corpus import materialize, read_table, text_slices
from eventlens.llm.textscan import Words, gram_hashes, mix, scan_words
from eventlens.operators.components import connected_components
from eventlens.session import ship_package

# Shingles whose frequencies are broadcast to order the sets (16 bytes each). More
# would only order rare shingles better; the result does not depend on it.
ORDERED_SHINGLES = 1_000_000
# Shingles found in fewer documents than this need no place in that order.
COMMON_FROM = 8
BLOCK_MEMBERS = 1024
# Size of the table that tells which texts to read again.
SIEVE_BITS = 1 << 25


def shingle_sets(words: Words, n: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a text of fewer than ``n`` words is one shingle."""
    grams, first = gram_hashes(words, n)
    bounds = np.searchsorted(first, words.bounds)
    out = []
    for row, count in enumerate(words.counts):
        if count >= n:
            out.append(np.unique(grams[bounds[row]:bounds[row + 1]]))
        elif count:
            h = np.uint64(count)
            for w in words.hash[words.bounds[row]:words.bounds[row + 1]]:
                h = mix(np.array([h ^ w]))[0]
            out.append(np.array([h]))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def _set_id(grams: np.ndarray) -> int:
    """One number for a whole set: sums are independent of order, the size is mixed in."""
    total = np.add.reduce(mix(grams ^ np.uint64(0x5851F42D4C957F2D)))
    return int(mix(np.array([total ^ np.uint64(len(grams))])).view(np.int64)[0])


def _sketches(grams: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Per set, bits that tell whether an odd number of its shingles fall on them.

    A sketch has the least power of two of bits, 64 or more, that is not below the set's size.
    """
    words = 1 << np.ceil(np.log2(np.maximum(sizes, 64) / 64)).astype(np.int64)
    ends = np.cumsum(words)
    bit = np.repeat((ends - words) * 64, sizes) + (grams & np.repeat(words * 64 - 1, sizes).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(bit, minlength=int(ends[-1]) * 64) & 1
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                                    pa.array(np.packbits(odd.astype(bool)).view(np.int64)))


def sketch_distance(x: np.ndarray, y: np.ndarray) -> int:
    """Bits in which two sketches differ, the longer one folded to the shorter one's length."""
    size = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(v.reshape(-1, size), axis=0) for v in (x, y))
    return int(np.bitwise_count((x ^ y).view(np.uint64)).sum())


def _common_shingles(docs: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles with their rank from rare to frequent, at most ``ORDERED_SHINGLES``.

    Tasks report shingles that repeat among their own documents; a frequent one
    does so nearly everywhere. A histogram of the counts picks the least count
    that keeps the broadcast within its bound.
    """
    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 8 << 20):
            sets = [s for piece in text_slices(iter([part]), "text")
                    for s in shingle_sets(scan_words(piece.column("text")), n)]
            grams = np.sort(np.concatenate(sets))
            first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])[:len(grams)])
            count = np.diff(np.append(first, len(grams)))
            again = count > 1
            yield pa.record_batch([pa.array(grams[first][again].view(np.int64)),
                                   pa.array(count[again].astype(np.int64))], ["gram", "n"])

    counts = docs.select("text").mapInArrow(repeated, "gram long, n long") \
        .groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON_FROM)
    counts = materialize(counts, "common-shingles")
    sizes = counts.groupBy(F.floor(F.log2("n") * 8).alias("step")).count().orderBy(F.desc("step"))
    least, total = 0, 0
    for step, size in sizes.collect():
        total += size
        if total > ORDERED_SHINGLES:
            least = step + 1
            break
    top = counts.where(F.floor(F.log2("n") * 8) >= least).toPandas()
    grams, n_docs = top["gram"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    rank = np.empty(len(top), np.int64)
    rank[np.lexsort((grams, n_docs))] = np.arange(1, len(top) + 1)
    order = np.argsort(grams)
    return grams[order], rank[order]


def _signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: its set's id and size, and the rarest shingles a similar set must share one of.

    The first ``rare`` of these shingles are not among the corpus's common ones.
    """
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs, n))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = common.value
        for part in text_slices(batches, "text"):
            sets = shingle_sets(scan_words(part.column("text")), n)
            sizes = np.array([len(s) for s in sets])
            grams = np.concatenate(sets)
            place = np.zeros(len(grams), np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                place = np.where(known[at] == grams, rank[at], 0)
            prefixes, rare, start = [], [], 0
            for size in sizes:
                own, where = grams[start:start + size], place[start:start + size]
                start += size
                length = size - -(-percent * size // 100) + 1 if size else 0
                prefixes.append(own[np.argsort(where, kind="stable")[:length]])
                rare.append(min(length, int((where == 0).sum())))
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])])
            yield pa.record_batch([
                part.column("id"), pa.array(sizes.astype(np.int64)),
                pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)),
                                         pa.array(np.concatenate(prefixes).view(np.int64))),
                pa.array(rare, pa.int32()), _sketches(grams, sizes)],
                ["id", "n", "set", "prefix", "rare", "sketch"])

    kind = docs.schema["id"].dataType.simpleString()
    return materialize(docs.mapInArrow(
        sign, f"id {kind}, n long, set long, prefix array<long>, rare int, sketch array<long>"), "signatures")


def _shared_postings(signed: DataFrame) -> DataFrame:
    """``(gram, set, n, at)``: the index lists that hold at least two different sets, each set once.

    Most shingles are rare, and most of them belong to one set only. They move
    once: sorted by set, a list shows its copies and its other members side by
    side. A common shingle may sit in a large share of all documents, so its
    lists are summed up in each task first, and no task gets a whole one.
    """
    postings = signed.where("n > 0").select("set", "n", "rare", F.posexplode("prefix").alias("at", "gram"))
    by_set = Window.partitionBy("gram").orderBy("set")
    rare = postings.where("at < rare").select("gram", "set", "n", "at", F.lag("set").over(by_set).alias("before")) \
        .where("before is null or before != set").drop("before") \
        .withColumn("other", F.coalesce(F.lag("set").over(by_set), F.lead("set").over(by_set))) \
        .where("other is not null").drop("other")
    common = postings.where("at >= rare").select("gram", "set", "n", "at")
    lists = common.groupBy("gram").agg(F.min("set").alias("lo"), F.max("set").alias("hi")) \
        .where("lo < hi").select("gram")
    return materialize(rare.unionByName(common.join(lists, "gram").distinct()), "index")


def _may_link(percent: int, n1, n2, open1, open2):
    """Whether two sets' sizes and the shingles they can still share leave a link possible."""
    return ((100 * F.least(n1, n2) >= percent * F.greatest(n1, n2))
            & ((100 + percent) * F.least(open1, open2) >= percent * (n1 + n2)))


def _links(pairs: DataFrame, docs: DataFrame, owners: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of set ids whose whole sets reach the threshold.

    Sketches go first. Each bit of a sketch tells whether an odd number of the
    set's shingles fall on it, so two sketches differ in no more bits than their
    sets in shingles, and too many different bits rule a link out. They grow with
    their sets, so that they also tell very long texts apart.
    """
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = np.array([sketch_distance(x.values.to_numpy(), y.values.to_numpy())
                              for x, y in zip(batch.column("sa"), batch.column("sb"))], np.int64)
            size = batch.column("na").to_numpy() + batch.column("nb").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * apart <= (100 - percent) * size))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("ga"), batch.column("gb")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.record_batch([batch.column("a"), batch.column("b")], ["a", "b"]) \
                .filter(pa.array(keep, pa.bool_()))

    sizes = owners.select("set", "n", "sketch")
    both = pairs.join(sizes.toDF("a", "na", "sa"), "a").join(sizes.toDF("b", "nb", "sb"), "b")
    pairs = materialize(both.select("a", "b", "na", "nb", "sa", "sb").mapInArrow(near, "a long, b long"), "pairs")
    ends = pairs.select(F.col("a").alias("set")).unionByName(pairs.select(F.col("b").alias("set"))).distinct()
    sets = _whole_sets(docs, materialize(owners.select("set", "id").join(ends, "set"), "wanted"), n)
    joined = pairs.join(sets.select(F.col("set").alias("b"), F.col("grams").alias("gb")), "b") \
        .join(sets.select(F.col("set").alias("a"), F.col("grams").alias("ga")), "a")
    return materialize(joined.select("a", "b", "ga", "gb").mapInArrow(compare, "a long, b long").distinct(), "links")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(id_col, n_shingles, component_id)`` for every row of ``docs``.

    Words are runs of characters other than space and tab to carriage return,
    with A-Z lower-cased. ``component_id`` is the least id reachable over links
    (similarity of at least ``percent`` / 100), the row's own id included. A
    text without words has an empty set, links with nothing and keeps its own
    id; a text shorter than a shingle is one shingle. Rows that repeat an id
    are documents of their own; rows without an id take part, and their
    component is named by the least id that is not null, if any.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = _signatures(docs, shingle_words, percent)

    shared = _shared_postings(signed)
    # A match found in a list also rules out the set's earlier, rarer shingles that are in no
    # other list: ``open`` counts the shingles that two members can still have in common.
    earlier = F.row_number().over(Window.partitionBy("set").orderBy("at")) - 1
    shared = materialize(shared.select("gram", "set", "n", (F.col("n") - F.col("at") + earlier).alias("open"),
                                       (F.col("n") - F.col("at")).alias("left")), "index")

    owners = materialize(signed.where("n > 0").groupBy("set", "n")
                         .agg(F.min("id").alias("id"), F.any_value("sketch").alias("sketch")), "sets")
    hubs = shared.groupBy("gram").agg(
        F.max(F.struct((F.col("open") / F.col("n")).alias("share"), "set", "n", "open")).alias("hub"),
        F.count("*").alias("members"))
    first = shared.join(hubs, "gram").where(F.col("set") != F.col("hub.set")) \
        .where(_may_link(percent, F.col("n"), F.col("hub.n"), F.col("open"), F.col("hub.open"))) \
        .select(F.least("set", "hub.set").alias("a"), F.greatest("set", "hub.set").alias("b")).distinct()
    first = materialize(first, "pairs")
    links = _links(first, docs, owners, shingle_words, percent)
    groups = materialize(connected_components(links), "groups")

    rest = _undecided(shared, hubs, groups, percent).join(first, ["a", "b"], "left_anti")
    links = links.unionByName(_links(rest, docs, owners, shingle_words, percent))
    groups = materialize(connected_components(links), "groups")

    # Name each component by its least document id.
    named = owners.select("set", "id").join(groups.withColumnRenamed("node", "set"), "set", "left") \
        .withColumn("component", F.coalesce("component", "set"))
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(least, "component").select("set", "component_id")
    return signed.join(named, "set", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))


def _whole_sets(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """The shingles of every set in ``wanted (set, id)``, taken again from its document's text.

    A bit table of fixed size, filled from the wanted ids' hashes, tells each
    task which texts to look at, so no text moves. A few other sets pass by
    chance, and a set may come more than once.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(SIEVE_BITS))
    filled = wanted.select(place.alias("bit")).groupBy(F.expr("bit div 64").alias("word")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toPandas()
    table = np.zeros(SIEVE_BITS // 64, np.int64)
    table[filled["word"]] = filled["bits"]
    sieve = docs.sparkSession.sparkContext.broadcast(np.unpackbits(table.view(np.uint8), bitorder="little").view(bool)
                                                     if len(filled) else np.zeros(SIEVE_BITS, bool))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch.filter(pa.array(sieve.value[batch.column("bit").to_numpy()]))
            for part in text_slices(iter([chosen]), "text"):
                sets = [s for s in shingle_sets(scan_words(part.column("text")), n) if len(s)]
                yield pa.record_batch([pa.array([_set_id(s) for s in sets], pa.int64()),
                                       pa.array([s.tobytes() for s in sets], pa.binary())],
                                      ["set", "grams"])

    found = docs.select("text", place.alias("bit")).mapInArrow(collect, "set long, grams binary")
    return materialize(found, "sets")


def _undecided(shared: DataFrame, hubs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of one index list in different components so far, at least one not in the hub's.

    All sets order their shingles alike, so two sets share nothing before the first shingle they
    have in common. A pair need only come out of that list, where both sets' shingles from there
    on (``left``) must suffice for a link. Near copies that are too far apart for one differ in
    rare shingles, which come first, and hardly ever leave enough.
    """
    # The hub has met the only other member of a list of two.
    long_lists = hubs.where("members > 2").select("gram", "members", F.col("hub.set").alias("hub_set")) \
        .join(groups.toDF("hub_set", "hub_component"), "hub_set", "left")
    labelled = shared.join(long_lists, "gram").join(groups.toDF("set", "component"), "set", "left").select(
        "gram", "set", "n", "left", "members", F.coalesce("component", "set").alias("component"),
        F.coalesce("hub_component", "hub_set").alias("hub_component"))
    labelled = materialize(labelled, "long-lists")
    outside = labelled.where("component != hub_component") \
        .select("gram", F.col("set").alias("y"), F.col("n").alias("yn"), F.col("left").alias("yleft"),
                F.col("component").alias("ycomponent"))
    blocks = labelled.join(outside.select("gram").distinct(), "gram", "left_semi") \
        .withColumn("block", F.pmod("set", F.ceil(F.col("members") / BLOCK_MEMBERS))) \
        .groupBy("gram", "block").agg(
            F.min("n").alias("least_n"), F.max("n").alias("most_n"), F.max("left").alias("most_left"),
            F.collect_list(F.struct("set", "n", "left", "component")).alias("list"))
    reachable = ((100 * F.col("most_n") >= percent * F.col("yn"))
                 & (100 * F.col("yn") >= percent * F.col("least_n"))
                 & ((100 + percent) * F.col("most_left") >= percent * (F.col("yn") + F.col("least_n"))))
    found = outside.join(blocks, "gram").where(reachable).withColumn("list", F.filter("list", lambda m: (
        (m["component"] != F.col("ycomponent"))
        & _may_link(percent, F.col("yn"), m["n"], F.col("yleft"), m["left"])))) \
        .withColumn("list", F.transform("list", lambda m: m["set"])).where(F.size("list") > 0)
    # Each task drops the pairs it has already, so a set that is in many lists is never gathered.
    pairs = found.select("y", F.explode("list").alias("x"))
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shingle count and the class of near duplicates it belongs to."""
    return similar_documents(read_table(spark, data_dir, "documents"))
