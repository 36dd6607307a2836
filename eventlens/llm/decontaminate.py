"""Benchmark items that documents contain, word for word or edited.

Every run of three words of an item seeds the search, however common it is: in an
edited copy, any of them may be the one that is left. Runs of everyday words match
in many places, so a bound that no alignment can exceed first rules out the places
that have too few of the item's words. At the others, a local alignment of words
(Smith-Waterman) measures how much of the item is there. The benchmark is searched
in blocks of bounded size against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.corpus import materialize, read_table, text_slices
from eventlens.llm.textscan import ALNUM_WORDS, Words, gram_hashes, mix, scan_words
from eventlens.session import ship_package

SEED_WORDS = 3
# Characters of benchmark text that are broadcast at once.
BLOCK_CHARS = 50_000_000
# A copy is reported from this share of the best possible alignment score on.
SIMILARITY = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
_PAIRS_AT_ONCE = 256
# Seeds, and words around them, that are looked at in one go.
_SEEDS_AT_ONCE = 1 << 20


@dataclass
class Benchmark:
    """Items as word hashes, and their seeds sorted by hash: item and place in the item."""

    words: list[np.ndarray]
    size: np.ndarray
    seed: np.ndarray
    item: np.ndarray
    place: np.ndarray
    sieve: np.ndarray
    vocabulary: np.ndarray

    @staticmethod
    def of(words: Words) -> Benchmark:
        seed, first = gram_hashes(words, SEED_WORDS)
        item = words.row[first]
        order = np.argsort(seed, kind="stable")
        sieve = np.zeros(1 << 22, dtype=bool)
        sieve[seed >> np.uint64(42)] = True
        vocabulary = np.zeros(1 << max(16, (8 * len(words.hash)).bit_length()), dtype=bool)
        vocabulary[_slot(words.row, words.hash, len(vocabulary))] = True
        return Benchmark(np.split(words.hash, words.bounds[1:-1]), words.counts, seed[order], item[order],
                         (first - words.bounds[item])[order], sieve, vocabulary)

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """Which of the corpus's word runs are seeds; a small table sorts out most of them."""
        maybe = np.flatnonzero(self.sieve[grams >> np.uint64(42)])
        at = np.minimum(np.searchsorted(self.seed, grams[maybe]), len(self.seed) - 1)
        return maybe[self.seed[at] == grams[maybe]]

    def may_hold(self, item: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Whether each item has the word; sometimes also true if it has not."""
        return self.vocabulary[_slot(item, word, len(self.vocabulary))]


def _slot(item: np.ndarray, word: np.ndarray, slots: int) -> np.ndarray:
    return mix(word + item.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(slots - 1)


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each item with its passage, and where in the passage it ends.

    All pairs advance together, one item word at a time. Gaps along the passage
    are a running maximum, so no loop runs over its words.
    """
    height, width = max(map(len, items)), max(map(len, passages))
    a, b = np.zeros((len(items), height), np.uint64), np.ones((len(items), width), np.uint64)
    inside_a, inside_b = np.zeros(a.shape, bool), np.zeros(b.shape, bool)
    for k, (x, y) in enumerate(zip(items, passages)):
        a[k, :len(x)], inside_a[k, :len(x)] = x, True
        b[k, :len(y)], inside_b[k, :len(y)] = y, True
    above = np.zeros((len(items), width + 1), np.int32)
    best, end = np.zeros(len(items), np.int32), np.zeros(len(items), np.int64)
    ramp = -GAP * np.arange(width + 1, dtype=np.int32)
    for i in range(height):
        same = (b == a[:, i:i + 1]) & inside_b & inside_a[:, i:i + 1]
        now = np.zeros_like(above)
        now[:, 1:] = np.maximum(above[:, :-1] + np.where(same, MATCH, MISMATCH), above[:, 1:] + GAP)
        now = np.maximum(np.maximum.accumulate(np.maximum(now, 0) + ramp, axis=1) - ramp, 0).astype(np.int32)
        top = now.argmax(axis=1)
        score = now[np.arange(len(items)), top]
        better = score > best
        best[better], end[better] = score[better], top[better]
        above = now
    return best, end


def _pieces(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a list so that the sizes in each piece add up to about ``limit``, or it is one entry."""
    upto, at = np.cumsum(sizes), 0
    while at < len(sizes):
        end = max(at + 1, int(np.searchsorted(upto, upto[at] - sizes[at] + limit, side="right")))
        yield slice(at, end)
        at = end


def _ramps(start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``start, start + 1, ...`` of each size in one array, and which entry each number belongs to."""
    each = np.repeat(np.arange(len(size)), size)
    return np.arange(len(each)) - (np.cumsum(size) - size - start)[each], each


def _candidates(tests: Benchmark, text: Words, similarity: float) -> Iterator[np.ndarray]:
    """``(row, item, start, end)``: the passages around seeds that may hold a copy of the item.

    A copy with a seed lies around the place where the item would start, shifted by
    no more words than a copy that is close enough can have inserted.
    """
    grams, first = gram_hashes(text, SEED_WORDS)
    hit = tests.hits(grams)
    low = np.searchsorted(tests.seed, grams[hit], side="left")
    many = np.searchsorted(tests.seed, grams[hit], side="right") - low
    row_of = text.row
    for piece in _pieces(many, _SEEDS_AT_ONCE):
        entry, each = _ramps(low[piece], many[piece])
        at = first[hit[piece]][each]
        rows, items, starts = row_of[at], tests.item[entry], at - tests.place[entry]
        order = np.lexsort((starts, items, rows))
        rows, items, starts = rows[order], items[order], starts[order]
        size = tests.size[items]
        stretch = starts // size
        new = np.ones(len(order), dtype=bool)
        new[1:] = (rows[1:] != rows[:-1]) | (items[1:] != items[:-1]) | (stretch[1:] != stretch[:-1])
        begin = np.flatnonzero(new)
        last = np.append(begin[1:], len(order)) - 1
        rows, items, size = rows[begin], items[begin], size[begin]
        room = np.ceil(MATCH * (1 - similarity) / -GAP * size).astype(np.int64)
        start = np.maximum(starts[begin] - room, text.bounds[rows])
        end = np.minimum(starts[last] + size + room, text.bounds[rows + 1])
        for some in _pieces(end - start, _SEEDS_AT_ONCE):
            enough = _bound(tests, text, items[some], start[some], end[some]) >= similarity * MATCH * size[some]
            yield np.stack([rows[some], items[some], start[some], end[some]], axis=1)[enough]


def _bound(tests: Benchmark, text: Words, items: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """What no alignment of an item with its passage can exceed.

    Each word of the passage adds a match at best if the item has it, and else costs
    a mismatch or a gap; the best stretch of the passage counts.
    """
    width = end - start
    at, each = _ramps(start, width)
    gain = np.where(tests.may_hold(items[each], text.hash[at]), MATCH, max(MISMATCH, GAP))
    # Every passage lies below all earlier ones, so that the running minimum starts anew.
    total = np.cumsum(gain) - each * (6 * MATCH * (int(width.max()) + 1))
    return np.maximum.reduceat(total - np.minimum.accumulate(total - gain), np.cumsum(width) - width)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", similarity: float = SIMILARITY) -> DataFrame:
    """``(id_col, item_col, similarity, from_word, to_word)`` for each item a document contains.

    ``similarity`` is the alignment's score over that of the whole item, at least
    the given one; the words of the document's best copy are ``from_word`` to
    ``to_word`` (exclusive). Case and punctuation do not matter. A copy must have kept
    three words in a row somewhere. Texts and
    items of fewer than three words, empty and null ones match nothing. Rows that repeat an id
    or an item are one document or item: the best copy counts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    items = benchmark.select(F.col(item_col).alias("item"), F.col("text").cast("string").alias("text")) \
        .where("text is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    id_kind, item_kind = (f.dataType.simpleString() for f in (rows.schema["id"], items.schema["item"]))
    parts = [_search(rows, items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b), similarity, id_kind, item_kind)
             for b in range(blocks)]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    best = F.max(F.struct("similarity", (-F.col("from_word")).alias("early"), "to_word"))
    return found.groupBy("id", "item").agg(best.alias("best")).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "best.similarity",
        (-F.col("best.early")).alias("from_word"), "best.to_word")


def _search(rows: DataFrame, items: DataFrame, similarity: float, id_kind: str, item_kind: str) -> DataFrame:
    spark = rows.sparkSession
    listed = items.toPandas()
    names = pa.array(listed["item"].tolist())
    words = scan_words(pa.array(listed["text"].tolist(), pa.string()), ALNUM_WORDS)
    if not len(gram_hashes(words, SEED_WORDS)[0]):
        return spark.createDataFrame([], f"id {id_kind}, item {item_kind}, similarity double, from_word long, to_word long")
    shared = spark.sparkContext.broadcast(Benchmark.of(words))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests = shared.value
        for part in text_slices(batches, "text"):
            text = scan_words(part.column("text"), ALNUM_WORDS)
            for places, at in ((p, k) for p in _candidates(tests, text, similarity) for k in range(0, len(p), _PAIRS_AT_ONCE)):
                row, own, start, end = places[at:at + _PAIRS_AT_ONCE].T
                wanted, size = [tests.words[i] for i in own], tests.size[own]
                passage = [text.hash[a:b] for a, b in zip(start, end)]
                score, upto = align(wanted, passage)
                close = np.flatnonzero(score >= similarity * MATCH * size)
                if len(close):
                    # The same alignment backwards from its end gives its start.
                    _, back = align([wanted[k][::-1] for k in close], [passage[k][:upto[k]][::-1] for k in close])
                    to = start[close] + upto[close] - text.bounds[row[close]]
                    yield pa.record_batch([
                        part.column("id").take(pa.array(row[close])), names.take(pa.array(own[close])),
                        pa.array(score[close] / (MATCH * size[close])), pa.array(to - back), pa.array(to)],
                        ["id", "item", "similarity", "from_word", "to_word"])

    return rows.mapInArrow(search, f"id {id_kind}, item {item_kind}, similarity double, from_word long, to_word long")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that each document contains."""
    return materialize(find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")),
                       "leaks")
