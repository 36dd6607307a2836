"""Choosing the documents that read most like a target collection (importance resampling).

A text's features are its runs of consecutive words, hashed into buckets by the
CRC-32 of their bytes. A bucket weighs more the more often the target texts use
it compared with the corpus; a document's weight is the sum over its features.
Adding Gumbel noise to the weights and taking the highest scores draws documents
without replacement in proportion to their weights.

The CRC-32 of every run comes from one scan of the text with single spaces
between words. CRCs are linear: the CRC of ``a + b`` is that of ``b`` xor that of
``a`` moved on by the length of ``b``. So the running CRCs before and after each
word are enough, and a run's CRC is what is left of the later one when the earlier
one, moved on by the run's length, cancels out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.corpus import materialize, read_table, text_slices
from eventlens.llm.textscan import ALNUM_WORDS, LOWER_ASCII

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
# A length is moved in steps of powers of 64 bytes; each step has its own lookup tables.
_DIGIT_BITS = 6
# Lower-cased word bytes as they are, all others as spaces.
_SPACED = np.where(ALNUM_WORDS[LOWER_ASCII], LOWER_ASCII, 32).astype(np.uint8).tobytes()


def _lookup(tables: np.ndarray, x: np.ndarray, row=()) -> np.ndarray:
    """Apply linear maps of 32-bit values, given as one table per byte of the value."""
    out = tables[(*row, 0, x & 255)]
    for k in (1, 2, 3):
        out = out ^ tables[(*row, k, (x >> np.uint32(8 * k)) & 255)]
    return out


@cache
def _zero_bytes(place: int) -> np.ndarray:
    """Tables that move a CRC on by ``0 .. 63`` times ``64 ** place`` bytes, shape (64, 4, 256)."""
    byte_values = np.arange(256, dtype=np.uint32)
    identity = np.stack([byte_values << np.uint32(8 * k) for k in range(4)])
    if place:
        last = _zero_bytes(place - 1)
        step = _lookup(last[1], _lookup(last[63], identity))
    else:
        # One zero byte moves a CRC like crc32 does, without its inversions.
        low = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], np.uint32)
        step = np.concatenate([low[None], identity[:3]])
    tables = [identity]
    for _ in range(63):
        tables.append(_lookup(step, tables[-1]))
    return np.stack(tables)


def moved_on(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What CRCs contribute to the CRC of a text that goes on for ``lengths`` bytes."""
    place, lengths = 0, np.asarray(lengths, np.int64)
    while lengths.any():
        crcs = _lookup(_zero_bytes(place), crcs, (lengths & 63,))
        lengths = lengths >> _DIGIT_BITS
        place += 1
    return crcs


def run_crcs(texts: pa.Array, shortest: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The CRC-32 of every run of ``shortest`` to ``longest`` words, the row of each, and each row's words."""
    words, counts = [], np.zeros(len(texts), np.int64)
    for row, text in enumerate(texts.cast(pa.large_binary())):
        found = (text.as_py() or b"").translate(_SPACED).split()
        counts[row] = len(found)
        words += found
    if not words:
        return np.empty(0, np.uint32), np.empty(0, np.int64), counts
    running = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0),
                          np.uint32, len(words) + 1)
    after = running[1:]
    before = moved_on(running[:-1], np.ones(len(words), np.int64)) ^ np.uint32(crc32(b" "))
    size = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(size + 1)
    row, last = np.repeat(np.arange(len(texts)), counts), np.repeat(np.cumsum(counts), counts)
    crcs, rows = [], []
    for n in range(shortest, longest + 1):
        first = np.flatnonzero(np.arange(len(words)) + n <= last)
        length = end[first + n - 1] - end[first] + size[first]
        crcs.append(after[first + n - 1] ^ moved_on(before[first], length))
        rows.append(row[first])
    return np.concatenate(crcs), np.concatenate(rows), counts


def bucket_counts(texts: DataFrame, text_col: str, shortest: int, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Every task sends at most one row per bucket, however many texts it reads.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in text_slices(batches, "text"):
            crcs, _, _ = run_crcs(part.column("text"), shortest, longest)
            total += np.bincount(crcs % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select(F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    total = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, one added to each."""
    size, corpus_size, target_size = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((int(t) + 1) * (corpus_size + size) / ((int(s) + 1) * (target_size + size))))
                     for s, t in zip(corpus, target)], np.int64)


def resample(docs: DataFrame, target: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
             target_col: str = "text", shortest: int = 1, longest: int = 1, buckets: int = BUCKETS,
             min_words: int = MIN_WORDS, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Weigh all documents and draw ``percent`` of those with ``min_words`` words or more.

    Returns ``(id_col, n_features, weight, score, rank)`` for every row; ``rank``
    counts the drawn ones from 1 by falling score, then rising id, and is null for
    the others. A null text has no words; a null id draws the noise of an empty one
    and comes first among equal scores. Repeated rows are rows like any other. An empty
    ``target`` or ``docs`` is one without features. The bucket table has ``buckets``
    entries, whatever the size of the corpus.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, shortest, longest, buckets),
                         bucket_counts(target, target_col, shortest, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            crcs, row, words = run_crcs(part.column("text"), shortest, longest)
            weight = np.zeros(part.num_rows, np.int64)
            np.add.at(weight, row, gains[crcs % np.uint32(buckets)])
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.bincount(row, minlength=part.num_rows)), pa.array(weight),
                 pa.array(words >= min_words)], ["id", "n_features", "weight", "eligible"])

    id_type = docs.schema[id_col].dataType.simpleString()
    weighed = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(weigh, f"id {id_type}, n_features long, weight long, eligible boolean")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = materialize(weighed.withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "importance")
    return _ranked(scored, percent).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def _ranked(scored: DataFrame, percent: int) -> DataFrame:
    """Number the best eligible rows: sorted over all tasks, with one count per task to join the numbers up."""
    in_order = materialize(scored.orderBy(F.desc("eligible"), F.desc("score"), F.asc("id"))
                           .withColumn("place", F.monotonically_increasing_id()), "importance-order")
    task, in_task = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    numbered = in_order.withColumn("task", task)
    counts = numbered.groupBy("task").agg(F.count_if("eligible").alias("n"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
                            F.sum("n").over(Window.partitionBy()).alias("total"))
    number = F.col("offset") + in_task + 1
    drawn = F.col("eligible") & (number <= F.floor(F.col("total") * percent / 100))
    return numbered.join(F.broadcast(offsets), "task").withColumn("rank", F.when(drawn, number))


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents weighed by their likeness to the benchmark texts, with the tenth that is drawn."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
