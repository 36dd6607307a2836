"""Scores of texts under a backoff language model learned from the corpus.

The model is a weighted automaton over words. A state stands for the words just
read: every run of up to ``ORDER - 1`` words that the corpus repeats has one, and the
root stands for any other. An arc for a repeated longer run carries its smoothed
probability. Where a state has no arc for the next word, its failure arc hands over, at a
cost, to the state of the run without its first word; the root has an arc for every word.
A text is read once from left to right, and the state is carried from word to word.

Neither words nor runs are few enough to broadcast, so their counts come to the texts
instead. Texts are cut into chunks. Every chunk asks for the totals of its own words, then
of its pairs, then of longer runs, in segments by hash range, and gets them back as
arrays. A run can only repeat if both runs within it do that are one word shorter, so all
others are dropped before they are asked for. A run appears once per chunk at most, which
leaves no hot keys, and a message holds at least one run, so there are never more messages
than runs. The states' failure costs are added up in the same way, once their arcs are known.
From all this a chunk builds the part of the automaton that its own texts can reach.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.corpus import materialize, read_table, text_slices
from eventlens.llm.textscan import mix, scan_words
from eventlens.session import ship_package

# Text bytes per chunk.
CHUNK_BYTES = 6 << 20
# Words or runs that one task adds up at once.
SEGMENT_KEYS = 2_000_000
# Words in the longest runs that have an arc.
ORDER = 3
# A run seen less often has no state and no arc.
LEAST_COUNT = 2
DISCOUNT = 0.75
# Longer texts are read in pieces of so many words, side by side.
PIECE_WORDS = 250
# A run's hash has so many bits more than it takes to number all words.
SPARE_BITS = 24
# The hash that stands for the end of a text; no word has it.
END = np.uint64(0)


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed numbers, all first bytes before all second ones."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: pa.BinaryScalar, kind: type, n: int) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data.as_buffer(), decompressed_size=n * width, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).reshape(n)


def _pack_sorted(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_sorted(data: pa.BinaryScalar, n: int) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64, n), dtype=np.uint64)


@dataclass
class Runs:
    """Runs of one length: ``keys[which[i]]`` is the hash of the one that ends at word ``at[i]``.

    ``total`` has how often all training texts have each, once that is known.
    """

    at: np.ndarray
    keys: np.ndarray
    which: np.ndarray
    total: np.ndarray | None = None

    def repeated(self, n_words: int) -> np.ndarray:
        """The repeated run that ends at each word, or -1."""
        own = np.full(n_words, -1, np.int64)
        use = self.total[self.which] >= LEAST_COUNT
        own[self.at[use]] = self.which[use]
        return own


class Chunk:
    """Some texts as word numbers, with their runs of each length as far as totals are known."""

    def __init__(self, batch: pa.RecordBatch, row: int, n_answers: int, n_words: int):
        sizes, held_out, numbers, vocabulary, n_vocabulary = (
            batch.column(c)[row] for c in ("sizes", "held_out", "numbers", "vocabulary", "n_vocabulary"))
        self.size = np.frombuffer(sizes.as_buffer(), np.int64)
        self.begin = np.cumsum(self.size) - self.size
        self.word = _unpack(numbers, np.int32, int(self.size.sum())).astype(np.int64)
        self.training = ~np.repeat(np.array(held_out.as_py(), bool), self.size)
        # Clears the bits that a run's hash can do without, but for the last one, which tells runs from words.
        self.mask = ~np.uint64((1 << max(1, 64 - SPARE_BITS - n_words.bit_length())) - 2)
        keys = _unpack_sorted(vocabulary, n_vocabulary.as_py())
        self.runs = [Runs(np.arange(len(self.word)), keys, self.word)]
        self.ends: list[np.ndarray] = []
        self.taken: list[np.ndarray] = []
        for k in range(n_answers):
            self._learn(k, _answer(batch, row, k))

    def _asked(self, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What question ``k`` is about: runs of ``k + 1`` words, then states of ``k - 1`` words, whose arcs are known.

        Gives the hashes, their order, and which runs of ``k - 1`` words are states.
        """
        runs = self.runs[k].keys if k < ORDER else np.empty(0, np.uint64)
        if k < 2:
            return runs, np.arange(len(runs)), np.empty(0, bool)
        state = self.runs[k - 2].total >= LEAST_COUNT
        keys = np.concatenate([runs, self.runs[k - 2].keys[state] & self.mask])
        return keys, np.argsort(keys, kind="stable"), state

    def _learn(self, k: int, answer: np.ndarray) -> None:
        keys, order, state = self._asked(k)
        total = np.empty(len(keys))
        total[order] = answer
        n_runs = len(keys) - int(state.sum())
        if k < ORDER:
            self.runs[k].total = total[:n_runs]
            self.ends.append(self.runs[k].repeated(len(self.word)))
        if k + 1 < ORDER:
            self.runs.append(self._longer())
        if k >= 2:
            taken = np.zeros(len(state))
            taken[state] = total[n_runs:]
            self.taken.append(taken)

    def question(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The sorted hashes of question ``k``, and what the training texts here add to each.

        That is how often they have a run, and for a state the discounted counts of its arcs.
        """
        keys, order, state = self._asked(k)
        values = []
        if k < ORDER:
            runs = self.runs[k]
            values.append(np.bincount(runs.which[self.training[runs.at]], minlength=len(runs.keys)))
        if k >= 2:
            # An arc's discounted count is spread evenly over the places where training texts have it.
            end = np.flatnonzero((self.ends[k - 1] >= 0) & self.training)
            share = np.bincount(self.ends[k - 2][end - 1], minlength=len(state),
                                weights=1 - DISCOUNT / self.runs[k - 1].total[self.ends[k - 1][end]])
            values.append(share[state])
        return keys[order], np.concatenate(values).astype(float)[order]

    def _longer(self) -> Runs:
        """The runs that are one word longer and may repeat, as both runs within them do."""
        last, end = self.runs[-1], self.ends[-1]
        both = (end[1:] >= 0) & (end[:-1] >= 0)
        both[self.begin[1:] - 1] = False
        at = np.flatnonzero(both) + 1
        run = mix(last.keys[end[at - 1]] * np.uint64(0x9E3779B97F4A7C15) + self.runs[0].keys[self.word[at]]) | np.uint64(1)
        keys, which = np.unique(run & self.mask, return_inverse=True)
        return Runs(at, keys, which)


class Automaton:
    """The states and arcs that the texts of a chunk can reach.

    State 0 is the root. ``fail`` and ``cost`` are each state's failure arc; the arc for a word
    is found by ``state * n_words + word`` in the sorted ``arcs``. Probabilities are log10.
    """

    def __init__(self, chunk: Chunk, everything: int):
        self.n_words = len(chunk.runs[0].keys)
        sizes = [len(r.keys) for r in chunk.runs[:-1]]
        first = 1 + np.cumsum([0, *sizes])
        self.fail, left = np.zeros(first[-1], np.int64), np.ones(first[-1])
        for n, taken in enumerate(chunk.taken):
            left[first[n]:first[n + 1]] -= taken / np.maximum(chunk.runs[n].total, 1)
        self.cost = np.log10(left)
        # A word's own state, or the root where the word does not repeat.
        words = chunk.runs[0]
        target = np.where(words.total >= LEAST_COUNT, 1 + np.arange(self.n_words), 0)
        arcs, chances, targets = [np.arange(self.n_words)], [(words.total + 1) / everything], [target]
        shorter = chances[0]
        for n in range(1, ORDER):
            runs, end = chunk.runs[n], chunk.ends[n]
            place = np.full(len(runs.keys), -1, np.int64)
            place[end[end >= 0]] = np.flatnonzero(end >= 0)
            own = np.flatnonzero(place >= 0)
            at = place[own]
            before, suffix = chunk.ends[n - 1][at - 1], chunk.ends[n - 1][at]
            source = first[n - 1] + before
            chance = np.zeros(len(runs.keys))
            chance[own] = (runs.total[own] - DISCOUNT) / chunk.runs[n - 1].total[before] + left[source] * shorter[suffix]
            if n + 1 < ORDER:
                self.fail[first[n] + own] = first[n - 1] + suffix
            arcs.append(source * self.n_words + chunk.word[at])
            chances.append(chance[own])
            targets.append(first[n] + own if n + 1 < ORDER else first[n - 1] + suffix)
            shorter = chance
        arcs = np.concatenate(arcs)
        order = np.argsort(arcs)
        self.arcs, self.target = arcs[order], np.concatenate(targets)[order]
        self.chance = np.log10(np.concatenate(chances)[order])

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states after each state has read its word, and the log10 probabilities of the words."""
        after, score = np.zeros(len(state), np.int64), np.zeros(len(state))
        todo = np.arange(len(state))
        while len(todo):
            # The root comes first and has an arc for each word.
            wanted, arc, inner = state * self.n_words + word, word.copy(), np.flatnonzero(state)
            arc[inner] = np.minimum(np.searchsorted(self.arcs, wanted[inner]), len(self.arcs) - 1)
            found = self.arcs[arc] == wanted
            after[todo[found]] = self.target[arc[found]]
            score[todo[found]] += self.chance[arc[found]]
            todo, state, word = todo[~found], state[~found], word[~found]
            score[todo] += self.cost[state]
            state = self.fail[state]
        return after, score

    def read(self, word: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The log10 probability of every word, all texts being read side by side.

        A state depends on the last ``ORDER - 1`` words alone. So a later piece of a long text
        starts that much earlier at the root, and is in the right state at its first own word.
        """
        pieces = -(-size // PIECE_WORDS)
        number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        warm = np.where(number > 0, ORDER - 1, 0)
        start = np.repeat(begin, pieces) + number * PIECE_WORDS - warm
        length = np.minimum(np.repeat(size, pieces) - number * PIECE_WORDS, PIECE_WORDS) + warm
        order = np.argsort(-length, kind="stable")
        start, length, warm = start[order], length[order], warm[order]
        score, state = np.zeros(len(word)), np.zeros(len(start), np.int64)
        for t in range(length[0]):
            n = np.searchsorted(-length, -t)
            at = start[:n] + t
            state, gained = self.step(state[:n], word[at])
            own = warm[:n] <= t
            score[at[own]] = gained[own]
        return score


def _chunks(docs: DataFrame) -> DataFrame:
    """Texts as word numbers into their chunk's sorted vocabulary."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", CHUNK_BYTES):
            hashes, counts = [], []
            for piece in text_slices(iter([part]), "text"):
                words = scan_words(piece.column("text"))
                # every text ends with the end word
                even = np.maximum(words.hash & ~np.uint64(1), np.uint64(2))
                hashes.append(np.insert(even, words.bounds[1:], END))
                counts.append(words.counts + 1)
            size = np.concatenate(counts)
            vocabulary, number = np.unique(np.concatenate(hashes), return_inverse=True)
            held_out = np.array(part.column("held_out").to_pylist(), bool)
            yield pa.record_batch([
                pa.array([part.column("id").to_pylist()], pa.list_(part.schema.field("id").type)),
                pa.array([held_out.tolist()], pa.list_(pa.bool_())),
                *[pa.array([a], pa.binary()) for a in (
                    size.astype(np.int64).tobytes(), _pack(number.astype(np.int32)), _pack_sorted(vocabulary))],
                *[pa.array([int(n)], pa.int64()) for n in (len(vocabulary), len(number), size[~held_out].sum())]],
                ["ids", "held_out", "sizes", "numbers", "vocabulary", "n_vocabulary", "n_words", "n_training"])

    kind = docs.schema["id"].dataType.simpleString()
    chunks = docs.mapInArrow(cut, f"ids array<{kind}>, held_out array<boolean>, sizes binary, numbers binary, "
                             "vocabulary binary, n_vocabulary long, n_words long, n_training long")
    return materialize(chunks.withColumn("chunk", F.monotonically_increasing_id()), "chunks")


def _exchange(chunks: DataFrame, question: Callable[[pa.RecordBatch, int], tuple[np.ndarray, np.ndarray]],
              n_keys: int, name: str) -> DataFrame:
    """Each chunk's keys' totals over all chunks, by segment of the hash range.

    ``question`` gives a chunk's sorted keys and what it adds to each; all chunks have at most
    ``n_keys``. Rows without a chunk hold the number of keys in a segment whose total is above 0.
    """
    width = (1 << 64) // (1 + n_keys // SEGMENT_KEYS) + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, values = question(batch, row)
                segment = keys // np.uint64(width) if width < 1 << 64 else np.zeros(len(keys), np.uint64)
                segments, cuts = np.unique(segment, return_index=True)
                spans = list(zip(cuts, [*cuts[1:], len(keys)]))
                yield pa.record_batch([
                    pa.array(segments.astype(np.int64)), pa.array([batch.column("chunk")[row].as_py()] * len(spans), pa.int64()),
                    pa.array([b - a for a, b in spans], pa.int64()),
                    pa.array([_pack_sorted(keys[a:b]) for a, b in spans], pa.binary()),
                    pa.array([_pack(values[a:b]) for a, b in spans], pa.binary())],
                    ["segment", "chunk", "size", "keys", "values"])

    def add_up(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")  # the same order of addition in every run
        size = table.column("size").to_pylist()
        keys = np.concatenate([_unpack_sorted(k, n) for k, n in zip(table.column("keys"), size)])
        values = np.concatenate([_unpack(v, np.float64, n) for v, n in zip(table.column("values"), size)])
        every, which = np.unique(keys, return_inverse=True)
        total = np.bincount(which, weights=values, minlength=len(every))
        answers = np.split(total[which], np.cumsum(size)[:-1])
        return pa.table({
            "segment": [table.column("segment")[0].as_py()] * (len(size) + 1),
            "chunk": pa.array([*table.column("chunk").to_pylist(), None], pa.int64()),
            "size": pa.array([*size, int((total > 0).sum())], pa.int64()),
            "totals": pa.array([*map(_pack, answers), None], pa.binary())})

    asked = chunks.mapInArrow(ask, "segment long, chunk long, size long, keys binary, values binary")
    return materialize(asked.groupBy("segment").applyInArrow(
        add_up, "segment long, chunk long, size long, totals binary"), name, drop_shuffles=True)


def _with_answers(chunks: DataFrame, answers: list[DataFrame]) -> DataFrame:
    """Chunks with the totals that the exchanges gave them, in the order of their keys.

    Every text has an end, so each chunk has an answer to the first question at least.
    """
    if not answers:
        return chunks
    for k, answer in enumerate(answers):
        answer = answer.where("chunk is not null").select("chunk", F.struct(F.lit(k).alias("k"), "segment", "size", "totals").alias("answer"))
        every = answer if k == 0 else every.unionByName(answer)
    return chunks.join(every.groupBy("chunk").agg(F.sort_array(F.collect_list("answer")).alias("answers")), "chunk")


def _answer(batch: pa.RecordBatch, row: int, k: int) -> np.ndarray:
    return np.concatenate([np.empty(0), *(_unpack(a["totals"], np.float64, a["size"].as_py())
                                          for a in batch.column("answers")[row] if a["k"].as_py() == k)])


def score_texts(docs: DataFrame, held_out: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for every row.

    Learns from the rows for which the SQL condition ``held_out`` is not true
    and scores all. A text's tokens are its words (runs of characters other than
    space and tab to carriage return, A-Z lower-cased) and an end; a null text has the end alone.
    ``base_score`` adds up log10 probabilities of single words with one added to
    each count, ``score`` those of the automaton. Without training rows every
    word is unknown and both are 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"),
                       F.col(text_col).cast("string").alias("text"))
    chunks = _chunks(rows)
    n_vocabulary, n_words, train_tokens = (n or 0 for n in chunks.agg(
        F.sum("n_vocabulary"), F.sum("n_words"), F.sum("n_training")).first())
    texts = chunks.select("chunk", "held_out", "sizes", "numbers", "vocabulary", "n_vocabulary")

    answers: list[DataFrame] = []
    for k in range(ORDER + 1):
        def question(batch: pa.RecordBatch, row: int, k: int = k) -> tuple[np.ndarray, np.ndarray]:
            return Chunk(batch, row, k, n_words).question(k)

        n_keys = (n_words if k else 0) + (n_vocabulary if k in (0, 2) else 0)
        answers.append(_exchange(_with_answers(texts, answers), question, n_keys, f"answers-{k}"))
    vocabulary = answers[0].where("chunk is null").agg(F.sum("size")).first()[0] or 0
    everything = train_tokens + vocabulary + 1

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = Chunk(batch, row, ORDER + 1, n_words)
                first, count = chunk.begin, chunk.runs[0].total[chunk.word]
                score = Automaton(chunk, everything).read(chunk.word, first, chunk.size)
                yield pa.record_batch([
                    batch.column("ids")[row].values, batch.column("held_out")[row].values, pa.array(chunk.size),
                    pa.array(np.add.reduceat((count > 0).astype(np.int64), first)),
                    pa.array(np.full(len(first), train_tokens)),
                    pa.array(np.add.reduceat(np.log10(count + 1) - np.log10(everything), first)),
                    pa.array(np.add.reduceat(score, first))],
                    ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return _with_answers(chunks.drop("n_words", "n_training"), answers) \
        .mapInArrow(traverse, f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                    "base_score double, score double").withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document; one in seven documents is held out from learning."""
    return score_texts(read_table(spark, data_dir, "documents"), "crc32(cast(doc_id as string)) % 7 = 2")
