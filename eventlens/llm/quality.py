"""Quality rules for documents: fixed floors and a decision list learned from labels.

Statistics of every text come from one pass. From labelled documents, sequential
covering learns an ordered list of rules: each is a short conjunction of
thresholds, grown while it gains and pruned on rows it has not seen, and the rows
it covers leave before the next one is sought. The list becomes a Spark
conditional expression, so it can be read, edited and applied to any table that
has the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.corpus import materialize, read_table, text_slices
from eventlens.llm.textscan import KEEP_CASE, SPACED_WORDS, gram_hashes, scan_words
from eventlens.session import ship_package

# Labelled documents that rules are learned from, at most (about; drawn by hash).
LEARN_ROWS = 50_000
MIN_WORDS = 50
REPEATED_PERCENT = 50
# A learned rule must be right for this share of the held-back rows that it rejects.
PRECISION = 0.9

_NEWLINE_FREE = np.ones(256, dtype=bool)
_NEWLINE_FREE[10] = False
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_DIGITS = (np.arange(256) >= 48) & (np.arange(256) <= 57)
_MARKS = np.isin(np.arange(256), np.frombuffer(b"!?", np.uint8))

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_lines", "n_capitals", "n_digits", "n_marks")
# What rules test, each computed from the statistics.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


def _repeated(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have an equal elsewhere, and which have one before them."""
    order = np.argsort(key, kind="stable")
    same = np.zeros(len(key) + 1, dtype=bool)
    same[1:-1] = key[order][1:] == key[order][:-1]
    twice, later = np.empty(len(key), bool), np.empty(len(key), bool)
    later[order] = same[:-1]
    twice[order] = same[:-1] | same[1:]
    return twice, later


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The statistics of each text of a batch.

    Words are runs of characters other than space and tab to carriage return.
    ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``n_repeat_words`` counts words in three-word windows that occur more than once.
    """
    words = scan_words(texts, fold=KEEP_CASE)
    data = words.data

    def per_text(mask: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[at])

    in_word = SPACED_WORDS[data]
    grams, first = gram_hashes(words, 3)
    row = words.row
    twice, _ = _repeated(grams + row[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    covered = np.zeros(len(words.hash), dtype=bool)
    for k in range(3):
        covered[first[twice] + k] = True
    lines = scan_words(texts, _NEWLINE_FREE, KEEP_CASE)
    filled = np.concatenate([[0], np.cumsum(in_word)])
    filled = filled[lines.end] > filled[lines.start]
    _, later = _repeated(lines.hash + lines.row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return dict(zip(STATISTICS, (
        words.counts, per_text(in_word & ((data & 0xC0) != 0x80), words.offsets),
        per_text(_SYMBOLS[data], words.offsets), per_text(later & filled, lines.bounds),
        per_text(covered, words.bounds), per_text(filled, lines.bounds), per_text(_CAPITALS[data], words.offsets),
        per_text(_DIGITS[data], words.offsets), per_text(_MARKS[data], words.offsets)), strict=True))


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, *STATISTICS)`` for every row; a null text has no words."""
    ship_package(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = text_statistics(part.column("text"))
            yield pa.record_batch([part.column("id"), *[pa.array(found[s].astype(np.int64)) for s in STATISTICS]],
                                  ["id", *STATISTICS])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(measure, f"id {kind}, " + ", ".join(f"{s} long" for s in STATISTICS)) \
        .withColumnRenamed("id", id_col)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.feature] >= self.threshold if self.above else values[self.feature] < self.threshold

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.threshold if self.above else value < self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(values.values()))), dtype=bool)
    for condition in rule:
        out &= condition.holds(values)
    return out


def _grow(values: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition of greatest information gain until only bad rows are covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), dtype=bool)
    while len(rule) < 4 and (~bad[inside]).any():
        share = np.log2(bad[inside].mean())
        best = (0.0, None)
        for feature, column in values.items():
            own = column[inside]
            for threshold in np.unique(np.quantile(own, np.linspace(0, 1, 65), method="nearest")):
                for above in (True, False):
                    chosen = own >= threshold if above else own < threshold
                    hits, size = bad[inside][chosen].sum(), chosen.sum()
                    gain = hits * (np.log2(hits / size) - share) if hits else 0.0
                    if gain > best[0] + 1e-9:
                        best = (gain, Condition(feature, above, float(threshold)))
        if best[1] is None:
            break
        rule += (best[1],)
        inside &= best[1].holds(values)
    return rule


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, precision: float = PRECISION) -> list[Rule]:
    """An ordered list of rules that reject bad rows.

    Every third row is held back to prune a rule (its last conditions go if that
    makes it better there) and to judge it; the list ends with the first rule
    that is not precise enough or covers too few rows.
    """
    rules: list[Rule] = []
    held = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), dtype=bool)
    while (bad & left & ~held).sum() >= 3:
        rule = _grow({f: v[left & ~held] for f, v in values.items()}, bad[left & ~held])
        judge = {f: v[left & held] for f, v in values.items()}

        def worth(candidate: Rule) -> tuple[float, int]:
            covered = _covers(candidate, judge)
            hits = int(bad[left & held][covered].sum())
            return (2 * hits - covered.sum()) / max(covered.sum(), 1), hits

        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=())
        if not rule or worth(rule)[1] < 2 or (worth(rule)[0] + 1) / 2 < precision:
            break
        rules.append(rule)
        left &= ~_covers(rule, values)
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The decision list as a conditional expression over the statistics: false where a rule rejects."""
    chain = None
    for rule in rules:
        condition = F.lit(True)
        for part in rule:
            condition = condition & part.column()
        chain = F.when(condition, F.lit(False)) if chain is None else chain.when(condition, F.lit(False))
    return F.lit(True) if chain is None else chain.otherwise(F.lit(True))


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", learn_rows: int = LEARN_ROWS) -> DataFrame:
    """``(id_col, *STATISTICS, base_failed, kept)`` for every row of ``docs``.

    ``labels`` holds 1 for good and 0 for bad documents; null labels and labels
    of unknown documents teach nothing, and of contradicting ones the bad one
    counts. Without labels only the fixed floors decide. Rules are learned from
    about ``learn_rows`` labelled documents and applied to all.
    """
    stats = materialize(with_statistics(docs, id_col, text_col), "statistics")
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()) \
        .groupBy(id_col).agg(F.min(label_col).alias("label"))
    share = min(1.0, learn_rows / max(1, labels.count()))
    known = known.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < int(share * (1 << 20)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    sample = stats.where(~failed).join(known, id_col).orderBy(F.xxhash64(id_col), *STATISTICS) \
        .select("label", *[F.expr(e).cast("double").alias(f) for f, e in FEATURES.items()]).toPandas()
    rules = learn_rules({f: sample[f].to_numpy() for f in FEATURES}, sample["label"].to_numpy() == 0) \
        if len(sample) else []
    return stats.withColumn("base_failed", failed).withColumn("kept", ~failed & verdict(rules))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's statistics and whether the quality rules keep it."""
    judged = judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", *STATISTICS[:5], "base_failed", "kept")
