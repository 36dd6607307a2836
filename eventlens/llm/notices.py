"""License notices in texts: exact phrases, and longer notices with a few errors.

A notice may be misspelt, broken over lines or slightly reworded. If it occurs
with at most ``k`` errors and is cut into ``k + 1`` pieces, one piece is intact.
Plain searches for the pieces find the places worth a look; there, a regular
expression with bounded errors decides and gives the span.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.corpus import read_table, text_slices
from eventlens.llm.textscan import ALNUM_WORDS, LOWER_ASCII, scan_words, word_hash
from eventlens.session import ship_package

# Phrases of whole words that are reported wherever they stand: words, label.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

# Short notices that are searched with errors (lower case): notice, label, and the word that tells it
# from notices of other licenses. That word must stand in the text as it is.
NOTICES = (
    ("licensed under the apache license", "apache", "apache"),
    ("under the terms of the mit license", "mit", "mit"),
    ("released under the mit license", "mit", "mit"),
    ("permission is hereby granted, free of charge", "mit", "granted"),
    ("under the terms of the bsd license", "bsd", "bsd"),
    ("released under the bsd license", "bsd", "bsd"),
    ("redistribution and use in source and binary forms", "bsd", "redistribution"),
    ("under the terms of the gpl license", "gpl", "gpl"),
    ("released under the gpl license", "gpl", "gpl"),
    ("licensed under the gnu general public license", "gpl", "gnu"),
    ("gnu lesser general public license", "lgpl", "lesser"),
    ("mozilla public license", "mpl", "mozilla"),
    ("creative commons attribution", "cc-by", "attribution"),
    ("licensed under cc by-nc", "cc-by-nc", "nc"),
    ("licensed under cc by-nd", "cc-by-nd", "nd"),
    ("licensed under cc by-sa", "cc-by-sa", "sa"),
    ("all rights reserved", "reserved", "reserved"),
)
# One error for so many characters of a notice.
CHARS_PER_ERROR = 10


def allowed_errors(notice: str) -> int:
    return len(notice) // CHARS_PER_ERROR


def pieces(notice: str) -> list[tuple[int, str]]:
    """The notice cut into one piece more than it may have errors, with their offsets."""
    parts = allowed_errors(notice) + 1
    cuts = [len(notice) * i // parts for i in range(parts + 1)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])]


@lru_cache
def _pattern(notice: str) -> regex.Pattern:
    return regex.compile(f"(?b)(?:{regex.escape(notice, literal_spaces=True)}){{e<={allowed_errors(notice)}}}")


def _places(haystack: str | bytes, needle: str | bytes) -> list[int]:
    out, at = [], haystack.find(needle)
    while at >= 0:
        out.append(at)
        at = haystack.find(needle, at + 1)
    return out


@lru_cache
def _word(word: str) -> regex.Pattern:
    return regex.compile(rf"(?<![a-z0-9]){word}(?![a-z0-9])")


def find_notice(text: str, notice: str, telling: str) -> list[tuple[int, int, int]]:
    """``(start, end, errors)`` of every occurrence of ``notice`` in a lower-case text.

    The word ``telling`` must be free of errors.
    """
    slack = allowed_errors(notice)
    starts = sorted({max(0, at - offset - slack) for offset, piece in pieces(notice) for at in _places(text, piece)})
    found, done = [], 0
    for start in starts:
        start = max(start, done)
        match = _pattern(notice).search(text, start, start + len(notice) + 3 * slack)
        if match and _word(telling).search(text, *match.span()):
            found.append((match.start(), match.end(), sum(match.fuzzy_counts)))
            done = match.end()
    return found


def scan_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_words, phrases, notices)`` for every row.

    ``phrases`` lists ``(label, word)`` for each place of a phrase; words are
    runs of digits, letters and characters beyond ASCII, numbered from 0.
    ``notices`` lists ``(label, start, end, errors, size)`` in characters. A null
    text is an empty one; it has neither.
    """
    ship_package(docs.sparkSession)
    hashed = [([word_hash(w) for w in words.split()], label) for words, label in PHRASES]
    place = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
    span = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                               ("errors", pa.int32()), ("size", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            texts = part.column("text")
            words = scan_words(texts, ALNUM_WORDS)
            row = words.row
            phrases: list[list] = [[] for _ in range(part.num_rows)]
            for hashes, label in hashed:
                n = max(0, len(words.hash) - len(hashes) + 1)
                hit = np.ones(n, dtype=bool)
                for k, h in enumerate(hashes):
                    hit &= words.hash[k:k + n] == h
                for at in np.flatnonzero(hit):
                    if row[at] == row[at + len(hashes) - 1]:
                        phrases[row[at]].append({"label": label, "word": at - words.bounds[row[at]]})
            data = LOWER_ASCII[words.data].tobytes()
            notices: list[list] = [[] for _ in range(part.num_rows)]
            for notice, label, telling in NOTICES:
                at = np.array([p for _, piece in pieces(notice) for p in _places(data, piece.encode())], np.int64)
                for r in np.unique(np.searchsorted(words.offsets, at, side="right") - 1):
                    text = data[words.offsets[r]:words.offsets[r + 1]].decode()
                    notices[r] += [{"label": label, "start": a, "end": b, "errors": e, "size": len(notice)}
                                   for a, b, e in find_notice(text, notice, telling)]
            yield pa.record_batch([part.column("id"), pa.array(words.counts.astype(np.int64)),
                                   pa.array(phrases, place), pa.array(notices, span)],
                                  ["id", "n_words", "phrases", "notices"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {kind}, n_words long, phrases array<struct<label string, word long>>, notices "
                           "array<struct<label string, start long, end long, errors int, size int>>") \
        .withColumnRenamed("id", id_col)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: places of license phrases, labels of all notices found, and how exact the best one is."""
    found = scan_notices(read_table(spark, data_dir, "documents"))
    words = F.transform("phrases", lambda p: p["word"])
    exact = F.transform("phrases", lambda p: p["label"])
    both = F.concat(exact, F.transform("notices", lambda n: n["label"]))
    closeness = F.array_max(F.transform("notices", lambda n: 1 - n["errors"] / n["size"]))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(exact)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(both)), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(closeness, F.lit(0.0))).alias("score"))
