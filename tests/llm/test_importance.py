"""Importance resampling against a plain version, on rows made up for the tests."""

import hashlib
import math
import re
import zlib

import pyarrow as pa
import pytest

from eventlens.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, n_features string, place int"


def runs(text, shortest, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i:i + n]).encode() for n in range(shortest, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("shortest, longest", [(1, 1), (2, 4)])
def test_crcs_from_running_ones_equal_those_of_the_runs(shortest, longest):
    texts = ["Stone  river,garçon-light 42", None, "", "--", "x" * 70_000 + " y " + "é" * 5_000, "one two"]
    crcs, rows, words = importance.run_crcs(pa.array(texts), shortest, longest)
    found = sorted(zip(rows.tolist(), crcs.tolist()))
    assert found == sorted((i, zlib.crc32(run)) for i, t in enumerate(texts) for run in runs(t, shortest, longest))
    assert words.tolist() == [len(runs(t, 1, 1)) for t in texts]


def plain(docs, target, longest, buckets, min_words, percent):
    def count(texts):
        total = [0] * buckets
        for t in texts:
            for run in runs(t, 1, longest):
                total[zlib.crc32(run) % buckets] += 1
        return total

    s, t = count(d[1] for d in docs), count(target)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + buckets) / ((s[b] + 1) * (sum(t) + buckets)))) for b in range(buckets)]
    out = []
    for doc_id, text, *_ in docs:
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        found = runs(text, 1, longest)
        weight = sum(gain[zlib.crc32(run) % buckets] for run in found)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        out.append([doc_id, len(found), weight, weight + noise, None, len(runs(text, 1, 1)) >= min_words])
    best = sorted((r for r in out if r[5]), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for rank, row in enumerate(best[:len(best) * percent // 100]):
        row[4] = rank + 1
    return sorted(map(repr, (tuple(r[:5]) for r in out)))


@pytest.mark.parametrize("longest", [1, 3])
def test_weights_and_draw_equal_a_plain_version(spark, longest):
    docs = [(i, " ".join(f"w{i * k % 37}" for k in range(i % 30)), "x", 0) for i in range(200)]
    docs += [(500, None, None, None), (501, "", None, 1), (None, "stone river " * 20, "x", 0), (7, docs[7][1], "x", 0)]
    target = ["w3 w5 w7", None, "w5 w5"]
    found = importance.resample(spark.createDataFrame(docs, SCHEMA).repartition(5), spark.createDataFrame([(t,) for t in target], "text string"),
                                longest=longest, buckets=101, min_words=10, percent=30)
    assert sorted(repr(tuple(r)) for r in found.collect()) == plain(docs, target, longest, 101, 10, 30)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert importance.resample(none, none).count() == 0
    row = importance.resample(spark.createDataFrame([(1, "stone", "x", 0)], SCHEMA), none, min_words=1, percent=100).first()
    assert (row["n_features"], row["rank"]) == (1, 1)
