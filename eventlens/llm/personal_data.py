"""Personal data in texts: strict formats, and look-alikes judged by boosted trees.

Spans in a strict format are reported as they are. Generous generators propose
further spans that might be an address, a number to pay or to call; proposals may
overlap. What such data looks like is learned from the strict spans: each is
rewritten in its place as people also write it, without a plus sign, with other
separators or with "(at)". Gradient-boosted trees learn from format and context to tell
these examples from the proposals. A proposal is reported if the trees take it for an
example, or give it at least the probability that most rewritten spans reach which they
have not seen. The proposals hold personal data too, so they cannot calibrate the threshold.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.corpus import materialize, read_table, text_slices
from eventlens.llm.textscan import text_bytes
from eventlens.session import ship_package

STRICT = ("email", "ip", "card", "phone")
LOOSE = ("address", "number")
KINDS = STRICT + LOOSE
# All examples together weigh no more than this many spans while the trees learn, and so do all proposals.
CLASS_WEIGHT = 10_000
# Spans in a leaf of a tree, at least; weights count too.
LEAF_SPANS = 20
# At least this share of the unseen rewritten spans of a kind reaches the threshold.
RECALL = 0.9

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"\+?\(?[0-9](?:[\x20().:/-]{0,2}[0-9]){6,21}")
_ADDRESS = re.compile(r"[^\s@]{1,64}(?:@|\x20?[(\[]at[)\]]\x20?)[^\s@]{1,255}")
_CUES = re.compile(r"(?i)\b(tel|phone|call|fax|mobile|card|visa|iban|account|mail|contact|ssn|born|passport)")
FEATURES = ("size", "digits", "groups", "longest_group", "separators", "brackets", "dots", "letters", "at_sign",
            "check_digit", "small_parts", "after_letter", "before_letter", "quoted", "cue_before")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit of a number checks the others, as on payment cards."""
    doubled = str.maketrans("0123456789", "0246813579")
    return sum(map(int, digits[-1::-2] + digits[-2::-2].translate(doubled))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` in code points, by kind and start; matches of a kind do not overlap."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:  # around each @, so that a long run of letters is read once
        begin = at
        while begin > done and (text[begin - 1].isascii() and (text[begin - 1].isalnum() or text[begin - 1] in "._%+-")):
            begin -= 1
        domain = _DOMAIN.match(text, at + 1)
        if begin < at and domain:
            done = domain.end()
            found.append((0, begin, done))
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def span_features(text: str, start: int, end: int) -> list[float]:
    """What the trees know of a span: its format, its neighbours and cue words just before it."""
    span = text[start:end]
    groups = re.findall(r"[0-9]+", span)
    digits = "".join(groups)
    before, after = text[start - 1:start], text[end:end + 1]
    return [float(v) for v in (
        len(span), len(digits), len(groups), max(map(len, groups), default=0), sum(c in " -/:" for c in span),
        sum(c in "()[]" for c in span), span.count("."), sum(map(str.isalpha, span)), "@" in span,
        len(digits) > 1 and passes_luhn(digits), bool(groups) and all(len(g) <= 3 for g in groups),
        before.isalnum(), after.isalnum(), before in "\"'" and before != "",
        _CUES.search(text, max(0, start - 40), start) is not None)]


def proposals(text: str, strict: list[tuple[int, int, int]]) -> list[dict]:
    """Loose proposals that no strict span overlaps, with their features."""
    out, starts, ends = [], [], []
    for _, a, b in sorted(strict, key=lambda s: s[1]):  # joined where they overlap
        if ends and a < ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    for kind, pattern in ((4, _ADDRESS), (5, _NUMBER)):
        for m in pattern.finditer(text):
            a, b = m.span()
            last = bisect_left(starts, b) - 1
            if last < 0 or ends[last] <= a:
                out.append({"kind": kind, "start": a, "end": b, "features": span_features(text, a, b), "example": False})
    return out


def loose_form(kind: int, span: str) -> str | None:
    """A strict span as people also write it; the span itself decides how. None for kinds without such forms."""
    pick, digits = zlib.crc32(span.encode()), _digits(span)
    if STRICT[kind] == "email":
        return span.replace("@", (" (at) ", "(at)", " [at] ", "[at]")[pick % 4])
    if STRICT[kind] == "card":
        return "./"[pick % 2].join(digits[k:k + 4] for k in range(0, len(digits), 4))
    if STRICT[kind] == "phone":
        area, office, line = digits[-10:-7], digits[-7:-4], digits[-4:]
        return (span[1:], f"({area}) {office}-{line}", f"{area}-{office}-{line}", f"{area}.{office}.{line}",
                f"{area} {office} {line}")[pick % 5]
    return None


def examples(text: str, strict: list[tuple[int, int, int]]) -> list[dict]:
    """The proposals that the strict spans would be if they were written in a loose form."""
    out = []
    for kind, start, end in strict:
        loose = loose_form(kind, text[start:end])
        if loose is None:
            continue
        before = text[max(0, start - 64):start]
        around = before + loose + text[end:end + 64]
        for found in proposals(around, strict_spans(around)):
            if found["start"] < len(before) + len(loose) and len(before) < found["end"]:
                out.append(found | {"start": start, "end": end, "example": True})
    return out


def propose(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(row, id, strict, loose)``: the spans of every text, and among the loose ones examples to learn from.

    Texts without a digit, @ or opening bracket are passed over.
    """
    ship_package(docs.sparkSession)
    span = [("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]
    strict_type = pa.list_(pa.struct(span))
    loose_type = pa.list_(pa.struct([*span, ("features", pa.list_(pa.float64())), ("example", pa.bool_())]))
    telling = np.isin(np.arange(256), np.frombuffer(b"0123456789@[(", np.uint8))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            seen = np.diff(np.concatenate([[0], np.cumsum(telling[data])])[offsets])
            strict: list[list] = [[] for _ in range(part.num_rows)]
            loose: list[list] = [[] for _ in range(part.num_rows)]
            for row in np.flatnonzero(seen):
                text = data[offsets[row]:offsets[row + 1]].tobytes().decode()
                found = strict_spans(text)
                strict[row] = [{"kind": k, "start": a, "end": b} for k, a, b in found]
                loose[row] = proposals(text, found) + examples(text, found)
            yield pa.record_batch([part.column("id"), pa.array(strict, strict_type), pa.array(loose, loose_type)],
                                  ["id", "strict", "loose"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    fields = "kind int, start long, end long"
    found = rows.mapInArrow(scan, f"id {kind}, strict array<struct<{fields}>>, "
                            f"loose array<struct<{fields}, features array<double>, example boolean>>")
    return materialize(found.withColumn("row", F.monotonically_increasing_id()), "proposals")


def _likely(spans: DataFrame, recall: float) -> DataFrame | None:
    """The proposals that trees, taught by the examples, take for personal data.

    All proposals and two thirds of the examples teach the trees, the other
    examples set the thresholds.
    """
    held = F.col("example") & (F.pmod(F.xxhash64("row", "start", "end"), F.lit(3)) == 0)
    spans = spans.withColumn("held", held)
    sizes = {r["example"]: r["count"] for r in spans.where("not held").groupBy("example").count().collect()}
    if len(sizes) < 2:
        return None
    # Many proposals must not outweigh the examples, if there are enough of these. They weigh two
    # thirds, as only two thirds of the examples are here.
    weights = {k: min(1.0 if k else 2 / 3, CLASS_WEIGHT / n) for k, n in sizes.items()}
    training = spans.where("not held").select(
        array_to_vector("features").alias("features"), F.col("example").cast("double").alias("label"),
        F.when(F.col("example"), weights[True]).otherwise(weights[False]).alias("weight"))
    # Large leaves: trees must not learn by heart the few proposals that are personal data.
    leaf = LEAF_SPANS / sum(n * weights[k] for k, n in sizes.items())
    trees = GBTClassifier(maxIter=15, maxDepth=3, minInstancesPerNode=LEAF_SPANS, minWeightFractionPerNode=min(0.49, 0.99 * leaf),
                          weightCol="weight", seed=7).fit(training)
    chance = vector_to_array("probability")[1]
    judged = trees.transform(spans.where("held").withColumn("features", array_to_vector("features"))).select("kind", chance.alias("p"))
    least = judged.groupBy("kind").agg(F.expr(f"percentile_disc({1 - recall:.6f}) within group (order by p)").alias("p")).collect()
    if not least:
        return None
    enough = F.lit(False)
    for kind, p in least:
        enough |= (F.col("kind") == kind) & (chance >= min(0.5, p))
    return trees.transform(spans.where("not example").withColumn("features", array_to_vector("features"))) \
        .where(enough).select("row", "kind", "start", "end")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       recall: float = RECALL) -> DataFrame:
    """``(id_col, spans)`` for every row; ``spans`` lists ``(kind, start, end)`` by kind and start.

    ``kind`` indexes ``KINDS``; positions count code points, ends exclusive. Null
    and empty texts have no spans. Where strict spans or proposals are too few
    to learn from, only strict formats are reported.
    """
    found = propose(docs, id_col, text_col)
    loose = found.select("row", F.explode("loose").alias("span")).select("row", "span.*")
    likely = _likely(loose, recall)
    strict = F.col("strict")
    if likely is None:
        return found.select(F.col("id").alias(id_col), strict.alias("spans"))
    more = likely.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("more"))
    return found.join(more, "row", "left").select(F.col("id").alias(id_col), F.array_sort(
        F.concat(strict, F.coalesce("more", F.array().cast(found.schema["strict"].dataType)))).alias("spans"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much personal data of each strict format, all spans, and a digest of the strict ones."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    names = F.array(*[F.lit(k) for k in KINDS])

    def text(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    strict = F.filter("spans", lambda s: s["kind"] < len(STRICT))
    return found.select("doc_id", *map(count, range(len(STRICT))),
                        F.sha2(text(strict).cast("binary"), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))
