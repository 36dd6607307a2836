"""Secrets, notices and personal data as the jobs return them, against plain patterns on texts made up for the tests."""

import hashlib
import random
import re
import time

import pytest

from eventlens.llm import notices, personal_data, secret_scan

LOWER = re.compile("[A-Z]")
PIECES = ["password: ", "Token=", "'", '"', "api_key = ", "AKIA", "ABCDEFGHIJKLMNOPQRST", "deadbeef0123", "0123456789abcdef", " ", " ", "\n",
          "é", "a.b%c", "@", "mail.example.com", "10.0.0.1", "300.1.2.3", "4111 1111 1111 1111", "+1 (555) 010-9999", "secret", ":", "12-", "cc by",
          "CC-BY", "General  public License", "all rights reserved", ".", "x"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(12)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randrange(60))) for _ in range(300)]
    rows = list(enumerate(texts + ["", "\n", "key " * 30_000])) + [(900, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(f"{folder}/documents.parquet")
    return folder, {i: t or "" for i, t in rows}


def digest(spans) -> str:
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def test_certain_secrets(spark, corpus):
    folder, texts = corpus
    found = {r.doc_id: r for r in secret_scan.secret_spans(spark, folder).collect()}
    assign = re.compile(r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
    for i, text in texts.items():
        spans = [(0, "assign", *m.span()) for m in assign.finditer(text) if len(m[1]) >= 6]
        spans += [(1, "access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(2, "hex", *m.span()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
        spans.sort(key=lambda s: (s[2], s[0]))
        counts = tuple(sum(s[1] == k for s in spans) for k in ("assign", "access", "hex"))
        assert (found[i].n_assign, found[i].n_access, found[i].n_hex) == counts
        assert found[i].base_sha256 == digest(s[1:] for s in spans)


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_strict_personal_data(spark, corpus):
    folder, texts = corpus
    found = {r.doc_id: r for r in personal_data.personal_data_spans(spark, folder).collect()}
    for i, text in texts.items():
        def size(m):
            return len(re.sub("[^0-9]", "", m[0]))

        spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                  if all(int(p) <= 255 for p in m[0].split("."))]
        spans += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
                  if 13 <= size(m) <= 19 and luhn(re.sub("[^0-9]", "", m[0]))]
        spans += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= size(m) <= 15]
        assert found[i].base_sha256 == digest(spans)
        assert found[i].n_ip == sum(s[0] == "ip" for s in spans)


def test_phrases_of_notices(spark, corpus):
    folder, texts = corpus
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    found = {r.doc_id: r for r in notices.license_notices(spark, folder).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", LOWER.sub(lambda m: m[0].lower(), text))
        places = [(k, label) for k in range(len(words)) for p, label in phrases.items() if words[k:k + len(p.split())] == p.split()]
        row = found[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places})) and {*row.base_labels.split(",")} <= {*row.labels.split(","), ""}


@pytest.mark.parametrize("text, labels", [
    ("released under the bsd license", {"bsd"}), ("Released under the GPL license", {"gpl"}), ("under the terms of the gpl license", {"gpl"}),
    ("released under the epl license", set()), ("relaesed under the mit licence", {"mit"}), ("undr the terms of the MIT license", {"mit"}),
    ("licensed under cc by-sa", {"cc-by-sa"}), ("licensed under cc by-nd", {"cc-by-nd"}), ("licenced under cc by-nc", {"cc-by-nc"}),
    ("released under the summit license", set()), ("eclipse public license", set())])
def test_notices_name_the_right_license(text, labels):
    assert {label for notice, label, telling in notices.NOTICES if notices.find_notice(text.lower(), notice, telling)} == labels


def test_many_finds_in_one_text_take_linear_time():
    def seconds(lines):
        text = "10.0.0.1 call +1 555 010 9999 or 555-010-1234 a@b.example.com\n" * lines
        start = time.perf_counter()
        assert len(personal_data.proposals(text, personal_data.strict_spans(text))) == lines
        return time.perf_counter() - start

    seconds(100)
    assert seconds(16_000) < 8 * seconds(4_000) + 0.5
