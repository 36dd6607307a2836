"""Token ids of whole texts in length-delimited binary record files.

A record file is a sequence of frames, one per document:

    length     8 bytes   of the payload
    check      4 bytes   masked CRC-32 of the length
    payload              document id (8 bytes, signed; the least value stands for null), then 2 bytes per token id
    check      4 bytes   masked CRC-32 of the payload
    line feed  1 byte

All numbers are little-endian. Checksums are rotated and shifted by a constant,
so that a checksum stored within data covered by another cannot cancel out.
Spark's text writer puts the frames on disk: any store that Spark reaches will
do, and the files of lost or repeated tasks never become visible. An index kept
beside the files tells where each record starts, for reads in any order.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.corpus import read_table, text_slices
from eventlens.llm.textscan import KEEP_CASE, scan_words
from eventlens.session import scratch_path, ship_package

END_OF_DOCUMENT = 2
# A record file ends with the record that brings it to this size: a task reads it as one piece.
FILE_BYTES = 256 << 20
# Words whose ids a task remembers (about 200 bytes each).
REMEMBERED_WORDS = 600_000
NULL_ID = -(1 << 63)
_HEAD = struct.Struct("<QI")
_CHECK = struct.Struct("<I")


def masked(crc: int) -> int:
    """Rotate a checksum right by 15 bits and add a constant."""
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, _CHECK.pack(masked(zlib.crc32(length))), payload,
                     _CHECK.pack(masked(zlib.crc32(payload))), b"\n"))


def read_frame(data: memoryview, at: int) -> tuple[memoryview, int]:
    """The payload of the frame at ``at`` and where the next one starts; damage is an error."""
    length, check = _HEAD.unpack_from(data, at)
    start = at + _HEAD.size
    if check != masked(zlib.crc32(data[at:at + 8])):
        raise ValueError(f"damaged record length at byte {at}")
    payload = data[start:start + length]
    if len(payload) < length or _CHECK.unpack_from(data, start + length)[0] != masked(zlib.crc32(payload)):
        raise ValueError(f"damaged record at byte {at}")
    return payload, start + length + _CHECK.size + 1


_PUNCTUATION = r"""!"#$%&()*+,-./:;<=>?@[\]^_`{|}~"""  # ASCII, without the apostrophe
_LATIN_WORD = re.compile(r"[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+")


class WordTokenizer(dict):
    """Token ids (as bytes) of pieces of text between white space, learnt as they come up.

    The tokenizer never joins characters across white space, so a text's ids are
    those of its pieces in order. Likewise a word of Latin letters and the
    punctuation after it are encoded apart, and such a word goes straight to the
    tokenizer's model: for it, normalizing means lower case, and its one
    pre-token is its UTF-8 bytes in the model's byte alphabet.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("token ids of two bytes hold at most 65,536 tokens")
        # Each byte's letter in the byte alphabet, as the pre-tokenizer writes it.
        latin = [chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha()]
        written = {b: letter for c in latin for b, letter in zip(
            c.encode(), "".join(t for t, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(c)))}
        self.alphabet = str.maketrans({chr(b): letter for b, letter in written.items()})

    def _word(self, word: str) -> bytes:
        word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.alphabet)
        return array("H", [t.id for t in self.model.tokenize(word)]).tobytes()

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(_PUNCTUATION)
        if not _LATIN_WORD.fullmatch(word):
            ids = array("H", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        elif len(word) < len(piece):
            known = word in self
            ids = self[word] + self[piece[len(word):]]
            if not known:  # rare words are remembered without their punctuation only
                return ids
        else:
            ids = self._word(piece)
        if len(piece) <= 32:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The token ids of each text. Every different piece of the batch is looked up once."""
        words = scan_words(texts, fold=KEEP_CASE)
        _, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
        data = words.data.tobytes()
        known = [self[data[s:e].decode()] for s, e in zip(words.start[first].tolist(), words.end[first].tolist())]
        ids = np.frombuffer(b"".join(known), "<u2")
        size = np.fromiter(map(len, known), np.int64, len(known)) // 2
        start = np.cumsum(size) - size
        upto = np.concatenate([[0], np.cumsum(size[which])])
        tokens = ids[np.repeat(start[which] - upto[:-1], size[which]) + np.arange(upto[-1])]
        return np.split(tokens, upto[words.bounds[1:-1]])


_TOKENIZERS: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def write_records(docs: DataFrame, folder: str, tokenizer_path: str, id_col: str = "doc_id",
                  text_col: str = "text", end_id: int = END_OF_DOCUMENT, file_bytes: int = FILE_BYTES) -> None:
    """Encode whole texts and write them in ascending id order; null ids come first.

    A null text is an empty one: its record holds the end id alone. Rows that
    repeat an id each get a record. ``folder`` gets the record files and their
    index (``records`` and ``index``).
    """
    spark = docs.sparkSession
    ship_package(spark)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = _tokenizer(tokenizer_path), struct.pack("<H", end_id)
        written = number = 0
        for part in text_slices(batches, "text"):
            ids = [NULL_ID if i is None else i for i in part.column("id").to_pylist()]
            frames = [frame(b"".join((struct.pack("<q", i), tokens.tobytes(), end)))
                      for i, tokens in zip(ids, tokenizer.encode(part.column("text")))]
            before = written + np.cumsum([0, *map(len, frames)])
            yield pa.record_batch([pa.array(before[:-1] // file_bytes), pa.array(np.arange(number, number + len(frames))),
                                   pa.array([f[:-1] for f in frames], pa.binary())], ["piece", "number", "frame"])
            written, number = int(before[-1]), number + len(frames)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    # The writer keeps this order, as it has each piece in one stretch.
    rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(encode, "piece long, number long, frame binary") \
        .sortWithinPartitions("piece", "number").select("piece", F.col("frame").cast("string")) \
        .write.option("lineSep", "\n").partitionBy("piece").text(f"{folder}/records")
    _index(spark, folder).write.parquet(f"{folder}/index")


def _index(spark: SparkSession, folder: str) -> DataFrame:
    """Read all record files: where each record is, its document, its tokens and their checksum."""
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                data, at, rows, before = memoryview(content.as_buffer()), 0, [], 0
                while at < len(data):
                    payload, following = read_frame(data, at)
                    doc = struct.unpack_from("<q", payload)[0]
                    tokens = np.frombuffer(payload, "<u2", offset=8).astype("<u4")
                    rows.append((None if doc == NULL_ID else doc, at, before, len(tokens), zlib.crc32(tokens)))
                    before += len(tokens)
                    at = following
                columns = list(zip(*rows)) or [()] * 5
                yield pa.record_batch([pa.array([path.as_py()] * len(rows), pa.string()),
                                       *[pa.array(c, pa.int64()) for c in columns]],
                                      ["path", "id", "at", "before", "n_tokens", "ids_crc32"])

    return spark.read.format("binaryFile").load(f"{folder}/records").select("path", "content") \
        .mapInArrow(locate, "path string, id long, at long, before long, n_tokens long, ids_crc32 long")


def record_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index with each record's place in the whole sequence of ids.

    Files are in the order of the tasks that wrote them, then of their pieces; only their totals (one row per file) are
    added up in one task.
    """
    index = spark.read.parquet(f"{folder}/index")
    number = F.struct(*[F.regexp_extract("path", r"piece=(\d+)/part-(\d+)-[^/]*$", g).cast("long") for g in (2, 1)])
    earlier = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("path").agg(F.sum("n_tokens").alias("total")) \
        .select("path", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    return index.join(files, "path").withColumn("start", F.col("offset") + F.col("before")).drop("offset", "before")


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """``(id, tokens)`` of all records in a pseudorandom order chosen by ``seed``.

    The index gives each file's records and their random keys; a task takes the
    records out of its file at their offsets, and a sort by key brings them into order.
    """
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, wanted in zip(batch.column("content"), batch.column("wanted")):
                data = memoryview(content.as_buffer())
                rows = wanted.as_py()
                payloads = [read_frame(data, r["at"])[0] for r in rows]
                yield pa.record_batch([
                    pa.array([r["key"] for r in rows], pa.int64()), pa.array([r["id"] for r in rows], pa.int64()),
                    pa.array([np.frombuffer(p, "<u2", offset=8).astype(np.int32) for p in payloads],
                             pa.list_(pa.int32()))], ["key", "id", "tokens"])

    keyed = F.struct(F.xxhash64("id", "at", F.lit(seed)).alias("key"), "at", "id")
    wanted = spark.read.parquet(f"{folder}/index").groupBy("path").agg(F.sort_array(F.collect_list(keyed)).alias("wanted"))
    files = spark.read.format("binaryFile").load(f"{folder}/records").select("path", "content")
    return files.join(wanted, "path").select("content", "wanted") \
        .mapInArrow(take, "key long, id long, tokens array<int>").orderBy("key").select("id", "tokens")


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token records and report what the files hold of each."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = scratch_path(spark, "token-records")
    write_records(read_table(spark, data_dir, "documents"), folder, path)
    return record_index(spark, folder).select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")
