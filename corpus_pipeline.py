"""From raw documents to sharded training data, in five steps.

Each step takes ``(spark, docs, data_dir)`` and returns the documents it keeps;
``run`` writes every step's result as Parquet and hands it to the next.

Steps judge rows, not ids: rows that share an id, or have none, stay or go each by its own
text, and of repeated rows one is left. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.corpus import ROW, materialize, numbered, read_table
from eventlens.llm.decontaminate import find_leaks
from eventlens.llm.jaccard import similar_documents
from eventlens.llm.mixing import mix_sources, mixed_texts
from eventlens.llm.quality import judge_quality
from eventlens.llm.slots import shard_records
from eventlens.session import scratch_path

SHARDS = 24
SOURCE_WEIGHTS = [5, 2, 1]


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of numbered ``docs`` whose number is not in ``rejected``, without the number."""
    return docs.join(rejected.select(ROW), ROW, "left_anti").drop(ROW)


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    rows = numbered(docs)
    labels = read_table(spark, data_dir, "labels").join(rows.select("doc_id", ROW), "doc_id").select(ROW, "quality")
    return without(rows, judge_quality(rows, labels, id_col=ROW).where("not kept"))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates, the first in the table."""
    rows = numbered(docs)
    return without(rows, similar_documents(rows, id_col=ROW).where(F.col(ROW) != F.col("component_id")))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    rows = numbered(docs)
    return without(rows, find_leaks(rows, read_table(spark, data_dir, "benchmark"), id_col=ROW))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' texts as the source mix takes them: whole, in unbroken parts or twice, by their sources' weights."""
    rows = numbered(docs)
    mixed = mixed_texts(rows, mix_sources(rows, SOURCE_WEIGHTS, id_col=ROW), id_col=ROW)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's text with its shard and place."""
    rows = numbered(docs)
    places = shard_records(rows, SHARDS, scratch_path(spark, "shard-map"), id_col=ROW)
    return rows.join(places.select(ROW, "shard", "slot"), ROW).drop(ROW)


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All steps over the ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
