"""Reading corpora and passing intermediate tables between the steps of a job."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.textscan import text_bytes
from eventlens.session import scratch_path

# Text bytes that a Python task turns into numpy arrays at once.
SLICE_BYTES = 4 << 20
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, name: str, drop_shuffles: bool = False) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    Later steps reread the files instead of repeating the work, also after an
    executor is lost. With ``drop_shuffles`` Spark frees the disk that the shuffles took as
    soon as the table is written, and not when the driver next collects garbage.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, str(drop_shuffles or before == "true").lower())
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


ROW = "_row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number ``_row`` that tells its rows apart, whatever their ids.

    The number follows from a row's file and place there: it is the same each time the table is
    read, and no text moves. A table that does not come from Parquet files is written first.
    """
    try:
        located = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    except AnalysisException:
        return numbered(materialize(docs, "rows"))
    # One row per file.
    files = located.select("_file").distinct() \
        .withColumn("_number", F.row_number().over(Window.orderBy("_file")).cast("long"))
    return located.join(F.broadcast(files), "_file") \
        .select(*docs.columns, (F.shiftleft("_number", 40) + F.col("_index")).alias(ROW))


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``limit`` bytes of text, or one row."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            upto = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
            upto = min(max(upto, at + 1), batch.num_rows)
            yield batch.slice(at, upto - at)
            at = upto
