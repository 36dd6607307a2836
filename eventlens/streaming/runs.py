"""Running streaming queries to completion and writing micro-batches idempotently.

``run_available`` processes everything available at start and stops; run it
again on a grown input and it resumes from its checkpoint, which is how a
long-lived job survives a stop or a lost driver.

``versioned_upsert`` writes the rows a micro-batch changed into a folder
named after the batch id, overwriting it; a replayed batch rewrites the same
folder, so replays never duplicate. ``read_latest`` folds the versions into
the current table: per key, the row of the latest batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id"


def run_available(stream: DataFrame, checkpoint: str,
                  writer: Callable[[DataFrame, int], None], output_mode: str = "update",
                  query_name: str | None = None) -> StreamingQuery:
    """Process all input available now through ``writer`` (foreachBatch) and stop."""
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint) \
        .foreachBatch(writer).trigger(availableNow=True)
    if query_name:
        w = w.queryName(query_name)
    query = w.start()
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(f"stream failed: {query.exception()}")
    return query


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark reads."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def versioned_upsert(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer storing each batch's changed rows under ``path/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    return write


def upserted(df: DataFrame, path: str, keys: list[str], batch_id: int = 0) -> DataFrame:
    """Upsert ``df`` into the table at ``path`` as one batch and return the table's current rows.

    Repeating a batch under its id leaves the same table.
    """
    versioned_upsert(path)(df, batch_id)
    return read_latest(df.sparkSession, path, keys).select(*df.columns)


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current table of a versioned upsert folder: per key, the row of the largest batch id."""
    versions = spark.read.parquet(path)
    value_cols = [c for c in versions.columns if c not in keys and c != BATCH]
    latest = versions.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), BATCH).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in value_cols])
