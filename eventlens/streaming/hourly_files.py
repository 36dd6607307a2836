"""Write a stream of text lines into hourly bucket folders, rolling files every trigger.

Every micro-batch writes its lines as new files under
``<root>/<yyyy-MM-dd--HH>/batch=<id>/``, the hour being the time the batch
runs (the batch timestamp recorded in the checkpoint, so a replayed batch
lands in the same folder and overwrites it). Files become visible only when
the batch's write commits, so readers see finished files only, and every
line is written exactly once across restarts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

HOUR_FORMAT = "yyyy-MM-dd--HH"


def with_write_hour(lines: DataFrame) -> DataFrame:
    """Add ``bucket``: the hour of the micro-batch's timestamp, one value per batch."""
    return lines.withColumn("bucket", F.date_format(F.current_timestamp(), HOUR_FORMAT))


def hourly_writer(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        first = batch.select("bucket").limit(1).collect()
        if not first:
            return
        bucket = first[0]["bucket"]
        batch.select("value").write.mode("overwrite").text(f"{root}/{bucket}/batch={batch_id}")

    return write


def start_hourly_text(lines: DataFrame, root: str, checkpoint: str,
                      roll_seconds: int = 2, available_now: bool = False) -> StreamingQuery:
    """Start writing the ``value`` column of a streaming DataFrame into hourly folders."""
    w = with_write_hour(lines).writeStream.foreachBatch(hourly_writer(root)) \
        .option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else \
        w.trigger(processingTime=f"{roll_seconds} seconds")
    return w.start()


def read_hourly_text(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the finished files with its hour folder name as ``bucket``.

    A stream that has had no line yet has no files, which gives no rows.
    """
    try:
        lines = spark.read.text(f"{root}/*/batch=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "bucket string, line string")
    return lines.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/batch=[0-9]+/[^/]+$", 1)
        .alias("bucket"), F.col("value").alias("line"))
