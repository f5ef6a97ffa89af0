"""Streams of Parquet files, and an exactly-once changelog sink for ``foreachBatch``.

Each micro-batch's output is written under ``<root>/batch=<id>``. A batch
that Spark replays after a failure has the same id and the same input, so
rewriting its folder (Spark's overwrite of that one folder) gives the same
files: together with the query's checkpoint, no row is lost or counted
twice across stops and restarts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_files(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    """The Parquet files arriving in ``source``, so many a batch; with None, all that have arrived."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_changelog(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batches written so far, with their ``batch`` id; empty if none."""
    try:
        return spark.read.parquet(root).withColumn("batch", F.col("batch").cast("long"))
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, batch long")
