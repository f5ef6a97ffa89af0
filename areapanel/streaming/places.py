"""Active-place counts per area, year and category, maintained from a registry stream.

Each arriving registry row is loaded and expanded over its active study years
as in ``registry_years``. Only the first arriving row of a place and year may
count. A stateful aggregate keeps that row's area and category, and the batches
in which the place and year came first and last; where both are the present
batch, the place is new and is counted, and later rows never change it. Within a
batch the arrival order (file modification time, file, row position, or a column
of the source) decides. No watermark is set: the state keeps every place and study
year, as a batch deduplication would, but none of the place's texts.

The first rows go through the places rules (registry exclusion, recoding,
deny-list, study years, area, coordinate box), and their counts are stored as the
batch's increments. The current counts are the sum of the increments; replays
rewrite the same batch, so restarts never lose or double a place. A batch reads no
earlier batch again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from areapanel import presets
from areapanel.operators.lookup import Vocabulary
from areapanel.plans import places
from areapanel.streaming import changelog

_COUNTS = "anyo bigint, id_barrio bigint, categoria_lugar string, places bigint"


def start(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    vocab: Vocabulary,
    checkpoint: str,
    sink: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
    order: str | None = None,
) -> StreamingQuery:
    """Start the stream over the registry Parquet files arriving in ``source``.

    ``sink`` holds a changelog, ``counts``. With ``files_per_batch`` None a batch takes
    all files that have arrived. ``order`` names a column of ``schema`` by which the
    rows of a batch arrived, for sources that are written in several files at a time.
    """
    arrival = F.col(order) if order else F.struct(
        F.col("_metadata.file_modification_time").alias("time"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    rows = changelog.read_files(spark, source, schema, files_per_batch).withColumn(places.ORDER_COL, arrival)
    in_study = F.filter("years", lambda year: year.between(*presets.STUDY_YEARS))
    active = places.loaded_years(rows).withColumn("anyo", F.explode(in_study))
    counted = F.when(places.usable(vocab), F.struct("id_barrio", places.category(vocab).alias("categoria_lugar")))
    # in a stream, the current time is the one at which the batch began
    seen = active.select(*places.PLACE_YEAR, counted.alias("place"), places.ORDER_COL, F.current_timestamp().alias("batch"))
    first = seen.groupBy(*places.PLACE_YEAR).agg(
        F.min_by("place", F.struct("batch", places.ORDER_COL)).alias("place"),
        F.min("batch").alias("first"),
        F.max("batch").alias("last"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        new = batch.where((F.col("first") == F.col("last")) & F.col("place").isNotNull())
        changelog.write_batch(places.place_counts(new.select("anyo", "place.*")), f"{sink}/counts", batch_id)

    writer = (
        first.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current(spark: SparkSession, sink: str) -> DataFrame:
    """The current counts per (anyo, id_barrio, categoria_lugar)."""
    log = changelog.read_changelog(spark, f"{sink}/counts", _COUNTS)
    return log.groupBy("anyo", "id_barrio", "categoria_lugar").agg(F.sum("places").alias("places"))
