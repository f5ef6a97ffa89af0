"""Yearly counted incidents per area, kept up to date from a stream of monthly rows.

The stream's rows go through the same rules as the batch job
(``incidents_by_area``) and into a stateful running sum per
(anyo, id_barrio). No watermark is set: a row that arrives after rows of
later months still updates its year, and no row is ever dropped for being
late. The state holds one running sum per area-year, which is bounded by
the number of areas times years, not by the number of rows.

In update mode each micro-batch emits the new totals of the area-years it
touched; the changelog sink stores them per batch, and the current table
is the latest total of every area-year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from areapanel.operators.lookup import Vocabulary
from areapanel.plans.indicators import AREA_YEAR, counted_incidents
from areapanel.streaming import changelog

_TOTALS = "anyo bigint, id_barrio bigint, num_incidentes bigint"


def start(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    vocab: Vocabulary,
    checkpoint: str,
    sink: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over the Parquet files arriving in ``source``.

    ``checkpoint`` keeps the offsets and the running sums; ``sink`` holds
    the changelog. With ``available_now`` the query processes what is there
    and stops, which is how a scheduled job would run it. With ``files_per_batch``
    None a batch takes all files that have arrived.
    """
    rows = changelog.read_files(spark, source, schema, files_per_batch)
    totals = counted_incidents(rows, vocab).groupBy(*AREA_YEAR).agg(F.sum("num_incidentes").alias("num_incidentes"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, sink, batch_id)

    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current(spark: SparkSession, sink: str) -> DataFrame:
    """The current yearly totals: the latest emitted total of each area-year."""
    log = changelog.read_changelog(spark, sink, _TOTALS)
    return log.groupBy(*AREA_YEAR).agg(F.max_by("num_incidentes", "batch").alias("num_incidentes"))
