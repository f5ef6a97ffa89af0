"""Streams over small made-up files: late rows, repeats, first arrivals, restarts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from areapanel.operators.lookup import Vocabulary
from areapanel.streaming import incidents as incident_stream
from areapanel.streaming import places as place_stream

INCIDENTS = "anyo bigint, mes bigint, cod_incidente bigint, nom_incidente string, id_barrio bigint, nom_barrio string, num_incidentes bigint"
VOCAB = "vocab_id bigint, domain string, label string, category string, keep boolean"
REGISTRY = (
    "id bigint, created string, modified string, nombre string, id_barrio bigint, nom_barrio string, "
    "tipo_lugar string, geo_epgs_25831_x double, geo_epgs_25831_y double, geo_epgs_4326_x double, "
    "geo_epgs_4326_y double, registro string"
)


def _vocab(spark):
    # made-up vocabulary: two counted incident types, one place category
    rows = [
        (1, "incident", "FIGHTS", None, True),
        (2, "incident", "VANDALISM", None, True),
        (3, "incident", "ASSAULTS", None, False),
        (4, "place_type", "Museums", "cultura", True),
        (5, "place_type", "Others", None, False),
        (6, "registry", "culture", None, True),
    ]
    return Vocabulary(spark.createDataFrame(rows, VOCAB))


def test_incident_stream_counts_late_and_repeated_rows_once(spark):
    root = tempfile.mkdtemp(prefix="stream-inc-")
    vocab = _vocab(spark)
    batches = [
        [(2016, 5, 1, "FIGHTS", 1, "A", 3), (2016, 6, 2, "VANDALISM ", 1, "A", None)],
        [(2017, 1, 1, "FIGHTS", 1, "A", 2), (2017, 1, 1, "FIGHTS", 1, "A", 2), (2016, 12, 3, "ASSAULTS", 1, "A", 9)],
        # a late row for 2016 after rows of 2017, and a row without an area
        [(2016, 3, 1, "FIGHTS", 1, "A", 4), (2016, 3, 1, "FIGHTS", -1, "A", 4)],
    ]
    src = f"{root}/source"

    def run():
        q = incident_stream.start(
            spark, src, spark.createDataFrame([], INCIDENTS).schema, vocab, f"{root}/ck", f"{root}/sink"
        )
        q.awaitTermination()

    for rows in batches[:2]:
        spark.createDataFrame(rows, INCIDENTS).coalesce(1).write.mode("append").parquet(src)
    run()
    spark.createDataFrame(batches[2], INCIDENTS).coalesce(1).write.mode("append").parquet(src)
    run()
    run()  # a restart with nothing new changes nothing
    got = {(r.anyo, r.id_barrio): r.num_incidentes for r in incident_stream.current(spark, f"{root}/sink").collect()}
    assert got == {(2016, 1): 7, (2017, 1): 4}


def test_place_stream_counts_first_arrival_only(spark):
    root = tempfile.mkdtemp(prefix="stream-places-")
    vocab = _vocab(spark)
    place = (41.4, 2.1)
    batches = [
        # place 1 first arrives as a museum, later as "Others": it stays a museum
        [(1, "2016-03-01T00:00:00", "2017-05-01T00:00:00", "M", 7, "A", "Museums", 1.0, 2.0, *place, "culture")],
        [
            (1, "2016-03-01T00:00:00", "2017-05-01T00:00:00", "M", 7, "A", "Others", 1.0, 2.0, *place, "culture"),
            (2, "2017-01-01T00:00:00", "2018-01-01T00:00:00", "N", 7, "A", "Others", 1.0, 2.0, *place, "culture"),
            (2, "2017-01-01T00:00:00", "2018-01-01T00:00:00", "N", 7, "A", "Museums", 1.0, 2.0, *place, "culture"),
        ],
        # place 1 again with one more year, which is new; a place without years never counts
        [
            (1, "2016-03-01T00:00:00", "2018-05-01T00:00:00", "M", 7, "A", "Museums", 1.0, 2.0, *place, "culture"),
            (3, None, "2018-05-01T00:00:00", "M", 7, "A", "Museums", 1.0, 2.0, *place, "culture"),
        ],
    ]
    src = f"{root}/source"
    schema = spark.createDataFrame([], REGISTRY).schema
    for rows in batches:
        spark.createDataFrame(rows, REGISTRY).coalesce(1).write.mode("append").parquet(src)
        q = place_stream.start(spark, src, schema, vocab, f"{root}/ck", f"{root}/sink")
        q.awaitTermination()
    got = {(r.anyo, r.id_barrio, r.categoria_lugar): r.places for r in place_stream.current(spark, f"{root}/sink").collect()}
    # place 2's first row in the second batch is "Others" (denied), so it never counts
    assert got == {(2016, 7, "cultura"): 1, (2017, 7, "cultura"): 1, (2018, 7, "cultura"): 1}
    assert place_stream.current(spark, f"{root}/sink").agg(F.sum("places")).first()[0] == 3
