"""Place registry jobs against DuckDB queries, plus the sketch's accuracy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from areapanel import jobs
from areapanel.functions.scalar import active_years, iso_year
from areapanel.plans import places
from tests.oracle import assert_matches

CASES = [
    (jobs.registry_years, places.REGISTRY_YEARS_SQL),
    (jobs.places_by_year, places.PLACES_BY_YEAR_SQL),
    (jobs.place_mix_by_year, places.PLACE_MIX_BY_YEAR_SQL),
    (jobs.place_openings_by_year, places.PLACE_OPENINGS_BY_YEAR_SQL),
    (jobs.registry_quarantine, places.REGISTRY_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), folder, sql)


def test_year_text(spark):
    rows = [
        ("2016-01-01T00:30:00+01:00", "2018-05-01T00:00:00Z"),
        ("2013-06-01T10:00:00.000", "2016-01-01T00:00:00"),
        ("2010-01-01T00:00:00", "2012-01-01T00:00:00"),
        ("2018-01-01T00:00:00", "2016-01-01T00:00:00"),
        ("2016-13-45T00:00:00", "2018-01-01T00:00:00"),
        ("n/d", "2018-01-01T00:00:00"),
        (None, "2018-01-01T00:00:00"),
    ]
    df = spark.createDataFrame(rows, "c string, m string")
    got = df.select(iso_year("c").alias("y"), active_years("c", "m", 2015).alias("a")).collect()
    assert [r.y for r in got] == [2016, 2013, 2010, 2018, None, None, None]
    assert [r.a for r in got] == [[2016, 2017, 2018], [2015, 2016], None, None, None, None, None]


def test_first_row_wins_year_by_year(spark):
    # made-up place with overlapping intervals, a repeated row and a row without years
    intervals = [("2016", "2018"), ("2015", "2017"), ("2016", "2018"), (None, "2018"), ("2019", "2019")]
    rows = [
        ("culture", 1, start and f"{start}-03-01T00:00:00", f"{end}-04-01T00:00:00", f"row {i}", (("f", i)))
        for i, (start, end) in enumerate(intervals)
    ]
    df = spark.createDataFrame(
        rows, "registro string, id long, created string, modified string, nombre string, _table_order struct<file:string,row:long>"
    )
    for name in set(places.PLACE_COLUMNS) - {"nombre"}:
        df = df.withColumn(name, F.lit(None).cast("string"))
    got = {r.anyo: r.nombre for r in places.registry_years(df, 2014, {}).collect()}
    assert got == {2016: "row 0", 2017: "row 0", 2018: "row 0", 2015: "row 1", None: "row 3", 2019: "row 4"}


def test_distinct_places_estimate(spark, sf01):
    p = jobs.places_by_year(spark, sf01)
    exact = p.groupBy("anyo", "id_barrio").agg(F.count_distinct("id").alias("exact"))
    est = places.distinct_places_approx(p)
    both = exact.join(est, ["anyo", "id_barrio"], "full").collect()
    assert all(r.exact is not None and r.places_estimate is not None for r in both)
    assert all(r.places_estimate == r.exact for r in both if r.exact < 100)
    close = [abs(r.places_estimate - r.exact) <= 0.05 * r.exact for r in both]
    assert sum(close) >= 0.95 * len(both)


def test_distinct_places_ignore_partitioning(spark, sf01):
    p = jobs.places_by_year(spark, sf01)
    a = places.distinct_places_approx(p.repartition(1)).collect()
    b = places.distinct_places_approx(p.repartition(7, "id")).collect()
    assert sorted(a) == sorted(b)
