"""Census, panel and ranking jobs against DuckDB queries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from areapanel import jobs, presets
from areapanel.plans import  panel, places
from tests.oracle import assert_matches


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_panel_indicators_and_place_counts(spark, request, which):
    folder = request.getfixturevalue(which)
    p = jobs.build_panel(spark, folder)
    kpi_cols = ["id_barrio", "nom_barrio", "superficie_ha", "anyo", *presets.KPIS, "anyo_date"]
    assert_matches(p.select(*kpi_cols), folder, panel.PANEL_KPIS_SQL)
    assert p.groupBy("id_barrio", "anyo").count().filter("count > 1").count() == 0
    # place counts: one column per category, equal to the long counts
    counts = places.place_counts(jobs.places_by_year(spark, folder)).filter(F.col("anyo").between(2015, 2018))
    ubic = [f"num_ubic_{c}" for c in panel.PLACE_CATEGORIES]
    long = p.select("id_barrio", "anyo", F.inline(F.array(*[
        F.struct(F.lit(c[len("num_ubic_"):]).alias("categoria_lugar"), F.col(c).alias("places")) for c in ubic
    ]))).filter(F.col("places") > 0)
    long = long.unionByName(p.select("id_barrio", "anyo", F.inline("num_ubic_otros")))
    joined = counts.join(p.select("id_barrio", "anyo"), ["id_barrio", "anyo"])
    assert sorted(map(tuple, long.select("anyo", "id_barrio", "categoria_lugar", "places").collect())) == sorted(
        map(tuple, joined.select("anyo", "id_barrio", "categoria_lugar", "places").collect())
    )


def test_gaps_lie_between_their_neighbours(spark):
    areas = spark.createDataFrame([(1,), (2,), (3,)], "id_barrio bigint")
    rows = [(1, 2015, 10.0), (1, 2018, 16.0), (2, 2016, 5.0), (2, 2017, None), (2, 2014, 99.0)]
    p = spark.createDataFrame(rows, "id_barrio bigint, anyo bigint, renta double")
    got = sorted(map(tuple, panel.panel_gaps_filled(areas, p, kpis=["renta"]).drop("kpi").collect()))
    assert got == [
        (1, 2015, 10.0, False), (1, 2016, 12.0, True), (1, 2017, 14.0, True), (1, 2018, 16.0, False),
        (2, 2015, 5.0, True), (2, 2016, 5.0, False), (2, 2017, 5.0, True), (2, 2018, 5.0, True),
        *[(3, y, None, False) for y in range(2015, 2019)],
    ]


def test_category_mix_rows_sum_to_one(spark, sf01):
    mix = jobs.category_mix(spark, sf01)
    total = sum(F.col(c) for c in presets.BUSINESS_CATEGORIES)
    sums = [r[0] for r in mix.select(total).collect()]
    assert all(abs(s - 1) < 1e-9 for s in sums)
    n = jobs.category_counts_by_area(spark, sf01).count()
    assert mix.count() == 2 * n


def test_kpi_levels_correlation_symmetric(spark, sf01):
    r = {(x.anyo, x.feature_a, x.feature_b): x.r for x in jobs.kpi_levels_correlation(spark, sf01).collect()}
    assert len(r) == 4 * 81
    for (y, a, b), v in r.items():
        assert v == r[(y, b, a)]
        assert v is None or -1 <= v <= 1


def test_change_label_cases(spark):
    from areapanel.functions.scalar import change_label, percent_change

    rows = [(200.0, 225.0), (200.0, 100.0), (5.0, 5.0), (0.0, 3.0), (None, 3.0), (-4.0, 2.0), (1.0e5, 1.23456789e7), (11.52, 14.76)]
    df = spark.createDataFrame(rows, "b double, e double")
    pct = percent_change("b", "e")
    got = [tuple(r) for r in df.select(pct.alias("p"), change_label("b", "e", pct).alias("l")).collect()]
    assert got == [
        (12.5, "+12.5%"), (50.0, "-50.0%"), (0.0, "+0.0%"), (None, None), (None, None),
        (150.0, "+150.0%"), (12245.68, "+12245.68%"), (28.12, "+28.12%"),
    ]
