"""Indicator jobs against DuckDB queries over the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from areapanel import jobs
from areapanel.plans import indicators
from tests.oracle import assert_matches

CASES = [
    (jobs.income_by_area, indicators.INCOME_BY_AREA_SQL),
    (jobs.rent_by_area, indicators.RENT_BY_AREA_SQL),
    (jobs.rent_by_quarter, indicators.RENT_BY_QUARTER_SQL),
    (jobs.sale_price_by_area, indicators.SALE_PRICE_BY_AREA_SQL),
    (jobs.incidents_by_type, indicators.INCIDENTS_BY_TYPE_SQL),
    (jobs.incidents_by_area, indicators.INCIDENTS_BY_AREA_SQL),
    (jobs.incidents_by_month, indicators.INCIDENTS_BY_MONTH_SQL),
    (jobs.vehicle_age_mix, indicators.VEHICLE_AGE_MIX_SQL),
    (jobs.conform_indicators, indicators.CONFORM_INDICATORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), folder, sql)


def test_monthly_incidents_sum_to_yearly(spark, sf01):
    monthly = jobs.incidents_by_month(spark, sf01).groupBy("anyo", "id_barrio").agg(
        F.sum("num_incidentes").alias("num_incidentes")
    )
    yearly = jobs.incidents_by_area(spark, sf01)
    assert monthly.exceptAll(yearly).count() == 0
    assert yearly.exceptAll(monthly).count() == 0


def test_income_parsing_cases(spark):
    # made-up census-section rows covering the raw text forms
    rows = [
        (2015, 1, "100"),
        (2015, 1, " 200 "),
        (2015, 1, "300.9"),
        (2015, 1, "NA"),
        (2015, 1, "n.d."),
        (2015, 1, ""),
        (2015, 1, "-1"),
        (2015, 2, "NA"),
        (2015, None, "500"),
    ]
    df = spark.createDataFrame(rows, "anyo bigint, id_barrio bigint, importe_eur_anyo string")
    got = {(r.anyo, r.id_barrio): r.renta for r in indicators.income_by_area(df).collect()}
    assert got == {(2015, 1): round((100 + 200 + 300 - 1) / 4, 2), (2015, 2): None}
