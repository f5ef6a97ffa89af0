"""Rent forecasts: what they rest on, and how well they do against the observed rents."""

from __future__ import annotations

import math

import pytest

from areapanel import jobs

RENT = "id_barrio bigint, anyo bigint, precio_alquiler_mes_m2 double"


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_better_than_last_rent(spark, request, which):
    rows = jobs.rent_forecast(spark, request.getfixturevalue(which)).where("observed IS NOT NULL").collect()
    assert len(rows) >= 39
    error = sum(abs(r.forecast - r.observed) for r in rows)
    assert error <= 0.75 * sum(abs(r.last_rent - r.observed) for r in rows)
