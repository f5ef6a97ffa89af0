"""Places in map shapes, against exact arithmetic on every pair of place and shape."""

from __future__ import annotations

import json
from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from areapanel import jobs


def _inside(lon: float, lat: float, rings) -> bool:
    crossed = 0
    for ring in rings:
        for a, b in zip(ring, ring[1:] + ring[:1]):
            if min(a[1], b[1]) > lat or max(a[1], b[1]) < lat or max(a[0], b[0]) < lon:
                continue  # cannot meet a ray to the east
            ax, ay, bx, by, x, y = (Fraction(repr(float(v))) for v in (*a[:2], *b[:2], lon, lat))
            level = (bx - ax) * (y - ay) - (x - ax) * (by - ay)
            if level == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
                return True
            if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
                crossed += 1
    return crossed % 2 == 1


def _expected(places, maps) -> Counter:
    found = Counter()
    for barri, geometry in maps:
        g = json.loads(geometry) if geometry else {"type": None}
        polygons = {"Polygon": lambda: [g["coordinates"]], "MultiPolygon": lambda: g["coordinates"]}.get(g["type"], list)()
        holds = {p: any(_inside(*p, rings) for rings in polygons) for p in {key[:2] for key in places}}
        for (lon, lat, anyo, category), n in places.items():
            if holds[lon, lat]:
                found[barri, anyo, category] += n
    return found


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_all_places_and_shapes(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = jobs.places_by_year(spark, folder).select("lon", "lat", "anyo", "categoria_lugar").collect()
    table = pq.read_table(f"{folder}/area_shapes.parquet").to_pandas()
    expected = _expected(Counter(map(tuple, rows)), list(zip(table["barri"], table["geometry"])))
    got = {(r.barri, r.anyo, r.categoria_lugar): r.places for r in jobs.places_in_shapes(spark, folder).collect()}
    assert got == dict(expected)


def test_pairs_of_place_and_shape_are_not_shuffled(spark, sf001):
    """Where shapes overlap, such pairs outnumber both tables by far."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if the tables were large
    try:
        plan = jobs.places_in_shapes(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert dealt and not [line for line in dealt if "barri#" in line and "lon#" in line]
