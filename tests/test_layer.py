"""The first layer, and rows that get their area id back."""

from __future__ import annotations

from areapanel import jobs
from areapanel.plans.recovery import recover_ids
from areapanel.sources.tables import StudyTables
from tests.oracle import duck


def test_names_give_ids_back(spark):
    # made-up areas and rows; the second "Sant Martí" is written with a separate accent
    areas = spark.createDataFrame([(1, "Sant Martí"), (2, "Gràcia"), (3, "Nova"), (4, "NOVA")], "id_barrio long, nom_barrio string")
    rows = [
        (None, "Sant Martí", 1), (-1, " SANT MARTÍ ", 1), (None, "Sant Marti", None), (None, "nova", None),
        (-1, "elsewhere", None), (None, None, None), (99, "Gràcia", 99), (2, "Nova", 2), (None, "gràcia", 2), (None, "gràcia", 2),
    ]
    df = spark.createDataFrame(rows, "id_barrio long, nom_barrio string, expected long")
    got = recover_ids(df, areas)
    assert got.count() == len(rows)
    assert got.where("not id_barrio <=> expected").count() == 0
    assert got.where("recovered").count() == 4
    again = recover_ids(got.drop("recovered"), areas)
    assert again.where("recovered or not id_barrio <=> expected").count() == 0


def test_recovered_tables_keep_their_rows(spark, odd):
    got = jobs.recover_area_ids(spark, odd).groupBy("table_name").sum("rows").collect()
    assert len(got) == 6
    for name, rows in got:
        assert rows == getattr(StudyTables(spark, odd), name).count()


def test_source_layer(spark, odd):
    got = {(r.table_name, r.column_name): r for r in jobs.source_layer(spark, odd).collect()}
    registries = {r[0] for r in duck(odd, "SELECT DISTINCT registro FROM place_registry")[1]}
    others = {"areas", "population_rates", "household_occupancy", "business_census", "household_income", "rent_prices", "sale_prices", "incidents"}
    assert {table for table, _ in got} == registries | others
    census = duck(odd, "SELECT count(*) FROM (SELECT DISTINCT * FROM business_census)")[1][0][0]
    assert got["business_census", "lat"].rows == census
    unknown = duck(odd, "SELECT count(*) FROM population_rates WHERE valor IS NULL OR valor = -1 OR isnan(valor)")[1][0][0]
    assert got["population_rates", "valor"].nulls == unknown
