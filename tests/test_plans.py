"""Physical plans: no row-at-a-time Python, no unpartitioned window, filters in the scan."""

from __future__ import annotations

import re

import pytest

from areapanel import jobs

PLAN_JOBS = [
    "income_by_area",
    "rent_by_area",
    "sale_price_by_area",
    "incidents_by_area",
    "conform_indicators",
    "vehicle_age_mix",
    "registry_years",
    "places_by_year",
    "place_mix_by_year",
    "business_census_categories",
    "category_counts_by_area",
    "build_panel",
    "panel_long",
    "kpi_evolution",
    "kpi_evolution_any_years",
    "kpi_levels_correlation",
    "dropped_rows_report",
    "source_quality_report",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _global_windows(df) -> list[str]:
    """Window operators of the physical plan that have no partition keys.

    Such a window pulls every row into one task. The plan tree is walked on
    the JVM side and each window's partition spec is read directly.
    """
    found = []

    def walk(node):
        if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
            found.append(node.toString())
        children = node.children()
        for i in range(children.size()):
            walk(children.apply(i))

    walk(df._jdf.queryExecution().sparkPlan())
    return found


def test_global_window_detector(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    unpartitioned = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    partitioned = spark.range(10).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert _global_windows(unpartitioned)
    assert not _global_windows(partitioned)


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_and_no_global_window(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert not _global_windows(df)


def test_label_and_area_filters_reach_the_scan(spark, sf001):
    sale = _plan(jobs.sale_price_by_area(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(tipo_valor", sale)
    incidents = _plan(jobs.incidents_by_area(spark, sf001))
    assert re.search(r"PushedFilters: \[IsNotNull\(id_barrio\), Not\(EqualTo\(id_barrio,-1\)\)", incidents)
    registry = _plan(jobs.registry_years(spark, sf001))
    assert "PushedFilters: [Or(Not(EqualTo(registro,restaurants)),EqualTo(tipo_lugar,Restaurants))]" in registry


def test_panel_reads_only_needed_columns_and_years(spark, sf001):
    plan = _plan(jobs.build_panel(spark, sf001))
    income_scan = [line for line in plan.split("\n") if "household_income.parquet" in line][0]
    assert "ReadSchema: struct<anyo:bigint,id_barrio:bigint,importe_eur_anyo:string>" in income_scan
    assert "GreaterThanOrEqual(anyo,2015)" in income_scan and "LessThanOrEqual(anyo,2018)" in income_scan


def test_registry_rows_are_shuffled_before_their_years_are_expanded(spark, sf001):
    plan = _plan(jobs.registry_years(spark, sf001)).split("\n")
    expansion = [i for i, line in enumerate(plan) if "Generate explode" in line]
    exchanges = [i for i, line in enumerate(plan) if "Exchange hashpartitioning" in line]
    assert len(expansion) == 1 and len(exchanges) == 2 and expansion[0] < min(exchanges)
