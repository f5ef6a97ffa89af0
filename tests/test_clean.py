"""Cleaning and partition-independence properties."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from areapanel import jobs
from areapanel.operators.clean import CLEAN_HOUSEHOLD_OCCUPANCY_SQL, clean_tables, drop_values, in_box
from areapanel.plans import indicators
from tests.oracle import assert_matches


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_clean_tables_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches(jobs.clean_tables(spark, folder), folder, CLEAN_HOUSEHOLD_OCCUPANCY_SQL)


def test_clean_worked_cases(spark):
    rows = [(" a\t", -1), (" Desconegut ", -2), ("  ", 3), ("-1", None), ("x ", 0), ("In ner", -1)]
    df = spark.createDataFrame(rows, "t string, n bigint")
    got = [tuple(r) for r in clean_tables(df).collect()]
    assert got == [("a", None), (None, -2), (None, 3), ("-1", None), ("x", 0), ("In ner", None)]


text = st.one_of(st.none(), st.text(alphabet=" \t aZé-1Desconegut", max_size=12))
number = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(text, number), min_size=1, max_size=30))
def test_cleaning_is_idempotent_and_keeps_rows(spark, rows):
    df = spark.createDataFrame(rows, "t string, n bigint")
    once = clean_tables(df)
    twice = clean_tables(once)
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)
    assert once.count() == len(rows)


def test_negated_filter_keeps_nulls_and_box_is_strict(spark):
    df = spark.createDataFrame([("Altres",), ("Zoo",), (None,)], "c string")
    assert sorted(drop_values(df, "c", ["Altres"]).collect(), key=str) == sorted([("Zoo",), (None,)], key=str)
    pts = spark.createDataFrame([(41.4, 2.1), (41.0, 2.1), (41.4, 2.5), (None, 2.1)], "lat double, lon double")
    assert [tuple(r) for r in pts.filter(in_box("lat", "lon", (41.0, 42.0), (2.0, 2.5))).collect()] == [(41.4, 2.1)]


def test_results_do_not_depend_on_partitioning(spark, sf01):
    from areapanel.sources.tables import StudyTables
    from areapanel.operators.lookup import Vocabulary

    t = StudyTables(spark, sf01)
    vocab = Vocabulary(t.vocabulary)
    one = indicators.incidents_by_area(t.incidents.repartition(1), vocab)
    four = indicators.incidents_by_area(t.incidents.repartition(4, "mes"), vocab)
    assert one.exceptAll(four).count() == 0 and four.exceptAll(one).count() == 0
    mix_one = jobs.place_mix_by_year(spark, sf01).repartition(1)
    assert mix_one.groupBy("anyo", "id_barrio").agg(F.sum("share").alias("s")).filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_apply_transforms_and_union(spark):
    from areapanel.operators.tables import apply_transforms, union_tables

    a = spark.createDataFrame([(1, "x")], "id bigint, s string")
    b = spark.createDataFrame([(2,)], "id bigint")
    out = apply_transforms(
        {"a": a, "b": b, "c": b},
        {"a": lambda df: df.filter("id > 0"), "b": lambda df: {"b1": df, "b2": df.limit(0)}},
    )
    assert sorted(out) == ["a", "b1", "b2", "c"]
    dropped = apply_transforms({"a": a, "c": b}, {"a": lambda df: df}, keep_untransformed=False)
    assert sorted(dropped) == ["a"]
    u = union_tables([a, b])
    assert sorted(tuple(r) for r in u.collect()) == [(1, "x"), (2, None)]
