"""Load checks against DuckDB and a direct reading of the tables."""

from __future__ import annotations

import json
import math
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from areapanel import jobs
from areapanel.plans import quality
from areapanel.sources.tables import SOURCE_TABLES, load_table
from tests.oracle import assert_matches


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_dropped_rows_report(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches(jobs.dropped_rows_report(spark, folder), folder, quality.DROPPED_ROWS_REPORT_SQL)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_source_quality_report(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r.table_name, r.column_name): r for r in jobs.source_quality_report(spark, folder).collect()}
    for name in SOURCE_TABLES:
        table = pq.read_table(f"{folder}/{name}.parquet").to_pandas()
        for pos, col in enumerate(table.columns, start=1):
            row = got[(name, col)]
            values = table[col]
            nulls = int(values.isna().sum())
            assert (row.position, row.rows, row.nulls, row.non_null) == (pos, len(table), nulls, len(table) - nulls)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b)
    return a == b


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_preview_rows(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r.table_name, r.position): json.loads(r.row_json) for r in jobs.preview_rows(spark, folder).collect()}
    for name in SOURCE_TABLES:
        head = pq.read_table(f"{folder}/{name}.parquet").slice(0, 3).to_pylist()
        assert len([k for k in got if k[0] == name]) == len(head)
        for pos, expected in enumerate(head, start=1):
            row = got[(name, pos)]
            assert row.keys() == expected.keys()
            assert all(_same(row[k], expected[k]) for k in expected), (name, pos)


def test_preview_opens_only_the_first_files(spark):
    folder = tempfile.mkdtemp(prefix="preview-")
    for part in range(5):
        rows = spark.range(part * 2, part * 2 + 2).coalesce(1)
        rows.write.mode("append").parquet(f"{folder}/t.parquet")
    names = sorted(name for name in os.listdir(f"{folder}/t.parquet") if name.endswith(".parquet"))
    table = load_table(spark, folder, "t", with_order=True)
    expected = [pq.read_table(f"{folder}/t.parquet/{name}").column("id").to_pylist() for name in names]
    for name in names[2:]:  # whatever reads these fails
        with open(f"{folder}/t.parquet/{name}", "r+b") as file:
            file.write(b"made-up damage")
            file.truncate(14)
    got = quality.preview_rows({"t": table}, 3).orderBy("position").collect()
    assert [json.loads(r.row_json)["id"] for r in got] == (expected[0] + expected[1])[:3]
