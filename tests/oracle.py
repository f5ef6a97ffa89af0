"""Comparing a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        con.execute(
            f"CREATE VIEW {name}_ordered AS SELECT * FROM read_parquet('{path}', file_row_number = true)"
        )
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_matches(df, folder: str, sql: str, rel: float = 1e-9):
    """Spark ``df`` and DuckDB ``sql`` give the same multiset of rows."""
    cols, expected = duck(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    got_s = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    exp_s = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    for g, e in zip(got_s, exp_s):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)
