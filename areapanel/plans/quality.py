"""Load checks: column profiles, first rows, and rows the jobs cannot use."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areapanel import presets
from areapanel.functions.scalar import DECIMAL_TEXT, strip_text
from areapanel.sources.tables import ORDER_COL

_FLOATING = (T.FloatType, T.DoubleType)


def _is_missing(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, _FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Row count, and type and null count of each column, of one table.

    One global aggregate (a partial count per task, then a merge of tiny
    buffers) gives every count; the columns are then generated from that
    single row. NaN counts as null in floating-point columns.
    """
    fields = [f for f in df.schema.fields if f.name != ORDER_COL]
    wide = df.agg(
        F.count("*").alias("_rows"),
        *[F.count_if(_is_missing(f)).alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_n{i}").alias("nulls"),
        )
        for i, f in enumerate(fields)
    ]
    return wide.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), F.inline(F.array(*entries))).select(
        "table_name",
        "column_name",
        "position",
        "data_type",
        "rows",
        "nulls",
        (F.col("rows") - F.col("nulls")).alias("non_null"),
    )


def source_quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every table: one row per (table, column)."""
    return _union_all([column_profile(name, df) for name, df in tables.items()])


def _first_files(df: DataFrame, n: int) -> DataFrame:
    """The files at the beginning of a table that have ``n`` rows together; others are not opened."""
    file = F.col(f"{ORDER_COL}.file")
    missing = n
    # the scan writes local paths with one slash, the listing with three
    names = sorted(name.replace("file:///", "file:/", 1) for name in df.inputFiles())
    for name in names[:-1]:
        missing -= df.where(file == name).limit(missing).count()
        if missing <= 0:
            return df.where(file <= name)
    return df


def preview_rows(tables: Mapping[str, DataFrame], n: int = 3) -> DataFrame:
    """The first ``n`` rows of each table in table order, as JSON objects.

    Tables must carry ``ORDER_COL``. Of each table only the files that hold its
    first rows are read, and they give a top-n by its order (a bounded
    ``TakeOrderedAndProject``, not a sort); the position window then runs
    over at most n rows per table.
    """
    frames = []
    for name, df in tables.items():
        cols = [c for c in df.columns if c != ORDER_COL]
        first = _first_files(df, n).orderBy(ORDER_COL).limit(n).select(
            F.lit(name).alias("table_name"),
            F.col(ORDER_COL).alias("_order"),
            F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}).alias("row_json"),
        )
        frames.append(first)
    rows = _union_all(frames)
    position = F.row_number().over(Window.partitionBy("table_name").orderBy("_order"))
    return rows.select("table_name", position.alias("position"), "row_json")


#: Measure column of each fact table checked by ``dropped_rows_report``.
MEASURES = {
    "household_income": "importe_eur_anyo",
    "rent_prices": "precio_mes",
    "sale_prices": "euros",
    "incidents": "num_incidentes",
    "vehicle_ages": "num_turismos",
}

#: Text values that stand for a missing measure once trimmed.
NULL_TOKENS = ("", "NA", "n.d.")


def _measure_state(field: T.StructField) -> Column:
    """'null', 'bad' or 'ok' for one measure value."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        s = strip_text(c)
        return (
            F.when(c.isNull() | s.isin(list(NULL_TOKENS)), F.lit("null"))
            .when(~s.rlike(DECIMAL_TEXT), F.lit("bad"))
            .otherwise(F.lit("ok"))
        )
    return F.when(_is_missing(field), F.lit("null")).otherwise(F.lit("ok"))


def dropped_rows_report(
    facts: Mapping[str, DataFrame],
    areas: DataFrame,
    measures: Mapping[str, str] = MEASURES,
    city_code: int = presets.CITY_AREA_CODE,
) -> DataFrame:
    """Count the fact rows the indicator jobs cannot use, by table and reason.

    Reasons, the first that applies: ``missing_area`` (null or -1 area),
    ``unknown_area`` (an area other than ``city_code`` that ``areas`` does
    not list), ``null_value`` (measure null, NaN, or text that trims to
    empty, ``NA`` or ``n.d.``) and ``bad_value`` (text that is not a
    number). Every fact table is first reduced to counts per
    (table, area, measure state) — a hot area collapses on the map side — so
    only those counts meet the areas in the join.
    """
    parts = []
    for name, df in facts.items():
        field = df.schema[measures[name]]
        parts.append(df.select(F.lit(name).alias("table_name"), "id_barrio", _measure_state(field).alias("state")))
    counted = _union_all(parts).groupBy("table_name", "id_barrio", "state").agg(F.count("*").alias("rows"))
    known = areas.select("id_barrio").distinct().withColumn("known", F.lit(True))
    joined = counted.join(known, "id_barrio", "left")
    area = F.col("id_barrio")
    reason = (
        F.when(area.isNull() | (area == -1), F.lit("missing_area"))
        .when((area != city_code) & F.col("known").isNull(), F.lit("unknown_area"))
        .when(F.col("state") == "null", F.lit("null_value"))
        .when(F.col("state") == "bad", F.lit("bad_value"))
    )
    return (
        joined.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .groupBy("table_name", "reason")
        .agg(F.sum("rows").alias("rows"))
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB).


def _dropped_sql() -> str:
    parts = []
    for name, measure in MEASURES.items():
        if name == "household_income":
            t = rf"regexp_replace({measure}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"
            state = (
                f"CASE WHEN {measure} IS NULL OR {t} IN ('', 'NA', 'n.d.') THEN 'null' "
                rf"WHEN NOT regexp_full_match({t}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'bad' ELSE 'ok' END"
            )
        elif name in ("rent_prices", "sale_prices"):
            state = f"CASE WHEN {measure} IS NULL OR isnan({measure}) THEN 'null' ELSE 'ok' END"
        else:
            state = f"CASE WHEN {measure} IS NULL THEN 'null' ELSE 'ok' END"
        parts.append(f"SELECT '{name}' AS table_name, id_barrio, {state} AS state FROM {name}")
    union = "\nUNION ALL\n".join(parts)
    return f"""
WITH f AS ({union}),
r AS (SELECT table_name, CASE
        WHEN id_barrio IS NULL OR id_barrio = -1 THEN 'missing_area'
        WHEN id_barrio <> 99 AND id_barrio NOT IN (SELECT id_barrio FROM areas) THEN 'unknown_area'
        WHEN state = 'null' THEN 'null_value'
        WHEN state = 'bad' THEN 'bad_value' END AS reason
      FROM f)
SELECT table_name, reason, count(*) AS rows FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""


DROPPED_ROWS_REPORT_SQL = _dropped_sql()
