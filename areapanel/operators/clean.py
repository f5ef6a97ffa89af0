"""Cleaning: trimming text and turning the sources' sentinels into nulls."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areapanel.functions.scalar import strip_text

#: Text values the sources use for "unknown" once trimmed.
TEXT_SENTINELS = ("", "Desconegut")

#: Numeric value the sources use for "unknown".
NUMBER_SENTINEL = -1

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def clean_tables(
    df: DataFrame,
    text_sentinels: Iterable[str] = TEXT_SENTINELS,
    number_sentinel: float = NUMBER_SENTINEL,
) -> DataFrame:
    """Trim every text column, then null the sentinels, in one projection.

    Text loses leading and trailing Unicode white space (inner spaces stay);
    trimmed text equal to a text sentinel becomes null. A numeric value equal
    to ``number_sentinel`` becomes null; the text ``'-1'`` is not numeric and
    stays. Columns, types and row count are unchanged, and cleaning twice
    equals cleaning once.
    """
    text_sentinels = list(text_sentinels)
    cols = {}
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            s = strip_text(c)
            cols[field.name] = F.when(~s.isin(text_sentinels), s)
        elif isinstance(field.dataType, _NUMERIC):
            cols[field.name] = F.when(c != F.lit(number_sentinel), c)
    if not cols:
        return df
    return df.withColumns(cols)


def drop_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Deny-list filter that keeps rows whose value is null."""
    c = F.col(column)
    return df.filter(c.isNull() | ~c.isin(list(values)))


def in_box(lat, lon, lat_range: tuple[float, float], lon_range: tuple[float, float]):
    """Strict bounding-box test; null coordinates fail."""
    lat, lon = F.col(lat), F.col(lon)
    return (
        (lat > F.lit(lat_range[0]))
        & (lat < F.lit(lat_range[1]))
        & (lon > F.lit(lon_range[0]))
        & (lon < F.lit(lon_range[1]))
    )


def clean_tables_sql(table: str, text_columns: list[str], number_columns: list[str], order: list[str]) -> str:
    """DuckDB SQL of ``clean_tables`` for one table (reference for tests)."""
    strip = r"regexp_replace({c}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"
    cols = []
    for c in order:
        if c in text_columns:
            s = strip.format(c=c)
            cols.append(f"CASE WHEN {s} IN ('', 'Desconegut') THEN NULL ELSE {s} END AS {c}")
        elif c in number_columns:
            cols.append(f"CASE WHEN {c} = -1 THEN NULL ELSE {c} END AS {c}")
        else:
            cols.append(c)
    return f"SELECT {', '.join(cols)} FROM {table}"


#: Reference SQL of ``clean_tables`` on household occupancy.
CLEAN_HOUSEHOLD_OCCUPANCY_SQL = clean_tables_sql(
    "household_occupancy",
    ["nom_barrio", "poblacion", "num_domicilios", "num_personas_por_domicilio"],
    ["anyo", "id_barrio"],
    ["anyo", "id_barrio", "nom_barrio", "poblacion", "num_domicilios", "num_personas_por_domicilio"],
)
