"""Operations over named sets of tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

Transform = Callable[[DataFrame], "DataFrame | Mapping[str, DataFrame]"]


def apply_transforms(
    tables: Mapping[str, DataFrame],
    transforms: Mapping[str, Transform],
    keep_untransformed: bool = True,
) -> dict[str, DataFrame]:
    """Apply a function per named table; each returns one table or several.

    A function may return a DataFrame (kept under the table's name) or a
    mapping of new names to DataFrames (all kept). Tables without a function
    are passed through, or dropped when ``keep_untransformed`` is false.
    Everything stays lazy.
    """
    out: dict[str, DataFrame] = {}
    for name, df in tables.items():
        fn = transforms.get(name)
        if fn is None:
            if keep_untransformed:
                out[name] = df
            continue
        result = fn(df)
        if isinstance(result, DataFrame):
            out[name] = result
        else:
            out.update(result)
    return out


def union_tables(tables: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column missing from a table is null there."""
    out = tables[0]
    for df in tables[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
