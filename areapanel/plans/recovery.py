"""Area ids for source rows that only name their area."""

from __future__ import annotations

from collections.abc import Mapping
from unicodedata import normalize

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areapanel.functions.scalar import strip_text
from areapanel.session import ship_by_value

ship_by_value(__name__)


def folded_name(name: str) -> Column:
    """A name without surrounding white space, case, and the difference between composed and decomposed accents."""

    def fold(names: pd.Series) -> pd.Series:
        return names.map(lambda x: normalize("NFD", normalize("NFD", x).casefold()), na_action="ignore")

    return F.pandas_udf(fold, "string")(strip_text(name))


def recover_ids(rows: DataFrame, areas: DataFrame) -> DataFrame:
    """Give rows whose ``id_barrio`` is null or -1 the id of the one area that ``nom_barrio`` names.

    The id becomes null if no area has the name, or several have it. Other ids
    stay. Adds ``recovered``: whether the id was taken from the name.

    Only the distinct names of rows without an id are folded and matched. Rows
    that have an id take no part in the join.
    """
    missing = F.col("id_barrio").isNull() | (F.col("id_barrio") == -1)
    known = (
        areas.groupBy(folded_name("nom_barrio").alias("folded"))
        .agg(F.min("id_barrio").alias("found"), F.max("id_barrio").alias("last"))
        .where("found = last")
    )
    names = rows.where(missing).select("nom_barrio").distinct()
    names = names.withColumn("folded", folded_name("nom_barrio")).join(known, "folded").select("nom_barrio", "found")
    named = rows.where(missing).join(names, "nom_barrio", "left").withColumn("id_barrio", F.col("found"))
    kept = rows.where(~missing).withColumn("recovered", F.lit(False))
    return kept.unionByName(named.withColumn("recovered", F.col("found").isNotNull()).drop("found"))


def recover_area_ids(tables: Mapping[str, DataFrame], areas: DataFrame, out: str) -> DataFrame:
    """Write each table below ``out`` with recovered area ids, and count its rows per area.

    Returns ``table_name``, ``id_barrio``, ``rows`` and ``recovered``, the rows
    that took their id from the name.
    """
    counts = []
    for name, rows in tables.items():
        found = recover_ids(rows, areas)
        found.select(*rows.columns).write.mode("overwrite").parquet(f"{out}/{name}")
        counts.append(found.select(F.lit(name).alias("table_name"), "id_barrio", "recovered"))
    stacked = counts[0]
    for part in counts[1:]:
        stacked = stacked.unionByName(part)
    return stacked.groupBy("table_name", "id_barrio").agg(
        F.count("*").alias("rows"), F.count_if("recovered").alias("recovered")
    )
