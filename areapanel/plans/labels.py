"""Source labels that the vocabulary does not know."""

from __future__ import annotations

from collections.abc import Mapping
from unicodedata import normalize

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areapanel.functions.scalar import strip_text
from areapanel.session import ship_by_value

ship_by_value(__name__)

#: Vocabulary domain -> (table, column, whether its job strips the label first).
LABEL_COLUMNS = {
    "registry": ("place_registry", "registro", False),
    "place_type": ("place_registry", "tipo_lugar", False),
    "activity": ("business_census", "nom_actividad", True),
    "incident": ("incidents", "nom_incidente", True),
    "vehicle_age": ("vehicle_ages", "antiguedad", False),
    "rent_measure": ("rent_prices", "tipo_valor", False),
    "sale_measure": ("sale_prices", "tipo_valor", False),
}


def loose_label(label: str) -> Column:
    """A label in lower case, with composed accents and single spaces, none of them outside."""

    def fold(labels: pd.Series) -> pd.Series:
        return labels.map(lambda x: normalize("NFC", x.lower()), na_action="ignore")

    return F.pandas_udf(fold, "string")(F.regexp_replace(strip_text(label), r"(?U)\s+", " "))


def unknown_labels(
    tables: Mapping[str, DataFrame],
    vocabulary: DataFrame,
    columns: Mapping[str, tuple[str, str, bool]] = LABEL_COLUMNS,
) -> DataFrame:
    """Labels that equal none of their domain's vocabulary labels, with their number of rows.

    ``suggestion`` is the one vocabulary label that differs only in case, white
    space or the way accents are written; null if there is none, or several.
    Null and empty labels are left out. Labels are counted before anything else
    happens to them, so only distinct ones are compared.
    """
    counts = []
    for domain, (table, column, strip) in columns.items():
        label = strip_text(column) if strip else F.col(column)
        labels = tables[table].select(F.lit(domain).alias("domain"), label.alias("label"))
        counts.append(labels.where(F.col("label") != "").groupBy("domain", "label").agg(F.count("*").alias("rows")))
    found = counts[0]
    for part in counts[1:]:
        found = found.unionByName(part)

    known = vocabulary.select("domain", "label").where(F.col("label").isNotNull())
    meant = (
        known.groupBy("domain", loose_label("label").alias("loose"))
        .agg(F.min("label").alias("suggestion"), F.max("label").alias("other"))
        .where("suggestion = other")
        .drop("other")
    )
    unknown = found.join(known, ["domain", "label"], "left_anti").withColumn("loose", loose_label("label"))
    return unknown.join(meant, ["domain", "loose"], "left").select("domain", "label", "rows", "suggestion")


UNKNOWN_LABELS_SQL = r"""
WITH found AS (
  SELECT 'registry' AS domain, registro AS label FROM place_registry
  UNION ALL SELECT 'place_type', tipo_lugar FROM place_registry
  UNION ALL SELECT 'activity', regexp_replace(nom_actividad, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') FROM business_census
  UNION ALL SELECT 'incident', regexp_replace(nom_incidente, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') FROM incidents
  UNION ALL SELECT 'vehicle_age', antiguedad FROM vehicle_ages
  UNION ALL SELECT 'rent_measure', tipo_valor FROM rent_prices
  UNION ALL SELECT 'sale_measure', tipo_valor FROM sale_prices),
loose AS (
  SELECT DISTINCT domain, label,
         regexp_replace(trim(regexp_replace(nfc_normalize(lower(label)), '[\s\p{Z}]+', ' ', 'g')), ' +', ' ', 'g') AS loose
  FROM (SELECT domain, label FROM found UNION ALL SELECT domain, label FROM vocabulary)),
known AS (SELECT DISTINCT v.domain, v.label, l.loose FROM vocabulary v JOIN loose l USING (domain, label))
SELECT f.domain, f.label, f.rows,
       (SELECT CASE WHEN count(*) = 1 THEN min(k.label) END FROM known k
        WHERE k.domain = f.domain AND k.loose = l.loose) AS suggestion
FROM (SELECT domain, label, count(*) AS rows FROM found WHERE label <> '' GROUP BY ALL) f
JOIN loose l USING (domain, label)
WHERE NOT EXISTS (SELECT 1 FROM vocabulary v WHERE v.domain = f.domain AND v.label = f.label)
"""
