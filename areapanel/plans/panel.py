"""The area x year panel and the views derived from it.

The panel has one row per area (from the land-area table) and year in which
the area has counted incidents, within the study years, with nine
indicators and the number of active places per place category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapanel import presets
from areapanel.functions.scalar import round_half_even, year_start_date
from areapanel.operators.stats import pairwise_correlation, scalar_row

AREA_YEAR = ["anyo", "id_barrio"]

#: Indicator columns of the panel and their types, in panel order.
KPI_TYPES = {
    "num_incidentes": "bigint",
    "inmigracion_mil_hab": "double",
    "tasa_natalidad_mil_habitantes": "double",
    "poblacion": "bigint",
    "num_domicilios": "bigint",
    "num_personas_por_domicilio": "double",
    "precio_alquiler_mes_m2": "double",
    "precio_compra_venta_m2": "double",
    "renta": "double",
}

OTHER_PLACES = "struct<categoria_lugar:string,places:bigint>"

#: Place categories with a count column of their own; a panel lists all others in ``num_ubic_otros``.
PLACE_CATEGORIES = (
    "ocio",
    "gastronomia",
    "cultura",
    "sanidad",
    "hoteles",
    "deporte",
    "lugares_culto",
    "parques_jardines",
    "roba_amiga",
    "centros_comerciales",
)


def build_panel(
    areas: DataFrame,
    incidents: DataFrame,
    rates: DataFrame,
    rent: DataFrame,
    sale: DataFrame,
    income: DataFrame,
    place_counts: DataFrame,
    years: tuple[int, int] = presets.STUDY_YEARS,
    city_code: int = presets.CITY_AREA_CODE,
    categories: tuple[str, ...] = PLACE_CATEGORIES,
) -> DataFrame:
    """Join the indicator tables into the area x year panel.

    Inputs are the per-source indicator tables, each unique on
    (anyo, id_barrio): ``incidents`` (num_incidentes), ``rates`` (the two
    rates and the three occupancy counts), ``rent``
    (precio_alquiler_mes_m2), ``sale`` (precio_compra_venta_m2), ``income``
    (renta) and ``place_counts`` (anyo, id_barrio, categoria_lugar, places).

    Rather than a chain of seven left joins, every input is projected onto
    the panel's columns and the stack is reduced by one aggregation on
    (anyo, id_barrio): a single shuffle of already aggregated rows whatever
    the number of sources, after which the areas are joined once on
    id_barrio. The year filter is pushed through the union into each
    source's scan.

    A key is kept when its area is in ``areas`` (and is not ``city_code``)
    and it has an incidents row: the incidents table supplies the panel's
    years. Place counts are 0 for a category the area-year lacks, but all
    null when the area-year has no active place at all. Categories other than
    ``categories`` are listed with their counts in ``num_ubic_otros``. Birth and
    immigration rates are rounded half to even to 2 places.
    """
    ubic = [f"num_ubic_{c}" for c in categories]
    columns = {**KPI_TYPES, **{u: "bigint" for u in ubic}, "otro": OTHER_PLACES, "has_incidents": "boolean", "has_places": "boolean"}

    def project(df: DataFrame, values: dict) -> DataFrame:
        return df.select(
            *AREA_YEAR,
            *[(values[c] if c in values else F.lit(None)).cast(t).alias(c) for c, t in columns.items()],
        )

    parts = [
        project(incidents, {"num_incidentes": F.col("num_incidentes"), "has_incidents": F.lit(True)}),
        project(rates, {c: F.col(c) for c in (
            "inmigracion_mil_hab", "tasa_natalidad_mil_habitantes", "poblacion",
            "num_domicilios", "num_personas_por_domicilio")}),
        project(rent, {"precio_alquiler_mes_m2": F.col("precio_alquiler_mes_m2")}),
        project(sale, {"precio_compra_venta_m2": F.col("precio_compra_venta_m2")}),
        project(income, {"renta": F.col("renta")}),
        project(place_counts, {
            **{u: F.when(F.col("categoria_lugar") == c, F.col("places")) for u, c in zip(ubic, categories)},
            "otro": F.when(~F.col("categoria_lugar").isin(*categories), F.struct("categoria_lugar", "places")),
            "has_places": F.lit(True),
        }),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    stacked = stacked.filter(F.col("anyo").between(*years) & (F.col("id_barrio") != city_code))

    has_places = F.coalesce(F.max("has_places"), F.lit(False))
    keyed = stacked.groupBy(*AREA_YEAR).agg(
        F.max("has_incidents").alias("has_incidents"),
        *[F.max(c).alias(c) for c in KPI_TYPES],
        *[F.when(has_places, F.coalesce(F.sum(u), F.lit(0)).cast("bigint")).alias(u) for u in ubic],
        F.when(has_places, F.array_sort(F.collect_list("otro"))).alias("num_ubic_otros"),
    ).filter(F.col("has_incidents"))

    area_cols = areas.select("id_barrio", "nom_barrio", "superficie_ha")
    panel = area_cols.join(keyed, "id_barrio", "inner")
    return panel.select(
        "id_barrio",
        "nom_barrio",
        "superficie_ha",
        "anyo",
        "num_incidentes",
        round_half_even("inmigracion_mil_hab").alias("inmigracion_mil_hab"),
        round_half_even("tasa_natalidad_mil_habitantes").alias("tasa_natalidad_mil_habitantes"),
        *[c for c in KPI_TYPES if c not in ("num_incidentes", "inmigracion_mil_hab", "tasa_natalidad_mil_habitantes")],
        *ubic,
        "num_ubic_otros",
        year_start_date("anyo").alias("anyo_date"),
    )


def panel_long(panel: DataFrame, kpis=presets.KPIS) -> DataFrame:
    """The panel's indicators in long form: one row per area, year and indicator."""
    kpis = list(kpis)
    return panel.select(
        "id_barrio",
        "nom_barrio",
        "anyo",
        "anyo_date",
        *[F.col(k).cast("double").alias(k) for k in kpis],
    ).unpivot(["id_barrio", "nom_barrio", "anyo", "anyo_date"], kpis, "kpi", "value")


def panel_gaps_filled(
    areas: DataFrame, panel: DataFrame, years: tuple[int, int] = presets.STUDY_YEARS, kpis=presets.KPIS
) -> DataFrame:
    """Every area's indicators for every study year, with gaps filled from the area's other years.

    A gap between two values lies on the straight line between them; one before
    the first or after the last takes the nearest value. ``filled`` marks these. An
    indicator of which an area has no value at all stays null. Areas without a panel row
    appear, too.

    An area's few values of an indicator lie in one array, so a single
    grouping by area is enough for all years.
    """
    value = {k: F.col(k).cast("double") for k in kpis}
    known = panel.where(F.col("anyo").between(*years)).groupBy("id_barrio").agg(
        *[F.collect_list(F.when(v.isNotNull(), F.struct("anyo", v.alias("value")))).alias(k) for k, v in value.items()]
    )
    series = areas.select("id_barrio").distinct().join(known, "id_barrio", "left").select(
        "id_barrio", F.inline(F.array(*[F.struct(F.lit(k).alias("kpi"), F.col(k).alias("points")) for k in kpis]))
    )
    rows = series.withColumn("anyo", F.explode(F.sequence(*[F.lit(y).cast("bigint") for y in years])))
    near = rows.withColumns(
        {
            "before": F.array_max(F.filter("points", lambda p: p["anyo"] <= F.col("anyo"))),
            "after": F.array_min(F.filter("points", lambda p: p["anyo"] >= F.col("anyo"))),
        }
    )
    y0, v0, y1, v1 = (F.col(c) for c in ("before.anyo", "before.value", "after.anyo", "after.value"))
    between = v0 + (v1 - v0) * (F.col("anyo") - y0) / (y1 - y0)
    filled = F.when(y0 < y1, between).otherwise(F.coalesce(v0, v1))
    gap = F.coalesce(y0 != F.col("anyo"), F.lit(True))
    return near.select("id_barrio", "anyo", "kpi", filled.alias("value"), (gap & filled.isNotNull()).alias("filled"))


def panel_coverage(
    spark: SparkSession,
    areas: DataFrame,
    panel: DataFrame,
    years: tuple[int, int] = presets.STUDY_YEARS,
    kpis=presets.KPIS,
    city_code: int = presets.CITY_AREA_CODE,
) -> DataFrame:
    """How complete the panel is per study year and indicator.

    ``panel_rows`` counts the year's panel rows, ``with_value`` those with
    the indicator present, ``missing`` the rest, and ``absent_areas`` the
    areas (other than ``city_code``) with no panel row that year. Every
    (year, indicator) appears, even for a year without panel rows.
    """
    kpis = list(kpis)
    year_list = list(range(years[0], years[1] + 1))
    n_areas = scalar_row(areas.filter(F.col("id_barrio") != city_code).agg(F.count("*").alias("n")))["n"]
    per_year = (
        panel.filter(F.col("anyo").between(*years))
        .groupBy("anyo")
        .agg(
            F.count("*").alias("panel_rows"),
            F.count_distinct("id_barrio").alias("panel_areas"),
            *[F.count(k).alias(k) for k in kpis],
        )
    )
    counted = per_year.select(
        "anyo", "panel_rows", "panel_areas",
        F.inline(F.array(*[F.struct(F.lit(k).alias("kpi"), F.col(k).alias("with_value")) for k in kpis])),
    )
    spine = spark.range(1).select(
        F.explode(F.array(*[F.lit(y).cast("bigint") for y in year_list])).alias("anyo"),
    ).select("anyo", F.explode(F.array(*[F.lit(k) for k in kpis])).alias("kpi"))
    joined = spine.join(counted, ["anyo", "kpi"], "left")
    rows = F.coalesce(F.col("panel_rows"), F.lit(0)).cast("bigint")
    with_value = F.coalesce(F.col("with_value"), F.lit(0)).cast("bigint")
    return joined.select(
        "anyo",
        "kpi",
        rows.alias("panel_rows"),
        with_value.alias("with_value"),
        (rows - with_value).alias("missing"),
        (F.lit(n_areas) - F.coalesce(F.col("panel_areas"), F.lit(0))).cast("bigint").alias("absent_areas"),
    )


def kpi_levels_correlation(panel: DataFrame, years: tuple[int, int] = presets.STUDY_YEARS, kpis=presets.KPIS) -> DataFrame:
    """Pearson correlation between the indicator levels across areas, per year."""
    rows = panel.filter(F.col("anyo").between(*years))
    return pairwise_correlation(rows, kpis, group_cols=["anyo"])


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the panel's indicator columns.


def _panel_kpis_sql() -> str:
    from areapanel.plans import indicators as ind

    return f"""
WITH inc AS ({ind.INCIDENTS_BY_AREA_SQL}), ci AS ({ind.CONFORM_INDICATORS_SQL}),
rent AS ({ind.RENT_BY_AREA_SQL}), sale AS ({ind.SALE_PRICE_BY_AREA_SQL}), inc2 AS ({ind.INCOME_BY_AREA_SQL})
SELECT a.id_barrio, a.nom_barrio, a.superficie_ha, i.anyo, i.num_incidentes,
       round_even(c.inmigracion_mil_hab, 2) AS inmigracion_mil_hab,
       round_even(c.tasa_natalidad_mil_habitantes, 2) AS tasa_natalidad_mil_habitantes,
       c.poblacion, c.num_domicilios, c.num_personas_por_domicilio,
       r.precio_alquiler_mes_m2, s.precio_compra_venta_m2, m.renta,
       make_date(CAST(i.anyo AS INT), 1, 1) AS anyo_date
FROM areas a JOIN inc i ON a.id_barrio = i.id_barrio
LEFT JOIN ci c ON c.anyo = i.anyo AND c.id_barrio = i.id_barrio
LEFT JOIN rent r ON r.anyo = i.anyo AND r.id_barrio = i.id_barrio
LEFT JOIN sale s ON s.anyo = i.anyo AND s.id_barrio = i.id_barrio
LEFT JOIN inc2 m ON m.anyo = i.anyo AND m.id_barrio = i.id_barrio
WHERE a.id_barrio <> 99 AND i.anyo BETWEEN 2015 AND 2018
"""


PANEL_KPIS_SQL = _panel_kpis_sql()

PANEL_LONG_SQL = f"""
SELECT id_barrio, nom_barrio, anyo, anyo_date, kpi, value
FROM (SELECT id_barrio, nom_barrio, anyo, anyo_date,
             {', '.join(f'CAST({k} AS DOUBLE) AS {k}' for k in presets.KPIS)}
      FROM ({PANEL_KPIS_SQL}))
UNPIVOT INCLUDE NULLS (value FOR kpi IN ({', '.join(presets.KPIS)}))
"""

PANEL_GAPS_FILLED_SQL = f"""
WITH l AS (SELECT id_barrio, anyo, kpi, value FROM ({PANEL_LONG_SQL}) WHERE value IS NOT NULL),
s AS (SELECT id_barrio, anyo, kpi
      FROM (SELECT DISTINCT id_barrio FROM areas)
      CROSS JOIN (SELECT unnest(range(2015, 2019)) AS anyo)
      CROSS JOIN (SELECT unnest([{', '.join(f"'{k}'" for k in presets.KPIS)}]) AS kpi)),
n AS (SELECT s.*, (SELECT max(l.anyo) FROM l WHERE l.id_barrio = s.id_barrio AND l.kpi = s.kpi AND l.anyo <= s.anyo) AS y0,
             (SELECT min(l.anyo) FROM l WHERE l.id_barrio = s.id_barrio AND l.kpi = s.kpi AND l.anyo >= s.anyo) AS y1
      FROM s)
SELECT n.id_barrio, n.anyo, n.kpi,
       CASE WHEN y0 < y1 THEN a.value + (b.value - a.value) * (n.anyo - y0) / (y1 - y0)
            ELSE coalesce(a.value, b.value) END AS value,
       coalesce(a.value, b.value) IS NOT NULL AND y0 IS DISTINCT FROM n.anyo AS filled
FROM n LEFT JOIN l a ON a.id_barrio = n.id_barrio AND a.kpi = n.kpi AND a.anyo = y0
LEFT JOIN l b ON b.id_barrio = n.id_barrio AND b.kpi = n.kpi AND b.anyo = y1
"""

PANEL_COVERAGE_SQL = f"""
WITH l AS ({PANEL_LONG_SQL}),
y AS (SELECT unnest(range(2015, 2019)) AS anyo),
k AS (SELECT unnest([{', '.join(f"'{k}'" for k in presets.KPIS)}]) AS kpi),
c AS (SELECT anyo, kpi, count(*) AS panel_rows, count(value) AS with_value, count(DISTINCT id_barrio) AS pa
      FROM l GROUP BY ALL),
n AS (SELECT count(*) AS n FROM areas WHERE id_barrio <> 99)
SELECT y.anyo, k.kpi, CAST(coalesce(panel_rows, 0) AS BIGINT) AS panel_rows,
       CAST(coalesce(with_value, 0) AS BIGINT) AS with_value,
       CAST(coalesce(panel_rows, 0) - coalesce(with_value, 0) AS BIGINT) AS missing,
       CAST(n.n - coalesce(pa, 0) AS BIGINT) AS absent_areas
FROM y CROSS JOIN k CROSS JOIN n LEFT JOIN c ON c.anyo = y.anyo AND c.kpi = k.kpi
"""


def panel_features(shapes: DataFrame, panel: DataFrame) -> DataFrame:
    """The map shapes joined to every panel row of their area.

    A shape's ``barri``, read as a number, is the area's id. A shape whose area
    has no panel row gives one row that is null but for the shape's columns.
    """
    keyed = shapes.select("barri", "nom", "geometry", F.col("barri").try_cast("bigint").alias("id_barrio"))
    places = [c for c in panel.columns if c.startswith("num_ubic_")]
    values = [panel[c] for c in panel.columns if c not in ("nom_barrio", "superficie_ha", "anyo", "anyo_date", "id_barrio", *places)]
    joined = keyed.join(panel, keyed["id_barrio"] == panel["id_barrio"], "left")
    return joined.select(
        "barri", "nom", "geometry", panel["id_barrio"], "nom_barrio", "superficie_ha", "anyo", "anyo_date", *values, *places
    )
