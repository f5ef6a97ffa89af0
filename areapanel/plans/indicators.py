"""Per-source indicator jobs: one row per area and year (or finer).

Each job reads one raw fact table, aggregates it to the panel's grain and
names the indicator as the panel expects. All of them are a filter and a
hash aggregate with a map-side partial step, so a hot area or repeated rows
are collapsed before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapanel.functions.scalar import (
    decimal_text,
    null_nan,
    round_half_even,
    strip_text,
    whole_number_text,
)
from areapanel.operators.lookup import Vocabulary, recode

#: Panel keys of every indicator table.
AREA_YEAR = ["anyo", "id_barrio"]

#: Columns of the population rates table that become indicators.
RATE_INDICATORS = ("tasa_natalidad_mil_habitantes", "inmigracion_mil_hab")

#: Code some sources use for "no area" in ``id_barrio``.
MISSING_AREA_CODE = -1


# --------------------------------------------------------------------------
# income


def income_by_area(household_income: DataFrame) -> DataFrame:
    """Mean yearly household income per area and year.

    Census-section rows carry the income as raw text; it is parsed as a
    decimal number and truncated toward zero (``'12345.0'`` gives 12345).
    Empty, ``NA``, ``n.d.`` and other non-numbers are null; the sentinel -1
    parses and counts. Rows without an area are dropped and repeated rows
    count each time. ``renta`` is the mean rounded half to even to 2 places.
    """
    parsed = household_income.filter(F.col("id_barrio").isNotNull()).select(
        "anyo", "id_barrio", whole_number_text("importe_eur_anyo").alias("importe")
    )
    return parsed.groupBy(*AREA_YEAR).agg(round_half_even(F.avg("importe")).alias("renta"))


INCOME_BY_AREA_SQL = r"""
SELECT anyo, id_barrio,
       round_even(avg(CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                           THEN CAST(trunc(CAST(t AS DOUBLE)) AS BIGINT) END), 2) AS renta
FROM (SELECT anyo, id_barrio,
             regexp_replace(importe_eur_anyo, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS t
      FROM household_income WHERE id_barrio IS NOT NULL)
GROUP BY anyo, id_barrio
"""


# --------------------------------------------------------------------------
# rent


def _rent_rows(rent_prices: DataFrame, vocab: Vocabulary) -> DataFrame:
    measures = vocab.categories("rent_measure")
    monthly = sorted(k for k, v in measures.items() if v == "precio_mes")
    per_m2 = sorted(k for k, v in measures.items() if v == "precio_mes_m2")
    label = F.col("tipo_valor")
    return rent_prices.filter(
        F.col("id_barrio").isNotNull() & label.isin(monthly + per_m2)
    ).select(
        "anyo",
        "trimestre",
        "id_barrio",
        label.isin(monthly).alias("is_monthly"),
        label.isin(per_m2).alias("is_m2"),
        null_nan("precio_mes").alias("price"),
    )


def rent_by_area(rent_prices: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Mean monthly rent and rent per m² per area and year.

    Measure labels come from the ``rent_measure`` vocabulary and match
    exactly. NaN prices are null. Both means are taken over the quarters and
    rounded half to even; an area-year is kept only if it published at least
    one row of each measure, even when one of the means is null.
    """
    rows = _rent_rows(rent_prices, vocab)
    agg = rows.groupBy(*AREA_YEAR).agg(
        F.avg(F.when(F.col("is_monthly"), F.col("price"))).alias("monthly"),
        F.avg(F.when(F.col("is_m2"), F.col("price"))).alias("per_m2"),
        F.max("is_monthly").alias("has_monthly"),
        F.max("is_m2").alias("has_m2"),
    )
    return agg.filter(F.col("has_monthly") & F.col("has_m2")).select(
        *AREA_YEAR,
        round_half_even("monthly").alias("precio_mes"),
        round_half_even("per_m2").alias("precio_alquiler_mes_m2"),
    )


def rent_by_quarter(rent_prices: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Quarterly monthly rent and rent per m² per area, one row per quarter published."""
    rows = _rent_rows(rent_prices, vocab)
    return rows.groupBy("anyo", "trimestre", "id_barrio").agg(
        round_half_even(F.avg(F.when(F.col("is_monthly"), F.col("price")))).alias("precio_mes"),
        round_half_even(F.avg(F.when(F.col("is_m2"), F.col("price")))).alias("precio_alquiler_mes_m2"),
    )


def _rent_measure_sql(grain: str, keep_both: bool) -> str:
    having = "HAVING bool_or(is_monthly) AND bool_or(is_m2)" if keep_both else ""
    return rf"""
WITH m AS (SELECT label, category FROM vocabulary WHERE domain = 'rent_measure' AND keep),
r AS (SELECT p.anyo, p.trimestre, p.id_barrio,
             m.category = 'precio_mes' AS is_monthly, m.category = 'precio_mes_m2' AS is_m2,
             CASE WHEN isnan(p.precio_mes) THEN NULL ELSE p.precio_mes END AS price
      FROM rent_prices p JOIN m ON p.tipo_valor = m.label
      WHERE p.id_barrio IS NOT NULL)
SELECT {grain},
       round_even(avg(CASE WHEN is_monthly THEN price END), 2) AS precio_mes,
       round_even(avg(CASE WHEN is_m2 THEN price END), 2) AS precio_alquiler_mes_m2
FROM r GROUP BY {grain} {having}
"""


RENT_BY_AREA_SQL = _rent_measure_sql("anyo, id_barrio", keep_both=True)
RENT_BY_QUARTER_SQL = _rent_measure_sql("anyo, trimestre, id_barrio", keep_both=False)


# --------------------------------------------------------------------------
# sale prices


def sale_price_by_area(sale_prices: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Mean sale price per built m² per area and year, over all publication terms.

    Only the one measure the vocabulary keeps (``sale_measure``, keep true)
    counts; several terms and repeated rows all enter the mean, which is
    not rounded.
    """
    labels = vocab.labels("sale_measure", keep=True)
    rows = sale_prices.filter(F.col("id_barrio").isNotNull() & F.col("tipo_valor").isin(labels))
    return rows.groupBy(*AREA_YEAR).agg(F.avg(null_nan("euros")).alias("precio_compra_venta_m2"))


SALE_PRICE_BY_AREA_SQL = r"""
SELECT anyo, id_barrio, avg(CASE WHEN isnan(euros) THEN NULL ELSE euros END) AS precio_compra_venta_m2
FROM sale_prices
WHERE id_barrio IS NOT NULL
  AND tipo_valor IN (SELECT label FROM vocabulary WHERE domain = 'sale_measure' AND keep)
GROUP BY anyo, id_barrio
"""


# --------------------------------------------------------------------------
# incidents


def _incident_rows(incidents: DataFrame) -> DataFrame:
    # plain comparisons on the raw column, so the scan can skip rows by them
    has_area = F.col("id_barrio").isNotNull() & (F.col("id_barrio") != MISSING_AREA_CODE)
    return incidents.filter(has_area).select(
        "anyo",
        "mes",
        "cod_incidente",
        strip_text("nom_incidente").alias("nom_incidente"),
        "id_barrio",
        F.coalesce(F.col("num_incidentes"), F.lit(0)).alias("num_incidentes"),
    )


def counted_incidents(incidents: DataFrame, vocab: Vocabulary) -> DataFrame:
    counted = vocab.labels("incident", keep=True)
    return _incident_rows(incidents).filter(F.col("nom_incidente").isin(counted))


def incidents_by_type(incidents: DataFrame) -> DataFrame:
    """Yearly incidents per area and incident type, every type kept.

    Type names are trimmed but keep their case. ``id_barrio`` -1 is missing
    and dropped; area 99 stays. Null counts add 0.
    """
    return (
        _incident_rows(incidents)
        .groupBy("anyo", "id_barrio", "cod_incidente", "nom_incidente")
        .agg(F.sum("num_incidentes").alias("num_incidentes"))
    )


def incidents_by_area(incidents: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Yearly number of incidents of the counted types per area.

    Counted types are the ``incident`` vocabulary labels kept by the study,
    matched exactly after trimming (case and accents included).
    """
    return (
        counted_incidents(incidents, vocab)
        .groupBy(*AREA_YEAR)
        .agg(F.sum("num_incidentes").alias("num_incidentes"))
    )


def incidents_by_month(incidents: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Monthly incidents of the counted types per area; sums to ``incidents_by_area``."""
    return (
        counted_incidents(incidents, vocab)
        .groupBy("anyo", "mes", "id_barrio")
        .agg(F.sum("num_incidentes").alias("num_incidentes"))
    )


_INCIDENT_ROWS_SQL = r"""
SELECT anyo, mes, cod_incidente,
       regexp_replace(nom_incidente, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS nom_incidente,
       id_barrio, coalesce(num_incidentes, 0) AS n
FROM incidents WHERE id_barrio IS NOT NULL AND id_barrio <> -1
"""

INCIDENTS_BY_TYPE_SQL = f"""
SELECT anyo, id_barrio, cod_incidente, nom_incidente, CAST(sum(n) AS BIGINT) AS num_incidentes
FROM ({_INCIDENT_ROWS_SQL}) GROUP BY ALL
"""

_COUNTED_SQL = f"""
SELECT * FROM ({_INCIDENT_ROWS_SQL})
WHERE nom_incidente IN (SELECT label FROM vocabulary WHERE domain = 'incident' AND keep)
"""

INCIDENTS_BY_AREA_SQL = f"""
SELECT anyo, id_barrio, CAST(sum(n) AS BIGINT) AS num_incidentes FROM ({_COUNTED_SQL}) GROUP BY ALL
"""

INCIDENTS_BY_MONTH_SQL = f"""
SELECT anyo, mes, id_barrio, CAST(sum(n) AS BIGINT) AS num_incidentes FROM ({_COUNTED_SQL}) GROUP BY ALL
"""


# --------------------------------------------------------------------------
# vehicle ages


def vehicle_age_mix(vehicle_ages: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Share of cars in each age band per area and year, one column per band.

    Age labels map exactly to bands through the ``vehicle_age`` vocabulary;
    other labels drop out. A band's value is the *mean* of its rows' counts,
    and its share is that value over the sum of the area-year's band values,
    rounded half to even; null when the value is null or the sum is 0.
    """
    bands_of = vocab.categories("vehicle_age")
    bands = sorted(set(bands_of.values()))
    rows = vehicle_ages.filter(
        F.col("id_barrio").isNotNull() & F.col("antiguedad").isin(sorted(bands_of))
    ).select("anyo", "id_barrio", recode("antiguedad", bands_of).alias("band"), "num_turismos")
    per_band = rows.groupBy(*AREA_YEAR, "band").agg(F.avg("num_turismos").alias("value"))
    wide = per_band.groupBy(*AREA_YEAR).agg(
        F.sum("value").alias("total"),
        *[F.max(F.when(F.col("band") == b, F.col("value"))).alias(b) for b in bands],
    )
    total = F.col("total")
    return wide.select(
        *AREA_YEAR,
        *[
            round_half_even(F.when(total != 0, F.col(b) / total)).alias(f"vehic_antig_{b}")
            for b in bands
        ],
    )


VEHICLE_AGE_MIX_SQL = r"""
WITH b AS (SELECT label, category FROM vocabulary WHERE domain = 'vehicle_age' AND keep),
v AS (SELECT anyo, id_barrio, b.category AS band, avg(num_turismos) AS value
      FROM vehicle_ages JOIN b ON antiguedad = b.label
      WHERE id_barrio IS NOT NULL GROUP BY ALL),
t AS (SELECT anyo, id_barrio, sum(value) AS total FROM v GROUP BY ALL)
SELECT t.anyo, t.id_barrio,
  round_even(max(CASE WHEN band = '0005_anyos' THEN value END) / nullif(total, 0), 2) AS vehic_antig_0005_anyos,
  round_even(max(CASE WHEN band = '0611_anyos' THEN value END) / nullif(total, 0), 2) AS vehic_antig_0611_anyos,
  round_even(max(CASE WHEN band = '1120_anyos' THEN value END) / nullif(total, 0), 2) AS vehic_antig_1120_anyos,
  round_even(max(CASE WHEN band = '20_anyos' THEN value END) / nullif(total, 0), 2) AS vehic_antig_20_anyos
FROM t JOIN v USING (anyo, id_barrio) GROUP BY t.anyo, t.id_barrio, t.total
"""


# --------------------------------------------------------------------------
# rates and occupancy


def _count_text(c):
    """Raw count text as a whole number; the sentinel -1 is null."""
    v = whole_number_text(c)
    return F.when(v != MISSING_AREA_CODE, v)


def _decimal_count_text(c):
    v = decimal_text(c)
    return F.when(v != MISSING_AREA_CODE, v)


def conform_indicators(population_rates: DataFrame, household_occupancy: DataFrame) -> DataFrame:
    """Birth and immigration rates and household occupancy per area and year.

    Rates: -1 and NaN are null, ``indicador`` names the column. Occupancy:
    the raw text counts are trimmed; empty, ``NA``, ``Desconegut``, -1 and
    other non-numbers are null; population and dwellings are truncated to
    whole numbers. Both inputs are stacked and reduced in a single
    aggregation on (anyo, id_barrio), so the merge costs one shuffle instead
    of a full outer join, and the largest non-null value wins where a key
    repeats.
    """
    valor = F.col("valor")
    clean_valor = F.when(~F.isnan(valor) & (valor != -1), valor)
    nulls = {
        "tasa_natalidad_mil_habitantes": F.lit(None).cast("double"),
        "inmigracion_mil_hab": F.lit(None).cast("double"),
        "poblacion": F.lit(None).cast("bigint"),
        "num_domicilios": F.lit(None).cast("bigint"),
        "num_personas_por_domicilio": F.lit(None).cast("double"),
    }
    rates = population_rates.filter(F.col("id_barrio").isNotNull()).select(
        *AREA_YEAR,
        *[
            F.when(F.col("indicador") == name, clean_valor).alias(name)
            if name in RATE_INDICATORS
            else col.alias(name)
            for name, col in nulls.items()
        ],
    )
    occupancy = household_occupancy.filter(F.col("id_barrio").isNotNull()).select(
        *AREA_YEAR,
        nulls["tasa_natalidad_mil_habitantes"].alias("tasa_natalidad_mil_habitantes"),
        nulls["inmigracion_mil_hab"].alias("inmigracion_mil_hab"),
        _count_text("poblacion").alias("poblacion"),
        _count_text("num_domicilios").alias("num_domicilios"),
        _decimal_count_text("num_personas_por_domicilio").alias("num_personas_por_domicilio"),
    )
    stacked = rates.unionByName(occupancy)
    return stacked.groupBy(*AREA_YEAR).agg(*[F.max(c).alias(c) for c in nulls])


CONFORM_INDICATORS_SQL = r"""
WITH o AS (
  SELECT anyo, id_barrio,
         regexp_replace(poblacion, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS p,
         regexp_replace(num_domicilios, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS d,
         regexp_replace(num_personas_por_domicilio, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS q
  FROM household_occupancy WHERE id_barrio IS NOT NULL),
oc AS (
  SELECT anyo, id_barrio,
    CASE WHEN regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(CAST(p AS DOUBLE)) AS BIGINT) END AS p,
    CASE WHEN regexp_full_match(d, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(CAST(d AS DOUBLE)) AS BIGINT) END AS d,
    CASE WHEN regexp_full_match(q, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(q AS DOUBLE) END AS q
  FROM o),
u AS (
  SELECT anyo, id_barrio,
    CASE WHEN indicador = 'tasa_natalidad_mil_habitantes' AND NOT isnan(valor) AND valor <> -1 THEN valor END AS b,
    CASE WHEN indicador = 'inmigracion_mil_hab' AND NOT isnan(valor) AND valor <> -1 THEN valor END AS i,
    NULL::BIGINT AS p, NULL::BIGINT AS d, NULL::DOUBLE AS q
  FROM population_rates WHERE id_barrio IS NOT NULL
  UNION ALL
  SELECT anyo, id_barrio, NULL, NULL,
    CASE WHEN p <> -1 THEN p END, CASE WHEN d <> -1 THEN d END, CASE WHEN q <> -1 THEN q END
  FROM oc)
SELECT anyo, id_barrio, max(b) AS tasa_natalidad_mil_habitantes, max(i) AS inmigracion_mil_hab,
       max(p) AS poblacion, max(d) AS num_domicilios, max(q) AS num_personas_por_domicilio
FROM u GROUP BY anyo, id_barrio
"""
