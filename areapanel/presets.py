"""The study's parameters, as data.

Taxonomies (labels, categories, deny-lists) are not here: they come from the
``vocabulary`` source table. What is here are the choices of the study
itself: its years, the city's coordinate box, the indicators it compares and
clusters, and the registry load filters.
"""

from __future__ import annotations

#: First and last year of the study, inclusive.
STUDY_YEARS = (2015, 2018)

#: Base and end year of the change rankings and the typology.
BASE_YEAR, END_YEAR = 2015, 2018

#: Registry rows must fall strictly inside this latitude / longitude box.
CITY_LAT = (41.0, 42.0)
CITY_LON = (2.0, 2.5)

#: Rows a registry keeps at load time: registry -> {column: allowed values}.
REGISTRY_LOAD_FILTERS = {"restaurants": {"tipo_lugar": ("Restaurants",)}}

#: Area code the sources use for "no area" / the city as a whole.
CITY_AREA_CODE = 99

#: The nine panel indicators, in panel order.
KPIS = (
    "num_incidentes",
    "inmigracion_mil_hab",
    "tasa_natalidad_mil_habitantes",
    "poblacion",
    "num_domicilios",
    "num_personas_por_domicilio",
    "precio_alquiler_mes_m2",
    "precio_compra_venta_m2",
    "renta",
)

#: Indicators whose 2015 -> 2018 change describes an area in the typology.
CLUSTER_KPIS = (
    "num_incidentes",
    "inmigracion_mil_hab",
    "tasa_natalidad_mil_habitantes",
    "num_personas_por_domicilio",
    "precio_alquiler_mes_m2",
    "precio_compra_venta_m2",
    "renta",
)

#: Changes left out of the k-means fit (highly correlated with the others).
FIT_EXCLUDE = ("inmigracion_mil_hab",)

#: Rankings keep an area for this indicator only above this base value.
KPI_MIN_BASE = {"num_incidentes": 1000}

#: The eleven business categories of the census, in report order.
BUSINESS_CATEGORIES = (
    "alojamiento",
    "culto",
    "deporte",
    "restaurantes",
    "ocio_cultura",
    "ropa_cc",
    "sanidad",
    "educacion",
    "estet_peluq",
    "neg_trad",
    "alim_super",
)

#: Cluster counts of the typology and the range of its k sweeps.
TYPOLOGY_KS = (3, 4)
SWEEP_KS = tuple(range(2, 10))

#: The study's fixed renaming of its k = 4 cluster ids.
K4_RELABEL = {0: 2, 2: 0, 1: 3, 3: 1}
