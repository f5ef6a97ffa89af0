"""The study's first layer: every source transformed, cleaned and stored as a table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapanel.operators.clean import clean_tables
from areapanel.operators.lookup import Vocabulary
from areapanel.operators.tables import apply_transforms, union_tables
from areapanel.plans import indicators, places
from areapanel.plans.quality import column_profile


def registry_tables(registry: DataFrame) -> dict[str, DataFrame]:
    """The place-years of each registry as a table of its own, named as the registry.

    Registries are publications of the city, a dozen or so, so their names are
    listed first. The filter on a registry reaches the scan.
    """
    years = places.registry_years(registry)
    names = sorted(r.registro for r in registry.select("registro").distinct().collect())
    return {name: years.where(F.col("registro") == name).drop("registro", "id") for name in names}


def source_layer(sources: Mapping[str, DataFrame], vocab: Vocabulary, out: str) -> DataFrame:
    """Write the first layer below ``out``, replacing an earlier copy, and profile it.

    Each source has a transformation: three are kept as they are, repeated
    rows of the business census collapse, four are reduced to indicators, and
    the place registry is split by registry. Sources without one are left out.
    All tables are cleaned after it. ``sources["place_registry"]`` must carry
    the table order (see ``load_table``).

    Returns ``table_name``, ``column_name``, ``rows`` and ``nulls`` (NaN
    included) of the written tables.
    """
    keep = lambda df: df
    transforms = {
        "areas": keep,
        "population_rates": keep,
        "household_occupancy": keep,
        "business_census": DataFrame.distinct,
        "household_income": indicators.income_by_area,
        "rent_prices": lambda df: indicators.rent_by_area(df, vocab),
        "sale_prices": lambda df: indicators.sale_price_by_area(df, vocab),
        "incidents": indicators.incidents_by_type,
        "place_registry": registry_tables,
    }
    profiles = []
    for name, df in apply_transforms(sources, transforms, keep_untransformed=False).items():
        clean_tables(df).write.mode("overwrite").parquet(f"{out}/{name}")
        written = df.sparkSession.read.parquet(f"{out}/{name}")
        profiles.append(column_profile(name, written))
    return union_tables(profiles).select("table_name", "column_name", "rows", "nulls")
