"""Keep a stored panel up to date as yearly source data arrives.

The long panel is stored as one table per year. A delivery holds whole years of
some sources, new or corrected; only the panel years that it touches are built
and published again.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areapanel import presets
from areapanel.operators.lookup import Vocabulary
from areapanel.operators.tables import union_tables
from areapanel.plans import indicators
from areapanel.plans.panel import build_panel, panel_long
from areapanel.sources.store import TableStore

STUDY_YEARS = range(presets.STUDY_YEARS[0], presets.STUDY_YEARS[1] + 1)


def delivered_years(rows: DataFrame) -> list[int]:
    return sorted(r.anyo for r in rows.select("anyo").distinct().collect())


def replace_years(sources: Mapping[str, DataFrame], delivery: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The sources after a delivery: for each source and year it holds, its rows replace all earlier ones."""
    merged = dict(sources)
    for name, rows in delivery.items():
        kept = sources[name].where(~F.col("anyo").isin(delivered_years(rows)))
        merged[name] = kept.unionByName(rows)
    return merged


def store_panel_years(
    store: TableStore, areas: DataFrame, sources: Mapping[str, DataFrame], vocab: Vocabulary, years: Iterable[int] = STUDY_YEARS
) -> None:
    """Build the long panel of each of ``years`` from the six yearly sources and publish it in ``store``."""
    no_places = areas.sparkSession.createDataFrame([], "anyo long, id_barrio long, categoria_lugar string, places long")
    for year in years:
        panel = build_panel(
            areas=areas,
            incidents=indicators.incidents_by_area(sources["incidents"], vocab),
            rates=indicators.conform_indicators(sources["population_rates"], sources["household_occupancy"]),
            rent=indicators.rent_by_area(sources["rent_prices"], vocab),
            sale=indicators.sale_price_by_area(sources["sale_prices"], vocab),
            income=indicators.income_by_area(sources["household_income"]),
            place_counts=no_places,
            years=(year, year),
        )
        store.write(f"panel/{year}", panel_long(panel))


def apply_delivery(
    store: TableStore,
    areas: DataFrame,
    sources: Mapping[str, DataFrame],
    delivery: Mapping[str, DataFrame],
    vocab: Vocabulary,
) -> dict[str, DataFrame]:
    """Bring the stored panel up to date with a delivery, and return the sources after it.

    Years that the delivery does not hold keep their stored tables. Applying a
    delivery again gives the same panel.
    """
    merged = replace_years(sources, delivery)
    touched = {year for rows in delivery.values() for year in delivered_years(rows)}
    store_panel_years(store, areas, merged, vocab, sorted(touched.intersection(STUDY_YEARS)))
    return merged


def stored_panel(store: TableStore, years: Iterable[int] = STUDY_YEARS) -> DataFrame:
    """The stored panel of all ``years``."""
    return union_tables([store.read(f"panel/{year}") for year in years])
