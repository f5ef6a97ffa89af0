"""The study's jobs, bound to a folder of source tables.

Each function takes a ``SparkSession`` and the folder holding the source
tables (``<folder>/<table>.parquet``) and returns the job's result as a lazy
``DataFrame``. The work itself lives in ``areapanel.plans``; this module
only wires tables to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areapanel.operators.clean import clean_tables as _clean
from areapanel.operators.lookup import Vocabulary
from areapanel import presets
from areapanel.plans import (
    census, evolution, forecast, indicators, labels, layer, panel, places, quality, recovery, shapes, study, typology,
)
from areapanel.sources import csv, geojson
from areapanel.session import scratch_folder
from areapanel.sources.tables import SOURCE_TABLES, StudyTables


def _tables(spark: SparkSession, folder: str) -> tuple[StudyTables, Vocabulary]:
    t = StudyTables(spark, folder)
    return t, Vocabulary(t.vocabulary)


def clean_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaning shown on household occupancy: trimmed text, sentinels as nulls."""
    return _clean(StudyTables(spark, folder).household_occupancy)


def income_by_area(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.income_by_area(StudyTables(spark, folder).household_income)


def rent_by_area(spark: SparkSession, folder: str) -> DataFrame:
    t, v = _tables(spark, folder)
    return indicators.rent_by_area(t.rent_prices, v)


def rent_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    t, v = _tables(spark, folder)
    return indicators.rent_by_quarter(t.rent_prices, v)


def sale_price_by_area(spark: SparkSession, folder: str) -> DataFrame:
    t, v = _tables(spark, folder)
    return indicators.sale_price_by_area(t.sale_prices, v)


def incidents_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.incidents_by_type(StudyTables(spark, folder).incidents)


def incidents_by_area(spark: SparkSession, folder: str) -> DataFrame:
    t, v = _tables(spark, folder)
    return indicators.incidents_by_area(t.incidents, v)


def incidents_by_month(spark: SparkSession, folder: str) -> DataFrame:
    t, v = _tables(spark, folder)
    return indicators.incidents_by_month(t.incidents, v)


def vehicle_age_mix(spark: SparkSession, folder: str) -> DataFrame:
    t, v = _tables(spark, folder)
    return indicators.vehicle_age_mix(t.vehicle_ages, v)


def conform_indicators(spark: SparkSession, folder: str) -> DataFrame:
    t = StudyTables(spark, folder)
    return indicators.conform_indicators(t.population_rates, t.household_occupancy)


# --------------------------------------------------------------------------
# place registries


def registry_years(spark: SparkSession, folder: str) -> DataFrame:
    return places.registry_years(StudyTables(spark, folder).ordered("place_registry"))


def places_by_year(spark: SparkSession, folder: str) -> DataFrame:
    t, v = _tables(spark, folder)
    return places.places_by_year(places.registry_years(t.ordered("place_registry")), v)


def place_openings_by_year(spark: SparkSession, folder: str) -> DataFrame:
    t, v = _tables(spark, folder)
    return places.place_openings_by_year(t.ordered("place_registry"), v)


def place_mix_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return places.place_mix_by_year(places_by_year(spark, folder))


def distinct_places_approx(spark: SparkSession, folder: str) -> DataFrame:
    return places.distinct_places_approx(places_by_year(spark, folder))


def places_in_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Active places per map shape, found by their coordinates."""
    return shapes.places_in_shapes(places_by_year(spark, folder), StudyTables(spark, folder).area_shapes)


def registry_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of unusable registry rows; the rows go to a side table under the checkpoint root."""
    t, v = _tables(spark, folder)
    side = scratch_folder(spark, "registry_quarantine")
    return places.registry_quarantine(t.place_registry, v, side)


# --------------------------------------------------------------------------
# business census


def business_census_categories(spark: SparkSession, folder: str) -> DataFrame:
    t, v = _tables(spark, folder)
    return census.business_census_categories(t.business_census, v)


def category_counts_by_area(spark: SparkSession, folder: str) -> DataFrame:
    return census.category_counts_by_area(business_census_categories(spark, folder))


def category_mix(spark: SparkSession, folder: str) -> DataFrame:
    return census.category_mix(category_counts_by_area(spark, folder))


# --------------------------------------------------------------------------
# panel and rankings


def panel_inputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The indicator tables the panel is built from, keyed by role."""
    t, v = _tables(spark, folder)
    by_year = places.places_by_year(places.registry_years(t.ordered("place_registry")), v)
    return {
        "areas": t.areas,
        "incidents": indicators.incidents_by_area(t.incidents, v),
        "rates": indicators.conform_indicators(t.population_rates, t.household_occupancy),
        "rent": indicators.rent_by_area(t.rent_prices, v),
        "sale": indicators.sale_price_by_area(t.sale_prices, v),
        "income": indicators.income_by_area(t.household_income),
        "place_counts": places.place_counts(by_year),
    }


def build_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The area x year panel of nine indicators and place counts."""
    return panel.build_panel(**panel_inputs(spark, folder))


def indicator_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The panel for jobs that use its indicators only: the place registries are not read."""
    inputs = panel_inputs(spark, folder)
    return panel.build_panel(**inputs | {"place_counts": inputs["place_counts"].limit(0)})


def panel_features(spark: SparkSession, folder: str) -> DataFrame:
    """The panel on its map shapes, also written as one GeoJSON FeatureCollection."""
    out = scratch_folder(spark, "panel_features")
    panel.panel_features(StudyTables(spark, folder).area_shapes, build_panel(spark, folder)).write.parquet(f"{out}/table")
    rows = spark.read.parquet(f"{out}/table")
    geojson.write_geojson(rows, f"{out}/map")
    return rows


def panel_long(spark: SparkSession, folder: str) -> DataFrame:
    return panel.panel_long(indicator_panel(spark, folder))


def panel_gaps_filled(spark: SparkSession, folder: str) -> DataFrame:
    """The indicators of every area and study year, gaps filled from the area's other years."""
    return panel.panel_gaps_filled(StudyTables(spark, folder).areas, indicator_panel(spark, folder))


def panel_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return panel.panel_coverage(spark, StudyTables(spark, folder).areas, indicator_panel(spark, folder))


def kpi_levels_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return panel.kpi_levels_correlation(indicator_panel(spark, folder))


def kpi_evolution(spark: SparkSession, folder: str) -> DataFrame:
    return evolution.kpi_evolution(indicator_panel(spark, folder))


def kpi_evolution_any_years(spark: SparkSession, folder: str) -> DataFrame:
    return evolution.kpi_evolution_any_years(indicator_panel(spark, folder))


def rent_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each area's rent per square metre expected for the last study year, next to the observed one."""
    return forecast.rent_forecast(rent_by_area(spark, folder))


# --------------------------------------------------------------------------
# typology


def cluster_features(spark: SparkSession, folder: str) -> DataFrame:
    return typology.cluster_features(indicator_panel(spark, folder))


def feature_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return typology.feature_correlation(cluster_features(spark, folder))


def rent_change_factors(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each other indicator's change goes along with the change in rent."""
    return typology.change_factors(cluster_features(spark, folder))


def pca_variance(spark: SparkSession, folder: str) -> DataFrame:
    return typology.pca_variance(cluster_features(spark, folder).checkpoint())


def elbow_curve(spark: SparkSession, folder: str) -> DataFrame:
    features = cluster_features(spark, folder).checkpoint()
    return typology.elbow_curve(typology.sweep(features))


def silhouette_curve(spark: SparkSession, folder: str) -> DataFrame:
    features = cluster_features(spark, folder).checkpoint()
    return typology.silhouette_curve(features, typology.sweep(features))


def _district_points(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    features = cluster_features(spark, folder).checkpoint()
    districts = StudyTables(spark, folder).areas.select("id_barrio", "cod_dist")
    return features, districts


def district_partition_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of squares and exact silhouettes of the areas grouped by district."""
    features, districts = _district_points(spark, folder)
    return typology.partition_scores(features, districts, "cod_dist")


def silhouette_sampled(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated silhouette of the district partition, linear in the areas."""
    features, districts = _district_points(spark, folder)
    return typology.partition_scores(features, districts, "cod_dist", sampled=True).select(
        "clusters", "silhouette"
    )


def _labels(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    # the panel feeds both the features and the profiles: build it once
    p = build_panel(spark, folder).checkpoint()
    features = typology.cluster_features(p).checkpoint()
    partitions = typology.sweep(features, presets.TYPOLOGY_KS)
    return p, typology.typology_labels(features, partitions).checkpoint()


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    p, labels = _labels(spark, folder)
    return typology.cluster_profile(p, labels)


def cluster_map_features(spark: SparkSession, folder: str) -> DataFrame:
    """Shapes with cluster labels; the map is also written as GeoJSON."""
    _, labels = _labels(spark, folder)
    rows = typology.cluster_map_features(StudyTables(spark, folder).area_shapes, labels)
    geojson.write_geojson(rows, scratch_folder(spark, "cluster_map"))
    return rows


def cluster_typology(spark: SparkSession, folder: str) -> DataFrame:
    """The typology labels for k = 3 and 4.

    The run also writes, below the checkpoint root, the labels table, the
    k = 3 and 4 profiles, the labelled map as GeoJSON and the diagnostic
    tables (correlation, PCA, elbow, silhouette); the labels returned are
    read back from the written table.
    """
    # the panel feeds the features and the profiles: build it once
    p = build_panel(spark, folder).checkpoint()
    result = typology.cluster_typology(p)
    out = scratch_folder(spark, "cluster_typology")
    result.labels.write.mode("overwrite").parquet(f"{out}/labels")
    labels = spark.read.parquet(f"{out}/labels")
    typology.cluster_profile(p, labels).write.mode("overwrite").parquet(f"{out}/profile")
    rows = typology.cluster_map_features(StudyTables(spark, folder).area_shapes, labels)
    geojson.write_geojson(rows, f"{out}/map")
    for name in ("correlation", "pca", "elbow", "silhouette"):
        getattr(result, name).write.mode("overwrite").parquet(f"{out}/{name}")
    return labels


# --------------------------------------------------------------------------
# load checks


def source_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, type and null count of every column of every source table."""
    t = StudyTables(spark, folder)
    return quality.source_quality_report({name: getattr(t, name) for name in SOURCE_TABLES})


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first three rows of every source table, in table order, as JSON."""
    t = StudyTables(spark, folder)
    return quality.preview_rows({name: t.ordered(name) for name in SOURCE_TABLES})


def dropped_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows the indicator jobs cannot use, counted by table and reason."""
    t = StudyTables(spark, folder)
    facts = {name: getattr(t, name) for name in quality.MEASURES}
    return quality.dropped_rows_report(facts, t.areas)


def unknown_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels that the vocabulary lacks, with the known label each probably means."""
    t = StudyTables(spark, folder)
    tables = {table: getattr(t, table) for table, _, _ in labels.LABEL_COLUMNS.values()}
    return labels.unknown_labels(tables, t.vocabulary)


def recover_area_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per area of six tables, written anew with the ids of the areas that their rows name."""
    t = StudyTables(spark, folder)
    names = ("household_income", "rent_prices", "sale_prices", "incidents", "place_registry", "business_census")
    return recovery.recover_area_ids({n: getattr(t, n) for n in names}, t.areas, scratch_folder(spark, "recovered_ids"))


# --------------------------------------------------------------------------
# layers as files


def source_layer(spark: SparkSession, folder: str) -> DataFrame:
    """The first layer: every source transformed, cleaned and written; returns its profile."""
    t, v = _tables(spark, folder)
    sources = {name: getattr(t, name) for name in SOURCE_TABLES} | {"place_registry": t.ordered("place_registry")}
    return layer.source_layer(sources, v, scratch_folder(spark, "source_layer"))


def write_layers_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the business census as a CSV layer and read it back with its types.

    The layer goes to a fresh folder below the checkpoint root and is
    written twice, to show that a rewrite replaces rather than appends.
    """
    census_table = StudyTables(spark, folder).business_census
    out = scratch_folder(spark, "layers") + "/business_census"
    csv.write_csv_folder(census_table, out)
    csv.write_csv_folder(census_table, out)
    return csv.read_csv_folder(spark, out, census_table.schema)


# --------------------------------------------------------------------------
# the whole study


def study_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run every step of the study in order into a fresh output folder.

    The products go below the checkpoint root; the result lists each
    product with its row count.
    """
    return study.run_study(spark, folder, scratch_folder(spark, "study"))
