"""The whole study as one ordered run: sources -> indicators -> panel -> products.

Each step writes its product to a ``TableStore`` under the step's name and
later steps read the stored products, so every product is durable, lineage
stays short, and a run that stops can be resumed: a product whose commit
record carries the same input fingerprint as the step would have now
(source file listings, upstream product versions, step name) is kept as it
is, and everything else is rebuilt and published atomically.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapanel.operators.lookup import Vocabulary
from areapanel.plans import census, evolution, indicators, panel, places, typology
from areapanel.sources import geojson
from areapanel.sources.store import Commit, TableStore, combine, files_fingerprint
from areapanel.sources.tables import StudyTables, table_path


@dataclass(frozen=True)
class Step:
    name: str
    sources: tuple[str, ...]
    needs: tuple[str, ...] = ()


#: The study's steps, in the order they always run.
STEPS = (
    Step("income_by_area", ("household_income",)),
    Step("rent_by_area", ("rent_prices", "vocabulary")),
    Step("sale_price_by_area", ("sale_prices", "vocabulary")),
    Step("incidents_by_area", ("incidents", "vocabulary")),
    Step("conform_indicators", ("population_rates", "household_occupancy")),
    Step("registry_years", ("place_registry",)),
    Step("places_by_year", ("vocabulary",), ("registry_years",)),
    Step("business_census_categories", ("business_census", "vocabulary")),
    Step(
        "build_panel",
        ("areas",),
        ("incidents_by_area", "conform_indicators", "rent_by_area", "sale_price_by_area", "income_by_area", "places_by_year"),
    ),
    Step("panel_features", ("area_shapes",), ("build_panel",)),
    Step("category_mix", (), ("business_census_categories",)),
    Step("cluster_typology", ("area_shapes",), ("build_panel",)),
    Step("kpi_evolution", (), ("build_panel",)),
)

STEP_NAMES = tuple(s.name for s in STEPS)

#: Diagnostic tables of the typology, and where its result has them.
DIAGNOSTICS = {
    "feature_correlation": "correlation",
    "pca_variance": "pca",
    "elbow_curve": "elbow",
    "silhouette_curve": "silhouette",
}
#: Tables the typology step writes next to its labels.
TYPOLOGY_OUTPUTS = ("cluster_profile", "cluster_map_features", *DIAGNOSTICS)


@dataclass
class _Run:
    spark: SparkSession
    folder: str
    store: TableStore
    tables: StudyTables
    vocab: Vocabulary
    attempts: dict[str, str] = field(default_factory=dict)
    source_prints: dict[str, str] = field(default_factory=dict)

    def product(self, name: str) -> DataFrame:
        return self.store.read(name)

    def source_print(self, table: str) -> str:
        if table not in self.source_prints:
            self.source_prints[table] = files_fingerprint(self.spark, [table_path(self.folder, table)])
        return self.source_prints[table]


def _write_map(rows: DataFrame, data: str) -> None:
    """The map of a table lies next to it, under the table's path with ``-map`` at its end."""
    geojson.write_geojson(rows, f"{data}-map")


def _build(run: _Run, name: str) -> DataFrame:
    t, v = run.tables, run.vocab
    if name == "income_by_area":
        return indicators.income_by_area(t.household_income)
    if name == "rent_by_area":
        return indicators.rent_by_area(t.rent_prices, v)
    if name == "sale_price_by_area":
        return indicators.sale_price_by_area(t.sale_prices, v)
    if name == "incidents_by_area":
        return indicators.incidents_by_area(t.incidents, v)
    if name == "conform_indicators":
        return indicators.conform_indicators(t.population_rates, t.household_occupancy)
    if name == "registry_years":
        return places.registry_years(t.ordered("place_registry"))
    if name == "places_by_year":
        return places.places_by_year(run.product("registry_years"), v)
    if name == "business_census_categories":
        return census.business_census_categories(t.business_census, v)
    if name == "build_panel":
        return panel.build_panel(
            areas=t.areas,
            incidents=run.product("incidents_by_area"),
            rates=run.product("conform_indicators"),
            rent=run.product("rent_by_area"),
            sale=run.product("sale_price_by_area"),
            income=run.product("income_by_area"),
            place_counts=places.place_counts(run.product("places_by_year")),
        )
    if name == "panel_features":
        return panel.panel_features(run.tables.area_shapes, run.product("build_panel"))
    if name == "category_mix":
        return census.category_mix(census.category_counts_by_area(run.product("business_census_categories")))
    if name == "kpi_evolution":
        return evolution.kpi_evolution(run.product("build_panel"))
    raise KeyError(name)


def _write_typology(run: _Run, fingerprint: str, commit: Commit | None) -> Commit:
    """Write the labels, unless ``commit`` has them already, and each side table that these labels lack."""
    panel_rows = run.product("build_panel")
    result = None
    if commit is None:
        result = typology.cluster_typology(panel_rows)
        commit = run.store.write("cluster_typology", result.labels, fingerprint)
    labels = run.spark.read.parquet(commit.data)
    own = combine(fingerprint, commit.attempt)
    for name in TYPOLOGY_OUTPUTS:
        latest = run.store.latest(name)
        if latest is not None and latest.fingerprint == own:
            continue
        if name == "cluster_profile":
            run.store.write(name, typology.cluster_profile(panel_rows, labels), own)
        elif name == "cluster_map_features":
            shapes = run.tables.area_shapes
            run.store.write(name, typology.cluster_map_features(shapes, labels), own, _write_map)
        else:
            result = result or typology.cluster_typology(panel_rows)
            run.store.write(name, getattr(result, DIAGNOSTICS[name]), own)
    return commit


def run_study(
    spark: SparkSession,
    folder: str,
    out: str,
    steps: Iterable[str] | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run the study's steps in their fixed order, writing each product under ``out``.

    ``steps`` switches steps on (default: all); they always run in the
    study's order whatever order they are given in. A step that needs the
    product of a step that is off fails before anything is written. With
    ``resume``, a product already committed under ``out`` with the inputs
    the step would use now is kept instead of rebuilt. Returns one row per
    product of this run: (product, rows).
    """
    enabled = set(STEP_NAMES if steps is None else steps)
    unknown = enabled - set(STEP_NAMES)
    if unknown:
        raise ValueError(f"unknown steps: {sorted(unknown)}")
    for step in STEPS:
        if step.name in enabled:
            missing = [n for n in step.needs if n not in enabled]
            if missing:
                raise ValueError(f"step {step.name!r} needs {missing}, which are switched off")

    t = StudyTables(spark, folder)
    run = _Run(spark, folder, TableStore(spark, out), t, Vocabulary(t.vocabulary))
    written = []
    for step in STEPS:
        if step.name not in enabled:
            continue
        fingerprint = combine(
            step.name,
            *[f"{s}:{run.source_print(s)}" for s in step.sources],
            *[f"{n}:{run.attempts[n]}" for n in step.needs],
        )
        latest = run.store.latest(step.name) if resume else None
        if latest is not None and latest.fingerprint == fingerprint:
            commit = latest
        else:
            commit = None
        if step.name == "cluster_typology":
            commit = _write_typology(run, fingerprint, commit)
        elif commit is None:
            alongside = _write_map if step.name == "panel_features" else None
            commit = run.store.write(step.name, _build(run, step.name), fingerprint, alongside)
        run.attempts[step.name] = commit.attempt
        written.append((step.name, commit.rows))
    return spark.createDataFrame(written, "product string, rows bigint")
