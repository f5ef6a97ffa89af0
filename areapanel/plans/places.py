"""Place registry jobs: from registered places to active places per year.

A registry row describes one classification of one place, with its creation
and last-modification timestamps. A place counts as active in every year
from its creation (but not before the study starts) to its modification.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areapanel import presets
from areapanel.functions.scalar import iso_year, year_range, year_start_date
from areapanel.operators.clean import in_box
from areapanel.operators.lookup import Vocabulary, recode
from areapanel.sources.tables import ORDER_COL

#: Columns of a registry row carried into the place-year table.
PLACE_COLUMNS = (
    "nombre",
    "id_barrio",
    "nom_barrio",
    "tipo_lugar",
    "geo_epgs_25831_x",
    "geo_epgs_25831_y",
    "geo_epgs_4326_x",
    "geo_epgs_4326_y",
)

#: Key of the place-year table.
PLACE_YEAR = ["registro", "id", "anyo"]


def load_filter(filters: Mapping[str, Mapping[str, tuple]] = presets.REGISTRY_LOAD_FILTERS) -> Column:
    """Predicate keeping the rows each registry loads.

    A registry named in ``filters`` keeps only rows whose columns take the
    listed values; other registries keep every row. The predicate is a plain
    disjunction of comparisons, so it is pushed into the Parquet scan.
    """
    keep = F.lit(True)
    for registry, allowed in filters.items():
        cond = F.lit(True)
        for column, values in allowed.items():
            cond = cond & F.col(column).isin(list(values))
        keep = keep & ((F.col("registro") != registry) | cond)
    return keep


def first_in_order(df: DataFrame, keys: list[str], columns, order: str = ORDER_COL) -> DataFrame:
    """Keep, per key, the columns of the row that comes first in ``order``.

    A grouped ``min_by`` rather than a window: its partial aggregate runs
    before the shuffle, so repeated rows and hot keys are collapsed on the
    map side and no key's rows have to meet in one sorted partition.
    """
    columns = list(columns)
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*columns), F.col(order)).alias("_first")
    )
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in columns])


def loaded_years(
    registry: DataFrame,
    min_year: int = presets.STUDY_YEARS[0],
    filters: Mapping[str, Mapping[str, tuple]] = presets.REGISTRY_LOAD_FILTERS,
) -> DataFrame:
    """The rows that each registry loads, with the ``years`` in which their place was active (null for none)."""
    # each timestamp is parsed once, in a projection of its own
    parsed = registry.filter(load_filter(filters)).withColumns(
        {"_start": iso_year("created"), "_end": iso_year("modified")}
    )
    years = year_range("_start", "_end", min_year).alias("years")
    return parsed.select("registro", "id", years, *PLACE_COLUMNS, ORDER_COL)


def registry_years(
    registry: DataFrame,
    min_year: int = presets.STUDY_YEARS[0],
    filters: Mapping[str, Mapping[str, tuple]] = presets.REGISTRY_LOAD_FILTERS,
) -> DataFrame:
    """One row per registered place and active year.

    ``registry`` must carry ``ORDER_COL`` (see ``load_table``). The load
    filter runs first; then each row is expanded over its active years (an
    empty range or a missing year gives one row with null ``anyo``); then,
    per (registro, id, anyo), the first row in table order survives, so a
    place keeps one classification per year and repeated rows collapse.

    Of the rows with the same place and years only the first can survive, so it is
    chosen before the expansion, and one row per place and interval is shuffled.
    An interval then gives the years that no earlier one of the same place has; a
    place has few of them, as they lie within the span of the data.
    """
    loaded = loaded_years(registry, min_year, filters)
    intervals = first_in_order(loaded, ["registro", "id", "years"], [*PLACE_COLUMNS, ORDER_COL])
    years = F.coalesce("years", F.array(F.lit(None).cast("bigint")))
    earlier = Window.partitionBy("registro", "id").orderBy(ORDER_COL).rowsBetween(Window.unboundedPreceding, -1)
    taken = F.flatten(F.collect_list(years).over(earlier))
    return intervals.withColumn("new", F.array_except(years, taken)).select(
        "registro", "id", F.explode("new").alias("anyo"), *PLACE_COLUMNS
    )


def usable(
    vocab: Vocabulary,
    years: tuple[int, int] = presets.STUDY_YEARS,
    lat_range: tuple[float, float] = presets.CITY_LAT,
    lon_range: tuple[float, float] = presets.CITY_LON,
) -> Column:
    """Whether a place-year counts as an active place (see ``places_by_year``)."""
    return (
        ~F.col("registro").isin(vocab.labels("registry", keep=False))
        & ~F.col("tipo_lugar").isin(vocab.labels("place_type", keep=False))
        & F.col("anyo").between(*years)
        & F.col("id_barrio").isNotNull()
        & in_box("geo_epgs_4326_x", "geo_epgs_4326_y", lat_range, lon_range)
    )


def category(vocab: Vocabulary) -> Column:
    """The category of a place's label, or the label itself."""
    return recode("tipo_lugar", vocab.categories("place_type"), passthrough=True)


def places_by_year(
    place_years: DataFrame,
    vocab: Vocabulary,
    years: tuple[int, int] = presets.STUDY_YEARS,
    lat_range: tuple[float, float] = presets.CITY_LAT,
    lon_range: tuple[float, float] = presets.CITY_LON,
) -> DataFrame:
    """Active places per year, recoded to place categories and bounded.

    Registries the vocabulary excludes are left out; ``categoria_lugar`` is
    the ``place_type`` category of the label, or the label itself when the
    vocabulary does not list it; denied labels are dropped. Rows need a year
    within ``years`` and an area, and must lie strictly inside the box.
    """
    rows = place_years.filter(usable(vocab, years, lat_range, lon_range))
    rows = rows.withColumnsRenamed({"geo_epgs_4326_x": "lat", "geo_epgs_4326_y": "lon"})
    return rows.select(
        "registro",
        "id",
        "anyo",
        year_start_date("anyo").alias("anyo_date"),
        "nombre",
        "id_barrio",
        "nom_barrio",
        "tipo_lugar",
        category(vocab).alias("categoria_lugar"),
        "geo_epgs_25831_x",
        "geo_epgs_25831_y",
        "lat",
        "lon",
    )


def merge_registry_snapshot(
    store,
    table: str,
    snapshot: DataFrame,
    min_year: int = presets.STUDY_YEARS[0],
    filters: Mapping[str, Mapping[str, tuple]] = presets.REGISTRY_LOAD_FILTERS,
    buckets: int = 64,
):
    """Upsert a snapshot of registry rows into a stored place-year table.

    For every (registro, id) in ``snapshot`` all stored rows are replaced by
    the place-year expansion of its snapshot rows (``registry_years``);
    other places keep their rows. The merged table is published as a new
    version in ``store`` (a ``TableStore``), so readers never see a half
    merge, and applying the same snapshot again changes nothing.
    ``snapshot`` must carry ``ORDER_COL``.

    Places lie in buckets, and only buckets with a place of the snapshot are
    read and written. The first merge into a table without buckets lays it
    out in ``buckets`` of them.
    """
    place = ["registro", "id"]
    if store.latest(table).keys != place:
        store.write_buckets(table, store.read(table), place, buckets)
    return store.replace_keys(table, snapshot.select(*place), registry_years(snapshot, min_year, filters))


def place_counts(places: DataFrame) -> DataFrame:
    """Active places per (anyo, id_barrio, categoria_lugar)."""
    return places.groupBy("anyo", "id_barrio", "categoria_lugar").agg(F.count("*").alias("places"))


def place_mix_by_year(places: DataFrame, city_code: int = presets.CITY_AREA_CODE) -> DataFrame:
    """Each area's mix of active places by category per year, and the city's.

    Areas other than ``city_code`` are counted per category; the city rows
    (``id_barrio = city_code``) pool all areas of the year. ``share`` is the
    count over the area-year's (or city-year's) total. The share window is
    partitioned by (anyo, id_barrio) over already aggregated counts, so each
    window partition holds one row per category.
    """
    counts = place_counts(places.filter(F.col("id_barrio") != city_code))
    city = counts.groupBy("anyo", "categoria_lugar").agg(F.sum("places").alias("places"))
    city = city.select("anyo", F.lit(city_code).cast("bigint").alias("id_barrio"), "categoria_lugar", "places")
    both = counts.select("anyo", "id_barrio", "categoria_lugar", "places").unionByName(city)
    total = F.sum("places").over(Window.partitionBy("anyo", "id_barrio"))
    return both.withColumn("share", F.col("places") / total)


def distinct_places_approx(places: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Approximate number of distinct places per area and year.

    A place in two registries, or with several classifications, counts once.
    Each partition builds a theta sketch per (anyo, id_barrio) and only the
    sketches are shuffled and merged, so the cost does not depend on how many
    places a group holds. A sketch keeps up to ``2 ** lg_entries`` hashed ids, so
    smaller counts are exact; with 14, larger ones have a relative standard
    error of about 0.8%. The merge is order-independent.
    """
    sketches = places.groupBy("anyo", "id_barrio").agg(
        F.theta_sketch_agg("id", lg_entries).alias("sketch")
    )
    return sketches.select(
        "anyo", "id_barrio", F.theta_sketch_estimate("sketch").cast("bigint").alias("places_estimate")
    )


def place_openings_by_year(
    registry: DataFrame,
    vocab: Vocabulary,
    years: tuple[int, int] = presets.STUDY_YEARS,
    lat_range: tuple[float, float] = presets.CITY_LAT,
    lon_range: tuple[float, float] = presets.CITY_LON,
    filters: Mapping[str, Mapping[str, tuple]] = presets.REGISTRY_LOAD_FILTERS,
) -> DataFrame:
    """New places per area, year and category, by their registration year.

    A place is a (registro, id); its first loaded row in table order gives
    its creation time, category, area and coordinates. The load filter,
    registry exclusion, recoding, deny-list and box are those of
    ``places_by_year``. ``registry`` must carry ``ORDER_COL``.
    """
    excluded = vocab.labels("registry", keep=False)
    denied = vocab.labels("place_type", keep=False)
    categories = vocab.categories("place_type")
    loaded = registry.filter(load_filter(filters) & ~F.col("registro").isin(excluded))
    first = first_in_order(
        loaded, ["registro", "id"], ["created", "id_barrio", "tipo_lugar", "geo_epgs_4326_x", "geo_epgs_4326_y"]
    )
    opened = first.withColumn("anyo", iso_year("created")).filter(
        ~F.col("tipo_lugar").isin(denied)
        & F.col("anyo").between(*years)
        & F.col("id_barrio").isNotNull()
        & in_box("geo_epgs_4326_x", "geo_epgs_4326_y", lat_range, lon_range)
    )
    return (
        opened.withColumn("categoria_lugar", recode("tipo_lugar", categories, passthrough=True))
        .groupBy("anyo", "id_barrio", "categoria_lugar")
        .agg(F.count("*").alias("openings"))
    )


#: Reasons a registry row is set aside, in the order they are tested.
QUARANTINE_REASONS = (
    "excluded_registry",
    "restaurant_filter",
    "denied_label",
    "no_year",
    "no_active_year",
    "outside_years",
    "missing_area",
    "outside_box",
)


def quarantine_reason(
    vocab: Vocabulary,
    years: tuple[int, int] = presets.STUDY_YEARS,
    lat_range: tuple[float, float] = presets.CITY_LAT,
    lon_range: tuple[float, float] = presets.CITY_LON,
    filters: Mapping[str, Mapping[str, tuple]] = presets.REGISTRY_LOAD_FILTERS,
    start: Column | None = None,
    end: Column | None = None,
) -> Column:
    """The first reason a registry row cannot be used, or null.

    ``start`` and ``end`` may hold the created and modified years already
    parsed; by default they are parsed from the timestamps here.
    """
    excluded = vocab.labels("registry", keep=False)
    denied = vocab.labels("place_type", keep=False)
    start = iso_year("created") if start is None else start
    end = iso_year("modified") if end is None else end
    first_active = F.greatest(start, F.lit(years[0]).cast("bigint"))
    tests = [
        F.col("registro").isin(excluded),
        ~load_filter(filters),
        F.col("tipo_lugar").isin(denied),
        start.isNull() | end.isNull(),
        first_active > end,
        first_active > F.lit(years[1]),
        F.col("id_barrio").isNull(),
        ~F.coalesce(in_box("geo_epgs_4326_x", "geo_epgs_4326_y", lat_range, lon_range), F.lit(False)),
    ]
    reason = F.lit(None).cast("string")
    for name, test in reversed(list(zip(QUARANTINE_REASONS, tests))):
        reason = F.when(test, F.lit(name)).otherwise(reason)
    return reason


def registry_quarantine(registry: DataFrame, vocab: Vocabulary, side_table: str) -> DataFrame:
    """Set aside unusable registry rows with their reason; count them.

    The quarantined rows, with every source column and a ``reason``, are
    written to ``side_table`` (Parquet, replacing an earlier copy). The
    returned counts per (registro, reason) are read back from that table, so
    the registry is scanned once.
    """
    # each timestamp is parsed once, in a projection, then tested several times
    with_years = registry.withColumns({"_start": iso_year("created"), "_end": iso_year("modified")})
    reason = quarantine_reason(vocab, start=F.col("_start"), end=F.col("_end"))
    tagged = with_years.withColumn("reason", reason).drop("_start", "_end")
    tagged.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(side_table)
    stored = registry.sparkSession.read.parquet(side_table)
    return stored.groupBy("registro", "reason").agg(F.count("*").alias("rows"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB). ``place_registry_ordered`` is place_registry with
# its row position as ``file_row_number``; the years are read from the text.

_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?"


def _year_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '{_ISO}') THEN "
        f"year(try_cast(regexp_replace({c}, '(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$', '') AS TIMESTAMP)) END"
    )


REGISTRY_YEARS_SQL = f"""
WITH r AS (
  SELECT *, {_year_sql('created')} AS cy, {_year_sql('modified')} AS my
  FROM place_registry_ordered
  WHERE registro <> 'restaurants' OR tipo_lugar = 'Restaurants'),
e AS (
  SELECT *, unnest(CASE WHEN cy IS NOT NULL AND my IS NOT NULL AND greatest(cy, 2015) <= my
                        THEN range(greatest(cy, 2015), my + 1) ELSE [NULL::BIGINT] END) AS anyo
  FROM r)
SELECT registro, id, anyo, nombre, id_barrio, nom_barrio, tipo_lugar,
       geo_epgs_25831_x, geo_epgs_25831_y, geo_epgs_4326_x, geo_epgs_4326_y
FROM e
QUALIFY row_number() OVER (PARTITION BY registro, id, anyo ORDER BY file_row_number) = 1
"""

PLACES_BY_YEAR_SQL = f"""
SELECT registro, id, anyo, make_date(CAST(anyo AS INT), 1, 1) AS anyo_date, nombre, id_barrio, nom_barrio,
       tipo_lugar, coalesce(v.category, tipo_lugar) AS categoria_lugar,
       geo_epgs_25831_x, geo_epgs_25831_y, geo_epgs_4326_x AS lat, geo_epgs_4326_y AS lon
FROM ({REGISTRY_YEARS_SQL}) ry
LEFT JOIN (SELECT label, category FROM vocabulary
           WHERE domain = 'place_type' AND keep AND category IS NOT NULL) v ON ry.tipo_lugar = v.label
WHERE registro NOT IN (SELECT label FROM vocabulary WHERE domain = 'registry' AND NOT keep)
  AND tipo_lugar NOT IN (SELECT label FROM vocabulary WHERE domain = 'place_type' AND NOT keep)
  AND anyo BETWEEN 2015 AND 2018 AND id_barrio IS NOT NULL
  AND geo_epgs_4326_x > 41 AND geo_epgs_4326_x < 42 AND geo_epgs_4326_y > 2 AND geo_epgs_4326_y < 2.5
"""

PLACE_MIX_BY_YEAR_SQL = f"""
WITH c AS (SELECT anyo, id_barrio, categoria_lugar, count(*) AS places
           FROM ({PLACES_BY_YEAR_SQL}) WHERE id_barrio <> 99 GROUP BY ALL),
u AS (SELECT * FROM c
      UNION ALL SELECT anyo, 99, categoria_lugar, sum(places) FROM c GROUP BY anyo, categoria_lugar)
SELECT anyo, id_barrio, categoria_lugar, CAST(places AS BIGINT) AS places,
       places / sum(places) OVER (PARTITION BY anyo, id_barrio) AS share
FROM u
"""

PLACE_OPENINGS_BY_YEAR_SQL = f"""
WITH f AS (
  SELECT * FROM place_registry_ordered
  WHERE (registro <> 'restaurants' OR tipo_lugar = 'Restaurants')
    AND registro NOT IN (SELECT label FROM vocabulary WHERE domain = 'registry' AND NOT keep)
  QUALIFY row_number() OVER (PARTITION BY registro, id ORDER BY file_row_number) = 1),
o AS (SELECT *, {_year_sql('created')} AS anyo FROM f)
SELECT anyo, id_barrio, coalesce(v.category, tipo_lugar) AS categoria_lugar, count(*) AS openings
FROM o LEFT JOIN (SELECT label, category FROM vocabulary
                  WHERE domain = 'place_type' AND keep AND category IS NOT NULL) v ON o.tipo_lugar = v.label
WHERE tipo_lugar NOT IN (SELECT label FROM vocabulary WHERE domain = 'place_type' AND NOT keep)
  AND anyo BETWEEN 2015 AND 2018 AND id_barrio IS NOT NULL
  AND geo_epgs_4326_x > 41 AND geo_epgs_4326_x < 42 AND geo_epgs_4326_y > 2 AND geo_epgs_4326_y < 2.5
GROUP BY ALL
"""

REGISTRY_QUARANTINE_SQL = f"""
WITH r AS (SELECT *, {_year_sql('created')} AS cy, {_year_sql('modified')} AS my FROM place_registry),
t AS (SELECT registro, CASE
    WHEN registro IN (SELECT label FROM vocabulary WHERE domain = 'registry' AND NOT keep) THEN 'excluded_registry'
    WHEN registro = 'restaurants' AND tipo_lugar IS DISTINCT FROM 'Restaurants' THEN 'restaurant_filter'
    WHEN tipo_lugar IN (SELECT label FROM vocabulary WHERE domain = 'place_type' AND NOT keep) THEN 'denied_label'
    WHEN cy IS NULL OR my IS NULL THEN 'no_year'
    WHEN greatest(cy, 2015) > my THEN 'no_active_year'
    WHEN greatest(cy, 2015) > 2018 THEN 'outside_years'
    WHEN id_barrio IS NULL THEN 'missing_area'
    WHEN NOT coalesce(geo_epgs_4326_x > 41 AND geo_epgs_4326_x < 42
                      AND geo_epgs_4326_y > 2 AND geo_epgs_4326_y < 2.5, false) THEN 'outside_box'
  END AS reason FROM r)
SELECT registro, reason, count(*) AS rows FROM t WHERE reason IS NOT NULL GROUP BY ALL
"""
