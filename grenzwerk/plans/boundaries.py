"""Attaching registers to boundary polygons, and the key audits around it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import sql
from ..functions.codes import district_of, strip_whole_double
from ..functions.geometry import geometry_measures, structure_counts
from ..operators.relational import left_join_null_safe, rows_with_repeated_key
from .registers import (DISTRICT_REGISTER_SQL, MUNICIPALITY_REGISTER_SQL, POSTAL_DIRECTORY_SQL, district_register,
                        municipality_register, postal_directory)

CURRENT_LAYER = "gem_20230101"
OLDER_LAYER = "gem_20220101"
ENRICHED_COLUMNS = ["country", "state", "municipality_code", "municipality", "city", "postal_code", "geometry"]


def layer_features(boundaries: DataFrame, layer: str = CURRENT_LAYER) -> DataFrame:
    """Features of one layer: record_no, municipality_code, municipality, geometry.

    Only the three fields the maps need are read, so the Parquet scan prunes
    the rest and pushes the layer filter down.
    """
    return boundaries.filter(F.col("layer") == layer).select(
        "record_no",
        strip_whole_double(F.col("g_id")).alias("municipality_code"),
        F.col("g_name").alias("municipality"),
        "geometry",
    )


def enrich(features: DataFrame, municipalities: DataFrame, sheet: DataFrame, *,
           state_recoding: str = "substring", diagnostics: bool = False) -> DataFrame:
    """Polygons with postal code (from the municipality register) and country,
    state and city (from the postal directory).

    Both joins are left joins where null matches null and may multiply rows
    (a code with two register rows, a postal code with several places).  The
    registers are cut to the join columns first, so the polygon's own name is
    kept.  The registers are small next to the polygons, so the planner
    broadcasts them and the geometry is never shuffled for the join.
    ``diagnostics`` keeps record_no and two match markers for audits.
    """
    reg = municipality_register(municipalities).select(
        "municipality_code", "postal_code", F.lit(True).alias("_register_match")
    )
    directory = postal_directory(sheet, state_recoding=state_recoding).withColumn("_directory_match", F.lit(True))
    j = left_join_null_safe(features, reg, ["municipality_code"])
    j = left_join_null_safe(j, directory, ["postal_code"])
    cols = list(ENRICHED_COLUMNS)
    if diagnostics:
        cols += ["record_no", "_register_match", "_directory_match"]
    return j.select(*cols)


def enriched_boundaries(boundaries: DataFrame, municipalities: DataFrame, sheet: DataFrame,
                        layer: str = CURRENT_LAYER, **kw) -> DataFrame:
    """The enriched boundaries table of one layer (unsorted)."""
    return enrich(layer_features(boundaries, layer), municipalities, sheet, **kw)


def unmatched_boundaries(boundaries: DataFrame, municipalities: DataFrame, layer: str = CURRENT_LAYER) -> DataFrame:
    """Features whose code has no municipality register row (null matches null)."""
    feats = boundaries.filter(F.col("layer") == layer).select(
        "record_no", "g_id", "g_name", strip_whole_double(F.col("g_id")).alias("code")
    )
    codes = municipality_register(municipalities).select(F.col("municipality_code").alias("rcode")).distinct()
    miss = feats.join(codes, feats["code"].eqNullSafe(codes["rcode"]), "left_anti")
    return miss.select("record_no", "g_id", "g_name").dropDuplicates(["record_no"])


def orphan_register_codes(boundaries: DataFrame, municipalities: DataFrame, layer: str = CURRENT_LAYER) -> DataFrame:
    """Register rows (distinct) whose code has no polygon in the layer."""
    reg = municipality_register(municipalities).filter(F.col("municipality_code").isNotNull())
    ids = boundaries.filter(F.col("layer") == layer).select(strip_whole_double(F.col("g_id")).alias("municipality_code")).distinct()
    return reg.join(ids, ["municipality_code"], "left_anti").distinct()


def name_mismatches(boundaries: DataFrame, municipalities: DataFrame, layer: str = CURRENT_LAYER) -> DataFrame:
    """Features whose boundary name differs byte-exact from a register name of its code."""
    feats = layer_features(boundaries, layer).select(
        "record_no", "municipality_code", F.col("municipality").alias("boundary_name")
    ).distinct()
    names = municipality_register(municipalities).select(
        "municipality_code", F.col("municipality").alias("register_name")
    ).distinct()
    j = feats.join(names, ["municipality_code"])
    return j.filter(~F.col("boundary_name").eqNullSafe(F.col("register_name"))).select(
        "record_no", "municipality_code", "boundary_name", "register_name"
    )


def duplicate_register_codes(municipalities: DataFrame) -> DataFrame:
    """Every register row whose code occurs in two or more rows, with the count."""
    return rows_with_repeated_key(municipality_register(municipalities), ["municipality_code"], count_col="copies")


def postal_code_fanout(sheet: DataFrame) -> DataFrame:
    """Postal codes with several directory rows, with their places and states."""
    d = postal_directory(sheet).filter(F.col("postal_code").isNotNull())
    return d.groupBy("postal_code").agg(
        F.count(F.lit(1)).alias("directory_rows"),
        F.array_sort(F.collect_set("city")).alias("cities"),
        F.array_sort(F.collect_set("state")).alias("states"),
    ).filter(F.col("directory_rows") >= 2)


def null_state_causes(boundaries: DataFrame, municipalities: DataFrame, sheet: DataFrame,
                      layer: str = CURRENT_LAYER) -> DataFrame:
    """Why enriched polygons lack a state, counted by cause."""
    e = enriched_boundaries(boundaries, municipalities, sheet, layer, diagnostics=True).filter(F.col("state").isNull())
    cause = (
        F.when(F.col("_register_match").isNull(), "no_register_row")
        .when(F.col("postal_code").isNull(), "null_postal_code")
        .when(F.col("_directory_match").isNull(), "postal_code_not_in_directory")
        .otherwise("null_state_in_directory")
    )
    return e.groupBy(cause.alias("cause")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("record_no").alias("features")
    )


def cross_state_municipalities(boundaries: DataFrame, municipalities: DataFrame, sheet: DataFrame,
                               districts: DataFrame, layer: str = CURRENT_LAYER) -> DataFrame:
    """Municipalities whose district's state differs from their postal code's state."""
    e = enriched_boundaries(boundaries, municipalities, sheet, layer).select("municipality_code", "state") \
        .filter(F.col("municipality_code").isNotNull() & F.col("state").isNotNull()).distinct()
    d = district_register(districts).select(
        F.col("political_district_code").alias("dcode"), F.col("state").alias("district_state")
    )
    j = e.join(d, district_of(F.col("municipality_code")) == F.col("dcode"))
    return j.filter(F.col("district_state").isNotNull() & (F.col("district_state") != F.col("state"))).select(
        "municipality_code", "district_state", F.col("state").alias("postal_state")
    )


def geometry_validity(boundaries: DataFrame) -> DataFrame:
    """Structure checks of every feature (all layers), one row per record_no."""
    counts = structure_counts("geometry")
    per_row = boundaries.select(
        "record_no",
        F.col("geometry").isNull().alias("null_geometry"),
        *[counts[c].alias(c) for c in ("polygons", "rings", "vertices", "open_rings", "cw_shells", "ccw_shells")],
    )
    # Measured before deduplication, so copies shuffle a few numbers, not geometry.
    return per_row.dropDuplicates(["record_no"])


def boundary_measures(boundaries: DataFrame) -> DataFrame:
    """Area, perimeter and bounding box of every feature as delivered (all layers)."""
    m = geometry_measures("geometry")
    per_row = boundaries.filter(F.col("geometry").isNotNull()).select(
        "record_no", "layer", "g_id", *[m[c].alias(c) for c in ("area", "perimeter", "xmin", "ymin", "xmax", "ymax")]
    )
    return per_row.dropDuplicates(["record_no"])


# Expected results stated in SQL (DuckDB dialect) over the raw tables, used by the tests.

_FEATURES = f"""features AS (
  SELECT record_no, {sql.strip('g_id')} AS municipality_code, g_name AS municipality, g_id, g_name, geometry
  FROM boundaries WHERE layer = '{CURRENT_LAYER}')"""
_REGISTER = f"register AS ({MUNICIPALITY_REGISTER_SQL})"
_DIRECTORY = f"directory AS ({POSTAL_DIRECTORY_SQL})"

ENRICHED_BOUNDARIES_SQL = f"""
WITH {_FEATURES}, {_REGISTER}, {_DIRECTORY}
SELECT d.country, d.state, f.municipality_code, f.municipality, d.city, r.postal_code, f.geometry
FROM features f
LEFT JOIN register r ON f.municipality_code IS NOT DISTINCT FROM r.municipality_code
LEFT JOIN directory d ON r.postal_code IS NOT DISTINCT FROM d.postal_code"""

UNMATCHED_BOUNDARIES_SQL = f"""
WITH {_FEATURES}, {_REGISTER}
SELECT DISTINCT record_no, g_id, g_name FROM features f
WHERE NOT EXISTS (SELECT 1 FROM register r WHERE r.municipality_code IS NOT DISTINCT FROM f.municipality_code)"""

ORPHAN_REGISTER_CODES_SQL = f"""
WITH {_FEATURES}, {_REGISTER}
SELECT DISTINCT municipality_code, municipality, postal_code FROM register r
WHERE municipality_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM features f WHERE f.municipality_code = r.municipality_code)"""

NAME_MISMATCHES_SQL = f"""
WITH {_FEATURES}, {_REGISTER},
feats AS (SELECT DISTINCT record_no, municipality_code, municipality AS boundary_name FROM features),
names AS (SELECT DISTINCT municipality_code, municipality AS register_name FROM register)
SELECT f.record_no, f.municipality_code, f.boundary_name, n.register_name
FROM feats f JOIN names n ON f.municipality_code = n.municipality_code
WHERE f.boundary_name IS DISTINCT FROM n.register_name"""

DUPLICATE_REGISTER_CODES_SQL = f"""
WITH {_REGISTER}
SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY municipality_code) AS copies FROM register) WHERE copies >= 2"""

POSTAL_CODE_FANOUT_SQL = f"""
WITH {_DIRECTORY}
SELECT postal_code, count(*) AS directory_rows,
       list_sort(list(DISTINCT city) FILTER (WHERE city IS NOT NULL)) AS cities,
       list_sort(list(DISTINCT state) FILTER (WHERE state IS NOT NULL)) AS states
FROM directory WHERE postal_code IS NOT NULL GROUP BY postal_code HAVING count(*) >= 2"""

NULL_STATE_CAUSES_SQL = f"""
WITH {_FEATURES}, {_REGISTER}, {_DIRECTORY},
e AS (
  SELECT f.record_no, r.hit AS reg_hit, r.postal_code, d.hit AS dir_hit, d.state
  FROM features f
  LEFT JOIN (SELECT municipality_code, postal_code, true AS hit FROM register) r
    ON f.municipality_code IS NOT DISTINCT FROM r.municipality_code
  LEFT JOIN (SELECT *, true AS hit FROM directory) d ON r.postal_code IS NOT DISTINCT FROM d.postal_code)
SELECT CASE WHEN reg_hit IS NULL THEN 'no_register_row' WHEN postal_code IS NULL THEN 'null_postal_code'
            WHEN dir_hit IS NULL THEN 'postal_code_not_in_directory' ELSE 'null_state_in_directory' END AS cause,
       count(*) AS rows, count(DISTINCT record_no) AS features
FROM e WHERE state IS NULL GROUP BY 1"""

CROSS_STATE_MUNICIPALITIES_SQL = f"""
WITH enriched AS ({ENRICHED_BOUNDARIES_SQL}),
districts AS ({DISTRICT_REGISTER_SQL}),
pairs AS (SELECT DISTINCT municipality_code, state FROM enriched WHERE municipality_code IS NOT NULL AND state IS NOT NULL)
SELECT p.municipality_code, d.state AS district_state, p.state AS postal_state
FROM pairs p JOIN districts d ON substr(p.municipality_code, 1, 3) = d.political_district_code
WHERE d.state IS NOT NULL AND d.state <> p.state"""

GEOMETRY_VALIDITY_SQL = """
WITH f AS (SELECT DISTINCT ON (record_no) record_no, geometry FROM boundaries),
r AS (SELECT record_no, geometry, unnest(CASE WHEN geometry IS NULL THEN [NULL] ELSE flatten(geometry) END) AS ring FROM f)
SELECT record_no, any_value(geometry IS NULL) AS null_geometry,
       coalesce(any_value(len(geometry)), 0)::BIGINT AS polygons,
       count(ring)::BIGINT AS rings,
       coalesce(sum(len(ring)), 0)::BIGINT AS vertices,
       count(CASE WHEN len(ring) < 4 OR ring[1] <> ring[len(ring)] THEN 1 END)::BIGINT AS open_rings,
       coalesce(any_value(len(list_filter(geometry, lambda p: list_reduce(list_transform(range(1, len(p[1])),
           lambda i: (p[1][i + 1].x - p[1][i].x) * (p[1][i + 1].y + p[1][i].y - 2 * p[1][1].y)), lambda a, b: a + b) > 0))), 0)::BIGINT AS cw_shells,
       coalesce(any_value(len(list_filter(geometry, lambda p: list_reduce(list_transform(range(1, len(p[1])),
           lambda i: (p[1][i + 1].x - p[1][i].x) * (p[1][i + 1].y + p[1][i].y - 2 * p[1][1].y)), lambda a, b: a + b) < 0))), 0)::BIGINT AS ccw_shells
FROM r GROUP BY record_no"""
