"""Dissolved layers (state, municipality, postal code, district, country) and
the topology jobs built on the same boundary edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import district_of, strip_whole_double
from ..operators import walks as W
from ..operators.components import connected_components
from ..operators.dissolve import GK, boundary_edges, dissolve, edge_measures
from ..operators.relational import first_by_order, left_join_null_safe
from .boundaries import CURRENT_LAYER, layer_features
from .registers import district_register, postal_directory

MEASURES = ["area", "perimeter", "parts", "holes", "xmin", "ymin", "xmax", "ymax"]


def state_layer(enriched: DataFrame, dropna: bool = True) -> DataFrame:
    """One merged outline per state; ``dropna=False`` keeps a null-state group."""
    return dissolve(enriched.select("state", "geometry"), ["state"], dropna=dropna)


def municipality_layer(enriched: DataFrame, dropna: bool = True) -> DataFrame:
    """One merged outline per (state, municipality name); equal names in two states stay apart."""
    return dissolve(enriched.select("state", "municipality", "geometry"), ["state", "municipality"], dropna=dropna)


def municipality_layer_by_name(enriched: DataFrame) -> DataFrame:
    """One outline per municipality name across states, carrying the first known state.

    The state is the one of the first row with a state when rows are ordered
    by postal code (nulls last) and then state; an aggregate over a struct
    key makes the choice independent of row order and partitioning.
    """
    src = enriched.filter(F.col("municipality").isNotNull())
    shapes = dissolve(src.select("municipality", "geometry"), ["municipality"])
    first_state = src.groupBy("municipality").agg(first_by_order("state", ["postal_code", "state"]).alias("state"))
    return shapes.join(first_state, "municipality", "left").select("municipality", "state", "geometry", *MEASURES)


def postal_layer(enriched: DataFrame) -> DataFrame:
    """One outline per register postal code: always a union of whole municipalities."""
    return dissolve(enriched.select("postal_code", "geometry"), ["postal_code"])


def district_layer(boundaries: DataFrame, districts: DataFrame, layer: str = CURRENT_LAYER) -> DataFrame:
    """One outline per political district, named from the district register."""
    feats = layer_features(boundaries, layer).select(
        district_of(F.col("municipality_code")).alias("political_district_code"), "geometry"
    )
    shapes = dissolve(feats, ["political_district_code"])
    names = district_register(districts)
    return left_join_null_safe(shapes, names, ["political_district_code"]).select(
        "political_district_code", "political_district", "state", "geometry", *MEASURES
    )


def _current_shapes(boundaries: DataFrame, layer: str) -> DataFrame:
    return boundaries.filter((F.col("layer") == layer) & F.col("geometry").isNotNull()).select("record_no", "g_id", "geometry")


def country_outline(boundaries: DataFrame, layer: str = CURRENT_LAYER) -> DataFrame:
    """The merged outline of every polygon of the layer, with the feature count."""
    shapes = _current_shapes(boundaries, layer)
    outline = dissolve(shapes.select("geometry"), [])
    features = shapes.agg(F.countDistinct("record_no").alias("features"))
    # Both sides hold exactly one row; they meet on a constant key.
    return features.withColumn("_k", F.lit(1)).join(outline.withColumn("_k", F.lit(1)), "_k").select(
        "features", "geometry", *MEASURES
    )


def coverage_gaps(boundaries: DataFrame, layer: str = CURRENT_LAYER) -> DataFrame:
    """Every bounded area inside the country outline that no polygon covers."""
    shapes = _current_shapes(boundaries, layer)
    edges = boundary_edges(shapes.select("geometry"), [])
    traced = W.trace(edges)
    stats = W.walk_stats(traced)
    gaps = W.complement_components(traced, stats)
    return gaps.select("area", "perimeter", "xmin", "ymin", "xmax", "ymax")


def _shared_borders(edges: DataFrame, key: str) -> DataFrame:
    """Pairs of groups whose boundary edges coincide, with the shared length."""
    seg = edges.select(
        F.col(f"{GK}.{key}").alias("k"), F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi")
    ).distinct()
    a = seg.select(F.col("k").alias("ka"), "lo", "hi")
    b = seg.select(F.col("k").alias("kb"), "lo", "hi")
    pairs = a.join(b, ["lo", "hi"]).filter(F.col("ka") < F.col("kb"))
    length = F.hypot(F.col("hi.x") - F.col("lo.x"), F.col("hi.y") - F.col("lo.y"))
    return pairs.groupBy("ka", "kb").agg(F.sum(length).alias("shared_length"))


def municipality_adjacency(boundaries: DataFrame, layer: str = CURRENT_LAYER) -> DataFrame:
    """Neighbouring municipalities (by g_id) and the length of their common border."""
    edges = boundary_edges(_current_shapes(boundaries, layer).select("g_id", "geometry"), ["g_id"])
    return _shared_borders(edges, "g_id").select(
        F.col("ka").alias("g_id_a"), F.col("kb").alias("g_id_b"), "shared_length"
    )


def state_adjacency(enriched: DataFrame) -> DataFrame:
    """Neighbouring states of the state layer and the length of their common border."""
    edges = boundary_edges(enriched.select("state", "geometry"), ["state"])
    return _shared_borders(edges, "state").select(
        F.col("ka").alias("state_a"), F.col("kb").alias("state_b"), "shared_length"
    )


def municipality_regions(enriched: DataFrame, boundaries: DataFrame, layer: str = CURRENT_LAYER) -> DataFrame:
    """Contiguous same-state regions: connected components of neighbouring
    municipalities that share a state, labelled by their least code."""
    nodes = enriched.filter(F.col("state").isNotNull() & F.col("geometry").isNotNull()).select(
        "municipality_code", "state"
    ).filter(F.col("municipality_code").isNotNull()).distinct()
    adj = municipality_adjacency(boundaries, layer).select(
        strip_whole_double(F.col("g_id_a")).alias("ca"), strip_whole_double(F.col("g_id_b")).alias("cb")
    )
    na = nodes.select(F.col("municipality_code").alias("ca"), F.col("state").alias("sa"))
    nb = nodes.select(F.col("municipality_code").alias("cb"), F.col("state").alias("sb"))
    links = adj.join(na, "ca").join(nb, "cb").filter(F.col("sa") == F.col("sb")).select(
        F.struct(F.col("sa").alias("state"), F.col("ca").alias("code")).alias("src"),
        F.struct(F.col("sb").alias("state"), F.col("cb").alias("code")).alias("dst"),
    )
    ids = nodes.select(F.struct("state", F.col("municipality_code").alias("code")).alias("id"))
    comp = connected_components(ids, links)
    sized = comp.groupBy("label").agg(F.count(F.lit(1)).alias("region_size"))
    return comp.join(sized, "label").select(
        F.col("id.code").alias("municipality_code"), F.col("id.state").alias("state"),
        F.col("label.code").alias("region"), "region_size",
    )


def state_summary(enriched: DataFrame, sheet: DataFrame) -> DataFrame:
    """Per state: municipalities, postal codes, polygons, merged area and
    directory postal codes that no polygon carries."""
    e = enriched.filter(F.col("state").isNotNull())
    counts = e.groupBy("state").agg(
        F.countDistinct("municipality_code").alias("municipalities"),
        F.countDistinct("postal_code").alias("postal_codes"),
        F.count("geometry").alias("features"),
    )
    area = edge_measures(boundary_edges(e.select("state", "geometry"), ["state"])).select(
        F.col(f"{GK}.state").alias("state"), "area"
    )
    carried = enriched.select("postal_code").filter(F.col("postal_code").isNotNull()).distinct()
    unmatched = (
        postal_directory(sheet).filter(F.col("state").isNotNull() & F.col("postal_code").isNotNull())
        .select("state", "postal_code").distinct()
        .join(carried, "postal_code", "left_anti")
        .groupBy("state").agg(F.count(F.lit(1)).alias("unmatched_postal_codes"))
    )
    return counts.join(area, "state", "left").join(unmatched, "state", "left").select(
        "state", "municipalities", "postal_codes", "features",
        F.coalesce("area", F.lit(0.0)).alias("area"),
        F.coalesce("unmatched_postal_codes", F.lit(0).cast("bigint")).alias("unmatched_postal_codes"),
    )
