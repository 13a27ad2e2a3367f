"""Named jobs over a folder of stored input tables.

Each function takes a SparkSession and the folder holding the Parquet tables
(``postal_sheet``, ``municipality_list``, ``district_list``,
``locality_list``, ``boundaries``, ``portal_pages``) and returns a DataFrame.
Sorting happens only here, at the output, where a job promises an order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators.relational import sort_nulls_last
from .plans import boundaries as B
from .plans import layers as L
from .plans import quality as Q
from .plans import registers as R
from .sources.tables import (BOUNDARIES, DELIVERY_AREAS, DISTRICT_LIST, FORMER_BOUNDARIES, LOCALITY_LIST, MUNICIPALITY_LIST,
                             PORTAL_PAGES, POSTAL_SHEET, SURVEY_AREAS, read_table)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _enriched(spark, folder, **kw):
    return B.enriched_boundaries(
        _t(spark, folder, BOUNDARIES), _t(spark, folder, MUNICIPALITY_LIST), _t(spark, folder, POSTAL_SHEET), **kw
    )


def _bridge(spark, folder):
    return R.district_postal_bridge(_t(spark, folder, LOCALITY_LIST), _t(spark, folder, DISTRICT_LIST))


# --- registers -------------------------------------------------------------

def postal_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Addressable postal codes with English state names, sorted by postal code."""
    return sort_nulls_last(R.postal_directory(_t(spark, folder, POSTAL_SHEET)), ["postal_code"])


def postal_directory_exact_states(spark: SparkSession, folder: str) -> DataFrame:
    """The postal directory with exact state recoding (unknown codes become null)."""
    return sort_nulls_last(R.postal_directory(_t(spark, folder, POSTAL_SHEET), state_recoding="exact"), ["postal_code"])


def municipality_register(spark: SparkSession, folder: str) -> DataFrame:
    """Clean municipality register sorted by code."""
    return sort_nulls_last(R.municipality_register(_t(spark, folder, MUNICIPALITY_LIST)), ["municipality_code"])


def district_register(spark: SparkSession, folder: str) -> DataFrame:
    """Clean political district register sorted by code."""
    return sort_nulls_last(R.district_register(_t(spark, folder, DISTRICT_LIST)), ["political_district_code"])


def district_postal_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct district-postal code pairs with district names."""
    return sort_nulls_last(_bridge(spark, folder), ["political_district_code", "postal_code"])


# --- boundary audits -------------------------------------------------------

def enriched_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Current-layer polygons with postal code, state, city and country."""
    return sort_nulls_last(_enriched(spark, folder), ["country", "postal_code", "municipality_code"])


def unmatched_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Features whose code has no municipality register row."""
    return B.unmatched_boundaries(_t(spark, folder, BOUNDARIES), _t(spark, folder, MUNICIPALITY_LIST))


def orphan_register_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Register codes without a polygon in the current layer."""
    return B.orphan_register_codes(_t(spark, folder, BOUNDARIES), _t(spark, folder, MUNICIPALITY_LIST))


def name_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Features whose boundary name differs from the register name."""
    return B.name_mismatches(_t(spark, folder, BOUNDARIES), _t(spark, folder, MUNICIPALITY_LIST))


def duplicate_register_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Municipality register rows whose code repeats."""
    return B.duplicate_register_codes(_t(spark, folder, MUNICIPALITY_LIST))


def postal_code_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Postal codes with several directory rows."""
    return B.postal_code_fanout(_t(spark, folder, POSTAL_SHEET))


def null_state_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Causes of polygons without a state."""
    return B.null_state_causes(_t(spark, folder, BOUNDARIES), _t(spark, folder, MUNICIPALITY_LIST), _t(spark, folder, POSTAL_SHEET))


def cross_state_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    """Municipalities whose district state differs from their postal state."""
    return B.cross_state_municipalities(
        _t(spark, folder, BOUNDARIES), _t(spark, folder, MUNICIPALITY_LIST), _t(spark, folder, POSTAL_SHEET),
        _t(spark, folder, DISTRICT_LIST),
    )


def geometry_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Structure checks of every boundary feature."""
    return B.geometry_validity(_t(spark, folder, BOUNDARIES))


def boundary_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Area, perimeter and bounding box of every boundary feature."""
    return B.boundary_measures(_t(spark, folder, BOUNDARIES))


# --- portal ----------------------------------------------------------------


# --- delivery checks -------------------------------------------------------

def infer_register_types(spark: SparkSession, folder: str) -> DataFrame:
    """Column types a register read would infer, for the four text registers."""
    parts = [Q.infer_types(n, _t(spark, folder, n)) for n in (MUNICIPALITY_LIST, DISTRICT_LIST, LOCALITY_LIST, POSTAL_SHEET)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def register_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Row, repeat, null and distinct counts per column of every input table."""
    parts = [Q.quality_report(n, _t(spark, folder, n)) for n in (MUNICIPALITY_LIST, DISTRICT_LIST, LOCALITY_LIST, POSTAL_SHEET)]
    parts.append(Q.quality_report(BOUNDARIES, _t(spark, folder, BOUNDARIES), tokens=()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- layers ----------------------------------------------------------------

def state_layer(spark: SparkSession, folder: str) -> DataFrame:
    """One merged outline per state."""
    return sort_nulls_last(L.state_layer(_enriched(spark, folder)), ["state"])


def state_layer_keep_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """State layer with an extra group for polygons without a state."""
    return sort_nulls_last(L.state_layer(_enriched(spark, folder), dropna=False), ["state"])


def municipality_layer(spark: SparkSession, folder: str) -> DataFrame:
    """One merged outline per state and municipality name."""
    return sort_nulls_last(L.municipality_layer(_enriched(spark, folder)), ["state", "municipality"])


def municipality_layer_keep_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Municipality layer where null state or name form their own groups."""
    return sort_nulls_last(L.municipality_layer(_enriched(spark, folder), dropna=False), ["state", "municipality"])


def municipality_layer_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """One merged outline per municipality name across states."""
    return sort_nulls_last(L.municipality_layer_by_name(_enriched(spark, folder)), ["municipality"])


def postal_layer(spark: SparkSession, folder: str) -> DataFrame:
    """One merged outline per register postal code."""
    return sort_nulls_last(L.postal_layer(_enriched(spark, folder)), ["postal_code"])


def district_layer(spark: SparkSession, folder: str) -> DataFrame:
    """One merged outline per political district."""
    return L.district_layer(_t(spark, folder, BOUNDARIES), _t(spark, folder, DISTRICT_LIST))


def country_outline(spark: SparkSession, folder: str) -> DataFrame:
    """The merged outline of the whole current layer."""
    return L.country_outline(_t(spark, folder, BOUNDARIES))


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Enclosed areas of the current layer that no municipality covers."""
    return L.coverage_gaps(_t(spark, folder, BOUNDARIES))


def municipality_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbouring municipalities with the length of their common border."""
    return L.municipality_adjacency(_t(spark, folder, BOUNDARIES))


def state_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbouring states with the length of their common border."""
    return L.state_adjacency(_enriched(spark, folder))


def municipality_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Contiguous same-state regions of municipalities."""
    return L.municipality_regions(_enriched(spark, folder), _t(spark, folder, BOUNDARIES))


def state_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-state delivery report."""
    return L.state_summary(_enriched(spark, folder), _t(spark, folder, POSTAL_SHEET))





# --- whole job, export ---------------------------------------------------

def _out(spark: SparkSession, folder: str, job: str) -> str:
    from .sinks.tables import output_root

    return f"{output_root(spark)}/{job}/{folder.rstrip('/').split('/')[-1]}"


# --- polygon intersection --------------------------------------------------


# Every named job defined in this module.
__all__ = sorted(n for n, v in list(globals().items())
                 if callable(v) and getattr(v, "__module__", "") == __name__ and not n.startswith("_"))


# --- overlays --------------------------------------------------------------
