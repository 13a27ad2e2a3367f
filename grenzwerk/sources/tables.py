"""Read the stored input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POSTAL_SHEET = "postal_sheet"
MUNICIPALITY_LIST = "municipality_list"
DISTRICT_LIST = "district_list"
LOCALITY_LIST = "locality_list"
BOUNDARIES = "boundaries"
FORMER_BOUNDARIES = "former_boundaries"
DELIVERY_AREAS = "delivery_areas"
SURVEY_AREAS = "survey_areas"
PORTAL_PAGES = "portal_pages"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
