"""grenzwerk: administrative boundary layers built with Spark.

The library ingests raw registers (postal code workbook, municipality,
political district and locality registers), portal pages and municipality
boundary polygons, cleans and links them, audits their keys, and merges the
polygons into state, municipality, district and postal-code layers with a
distributed polygon union.

Every public function takes and returns Spark DataFrames; nothing is
collected to the Spark driver except small plan statistics.
"""

__all__ = ["functions", "operators", "plans", "sources", "sinks", "streaming"]
