"""Delivery checks over the raw registers: inferred types and null/repeat counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import sql
from ..functions.codes import NA_TOKENS, na_to_null

INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"


def _long_form(table: str, wide: DataFrame, columns: list[str], fields: list[str]) -> DataFrame:
    """Turn one aggregate row with ``<field>__<column>`` cells into one row per column."""
    parts = [
        wide.select(
            F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
            *[F.col(f"{f}__{i}").alias(f) for f in fields],
        )
        for i, c in enumerate(columns)
    ]
    return reduce(DataFrame.unionByName, parts)


def infer_types(table: str, df: DataFrame, tokens=NA_TOKENS) -> DataFrame:
    """Type a register read would infer per column: bigint, double or string.

    One aggregation pass per table; missing tokens count as null and no value
    is trimmed.
    """
    cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    aggs = []
    for i, c in enumerate(cols):
        v = na_to_null(F.col(c), tokens)
        aggs += [
            F.count(F.when(v.isNull(), 1)).alias(f"nulls__{i}"),
            F.count(v).alias(f"value_count__{i}"),
            F.coalesce(F.bool_and(F.when(v.isNotNull(), v.rlike(INTEGER_TEXT))), F.lit(False)).alias(f"int__{i}"),
            F.coalesce(F.bool_and(F.when(v.isNotNull(), v.rlike(DECIMAL_TEXT))), F.lit(True)).alias(f"dec__{i}"),
        ]
    long = _long_form(table, df.agg(*aggs), cols, ["nulls", "value_count", "int", "dec"])
    inferred = F.when((F.col("value_count") > 0) & F.col("int"), "bigint").when(F.col("dec"), "double").otherwise("string")
    return long.select("table_name", "column_name", inferred.alias("inferred_type"), "nulls", "value_count")


def quality_report(table: str, df: DataFrame, tokens=NA_TOKENS, skip=("geometry",)) -> DataFrame:
    """Rows, repeated rows, nulls and distinct values per column of one table."""
    cols = [f.name for f in df.schema.fields if f.name not in skip]
    base = df.select(*cols)
    def clean(c):
        is_text = base.schema[c].dataType.simpleString() == "string"
        return na_to_null(F.col(c), tokens) if (is_text and tokens) else F.col(c)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        v = clean(c)
        aggs += [F.count(F.when(v.isNull(), 1)).alias(f"nulls__{i}"), F.countDistinct(v).alias(f"distinct_values__{i}")]
    wide = base.agg(*aggs).withColumn("_t", F.lit(table))
    distinct_rows = base.distinct().agg(F.count(F.lit(1)).alias("distinct_rows")).withColumn("_t", F.lit(table))
    wide = wide.join(distinct_rows, "_t")
    long = reduce(DataFrame.unionByName, [
        wide.select(
            F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "rows",
            (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
            F.col(f"nulls__{i}").alias("nulls"), F.col(f"distinct_values__{i}").alias("distinct_values"),
        )
        for i, c in enumerate(cols)
    ])
    return long


# Expected results stated in SQL (DuckDB dialect) over the raw tables, used by the tests.

REGISTER_COLUMNS = {
    "municipality_list": ["municipality_code", "municipality_name", "postal_code"],
    "district_list": ["pol_district_code", "political_district", "federal_province"],
    "locality_list": ["gemeindekennziffer", "gemeindename", "ortschaftskennziffer", "ortschaftsname", "postleitzahl"],
    "postal_sheet": ["plz", "ort", "bundesland", "adressierbar", "plz_typ", "gueltig_ab"],
}
BOUNDARY_COLUMNS = ["layer", "record_no", "g_id", "g_name"]


def _infer_sql(table: str, column: str) -> str:
    v = sql.na(column)
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name,
       CASE WHEN count({v}) > 0 AND bool_and(regexp_full_match({v}, '-?[0-9]+')) THEN 'bigint'
            WHEN count({v}) = 0 OR bool_and(regexp_full_match({v}, '{DECIMAL_TEXT[1:-2]}')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) - count({v}) AS nulls, count({v}) AS value_count
FROM {table}"""


def _quality_sql(table: str, column: str, columns: list[str], tokens: bool) -> str:
    v = sql.na(column) if tokens else column
    cols = ", ".join(columns)
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table})) AS repeated_rows,
       count(*) - count({v}) AS nulls, count(DISTINCT {v}) AS distinct_values
FROM {table}"""


INFER_REGISTER_TYPES_SQL = "\nUNION ALL".join(
    _infer_sql(t, c) for t, cols in REGISTER_COLUMNS.items() for c in cols
)

REGISTER_QUALITY_REPORT_SQL = "\nUNION ALL".join(
    [_quality_sql(t, c, cols, True) for t, cols in REGISTER_COLUMNS.items() for c in cols]
    + [_quality_sql("boundaries", c, BOUNDARY_COLUMNS, False) for c in BOUNDARY_COLUMNS]
)


def cast_to_inferred(df: DataFrame, tokens=NA_TOKENS) -> DataFrame:
    """Opt-in type inference: missing tokens become null and every text column
    is cast to the type :func:`infer_types` reports (one aggregation pass,
    whose one-row result is the only thing read on the Spark driver)."""
    types = {r["column_name"]: r["inferred_type"] for r in infer_types("t", df, tokens).collect()}
    out = []
    for f in df.schema.fields:
        c = na_to_null(F.col(f.name), tokens) if f.dataType.simpleString() == "string" else F.col(f.name)
        t = types.get(f.name)
        out.append((c.cast(t) if t in ("bigint", "double") else c).alias(f.name))
    return df.select(*out)
