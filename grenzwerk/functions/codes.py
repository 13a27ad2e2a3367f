"""Cleaning of register cells: missing-value tokens and codes read as doubles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cell texts that a register read treats as missing (the default NA list of
# common CSV readers), compared exactly: no trimming, case-sensitive.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def na_to_null(c: Column, tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """Null where the cell equals one of ``tokens``; other values unchanged."""
    return F.when(~c.isin(*tokens) | c.isNull(), c)


def strip_whole_double(c: Column) -> Column:
    """Drop a trailing '.0' from a whole number read as a double ('4020.0' -> '4020')."""
    return F.regexp_replace(c, r"^(-?[0-9]+)\.0\z", "$1")


def clean_code(c: Column, tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """A code cell: missing tokens become null, whole doubles lose '.0'."""
    return strip_whole_double(na_to_null(c, tokens))


def nulls_for_tokens(df: DataFrame, tokens: tuple[str, ...] = NA_TOKENS) -> DataFrame:
    """Apply :func:`na_to_null` to every string column of ``df``."""
    return df.select(
        *[
            na_to_null(F.col(f.name), tokens).alias(f.name)
            if f.dataType.simpleString() == "string"
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def district_of(code: Column) -> Column:
    """Political district code: the first three characters of a municipality code."""
    return F.substring(code, 1, 3)


def split_codes(c: Column) -> Column:
    """Split a code list on every single space, keeping empty tokens."""
    return F.split(c, " ", -1)
