"""Cleaning of the raw registers and the district-postal bridge.

All inputs arrive as text cells.  Missing-value tokens become null, code
columns lose a '.0' left by a double read, and nothing is trimmed: trailing
spaces, case and Unicode of names are data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import sql
from ..functions.codes import NA_TOKENS, district_of, na_to_null, split_codes, strip_whole_double
from ..functions.states import STATE_NAMES, recode_exact, recode_substrings
from ..operators.relational import left_join_null_safe

COUNTRY = "AT"


def _cleaner(tokens):
    """Column getter that nulls missing-value tokens."""
    def na(name: str):
        return na_to_null(F.col(name), tokens)
    return na


def postal_directory(sheet: DataFrame, *, state_recoding: str = "substring", country: str = COUNTRY,
                     mapping=STATE_NAMES, tokens=NA_TOKENS) -> DataFrame:
    """Addressable postal codes with English state names.

    ``sheet`` holds the workbook rows (plz, ort, bundesland, adressierbar).
    Rows stay as they are (repeats included); only ``adressierbar == 'Ja'``
    survives, case-sensitively.  ``state_recoding='substring'`` applies the
    pattern recoding that passes unknown codes through; ``'exact'`` turns
    every value that is not exactly a code into null.
    """
    na = _cleaner(tokens)
    recode = recode_substrings if state_recoding == "substring" else recode_exact
    if state_recoding not in ("substring", "exact"):
        raise ValueError("state_recoding must be 'substring' or 'exact'")
    return sheet.filter(na("adressierbar") == "Ja").select(
        F.lit(country).alias("country"),
        strip_whole_double(na("plz")).alias("postal_code"),
        recode(na("bundesland"), mapping).alias("state"),
        na("ort").alias("city"),
    )


def municipality_register(municipalities: DataFrame, tokens=NA_TOKENS) -> DataFrame:
    """Municipality code, name and postal code of the municipal office; one row per input row."""
    na = _cleaner(tokens)
    return municipalities.select(
        strip_whole_double(na("municipality_code")).alias("municipality_code"),
        na("municipality_name").alias("municipality"),
        strip_whole_double(na("postal_code")).alias("postal_code"),
    )


def district_register(districts: DataFrame, tokens=NA_TOKENS) -> DataFrame:
    """Political district code, name and state; one row per input row."""
    na = _cleaner(tokens)
    return districts.select(
        strip_whole_double(na("pol_district_code")).alias("political_district_code"),
        na("political_district").alias("political_district"),
        na("federal_province").alias("state"),
    )


def locality_postal_codes(localities: DataFrame, *extra: str, tokens=NA_TOKENS) -> DataFrame:
    """One row per locality row and postal code token.

    The code list loses a '.0', is split on every single space (a doubled
    space gives an empty token) and a null list yields one null code.  Extra
    columns are carried through after missing-token cleaning.
    """
    na = _cleaner(tokens)
    return localities.select(
        *[na(c).alias(c) for c in ("gemeindekennziffer",) + tuple(x for x in extra if x != "gemeindekennziffer")],
        F.explode_outer(split_codes(strip_whole_double(na("postleitzahl")))).alias("postal_code"),
    )


def district_postal_bridge(localities: DataFrame, districts: DataFrame) -> DataFrame:
    """Distinct (political district, postal code) pairs with district name and state.

    Pairs are made distinct before the join (partial aggregation map-side, so
    the capital's many locality rows shrink before the shuffle); the join to
    the district register matches null to null.
    """
    pairs = (
        locality_postal_codes(localities)
        .select(district_of(F.col("gemeindekennziffer")).alias("political_district_code"), "postal_code")
        .distinct()
    )
    joined = left_join_null_safe(pairs, district_register(districts), ["political_district_code"])
    return joined.select("state", "political_district_code", "political_district", "postal_code")


# Expected results stated in SQL (DuckDB dialect) over the raw tables, used by the tests.

POSTAL_DIRECTORY_SQL = f"""
SELECT 'AT' AS country, {sql.strip(sql.na('plz'))} AS postal_code, {sql.recode_substrings(sql.na('bundesland'))} AS state,
       {sql.na('ort')} AS city
FROM postal_sheet WHERE {sql.na('adressierbar')} = 'Ja'"""

POSTAL_DIRECTORY_EXACT_STATES_SQL = f"""
SELECT 'AT' AS country, {sql.strip(sql.na('plz'))} AS postal_code, {sql.recode_exact(sql.na('bundesland'))} AS state,
       {sql.na('ort')} AS city
FROM postal_sheet WHERE {sql.na('adressierbar')} = 'Ja'"""

MUNICIPALITY_REGISTER_SQL = f"""
SELECT {sql.code('municipality_code')} AS municipality_code, {sql.na('municipality_name')} AS municipality,
       {sql.code('postal_code')} AS postal_code
FROM municipality_list"""

DISTRICT_REGISTER_SQL = f"""
SELECT {sql.code('pol_district_code')} AS political_district_code, {sql.na('political_district')} AS political_district,
       {sql.na('federal_province')} AS state
FROM district_list"""

DISTRICT_POSTAL_BRIDGE_SQL = f"""
WITH tokens AS (
  SELECT substr({sql.na('gemeindekennziffer')}, 1, 3) AS political_district_code,
         unnest(coalesce(string_split({sql.code('postleitzahl')}, ' '), [NULL])) AS postal_code
  FROM locality_list),
pairs AS (SELECT DISTINCT political_district_code, postal_code FROM tokens),
districts AS ({DISTRICT_REGISTER_SQL})
SELECT d.state, p.political_district_code, d.political_district, p.postal_code
FROM pairs p LEFT JOIN districts d ON p.political_district_code IS NOT DISTINCT FROM d.political_district_code"""
