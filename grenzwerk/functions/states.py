"""Recoding of state abbreviations into English state names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# State abbreviations of the postal workbook and their English names, in the
# order the recoding applies them.
STATE_NAMES = (
    ("W", "Vienna"),
    ("N", "Lower Austria"),
    ("B", "Burgenland"),
    ("O", "Upper Austria"),
    ("Sa", "Salzburg"),
    ("T", "Tyrol"),
    ("V", "Vorarlberg"),
    ("St", "Styria"),
    ("K", "Carinthia"),
)


def recode_substrings(c: Column, mapping=STATE_NAMES) -> Column:
    """Pattern recoding: each entry whose code occurs in the *original* value
    replaces every occurrence of the code in the running value.

    Values matching no entry pass through unchanged; null stays null.  Testing
    each rule on the original value keeps 'W' -> 'Vienna' from being rewritten
    again by the later 'V' rule.
    """
    rules = F.array(*[F.struct(F.lit(code).alias("code"), F.lit(name).alias("name")) for code, name in mapping])
    return F.aggregate(
        rules, c,
        lambda acc, r: F.when(F.instr(c, r["code"]) > 0, F.replace(acc, r["code"], r["name"])).otherwise(acc),
    )


def recode_exact(c: Column, mapping=STATE_NAMES) -> Column:
    """Exact lookup: the name when the value equals a code, otherwise null."""
    lookup = F.create_map(*[F.lit(v) for pair in mapping for v in pair])
    return F.try_element_at(lookup, c)
