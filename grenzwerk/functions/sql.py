"""SQL text shared by the SQL statements of expected results that test the jobs in DuckDB.

Those statements restate each job's result independently of the Spark code;
these helpers spell out the cleaning rules once.
"""

from __future__ import annotations

from .codes import NA_TOKENS
from .states import STATE_NAMES

NA_LIST = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS) + ")"


def na(x: str) -> str:
    """SQL: null for a missing-value token."""
    return f"(CASE WHEN {x} IN {NA_LIST} THEN NULL ELSE {x} END)"


def strip(x: str) -> str:
    """SQL: drop the '.0' of a whole number read as a double."""
    return f"regexp_replace({x}, '^(-?[0-9]+)\\.0$', '\\1')"


def code(x: str) -> str:
    """SQL: a cleaned code cell."""
    return strip(na(x))


def recode_substrings(x: str) -> str:
    """SQL: pattern state recoding, each rule tested on the original value
    while it rewrites the running value (a fold over the rule list)."""
    rules = "[" + ", ".join(f"{{'c': '{c}', 'n': '{n}'}}" for c, n in STATE_NAMES) + "]"
    return (
        f"list_reduce({rules}, lambda acc, r: CASE WHEN contains({x}, r.c) THEN replace(acc, r.c, r.n) ELSE acc END, {x})"
    )


def recode_exact(x: str) -> str:
    """SQL: exact state recoding, null for anything that is not a code."""
    whens = " ".join(f"WHEN '{c}' THEN '{n}'" for c, n in STATE_NAMES)
    return f"(CASE {x} {whens} ELSE NULL END)"
