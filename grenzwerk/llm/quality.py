"""Rule-based text quality, as one projection of built-in functions.

Signals are counted once per text, then a table of thresholds becomes one
boolean expression over them.  Nothing is shuffled and no Python runs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is it that for on with as was at by an be this are from or "
    "der die das und in zu den mit von ist nicht ein eine für auf dem sich im des auch "
    "le la les de des et en un une du que qui dans pour pas sur est au ce il "
    "el la los las de que y en un una se no por con para es del lo su al"
).split()

#: (signal, least, most) of texts worth keeping; None leaves a side open.
RULES = (
    ("mean_word_chars", 2.0, 15.0),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.05, None),
    ("upper_share", None, 0.5),
    ("dup_line_share", None, 0.5),
    ("repeat_word_share", None, 0.5),
)


def word_array(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    bare = F.btrim(text, F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[ \t\n\x0B\f\r]+"))


def _occurrences(text: Column, characters: str) -> Column:
    """How many of the given ASCII characters a text has."""
    rest = text
    for c in characters:
        rest = F.replace(rest, F.lit(c), F.lit(""))
    return F.octet_length(text) - F.octet_length(rest)


def _repeated_window_words(hashes: Column, packed: Column) -> Column:
    """Number of words in 3-word windows that the text holds twice or more.

    ``packed`` has, in order, 34 bits of each window's hash and its place.
    Neighbours with equal bits are few, and only they are compared in full.
    """
    place = F.lit((1 << 30) - 1)
    like = lambda x, y: F.shiftright(x.bitwiseXOR(y), 30) == 0
    near = F.filter(packed, lambda x, i: like(x, F.get(packed, i + 1)) | like(x, F.get(packed, i - 1)))
    window = F.transform(near, lambda x: F.struct(*(F.get(hashes, x.bitwiseAND(place).cast("int") + k).alias(f"h{k}") for k in range(3)), x.bitwiseAND(place).alias("i")))
    full = lambda x: F.struct(x["h0"], x["h1"], x["h2"])

    def covered(s: Column) -> Column:
        again = F.filter(s, lambda x, i: F.coalesce(full(F.get(s, i - 1)) == full(x), F.lit(False)) | F.coalesce(full(F.get(s, i + 1)) == full(x), F.lit(False)))
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(*(x["i"] + k for k in range(3)))))))

    # A lambda over a one-element array computes its argument once.
    return F.element_at(F.transform(F.array(F.sort_array(window)), covered), 1)


def quality_signals(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``signals`` of counts; a null text counts as empty.

    Arrays that several counts share are columns of their own for a while, so
    that each is computed once.
    """
    held = {x: f"quality signals: {x}" for x in ("body", "words", "lines", "hashes", "packed")}
    body, w, n, h, p = (F.col(f"`{x}`") for x in held.values())
    stop = [v for x in dict.fromkeys(STOP_WORDS) for v in (x, x.capitalize())]
    window = F.transform(
        F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))),
        lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)).bitwiseAND(F.lit(-(1 << 30))).bitwiseOR(i.cast("long")),
    )
    signals = F.struct(
        F.size(w).cast("long").alias("n_words"),
        (F.char_length(body) - _occurrences(body, SPACES)).cast("long").alias("word_chars"),
        _occurrences(body, SYMBOLS).cast("long").alias("n_symbols"),
        (F.size(n) - F.size(F.array_distinct(n))).cast("long").alias("n_dup_lines"),
        F.size(n).cast("long").alias("n_lines"),
        _repeated_window_words(h, p).cast("long").alias("n_repeat_words"),
        F.size(F.filter(w, lambda x: x.isin(*stop))).cast("long").alias("n_stop_words"),
        (F.char_length(body) - F.char_length(F.regexp_replace(body, r"\p{Lu}+", ""))).cast("long").alias("n_upper"),
    )
    return (
        docs.withColumn(held["body"], F.coalesce(F.col(text).cast("string"), F.lit("")))
        .withColumn(held["words"], word_array(body))
        .withColumn(held["lines"], F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != ""))
        .withColumn(held["hashes"], F.transform(w, lambda x: F.xxhash64(x)))
        .withColumn(held["packed"], F.sort_array(window))
        .withColumn("signals", signals).drop(*held.values())
    )


def ratios(signals: Column) -> Mapping[str, Column]:
    """The ratios that rules refer to; 0 where the text has nothing to divide by."""

    def share(top: str, bottom: str) -> Column:
        return F.coalesce(F.try_divide(signals[top], signals[bottom]), F.lit(0.0))

    return {
        "mean_word_chars": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "stop_word_share": share("n_stop_words", "n_words"),
        "upper_share": share("n_upper", "word_chars"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_word_share": share("n_repeat_words", "n_words"),
        "n_words": signals["n_words"],
    }


def passes(signals: Column, rules=RULES) -> Column:
    """One boolean expression that holds where every rule does."""
    value, out = ratios(signals), F.lit(True)
    for name, least, most in rules:
        if least is not None:
            out = out & (value[name] >= least)
        if most is not None:
            out = out & (value[name] <= most)
    return out


def quality_rules(docs: DataFrame, text: str = "text", min_words: int = 50, rules=RULES) -> DataFrame:
    """``docs`` with ``signals``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than half of the
    words repeat within the text.  ``kept`` also needs every rule.  Null and
    empty texts fail.  Columns named signals, base_failed or kept are replaced.
    """
    s = F.col("signals")
    failed = (s["n_words"] < min_words) | (100 * s["n_repeat_words"] > 50 * s["n_words"])
    return quality_signals(docs, text).withColumn("base_failed", failed).withColumn("kept", ~failed & passes(s, rules))
