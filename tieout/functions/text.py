"""Column expressions for diagnosing string mismatches."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    expr,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_replace,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StringType

from tieout.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Space, tab, line feed, carriage return and non-breaking space.
_WHITE_SPACE = r"[ \t\n\r\xA0]"
_NOT_ASCII = r"[^\x00-\x7F]"
_ACCENTED_LETTER = r"\p{IsLatin}\p{M}+|[\p{IsLatin}&&[^\x00-\x7F]]"


def composed(text: Column) -> Column:
    """Normalize a string to Unicode NFC. Uses a pandas UDF because Spark has no built-in equivalent."""
    return pandas_udf(_normalize_nfc, StringType())(text)


def _normalize_nfc(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFC")


def mismatch_cause(left: Column, right: Column) -> Column:
    """Classify the most likely cause of a string mismatch, using the first rule that matches."""

    def equal_after(normalize) -> Column:
        return normalize(left) == normalize(right)

    left_blank, right_blank = (text.isNull() | (text == "") for text in (left, right))
    return (
        when(left_blank & right_blank, "null_or_empty")
        .when(left_blank | right_blank, "missing")
        .when(
            equal_after(lambda text: regexp_replace(text, _WHITE_SPACE, "")),
            "white_space",
        )
        .when(equal_after(lower), "letter_case")
        .when(equal_after(composed), "unicode_form")
        .when(
            equal_after(lambda text: regexp_replace(text, _NOT_ASCII, "?")), "encoding"
        )
        .when(left.startswith(right) | right.startswith(left), "truncated")
        .otherwise("other")
    )


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix in code points, or 0 if either string is null.

    Uses a binary search that tries to extend the prefix by decreasing powers of two, so a
    string of n code points takes about log2(n) comparisons.
    """
    steps = expr("transform(sequence(30, 0), power -> shiftleft(1, power))")
    initial = struct(
        lit(0).alias("shared"), least(length(left), length(right)).alias("room")
    )

    def extend_prefix(acc: Column, step: Column) -> Column:
        next_pos = acc["shared"] + 1
        can_extend = (step <= acc["room"]) & (
            left.substr(next_pos, step) == right.substr(next_pos, step)
        )
        extended = struct(
            (acc["shared"] + step).alias("shared"), (acc["room"] - step).alias("room")
        )
        return when(can_extend, extended).otherwise(acc)

    return aggregate(steps, initial, extend_prefix, lambda acc: acc["shared"])


def folded(text: Column) -> Column:
    """Normalize a name for fuzzy matching, returning null if the result is empty.

    Lowercases the string and removes whitespace. Accented Latin letters, composed or decomposed,
    become ``?`` so they also match values from systems that could not encode them.
    """
    stripped = regexp_replace(
        regexp_replace(text, _ACCENTED_LETTER, "?"), _WHITE_SPACE, ""
    )
    return nullif(lower(stripped), lit(""))


def similarity(left: Column, right: Column) -> Column:
    """Return the Levenshtein similarity (1 - distance / longer length), or 0 if either string is null."""
    normalized_distance = try_divide(
        levenshtein(left, right), greatest(length(left), length(right))
    )
    return coalesce(1 - normalized_distance, lit(0.0))
