"""Strict parsers for untyped legacy text.

A cast is too lenient for reconciliation: it accepts input such as ``1.5.62`` or ``yes``, and
``try_cast`` turns malformed input into a null that then matches a real null. A ``TextFormat`` accepts
only the declared format and distinguishes invalid values from missing ones.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, translate, trim, try_to_date, when


@dataclass(frozen=True)
class TextFormat:
    """The expected text format for a data type. ``convert`` returns null for any other format."""

    convert: Callable[[Column], Column]

    def read(self, text: Column) -> Column:
        """Trim and parse the text, returning null if it is missing or invalid."""
        return self.convert(trim(text))

    def rejects(self, text: Column) -> Column:
        """Return true if the text is non-null, non-blank and fails to parse."""
        return text.isNotNull() & (trim(text) != "") & self.read(text).isNull()


def plain_text() -> TextFormat:
    """Accept any text, converting empty strings to null."""
    return TextFormat(lambda text: when(text != "", text))


def unsigned_integer(max_digits: int, data_type: str = "bigint") -> TextFormat:
    """Accept one to ``max_digits`` ASCII digits, without a sign."""
    regex = f"[0-9]{{1,{max_digits}}}"
    return TextFormat(
        lambda text: _null_unless_matches(text, regex).try_cast(data_type)
    )


def amount(max_digits: int, scale: int = 2, decimal_mark: str = ",") -> TextFormat:
    """Accept an optional minus sign, one to ``max_digits`` digits, the decimal mark and exactly ``scale`` digits."""
    regex = f"-?[0-9]{{1,{max_digits}}}{re.escape(decimal_mark)}[0-9]{{{scale}}}"
    data_type = f"decimal({max_digits + scale},{scale})"
    return TextFormat(
        lambda text: translate(
            _null_unless_matches(text, regex), decimal_mark, "."
        ).try_cast(data_type)
    )


def calendar_date(*patterns: str) -> TextFormat:
    """Accept a valid date that exactly matches one of the patterns, built from ``dd``, ``MM`` and ``yyyy``."""

    def convert(text: Column) -> Column:
        parsed_dates = []
        for pattern in patterns:
            regex = re.sub("[dM]", "[0-9]", re.escape(pattern)).replace(
                "yyyy", "(?!0000)[0-9]{4}"
            )
            parsed_dates.append(try_to_date(_null_unless_matches(text, regex), pattern))
        return coalesce(*parsed_dates)

    return TextFormat(convert)


def boolean_flag(true_value: str = "Y", false_value: str = "N") -> TextFormat:
    """Accept one of two case-sensitive literals as a boolean."""
    return TextFormat(
        lambda text: when(text == true_value, True).when(text == false_value, False)
    )


def _null_unless_matches(text: Column, regex: str) -> Column:
    return when(text.rlike(rf"\A{regex}\z"), text)
