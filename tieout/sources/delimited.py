"""Parse and validate delimited text files exported by a legacy system."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    get,
    isnull,
    size,
    split,
    struct,
    trim,
    when,
)

from tieout.functions import parsing
from tieout.functions.parsing import TextFormat
from tieout.functions.values import total

GOOD, BAD, SKIPPED = "good", "bad", "skipped"


@dataclass(frozen=True)
class ExportLayout:
    """Layout of an unquoted export: a header, detail lines, and a trailer with a record count and control total.

    Every line starts with a record type tag. Files are passed as a DataFrame of ``file_name``,
    ``line_no`` and ``raw_line``, so a large file is processed in parallel like any other table.

    Attributes:
        fields: The fields of a detail line after the tag, in order.
        total_field: The field summed in the trailer's control total.
    """

    fields: Mapping[str, TextFormat]
    total_field: str
    total_format: TextFormat = parsing.amount(15)
    total_type: str = "decimal(22,2)"
    count_format: TextFormat = parsing.unsigned_integer(18)
    separator: str = ";"
    header_tag: str = "H"
    detail_tag: str = "D"
    trailer_tag: str = "T"

    def read_lines(self, lines: DataFrame) -> DataFrame:
        """Parse each line into a typed ``record``, adding its ``status`` and any rejection ``reason``."""
        rejection_reason = (
            when(trim("raw_line") == "", "blank line")
            .when(trim(_field(0)) != self.detail_tag, "unknown line type")
            .when(size("fields") != len(self.fields) + 1, "wrong number of fields")
        )
        parsed_fields = []
        for position, (name, text_format) in enumerate(self.fields.items(), start=1):
            parsed_fields.append(text_format.read(_field(position)).alias(name))
            parse_failed = col("record")[name].isNull() & (trim(_field(position)) != "")
            rejection_reason = rejection_reason.when(parse_failed, f"invalid {name}")
        is_skipped = self._tagged(self.header_tag) | self._tagged(self.trailer_tag)
        return (
            self._split(lines)
            .withColumn("record", struct(*parsed_fields))
            .withColumn("reason", when(~is_skipped, rejection_reason))
            .withColumn(
                "status",
                when(is_skipped, SKIPPED).when(isnull("reason"), GOOD).otherwise(BAD),
            )
            .drop("fields")
        )

    def check_trailers(self, lines: DataFrame) -> DataFrame:
        """Validate each file's record count and total against its trailer. Redelivered lines count once.

        The ``outcome`` is ``no_trailer`` unless the file has exactly one well-formed trailer, in
        which case it is ``count_differs``, ``total_differs`` or ``ok``.
        """
        is_detail = self._tagged(self.detail_tag)
        is_trailer = self._tagged(self.trailer_tag)
        amount = self.total_format.read(
            _field(list(self.fields).index(self.total_field) + 1)
        )
        declared_lines = self.count_format.read(_field(1))
        declared_total = self.total_format.read(_field(2))
        is_valid_trailer = (
            is_trailer
            & (size("fields") == 3)
            & declared_lines.isNotNull()
            & declared_total.isNotNull()
        )

        def get_trailer_value(value: Column) -> Column:
            return when(count_if(is_trailer) == 1, F.max(when(is_valid_trailer, value)))

        outcome_sql = """CASE
            WHEN declared_lines IS NULL THEN 'no_trailer'
            WHEN declared_lines <> detail_lines THEN 'count_differs'
            WHEN declared_total <> detail_total THEN 'total_differs'
            ELSE 'ok'
        END"""
        return (
            self._split(lines.select("file_name", "line_no", "raw_line").distinct())
            .groupBy("file_name")
            .agg(
                count_if(is_detail).alias("detail_lines"),
                total(amount, is_detail).cast(self.total_type).alias("detail_total"),
                get_trailer_value(declared_lines).alias("declared_lines"),
                get_trailer_value(declared_total)
                .cast(self.total_type)
                .alias("declared_total"),
            )
            .withColumn("outcome", expr(outcome_sql))
        )

    def _split(self, lines: DataFrame) -> DataFrame:
        return lines.withColumn(
            "fields", split("raw_line", re.escape(self.separator), -1)
        )

    def _tagged(self, tag: str) -> Column:
        return col("raw_line").startswith(tag + self.separator)


def _field(position: int) -> Column:
    return get("fields", position)
