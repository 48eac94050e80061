"""Locates the differences within large values: nested fields, JSON and long strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, inline, length, lit

from tieout.functions.json_objects import attribute_findings, definitely_equal
from tieout.functions.nested import TypedValue, diff_nested_values
from tieout.functions.text import common_prefix_length
from tieout.plans.alignment import TablePair
from tieout.plans.pairing import PAIRS, map_pairs


def nested_path_diff(pair: TablePair) -> DataFrame:
    """Return one row per pair and topmost differing path, such as ``site.city`` or ``payouts[2].cents``.

    See ``tieout.functions.nested.diff_nested_values`` for the columns. Nested strings are compared exactly.
    """
    diffs = concat(
        *(
            diff_nested_values(
                lit(column.name),
                TypedValue(column.left, column.left_field.dataType),
                TypedValue(column.right, column.right_field.dataType),
            )
            for column in pair.columns
        )
    )
    return map_pairs(
        pair, lambda pairs: pairs.select(*pair.paired_keys, inline(diffs), PAIRS)
    )


def json_attribute_diff(pair: TablePair, column_name: str) -> DataFrame:
    """Return one row per pair and top-level ``attribute`` in which a JSON column differs semantically.

    Key order, whitespace, escaping and number formatting are ignored. See
    ``tieout.functions.json_objects.attribute_findings`` for the kinds of difference.
    """
    column = pair.shared(column_name)

    def diff_attributes(pairs: DataFrame) -> DataFrame:
        candidates = pairs.where(~definitely_equal(column.left, column.right))
        return candidates.select(
            *pair.paired_keys,
            inline(attribute_findings(column.left, column.right)),
            PAIRS,
        )

    return map_pairs(pair.comparing([column]), diff_attributes)


def long_text_diff(pair: TablePair, column_name: str) -> DataFrame:
    """For each pair of differing strings, return the substrings between their common prefix and suffix.

    Lengths are measured in code points of the trimmed strings.
    """
    column = pair.shared(column_name)

    def diff_texts(pairs: DataFrame) -> DataFrame:
        texts = {"left": column.left_trimmed, "right": column.right_trimmed}
        return (
            pairs.where(column.differs)
            .withColumns({f"{side}_text": text for side, text in texts.items()})
            .withColumn(
                "same_start", common_prefix_length(col("left_text"), col("right_text"))
            )
            .withColumns(
                {
                    f"{side}_tail": expr(
                        f"reverse(substr({side}_text, same_start + 1))"
                    )
                    for side in texts
                }
            )
            .withColumn(
                "same_end", common_prefix_length(col("left_tail"), col("right_tail"))
            )
            .select(
                *pair.paired_keys,
                *(length(f"{side}_text").alias(f"{side}_length") for side in texts),
                "same_start",
                "same_end",
                *(
                    expr(f"reverse(substr({side}_tail, same_end + 1)) AS {side}_middle")
                    for side in texts
                ),
                PAIRS,
            )
        )

    return map_pairs(pair.comparing([column]), diff_texts)
