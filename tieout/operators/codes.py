"""Infers and validates the mappings from old to new values in coded columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    expr,
    lit,
    map_contains_key,
    try_element_at,
    when,
)

from tieout.errors import ComparisonError
from tieout.functions.values import as_text
from tieout.plans.alignment import Side, TablePair, align, slots
from tieout.plans.pairing import (
    PAIRS,
    route_by_skew,
    map_pairs,
    plain_pairs,
    tiled_pairs,
)
from tieout.plans.reshaping import cell, melt, top_per_group


def value_transitions(pair: TablePair) -> DataFrame:
    """Count the ``pairs`` per column (``COL_NM``), left value (``VAL_1``) and right value (``VAL_2``).

    Values are trimmed strings. Skewed keys are paired column by column, because a column has far
    fewer distinct values than the key has distinct rows.
    """
    types = {field.name: field.dataType for field in pair.common_schema(pair.columns)}

    def get_unskewed_transitions(subset: TablePair) -> DataFrame:
        cells = (
            cell(
                COL_NM=lit(column.label),
                VAL_1=as_text(column.left_trimmed.cast(types[column.slot])),
                VAL_2=as_text(column.right_trimmed.cast(types[column.slot])),
            )
            for column in subset.columns
        )
        return melt(plain_pairs(subset), cells, keep=[PAIRS])

    def get_skewed_transitions(subset: TablePair) -> DataFrame:
        def unpivot_side(side: Side) -> DataFrame:
            cells = (
                cell(COL_NM=lit(column.label), value=as_text(column.value))
                for column in subset.columns
            )
            return melt(subset.hashable(side), cells, keep=slots(subset.keys))

        melted = align(
            unpivot_side(subset.left),
            unpivot_side(subset.right),
            keys=[*slots(subset.keys), "COL_NM"],
        )
        name = melted.shared("COL_NM")
        value = melted.shared("value")
        return tiled_pairs(melted).select(
            PAIRS,
            name.left.alias("COL_NM"),
            value.left.alias("VAL_1"),
            value.right.alias("VAL_2"),
        )

    transitions = route_by_skew(
        pair, calm=get_unskewed_transitions, crowded=get_skewed_transitions
    )
    return transitions.groupBy("COL_NM", "VAL_1", "VAL_2").agg(
        F.sum(PAIRS).alias("pairs")
    )


def top_value_changes(pair: TablePair, limit: int = 10) -> DataFrame:
    """Return each column's ``limit`` most frequent changes from a right value to a different left value."""
    changes = value_transitions(pair).where("NOT VAL_1 <=> VAL_2")
    ranked = top_per_group(
        changes, ["COL_NM"], [desc("pairs"), "VAL_1", "VAL_2"], limit
    )
    return ranked.select("COL_NM", "place", "VAL_1", "VAL_2", "pairs")


def code_mapping_inference(pair: TablePair) -> DataFrame:
    """Map each right code to the left code it pairs with most often, with support and confidence."""
    most_frequent = expr(
        "min(IF(VAL_1 IS NULL, NULL, struct(-pairs AS rank, VAL_1 AS code))) AS likeliest"
    )
    return (
        value_transitions(pair)
        .where("VAL_2 IS NOT NULL")
        .groupBy("COL_NM", col("VAL_2").alias("right_code"))
        .agg(F.sum("pairs").alias("pairs"), most_frequent)
        .withColumns(
            {
                "left_code": col("likeliest.code"),
                "support": expr("coalesce(-likeliest.rank, 0)"),
            }
        )
        .withColumn("confidence", expr("support / pairs"))
        .drop("likeliest")
    )


def translated_code_diff(
    pair: TablePair,
    column_name: str,
    code_mapping: Mapping[str, str] | Iterable[tuple[str, str]],
) -> DataFrame:
    """Validate a recoded column against a mapping of ``(right code, left value)`` instead of ignoring it.

    Returns the pairs whose right code is ``unmapped`` or whose left value is a ``mismatch``. Null
    maps to null.

    Raises:
        ComparisonError: If a code is mapped to two different values.
    """
    column = pair.shared(column_name)
    validated_mapping = _validate_code_mapping(code_mapping)
    lookup_map = create_map(
        *(lit(text) for entry in validated_mapping.items() for text in entry)
    ).cast("map<string,string>")
    left_value = as_text(column.left_trimmed)
    right_code = as_text(column.right_trimmed)
    expected = try_element_at(lookup_map, right_code)
    is_unmapped = right_code.isNotNull() & ~map_contains_key(lookup_map, right_code)

    def find_mismatches(pairs: DataFrame) -> DataFrame:
        return pairs.where(is_unmapped | ~left_value.eqNullSafe(expected)).select(
            *pair.paired_keys,
            left_value.alias("left_value"),
            right_code.alias("right_code"),
            expected.alias("expected"),
            when(is_unmapped, "unmapped").otherwise("mismatch").alias("outcome"),
            PAIRS,
        )

    return map_pairs(pair.comparing([column]), find_mismatches)


def _validate_code_mapping(
    code_mapping: Mapping[str, str] | Iterable[tuple[str, str]],
) -> dict[str, str]:
    validated = {}
    for code, value in (
        code_mapping.items() if isinstance(code_mapping, Mapping) else code_mapping
    ):
        code = code.strip(" ")
        value = value and value.strip(" ")
        if validated.setdefault(code, value) != value:
            raise ComparisonError(
                f"Code {code!r} is translated both to {validated[code]!r} and to {value!r}"
            )
    return validated
