"""Aligns the schemas of two tables into the ``TablePair`` that every comparison takes as input.

Columns are matched by name, ignoring case and position. During a comparison, each column uses a
positional alias called a *slot*, so that dots, spaces or an input column named ``src`` cannot
break column resolution. The public names are restored in the final step.

Rows use one of two layouts:

* *stacked* rows are the union of both tables, with ``IS_LEFT`` identifying the source. They are
  grouped, which pre-aggregates hot keys before the shuffle;
* *paired* rows contain a left row joined to a right row (see ``tieout.plans.pairing``).
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from tieout.errors import ComparisonError
from tieout.functions.names import format_names, find_duplicate_names
from tieout.functions.values import all_of, is_text

logger = logging.getLogger(__name__)

IS_LEFT = "__is_left"


def is_left() -> Column:
    """Return a predicate that is true for stacked rows from the left table."""
    return col(IS_LEFT)


@dataclass(frozen=True)
class AlignedColumn:
    """A column matched across tables by its common name. A side's field is ``None`` if it lacks the column."""

    slot: str
    left_name: str | None
    right_name: str | None
    left_field: StructField | None
    right_field: StructField | None

    @property
    def name(self) -> str:
        """The common name, using the left side's casing if that side has the column."""
        return self.left_name or self.right_name

    @property
    def label(self) -> str:
        """The uppercase name displayed in reports."""
        return self.name.upper()

    @property
    def is_shared(self) -> bool:
        return self.left_field is not None and self.right_field is not None

    @property
    def value(self) -> Column:
        """The column reference for one side's rows or for stacked rows."""
        return col(self.slot)

    @property
    def named(self) -> Column:
        """``value`` aliased to the public name."""
        return self.value.alias(self.name)

    @property
    def left_slot(self) -> str:
        return f"{self.slot}_left"

    @property
    def right_slot(self) -> str:
        return f"{self.slot}_right"

    @property
    def left(self) -> Column:
        """The raw left value in paired rows."""
        return col(self.left_slot)

    @property
    def right(self) -> Column:
        """The raw right value in paired rows."""
        return col(self.right_slot)

    @property
    def left_trimmed(self) -> Column:
        return expr(_trim_sql(self.left_slot, self.left_field))

    @property
    def right_trimmed(self) -> Column:
        return expr(_trim_sql(self.right_slot, self.right_field))

    @property
    def agrees(self) -> Column:
        """Null-safe equality of the left and right values in paired rows, after trimming strings."""
        return expr(
            f"{_trim_sql(self.left_slot, self.left_field)} <=> {_trim_sql(self.right_slot, self.right_field)}"
        )

    @property
    def differs(self) -> Column:
        return ~self.agrees


@dataclass(frozen=True)
class Side:
    """One table of a pair: its raw rows with slot column names, and the original schema field for each slot."""

    name: Literal["left", "right"]
    rows: DataFrame
    fields: Mapping[str, StructField]

    def original(self, columns: Iterable[AlignedColumn] | None = None) -> DataFrame:
        """Select the raw values of the given columns (all by default) with their original names."""
        return self.rows.select(*self.original_columns(columns))

    def original_columns(
        self, columns: Iterable[AlignedColumn] | None = None
    ) -> list[Column]:
        slot_names = (
            self.fields if columns is None else [column.slot for column in columns]
        )
        return [col(slot).alias(self.fields[slot].name) for slot in slot_names]


@dataclass(frozen=True)
class TablePair:
    """Two aligned tables, their key columns, and the columns to compare."""

    left: Side
    right: Side
    all_columns: tuple[AlignedColumn, ...]
    keys: tuple[AlignedColumn, ...] = ()
    columns: tuple[AlignedColumn, ...] = ()
    keys_are_calm: bool = False
    is_one_record: bool = False

    @property
    def spark(self) -> SparkSession:
        return self.left.rows.sparkSession

    @property
    def sides(self) -> tuple[Side, Side]:
        return self.left, self.right

    @property
    def left_only_columns(self) -> list[str]:
        return [
            column.label for column in self.all_columns if column.right_field is None
        ]

    @property
    def right_only_columns(self) -> list[str]:
        return [
            column.label for column in self.all_columns if column.left_field is None
        ]

    @property
    def ignored_columns(self) -> list[str]:
        """The shared columns that are neither join keys nor compared."""
        used_slots = slots(self.row_columns)
        return [
            column.label
            for column in self.all_columns
            if column.is_shared and column.slot not in used_slots
        ]

    @property
    def row_columns(self) -> tuple[AlignedColumn, ...]:
        """The keys followed by the compared columns."""
        return distinct_columns(*self.keys, *self.columns)

    @property
    def paired_keys(self) -> list[Column]:
        """The key columns of paired rows, aliased to their public names."""
        return [key.left.alias(key.name) for key in self.keys]

    def column(self, name: str) -> AlignedColumn:
        """Look up a column by its common name. It may exist on only one side."""
        for column in self.all_columns:
            if column.label == name.upper():
                return column
        raise ComparisonError(f"Neither table has a column {name.upper()}")

    def shared(self, name: str) -> AlignedColumn:
        """Look up a column by its common name. It must exist on both sides."""
        column = self.column(name)
        if not column.is_shared:
            missing_side = "left" if column.left_field is None else "right"
            raise ComparisonError(
                f"The {missing_side} table has no column {column.label}"
            )
        return column

    def shared_day(self, name: str) -> AlignedColumn:
        """Look up a shared column and require ``DateType``, for plans that assume one row per calendar day."""
        column = self.shared(name)
        if not column.left_field.dataType == column.right_field.dataType == DateType():
            raise ComparisonError(
                f"{column.label} must hold dates on both sides; cast it first"
            )
        return column

    def all_shared(self, names: Iterable[str]) -> tuple[AlignedColumn, ...]:
        return distinct_columns(*(self.shared(name) for name in _to_name_list(names)))

    def comparing(self, columns: Iterable[AlignedColumn]) -> TablePair:
        """Return a copy with the same rows and keys that compares the given columns."""
        return replace(self, columns=tuple(columns))

    def with_rows(self, left: DataFrame, right: DataFrame) -> TablePair:
        """Return a copy with the given DataFrames, which must already use slot names."""
        return replace(
            self,
            left=replace(self.left, rows=left),
            right=replace(self.right, rows=right),
        )

    def where(self, condition: Column) -> TablePair:
        """Filter both sides by a condition on their raw values."""
        return self.with_rows(
            self.left.rows.where(condition), self.right.rows.where(condition)
        )

    def filled(self, *columns: AlignedColumn) -> TablePair:
        """Filter both sides to rows where all the given columns are non-null."""
        return self.where(all_of(column.value.isNotNull() for column in columns))

    def require_keys(self) -> tuple[AlignedColumn, ...]:
        if not self.keys:
            raise ComparisonError(
                "This comparison needs key columns; pass keys to align()"
            )
        return self.keys

    def keyed(self) -> TablePair:
        """Drop rows that cannot be matched because a join key column is null."""
        keys = self.require_keys()
        return self if self.is_one_record else self.filled(*keys)

    def with_calm_keys(self) -> TablePair:
        """Declare that no key has more than a few hundred rows, so pairing can skip sampling for skew."""
        return replace(self, keys_are_calm=True)

    def record(self, selector: Mapping[str, Any]) -> TablePair:
        """Filter to rows whose raw values match the selector, and use its columns as the key.

        ``None`` matches nulls, and rows selected this way are still paired with each other.
        """
        if not isinstance(selector, Mapping) or not selector:
            raise ComparisonError(
                "The selector must map at least one column name to a value"
            )
        filtered_pair = self.where(
            all_of(
                _equals(self.shared(name).value, value)
                for name, value in selector.items()
            )
        )
        return replace(
            filtered_pair, keys=self.all_shared(selector), is_one_record=True
        )

    def normalized(
        self, side: Side, columns: Iterable[AlignedColumn] | None = None
    ) -> DataFrame:
        """Normalize one side's rows for comparison by trimming non-key string columns."""
        return side.rows.selectExpr(*self._normalizing(side, columns))

    def content(self, side: Side) -> Column:
        """Return a struct of one side's normalized values for the compared columns."""
        return expr(f"struct({', '.join(self._normalizing(side, self.columns))})")

    def stacked(
        self, columns: Iterable[AlignedColumn] | None = None, *, trim: bool = True
    ) -> DataFrame:
        """Union both sides in their common types with an ``IS_LEFT`` flag, normalizing values if ``trim`` is set."""
        columns = self.row_columns if columns is None else distinct_columns(*columns)

        def select_with_side_flag(side: Side) -> DataFrame:
            exprs = self._normalizing(side, columns) if trim else slots(columns)
            return side.rows.selectExpr(*exprs, f"{side.name == 'left'} AS {IS_LEFT}")

        return select_with_side_flag(self.left).union(select_with_side_flag(self.right))

    def common_schema(
        self, columns: Iterable[AlignedColumn] | None = None
    ) -> StructType:
        """Return the schema of the slots after Spark coerces both sides to common types."""
        return self.stacked(columns).schema[:-1]

    def hashable(
        self, side: Side, columns: Iterable[AlignedColumn] | None = None
    ) -> DataFrame:
        """Cast one side's normalized rows to the common types, so equal values hash identically on both sides."""
        columns = self.row_columns if columns is None else tuple(columns)
        casts = (
            col(field.name).cast(field.dataType)
            for field in self.common_schema(columns)
        )
        return self.normalized(side, columns).select(*casts)

    def _normalizing(
        self, side: Side, columns: Iterable[AlignedColumn] | None
    ) -> list[str]:
        key_slots = slots(self.keys)
        return [
            (
                slot
                if slot in key_slots
                else f"{_trim_sql(slot, side.fields[slot])} AS {slot}"
            )
            for slot in slots(
                self.row_columns if columns is None else distinct_columns(*columns)
            )
        ]


def align(
    left: DataFrame,
    right: DataFrame,
    *,
    keys: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    ignore: Sequence[str] = (),
    left_map: Mapping[str, str] | None = None,
    right_map: Mapping[str, str] | None = None,
    on_missing: Literal["error", "warn"] = "error",
) -> TablePair:
    """Match the columns of two tables and select the ones to compare. No data is read.

    Args:
        keys: The columns that identify a record. They are used as join keys and are not compared.
        columns: The columns to compare, in order; duplicate names are ignored. Defaults to all
            shared columns, sorted by uppercase name.
        ignore: Columns to exclude. Takes precedence over ``columns``; unknown names are ignored.
        left_map: New names for left columns. The other options use the new names.
        right_map: New names for right columns, as for ``left_map``.
        on_missing: Whether to raise an error or skip with a warning when a name in ``columns`` is
            missing from either side.

    Raises:
        ComparisonError: If a side has duplicate column names after renaming, a key is missing, no
            columns remain to compare, or a compared column's type does not support equality.
    """
    left_fields = _index_by_common_name(left, left_map, "left")
    right_fields = _index_by_common_name(right, right_map, "right")
    aligned_columns = {}
    for position, label in enumerate(sorted(left_fields.keys() | right_fields.keys())):
        left_name, left_field = left_fields.get(label, (None, None))
        right_name, right_field = right_fields.get(label, (None, None))
        aligned_columns[label] = AlignedColumn(
            f"__c{position}", left_name, right_name, left_field, right_field
        )

    def build_side(
        name: str, df: DataFrame, fields: Mapping[str, tuple[str, StructField]]
    ) -> Side:
        fields_by_slot = {
            aligned_columns[label].slot: field for label, (_, field) in fields.items()
        }
        return Side(name, df.toDF(*fields_by_slot), fields_by_slot)

    pair = TablePair(
        build_side("left", left, left_fields),
        build_side("right", right, right_fields),
        tuple(aligned_columns.values()),
    )
    key_columns = pair.all_shared(keys)
    excluded_labels = {
        name.upper() for name in (*_to_name_list(ignore), *_to_name_list(keys))
    }
    compared_columns = tuple(
        column
        for column in _resolve_requested_columns(pair, columns, on_missing)
        if column.label not in excluded_labels
    )
    if not compared_columns:
        raise ComparisonError("No column is left to compare")
    for column in (*key_columns, *compared_columns):
        if not (
            _supports_equality(column.left_field.dataType)
            and _supports_equality(column.right_field.dataType)
        ):
            raise ComparisonError(
                f"{column.label} holds maps or variants, which have no equality; ignore or cast it"
            )
    return replace(pair, keys=key_columns, columns=compared_columns)


def slots(columns: Iterable[AlignedColumn]) -> list[str]:
    return [column.slot for column in columns]


def named(columns: Iterable[AlignedColumn]) -> list[Column]:
    return [column.named for column in columns]


def labels(columns: Iterable[AlignedColumn]) -> list[str]:
    return [column.label for column in columns]


def distinct_columns(*columns: AlignedColumn) -> tuple[AlignedColumn, ...]:
    return tuple({column.slot: column for column in columns}.values())


def side_counts() -> list[Column]:
    """Return aggregates that count stacked rows per side as ``left_rows`` and ``right_rows``."""
    return [
        expr(f"count_if({IS_LEFT}) AS left_rows"),
        expr(f"count_if(NOT {IS_LEFT}) AS right_rows"),
    ]


def summed_counts() -> list[Column]:
    """Return aggregates that roll up ``side_counts`` to a coarser grouping."""
    return [expr("sum(left_rows) AS left_rows"), expr("sum(right_rows) AS right_rows")]


def signed_amount(amount: AlignedColumn) -> Column:
    """Negate the right side's amounts in stacked rows, so that the column sums to left minus right."""
    return expr(f"IF({IS_LEFT}, {amount.slot}, -{amount.slot})")


def _trim_sql(slot: str, field: StructField) -> str:
    return f"trim({slot})" if is_text(field) else slot


def _equals(column: Column, value: Any) -> Column:
    if value is None:
        return column.isNull()
    # Pass datetimes as strings so Spark casts them to the column's type instead of applying the local time zone.
    return column == (value.isoformat(" ") if isinstance(value, datetime) else value)


def _to_name_list(names: Iterable[str] | None) -> list[str]:
    return [names] if isinstance(names, str) else list(names or ())


def _index_by_common_name(
    df: DataFrame, name_map: Mapping[str, str] | None, side: str
) -> dict[str, tuple[str, StructField]]:
    new_names = {old.upper(): new for old, new in (name_map or {}).items()}
    renamed_fields = [
        (new_names.get(field.name.upper(), field.name), field) for field in df.schema
    ]
    if duplicates := find_duplicate_names(name for name, _ in renamed_fields):
        raise ComparisonError(
            f"Two columns of the {side} table would be named {format_names(duplicates)}"
        )
    return {name.upper(): (name, field) for name, field in renamed_fields}


def _resolve_requested_columns(
    pair: TablePair, names: Sequence[str] | None, on_missing: str
) -> list[AlignedColumn]:
    if on_missing not in ("error", "warn"):
        raise ComparisonError(
            f"on_missing must be 'error' or 'warn', not {on_missing!r}"
        )
    shared_columns = {
        column.label: column for column in pair.all_columns if column.is_shared
    }
    requested_labels = list(
        dict.fromkeys(name.upper() for name in _to_name_list(names))
    ) or list(shared_columns)
    missing_labels = [
        label for label in requested_labels if label not in shared_columns
    ]
    if missing_labels and on_missing == "error":
        raise ComparisonError(
            f"Columns to compare are missing from a table: {format_names(missing_labels)}"
        )
    for label in missing_labels:
        logger.warning("Skipping column %s, which is missing from a table", label)
    return [
        shared_columns[label] for label in requested_labels if label in shared_columns
    ]


def _supports_equality(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _supports_equality(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_supports_equality(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))
