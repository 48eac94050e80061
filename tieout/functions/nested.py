"""Diff nested values by struct field and array index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_repeat,
    concat,
    flatten,
    get,
    greatest,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tieout.errors import ComparisonError
from tieout.functions.values import as_text


@dataclass(frozen=True)
class TypedValue:
    """A column expression and its data type, which determines how deep the comparison recurses."""

    value: Column
    data_type: DataType

    @property
    def is_nested(self) -> bool:
        return isinstance(self.data_type, (ArrayType, StructType))

    @property
    def shown(self) -> Column:
        """The display value: a string for scalars, null for arrays and structs."""
        return as_text(lit(None) if self.is_nested else self.value)

    def element(self, index: Column) -> TypedValue:
        return TypedValue(get(self.value, index), self.data_type.elementType)

    def fields(self) -> dict[str, tuple[str, TypedValue]]:
        """Map each upper-cased struct field name to its original name and value."""
        return {
            field.name.upper(): (
                field.name,
                TypedValue(self.value[field.name], field.dataType),
            )
            for field in self.data_type
        }


def diff_nested_values(path: Column, left: TypedValue, right: TypedValue) -> Column:
    """Return an array of ``(field_path, kind, VAL_1, VAL_2)``, one for each outermost difference.

    Struct fields are matched by name and array elements by index. ``kind`` is ``changed``,
    ``one_null``, or ``left_only`` or ``right_only`` for an element or field missing from one side.
    """
    if (left.is_nested or right.is_nested) and type(left.data_type) is not type(
        right.data_type
    ):
        raise ComparisonError(
            f"Cannot compare {left.data_type.simpleString()} with {right.data_type.simpleString()}"
        )
    if isinstance(left.data_type, StructType):
        findings = _diff_struct_fields(path, left, right)
    elif isinstance(left.data_type, ArrayType):
        findings = _diff_array_elements(path, left, right)
    else:
        findings = when(left.value == right.value, array()).otherwise(
            _make_finding(path, "changed", left, right)
        )
    return (
        when(left.value.isNull() & right.value.isNull(), array())
        .when(
            left.value.isNull() | right.value.isNull(),
            _make_finding(path, "one_null", left, right),
        )
        .otherwise(findings)
    )


def _diff_struct_fields(path: Column, left: TypedValue, right: TypedValue) -> Column:
    left_fields = left.fields()
    right_fields = right.fields()
    findings = []
    for upper_name, (name, field) in {**right_fields, **left_fields}.items():
        field_path = concat(path, lit(f".{name}"))
        if upper_name not in right_fields:
            findings.append(_make_finding(field_path, "left_only", field, None))
        elif upper_name not in left_fields:
            findings.append(_make_finding(field_path, "right_only", None, field))
        else:
            findings.append(
                diff_nested_values(field_path, field, right_fields[upper_name][1])
            )
    return concat(*findings)


def _diff_array_elements(path: Column, left: TypedValue, right: TypedValue) -> Column:
    left_size = size(left.value)
    right_size = size(right.value)

    def diff_element(_: Column, index: Column) -> Column:
        element_path = concat(path, lit("["), as_text(index), lit("]"))
        left_element = left.element(index)
        right_element = right.element(index)
        return (
            when(
                index >= right_size,
                _make_finding(element_path, "left_only", left_element, None),
            )
            .when(
                index >= left_size,
                _make_finding(element_path, "right_only", None, right_element),
            )
            .otherwise(diff_nested_values(element_path, left_element, right_element))
        )

    return flatten(
        transform(array_repeat(lit(0), greatest(left_size, right_size)), diff_element)
    )


def _make_finding(
    path: Column, kind: str, left: TypedValue | None, right: TypedValue | None
) -> Column:
    left_text, right_text = (
        side.shown if side else as_text(lit(None)) for side in (left, right)
    )
    return array(
        struct(
            path.alias("field_path"),
            lit(kind).alias("kind"),
            left_text.alias("VAL_1"),
            right_text.alias("VAL_2"),
        )
    )
