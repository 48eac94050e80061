"""Semantic comparison of JSON objects.

Spark's JSON parsers accept trailing content, distinguish ``1e2`` from ``100`` and round long
numbers. They can confirm equality for most matching pairs, but the rest fall back to a Python UDF.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable
from decimal import Decimal
from functools import partial

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    get_json_object,
    lit,
    replace,
    sha2,
    to_json,
    try_parse_json,
    when,
)

from tieout.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_FINDINGS_SQL_TYPE = "array<struct<attribute:string,kind:string>>"
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct([("attribute", pa.string()), ("kind", pa.string())])
)
# Matches exponents, long numbers and surrogate escapes, which Spark may not parse losslessly.
_LOSSY_JSON_PATTERN = r"(?<![0-9A-Za-z])[0-9]++[eE]|[0-9.]{30}|\\u[dD][89a-fA-F]"
_WHITESPACE_RE = re.compile(r"[ \t\n\r]*")
_CLOSING_BRACKETS = {dict: "}", list: "]"}


def definitely_equal(left: Column, right: Column) -> Column:
    """Check without a UDF that two JSON objects are valid and equal. Allows false negatives but no false positives."""
    left, right = (coalesce(text, lit("{}")) for text in (left, right))
    canonical_match = (
        ~left.rlike(_LOSSY_JSON_PATTERN)
        & ~right.rlike(_LOSSY_JSON_PATTERN)
        & (_canonicalize(left) == _canonicalize(right))
    )
    return coalesce(
        when(left == right, _canonicalize(left).isNotNull()).otherwise(canonical_match),
        lit(False),
    )


def attribute_findings(left: Column, right: Column) -> Column:
    """Return an array of ``(attribute, kind)``, one for each top-level key that differs between two objects.

    ``kind`` is ``left_only``, ``right_only`` or ``changed``. Null is treated as an empty object. If
    either input is not a single JSON object, the only finding is ``(null, 'invalid')``.
    """
    return arrow_udf(_compare_batch, _FINDINGS_SQL_TYPE)(left, right)


def _canonicalize(text: Column) -> Column:
    """Sort keys and normalize formatting; return null unless the input is exactly one JSON object."""
    # The input cannot contain its own digest, so it is a safe sentinel: finding it at $[1] rules out trailing content.
    digest = sha2(text, 256)
    wrapped_json = to_json(
        try_parse_json(concat(lit("["), text, lit(',"'), digest, lit('"]')))
    )
    is_single_object = wrapped_json.startswith("[{") & (
        get_json_object(wrapped_json, "$[1]") == digest
    )
    return when(is_single_object, replace(wrapped_json, digest))


def _compare_batch(left: pa.Array, right: pa.Array) -> pa.Array:
    decoder = json.JSONDecoder(
        parse_int=_parse_exact_number,
        parse_float=_parse_exact_number,
        parse_constant=_reject_constant,
    )

    def compare(*texts: str | None) -> list[tuple[str | None, str]]:
        try:
            return _diff_objects(
                *(_parse_object(decoder.decode, text) for text in texts)
            )
        except RecursionError:
            return _diff_objects(
                *(
                    _parse_object(partial(_decode_iteratively, decoder), text)
                    for text in texts
                )
            )

    return pa.array(
        map(compare, left.to_pylist(), right.to_pylist()), _FINDINGS_ARROW_TYPE
    )


def _diff_objects(
    left: dict | None, right: dict | None
) -> list[tuple[str | None, str]]:
    if left is None or right is None:
        return [(None, "invalid")]
    if left == right:
        return []
    findings = [(key, "left_only") for key in left if key not in right]
    findings += [(key, "right_only") for key in right if key not in left]
    findings += [
        (key, "changed") for key in left if key in right and left[key] != right[key]
    ]
    # A JSON escape can produce a lone surrogate, which cannot be encoded as UTF-8.
    return [
        (key.encode(errors="backslashreplace").decode(), kind) for key, kind in findings
    ]


def _parse_object(decode: Callable[[str], object], text: str | None) -> dict | None:
    try:
        value = {} if text is None else decode(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _decode_iteratively(decoder: json.JSONDecoder, text: str) -> object:
    """Decode JSON without recursion. Nested arrays and objects are hashed so comparison does not recurse either."""
    position, stack = 0, []

    def consume(token: str) -> bool:
        nonlocal position
        position = _WHITESPACE_RE.match(text, position).end()
        matched = text.startswith(token, position)
        position += len(token) * matched
        return matched

    def require(condition: bool) -> None:
        if not condition:
            raise ValueError(f"Not JSON at position {position}")

    def parse_key(container: dict | list) -> str | None:
        nonlocal position
        if isinstance(container, list):
            return None
        require(consume('"'))
        key, position = decoder.raw_decode(text, position - 1)
        require(consume(":"))
        return key

    while True:
        value = {} if consume("{") else [] if consume("[") else None
        if value is None:
            value, position = decoder.raw_decode(text, position)
        elif not consume(_CLOSING_BRACKETS[type(value)]):
            stack.append((value, parse_key(value)))
            continue
        while stack:
            (container, key), member = stack.pop(), _digest_container(value)
            if key is None:
                container.append(member)
            else:
                container[key] = member
            if consume(","):
                stack.append((container, parse_key(container)))
                break
            require(consume(_CLOSING_BRACKETS[type(container)]))
            value = container
        else:
            require(consume("") and position == len(text))
            return value


def _digest_container(value: object) -> object:
    if not isinstance(value, (dict, list)):
        return value
    return hashlib.sha256(
        ascii(
            dict(sorted(value.items())) if isinstance(value, dict) else value
        ).encode()
    ).digest()


def _parse_exact_number(spelling: str) -> tuple[str, str]:
    """Parse a number of any size into signed significant digits and a base-10 exponent without losing precision."""
    mantissa, _, exponent = spelling.lower().partition("e")
    integer_part, _, fraction = mantissa.partition(".")
    digits = (integer_part + fraction).rstrip("0")
    significand = digits.lstrip("-0")
    power = int(Decimal(exponent or 0)) + len(integer_part) - len(digits)
    return (
        ("-" * integer_part.startswith("-") + significand, hex(power))
        if significand
        else ("", "")
    )


def _reject_constant(spelling: str) -> None:
    raise ValueError(f"{spelling} is not JSON")
