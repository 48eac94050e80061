"""Detect and redact PII in documents in a single pass, without a shuffle."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import from_arrow_type

from tieout.llm.pii.candidates import PREFILTER_PATTERN
from tieout.llm.pii.detector import Detector, Finding
from tieout.llm.tasks import apply_text_udf

_FINDING_TYPES = pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.bool_()
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct(list(zip(Finding._fields, _FINDING_TYPES, strict=True)))
)


def find_personal_data(documents: DataFrame, detector: Detector) -> DataFrame:
    """Add or overwrite a ``spans`` column with the PII detected in each document's full text.

    A span has a ``kind``, ``start`` and exclusive ``end`` in code points, a ``probability``, and is
    ``certain`` if it is well-formed. Spans are sorted by kind and position. ``certain`` spans of different
    kinds may overlap. Overlapping candidates are resolved by highest probability, then earliest start,
    then longest span.

    All rows are preserved and scanned independently. Null or empty text has no spans.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN)
        findings = iter(detector.find(texts.filter(prefilter_mask).to_pylist()))
        return pa.array(
            [
                next(findings) if is_match else []
                for is_match in prefilter_mask.to_pylist()
            ],
            _FINDINGS_ARROW_TYPE,
        )

    return documents.withColumn(
        "spans", apply_text_udf(detect_batch, from_arrow_type(_FINDINGS_ARROW_TYPE))
    )


def redact_personal_data(documents: DataFrame, detector: Detector) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects with a placeholder for its kind, e.g. ``[EMAIL]``.

    Adjacent or overlapping spans are merged into one placeholder. All rows and other columns are
    preserved; null text stays null.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN)
        candidate_texts = texts.filter(prefilter_mask).to_pylist()
        redacted = pa.array(
            map(_redact_text, candidate_texts, detector.find(candidate_texts)),
            texts.type,
        )
        return pc.replace_with_mask(texts, prefilter_mask, redacted)

    return documents.withColumn(
        "text", when(col("text").isNotNull(), apply_text_udf(redact_batch, "string"))
    )


def _redact_text(text: str, findings: Iterable[Finding]) -> str:
    parts, cursor = [], 0
    for finding in sorted(findings, key=lambda finding: finding.start):
        if finding.start > cursor or not parts:
            parts += text[cursor : finding.start], f"[{finding.kind.upper()}]"
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])
