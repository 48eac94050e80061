"""Tests for PII detection and redaction. All addresses and numbers in this file are synthetic."""

import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, get_physical_plan
from tieout.llm.pii.boosting import fit_trees
from tieout.llm.pii.candidates import (
    PREFILTER_PATTERN,
    find_candidate_spans,
    find_well_formed_spans,
)
from tieout.llm.pii.detector import default_detector
from tieout.llm.pii.examples import generate_synthetic_examples
from tieout.llm.pii.redaction import find_personal_data, redact_personal_data

FRAGMENTS = [
    *(
        "a",
        "é",
        "_",
        "@",
        "x@y.z",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        " at ",
        " dot ",
        "[at]",
        "(dot)",
        ":",
        "\n",
        "😀",
    ),
    *(
        "1",
        "0",
        "255",
        "256",
        "0001",
        "1.2.3.4",
        "4111",
        "4111111111111111",
        "+1234567",
        "٣",
    ),
]
text_strategy = st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join)


def reference_spans(text):
    def is_valid_card(digits):
        luhn_sum = sum(
            (2 * digit - 9 * (digit > 4)) if pos % 2 else digit
            for pos, digit in enumerate(digits[::-1])
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0

    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: is_valid_card(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, max_examples=600)
@given(text_strategy)
def test_well_formed_spans_match_reference_and_are_always_detected(text):
    assert find_well_formed_spans(text) == reference_spans(text)
    (findings,) = default_detector().find([text])
    assert [finding[:3] for finding in findings if finding.certain] == reference_spans(
        text
    )
    assert re.search(PREFILTER_PATTERN, text) or not findings


def test_detector_has_high_held_out_precision_and_recall_and_beats_regex_baseline():
    examples = list(generate_synthetic_examples(2000, seed=99))
    findings = default_detector().find([text for text, _ in examples])

    def get_char_positions(spans_by_text):
        return {
            (row, pos)
            for row, spans in enumerate(spans_by_text)
            for span in spans
            for pos in range(*span[1:3])
        }

    expected = get_char_positions(spans for _, spans in examples)
    detected = get_char_positions(findings)
    assert len(expected & detected) > 0.95 * max(len(expected), len(detected))
    assert len(
        expected
        & get_char_positions(find_well_formed_spans(text) for text, _ in examples)
    ) < 0.5 * len(expected)


def test_redaction_uses_format_and_context(documents):
    cases = [
        (
            "😀 ann@example.com, 192.0.2.1 and +1 (202) 555-0143!",
            "😀 [EMAIL], [IP] and [PHONE]!",
        ),
        ("write to ann.lee [at] example [dot] org now", "write to [EMAIL] now"),
        ("by josé.ruiz@example.com today", "by [EMAIL] today"),
        (
            "cards 4111111111111111 5500000000000004 failed",
            "cards [CARD] [CARD] failed",
        ),
        ("host 2001:db8::8a2e:370:7334 is down", "host [IP] is down"),
        ("our phone: 2025550143.", "our phone: [PHONE]."),
        *[("filler " * 50_000 + "ann@example.com", "filler " * 50_000 + "[EMAIL]")] * 2,
    ]
    non_pii_texts = [
        "your order 2025550143 left",
        "on 2021-03-04 12:30:11 we paid 1 234 567 euros",
        *EDGE_CASE_TEXTS,
    ]
    cases += [(text, text) for text in non_pii_texts]
    docs_df = documents((i or None, text) for i, (text, _) in enumerate(cases))
    redacted_df = redact_personal_data(docs_df, default_detector())
    assert (
        redacted_df.columns == docs_df.columns
        and "Exchange" not in get_physical_plan(redacted_df)
    )
    assert_same_rows(redacted_df.select("text"), [(text,) for _, text in cases])


def test_spans_use_code_point_offsets_and_overwrite_existing_column(documents):
    actual_df = find_personal_data(
        documents([(1, "😀 192.0.2.1 a@b.example"), (2, None)]), default_detector()
    )
    expected_spans = [("email", 12, 23, 1.0, True), ("ip", 2, 11, 1.0, True)]
    assert_same_rows(
        actual_df.select("doc_id", "spans"), [(1, expected_spans), (2, [])]
    )
    assert find_personal_data(documents([]), default_detector()).collect() == []


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a.", "+1", "a@", "1:", " at "])
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    text = unit * 50_000 + "@"
    start_time = time.process_time()
    find_well_formed_spans(text)
    assert sum(1 for _ in find_candidate_spans(text)) < 5 * len(text)
    assert time.process_time() - start_time < 20


def test_boosted_trees_learn_xor_feature_interaction():
    features = np.random.default_rng(0).integers(0, 10, (3000, 4)).astype(float)
    labels = (features[:, 0] > 4) ^ (features[:, 2] > 6)
    model = fit_trees(features[:2000], labels[:2000], trees=10, depth=3)
    assert ((model.margins(features[2000:]) > 0) == labels[2000:]).all()
