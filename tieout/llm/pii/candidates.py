"""Extracts well-formed PII spans and candidate spans from text. Every pattern runs in linear time."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import regex

PII_KINDS = ("email", "ip", "card", "phone")

# Text that does not match this pattern contains no spans. Arrow can evaluate it without decoding the text.
PREFILTER_PATTERN = (
    r"(?i)[0-9@]|::|[\[({] ?at ?[\])}]| at [^ ]+( ?[\[({]| dot |\.[a-z])"
)


class Span(NamedTuple):
    """A text span with offsets in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    return "".join(DIGITS_RE.findall(text))


def passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def is_octet(digits: str) -> bool:
    significant = digits.lstrip("0")
    return len(significant) < 3 or (len(significant) == 3 and significant <= "255")


DIGITS_RE = regex.compile(r"[0-9]+")

# (*SKIP) prevents a failed match from being retried at each later character of the same run.
_STRICT_RULES = {
    "email": (
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        lambda value: True,
    ),
    "ip": (
        regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        lambda value: all(map(is_octet, value.split("."))),
    ),
    "card": (
        regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"),
        lambda value: 16 <= len(digits := extract_digits(value)) <= 19
        and passes_luhn(digits),
    ),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}

_DOT_PATTERN = r"(?:\.| dot | ?[\[({] ?(?:dot|\.) ?[\])}] ?)"
_AT_RE = regex.compile(r" ?@ ?| at | ?[\[({] ?at ?[\])}] ?", regex.IGNORECASE)
_MAILBOX_RE = regex.compile(
    rf"(?r)(?:[\w%+'-]{{1,64}}{_DOT_PATTERN}){{0,4}}[\w%+'-]{{1,64}}", regex.IGNORECASE
)
_HOST_RE = regex.compile(
    rf"[\w-]{{1,63}}({_DOT_PATTERN}[\w-]{{1,63}}){{1,5}}", regex.IGNORECASE
)
_IP_ADDRESS_REGEXES = (
    regex.compile(
        rf"(?<![0-9])[0-9]{{1,3}}(?:{_DOT_PATTERN}[0-9]{{1,3}}){{3}}(?![0-9])",
        regex.IGNORECASE,
    ),
    regex.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
)
_SEPARATOR_RE = regex.compile(r"[ \u00a0().\-/]{1,3}")
_DIGIT_COUNTS = {"card": range(13, 20), "phone": range(7, 16)}
_MAX_DIGIT_GROUPS = 7


def find_well_formed_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, ordered by kind and position."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _STRICT_RULES.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield every plausible PII span, including overlapping alternatives. Most are false positives."""
    yield from _find_email_candidates(text)
    for pattern in _IP_ADDRESS_REGEXES[: 1 + (":" in text)]:
        yield from (
            Span("ip", *match.span())
            for match in pattern.finditer(text, overlapped=True)
        )
    yield from _find_number_candidates(text)


def _find_email_candidates(text: str) -> Iterator[Span]:
    for at_match in _AT_RE.finditer(text):
        host = _HOST_RE.match(text, at_match.end())
        if host and (mailbox := _MAILBOX_RE.match(text, 0, at_match.start())):
            yield from (Span("email", mailbox.start(), end) for end in host.ends(1))


def _find_number_candidates(text: str) -> Iterator[Span]:
    """Yield every run of adjacent digit groups whose digit count fits a card or phone number."""
    groups: list[tuple[int, int]] = []
    for match in DIGITS_RE.finditer(text):
        is_adjacent = groups and _SEPARATOR_RE.fullmatch(
            text, groups[-1][1], match.start()
        )
        groups = (
            [*groups[1 - _MAX_DIGIT_GROUPS :], match.span()]
            if is_adjacent
            else [match.span()]
        )
        num_digits = 0
        for start, end in reversed(groups):
            num_digits += end - start
            if num_digits in _DIGIT_COUNTS["card"]:
                yield Span("card", start, match.end())
            if num_digits in _DIGIT_COUNTS["phone"]:
                prefix = text[start - 1 : start]
                has_prefix = prefix == "+" or (
                    prefix == "(" and ")" in text[start : match.end()]
                )
                yield Span("phone", start - has_prefix, match.end())
