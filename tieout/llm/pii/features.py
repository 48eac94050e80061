"""Extract format and context features from candidate spans for the PII classifier."""

from __future__ import annotations

import regex

from tieout.llm.pii.candidates import DIGITS_RE, PII_KINDS, Span, is_octet, passes_luhn

# Cue words that typically precede each PII kind, in English, German, French and Spanish.
CUES = {
    "email": "email mail contact write reach send kontakt schreiben courriel écrire correo escribe".split(),
    "ip": "ip ipv host server client address gateway login adresse serveur servidor dirección".split(),
    "card": "card visa mastercard amex credit debit payment karte kreditkarte carte tarjeta".split(),
    "phone": "phone tel call mobile cell fax dial whatsapp telefon handy téléphone appelez teléfono llame".split(),
}
# Cue words that typically precede non-PII numbers and identifiers.
NEGATIVE_CUES = (
    "order invoice isbn serial version build release tracking ref id sku part ticket total price population "
    "timestamp date section page scores doi hosted available found look bestellung rechnung commande facture "
    "pedido factura"
).split()
# Unit words that follow quantities.
UNITS = "eur usd dollars euros bytes km kg ms people items points".split()
# Common top-level domains in email addresses.
TOP_LEVEL_DOMAINS = "com org net edu gov info io de fr es uk ch at eu".split()

_CONTEXT_CHARS = 40
_LETTERS_RE = regex.compile(r"\p{L}+")
_DATE_RE = regex.compile(
    r"(?:19|20)\d\d[-./][01]?\d[-./][0-3]?\d(?!\d)|(?<!\d)[0-3]?\d[-./][0-3]?\d[-./](?:19|20)\d\d"
)
_NUMBER_BEFORE_RE = regex.compile(r"(?r)[0-9]([ ().,:/-]{1,3})")
_NUMBER_AFTER_RE = regex.compile(r"([ ().,:/-]{1,3})[0-9]")


def extract_features(text: str, span: Span) -> list[float]:
    kind, start, end = span
    before = text[max(start - _CONTEXT_CHARS, 0) : start]
    after = text[end : end + _CONTEXT_CHARS]
    return [
        PII_KINDS.index(kind),
        *_extract_format_features(text[start:end].lower()),
        *_extract_context_features(before.lower(), after.lower(), kind),
    ]


def _extract_format_features(span_text: str) -> list[float]:
    groups = DIGITS_RE.findall(span_text) or [""]
    digits = "".join(groups)
    group_lengths = [len(group) for group in groups]
    words = _LETTERS_RE.findall(span_text)
    return [
        len(digits),
        len(groups),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        int(digits[:2] or -1),
        passes_luhn(digits),
        all(map(is_octet, groups)),
        bool(_DATE_RE.search(span_text)),
        sum(separator in span_text for separator in " .-/"),
        *(span_text.count(symbol) for symbol in (" ", ".", "-", ":", "::", "+", "@")),
        sum(map(span_text.count, "([{")),
        words.count("dot"),
        bool(words) and words[-1] in TOP_LEVEL_DOMAINS,
    ]


def _extract_context_features(before: str, after: str, kind: str) -> list[float]:
    preceding_words = _LETTERS_RE.findall(before)[::-1]
    following_words = _LETTERS_RE.findall(after)
    other_cues = [
        cue for other_kind, cues in CUES.items() if other_kind != kind for cue in cues
    ]

    def get_cue_distance(cues: list[str]) -> int:
        return next(
            (distance for distance, word in enumerate(preceding_words) if word in cues),
            _CONTEXT_CHARS,
        )

    def encode_number_adjacency(match: regex.Match | None) -> int:
        """Return 0 if there is no adjacent number, 1 if the separator contains a space, and 2 otherwise."""
        return 0 if not match else 1 if " " in match[1] else 2

    return [
        get_cue_distance(CUES[kind]),
        get_cue_distance(other_cues),
        get_cue_distance(NEGATIVE_CUES),
        bool(following_words) and following_words[0] in UNITS,
        encode_number_adjacency(_NUMBER_BEFORE_RE.match(before)),
        encode_number_adjacency(_NUMBER_AFTER_RE.match(after)),
        before[-1:].isalnum() or before[-1:] in ("#", "$", "€", "_", "-", "+"),
        after[:1].isalnum()
        or (after[:1] in ".-_" and after[1:2].isalnum())
        or following_words[:1] == ["dot"],
    ]
