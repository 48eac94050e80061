"""Generate labelled PII training sentences for unannotated corpora. All values are synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Iterator
from typing import NamedTuple

from tieout.llm.pii.candidates import PII_KINDS, Span, extract_digits, passes_luhn
from tieout.llm.pii.features import NEGATIVE_CUES, CUES, TOP_LEVEL_DOMAINS, UNITS

# Template placeholders: # is any digit, % a digit from 2 to 9, & a hex digit, ~ an octet and * a word.
# Values that are PII regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "ip": [
        *("~.~.~.~", "~[.]~[.]~[.]~", "~.~.~[.]~", "~ dot ~ dot ~ dot ~"),
        *(
            "2&&&:&&&:&&&&:&:&&&&:&&&&:&&&:&&&&",
            "2&&&:&&&::&&&&:&&",
            "fe80::&&&&:&&&&:&&&&:&&&&",
            "2&&&:&&&::&",
        ),
    ],
    "card": [
        *(
            "4### #### #### ####",
            "5###-####-####-####",
            "4###.####.####.####",
            "6011 #### #### ####",
        ),
        *(
            "37## ###### #####",
            "34#############",
            "4###############",
            "5###############",
        ),
    ],
    "phone": [
        *("(%##) %##-####", "%##-%##-####", "%##.%##.####", "1-%##-%##-####"),
        *(
            "+1 (%##) %##-####",
            "+%# %## #######",
            "+%# %#/#######",
            "+%##########",
            "00%# %## ######",
        ),
        *(
            "0% ## ## ## ##",
            "0%.##.##.##.##",
            "0%# #### ####",
            "0%##/#######",
            "(0%#) #######",
        ),
    ],
}
# Values that are PII only when preceded by a cue word.
_AMBIGUOUS_TEMPLATES = {
    "ip": ["~ dot ~ dot ~ dot ~"],
    "card": [
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "4############",
    ],
    "phone": [
        "%#########",
        "%## %## ####",
        "%##-####",
        "0%#########",
        "%## ### ###",
        "0%# #######",
        "%## ## ## ##",
    ],
}
# Hard negatives: non-PII values that resemble PII.
_NON_PII_TEMPLATES = [
    *(
        "20##-0%-1#",
        "1#.0%.19##",
        "0%/2#/20##",
        "20##-0%-2# 1#:3#:4#",
        "1#:2#:3#",
        "19##-20##",
        "19## 19## 20## 20##",
    ),
    *(
        "% ### ###",
        "%#.###.###",
        "%#####.##",
        "%.#######",
        "$%######",
        "%######",
        "%#######",
        "%#.###### %.######",
    ),
    *(
        "978-#-###-#####-#",
        "1#########",
        "1############",
        "%# %# %# %# %# %#",
        "%## %# %### % %##",
    ),
    *(
        "#.#.%##.9##",
        "3##.~.~.~",
        "&&:&&:&&:&&:&&:&&",
        "&" * 40,
        "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
    ),
    *(
        "*-########",
        "*################*",
        "* at *.*",
        "* at *.com",
        "* @ %.##",
        "* at %.##",
        "add::face",
    ),
]
_AT_SPELLINGS = [
    "@",
    " @ ",
    " at ",
    " [at] ",
    "[at]",
    " (at) ",
    "(at)",
    " {at} ",
    " AT ",
]
_DOT_SPELLINGS = [".", ".", " dot ", " [dot] ", "[dot]", " (dot) ", "[.]", " DOT "]
_CUE_CONNECTORS = [" ", ": ", " is ", " number ", " me on ", " us at ", " no. ", " = "]
_VALUE_SUFFIXES = [" ", " ", " ", ". ", ", ", "\n", "!! ", "### ", ") "]


class Example(NamedTuple):
    """A text annotated with all of its PII spans."""

    text: str
    spans: list[Span]


def generate_synthetic_examples(count: int, seed: int = 0) -> Iterator[Example]:
    """Yield sentences that each contain one PII value or one hard negative."""
    rng = random.Random(seed)
    for _ in range(count):
        kind = rng.choice(PII_KINDS)
        is_pii = rng.random() < 0.5
        has_cue = rng.random() < 0.5
        if not is_pii:
            is_ambiguous = kind in ("card", "phone") and rng.random() < 0.6
            value = _filled(
                rng.choice(
                    _AMBIGUOUS_TEMPLATES[kind] if is_ambiguous else _NON_PII_TEMPLATES
                ),
                rng,
            )
        elif kind == "email":
            value = _generate_email(rng, has_cue)
        elif has_cue and rng.random() < 0.5:
            value = _filled(rng.choice(_AMBIGUOUS_TEMPLATES[kind]), rng)
        else:
            value = _generate_unambiguous_value(kind, rng)
        prefix = " ".join(
            _generate_word(rng) for _ in range(rng.randrange(6))
        ) + rng.choice(_VALUE_SUFFIXES)
        if has_cue:
            prefix += rng.choice(CUES[kind] if is_pii else NEGATIVE_CUES) + rng.choice(
                _CUE_CONNECTORS
            )
        elif is_pii and rng.random() < 0.2:
            prefix += _filled("#" * rng.choice([3, 16]), rng) + " "
        suffix = rng.choice(_VALUE_SUFFIXES) + _generate_word(rng)
        if rng.random() < 0.15:
            suffix = " " + (
                _filled("#" * rng.choice([2, 3, 16]), rng)
                if is_pii
                else rng.choice(UNITS)
            )
        spans = [Span(kind, len(prefix), len(prefix) + len(value))] if is_pii else []
        yield Example(prefix + value + suffix, spans)


def _generate_unambiguous_value(kind: str, rng: random.Random) -> str:
    value = _filled(rng.choice(_UNAMBIGUOUS_TEMPLATES[kind]), rng)
    if kind != "card":
        return value
    return next(
        card_number
        for check_digit in string.digits
        if passes_luhn(extract_digits(card_number := value[:-1] + check_digit))
    )


def _generate_email(rng: random.Random, has_cue: bool) -> str:
    at = rng.choice(_AT_SPELLINGS)
    dot = rng.choice(_DOT_SPELLINGS)
    if at.lower() == " at " and dot == "." and not has_cue:
        dot = " dot "
    mailbox, host = (
        [_generate_word(rng) for _ in range(rng.randint(1, 2))] for _ in range(2)
    )
    host.append(rng.choice(TOP_LEVEL_DOMAINS))
    return dot.join(mailbox) + rng.choice(["", "", "7", "84"]) + at + dot.join(host)


def _filled(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: rng.choice(string.digits[2:]),
        "&": lambda: rng.choice(string.hexdigits[:16]),
        "~": lambda: str(rng.randrange(256)),
        "*": lambda: _generate_word(rng),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _generate_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase + "éü", k=rng.randint(3, 8)))
