"""Synthetic test data and reference implementations for the corpus operators."""

import os
import random
import re
from functools import cache

import numpy as np
from tokenizers import Tokenizer

COLLIDING_COLUMN_NAMES = (
    "shard bucket block size score spans label start ids copies key row kept training n_words original rank a.b"
).split()

# Synthetic edge cases: null and empty text, unusual whitespace, non-ASCII characters, and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "no\u00a0break\u2003here \x00 nul",
    "É é 字 😀 İ",
    "x" * 5000,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_words(rng: random.Random, count: int, vocabulary: int = 3000) -> list[str]:
    """Generate synthetic words with a Zipf-like distribution, where lower word IDs are more frequent."""
    syllables = "ka lo mi nu re sa ti vo be du".split()
    word_ids = (int(vocabulary ** rng.random()) for _ in range(count))
    return [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_token_ids(vocabulary: str, text: str | None, end_id: int) -> list[int]:
    return [
        *_tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@cache
def _tokenizer(vocabulary: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    )
    tokenizer.encode_special_tokens = True
    return tokenizer
