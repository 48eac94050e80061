"""Tests for Jaccard near-duplicate detection and signatures against a brute-force reference."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    generate_words,
    reference_connected_components,
    words_of,
)
from tests.support import assert_same_rows
from tieout.llm import jaccard
from tieout.llm.arrays import sizes_to_offsets
from tieout.llm.jaccard import drop_near_duplicates, jaccard_components
from tieout.llm.signatures import PartEnum, RaggedSets


def brute_force_components(rows, threshold_percent):
    shingles = defaultdict(set)
    for doc_id, text in rows:
        words = words_of(ascii_lower(text))
        shingles[doc_id] |= {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    shingles.pop(None, None)
    edges = [
        (left_id, right_id)
        for left_id, right_id in combinations(shingles, 2)
        if (overlap := len(shingles[left_id] & shingles[right_id]))
        and 100 * overlap
        >= threshold_percent
        * (len(shingles[left_id]) + len(shingles[right_id]) - overlap)
    ]
    return [
        (doc_id, len(shingles[doc_id]), root)
        for doc_id, root in reference_connected_components(shingles, edges).items()
    ]


def make_corpus(seed):
    """Build a corpus with chains of small edits, a large cluster near the threshold, and boilerplate-heavy texts."""
    rng = random.Random(seed)

    def apply_random_edits(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(3)] = generate_words(rng, rng.randrange(3))
        return words

    texts = [
        generate_words(rng, count)
        for count in (1, 4, 5, 9, 12, 40, 66, 70, 100, 150, 700)
    ]
    for _ in range(150):
        texts.append(apply_random_edits(rng.choice(texts), rng.randrange(3)))
    base = generate_words(rng, 120)
    template = generate_words(rng, 80)
    long_text = generate_words(rng, 20_000)
    texts += [
        long_text,
        apply_random_edits(long_text, 300),
        base,
        *(apply_random_edits(base, rng.randint(1, 4)) for _ in range(100)),
    ]
    texts += [template + generate_words(rng, rng.randrange(5, 40)) for _ in range(50)]
    texts = [
        *map(" ".join, texts),
        " ".join(base).upper(),
        "é a",
        "É A",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(rng.sample(range(-2000, 2000), len(texts)), texts, strict=True))
    return [
        *rows,
        rows[8],
        (rows[9][0], "another text under that id"),
        (None, texts[8]),
    ]


@pytest.mark.parametrize(
    ("seed", "percent", "block_shingles"),
    [(1, 80, 1 << 19), (2, 80, 3000), (3, 55, 8000)],
)
def test_components_match_brute_force(
    documents, small_shards, monkeypatch, seed, percent, block_shingles
):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", block_shingles)
    rows = make_corpus(seed)
    assert_same_rows(
        jaccard_components(documents(rows), percent / 100),
        brute_force_components(rows, percent),
    )


def get_prefix_signatures(scheme, sets):
    ragged_sets = RaggedSets(
        np.concatenate(sets),
        sizes_to_offsets(np.array([len(elements) for elements in sets])),
    )
    signatures = scheme.sign(ragged_sets)
    _, inverse, counts = np.unique(
        signatures.filled, return_inverse=True, return_counts=True
    )
    return {
        set_index: set(prefix.tolist())
        for set_index, prefix in signatures.rarest_shared(counts[inverse]).items()
    }


@pytest.mark.parametrize("element_bits", [64, 60, 40])
def test_sets_at_threshold_share_signature_despite_element_skew(element_bits):
    rng = np.random.default_rng(1)
    scheme = PartEnum(Fraction(4, 5))
    for union_size in range(1, 400):
        elements = rng.integers(1, 1 << element_bits, union_size, np.uint64)
        num_differences = union_size // 5
        for num_left_only in {0, num_differences // 2}:
            pair = [
                elements[: union_size - num_differences + num_left_only],
                elements[num_left_only:],
            ]
            prefixes = get_prefix_signatures(scheme, pair)
            assert prefixes[0] & prefixes[1]


def test_sets_sharing_only_boilerplate_have_no_prefix_signatures():
    rng = np.random.default_rng(2)
    boilerplate, *unique_parts = rng.integers(1, 1 << 64, (201, 300), np.uint64)
    sets = [np.concatenate([boilerplate[:200], elements]) for elements in unique_parts]
    assert get_prefix_signatures(PartEnum(Fraction(4, 5)), sets) == {}


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(documents):
    docs_df = documents(
        [
            (3, "a b c d e f"),
            (2, "A b c d e f"),
            (2, "A b c d e f"),
            (4, None),
            (5, None),
            (None, "x"),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(2, "A b c d e f"), (4, None), (5, None)],
    )


def test_empty_input_returns_no_rows(documents):
    assert jaccard_components(documents([])).collect() == []
