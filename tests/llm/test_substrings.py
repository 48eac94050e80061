"""Tests for substring deduplication against a brute-force reference that indexes every window."""

import random

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, generate_words, words_of
from tests.support import assert_same_rows, get_physical_plan
from tieout.llm import shards
from tieout.llm.substrings import (
    remove_duplicate_substrings,
    count_candidates_by_length,
)


def brute_force_dedup(rows, window):
    tokenized_docs = [
        (doc_id, words_of(text)) for doc_id, text in rows if doc_id is not None
    ]
    first_doc_ids = {}
    for doc_id, words in sorted(tokenized_docs):
        for start in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized_docs:
        starts = [
            i
            for i in range(len(words) - window + 1)
            if first_doc_ids[tuple(words[i : i + window])] < doc_id
        ]
        removed_positions = {
            position for start in starts for position in range(start, start + window)
        }
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), " ".join(remaining_words)


def make_corpus():
    rng = random.Random(1)
    texts = [
        generate_words(rng, 30_000),
        ["la"] * 300,
        ["la"] * 14,
        *(generate_words(rng, 80, vocabulary=3) for _ in range(10)),
    ]
    for _ in range(150):
        source = rng.choice(texts)
        start = rng.randrange(len(source))
        copied_span = source[start : start + rng.choice([4, 8, 12, 13, 14, 26, 60])]
        texts.append(
            generate_words(rng, rng.randrange(20))
            + copied_span
            + generate_words(rng, rng.randrange(20))
        )
    texts = [
        *map(" ".join, texts + [texts[-1]] * 60),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    return [*rows, rows[0], rows[20], (None, texts[0]), (2**62, texts[3])]


@pytest.mark.parametrize(
    ("window", "first_length", "direct"), [(13, 4, 100), (26, 3, 100), (8, 4, 1)]
)
def test_removes_substrings_found_in_earlier_documents(
    documents, small_shards, monkeypatch, window, first_length, direct
):
    monkeypatch.setattr(shards, "MAX_DIRECT_BUCKETS", direct)
    rows = make_corpus()
    deduped_df = remove_duplicate_substrings(
        documents(rows), window, first_length, single_spaces=True
    )
    assert_same_rows(deduped_df, brute_force_dedup(rows, window))


def test_preserves_whitespace_of_remaining_words(documents):
    rows = [(1, " a b\tc d\n"), (2, "\nx\n\na  b c d y  z "), (3, None), (4, "a b c")]
    deduped_df = remove_duplicate_substrings(documents(rows), window=3, first_length=1)
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [rows[0], (2, "\nx\n\ny  z "), (3, ""), (4, "")],
    )


def test_texts_are_shuffled_once(spark, tiny_tables):
    deduped_df = remove_duplicate_substrings(
        spark.read.parquet(f"{tiny_tables}/documents.parquet")
    )
    deduped_df.collect()
    assert get_physical_plan(deduped_df).count("FileScan") == 1


def test_length_doubling_stops_when_no_candidates_remain(documents):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(1, f"a {passage}"), (2, f"{passage} b")]
    assert list(count_candidates_by_length(documents(rows))) == [
        (4, 19),
        (8, 13),
        (16, 5),
    ]


def test_empty_input_returns_no_rows(documents):
    assert remove_duplicate_substrings(documents([])).collect() == []
