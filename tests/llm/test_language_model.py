"""Tests for unigram scores against reference counts, and for the context-mixing model's probability invariants."""

import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.support import EDGE_CASE_TEXTS, ascii_lower, generate_words, words_of
from tieout.llm import context_mixing
from tieout.llm.context_mixing import (
    CONTEXT_LENGTHS,
    ContextMixingModel,
    PredictorOutputs,
    Mixer,
    extract_events,
    score_texts,
    train_context_mixer,
)
from tieout.llm.unigrams import unigram_scores
from tieout.sources.scratch import create_literal_df


def make_corpus():
    rng = random.Random(1)
    texts = [
        *(
            " ".join(generate_words(rng, count)).title()
            for count in [30_000, *range(200)]
        ),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return [*enumerate(texts), (7, texts[7]), (None, texts[9])]


@pytest.fixture(scope="module")
def model(spark):
    return train_context_mixer(
        create_literal_df(spark, make_corpus(), "doc_id long, text string")
    )


def compute_text_bits(model, text):
    return model.event_bits(extract_events(pa.array([text or ""]))[0]).sum(
        dtype=np.float64
    )


@pytest.mark.parametrize("training_below", [150, 0])
def test_unigram_counts_and_scores_match_reference(
    documents, small_shards, training_below
):
    tokenized_docs = [
        (doc_id, [*words_of(ascii_lower(text)), None])
        for doc_id, text in make_corpus()
        if doc_id is not None
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if doc_id < training_below
        for token in tokens
    )
    total = counts.total() + len(counts) + 1
    actual = unigram_scores(
        documents(make_corpus()),
        when(col("doc_id") < training_below, True),
        keep=["a.b"],
    ).collect()
    for row, (doc_id, tokens) in zip(
        sorted(actual), sorted(tokenized_docs, key=lambda pair: pair[0]), strict=True
    ):
        assert row[:4] == (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        assert row[4:] == (
            pytest.approx(
                sum(math.log10((counts[token] + 1) / total) for token in tokens)
            ),
            "extra",
        )


def test_training_counts_every_byte_for_each_context_length(model):
    text_bytes = sum(
        len(" ".join(words_of(text)).encode()) + 1 for _, text in make_corpus()
    )
    assert model.counts.before[-1] == text_bytes * len(CONTEXT_LENGTHS)


def test_context_counts_have_no_collisions_at_scale(documents):
    rng = random.Random(3)
    text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=400_000))
    counts = train_context_mixer(documents([(1, text)])).counts
    positions = rng.sample(range(5, len(text)), 20)
    logits = PredictorOutputs.of(
        extract_events(pa.array([text]))[0][positions], counts
    ).opinions
    for (i, pos), (predictor, length) in product(
        enumerate(positions), enumerate(CONTEXT_LENGTHS)
    ):
        next_chars = re.findall(
            f"(?<={text[pos - length : pos]}).", text + "\n", re.DOTALL
        )
        for bit in range(8):
            prefix_counts = Counter(ord(char) >> 7 - bit for char in next_chars)
            zeros, ones = (
                prefix_counts[2 * (ord(text[pos]) >> 8 - bit) + value]
                for value in (0, 1)
            )
            assert logits[predictor, bit, i] == pytest.approx(
                math.log((ones + 0.3) / (zeros + 0.3)), abs=1e-4
            )


@pytest.mark.parametrize("training_rows", [slice(None), slice(5, 9)])
def test_bucketed_model_scores_match_broadcast_model(
    documents, small_shards, training_rows
):
    train_df = documents(make_corpus()[training_rows])
    broadcast_model = train_context_mixer(train_df)
    bucketed_model = train_context_mixer(train_df, broadcast_bytes=0)
    assert bucketed_model.buckets and not broadcast_model.buckets
    scored_df = score_texts(documents(make_corpus()), bucketed_model)
    assert (
        scored_df.columns
        == score_texts(documents(make_corpus()), broadcast_model).columns
    )
    rows = scored_df.collect()
    assert Counter(row[:2] for row in rows) == Counter(make_corpus())
    for row in rows:
        assert row.score == pytest.approx(
            -compute_text_bits(broadcast_model, row.text) * math.log10(2), rel=1e-5
        )


def test_only_rare_events_are_shuffled_to_buckets(
    documents, small_shards, spark, monkeypatch
):
    train_df = documents(make_corpus())
    broadcast_limit = 16 * 3000
    broadcast_model = train_context_mixer(train_df)
    bucketed_model = train_context_mixer(train_df, broadcast_bytes=broadcast_limit)
    events, counts = np.unique(
        extract_events(pa.array([text or "" for _, text in make_corpus()]))[0],
        return_counts=True,
    )
    frequent_events = events[np.argsort(counts)[-20:]]
    original_key_fn = context_mixing._census_keys
    total_lookups = spark.sparkContext.accumulator(0)
    frequent_event_lookups = spark.sparkContext.accumulator(0)

    def track_lookups(requested_events):
        total_lookups.add(len(requested_events))
        frequent_event_lookups.add(
            int(np.isin(frequent_events, requested_events).sum())
        )
        return original_key_fn(requested_events)

    monkeypatch.setattr(context_mixing, "_census_keys", track_lookups)
    rows = score_texts(train_df, bucketed_model).collect()
    assert total_lookups.value > 0 == frequent_event_lookups.value
    assert (
        bucketed_model.buckets.common.events.nbytes
        + bucketed_model.buckets.common.costs.nbytes
        <= broadcast_limit
    )
    assert Counter(row[:2] for row in rows) == Counter(make_corpus())
    for row in rows:
        assert row.score == pytest.approx(
            -compute_text_bits(broadcast_model, row.text) * math.log10(2), rel=1e-5
        )


@pytest.mark.parametrize("context", [b"ka lo", b"\n\n\n\n\n", b"never"])
def test_byte_probabilities_sum_to_one(model, context):
    events = np.array(
        [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)],
        np.uint64,
    )
    assert np.sum(2.0 ** -model.event_bits(events)) == pytest.approx(1, abs=1e-4)


def test_held_out_loss_beats_shuffled_text_and_untrained_mixer(model):
    rng = random.Random(2)
    text = " ".join(generate_words(rng, 2000))
    assert compute_text_bits(model, text) < 2.2 * len(text)
    assert compute_text_bits(model, text) < 0.5 * compute_text_bits(
        model, "".join(rng.sample(text, len(text)))
    )
    assert compute_text_bits(model, text) < compute_text_bits(
        ContextMixingModel(model.counts, Mixer()), text
    )


def test_rows_are_scored_independently(documents, model):
    rows = score_texts(documents(make_corpus()), model).collect()
    assert len(rows) == len(make_corpus())
    for row in rows:
        bits = compute_text_bits(model, row.text)
        assert (
            row.score == pytest.approx(-bits * math.log10(2), rel=1e-5)
            and row.score < 0
        )
        assert row.bits_per_byte == pytest.approx(
            bits / (len(" ".join(words_of(row.text)).encode()) + 1), rel=1e-5
        )


def test_untrained_model_scores_eight_bits_per_byte(documents):
    untrained_model = train_context_mixer(documents([]))
    assert score_texts(
        documents([(1, "any text")]), untrained_model
    ).first().bits_per_byte == pytest.approx(8)
    assert (
        unigram_scores(
            score_texts(documents([]), untrained_model), lit(True), keep=["score"]
        ).collect()
        == []
    )
