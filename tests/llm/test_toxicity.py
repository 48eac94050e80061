"""Tests for the toxicity classifier on held-out texts. The insults and their misspellings are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, generate_words
from tieout.llm import toxicity
from tieout.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tieout.sources.scratch import create_literal_df

INSULTS = ["grobnitz", "snarfwick", "plörtchup"]
MISSPELT_INSULTS = ["grobnittz", "snarfwik", "PLÖRTCHUPS!!"]
FAST_TRAINING = TrainingConfig(steps=120)


def make_examples(seed, count, insults):
    rng = random.Random(seed)
    for doc_id in range(count):
        words = generate_words(rng, rng.randrange(60, 300))
        for _ in range(len(words) // 30 if doc_id % 4 == 0 else 0):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        yield doc_id, " ".join(words)


def train_model(spark, rows, labels, config=FAST_TRAINING):
    documents_df = create_literal_df(spark, rows, "doc_id long, text string")
    return train_toxicity_model(
        documents_df, create_literal_df(spark, labels, "doc_id long, toxic int"), config
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_examples(1, 800, INSULTS),
        *enumerate(EDGE_CASE_TEXTS, start=801),
        (1, "a repeated id"),
        (None, "no id"),
    ]
    labels = [(doc_id, int(doc_id % 4 == 0 and doc_id < 800)) for doc_id in range(900)]
    return train_model(spark, rows, [*labels, (0, 0), (1, None), (None, 1)])


@pytest.mark.parametrize("insults", [INSULTS, MISSPELT_INSULTS])
def test_classifies_held_out_texts_including_unseen_spellings(
    documents, model, insults
):
    input_df = documents(make_examples(2, 400, insults))
    filtered_df = drop_toxic(input_df, model)
    assert filtered_df.columns == input_df.columns
    misclassified_ids = {row.doc_id for row in filtered_df.collect()} ^ {
        doc_id for doc_id in range(400) if doc_id % 4
    }
    assert len(misclassified_ids) <= 8


def test_edge_case_texts_are_non_toxic_and_long_texts_are_not_truncated(
    documents, model
):
    long_text = " ".join(generate_words(random.Random(3), 50_000))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (None, "no id"),
        *[(99, long_text + " grobnitz" * 2500)] * 2,
    ]
    scores = score_toxicity(documents(rows), model, "score").collect()
    assert len(scores) == len(rows)
    assert all(
        0.5 < row.score <= 1 if row.doc_id == 99 else 0 <= row.score < 0.5
        for row in scores
    )


def test_training_sample_is_bounded_and_independent_of_row_order(spark, monkeypatch):
    samples = []
    monkeypatch.setattr(
        toxicity,
        "fit",
        lambda texts, labels, *_: samples.append((texts.to_pylist(), labels.tolist())),
    )
    rows = [
        (doc_id, f"{doc_id:09}" if doc_id % 2 else f"{doc_id:099}")
        for doc_id in range(100)
    ]
    for ordered_rows in (rows, rows[::-1]):
        train_model(
            spark,
            ordered_rows,
            [(doc_id, doc_id % 2) for doc_id in range(100)],
            TrainingConfig(20, 500),
        )
    assert samples[0] == samples[1] and np.bincount(samples[0][1]).tolist() == [5, 20]


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_drops_nothing_when_trained_without_toxic_examples(spark, documents, labels):
    untrained_model = train_model(spark, [(1, "text")], labels)
    assert (
        drop_toxic(documents([(1, "grobnitz"), (2, None)]), untrained_model).count()
        == 2
    )
    assert score_toxicity(documents([]), untrained_model).collect() == []
