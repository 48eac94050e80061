"""Tests for source mixing against reference targets computed by iterative redistribution."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.support import COLLIDING_COLUMN_NAMES, EDGE_CASE_TEXTS, words_of
from tests.support import assert_same_rows, to_multiset
from tieout.llm.mixing import apply_mix, plan_mix

SCHEMA = "doc_id long, text string, source string"


def reference_mix_targets(sizes, weights, budget):
    targets, uncapped_sources = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if weights[source]
    }
    while uncapped_sources:
        size_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        capped = {
            source
            for source in uncapped_sources
            if size_per_weight * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: size_per_weight * weights[source] for source in uncapped_sources
            }
        targets |= {source: 3.0 * sizes[source] for source in capped}
        uncapped_sources -= capped
    return targets


def make_corpus():
    rng = random.Random(1)
    sources = (
        ["big"] * 900
        + ["Z"] * 3
        + ["a"] * 40
        + ["é"] * 200
        + ["～"] * 60
        + ["😀"] * 90
        + [None] * 120
    )
    rows = [
        (doc_id, "word " * rng.randrange(40), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (5000 + i, text, "big")
        for i, text in enumerate([*EDGE_CASE_TEXTS, "long " * 900])
    ]
    return [*rows, (6000, None, "empty"), rows[3], (None, "nobody's text", "a")]


@pytest.mark.parametrize(
    ("weights", "share"),
    [((1, 2, 3), 1.0), ({"a": 5, None: 1, "big": 2}, 0.5), ({"a": 1}, 1.0)],
)
def test_plan_approximates_source_targets_using_full_epochs_first(
    frame, weights, share
):
    rows = [row for row in make_corpus() if row[0] is not None]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    source_weights = (
        weights
        if isinstance(weights, dict)
        else {source: weights[i % 3] for i, source in enumerate(sources)}
    )
    targets = reference_mix_targets(
        sizes, Counter(source_weights), share * sizes.total()
    )

    docs_df = frame(SCHEMA, *make_corpus()).withColumns(
        {name: lit("extra") for name in COLLIDING_COLUMN_NAMES}
    )
    plan_rows = plan_mix(docs_df, weights, share).collect()
    assert sorted(row.doc_id for row in plan_rows) == sorted(
        {doc_id for doc_id, _, _ in rows}
    )
    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = int(target // sizes[source]) if sizes[source] else 0
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 3)}


def test_sampling_is_quality_weighted_and_deterministic(frame):
    docs_df = frame(SCHEMA, *((doc_id, "one two", "web") for doc_id in range(3000)))
    quality = expr("CASE doc_id % 3 WHEN 0 THEN 4.0 WHEN 1 THEN 1.0 END")
    plan_df = plan_mix(docs_df, [1], share=0.1, quality=quality)
    sample_counts = Counter(
        row.doc_id % 3 for row in plan_df.where("copies > 0").collect()
    )
    assert (
        sample_counts.total() == 300
        and not sample_counts[2]
        and 2.8 < sample_counts[0] / sample_counts[1] < 5
    )
    assert_same_rows(
        plan_mix(docs_df.repartition(5), [1], share=0.1, quality=quality), plan_df
    )


def test_apply_mix_repeats_and_drops_whole_rows(frame):
    docs_df = frame(
        f"{SCHEMA}, copies string",
        (1, "a", None, "x"),
        (2, "b", "web", "y"),
        (3, "c", "web", "z"),
    )
    plan_df = frame(
        "doc_id long, source string, copies long",
        (1, None, 3),
        (2, "web", 0),
        (3, "web", 1),
    )
    assert to_multiset(apply_mix(docs_df, plan_df)) == {
        (1, "a", None, "x"): 3,
        (3, "c", "web", "z"): 1,
    }


def test_empty_input_returns_empty_plan(frame):
    assert plan_mix(frame(SCHEMA), (1, 2, 3)).collect() == []
