"""Tests that fingerprint aggregation returns exact corpus-wide totals to each shard, with direct or relayed shuffles."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import generate_words
from tieout.llm import shards
from tieout.llm.shards import (
    PARCELS,
    FingerprintAggregator,
    shard_documents,
    get_shard_id,
)
from tieout.llm.words import Words


@pytest.mark.parametrize("max_direct_buckets", [1 << 16, 2])
def test_counts_are_exact_and_hot_key_is_shuffled_once_per_shard(
    documents, monkeypatch, max_direct_buckets
):
    monkeypatch.setattr(shards, "SHARD_BYTES", 2000)
    monkeypatch.setattr(shards, "MAX_DIRECT_BUCKETS", max_direct_buckets)
    rng = random.Random(1)
    texts = [generate_words(rng, 20) + ["hot"] * 10 for _ in range(300)]
    sharded = shard_documents(documents(enumerate(map(" ".join, texts))))
    aggregator = FingerprintAggregator(
        sharded.count, figure_type=np.uint16, ceiling=2000, rough=True
    )

    def build_requests(shard_table):
        return aggregator.ask(
            get_shard_id(shard_table), Words.of(shard_table["text"]).fingerprints
        )

    def look_up_counts(shard_table, responses):
        words = Words.of(shard_table["text"])
        counts = aggregator.totals(responses, words.fingerprints).astype(np.int64)
        word_strings = words.spelled().view(pa.string())
        return pa.table(
            {
                "shard": [get_shard_id(shard_table)] * len(words),
                "word": word_strings,
                "n": counts,
            }
        )

    requests_df = sharded.apply(build_requests, PARCELS)
    actual = set(
        sharded.apply_with(
            aggregator.replies(requests_df),
            look_up_counts,
            "shard long, word string, n long",
        ).collect()
    )
    expected = Counter(word for words in texts for word in words)
    assert {(row.word, row.n) for row in actual} == {
        (word, min(count, 2000)) for word, count in expected.items()
    }
    assert requests_df.selectExpr("sum(octet_length(figures)) / 2").first()[0] == len(
        actual
    )
    assert (aggregator.buckets < sharded.count / 4) == (max_direct_buckets == 2)


def test_note_payloads_are_evenly_distributed_across_buckets():
    aggregator = FingerprintAggregator(shards=20)
    fingerprints = np.random.default_rng(0).integers(0, 1 << 64, 1000, np.uint64)
    requests = pa.concat_tables(
        aggregator.ask(shard, fingerprints, note=b"note") for shard in range(20)
    ).to_pylist()
    assert Counter(
        request["bucket"] for request in requests if request["note"]
    ) == dict.fromkeys(range(10), 2)
