"""Fixtures for the corpus operators."""

import pytest

from tests.llm.support import COLLIDING_COLUMN_NAMES
from tieout.llm import shards
from tieout.llm.tokens import Encoder


@pytest.fixture
def documents(frame):
    """Return a DataFrame factory for (id, text) pairs that adds columns colliding with operator-generated names."""

    def build_df(rows):
        colliding_columns = (f"'extra' AS `{name}`" for name in COLLIDING_COLUMN_NAMES)
        return (
            frame("doc_id long, text string", *rows)
            .selectExpr("*", *colliding_columns)
            .coalesce(2)
        )

    return build_df


@pytest.fixture
def vectors(frame):
    """Return a DataFrame factory for (id, vector) pairs that adds columns colliding with operator-generated names."""

    def build_df(rows):
        colliding_columns = (f"'extra' AS `{name}`" for name in COLLIDING_COLUMN_NAMES)
        return (
            frame("vec_id long, embedding array<float>", *rows)
            .selectExpr("*", *colliding_columns)
            .coalesce(2)
        )

    return build_df


@pytest.fixture
def small_shards(monkeypatch):
    """Reduce the shard size so that even a small corpus spans many shards and buckets."""
    monkeypatch.setattr(shards, "SHARD_BYTES", 40_000)


@pytest.fixture(scope="session")
def byte_encoder():
    return Encoder.from_file("byte_bpe_50k.json", end_id=2)


@pytest.fixture(scope="session")
def word_encoder():
    return Encoder.from_file("word_bpe_49k.json", end_id=1)
