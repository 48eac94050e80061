"""Tests for word splitting, fingerprints and token IDs against pure Python and the reference tokenizer."""

import json
import os
from pathlib import Path

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import reference_token_ids, words_of
from tieout.llm import tokens
from tieout.llm.tokens import Encoder
from tieout.llm.words import Words

FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x0b",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\u1680",
        "\x00",
        "\x7f",
    ),
    *(
        "a",
        "B",
        "word",
        "eightchr",
        "é",
        "e\u0301",
        "\u0301",
        "Σ",
        "İ",
        "字",
        "😀",
        "7",
        "2024",
    ),
    *(".", ",", "!", "'", "'s", "'ll", "-", "<", "\u0338", "<|endoftext|>"),
]
text_batch_strategy = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6
)


@settings(deadline=None)
@given(text_batch_strategy)
def test_splits_words_on_ascii_whitespace(batch):
    words = Words.of(pa.array(["skipped", *batch], pa.string())[1:])
    assert words.joined().to_pylist() == [" ".join(words_of(text)) for text in batch]


@settings(deadline=None)
@given(text_batch_strategy, st.integers(1, 7))
def test_fingerprints_match_iff_windows_are_equal(batch, length):
    windows = [
        tuple(words[start : start + length])
        for words in map(words_of, batch)
        for start in range(len(words))
    ]
    fingerprints = Words.of(pa.array(batch, pa.string())).windows(length).tolist()
    assert (
        len(set(windows))
        == len(set(fingerprints))
        == len(set(zip(windows, fingerprints, strict=True)))
    )


def encode_texts(encoder, batch):
    token_ids, offsets = encoder.encode(pa.array(batch, pa.string()))
    return [token_ids[offsets[i] : offsets[i + 1]].tolist() for i in range(len(batch))]


@settings(deadline=None, max_examples=400)
@given(batch=text_batch_strategy)
def test_chunked_encoding_matches_reference_token_ids(
    byte_encoder, word_encoder, batch
):
    assert encode_texts(byte_encoder, batch) == [
        reference_token_ids("byte_bpe_50k.json", text, 2) for text in batch
    ]
    assert encode_texts(word_encoder, batch) == [
        reference_token_ids("word_bpe_49k.json", text, 1) for text in batch
    ]


def test_cache_eviction_does_not_change_token_ids(byte_encoder, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 100)
    for i in range(20):
        text = f"some words recur but w{i} and v{i % 3} do not"
        assert encode_texts(byte_encoder, [text]) == [
            reference_token_ids("byte_bpe_50k.json", text, 2)
        ]


def test_unrecognized_tokenizer_config_disables_chunking():
    tokenizer_config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    expected = reference_token_ids("byte_bpe_50k.json", " First, second.\nThird", 0)
    assert encode_texts(
        Encoder(json.dumps(tokenizer_config), 0), ["First, second.\nThird"]
    ) == [expected]
