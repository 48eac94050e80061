"""Tests that sequence packing and token files round-trip the tokenizer's IDs exactly."""

import random
import statistics
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    unpack_token_ids,
    reference_token_ids,
    generate_words,
)
from tests.support import assert_same_rows
from tieout.llm import token_files
from tieout.llm.packing import AttentionCost, assemble_sequences, pack_documents, place
from tieout.llm.shards import get_num_shards
from tieout.llm.token_files import decode_chunk, encode_chunks, write_token_files


def make_corpus():
    rng = random.Random(1)
    texts = [
        *(" ".join(generate_words(rng, count)) for count in [9000, *range(1, 120)]),
        *EDGE_CASE_TEXTS,
        "a <|endoftext|> b",
    ]
    rows = list(zip(rng.sample(range(-300, 300), len(texts)), texts, strict=True))
    return [
        *rows,
        rows[50],
        (rows[60][0], "another text under that id"),
        (None, "nobody's text"),
    ]


@given(st.lists(st.integers(1, 150), min_size=1, max_size=40))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(sizes):
    cost_fn = AttentionCost(quadratic=0.05)
    num_sequences = -(-sum(sizes) // 64)
    costs = [0.0] * num_sequences
    used_tokens = [0] * num_sequences
    positions_by_doc = defaultdict(list)
    for doc_index, start, length, sequence, offset in place(sizes, 64, cost_fn):
        assert costs[sequence] == min(
            cost
            for cost, used in zip(costs, used_tokens, strict=True)
            if used + length <= 64
        )
        assert offset == used_tokens[sequence] <= 64 - length
        costs[sequence] += cost_fn(length)
        used_tokens[sequence] += length
        positions_by_doc[doc_index] += range(start, start + length)
    assert [sorted(positions_by_doc[doc_index]) for doc_index in range(len(sizes))] == [
        list(range(size)) for size in sizes
    ]


def test_packing_has_lower_cost_variance_than_concatenation():
    rng = random.Random(2)
    cost_fn = AttentionCost(quadratic=0.01)
    sizes = [int(rng.expovariate(1 / 100)) + 1 for _ in range(3000)]
    balanced_costs = defaultdict(float)
    concatenated_costs = defaultdict(float)
    for piece in place(sizes, 2048, cost_fn):
        balanced_costs[piece.sequence] += cost_fn(piece.length)
    for size, end in zip(sizes, accumulate(sizes), strict=True):
        concatenated_costs[end // 2048] += cost_fn(size)
    assert statistics.stdev(balanced_costs.values()) < statistics.stdev(
        concatenated_costs.values()
    )


def test_packing_emits_each_token_once_and_fills_sequences(
    documents, small_shards, word_encoder
):
    rows = make_corpus()
    pieces_df = pack_documents(documents(rows), word_encoder, capacity=256)
    ids_by_doc = defaultdict(list)
    ids_by_sequence = defaultdict(list)
    pieces = pieces_df.collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(
            ids_by_doc[piece.doc_id, piece.copy, piece.doc_tokens]
        )
        ids_by_doc[piece.doc_id, piece.copy, piece.doc_tokens] += unpack_token_ids(
            piece.ids
        )
    expected = [
        (doc_id, reference_token_ids("word_bpe_49k.json", text, 1))
        for doc_id, text in rows
        if doc_id is not None
    ]
    assert_same_rows(
        [
            (doc_id, ids)
            for (doc_id, _, count), ids in ids_by_doc.items()
            if count == len(ids)
        ],
        expected,
    )

    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset
            == len(ids_by_sequence[piece.sequence_id])
            <= 256 - piece.length
        )
        ids_by_sequence[piece.sequence_id] += unpack_token_ids(piece.ids)
    assert sum(
        256 - len(ids) for ids in ids_by_sequence.values()
    ) < 256 * get_num_shards(documents(rows))
    for sequence in assemble_sequences(pieces_df, 256, padding_id=7).collect():
        ids = ids_by_sequence.pop(sequence.sequence_id)
        assert unpack_token_ids(sequence.ids) == ids + [7] * (
            0 if len(ids).bit_count() == 1 else 256 - len(ids)
        )
    assert not ids_by_sequence


@pytest.mark.parametrize("bit_planes", [False, True])
def test_token_files_round_trip_in_doc_id_order(
    documents, byte_encoder, tmp_path, monkeypatch, bit_planes
):
    monkeypatch.setattr(token_files, "SEGMENT_TEXT_BYTES", 5000)
    files = write_token_files(
        documents(make_corpus()),
        byte_encoder,
        str(tmp_path),
        chunk_ids=1001,
        bit_planes=bit_planes,
    )
    expected, stream = [], []
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in make_corpus() if doc_id is not None
    ):
        ids = reference_token_ids("byte_bpe_50k.json", text, 2)
        expected.append((doc_id, len(stream), len(ids), ids))
        stream += ids
    assert_same_rows(
        [(*row[:3], unpack_token_ids(row.ids)) for row in files.documents().collect()],
        expected,
    )
    for start, stop in [
        (1500, 9000),
        (len(stream) - 3, len(stream) + 5),
        (len(stream), len(stream) + 1),
    ]:
        assert files.ids(start, stop).tolist() == stream[start:stop]


def test_byte_planes_compress_and_checksum_detects_corruption():
    ids = np.random.default_rng(0).zipf(1.3, 50_000).clip(max=50_000).astype("<u4")
    data, (entry,) = encode_chunks(ids, 1 << 16, bit_planes=False)
    assert len(data) < 1.3 * len(ids)
    with pytest.raises(ValueError, match="damaged"):
        decode_chunk(data, {**entry, "crc32": entry["crc32"] ^ 1})


def test_empty_input_produces_empty_output_and_overwrite_raises(
    documents, byte_encoder, tmp_path
):
    assert pack_documents(documents([]), byte_encoder).collect() == []
    assert (
        write_token_files(documents([]), byte_encoder, str(tmp_path))
        .documents()
        .collect()
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents([]), byte_encoder, str(tmp_path))
