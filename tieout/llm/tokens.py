"""Cached text tokenization using a vocabulary file from the ``tokenizers`` library.

Most words in a corpus are repeats. If a tokenizer is known never to merge across certain boundaries,
texts are split at those boundaries and only pieces missing from the worker's cache are tokenized.
The token ids are identical to those of the unsplit text. Other tokenizers receive whole texts.
"""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tieout.llm.arrays import (
    ArrowColumn,
    sizes_to_offsets,
    pack_ragged,
    iter_chunk_slices,
    unpack_ragged,
)
from tieout.llm.words import is_ascii_letter

ID_TYPE = np.dtype("<u4")
MEMO_BYTES = 48 << 20

# Small enough for the results of each call to stay in the CPU cache.
_BYTES_PER_CALL = 1 << 10
_PLAIN_WORD = "^ [A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Normalizers and pre-tokenizers that split wherever ``_find_split_points`` does: byte-level BPE,
# and lowercased BPE with end-of-word markers.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_FOLDING = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_CUTTABLE = (
    (None, {**_BYTE_LEVEL, "use_regex": True}),
    (
        {"type": "Sequence", "normalizers": _FOLDING},
        {
            "type": "Sequence",
            "pretokenizers": [_WORD_SPLIT, {**_BYTE_LEVEL, "use_regex": False}],
        },
    ),
)


class Encoder:
    """Encodes each text as token ids followed by ``end_id``. Special token strings are treated as ordinary text."""

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self.end_id = end_id
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self._may_cut = (
            (config["normalizer"], config["pre_tokenizer"]) in _CUTTABLE
            and all(token["special"] for token in config["added_tokens"])
            and not config["model"].get("dropout")
        )
        self._known_pieces = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.binary())

    @classmethod
    def from_file(cls, name: str, end_id: int, folder: str | None = None) -> Encoder:
        """Load a vocabulary from ``folder``, defaulting to ``$TOKENIZER_DIR``. Executors do not need the file."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            ),
            end_id,
        )

    def encode(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize ``texts`` into a ragged array of ``(ids, offsets)``."""
        data, text_offsets = unpack_ragged(texts)
        is_split = (
            _find_split_points(data) if self._may_cut else np.zeros(len(data) + 1, bool)
        )
        is_split[text_offsets] = True
        split_points = np.flatnonzero(is_split)
        pieces = pc.dictionary_encode(pack_ragged(data, split_points))
        ids, piece_offsets = unpack_ragged(
            self._ids_of(pieces.dictionary).take(pieces.indices), ID_TYPE
        )
        offsets = piece_offsets[np.searchsorted(split_points, text_offsets)]
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def __getstate__(self) -> dict:
        # Exclude the tokenizer because pickling loses its special token handling.
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids_of(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed token ids of the distinct ``pieces``, caching them for later calls."""
        while self._known_pieces.nbytes + self._known_ids.nbytes > MEMO_BYTES:
            # Frequent pieces tend to be cached first, so evict the newer half.
            older_half = slice(len(self._known_pieces) // 2)
            self._known_pieces, self._known_ids = (
                self._known_pieces[older_half],
                self._known_ids[older_half],
            )
        piece_indices = pc.index_in(self._known_pieces, value_set=pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            piece_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = np.asarray(
            pc.match_substring_regex(pieces.take(misses).view(pa.string()), _PLAIN_WORD)
        )
        is_plain = is_plain & self._may_cut
        words = pieces.take(misses[is_plain])
        other_pieces = pieces.take(misses[~is_plain])
        cache_indices[np.append(misses[is_plain], misses[~is_plain])] = len(
            self._known_pieces
        ) + np.arange(len(misses))
        new_ids = [
            self._tokenize_words(words[chunk])
            for chunk in iter_chunk_slices(words, _BYTES_PER_CALL)
        ]
        new_ids += [
            self._tokenize(other_pieces[chunk])
            for chunk in iter_chunk_slices(other_pieces, _BYTES_PER_CALL)
        ]
        self._known_pieces, self._known_ids = (
            pa.concat_arrays([self._known_pieces, words, other_pieces]),
            pa.concat_arrays([self._known_ids, *new_ids]),
        )
        return self._known_ids.take(cache_indices)

    def _tokenize_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Tokenize pieces that are each a single pre-token as one concatenated string, which is twice as fast."""
        encoding = self._tokenizer.encode(
            unpack_ragged(words)[0].tobytes().decode(), add_special_tokens=False
        )
        return pack_ragged(
            np.array(encoding.ids, ID_TYPE),
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)),
        )

    def _tokenize(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        encodings = self._tokenizer.encode_batch_fast(
            pieces.view(pa.string()).to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        return pack_ragged(
            np.fromiter(chain.from_iterable(ids), ID_TYPE),
            sizes_to_offsets(np.fromiter(map(len, ids), np.int64)),
        )


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where a pre-token always starts and later text cannot affect earlier tokens."""
    is_visible_ascii = data - np.uint8(0x21) < 0x7F - 0x21
    # Non-ASCII whitespace starts with the UTF-8 lead byte C2, E1, E2 or E3.
    is_visible_start = is_visible_ascii | ((data > 0xC2) & (data - np.uint8(0xE1) > 2))
    is_punctuation = data - np.uint8(ord("!")) <= ord("/") - ord("!")
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (data[:-1] == ord(" ")) & is_visible_start[1:]
    is_split[1:-1] |= is_ascii_letter(data[:-1]) & is_punctuation[1:]
    is_split[2:-1] |= (
        is_visible_ascii[:-2] & (data[1:-1] == ord("\n")) & is_visible_start[2:]
    )
    return is_split
