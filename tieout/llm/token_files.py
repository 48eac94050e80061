"""A compressed, random-access file format for the token ids of a corpus.

Token ids are ordered by ``doc_id`` and stored in *segments* of whole documents. Each segment is
split into *chunks* with a fixed number of ids. Each chunk is transposed into byte planes or bit
planes, and each plane is compressed separately with zstandard. For small ids, the high-order planes
are nearly constant and compress to almost nothing.

The output folder contains two Parquet tables, so it works on any storage that Spark can write to:

``segments``  one row per segment: its documents, its compressed planes, and a chunk index with
              the byte offset, plane sizes and checksum of each chunk
``index``     one row per segment: its document id range and its offset in the global token stream
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from tieout.llm.arrays import sizes_to_offsets, pack_ragged, iter_chunk_slices
from tieout.llm.tasks import CachedBroadcast, select_documents_with_id
from tieout.llm.tokens import ID_TYPE, Encoder
from tieout.plans.joins import broadcast_if_small
from tieout.plans.ordered import prepare_ordered_rows

SEGMENT_TEXT_BYTES = 4 << 20

_CHUNK = pa.struct(
    {
        "first": pa.int64(),
        "n_ids": pa.int64(),
        "position": pa.int64(),
        "plane_sizes": pa.list_(pa.int64()),
        "crc32": pa.int64(),
    }
)
_SEGMENT = pa.schema(
    {
        "segment": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_sizes": pa.list_(pa.int64()),
        "chunks": pa.list_(_CHUNK),
        "planes": pa.binary(),
    }
)
# Rows are large and already compressed; small row groups let readers skip directly to a segment.
_PARQUET_OPTIONS = {
    "compression": "uncompressed",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a folder written by ``write_token_files``."""

    spark: SparkSession
    folder: str

    def index(self) -> DataFrame:
        """Read one row per ``segment``: ``first_doc_id``, ``last_doc_id``, ``n_ids`` and the stream offset ``start``."""
        return self.spark.read.parquet(f"{self.folder}/index")

    def segments(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(_SEGMENT)).parquet(
            f"{self.folder}/segments"
        )

    def documents(self) -> DataFrame:
        """Read one row per document: ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""
        offsets_df = broadcast_if_small(self.index().select("segment", "start"))
        segments_df = self.segments().join(offsets_df, "segment")
        return segments_df.mapInArrow(
            _read_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the stream range ``[start, stop)``, which must fit in memory. Only overlapping chunks are decompressed."""
        overlapping_df = self.index().where(
            (col("start") < stop) & (col("start") + col("n_ids") > start)
        )
        offsets = dict(overlapping_df.select("segment", "start").collect())
        id_slices = [np.empty(0, ID_TYPE)]
        for segment in (
            self.segments()
            .where(col("segment").isin(*offsets))
            .toArrow()
            .sort_by("segment")
            .to_pylist()
        ):
            for chunk in segment["chunks"]:
                chunk_start = offsets[segment["segment"]] + chunk["first"]
                if chunk_start < stop and chunk_start + chunk["n_ids"] > start:
                    id_slices.append(
                        decode_chunk(segment["planes"], chunk)[
                            max(start - chunk_start, 0) : stop - chunk_start
                        ]
                    )
        return np.concatenate(id_slices)


def write_token_files(
    documents: DataFrame,
    encoder: Encoder,
    folder: str,
    chunk_ids: int = 1 << 16,
    bit_planes: bool = False,
) -> TokenFiles:
    """Tokenize the documents and write the token ids to ``folder``, which must not already contain token files.

    The index is written last, so a missing index indicates an incomplete write. Null or empty text produces
    only the end token, and long texts can span multiple chunks. Rows with the same id are all written, ordered
    by text. Rows with a null id and all other columns are dropped; empty input produces empty tables.
    """
    if chunk_ids < 1:
        raise ValueError("A chunk must hold at least one id")
    files = TokenFiles(documents.sparkSession, folder.rstrip("/"))
    broadcast_encoder = CachedBroadcast(documents.sparkSession, encoder)

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_batches = (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"], SEGMENT_TEXT_BYTES)
        )
        for segment_id, segment_batch in enumerate(
            segment_batches, start=TaskContext.get().partitionId() << 32
        ):
            doc_ids = segment_batch["doc_id"].to_numpy()
            ids, offsets = broadcast_encoder.value.encode(segment_batch["text"])
            planes, chunks = encode_chunks(ids, chunk_ids, bit_planes)
            values = (
                segment_id,
                doc_ids[0],
                doc_ids[-1],
                len(ids),
                doc_ids,
                np.diff(offsets),
                chunks,
                planes,
            )
            yield pa.record_batch([[value] for value in values], schema=_SEGMENT)

    sorted_df = (
        select_documents_with_id(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    segments_df = sorted_df.mapInArrow(encode_segments, from_arrow_schema(_SEGMENT))
    segments_df.write.options(**_PARQUET_OPTIONS).parquet(f"{files.folder}/segments")

    metadata_df = files.segments().select(
        "segment", "first_doc_id", "last_doc_id", "n_ids"
    )
    offsets_df = (
        prepare_ordered_rows(metadata_df, [], ["segment"]).with_sums("n_ids").rows
    )
    offsets_df.select(
        *metadata_df.columns, col("n_ids_before").alias("start")
    ).write.parquet(f"{files.folder}/index")
    return files


def encode_chunks(
    ids: np.ndarray, chunk_ids: int, bit_planes: bool
) -> tuple[bytes, list[dict]]:
    """Split ``ids`` into chunks and return the concatenated compressed planes and the chunk index."""
    compressor = zstandard.ZstdCompressor(level=1)
    data, index = bytearray(), []
    for chunk_start in range(0, len(ids), chunk_ids):
        chunk = ids[chunk_start : chunk_start + chunk_ids]
        planes = chunk.view(np.uint8).reshape(-1, ID_TYPE.itemsize).T
        if bit_planes:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        frames = [compressor.compress(plane.tobytes()) for plane in planes]
        entry = {
            "first": chunk_start,
            "n_ids": len(chunk),
            "position": len(data),
            "crc32": zlib.crc32(chunk),
        }
        index.append({**entry, "plane_sizes": [len(frame) for frame in frames]})
        data += b"".join(frames)
    return bytes(data), index


def decode_chunk(data: bytes, entry: dict) -> np.ndarray:
    """Decompress the token ids for one chunk index entry and verify their checksum."""
    frame_offsets = accumulate(entry["plane_sizes"], initial=entry["position"])
    frames = [
        zstandard.decompress(data[start:stop])
        for start, stop in pairwise(frame_offsets)
    ]
    planes = [np.frombuffer(frame, np.uint8) for frame in frames]
    if len(planes) > ID_TYPE.itemsize:
        planes = np.packbits(
            np.unpackbits(planes, axis=1, count=entry["n_ids"]),
            axis=0,
            bitorder="little",
        )
    ids = np.column_stack(list(planes)).view(ID_TYPE).ravel()
    if zlib.crc32(ids) != entry["crc32"]:
        raise ValueError(
            f"The chunk at byte {entry['position']} of a segment is damaged"
        )
    return ids


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            (segment,) = batch.slice(row_index, 1).to_pylist()
            ids = np.concatenate(
                [decode_chunk(segment["planes"], chunk) for chunk in segment["chunks"]]
            )
            offsets = sizes_to_offsets(np.array(segment["doc_sizes"]))
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"],
                    "start": segment["start"] + offsets[:-1],
                    "n_tokens": segment["doc_sizes"],
                    "ids": pack_ragged(ids, offsets),
                }
            )
