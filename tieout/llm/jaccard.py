"""Exact Jaccard clustering of documents by word shingles, without enumerating all pairs in a cluster.

1. Global PartEnum signature counts prune most documents; the remaining candidates emit their rarest signatures.
2. Identical sets are deduplicated. The smallest document id with a signature is that signature's *leader*,
   and a document's smallest leader is its *home*. Documents that share a signature thus share a leader.
3. Documents are grouped by home and compared in size-bounded blocks, each including the home document.
   This connects a cluster of near-duplicates in one linear pass, regardless of its size.
4. Documents that share a leader but are not yet known to be connected are compared across blocks in tiles.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tieout.llm.arrays import run_offsets, segment_sums, unpack_ragged
from tieout.llm.shards import (
    PARCELS,
    FingerprintAggregator,
    shard_documents,
    get_shard_id,
)
from tieout.llm.signatures import PartEnum, RaggedSets
from tieout.llm.tasks import settled
from tieout.plans.graphs import connected_components
from tieout.plans.joins import lookup_join
from tieout.sources.scratch import counted

BLOCK_SHINGLES = 1 << 19

# Fixed per-document overhead, in shingles, when sizing a block; this also caps the documents per block.
_DOCUMENT_WEIGHT = 256
_SUSPECTS = "doc_id long, n_shingles long, digest binary, shingles binary, signatures array<long>"


def jaccard_components(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Find connected components of documents whose shingle sets have at least the given Jaccard similarity.

    Returns ``n_shingles`` and ``component_id``, the smallest id in the component, for each ``doc_id``.
    ASCII letters are lowercased, and shingles are compared by their 64-bit fingerprints. The threshold
    check uses integer arithmetic, so a pair exactly at the threshold matches.

    A text shorter than ``shingle_words`` yields one shingle. Null or empty text yields none and matches
    nothing. Rows that share an id form one document with the union of their shingles. Rows with a null
    id and all other columns are dropped; empty input returns an empty result.
    """
    if not 0.01 <= threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be between 0.01 and 1, and a shingle needs a word"
        )
    scheme = PartEnum(Fraction(threshold).limit_denominator(10_000))
    shingle_sets = settled(_compute_signatures(documents, scheme, shingle_words))
    candidates = shingle_sets.where("digest IS NOT NULL")
    canonical_ids = candidates.groupBy("digest").agg(F.min("doc_id").alias("original"))
    distinct = candidates.join(
        canonical_ids.select(col("original").alias("doc_id")), "doc_id", "left_semi"
    )

    block_members = settled(_link_within_blocks(_assign_leaders(distinct), scheme))
    labels = block_members.select(col("doc_id").alias("original"), "label")
    edges, edge_count = counted(_find_cross_block_edges(block_members, scheme), settled)
    if edge_count:
        merged = connected_components(edges).toDF("label", "merged")
        labels = lookup_join(labels, merged, ["label"]).selectExpr(
            "original", "coalesce(merged, label) AS label"
        )

    with_canonical_id = lookup_join(
        candidates.select("doc_id", "n_shingles", "digest"), canonical_ids, ["digest"]
    )
    clustered = lookup_join(with_canonical_id, labels, ["original"]).withColumn(
        "component_id", coalesce("label", "original")
    )
    singletons = shingle_sets.where("digest IS NULL").selectExpr(
        "doc_id", "n_shingles", "doc_id AS component_id"
    )
    return singletons.union(clustered.select(singletons.columns))


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest ``doc_id`` in each ``jaccard_components`` cluster."""
    canonical_ids = (
        jaccard_components(documents, threshold, shingle_words)
        .where("doc_id = component_id")
        .select("doc_id")
    )
    canonical_rows = documents.select("doc_id", struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    ranked = canonical_rows.withColumn(
        "number", row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    )
    return ranked.where("number = 1").select("row.*")


def _compute_signatures(
    documents: DataFrame, scheme: PartEnum, shingle_words: int
) -> DataFrame:
    """Return each document's shingle count, plus the digest, shingles and signatures of duplicate candidates."""
    shards = shard_documents(documents)
    aggregator = FingerprintAggregator(
        shards.count, figure_type=np.uint16, ceiling=0xFFFF, rough=True
    )

    def build_shingle_sets(rows: pa.Table) -> RaggedSets:
        return RaggedSets.of_shingles(
            rows["text"], run_offsets(rows["doc_id"].to_numpy()), shingle_words
        )

    def request_signature_counts(rows: pa.Table) -> pa.Table:
        return aggregator.ask(
            get_shard_id(rows), scheme.sign(build_shingle_sets(rows)).filled
        )

    def identify_candidates(rows: pa.Table, replies: pa.Table) -> pa.Table:
        sets = build_shingle_sets(rows)
        signatures = scheme.sign(sets)
        candidates = signatures.rarest_shared(
            aggregator.totals(replies, signatures.filled)
        )

        def build_candidate_column(get_value, dtype: pa.DataType) -> pa.Array:
            return pa.array(
                [
                    get_value(i) if i in candidates else None
                    for i in range(len(sets.sizes))
                ],
                dtype,
            )

        return pa.table(
            {
                "doc_id": np.unique(rows["doc_id"].to_numpy()),
                "n_shingles": sets.sizes,
                "digest": build_candidate_column(
                    lambda i: hashlib.sha256(sets[i]).digest()[:16], pa.binary()
                ),
                "shingles": build_candidate_column(
                    lambda i: sets[i].tobytes(), pa.binary()
                ),
                "signatures": build_candidate_column(
                    lambda i: candidates[i].view(np.int64), pa.list_(pa.int64())
                ),
            }
        )

    return shards.apply_with(
        aggregator.replies(shards.apply(request_signature_counts, PARCELS)),
        identify_candidates,
        _SUSPECTS,
    )


def _assign_leaders(distinct: DataFrame) -> DataFrame:
    """Return the sets that share a signature with another set, adding ``leaders`` and ``home`` columns."""
    postings = distinct.select("doc_id", explode("signatures").alias("signature"))
    leaders = postings.groupBy("signature").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    shared_postings = lookup_join(
        postings, leaders.where("leader < last").drop("last"), ["signature"], "inner"
    )
    leaders_by_doc = (
        shared_postings.drop("signature")
        .distinct()
        .groupBy("doc_id")
        .agg(collect_list("leader").alias("leaders"))
    )
    members = distinct.select("doc_id", "shingles").join(leaders_by_doc, "doc_id")
    return settled(members.withColumn("home", array_min("leaders")))


def _link_within_blocks(members: DataFrame, scheme: PartEnum) -> DataFrame:
    """Hash each set into a ``block`` of its home and ``label`` it with the smallest id connected to it there."""
    block_counts = members.groupBy("home").agg(
        ceil(_total_weight() / BLOCK_SHINGLES).alias("blocks")
    )
    block_members = lookup_join(members, block_counts, ["home"])
    block_members = block_members.withColumn(
        "block", pmod(xxhash64("doc_id"), "blocks")
    )
    home_replicas = members.selectExpr("doc_id", "shingles", "doc_id AS home").join(
        block_counts, "home"
    )
    home_replicas = home_replicas.withColumn(
        "block", expr("explode(sequence(0, blocks - 1))")
    )

    def link_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        labels = _merge_similar_labels(
            rows, rows["doc_id"].to_numpy(), len(rows), scheme
        )
        return rows.append_column("label", pa.array(labels)).filter(
            rows["leaders"].is_valid()
        )

    blocks = block_members.unionByName(home_replicas, allowMissingColumns=True)
    schema = blocks.withColumn("label", col("doc_id")).schema
    return blocks.groupBy("home", "block").applyInArrow(link_block, schema)


def _find_cross_block_edges(block_members: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return edges between the labels of similar documents in different blocks.

    Documents with the same home split into two groups (``family``): those connected to it (``joined``)
    and the rest. When two groups share a leader, the smaller by weight probes the larger (``host``);
    an unconnected group spanning several blocks also probes itself. A group's probe rows are hashed
    into buckets (``bundle``), and each pair of a bucket and a target block is compared as one tile.
    """
    members = block_members.withColumn(
        "family", expr("struct(home, label = home AS joined, blocks)")
    )
    weights = members.groupBy("family").agg(_total_weight().alias("weight"))
    group_leaders = lookup_join(
        members.select("family", explode("leaders").alias("leader")).distinct(),
        weights,
        ["family"],
    )
    group_pairs = settled(
        group_leaders.join(
            group_leaders.toDF("host", "leader", "host_weight"), "leader"
        )
        .where("weight < host_weight OR weight = host_weight AND family <= host")
        .where(
            "family.home <> host.home OR host.blocks > 1 AND NOT (family.joined AND host.joined)"
        )
        .select("family", "weight", "host")
        .distinct()
    )
    bucket_counts = group_pairs.groupBy("host").agg(
        ceil(F.sum("weight") / BLOCK_SHINGLES).alias("bundles")
    )
    probe_rows = (
        members.join(lookup_join(group_pairs, bucket_counts, ["host"]), "family")
        .withColumn("host_block", expr("explode(sequence(0, host.blocks - 1))"))
        .where(
            "family.home <> host.home OR block < host_block OR block > host_block AND family <> host"
        )
        .withColumn("bundle", expr("pmod(xxhash64(doc_id, 1), bundles)"))
        .selectExpr("host", "host_block", "bundle", "0 AS side", "label", "shingles")
    )
    target_rows = members.join(
        bucket_counts.withColumnRenamed("host", "family"), "family"
    ).selectExpr(
        "family", "block", "explode(sequence(0, bundles - 1))", "1", "label", "shingles"
    )

    def link_tile(rows: pa.Table) -> pa.Table:
        rows = rows.select(["side", "label", "shingles"]).sort_by("side")
        labels = rows["label"].to_numpy()
        probe_count = int(np.sum(rows["side"].to_numpy() == 0))
        merged = (
            _merge_similar_labels(rows, labels, probe_count, scheme)
            if 0 < probe_count < len(rows)
            else labels
        )
        return pa.table({"label": labels, "merged": merged}).filter(labels != merged)

    tiles = probe_rows.union(target_rows).groupBy("host", "host_block", "bundle")
    return tiles.applyInArrow(link_tile, "label long, merged long")


def _total_weight() -> Column:
    return F.sum(octet_length("shingles") / 8 + _DOCUMENT_WEIGHT)


def _merge_similar_labels(
    rows: pa.Table, labels: np.ndarray, probe_count: int, scheme: PartEnum
) -> np.ndarray:
    """Merge the labels of similar sets, keeping the smallest label.

    The first ``probe_count`` rows are compared with the remaining rows or, if there are none, with
    each other. Pairs that already share a label are skipped.
    """
    sets = RaggedSets(*unpack_ragged(rows["shingles"], np.uint64))
    _, shingle_ids, doc_freqs = np.unique(
        sets.elements, return_inverse=True, return_counts=True
    )
    # A shingle that occurs in only one set cannot contribute to an intersection.
    shared = RaggedSets(shingle_ids.astype(np.int32), sets.bounds).only(
        doc_freqs[shingle_ids] > 1
    )
    sizes = sets.sizes
    shared_sizes = shared.sizes
    labels = labels.copy()
    in_probe = np.zeros(len(doc_freqs), bool)
    for probe in range(probe_count):
        start = probe_count if probe_count < len(labels) else probe + 1
        max_overlaps = np.minimum(shared_sizes[probe], shared_sizes[start:])
        is_candidate = (labels[start:] != labels[probe]) & scheme.are_similar(
            max_overlaps, sizes[probe] + sizes[start:]
        )
        if not is_candidate.any():
            continue
        candidates = start + np.flatnonzero(is_candidate)
        candidate_sets = shared.take(candidates)
        in_probe[shared[probe]] = True
        overlaps = segment_sums(
            in_probe[candidate_sets.elements], candidate_sets.bounds
        )
        in_probe[shared[probe]] = False
        linked = np.append(
            labels[
                candidates[
                    scheme.are_similar(overlaps, sizes[probe] + sizes[candidates])
                ]
            ],
            labels[probe],
        )
        labels[np.isin(labels, linked)] = linked.min()
    return labels
