"""Tests for the built-in corpus queries and the corpus pipeline, using the sample tables."""

import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, reference_token_ids
from tests.support import assert_same_rows, get_reference_sql, stopped_at
from tieout.llm import queries
from tieout.llm.pii.candidates import find_well_formed_spans

EXPECTED_SCHEMAS = {
    queries.personal_data_spans: "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
    "base_sha256 string, spans string",
    queries.embedding_near_duplicates: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    queries.language_model_scores: "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
    "train_tokens bigint, base_score double, score double",
    queries.embedding_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
    queries.packed_sequences: "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint",
    queries.token_file_round_trip: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
}


def run_sql(statement, documents):
    connection = duckdb.connect()
    connection.register("documents", documents)
    return connection.execute(statement).fetchall()


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.near_duplicate_groups]
)
def test_query_matches_reference_sql(spark, small_tables, query):
    expected = run_sql(
        get_reference_sql(query), pq.read_table(f"{small_tables}/documents.parquet")
    )
    assert_same_rows(query(spark, small_tables), expected)


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_query_returns_expected_schema_without_nulls(spark, tiny_tables, query):
    result_df = query(spark, tiny_tables)
    assert ", ".join(f"{name} {dtype}" for name, dtype in result_df.dtypes).startswith(
        EXPECTED_SCHEMAS[query]
    )
    rows = result_df.collect()
    assert rows and all(None not in row for row in rows)


def test_toxicity_model_is_accurate_without_held_out_label_leakage(
    spark, large_tables, tmp_path
):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{large_tables}/labels.parquet").to_pylist()
    }
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    corrupted_labels = [
        toxic ^ (doc_id in held_out_ids) for doc_id, toxic in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": corrupted_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{large_tables}/documents.parquet")
    scores = queries.toxicity_scores(spark, str(tmp_path)).where("held_out").collect()
    confusion = Counter(
        (labels[row.doc_id], row.predicted) for row in scores if row.doc_id in labels
    )
    assert confusion.total() == len(held_out_ids)
    assert (
        confusion[1, 0] < 0.2 * confusion[1, 1]
        and confusion[0, 1] < 0.01 * confusion[0, 0]
    )


def test_resumed_pipeline_chains_stage_outputs(spark, small_tables, workspace):
    with stopped_at("personal_data"):
        corpus_pipeline.run(spark, small_tables, workspace)
    pieces = corpus_pipeline.run(spark, small_tables, workspace).drop("ids").collect()
    docs_df = queries.read_table(spark, small_tables, "documents")
    stage_dfs = [workspace.read(name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)
    non_toxic, deduplicated, redacted, mixed = (
        stage_df.collect() for stage_df in stage_dfs
    )

    labels = queries.read_table(spark, small_tables, "labels").collect()
    retained_counts = Counter(
        label.toxic
        for label in labels
        if label.doc_id in {row.doc_id for row in non_toxic}
    )
    label_counts = Counter(label.toxic for label in labels)
    assert (
        retained_counts[0] > 0.99 * label_counts[0]
        and retained_counts[1] < 0.3 * label_counts[1]
    )
    groups = run_sql(queries.NEAR_DUPLICATE_GROUPS_SQL, stage_dfs[0].toArrow())
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {component_id for _, _, component_id in groups}
    )
    assert len(redacted) == len(deduplicated) and any(
        find_well_formed_spans(row.text) for row in deduplicated
    )
    assert all(
        row.n_chars == len(row.text) and not find_well_formed_spans(row.text)
        for row in redacted
    )
    assert set(mixed) < set(redacted) and 1 < max(Counter(mixed).values()) <= 3

    actual_token_counts = Counter()
    expected_token_counts = Counter()
    for piece in pieces:
        actual_token_counts[piece.doc_id] += piece.length
    for row in mixed:
        expected_token_counts[row.doc_id] += len(
            reference_token_ids("word_bpe_49k.json", row.text, 1)
        )
    assert actual_token_counts == expected_token_counts


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS * 2, []])
def test_pipeline_handles_edge_cases_and_empty_input(
    spark, documents, frame, tmp_path, texts
):
    docs_df = documents((i // 2 or None, text) for i, text in enumerate(texts))
    docs_df = docs_df.selectExpr(
        "*", "string(NULL) AS source", "bigint(NULL) AS n_chars"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    frame("doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert bool(corpus_pipeline.run(spark, str(tmp_path)).count()) == bool(texts)
