"""Queries that run each operator with its production settings on a full table in a corpus directory.

The directory contains the Parquet tables ``documents``, ``labels`` and ``embeddings``. When an operator
returns texts, spans or ids, its query reports their digests so that two runs are cheap to compare.
Each ``<QUERY>_SQL`` constant is a DuckDB reference implementation that the tests compare the query against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
    xxhash64,
)

from tieout.llm.context_mixing import score_texts, train_context_mixer
from tieout.llm.embedding_dedup import near_duplicate_vectors
from tieout.llm.jaccard import jaccard_components
from tieout.llm.mixing import plan_mix
from tieout.llm.neighbours import nearest_neighbours
from tieout.llm.packing import pack_documents
from tieout.llm.pii.candidates import PII_KINDS
from tieout.llm.pii.detector import default_detector
from tieout.llm.pii.redaction import find_personal_data
from tieout.llm.substrings import remove_duplicate_substrings
from tieout.llm.token_files import write_token_files
from tieout.llm.tokens import Encoder
from tieout.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tieout.llm.unigrams import unigram_scores
from tieout.plans.joins import lookup_join
from tieout.sources.files import ParquetTable
from tieout.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's well-formed PII spans, plus all spans that would be redacted."""
    findings = find_personal_data(
        read_table(spark, data_dir, "documents"), default_detector()
    )
    well_formed_spans = F.filter("spans", lambda span: span.certain)

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(well_formed_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = sha2(serialize_spans(well_formed_spans), 256).alias("base_sha256")
    return findings.select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        digest,
        serialize_spans(col("spans")).alias("spans"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH documents_in_words AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM documents_in_words
), windows AS (
    SELECT doc_id, place, list(word) OVER ahead AS content FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, len(content) = 13 AND min(doc_id) OVER (PARTITION BY content) < doc_id AS seen_before FROM windows
), kept AS (
    SELECT doc_id, place, content[1] AS word FROM judged
    QUALIFY NOT bool_or(seen_before) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING)
), remains AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM documents_in_words LEFT JOIN remains USING (doc_id)
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams that occur in an earlier document, and return word counts and a digest of the rest."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window=13, single_spaces=True
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, with the labels of one fold in five held out of training."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_toxicity(documents, fit_toxicity_model(documents, data_dir), "score")
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        _is_in_fold(0, of=5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under context-mixing and unigram models fit on six of seven folds."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_in_fold(2, of=7)
    )
    # Join the two scores without carrying the text. The fingerprint distinguishes rows that share an id.
    documents = documents.withColumn("fingerprint", xxhash64("text"))
    join_keys = ["doc_id", "fingerprint"]
    unigram_scored = unigram_scores(
        documents, ~col("held_out"), keep=["held_out", "fingerprint"]
    )
    mixer_scored = score_texts(
        documents, train_context_mixer(documents.where("NOT held_out"))
    )
    joined = lookup_join(
        unigram_scored,
        mixer_scored.select(*join_keys, "score", "bits_per_byte")
        .dropDuplicates(join_keys)
        .hint("merge"),
        join_keys,
    )
    count_columns = "n_tokens", "n_known", "train_tokens"
    return joined.select(
        "doc_id", "held_out", *count_columns, "base_score", "score", "bits_per_byte"
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered)
), shingles AS (
    SELECT DISTINCT doc_id, list(word) OVER ahead AS shingle FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY len(shingle) = 5 OR place = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at a five-word-shingle Jaccard similarity of 0.8 or more."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), threshold=0.8, shingle_words=5
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's matches at a cosine threshold of 0.95, its group, and whether it is first in the group."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk within packed sequences of 2,048 tokens."""
    return build_training_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to the shared scratch directory, then read them back and summarise them."""
    encoder = Encoder.from_file("byte_bpe_50k.json", end_id=2)
    token_files = write_token_files(
        read_table(spark, data_dir, "documents"),
        encoder,
        new_scratch_path(spark, "tokens"),
    )
    return token_files.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with source weights cycling 1, 2, 3 and at most three epochs."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"),
        SOURCE_WEIGHTS,
        share=1.0,
        max_epochs=3,
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return ParquetTable(f"{str(data_dir).rstrip('/')}/{name}.parquet").read(spark)


def fit_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table in ``data_dir``, excluding the held-out fold."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return train_toxicity_model(documents, labels.where(~_is_in_fold(0, of=5)))


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Encode and pack documents with the word BPE vocabulary, adding a checksum of each chunk's token ids."""
    chunks = pack_documents(
        documents, Encoder.from_file("word_bpe_49k.json", end_id=1), capacity=2048
    )
    packing_columns = "doc_tokens", "sequence_id", "offset", "copy", "cost"
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        *packing_columns,
        "ids",
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
