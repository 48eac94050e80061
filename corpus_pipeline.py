"""Pipeline that converts the ``documents`` table into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input data directory. Every
stage except the last preserves the ``documents`` schema.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length

from tieout.llm.jaccard import drop_near_duplicates
from tieout.llm.mixing import apply_mix, plan_mix
from tieout.llm.pii.detector import default_detector
from tieout.llm.pii.redaction import redact_personal_data
from tieout.llm.queries import (
    SOURCE_WEIGHTS,
    read_table,
    fit_toxicity_model,
    build_training_pieces,
)
from tieout.llm.toxicity import drop_toxic
from tieout.session import build_session
from tieout.sources.workspace import Workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. Documents with no words are kept."""
    return drop_toxic(docs, fit_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group (lowest ID). Documents with no words are kept; null IDs are dropped."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept, and null text stays null."""
    redacted_df = redact_personal_data(docs, default_detector())
    return redacted_df.withColumn("n_chars", char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Each appears zero to three times, with its original ID."""
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS, share=1.0, max_epochs=3))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences. Null text yields only the EOS token; ``copy`` distinguishes repeats."""
    return build_training_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Run the stages in order, checkpointing each output to Parquet for the next stage to read.

    Pass the workspace of an interrupted run to resume after its last completed stage. By default, a new
    workspace is created in the cluster's shared directory. Empty input produces an empty result.
    """
    workspace = workspace or Workspace.fresh(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = (
            workspace.read(name)
            if workspace.has(name)
            else workspace.write(name, stage(spark, docs, sf_dir))
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "workspace", help="a shared folder for the stages; give it again to resume"
    )
    args = parser.parse_args()
    spark = build_session("corpus_pipeline")
    workspace = Workspace(spark, args.workspace)
    print(
        f"{run(spark, args.data_dir, workspace).count()} pieces are in {workspace.path(STAGES[-1][0])}"
    )


if __name__ == "__main__":
    main()
