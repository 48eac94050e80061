"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tieout.sources.files import OutputFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a local session without one gets a temporary folder."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tieout-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/tieout/{purpose}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` so that downstream steps can reuse the result without recomputing it."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a staging table and read them back, to materialize state between iterations.

    A checkpoint inherits the size estimate of its source plan, and repeated self-joins square that
    estimate until query planning stalls. Reading a written table resets the estimate to its actual size.
    """
    return IterationStager()(rows)


class IterationStager:
    """Stages each iteration's state like ``staged``, then deletes the previous iteration's staging table."""

    def __init__(self) -> None:
        self._latest: OutputFolder | None = None

    def __call__(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        staging_dir = OutputFolder(spark, new_scratch_path(spark, "stage"))
        rows.write.parquet(staging_dir.path)
        if self._latest:
            self._latest.discard()
        self._latest = staging_dir
        return spark.read.schema(rows.schema).parquet(staging_dir.path)


def store_with_metrics(
    rows: DataFrame, store: Callable[[DataFrame], DataFrame], **figures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Store ``rows`` and compute the named aggregates over them in the same pass."""
    observation = Observation()
    stored_df = store(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in figures.items())
        )
    )
    return stored_df, observation.get


def counted(
    rows: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, int]:
    """Store ``rows`` and count them in the same pass."""
    stored_df, metrics = store_with_metrics(rows, store, row_count=count("*"))
    return stored_df, metrics["row_count"]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
