"""Batch and streaming Parquet readers, and file system helpers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet file or a directory of Parquet files."""

    path: str

    def __str__(self) -> str:
        return self.path

    def read(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(self.path)

    def stream(
        self, spark: SparkSession, schema: StructType | str, files_per_batch: int = 1000
    ) -> DataFrame:
        """Stream rows from existing and newly arriving files, oldest file first."""
        # The file source requires a directory or a glob, so use a glob to support single files too.
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(f"{parent}{separator}{{{name}}}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI. The catalog would resolve a relative path against its own location."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern on the file system that the pattern refers to."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


class OutputFolder:
    """A directory that is about to be written. ``discard`` deletes it only if it did not already exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._file_system, self._location = _get_filesystem_and_path(spark, path)
        self._is_own = not self._file_system.exists(self._location)

    def discard(self) -> None:
        if self._is_own:
            self._file_system.delete(self._location, True)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
