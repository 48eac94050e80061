"""The working directory for a job's Parquet tables, models and streaming checkpoints."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tieout.errors import ComparisonError
from tieout.functions.names import quoted
from tieout.sources.files import ParquetTable, glob_paths
from tieout.sources.scratch import counted, new_scratch_path

_TABLE_NAME_PATTERN = re.compile(r"[\w=-]+(/[\w=-]+)*")
_SUCCESS_MARKER = "_SUCCESS"
# Some clusters disable the _SUCCESS marker, but restarts depend on it.
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class Workspace:
    """Tables under ``root``, which must be on storage that all executors share.

    A table is complete only once Spark has committed it, so a job restarted with the same
    workspace can distinguish completed steps from interrupted ones. A table may consist of parts,
    named ``table/part``, that are written one at a time. Nothing is ever written to ``root`` itself.
    """

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, job_name: str) -> Workspace:
        """Create an empty workspace in the cluster's shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, job_name))

    def path(self, table: str) -> str:
        if not _TABLE_NAME_PATTERN.fullmatch(table):
            raise ComparisonError(f"{table!r} is not a valid table name")
        return f"{self.root.rstrip('/')}/{table}"

    def has(self, table: str) -> bool:
        """Return whether the table has been committed."""
        return bool(glob_paths(self.spark, f"{self.path(table)}/{_SUCCESS_MARKER}"))

    def parts(self, table: str) -> list[str]:
        """List the names of the table's committed parts."""
        markers = glob_paths(self.spark, f"{self.path(table)}/*/{_SUCCESS_MARKER}")
        return sorted(marker.split("/")[-2] for marker in markers)

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        return ParquetTable(self.path(table)).read(self.spark, schema)

    def read_parts(
        self, table: str, parts: Sequence[str], schema: StructType | str
    ) -> DataFrame:
        """Read the given parts of a table. ``parts`` may be empty."""
        return self.spark.read.schema(schema).parquet(
            *(self.path(f"{table}/{part}") for part in parts)
        )

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame that reads the written data."""
        df.write.mode("overwrite").option(_SUCCESS_MARKER_OPTION, True).parquet(
            self.path(table)
        )
        return self.read(table, df.schema)

    def write_counted(self, table: str, df: DataFrame) -> tuple[DataFrame, int]:
        """Write the table as ``write`` does, counting its rows in the same pass."""
        return counted(df, partial(self.write, table))

    def write_once(self, table: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Return the table, building it first unless a previous attempt committed it."""
        return self.read(table) if self.has(table) else self.write(table, build_df())

    def write_partitioned(
        self, table: str, df: DataFrame, partition_column: str
    ) -> None:
        """Overwrite the table with ``df``, partitioned into ``column=value`` directories."""
        # Rebalancing writes a small partition as one file while still splitting a large one.
        writer = df.hint("rebalance", quoted(partition_column)).write.partitionBy(
            partition_column
        )
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.option(_SUCCESS_MARKER_OPTION, True).parquet(self.path(table))
