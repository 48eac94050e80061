"""Tables in the Spark session catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tieout.errors import ComparisonError
from tieout.functions.names import quoted
from tieout.sources.files import ParquetTable, glob_paths, qualify_path


@dataclass(frozen=True)
class CatalogTable:
    """A table identified by schema and name. The schema may be qualified, as in ``catalog.schema``."""

    schema: str
    name: str

    @classmethod
    def parse(cls, qualified_name: str) -> CatalogTable:
        """Parse a ``schema.name`` identifier."""
        schema, _, name = qualified_name.rpartition(".")
        if not schema or not name:
            raise ComparisonError(f"Expected schema.table, got {qualified_name!r}")
        return cls(schema, name)

    def __str__(self) -> str:
        return f"{self.schema}.{self.name}"

    @property
    def identifier(self) -> str:
        return ".".join(quoted(part) for part in (*self.schema.split("."), self.name))

    def exists(self, spark: SparkSession) -> bool:
        return spark.catalog.tableExists(self.identifier)

    def attach(self, spark: SparkSession, parquet_table: ParquetTable) -> None:
        """Register existing Parquet files as an external table under this name."""
        spark.catalog.createTable(
            self.identifier,
            path=qualify_path(spark, parquet_table.path),
            source="parquet",
        )
        if glob_paths(spark, f"{parquet_table.path}/*=*"):
            spark.catalog.recoverPartitions(self.identifier)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.identifier)

    def save(self, df: DataFrame, *, replace: bool) -> DataFrame:
        """Save ``df`` as this table and return the stored rows. Fail if the table exists, unless ``replace`` is set."""
        df.write.mode("overwrite" if replace else "errorifexists").saveAsTable(
            self.identifier
        )
        return self.read(df.sparkSession)
