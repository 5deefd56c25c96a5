"""Table metadata and write modes. Schemas are always declared, never inferred."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum, auto
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class WriteMode(Enum):
    """How a write affects a table's existing rows."""

    APPEND = auto()
    REPLACE = auto()
    REPLACE_PARTITION = auto()
    UPSERT = auto()


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    Attributes:
        ddl: Column definitions in ``CREATE TABLE`` syntax.
        key: Key columns used to match rows in an upsert.
        partition_by: Column used to partition the files into directories.
        partition_rule: SQL expression that derives the partition value when the partition column
            is not in the schema. An upsert rewrites only the affected partitions.
        cluster_by: Columns used to cluster rows within a partition. The last should be unique, so
            that a skewed key can be split across several files.
    """

    name: str
    ddl: str
    mode: WriteMode = WriteMode.APPEND
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    partition_rule: str | None = None
    cluster_by: tuple[str, ...] = ()
    file_format: str = "parquet"

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @cached_property
    def types(self) -> dict[str, str]:
        """Mapping of column names to SQL types, in schema order."""
        return {field.name: field.dataType.simpleString() for field in self.schema}

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *[
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.types.items()
            ]
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that the optimizer can prune from any plan."""
        return spark.sql(
            f"SELECT inline(CAST(array() AS array<struct<{self.ddl}>>)) LIMIT 0"
        )
