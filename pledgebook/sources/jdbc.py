"""Read source tables over JDBC in parallel, partitioned by ID range."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pledgebook.sources.inputs import RawTable


def read_source_table(
    spark: SparkSession,
    jdbc_options: Mapping[str, str],
    table: RawTable,
    num_partitions: int,
) -> DataFrame:
    """Read a source table with its actual schema, so that the schema can be validated.

    Args:
        jdbc_options: Spark JDBC options; ``url`` is required. The account needs only read access.
        num_partitions: Maximum number of concurrent queries against the source system.
    """

    def read_jdbc(**options: str) -> DataFrame:
        return spark.read.format("jdbc").options(**jdbc_options, **options).load()

    id_column = table.id_column.upper()
    bounds_query = f"SELECT MIN({id_column}) AS LOW_ID, MAX({id_column}) AS HIGH_ID FROM {table.source_name}"
    min_id, max_id = read_jdbc(query=bounds_query).first()
    return read_jdbc(**build_partition_options(table, min_id, max_id, num_partitions))


def build_partition_options(
    table: RawTable, min_id: int | None, max_id: int | None, num_partitions: int
) -> dict[str, str]:
    """Build JDBC options that partition a read by ID.

    An empty table has no bounds and is read as a single partition.
    """
    options = {"dbtable": table.source_name}
    if min_id is not None and max_id is not None:
        options.update(
            partitionColumn=table.id_column.upper(),
            lowerBound=str(min_id),
            upperBound=str(max_id + 1),
            numPartitions=str(num_partitions),
        )
    return options
