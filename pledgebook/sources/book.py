"""Access to the loan book's tables for a single run."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgebook.config import Settings
from pledgebook.errors import MissingInputError
from pledgebook.sources.files import HadoopFileSystem, glob_literal
from pledgebook.sources.inputs import LANDING_LINES, OPTIONAL_TABLES
from pledgebook.sources.landing import FileLandingZone, LandingZone, TableLandingZone
from pledgebook.sources.scratch import scratch_path
from pledgebook.sources.table import Table, WriteMode
from pledgebook.sources.warehouse import Warehouse

# Spark would otherwise skip files that arrive a week late.
_ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}


class Book:
    """A read-only directory of ``<table>.parquet``, a warehouse overlay, and the run's settings.

    Jobs never write to the data directory. Rows appended to its tables go to the warehouse, and
    :meth:`read` returns the union of both. Each job therefore works on a zero-copy clone of the
    table and sees the commits of earlier jobs.
    """

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.settings = settings
        self.policy = settings.policy
        self.now = settings.run_time
        self.today = settings.business_date
        self.files = HadoopFileSystem(spark)
        if not self.files.exists(self.data_dir):
            raise MissingInputError(f"no data folder at {data_dir}")

    @cached_property
    def warehouse(self) -> Warehouse:
        root = self.settings.warehouse_dir or scratch_path(self.spark, "warehouse")
        return Warehouse(self.spark, str(root))

    @cached_property
    def landing(self) -> LandingZone:
        if self.settings.landing_dir:
            return FileLandingZone(self.spark, str(self.settings.landing_dir))
        return TableLandingZone(self.read(LANDING_LINES))

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema, including all warehouse commits."""
        in_warehouse = self.warehouse.has_table(table)
        if in_warehouse and table.mode is not WriteMode.APPEND:
            return self.warehouse.read(table)
        if self.is_given(table):
            parquet_df = self.spark.read.schema(table.schema).parquet(
                glob_literal(self._path(table))
            )
            input_df = parquet_df.to(table.schema)
            return (
                input_df.unionByName(self.warehouse.read(table))
                if in_warehouse
                else input_df
            )
        if in_warehouse or table in OPTIONAL_TABLES:
            return self.warehouse.read(table)
        raise MissingInputError(
            f"table {table.name} is neither in {self.data_dir} nor in the warehouse"
        )

    def has(self, *tables: Table) -> bool:
        return all(
            self.is_given(table) or self.warehouse.has_table(table) for table in tables
        )

    def is_given(self, table: Table) -> bool:
        """Return whether the table exists in the data directory."""
        return self.files.exists(self._path(table))

    def read_as_stored(self, table: Table) -> DataFrame:
        """Read a table with the physical schema of its files, for schema validation."""
        if self.is_given(table):
            return self.spark.read.parquet(glob_literal(self._path(table)))
        if self.warehouse.has_table(table):
            paths = map(glob_literal, self.warehouse.live_folders(table))
            return self.spark.read.parquet(*paths).drop("commit")
        return self.read(table)

    def stream(self, table: Table) -> DataFrame:
        """Stream an append-only table from both the data directory and the warehouse."""
        if table not in OPTIONAL_TABLES and not self.has(table):
            raise MissingInputError(
                f"table {table.name} is not in {self.data_dir} or the warehouse"
            )
        input_df = self._follow(table, self._path(table), self.stream_options)
        return input_df.union(
            self._follow(table, self.warehouse.folder(table), self.stream_options)
        )

    def stream_commits(self, table: Table) -> DataFrame:
        """Stream the rows that jobs append to a table, with their ``commit`` number.

        Each micro-batch reads all available commits.
        """
        stream_df = self._follow(
            table, self.warehouse.folder(table), _ALL_FILES_OPTIONS
        )
        commit_number = F.regexp_extract(
            "_metadata.file_path", r"/commit=(\d+)/[^/]*\z", 1
        )
        return stream_df.withColumn("commit", commit_number.cast("bigint"))

    @property
    def stream_options(self) -> dict[str, str]:
        """Options for this run's streaming file sources."""
        max_files = self.settings.files_per_batch
        return {
            **_ALL_FILES_OPTIONS,
            **({"maxFilesPerTrigger": str(max_files)} if max_files else {}),
        }

    def _follow(self, table: Table, path: str, options: dict[str, str]) -> DataFrame:
        """Stream the Parquet files at or under a path. Partition columns are read as null."""
        self.warehouse.newest_commit()
        # The glob matches either a file or a directory, and the path does not have to exist yet.
        parent, _, name = path.rpartition("/")
        reader = self.spark.readStream.schema(table.schema).options(**options)
        return reader.parquet(
            f"{glob_literal(parent)}/{{{name}}}", recursiveFileLookup=True
        )

    def _path(self, table: Table) -> str:
        return f"{self.data_dir}/{table.name}.parquet"
