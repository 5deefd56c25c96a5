"""Parquet and JSON tables with atomic multi-table commits.

A job submits all of its writes together. The data is staged, and a single rename turns the staging
directory into the next commit marker. The files are then moved into plain partitioned tables::

    <root>/_commits/7
    <root>/journal/event_date=2025-06-20/commit=7/part-....parquet
    <root>/outbox/commit=7/part-....parquet

A run that fails before creating its marker changes no tables. If it fails afterwards, the next job
to open the warehouse completes the moves. A table directory therefore contains only committed rows
and can be used as a file stream source. Files are never rewritten or deleted, so a DataFrame always
reads the snapshot it was created from. Requires atomic directory renames, as on HDFS.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from datetime import date
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgebook.errors import ConcurrentWriteError, ConfigError
from pledgebook.sources.files import HadoopFileSystem, glob_literal
from pledgebook.sources.table import Table, WriteMode

Item = TypeVar("Item")
Result = TypeVar("Result")

# A partition that gets more rows than this from one commit may be written by several tasks.
ONE_FILE_ROWS = 200_000

# Number of recent commits to probe for the latest version before listing the directory.
_RECENT_COMMITS = 4
_LABELS = "labels"
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
}


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


class Warehouse:
    """A single job's view of the tables under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = HadoopFileSystem(spark)
        self._newest = 0
        self._read_at: dict[str, int] = {}

    def commit(
        self,
        writes: Mapping[Table, DataFrame],
        label: str = "",
        partition: date | None = None,
    ) -> int:
        """Write multiple tables atomically and return the commit ID.

        Uses optimistic concurrency control: the commit fails if another job has written one of
        these tables since this job read it, so checks against them still hold at commit time.

        Args:
            label: Idempotency key for work that must be committed only once; see :meth:`has_label`.
            partition: The partition to overwrite in ``REPLACE_PARTITION`` tables.
        """
        if partition is None and any(
            t.mode is WriteMode.REPLACE_PARTITION for t in writes
        ):
            raise ConfigError("name the partition to replace")
        staging_name = f"_{uuid.uuid4().hex}"
        staging_dir = f"{self.root}/_staged/{staging_name}"

        def stage_table(table: Table) -> None:
            self._write(table, writes[table], f"{staging_dir}/{table.name}", partition)

        run_concurrently(self.spark, stage_table, writes)
        self._files.make_folder(f"{staging_dir}/{_LABELS}/{label}")
        commit_id = self.newest_commit() + 1
        self._refuse_if_overtaken(writes, label, commit_id)
        try:
            self._files.rename(staging_dir, self._marker(commit_id))
        except OSError:
            if not (
                self._files.exists(staging_dir)
                and self._files.exists(self._marker(commit_id))
            ):
                raise
        # When two renames race for one target, the second fails or is nested inside the first.
        if self._files.exists(staging_dir) or self._files.exists(
            f"{self._marker(commit_id)}/{staging_name}"
        ):
            raise ConcurrentWriteError(
                f"another job made commit {commit_id} at the same moment"
            )
        self.newest_commit()
        return commit_id

    def newest_commit(self) -> int:
        """Finalize the latest commit and return its ID, without listing the commit markers."""
        latest_id, step = self._newest, 1
        while step:
            if self._files.exists(self._marker(latest_id + step)):
                latest_id, step = latest_id + step, 2 * step
            else:
                step //= 2
        if latest_id > self._newest:
            self._move_into_tables(latest_id)
            self._newest = latest_id
        return latest_id

    def has_label(self, label: str) -> bool:
        self.newest_commit()
        return self._files.exists(f"{self.root}/{_LABELS}/{label}")

    def has_table(self, table: Table) -> bool:
        self._note_read(table)
        return self._files.exists(self.folder(table))

    def folder(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def read(
        self, table: Table, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read the current snapshot of a table or selected partitions; empty if never written."""
        return self._load(table, self.live_folders(table, partitions))

    def read_near(self, table: Table, df: DataFrame) -> DataFrame:
        """Read only the partitions that ``df`` maps to under the table's ``partition_rule``."""
        if not self.has_table(table):
            return table.empty(self.spark)
        partition_values = df.selectExpr(table.partition_rule).distinct()
        return self.read(table, [row[0] for row in partition_values.collect()])

    def read_commit(self, table: Table, commit_id: int) -> DataFrame:
        """Read the rows written to a table by a single commit."""
        return self._written_by(table, [commit_id])

    def read_after(self, table: Table, commit_id: int) -> DataFrame:
        """Read the rows written to a table by commits after ``commit_id``."""
        self._note_read(table)
        return self._written_by(table, range(commit_id + 1, self._newest + 1))

    def stored_types(self, table: Table) -> dict[str, str] | None:
        """Return the column types of an unpartitioned table's latest files, or None if absent."""
        self.newest_commit()
        latest_path = self._newest_version(self.folder(table))
        return (
            dict(self.spark.read.parquet(glob_literal(latest_path)).dtypes)
            if latest_path
            else None
        )

    def live_folders(
        self, table: Table, partitions: Iterable[object] | None = None
    ) -> list[str]:
        """Return the current data paths of a table or selected partitions, listing no others."""
        if not self.has_table(table):
            return []
        if table.mode is not WriteMode.APPEND:
            return list(
                filter(None, map(self._newest_version, self._places(table, partitions)))
            )
        if partitions is None:
            return [self.folder(table)]
        return list(filter(self._files.exists, self._places(table, partitions)))

    def _marker(self, commit_id: int) -> str:
        return f"{self.root}/_commits/{commit_id}"

    def _places(
        self, table: Table, partitions: Iterable[object] | None = None
    ) -> list[str]:
        """Return a table's partition directories, or the table directory if unpartitioned."""
        table_dir = self.folder(table)
        if not table.partition_by:
            return [table_dir]
        if partitions is None:
            return [f"{table_dir}/{name}" for name in self._files.children(table_dir)]
        return [f"{table_dir}/{table.partition_by}={value}" for value in partitions]

    def _written_by(self, table: Table, commit_ids: Iterable[int]) -> DataFrame:
        table_commits = [
            n
            for n in commit_ids
            if self._files.exists(f"{self._marker(n)}/{table.name}")
        ]
        base_dirs = self._places(table) if table_commits else []
        paths = (
            f"{base_dir}/commit={commit_id}"
            for base_dir in base_dirs
            for commit_id in table_commits
        )
        return self._load(table, list(filter(self._files.exists, paths)))

    def _newest_version(self, place: str) -> str | None:
        for commit_id in range(
            self._newest, max(self._newest - _RECENT_COMMITS, 0), -1
        ):
            if self._files.exists(f"{place}/commit={commit_id}"):
                return f"{place}/commit={commit_id}"
        commit_ids = [
            int(name.removeprefix("commit=")) for name in self._files.children(place)
        ]
        return f"{place}/commit={max(commit_ids)}" if commit_ids else None

    def _note_read(self, table: Table) -> None:
        self._read_at.setdefault(table.name, self.newest_commit())

    def _refuse_if_overtaken(
        self, tables: Iterable[Table], label: str, commit_id: int
    ) -> None:
        conflicts = {
            table.name
            for table in tables
            for other_id in range(
                self._read_at.pop(table.name, commit_id) + 1, commit_id
            )
            if self._files.exists(f"{self._marker(other_id)}/{table.name}")
        }
        if conflicts or label and self.has_label(label):
            raise ConcurrentWriteError(
                f"another job has written {', '.join(conflicts) or label}"
            )

    def _move_into_tables(self, commit_id: int) -> None:
        """Finalize a commit, leaving an empty directory in its marker for each table written."""
        marker_dir = self._marker(commit_id)

        def list_visible(path: str) -> list[str]:
            return [name for name in self._files.children(path) if name[0] not in "_."]

        def move_dir(subdir: str) -> None:
            target = f"{self.root}/{subdir.removesuffix('/rows')}/commit={commit_id}"
            try:
                self._files.rename(f"{marker_dir}/{subdir}", target)
            except (OSError, Py4JJavaError):
                # Another job may be finalizing the same commit concurrently.
                if not self._files.exists(target):
                    raise

        table_names = list_visible(marker_dir)
        subdirs = [
            f"{name}/{child}"
            for name in table_names
            for child in list_visible(f"{marker_dir}/{name}")
        ]
        with ThreadPoolExecutor() as pool:
            list(pool.map(move_dir, subdirs))

    def _load(self, table: Table, paths: list[str]) -> DataFrame:
        if not paths:
            return table.empty(self.spark)
        df = self.spark.read.load(
            [glob_literal(path) for path in paths],
            format=table.file_format,
            schema=table.schema,
            basePath=self.folder(table),
            mode="FAILFAST",
            **_FORMAT_OPTIONS[table.file_format],
        )
        return df.select(*table.types)

    def _write(
        self, table: Table, df: DataFrame, path: str, partition: date | None
    ) -> None:
        df = table.conform(df)
        partition_by = table.partition_by
        if table.mode is WriteMode.UPSERT:
            existing = self.read_near(table, df) if partition_by else self.read(table)
            df = df.unionByName(existing.join(df, list(table.key), "anti"))
        if table.partition_rule:
            df = df.withColumn(partition_by, F.expr(table.partition_rule))
            df = df.hint("rebalance", partition_by)
        if table.mode is WriteMode.REPLACE_PARTITION:
            # Use an explicit partition path so that even an empty write supersedes the old data.
            path = f"{path}/{partition_by}={partition}"
            df, partition_by = df.drop(partition_by), None
        elif not partition_by:
            path = f"{path}/rows"
        if table.cluster_by:
            df = _cluster_for_write(df, table)
        options = _FORMAT_OPTIONS[table.file_format]
        df.write.save(
            path, format=table.file_format, partitionBy=partition_by, **options
        )


def _cluster_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Repartition and sort for writing: one file per partition, or by range if any is large.

    A daily append writes one small partition, while a backfill writes thousands. Adaptive query
    execution coalesces by byte size, so it would have one task write all those files sequentially.
    """
    row_counts = df.groupBy(table.partition_by).count()
    num_partitions, max_rows = row_counts.agg(F.count("*"), F.max("count")).first()
    if not num_partitions:
        return df.limit(0)
    sort_cols = [table.partition_by, *table.cluster_by]
    if max_rows <= ONE_FILE_ROWS:
        num_tasks = min(num_partitions, df.sparkSession.sparkContext.defaultParallelism)
        return df.repartition(num_tasks, table.partition_by).sortWithinPartitions(
            *sort_cols
        )
    return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
