"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, so a lost machine never sends a long job back to its start.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from pledgebook.errors import ConfigError
from pledgebook.sources.files import HadoopFileSystem

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's checkpoint subdirectory."""
    app_id = spark.sparkContext.applicationId
    path = f"{_get_checkpoint_root(spark)}/pledgebook-{app_id}/{purpose}-{uuid.uuid4().hex}"
    _scoped_paths.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created within the block when it exits.

    DataFrames built in the block cannot be read afterwards.
    """
    created_paths: list[str] = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for fs, hadoop_path in map(HadoopFileSystem(spark).locate, created_paths):
            fs.delete(hadoop_path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup at the end of each query within the block.

    Otherwise, shuffle files from consecutive queries accumulate until the next driver GC.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize(
    rows: DataFrame,
    spark: SparkSession | None = None,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, using ``spark`` if provided.

    This truncates the lineage and gives the optimizer accurate size statistics for choosing
    broadcast joins. Setting ``partition_by`` enables partition pruning for queries that filter
    on that column.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path, partitionBy=partition_by, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ConfigError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    """Return a temporary directory for local mode, where all tasks share one file system."""
    return tempfile.mkdtemp(prefix="pledgebook-")
