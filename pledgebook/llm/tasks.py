"""Helpers for running Python on Arrow batches inside Spark tasks with bounded memory."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextvars import Context
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pledgebook.sources.files import HadoopFileSystem
from pledgebook.sources.scratch import scratch_path

Batches = Iterator[pa.RecordBatch]

# Process text in chunks of about this size to keep per-byte and per-word arrays small.
CHUNK_BYTES = 2**20

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so executors can import it without having it installed."""
    package = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_library or not package.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    # Use an empty context so an enclosing scratch scope does not delete the archive.
    path = Context().run(scratch_path, spark, "library") + ".zip"
    fs, hadoop_path = HadoopFileSystem(spark).locate(path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(fs.makeQualified(hadoop_path).toUri().toString())
    _contexts_with_library.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_to_rows(
    df: DataFrame, func: Callable[[Batches], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like :func:`map_batches`, but buffer the tuples ``func`` yields into size-bounded batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def emit_batches(batches: Batches) -> Batches:
        buffered_rows, buffered_bytes = [], 0
        for row in func(batches):
            buffered_rows.append(row)
            buffered_bytes += sum(
                len(value) if isinstance(value, bytes | str) else 64 for value in row
            )
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.record_batch(list(zip(*buffered_rows)), schema=arrow_schema)
                buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield pa.record_batch(list(zip(*buffered_rows)), schema=arrow_schema)

    return map_batches(df, emit_batches, schema)


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, keeping its name. Nulls become empty values."""
    return (
        F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary").alias(column)
    )


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as bytes, the only columns most tasks need."""
    return documents.select(F.col("doc_id").cast("long"), to_utf8_bytes("text"))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of ``texts`` of about ``chunk_bytes`` each, without splitting any text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(ends, ends[start] + chunk_bytes, side="right"))
        yield slice(start, stop)
        start = stop


def rebatch_by_size(
    batches: Batches, column: str, chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches so that each holds about ``chunk_bytes`` of data in ``column``."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch[column], chunk_bytes):
            yield batch[chunk_slice]


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch rows that are sorted by a non-null key, so that no key spans two batches."""
    buffered_batches: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last_group_start:
            yield pa.concat_batches([*buffered_batches, batch[:last_group_start]])
            buffered_batches = []
        buffered_batches.append(batch[last_group_start:])
    if any(map(len, buffered_batches)):
        yield pa.concat_batches(buffered_batches)


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's data buffer, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose i-th value is the bytes of ``data[offsets[i]:offsets[i + 1]]``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array whose i-th value is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_bounds(sizes: Iterable[int]) -> np.ndarray:
    """Convert the sizes of consecutive ranges to start offsets, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand range sizes into each element's range index and position within that range."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices)) - sizes_to_bounds(sizes)[range_indices],
    )
