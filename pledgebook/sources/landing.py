"""Line-by-line readers for the text files that the exporter and staff drop in the landing zone.

Files are exposed as rows of ``(line_id, source_blob, line_text)``. ``source_blob`` is the path
relative to the landing zone root, and ``line_id`` is a unique ID that orders the lines. Reading raw
lines instead of parsed records lets a job identify, count and retain every rejected line.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pledgebook.errors import MissingInputError
from pledgebook.sources.files import HadoopFileSystem, glob_literal
from pledgebook.sources.inputs import LANDING_LINES
from pledgebook.sources.scratch import materialize

EXPORTS_PREFIX = "agent/"
STORED_FINGERPRINT_PATH = "config/fingerprint.csv"
PROBES_PREFIX = "probe/"
PRICE_SHEETS_PREFIX = "inbox/catalog/"
FACTOR_CATALOG_PATH = "inbox/factor_catalog.csv"
SCREEN_BALANCES_PREFIX = "inbox/balances/"

LINES_PER_FILE = 10**12


def export_date() -> Column:
    """Extract the export directory's date from ``source_blob``, or null if there is none."""
    date_str = F.regexp_extract(
        "source_blob", rf"\A{EXPORTS_PREFIX}(\d{{4}}-\d\d-\d\d)/", 1
    )
    return date_str.try_cast("date")


class LandingZone(Protocol):
    """Interface for reading landed files."""

    def lines(self, relative_path: str) -> DataFrame:
        """Read the lines of one file, or of all files under a path that ends in a slash."""

    def scan(self, relative_path: str, path_pattern: str = "") -> DataFrame:
        """Read the same lines as :meth:`lines`, for jobs that materialize them anyway.

        Use :func:`materialize_lines` to add the line IDs.

        Args:
            path_pattern: A regular expression. Files whose path contains no match are skipped.
        """

    def newest_export_date(self) -> date:
        """Return the date of the latest export directory, raising an error if there is none."""


class TableLandingZone:
    """A landing zone backed by a table of previously ingested lines."""

    def __init__(self, lines_df: DataFrame):
        self._rows = lines_df

    def lines(self, relative_path: str) -> DataFrame:
        path = F.col("source_blob")
        return self._rows.filter(
            path.startswith(relative_path)
            if relative_path.endswith("/")
            else path == relative_path
        )

    def scan(self, relative_path: str, path_pattern: str = "") -> DataFrame:
        return self.lines(relative_path).filter(
            F.col("source_blob").rlike(path_pattern)
        )

    def newest_export_date(self) -> date:
        return _newest(self.lines(EXPORTS_PREFIX).agg(F.max(export_date())).first())


class FileLandingZone:
    """A landing zone backed by a directory of files.

    ``line_id`` is the file's rank by path times ``LINES_PER_FILE``, plus the line number.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._root = root.rstrip("/")
        if not self._files.exists(self._root):
            raise MissingInputError(f"no landing folder at {root}")

    def lines(self, relative_path: str) -> DataFrame:
        return LANDING_LINES.conform(
            materialize_lines(self.scan(relative_path), self._spark)
        )

    def scan(self, relative_path: str, path_pattern: str = "") -> DataFrame:
        path = f"{self._root}/{relative_path}"
        if not self._files.exists(path):
            return LANDING_LINES.empty(self._spark)
        text_df = self._spark.read.text(glob_literal(path), recursiveFileLookup=True)
        matched_df = text_df.filter(F.col("_metadata.file_path").rlike(path_pattern))
        return add_read_order(self._locate(matched_df))

    def stream(self, relative_path: str, options: dict[str, str]) -> DataFrame:
        """Stream lines from files as they arrive under ``relative_path``.

        Apply :func:`add_read_order` to each micro-batch.
        """
        reader = self._spark.readStream.options(recursiveFileLookup=True, **options)
        return self._locate(reader.text(glob_literal(f"{self._root}/{relative_path}")))

    def newest_export_date(self) -> date:
        return _newest(
            _parse_iso_date(name)
            for name in self._files.children(f"{self._root}/{EXPORTS_PREFIX}")
        )

    def _locate(self, text_df: DataFrame) -> DataFrame:
        """Add each line's relative file path and the start offset of its input split."""
        encoded_path = F.parse_url("_metadata.file_path", F.lit("PATH"))
        path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
        root_length = len(self._files.absolute_path(self._root).rstrip("/"))
        return text_df.select(
            F.substr(path, F.lit(root_length + 2)).alias("source_blob"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("value").alias("line_text"),
        )


def add_read_order(lines_df: DataFrame) -> DataFrame:
    """Record the read order in ``slot`` unless ``line_id`` exists. Call before any shuffle."""
    if "line_id" in lines_df.columns:
        return lines_df
    return lines_df.withColumn("slot", F.monotonically_increasing_id())


def materialize_lines(
    scanned_df: DataFrame, spark: SparkSession, partition_by: str | None = None
) -> DataFrame:
    """Write the scanned lines of complete files to a scratch table and assign each a ``line_id``.

    A large file is read by many tasks, and its input splits depend on the cluster size.
    Materializing the lines fixes the splits, so a running total of per-split line counts gives
    each split's first line number. Queries that do not use the IDs skip computing them.
    """
    lines_df = materialize(scanned_df, spark, partition_by)
    if "line_id" in lines_df.columns:
        return lines_df
    split_keys = ["source_blob", "split_start"]
    splits_df = lines_df.groupBy(*split_keys).agg(
        F.min("slot").alias("first"), F.count("*").alias("lines")
    )
    file_rank = F.dense_rank().over(Window.orderBy("source_blob")).cast("bigint")
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("source_blob").orderBy("split_start")
    )
    id_offset = (
        file_rank * LINES_PER_FILE
        + cumulative_lines
        - F.col("lines")
        + 1
        - F.col("first")
    )
    return (
        lines_df.join(
            splits_df.select(*split_keys, id_offset.alias("shift")), split_keys, "left"
        )
        .withColumn("line_id", F.col("slot") + F.col("shift"))
        .drop("split_start", "slot", "shift")
    )


def _parse_iso_date(date_str: str) -> date | None:
    try:
        parsed_date = date.fromisoformat(date_str)
    except ValueError:
        return None
    return parsed_date if parsed_date.isoformat() == date_str else None


def _newest(dates: Iterable[date | None]) -> date:
    latest_date = max(filter(None, dates), default=None)
    if latest_date is None:
        raise MissingInputError(f"no dated export folder under {EXPORTS_PREFIX}")
    return latest_date
