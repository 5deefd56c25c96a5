"""Nightly export of the source system to a landing directory."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.operators import exports, fingerprints
from pledgebook.operators.frames import union_all
from pledgebook.plans.guards import fail_on_mismatch
from pledgebook.sources.book import Book
from pledgebook.sources.files import glob_literal
from pledgebook.sources.landing import EXPORTS_PREFIX, STORED_FINGERPRINT_PATH
from pledgebook.sources.warehouse import run_concurrently

# The compressed files are not splittable, so write large tables as multiple part files.
LINES_PER_PART = 250_000


def export_sources(
    book: Book, sources: Mapping[str, DataFrame], root: str, compression: str = "gzip"
) -> DataFrame:
    """Export source tables, keyed by name, to ``<root>/agent/<date>/<TABLE>/`` as JSON Lines.

    Every line repeats all keys, so the files are compressed unless ``compression`` is ``"none"``.
    All tables are staged and then published with a single rename, so the loader never sees a
    partial export. An earlier export for the same date is moved to ``<root>/superseded/``.
    Returns the lines read back from the exported files.
    """
    root, attempt_id = root.rstrip("/"), f"{book.today}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{root}/_unfinished/{attempt_id}"
    export_dir = f"{EXPORTS_PREFIX}{book.today}"
    _validate_source_schemas(
        book, sources, f"{root}/{STORED_FINGERPRINT_PATH}", f"{staging_path}.csv"
    )

    def export_table(name: str) -> None:
        writer = exports.to_json_lines(sources[name]).write.option(
            "maxRecordsPerFile", LINES_PER_PART
        )
        writer.text(f"{staging_path}/{name}", compression)

    run_concurrently(book.spark, export_table, sources)
    if book.files.exists(f"{root}/{export_dir}"):
        book.files.rename(f"{root}/{export_dir}", f"{root}/superseded/{attempt_id}")
    book.files.rename(staging_path, f"{root}/{export_dir}")

    return union_all(
        book.spark.read.text(glob_literal(f"{root}/{export_dir}/{name}")).select(
            F.lit(name).alias("source_table"),
            F.lit(f"{export_dir}/{name}").alias("folder"),
            F.col("value").alias("json_line"),
        )
        for name in sources
    )


def _validate_source_schemas(
    book: Book,
    sources: Mapping[str, DataFrame],
    fingerprint_path: str,
    staging_path: str,
) -> None:
    """Validate source schemas against the stored fingerprint, which only the first run writes."""
    actual = fingerprints.measure({name: df.schema for name, df in sources.items()})
    if not book.files.exists(fingerprint_path):
        book.files.write_new_text(staging_path, "".join(f"{line}\n" for line in actual))
        book.files.rename(staging_path, fingerprint_path)
        return
    expected = set(book.files.read_text(fingerprint_path).split())
    mismatch = fingerprints.describe_mismatch(
        STORED_FINGERPRINT_PATH, expected, set(actual)
    )
    fail_on_mismatch(book, "the source system", [mismatch])
