"""Ingestion from the source system to the raw layer: export, landing and schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgebook.config import Settings
from pledgebook.errors import StepFailedError
from pledgebook.operators import exports
from pledgebook.operators.frames import repartition_small_input
from pledgebook.operators.snapshots import get_latest_load
from pledgebook.plans import extract, guards, landing
from pledgebook.plans.runs import log
from pledgebook.queries.defaults import DRY_RUN_SETTINGS
from pledgebook.sources.book import Book
from pledgebook.sources.inputs import BOOK_TABLES
from pledgebook.sources.landing import EXPORTS_PREFIX
from pledgebook.sources.outputs import LOANS_STAGING
from pledgebook.sources.scratch import scratch_path


def source_extract(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Validate schemas and export each table's latest load to the landing folder as JSON Lines."""
    book = Book(spark, data_dir, settings)
    sources = {
        table.source_name: get_latest_load(book.read_as_stored(table))
        for table in BOOK_TABLES
    }
    landing_dir = settings.landing_dir or scratch_path(spark, "landing")
    return exports.describe_json_lines(
        extract.export_sources(book, sources, str(landing_dir))
    ).select("source_table", "row_id", "folder", "json_line", "key_count", "null_count")


def land_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Load the latest export into the nine typed raw tables with lineage; return a row per table."""
    return landing.land_snapshot(Book(spark, data_dir, settings))


def landing_quarantine(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Quarantine export lines that fail strict schema validation, with the rejection reason."""
    rejected = landing.quarantine_exports(Book(spark, data_dir, settings))
    return rejected.select("line_id", "source_blob", "reason", "bad_key")


def export_key_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Report unknown or missing JSON keys per export file to detect schema drift early."""
    lines = exports.filter_export_lines(
        Book(spark, data_dir, settings).landing.lines(EXPORTS_PREFIX)
    )
    return exports.detect_schema_drift(repartition_small_input(lines))


def load_loans_staging(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Append the latest contracts export to the loan staging table."""
    return landing.load_staging(Book(spark, data_dir, settings))


def daily_status_probe(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Smoke test the export-to-outbox pipeline on one contract; empty if none has a due date."""
    book = Book(spark, data_dir, settings)
    try:
        return landing.run_status_probe(book)
    except StepFailedError as exc:
        if not isinstance(exc.__cause__, landing.NoDueDateError):
            raise
        log.error("%s", exc)
        return landing.probe_one_loan(book, LOANS_STAGING.empty(spark))


def schema_guard_source(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Compare each observed source schema with the stored fingerprint and report both."""
    return guards.check_probes(Book(spark, data_dir, settings))


def schema_guard_load(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Validate the raw table schemas against each fingerprint's expected schema."""
    return guards.check_live_tables(Book(spark, data_dir, settings)).select(
        "fingerprint",
        "target_table",
        F.size(F.array_distinct("unknown.name")).cast("bigint").alias("unknown_types"),
        F.size("only_expected").cast("bigint").alias("only_expected"),
        F.size("only_live").cast("bigint").alias("only_live"),
        "verdict",
    )
