"""Streaming ingestion of export files from the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.functions.clock import combine_date_and_time, start_of_day
from pledgebook.operators import exports
from pledgebook.operators.frames import union_all
from pledgebook.plans.landing import materialize_validated_lines, build_landing_writes
from pledgebook.sources.book import Book
from pledgebook.sources.inputs import CONTRACTS, EXPORTED_TABLES, LANDING_LINES
from pledgebook.sources.landing import (
    EXPORTS_PREFIX,
    FileLandingZone,
    TableLandingZone,
    export_date,
    add_read_order,
)
from pledgebook.sources.outputs import LANDED_FILES
from pledgebook.streaming.loans import alert_writes
from pledgebook.streaming.runner import Writes, run_stream


def land_exports(book: Book, with_alerts: bool = False) -> DataFrame:
    """Parse, quarantine and append export lines as the nightly job does; return per-file stats.

    Files may arrive out of order, even after the next day's files. Rows are therefore timestamped
    with the start of their export date, which makes each export one load and preserves load order.

    Args:
        with_alerts: Also raise alerts for the ingested contracts in the same commit.
    """
    if isinstance(book.landing, FileLandingZone):
        incoming = book.landing.stream(EXPORTS_PREFIX, book.stream_options)
    else:
        incoming = TableLandingZone(book.stream(LANDING_LINES)).lines(EXPORTS_PREFIX)
    loaded_at = F.coalesce(
        combine_date_and_time(export_date(), start_of_day(book.today)), F.lit(book.now)
    )

    def build_writes(batch_df: DataFrame) -> Writes:
        writes = build_landing_writes(
            materialize_validated_lines(
                book, add_read_order(batch_df), EXPORTED_TABLES
            ),
            loaded_at,
        )
        return (
            {**writes, **alert_writes(book, writes[CONTRACTS])}
            if with_alerts
            else writes
        )

    run_stream(book, "land_exports", incoming, build_writes)
    return landed_files(book)


def landed_files(book: Book) -> DataFrame:
    """Return the blank, rejected and loaded line counts and the ID range of each ingested file."""
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("blank_lines", "rejected_lines", "loaded_rows")
    ]
    file_stats = (
        book.warehouse.read(LANDED_FILES)
        .groupBy("source_blob", "target_table")
        .agg(*sum_exprs)
    )
    landed_ids = union_all(
        exports.get_landed_ids(book.warehouse.read(table), table)
        for table in EXPORTED_TABLES
    )
    id_ranges = landed_ids.groupBy("source_blob").agg(
        F.min("row_id").alias("min_id"), F.max("row_id").alias("max_id")
    )
    return file_stats.join(id_ranges, "source_blob", "left")
