"""Streaming jobs. Each processes all available input and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgebook.config import Settings
from pledgebook.functions.money import principal
from pledgebook.functions.status import is_open, offset_days, status_for_offset
from pledgebook.queries.defaults import DRY_RUN_SETTINGS
from pledgebook.sources.book import Book
from pledgebook.streaming import events, landing, loans, offers


def stream_land_exports(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Ingest export files as they arrive, using the nightly job's casting and quarantine rules."""
    return landing.land_exports(Book(spark, data_dir, settings))


def stream_current_loans(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Maintain a table of current contracts from snapshots that may arrive out of order."""
    book = Book(spark, data_dir, settings)
    return loans.track_contracts(book).select(
        "contract_id",
        "contract_state",
        F.col("plan_close_date").alias("due_date"),
        principal().alias("loan_amount"),
        "loaded_at",
        F.when(
            is_open(), status_for_offset(offset_days(book.today), book.policy)
        ).alias("status"),
    )


def stream_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Raise alerts as soon as snapshots arrive, once per contract, type and day."""
    return loans.raise_alerts(Book(spark, data_dir, settings)).selectExpr(
        "contract_id", "event_type", "event_date AS alert_date", "idempotency_key"
    )


def stream_policy_deviations(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Flag policy deviations as inspections arrive, at most once per contract and day."""
    return loans.flag_deviations(Book(spark, data_dir, settings)).select(
        "contract_id", "event_date", "loan_amount", "reason", "idempotency_key"
    )


def stream_journal_dedup(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Stream events into the journal, deduplicating by idempotency key."""
    return events.feed_journal(Book(spark, data_dir, settings)).select(
        "idempotency_key",
        "event_id",
        "event_ts",
        "contract_id",
        "event_type",
        "payload",
    )


def stream_event_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Maintain exact daily counts per event type, including arbitrarily late events."""
    return events.count_events(Book(spark, data_dir, settings))


def stream_offer_routing(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Route incoming offers by floor price and maintain an offer summary per loan."""
    return offers.route_offers(Book(spark, data_dir, settings))


def stream_offer_decisions(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Match incoming button presses with their message edits and store confirmed decisions."""
    return offers.confirm_decisions(Book(spark, data_dir, settings))
