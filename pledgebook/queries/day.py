"""Daily processing queries: alerts, policy deviations, the digest and the event journal."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgebook.config import Settings
from pledgebook.operators import journal, messages
from pledgebook.plans import daily, night, preview, views
from pledgebook.queries.defaults import DRY_RUN_SETTINGS
from pledgebook.sources.book import Book
from pledgebook.sources.inputs import LOAN_EVENTS
from pledgebook.sources.outputs import JOURNAL
from pledgebook.sources.scratch import materialize

CATCH_UP_DAYS = 14


def nightly_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Ingest the latest export, run the daily pipeline and return the changes per loan."""
    book = Book(spark, data_dir, settings)
    return night.summarize_loan_changes(book, night.run_night(book))


def daily_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    attempts: int = 2,
) -> DataFrame:
    """Run the daily pipeline repeatedly to show it is idempotent; return one row per attempt."""
    book = Book(spark, data_dir, settings)
    return daily.build_summary_table(
        spark, [daily.run_day(book) for _ in range(attempts)]
    )


def daily_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Raise today's alerts and status change events, skipping those already in the journal."""
    book = Book(spark, data_dir, settings)
    return daily.raise_alerts(book, book.today, book.today).new.select(
        "contract_id",
        "event_type",
        "offset_days",
        "message_kind",
        "recipients",
        "idempotency_key",
    )


def alert_catch_up(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Backfill alerts from skipped or interrupted runs. Defaults to the last two weeks."""
    return _backfill_alerts(
        Book(spark, data_dir, settings), first_day, last_day
    ).selectExpr(
        "contract_id",
        "event_date AS alert_date",
        "event_type",
        "offset_days",
        "idempotency_key",
    )


def missed_alert_messages(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Queue today's and missed alerts, and return each message with data as of its alert date."""
    book = Book(spark, data_dir, settings)
    new_alerts = _backfill_alerts(book, first_day, last_day).filter(
        F.col("event_type") != journal.STATUS_CHANGE
    )
    bodies = messages.render_alerts(new_alerts, book.policy).selectExpr(
        "contract_id", "message_date AS event_date", "text AS body"
    )
    is_reminder = F.col("message_kind").isin(
        messages.DUE_SOON.number, messages.OVERDUE.number
    )
    return new_alerts.join(bodies.distinct(), ["contract_id", "event_date"]).select(
        "contract_id",
        F.col("event_date").alias("alert_date"),
        *(
            "message_kind",
            "recipients",
            "contract_num",
            "vehicle_make",
            "vehicle_model",
        ),
        F.when(is_reminder, F.col("cycle_day")).alias("cycle_day"),
        *("realization_price", "floor_price", "advised_price", "body"),
    )


def _backfill_alerts(
    book: Book, first_day: date | None, last_day: date | None
) -> DataFrame:
    last_day = last_day or book.today
    first_day = first_day or last_day - timedelta(days=CATCH_UP_DAYS - 1)
    return daily.raise_alerts(book, first_day, last_day).new


def policy_deviations(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Flag open loans with a non-catalog vehicle model or an amount above the assessed limit."""
    book = Book(spark, data_dir, settings)
    return daily.flag_deviations(book, views.open_contracts(book)).select(
        "contract_id",
        "assessment_id",
        "reason",
        "loan_amount",
        "max_loan",
        "excess",
        "already_logged",
    )


def morning_digest(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Send the owner's digest: loans by status, freshness, yesterday's events, synthetic prices."""
    book = Book(spark, data_dir, settings)
    metrics = materialize(
        daily.compute_digest_metrics(book, views.open_contracts(book))
    )
    daily.send_digest(book, metrics)
    return metrics


def outbox_message_render(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Preview the text, card link and buttons of all thirteen message kinds, per recipient."""
    button_actions = F.transform(
        "buttons.label", lambda label: F.lower(F.substring_index(label, " ", 1))
    )
    return preview.preview_messages(Book(spark, data_dir, settings)).select(
        *("message_kind", "subject", "recipient", "contract_id", "card_link"),
        button_actions.alias("buttons"),
        F.col("text").alias("body"),
    )


def journal_append_dedup(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    attempts: int = 2,
) -> DataFrame:
    """Append the same events to the journal repeatedly; each idempotency key is stored once."""
    book = Book(spark, data_dir, settings)
    batch = materialize(journal.deduplicate_events(book.read(LOAN_EVENTS)))
    for _ in range(attempts):
        daily.append_events(book, batch)
    stored_events = book.warehouse.read(JOURNAL).select(
        "idempotency_key",
        "event_id",
        "event_ts",
        "event_date",
        "contract_id",
        "event_type",
    )
    return stored_events.join(
        batch.select("idempotency_key", "dropped_rows"), "idempotency_key"
    )


def import_events(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Record an import event for each contract whose history does not start with one yet."""
    events = daily.record_import_events(Book(spark, data_dir, settings))
    return events.select("contract_id", "event_date", "idempotency_key")


def event_feed(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Return each loan's chronological event history with the main payload fields."""
    return journal.build_event_feed(views.journal(Book(spark, data_dir, settings)))


def event_type_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Count events and distinct loans per event type, with the first and last occurrence."""
    events = views.journal(Book(spark, data_dir, settings))
    distinct_events = events.select(
        "event_id", "event_type", "contract_id", "event_ts"
    ).distinct()
    return journal.count_events(distinct_events, ["event_type"])


def journal_duplicate_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Find idempotency keys with multiple event ids, which indicate duplicate notifications."""
    return journal.find_duplicate_keys(views.journal(Book(spark, data_dir, settings)))
