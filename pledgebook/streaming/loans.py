"""Streaming jobs for contract updates, alerts and inspection checks."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.functions.clock import utc_date
from pledgebook.functions.status import is_open
from pledgebook.operators import alerts, assessments, journal, messages
from pledgebook.operators.groups import first_per_group
from pledgebook.operators.joins import lookup_join
from pledgebook.operators.snapshots import get_latest_rows
from pledgebook.plans import views
from pledgebook.plans.daily import ALERTED_COLUMNS, build_alert_writes
from pledgebook.sources.book import Book
from pledgebook.sources.inputs import ASSESSMENTS, CONTRACTS, VEHICLE_CATALOG
from pledgebook.sources.outputs import (
    FLAGGED_INSPECTIONS,
    JOURNAL,
    LIVE_CONTRACTS,
    OUTBOX,
)
from pledgebook.sources.scratch import materialize
from pledgebook.streaming.runner import Writes, run_stream


def track_contracts(book: Book) -> DataFrame:
    """Maintain and return the latest row for each contract, even if loads arrive out of order."""
    contracts = book.stream(CONTRACTS).dropna(subset="contract_id")
    latest = get_latest_rows(contracts.select(*LIVE_CONTRACTS.types, "source_blob"))
    run_stream(
        book,
        "track_contracts",
        latest,
        lambda batch_df: {LIVE_CONTRACTS: batch_df},
        "update",
    )
    return book.warehouse.read(LIVE_CONTRACTS)


def _filter_unlogged_events(
    book: Book, due_events: DataFrame, read_journal: Callable[[list[date]], DataFrame]
) -> DataFrame:
    """Return the daily events not yet in the journal, reading only the matching dates.

    Events are deduplicated against the journal itself, so these streams can be stateless.
    """
    due_events = materialize(due_events, book.spark)
    event_dates = journal.collect_event_dates(due_events)
    if not event_dates:
        return due_events
    return journal.with_already_logged(due_events, read_journal(event_dates)).filter(
        ~F.col("already_logged")
    )


def _select_alert_facts(raw_contracts: DataFrame) -> DataFrame:
    return raw_contracts.filter(is_open()).select(*ALERTED_COLUMNS, "loaded_at")


def alert_writes(book: Book, raw_contracts: DataFrame) -> Writes:
    """Build writes for new alert events and messages, evaluating each row as of its load date."""
    load_date = utc_date("loaded_at")
    due_alerts = alerts.get_due_alerts(
        _select_alert_facts(raw_contracts), load_date, load_date, book.policy
    )
    deduplicated = first_per_group(due_alerts, journal.DAILY_KEY, ["loaded_at"])
    new_alerts = materialize(
        _filter_unlogged_events(book, deduplicated, partial(views.journal_on, book))
    )
    return build_alert_writes(
        book, materialize(views.with_alert_facts(book, new_alerts))
    )


def raise_alerts(book: Book) -> DataFrame:
    """Raise alerts for incoming contract rows and return the stored alert events."""
    # Filter and project here: operations inside foreachBatch are not pushed down to the scan.
    incoming = _select_alert_facts(book.stream(CONTRACTS))
    run_stream(book, "raise_alerts", incoming, partial(alert_writes, book))
    alert_types = {
        event_type for _, event_type, _ in alerts.build_alert_schedule(book.policy)
    }
    return book.warehouse.read(JOURNAL).filter(F.col("event_type").isin(*alert_types))


def flag_deviations(book: Book) -> DataFrame:
    """Check each inspection of an open loan independently; return those that raised an event.

    Open loans and the vehicle catalog are snapshots taken when the stream starts.
    """
    open_loans = materialize(
        views.open_contracts(book).select(
            "contract_id", "contract_state", "deposit_sum"
        )
    )
    catalog = book.read(VEHICLE_CATALOG)
    incoming = book.stream(ASSESSMENTS).select(
        "contract_id", *assessments.ORDER, "vehicle_id", "make", "model", "max_loan"
    )

    def build_writes(batch_df: DataFrame) -> Writes:
        enriched = lookup_join(
            batch_df.distinct(), open_loans, ["contract_id"], "assessment_id"
        )
        deviations = assessments.deviations(enriched.filter(is_open()), catalog)
        dated_deviations = deviations.withColumn("event_date", utc_date("created_at"))
        deduplicated = first_per_group(
            dated_deviations, ["contract_id", "event_date"], assessments.ORDER
        )
        due_events = journal.with_idempotency_key(
            deduplicated, journal.POLICY_DEVIATION, "event_date"
        )
        new_deviations = _filter_unlogged_events(
            book, due_events, partial(book.warehouse.read, JOURNAL)
        )
        payload_cols = ["reason", "assessment_id", "loan_amount", "excess"]
        return {
            JOURNAL: journal.as_events(
                new_deviations, F.col("created_at"), payload_cols
            ),
            OUTBOX: messages.render_deviations(new_deviations, book.policy),
            FLAGGED_INSPECTIONS: new_deviations,
        }

    run_stream(book, "flag_deviations", incoming, build_writes)
    return book.warehouse.read(FLAGGED_INSPECTIONS)
