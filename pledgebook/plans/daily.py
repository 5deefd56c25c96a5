"""The daily job and its steps. Each step is idempotent and can be run independently.

Events and their messages are committed atomically, so a failure cannot leave an event without its
message, or vice versa.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgebook.errors import ConfigError
from pledgebook.functions.clock import is_stale, combine_date_and_time, utc_date
from pledgebook.functions.expressions import create_literal_df
from pledgebook.operators import alerts, assessments, journal, messages, pricing
from pledgebook.operators.groups import first_per_group
from pledgebook.operators.joins import anti_join, prefilter_by_batch_keys
from pledgebook.operators.offers import with_offer_summary
from pledgebook.operators.registry import cycle_day
from pledgebook.plans import views
from pledgebook.plans.runs import log, step, filter_new_messages
from pledgebook.sources.book import Book
from pledgebook.sources.inputs import ASSESSMENTS, CONTRACTS, OFFERS, VEHICLE_CATALOG
from pledgebook.sources.outputs import JOURNAL, OUTBOX, PRICES
from pledgebook.sources.scratch import materialize
from pledgebook.sources.table import Table

# Contract columns required by alerts.
ALERTED_COLUMNS = (
    "contract_id",
    "contract_num",
    "contract_state",
    "contract_date",
    "plan_close_date",
    "deposit_sum",
    "id_prev_contract",
)
# Additional columns required by the daily messages and prices.
_LOAN_FACTS = (
    "cycle_day",
    "vehicle_id",
    "vehicle_make",
    "vehicle_model",
    "liquidity_class",
    "days_since_default",
    "realization_price",
    "floor_price",
    "advised_price",
    "offer_count",
    "waiting_offers",
    "best_offer",
)


@dataclass(frozen=True)
class DaySummary:
    """Summary metrics for one daily run."""

    contracts_processed: int
    is_stale: bool | None
    events_written: int
    events_skipped: int
    journal_events: int
    price_rows: int
    duration_ms: int


def build_summary_table(
    spark: SparkSession, attempts: Sequence[DaySummary]
) -> DataFrame:
    """Return one summary row per attempt of a daily run, numbered from 1."""
    return create_literal_df(
        spark,
        [
            {"attempt": number, **asdict(summary)}
            for number, summary in enumerate(attempts, 1)
        ],
        """attempt int, contracts_processed bigint, is_stale boolean, events_written bigint,
        events_skipped bigint, journal_events bigint, price_rows bigint, duration_ms bigint""",
    )


def get_daily_loans(book: Book) -> DataFrame:
    """Return open loans enriched with the columns needed for daily alerts, deviations and prices."""
    loans_with_renewal = views.with_renewal(book, views.open_contracts(book))
    loans = loans_with_renewal.withColumn("cycle_day", cycle_day(book.today))
    priced_loans = views.with_prices(book, with_offer_summary(loans, book.read(OFFERS)))
    return priced_loans.select(*ALERTED_COLUMNS, *_LOAN_FACTS)


def build_alert_writes(book: Book, new_alerts: DataFrame) -> dict[Table, DataFrame]:
    """Build journal events, each dated by its ``event_date``, and outbox messages for new alerts."""
    event_time = combine_date_and_time("event_date", book.now)
    event_dates = journal.collect_event_dates(new_alerts)
    return {
        JOURNAL: journal.as_events(
            new_alerts, event_time, ["offset_days", "message_kind", "recipients"]
        ),
        OUTBOX: filter_new_messages(
            book, messages.render_alerts(new_alerts, book.policy), event_dates
        ),
    }


class RaisedAlerts(NamedTuple):
    """All ``due`` alerts with an ``already_logged`` flag, and the fully enriched ``new`` alerts."""

    due: DataFrame
    new: DataFrame


def raise_alerts(
    book: Book, start_date: date, end_date: date, loans: DataFrame | None = None
) -> RaisedAlerts:
    """Write alerts that are due in a date range and not yet logged to the journal and outbox.

    Args:
        loans: The result of :func:`get_daily_loans`, if available and the range is only today.
            Otherwise vehicles and prices are looked up for the new alerts only.
    """
    if start_date > end_date:
        raise ConfigError(f"the range from {start_date} to {end_date} is empty")
    open_loans = (
        views.open_contracts(book).select(*ALERTED_COLUMNS) if loans is None else loans
    )
    due_alerts = alerts.get_due_alerts(open_loans, start_date, end_date, book.policy)
    logged_events = views.read_journal_between(book, start_date, end_date)
    flagged_alerts = materialize(journal.with_already_logged(due_alerts, logged_events))
    new_alerts = flagged_alerts.filter(~F.col("already_logged"))
    if loans is None:
        new_alerts = materialize(views.with_alert_facts(book, new_alerts))
    if not new_alerts.isEmpty():
        book.warehouse.commit(build_alert_writes(book, new_alerts))
    return RaisedAlerts(flagged_alerts, new_alerts)


def find_daily_deviations(book: Book, loans: DataFrame) -> DataFrame:
    """Return open loans violating policy per their latest assessment, with today's idempotency key."""
    latest_assessments = assessments.get_latest_assessments(
        book.read(ASSESSMENTS), "vehicle_id", "make", "model", "max_loan"
    )
    assessed_loans = loans.select("contract_id", "deposit_sum").join(
        latest_assessments, "contract_id"
    )
    deviations = assessments.deviations(assessed_loans, book.read(VEHICLE_CATALOG))
    dated_deviations = deviations.withColumn("event_date", F.lit(book.today))
    return journal.with_idempotency_key(
        dated_deviations, journal.POLICY_DEVIATION, "event_date"
    )


def flag_deviations(book: Book, loans: DataFrame) -> DataFrame:
    """Write today's policy deviations to the journal and notify the owner. Nothing is blocked.

    Returns all deviations with an ``already_logged`` flag.
    """
    logged_events = views.read_journal_between(book, book.today, book.today)
    deviations = materialize(
        journal.with_already_logged(find_daily_deviations(book, loans), logged_events)
    )
    new_deviations = deviations.filter(~F.col("already_logged"))
    if not new_deviations.isEmpty():
        events = journal.as_events(
            new_deviations, F.lit(book.now), ["reason", "assessment_id", "excess"]
        )
        book.warehouse.commit(
            {
                JOURNAL: events,
                OUTBOX: messages.render_deviations(new_deviations, book.policy),
            }
        )
    return deviations


def store_prices(book: Book, priced_loans: DataFrame) -> DataFrame:
    """Overwrite today's price partition with the prices of loans for sale, and return it."""
    loans_for_sale = priced_loans.filter(
        pricing.in_realization(book.today, book.policy)
    )
    price_snapshot = pricing.build_price_snapshot(
        views.with_balance(book, loans_for_sale), book.today, book.policy
    )
    commit = book.warehouse.commit({PRICES: price_snapshot}, partition=book.today)
    return book.warehouse.read_commit(PRICES, commit)


def compute_digest_metrics(book: Book, loans: DataFrame) -> DataFrame:
    """Compute the metrics for today's morning digest."""
    return alerts.digest(
        loans,
        book.read(CONTRACTS),
        views.journal(book),
        book.read(VEHICLE_CATALOG),
        book.today,
        book.policy,
    )


def send_digest(book: Book, metrics: DataFrame) -> None:
    """Write the morning digest to the outbox, unless today's has already been committed."""
    commit_label = f"digest-{book.today}"
    if not book.warehouse.has_label(commit_label):
        message = messages.render_digest(metrics, F.lit(book.today), book.policy)
        book.warehouse.commit({OUTBOX: message}, commit_label)


def append_events(book: Book, events: DataFrame) -> None:
    """Append events whose idempotency key is not in the stored journal. Input keys must be unique."""
    if book.warehouse.has_table(JOURNAL):
        events = materialize(
            journal.filter_new_events(events, book.warehouse.read(JOURNAL))
        )
    if not events.isEmpty():
        book.warehouse.commit({JOURNAL: journal.with_event_date(events)})


def record_import_events(book: Book) -> DataFrame:
    """Write an import event for each contract that has none yet, and return the new events.

    Each event is timestamped with the first load containing the contract. No message is sent.
    """
    existing_imports = views.journal(book).filter(F.col("event_type") == journal.IMPORT)
    join_key = "contract_id"
    new_ids = materialize(
        anti_join(views.contracts(book).select(join_key), existing_imports, join_key)
    )
    loads = book.read(CONTRACTS).selectExpr(
        join_key, "loaded_at", "filial_id AS branch"
    )
    first_loads = first_per_group(
        prefilter_by_batch_keys(loads, new_ids, join_key), [join_key], ["loaded_at"]
    ).join(new_ids, join_key)
    dated_imports = first_loads.withColumn("event_date", utc_date("loaded_at"))
    keyed_imports = journal.with_idempotency_key(
        dated_imports, journal.IMPORT, "event_date"
    )
    events = materialize(
        journal.as_events(keyed_imports, F.col("loaded_at"), ["branch"])
    )
    if not events.isEmpty():
        book.warehouse.commit({JOURNAL: events})
    return events


def run_day(book: Book) -> DaySummary:
    """Run the daily steps in order. A failure reports the failed step and aborts the run.

    Stale data only triggers a warning, since results from yesterday's data are better than none.
    """
    start_time = time.monotonic()
    with step("canonical_loans"):
        loans = materialize(get_daily_loans(book))
    with step("freshness"):
        max_loaded_at = F.max("loaded_at")
        now = F.lit(book.now)
        stale = (
            book.read(CONTRACTS)
            .agg(is_stale(max_loaded_at, now, book.policy))
            .first()[0]
        )
        if stale:
            log.warning(
                "no load of contracts for over %d hours", book.policy.stale_after_hours
            )
    with step("alerts"):
        due_alerts = raise_alerts(book, book.today, book.today, loans).due
    with step("deviations"):
        due_deviations = flag_deviations(book, loans)
    with step("prices"):
        store_prices(book, loans)
    with step("digest"):
        send_digest(book, compute_digest_metrics(book, loans))
    with step("summary"):
        due_events = due_alerts.select("already_logged").union(
            due_deviations.select("already_logged")
        )
        counts = due_events.agg(
            F.count_if(~F.col("already_logged")).alias("events_written"),
            F.count_if("already_logged").alias("events_skipped"),
        ).withColumns(
            {
                "contracts_processed": loans.agg(F.count("*")).scalar(),
                "journal_events": views.journal(book)
                .agg(F.count_distinct("event_id"))
                .scalar(),
                "price_rows": book.warehouse.read(PRICES).agg(F.count("*")).scalar(),
            }
        )
        totals = counts.first().asDict()
    duration_ms = round(1000 * (time.monotonic() - start_time))
    summary = DaySummary(is_stale=stale, duration_ms=duration_ms, **totals)
    log.info("%s", summary)
    return summary
