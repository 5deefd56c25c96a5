"""Nightly pipeline for one warehouse, from ingesting the latest export to queuing messages."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.functions.status import (
    UNKNOWN_STATUS,
    is_open,
    offset_days,
    status_for_offset,
)
from pledgebook.operators.snapshots import get_latest_rows
from pledgebook.plans import canonical, daily, landing, views
from pledgebook.plans.runs import step
from pledgebook.sources.book import Book
from pledgebook.sources.inputs import CONTRACTS
from pledgebook.sources.outputs import JOURNAL, PRICES


class NightlyRunResult(NamedTuple):
    """The export's load timestamp, the last commit id before the run, and the daily summary."""

    loaded_at: Column
    began_after: int
    summary: daily.DaySummary


def run_night(book: Book, keep_up: bool = False) -> NightlyRunResult:
    """Ingest the latest export and run the daily job. Reruns process only pending or new work.

    Args:
        keep_up: Also publish the current tables, so later jobs avoid scanning the raw history,
            and record import events for new contracts.
    """
    previous_commit_id = book.warehouse.newest_commit()
    with step("land"):
        loaded_at = landing.land_if_changed(book)
    if keep_up:
        with step("current_tables"):
            canonical.publish_current_tables(book)
            canonical.publish_operation_versions(book)
            canonical.publish_vehicles(book)
        with step("imports"):
            daily.record_import_events(book)
    return NightlyRunResult(loaded_at, previous_commit_id, daily.run_day(book))


def summarize_loan_changes(book: Book, run_result: NightlyRunResult) -> DataFrame:
    """Return pre- and post-load status, new events and prices for loans open at either point."""
    status = status_for_offset(offset_days(book.today), book.policy, UNKNOWN_STATUS)
    previous_contracts = get_latest_rows(
        book.read(CONTRACTS).filter(F.col("loaded_at") < run_result.loaded_at)
    )
    before = previous_contracts.filter(is_open()).select(
        "contract_id", status.alias("status_before")
    )
    after = views.contracts(book).select(
        "contract_id",
        (F.col("loaded_at") == run_result.loaded_at).alias("landed"),
        F.when(is_open(), status).alias("status_after"),
    )
    new_events = book.warehouse.read_after(JOURNAL, run_result.began_after)
    events_by_contract = new_events.groupBy("contract_id").agg(
        F.collect_list("event_type").alias("events")
    )
    status_columns = ["status_before", "status_after"]
    return (
        after.join(before, "contract_id", "left")
        .dropna(how="all", subset=status_columns)
        .fillna("not_open", status_columns)
        .join(events_by_contract, "contract_id", "left")
        .join(book.warehouse.read(PRICES, [book.today]), "contract_id", "left")
        .select(
            *("contract_id", "landed", *status_columns),
            F.sort_array(F.coalesce("events", F.array())).alias("new_events"),
            *("floor_price", "realization_price"),
        )
    )
