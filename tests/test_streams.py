"""Tests that streaming results match batch results regardless of row order, batching or restarts."""

import json
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from decimal import Decimal
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from pledgebook import Book, routines
from pledgebook.queries import day, ingest, inspections, streams
from pledgebook.queries.defaults import DRY_RUN_SETTINGS
from pledgebook.sources import inputs
from pledgebook.sources.outputs import JOURNAL, OUTBOX, QUARANTINE
from pledgebook.sources.warehouse import Warehouse
from tests.support import (
    CATALOG,
    INPUT_TABLES,
    TODAY,
    add_part,
    make_app_request,
    collect_by_key,
    event,
    make_export_file,
    form,
    hours_ago,
    loan,
    run,
    stopped_at_commit,
    collect_sorted_tuples,
    write_files,
    write_table,
)

# Maps each stream to its source table and the columns that may depend on arrival order.
CASES = {
    "stream_land_exports": (inputs.LANDING_LINES, ()),
    "stream_current_loans": (inputs.CONTRACTS, ()),
    "stream_alerts": (inputs.CONTRACTS, ()),
    "stream_policy_deviations": (inputs.ASSESSMENTS, ("reason",)),
    "stream_journal_dedup": (inputs.LOAN_EVENTS, ("event_id", "event_ts", "payload")),
    "stream_event_counts": (inputs.LOAN_EVENTS, ()),
    "stream_offer_routing": (inputs.APP_REQUESTS, ()),
    "stream_offer_decisions": (inputs.APP_REQUESTS, ()),
}


def run_with_stops(name: str, spark, sample, folder):
    """Run a stream on rows split randomly across three files, injecting two failures.

    The first failure occurs after a micro-batch is committed to the tables but before Spark
    checkpoints it as complete. The second occurs when a micro-batch is written but not yet visible.
    """
    query, (source_table, _) = getattr(streams, name), CASES[name]
    tables = {
        table: pq.read_table(sample / f"{table.name}.parquet") for table in INPUT_TABLES
    }
    rows = tables.pop(source_table)
    shuffled_indices = random.Random(5).sample(range(len(rows)), len(rows))
    first_part, *remaining_parts = (
        rows.take(shuffled_indices[start::3]) for start in range(3)
    )
    for table, arrow_table in {**tables, source_table: first_part}.items():
        add_part(folder / "data", table.name, arrow_table)
    settings = replace(
        DRY_RUN_SETTINGS, warehouse_dir=str(folder / "warehouse"), files_per_batch=1
    )
    book = Book(spark, str(folder / "data"), settings)

    with stopped_at_commit(book.warehouse, once_visible=True):
        run(query, book)
    for part in remaining_parts:
        add_part(book.data_dir, source_table.name, part)
    with stopped_at_commit(book.warehouse):
        run(query, book)
    return book, run(query, book).toArrow()


@pytest.fixture(scope="module")
def stopped_runs(spark, sample_books, tmp_path_factory):
    """Run all streams concurrently with injected failures, each in its own warehouse."""
    sample_dir = sample_books / "sf0.001"
    base_dir = tmp_path_factory.mktemp("streams")
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(run_with_stops, name, spark, sample_dir, base_dir / name)
            for name in CASES
        }


def test_late_arriving_earlier_request_reassigns_offer_to_its_contract(make_book):
    def make_offer_rows(request_id, contract_id):
        values = {
            "offer_id": "F",
            "contract_id": contract_id,
            "offer_amount": Decimal(request_id),
        }
        return [make_app_request(request_id, "offer", **values)]

    def route_offers():
        return collect_by_key(
            run(streams.stream_offer_routing, book), "contract_id", "best_amount"
        )

    book = make_book({inputs.APP_REQUESTS: make_offer_rows(9, 1)})
    assert route_offers() == {1: 9}
    write_table(book.data_dir, inputs.APP_REQUESTS, make_offer_rows(5, 2))
    assert route_offers() == {2: 5}


def test_stored_event_is_never_overwritten(make_book):
    book = make_book({inputs.LOAN_EVENTS: [event("came first", 1, 1, "key")]})
    run(streams.stream_journal_dedup, book)
    write_table(
        book.data_dir, inputs.LOAN_EVENTS, [event("happened first", 1, 9_000, "key")]
    )
    assert collect_sorted_tuples(
        run(streams.stream_journal_dedup, book), "event_id"
    ) == [("came first",)]


def test_late_arriving_file_is_loaded_under_its_export_date(make_book):
    path_template = "agent/{}/b01/CONTRACT_STATES.ndjson"
    book = make_book(
        files={path_template.format("2025-06-20"): '{"STATE_ID": 0, "CODE": "new"}\n[]'}
    )
    run(streams.stream_land_exports, book)
    late_files = {path_template.format("2025-06-19"): '{"STATE_ID": 0, "CODE": "old"}'}
    write_files(book.settings.landing_dir, late_files)
    assert run(streams.stream_land_exports, book).count() == 2
    loaded_at_by_code = collect_by_key(book.read(inputs.STATES), "code", "loaded_at")
    assert loaded_at_by_code == {"new": hours_ago(2), "old": hours_ago(26)}
    assert collect_sorted_tuples(book.warehouse.read(QUARANTINE), "line_text") == [
        ("[]",)
    ]


def test_alerts_are_emitted_as_each_branch_export_arrives(make_book):
    def make_branch_export(branch: int) -> dict[str, str]:
        row = {
            "CONTRACT_ID": branch,
            "CONTRACT_STATE": 0,
            "PLAN_CLOSE_DATE": "2025-06-20",
        }
        return {
            f"agent/2025-06-20/b{branch}/CONTRACTS.ndjson": f"{json.dumps(row)}\n" * 2
        }

    book = make_book(files=make_branch_export(1))
    run(routines.follow_exports, book)
    assert collect_sorted_tuples(book.warehouse.read(OUTBOX), "contract_id") == [(1,)]
    write_files(book.settings.landing_dir, make_branch_export(2))
    run(routines.follow_exports, book)
    assert collect_sorted_tuples(book.warehouse.read(OUTBOX), "contract_id") == [
        (1,),
        (2,),
    ]


def test_streams_read_ingested_contracts_only_after_commit(make_book):
    due_today = {"contract_id": 2, "contract_state": 0, "plan_close_date": TODAY}
    book = make_book(
        {inputs.CONTRACTS: [loan(1)]}, make_export_file(1, "CONTRACTS", due_today)
    )
    with stopped_at_commit(book.warehouse):
        run(ingest.land_snapshot, book)
    assert collect_sorted_tuples(
        run(streams.stream_current_loans, book), "contract_id"
    ) == [(1,)]
    run(ingest.land_snapshot, book)
    assert collect_sorted_tuples(
        run(streams.stream_current_loans, book), "contract_id"
    ) == [(1,), (2,)]
    assert collect_sorted_tuples(run(streams.stream_alerts, book), "contract_id") == [
        (2,)
    ]


def test_policy_deviation_stream_processes_submitted_inspection(make_book):
    tables = {
        inputs.CONTRACTS: [loan(1, deposit_sum=150_001)],
        inputs.APP_REQUESTS: [form(1)],
    }
    book = make_book({**tables, inputs.VEHICLE_CATALOG: CATALOG})
    run(inspections.assessment_submit, book)
    deviations_df = run(streams.stream_policy_deviations, book)
    assert collect_by_key(deviations_df, "contract_id", "reason") == {
        1: "over_max_loan"
    }


def test_event_counts_include_daily_run_events(make_book):
    book = make_book(
        {inputs.CONTRACTS: [loan(1, -6)], inputs.LOAN_EVENTS: [event("given", 2, 1)]}
    )
    run(day.daily_run, book, attempts=1)
    counts_df = run(streams.stream_event_counts, book)
    counts = collect_by_key(counts_df, "event_type", "event_count", "contracts")
    assert counts == {"ALERT_SENT": (2, 2), "STATUS_CHANGE": (1, 1)}


def test_stream_deduplicates_against_keys_from_other_jobs_without_scanning_journal(
    make_book,
):
    book = make_book({inputs.CONTRACTS: [loan(1, 0)]})
    [(key,)] = collect_sorted_tuples(run(day.daily_alerts, book), "idempotency_key")
    write_table(
        book.data_dir,
        inputs.LOAN_EVENTS,
        [event("old", 1, 500, key), event("new", 1, 1)],
    )
    with patch.object(
        Warehouse, "_load", autospec=True, side_effect=Warehouse._load
    ) as load_spy:
        journal_df = run(streams.stream_journal_dedup, book)
    assert collect_sorted_tuples(journal_df, "idempotency_key") == [(key,), ("new",)]
    *micro_batch_reads, _ = (
        call.args[2] for call in load_spy.call_args_list if call.args[1] is JOURNAL
    )
    assert micro_batch_reads and not any(micro_batch_reads)


def test_journal_stream_keeps_earliest_event_in_batch_and_never_overwrites_it(
    make_book,
):
    batch_events = [event(f"{age} hours old", 1, age, "key") for age in (1, 3, 2)]
    book = make_book({inputs.LOAN_EVENTS: batch_events})
    assert collect_sorted_tuples(
        run(streams.stream_journal_dedup, book), "event_id"
    ) == [("3 hours old",)]
    write_table(
        book.data_dir, inputs.LOAN_EVENTS, [event("late", 1, 9, "key"), *batch_events]
    )
    assert collect_sorted_tuples(
        run(streams.stream_journal_dedup, book), "event_id"
    ) == [("3 hours old",)]


def test_replayed_batch_is_deduplicated_against_events_stored_since_it_was_planned(
    make_book,
):
    book = make_book({inputs.LOAN_EVENTS: [event("once", 1, 1)]})
    with stopped_at_commit(book.warehouse):
        run(streams.stream_journal_dedup, book)
    run(day.journal_append_dedup, book, attempts=1)
    assert collect_sorted_tuples(
        run(streams.stream_journal_dedup, book), "event_id"
    ) == [("once",)]
