"""End-to-end tests for the nightly refresh: landing, the daily run, restarts and late exports."""

from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pledgebook import Book
from pledgebook.errors import StepFailedError
from pledgebook.queries.day import nightly_refresh
from pledgebook.sources.inputs import ASSESSMENTS, CONTRACTS, VEHICLE_CATALOG
from pledgebook.sources.outputs import JOURNAL, OUTBOX, PRICES, QUARANTINE
from tests.support import (
    CATALOG,
    collect_by_key,
    days_ago,
    make_export_file,
    inspection,
    loan,
    make_pledges,
    run,
    stopped_at_commit,
    collect_sorted_tuples,
    write_files,
)


def make_exported_contract(
    contract_id: int | None, offset_days: int, state: int = 0
) -> dict:
    row = {"contract_id": contract_id, "contract_state": state, "deposit_sum": 100_000}
    return row | {"plan_close_date": days_ago(offset_days)}


@pytest.fixture
def book(make_book):
    tables = {
        CONTRACTS: [loan(1, 31), loan(2, 5), loan(3, 0), loan(5, 0, contract_state=1)],
        VEHICLE_CATALOG: CATALOG,
        ASSESSMENTS: [inspection("A", 1, 40)],
        **make_pledges({1: "Avrelo One"}),
    }
    rows = [
        make_exported_contract(1, 32),
        make_exported_contract(2, 5, 1),
        make_exported_contract(1, 0),
        make_exported_contract(None, 0),
        make_exported_contract(4, 2),
    ]
    return make_book(tables, make_export_file(1, "CONTRACTS", *rows))


def test_nightly_refresh_processes_newly_landed_data(book):
    assert collect_by_key(run(nightly_refresh, book)) == {
        1: (True, "premarketing", "realization", ["REALIZATION_START"], 850, 2_000),
        2: (True, "overdue", "not_open", [], None, None),
        3: (False, "attention", "attention", ["ALERT_SENT"], None, None),
        4: (True, "not_open", "overdue", ["ALERT_SENT", "STATUS_CHANGE"], None, None),
    }
    assert collect_sorted_tuples(book.warehouse.read(QUARANTINE), "reason") == [
        ("null_id",),
        ("repeated_id",),
    ]

    write_files(
        book.settings.landing_dir,
        make_export_file(2, "CONTRACTS", make_exported_contract(6, 1)),
    )
    rerun_events = collect_by_key(
        run(nightly_refresh, book), "contract_id", "new_events"
    )
    assert rerun_events == {1: [], 3: [], 4: [], 6: ["ALERT_SENT"]}


def test_restarted_refresh_matches_uninterrupted_run(book, tmp_path):
    baseline_book = Book(
        book.spark, book.data_dir, replace(book.settings, warehouse_dir=f"{tmp_path}/w")
    )
    run(nightly_refresh, baseline_book)
    for commit_number, step in [(1, "land"), (2, "alerts")]:
        with stopped_at_commit(book.warehouse, commit_number) as exc_info:
            run(nightly_refresh, book)
        assert exc_info.value.step == step
    run(nightly_refresh, book)
    for table in (CONTRACTS, QUARANTINE, JOURNAL, OUTBOX, PRICES):
        assert collect_sorted_tuples(
            book.warehouse.read(table)
        ) == collect_sorted_tuples(baseline_book.warehouse.read(table))


def test_raw_schema_mismatch_aborts_refresh_before_landing(book):
    mismatched_table = pa.table({"state_id": ["0"]})
    pq.write_table(
        mismatched_table, f"{book.data_dir}/raw_contract_states.parquet/part-0.parquet"
    )
    with pytest.raises(StepFailedError, match="state_id string"):
        run(nightly_refresh, book)
    assert not book.warehouse.has_table(CONTRACTS)
