"""Tests for the raw layer across multiple snapshot loads."""

from pledgebook import Book
from pledgebook.plans import canonical, views
from pledgebook.queries import raw_layer
from pledgebook.sources.inputs import (
    CONTRACTS,
    FIELD_VALUES,
    OPERATIONS,
    VEHICLE_CATALOG,
)
from pledgebook.sources.outputs import CURRENT_TABLES, LEDGER, LEDGER_LOADS
from pledgebook.sources.scratch import materialize
from tests.support import (
    CATALOG,
    collect_by_key,
    hours_ago,
    loan,
    get_physical_plan,
    make_pledges,
    make_raw_row,
    run,
    stopped_at_commit,
    collect_sorted_tuples,
    write_table,
)

FIRST = hours_ago(49)
SECOND = hours_ago(25)
THIRD = hours_ago(1)


def make_loan_snapshot(loaded_at, cents_by_contract: dict) -> list[dict]:
    return [
        loan(key, deposit_sum=cents, loaded_at=loaded_at)
        for key, cents in cents_by_contract.items()
    ]


def test_reuses_published_tables_and_merges_new_rows(make_book):
    book = make_book(
        {
            CONTRACTS: make_loan_snapshot(FIRST, {1: 10, 2: 20})
            + make_loan_snapshot(THIRD, {1: None}) * 2
        }
    )

    def get_current_amounts():
        return collect_by_key(views.contracts(book), "contract_id", "deposit_sum")

    canonical.publish_current_tables(book)
    assert (
        book.warehouse.read(CURRENT_TABLES[CONTRACTS]).columns == CONTRACTS.schema.names
    )
    assert "Exchange" not in get_physical_plan(views.contracts(book))
    assert get_current_amounts() == {1: None, 2: 20}

    write_table(book.data_dir, CONTRACTS, make_loan_snapshot(THIRD, {3: 30}))
    assert get_current_amounts() == {1: None, 2: 20, 3: 30}
    assert "GreaterThanOrEqual(loaded_at" in get_physical_plan(views.contracts(book))

    write_table(book.data_dir, CONTRACTS, make_loan_snapshot(SECOND, {1: 11, 2: 21}))
    assert get_current_amounts() == {1: None, 2: 21, 3: 30}
    canonical.publish_current_tables(book)
    assert get_current_amounts() == {1: None, 2: 21, 3: 30}


def test_value_moved_to_another_field_is_no_longer_a_vin(make_book):
    field_values = [
        make_raw_row(id=1, id_obj=1, id_field=12, field_value="QQ1", loaded_at=FIRST),
        make_raw_row(id=1, id_obj=1, id_field=99, field_value="QQ1"),
    ]
    assert (
        collect_sorted_tuples(
            views.read_vehicle_attributes(make_book({FIELD_VALUES: field_values}))
        )
        == []
    )


def test_contract_missing_from_one_snapshot_is_deleted_and_reinserted_with_same_version(
    make_book,
):
    snapshots = [
        make_loan_snapshot(FIRST, {1: 10, 2: 20}),
        make_loan_snapshot(SECOND, {2: None}) * 2,
        make_loan_snapshot(THIRD, {1: 10, 2: 20}),
    ]
    book = make_book({CONTRACTS: sum(snapshots, [])})
    assert collect_sorted_tuples(run(raw_layer.snapshot_changes, book)) == [
        (1, SECOND, FIRST, "deleted", None),
        (1, THIRD, SECOND, "inserted", None),
        (2, SECOND, FIRST, "updated", "deposit_sum"),
        (2, THIRD, SECOND, "updated", "deposit_sum"),
    ]
    history_df = run(raw_layer.contract_version_history, book)
    assert collect_sorted_tuples(
        history_df, "contract_id", "version_no", "valid_from", "valid_to", "loads"
    ) == [
        (1, 1, FIRST, None, 2),
        (2, 1, FIRST, SECOND, 1),
        (2, 2, SECOND, THIRD, 1),
        (2, 3, THIRD, None, 1),
    ]


def test_ledger_merge_resumes_after_failure_and_is_idempotent(make_book):
    amounts_by_load = {
        FIRST: {1: 5, 2: 5, 3: 5},
        SECOND: {1: None, 3: 5},
        THIRD: {1: 5, 2: 5},
    }
    rows = [
        make_raw_row(op_id=key, op_sum=amounts_by_load[ts][key], loaded_at=ts)
        for ts in amounts_by_load
        for key in amounts_by_load[ts]
    ]
    book = make_book({OPERATIONS: rows})
    with stopped_at_commit(book.warehouse, 2):
        canonical.merge_ledger(book)
    assert collect_sorted_tuples(book.warehouse.read(LEDGER_LOADS), "loaded_at") == [
        (FIRST,)
    ]

    ledger_df = canonical.merge_ledger(book)
    assert collect_by_key(
        ledger_df, "op_id", "last_loaded_at", "is_deleted", "was_corrected"
    ) == {
        1: (THIRD, False, True),
        2: (THIRD, False, False),
        3: (SECOND, True, False),
    }
    folders_before_rerun = book.warehouse.live_folders(LEDGER)
    canonical.merge_ledger(book)
    assert book.warehouse.live_folders(LEDGER) == folders_before_rerun
    assert collect_sorted_tuples(
        book.warehouse.read(LEDGER_LOADS), "loaded_at"
    ) == list(zip(amounts_by_load))


def test_reads_raw_table_from_nested_directories(spark, make_book, tmp_path):
    flat_book = make_book({CONTRACTS: make_loan_snapshot(FIRST, {1: 10})})
    contracts_df = flat_book.read(CONTRACTS)
    contracts_df.write.parquet(f"{tmp_path}/nested/{CONTRACTS.name}.parquet/night=1")
    assert collect_sorted_tuples(
        Book(spark, f"{tmp_path}/nested", flat_book.settings).read(CONTRACTS)
    ) == collect_sorted_tuples(contracts_df)


def test_renewal_is_retained_when_later_load_changes_operation_code(make_book):
    def make_payment(op_id, code, loaded_at):
        return make_raw_row(
            op_id=op_id, deposit_id=op_id, op_vid=code, loaded_at=loaded_at
        )

    book = make_book(
        {CONTRACTS: list(map(loan, [1, 2, 3])), OPERATIONS: [make_payment(1, 0, FIRST)]}
    )
    canonical.publish_operation_versions(book)
    write_table(
        book.data_dir,
        OPERATIONS,
        [make_payment(1, 1, SECOND), make_payment(2, 0, SECOND)],
    )
    for expect_raw_scan in (True, False):
        loans_df = views.with_renewal(book, views.contracts(book))
        assert collect_by_key(loans_df, "contract_id", "payments") == {1: 1, 2: 1, 3: 0}
        assert (
            any(OPERATIONS.name in path for path in loans_df.inputFiles())
            == expect_raw_scan
        )
        canonical.publish_operation_versions(book)


def test_load_is_merged_again_when_branch_data_arrives_late(make_book):
    def make_branch_rows(source_blob, cents_by_op):
        return [
            make_raw_row(op_id=key, op_sum=cents, source_blob=source_blob)
            for key, cents in cents_by_op.items()
        ]

    earlier_rows = [
        make_raw_row(op_id=key, op_sum=5, loaded_at=FIRST) for key in (1, 2)
    ]
    book = make_book({OPERATIONS: earlier_rows + make_branch_rows("b1", {1: 5, 4: 1})})
    canonical.merge_ledger(book)
    write_table(book.data_dir, OPERATIONS, make_branch_rows("b2", {2: 6, 3: 7, 4: 2}))
    ledger_df = canonical.merge_ledger(book)
    assert collect_by_key(
        ledger_df, "op_id", "op_sum", "is_deleted", "was_corrected"
    ) == {
        1: (5, False, False),
        2: (6, False, True),
        3: (7, False, False),
        4: (2, False, True),
    }
    single_run_df = raw_layer.operations_incremental_merge(book.spark, book.data_dir)
    assert collect_sorted_tuples(ledger_df) == collect_sorted_tuples(single_run_df)


def test_duplicate_id_within_a_load_counts_as_one_load_and_keeps_row_from_last_file(
    make_book,
):
    rows = [loan(1, deposit_sum=cents, source_blob=f"b{cents}") for cents in (1, 3, 2)]
    book = make_book({CONTRACTS: rows})
    lineage_df = run(raw_layer.snapshot_dedup, book)
    assert collect_sorted_tuples(
        lineage_df, "source_blob", "raw_rows", "loads_seen"
    ) == [("b3", 3, 1)]
    assert collect_sorted_tuples(views.contracts(book), "deposit_sum") == [(3,)]


def test_vehicle_lookup_uses_published_table_unless_stale(make_book):
    pledge_tables = make_pledges({1: "Avrelo One", 2: "Brontek Mule"})
    book = make_book(
        {CONTRACTS: [loan(1), loan(2)], VEHICLE_CATALOG: CATALOG, **pledge_tables}
    )

    def get_make_and_rebuilt_flag(contract_id):
        contract_df = materialize(
            views.contracts(book).filter(f"contract_id = {contract_id}")
        )
        enriched_df = views.with_vehicle_of_few(book, contract_df)
        return enriched_df.first().vehicle_make, FIELD_VALUES.name in str(
            enriched_df.inputFiles()
        )

    canonical.publish_vehicles(book)
    assert get_make_and_rebuilt_flag(2) == ("brontek", False)
    reassigned_row = make_raw_row(
        id=2, id_obj=1, id_field=10, field_value="Brontek Mule", loaded_at=hours_ago(0)
    )
    write_table(book.data_dir, FIELD_VALUES, [reassigned_row])
    assert [get_make_and_rebuilt_flag(n) for n in (1, 2)] == [
        ("brontek", True),
        (None, True),
    ]
