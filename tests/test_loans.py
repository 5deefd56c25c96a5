"""Tests for loan status, renewals and the registry, using contracts with known expected results."""

from decimal import Decimal

import pytest

from pledgebook import Policy
from pledgebook.errors import ConfigError
from pledgebook.functions.status import (
    next_action,
    register_sql_functions,
    roles_for_offset,
    status_for_offset,
)
from pledgebook.operators.registry import SearchCriteria
from pledgebook.queries import loans, renewals
from pledgebook.sources.inputs import CONTRACTS, OPERATIONS, STATES, VEHICLE_CATALOG
from tests.support import (
    collect_by_key,
    days_ago,
    evaluate,
    hours_ago,
    loan,
    get_physical_plan,
    make_pledges,
    make_raw_row,
    run,
    collect_sorted_tuples,
)

OFFSETS = range(-10, 71)
EXPECTED_STATUSES = [
    *["active"] * 4,
    *["attention"] * 8,
    *["overdue"] * 14,
    *["premarketing"] * 16,
    *["realization"] * 39,
]


def test_status_for_every_offset_in_dataframe_api_and_sql(spark):
    assert (
        evaluate(
            spark, lambda offset: status_for_offset(offset, Policy()), OFFSETS, "int"
        )
        == EXPECTED_STATUSES
    )
    register_sql_functions(spark, Policy())
    sql_df = spark.sql(
        """SELECT id, loan_status(loan_offset_days(DATE '2025-06-20' - int(id), DATE '2025-06-20'))
        FROM range(-10, 71)"""
    )
    assert collect_sorted_tuples(sql_df) == list(zip(OFFSETS, EXPECTED_STATUSES))


def test_milestones_notify_only_the_owner(spark):
    expected = {
        -7: [],
        1: ["manager"],
        2: ["manager", "owner"],
        16: ["assessor", "owner"],
        39: ["owner"],
        40: ["assessor", "owner"],
        46: ["owner"],
        62: ["owner"],
    }
    actual = evaluate(
        spark, lambda offset: roles_for_offset(offset, Policy()), expected, "int"
    )
    assert actual == list(expected.values())


def test_loan_without_due_date_is_not_marked_overdue(spark):
    assert evaluate(
        spark, lambda offset: status_for_offset(offset, Policy()), [None], "int"
    ) == [None]
    assert evaluate(spark, lambda x: next_action(x, Policy()), [None], "int") == [
        "fix_due_date"
    ]


@pytest.fixture
def renewed_book(make_book):
    def make_operation(op_id, contract_id, op_code, age_days):
        return make_raw_row(
            op_id=op_id,
            deposit_id=contract_id,
            op_vid=op_code,
            op_date=days_ago(age_days),
        )

    contracts = [
        loan(1, loaded_at=hours_ago(25)),
        loan(1, contract_state=1),
        loan(2, id_prev_contract=1, contract_num="AB-17%"),
        loan(3, 20, contract_num="AB-170", deposit_sum=700_050),
        loan(4, id_prev_contract=2),
        loan(5, None),
    ]
    operations = [
        make_operation(1, 3, 0, 30),
        make_operation(2, 4, 0, 6),
        make_operation(3, 4, 0, 2),
        make_operation(4, 5, 2, 1),
    ]
    return make_book(
        {
            CONTRACTS: contracts,
            OPERATIONS: operations * 2,
            STATES: [make_raw_row(state_id=0, code="OPEN")],
        }
    )


def test_detects_reopen_and_payment_renewals_without_double_counting(renewed_book):
    renewals_df = run(renewals.renewal_detect, renewed_book)
    assert collect_by_key(
        renewals_df, "contract_id", "by_reopen", "payments", "renewed_date"
    ) == {
        1: (False, 0, None),
        2: (True, 0, days_ago(9)),
        3: (False, 1, days_ago(30)),
        4: (True, 2, days_ago(2)),
        5: (False, 0, None),
    }


def test_renewal_codes_can_be_overridden_but_cannot_be_empty(renewed_book):
    report_df = run(
        renewals.renewal_discovery_report, renewed_book, renewal_codes=[0, 2]
    )
    assert collect_by_key(report_df)["open_repaid"] == 3
    with pytest.raises(ConfigError, match="renewal_codes"):
        run(renewals.renewal_discovery_report, renewed_book, renewal_codes=[])


def test_canonical_loans_are_published_as_a_view(spark, renewed_book):
    run(loans.canonical_loans, renewed_book)
    assert collect_by_key(
        spark.table("canonical_loans"), "contract_id", "status_raw", "status"
    ) == {
        2: ("OPEN", "active"),
        3: ("OPEN", "premarketing"),
        4: ("OPEN", "active"),
        5: ("OPEN", None),
    }


def test_canonical_loans_use_predicate_pushdown_and_column_pruning(renewed_book):
    plan = get_physical_plan(run(loans.canonical_loans, renewed_book))
    assert "EqualTo(op_vid,0)" in plan
    assert "note#" not in plan and "op_info#" not in plan


def test_thresholds_come_from_the_policy(make_book):
    book = make_book(
        {CONTRACTS: [loan(1, 5), loan(2, 6)]}, policy=Policy(overdue_from=6)
    )
    statuses = collect_by_key(run(loans.loan_registry, book), "contract_id", "status")
    assert statuses == {1: "attention", 2: "overdue"}


def test_search_matches_terms_literally_and_requires_all_criteria(renewed_book):
    searches = [
        SearchCriteria("literal", term="b-17%"),
        SearchCriteria("both", term="17"),
        SearchCriteria("large", renewed=True, min_amount=Decimal("7000.50")),
    ]
    matches_df = run(loans.registry_search, renewed_book, searches=searches)
    assert collect_sorted_tuples(
        matches_df, "search_name", "list_position", "contract_id"
    ) == [
        ("both", 1, 3),
        ("both", 2, 2),
        ("large", 1, 3),
        ("literal", 1, 2),
    ]


def test_vehicle_text_is_parsed_by_longest_matching_make(make_book):
    texts = {
        1: " LAND  Rover  Mk 2",
        2: "Land Cruiser",
        3: "Landau 3",
        4: "land rover",
        5: "  ",
    }
    catalog = [
        {"entry_no": entry_no, "make": make, "model": "any"}
        for entry_no, make in enumerate(["Land", "Land Rover", "land  rover "])
    ]
    book = make_book(
        {CONTRACTS: list(map(loan, texts)), VEHICLE_CATALOG: catalog}
        | make_pledges(texts)
    )
    vehicles_df = run(loans.canonical_vehicles, book)
    assert collect_by_key(
        vehicles_df, "contract_id", "vehicle_make", "vehicle_model", "parse_class"
    ) == {
        1: ("land rover", "mk 2", "parsed"),
        2: ("land", "cruiser", "parsed"),
        3: (None, None, "unparsed"),
        4: ("land rover", None, "parsed"),
        5: (None, None, "empty"),
    }
