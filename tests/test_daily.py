"""Tests for the daily run's outputs and its idempotency across reruns and restarts."""

from dataclasses import replace
from decimal import Decimal

import pytest

from pledgebook import Book
from pledgebook.errors import ConfigError
from pledgebook.plans import daily
from pledgebook.queries import day, realization, streams
from pledgebook.sources.inputs import (
    ASSESSMENTS,
    CONTRACTS,
    LOAN_EVENTS,
    TERMS,
    VEHICLE_CATALOG,
)
from pledgebook.sources.outputs import JOURNAL, OUTBOX, PRICES
from tests.support import (
    CATALOG,
    TODAY,
    collect_by_key,
    days_ago,
    event,
    hours_ago,
    inspection,
    later,
    loan,
    make_pledges,
    make_raw_row,
    collect_dicts,
    run,
    stopped_at_commit,
    collect_sorted_tuples,
)


@pytest.fixture
def book(make_book):
    offsets = {1: -7, 2: -6, 3: 2, 4: 16, 5: 32, 6: 46, 7: None}
    tariff = {
        "deposit_perc": Decimal(3),
        "penalty_perc": Decimal("0.1"),
        "penalty_days": 6,
    }
    return make_book(
        {
            CONTRACTS: [
                *map(loan, offsets, offsets.values()),
                loan(8, 2, contract_state=1),
            ],
            TERMS: [make_raw_row(id_term=1, contract_id=6, **tariff)],
            VEHICLE_CATALOG: CATALOG,
            ASSESSMENTS: [
                inspection("A", 6, 40),
                inspection("B", 1, 3, max_loan=Decimal(900)),
            ],
            LOAN_EVENTS: [event("today", 3, 2), event("yesterday", 2, 2.01)],
            **make_pledges({5: "Avrelo One", 6: "Avrelo One"}),
        }
    )


def collect_outputs(book: Book) -> list:
    return [
        collect_sorted_tuples(book.warehouse.read(table))
        for table in (JOURNAL, OUTBOX, PRICES)
    ]


def test_daily_run_writes_events_messages_and_prices_idempotently(book):
    attempts_df = run(day.daily_run, book).drop("duration_ms")
    assert collect_sorted_tuples(attempts_df) == [
        (1, 7, False, 7, 1, 9, 2),
        (2, 7, False, 0, 8, 9, 2),
    ]
    assert collect_sorted_tuples(
        book.warehouse.read(JOURNAL), "contract_id", "event_type"
    ) == [
        (1, "POLICY_DEVIATION"),
        (2, "ALERT_SENT"),
        (2, "STATUS_CHANGE"),
        (3, "STATUS_CHANGE"),
        (4, "PRE_MARKETING_START"),
        (5, "REALIZATION_START"),
        (6, "ALERT_SENT"),
    ]
    prices_df = book.warehouse.read(PRICES)
    assert collect_by_key(
        prices_df, "contract_id", "floor_price", "realization_price", "balance_amount"
    ) == {
        5: (850, None, None),
        6: (850, 1_972, 1_000 + 75 + 40),
    }

    outbox = collect_dicts(book.warehouse.read(OUTBOX))
    texts = {(row["message_kind"], row["recipient"]): row["text"] for row in outbox}
    assert len(texts) == len(outbox) == 10
    assert "expires in 6 day(s)" in texts[1, "manager"]
    assert "photograph" in texts[3, "assessor"] and "photograph" in texts[3, "owner"]
    assert "New price: 1873.40" in texts[6, "owner"]
    assert "1 synthetic" in texts[11, "owner"] and "Warning" not in texts[11, "owner"]
    assert "100.00 too much" in texts[12, "owner"]
    assert not any("1115" in text for text in texts.values())


def test_restarts_after_failure_in_each_step_match_uninterrupted_run(book, tmp_path):
    baseline_settings = replace(book.settings, warehouse_dir=str(tmp_path / "unbroken"))
    baseline_book = Book(book.spark, book.data_dir, baseline_settings)
    daily.run_day(baseline_book)

    for commit_number, step in [
        (1, "alerts"),
        (2, "deviations"),
        (2, "prices"),
        (2, "digest"),
    ]:
        with stopped_at_commit(book.warehouse, commit_number) as exc_info:
            daily.run_day(book)
        assert exc_info.value.step == step
        assert book.warehouse.has_table(PRICES) == (step == "digest")
    daily.run_day(book)
    assert collect_outputs(book) == collect_outputs(baseline_book)


def test_stale_data_is_reported_without_failing_the_run(make_book):
    book = make_book({CONTRACTS: [loan(1, 0, loaded_at=hours_ago(26.01))]})
    summary = daily.run_day(book)
    assert (summary.is_stale, summary.events_written) == (True, 1)
    digest = collect_by_key(book.warehouse.read(OUTBOX), "message_kind", "text")[11]
    assert "no load for over 26 hours" in digest and "synthetic" not in digest


def test_pricing_snapshot_preserves_other_dates(book):
    for days in (0, 1, 1):
        run(realization.daily_pricing_snapshot, later(book, days=days))
    prices_df = book.warehouse.read(PRICES).filter("contract_id = 6")
    assert collect_by_key(prices_df, "calc_date", "realization_price") == {
        TODAY: 1_972,
        days_ago(-1): 1_970,
    }


def test_pricing_backfill_uses_point_in_time_inspections(make_book):
    book = make_book({CONTRACTS: [loan(1, 34)], ASSESSMENTS: [inspection("A", 1, 1)]})
    run(realization.pricing_history_backfill, book)
    history_df = run(realization.pricing_history_backfill, book)
    prices = collect_by_key(history_df, "days_since_default", "realization_price")
    assert prices == {0: None, 1: 1_998, 2: 1_996}


def test_missed_alerts_are_backfilled_with_original_dates(make_book):
    book = make_book({CONTRACTS: [loan(1, 3)], LOAN_EVENTS: [event("sent", 1, 48)]})
    missed_alerts = [
        (days_ago(3), "ALERT_SENT"),
        (days_ago(1), "ALERT_SENT"),
        (days_ago(1), "STATUS_CHANGE"),
    ]
    for expected in (missed_alerts, []):
        alerts_df = run(day.alert_catch_up, book, first_day=days_ago(3))
        assert collect_sorted_tuples(alerts_df, "alert_date", "event_type") == expected
    assert (
        collect_sorted_tuples(book.warehouse.read(JOURNAL), "event_date", "event_type")
        == missed_alerts
    )
    with pytest.raises(ConfigError, match="is empty"):
        run(day.alert_catch_up, book, first_day=TODAY, last_day=days_ago(1))


@pytest.mark.parametrize(
    "job", [day.daily_alerts, day.alert_catch_up, streams.stream_alerts]
)
def test_standalone_alert_jobs_include_vehicle_and_prices(book, job):
    run(job, book)
    [(text,)] = collect_sorted_tuples(
        book.warehouse.read(OUTBOX).filter("message_kind = 6"), "text"
    )
    for line in (
        "Vehicle: avrelo one",
        "price: 1972.00",
        "Floor: 850.00",
        "New price: 1873.40",
    ):
        assert line in text


def test_missed_alert_uses_prices_as_of_alert_date(make_book):
    tables = {CONTRACTS: [loan(1, 40)], ASSESSMENTS: [inspection("A", 1, 5)]}
    book = make_book(
        {**tables, VEHICLE_CATALOG: CATALOG, **make_pledges({1: "Avrelo One"})}
    )
    messages_df = run(day.missed_alert_messages, book)
    assert collect_by_key(
        messages_df, "message_kind", "alert_date", "realization_price", "floor_price"
    ) == {
        4: (days_ago(8), None, 850),
        5: (days_ago(1), 1_986, 850),
    }
    assert run(day.missed_alert_messages, book).count() == 0
    assert book.warehouse.read(OUTBOX).count() == 4


def test_retried_append_deduplicates_by_idempotency_key(make_book):
    events = [
        event("b", 1, 30, "key"),
        event("a", 1, 1, "key"),
        event("c", 1, 1, "KEY"),
    ]
    book = make_book({LOAN_EVENTS: events * 2})
    with stopped_at_commit(book.warehouse):
        run(day.journal_append_dedup, book)
    result_df = run(day.journal_append_dedup, book)
    assert collect_by_key(result_df, "event_id", "dropped_rows") == {"b": 3, "c": 1}
    [journal_dir] = book.warehouse.live_folders(JOURNAL)
    assert book.files.children(journal_dir) == [
        f"event_date={days_ago(2)}",
        f"event_date={TODAY}",
    ]


def test_renders_all_message_kinds(spark, sample_books):
    messages = collect_dicts(
        day.outbox_message_render(spark, str(sample_books / "sf0.01"))
    )
    assert {message["message_kind"] for message in messages} == set(range(1, 14))
    keys = {
        (message["message_kind"], message["subject"], message["recipient"])
        for message in messages
    }
    assert len(keys) == len(messages)
    for message in messages:
        assert message["body"]
        assert len(message["buttons"]) == (2 if message["message_kind"] == 8 else 0)
        if message["contract_id"] is not None:
            assert message["card_link"] == f"/loan?id={message['contract_id']}"
