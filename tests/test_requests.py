"""Tests for inspection forms, offers and decisions, from the request log to the loan card."""

from decimal import Decimal

import pytest

from pledgebook import Policy
from pledgebook.operators import joins
from pledgebook.plans import marts, requests
from pledgebook.queries import inspections, loans, realization
from pledgebook.sources.inputs import (
    APP_REQUESTS,
    ASSESSMENTS,
    CONTRACTS,
    LOAN_EVENTS,
    LOAN_LISTINGS,
    OFFERS,
    VEHICLE_CATALOG,
)
from pledgebook.sources.outputs import (
    JOURNAL,
    LOAN_CARDS,
    OUTBOX,
    REJECTED_REQUESTS,
    SCORED_FORMS,
    BLOCKED_FORMS,
)
from tests.support import (
    CATALOG,
    make_app_request,
    assert_matches_sql,
    collect_by_key,
    days_ago,
    event,
    form,
    hours_ago,
    loan,
    make_pledges,
    collect_dicts,
    run,
    stopped_at_commit,
    write_table,
)

ONE_LOAN = {
    CONTRACTS: [loan(1, 40)],
    VEHICLE_CATALOG: CATALOG,
    **make_pledges({1: "Avrelo One"}),
}


def offer(request_id: int, offer_id: str, amount: str) -> dict:
    values = {"contract_id": 1, "offer_id": offer_id, "offer_amount": Decimal(amount)}
    return make_app_request(request_id, "offer", **values)


def test_submit_assessments_processes_each_form_exactly_once(make_book):
    input_factors = [
        ("body", "5"),
        ("mileage", "150000"),
        ("body", "2"),
        ("owners", "0"),
        ("dent", "1"),
    ]
    forms = [
        form(1, input_factors),
        form(2, model="Unlisted", vin=" -", no_vin_reason="rusted", plate="ab 12"),
        form(3, make="Brontek", model="Mule"),
        form(4, [("not_running", "0"), ("not_running", "1")]),
        form(5, photo_types=["inspection"] * 3 + [None]),
        form(6, vin=None, plate="ab 12"),
    ]
    book = make_book({**ONE_LOAN, APP_REQUESTS: forms * 2})
    with stopped_at_commit(book.warehouse):
        requests.submit_assessments(book)
    assert requests.submit_assessments(book).count() == 2
    assert requests.submit_assessments(book).count() == 0

    assessments = collect_by_key(
        book.read(ASSESSMENTS), "vehicle_id", "max_loan", "applied_factors"
    )
    expected_factors = [
        {
            "factor_id": "body",
            "entered": "2",
            "weight": 1,
            "discount": Decimal("-0.03"),
        },
        {
            "factor_id": "mileage",
            "entered": "150000",
            "weight": 1,
            "discount": Decimal("-0.05"),
        },
    ]
    assert assessments == {
        "QQ1": (1_380, expected_factors),
        "VEH-20250620-AB12": (None, []),
    }
    assert collect_by_key(
        book.warehouse.read(REJECTED_REQUESTS), "request_id", "verdict"
    ) == {
        3: "red_class",
        4: "not_running",
        5: "bad_photos",
        6: "no_identity",
    }
    event_counts = collect_by_key(
        book.warehouse.read(JOURNAL).groupBy("event_type").count()
    )
    assert event_counts == {"ASSESSMENT": 2, "POLICY_DEVIATION": 1}
    recipients = collect_by_key(
        book.warehouse.read(OUTBOX), "message_kind", "recipient"
    )
    assert recipients == {10: "owner", 12: "owner"}


def test_offer_below_floor_price_requires_confirmed_decision(make_book):
    request_log = [
        offer(1, "low", "849.99"),
        offer(2, "fair", "850"),
        offer(3, "low", "999"),
        offer(4, "free", "0"),
        make_app_request(5, "press", offer_id="low", decision="accepted"),
        make_app_request(6, "edit", press_id=5, edit_ok=False),
    ]
    book = make_book({**ONE_LOAN, APP_REQUESTS: request_log})
    with stopped_at_commit(book.warehouse):
        requests.record_offers(book)
    routes = collect_by_key(requests.record_offers(book), "offer_id", "route")
    assert routes == {"low": "owner_decision", "fair": "informational"}
    assert requests.record_offers(book).count() == 0
    rejections = collect_by_key(
        book.warehouse.read(REJECTED_REQUESTS), "request_id", "verdict"
    )
    assert rejections == {3: "offer_already_recorded", 4: "bad_amount"}
    buttons = collect_by_key(
        book.warehouse.read(OUTBOX), "message_kind", "buttons.action"
    )
    assert buttons == {8: ["accepted|low", "rejected|low"], 9: []}

    assert requests.record_decisions(book).count() == 0
    assert collect_by_key(
        run(realization.lost_decisions, book), "offer_id", "presses"
    ) == {"low": 1}

    retry_requests = [
        make_app_request(7, "edit", press_id=8, edit_ok=True),
        make_app_request(8, "press", offer_id="low", decision="rejected"),
    ]
    write_table(book.data_dir, APP_REQUESTS, retry_requests)
    assert [requests.record_decisions(book).count() for _ in range(2)] == [1, 0]

    marts.build_loan_cards(book)
    [card] = collect_dicts(book.warehouse.read(LOAN_CARDS))
    decisions = {row["offer_id"]: row["decision"] for row in card["offers"]}
    assert decisions == {"fair": None, "low": "rejected"}
    assert [row["vs_floor"] for row in card["offers"]] == [0, Decimal("-0.01")]
    event_types = [row["event_type"] for row in card["events"]]
    assert event_types == ["OFFER_RECEIVED", "OFFER_RECEIVED", "DECISION_MADE"]
    assert (card["prices"]["floor_price"], card["synthetic_marker"]) == (850, True)
    assert "balance" not in str(card)


def test_loan_card_keeps_large_history_complete_and_ordered(make_book):
    num_rows = 10_050
    events = [
        event(f"E{n:05d}", 1 if n < num_rows else 2, num_rows - n // 2)
        for n in range(num_rows + 2)
    ]
    offers = [
        {
            "offer_id": f"F{n}",
            "contract_id": 1,
            "offer_date": days_ago(n) if n % 4 else None,
        }
        for n in range(num_rows)
    ]
    contracts = list(map(loan, [1, 2, 3]))
    book = make_book(
        {CONTRACTS: contracts, LOAN_EVENTS: events * 2, OFFERS: offers * 2}
    )
    assert_matches_sql(
        run(loans.loan_cards, book).toArrow(), "loan_cards", book.data_dir
    )

    cards_df = book.warehouse.read(LOAN_CARDS)
    sizes = collect_by_key(
        cards_df.selectExpr("contract_id", "size(events)", "size(offers)")
    )
    assert sizes == {1: (num_rows, num_rows), 2: (2, 0), 3: (0, 0)}
    stored_ids = collect_by_key(cards_df, "contract_id", "events.event_id")[1]
    assert stored_ids == [row["event_id"] for row in events[:num_rows]]


def test_listing_links_are_deduplicated_keeping_the_earliest(make_book):
    urls_with_age = [
        (" HTTP://b ", 5),
        ("http://a", 3),
        ("HTTP://b", 1),
        ("http://", 9),
        ("see chat", 9),
    ]
    links = [
        dict(
            link_id=n,
            contract_id=1,
            url=url,
            added_at=hours_ago(24 * age_days),
            actor=str(n),
        )
        for n, (url, age_days) in enumerate(urls_with_age)
    ]
    offer_row = {
        "offer_id": "F",
        "contract_id": 1,
        "offer_date": days_ago(6),
        "offer_amount": Decimal(1),
    }
    sold_loan = loan(1, 50, contract_state=2, contract_close=days_ago(1))
    contracts = [sold_loan, loan(2, 32), loan(3, 31)]
    book = make_book(
        {CONTRACTS: contracts, LOAN_LISTINGS: links * 2, OFFERS: [offer_row]}
    )
    assert collect_by_key(run(loans.listing_links, book)) == {
        1: (["HTTP://b", "http://a"], days_ago(5), -1, 4, False),
        2: ([], None, None, None, True),
        3: ([], None, None, None, False),
    }
    assert collect_by_key(
        book.warehouse.read(LOAN_CARDS), "contract_id", "links.actor"
    )[1] == ["0", "1"]


@pytest.fixture
def factor_book(make_book):
    """A book with forms, a factor weight and a factor catalog of over 10,000 bands (one blocking)."""
    lines = [
        "factor_id,kind,low,high,discount,stop",
        "mileage,range,500000,,0,1",
        "body,scale,,,-50,0",
        *(f"body,scale,{n},{n},-10,0" for n in range(10_001)),
    ]
    input_factors = [
        ("mileage", "900000"),
        ("mileage", "1"),
        ("not_running", "1"),
        ("body", "3"),
    ]
    forms = [
        form(request_id, [factor]) for request_id, factor in enumerate(input_factors, 1)
    ]
    return make_book(
        {**ONE_LOAN, APP_REQUESTS: forms},
        {"inbox/factor_catalog.csv": "\n".join(lines)},
        policy=Policy(factor_weights={"body": Decimal("1.2")}),
    )


def test_scoring_handles_factor_catalog_above_broadcast_limit(factor_book, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    assert collect_by_key(run(inspections.factor_catalog_scoring, factor_book)) == {
        1: ("mileage", None, None, None),
        2: (None, [], 0, 1_500),
        3: ("not_running", None, None, None),
        4: (None, ["body"], Decimal("-0.12"), 1_320),
    }
    scored_df, blocked_df = map(
        factor_book.warehouse.read, (SCORED_FORMS, BLOCKED_FORMS)
    )
    assert collect_by_key(scored_df, "request_id", "applied_factors.weight") == {
        2: [],
        4: [Decimal("1.2")],
    }
    assert collect_by_key(blocked_df, "request_id", "form.vin") == {
        1: "qq-1",
        3: "qq-1",
    }
