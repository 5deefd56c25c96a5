"""Process staff requests submitted through the web forms and the chat bot.

Each job picks up unprocessed requests and commits all resulting writes atomically, so replaying
the request log or restarting a job creates no duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.functions.clock import utc_date
from pledgebook.operators import assessments, journal, messages, offers, sheets
from pledgebook.operators.frames import union_all
from pledgebook.operators.groups import first_per_group
from pledgebook.plans import views
from pledgebook.plans.catalogs import bands_in_force, import_factor_file
from pledgebook.sources.book import Book
from pledgebook.sources.inputs import APP_REQUESTS, ASSESSMENTS, OFFERS, VEHICLE_CATALOG
from pledgebook.sources.outputs import (
    JOURNAL,
    OUTBOX,
    REJECTED_REQUESTS,
    ROUTED_OFFERS,
    SCORED_FORMS,
    BLOCKED_FORMS,
)
from pledgebook.sources.scratch import materialize


def _get_unrejected_requests(book: Book, kind: str) -> DataFrame:
    """Return unrejected requests of the given kind, deduplicated first to avoid join skew."""
    requests = book.read(APP_REQUESTS).filter(F.col("kind") == kind)
    deduplicated = first_per_group(requests, ["request_id"], ["received_at"])
    return deduplicated.join(
        book.warehouse.read(REJECTED_REQUESTS), "request_id", "anti"
    )


def _filter_unjournaled(
    book: Book, df: DataFrame, event_type: str, key_column: str
) -> DataFrame:
    """Add an idempotency key for the event type and drop rows already in the journal."""
    existing_events = views.journal(book).filter(F.col("event_type") == event_type)
    return journal.filter_new_events(
        journal.with_idempotency_key(df, event_type, key_column), existing_events
    )


def judge_forms(
    book: Book, requests: DataFrame, imported_bands: DataFrame | None = None
) -> DataFrame:
    """Evaluate the inspection forms in ``requests`` against the catalog and active factor bands."""
    bands = bands_in_force(book, imported_bands)
    return assessments.evaluate_forms(
        requests, book.read(VEHICLE_CATALOG), bands, book.policy
    )


def score_by_factor_file(book: Book) -> DataFrame:
    """Import the factor file, use it to score all otherwise valid forms, and return those forms.

    Scored and blocked forms are written to separate tables, both overwritten on rerun. A blocked
    form has a ``stop_factor`` and no score.
    """
    imported_bands = import_factor_file(book).filter(sheets.is_accepted())
    evaluated = judge_forms(book, book.read(APP_REQUESTS), imported_bands)
    is_eligible = F.col("verdict").isin(
        "accepted", assessments.NOT_RUNNING, "stop_factor"
    )
    forms = materialize(assessments.assess(evaluated.filter(is_eligible)))
    clamped_max_loan = F.when(F.col("max_loan") < 0, 0).otherwise(F.col("max_loan"))
    book.warehouse.commit(
        {
            SCORED_FORMS: forms.filter("stop_factor IS NULL").withColumn(
                "max_loan", clamped_max_loan
            ),
            BLOCKED_FORMS: forms.filter("stop_factor IS NOT NULL"),
        }
    )
    scored, blocked = map(book.warehouse.read, (SCORED_FORMS, BLOCKED_FORMS))
    return scored.unionByName(blocked, allowMissingColumns=True)


def submit_assessments(book: Book) -> DataFrame:
    """Create and return assessments from new inspection forms.

    Rejected forms are stored with their verdict and have no other effect. Vehicles missing from
    the catalog are flagged to the owner once per contract and day, as in the daily run.
    """
    policy = book.policy
    pending_requests = (
        _get_unrejected_requests(book, "assess")
        .withColumn("assessment_id", assessments.assessment_id_for_request())
        .join(book.warehouse.read(ASSESSMENTS), "assessment_id", "anti")
        .drop("assessment_id")
    )
    assessed = assessments.assess(judge_forms(book, pending_requests))
    forms = materialize(assessed.withColumn("event_date", utc_date("received_at")))
    is_accepted = F.col("verdict") == "accepted"
    created_at = F.col("created_at")
    accepted = forms.filter(is_accepted)

    inspections = journal.with_idempotency_key(
        accepted, journal.ASSESSMENT, "assessment_id"
    )
    dedup_keys = ["contract_id", "event_date"]
    uncataloged = accepted.filter(~F.col("in_catalog")).select(
        *dedup_keys, *assessments.ORDER, "vehicle_id", "make", "model", "actor"
    )
    deviations = _filter_unjournaled(
        book,
        first_per_group(uncataloged, dedup_keys, assessments.ORDER),
        journal.POLICY_DEVIATION,
        "event_date",
    )
    deviations = materialize(deviations.withColumn("reason", F.lit("outside_catalog")))
    events = [
        journal.as_events(
            inspections, created_at, ["assessment_id", "max_loan"], "actor"
        ),
        journal.as_events(deviations, created_at, ["reason", "assessment_id"], "actor"),
    ]
    notifications = [
        messages.render_inspections(accepted.filter("in_catalog"), policy),
        messages.render_deviations(deviations, policy),
    ]
    book.warehouse.commit(
        {
            ASSESSMENTS: accepted,
            REJECTED_REQUESTS: forms.filter(~is_accepted),
            JOURNAL: union_all(events),
            OUTBOX: union_all(notifications),
        }
    )
    return accepted


def record_offers(book: Book) -> DataFrame:
    """Record new offers as undecided, notify the owner, and return them with their route."""
    existing_offers = book.warehouse.read(ROUTED_OFFERS)
    pending_requests = _get_unrejected_requests(book, "offer").join(
        existing_offers, "request_id", "anti"
    )
    new_offers = materialize(
        offers.filter_new_offers(
            offers.deduplicate_offer_requests(pending_requests), book.read(OFFERS)
        )
    )
    routed = materialize(
        offers.route_requests(new_offers, views.get_floor_prices(book, new_offers))
    )

    rejected = pending_requests.join(routed, "request_id", "anti").withColumn(
        "verdict",
        F.coalesce(offers.offer_validation_error(), F.lit("offer_already_recorded")),
    )
    null_decision_columns = dict.fromkeys(
        ["decision", "decided_by", "decided_at", "message_id"], F.lit(None)
    )
    unjournaled = _filter_unjournaled(
        book,
        routed.withColumn("amount", F.col("offer_amount")),
        journal.OFFER_RECEIVED,
        "offer_id",
    )
    payload_columns = ["offer_id", "amount", "route"]
    book.warehouse.commit(
        {
            OFFERS: routed.withColumns(null_decision_columns),
            ROUTED_OFFERS: routed,
            REJECTED_REQUESTS: rejected,
            JOURNAL: journal.as_events(
                unjournaled, F.col("received_at"), payload_columns, "actor"
            ),
            OUTBOX: messages.render_offers(routed, book.policy),
        }
    )
    return routed


def record_decisions(book: Book) -> DataFrame:
    """Record and return the owner's confirmed decisions on pending offers."""
    decided_offers = materialize(
        offers.decide_offers(book.read(APP_REQUESTS), book.read(OFFERS))
    )
    unjournaled = _filter_unjournaled(
        book, decided_offers, journal.DECISION_MADE, "offer_id"
    )
    events = journal.as_events(
        unjournaled, F.col("decided_at"), ["offer_id", "decision"], "decided_by"
    )
    book.warehouse.commit({OFFERS: decided_offers, JOURNAL: events})
    return decided_offers
