"""Render staff messages as outbox rows: text, card link and buttons, one row per recipient.

The outbox consumer handles delivery. No message shows a loan's balance, because the formula for
it has not been confirmed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.config import Policy
from pledgebook.functions.expressions import typed_literal
from pledgebook.functions.text import null_if_empty

# The assessor's tasks for each stage of selling the collateral.
CHECKLISTS = {
    "premarketing": [
        "photograph the vehicle from all sides",
        "post it to the dealers' chats",
        "record every offer",
    ],
    "realization": [
        "collect the vehicle",
        "prepare it for viewing",
        "publish the listings",
        "add their links to the loan card",
    ],
}


@dataclass(frozen=True)
class MessageKind:
    """The recipients, templates and buttons for one kind of message.

    Attributes:
        lines: Templates whose ``{fields}`` are column names. A line is omitted if any of its
            fields is null or missing, so each job can supply just the columns it has.
        buttons: A ``(label, decision)`` pair for each button.
    """

    number: int
    recipients: tuple[str, ...]
    lines: tuple[str, ...]
    buttons: tuple[tuple[str, str], ...] = ()


_LOAN_LINES = ("Contract number: {contract_num}", "Vehicle: {vehicle}")
_TERM_LINES = (
    "Due on {plan_close_date}, offset {offset_days}",
    "Cycle day: {cycle_day}",
)
_PRICE_LINES = ("Realization price: {realization_price}", "Floor: {floor_price}")
_OFFER_SUMMARY_LINES = (
    "Offers so far: {offer_count}, undecided: {waiting_offers}",
    "Best offer: {best_offer}",
)
_OFFER_DETAIL_LINES = (
    *_LOAN_LINES,
    "Amount: {offer_amount}",
    "Floor: {floor_price}",
    "Difference: {vs_floor}",
    "The difference is {vs_floor_percent}% of the floor",
    "Buyer: {buyer_contact}",
    "Entered by {actor}",
)

STATUS_PROBE = MessageKind(0, ("owner",), ("{message}",))
DUE_SOON = MessageKind(
    1,
    ("manager",),
    ("Call the client: loan {contract_id} {expiry}.", *_LOAN_LINES, *_TERM_LINES),
)
OVERDUE = MessageKind(
    2,
    ("manager", "owner"),
    ("Chase the payment: loan {contract_id} is overdue.", *_LOAN_LINES, *_TERM_LINES),
)
_CHECKLIST_LINES = {
    stage: [f"- {item}" for item in items] for stage, items in CHECKLISTS.items()
}
PREMARKETING = MessageKind(
    3,
    ("assessor", "owner"),
    (
        "Pre-marketing starts for loan {contract_id}.",
        *_LOAN_LINES,
        *_CHECKLIST_LINES["premarketing"],
    ),
)
REALIZATION = MessageKind(
    4,
    ("assessor", "owner"),
    (
        "Realization starts for loan {contract_id}.",
        *_LOAN_LINES,
        *_PRICE_LINES,
        *_CHECKLIST_LINES["realization"],
    ),
)
_IN_REALIZATION_LINE = (
    "Loan {contract_id} has been in realization for {days_in_realization} days."
)
CHECK_PRICE = MessageKind(
    5,
    ("assessor", "owner"),
    (
        _IN_REALIZATION_LINE,
        *_LOAN_LINES,
        *_PRICE_LINES,
        *_OFFER_SUMMARY_LINES,
        "Check the asking price.",
    ),
)
CUT_PRICE = MessageKind(
    6,
    ("owner",),
    (
        _IN_REALIZATION_LINE,
        *_LOAN_LINES,
        *_PRICE_LINES,
        "A price cut is advised.",
        "New price: {advised_price}",
    ),
)
OFFER_SUMMARY = MessageKind(
    7,
    ("owner",),
    (
        _IN_REALIZATION_LINE,
        *_LOAN_LINES,
        *_PRICE_LINES,
        *_OFFER_SUMMARY_LINES,
        "Look over the offers.",
    ),
)
OFFER_BELOW_FLOOR = MessageKind(
    8,
    ("owner",),
    ("An offer for loan {contract_id} is below the floor.", *_OFFER_DETAIL_LINES),
    buttons=(("Accept and book the loss", "accepted"), ("Reject", "rejected")),
)
OFFER_NOTICE = MessageKind(
    9,
    ("owner",),
    (
        "An offer came for loan {contract_id}.",
        *_OFFER_DETAIL_LINES,
        "The assessor decides.",
    ),
)
INSPECTION_DONE = MessageKind(
    10,
    ("owner",),
    (
        "The vehicle of loan {contract_id} was inspected.",
        "Vehicle: {make} {model}",
        "Assessor: {assessor}",
        "Liquidity class: {liquidity_class}",
        "Base price: {base_price}",
        "Total discount: {discount_percent}%",
        "Loan ceiling: {max_loan}",
    ),
)
MORNING_DIGEST = MessageKind(
    11,
    ("owner",),
    (
        "Morning digest for {message_date}",
        "Open loans: {status}",
        "The data is {age_minutes} minutes old.",
        "Warning: no load for over {stale_hours} hours.",
        "Yesterday: {events}",
        "The catalog still has {synthetic_rows} synthetic prices.",
    ),
)
OUTSIDE_POLICY = MessageKind(
    12,
    ("owner",),
    (
        "Loan {contract_id} is outside policy: {finding}.",
        "Vehicle: {make} {model}",
        "Lent {loan_amount} against a ceiling of {max_loan}: {excess} too much",
        "This is for your information; nothing is blocked.",
    ),
)
SCHEMA_STOP = MessageKind(
    13,
    ("assessor", "manager", "owner"),
    (
        "STOP: {subject} differs from the stored schema.",
        "{differences}",
        "No data was read.",
    ),
)

ALERT_KINDS = (
    DUE_SOON,
    OVERDUE,
    PREMARKETING,
    REALIZATION,
    CHECK_PRICE,
    CUT_PRICE,
    OFFER_SUMMARY,
)


def _render_template(template: str, available_cols: Sequence[str]) -> Column | None:
    """Compile a template to a column expression, or return None if a field has no column.

    The expression evaluates to null if any field is null.
    """
    parts = []
    for text, field, _, _ in Formatter().parse(template):
        if field and field not in available_cols:
            return None
        parts += [repr(text), f"string({field})"] if field else [repr(text)]
    return F.expr(f"concat({', '.join(parts)})")


def _render_content(kind: MessageKind, available_cols: Sequence[str]) -> Column:
    """Build the ``(text, buttons)`` struct for a message kind."""
    lines = (_render_template(template, available_cols) for template in kind.lines)
    buttons = [
        F.struct(F.lit(label), F.concat_ws("|", F.lit(decision), "offer_id"))
        for label, decision in kind.buttons
    ]
    return F.struct(
        F.concat_ws("\n", *(line for line in lines if line is not None)).alias("text"),
        F.array(*buttons)
        .cast("array<struct<label string, action string>>")
        .alias("buttons"),
    )


def render(
    context_df: DataFrame, kinds: Sequence[MessageKind], policy: Policy
) -> DataFrame:
    """Render one outbox row per message and recipient.

    Args:
        context_df: One row per message, with its template fields, a ``message_date`` and an
            ``occasion`` key that is stable across reruns. With multiple kinds, ``message_kind``
            selects the kind for each row.
    """
    defaults = {
        "message_kind": F.lit(kinds[0].number),
        "contract_id": F.lit(None).cast("bigint"),
    }
    context_df = context_df.withColumns(
        {
            name: value
            for name, value in defaults.items()
            if name not in context_df.columns
        }
    )
    if "vehicle_make" in context_df.columns:
        vehicle_name = null_if_empty(F.concat_ws(" ", "vehicle_make", "vehicle_model"))
        context_df = context_df.withColumn(
            "vehicle", F.coalesce(vehicle_name, "vehicle_id")
        )
    kind_number = F.col("message_kind")
    recipients_by_kind = typed_literal(
        {kind.number: kind.recipients for kind in kinds}, "map<string, array<string>>"
    )
    content_exprs = [
        F.when(kind_number == kind.number, _render_content(kind, context_df.columns))
        for kind in kinds
    ]
    return (
        context_df.withColumn(
            "recipient", F.explode(recipients_by_kind[kind_number.cast("string")])
        )
        .withColumn("content", F.coalesce(*content_exprs))
        .select(
            F.concat_ws("|", "occasion", kind_number, "recipient").alias("message_id"),
            "message_date",
            kind_number,
            "subject",
            "recipient",
            "contract_id",
            "content.text",
            F.concat(F.lit(policy.card_url), "contract_id").alias("card_link"),
            "content.buttons",
        )
    )


def _with_message_context(
    df: DataFrame, occasion: Column | str, day: Column, **extra_cols: Column
) -> DataFrame:
    occasion = F.col(occasion) if isinstance(occasion, str) else occasion
    defaults = {"occasion": occasion, "subject": occasion, "message_date": day}
    return df.withColumns(defaults | extra_cols)


def render_alerts(alerts: DataFrame, policy: Policy) -> DataFrame:
    """Render messages for due alerts, deduplicated by contract, date and message kind."""
    offset = F.col("offset_days")
    expiry = (
        F.when(offset < 0, F.format_string("expires in %d day(s)", -offset))
        .when(offset > 0, F.format_string("expired %d day(s) ago", offset))
        .otherwise("expires today")
    )
    context_df = _with_message_context(
        alerts.dropDuplicates(["contract_id", "event_date", "message_kind"]),
        F.concat_ws("|", "contract_id", "event_date"),
        F.col("event_date"),
        subject=F.col("contract_id").cast("string"),
        expiry=expiry,
        days_in_realization=offset - policy.realization_from,
    )
    return render(context_df, ALERT_KINDS, policy)


def render_offers(routed_offers: DataFrame, policy: Policy) -> DataFrame:
    """Render messages for routed offers. Only offers below the floor price get buttons."""
    needs_owner_decision = F.col("route") == "owner_decision"
    context_df = _with_message_context(
        routed_offers,
        "offer_id",
        F.col("offer_date"),
        message_kind=F.when(needs_owner_decision, OFFER_BELOW_FLOOR.number).otherwise(
            OFFER_NOTICE.number
        ),
        vs_floor_percent=F.round("vs_floor_pct", 1),
    )
    return render(context_df, [OFFER_BELOW_FLOOR, OFFER_NOTICE], policy)


def render_inspections(assessments: DataFrame, policy: Policy) -> DataFrame:
    """Render notifications for completed inspections. Requires ``event_date``."""
    discount_percent = (F.col("total_discount") * 100).cast("decimal(12,2)")
    context_df = _with_message_context(
        assessments,
        "assessment_id",
        F.col("event_date"),
        discount_percent=discount_percent,
    )
    return render(context_df, [INSPECTION_DONE], policy)


def render_deviations(deviations: DataFrame, policy: Policy) -> DataFrame:
    """Render policy deviation notifications. Requires ``idempotency_key`` and ``event_date``."""
    finding = F.when(
        F.col("reason") == "outside_catalog",
        "the vehicle is not in the liquidity catalog",
    ).otherwise("more was lent than its inspection allows")
    extra_cols = {"finding": finding, "subject": F.col("contract_id").cast("string")}
    context_df = _with_message_context(
        deviations, "idempotency_key", F.col("event_date"), **extra_cols
    )
    return render(context_df, [OUTSIDE_POLICY], policy)


def render_digest(digest: DataFrame, day: Column, policy: Policy) -> DataFrame:
    """Render the morning digest, about a dozen ``(section, item, amount)`` rows, as one message."""

    def format_section(section: str) -> Column:
        entry = F.when(F.col("section") == section, F.concat_ws(" ", "item", "amount"))
        return F.array_join(F.sort_array(F.collect_list(entry)), ", ")

    def get_amount(section: str, item: str) -> Column:
        is_match = (F.col("section") == section) & (F.col("item") == item)
        return F.max(F.when(is_match, F.col("amount")))

    summary = digest.agg(
        format_section("status").alias("status"),
        F.regexp_replace(format_section("events"), r"\A\z", "no events").alias(
            "events"
        ),
        get_amount("freshness", "age_minutes").alias("age_minutes"),
        F.when(get_amount("freshness", "stale") == 1, policy.stale_after_hours).alias(
            "stale_hours"
        ),
        get_amount("catalog", "synthetic_rows").alias("synthetic_rows"),
    )
    occasion = F.concat_ws("|", F.lit("digest"), day)
    context_df = _with_message_context(
        summary, occasion, day, subject=day.cast("string")
    )
    return render(context_df, [MORNING_DIGEST], policy)


def render_schema_stops(failures: DataFrame, day: Column, policy: Policy) -> DataFrame:
    """Render schema drift alerts from rows of ``subject`` and ``differences``.

    Identical failures on the same day produce the same message id.
    """
    occasion = F.concat_ws("|", "subject", day, F.md5("differences"))
    return render(
        _with_message_context(failures, occasion, day, subject=F.col("subject")),
        [SCHEMA_STOP],
        policy,
    )


def render_status_probe(probe: DataFrame, day: Column, policy: Policy) -> DataFrame:
    """Render the heartbeat message that tells the owner the daily pipeline ran end to end."""
    occasion = F.concat_ws("|", F.lit("probe"), day)
    return render(_with_message_context(probe, occasion, day), [STATUS_PROBE], policy)
