"""Scheduled alert events for open loans, and the daily digest that summarizes them."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.config import Policy
from pledgebook.functions.clock import age_minutes, is_stale
from pledgebook.functions.expressions import typed_literal
from pledgebook.functions.status import (
    STATUSES,
    UNKNOWN_STATUS,
    offset_days,
    status_for_offset,
)
from pledgebook.operators import journal, messages
from pledgebook.operators.catalog import is_synthetic
from pledgebook.operators.frames import unpivot_metrics, union_all, fill_missing_labels


def build_alert_schedule(policy: Policy) -> list[tuple[int, str, messages.MessageKind]]:
    """Return the day offset, event type and message kind of every scheduled loan event."""
    check_day, cut_day, summary_day = policy.milestone_offsets
    reminder_days = range(policy.attention_from, policy.overdue_from)
    return [
        (policy.attention_from, journal.STATUS_CHANGE, messages.DUE_SOON),
        *[(day, journal.ALERT_SENT, messages.DUE_SOON) for day in reminder_days],
        (policy.overdue_from, journal.STATUS_CHANGE, messages.OVERDUE),
        (policy.overdue_from, journal.ALERT_SENT, messages.OVERDUE),
        (policy.premarketing_from, journal.PRE_MARKETING_START, messages.PREMARKETING),
        (policy.realization_from, journal.REALIZATION_START, messages.REALIZATION),
        (check_day, journal.ALERT_SENT, messages.CHECK_PRICE),
        (cut_day, journal.ALERT_SENT, messages.CUT_PRICE),
        (summary_day, journal.ALERT_SENT, messages.OFFER_SUMMARY),
    ]


def get_due_alerts(
    open_contracts: DataFrame,
    start_date: date | Column,
    end_date: date | Column,
    policy: Policy,
) -> DataFrame:
    """Return one row per event due in the inclusive date range, with its contract's columns.

    The schedule is filtered by each contract's day offsets, so the cost of a longer range grows
    only with the number of output rows and no calendar join is needed.
    """
    rules = [
        {
            "offset_days": offset,
            "event_type": event_type,
            "message_kind": kind.number,
            "recipients": ",".join(kind.recipients),
        }
        for offset, event_type, kind in build_alert_schedule(policy)
    ]
    rule_schema = (
        "offset_days int, event_type string, message_kind int, recipients string"
    )
    due_rules = F.filter(
        typed_literal(rules, f"array<struct<{rule_schema}>>"),
        lambda rule: rule["offset_days"].between(
            offset_days(start_date), offset_days(end_date)
        ),
    )
    due_events = (
        open_contracts.drop("offset_days")
        .select("*", F.inline(due_rules))
        .withColumn("event_date", F.date_add("plan_close_date", F.col("offset_days")))
    )
    return journal.with_idempotency_key(due_events, F.col("event_type"), "event_date")


def digest(
    open_contracts: DataFrame,
    raw_contracts: DataFrame,
    events: DataFrame,
    catalog: DataFrame,
    today: date,
    policy: Policy,
) -> DataFrame:
    """Return the owner's daily digest metrics as ``(section, item, amount)`` rows."""
    status = status_for_offset(offset_days(today), policy, UNKNOWN_STATUS).alias("item")
    status_counts = open_contracts.groupBy(status).count()
    last_loaded_at = F.max("loaded_at")
    sent_at = F.lit(datetime.combine(today, policy.digest_time_utc, timezone.utc))
    freshness = raw_contracts.agg(
        age_minutes(last_loaded_at, sent_at).alias("age_minutes"),
        is_stale(last_loaded_at, sent_at, policy).cast("bigint").alias("stale"),
    )
    yesterday = today - timedelta(days=1)
    events_by_type = journal.filter_by_date_range(events, yesterday, yesterday).groupBy(
        "event_type"
    )
    synthetic_count = catalog.agg(F.count_if(is_synthetic()).alias("synthetic_rows"))
    sections = {
        "status": fill_missing_labels(
            status_counts, "item", [*STATUSES, UNKNOWN_STATUS], ["count"]
        ),
        "freshness": unpivot_metrics(freshness),
        "events": events_by_type.agg(F.count_distinct("event_id")),
        "catalog": unpivot_metrics(synthetic_count).filter(F.col("amount") > 0),
    }
    return union_all(
        df.toDF("item", "amount").select(F.lit(name).alias("section"), "*")
        for name, df in sections.items()
    )
