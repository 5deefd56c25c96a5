"""Build, deduplicate and query events in the append-only loan event journal."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgebook.functions.clock import start_of_day, utc_date
from pledgebook.functions.money import MONEY_TYPE, plain_decimal
from pledgebook.functions.strict_json import (
    parse_named_members,
    get_nested_member,
    extract_number_text,
    decode_string,
)
from pledgebook.functions.text import matches
from pledgebook.operators.frames import get_shuffle_partitions, union_all
from pledgebook.operators.groups import with_row_number, split_by_group_size
from pledgebook.operators.joins import anti_join

IMPORT = "IMPORT"
ALERT_SENT = "ALERT_SENT"
STATUS_CHANGE = "STATUS_CHANGE"
PRE_MARKETING_START = "PRE_MARKETING_START"
REALIZATION_START = "REALIZATION_START"
ASSESSMENT = "ASSESSMENT"
POLICY_DEVIATION = "POLICY_DEVIATION"
OFFER_RECEIVED = "OFFER_RECEIVED"
DECISION_MADE = "DECISION_MADE"

# Alerts and deviations are logged at most once per combination of these columns.
DAILY_KEY = ["contract_id", "event_type", "event_date"]

MAX_WINDOW_ROWS = 10_000


def with_event_date(events: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date under which an event is stored."""
    return events.withColumn("event_date", utc_date("event_ts"))


def filter_by_date_range(
    journal: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the events in an inclusive date range.

    Filters on both date and timestamp so that file skipping works with any storage layout.
    """
    return journal.filter(
        F.col("event_date").between(F.lit(start_date), F.lit(end_date))
        & (F.col("event_ts") >= F.lit(start_of_day(start_date)))
        & (F.col("event_ts") < F.lit(start_of_day(end_date + timedelta(days=1))))
    )


def collect_event_dates(events: DataFrame) -> list[date]:
    """Collect the distinct ``event_date`` values. The result is small: at most one per day."""
    return events.agg(F.collect_set("event_date")).first()[0]


def with_idempotency_key(
    df: DataFrame, event_type: str | Column, discriminator_col: str
) -> DataFrame:
    """Add the ``event_type`` and ``idempotency_key`` of the event to emit for each row.

    Args:
        discriminator_col: The column that distinguishes a contract's events of this type: a date
            for daily events, otherwise the offer or assessment id.
    """
    key = F.concat_ws("|", "contract_id", "event_type", discriminator_col)
    return df.withColumn("event_type", F.lit(event_type)).withColumn(
        "idempotency_key", key
    )


def as_events(
    keyed_df: DataFrame, event_ts: Column, payload_cols: list[str], actor_col: str = ""
) -> DataFrame:
    """Convert the output of :func:`with_idempotency_key` to journal rows.

    The event id is a hash of the idempotency key, so a retried task produces identical rows.

    Args:
        event_ts: The timestamp of each event.
        payload_cols: The columns to serialize into the JSON payload.
        actor_col: The column that identifies the actor. If omitted, the actor is ``system``.
    """
    vehicle_id = (
        F.col("vehicle_id") if "vehicle_id" in keyed_df.columns else F.lit(None)
    )
    return with_event_date(
        keyed_df.select(
            F.substring(F.sha2("idempotency_key", 256), 1, 32).alias("event_id"),
            event_ts.alias("event_ts"),
            "contract_id",
            vehicle_id.cast("string").alias("vehicle_id"),
            "event_type",
            F.to_json(F.struct(*payload_cols)).alias("payload"),
            (F.col(actor_col) if actor_col else F.lit("system")).alias("actor"),
            "idempotency_key",
        )
    )


def with_already_logged(df: DataFrame, journal: DataFrame) -> DataFrame:
    """Flag rows that match a journal event on contract, event type and date."""
    logged_keys = (
        journal.select(*DAILY_KEY).distinct().withColumn("already_logged", F.lit(True))
    )
    return df.join(logged_keys, DAILY_KEY, "left").fillna({"already_logged": False})


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the earliest event per idempotency key and count its duplicates in ``dropped_rows``."""
    event = F.struct(*[name for name in events.columns if name != "idempotency_key"])
    return (
        events.groupBy("idempotency_key")
        .agg(
            F.min_by(event, F.struct("event_ts", "event_id")).alias("first"),
            (F.count("*") - 1).alias("dropped_rows"),
        )
        .select("idempotency_key", "first.*", "dropped_rows")
    )


def filter_new_events(df: DataFrame, journal: DataFrame) -> DataFrame:
    """Return the rows whose idempotency key is not yet in the journal."""
    return anti_join(df, journal, "idempotency_key")


def find_duplicate_keys(journal: DataFrame) -> DataFrame:
    """Return the idempotency keys stored under more than one event id."""
    return (
        journal.groupBy("idempotency_key")
        .agg(
            F.count_distinct("event_id").alias("events"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
        .filter(F.col("events") > 1)
    )


def count_events(distinct_events: DataFrame, group_cols: list[str]) -> DataFrame:
    """Count events and distinct contracts per group, with the first and last event timestamps."""
    return distinct_events.groupBy(*group_cols).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("contract_id").alias("contracts"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )


def _with_payload_summary(events: DataFrame) -> DataFrame:
    """Replace the JSON payload with columns for its main fields."""
    string_fields = ("offer_id", "reason", "note")
    tokens = F.col("tokens")
    attempts = extract_number_text(F.col("attempts"))
    amount = F.coalesce(
        extract_number_text(tokens["amount"]), decode_string(tokens["amount"])
    )
    return (
        events.withColumn(
            "tokens",
            parse_named_members(
                F.col("payload"), [*string_fields, "amount", "delivery"]
            ),
        )
        .withColumn("attempts", get_nested_member(tokens["delivery"], "attempts"))
        .select(
            *[name for name in events.columns if name != "payload"],
            *[decode_string(tokens[key]).alias(key) for key in string_fields],
            plain_decimal(amount).try_cast(MONEY_TYPE).alias("amount"),
            F.when(matches(attempts, r"-?\d+"), attempts.try_cast("bigint")).alias(
                "attempts"
            ),
        )
    )


def build_event_feed(
    journal: DataFrame, longest_window: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Return distinct events with a per-loan sequence number and a payload summary.

    Typical loans are deduplicated and numbered in a single shuffle. To handle skew, loans with
    more than ``longest_window`` rows are numbered across multiple tasks.
    """
    partition_cols = ["contract_id"]
    order_cols = ["event_ts", "event_id"]
    detail_cols = ["event_ts", "event_type", "actor", "payload"]
    events = journal.select("event_id", *partition_cols, *detail_cols)
    small_groups, large_groups = split_by_group_size(
        events, partition_cols, longest_window, "event_id"
    )
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order_cols)
    )
    numbered_dfs = [
        small_groups.repartition(get_shuffle_partitions(small_groups), *partition_cols)
        .distinct()
        .withColumn("seq", row_number),
        with_row_number(large_groups.distinct(), partition_cols, order_cols, "seq"),
    ]
    return _with_payload_summary(
        union_all(numbered_dfs).select("event_id", *partition_cols, "seq", *detail_cols)
    )
