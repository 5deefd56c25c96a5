"""Streaming jobs that deduplicate and count loan events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.operators import journal
from pledgebook.sources.book import Book
from pledgebook.sources.inputs import LOAN_EVENTS
from pledgebook.sources.outputs import JOURNAL, JOURNAL_FEED_POSITION, LIVE_EVENT_COUNTS
from pledgebook.streaming.runner import Writes, run_stream


def feed_journal(book: Book) -> DataFrame:
    """Append the first event received for each idempotency key and return the stored journal.

    Keys are tracked in Spark's state store to avoid scanning the journal on every batch. The
    journal is also streamed to pick up keys written by other jobs, so only commits not yet consumed
    need to be checked with a join. Within a batch, the earliest event for each key is kept.
    """
    key, warehouse = "idempotency_key", book.warehouse
    incoming = book.stream(LOAN_EVENTS).select(key, F.struct("*").alias("event"))
    committed_keys = book.stream_commits(JOURNAL).select(key, "commit")
    # Committed keys sort first and have a null event, which clears the event payload from state.
    precedence = F.struct(F.col("commit").isNull(), "event.event_ts", "event.event_id")
    deduplicated = (
        incoming.unionByName(committed_keys, allowMissingColumns=True)
        .groupBy(key)
        .agg(
            F.min_by("event", precedence).alias("event"),
            F.max("commit").alias("known_through"),
        )
    )

    def build_writes(batch_df: DataFrame) -> Writes:
        offsets = warehouse.read(JOURNAL_FEED_POSITION).union(
            batch_df.select("known_through")
        )
        latest_offset = offsets.agg(F.max("known_through").alias("known_through"))
        unconsumed = warehouse.read_after(JOURNAL, latest_offset.first()[0] or 0)
        new_events = journal.filter_new_events(
            batch_df.dropna(subset="event").select("event.*"), unconsumed
        )
        return {
            JOURNAL: journal.with_event_date(new_events),
            JOURNAL_FEED_POSITION: latest_offset,
        }

    run_stream(book, "feed_journal", deduplicated, build_writes, "update")
    return warehouse.read(JOURNAL)


def count_events(book: Book) -> DataFrame:
    """Maintain and return exact counts of input and generated events by day and event type.

    Each event is unpivoted into two rows, one for its event ID and one for its contract ID. After
    stateful deduplication per day and type, distinct counts reduce to plain row counts.
    """
    group_cols = LIVE_EVENT_COUNTS.key
    events = book.stream(LOAN_EVENTS).union(
        LOAN_EVENTS.conform(book.stream_commits(JOURNAL))
    )
    unpivoted = journal.with_event_date(events).selectExpr(
        *group_cols,
        "event_ts",
        "stack(2, true, event_id, false, string(contract_id)) AS (is_event, id)",
    )
    counts = (
        unpivoted.dropDuplicates([*group_cols, "is_event", "id"])
        .groupBy(*group_cols)
        .agg(
            F.count_if("is_event").alias("event_count"),
            F.count_if(~F.col("is_event")).alias("contracts"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )
    run_stream(
        book,
        "count_events",
        counts,
        lambda batch_df: {LIVE_EVENT_COUNTS: batch_df},
        "update",
    )
    return book.warehouse.read(LIVE_EVENT_COUNTS)
