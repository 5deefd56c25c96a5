"""Shared job helpers: named steps, run metrics and outbox deduplication."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.errors import StepFailedError
from pledgebook.operators.joins import anti_join
from pledgebook.sources.book import Book
from pledgebook.sources.outputs import OUTBOX

log = logging.getLogger("pledgebook")


@contextmanager
def step(name: str) -> Iterator[None]:
    """Run a named job step, logging its duration and wrapping failures in ``StepFailedError``."""
    start_time = time.monotonic()
    try:
        yield
    except Exception as cause:
        raise StepFailedError(name, cause) from cause
    log.info("step '%s' took %.1f s", name, time.monotonic() - start_time)


def build_run_report(book: Book, job: str, metrics: DataFrame) -> DataFrame:
    """Build run report rows from a two-column DataFrame of metric names and values."""
    return metrics.toDF("metric", "amount").withColumns(
        {"job": F.lit(job), "run_time": F.lit(book.now)}
    )


def count_labels(df: DataFrame, *labels: Column) -> DataFrame:
    """Count rows per label. Each expression yields one label per row; nulls are ignored."""
    counts = (
        df.select(F.explode(F.array(*labels)).alias("metric")).groupBy("metric").count()
    )
    return counts.dropna(subset="metric")


def prefixed_label(prefix: str, column: str) -> Column:
    """Build a ``prefix:value`` label for :func:`count_labels`, or null if the value is null."""
    return F.concat(F.lit(f"{prefix}:"), F.col(column).cast("string"))


def filter_new_messages(
    book: Book, messages: DataFrame, days: Sequence[date] | None = None
) -> DataFrame:
    """Drop messages already in the outbox. Only ``days`` (default: today) are checked."""
    queued = book.warehouse.read(OUTBOX, [book.today] if days is None else days)
    return anti_join(messages, queued, "message_id")
