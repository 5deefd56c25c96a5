"""Schema validation. A failed check alerts all staff and is never downgraded to a warning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.errors import SchemaMismatchError
from pledgebook.functions.expressions import create_literal_df
from pledgebook.operators import fingerprints, messages
from pledgebook.plans.runs import filter_new_messages
from pledgebook.sources.book import Book
from pledgebook.sources.inputs import BOOK_TABLES
from pledgebook.sources.landing import PROBES_PREFIX, STORED_FINGERPRINT_PATH
from pledgebook.sources.outputs import OUTBOX, SCHEMA_DIFFERENCES
from pledgebook.sources.scratch import materialize
from pledgebook.sources.table import Table
from pledgebook.sources.warehouse import run_concurrently


def build_stop_alerts(book: Book, failures: DataFrame) -> DataFrame:
    """Build stop alerts from failures with ``subject`` and ``differences`` columns."""
    return messages.render_schema_stops(failures, F.lit(book.today), book.policy)


def fail_on_mismatch(
    book: Book, subject: str, mismatches: Sequence[str | None]
) -> None:
    """Alert staff and raise :class:`SchemaMismatchError` if there are any mismatches."""
    differences = "; ".join(filter(None, mismatches))
    if differences:
        failure_row = {"subject": subject, "differences": differences}
        failure_df = create_literal_df(
            book.spark, [failure_row], "subject string, differences string"
        )
        book.warehouse.commit(
            {OUTBOX: filter_new_messages(book, build_stop_alerts(book, failure_df))}
        )
        raise SchemaMismatchError(differences)


def validate_target_schemas(
    book: Book, targets: Sequence[Table], and_given: bool = False
) -> None:
    """Validate that every populated target table exactly matches its declared schema.

    Args:
        and_given: Also require the declared columns in targets that exist only in the data folder.
    """

    def find_mismatch(table: Table) -> str | None:
        stored_types = book.warehouse.stored_types(table)
        if stored_types is None and and_given and book.is_given(table):
            input_dtypes = book.read_as_stored(table).dtypes
            stored_types = {
                name: dtype.removesuffix("_ntz")
                for name, dtype in input_dtypes
                if name in table.types
            }
        elif stored_types is None:
            return None
        expected, actual = (
            {f"{name} {dtype}" for name, dtype in schema.items()}
            for schema in (table.types, stored_types)
        )
        return fingerprints.describe_mismatch(table.name, expected, actual)

    fail_on_mismatch(
        book, "the raw layer", run_concurrently(book.spark, find_mismatch, targets)
    )


def find_probe_differences(book: Book) -> DataFrame:
    """Return the differences between each probed source schema and the stored fingerprint."""
    landing = book.landing
    return fingerprints.compare_probes(
        landing.lines(STORED_FINGERPRINT_PATH), landing.lines(PROBES_PREFIX)
    )


def summarize_failed_probes(differences: DataFrame) -> DataFrame:
    """Summarize each failed probe by its first mismatched column; ``differences`` lists them all."""
    example = F.format_string(
        "%s.%s (%s: stored %s, measured %s)",
        "table_name",
        "column_name",
        "difference",
        "expected",
        "measured",
    )
    summary = F.format_string(
        "%d column(s) differ, such as %s. All tables are blocked.",
        F.count("*"),
        F.min(example),
    )
    return (
        differences.filter(F.col("difference") != "none")
        .groupBy(F.col("source_blob").alias("subject"))
        .agg(summary.alias("differences"))
    )


def check_probes(book: Book) -> DataFrame:
    """Record schema differences for all probes and raise one stop alert per failed probe.

    The stored fingerprint is never updated here: a schema change requires manual approval.
    """
    differences = materialize(find_probe_differences(book))
    alerts = build_stop_alerts(book, summarize_failed_probes(differences))
    book.warehouse.commit(
        {SCHEMA_DIFFERENCES: differences, OUTBOX: filter_new_messages(book, alerts)}
    )
    return differences


def check_live_tables(book: Book) -> DataFrame:
    """Compare every fingerprint with the raw table schemas and raise an alert for each failure."""
    schemas = run_concurrently(
        book.spark, lambda table: book.read_as_stored(table).schema, BOOK_TABLES
    )
    live_schemas = {table.name: schema for table, schema in zip(BOOK_TABLES, schemas)}
    fingerprint_lines = book.landing.lines(STORED_FINGERPRINT_PATH).unionByName(
        book.landing.lines(PROBES_PREFIX)
    )
    comparison = materialize(
        fingerprints.compare_with_live(fingerprint_lines, live_schemas)
    )

    def format_columns(prefix: str, columns: Column) -> Column:
        return F.when(
            F.size(columns) > 0, F.concat(F.lit(prefix), F.array_join(columns, ", "))
        )

    unknown_type_codes = F.transform(
        "unknown", lambda x: F.concat_ws(" = ", x["name"], x["type_code"])
    )
    failures = comparison.filter(F.col("verdict") != "ok").select(
        F.concat_ws(" by ", "target_table", "fingerprint").alias("subject"),
        F.concat_ws(
            "; ",
            format_columns("unknown type codes: ", unknown_type_codes),
            format_columns("only expected: ", F.col("only_expected")),
            format_columns("only in the table: ", F.col("only_live")),
        ).alias("differences"),
    )
    book.warehouse.commit(
        {OUTBOX: filter_new_messages(book, build_stop_alerts(book, failures))}
    )
    return comparison
