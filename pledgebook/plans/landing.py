"""Ingest export files into the raw layer and the staging table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.errors import PledgebookError
from pledgebook.functions.status import roles_for_offset, status_for_offset
from pledgebook.operators import exports, messages
from pledgebook.operators.frames import (
    unpivot_metrics,
    union_all,
    repartition_small_input,
    fill_missing_labels,
)
from pledgebook.plans.guards import validate_target_schemas
from pledgebook.plans.runs import build_run_report, step, filter_new_messages
from pledgebook.sources.book import Book
from pledgebook.sources.inputs import CONTRACTS, EXPORTED_TABLES, RawTable
from pledgebook.sources.landing import EXPORTS_PREFIX, materialize_lines
from pledgebook.sources.outputs import (
    LANDED_EXPORT,
    LANDED_FILES,
    LOANS_STAGING,
    OUTBOX,
    QUARANTINE,
    RUN_REPORTS,
)
from pledgebook.sources.scratch import materialize
from pledgebook.sources.table import Table


class NoDueDateError(PledgebookError):
    """Raised when no loaded contract has a due date to derive a status from."""


def materialize_validated_lines(
    book: Book, raw_lines: DataFrame, tables: Sequence[RawTable]
) -> DataFrame:
    """Validate and materialize the given tables' export lines, partitioned by target table."""
    lines = repartition_small_input(exports.filter_export_lines(raw_lines, tables))
    return materialize_lines(
        exports.validate_lines(lines, tables), book.spark, "target_table"
    )


def validate_export(
    book: Book, export_date: date, tables: Sequence[RawTable]
) -> DataFrame:
    """Return one export date's validated lines for the given tables, across all branches."""
    raw_lines = book.landing.scan(
        f"{EXPORTS_PREFIX}{export_date}/", exports.build_path_pattern(tables)
    )
    return materialize_validated_lines(book, raw_lines, tables)


def build_landing_writes(
    validated_lines: DataFrame, loaded_at: Column
) -> dict[Table, DataFrame]:
    """Build the writes for one load: parsed rows, quarantined lines and per-file line counts."""
    writes = {
        **{
            table: exports.parse_valid_lines(validated_lines, table)
            for table in EXPORTED_TABLES
        },
        QUARANTINE: exports.rejected_lines(validated_lines),
        LANDED_FILES: exports.count_lines_per_file(validated_lines),
    }
    return {
        table: df.withColumn("loaded_at", loaded_at) for table, df in writes.items()
    }


def land_snapshot(book: Book) -> DataFrame:
    """Append the latest export to all nine raw tables as one load and return a per-table summary.

    All target schemas are validated before writing, and the writes are committed atomically.
    """
    export_date = book.landing.newest_export_date()
    validate_target_schemas(book, EXPORTED_TABLES)
    validated_lines = validate_export(book, export_date, EXPORTED_TABLES)
    commit_id = book.warehouse.commit(
        build_landing_writes(validated_lines, F.lit(book.now))
    )
    return _summarize_load(book, commit_id, export_date)


def land_if_changed(book: Book) -> Column:
    """Ingest the latest export unless it matches the last load, and return its load timestamp.

    A checksum over all lines detects late-arriving or corrected branch files. Any change reloads
    the entire export, so every load is a full snapshot. Lines with a missing id, and duplicates
    after an id's first line, are quarantined.
    """
    export_date = book.landing.newest_export_date()
    validate_target_schemas(book, EXPORTED_TABLES, and_given=True)
    lines = book.landing.scan(
        f"{EXPORTS_PREFIX}{export_date}/", exports.build_path_pattern(EXPORTED_TABLES)
    )
    line_hash = F.xxhash64("source_blob", "line_text").cast("decimal(38,0)")
    digest = str(lines.agg(F.sum(line_hash)).first()[0])
    loaded_at_micros = F.unix_micros("loaded_at").alias("micros")
    last_load = (
        book.warehouse.read(LANDED_EXPORT).select("digest", loaded_at_micros).first()
    )
    if last_load and last_load.digest == digest:
        return F.timestamp_micros(F.lit(last_load.micros))

    existing_tables = (
        table for table in (LANDED_EXPORT, *EXPORTED_TABLES) if book.has(table)
    )
    existing_dfs = [LANDED_EXPORT.empty(book.spark), *map(book.read, existing_tables)]
    max_micros = (
        union_all(df.select(loaded_at_micros) for df in existing_dfs)
        .agg(F.max("micros"))
        .first()[0]
    )
    loaded_at = F.greatest(
        F.lit(book.now), F.timestamp_micros(F.lit((max_micros or 0) + 1))
    )
    validated_lines = exports.flag_missing_or_duplicate_ids(
        materialize_validated_lines(book, lines, EXPORTED_TABLES)
    )
    load_record = book.spark.range(1, numPartitions=1).withColumns(
        {
            "export_date": F.lit(export_date),
            "digest": F.lit(digest),
            "loaded_at": loaded_at,
        }
    )
    book.warehouse.commit(
        {**build_landing_writes(validated_lines, loaded_at), LANDED_EXPORT: load_record}
    )
    return loaded_at


def _summarize_load(book: Book, commit_id: int, export_date: date) -> DataFrame:
    """Return per-table file and line counts, plus distinct ids and nulls in the committed rows."""
    line_count_columns = ["blank_lines", "rejected_lines", "loaded_rows"]
    file_stats = (
        book.warehouse.read_commit(LANDED_FILES, commit_id)
        .groupBy("target_table")
        .agg(
            F.count("*").alias("file_count"),
            *[F.sum(name).alias(name) for name in line_count_columns],
        )
    )
    landed_ids = union_all(
        exports.get_landed_ids(book.warehouse.read_commit(table, commit_id), table)
        for table in EXPORTED_TABLES
    )
    row_stats = landed_ids.groupBy("target_table").agg(
        F.count_distinct("row_id").alias("distinct_ids"),
        F.sum("null_cells").alias("null_cells"),
    )
    count_columns = ["file_count", *line_count_columns, "distinct_ids", "null_cells"]
    summary = fill_missing_labels(
        file_stats.join(row_stats, "target_table", "left"),
        "target_table",
        [table.name for table in EXPORTED_TABLES],
        count_columns,
    )
    return summary.select(
        "target_table", F.lit(export_date).alias("snapshot_date"), *count_columns
    )


def quarantine_exports(book: Book) -> DataFrame:
    """Validate the exports for all dates without loading them, and quarantine invalid lines."""
    lines = repartition_small_input(
        exports.filter_export_lines(book.landing.lines(EXPORTS_PREFIX))
    )
    rejected = exports.rejected_lines(exports.validate_lines(lines))
    commit_id = book.warehouse.commit(
        {QUARANTINE: rejected.withColumn("loaded_at", F.lit(book.now))}
    )
    return book.warehouse.read_commit(QUARANTINE, commit_id)


def load_staging(book: Book) -> DataFrame:
    """Append the latest contracts export to the staging table and return the appended rows."""
    validated_lines = validate_export(
        book, book.landing.newest_export_date(), [CONTRACTS]
    )
    loans = exports.to_staged_loans(
        exports.parse_valid_lines(validated_lines, CONTRACTS)
    )
    metrics = unpivot_metrics(loans.agg(F.count("*").alias("loaded_rows")))
    audit_columns = {"loaded_at": F.lit(book.now)}
    commit_id = book.warehouse.commit(
        {
            LOANS_STAGING: loans.withColumns(audit_columns),
            QUARANTINE: exports.rejected_lines(validated_lines).withColumns(
                audit_columns
            ),
            RUN_REPORTS: build_run_report(book, "load_staging", metrics),
        }
    )
    return book.warehouse.read_commit(LOANS_STAGING, commit_id)


def probe_one_loan(book: Book, staged_loans: DataFrame) -> DataFrame:
    """Return the status of the lowest-id staged contract with a due date; empty if none exists."""
    loan = F.struct(
        F.col("contract_id").cast("bigint").alias("contract_id"), "due_date"
    )
    first_loan = F.min(F.when(F.col("due_date").isNotNull(), loan))
    offset = F.datediff(F.lit(book.today), "first.due_date")
    message = F.format_string(
        "Daily check: contract %d is %s, due on %s.",
        "contract_id",
        "status",
        F.col("due_date").cast("string"),
    )
    return (
        staged_loans.agg(first_loan.alias("first"), F.count("*").alias("row_count"))
        .dropna(subset="first")
        .select(
            "first.contract_id",
            "row_count",
            "first.due_date",
            offset.alias("offset_days"),
            status_for_offset(offset, book.policy).alias("status"),
            F.array_join(roles_for_offset(offset, book.policy), ",").alias(
                "notify_roles"
            ),
        )
        .withColumn("message", message)
    )


def run_status_probe(book: Book) -> DataFrame:
    """Smoke-test the pipeline from export file to outbox using a single contract."""
    with step("load_contracts"):
        staged_loans = load_staging(book)
    with step("pick_contract"):
        probe = materialize(probe_one_loan(book, staged_loans))
        if probe.isEmpty():
            raise NoDueDateError("no loaded contract has a due date")
    with step("queue_message"):
        message = messages.render_status_probe(probe, F.lit(book.today), book.policy)
        book.warehouse.commit({OUTBOX: filter_new_messages(book, message)})
    return probe
