"""Build current, canonical tables from the raw layer for downstream jobs and analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.functions.status import register_sql_functions
from pledgebook.operators import snapshots
from pledgebook.operators.frames import union_all
from pledgebook.operators.loans import to_canonical_schema
from pledgebook.plans import views
from pledgebook.sources.book import Book
from pledgebook.sources.inputs import CONTRACTS, OPERATIONS
from pledgebook.sources.outputs import (
    CONTRACT_HISTORY,
    CURRENT_LOADS,
    CURRENT_TABLES,
    LEDGER,
    LEDGER_LOADS,
    OPERATION_VERSION_LOADS,
    OPERATION_VERSIONS,
    VEHICLES,
)


def publish_loans(book: Book) -> DataFrame:
    """Register the ``canonical_loans`` view and the SQL functions for offset and status.

    A view is used instead of a table because a persisted status would be stale the next day.
    """
    register_sql_functions(book.spark, book.policy)
    loans = to_canonical_schema(views.get_open_loans(book))
    loans.createOrReplaceTempView("canonical_loans")
    return loans


def publish_vehicles(book: Book) -> DataFrame:
    """Write every contract's vehicle and register the table as ``canonical_vehicles``."""
    commit_label = views.get_vehicle_sources_version(book)
    if not book.warehouse.has_label(commit_label):
        book.warehouse.commit(
            {VEHICLES: views.with_vehicle(book, views.contracts(book))}, commit_label
        )
    vehicles = book.warehouse.read(VEHICLES)
    vehicles.createOrReplaceTempView(VEHICLES.name)
    return vehicles


def publish_current_tables(book: Book) -> None:
    """Write the latest row per id of each raw table to ``current_<table>``.

    Processed loads are recorded so that later jobs can read incrementally. Loads are listed first,
    so one that arrives mid-run is never missed; it is merged twice, which is idempotent.
    """
    load_counts = union_all(
        snapshots.count_rows_per_load(book.read(source)).withColumn(
            "table_name", F.lit(source.name)
        )
        for source in CURRENT_TABLES
    )
    tables = {
        target: views.read_current(book, source)
        for source, target in CURRENT_TABLES.items()
    }
    book.warehouse.commit({**tables, CURRENT_LOADS: load_counts})


def publish_operation_versions(book: Book) -> None:
    """Write distinct operation versions so that renewal detection need not scan every load."""
    load_counts = snapshots.count_rows_per_load(book.read(OPERATIONS))
    versions = views.operation_versions(book).distinct()
    book.warehouse.commit(
        {OPERATION_VERSIONS: versions, OPERATION_VERSION_LOADS: load_counts}
    )


def publish_contract_history(book: Book) -> DataFrame:
    """Write the SCD Type 2 history of every contract's state, due date and principal."""
    book.warehouse.commit(
        {CONTRACT_HISTORY: snapshots.build_version_history(book.read(CONTRACTS))}
    )
    return book.warehouse.read(CONTRACT_HISTORY)


def merge_ledger(book: Book) -> DataFrame:
    """Merge each unapplied load of operations into the ledger, oldest first.

    A load's timestamp and row count are committed atomically with the merge result. A restart
    therefore resumes where the job stopped, an already applied load is skipped, and a load with
    late-arriving rows from a branch is merged again.
    """
    raw_operations = book.read(OPERATIONS)
    warehouse = book.warehouse
    applied_loads = _collect_load_sizes(warehouse.read(LEDGER_LOADS))
    for load_micros, row_count in sorted(
        _collect_load_sizes(snapshots.count_rows_per_load(raw_operations))
        - applied_loads
    ):
        applied_loads.add((load_micros, row_count))
        loaded_at, max_loaded_at = (
            F.timestamp_micros(F.lit(micros))
            for micros in (load_micros, max(applied_loads)[0])
        )
        load = raw_operations.filter(F.col("loaded_at") == loaded_at)
        load_record = book.spark.range(1, numPartitions=1).withColumns(
            {
                "loaded_at": loaded_at,
                "row_count": F.lit(row_count),
                "applied_at": F.lit(book.now),
            }
        )
        merged = snapshots.merge_load(warehouse.read(LEDGER), load, max_loaded_at)
        warehouse.commit({LEDGER: merged, LEDGER_LOADS: load_record})
    return warehouse.read(LEDGER)


def _collect_load_sizes(load_counts: DataFrame) -> set[tuple[int, int]]:
    """Collect one (load time in microseconds, row count) pair per loader run."""
    return set(
        map(
            tuple, load_counts.select(F.unix_micros("loaded_at"), "row_count").collect()
        )
    )
