"""Raw layer queries: load monitoring, snapshot deduplication and change data capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgebook.config import Settings
from pledgebook.functions.money import principal
from pledgebook.operators import snapshots
from pledgebook.operators.frames import union_all
from pledgebook.operators.loans import with_status
from pledgebook.plans import canonical, views
from pledgebook.queries.defaults import DRY_RUN_SETTINGS
from pledgebook.sources.book import Book
from pledgebook.sources.inputs import BOOK_TABLES, CONTRACTS
from pledgebook.sources.landing import EXPORTS_PREFIX


def _count_rows_per_file(book: Book) -> DataFrame:
    return snapshots.count_rows_per_file(
        {table.name: book.read(table) for table in BOOK_TABLES}
    )


def load_freshness(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Report size and freshness per table and load, and whether the load reached all tables."""
    book = Book(spark, data_dir, settings)
    loads = snapshots.check_load_freshness(
        _count_rows_per_file(book), book.now, book.policy
    )
    is_complete = F.col("tables_reached") == len(BOOK_TABLES)
    return loads.withColumn("in_all_tables", is_complete).drop("tables_reached")


def row_count_reconcile(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Reconcile each export file's line count with the rows ingested from it per load."""
    book = Book(spark, data_dir, settings)
    return snapshots.reconcile_row_counts(
        _count_rows_per_file(book), book.landing.lines(EXPORTS_PREFIX)
    )


def snapshot_dedup(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Publish the latest row per id of every raw table and return each row's lineage."""
    book = Book(spark, data_dir, settings)
    canonical.publish_current_tables(book)
    return union_all(
        snapshots.build_id_lineage(book.read(table)).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in BOOK_TABLES
    )


def snapshot_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Return contract inserts, updates and deletes per load, with the changed columns."""
    return snapshots.build_change_feed(Book(spark, data_dir, settings).read(CONTRACTS))


def contract_version_history(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Store the SCD Type 2 history of each contract's state, due date and principal."""
    return canonical.publish_contract_history(Book(spark, data_dir, settings))


def status_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Return each loan's status transitions between its consecutive snapshot dates."""
    book = Book(spark, data_dir, settings)
    return snapshots.find_status_transitions(book.read(CONTRACTS), book.policy)


def operations_incremental_merge(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Incrementally merge operations into the stored ledger, one load at a time."""
    return canonical.merge_ledger(Book(spark, data_dir, settings))


def vanished_open_loans(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Find loans deleted from the source that still count as open and still raise alerts."""
    book = Book(spark, data_dir, settings)
    is_deleted = F.col("loaded_at") < snapshots.latest_load_time(book.read(CONTRACTS))
    return with_status(
        views.open_contracts(book).filter(is_deleted), book.today, book.policy
    ).select(
        "contract_id",
        "contract_num",
        principal().alias("loan_amount"),
        "status",
        F.col("loaded_at").alias("last_seen_at"),
    )
