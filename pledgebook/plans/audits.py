"""Data quality audits that return row-level findings and report summary counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.operators import accrual_rules, balances, quality
from pledgebook.operators.assessments import build_inspection_worklist
from pledgebook.operators.frames import unpivot_metrics, union_all, fill_missing_labels
from pledgebook.plans import views
from pledgebook.plans.runs import prefixed_label, build_run_report, count_labels
from pledgebook.sources.book import Book
from pledgebook.sources.inputs import ASSESSMENTS, BOOK_TABLES, FOREIGN_KEYS, OPERATIONS
from pledgebook.sources.landing import SCREEN_BALANCES_PREFIX
from pledgebook.sources.outputs import RUN_REPORTS, UNREADABLE_BALANCES
from pledgebook.sources.scratch import materialize


def find_anomalies(book: Book) -> DataFrame:
    """Return contracts that violate the status model's assumptions, one row per violation."""
    operations = views.read_current(book, OPERATIONS)
    return quality.find_contract_anomalies(
        views.contracts(book), operations, book.today, book.policy
    )


def count_anomalies(anomalies: DataFrame) -> DataFrame:
    """Count contracts per anomaly type, reporting zero for types that do not occur."""
    counts = anomalies.groupBy("anomaly").agg(F.count("*").alias("contracts"))
    return fill_missing_labels(counts, "anomaly", quality.ANOMALIES, ["contracts"])


def audit_contracts(book: Book) -> DataFrame:
    """Return contract anomalies and write the count per type to the run report."""
    anomalies = materialize(find_anomalies(book))
    book.warehouse.commit(
        {
            RUN_REPORTS: build_run_report(
                book, "audit_contracts", count_anomalies(anomalies)
            )
        }
    )
    return anomalies


def list_missing_inspections(book: Book) -> DataFrame:
    """List the overdue loans without a base price, and report how many are already for sale."""
    worklist = materialize(
        build_inspection_worklist(
            views.open_contracts(book), book.read(ASSESSMENTS), book.today, book.policy
        )
    )
    counts = worklist.agg(
        F.count("*").alias("loans"),
        F.count_if("in_realization").alias("in_realization"),
    )
    book.warehouse.commit(
        {
            RUN_REPORTS: build_run_report(
                book, "list_missing_inspections", unpivot_metrics(counts)
            )
        }
    )
    return worklist


def reconcile_balances(book: Book) -> DataFrame:
    """Reconcile computed balances against on-screen balances and quarantine malformed lines."""
    lines = book.landing.lines(SCREEN_BALANCES_PREFIX)
    book.warehouse.commit(
        {UNREADABLE_BALANCES: lines.filter(~balances.is_readable_balance())}
    )
    computed_balances = views.with_balance(book, views.open_contracts(book))
    return balances.reconcile_balances(
        computed_balances, balances.screen_balances(lines)
    )


def reconcile_closed_interest(book: Book) -> DataFrame:
    """Check when booked interest starts accruing; report loans with and without storage separately."""
    loans = views.with_terms(book, views.contracts(book))
    operations = views.read_current(book, OPERATIONS)
    reconciled = materialize(
        accrual_rules.reconcile_closed_interest(loans, operations, book.policy)
    )
    outcome = F.when(
        F.col("has_storage"), prefixed_label("with_storage", "explained_by")
    ).otherwise(prefixed_label("without_storage", "explained_by"))
    book.warehouse.commit(
        {
            RUN_REPORTS: build_run_report(
                book, "reconcile_closed_interest", count_labels(reconciled, outcome)
            )
        }
    )
    return reconciled


def audit_encodings(book: Book) -> DataFrame:
    """Summarize the export's character encoding findings per text column of every raw table."""
    return union_all(
        quality.count_findings(
            views.read_current(book, table, quality.findings_for_texts)
        ).select(F.lit(table.name).alias("table_name"), "*")
        for table in BOOK_TABLES
    )


def audit_foreign_keys(book: Book) -> DataFrame:
    """Report orphaned rows for each foreign key between raw tables."""
    tables = {table: views.read_current(book, table) for table in BOOK_TABLES}
    return union_all(
        quality.check_foreign_key(tables[child], column, tables[parent]).select(
            F.lit(child.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(parent.name).alias("parent_table"),
            "*",
        )
        for child, column, parent in FOREIGN_KEYS
    )
