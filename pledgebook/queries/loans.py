"""Staff-facing queries for open loans: canonical rows, the register and loan cards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgebook.config import Settings
from pledgebook.functions.status import roles_for_offset
from pledgebook.operators import cards, registry, vehicles
from pledgebook.operators.loans import with_status
from pledgebook.operators.registry import SearchCriteria
from pledgebook.plans import canonical, marts, views
from pledgebook.queries.defaults import DRY_RUN_SETTINGS
from pledgebook.sources.book import Book
from pledgebook.sources.inputs import SUBJECTS

SAVED_SEARCHES = (
    SearchCriteria("late_make", statuses=("overdue", "premarketing"), make="avrelo"),
    SearchCriteria("large_renewed", renewed=True, min_amount=5_000, max_amount=20_000),
    SearchCriteria("digits", term="17"),
    SearchCriteria("vin_text", term="qq-a"),
)


def canonical_loans(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Publish and return a view with one row per open loan, its renewal and today's status."""
    return canonical.publish_loans(Book(spark, data_dir, settings))


def vehicle_attributes(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Return one row per pledged item with its model text, VIN and plate."""
    book = Book(spark, data_dir, settings)
    attributes = vehicles.pivot_subject_attributes(views.read_vehicle_attributes(book))
    return vehicles.join_subject_attributes(
        views.read_current(book, SUBJECTS), attributes
    )


def canonical_vehicles(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Store each contract's vehicle id, make and model, with a surrogate id where VIN is absent."""
    return canonical.publish_vehicles(Book(spark, data_dir, settings))


def loan_registry(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Build the work queue of open loans with their vehicle, amount, status and next action."""
    book = Book(spark, data_dir, settings)
    loans = views.with_vehicle(book, views.get_open_loans(book))
    return registry.build_register(loans, book.today, book.policy)


def registry_search(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    searches: Sequence[SearchCriteria] = SAVED_SEARCHES,
) -> DataFrame:
    """Search the register by status, make, renewal, amount, contract number or VIN."""
    return registry.search(loan_registry(spark, data_dir, settings), searches)


def registry_aggregates(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Aggregate open loan counts and amounts by status, with a grand total."""
    book = Book(spark, data_dir, settings)
    loans = with_status(views.open_contracts(book), book.today, book.policy)
    return registry.summarize_by_status(loans)


def status_recipients(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """List the open loans that each role must monitor today."""
    book = Book(spark, data_dir, settings)
    recipient = F.explode(roles_for_offset(F.col("offset_days"), book.policy)).alias(
        "recipient"
    )
    loans = with_status(views.open_contracts(book), book.today, book.policy)
    return loans.select("contract_id", recipient, "offset_days", "status")


def loan_cards(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Store one document per contract with its prices, inspection, events and offers."""
    return cards.index(marts.build_loan_cards(Book(spark, data_dir, settings)))


def listing_links(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Store loan cards with listing links and compute time to sell from the first valid listing."""
    book = Book(spark, data_dir, settings)
    stored_cards = marts.build_loan_cards(book)
    return cards.compute_selling_times(
        stored_cards, views.contracts(book), book.today, book.policy
    )
