"""Reporting marts. Each table is fully refreshed, so reruns are idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.operators import cards, ledger, portfolio, pricing, sketches
from pledgebook.operators.loans import with_status
from pledgebook.operators.offers import get_sale_prices
from pledgebook.plans import views
from pledgebook.sources import outputs
from pledgebook.sources.book import Book
from pledgebook.sources.inputs import (
    ASSESSMENTS,
    LOAN_LISTINGS,
    OFFERS,
    OPERATIONS,
    VEHICLE_CATALOG,
)
from pledgebook.sources.scratch import materialize


def compute_portfolio_mart(book: Book) -> DataFrame:
    """Aggregate the portfolio by make and model without writing the result."""
    vehicles = views.with_vehicle(book, views.contracts(book))
    return portfolio.mart(vehicles, get_sale_prices(book.read(OFFERS)), book.policy)


def build_portfolio_mart(book: Book) -> DataFrame:
    """Write the portfolio mart by make and model, and the makes with no completed loans."""
    mart = materialize(compute_portfolio_mart(book))
    book.warehouse.commit(
        {
            outputs.PORTFOLIO_MART: mart,
            outputs.MAKES_WITHOUT_HISTORY: portfolio.makes_without_history(mart),
        }
    )
    return book.warehouse.read(outputs.PORTFOLIO_MART)


def build_loan_cards(book: Book) -> DataFrame:
    """Write and return one loan card per contract. Renewal columns are null without the ledger."""
    contracts = with_status(views.contracts(book), book.today, book.policy)
    if book.has(OPERATIONS):
        contracts = views.with_renewal(book, contracts)
    else:
        contracts = contracts.withColumns(
            dict.fromkeys(["renewed", "renewed_date"], F.lit(None))
        )
    loan_cards = cards.build_cards(
        views.with_prices(book, contracts),
        book.read(ASSESSMENTS),
        cards.build_histories(
            views.journal(book), book.read(OFFERS), book.read(LOAN_LISTINGS)
        ),
        book.read(VEHICLE_CATALOG),
        book.today,
        book.policy,
    )
    book.warehouse.commit({outputs.LOAN_CARDS: loan_cards})
    return book.warehouse.read(outputs.LOAN_CARDS)


def build_statements(book: Book) -> DataFrame:
    """Write all loan statements, and the open loans whose principal changed in the ledger."""
    contracts = views.contracts(book)
    statements = ledger.statements(contracts, views.read_current(book, OPERATIONS))
    principal_changes = ledger.moved_principals(contracts, statements)
    book.warehouse.commit(
        {outputs.STATEMENTS: statements, outputs.PRINCIPAL_CHANGES: principal_changes}
    )
    return book.warehouse.read(outputs.STATEMENTS)


def build_price_history(book: Book) -> DataFrame:
    """Write daily prices for each loan in realization, covering its realization period."""
    history = pricing.compute_price_history(
        views.get_loans_in_realization(book), book.policy
    )
    book.warehouse.commit({outputs.PRICE_HISTORY: history})
    return book.warehouse.read(outputs.PRICE_HISTORY)


def build_contract_sketches(book: Book) -> DataFrame:
    """Write monthly sketches for estimates over any range of months without a ledger scan."""
    monthly_sketches = sketches.build_monthly_contract_sketches(book.read(OPERATIONS))
    book.warehouse.commit({outputs.CONTRACT_SKETCHES: monthly_sketches})
    return book.warehouse.read(outputs.CONTRACT_SKETCHES)
