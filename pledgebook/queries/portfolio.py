"""Portfolio-level queries: the data mart, derived metrics, approximate aggregates and risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pledgebook.config import Settings
from pledgebook.operators import offers, portfolio, sketches
from pledgebook.plans import marts, models, views
from pledgebook.queries.defaults import DRY_RUN_SETTINGS
from pledgebook.sources.book import Book
from pledgebook.sources.inputs import OFFERS, OPERATIONS


def portfolio_mart(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Store loan count, volume, unredeemed share, time to sell and sale price by make and model."""
    return marts.build_portfolio_mart(Book(spark, data_dir, settings))


def illiquid_pledge_share(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Compare the share of illiquid pledges with the target, by issue month and for open loans."""
    book = Book(spark, data_dir, settings)
    contracts_with_catalog = views.with_catalog_entry(book, views.contracts(book))
    return portfolio.illiquid_share(contracts_with_catalog, book.policy)


def issue_cohorts(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Summarize loans by issue month to compare redemption and earnings across cohorts."""
    book = Book(spark, data_dir, settings)
    return portfolio.summarize_cohorts(
        views.contracts(book), views.read_current(book, OPERATIONS), book.policy
    )


def nonredemption_reconcile(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Reconcile the mart's unredeemed share with an independent count by state code."""
    book = Book(spark, data_dir, settings)
    contracts_with_state = views.with_state_code(book, views.contracts(book))
    return portfolio.reconcile_nonredemption(
        marts.compute_portfolio_mart(book), contracts_with_state
    )


def computed_liquidity_class(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Derive each vehicle model's liquidity class from loan history and compare with the catalog."""
    book = Book(spark, data_dir, settings)
    contracts_with_catalog = views.with_catalog_entry(book, views.contracts(book))
    return portfolio.compute_liquidity_classes(contracts_with_catalog, book.policy)


def catalog_review_signal(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Flag makes for catalog review when their first offers are far below final sale prices."""
    book = Book(spark, data_dir, settings)
    vehicles = views.with_vehicle(book, views.contracts(book))
    funnel = offers.build_offer_funnel(vehicles, book.read(OFFERS), book.policy)
    return portfolio.compute_first_offer_gap(funnel, book.policy)


def approx_contracts_per_operation(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Estimate distinct contracts per operation code by month, by year and overall."""
    monthly_sketches = marts.build_contract_sketches(Book(spark, data_dir, settings))
    return sketches.estimate_contracts_per_period(monthly_sketches)


def approx_portfolio_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Estimate percentiles of principal and term per branch and for the whole portfolio."""
    return sketches.estimate_portfolio_quantiles(
        views.contracts(Book(spark, data_dir, settings))
    )


def nonredemption_risk_model(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Train a non-redemption risk model on closed loans, save it and score the portfolio."""
    return models.train_risk_model(Book(spark, data_dir, settings))
