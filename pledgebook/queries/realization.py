"""Queries for realization (the sale of unredeemed pledges): prices, offers and decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pledgebook.config import Settings
from pledgebook.functions.status import offset_days
from pledgebook.operators import offers
from pledgebook.plans import daily, marts, requests, views
from pledgebook.queries.defaults import DRY_RUN_SETTINGS
from pledgebook.sources.book import Book
from pledgebook.sources.inputs import APP_REQUESTS, OFFERS

_ROUTED_OFFER_COLUMNS = [
    "offer_id",
    "contract_id",
    "offer_date",
    "offer_amount",
    "floor_price",
    "vs_floor",
    "vs_floor_pct",
    "route",
]


def daily_pricing_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Store today's balance, realization price and floor price for every loan in realization."""
    book = Book(spark, data_dir, settings)
    return daily.store_prices(book, views.get_loans_in_realization(book))


def pricing_history_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Backfill daily prices for every loan in realization, from the day it entered that stage."""
    return marts.build_price_history(Book(spark, data_dir, settings))


def realization_milestones(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Return loans at a realization milestone today, with prices, offers and recommendations."""
    book = Book(spark, data_dir, settings)
    is_at_milestone = offset_days(book.today).isin(book.policy.milestone_offsets)
    milestone_loans = views.get_loans_in_realization(book, is_at_milestone)
    return offers.with_offer_summary(milestone_loans, book.read(OFFERS)).select(
        "contract_id",
        "days_since_default",
        "advice",
        "realization_price",
        "floor_price",
        "advised_price",
        "offer_count",
        "waiting_offers",
        "best_offer",
        "last_offer_date",
    )


def offer_intake(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Record new offers, and route those below the loan's floor price to the owner."""
    return requests.record_offers(Book(spark, data_dir, settings)).select(
        *_ROUTED_OFFER_COLUMNS
    )


def offer_decisions(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Record the owner's decisions, counting only button presses confirmed by a message edit."""
    return requests.record_decisions(Book(spark, data_dir, settings)).select(
        "offer_id",
        "contract_id",
        "press_id",
        "decision",
        "decided_by",
        "decided_at",
        "ignored_presses",
    )


def lost_decisions(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Find offers where the owner pressed a decision button but no press was confirmed."""
    book = Book(spark, data_dir, settings)
    return offers.find_unconfirmed_decisions(book.read(APP_REQUESTS), book.read(OFFERS))


def offers_against_floor(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Return every recorded offer with its decision and the loan's floor price."""
    book = Book(spark, data_dir, settings)
    current_offers = offers.get_current_offers(
        book.read(OFFERS), "offer_date", "offer_amount", "decision"
    )
    return offers.route_offers(current_offers, views.get_floor_prices(book)).select(
        *_ROUTED_OFFER_COLUMNS, "decision"
    )


def realization_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Compute each loan's time to first offer and compare that offer with the sale price."""
    book = Book(spark, data_dir, settings)
    return offers.build_offer_funnel(
        views.contracts(book), book.read(OFFERS), book.policy
    ).select(
        "contract_id",
        "offer_count",
        "first_offer_id",
        "first_offer_amount",
        "days_to_first_offer",
        "sale_price",
        "first_to_final",
    )


def stop_loss_report(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Report below-floor offers, realized losses and the cost of waiting by month and class."""
    book = Book(spark, data_dir, settings)
    return offers.compute_stop_loss(views.get_floor_prices(book), book.read(OFFERS))
