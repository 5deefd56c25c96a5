"""Queries for loan renewals and chains of reopened contracts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pledgebook.config import Settings
from pledgebook.operators import chains, loans, profiles
from pledgebook.plans import views
from pledgebook.queries.defaults import DRY_RUN_SETTINGS
from pledgebook.sources.book import Book
from pledgebook.sources.inputs import OPERATIONS, SUBJECTS


def renewal_detect(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Detect whether and when each contract was renewed by reopening, by payment or both."""
    book = Book(spark, data_dir, settings)
    return views.with_renewal(book, views.contracts(book)).select(
        "contract_id",
        "by_reopen",
        "reopen_date",
        "by_payment",
        "payments",
        "payment_date",
        "renewed",
        "renewed_date",
    )


def renewal_due_date_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Check that the due date was extended for every open loan renewed by payment."""
    return loans.audit_due_dates(views.get_open_loans(Book(spark, data_dir, settings)))


def renewal_discovery_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    renewal_codes: Sequence[int] | None = None,
) -> DataFrame:
    """Report counts for both renewal methods and for missing VINs as named metrics.

    Pass ``renewal_codes`` to override the policy's codes. An empty list raises an error.
    """
    book = Book(spark, data_dir, settings)
    policy = settings.policy
    if renewal_codes is not None:
        policy = replace(policy, renewal_codes=tuple(renewal_codes))
    return profiles.build_renewal_report(
        views.contracts(book),
        views.read_current(book, OPERATIONS),
        views.read_current(book, SUBJECTS),
        views.read_attribute_fill_flags(book),
        policy,
    )


def renewal_rate_flow(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    since: date = date(2020, 1, 1),
) -> DataFrame:
    """Compute the rolling 12-month contract renewal rate for each month."""
    book = Book(spark, data_dir, settings)
    return loans.compute_rolling_renewal_rate(
        views.contracts(book),
        views.read_current(book, OPERATIONS),
        since,
        book.today,
        book.policy,
    )


def renewal_chain_edges(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Join reopened contracts to their predecessors and report gaps, principal changes and forks."""
    return chains.build_chain_edges(views.contracts(Book(spark, data_dir, settings)))


def chain_length_capped(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    cap: int = 10,
) -> DataFrame:
    """Count contracts by chain length up to ``cap``, and report how many exceed it."""
    return chains.count_by_chain_length(
        views.contracts(Book(spark, data_dir, settings)), cap
    )


def chain_position(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Trace every contract to the root of its chain, flagging broken links and cycles."""
    return chains.compute_chain_positions(
        views.contracts(Book(spark, data_dir, settings))
    )


def chain_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Summarize each chain as a single loan: chain length, duration and change in principal."""
    return chains.summarize_chains(views.contracts(Book(spark, data_dir, settings)))


def chain_vehicle_inherit(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Propagate one vehicle id through each chain and flag contracts with a conflicting VIN."""
    book = Book(spark, data_dir, settings)
    return chains.propagate_vehicle_ids(
        views.with_identity(book, views.contracts(book))
    )


def repeat_pledge_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Group contracts by vehicle to show how often each vehicle is pledged again."""
    book = Book(spark, data_dir, settings)
    return chains.find_pledge_groups(views.with_identity(book, views.contracts(book)))
