"""Read-only views of the loan book, shared across jobs.

Each ``with_`` function adds columns to a contracts DataFrame and keeps one row per contract. A
job therefore scans the contracts once, every join reuses their partitioning, and the optimizer
prunes unused columns and joins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.functions.status import is_open
from pledgebook.operators import (
    assessments,
    balances,
    catalog,
    loans,
    pricing,
    quality,
    vehicles,
)
from pledgebook.operators.frames import estimate_size_bytes
from pledgebook.operators.joins import can_broadcast
from pledgebook.operators.journal import filter_by_date_range, with_event_date
from pledgebook.operators.offers import with_offer_summary
from pledgebook.operators.registry import cycle_day
from pledgebook.operators.snapshots import get_latest_rows, get_incremental_rows
from pledgebook.sources import inputs
from pledgebook.sources.book import Book
from pledgebook.sources.outputs import (
    CURRENT_LOADS,
    CURRENT_TABLES,
    JOURNAL,
    OPERATION_VERSION_LOADS,
    OPERATION_VERSIONS,
    VEHICLES,
)
from pledgebook.sources.scratch import materialize

VEHICLE_SOURCES = (inputs.SUBJECTS, inputs.FIELD_VALUES, inputs.VEHICLE_CATALOG)

# Contract columns required to price a loan.
_PRICED_COLUMNS = (
    "contract_id",
    "contract_num",
    "contract_state",
    "contract_date",
    "plan_close_date",
    "deposit_sum",
)


def read_current(
    book: Book,
    table: inputs.RawTable,
    preprocess: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Read a raw table, deduplicated to the latest row per id.

    The raw layer gains a full snapshot every night. Once the current tables are published, only
    newer loads are merged in. If there are none, no shuffle is needed.

    Args:
        preprocess: Transform that shrinks wide columns before the shuffle. If it filters rows,
            it must keep either all or none of the rows for each id.
    """
    raw = book.read(table)
    current_table = CURRENT_TABLES[table]
    if not book.warehouse.has_table(current_table):
        return get_latest_rows(preprocess(raw))
    merged_loads = book.warehouse.read(CURRENT_LOADS).filter(
        F.col("table_name") == table.name
    )
    published = book.warehouse.read(current_table)
    incremental = get_incremental_rows(raw, merged_loads)
    return (
        preprocess(published)
        if incremental is None
        else get_latest_rows(preprocess(published.unionByName(incremental)))
    )


def operation_versions(book: Book) -> DataFrame:
    """Return each operation's contract, code and date across all loads. May contain duplicates."""
    raw = book.read(inputs.OPERATIONS)
    if not book.warehouse.has_table(OPERATION_VERSIONS):
        return OPERATION_VERSIONS.conform(raw)
    published = book.warehouse.read(OPERATION_VERSIONS)
    incremental = get_incremental_rows(
        raw, book.warehouse.read(OPERATION_VERSION_LOADS)
    )
    return (
        published
        if incremental is None
        else published.unionByName(OPERATION_VERSIONS.conform(incremental))
    )


def read_vehicle_attributes(book: Book) -> DataFrame:
    """Read the current model, VIN and license plate attribute values."""
    values = read_current(book, inputs.FIELD_VALUES, vehicles.blank_other_texts)
    return values.dropna(subset="field_value")


def read_attribute_fill_flags(book: Book) -> DataFrame:
    """Read the current attribute values, replacing potentially long text with ``is_filled``."""
    return read_current(book, inputs.FIELD_VALUES, quality.fill_for_text)


def contracts(book: Book) -> DataFrame:
    """Return the latest version of each contract."""
    return read_current(book, inputs.CONTRACTS)


def open_contracts(book: Book) -> DataFrame:
    """Return the contracts whose latest version is open."""
    return contracts(book).filter(is_open())


def get_open_loans(book: Book) -> DataFrame:
    """Return open contracts with today's status, state code and renewal columns."""
    enriched = with_renewal(book, with_state_code(book, open_contracts(book)))
    return loans.with_status(enriched, book.today, book.policy)


def journal(book: Book) -> DataFrame:
    """Return the union of historical input events and events appended by jobs."""
    history = with_event_date(book.read(inputs.LOAN_EVENTS))
    return history.unionByName(book.warehouse.read(JOURNAL))


def journal_on(book: Book, days: Sequence[date]) -> DataFrame:
    """Read events for the given days without scanning other dates. ``days`` must be non-empty."""
    history = filter_by_date_range(
        with_event_date(book.read(inputs.LOAN_EVENTS)), min(days), max(days)
    )
    appended_events = book.warehouse.read(JOURNAL, days)
    return history.filter(F.col("event_date").isin(*days)).unionByName(appended_events)


def read_journal_between(book: Book, start_date: date, end_date: date) -> DataFrame:
    """Read events in an inclusive date range."""
    ordinals = range(start_date.toordinal(), end_date.toordinal() + 1)
    return journal_on(book, list(map(date.fromordinal, ordinals)))


def with_state_code(book: Book, rows: DataFrame) -> DataFrame:
    """Add the source system's code for the contract state."""
    return loans.with_state_code(rows, read_current(book, inputs.STATES))


def with_renewal(book: Book, rows: DataFrame) -> DataFrame:
    """Add renewal columns, counting payments that appear in any load."""
    return loans.with_renewal(rows, operation_versions(book), book.policy)


def with_terms(book: Book, rows: DataFrame) -> DataFrame:
    """Add the effective tariff."""
    return balances.with_terms(rows, read_current(book, inputs.TERMS))


def with_balance(book: Book, rows: DataFrame) -> DataFrame:
    """Add the effective tariff, plus charges and balances as of today."""
    return balances.with_balance(with_terms(book, rows), book.today, book.policy)


def with_identity(book: Book, rows: DataFrame) -> DataFrame:
    """Add the pledged vehicle's VIN, license plate and vehicle id."""
    attributes = vehicles.pivot_subject_attributes(read_vehicle_attributes(book))
    return vehicles.with_vehicle_identity(
        rows, read_current(book, inputs.SUBJECTS), attributes
    )


def with_vehicle(book: Book, rows: DataFrame) -> DataFrame:
    """Add the pledged vehicle's identifiers, make and model."""
    return vehicles.with_make_and_model(
        with_identity(book, rows), book.read(inputs.VEHICLE_CATALOG)
    )


def get_vehicle_sources_version(book: Book) -> str:
    """Return a fingerprint of the vehicle source tables that changes on any load or import."""
    source_dfs = map(book.read, (inputs.CONTRACTS, *VEHICLE_SOURCES))
    file_metadata = [
        (sorted(rows.inputFiles()), estimate_size_bytes(rows)) for rows in source_dfs
    ]
    return f"vehicles-{hashlib.sha256(repr(file_metadata).encode()).hexdigest()}"


def with_vehicle_of_few(book: Book, rows: DataFrame) -> DataFrame:
    """Like :func:`with_vehicle`, but avoid a full rebuild for a small, materialized subset.

    Uses the published vehicles table if it is up to date. Otherwise, shuffles only the subjects
    and attribute values ever linked to these contracts. All versions of those ids are included,
    so records that have since been reassigned are not matched to their old parent.
    """
    if book.warehouse.has_table(VEHICLES) and book.warehouse.has_label(
        get_vehicle_sources_version(book)
    ):
        published = _prefilter_by_keys(
            book.warehouse.read(VEHICLES), "contract_id", rows.select("contract_id")
        )
        return rows.join(published, "contract_id", "left")

    def get_child_ids(
        table: inputs.RawTable, foreign_key: str, parent_ids: DataFrame
    ) -> DataFrame:
        return materialize(
            _prefilter_by_keys(book.read(table), foreign_key, parent_ids)
            .select("id")
            .distinct()
        )

    if not can_broadcast(rows.select("contract_id")):
        return with_vehicle(book, rows)
    subject_ids = get_child_ids(
        inputs.SUBJECTS, "id_contract", rows.select("contract_id")
    )
    value_ids = get_child_ids(inputs.FIELD_VALUES, "id_obj", subject_ids)

    def prefilter_attributes(values: DataFrame) -> DataFrame:
        return vehicles.blank_other_texts(_prefilter_by_keys(values, "id", value_ids))

    subjects = read_current(
        book, inputs.SUBJECTS, lambda raw: _prefilter_by_keys(raw, "id", subject_ids)
    )
    attributes = read_current(book, inputs.FIELD_VALUES, prefilter_attributes).dropna(
        subset="field_value"
    )
    enriched = vehicles.with_vehicle_identity(
        rows, subjects, vehicles.pivot_subject_attributes(attributes)
    )
    return vehicles.with_make_and_model(enriched, book.read(inputs.VEHICLE_CATALOG))


def _prefilter_by_keys(rows: DataFrame, join_key: str, keys: DataFrame) -> DataFrame:
    """Filter with a broadcast semi join; return all rows if the keys are too large to broadcast."""
    if not can_broadcast(keys):
        return rows
    return rows.join(F.broadcast(keys.toDF(join_key)), join_key, "semi")


def with_catalog_entry(book: Book, rows: DataFrame, few: bool = False) -> DataFrame:
    """Add the vehicle and its entry in the liquidity catalog.

    Args:
        few: Whether ``rows`` is a small, materialized subset; see :func:`with_vehicle_of_few`.
    """
    enriched = (with_vehicle_of_few if few else with_vehicle)(book, rows)
    return catalog.with_entry_for_vehicle(enriched, book.read(inputs.VEHICLE_CATALOG))


def with_valuation(book: Book, rows: DataFrame) -> DataFrame:
    """Add the valuation used as the base for sale prices."""
    return assessments.with_valuation(
        rows, book.read(inputs.ASSESSMENTS), book.today, book.policy
    )


def with_prices(book: Book, rows: DataFrame, few: bool = False) -> DataFrame:
    """Add the vehicle, catalog entry and valuation, plus today's prices if in realization."""
    enriched = with_valuation(book, with_catalog_entry(book, rows, few))
    return pricing.with_prices(enriched, book.today, book.policy)


def with_alert_facts(book: Book, alerts: DataFrame) -> DataFrame:
    """Enrich materialized alerts with message fields as of each alert's ``event_date``.

    Adds the vehicle, cycle day, prices and offers, where their source tables are available.
    """
    event_date = F.col("event_date")
    if book.has(*VEHICLE_SOURCES):
        enriched = with_valuation(book, with_catalog_entry(book, alerts, few=True))
        as_of_base_price = F.when(
            F.col("assessed_on") <= event_date, F.col("base_price")
        )
        alerts = pricing.with_prices(
            enriched.withColumn("base_price", as_of_base_price), event_date, book.policy
        )
    if book.has(inputs.OPERATIONS):
        alerts = with_renewal(book, alerts).withColumn(
            "cycle_day", cycle_day(event_date)
        )
    return with_offer_summary(alerts, book.read(inputs.OFFERS))


def get_loans_in_realization(book: Book, predicate: Column | None = None) -> DataFrame:
    """Return loans whose collateral is for sale, with today's prices and an optional filter."""
    for_sale = contracts(book).filter(pricing.in_realization(book.today, book.policy))
    filtered = for_sale if predicate is None else for_sale.filter(predicate)
    return with_prices(book, materialize(filtered.select(*_PRICED_COLUMNS)), few=True)


def get_floor_prices(book: Book, contract_subset: DataFrame | None = None) -> DataFrame:
    """Return each contract's floor price, its inputs and the loan fields used in messages.

    Args:
        contract_subset: Materialized rows with a ``contract_id``. If given, other contracts may
            be omitted from the result.
    """
    if contract_subset is None:
        enriched = with_catalog_entry(book, contracts(book))
    else:
        contract_ids = contract_subset.select("contract_id")
        rows = read_current(
            book,
            inputs.CONTRACTS,
            lambda raw: _prefilter_by_keys(raw, "contract_id", contract_ids),
        )
        enriched = with_catalog_entry(
            book, materialize(rows.select(*_PRICED_COLUMNS)), few=True
        )
    return pricing.with_floor_price(enriched, book.policy).select(
        *("contract_id", "contract_num", "vehicle_id", "vehicle_make", "vehicle_model"),
        *("deposit_sum", "liquidity_class", "floor_price"),
    )
