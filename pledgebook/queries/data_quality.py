"""Source data profiling and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pledgebook.config import Settings
from pledgebook.operators import exports, profiles, quality
from pledgebook.operators.loans import with_renewal, with_status
from pledgebook.plans import audits, landing, views
from pledgebook.queries.defaults import DRY_RUN_SETTINGS
from pledgebook.sources import inputs
from pledgebook.sources.book import Book


def _with_current_renewals(book: Book, contracts: DataFrame) -> DataFrame:
    """Add renewal columns from the current ledger, ignoring entries superseded by corrections."""
    return with_renewal(
        contracts, views.read_current(book, inputs.OPERATIONS), book.policy
    )


def status_model_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Report the distribution of open loans by offset range, and any that cannot be classified."""
    book = Book(spark, data_dir, settings)
    loans = with_status(views.open_contracts(book), book.today, book.policy)
    return profiles.validate_statuses(_with_current_renewals(book, loans), book.policy)


def contract_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Return violations of the status model's assumptions, one per contract and anomaly type."""
    return audits.audit_contracts(Book(spark, data_dir, settings))


def anomaly_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Count contracts for each of the six anomaly types, including zero counts."""
    return audits.count_anomalies(
        audits.find_anomalies(Book(spark, data_dir, settings))
    )


def state_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Return contract counts and principal per source system state, in lookup table order."""
    book = Book(spark, data_dir, settings)
    return profiles.compute_state_distribution(
        views.contracts(book), views.read_current(book, inputs.STATES)
    )


def term_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Count contracts by term length, splitting open contracts by renewal status."""
    book = Book(spark, data_dir, settings)
    return profiles.compute_term_histogram(
        _with_current_renewals(book, views.contracts(book))
    )


def operation_type_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Return deduplicated ledger entry counts, contract counts and amounts per operation code."""
    book = Book(spark, data_dir, settings)
    return profiles.count_operations(views.read_current(book, inputs.OPERATIONS))


def terms_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Return value counts for the tariff and currency settings used in accrual."""
    book = Book(spark, data_dir, settings)
    terms_counts = profiles.value_counts(
        views.read_current(book, inputs.TERMS), profiles.TERMS_PROFILES
    )
    contract_counts = profiles.value_counts(
        views.contracts(book), profiles.CONTRACT_PROFILES
    )
    return terms_counts.unionByName(contract_counts)


def storage_population(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Summarize open loans with storage or insurance fees by storage type."""
    book = Book(spark, data_dir, settings)
    return profiles.summarize_storage_types(
        views.with_terms(book, views.open_contracts(book))
    )


def custom_field_integrity(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Report completeness, duplicates and orphaned values for each custom field."""
    book = Book(spark, data_dir, settings)
    return quality.check_field_integrity(
        views.read_attribute_fill_flags(book), views.read_current(book, inputs.SUBJECTS)
    )


def field_source_verdict(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Search the field dictionary for vehicle and price fields, and reject unpopulated ones."""
    book = Book(spark, data_dir, settings)
    lookup_tables = [inputs.FIELDS, inputs.OBJECT_TABLES]
    validated_lines = landing.validate_export(
        book, book.landing.newest_export_date(), lookup_tables
    )
    fields, object_tables = (
        exports.parse_valid_lines(validated_lines, table) for table in lookup_tables
    )
    return quality.evaluate_candidate_fields(
        fields, object_tables, views.read_attribute_fill_flags(book)
    )


def canonical_fill_report(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Report completeness per derived column, separating unparseable from missing values."""
    book = Book(spark, data_dir, settings)
    contracts = views.with_state_code(book, views.contracts(book))
    return quality.build_completeness_report(views.with_vehicle(book, contracts))


def text_encoding_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Check every column for encoding errors (mojibake) and mixed-script text."""
    return audits.audit_encodings(Book(spark, data_dir, settings))


def broken_links(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Count orphaned rows for each foreign key between the raw tables."""
    return audits.audit_foreign_keys(Book(spark, data_dir, settings))
