"""Operational jobs for a persistent warehouse. Unlike the queries, they build on earlier runs."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pledgebook.config import Settings
from pledgebook.errors import ConfigError
from pledgebook.operators.sketches import estimate_contracts_between
from pledgebook.plans import daily, extract, models, night
from pledgebook.sources import inputs, outputs
from pledgebook.sources.book import Book
from pledgebook.sources.jdbc import read_source_table
from pledgebook.sources.table import Table
from pledgebook.streaming.landing import land_exports


def export_database(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    jdbc_file: str,
    connections: int = 8,
) -> DataFrame:
    """Export the source system's nine tables over JDBC into the landing folder.

    ``jdbc_file`` contains Spark JDBC options as a JSON object, which keeps passwords off the
    command line. Returns the number of lines written per table.
    """
    if not settings.landing_dir:
        raise ConfigError("name the landing folder to export to")
    jdbc_options = json.loads(Path(jdbc_file).read_text(encoding="utf-8"))
    sources = {
        table.source_name: read_source_table(spark, jdbc_options, table, connections)
        for table in inputs.EXPORTED_TABLES
    }
    lines = extract.export_sources(
        Book(spark, data_dir, settings), sources, settings.landing_dir
    )
    return lines.groupBy("source_table", "folder").count()


def nightly(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Ingest the latest export if new or changed, refresh tables and run the daily pipeline."""
    book = Book(spark, data_dir, settings)
    return daily.build_summary_table(
        spark, [night.run_night(book, keep_up=True).summary]
    )


def follow_exports(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Ingest exports on arrival and raise each branch's alerts without waiting for the others."""
    return land_exports(Book(spark, data_dir, settings), with_alerts=True)


def score_risk(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Score the portfolio with the latest saved risk model, without retraining."""
    return models.score_with_saved_model(Book(spark, data_dir, settings))


def estimate_contracts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Estimate distinct contracts per operation code in a month range from stored sketches only."""
    sketches = Book(spark, data_dir, settings).read(outputs.CONTRACT_SKETCHES)
    return estimate_contracts_between(sketches, first_month, last_month)


def read_table(
    spark: SparkSession, data_dir: str, settings: Settings, table: str
) -> DataFrame:
    """Read the current contents of a table, such as the outbox, quarantine or run reports."""
    return Book(spark, data_dir, settings).read(_get_table_by_name(table))


def _get_table_by_name(name: str) -> Table:
    candidates = [
        *vars(inputs).values(),
        *vars(outputs).values(),
        *outputs.CURRENT_TABLES.values(),
    ]
    tables = {table.name: table for table in candidates if isinstance(table, Table)}
    if name not in tables:
        raise ConfigError(
            f"no table is called {name}; there are {', '.join(sorted(tables))}"
        )
    return tables[name]
