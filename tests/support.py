"""Helpers for building small test loan books and inspecting results."""

from __future__ import annotations

import json
import os
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pledgebook import Book
from pledgebook.queries.defaults import DRY_RUN_SETTINGS
from pledgebook.queries.statements import load_statement
from pledgebook.sources import inputs
from pledgebook.sources.warehouse import Warehouse

NOW = DRY_RUN_SETTINGS.run_time
TODAY = DRY_RUN_SETTINGS.business_date
INPUT_TABLES = (
    *inputs.BOOK_TABLES,
    *inputs.OPTIONAL_TABLES,
    inputs.VEHICLE_CATALOG,
    inputs.APP_REQUESTS,
    inputs.LANDING_LINES,
)
CATALOG = [
    {
        "entry_no": 1,
        "make": "Avrelo",
        "model": "One",
        "liquidity_class": "green",
        "ltv_max": Decimal("0.75"),
        "buyout_price": Decimal(2_000),
        "price_source": "synthetic",
    },
    {"entry_no": 2, "make": "Brontek", "model": "Mule", "liquidity_class": "red"},
]

_INJECTED_FAILURES = {}


def days_ago(days: int) -> date:
    return TODAY - timedelta(days=days)


def hours_ago(hours: float) -> datetime:
    return NOW - timedelta(hours=hours)


def make_raw_row(**values) -> dict:
    """Build a raw-layer row, with ``loaded_at`` defaulting to one hour ago."""
    return {"loaded_at": hours_ago(1), "source_blob": "agent/file", **values}


def loan(contract_id: int, offset: int | None = -20, **values) -> dict:
    """Build an open 29-day contract for 1,000.00 that is ``offset`` days past due."""
    defaults = {"contract_id": contract_id, "contract_state": 0, "deposit_sum": 100_000}
    if offset is not None:
        defaults.update(
            plan_close_date=days_ago(offset), contract_date=days_ago(offset + 29)
        )
    return make_raw_row(**{**defaults, **values})


def make_pledges(model_by_contract: dict[int, str]) -> dict:
    """Build the subject and field value rows that link each contract to its vehicle model text."""
    return {
        inputs.SUBJECTS: [
            make_raw_row(id=contract_id, id_contract=contract_id)
            for contract_id in model_by_contract
        ],
        inputs.FIELD_VALUES: [
            make_raw_row(
                id=contract_id, id_obj=contract_id, id_field=10, field_value=model_text
            )
            for contract_id, model_text in model_by_contract.items()
        ],
    }


def inspection(assessment_id: str, contract_id: int, age_days: int, **values) -> dict:
    """Build an inspection row for the catalog model in the green liquidity class."""
    return {
        "assessment_id": assessment_id,
        "contract_id": contract_id,
        "created_at": hours_ago(24 * age_days),
        "make": "Avrelo",
        "model": "One",
        "base_price": Decimal(2_000),
        "max_loan": Decimal(1_500),
        **values,
    }


def event(
    event_id: str,
    contract_id: int,
    age_hours: float,
    idempotency_key: str | None = None,
) -> dict:
    """Build an ``ALERT_SENT`` journal event."""
    return {
        "event_id": event_id,
        "contract_id": contract_id,
        "event_type": "ALERT_SENT",
        "event_ts": hours_ago(age_hours),
        "idempotency_key": idempotency_key or event_id,
    }


def make_app_request(request_id: int, kind: str, **values) -> dict:
    """Build an app request from an authorized role. ``received_at`` increases with the ID."""
    role = {"press": "owner", "edit": "bot"}.get(kind, "assessor")
    defaults = {
        "received_at": hours_ago(1 - request_id / 1_000),
        "actor": role,
        "actor_role": role,
    }
    return {"request_id": request_id, "kind": kind, **defaults, **values}


def form(request_id: int, factors=(), **overrides) -> dict:
    """Build a request with a complete inspection form for the green-class model on contract 1."""
    defaults = {
        "make": " AVRELO",
        "model": "one",
        "vin": "qq-1",
        "photo_types": ["inspection"] * 4,
        "factors": [
            {"factor_id": factor_id, "entered": entered}
            for factor_id, entered in factors
        ],
    }
    return make_app_request(
        request_id, "assess", contract_id=1, form=defaults | overrides
    )


def make_export_file(branch: int, table: str, *rows: dict) -> dict[str, str]:
    """Return ``{path: content}`` for today's NDJSON export of one table from one branch."""
    lines = (
        json.dumps({key.upper(): v for key, v in row.items()}, default=str)
        for row in rows
    )
    return {f"agent/{TODAY}/b{branch:02d}/{table}.ndjson": "\n".join(lines)}


def add_part(data_dir: Path | str, table_name: str, arrow_table: pa.Table) -> None:
    """Append a Parquet part file. Modification times increase so streams read files in order."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{part_number}.parquet"
    pq.write_table(arrow_table, path)
    os.utime(path, (NOW.timestamp() + part_number,) * 2)


def write_table(data_dir: Path | str, table, rows: list[dict]) -> None:
    add_part(
        data_dir, table.name, pa.Table.from_pylist(rows, to_arrow_schema(table.schema))
    )


def write_files(root: Path | str, files: dict[str, str]) -> str:
    Path(root).mkdir(exist_ok=True)
    for name, text in files.items():
        path = Path(root) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode("utf-8"))
    return str(root)


def make_df(spark, ddl: str, rows) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def evaluate(spark, column_fn, values, kind: str = "string") -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(spark, f"place int, value {kind}", enumerate(values))
    results = collect_by_key(
        df.select("place", column_fn(F.col("value")).alias("result"))
    )
    return [results[index] for index in range(len(results))]


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = [tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_by_key(df: DataFrame, *columns: str) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique.

    Values are scalars if there is exactly one other column, and tuples otherwise.
    """
    rows = [tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))]
    values_by_key = {
        key: rest[0] if len(rest) == 1 else tuple(rest) for key, *rest in rows
    }
    assert len(values_by_key) == len(rows), "a key occurs twice"
    return values_by_key


def run(query, book: Book, **parameters) -> DataFrame:
    return query(book.spark, book.data_dir, book.settings, **parameters)


def later(book: Book, **interval) -> Book:
    """Return a book with the same data and warehouse and its run time advanced by ``interval``."""
    settings = replace(book.settings, run_time=book.now + timedelta(**interval))
    return Book(book.spark, book.data_dir, settings)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stopped_at_commit(
    warehouse: Warehouse, number: int = 1, once_visible: bool = False
):
    """Inject a failure at commit ``number`` (1-based) and assert that the job raises it.

    The failure occurs after the data files are written but before the commit is published,
    or immediately after it is published if ``once_visible`` is set.
    """
    commits_dir = f"{warehouse.root}/_commits"
    commit_counter = count(1)

    def publish_or_fail(publish):
        should_fail = next(commit_counter) == number
        if once_visible or not should_fail:
            publish()
        if should_fail:
            raise OSError("stopped by the test")

    _INJECTED_FAILURES[commits_dir] = publish_or_fail
    try:
        with pytest.raises(Exception, match="stopped by the test") as exc_info:
            yield exc_info
    finally:
        del _INJECTED_FAILURES[commits_dir]


def with_failure_injection(rename):
    """Wrap ``Files.rename``, which publishes commit markers, to raise any injected failures."""

    def rename_or_fail(files, source, target):
        hook = _INJECTED_FAILURES.get(
            target.rpartition("/")[0], lambda publish: publish()
        )
        hook(lambda: rename(files, source, target))

    return rename_or_fail


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in INPUT_TABLES:
        path = Path(data_dir) / f"{table.name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(
    actual: pa.Table, query_name: str, data_dir: Path | str, ignored_columns=()
) -> None:
    """Assert that a query's result matches its reference SQL, ignoring row order."""
    expected = connect_duckdb(data_dir).sql(load_statement(query_name)).to_arrow_table()
    assert sorted(actual.column_names) == sorted(expected.column_names)
    columns = [
        column for column in actual.column_names if column not in ignored_columns
    ]
    float_columns = {
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    }

    def sort_rows(table: pa.Table) -> list[dict]:
        sort_columns = [column for column in columns if column not in float_columns]
        rows = table.select(columns).to_pylist()
        return sorted(
            rows, key=lambda row: [(row[key] is None, row[key]) for key in sort_columns]
        )

    def with_float_tolerance(row: dict) -> dict:
        return {
            k: pytest.approx(v, rel=1e-9) if k in float_columns and v else v
            for k, v in row.items()
        }

    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert actual_row == with_float_tolerance(expected_row)
