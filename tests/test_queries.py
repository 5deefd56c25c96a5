"""Tests comparing each query with its reference SQL on sample, dirty and empty datasets."""

import random
import threading
import tomllib
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from pledgebook.queries import get_all_queries
from pledgebook.queries.statements import has_statement, load_statement
from pledgebook.sources import inputs
from tests.support import (
    INPUT_TABLES,
    add_part,
    assert_matches_sql,
    connect_duckdb,
    get_physical_plan,
    write_table,
)

QUERIES = get_all_queries()
INTERFACES = tomllib.loads(
    Path(__file__).with_name("interfaces.toml").read_text(encoding="utf-8")
)
# Queries whose message body has no SQL equivalent, mapped to the statement for their other columns.
MESSAGE_QUERY_STATEMENTS = {
    "outbox_message_render": "message_envelopes",
    "missed_alert_messages": "missed_alert_facts",
}

# Per table: the deduplication key, the other non-nullable columns, and the column to skew
# with a hot key.
LAYOUT = {
    "raw_contracts": (
        ["contract_id", "loaded_at"],
        ["source_blob"],
        "id_prev_contract",
    ),
    "raw_contracts_terms": (["id_term", "loaded_at"], ["source_blob"], "contract_id"),
    "raw_subjects": (["id", "loaded_at"], ["source_blob"], "id_contract"),
    "raw_custom_fields_values": (["id", "loaded_at"], ["source_blob"], "id_obj"),
    "raw_operations": (["op_id", "loaded_at"], ["source_blob"], "deposit_id"),
    "raw_contract_states": (["state_id", "loaded_at"], ["source_blob"], None),
    "vehicle_catalog": (["entry_no"], ["make", "model"], None),
    "assessments": (["assessment_id"], ["contract_id", "created_at"], "contract_id"),
    "offers": (["offer_id", "decided_at"], ["contract_id"], "contract_id"),
    "loan_events": (
        ["event_id"],
        ["contract_id", "event_ts", "event_type", "idempotency_key"],
        "contract_id",
    ),
    "app_requests": (["request_id"], ["kind", "received_at"], "contract_id"),
    "loan_listings": (["link_id"], ["contract_id", "added_at"], "contract_id"),
    "landing_lines": (["line_id"], ["line_text", "source_blob"], None),
}
TABLES_WITHOUT_DUPLICATES = ("vehicle_catalog", "landing_lines")


def inject_nulls(value, rng: random.Random):
    """Randomly replace the value, or any of its nested values, with null."""
    if rng.random() < 0.06:
        return None
    if isinstance(value, dict):
        return {key: inject_nulls(item, rng) for key, item in value.items()}
    return (
        [inject_nulls(item, rng) for item in value]
        if isinstance(value, list)
        else value
    )


def make_dirty_table(name: str, table: pa.Table) -> pa.Table:
    """Return a randomly ordered copy with nulls in nullable columns, duplicates and a hot key."""
    key_columns, required_columns, hot_column = LAYOUT[name]
    rng, rows = random.Random(name), []
    distinct_rows = {
        tuple(row[key] for key in key_columns): row for row in table.to_pylist()
    }.values()
    hot_value = hot_column and min(
        row[hot_column] for row in distinct_rows if row[hot_column]
    )
    for row in distinct_rows:
        row = {
            k: v if k in key_columns + required_columns else inject_nulls(v, rng)
            for k, v in row.items()
        }
        if hot_column and rng.random() < 1 / 3:
            row[hot_column] = hot_value
        rows += [row] * (
            1 if name in TABLES_WITHOUT_DUPLICATES else rng.choice([1, 1, 1, 3])
        )
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows, table.schema)


@pytest.fixture(scope="module")
def books(spark, sample_books, tmp_path_factory):
    sample_dir = sample_books / "sf0.001"
    dirty_dir = tmp_path_factory.mktemp("rough")
    empty_dir = tmp_path_factory.mktemp("bare")
    # Jobs fail on missing input files, so the empty dataset includes each with one blank line.
    files = [
        "agent/2025-06-20/b01/SUBJECTS.ndjson",
        "inbox/catalog/1.csv",
        "probe/1.csv",
    ]
    blank_lines = [
        {"line_id": line_id, "source_blob": path, "line_text": ""}
        for line_id, path in enumerate([*files, "inbox/factor_catalog.csv"])
    ]
    for table in INPUT_TABLES:
        rows = make_dirty_table(
            table.name, pq.read_table(sample_dir / f"{table.name}.parquet")
        )
        add_part(dirty_dir, table.name, rows[: len(rows) // 2])
        add_part(dirty_dir, table.name, rows[len(rows) // 2 :])
        write_table(
            empty_dir, table, blank_lines if table is inputs.LANDING_LINES else []
        )
    return {"sample": sample_dir, "rough": dirty_dir, "bare": empty_dir}


@pytest.fixture(scope="module")
def outcomes(request, spark, books, tmp_path_factory):
    """Yield futures of the result rows and physical plans for each selected query and dataset.

    The queries are small and run concurrently. On the sample dataset, each query can read only
    its declared input tables.
    """
    subsets_dir = tmp_path_factory.mktemp("excerpts")
    selected_cases = {
        (item.callspec.params["name"], item.callspec.params.get("book", "sample")): None
        for item in request.session.items
        if item.module is request.module and "outcomes" in item.fixturenames
    }
    plans, lock = defaultdict(list), threading.Lock()
    sc = spark.sparkContext
    original_writer_init = DataFrameWriter.__init__

    def capture_plan(df):
        if query_name := sc.getLocalProperty("watched.query"):
            plan = get_physical_plan(df)
            with lock:
                plans[query_name].append(plan)

    def patched_writer_init(writer, df):
        capture_plan(df)
        original_writer_init(writer, df)

    def run_query(name, book):
        sc.setLocalProperty("watched.query", name if book == "sample" else None)
        data_dir = books[book]
        if book == "sample" and name in INTERFACES:
            data_dir = subsets_dir / name
            data_dir.mkdir()
            for table in INTERFACES[name]["reads"].replace(",", " ").split():
                (data_dir / f"{table}.parquet").symlink_to(
                    books[book] / f"{table}.parquet"
                )
        result_df = QUERIES[name](spark, str(data_dir))
        capture_plan(result_df)
        return result_df.toArrow(), plans[name]

    with patch.object(
        DataFrameWriter, "__init__", patched_writer_init
    ), ThreadPoolExecutor(5) as pool:
        yield {case: pool.submit(run_query, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("book", ["sample", "rough", "bare"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_query_matches_reference_sql(name, book, books, outcomes):
    rows, _ = outcomes[name, book].result()
    assert_matches_sql(rows, name, books[book])


@pytest.mark.parametrize("book", ["sample", "rough", "bare"])
@pytest.mark.parametrize("name", [name for name in QUERIES if not has_statement(name)])
def test_query_without_reference_sql_runs_on_every_dataset(name, book, outcomes):
    rows, _ = outcomes[name, book].result()
    assert rows.num_rows > 0 or book == "bare"


@pytest.mark.parametrize("book", ["sample", "rough", "bare"])
@pytest.mark.parametrize("name", MESSAGE_QUERY_STATEMENTS)
def test_messages_have_a_body_and_match_reference_sql(name, book, books, outcomes):
    rows, _ = outcomes[name, book].result()
    assert all(body.strip() for body in rows["body"].to_pylist())
    assert_matches_sql(
        rows.drop_columns("body"), MESSAGE_QUERY_STATEMENTS[name], books[book]
    )


@pytest.mark.parametrize(
    "name", ["offer_intake", "realization_milestones", "daily_pricing_snapshot"]
)
def test_pricing_prefilters_attribute_values_before_shuffle(name, outcomes):
    _, plans = outcomes[name, "sample"].result()
    stages = [
        stage for plan in plans for stage in plan.split("Exchange hashpartitioning")
    ]
    scans = [stage for stage in stages if "id_obj:bigint" in stage]
    assert scans and all("LeftSemi, BuildRight" in stage for stage in scans)


@pytest.mark.parametrize("name", ["snapshot_changes", "contract_version_history"])
def test_contract_history_is_shuffled_once(name, outcomes):
    _, plans = outcomes[name, "sample"].result()
    assert "".join(plans).count("Exchange hashpartitioning(contract_id") == 1


@pytest.mark.parametrize("book", ["sample", "rough", "bare"])
@pytest.mark.parametrize("name", ["daily_run"])
def test_daily_run_counts_match_reference_sql_for_each_step(
    name, book, books, outcomes
):
    def count_rows(statement_name: str, sql_suffix: str = "") -> int:
        return conn.execute(
            f"SELECT count(*) FROM ({load_statement(statement_name)}) {sql_suffix}"
        ).fetchone()[0]

    conn = connect_duckdb(books[book])
    [history_count] = conn.execute(
        "SELECT count(DISTINCT event_id) FROM loan_events"
    ).fetchone()
    alert_count = count_rows(
        "open_contracts",
        f"JOIN ({load_statement('alert_schedule')}) USING (offset_days)",
    )
    due_count = alert_count + count_rows("policy_deviations")
    new_count = count_rows("daily_alerts") + count_rows(
        "policy_deviations", "WHERE NOT already_logged"
    )
    loan_count = count_rows("canonical_loans")
    price_count = count_rows("daily_pricing_snapshot")

    rows, _ = outcomes[name, book].result()
    attempts = rows.drop_columns(["is_stale", "duration_ms"]).to_pylist()
    assert [tuple(attempt.values()) for attempt in attempts] == [
        (
            1,
            loan_count,
            new_count,
            due_count - new_count,
            history_count + new_count,
            price_count,
        ),
        (2, loan_count, 0, due_count, history_count + new_count, price_count),
    ]


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_rows_without_cross_joins_or_python_udfs(name, outcomes):
    rows, plans = outcomes[name, "sample"].result()
    assert rows.num_rows > 0
    for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas"):
        assert not any(operator in plan for plan in plans), operator


@pytest.mark.parametrize("name", QUERIES)
def test_query_applies_window_group_limit_before_shuffle(name, outcomes):
    _, plans = outcomes[name, "sample"].result()
    for plan in plans:
        assert plan.count("row_number(), 1, Final") == plan.count(" AS pick_rank")
