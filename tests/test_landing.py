"""Tests for exporting source tables to files and loading them into the raw layer."""

import gzip
import json
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from pledgebook.errors import MissingInputError, SchemaMismatchError, StepFailedError
from pledgebook.operators import exports
from pledgebook.plans import extract, landing
from pledgebook.queries import ingest
from pledgebook.sources.inputs import BOOK_TABLES, CONTRACTS, EXPORTED_TABLES, STATES
from pledgebook.sources.jdbc import read_source_table
from pledgebook.sources.landing import LINES_PER_FILE
from pledgebook.sources.outputs import LOANS_STAGING, OUTBOX, QUARANTINE, RUN_REPORTS
from pledgebook.sources.table import Table
from tests.support import (
    NOW,
    TODAY,
    collect_by_key,
    make_df,
    hours_ago,
    later,
    get_physical_plan,
    make_raw_row,
    collect_dicts,
    run,
    stopped_at_commit,
    collect_sorted_tuples,
)

EDGE_CASE_VALUE_BY_TYPE = {
    "bigint": -(2**63),
    "double": 0.1 + 0.2,
    "decimal(12,5)": Decimal("-9999999.00001"),
    "date": date(2024, 2, 29),
    "timestamp": NOW.replace(microsecond=1),
    "string": ' "Закрыт"\r\n\\ 🚗\N{LINE SEPARATOR}',
}
STATES_FILE = "agent/2025-06-20/b 01+/CONTRACT_STATES.ndjson"
# The truncated line and the quoted number are synthetic test cases.
STATE_LINES = (
    '{"STATE_ID": 0, "CODE": "OPEN"}\r\n  \n{"STATE_ID": "1"}\n{"STATE_ID": 2, "CO'
)


def test_export_and_landing_round_trip_preserves_values(make_book):
    def make_source_rows(table):
        populated_row = {
            name: EDGE_CASE_VALUE_BY_TYPE[dtype]
            for name, dtype in table.source_types.items()
        }
        return [populated_row, {**dict.fromkeys(populated_row), table.id_column: 1}]

    def make_raw_rows(table):
        deleted_row = make_raw_row(**{table.id_column: 2}, loaded_at=hours_ago(30))
        return [
            deleted_row,
            *[make_raw_row(**row) for row in make_source_rows(table) * 2],
        ]

    book = make_book({table: make_raw_rows(table) for table in BOOK_TABLES}, files={})
    run(ingest.source_extract, book)
    lines = collect_dicts(run(ingest.source_extract, book))
    landing.land_snapshot(book)
    for table in BOOK_TABLES:
        landed_df = book.warehouse.read(table).orderBy(table.id_column)
        assert collect_dicts(landed_df.select(*table.source_types)) == make_source_rows(
            table
        )
        keys = [name.upper() for name in table.source_types]
        lines_by_id = {
            line["row_id"]: line
            for line in lines
            if line["source_table"] == table.source_name
        }
        assert [
            list(json.loads(line["json_line"])) for line in lines_by_id.values()
        ] == [keys] * 2
        assert (lines_by_id[1]["key_count"], lines_by_id[1]["null_count"]) == (
            len(keys),
            len(keys) - 1,
        )
    assert any('"DEPOSIT_PERC":"-9999999.00001"' in line["json_line"] for line in lines)


def test_export_writes_compressed_part_files_of_bounded_size(
    spark, make_book, monkeypatch
):
    monkeypatch.setattr(extract, "LINES_PER_PART", 1_000)
    book = make_book(files={})
    root = book.settings.landing_dir
    source_df = spark.range(0, 3_000, 1, 1).withColumn("state_name", F.lit("Закрыт"))
    returned_lines = collect_sorted_tuples(
        extract.export_sources(book, {"ONE": source_df}, root), "json_line"
    )

    parts = [
        path.read_bytes() for path in Path(root, "agent/2025-06-20/ONE").glob("part-*")
    ]
    decompressed = b"".join(map(gzip.decompress, parts))
    expected = sorted(f'{{"ID":{key},"STATE_NAME":"Закрыт"}}' for key in range(3_000))
    assert (
        sorted(decompressed.decode().splitlines())
        == sorted(line for line, in returned_lines)
        == expected
    )
    assert len(parts) == 3 and 5 * sum(map(len, parts)) < len(decompressed)


def test_source_schema_drift_aborts_export_of_all_tables(spark, make_book):
    book = make_book(files={})
    root = book.settings.landing_dir
    sources = {
        name: make_df(spark, "id bigint, code string", [(1, "a")])
        for name in ("ONE", "TWO")
    }
    extract.export_sources(book, sources, root)
    fingerprint = Path(root, "config/fingerprint.csv").read_text()

    next_day_book = later(book, days=1)
    drifted_sources = {
        **sources,
        "TWO": sources["TWO"].withColumn("id", F.col("id").cast("double")),
    }
    with pytest.raises(SchemaMismatchError, match="TWO,1,ID,16,8,0.*TWO,1,ID,27,8,0"):
        extract.export_sources(next_day_book, drifted_sources, root)
    assert book.files.children(f"{root}/agent") == ["2025-06-20"]
    assert Path(root, "config/fingerprint.csv").read_text() == fingerprint
    assert book.warehouse.read(OUTBOX).count() == 3

    extract.export_sources(next_day_book, sources, root)
    assert book.files.children(f"{root}/agent") == ["2025-06-20", "2025-06-21"]


def test_interrupted_landing_commits_nothing_and_rerun_appends_a_load(make_book):
    ignored_files = {
        STATES_FILE.replace("06-20", "06-19"): '{"STATE_ID": 9}',
        "agent/notes/x.txt": "x",
    }
    book = make_book(files={STATES_FILE: STATE_LINES, **ignored_files})
    with stopped_at_commit(book.warehouse):
        landing.land_snapshot(book)
    assert not any(map(book.warehouse.has_table, (*EXPORTED_TABLES, QUARANTINE)))

    summary_df = landing.land_snapshot(book)
    counts = collect_by_key(
        summary_df, "target_table", "blank_lines", "rejected_lines", "loaded_rows"
    )
    assert counts == {table.name: (0, 0, 0) for table in EXPORTED_TABLES} | {
        STATES.name: (1, 2, 1)
    }
    assert collect_sorted_tuples(book.read(STATES)) == [
        (0, "OPEN", None, NOW, STATES_FILE)
    ]
    assert collect_by_key(book.warehouse.read(QUARANTINE), "line_text", "reason") == {
        '{"STATE_ID": "1"}': "bad_value",
        '{"STATE_ID": 2, "CO': "not_json_object",
    }

    landing.land_snapshot(later(book, hours=1))
    assert collect_sorted_tuples(book.read(STATES), "loaded_at") == [
        (NOW,),
        (hours_ago(-1),),
    ]


def test_target_schema_mismatch_aborts_landing_before_any_write(spark, make_book):
    book = make_book(files={STATES_FILE: STATE_LINES})
    mismatched_table = Table(
        CONTRACTS.name, CONTRACTS.ddl.replace("allow_sms bigint", "allow_sms string")
    )
    book.warehouse.commit({mismatched_table: mismatched_table.empty(spark)})
    with pytest.raises(SchemaMismatchError, match="allow_sms bigint.*allow_sms string"):
        landing.land_snapshot(book)
    assert not book.warehouse.has_table(STATES)


def test_missing_export_raises_error_with_step_name(make_book):
    book = make_book(files={"agent/2025-13-01/CONTRACTS.ndjson": "{}"})
    with pytest.raises(MissingInputError):
        landing.land_snapshot(book)
    with pytest.raises(StepFailedError, match="load_contracts"):
        landing.run_status_probe(book)


def test_status_probe_selects_lowest_contract_id_with_due_date(make_book):
    rows = [
        (10, "2025-06-01"),
        (9, "2025-05-13"),
        (9, "2025-05-12"),
        (1, None),
        (None, None),
    ]
    lines = [
        json.dumps({"CONTRACT_ID": key, "PLAN_CLOSE_DATE": due_date})
        for key, due_date in rows
    ]
    book = make_book(files={"agent/2025-06-20/b01/CONTRACTS.ndjson": "\n".join(lines)})
    probe_df = landing.run_status_probe(book)
    assert collect_by_key(probe_df, "contract_id", "offset_days", "notify_roles") == {
        9: (39, "owner")
    }
    assert collect_by_key(book.warehouse.read(RUN_REPORTS), "metric", "amount") == {
        "loaded_rows": 4
    }
    assert collect_sorted_tuples(book.warehouse.read(OUTBOX), "recipient", "text") == [
        ("owner", "Daily check: contract 9 is realization, due on 2025-05-12.")
    ]


def test_status_probe_without_due_dates_fails_and_sends_nothing(make_book):
    book = make_book(
        files={"agent/2025-06-20/b01/CONTRACTS.ndjson": '{"CONTRACT_ID": 1}'}
    )
    with pytest.raises(StepFailedError, match="pick_contract"):
        landing.run_status_probe(book)
    assert book.warehouse.has_table(LOANS_STAGING) and not book.warehouse.has_table(
        OUTBOX
    )


def test_schema_guard_alerts_once_per_mismatched_probe(make_book):
    fingerprint = "T,1,ID,8,4,0\nT,2,NAME,37,20,0"
    probes = {
        "same": fingerprint,
        "wider": fingerprint.replace("20", "30"),
        "lost": "T,1,ID,8,4,0",
    }
    files = {f"probe/{name}.csv": text for name, text in probes.items()}
    book = make_book(files={"config/fingerprint.csv": fingerprint, **files})
    run(ingest.schema_guard_source, book)
    assert collect_by_key(
        run(ingest.schema_guard_source, book), "source_blob", "difference"
    ) == {
        "probe/same.csv": "none",
        "probe/wider.csv": "changed",
        "probe/lost.csv": "removed",
    }
    assert book.warehouse.read(OUTBOX).filter("recipient = 'owner'").count() == 2


def test_unknown_type_code_is_reported_not_inferred(make_book):
    columns = ["1,STATE_ID,7,2,0", "2,CODE,37,9,0", "3,SORT_ORDER,16,8,0"]
    fingerprint = "\n".join(f"CONTRACT_STATES,{column}" for column in columns)
    book = make_book(
        files={
            "config/fingerprint.csv": fingerprint,
            "probe/1.csv": fingerprint.replace("37", "14"),
        }
    )
    states_df = run(ingest.schema_guard_load, book).filter(
        F.col("target_table") == STATES.name
    )
    verdicts = collect_by_key(states_df, "fingerprint", "verdict")
    assert verdicts == {"config/fingerprint.csv": "ok", "probe/1.csv": "unknown_type"}
    alerts_df = book.warehouse.read(OUTBOX).filter(F.col("text").contains(STATES.name))
    assert [
        "code = 14" in text for [text] in collect_sorted_tuples(alerts_df, "text")
    ] == [True] * 3


def test_line_numbers_are_preserved_across_input_splits(spark, make_book):
    text = "\n".join(map(str, range(1, 5_001)))
    book = make_book(files={"probe/a.csv": text, "probe/b.csv": text})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        lines_df = book.landing.lines("probe/")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [
        (rank * LINES_PER_FILE + n, str(n)) for rank in (1, 2) for n in range(1, 5_001)
    ]
    assert collect_sorted_tuples(lines_df, "line_id", "line_text") == expected


def test_scan_prunes_files_and_valid_lines_are_not_shuffled(make_book):
    book = make_book(files={STATES_FILE: STATE_LINES})
    pruned_df = book.landing.scan("agent/", exports.build_path_pattern([CONTRACTS]))
    assert pruned_df.rdd.getNumPartitions() == 0
    parsed_df = exports.parse_valid_lines(
        landing.validate_export(book, TODAY, [STATES]), STATES
    )
    assert "Exchange" not in get_physical_plan(parsed_df.drop("line_id"))


@pytest.mark.parametrize(
    "bounds, ranges",
    [
        (
            (3, 90),
            {"partitionColumn": "STATE_ID", "lowerBound": "3", "upperBound": "91"},
        ),
        ((None, None), {}),
    ],
)
def test_jdbc_read_is_partitioned_by_id_range(bounds, ranges):
    spark = Mock()
    options = spark.read.format.return_value.options
    options.return_value.load.return_value.first.return_value = bounds
    read_source_table(spark, {"url": "jdbc:example"}, STATES, 4)
    partition_options = {**ranges, "numPartitions": "4"} if ranges else {}
    options.assert_called_with(
        url="jdbc:example", dbtable="CONTRACT_STATES", **partition_options
    )
