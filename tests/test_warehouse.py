from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest

from pledgebook.errors import ConcurrentWriteError, ConfigError
from pledgebook.sources import warehouse as warehouse_module
from pledgebook.sources.files import HadoopFileSystem
from pledgebook.sources.scratch import materialize, scratch_path, scratch_scope
from pledgebook.sources.table import Table, WriteMode
from pledgebook.sources.warehouse import Warehouse, run_concurrently
from tests.support import (
    TODAY,
    days_ago,
    make_df,
    stopped_at_commit,
    collect_sorted_tuples,
)

NOTES = Table("notes", "id bigint, note string")
DAY_PARTITIONED_TABLE = Table("by_day", "id bigint, day date", partition_by="day")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "a warehouse [1]"))


@pytest.mark.parametrize(
    "mode, expected",
    [
        (WriteMode.APPEND, [(1, "a"), (2, None), (2, "b")]),
        (WriteMode.REPLACE, [(2, None)]),
        (WriteMode.UPSERT, [(1, "a"), (2, None)]),
    ],
)
def test_write_modes(spark, warehouse, mode, expected):
    table = replace(NOTES, mode=mode, key=("id",))
    assert collect_sorted_tuples(warehouse.read(table)) == []
    for rows in ([(1, "a"), (2, "b")], [(2, None)]):
        warehouse.commit({table: make_df(spark, table.ddl, rows)})
    assert collect_sorted_tuples(warehouse.read(table)) == expected
    assert len(warehouse.live_folders(table)) == 1


def test_interrupted_commit_is_not_visible_in_any_table(spark, warehouse):
    tables = [NOTES, replace(NOTES, name="copies", file_format="json")]
    writes = dict.fromkeys(tables, make_df(spark, NOTES.ddl, [(1, "a")]))
    with stopped_at_commit(warehouse):
        warehouse.commit(writes, "once")
    assert not warehouse.has_label("once") and not any(map(warehouse.has_table, tables))
    warehouse.commit(writes, "once")
    assert warehouse.has_label("once")
    assert [collect_sorted_tuples(warehouse.read(table)) for table in tables] == [
        [(1, "a")]
    ] * 2


def test_next_reader_recovers_commit_interrupted_after_marker_write(spark, warehouse):
    row_by_table = {NOTES: (1, "a"), DAY_PARTITIONED_TABLE: (2, TODAY)}
    writes = {
        table: make_df(spark, table.ddl, [row]) for table, row in row_by_table.items()
    }
    with stopped_at_commit(warehouse, once_visible=True):
        warehouse.commit(writes, "once")
    reader = Warehouse(spark, warehouse.root)
    assert reader.has_label("once")
    assert [collect_sorted_tuples(reader.read(table), "id") for table in writes] == [
        [(1,)],
        [(2,)],
    ]


def test_commit_after_stale_read_raises_concurrent_write_error(spark, warehouse):
    other_writer = Warehouse(spark, warehouse.root)
    writes = {NOTES: make_df(spark, NOTES.ddl, [(1, "a")])}
    assert (
        collect_sorted_tuples(warehouse.read(NOTES))
        == collect_sorted_tuples(other_writer.read(NOTES))
        == []
    )
    other_writer.commit({DAY_PARTITIONED_TABLE: DAY_PARTITIONED_TABLE.empty(spark)})
    warehouse.commit(writes)
    with pytest.raises(ConcurrentWriteError, match="notes"):
        other_writer.commit(writes)
    assert collect_sorted_tuples(other_writer.read(NOTES)) == [(1, "a")]
    other_writer.commit(writes)


def test_commit_marker_conflict_raises_concurrent_write_error(spark, warehouse):
    def commit_from_other_writer(*_):
        Warehouse(spark, warehouse.root).commit(
            {NOTES: make_df(spark, NOTES.ddl, [(1, "first")])}
        )

    with patch.object(warehouse, "_refuse_if_overtaken", commit_from_other_writer):
        with pytest.raises(ConcurrentWriteError, match="same moment"):
            warehouse.commit({NOTES: make_df(spark, NOTES.ddl, [(1, "second")])})
    assert collect_sorted_tuples(warehouse.read(NOTES)) == [(1, "first")]


def test_upsert_lists_reads_and_writes_only_affected_partitions(spark, warehouse):
    table = Table("notes", NOTES.ddl, WriteMode.UPSERT, ("id",), "tens", "id DIV 10")
    warehouse.commit(
        {table: make_df(spark, table.ddl, [(1, "a"), (11, "b"), (12, "c")])}
    )
    updates_df = make_df(spark, table.ddl, [(12, "new")])
    with patch.object(
        HadoopFileSystem,
        "children",
        autospec=True,
        side_effect=HadoopFileSystem.children,
    ) as listing_spy:
        assert all(
            "tens=1/" in path
            for path in warehouse.read_near(table, updates_df).inputFiles()
        )
        commit_id = warehouse.commit({table: updates_df})
    assert all(
        f"_commits/{commit_id}" in call.args[1] for call in listing_spy.call_args_list
    )
    assert collect_sorted_tuples(warehouse.read_commit(table, commit_id)) == [
        (11, "b"),
        (12, "new"),
    ]
    assert collect_sorted_tuples(warehouse.read(table)) == [
        (1, "a"),
        (11, "b"),
        (12, "new"),
    ]


def test_partition_overwrite_preserves_other_partitions(spark, warehouse):
    table = replace(DAY_PARTITIONED_TABLE, mode=WriteMode.REPLACE_PARTITION)
    for day, ids in [
        (days_ago(2), [1]),
        (days_ago(1), [2]),
        (TODAY, [3]),
        (TODAY, [4]),
    ]:
        warehouse.commit(
            {table: make_df(spark, table.ddl, [(n, day) for n in ids])}, partition=day
        )
    warehouse.commit({table: table.empty(spark)}, partition=days_ago(1))
    assert collect_sorted_tuples(warehouse.read(table)) == [
        (1, days_ago(2)),
        (4, TODAY),
    ]


def test_only_large_partitions_are_split_into_multiple_files(
    spark, warehouse, monkeypatch
):
    table = replace(DAY_PARTITIONED_TABLE, cluster_by=("id",))
    df = spark.range(600_000).selectExpr("xxhash64(id) AS id", f"DATE '{TODAY}' AS day")

    def get_file_id_ranges(commit_id):
        files = Path(warehouse.root).glob(
            f"by_day/day={TODAY}/commit={commit_id}/*.parquet"
        )
        ids_per_file = [pq.read_table(path)["id"].to_pylist() for path in files]
        assert all(ids == sorted(ids) for ids in ids_per_file)
        return sorted((ids[0], ids[-1]) for ids in ids_per_file)

    ranges = get_file_id_ranges(warehouse.commit({table: df}))
    assert len(ranges) > 1 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    monkeypatch.setattr(warehouse_module, "ONE_FILE_ROWS", 600_000)
    assert len(get_file_id_ranges(warehouse.commit({table: df}))) == 1


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_scratch_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_dir = get_scratch_dir(materialize(spark.range(3)))
    assert unscoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    with scratch_scope(spark):
        scoped_dirs = list(
            map(
                get_scratch_dir,
                run_concurrently(spark, materialize, [spark.range(3)] * 2),
            )
        )
        assert all(path.exists() for path in scoped_dirs)
    assert unscoped_dir.exists() and not any(path.exists() for path in scoped_dirs)


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "rows")
