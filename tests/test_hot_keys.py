"""Tests that the skew-handling operators match their standard equivalents."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pledgebook.operators import groups, joins
from pledgebook.operators.journal import build_event_feed
from pledgebook.sources.inputs import LOAN_EVENTS
from pledgebook.sources.scratch import materialize
from tests.support import (
    collect_by_key,
    make_df,
    hours_ago,
    get_physical_plan,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def rows():
    """Skewed ``(id, key, value)`` rows, about half of which share one hot key."""
    rng = random.Random(1)
    keys = [*["hot"] * 12, None, *"abcdefghijk"]
    return [(n, rng.choice(keys), rng.choice([None, *range(9)])) for n in range(2_000)]


@pytest.fixture
def table(spark, rows):
    return make_df(spark, "id bigint, key string, value int", rows)


@pytest.fixture
def like_a_cluster(spark):
    """Stop Spark from coalescing small partitions or broadcasting automatically."""
    options = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in options.items():
        spark.conf.set(name, value)
    yield
    for name in options:
        spark.conf.unset(name)


def largest_task_share(df) -> float:
    partition_sizes = collect_by_key(
        df.groupBy(F.spark_partition_id()).count()
    ).values()
    return max(partition_sizes) / sum(partition_sizes)


def test_row_numbers_are_sequential_across_partitions(table, rows, like_a_cluster):
    numbered_df = groups.with_row_number(
        table, ["key"], [F.desc_nulls_last("value"), "id"], "place"
    )
    counts, expected = Counter(), {}
    for row_id, key, _ in sorted(
        rows, key=lambda row: (row[2] is None, -(row[2] or 0), row[0])
    ):
        counts[key] += 1
        expected[row_id] = counts[key]
    assert collect_by_key(numbered_df, "id", "place") == expected
    assert largest_task_share(numbered_df.filter("key = 'hot'")) < 0.75


def test_running_totals_accumulate_across_partitions(table, rows, like_a_cluster):
    totals_df = groups.with_running_totals(
        table.dropna(), "key", ["id"], {"so_far": F.col("value")}
    )
    totals, expected = Counter(), {}
    for row_id, key, value in (row for row in rows if None not in row):
        totals[key] += value
        expected[row_id] = totals[key]
    assert collect_by_key(totals_df, "id", "so_far") == expected
    assert largest_task_share(totals_df.filter("key = 'hot' AND so_far >= 0")) < 0.75


def test_selects_first_and_last_row_per_group(table, rows):
    last = {key: row_id for row_id, key, _ in rows}
    first = {key: row_id for row_id, key, _ in reversed(rows)}
    assert (
        collect_by_key(
            groups.last_per_group(table.union(table), ["key"], ["id"]), "key", "id"
        )
        == last
    )
    assert (
        collect_by_key(groups.first_per_group(table, ["key"], ["id"]), "key", "id")
        == first
    )


def test_last_per_group_applies_window_group_limit_before_shuffle(table):
    before_shuffle = get_physical_plan(
        groups.last_per_group(table, ["key"], ["id"])
    ).split("Exchange")[1]
    assert "WindowGroupLimit" in before_shuffle


def test_split_by_group_size_isolates_large_groups_without_losing_rows(table, rows):
    small_df, large_df = groups.split_by_group_size(table, ["key"], 500, "id")
    assert collect_sorted_tuples(large_df) == [row for row in rows if row[1] == "hot"]
    assert collect_sorted_tuples(small_df) == [row for row in rows if row[1] != "hot"]


@pytest.mark.parametrize(
    "limit, is_broadcast", [(joins.BROADCAST_LIMIT_BYTES, True), (0, False)]
)
def test_lookup_join_is_salted_above_broadcast_limit(
    spark, table, rows, like_a_cluster, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    names = {"hot": "Hot", "a": "A", "unused": "Unused"}
    lookup_df = make_df(spark, "key string, name string", names.items())
    joined_df = joins.lookup_join(table, lookup_df, ["key"], "id")
    assert collect_by_key(joined_df, "id", "name") == {
        row_id: names.get(key) for row_id, key, _ in rows
    }
    assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast
    assert is_broadcast or largest_task_share(joined_df.filter("key = 'hot'")) < 0.5


def test_anti_join_prefilters_large_history_with_semi_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 10_000)
    history_df = materialize(spark.range(0, 200_000, 2))
    unmatched_df = joins.anti_join(
        make_df(spark, "id bigint", [(1,), (2,), (3,), (3,)]), history_df, "id"
    )
    assert "LeftSemi, BuildRight" in get_physical_plan(unmatched_df)
    assert collect_sorted_tuples(unmatched_df) == [(1,), (3,), (3,)]


def test_event_feed_numbers_large_and_small_groups_consistently(spark):
    events = [
        (
            f"E{n:03d}",
            hours_ago(n // 3),
            min(n % 9, 3),
            None,
            "IMPORT",
            None,
            None,
            f"key {n}",
        )
        for n in range(90)
    ]
    journal_df = make_df(spark, LOAN_EVENTS.ddl, events + events[:20])
    counts, expected = Counter(), {}
    for event_id, _, contract_id, *_ in sorted(
        events, key=lambda event: (event[1], event[0])
    ):
        counts[contract_id] += 1
        expected[event_id] = counts[contract_id]
    assert (
        collect_by_key(
            build_event_feed(journal_df, longest_window=25), "event_id", "seq"
        )
        == expected
    )
