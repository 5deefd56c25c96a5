"""Tests that results are unchanged when tasks fail after partial output and are retried."""

import pytest
from pyspark import TaskContext

from pledgebook.llm import queries
from tests.support import collect_sorted_tuples


def fail_first_attempt(func):
    def wrapper(batches):
        for batch in func(batches):
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure that is made up for the test")

    return wrapper


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_groups,
        queries.packed_pieces,
        queries.substring_dedup,
        queries.warc_round_trip,
    ],
)
def test_task_retry_does_not_drop_or_duplicate_rows(
    spark, sample_books, monkeypatch, query
):
    data_dir = str(sample_books / "sf0.001")
    df_class = type(spark.range(0))
    expected = collect_sorted_tuples(query(spark, data_dir))
    map_in_arrow = df_class.mapInArrow
    wrapped_funcs = []

    def map_in_arrow_with_failure(df, func, schema):
        wrapped_funcs.append(func)
        return map_in_arrow(df, fail_first_attempt(func), schema)

    monkeypatch.setattr(df_class, "mapInArrow", map_in_arrow_with_failure)
    assert collect_sorted_tuples(query(spark, data_dir)) == expected
    assert wrapped_funcs and expected
