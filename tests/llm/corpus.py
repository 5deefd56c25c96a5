"""Helpers for building small test corpora. All generated words and texts are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = "ba ke lo mi nu ra se ti vo zu an er in ét ös".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row rest salt score fingerprint component chains counts length start offset kept size
    rank cell shard digest site layout grams passages token_ids verdict listed label""".split()


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_prose(word_count: int, seed: object) -> str:
    return " ".join(words(word_count, seed))


def corrupt_passage(passage: list[str], key: int, burst_length: int) -> list[str]:
    """Replace ``burst_length`` consecutive words after the first 100, then every eighth word."""
    edit_positions = {
        *range(100, 100 + burst_length),
        *range(99 + burst_length, len(passage), 8),
    }
    return [
        f"edit{key}.{i}" if i in edit_positions else word
        for i, word in enumerate(passage)
    ]


def make_low_quality_text(word_count: int, seed: int) -> str:
    """Generate menu-like, all-caps or symbol-heavy text, depending on the seed."""
    base_words = words(word_count, seed)
    return [
        " | ".join(base_words),
        "!! ".join(base_words).upper(),
        "### ".join(base_words),
    ][seed % 3]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def documents(spark, rows) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text) rows plus ``CONFLICTING_COLUMNS``."""
    return add_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def labels(spark, rows) -> DataFrame:
    return make_df(spark, "doc_id long, quality int", rows)


def table_rows(data_dir: Path, table_name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()
