"""Per-document text statistics as native Spark expressions, with no shuffle or Python UDFs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 8


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def text_statistics(text: Column) -> Column:
    """Return a struct of counts as longs, all of which are 0 for a null or empty text.

    ``word_chars`` counts code points in words. ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line. ``n_repeat_words`` counts words in repeated eight-word windows.
    """
    text = F.coalesce(text, F.lit(""))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows. A hash check skips the string comparison for most texts."""
    window_hashes = _build_windows(words, F.xxhash64)
    window_strings = _build_windows(
        words, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    return (
        F.when(F.size(words) <= WINDOW_WORDS, 0)
        .when(
            F.size(F.array_distinct(window_hashes)) == F.size(words) - WINDOW_WORDS + 1,
            0,
        )
        .otherwise(
            let(_find_duplicate_window_starts(window_strings), _count_covered_words)
        )
    )


def _build_windows(
    words: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Build all sliding windows by repeatedly doubling their width: 2, 4, then 8 words."""

    def double_width(half_windows: Column, step: int) -> Column:
        count = F.size(half_windows) - step
        left = F.slice(half_windows, 1, count)
        right = F.slice(half_windows, step + 1, count)
        return F.zip_with(left, right, lambda x, y: combine(x, y))

    windows, width = words, 1
    while width < WINDOW_WORDS:
        windows = let(windows, lambda half_windows: double_width(half_windows, width))
        width *= 2
    return windows


def _find_duplicate_window_starts(windows: Column) -> Column:
    """Return duplicate windows' start positions in order, by sorting and comparing neighbours."""

    def get_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                *(F.get(sorted_windows, i + offset)["window"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    indexed_windows = F.transform(
        windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
    )
    return let(F.sort_array(indexed_windows), get_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    def count_until_next_window(start: Column, i: Column) -> Column:
        return F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS))

    return F.aggregate(
        F.transform(starts, count_until_next_window),
        F.lit(0),
        lambda total, n: total + n,
    )
