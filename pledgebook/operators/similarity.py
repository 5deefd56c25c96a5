"""An exact edit-distance join that avoids a cross join of texts and names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.functions.expressions import typed_literal
from pledgebook.operators.groups import first_per_group
from pledgebook.operators.joins import lookup_join
from pledgebook.sources.scratch import materialize


def find_nearest_names(
    texts_df: DataFrame, names_df: DataFrame, max_edits: int
) -> DataFrame:
    """Add the nearest ``name`` and its ``distance`` to each distinct ``text``, within ``max_edits``.

    Ties go to the name that sorts first. ``texts_df`` can be any size; ``names_df`` is a lookup table.

    Each name is split into ``max_edits + 1`` segments, so any matching text contains at least one
    segment unchanged, at a bounded offset. An equi-join on segments produces candidate pairs, and
    edit distance is computed only for those (Li et al., "Pass-Join", VLDB 2011).
    """
    num_segments = max_edits + 1
    join_keys = ["size", "part", "piece"]

    def extract_segment(column: str, shift: Column | int) -> Column:
        start = F.floor(F.col("size") * F.col("part") / num_segments)
        end = F.floor(F.col("size") * (F.col("part") + 1) / num_segments)
        return F.when(
            start + shift >= 0, F.substr(column, start + shift + 1, end - start)
        )

    segment_index_df = (
        names_df.withColumn("size", F.length("name"))
        .withColumn("part", F.explode(F.lit(list(range(num_segments)))))
        .withColumn("piece", extract_segment("name", 0))
        .groupBy(*join_keys)
        .agg(F.collect_set("name").alias("names"))
    )
    # Edits before a segment shift it; edits after it account for the remaining length difference.
    offsets = range(-max_edits, max_edits + 1)
    alignments = [
        {"part": segment_idx, "shift": shift, "growth": length_diff}
        for segment_idx in range(num_segments)
        for shift in offsets
        for length_diff in offsets
        if abs(shift) <= segment_idx
        and abs(length_diff - shift) <= max_edits - segment_idx
    ]
    texts_df = materialize(texts_df)
    probes_df = (
        texts_df.select(
            "text",
            F.inline(
                typed_literal(
                    alignments, "array<struct<part int, shift int, growth int>>"
                )
            ),
        )
        .withColumn("size", F.length("text") - F.col("growth"))
        .withColumn("piece", extract_segment("text", F.col("shift")))
    )
    matches_df = (
        lookup_join(probes_df, segment_index_df, join_keys, "text")
        .select("text", F.explode("names").alias("name"))
        .withColumn("distance", F.levenshtein("text", "name"))
        .filter(F.col("distance") <= max_edits)
    )
    return texts_df.join(
        first_per_group(matches_df, ["text"], ["distance", "name"]), "text", "left"
    )
