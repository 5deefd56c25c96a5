"""Operators for the append-only raw layer, where every load is a full snapshot of the source."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgebook.config import Policy
from pledgebook.functions.clock import age_minutes, is_stale, utc_date
from pledgebook.functions.expressions import first_matching_label
from pledgebook.functions.status import (
    UNKNOWN_STATUS,
    is_open,
    offset_days,
    status_for_offset,
)
from pledgebook.functions.text import is_filled
from pledgebook.operators.frames import union_all
from pledgebook.operators.groups import last_per_group
from pledgebook.operators.joins import lookup_join
from pledgebook.sources.inputs import LINEAGE_TYPES

VERSIONED_COLUMNS = ("contract_state", "plan_close_date", "deposit_sum")
LEDGER_COLUMNS = ("deposit_id", "op_vid", "op_date", "op_sum", "op_perc_sum_main")


def get_latest_rows(raw_df: DataFrame) -> DataFrame:
    """Return the latest row per id by load time, breaking ties by source file.

    The id must be the first column.
    """
    return last_per_group(
        raw_df,
        raw_df.columns[:1],
        [name for name in LINEAGE_TYPES if name in raw_df.columns],
    )


def latest_load_time(raw_df: DataFrame) -> Column:
    """Return the maximum ``loaded_at`` of a raw table as a scalar subquery."""
    return raw_df.agg(F.max("loaded_at")).scalar()


def get_latest_load(raw_df: DataFrame) -> DataFrame:
    """Return the latest snapshot. Unlike :func:`get_latest_rows`, this excludes deleted ids."""
    latest_load = raw_df.filter(F.col("loaded_at") == latest_load_time(raw_df))
    return get_latest_rows(latest_load).drop(*LINEAGE_TYPES)


def count_rows_per_load(raw_df: DataFrame) -> DataFrame:
    """Return ``row_count`` per load. Loads are append-only, so an equal count means no change."""
    return raw_df.groupBy("loaded_at").agg(F.count("*").alias("row_count"))


def get_incremental_rows(
    raw_df: DataFrame, previous_counts: DataFrame
) -> DataFrame | None:
    """Return rows from the earliest new or changed load onward, or ``None`` if there is none.

    Args:
        previous_counts: An earlier result of :func:`count_rows_per_load`.
    """
    changed_loads = count_rows_per_load(raw_df).join(
        previous_counts, ["loaded_at", "row_count"], "anti"
    )
    start_micros = changed_loads.agg(F.min(F.unix_micros("loaded_at"))).first()[0]
    if start_micros is None:
        return None
    return raw_df.filter(F.col("loaded_at") >= F.timestamp_micros(F.lit(start_micros)))


def build_id_lineage(raw_df: DataFrame) -> DataFrame:
    """Return each id's last load and file, row and load counts, and presence in the latest load."""
    per_load = raw_df.groupBy(
        F.col(raw_df.columns[0]).alias("row_id"), "loaded_at"
    ).agg(F.count("*").alias("count"), F.max("source_blob").alias("source_blob"))
    per_id = per_load.groupBy("row_id").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.max_by("source_blob", "loaded_at").alias("source_blob"),
        F.sum("count").alias("raw_rows"),
        F.count("*").alias("loads_seen"),
    )
    return per_id.withColumn(
        "in_newest_load", F.col("loaded_at") == latest_load_time(raw_df)
    )


def _build_load_sequence(raw_df: DataFrame) -> DataFrame:
    """Return one row per loader run, with the previous and next load timestamps."""
    loads = raw_df.select("loaded_at").distinct()
    sorted_loads = loads.agg(F.sort_array(F.collect_list("loaded_at")).alias("times"))
    return sorted_loads.select(
        "times", F.posexplode("times").alias("index", "loaded_at")
    ).select(
        "loaded_at",
        F.get("times", F.col("index") - 1).alias("load_before"),
        F.get("times", F.col("index") + 1).alias("load_after"),
    )


def _deduplicate_per_load(raw_df: DataFrame) -> DataFrame:
    """Keep one row per id and load, using a single shuffle by id that downstream windows reuse."""
    id_window = Window.partitionBy(raw_df.columns[0]).orderBy(*LINEAGE_TYPES)
    is_last = ~F.lead("loaded_at").over(id_window).eqNullSafe(F.col("loaded_at"))
    return raw_df.withColumn("is_last", is_last).filter("is_last").drop("is_last")


def build_change_feed(raw_df: DataFrame) -> DataFrame:
    """Return the ids inserted, updated or deleted in each load relative to the previous load."""
    id_column, *value_columns = [
        name for name in raw_df.columns if name not in LINEAGE_TYPES
    ]
    # After deduplication an id has at most one row per load, so window partitions stay small.
    id_window = Window.partitionBy(id_column).orderBy("loaded_at")
    history = (
        _deduplicate_per_load(raw_df)
        .select(id_column, "loaded_at", F.struct(*value_columns).alias("now"))
        .withColumns(
            {
                "was": F.lag("now").over(id_window),
                "seen_before": F.lag("loaded_at").over(id_window),
                "seen_after": F.lead("loaded_at").over(id_window),
            }
        )
    )
    history = lookup_join(
        history, _build_load_sequence(raw_df), ["loaded_at"], id_column
    )
    diff_sql = ", ".join(
        f"IF(now.`{name}` <=> was.`{name}`, NULL, '{name}')" for name in value_columns
    )
    history = history.withColumn("differing", F.expr(f"concat_ws(',', {diff_sql})"))

    def build_change(
        kind: str,
        load_col: str,
        previous_load_col: str,
        changed_columns: Column | None = None,
    ) -> Column:
        return F.struct(
            F.col(load_col).alias("loaded_at"),
            F.col(previous_load_col).alias("previous_loaded_at"),
            F.lit(kind).alias("change_kind"),
            F.lit(changed_columns).cast("string").alias("changed_columns"),
        )

    absent_in_previous = ~F.col("seen_before").eqNullSafe(F.col("load_before"))
    absent_in_next = ~F.col("seen_after").eqNullSafe(F.col("load_after"))
    upsert_change = F.when(
        absent_in_previous, build_change("inserted", "loaded_at", "load_before")
    ).when(
        F.col("differing") != "",
        build_change("updated", "loaded_at", "load_before", F.col("differing")),
    )
    delete_change = F.when(
        absent_in_next, build_change("deleted", "load_after", "loaded_at")
    )
    changes = history.select(id_column, F.inline(F.array(upsert_change, delete_change)))
    return changes.dropna(subset="previous_loaded_at")


def build_version_history(raw_contracts: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each contract's state, due date and principal."""
    load_window = Window.partitionBy("contract_id").orderBy("loaded_at")
    tracked_values = F.struct(*VERSIONED_COLUMNS)
    versioned_rows = (
        _deduplicate_per_load(raw_contracts)
        .withColumn(
            "is_new",
            ~tracked_values.eqNullSafe(F.lag(tracked_values).over(load_window)),
        )
        .withColumn("version_no", F.count_if("is_new").over(load_window).cast("int"))
    )
    versions = versioned_rows.groupBy(
        "contract_id", "version_no", *VERSIONED_COLUMNS
    ).agg(
        F.min("loaded_at").alias("valid_from"),
        F.max("loaded_at").alias("last_seen_at"),
        F.count("*").alias("loads"),
    )
    version_window = Window.partitionBy("contract_id").orderBy("version_no")
    return versions.withColumn("valid_to", F.lead("valid_from").over(version_window))


def find_status_transitions(raw_contracts: DataFrame, policy: Policy) -> DataFrame:
    """Return each contract's status changes between its consecutive snapshot dates."""
    dated_contracts = raw_contracts.select(
        "contract_id",
        utc_date("loaded_at").alias("snapshot_date"),
        *LINEAGE_TYPES,
        "contract_state",
        "plan_close_date",
    )
    status = status_for_offset(
        offset_days(F.col("snapshot_date")), policy, UNKNOWN_STATUS
    )
    daily_statuses = last_per_group(
        dated_contracts, ["contract_id", "snapshot_date"], list(LINEAGE_TYPES)
    ).withColumn("to_status", F.when(is_open(), status).otherwise("not_open"))
    date_window = Window.partitionBy("contract_id").orderBy("snapshot_date")
    due_date_unchanged = F.col("plan_close_date").eqNullSafe(
        F.lag("plan_close_date").over(date_window)
    )
    return daily_statuses.select(
        "contract_id",
        "snapshot_date",
        F.lag("snapshot_date").over(date_window).alias("previous_date"),
        F.lag("to_status").over(date_window).alias("from_status"),
        "to_status",
        (~due_date_unchanged).alias("due_moved"),
    ).filter(F.col("from_status") != F.col("to_status"))


def merge_load(ledger: DataFrame, load: DataFrame, max_loaded_at: Column) -> DataFrame:
    """Upsert a full load of operations, either new or since appended to, into the ledger.

    Args:
        max_loaded_at: Timestamp of the latest applied load, including this one. Operations missing
            from that load are soft-deleted, so late-arriving loads also merge correctly.
    """
    values = F.struct(*LEDGER_COLUMNS)
    stored = ledger.withColumn("stored", values).drop(*LEDGER_COLUMNS)
    incoming = load.groupBy("op_id").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.max_by(values, F.struct("source_blob", values)).alias("incoming"),
        (F.min(values) != F.max(values)).alias("files_disagree"),
    )
    last_loaded_at = F.greatest("last_loaded_at", "loaded_at")
    incoming_if_latest = F.when(F.col("loaded_at") == last_loaded_at, F.col("incoming"))
    values_differ = (F.col("stored") != F.col("incoming")) | F.col("files_disagree")
    return stored.join(incoming, "op_id", "full").select(
        "op_id",
        *[
            F.coalesce(incoming_if_latest, "stored")[name].alias(name)
            for name in LEDGER_COLUMNS
        ],
        F.least("first_loaded_at", "loaded_at").alias("first_loaded_at"),
        last_loaded_at.alias("last_loaded_at"),
        (last_loaded_at < max_loaded_at).alias("is_deleted"),
        (F.col("was_corrected") | values_differ)
        .eqNullSafe(True)
        .alias("was_corrected"),
    )


def count_rows_per_file(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per table, load and source file."""
    lineage = union_all(
        raw_df.select(F.lit(name).alias("table_name"), *LINEAGE_TYPES)
        for name, raw_df in raw_tables.items()
    )
    return lineage.groupBy(*lineage.columns).agg(F.count("*").alias("row_count"))


def check_load_freshness(
    file_counts: DataFrame, now: datetime, policy: Policy
) -> DataFrame:
    """Report each load's size, table coverage, and age at the next load (or ``now`` if latest).

    Args:
        file_counts: The result of :func:`count_rows_per_file`.
    """
    loads = file_counts.groupBy("table_name", "loaded_at").agg(
        F.sum("row_count").alias("row_count"), F.count("*").alias("file_count")
    )
    next_load = F.lead("loaded_at").over(
        Window.partitionBy("table_name").orderBy("loaded_at")
    )
    loads = loads.withColumn("next_load", next_load)
    start_time = F.col("loaded_at")
    end_time = F.coalesce("next_load", F.lit(now))
    return loads.withColumns(
        {
            "is_latest": F.col("next_load").isNull(),
            "age_minutes": age_minutes(start_time, end_time),
            "is_stale": is_stale(start_time, end_time, policy),
            "tables_reached": F.count("*").over(Window.partitionBy("loaded_at")),
        }
    ).drop("next_load")


def reconcile_row_counts(file_counts: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Compare each file's non-blank line count with the rows ingested from it in each load."""
    loaded_counts = file_counts.groupBy("source_blob", "loaded_at").agg(
        F.sum("row_count").alias("table_rows")
    )
    line_counts = export_lines.groupBy("source_blob").agg(
        F.count_if(is_filled("line_text")).alias("file_lines")
    )
    difference = F.col("table_rows") - F.col("file_lines")
    verdict_conditions = {
        "not_loaded": F.col("table_rows").isNull(),
        "no_file": F.col("file_lines").isNull(),
        "match": difference == 0,
    }
    return loaded_counts.join(line_counts, "source_blob", "full").select(
        "source_blob",
        "loaded_at",
        "file_lines",
        "table_rows",
        difference.alias("difference"),
        first_matching_label(verdict_conditions, "mismatch").alias("verdict"),
    )
