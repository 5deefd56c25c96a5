"""Chains of reopened contracts. Links may branch, reference a missing contract or form cycles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.errors import ConfigError
from pledgebook.functions.expressions import first_matching_label
from pledgebook.functions.money import principal, to_money
from pledgebook.functions.status import is_open
from pledgebook.operators.graph import connected_components, extend_paths, walk_to_roots
from pledgebook.operators.joins import salted_lookup_join
from pledgebook.operators.loans import is_reopened
from pledgebook.sources.scratch import materialize

# Shorter VINs and plates are placeholders, shared by many vehicles.
VIN_LENGTH = 17
MIN_PLATE_LENGTH = 6


def _as_nodes(contracts: DataFrame) -> DataFrame:
    return contracts.withColumnsRenamed(
        {"contract_id": "node", "id_prev_contract": "parent"}
    )


def _traverse_chains(
    contracts: DataFrame, keep_cols: list[str], **inherited: Column
) -> DataFrame:
    """Return each contract with ``keep_cols``, its path ``length`` and its inherited values.

    Each ``inherited`` column takes the non-null value closest to the root of the chain.
    """
    inherited_exprs = [expr.alias(name) for name, expr in inherited.items()]
    nodes = _as_nodes(
        contracts.select(
            "contract_id", "id_prev_contract", *keep_cols, *inherited_exprs
        )
    )
    return walk_to_roots(nodes, list(inherited)).withColumnRenamed(
        "node", "contract_id"
    )


def with_predecessor(contracts: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return reopened contracts with their predecessor's attributes, or nulls if it is missing.

    Args:
        attributes: One row per ``contract_id``, which is renamed to ``prev_contract_id``.
    """
    renamed = attributes.withColumnRenamed("contract_id", "prev_contract_id")
    predecessors = renamed.withColumn("id_prev_contract", F.col("prev_contract_id"))
    reopened = contracts.filter(is_reopened())
    return salted_lookup_join(
        reopened, predecessors, ["id_prev_contract"], "contract_id"
    )


def build_chain_edges(contracts: DataFrame) -> DataFrame:
    """Return an edge from each reopened contract to its predecessor, if the predecessor exists."""
    base_df = materialize(
        contracts.select(
            "contract_id", "id_prev_contract", "contract_date", "deposit_sum"
        )
    )
    successor_counts = base_df.groupBy(
        F.col("id_prev_contract").alias("contract_id")
    ).agg(F.count("*").alias("successors"))
    prev_attributes = base_df.select(
        "contract_id",
        F.col("contract_date").alias("prev_date"),
        principal().alias("prev_amount"),
    ).join(successor_counts, "contract_id")
    return (
        with_predecessor(base_df, prev_attributes)
        .dropna(subset="prev_contract_id")
        .select(
            "contract_id",
            "prev_contract_id",
            F.col("contract_date").alias("new_date"),
            "prev_date",
            F.datediff("contract_date", "prev_date").alias("gap_days"),
            to_money(principal() - F.col("prev_amount")).alias("principal_change"),
            "successors",
        )
    )


def count_by_chain_length(contracts: DataFrame, max_length: int) -> DataFrame:
    """Count contracts by chain length, capped at ``max_length``, and how many exceed the cap.

    Paths are built by doubling, so the work is logarithmic in ``max_length``.
    """
    if max_length < 1:
        raise ConfigError(
            f"a chain has at least one contract, so the cap cannot be {max_length}"
        )
    nodes = _as_nodes(
        contracts.select("contract_id", "id_prev_contract", "contract_state")
    )
    paths = unit_paths = materialize(nodes.withColumn("length", F.lit(1)))
    for bit in f"{max_length:b}"[1:]:
        paths = extend_paths(paths, paths)
        paths = materialize(extend_paths(paths, unit_paths) if bit == "1" else paths)
    return paths.groupBy(F.col("length").alias("chain_length")).agg(
        F.count("*").alias("contracts"),
        F.count_if(is_open()).alias("open_contracts"),
        F.count("parent").alias("saturated"),
    )


def compute_chain_positions(contracts: DataFrame) -> DataFrame:
    """Return each contract's chain position, its root contract and how the traversal ended."""
    root_info = F.struct(
        "contract_id", "contract_date", is_reopened().alias("is_broken")
    )
    end_conditions = {
        "cycle": F.col("root").isNull(),
        "broken": F.col("root.is_broken"),
    }
    return _traverse_chains(contracts, [], root=root_info).select(
        "contract_id",
        first_matching_label(end_conditions, "root").alias("chain_end"),
        F.col("root.contract_id").alias("root_id"),
        F.col("root.contract_date").alias("root_date"),
        F.col("length").alias("chain_position"),
    )


def summarize_chains(contracts: DataFrame) -> DataFrame:
    """Aggregate each chain of two or more contracts into one loan, from root to deepest member."""
    keep_cols = ["contract_state", "contract_date", "plan_close_date", "deposit_sum"]
    members = _traverse_chains(contracts, keep_cols, root_id=F.col("contract_id"))
    chains = (
        members.dropna(subset="root_id")
        .groupBy("root_id")
        .agg(
            F.count("*").alias("members"),
            F.count_if(is_open()).alias("open_members"),
            F.max(F.struct("length", "contract_id", principal().alias("amount"))).alias(
                "tip"
            ),
            F.min("contract_date").alias("first_issue"),
            F.max("plan_close_date").alias("last_due"),
            F.min_by(principal(), "length").alias("root_amount"),
        )
    )
    return chains.filter(F.col("members") > 1).select(
        "root_id",
        "members",
        "open_members",
        F.col("tip.contract_id").alias("tip_id"),
        F.col("tip.length").alias("depth"),
        "first_issue",
        "last_due",
        to_money(F.col("tip.amount") - F.col("root_amount")).alias("principal_change"),
    )


def propagate_vehicle_ids(vehicles: DataFrame) -> DataFrame:
    """Assign each contract the earliest non-null vehicle id among itself and its ancestors.

    A VIN anywhere on that path takes precedence over a surrogate id. A contract that is in a cycle
    or descends from one keeps its own id.
    """
    id_struct = F.struct("contract_id", "vehicle_id")
    vin_candidate, id_candidate = (
        F.when(F.col(name).isNotNull(), id_struct) for name in ("vin", "vehicle_id")
    )
    id_source = F.coalesce("by_vin", "by_any", id_candidate)
    return _traverse_chains(
        vehicles, ["vin", "vehicle_id"], by_vin=vin_candidate, by_any=id_candidate
    ).select(
        "contract_id",
        F.col("vehicle_id").alias("own_vehicle_id"),
        id_source["contract_id"].alias("donor_id"),
        id_source["vehicle_id"].alias("vehicle_id"),
        (F.col("vin") != id_source["vehicle_id"])
        .eqNullSafe(True)
        .alias("vin_conflict"),
    )


def find_pledge_groups(vehicles: DataFrame) -> DataFrame:
    """Group contracts that are transitively linked by reopening, VIN or plate.

    Contracts that share a VIN or plate are linked to the one with the lowest id instead of
    pairwise, so the number of edges is linear in the number of contracts.
    """
    base_df = materialize(
        vehicles.select(
            "contract_id", "id_prev_contract", "contract_state", "vin", "plate"
        )
    )
    match_keys = F.array(
        F.when(F.length("vin") == VIN_LENGTH, F.concat(F.lit("vin "), "vin")),
        F.when(
            F.length("plate") >= MIN_PLATE_LENGTH, F.concat(F.lit("plate "), "plate")
        ),
    )
    contract_keys = base_df.select(
        "contract_id", F.explode(match_keys).alias("mark")
    ).dropna(subset="mark")
    min_id_per_key = contract_keys.groupBy("mark").agg(F.min("contract_id").alias("b"))
    key_edges = salted_lookup_join(
        contract_keys, min_id_per_key, ["mark"], "contract_id"
    )
    reopening_edges = with_predecessor(base_df, base_df.select("contract_id"))
    edges = key_edges.selectExpr("contract_id AS a", "b").unionByName(
        reopening_edges.selectExpr("contract_id AS a", "prev_contract_id AS b")
    )

    components = connected_components(edges).withColumnRenamed("node", "contract_id")
    members = materialize(
        base_df.join(components, "contract_id", "left").select(
            "contract_id",
            F.coalesce("component", "contract_id").alias("group_id"),
            is_reopened().alias("is_reopened"),
            is_open().alias("is_open"),
        )
    )
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.count_if(~F.col("is_reopened")).alias("fresh_pledges"),
        F.count_if("is_open").alias("open_contracts"),
    )
    return salted_lookup_join(members, group_stats, ["group_id"], "contract_id").select(
        "contract_id", *group_stats.columns
    )
