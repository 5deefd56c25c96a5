"""Process buyers' offers for pledged vehicles and the owner's decisions on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.config import Policy
from pledgebook.functions.clock import utc_date
from pledgebook.functions.expressions import first_matching_label
from pledgebook.functions.money import principal, safe_divide, to_money, total
from pledgebook.functions.prices import gap_to_floor, offer_route
from pledgebook.operators.groups import first_per_group, last_per_group
from pledgebook.operators.joins import lookup_join, anti_join
from pledgebook.sources.scratch import materialize

# Sort key for requests, independent of delivery order.
ARRIVAL_ORDER = ["received_at", "request_id"]
DECISIONS = ("accepted", "rejected")


def get_current_offers(offers: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row per offer with the given columns. Decisions are stored as new rows."""
    offer_versions = offers.select("offer_id", "contract_id", "decided_at", *columns)
    return last_per_group(offer_versions, ["offer_id"], ["decided_at"])


def _sale_price() -> Column:
    return to_money(
        F.max(F.when(F.col("decision") == "accepted", F.col("offer_amount")))
    )


def get_sale_prices(offers: DataFrame) -> DataFrame:
    """Return the highest accepted offer per contract, the only record of a vehicle's sale price."""
    accepted_offers = offers.filter(F.col("decision") == "accepted").dropna(
        subset="offer_amount"
    )
    return accepted_offers.groupBy("contract_id").agg(_sale_price().alias("sale_price"))


def with_offer_summary(loans: DataFrame, offers: DataFrame) -> DataFrame:
    """Add each loan's total and pending offer counts, highest offer and latest offer date."""
    summary = (
        get_current_offers(offers, "decision", "offer_amount", "offer_date")
        .groupBy("contract_id")
        .agg(
            F.count("*").alias("offer_count"),
            F.count_if(F.col("decision").isNull()).alias("waiting_offers"),
            to_money(F.max("offer_amount")).alias("best_offer"),
            F.max("offer_date").alias("last_offer_date"),
        )
    )
    return loans.join(summary, "contract_id", "left").fillna(
        0, ["offer_count", "waiting_offers"]
    )


def build_offer_funnel(
    contracts: DataFrame, offers: DataFrame, policy: Policy
) -> DataFrame:
    """Compute days to first offer and its ratio to the sale price for contracts with offers."""
    offer_struct = F.struct("offer_date", "offer_id", "offer_amount")
    offer_stats = (
        get_current_offers(offers, "decision", "offer_amount", "offer_date")
        .dropna(subset=["offer_date", "offer_amount"])
        .groupBy("contract_id")
        .agg(
            F.count("*").alias("offer_count"),
            F.min(offer_struct).alias("first"),
            _sale_price().alias("sale_price"),
        )
    )
    listing_date = F.date_add("plan_close_date", policy.premarketing_from)
    first_amount = F.col("first.offer_amount")
    sale_price = F.col("sale_price")
    return contracts.join(offer_stats, "contract_id").withColumns(
        {
            "first_offer_id": F.col("first.offer_id"),
            "first_offer_amount": to_money(first_amount),
            "days_to_first_offer": F.datediff("first.offer_date", listing_date),
            "first_to_final": F.when(
                sale_price > 0, safe_divide(first_amount, sale_price)
            ),
        }
    )


def compute_stop_loss(floor_prices: DataFrame, offers: DataFrame) -> DataFrame:
    """Aggregate below-floor offers, losses and opportunity cost by offer month and liquidity class.

    A contract's sale is its highest accepted offer. ``forgone`` is the amount by which the best
    earlier offer exceeded the sale price.

    Args:
        floor_prices: One row per contract, with its principal, liquidity class and floor price.
    """
    amount = F.col("offer_amount")
    key_cols = ["contract_id"]
    loan_terms = floor_prices.select(
        *key_cols,
        "liquidity_class",
        "floor_price",
        "deposit_sum",
        F.lit(True).alias("is_known"),
    )
    valid_offers = get_current_offers(
        offers, "offer_date", "offer_amount", "decision"
    ).dropna(subset=["offer_date", "offer_amount"])
    enriched_offers = materialize(
        lookup_join(valid_offers, materialize(loan_terms), key_cols, "offer_id").filter(
            "is_known"
        )
    )
    accepted_offers = enriched_offers.filter("decision = 'accepted'").withColumn(
        "shortfall", -amount
    )
    # Pre-aggregate by day to bound the collected list, even for contracts with many offers.
    daily_best = enriched_offers.groupBy(
        *key_cols, F.col("offer_date").alias("day")
    ).agg(F.max(amount).alias("best"))
    offer_history = daily_best.groupBy(*key_cols).agg(
        F.collect_list(F.struct("day", "best")).alias("days")
    )
    earlier_offers = F.filter("days", lambda entry: entry["day"] < F.col("offer_date"))
    sales = first_per_group(
        accepted_offers, key_cols, ["shortfall", "offer_date"]
    ).join(offer_history, key_cols)
    offers_and_sales = enriched_offers.withColumn("is_sale", F.lit(False)).unionByName(
        sales.withColumns(
            {"is_sale": F.lit(True), "passed_up": F.array_max(earlier_offers["best"])}
        ),
        allowMissingColumns=True,
    )

    def sum_if(condition: Column, value: Column) -> Column:
        return total(F.when(condition, value).otherwise(0))

    is_sale = F.col("is_sale")
    is_below_floor = amount < F.col("floor_price")
    is_rejected = F.col("decision") == "rejected"
    best_earlier_offer = F.col("passed_up")
    return offers_and_sales.groupBy(
        F.trunc("offer_date", "month").alias("offer_month"), "liquidity_class"
    ).agg(
        F.count_if(~is_sale).alias("offer_count"),
        F.count_if(~is_sale & is_below_floor).alias("below_floor"),
        F.count_if(is_below_floor & is_rejected).alias("below_rejected"),
        F.count_if(is_sale).alias("sales"),
        F.count_if(is_sale & is_below_floor).alias("losses_taken"),
        sum_if(is_sale & is_below_floor, principal() - amount).alias("principal_lost"),
        sum_if(best_earlier_offer > amount, best_earlier_offer - amount).alias(
            "forgone"
        ),
    )


def offer_validation_error() -> Column:
    """Return the first row-level validation error for an offer request, or null if it is valid."""
    return first_matching_label(
        {
            "forbidden": ~F.col("actor_role").eqNullSafe("assessor"),
            "no_contract": F.col("contract_id").isNull(),
            "bad_amount": ~(F.col("offer_amount") > 0).eqNullSafe(True),
            "no_offer_id": F.col("offer_id").isNull(),
        }
    )


def _valid_offer_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(
        (F.col("kind") == "offer") & offer_validation_error().isNull()
    ).select(
        "offer_id",
        *ARRIVAL_ORDER,
        "contract_id",
        "offer_amount",
        "buyer_contact",
        "actor",
    )


def deduplicate_offer_requests(requests: DataFrame) -> DataFrame:
    """Keep the earliest valid request for each offer."""
    return first_per_group(_valid_offer_requests(requests), ["offer_id"], ARRIVAL_ORDER)


def deduplicate_offer_stream(requests: DataFrame) -> DataFrame:
    """Deduplicate a stream of offer requests like :func:`deduplicate_offer_requests`.

    Also adds ``filed_on``, the ids of all contracts that the offer was submitted for.
    """
    grouped_requests = _valid_offer_requests(requests).groupBy("offer_id")
    first_request = F.min_by(F.struct("*"), F.struct(*ARRIVAL_ORDER)).alias("first")
    contract_ids = F.collect_set("contract_id").alias("filed_on")
    return grouped_requests.agg(first_request, contract_ids).select(
        "first.*", "filed_on"
    )


def filter_new_offers(offer_requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the requests whose ``offer_id`` is not yet in the offers table."""
    return anti_join(offer_requests, offers, "offer_id")


def route_offers(offers: DataFrame, floor_prices: DataFrame) -> DataFrame:
    """Route offers by comparing them with their loans' floor prices.

    Args:
        offers: One row per ``offer_id``. A contract can have any number of offers.
        floor_prices: One row per ``contract_id``, with ``floor_price``. Other columns are passed
            through.
    """
    amount = F.col("offer_amount")
    floor_price = F.col("floor_price")
    return lookup_join(offers, floor_prices, ["contract_id"], "offer_id").withColumns(
        {
            "offer_amount": to_money(amount),
            **gap_to_floor(amount, floor_price),
            "route": offer_route(amount, floor_price),
        }
    )


def route_requests(offer_requests: DataFrame, floor_prices: DataFrame) -> DataFrame:
    """Route offer requests, using the UTC date of ``received_at`` as the offer date."""
    return route_offers(
        offer_requests.withColumn("offer_date", utc_date("received_at")), floor_prices
    )


def build_offer_board(routed_offers: DataFrame) -> DataFrame:
    """Summarize each contract's floor price, total and below-floor offer counts, and best offer."""
    sort_key = F.struct(-F.col("offer_amount"), "offer_id", "offer_amount", "route")
    return (
        routed_offers.groupBy("contract_id")
        .agg(
            F.max_by("floor_price", "request_id").alias("floor_price"),
            F.count("*").alias("offer_count"),
            F.count_if(F.col("route") == "owner_decision").alias("below_floor"),
            F.min(sort_key).alias("best"),
        )
        .withColumns(
            {
                "best_offer_id": F.col("best.offer_id"),
                "best_amount": F.col("best.offer_amount"),
                "best_route": F.col("best.route"),
            }
        )
        .drop("best")
    )


def match_presses_to_edits(requests: DataFrame) -> DataFrame:
    """Return the owner's button press and its first successful message edit time per ``press_id``.

    Matching in a single aggregation tolerates out-of-order and duplicate requests. It also works
    on a stream, where an unmatched press or edit is kept in state.
    """
    is_press = (
        (F.col("kind") == "press")
        & (F.col("actor_role") == "owner")
        & F.col("decision").isin(*DECISIONS)
        & F.col("offer_id").isNotNull()
    )
    is_edit = (
        (F.col("kind") == "edit") & F.col("edit_ok") & F.col("press_id").isNotNull()
    )
    press = F.struct(
        "offer_id",
        "decision",
        F.col("actor").alias("decided_by"),
        F.col("received_at").alias("decided_at"),
    )
    press_id = F.when(is_edit, F.col("press_id")).otherwise(F.col("request_id"))
    return (
        requests.filter(is_press | is_edit)
        .groupBy(press_id.alias("press_id"))
        .agg(
            F.max(F.when(is_press, press)).alias("press"),
            F.min(F.when(is_edit, F.col("received_at"))).alias("confirmed_at"),
        )
        .select("press_id", "press.*", "confirmed_at")
    )


def get_first_confirmed_presses(presses: DataFrame) -> DataFrame:
    """Return the earliest confirmed press for each offer that has one, with its press counts.

    A decision only takes effect once the message is edited, as the edit confirms it to the owner.
    """
    press = F.struct(*[name for name in presses.columns if name != "offer_id"])
    sort_key = F.when(
        F.col("confirmed_at").isNotNull(), F.struct("decided_at", "press_id")
    )
    return (
        presses.dropna(subset="offer_id")
        .groupBy("offer_id")
        .agg(
            F.min_by(press, sort_key).alias("first"),
            F.count("*").alias("presses"),
            F.count("confirmed_at").alias("confirmed_presses"),
        )
        .filter(F.col("confirmed_presses") > 0)
        .select("offer_id", "first.*", "presses", "confirmed_presses")
    )


def _get_pending_offers(offers: DataFrame) -> DataFrame:
    """Return one row for each offer with no recorded decision."""
    details = F.struct(
        "contract_id",
        "vehicle_id",
        "offer_date",
        "buyer_contact",
        "offer_amount",
        "message_id",
    )
    return (
        offers.groupBy("offer_id")
        .agg(F.min(details).alias("offer"), F.count("decision").alias("decisions"))
        .filter(F.col("decisions") == 0)
        .select("offer_id", "offer.*")
    )


def decide_offers(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Build a decision row for each pending offer that has a confirmed press."""
    decided_offers = _get_pending_offers(offers).join(
        get_first_confirmed_presses(match_presses_to_edits(requests)), "offer_id"
    )
    return decided_offers.withColumn("ignored_presses", F.col("presses") - 1)


def find_unconfirmed_decisions(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Return pending offers where the owner pressed a button but no message edit succeeded."""
    unconfirmed_presses = (
        match_presses_to_edits(requests)
        .groupBy("offer_id")
        .agg(
            F.count("*").alias("presses"),
            F.max_by("decision", F.struct("decided_at", "press_id")).alias(
                "last_decision"
            ),
            F.max("decided_at").alias("last_pressed_at"),
            F.count("confirmed_at").alias("confirmed"),
        )
        .filter(F.col("confirmed") == 0)
        .drop("confirmed")
    )
    return (
        _get_pending_offers(offers)
        .select("offer_id", "contract_id")
        .join(unconfirmed_presses, "offer_id")
    )
