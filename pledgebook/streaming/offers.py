"""Streaming jobs that derive offers and decisions from app requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgebook.operators import offers
from pledgebook.plans import views
from pledgebook.sources.book import Book
from pledgebook.sources.inputs import APP_REQUESTS, OFFERS
from pledgebook.sources.outputs import (
    CONFIRMED_PRESSES,
    LIVE_DECISIONS,
    LIVE_OFFER_BOARD,
    LIVE_OFFERS,
)
from pledgebook.sources.scratch import materialize
from pledgebook.streaming.runner import Writes, run_stream


def route_offers(book: Book) -> DataFrame:
    """Maintain the routed offers and the per-loan offer board, and return the board.

    Streaming state holds each offer's earliest request. A late-arriving earlier request replaces
    it and may reference a different contract, in which case both contracts' boards are recomputed.
    Each batch reads and writes only the partitions of its contracts. Floor prices are a snapshot
    taken when the stream starts.
    """
    floor_prices = materialize(
        views.get_floor_prices(book).select("contract_id", "floor_price")
    )
    recorded_offers = book.read(OFFERS)

    def build_writes(batch_df: DataFrame) -> Writes:
        # Filter on the batch's ID range so Parquet predicate pushdown skips older offers' files.
        id_range = batch_df.agg(F.min("offer_id"), F.max("offer_id")).first()
        offers_in_range = recorded_offers.filter(F.col("offer_id").between(*id_range))
        join_keys = list(LIVE_OFFERS.key)
        new_offers = offers.filter_new_offers(batch_df, offers_in_range)
        offer_contracts = new_offers.select(
            "offer_id", F.explode("filed_on").alias("contract_id")
        )
        routed = offer_contracts.join(
            offers.route_requests(new_offers, floor_prices), join_keys, "left"
        )
        updates = materialize(LIVE_OFFERS.conform(routed))
        affected_contracts = updates.select("contract_id").distinct()
        existing = book.warehouse.read_near(LIVE_OFFERS, updates)
        unchanged = existing.join(affected_contracts, "contract_id", "semi").join(
            updates, join_keys, "anti"
        )
        board = offers.build_offer_board(
            updates.unionByName(unchanged).dropna(subset="route")
        )
        return {
            LIVE_OFFERS: updates,
            LIVE_OFFER_BOARD: affected_contracts.join(board, "contract_id", "left"),
        }

    earliest_requests = offers.deduplicate_offer_stream(book.stream(APP_REQUESTS))
    run_stream(book, "route_offers", earliest_requests, build_writes, "update")
    # Exclude the empty row left when a contract's only offer is reassigned.
    return book.warehouse.read(LIVE_OFFER_BOARD).filter(F.col("offer_count") > 0)


def confirm_decisions(book: Book) -> DataFrame:
    """Maintain and return the earliest confirmed button press for each offer.

    Unmatched presses and edits are buffered in streaming state, which survives restarts.
    Each batch reads and writes only the partitions of its offers.
    """

    def build_writes(batch_df: DataFrame) -> Writes:
        confirmed = CONFIRMED_PRESSES.conform(batch_df)
        existing_presses = (
            book.warehouse.read_near(CONFIRMED_PRESSES, confirmed)
            .join(confirmed.select("offer_id").distinct(), "offer_id", "semi")
            .join(confirmed, "press_id", "anti")
        )
        decisions = offers.get_first_confirmed_presses(
            confirmed.unionByName(existing_presses)
        )
        return {CONFIRMED_PRESSES: confirmed, LIVE_DECISIONS: decisions}

    press_edit_pairs = offers.match_presses_to_edits(book.stream(APP_REQUESTS))
    matched_pairs = press_edit_pairs.dropna(subset=["offer_id", "confirmed_at"])
    run_stream(book, "confirm_decisions", matched_pairs, build_writes, "update")
    return book.warehouse.read(LIVE_DECISIONS)
