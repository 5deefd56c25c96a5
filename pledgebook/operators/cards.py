"""Loan cards: one nested document per contract, containing all the data shown to staff.

A card includes all of the contract's events, offers and listing links. Very long histories are
sorted in chunks across multiple tasks and concatenated only in the final step.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.config import Policy
from pledgebook.functions.clock import utc_date
from pledgebook.functions.expressions import typed_literal
from pledgebook.functions.money import principal
from pledgebook.functions.prices import floor_price, floor_share, gap_to_floor
from pledgebook.functions.status import SOLD, is_open, next_action
from pledgebook.operators.assessments import ORDER, get_latest_assessments
from pledgebook.operators.catalog import has_synthetic_prices
from pledgebook.operators.frames import union_all
from pledgebook.operators.groups import (
    first_per_group,
    last_per_group,
    with_row_number,
    split_by_group_size,
)
from pledgebook.operators.messages import CHECKLISTS
from pledgebook.operators.pricing import in_realization
from pledgebook.operators.registry import cycle_day
from pledgebook.sources.outputs import LOAN_CARDS

# Maximum number of entries from one contract's history that a single task sorts.
HISTORY_CHUNK_SIZE = 10_000
_SECTIONS = ("events", "offers", "links")


def _get_struct_field_names(column: str) -> list[str]:
    """Return the field names of a struct or array-of-structs column in the loan card schema."""
    data_type = LOAN_CARDS.schema[column].dataType
    return getattr(data_type, "elementType", data_type).fieldNames()


def extract_listing_links(listings: DataFrame) -> DataFrame:
    """Return the earliest record per contract and URL, dropping values that are not HTTP(S) URLs."""
    trimmed = listings.withColumn("url", F.trim("url"))
    links = trimmed.filter(F.col("url").rlike(r"(?is)\Ahttps?://."))
    return first_per_group(links, ["contract_id", "url"], ["added_at", "link_id"])


def _build_history_entries(
    journal: DataFrame, offers: DataFrame, listings: DataFrame
) -> DataFrame:
    """Union events (including duplicates), current offers and links, with their sort keys."""

    def to_entries(
        df: DataFrame, section: str, sort_time: Column, id_column: str
    ) -> DataFrame:
        entry = F.struct(
            *[name for name in _get_struct_field_names(section) if name in df.columns]
        )
        return df.select(
            "contract_id",
            F.lit(section).alias("section"),
            sort_time.isNull().alias("is_undated"),
            sort_time.cast("bigint").alias("at"),
            F.col(id_column).alias("entry_id"),
            *[
                (entry if name == section else F.lit(None)).alias(name)
                for name in _SECTIONS
            ],
        )

    current_offers = last_per_group(offers, ["offer_id"], ["decided_at"])
    return union_all(
        [
            to_entries(journal, "events", F.unix_micros("event_ts"), "event_id"),
            to_entries(current_offers, "offers", F.unix_date("offer_date"), "offer_id"),
            to_entries(
                extract_listing_links(listings),
                "links",
                F.unix_micros("added_at"),
                "url",
            ),
        ]
    )


def build_histories(
    journal: DataFrame, offers: DataFrame, listings: DataFrame
) -> DataFrame:
    """Collect ``events``, ``offers`` and ``links``, oldest first, for each contract that has any."""
    group_keys = ["contract_id"]
    sort_keys = ["is_undated", "at", "entry_id"]
    entries = _build_history_entries(journal, offers, listings)
    small_groups, large_groups = split_by_group_size(
        entries, group_keys, HISTORY_CHUNK_SIZE, "entry_id"
    )
    numbered = with_row_number(
        large_groups.distinct(), [*group_keys, "section"], sort_keys, "place"
    )

    def collect_sorted(section: str) -> Column:
        entry = F.when(F.col("section") == section, F.struct(*sort_keys, section))
        return F.sort_array(F.collect_list(entry))[section].alias(section)

    def concat_chunks(section: str) -> Column:
        sorted_chunks = F.sort_array(F.collect_list(F.struct("stretch", section)))
        return F.flatten(sorted_chunks[section]).alias(section)

    chunk_id = F.floor(F.col("place") / HISTORY_CHUNK_SIZE).alias("stretch")
    chunked = numbered.groupBy(*group_keys, chunk_id).agg(
        *map(collect_sorted, _SECTIONS)
    )
    unchunked = (
        small_groups.repartition(*group_keys)
        .distinct()
        .groupBy(*group_keys)
        .agg(*map(collect_sorted, _SECTIONS))
    )
    return unchunked.unionByName(
        chunked.groupBy(*group_keys).agg(*map(concat_chunks, _SECTIONS))
    )


def build_cards(
    loans: DataFrame,
    assessments: DataFrame,
    history: DataFrame,
    catalog: DataFrame,
    today: date,
    policy: Policy,
) -> DataFrame:
    """Build one card per contract from loans with status, renewal, vehicle and price columns.

    The balance is deliberately omitted because staff could mistake an unconfirmed figure for a
    confirmed one. Likewise, cards carry a warning while the catalog has any synthetic price.
    """
    detail_columns = [
        name for name in _get_struct_field_names("inspection") if name not in ORDER
    ]
    inspections = get_latest_assessments(assessments, *detail_columns).select(
        "contract_id",
        F.struct(*_get_struct_field_names("inspection")).alias("inspection"),
    )
    status_name = F.col("status")
    offset = F.col("offset_days")
    status = F.struct(
        status_name.alias("name"),
        offset,
        cycle_day(today).alias("cycle_day"),
        F.datediff(F.lit(today), "contract_date").alias("days_since_issue"),
        next_action(offset, policy).alias("next_action"),
        F.when(status_name.isin(*CHECKLISTS), status_name).alias("checklist"),
        typed_literal(CHECKLISTS, "map<string, array<string>>")[status_name].alias(
            "checklist_items"
        ),
    )
    enriched_loans = loans.withColumns(
        {
            "loan_amount": principal(),
            "issue_date": F.col("contract_date"),
            "due_date": F.col("plan_close_date"),
            "floor_pct": floor_share(F.col("liquidity_class"), policy),
        }
    )

    def with_floor_gap(offer: Column) -> Column:
        floor = floor_price(principal(), F.col("liquidity_class"), policy)
        for name, gap in gap_to_floor(offer["offer_amount"], floor).items():
            offer = offer.withField(name, gap)
        return offer

    return (
        enriched_loans.join(inspections, "contract_id", "left")
        .join(history, "contract_id", "left")
        .select(
            "contract_id",
            F.struct(*_get_struct_field_names("header")).alias("header"),
            F.when(is_open(), status).alias("status"),
            F.struct(*_get_struct_field_names("prices")).alias("prices"),
            "inspection",
            has_synthetic_prices(catalog).alias("synthetic_marker"),
            F.coalesce("events", F.array()).alias("events"),
            F.coalesce(F.transform("offers", with_floor_gap), F.array()).alias(
                "offers"
            ),
            F.coalesce("links", F.array()).alias("links"),
        )
    )


def index(cards: DataFrame) -> DataFrame:
    """Flatten each card into one row, with the IDs of all its events and offers."""
    pending_count = F.size(
        F.filter("offers.decision", lambda decision: decision.isNull())
    )
    return cards.select(
        "contract_id",
        "header.loan_amount",
        "header.vehicle_id",
        "status.checklist",
        "prices.realization_price",
        "prices.floor_price",
        "inspection.assessment_id",
        "inspection.max_loan",
        F.col("events.event_id").alias("event_ids"),
        F.col("offers.offer_id").alias("offer_ids"),
        pending_count.cast("bigint").alias("waiting_offers"),
    )


def compute_selling_times(
    cards: DataFrame, contracts: DataFrame, today: date, policy: Policy
) -> DataFrame:
    """Return each card's listing URLs and the days from first listing to first offer and to sale."""
    listed_on = utc_date(F.get("links.added_at", 0))
    priced_offers = F.filter("offers", lambda offer: offer["offer_amount"].isNotNull())
    sold_on = F.when(F.col("contract_state") == SOLD, F.col("contract_close"))
    is_for_sale = in_realization(today, policy).eqNullSafe(True)
    return cards.join(contracts, "contract_id").select(
        "contract_id",
        F.col("links.url").alias("urls"),
        listed_on.alias("listed_on"),
        F.datediff(F.array_min(priced_offers["offer_date"]), listed_on).alias(
            "days_to_first_offer"
        ),
        F.datediff(sold_on, listed_on).alias("days_to_sell"),
        (is_for_sale & listed_on.isNull()).alias("needs_listing"),
    )
