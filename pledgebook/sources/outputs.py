"""Output tables written by jobs, excluding the input tables that they also append to."""

from pledgebook.sources.inputs import (
    APP_REQUESTS,
    BOOK_TABLES,
    LOAN_EVENTS,
    VEHICLE_CATALOG,
)
from pledgebook.sources.table import Table, WriteMode

RUN_REPORTS = Table(
    "run_reports", "job string, run_time timestamp, metric string, amount bigint"
)

JOURNAL = Table(
    "journal",
    f"{LOAN_EVENTS.ddl}, event_date date",
    partition_by="event_date",
    cluster_by=("contract_id", "event_ts", "event_id"),
)
OUTBOX = Table(
    "outbox",
    """message_id string, message_date date, message_kind int, recipient string,
    contract_id bigint, text string, card_link string,
    buttons array<struct<label string, action string>>""",
    partition_by="message_date",
)

# Landing

QUARANTINE = Table(
    "quarantine",
    """line_id bigint, source_blob string, reason string, bad_key string, line_text string,
    loaded_at timestamp""",
)
LANDED_FILES = Table(
    "landed_files",
    """source_blob string, target_table string, blank_lines bigint, rejected_lines bigint,
    loaded_rows bigint, loaded_at timestamp""",
)
LANDED_EXPORT = Table(
    "landed_export",
    "export_date date, digest string, loaded_at timestamp",
    WriteMode.REPLACE,
)
LOANS_STAGING = Table(
    "loans_staging",
    """contract_id string, vehicle_id string, client_name string, vehicle_make string,
    vehicle_model string, vehicle_year bigint, loan_amount decimal(20,2), issue_date date,
    due_date date, status_raw string, renewed boolean, renewed_date date, loaded_at timestamp""",
)
SCHEMA_DIFFERENCES = Table(
    "schema_differences",
    """source_blob string, table_name string, column_name string, difference string,
    expected string, measured string""",
    WriteMode.REPLACE,
)

# Snapshots

CURRENT_TABLES = {
    raw: Table(f"current_{raw.source_name.lower()}", raw.ddl, WriteMode.REPLACE)
    for raw in BOOK_TABLES
}
CURRENT_LOADS = Table(
    "current_loads",
    "table_name string, loaded_at timestamp, row_count bigint",
    WriteMode.REPLACE,
)
OPERATION_VERSIONS = Table(
    "operation_versions",
    "op_id bigint, deposit_id bigint, op_vid bigint, op_date date",
    WriteMode.REPLACE,
)
OPERATION_VERSION_LOADS = Table(
    "operation_version_loads",
    "loaded_at timestamp, row_count bigint",
    WriteMode.REPLACE,
)
CONTRACT_HISTORY = Table(
    "contract_history",
    """contract_id bigint, version_no int, contract_state bigint, plan_close_date date,
    deposit_sum bigint, valid_from timestamp, valid_to timestamp, last_seen_at timestamp,
    loads bigint""",
    WriteMode.REPLACE,
)
LEDGER = Table(
    "ledger",
    """op_id bigint, deposit_id bigint, op_vid bigint, op_date date, op_sum bigint,
    op_perc_sum_main bigint, first_loaded_at timestamp, last_loaded_at timestamp,
    is_deleted boolean, was_corrected boolean""",
    WriteMode.REPLACE,
)
LEDGER_LOADS = Table(
    "ledger_loads", "loaded_at timestamp, row_count bigint, applied_at timestamp"
)
STATEMENTS = Table(
    "loan_statements",
    """op_id bigint, contract_id bigint, seq bigint, op_date date, op_vid bigint,
    principal_change decimal(20,2), principal_after decimal(38,2), charges_paid decimal(38,2),
    rest_gap decimal(38,2)""",
    WriteMode.REPLACE,
)
PRINCIPAL_CHANGES = Table(
    "moved_principals",
    "contract_id bigint, stored_principal decimal(20,2), principal_after decimal(38,2)",
    WriteMode.REPLACE,
)
VEHICLES = Table(
    "canonical_vehicles",
    """contract_id bigint, subject_id bigint, vehicle_id string, vin string, plate string,
    vehicle_make string, vehicle_model string, parse_class string""",
    WriteMode.REPLACE,
)

# Catalogs

REJECTED_SHEET_ROWS = Table(
    "rejected_sheet_rows",
    """source_blob string, source_row bigint, verdict string, line_text string,
    expected_header string""",
    WriteMode.REPLACE,
)
REJECTED_FACTOR_ROWS = Table(
    "rejected_factor_rows", REJECTED_SHEET_ROWS.ddl, WriteMode.REPLACE
)
SHEET_SEED = Table(
    "sheet_seed",
    """make string, model string, liquidity_class string, ltv_max decimal(12,4),
    buyout_price decimal(20,2), remark string, price_source string, source_blob string,
    source_row bigint""",
    WriteMode.REPLACE,
    file_format="json",
)
CATALOG_SEED = Table(
    "catalog_seed", VEHICLE_CATALOG.ddl, WriteMode.REPLACE, file_format="json"
)
FACTOR_SEED = Table(
    "factor_seed",
    """source_row bigint, factor_id string, kind string, band_low bigint, band_high bigint,
    discount decimal(12,4), is_stop boolean""",
    WriteMode.REPLACE,
    file_format="json",
)

# Requests

REJECTED_REQUESTS = Table("refused_requests", f"{APP_REQUESTS.ddl}, verdict string")
SCORED_FORMS = Table(
    "scored_forms",
    """request_id bigint, contract_id bigint, vehicle_id string, base_price decimal(20,2),
    total_discount decimal(12,4), max_loan decimal(20,2),
    applied_factors array<struct<
        factor_id string, entered string, weight decimal(6,4), discount decimal(6,4)>>""",
    WriteMode.REPLACE,
)
BLOCKED_FORMS = Table(
    "stopped_forms", f"{APP_REQUESTS.ddl}, stop_factor string", WriteMode.REPLACE
)
ROUTED_OFFERS = Table(
    "routed_offers",
    """offer_id string, contract_id bigint, offer_date date, offer_amount decimal(20,2),
    floor_price decimal(20,2), vs_floor decimal(20,2), vs_floor_pct double, route string,
    request_id bigint""",
)

# Prices

PRICES = Table(
    "pricing_snapshots",
    """contract_id bigint, calc_date date, days_since_default int,
    depreciation_coeff decimal(12,4), floor_pct decimal(12,4), floor_price decimal(20,2),
    realization_price decimal(20,2), balance_amount decimal(20,2), balance_confirmed boolean""",
    WriteMode.REPLACE_PARTITION,
    partition_by="calc_date",
)
PRICE_HISTORY = Table(
    "price_history",
    """contract_id bigint, calc_date date, days_since_default int, base_price decimal(20,2),
    floor_price decimal(20,2), realization_price decimal(20,2)""",
    WriteMode.REPLACE,
)
UNREADABLE_BALANCES = Table(
    "unreadable_balances",
    "line_id bigint, source_blob string, line_text string",
    WriteMode.REPLACE,
)

# Portfolio

PORTFOLIO_MART = Table(
    "portfolio_mart",
    """vehicle_make string, vehicle_model string, loans bigint, volume decimal(38,2),
    finished bigint, unredeemed bigint, unredeemed_share double, median_days_to_sell double,
    priced_sales bigint, sale_to_principal double""",
    WriteMode.REPLACE,
)
MAKES_WITHOUT_HISTORY = Table(
    "makes_without_history",
    "vehicle_make string, loans bigint, volume decimal(38,2)",
    WriteMode.REPLACE,
)

LOAN_CARDS = Table(
    "loan_cards",
    """contract_id bigint,
    header struct<
        contract_num string, loan_amount decimal(20,2), issue_date date, due_date date,
        renewed boolean, renewed_date date,
        vehicle_id string, vehicle_make string, vehicle_model string, vin string, plate string>,
    status struct<
        name string, offset_days int, cycle_day int, days_since_issue int, next_action string,
        checklist string, checklist_items array<string>>,
    prices struct<
        realization_price decimal(20,2), floor_price decimal(20,2), floor_pct decimal(12,4),
        liquidity_class string>,
    inspection struct<
        assessment_id string, created_at timestamp, assessor string, vehicle_year bigint,
        base_price decimal(14,2), total_discount decimal(6,4), max_loan decimal(20,2),
        photos_path string,
        applied_factors array<struct<
            factor_id string, entered string, weight decimal(6,4), discount decimal(6,4)>>>,
    synthetic_marker boolean,
    events array<struct<
        event_id string, event_ts timestamp, event_type string, vehicle_id string,
        payload string, actor string, idempotency_key string>>,
    offers array<struct<
        offer_id string, offer_date date, vehicle_id string, buyer_contact string,
        offer_amount decimal(14,2), decision string, decided_by string, decided_at timestamp,
        message_id string, vs_floor decimal(20,2), vs_floor_pct double>>,
    links array<struct<url string, added_at timestamp, actor string>>""",
    WriteMode.REPLACE,
)
CONTRACT_SKETCHES = Table(
    "contract_sketches",
    "op_vid bigint, month date, raw_rows bigint, sketch binary",
    WriteMode.REPLACE,
)

# Models

RISK_MODELS = Table(
    "risk_models",
    """trained_at timestamp, model_path string, train_rows bigint, base_rate double,
    holdout_rows bigint, holdout_auc double""",
    WriteMode.REPLACE,
)
PROPOSED_WEIGHTS = Table(
    "proposed_factor_weights",
    "term string, weight double, rmse double, examples bigint",
    WriteMode.REPLACE,
)

# Streaming outputs


def _make_upsert_table(
    name: str, ddl: str, key: tuple[str, ...], partition_expr: str
) -> Table:
    return Table(name, ddl, WriteMode.UPSERT, key, "part", partition_expr)


# Partition by contract ID range: the partition count grows with the book, up to a limit, and
# older partitions are rarely updated.
_CONTRACT_PARTITION_EXPR = "pmod(contract_id DIV 65536, 4096)"
_OFFER_PARTITION_EXPR = "pmod(xxhash64(offer_id), 64)"

LIVE_CONTRACTS = _make_upsert_table(
    "live_contracts",
    """contract_id bigint, contract_state bigint, plan_close_date date, deposit_sum bigint,
    loaded_at timestamp""",
    ("contract_id",),
    _CONTRACT_PARTITION_EXPR,
)
FLAGGED_INSPECTIONS = Table(
    "flagged_inspections",
    """contract_id bigint, event_date date, assessment_id string, loan_amount decimal(20,2),
    max_loan decimal(20,2), reason string, idempotency_key string""",
)
JOURNAL_FEED_POSITION = Table(
    "journal_feed_position", "known_through bigint", WriteMode.REPLACE
)
LIVE_EVENT_COUNTS = _make_upsert_table(
    "live_event_counts",
    """event_date date, event_type string, event_count bigint, contracts bigint,
    first_ts timestamp, last_ts timestamp""",
    ("event_date", "event_type"),
    "year(event_date)",
)
# An offer that moves to another contract leaves a tombstone row (null route) under the old one.
LIVE_OFFERS = _make_upsert_table(
    "live_offers",
    ROUTED_OFFERS.ddl,
    ("contract_id", "offer_id"),
    _CONTRACT_PARTITION_EXPR,
)
LIVE_OFFER_BOARD = _make_upsert_table(
    "live_offer_board",
    """contract_id bigint, floor_price decimal(20,2), offer_count bigint, below_floor bigint,
    best_offer_id string, best_amount decimal(20,2), best_route string""",
    ("contract_id",),
    _CONTRACT_PARTITION_EXPR,
)
CONFIRMED_PRESSES = _make_upsert_table(
    "confirmed_presses",
    """press_id bigint, offer_id string, decision string, decided_at timestamp,
    confirmed_at timestamp""",
    ("offer_id", "press_id"),
    _OFFER_PARTITION_EXPR,
)
LIVE_DECISIONS = _make_upsert_table(
    "live_decisions",
    """offer_id string, press_id bigint, decision string, decided_at timestamp,
    confirmed_at timestamp, confirmed_presses bigint""",
    ("offer_id",),
    _OFFER_PARTITION_EXPR,
)
