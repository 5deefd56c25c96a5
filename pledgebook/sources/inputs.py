"""Loan book input tables: raw copies of the source system's tables, and application tables."""

from __future__ import annotations

from pledgebook.sources.table import Table, WriteMode

LINEAGE_TYPES = {"loaded_at": "timestamp", "source_blob": "string"}


class RawTable(Table):
    """A source table in the append-only raw layer.

    Each loader run (a *load*) appends a full snapshot with a single ``loaded_at`` and each row's
    ``source_blob``. The first column is the ID; rows with the same ID and load are exact duplicates.
    """

    @classmethod
    def of(cls, source_name: str, source_ddl: str) -> RawTable:
        lineage_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in LINEAGE_TYPES.items()
        )
        return cls(f"raw_{source_name.lower()}", f"{source_ddl}, {lineage_ddl}")

    @property
    def source_name(self) -> str:
        return self.name.removeprefix("raw_").upper()

    @property
    def source_types(self) -> dict[str, str]:
        """Mapping of source column names to SQL types, excluding lineage columns."""
        return {
            name: dtype
            for name, dtype in self.types.items()
            if name not in LINEAGE_TYPES
        }

    @property
    def id_column(self) -> str:
        return self.schema[0].name


# Schemas of the nine exported tables. Column order and spelling match the source system.
CONTRACTS = RawTable.of(
    "CONTRACTS",
    """contract_id bigint, filial_id bigint, client_id bigint, agent_id bigint,
    contract_num string, contract_date date, contract_state bigint, contract_close date,
    is_archive bigint, modify_date timestamp, note string, id_native bigint,
    id_prev_contract bigint, bcode string, plan_close_date date, deposit_sum bigint,
    subject_price bigint, deposit_type bigint, id_deposit_place bigint, exchange_rate bigint,
    is_used_in_statistics bigint, sum_round_precision bigint, allow_sms bigint,
    note_on_close_contract string, is_not_calc_first_day bigint""",
)
TERMS = RawTable.of(
    "CONTRACTS_TERMS",
    """id_term bigint, contract_id bigint, penalty_days bigint, deposit_perc decimal(12,5),
    penalty_perc decimal(12,5), is_perc_stop_w_pen bigint, exceed_days bigint,
    exceed_months bigint, is_privilege_in_exceed_days bigint, is_penal_from_ret_sum bigint,
    min_perc_days bigint, storage_type bigint, storage_val decimal(12,5),
    is_storage_stop_w_pen bigint, storage_min_days bigint, use_exchange bigint,
    use_exchange_if_increase bigint, is_pay_perc_on_future bigint, acc_pay_scheme string,
    insure_type bigint, insure_val decimal(12,5), is_insure_stop_w_pen bigint,
    insure_min_days bigint, start_moment bigint, id_op bigint, tariff_name string,
    id_tarif bigint, is_auto_on_sale bigint, is_close_via_sms bigint,
    is_close_via_photo bigint""",
)
SUBJECTS = RawTable.of(
    "SUBJECTS",
    """id bigint, id_contract bigint, name string, price bigint, deposit_sum bigint,
    items_count bigint, id_native bigint, note string, id_bcode_subj bigint,
    id_files_photo bigint""",
)
FIELD_VALUES = RawTable.of(
    "CUSTOM_FIELDS_VALUES",
    "id bigint, id_field bigint, id_obj bigint, field_value string",
)
OPERATIONS = RawTable.of(
    "OPERATIONS",
    """op_id bigint, deposit_id bigint, op_vid bigint, op_date date, non_calc_days bigint,
    op_sum bigint, op_perc_sum_main bigint, op_perc_sum_add bigint, op_storage_sum bigint,
    op_penalty_sum bigint, op_info string, id_native bigint, op_rest_perc_main bigint,
    op_rest_storage_main bigint, op_rest_penalty_main bigint, op_rest_base bigint,
    op_rest_perc_add bigint, op_rest_storage_add bigint, op_rest_penalty_add bigint,
    perc_acc_days bigint, stor_acc_days bigint, pen_acc_days bigint, op_insure_sum bigint,
    op_rest_insure_main bigint, op_rest_insure_add bigint, insure_acc_days bigint, cash bigint,
    change bigint, refin_sum_dbl double, op_rest_perc_main_dbl double, is_online bigint,
    id_online_filial bigint, id_online_native bigint, id_agent bigint""",
)
STATES = RawTable.of(
    "CONTRACT_STATES", "state_id bigint, code string, sort_order bigint"
)
FIELDS = RawTable.of(
    "DIR_CUSTOM_FIELDS",
    """id bigint, id_obj_table bigint, name string, default_value string, doc_code string,
    sort_order bigint, id_sub_type bigint, field_type bigint, cb_items string,
    is_requried bigint""",
)
OBJECT_TABLES = RawTable.of(
    "TABLES_TABLE",
    """id bigint, dbtable string, table_name string, name_categ_docs string,
    name_log_obj string, sql_get_log_obj string""",
)
PLEDGE_TYPES = RawTable.of("DEPOSIT_TYPES", "id bigint, code string")

BOOK_TABLES = (CONTRACTS, TERMS, SUBJECTS, FIELD_VALUES, OPERATIONS, STATES)
EXPORTED_TABLES = (*BOOK_TABLES, FIELDS, OBJECT_TABLES, PLEDGE_TYPES)

# Each entry is (table, foreign key column, referenced table).
FOREIGN_KEYS = (
    (CONTRACTS, "contract_state", STATES),
    (CONTRACTS, "id_prev_contract", CONTRACTS),
    (TERMS, "contract_id", CONTRACTS),
    (SUBJECTS, "id_contract", CONTRACTS),
    (FIELD_VALUES, "id_obj", SUBJECTS),
    (OPERATIONS, "deposit_id", CONTRACTS),
)

LANDING_LINES = Table(
    "landing_lines", "line_id bigint, source_blob string, line_text string"
)

VEHICLE_CATALOG = Table(
    "vehicle_catalog",
    """entry_no bigint, make string, model string, liquidity_class string, ltv_max decimal(6,4),
    buyout_price decimal(15,2), price_source string, remark string, updated_at timestamp""",
    WriteMode.REPLACE,
)
ASSESSMENTS = Table(
    "assessments",
    """assessment_id string, contract_id bigint, vehicle_id string, make string, model string,
    vin string, vehicle_year bigint, mileage bigint, total_discount decimal(6,4),
    base_price decimal(14,2), max_loan decimal(14,2), photos_path string, assessor string,
    created_at timestamp,
    applied_factors array<struct<
        factor_id string, entered string, weight decimal(6,4), discount decimal(6,4)>>""",
)
OFFERS = Table(
    "offers",
    """offer_id string, contract_id bigint, vehicle_id string, offer_date date,
    buyer_contact string, offer_amount decimal(14,2), decision string, decided_by string,
    decided_at timestamp, message_id string""",
)
LOAN_EVENTS = Table(
    "loan_events",
    """event_id string, event_ts timestamp, contract_id bigint, vehicle_id string,
    event_type string, payload string, actor string, idempotency_key string""",
)
APP_REQUESTS = Table(
    "app_requests",
    """request_id bigint, received_at timestamp, kind string, actor string, actor_role string,
    contract_id bigint,
    form struct<
        make string, model string, vehicle_year bigint, vin string, no_vin_reason string,
        plate string, factors array<struct<factor_id string, entered string>>,
        photo_types array<string>>,
    offer_id string, buyer_contact string, offer_amount decimal(14,2), decision string,
    press_id bigint, edit_ok boolean""",
)
LOAN_LISTINGS = Table(
    "loan_listings",
    "link_id bigint, contract_id bigint, url string, added_at timestamp, actor string",
)

# A new book has no history yet, so these may be absent. Any other missing table is an error.
OPTIONAL_TABLES = (ASSESSMENTS, OFFERS, LOAN_EVENTS, LOAN_LISTINGS)
