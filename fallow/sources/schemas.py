"""Table names, required columns and foreign keys of the account database."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

UNITS = "actor_org_unit"
GROUPS = "permission_grp_tree"
ACCOUNTS = "actor_usr"
ADDRESSES = "actor_usr_address"
COPIES = "asset_copy"
LOANS = "action_circulation"
HOLDS = "action_hold_request"
BILLS = "money_billable_xact"
BUCKETS = "container_user_bucket"
ITEMS = "container_user_bucket_item"
EVENTS = "bucket_review_event"
LINKED = "linked_record"


def _columns(ddl: str) -> dict[str, str]:
    tokens = ddl.split()
    return {name: dtype.rstrip(",") for name, dtype in zip(tokens[::2], tokens[1::2])}


# The required columns of each table. Extra columns are allowed.
COLUMNS = {
    UNITS: _columns("id bigint, parent_ou bigint, shortname string, name string"),
    GROUPS: _columns("id bigint, parent bigint, name string"),
    ACCOUNTS: _columns("""
        id bigint, card bigint, profile bigint, usrname string, email string, passwd string,
        standing int, ident_type bigint, ident_value string, ident_type2 bigint,
        ident_value2 string, net_access_level int, photo_url string, prefix string,
        first_given_name string, second_given_name string, family_name string, suffix string,
        alias string, guardian string, day_phone string, evening_phone string, other_phone string,
        mailing_address bigint, billing_address bigint, home_ou bigint, dob date, active boolean,
        master_account boolean, super_user boolean, barred boolean, deleted boolean,
        juvenile boolean, usrgroup bigint, claims_returned_count int,
        credit_forward_balance decimal(12,2), last_xact_id string, pref_prefix string,
        pref_first_given_name string, pref_second_given_name string, pref_family_name string,
        pref_suffix string, name_keywords string, create_date timestamp, expire_date timestamp
    """),
    ADDRESSES: _columns("""
        id bigint, usr bigint, replaces bigint, street1 string, city string, post_code string
    """),
    COPIES: _columns("id bigint, status int, creator bigint, editor bigint"),
    LOANS: _columns("""
        id bigint, usr bigint, target_copy bigint, circ_staff bigint, checkin_staff bigint,
        xact_start timestamp, xact_finish timestamp
    """),
    HOLDS: _columns("""
        id bigint, usr bigint, request_time timestamp, requestor bigint, fulfillment_staff bigint,
        canceled_by bigint
    """),
    BILLS: _columns(
        "id bigint, usr bigint, xact_start timestamp, xact_finish timestamp"
    ),
    BUCKETS: _columns("id bigint, owning_lib bigint, owner bigint, name string"),
    ITEMS: _columns("bucket bigint, target_user bigint"),
    EVENTS: _columns("""
        event_id bigint, bucket bigint, target_user bigint, change_type string, staff bigint,
        event_time timestamp
    """),
    LINKED: _columns("""
        id bigint, source_table string, usr bigint, patron bigint, target_usr bigint, owner bigint,
        creator bigint, editor bigint, selector bigint, allocator bigint, closed_by bigint,
        staff bigint, notify_staff bigint, context_user bigint, collector bigint, runner bigint,
        address_id bigint, name string, title string, message string, notes string,
        read_date timestamp
    """),
}

LOAN_SITES = "action_circulation_site"
NOTICE_TIMES = "action_trigger_event_sent"

# Tables with no account column, required only by the jobs that explicitly use them.
SIDE_TABLES = {
    LOAN_SITES: _columns("circ bigint, circ_lib bigint"),
    NOTICE_TIMES: _columns("notice bigint, sent_time timestamp"),
}

PICKUPS = "action_curbside"
NOTICES = "action_trigger_event"
MESSAGES = "actor_usr_message"
ACCOUNT_HISTORY = "auditor_actor_usr_history"
ADDRESS_HISTORY = "auditor_actor_usr_address_history"
IDENT_TYPES = "config_identification_type"
IMPORT_SESSIONS = "vandelay_session_tracker"

# The source tables unioned into linked_record, with their columns other than id.
LINKED_SOURCES = {
    "acq_claim_event": ("creator",),
    "acq_fund_allocation": ("allocator",),
    "acq_invoice": ("closed_by",),
    "acq_lineitem": ("creator", "editor", "selector"),
    "acq_lineitem_note": ("creator", "editor"),
    "acq_lineitem_usr_attr_definition": ("usr",),
    "acq_picklist": ("owner", "creator", "editor", "name"),
    "acq_po_note": ("creator", "editor"),
    "acq_purchase_order": ("owner", "creator", "editor"),
    PICKUPS: ("patron", "notes"),
    "action_fieldset": ("owner",),
    "action_hold_notification": ("notify_staff",),
    "action_in_house_use": ("staff",),
    "action_non_cat_in_house_use": ("staff",),
    "action_non_cataloged_circulation": ("patron", "staff"),
    "action_survey_response": ("usr",),
    NOTICES: ("context_user", "message"),
    "action_usr_circ_history": ("usr",),
    "actor_card": ("usr",),
    "actor_stat_cat_entry_usr_map": ("target_usr",),
    MESSAGES: ("usr", "editor", "title", "message", "read_date"),
    "actor_usr_org_unit_opt_in": ("usr", "staff"),
    "actor_usr_privacy_waiver": ("usr",),
    "actor_usr_setting": ("usr",),
    "actor_usr_standing_penalty": ("usr", "staff"),
    "asset_call_number": ("creator", "editor"),
    "asset_call_number_note": ("creator",),
    "asset_copy_note": ("creator",),
    ADDRESS_HISTORY: ("usr", "address_id"),
    ACCOUNT_HISTORY: ("usr",),
    "auditor_asset_call_number_history": ("creator", "editor"),
    "auditor_asset_copy_history": ("creator", "editor"),
    "auditor_biblio_record_entry_history": ("creator", "editor"),
    "biblio_record_entry": ("creator", "editor"),
    "biblio_record_note": ("creator", "editor"),
    IDENT_TYPES: (),
    "container_biblio_record_entry_bucket": ("owner", "name"),
    "container_call_number_bucket": ("owner", "name"),
    "container_copy_bucket": ("owner", "name"),
    "money_collections_tracker": ("usr", "collector"),
    "permission_usr_grp_map": ("usr",),
    "permission_usr_object_perm_map": ("usr",),
    "permission_usr_perm_map": ("usr",),
    "permission_usr_work_ou_map": ("usr",),
    "reporter_output_folder": ("owner", "name"),
    "reporter_report": ("owner",),
    "reporter_report_folder": ("owner", "name"),
    "reporter_schedule": ("runner",),
    "reporter_template": ("owner",),
    "reporter_template_folder": ("owner", "name"),
    "vandelay_queue": ("owner", "name"),
    IMPORT_SESSIONS: ("usr",),
}

# Not every installation has the reporting module.
OPTIONAL_SOURCES = frozenset(
    name for name in LINKED_SOURCES if name.startswith("reporter_")
)

# Lists, folders and queues, whose names must be unique per owner.
NAMED_SOURCES = tuple(
    name for name, columns in LINKED_SOURCES.items() if "name" in columns
)

# Account id columns: the subject of a row, and the agent who handled or owns it.
SUBJECT_COLUMNS = ("usr", "patron", "target_usr", "target_user")
AGENT_COLUMNS = (
    "owner",
    "creator",
    "editor",
    "circ_staff",
    "checkin_staff",
    "requestor",
    "fulfillment_staff",
    "canceled_by",
    "selector",
    "allocator",
    "closed_by",
    "staff",
    "notify_staff",
    "context_user",
    "collector",
    "runner",
)
ACCOUNT_COLUMNS = SUBJECT_COLUMNS + AGENT_COLUMNS

# Maps each foreign key column to the table it references.
FOREIGN_KEY_TABLES = {
    **dict.fromkeys(ACCOUNT_COLUMNS, ACCOUNTS),
    **dict.fromkeys(("mailing_address", "billing_address", "replaces"), ADDRESSES),
    **dict.fromkeys(("home_ou", "parent_ou", "owning_lib"), UNITS),
    **dict.fromkeys(("profile", "parent"), GROUPS),
    "target_copy": COPIES,
    "bucket": BUCKETS,
}

SELECTION_TABLES = (UNITS, GROUPS, ACCOUNTS, COPIES, LOANS, HOLDS, BILLS)
DEPENDENT_TABLES = (ADDRESSES, COPIES, LOANS, HOLDS, BILLS, BUCKETS, ITEMS, LINKED)
ERASURE_TABLES = (ACCOUNTS, *DEPENDENT_TABLES)
STATE_TABLES = (*ERASURE_TABLES, UNITS, GROUPS)
ALL_TABLES = (*STATE_TABLES, EVENTS)


def get_declared_columns(table: str) -> dict[str, str]:
    """Return the required columns and types of a table or a linked_record source table."""
    if table not in LINKED_SOURCES:
        return (COLUMNS | SIDE_TABLES)[table]
    return {
        column: COLUMNS[LINKED][column] for column in ("id", *LINKED_SOURCES[table])
    }


def get_schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{name} {dtype}" for name, dtype in get_declared_columns(table).items()
    )


def get_matching_columns(table: str, names: tuple[str, ...]) -> list[str]:
    """Return the table's declared columns that appear in ``names``, in schema order."""
    return [column for column in COLUMNS[table] if column in names]


def get_primary_key(table: str) -> tuple[str, ...]:
    """Return a table's primary key columns. Items and events have no primary key."""
    return {LINKED: ("source_table", "id"), ITEMS: (), EVENTS: ()}.get(table, ("id",))


def source_table_column(table: str) -> Column:
    """Return the ``source_table`` column for linked_record, or else the table name as a literal."""
    return col("source_table") if table == LINKED else lit(table)
