"""Declarative schemas and constraints for the card issuer's tables."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

OPEN = "OPEN"
CONFIRMED = "CONFIRMED"
DISMISSED = "DISMISSED"
DECISIONS = (CONFIRMED, DISMISSED)
ALERT_STATUSES = (OPEN, *DECISIONS)

IN_PERSON_METHODS = ("Swipe Transaction", "Chip Transaction")
ONLINE_METHOD = "Online Transaction"
ENTRY_METHODS = (*IN_PERSON_METHODS, ONLINE_METHOD)

CARD_TYPES = ("Credit", "Debit", "Debit (Prepaid)")

AMOUNT_TYPE = "decimal(12,2)"
BALANCE_TYPE = "decimal(14,2)"
TOTAL_TYPE = "decimal(22,2)"
COORDINATE_TYPE = "decimal(9,6)"


@dataclass(frozen=True, eq=False)
class TableSchema:
    """A table's columns and constraints.

    Attributes:
        columns: SQL type by column name. The first column is the primary key.
        required: Non-nullable columns.
        rules: SQL check constraint by rule name. A condition that evaluates to null passes.
        unique: Unique keys in addition to the primary key.
        parents: Referenced tables. Each foreign key has the same name as the parent's primary key.
        defaults: Default SQL expression by column, used only when a batch omits the column.
    """

    name: str
    columns: dict[str, str]
    required: tuple[str, ...] = ()
    rules: dict[str, str] = field(default_factory=dict)
    unique: tuple[tuple[str, ...], ...] = ()
    parents: tuple[TableSchema, ...] = ()
    defaults: dict[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


CATEGORIES = TableSchema(
    "merchant_categories",
    {"mcc": "bigint", "category_description": "string"},
    required=("mcc", "category_description"),
    rules={"mcc": "mcc BETWEEN 1 AND 9999"},
)

CARDHOLDERS = TableSchema(
    "cardholders",
    {
        "customer_id": "bigint",
        "current_age": "int",
        **_string_columns("gender", "city", "state", "zipcode"),
        "latitude": COORDINATE_TYPE,
        "longitude": COORDINATE_TYPE,
        "yearly_income": BALANCE_TYPE,
        "total_debt": BALANCE_TYPE,
        "fico_score": "int",
    },
    required=("customer_id",),
    rules={
        "current_age": "current_age BETWEEN 18 AND 120",
        "state": "length(state) <= 2",
        "latitude": "latitude BETWEEN -90 AND 90",
        "longitude": "longitude BETWEEN -180 AND 180",
        "yearly_income": "yearly_income >= 0",
        "total_debt": "total_debt >= 0",
        "fico_score": "fico_score BETWEEN 300 AND 850",
    },
)

CARDS = TableSchema(
    "cards",
    {
        "card_id": "bigint",
        "customer_id": "bigint",
        "card_index": "int",
        **_string_columns("card_brand", "card_type", "card_number_masked", "expires"),
        "has_chip": "boolean",
        "credit_limit": BALANCE_TYPE,
    },
    required=(
        "card_id",
        "customer_id",
        "card_index",
        "card_brand",
        "card_type",
        "has_chip",
    ),
    rules={
        "card_type": f"card_type IN {CARD_TYPES}",
        "card_number_masked": "length(card_number_masked) <= 8",
        "expires": "length(expires) <= 7",
        "credit_limit": "credit_limit >= 0",
    },
    unique=(("customer_id", "card_index"),),
    parents=(CARDHOLDERS,),
    defaults={"has_chip": "true"},
)

MERCHANTS = TableSchema(
    "merchants",
    {
        "merchant_id": "bigint",
        **_string_columns("merchant_name", "merchant_city", "merchant_state", "zip"),
        "mcc": "bigint",
    },
    required=("merchant_id", "merchant_name", "mcc"),
    rules={"merchant_state": "length(merchant_state) <= 2"},
    parents=(CATEGORIES,),
)

TRANSACTIONS = TableSchema(
    "card_transactions",
    {
        "transaction_id": "bigint",
        "card_id": "bigint",
        "merchant_id": "bigint",
        "txn_timestamp": "timestamp_ntz",
        "amount": AMOUNT_TYPE,
        "use_chip": "string",
        "is_fraud": "boolean",
        "error_flag": "boolean",
    },
    required=(
        "transaction_id",
        "card_id",
        "merchant_id",
        "txn_timestamp",
        "amount",
        "is_fraud",
        "error_flag",
    ),
    rules={"amount": "amount <> 0", "use_chip": f"use_chip IN {ENTRY_METHODS}"},
    parents=(CARDS, MERCHANTS),
    defaults={"is_fraud": "false", "error_flag": "false"},
)

ALERTS = TableSchema(
    "fraud_alerts",
    {
        "alert_id": "bigint",
        "transaction_id": "bigint",
        **_string_columns("alert_status", "reviewed_by"),
        "reviewed_at": "timestamp_ntz",
        "created_at": "timestamp_ntz",
    },
    required=("alert_id", "transaction_id", "alert_status", "created_at"),
    rules={
        "alert_status": f"alert_status IN {ALERT_STATUSES}",
        "review": f"alert_status = '{OPEN}' OR reviewed_by IS NOT NULL AND reviewed_at IS NOT NULL",
    },
    unique=(("transaction_id",),),
    parents=(TRANSACTIONS,),
    defaults={"alert_status": f"'{OPEN}'", "created_at": "localtimestamp()"},
)

# For audits that apply stricter alert constraints than the store enforces.
STRICT_ALERTS = replace(
    ALERTS,
    rules={
        **ALERTS.rules,
        "unreviewed": f"alert_status <> '{OPEN}' OR reviewed_by IS NULL AND reviewed_at IS NULL",
        "reviewed_by": "trim(reviewed_by) <> ''",
    },
)

# Listed in dependency order, parents first. Alerts are derived from transactions, never loaded.
LOADED_TABLES = (CATEGORIES, CARDHOLDERS, CARDS, MERCHANTS, TRANSACTIONS)
STORED_TABLES = (*LOADED_TABLES, ALERTS)

# Reviews that closed an alert, at most one per alert. They are merged into the alerts on read.
REVIEWS = TableSchema(
    "alert_reviews",
    {
        "alert_id": "bigint",
        "transaction_id": "bigint",
        "command_id": "bigint",
        **_string_columns("alert_status", "reviewed_by"),
        "reviewed_at": "timestamp_ntz",
    },
)

# Inputs not yet applied to a store. Feed rows that share an arrival_no are redeliveries.
FEED = TableSchema("txn_feed", {"arrival_no": "bigint", **TRANSACTIONS.columns})

# Read schema that adds arrival_no, which is only populated for rows ingested from a feed.
TRANSACTIONS_WITH_ARRIVAL_NO = TableSchema(
    TRANSACTIONS.name, {**TRANSACTIONS.columns, **FEED.columns}
)

COMMANDS = TableSchema(
    "review_commands",
    {
        "command_id": "bigint",
        "alert_id": "bigint",
        **_string_columns("reviewer", "decision"),
        "command_ts": "timestamp_ntz",
    },
    required=("command_id", "command_ts"),
    defaults={"command_ts": "localtimestamp()"},
)

# Raw source files, read as strings. row_no is a record's zero-based position in its file.
# Only the columns used by the load are listed; a file may have more.
RAW_USERS = TableSchema(
    "raw_users",
    {
        "row_no": "bigint",
        **_string_columns(
            "current_age", "gender", "city", "state", "zipcode", "latitude", "longitude"
        ),
        **_string_columns("yearly_income", "total_debt", "fico_score"),
    },
)

RAW_CARDS = TableSchema(
    "raw_cards",
    {
        "row_no": "bigint",
        **_string_columns(
            "user_no", "card_index", "card_brand", "card_type", "card_number", "expires"
        ),
        **_string_columns("has_chip", "credit_limit"),
    },
)

RAW_TRANSACTIONS = TableSchema(
    "raw_transactions",
    {
        "row_no": "bigint",
        **_string_columns(
            "user_no", "card_index", "txn_year", "txn_month", "txn_day", "txn_time"
        ),
        **_string_columns(
            "amount",
            "use_chip",
            "merchant_name",
            "merchant_city",
            "merchant_state",
            "zip",
        ),
        **_string_columns("mcc", "errors", "is_fraud"),
    },
)
