"""DuckDB SQL for the ingestion steps. Numbers are parsed exactly to 18 decimal places."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"


def _strip_whitespace(expr: str) -> str:
    return f"regexp_replace(coalesce({expr}, ''), '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def _extract_number(expr: str) -> str:
    pattern = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    return f"regexp_extract({_strip_whitespace(expr)}, '{pattern}')"


def _parse_decimal(expr: str) -> str:
    return f"try_cast({_extract_number(expr)} AS DECIMAL(38,18))"


def _parse_integer(expr: str, sql_type: str = "INT") -> str:
    return f"try_cast(if({_parse_decimal(expr)} % 1 = 0, {_parse_decimal(expr)}, NULL) AS {sql_type})"


def _parse_money(expr: str, precision: int) -> str:
    cleaned = f"regexp_replace({expr}, '[$,]', '', 'g')"
    return f"try_cast(round({_parse_decimal(cleaned)}, 2) AS DECIMAL({precision},2))"


def _parse_boolean(expr: str) -> str:
    normalized = f"lower({_strip_whitespace(expr)})"
    return f"""CASE WHEN {normalized} IN ('yes', 'true', 'y') THEN true
                    WHEN {normalized} IN ('no', 'false', 'n') THEN false END"""


def _clean_text(expr: str) -> str:
    return f"coalesce(nullif({_strip_whitespace(expr)}, 'nan'), '')"


NORMALIZE_COLUMNS = f"""
SELECT row_no, {_parse_integer("user_no", "BIGINT")} AS user_no, {_parse_integer("card_index")} AS card_index,
       {_parse_integer("txn_year")} AS txn_year, {_parse_integer("txn_month")} AS txn_month,
       {_parse_integer("txn_day")} AS txn_day, if(isfinite(code), code, NULL) AS mcc,
       {_parse_money("amount", 12)} AS amount, {_parse_boolean("is_fraud")} AS is_fraud,
       {_clean_text("errors")} <> '' AS errors
FROM (SELECT *, try_cast({_extract_number("mcc")} AS DOUBLE) AS code FROM raw_transactions)
"""

SAMPLE_HEAD = "SELECT * FROM raw_transactions QUALIFY row_number() OVER (ORDER BY row_no) <= 200000"

INGEST_CUSTOMERS = f"""
SELECT row_no AS customer_id, {_parse_integer("current_age")} AS current_age,
       nullif(gender, '') AS gender, nullif(city, '') AS city, nullif(state, '') AS state,
       nullif(zipcode, '') AS zipcode,
       try_cast(round({_parse_decimal("latitude")}, 6) AS DECIMAL(9,6)) AS latitude,
       try_cast(round({_parse_decimal("longitude")}, 6) AS DECIMAL(9,6)) AS longitude,
       {_parse_money("yearly_income", 14)} AS yearly_income, {_parse_money("total_debt", 14)} AS total_debt,
       {_parse_integer("fico_score")} AS fico_score
FROM raw_users
"""

INGEST_CARDS = f"""
SELECT row_no + 1 AS card_id, {_parse_integer("user_no", "BIGINT")} AS customer_id,
       {_parse_integer("card_index")} AS card_index,
       coalesce(nullif(card_brand, ''), 'Unknown') AS card_brand,
       coalesce(nullif(card_type, ''), 'Credit') AS card_type,
       '****' || right(coalesce(card_number, ''), 4) AS card_number_masked,
       nullif(expires, '') AS expires, coalesce({_parse_boolean("has_chip")}, false) AS has_chip,
       {_parse_money("credit_limit", 14)} AS credit_limit
FROM raw_cards
"""

_PARSED_TIMESTAMP = """
CASE WHEN txn_year SIMILAR TO '[0-9]{4}' AND txn_year <> '0000'
          AND txn_month SIMILAR TO '[0-9]{1,2}' AND txn_day SIMILAR TO '[0-9]{1,2}'
          AND txn_time SIMILAR TO '([01]?[0-9]|2[0-3]):[0-5]?[0-9]'
     THEN try_strptime(concat_ws(' ', txn_year, txn_month, txn_day, txn_time), '%Y %m %d %H:%M')
END"""

_PARSED_LINES = f"""
SELECT row_no, {_parse_integer("user_no", "BIGINT")} AS customer_id,
       {_parse_integer("card_index")} AS card_index, {_PARSED_TIMESTAMP} AS txn_timestamp,
       {_parse_money("amount", 12)} AS amount, nullif(use_chip, '') AS use_chip,
       {_clean_text("merchant_name")} AS name, {_clean_text("merchant_city")} AS city,
       {_clean_text("merchant_state")} AS state, {_clean_text("zip")} AS zip,
       coalesce(try_cast(trunc({_parse_decimal("mcc")}) AS BIGINT), 9999) AS mcc,
       {_parse_boolean("is_fraud")} AS is_fraud, {_clean_text("errors")} <> '' AS error_flag
FROM raw_transactions
"""


def ingest_ctes(cards: str = INGEST_CARDS, customers: str = INGEST_CUSTOMERS) -> str:
    """Return CTEs for the parsed rows and for each output table, named ``built_<table>``."""
    return f"""
lines AS MATERIALIZED ({_PARSED_LINES}),
built_cards AS ({cards}),
built_cardholders AS ({customers}),
built_merchant_categories AS (
    SELECT DISTINCT mcc, coalesce(category_description, 'MCC ' || mcc) AS category_description
    FROM lines LEFT JOIN merchant_categories USING (mcc)
), shops AS (
    SELECT row_number() OVER (ORDER BY min(row_no)) AS merchant_id, name, city, state, zip, mcc
    FROM lines GROUP BY name, city, state, zip, mcc
), built_merchants AS (
    SELECT merchant_id, if(name = '', 'Unknown Merchant', name) AS merchant_name,
           nullif(city, '') AS merchant_city, nullif(state, '') AS merchant_state,
           nullif(zip, '') AS zip, mcc
    FROM shops
), judged AS (
    SELECT *, CASE WHEN card_id IS NULL THEN 'unknown_card'
                   WHEN txn_timestamp IS NULL THEN 'bad_time' WHEN amount IS NULL THEN 'bad_amount'
                   WHEN amount = 0 THEN 'zero_amount' WHEN is_fraud IS NULL THEN 'bad_label'
              END AS reason
    FROM lines LEFT JOIN (
        SELECT customer_id, card_index, max(card_id) AS card_id FROM built_cards GROUP BY ALL
    ) USING (customer_id, card_index)
), built_card_transactions AS (
    SELECT row_no + 1 AS transaction_id, card_id, merchant_id, txn_timestamp, amount, use_chip,
           is_fraud, error_flag
    FROM judged JOIN shops USING (name, city, state, zip, mcc) WHERE reason IS NULL
), built_fraud_alerts AS (
    SELECT row_number() OVER (ORDER BY transaction_id) AS alert_id, transaction_id
    FROM built_card_transactions WHERE is_fraud
)"""


BUILD_CATEGORIES = f"WITH {ingest_ctes()} SELECT * FROM built_merchant_categories"

BUILD_MERCHANTS = f"WITH {ingest_ctes()} SELECT * FROM built_merchants"

BUILD_TRANSACTIONS = f"WITH {ingest_ctes()} SELECT * FROM built_card_transactions"

REJECTED_TRANSACTIONS = f"""
WITH {ingest_ctes()}
SELECT row_no, reason, raw.user_no, raw.card_index, raw.amount, raw.is_fraud
FROM judged JOIN raw_transactions raw USING (row_no) WHERE reason IS NOT NULL
"""

LOAD_DRY_RUN = f"""
WITH {ingest_ctes()}, sizes AS (
    SELECT (SELECT count(*) FROM built_merchant_categories) AS categories,
           (SELECT count(*) FROM raw_users) AS customers, (SELECT count(*) FROM raw_cards) AS cards,
           (SELECT count(*) FROM built_merchants) AS merchants,
           (SELECT count(*) FROM built_card_transactions) AS transactions,
           (SELECT count(*) FROM built_fraud_alerts) AS alerts,
           (SELECT count(reason) FROM judged) AS rejected
)
SELECT *, if(transactions = 0, 0, alerts / transactions) AS fraud_share FROM sizes
"""
