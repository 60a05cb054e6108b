"""DuckDB SQL for the data quality checks and the quarantine-and-repair job."""

from cardrisk.plans.common_sql import ENTRY_METHODS, FRAUD_COUNT, MONTH, total

PRIMARY_KEYS = {
    "merchant_categories": "mcc",
    "cardholders": "customer_id",
    "cards": "card_id",
    "merchants": "merchant_id",
    "card_transactions": "transaction_id",
    "fraud_alerts": "alert_id",
}

# Each entry is (table, rule name, SQL condition matching the rows that violate the rule).
_RULE_VIOLATIONS = (
    ("merchant_categories", "mcc", "mcc < 1 OR mcc > 9999"),
    ("cardholders", "current_age", "current_age < 18 OR current_age > 120"),
    ("cardholders", "state", "length(state) > 2"),
    ("cardholders", "latitude", "abs(latitude) > 90"),
    ("cardholders", "longitude", "abs(longitude) > 180"),
    ("cardholders", "yearly_income", "yearly_income < 0"),
    ("cardholders", "total_debt", "total_debt < 0"),
    ("cardholders", "fico_score", "fico_score < 300 OR fico_score > 850"),
    ("cards", "customer_id", "customer_id IS NULL"),
    ("cards", "card_index", "card_index IS NULL"),
    ("cards", "card_type", "card_type NOT IN ('Credit', 'Debit', 'Debit (Prepaid)')"),
    ("cards", "card_number_masked", "length(card_number_masked) > 8"),
    ("cards", "expires", "length(expires) > 7"),
    ("cards", "credit_limit", "credit_limit < 0"),
    ("merchants", "merchant_state", "length(merchant_state) > 2"),
    ("card_transactions", "amount", "amount = 0"),
    ("card_transactions", "use_chip", f"use_chip NOT IN {ENTRY_METHODS}"),
    (
        "fraud_alerts",
        "alert_status",
        "alert_status NOT IN ('OPEN', 'CONFIRMED', 'DISMISSED')",
    ),
    (
        "fraud_alerts",
        "review",
        "alert_status <> 'OPEN' AND (reviewed_by IS NULL OR reviewed_at IS NULL)",
    ),
)

_FOREIGN_KEYS = (
    ("cards", "cardholders"),
    ("merchants", "merchant_categories"),
    ("card_transactions", "cards"),
    ("card_transactions", "merchants"),
    ("fraud_alerts", "card_transactions"),
)


def _rule_checks(prefix: str = "", skip: str = "") -> str:
    return "\nUNION ALL ".join(
        f"""SELECT '{table}' AS table_name, {PRIMARY_KEYS[table]} AS row_id, '{rule}' AS rule
            FROM {prefix}{table} WHERE {condition}"""
        for table, rule, condition in _RULE_VIOLATIONS
        if table != skip
    )


def _foreign_key_checks(prefix: str = "", skip: str = "") -> str:
    return "\nUNION ALL ".join(
        f"""SELECT '{table}' AS table_name, {PRIMARY_KEYS[table]} AS row_id,
                   '{PRIMARY_KEYS[parent]}' AS column_name, {PRIMARY_KEYS[parent]} AS missing_id
            FROM {prefix}{table} ANTI JOIN {prefix}{parent} USING ({PRIMARY_KEYS[parent]})"""
        for table, parent in _FOREIGN_KEYS
        if table != skip
    )


def breaking_rows(prefix: str = "") -> str:
    """Build SQL for the distinct invalid rows that block loading the five ``<prefix><table>`` tables."""
    return f"""
SELECT table_name, row_id FROM ({_rule_checks(prefix, skip="fraud_alerts")})
UNION SELECT table_name, row_id FROM ({_foreign_key_checks(prefix, skip="fraud_alerts")})
UNION SELECT 'cards', card_id FROM {prefix}cards
      QUALIFY count(*) OVER (PARTITION BY customer_id, card_index) > 1
"""


CHECK_ROWS = _rule_checks()

CHECK_REFERENCES = _foreign_key_checks()

_KEY_VALUES = "\nUNION ALL ".join(
    f"SELECT '{table}', '{key}', concat_ws(',', {key}) FROM {table}"
    for table, key in (
        *PRIMARY_KEYS.items(),
        ("cards", "customer_id,card_index"),
        ("fraud_alerts", "transaction_id"),
    )
)

CHECK_UNIQUE = f"""
SELECT *, count(*) AS row_count FROM ({_KEY_VALUES}) held(table_name, key_name, key_value)
GROUP BY ALL HAVING row_count > 1
UNION ALL
SELECT 'txn_feed', 'transaction_id', transaction_id::VARCHAR,
       count(DISTINCT arrival_no) + count(DISTINCT stored.transaction_id) AS row_count
FROM txn_feed LEFT JOIN card_transactions stored USING (transaction_id)
WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING row_count > 1
"""

RECONCILE_ALERTS = f"""
WITH named AS (
    SELECT is_fraud,
           (SELECT count(*) FROM fraud_alerts WHERE transaction_id = t.transaction_id) AS n
    FROM card_transactions t
), counts AS (
    SELECT {FRAUD_COUNT} AS fraud_txns, (SELECT count(*) FROM fraud_alerts) AS alerts,
           count(*) FILTER (is_fraud AND n = 0) AS fraud_without_alert,
           count(*) FILTER (is_fraud AND n > 1) AS fraud_with_several,
           count(*) FILTER (NOT is_fraud AND n > 0) AS legit_with_alert,
           (SELECT count(*) FROM fraud_alerts ANTI JOIN card_transactions USING (transaction_id))
               AS alerts_without_txn
    FROM named
)
SELECT *, fraud_txns = alerts AS counts_match,
       fraud_without_alert + fraud_with_several + legit_with_alert + alerts_without_txn = 0
           AS passed
FROM counts
"""

RECONCILE_SUMMARY = f"""
WITH totals AS (
    SELECT {MONTH} AS month, count(*) AS base_txns, {total()} AS base_amount,
           {FRAUD_COUNT} AS base_fraud, count(mcc) AS summary_txns,
           {total(where="mcc IS NOT NULL")} AS summary_amount,
           count(mcc) FILTER (is_fraud) AS summary_fraud
    FROM card_transactions LEFT JOIN merchants USING (merchant_id) GROUP BY ALL
)
SELECT *, (base_txns, base_amount, base_fraud) = (summary_txns, summary_amount, summary_fraud)
              AS matches
FROM totals
"""

VALIDATE_STORE = f"""
WITH pairing AS ({RECONCILE_ALERTS})
SELECT *, violations = 0 AS passed FROM (
    SELECT 'alert_count', abs(alerts - fraud_txns) FROM pairing
    UNION ALL SELECT 'no_legitimate_alert', legit_with_alert FROM pairing
    UNION ALL SELECT 'one_alert_per_fraud', fraud_without_alert + fraud_with_several FROM pairing
    UNION ALL SELECT 'summary_reconciles', count(*) FROM ({RECONCILE_SUMMARY}) WHERE NOT matches
    UNION ALL SELECT 'no_orphans', count(DISTINCT row_id) FROM ({CHECK_REFERENCES})
              WHERE table_name = 'card_transactions'
) checks(check_name, violations)
"""


def _quarantine_actions(
    table: str, *extra_cases: str, source: str | None = None
) -> str:
    missing_parent_cases = (
        f"""WHEN {PRIMARY_KEYS[parent]} NOT IN (SELECT {PRIMARY_KEYS[parent]} FROM judged_{parent}
                                        WHERE action IS NULL) THEN 'parent'"""
        for child, parent in _FOREIGN_KEYS
        if child == table
    )
    return f"""
    SELECT *, CASE WHEN {PRIMARY_KEYS[table]} IN (SELECT row_id FROM broken WHERE table_name = '{table}')
                   THEN 'rule' {" ".join((*missing_parent_cases, *extra_cases))} END AS action
    FROM {source or table}"""


def _flag_duplicates(table: str, key: str, actions_sql: str) -> str:
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {key}, action ORDER BY {PRIMARY_KEYS[table]})"
    )
    return f"""
    SELECT * REPLACE (coalesce(action, if({row_number_expr} > 1, 'duplicate', NULL)) AS action)
    FROM ({actions_sql})"""


_ALERT_QUARANTINE_ACTIONS = _quarantine_actions(
    "fraud_alerts",
    "WHEN NOT is_fraud THEN 'not_fraud'",
    source="fraud_alerts LEFT JOIN card_transactions USING (transaction_id)",
)

_QUARANTINED_ROWS = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {key} AS row_id, action
        FROM judged_{table} WHERE action IS NOT NULL"""
    for table, key in PRIMARY_KEYS.items()
)

QUARANTINE_AND_REPAIR = f"""
WITH broken AS ({CHECK_ROWS}),
judged_merchant_categories AS ({_quarantine_actions("merchant_categories")}),
judged_cardholders AS ({_quarantine_actions("cardholders")}),
judged_cards AS ({_flag_duplicates("cards", "customer_id, card_index", _quarantine_actions("cards"))}),
judged_merchants AS ({_quarantine_actions("merchants")}),
judged_card_transactions AS ({_quarantine_actions("card_transactions")}),
judged_fraud_alerts AS ({_flag_duplicates("fraud_alerts", "transaction_id", _ALERT_QUARANTINE_ACTIONS)})
{_QUARANTINED_ROWS}
UNION ALL
SELECT 'card_transactions', transaction_id, 'alert_opened' FROM judged_card_transactions
WHERE action IS NULL AND is_fraud
  AND transaction_id NOT IN (SELECT transaction_id FROM judged_fraud_alerts WHERE action IS NULL)
"""
