"""DuckDB SQL for the batch workflow."""

from cardrisk.plans.common_sql import (
    ENTRY_METHODS,
    MONTH,
    TRANSACTION_COLUMNS,
    monthly_summary,
)

RAW_REVIEWER_EXPR = "reviewer"
DEFAULTED_REVIEWER_EXPR = "coalesce(nullif(reviewer, ''), 'analyst')"

# CTEs for the state of the store after the feed has been appended.
POST_APPEND_CTES = f"""
checked AS (
    SELECT DISTINCT *,
           CASE WHEN transaction_id IS NULL OR card_id IS NULL OR merchant_id IS NULL
                     OR txn_timestamp IS NULL OR amount IS NULL OR is_fraud IS NULL
                     OR error_flag IS NULL THEN 'missing_field'
                WHEN amount = 0 THEN 'zero_amount'
                WHEN use_chip NOT IN {ENTRY_METHODS} THEN 'bad_entry_method' END AS malformed,
           CASE WHEN card_id NOT IN (SELECT card_id FROM cards) THEN 'unknown_card'
                WHEN merchant_id NOT IN (SELECT merchant_id FROM merchants) THEN 'unknown_merchant'
           END AS orphaned
    FROM txn_feed
), accepted AS (
    SELECT * FROM checked ANTI JOIN card_transactions USING (transaction_id)
    WHERE malformed IS NULL AND orphaned IS NULL
    QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY transaction_id)
), all_transactions AS (
    SELECT *, false AS is_new FROM card_transactions
    UNION ALL SELECT {TRANSACTION_COLUMNS}, true FROM accepted
), new_alerts AS (
    SELECT (SELECT coalesce(max(alert_id), 0) FROM fraud_alerts)
               + row_number() OVER (ORDER BY arrival_no) AS alert_id,
           transaction_id, 'OPEN' AS alert_status, NULL::VARCHAR AS reviewed_by,
           NULL::TIMESTAMP AS reviewed_at, txn_timestamp AS created_at
    FROM accepted ANTI JOIN fraud_alerts USING (transaction_id) WHERE is_fraud
), all_alerts AS (FROM fraud_alerts UNION ALL FROM new_alerts)"""


def build_closing_reviews_sql(alerts_table: str, reviewer_expr: str) -> str:
    return f"""
SELECT alert_id, transaction_id, command_id, decision AS alert_status, {reviewer_expr} AS reviewed_by,
       command_ts AS reviewed_at
FROM review_commands JOIN {alerts_table} stored USING (alert_id)
WHERE stored.alert_status = 'OPEN' AND decision IN ('CONFIRMED', 'DISMISSED')
  AND {reviewer_expr} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY command_ts, command_id) = 1
"""


def build_reviewed_alerts_sql(alerts_table: str, reviewer_expr: str) -> str:
    return f"""
WITH closing AS ({build_closing_reviews_sql(alerts_table, reviewer_expr)})
SELECT * FROM {alerts_table} ANTI JOIN closing USING (alert_id)
UNION ALL
SELECT closing.* EXCLUDE (command_id), created_at FROM closing JOIN {alerts_table} USING (alert_id)
"""


def _build_outcome_sql(reviewer_expr: str) -> str:
    return f"""
CASE WHEN coalesce(decision, '') NOT IN ('CONFIRMED', 'DISMISSED') THEN 'invalid_decision'
     WHEN alert_status IS NULL THEN 'not_found'
     WHEN alert_status <> 'OPEN'
          OR bool_or(decision IN ('CONFIRMED', 'DISMISSED') AND {reviewer_expr} IS NOT NULL)
             OVER earlier THEN 'already_reviewed'
     WHEN {reviewer_expr} IS NULL THEN 'missing_reviewer' ELSE 'applied' END"""


APPEND_OUTCOMES = f"""
WITH {POST_APPEND_CTES}
SELECT checked.arrival_no, transaction_id,
       CASE WHEN checked.malformed IS NOT NULL THEN checked.malformed
            WHEN transaction_id IN (SELECT transaction_id FROM card_transactions)
                 OR accepted.arrival_no < checked.arrival_no THEN 'duplicate_id'
            ELSE coalesce(checked.orphaned, 'accepted') END AS outcome
FROM checked LEFT JOIN accepted USING (transaction_id)
"""

APPEND_TRANSACTIONS = f"WITH {POST_APPEND_CTES} SELECT * FROM all_transactions"

OPEN_ALERTS = f"WITH {POST_APPEND_CTES} SELECT * FROM new_alerts"

REVIEW_ALERTS = build_reviewed_alerts_sql("fraud_alerts", RAW_REVIEWER_EXPR)

REVIEW_OUTCOMES = f"""
SELECT command_id, alert_id, {_build_outcome_sql(RAW_REVIEWER_EXPR)} AS outcome,
       {_build_outcome_sql(DEFAULTED_REVIEWER_EXPR)} AS form_outcome
FROM review_commands LEFT JOIN fraud_alerts USING (alert_id)
WINDOW earlier AS (PARTITION BY alert_id ORDER BY command_ts, command_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

ALERT_LIFECYCLE = f"""
WITH {POST_APPEND_CTES}, final AS ({build_reviewed_alerts_sql("all_alerts", DEFAULTED_REVIEWER_EXPR)})
SELECT final.*, alert_id IN (SELECT alert_id FROM new_alerts) AS is_new,
       amount, merchant_name, customer_id
FROM final LEFT JOIN all_transactions USING (transaction_id)
     LEFT JOIN merchants USING (merchant_id) LEFT JOIN cards USING (card_id)
"""

REFRESH_MONTHLY_SUMMARY = f"""
WITH {POST_APPEND_CTES}
SELECT *, month IN (SELECT {MONTH} FROM accepted) AS refreshed
FROM ({monthly_summary("all_transactions")})
"""

COMPACT_STORE = f"""
WITH {POST_APPEND_CTES}, final AS ({build_reviewed_alerts_sql("all_alerts", RAW_REVIEWER_EXPR)})
SELECT 'card_transactions' AS table_name, transaction_id AS row_id, {TRANSACTION_COLUMNS}
FROM all_transactions
UNION ALL BY NAME SELECT 'fraud_alerts' AS table_name, alert_id AS row_id, * FROM final
"""
