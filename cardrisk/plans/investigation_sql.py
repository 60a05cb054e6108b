"""DuckDB SQL for the investigation queries."""

from cardrisk.plans.common_sql import (
    FIRST_ALERTS_SQL,
    RECENT_START,
    TRANSACTION_COLUMNS,
)


def _most_frequent(key: str, select_expr: str) -> str:
    return f"""(
    SELECT {select_expr} FROM card_transactions GROUP BY {key} ORDER BY count(*) DESC, {key} LIMIT 1)"""


INVESTIGATION_PARAMETERS = f"""
SELECT {_most_frequent("card_id", "card_id")} AS card_id,
       {_most_frequent("card_id", "count(*)")} AS card_txns,
       {_most_frequent("merchant_id", "merchant_id")} AS merchant_id,
       {_most_frequent("merchant_id", "count(*)")} AS merchant_txns,
       min(txn_timestamp) AS min_ts, max(txn_timestamp) AS max_ts,
       greatest(min_ts, max_ts - INTERVAL 90 DAY) AS recent_start
FROM card_transactions
"""

CARD_HISTORY = f"""
SELECT transaction_id, txn_timestamp, amount, is_fraud, merchant_name, merchant_state
FROM card_transactions JOIN merchants USING (merchant_id)
WHERE card_id = {_most_frequent("card_id", "card_id")}
ORDER BY txn_timestamp DESC, transaction_id LIMIT 100
"""

MERCHANT_HISTORY = f"""
SELECT transaction_id, txn_timestamp, amount, is_fraud, card_id
FROM card_transactions
WHERE merchant_id = {_most_frequent("merchant_id", "merchant_id")}
ORDER BY txn_timestamp DESC, transaction_id LIMIT 100
"""

RECENT_FRAUD = f"""
SELECT transaction_id, txn_timestamp, amount, customer_id, merchant_name, merchant_state
FROM card_transactions JOIN cards USING (card_id) JOIN merchants USING (merchant_id)
WHERE is_fraud AND txn_timestamp >= {RECENT_START}
ORDER BY txn_timestamp DESC, transaction_id LIMIT 100
"""

CUSTOMER_HISTORY = """
SELECT customer_id, (row_number() OVER latest_first)::INT AS recency_rank,
       transaction_id, card_id, merchant_id, txn_timestamp, amount, is_fraud
FROM card_transactions JOIN cards USING (card_id)
WINDOW latest_first AS (PARTITION BY customer_id ORDER BY txn_timestamp DESC, transaction_id)
QUALIFY recency_rank <= 100
"""

CARD_INVESTIGATION = f"""
SELECT card_id,
       row_number() OVER (PARTITION BY card_id ORDER BY txn_timestamp, transaction_id) AS fraud_no,
       transaction_id, txn_timestamp, amount, merchant_name, merchant_state,
       alert_id, alert_status, reviewed_by
FROM card_transactions LEFT JOIN merchants USING (merchant_id)
     LEFT JOIN {FIRST_ALERTS_SQL} USING (transaction_id)
WHERE is_fraud
"""

ENRICHED_TRANSACTIONS = f"""
SELECT {TRANSACTION_COLUMNS},
       customer_id, card_brand, card_type, state AS customer_state, fico_score,
       merchant_name, merchant_state, mcc, category_description, alert_id, alert_status
FROM card_transactions LEFT JOIN cards USING (card_id) LEFT JOIN cardholders USING (customer_id)
     LEFT JOIN merchants USING (merchant_id) LEFT JOIN merchant_categories USING (mcc)
     LEFT JOIN {FIRST_ALERTS_SQL} USING (transaction_id)
"""
