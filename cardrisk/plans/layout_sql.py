"""DuckDB SQL for the expected results of each storage layout.

Shard numbers depend on Spark's hash function, so the queries for the two sharded layouts omit them.
"""

from cardrisk.plans.common_sql import FIRST_ALERTS_SQL, MONTH, total

_IN_RANGE = "txn_timestamp >= '2025-07-01' AND txn_timestamp < '2025-08-01'"

_TRANSACTIONS_WITH_ALERT_COUNTS = """(
    SELECT card_transactions.*, count(alert_id) AS alerts,
           count(*) FILTER (alert_status = 'OPEN') AS waiting
    FROM card_transactions LEFT JOIN fraud_alerts USING (transaction_id) GROUP BY ALL
)"""

_ACTIVITY_AGGREGATES = f"""count(transaction_id) AS txn_count, {total()} AS total_amount,
       coalesce(sum(alerts), 0)::BIGINT AS alert_count"""

PARTITION_BY_MONTH = f"""
SELECT {MONTH} AS month, count(*) AS txn_count, {total()} AS total_amount,
       min(txn_timestamp) AS first_ts, max(txn_timestamp) AS last_ts,
       count(*) FILTER ({_IN_RANGE}) AS range_txns, {total(where=_IN_RANGE)} AS range_amount
FROM card_transactions GROUP BY ALL
"""

RETIRE_OLD_MONTHS = f"""
SELECT month, if(month > max(month) OVER () - INTERVAL 12 MONTH, 'live', 'archive') AS place,
       txn_count, total_amount, alert_count
FROM (SELECT {MONTH} AS month, {_ACTIVITY_AGGREGATES} FROM {_TRANSACTIONS_WITH_ALERT_COUNTS} GROUP BY ALL)
"""

CARD_TOTALS = f"""
SELECT card_id, customer_id, {_ACTIVITY_AGGREGATES}, coalesce(sum(waiting), 0)::BIGINT AS open_alerts
FROM cards FULL JOIN {_TRANSACTIONS_WITH_ALERT_COUNTS} USING (card_id) GROUP BY ALL
"""

CUSTOMER_TOTALS = f"""
SELECT customer_id, state, count(DISTINCT card_id) AS card_count, {_ACTIVITY_AGGREGATES}
FROM cardholders FULL JOIN cards USING (customer_id) LEFT JOIN {_TRANSACTIONS_WITH_ALERT_COUNTS} USING (card_id)
GROUP BY ALL
"""

EXPAND_TRANSACTIONS = """
WITH size AS (SELECT count(*) AS n, max(transaction_id) AS highest FROM card_transactions),
copies AS (SELECT *, unnest(generate_series(1, 5 * n // 2 - n)) AS k FROM size),
placed AS (
    SELECT *, row_number() OVER (ORDER BY transaction_id) - 1 AS place FROM card_transactions
)
SELECT * FROM card_transactions
UNION ALL
SELECT highest + k, card_id, merchant_id,
       txn_timestamp + to_days((k % 365)::INT) + to_minutes(k % 1440),
       amount, use_chip, is_fraud, error_flag
FROM copies JOIN placed ON place = (k - 1) % n
"""

SHARDED_CARD_LOOKUP = f"""
WITH lookups AS (
    (SELECT 'busiest' AS lookup, card_id FROM card_transactions
     GROUP BY card_id ORDER BY count(*) DESC, card_id LIMIT 1)
    UNION ALL
    (SELECT 'queue_head', card_id
     FROM fraud_alerts JOIN card_transactions USING (transaction_id)
          JOIN merchants USING (merchant_id) JOIN cards USING (card_id)
     WHERE alert_status = 'OPEN' ORDER BY created_at DESC, alert_id LIMIT 1)
)
SELECT lookup, row_number() OVER latest_first AS recency_rank, transaction_id, card_id,
       txn_timestamp, amount, is_fraud, customer_id, merchant_name, merchant_state,
       alert_id, alert_status
FROM lookups JOIN card_transactions USING (card_id) LEFT JOIN cards USING (card_id)
     LEFT JOIN merchants USING (merchant_id) LEFT JOIN {FIRST_ALERTS_SQL} USING (transaction_id)
WINDOW latest_first AS (PARTITION BY lookup ORDER BY txn_timestamp DESC, transaction_id)
"""
