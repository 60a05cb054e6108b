"""DuckDB reference queries for the dashboard plans."""

from cardrisk.plans.common_sql import FRAUD_COUNT, monthly_summary, percent, total


def kpis(transactions: str, alerts: str) -> str:
    return f"""
SELECT count(*) AS txns, {FRAUD_COUNT} AS fraud,
       coalesce({percent(FRAUD_COUNT, places=1)}, 0)::DECIMAL(4,1) AS fraud_pct,
       {total()} AS volume,
       (SELECT count(*) FILTER (alert_status = 'OPEN') FROM {alerts}) AS open_alerts
FROM {transactions}
"""


def ranked_queue(transactions: str, alerts: str) -> str:
    return f"""
SELECT (row_number() OVER (ORDER BY alert_status <> 'OPEN', created_at DESC, alert_id))::INT
           AS line_no,
       alert_id, alert_status, txn_timestamp, amount, merchant_name, merchant_state, customer_id
FROM {alerts} JOIN {transactions} USING (transaction_id) JOIN merchants USING (merchant_id)
     JOIN cards USING (card_id) JOIN cardholders USING (customer_id)
QUALIFY line_no <= 100
"""


_RANKED_QUEUE = ranked_queue("card_transactions", "fraud_alerts")

_RANKED_SUMMARY = f"""
SELECT *, (row_number() OVER (
    ORDER BY month DESC, txn_count DESC, merchant_state NULLS LAST))::INT AS line_no
FROM ({monthly_summary()}) QUALIFY line_no <= 15
"""

PORTFOLIO_KPIS = kpis("card_transactions", "fraud_alerts")

LATEST_MONTHLY_SUMMARY = (
    f"SELECT * EXCLUDE (line_no) FROM ({_RANKED_SUMMARY})\nORDER BY line_no"
)

ALERT_QUEUE = f"SELECT * EXCLUDE (line_no) FROM ({_RANKED_QUEUE})\nORDER BY line_no"

OPEN_ALERT_QUEUE = """
SELECT alert_id, created_at, transaction_id, amount, merchant_name, customer_id
FROM fraud_alerts JOIN card_transactions USING (transaction_id)
     JOIN merchants USING (merchant_id) JOIN cards USING (card_id)
WHERE alert_status = 'OPEN'
ORDER BY created_at DESC, alert_id LIMIT 100
"""

DASHBOARD_SNAPSHOT = f"""
SELECT panel, line_no, month, merchant_state, txn_count, fraud_count, fraud_pct, amount,
       open_alerts, alert_id, alert_status, txn_timestamp, merchant_name, customer_id
FROM (
    SELECT 'kpis' AS panel, 1 AS line_no, txns AS txn_count, fraud AS fraud_count, fraud_pct,
           volume AS amount, open_alerts
    FROM ({PORTFOLIO_KPIS})
    UNION ALL BY NAME
    SELECT 'monthly' AS panel, total_amount AS amount, * FROM ({_RANKED_SUMMARY})
    UNION ALL BY NAME
    SELECT 'alerts' AS panel, * FROM ({_RANKED_QUEUE})
)
"""
