"""DuckDB SQL for the analytical reports."""

from cardrisk.plans.common_sql import (
    FRAUD_COUNT,
    MONTH,
    RECENT_START,
    monthly_summary,
    percent,
    rounded_quotient,
    total,
)

MONTHLY_FRAUD_SUMMARY = monthly_summary()

FRAUD_RATE_CHANGE = f"""
SELECT month, merchant_state, txn_count, fraud_pct,
       (fraud_pct - lag(fraud_pct) OVER series)::DECIMAL(5,2) AS fraud_pct_change
FROM ({MONTHLY_FRAUD_SUMMARY})
WINDOW series AS (PARTITION BY merchant_state ORDER BY month)
ORDER BY merchant_state NULLS LAST, month
"""

MONTHLY_TREND = f"""
SELECT {MONTH} AS month, count(*) AS txn_count, {total()} AS total_amount,
       {FRAUD_COUNT} AS fraud_count, {percent(FRAUD_COUNT)} AS fraud_pct
FROM card_transactions SEMI JOIN merchants USING (merchant_id)
GROUP BY ALL
"""

_RECENT_TRANSACTIONS = (
    f"(SELECT * FROM card_transactions WHERE txn_timestamp >= {RECENT_START})"
)

MONTHLY_STATE_REPORT = f"""
SELECT * EXCLUDE (fraud_pct) FROM ({monthly_summary(_RECENT_TRANSACTIONS)})
ORDER BY month, merchant_state NULLS LAST
"""

TOP_FRAUD_MERCHANTS = f"""
WITH losses AS (
    SELECT {MONTH} AS month, merchant_id, count(*) AS n, {total()} AS lost
    FROM card_transactions WHERE is_fraud GROUP BY ALL
)
SELECT month, merchant_name, merchant_state, n AS fraud_txn_count, lost AS fraud_dollar_amount,
       (row_number() OVER (PARTITION BY month ORDER BY lost DESC, merchant_id))::INT AS fraud_rank
FROM losses JOIN merchants USING (merchant_id)
QUALIFY fraud_rank <= 5
ORDER BY month, fraud_rank
"""

GLOBAL_TOP_MERCHANTS = f"""
WITH losses AS (
    SELECT merchant_id, count(*) AS n, {total()} AS lost
    FROM card_transactions WHERE is_fraud GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY lost DESC, merchant_id))::INT AS fraud_rank, merchant_id,
       merchant_name, merchant_state, n AS fraud_txn_count, lost AS fraud_dollar_amount
FROM losses JOIN merchants USING (merchant_id)
QUALIFY fraud_rank <= 100
ORDER BY fraud_rank
"""

_FRAUD_TOTALS = f"""count(*) AS txn_count, {FRAUD_COUNT} AS fraud_count,
       {total(where="is_fraud")} AS fraud_amount, {percent(FRAUD_COUNT)} AS fraud_pct"""

FRAUD_BY_STATE = f"""
SELECT merchant_state, {_FRAUD_TOTALS}
FROM card_transactions JOIN merchants USING (merchant_id)
GROUP BY ALL
"""

FRAUD_BY_CATEGORY = f"""
SELECT mcc, category_description, {_FRAUD_TOTALS}
FROM card_transactions JOIN merchants USING (merchant_id) JOIN merchant_categories USING (mcc)
GROUP BY ALL
"""

REFUNDS_BY_CATEGORY = f"""
WITH sides AS (
    SELECT category_description,
           if(amount < 0, amount, NULL) AS refund, if(amount > 0, amount, NULL) AS purchase
    FROM card_transactions JOIN merchants USING (merchant_id) JOIN merchant_categories USING (mcc)
)
SELECT category_description, count(refund) AS return_count, count(purchase) AS purchase_count,
       sum(refund)::DECIMAL(22,2) AS total_refund_amount,
       sum(purchase)::DECIMAL(22,2) AS total_purchase_amount,
       {percent("count(refund)")} AS return_rate_pct
FROM sides GROUP BY ALL HAVING return_count > 0
ORDER BY return_count DESC, category_description
"""

MERCHANT_RISK_SCORECARD = f"""
WITH marked AS (
    SELECT *, transaction_id IN (
        SELECT transaction_id FROM fraud_alerts WHERE alert_status = 'CONFIRMED') AS confirmed
    FROM card_transactions JOIN merchants USING (merchant_id)
), scores AS (
    SELECT merchant_id, mcc, count(*) AS txn_count, count(DISTINCT card_id) AS card_count,
           count(*) FILTER (amount < 0) AS refund_count, {FRAUD_COUNT} AS fraud_count,
           {total(where="confirmed")} AS confirmed_amount, {percent(FRAUD_COUNT)} AS fraud_pct
    FROM marked GROUP BY ALL
)
SELECT *, fraud_count / txn_count
          / nullif(sum(fraud_count) OVER category / sum(txn_count) OVER category, 0)
              AS category_lift
FROM scores WINDOW category AS (PARTITION BY mcc)
"""

SPEND_SPIKES = f"""
WITH monthly AS (
    SELECT customer_id, {MONTH} AS month, {total()} AS monthly_spend
    FROM card_transactions JOIN cards USING (card_id) WHERE amount > 0 GROUP BY ALL
), overall AS (
    SELECT customer_id, sum(monthly_spend) AS spend, count(*) AS n FROM monthly GROUP BY ALL
)
SELECT customer_id, city, state, month, monthly_spend, spend::DOUBLE / n AS avg_monthly_spend
FROM monthly JOIN overall USING (customer_id) JOIN cardholders USING (customer_id)
WHERE monthly_spend * n > 2 * spend
ORDER BY month, monthly_spend DESC, customer_id
"""

SPEND_INCOME_TOP_DECILE = f"""
WITH spenders AS (
    SELECT customer_id, city, state, yearly_income,
           (sum(amount) FILTER (amount > 0))::DECIMAL(22,2) AS total_spend
    FROM card_transactions JOIN cards USING (card_id) JOIN cardholders USING (customer_id)
    WHERE yearly_income IS NOT NULL GROUP BY ALL
), scaled AS (
    SELECT *, (total_spend * 100)::HUGEINT * 1000000000000000 AS top,
           nullif((yearly_income * 100)::HUGEINT, 0) AS bottom
    FROM spenders
), placed AS (
    SELECT *, row_number() OVER (
        ORDER BY top // bottom DESC NULLS FIRST, top % bottom * 1000000000000000 // bottom DESC,
                 customer_id) AS place
    FROM scaled
)
SELECT customer_id, city, state, yearly_income, total_spend,
       {rounded_quotient("total_spend", "yearly_income", 4)}::DECIMAL(26,4) AS spend_income_ratio,
       1 AS decile
FROM placed WHERE place <= (SELECT ceil(count(*) / 10) FROM spenders)
ORDER BY place
"""

CARD_CHANNEL_RISK = f"""
SELECT card_type, use_chip, count(*) AS total_txns, {FRAUD_COUNT} AS fraud_txns,
       {percent(FRAUD_COUNT)} AS fraud_rate_pct,
       {rounded_quotient(total(), "count(*)")}::DECIMAL(12,2) AS avg_txn_amount,
       {rounded_quotient(total(where="is_fraud"), FRAUD_COUNT)}::DECIMAL(12,2) AS avg_fraud_amount
FROM card_transactions JOIN cards USING (card_id)
GROUP BY ALL
ORDER BY fraud_rate_pct DESC, card_type, use_chip NULLS LAST
"""

CROSS_STATE_FRAUD = f"""
SELECT state AS customer_home_state, merchant_state, count(*) AS total_txns,
       {FRAUD_COUNT} AS fraud_txns, {percent(FRAUD_COUNT)} AS fraud_rate_pct,
       {rounded_quotient(total(), "count(*)")}::DECIMAL(12,2) AS avg_amount
FROM card_transactions JOIN merchants USING (merchant_id)
     JOIN cards USING (card_id) JOIN cardholders USING (customer_id)
WHERE state <> merchant_state
GROUP BY ALL HAVING total_txns >= 3
ORDER BY fraud_rate_pct DESC, total_txns DESC, customer_home_state, merchant_state
"""

_WAIT_MICROS = "epoch_us(reviewed_at) - epoch_us(created_at)"

ALERT_WORKFLOW_REPORT = f"""
WITH cases AS (
    SELECT *, {_WAIT_MICROS} AS wait FROM fraud_alerts JOIN card_transactions USING (transaction_id)
)
SELECT alert_status, count(*) AS alert_count,
       {rounded_quotient(total(), "count(*)")}::DECIMAL(12,2) AS avg_fraud_amount,
       min(amount) AS min_amount, max(amount) AS max_amount,
       {rounded_quotient("sum(wait)", "count(wait)::HUGEINT * 3600000000")}::DECIMAL(12,2)
           AS avg_hours_to_review,
       count(*) FILTER (error_flag) AS alerts_with_errors
FROM cases GROUP BY ALL
ORDER BY alert_count DESC, alert_status
"""

REVIEWER_TURNAROUND = f"""
WITH desks AS (
    SELECT reviewed_by, date_trunc('month', reviewed_at)::DATE AS month, count(*) AS reviews,
           count(*) FILTER (alert_status = 'CONFIRMED') AS confirmed,
           count(*) FILTER (alert_status = 'DISMISSED') AS dismissed,
           list_sort(list(({_WAIT_MICROS}) / 3600000000)) AS waits
    FROM fraud_alerts
    WHERE alert_status IN ('CONFIRMED', 'DISMISSED')
      AND reviewed_by IS NOT NULL AND reviewed_at IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (waits), waits[(reviews + 1) // 2] AS median_hours,
       waits[(9 * reviews + 9) // 10] AS p90_hours, waits[reviews] AS max_hours
FROM desks
"""

ALERT_BACKLOG_DAILY = """
WITH spans AS (
    SELECT created_at::DATE AS opens,
           CASE WHEN alert_status = 'OPEN' THEN NULL
                WHEN reviewed_at >= created_at THEN reviewed_at::DATE
                ELSE created_at::DATE END AS closes
    FROM fraud_alerts
), calendar AS (
    SELECT unnest(generate_series(min(opens), max(greatest(opens, closes)), INTERVAL 1 DAY))::DATE
               AS queue_date
    FROM spans
), daily AS (
    SELECT queue_date, (SELECT count(*) FROM spans WHERE opens = queue_date) AS opened,
           (SELECT count(*) FROM spans WHERE closes = queue_date) AS closed
    FROM calendar
)
SELECT *, (sum(opened - closed) OVER (ORDER BY queue_date))::BIGINT AS backlog FROM daily
"""

PUBLISH_REPORT_PACK = " UNION ALL ".join(
    f"""SELECT '{report_name}' AS report, count(*) AS row_count,
               coalesce(sum({control_column}), 0)::DECIMAL(32,2) AS control_total FROM ({report_sql})"""
    for report_name, control_column, report_sql in (
        ("fraud_rate_change", "txn_count", FRAUD_RATE_CHANGE),
        ("top_fraud_merchants", "fraud_dollar_amount", TOP_FRAUD_MERCHANTS),
        ("spend_spikes", "monthly_spend", SPEND_SPIKES),
        ("refunds_by_category", "total_refund_amount", REFUNDS_BY_CATEGORY),
        ("alert_workflow_report", "alert_count", ALERT_WORKFLOW_REPORT),
        ("card_channel_risk", "total_txns", CARD_CHANNEL_RISK),
        ("spend_income_top_decile", "total_spend", SPEND_INCOME_TOP_DECILE),
        ("cross_state_fraud", "total_txns", CROSS_STATE_FRAUD),
    )
)

EXPORT_MONTHLY_SUMMARY_JSON = f"""
SELECT *, row_number() OVER (ORDER BY month, merchant_state NULLS LAST) AS line_no
FROM ({MONTHLY_FRAUD_SUMMARY})
"""
