"""DuckDB reference queries for the exposure plans."""

from cardrisk.plans.common_sql import (
    FRAUD_COUNT,
    MONTH,
    percent,
    rounded_quotient,
    total,
)

FRAUD_AFTER_WARNING = f"""
WITH warnings AS (FROM fraud_alerts JOIN card_transactions USING (transaction_id)), fraud AS (
    SELECT *, EXISTS (FROM warnings WHERE card_id = t.card_id AND created_at < t.txn_timestamp)
                  AS alerted,
           EXISTS (FROM warnings WHERE card_id = t.card_id AND alert_status = 'CONFIRMED'
                                   AND reviewed_at < t.txn_timestamp) AS decided
    FROM card_transactions t WHERE is_fraud AND amount > 0
)
SELECT {MONTH} AS month, count(*) AS fraud_count, {total()} AS fraud_amount,
       count(*) FILTER (alerted) AS alerted_count, {total(where="alerted")} AS alerted_amount,
       count(*) FILTER (alerted AND decided) AS confirmed_count,
       {total(where="alerted AND decided")} AS confirmed_amount,
       {percent(total(where="alerted"), total())} AS alerted_pct
FROM fraud GROUP BY ALL
"""

OVER_LIMIT_MONTHS = f"""
WITH monthly AS (
    SELECT card_id, customer_id, {MONTH} AS month, credit_limit, {total()} AS net_spend,
           {FRAUD_COUNT} AS fraud_count
    FROM card_transactions JOIN cards USING (card_id)
    WHERE card_type = 'Credit' AND credit_limit > 0 GROUP BY ALL
)
SELECT *, {rounded_quotient("net_spend", "credit_limit")}::DECIMAL(24,2) AS times_limit
FROM monthly WHERE net_spend > credit_limit
"""

EXPIRED_CARD_USE = f"""
WITH dated AS (
    SELECT *, last_day(try_strptime(expires, '%m/%Y')) AS valid_through
    FROM cards WHERE expires SIMILAR TO '[0-9][0-9]/[1-9][0-9][0-9][0-9]'
)
SELECT card_id, customer_id, valid_through, count(*) AS purchases, {total()} AS total_amount,
       {FRAUD_COUNT} AS fraud_count, max(txn_timestamp) AS last_use
FROM card_transactions JOIN dated USING (card_id)
WHERE amount > 0 AND txn_timestamp::DATE > valid_through GROUP BY ALL
"""
