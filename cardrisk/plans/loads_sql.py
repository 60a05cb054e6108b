"""DuckDB SQL for the end-to-end loads."""

from cardrisk.plans.common_sql import FRAUD_COUNT, MONTH, total
from cardrisk.plans.ingest_sql import ingest_ctes
from cardrisk.plans.quality_sql import PRIMARY_KEYS, breaking_rows

NO_VIOLATIONS = f"NOT EXISTS ({breaking_rows('built_')})"

_PLACEHOLDER_CARDS = """
SELECT row_number() OVER (ORDER BY min(row_no)) AS card_id, customer_id, card_index,
       'Unknown' AS card_brand, 'Credit' AS card_type, '********' AS card_number_masked,
       NULL::VARCHAR AS expires, false AS has_chip, 0::DECIMAL(14,2) AS credit_limit
FROM lines WHERE customer_id IS NOT NULL AND card_index IS NOT NULL
GROUP BY customer_id, card_index
"""

_PLACEHOLDER_CUSTOMERS = """
SELECT DISTINCT customer_id, NULL::VARCHAR AS state, NULL::DECIMAL(14,2) AS yearly_income,
       NULL AS current_age, NULL AS latitude, NULL AS longitude, NULL AS total_debt,
       NULL AS fico_score
FROM built_cards WHERE customer_id IS NOT NULL
"""

LOAD_SOURCE_FILES = f"""
WITH {ingest_ctes()}
SELECT transaction_id, card_id, merchant_id, txn_timestamp, amount, is_fraud, customer_id,
       state AS customer_state, category_description, alert_id, {NO_VIOLATIONS} AS published
FROM built_card_transactions JOIN built_cards USING (card_id)
     LEFT JOIN built_cardholders USING (customer_id)
     JOIN built_merchants USING (merchant_id) JOIN built_merchant_categories USING (mcc)
     LEFT JOIN built_fraud_alerts USING (transaction_id)
"""

LOAD_TRANSACTIONS_ONLY = f"""
WITH {ingest_ctes(_PLACEHOLDER_CARDS, _PLACEHOLDER_CUSTOMERS)}, activity AS (
    SELECT built_cards.*, count(transaction_id) AS txn_count, {FRAUD_COUNT} AS alert_count
    FROM built_cards LEFT JOIN built_card_transactions USING (card_id) GROUP BY ALL
)
SELECT *, {NO_VIOLATIONS} AS published FROM activity
"""

LOAD_WITHOUT_USERS = f"""
WITH {ingest_ctes(customers=_PLACEHOLDER_CUSTOMERS)}, activity AS (
    SELECT customer_id, state, yearly_income, count(DISTINCT card_id) AS card_count,
           count(transaction_id) AS txn_count, {total()} AS total_amount
    FROM built_cardholders JOIN built_cards USING (customer_id)
         LEFT JOIN built_card_transactions USING (card_id)
    GROUP BY ALL
)
SELECT *, {NO_VIOLATIONS} AS published FROM activity
"""

_INPUT_ROW_COUNTS = "\nUNION ALL ".join(
    f"SELECT '{table}', count(*) FROM {table}"
    for table in PRIMARY_KEYS
    if table != "fraud_alerts"
)

LOAD_TYPED_TABLES = f"""
WITH breaking AS ({breaking_rows()}), offered(table_name, rows_offered) AS (
    {_INPUT_ROW_COUNTS} UNION ALL SELECT 'fraud_alerts', {FRAUD_COUNT} FROM card_transactions
)
SELECT *, (SELECT count(*) FROM breaking WHERE table_name = offered.table_name) AS rows_breaking,
       if(EXISTS (FROM breaking), 0, rows_offered) AS rows_stored
FROM offered
"""

LOAD_AND_REPORT_SINCE = f"""
WITH {ingest_ctes()}, recent AS (
    FROM built_card_transactions JOIN built_merchants USING (merchant_id)
         JOIN built_cards USING (card_id)
    WHERE txn_timestamp >= TIMESTAMP '2025-07-15 12:00:00'
), monthly AS (
    SELECT {MONTH} AS month, merchant_state, count(*) AS txn_count, {total()} AS total_amount,
           {FRAUD_COUNT} AS fraud_count
    FROM recent GROUP BY ALL
), reports AS (
    SELECT 'monthly' AS report,
           row_number() OVER (ORDER BY month, merchant_state NULLS LAST) AS line_no, *
    FROM monthly
    UNION ALL BY NAME
    SELECT 'fraud' AS report,
           row_number() OVER (ORDER BY txn_timestamp DESC, transaction_id) AS line_no,
           transaction_id, txn_timestamp, amount, customer_id, merchant_name, merchant_state
    FROM recent WHERE is_fraud QUALIFY line_no <= 100
)
SELECT *, {NO_VIOLATIONS} AS published FROM reports
"""
