"""DuckDB SQL for the pattern detection queries."""

from cardrisk.plans.common_sql import total

CARD_VELOCITY = """
SELECT transaction_id, card_id,
       count(*) OVER (card RANGE INTERVAL 1 HOUR PRECEDING EXCLUDE GROUP) AS txns_1h,
       count(*) OVER (card RANGE INTERVAL 24 HOUR PRECEDING EXCLUDE GROUP) AS txns_24h,
       coalesce(sum(amount) OVER (card RANGE INTERVAL 24 HOUR PRECEDING EXCLUDE GROUP), 0)
           ::DECIMAL(22,2) AS amount_24h,
       max(txn_timestamp) OVER (card RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS previous_ts
FROM card_transactions
WINDOW card AS (PARTITION BY card_id ORDER BY txn_timestamp)
"""

RAPID_STATE_CHANGES = """
SELECT transaction_id, card_id, txn_timestamp, merchant_state, is_fraud,
       lag(transaction_id) OVER card AS previous_transaction_id,
       lag(txn_timestamp) OVER card AS previous_ts, lag(merchant_state) OVER card AS previous_state
FROM card_transactions JOIN merchants USING (merchant_id)
WHERE amount > 0 AND use_chip IN ('Swipe Transaction', 'Chip Transaction')
  AND merchant_state IS NOT NULL
WINDOW card AS (PARTITION BY card_id ORDER BY txn_timestamp, transaction_id)
QUALIFY previous_state <> merchant_state AND txn_timestamp <= previous_ts + INTERVAL 60 MINUTE
"""

DOUBLE_CHARGES = """
SELECT transaction_id, card_id, merchant_id, txn_timestamp, amount,
       lag(transaction_id) OVER alike AS previous_transaction_id,
       lag(error_flag) OVER alike AS previous_had_error
FROM card_transactions WHERE amount > 0
WINDOW alike AS (PARTITION BY card_id, merchant_id, amount ORDER BY txn_timestamp, transaction_id)
QUALIFY txn_timestamp <= lag(txn_timestamp) OVER alike + INTERVAL 5 MINUTE
"""

CARD_TESTING = """
SELECT transaction_id, card_id, merchant_id, txn_timestamp, amount, is_fraud,
       lag(transaction_id) OVER card AS probe_id, lag(txn_timestamp) OVER card AS probe_ts,
       lag(amount) OVER card AS probe_amount
FROM card_transactions WHERE amount > 0
WINDOW card AS (PARTITION BY card_id ORDER BY txn_timestamp, transaction_id)
QUALIFY probe_amount < 3 AND amount >= 100 AND txn_timestamp <= probe_ts + INTERVAL 1 HOUR
        AND lag(merchant_id) OVER card <> merchant_id
"""

MATCH_REFUNDS = """
SELECT r.transaction_id AS refund_id, r.card_id, r.merchant_id, r.amount AS refund_amount,
       CASE WHEN p.amount IS NULL THEN 'none' WHEN p.amount = -r.amount THEN 'same_amount'
            ELSE 'other_amount' END AS match_kind,
       p.transaction_id AS purchase_id, p.txn_timestamp AS purchase_ts, p.amount AS purchase_amount
FROM (SELECT * FROM card_transactions WHERE amount < 0) r
     LEFT JOIN (SELECT * FROM card_transactions WHERE amount > 0) p
     ON p.card_id = r.card_id AND p.merchant_id = r.merchant_id
        AND p.txn_timestamp <= r.txn_timestamp
QUALIFY 1 = row_number() OVER (
    PARTITION BY refund_id ORDER BY p.amount <> -r.amount, purchase_ts DESC, purchase_id DESC)
"""

COMMON_PURCHASE_POINTS = """
WITH dated AS (
    SELECT *, min(txn_timestamp) FILTER (is_fraud) OVER (PARTITION BY card_id) AS first_fraud
    FROM card_transactions
), visits AS (
    SELECT *, txn_timestamp < first_fraud AND txn_timestamp + INTERVAL 30 DAY >= first_fraud
                  AS exposes
    FROM dated WHERE amount > 0 AND NOT is_fraud
)
SELECT merchant_id, count(DISTINCT card_id) FILTER (exposes) AS exposed_cards,
       count(DISTINCT card_id) AS visiting_cards, exposed_cards / visiting_cards AS exposed_share,
       min(txn_timestamp) FILTER (exposes) AS first_exposure,
       max(txn_timestamp) FILTER (exposes) AS last_exposure
FROM visits GROUP BY merchant_id HAVING exposed_cards >= 2
"""

FRAUD_RINGS = f"""
WITH RECURSIVE fraud AS (SELECT * FROM card_transactions WHERE is_fraud),
spread(card_id, ring_id) AS (
    SELECT card_id, card_id FROM fraud
    UNION
    SELECT card_id, min(ring_id)
    FROM fraud JOIN (
        SELECT merchant_id, min(ring_id) AS ring_id FROM spread JOIN fraud USING (card_id)
        GROUP BY ALL) USING (merchant_id)
    GROUP BY ALL
), members AS (SELECT card_id, min(ring_id) AS ring_id FROM spread GROUP BY ALL),
rings AS (
    SELECT ring_id, count(DISTINCT card_id) AS ring_cards,
           count(DISTINCT merchant_id) AS ring_merchants, count(*) AS ring_txns,
           {total()} AS ring_amount
    FROM fraud JOIN members USING (card_id) GROUP BY ALL
)
SELECT * FROM members JOIN rings USING (ring_id)
"""

FRAUD_RISK_PROPAGATION = """
WITH RECURSIVE links AS (
    SELECT DISTINCT {'kind': 'card', 'id': card_id} AS card,
                    {'kind': 'merchant', 'id': merchant_id} AS merchant
    FROM card_transactions
), edges(node, neighbour) AS (
    SELECT card, merchant FROM links UNION ALL SELECT merchant, card FROM links
), sources AS (
    SELECT {'kind': 'card', 'id': card_id} AS node, 1 / count(*) OVER () AS base
    FROM card_transactions JOIN fraud_alerts USING (transaction_id)
    WHERE alert_status = 'CONFIRMED' GROUP BY card_id
), nodes AS (
    SELECT node, count(*) AS degree, coalesce(min(base), 0) AS base
    FROM edges LEFT JOIN sources USING (node) GROUP BY node
), risks(step, node, degree, risk) AS (
    SELECT 0, node, degree, base FROM nodes
    UNION ALL
    SELECT r.step + 1, n.node, n.degree, 0.15 * n.base + 0.85 * sum(r.risk / r.degree)
    FROM nodes n JOIN edges e ON e.node = n.node JOIN risks r ON r.node = e.neighbour
    WHERE r.step < 10 GROUP BY r.step, n.node, n.degree, n.base
)
SELECT node.kind AS node_type, node.id AS node_id, degree, risk FROM risks WHERE step = 10
"""
