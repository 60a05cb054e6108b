"""DuckDB SQL for each streaming job's expected final output, computed over its full input."""

from cardrisk.plans.common_sql import (
    FRAUD_COUNT,
    TRANSACTION_COLUMNS,
    monthly_summary,
    total,
)
from cardrisk.plans.dashboard_sql import kpis, ranked_queue
from cardrisk.plans.workflow_sql import (
    POST_APPEND_CTES,
    DEFAULTED_REVIEWER_EXPR,
    build_closing_reviews_sql,
    build_reviewed_alerts_sql,
)

STREAM_INGEST = (
    f"WITH {POST_APPEND_CTES} SELECT {TRANSACTION_COLUMNS}, arrival_no FROM accepted"
)

STREAM_ALERTS = f"""
WITH {POST_APPEND_CTES}
SELECT alert_id, transaction_id, alert_status, created_at, amount, merchant_name, merchant_state,
       customer_id
FROM new_alerts JOIN accepted USING (transaction_id)
     JOIN merchants USING (merchant_id) JOIN cards USING (card_id)
"""

STREAM_REVIEWS = build_closing_reviews_sql("fraud_alerts", DEFAULTED_REVIEWER_EXPR)

STREAM_MONTHLY_SUMMARY = (
    f"WITH {POST_APPEND_CTES} {monthly_summary('all_transactions')}"
)

STREAM_DASHBOARD = f"""
WITH {POST_APPEND_CTES}, final AS ({build_reviewed_alerts_sql("all_alerts", DEFAULTED_REVIEWER_EXPR)}),
queue AS ({ranked_queue("all_transactions", "final")}),
figures AS ({kpis("all_transactions", "final")})
SELECT line_no AS queue_no, * EXCLUDE (line_no, merchant_state) FROM queue, figures
"""

STREAM_CARD_BURSTS = f"""
WITH paused AS (
    SELECT *, txn_timestamp > lag(txn_timestamp) OVER card + INTERVAL 30 MINUTE AS after_pause
    FROM card_transactions WINDOW card AS (PARTITION BY card_id ORDER BY txn_timestamp)
), numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY card_id ORDER BY txn_timestamp) AS run
    FROM paused
)
SELECT card_id, min(txn_timestamp) AS burst_start, max(txn_timestamp) AS burst_end,
       count(*) AS txn_count, {total()} AS total_amount, {FRAUD_COUNT} AS fraud_count
FROM numbered GROUP BY card_id, run HAVING txn_count >= 3
"""
