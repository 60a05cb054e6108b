"""DuckDB SQL for the exact profile. Approximate profiles are tested against error bounds."""

from cardrisk.plans.common_sql import MONTH

_TRANSACTIONS_WITH_KEYS = f"""(
    SELECT *, {MONTH} AS month
    FROM card_transactions LEFT JOIN cards USING (card_id) LEFT JOIN merchants USING (merchant_id)
)"""

KEY_SKEW_PROFILE = " UNION ALL ".join(
    f"""SELECT '{key}' AS key_name, count(value) AS distinct_values,
               coalesce(sum(n) FILTER (value IS NULL) / sum(n), 0) AS null_share,
               coalesce(max(n), 0) AS largest_group, max(n) / sum(n) AS largest_share,
               max(n) / avg(n) AS skew_ratio
        FROM (SELECT {key} AS value, count(*) AS n FROM {_TRANSACTIONS_WITH_KEYS} GROUP BY ALL)"""
    for key in ("card_id", "merchant_id", "customer_id", "merchant_state", "month")
)
