"""SQL fragments shared by the ``*_sql`` modules.

Those modules define a reference query for each plan in plain DuckDB SQL, over views named after the
tables. The queries are not tuned for scale and share no code with the Spark jobs. The tests compare
the results of the two.
"""


def rounded_quotient(dividend: str, divisor: str, places: int = 2) -> str:
    """Build SQL for the exact quotient, rounded half away from zero.

    Uses integer arithmetic because DuckDB divides in floating point.
    """
    numerator = f"(({dividend}) * 100)::HUGEINT * {10**places}"
    denominator = f"nullif((({divisor}) * 100)::HUGEINT, 0)"
    magnitude = (
        f"((2 * abs({numerator}) + abs({denominator})) // (2 * abs({denominator})))"
    )
    unscaled_value = f"sign({numerator}) * sign({denominator}) * {magnitude}"
    return f"(({unscaled_value})::DECIMAL(30,0) * {10**-places:.{places}f})"


def percent(numerator: str, denominator: str = "count(*)", places: int = 2) -> str:
    return f"{rounded_quotient(f'100 * {numerator}', denominator, places)}::DECIMAL({places + 3},{places})"


def total(amount: str = "amount", where: str = "true") -> str:
    return f"coalesce(sum({amount}) FILTER ({where}), 0)::DECIMAL(22,2)"


MONTH = "date_trunc('month', txn_timestamp)::DATE"
FRAUD_COUNT = "count(*) FILTER (is_fraud)"
ENTRY_METHODS = "('Swipe Transaction', 'Chip Transaction', 'Online Transaction')"
RECENT_START = "(SELECT max(txn_timestamp) - INTERVAL 90 DAY FROM card_transactions)"
TRANSACTION_COLUMNS = "transaction_id, card_id, merchant_id, txn_timestamp, amount, use_chip, is_fraud, error_flag"

FIRST_ALERTS_SQL = """(
    SELECT * FROM fraud_alerts
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY alert_id) = 1
)"""


def monthly_summary(transactions: str = "card_transactions") -> str:
    return f"""
SELECT {MONTH} AS month, merchant_state, count(*) AS txn_count, {total()} AS total_amount,
       {FRAUD_COUNT} AS fraud_count, {percent(FRAUD_COUNT)} AS fraud_pct
FROM {transactions} JOIN merchants USING (merchant_id)
GROUP BY ALL
"""
