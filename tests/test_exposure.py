"""Boundary tests for the fraud-after-warning, over-limit and expired-card reports."""

from datetime import date, datetime
from decimal import Decimal

from cardrisk.operators import exposure
from cardrisk.schema import ALERTS, CARDS, TRANSACTIONS
from tests.support import after, make_df, collect_sorted


def test_only_fraud_strictly_after_warning_counts_as_avoidable(spark):
    fraud_rows = (
        {"is_fraud": True, "txn_timestamp": after(hours=n), "amount": 2**n}
        for n in range(4)
    )
    alerts_df = make_df(
        spark, ALERTS, {"alert_status": "CONFIRMED", "reviewed_at": after(hours=2)}
    )
    report_df = exposure.fraud_after_warning(
        make_df(spark, TRANSACTIONS, *fraud_rows), alerts_df
    )
    assert collect_sorted(report_df) == [
        (date(2025, 1, 1), 4, 15, 3, 14, 1, 8, Decimal("93.33"))
    ]


def test_over_limit_nets_refunds_and_excludes_debit_cards(spark):
    card_amounts = [(1, 150), (2, 150), (2, -50), (3, 150)]
    transactions_df = make_df(
        spark, TRANSACTIONS, *({"card_id": n, "amount": a} for n, a in card_amounts)
    )
    base_card = {"credit_limit": 100}
    cards_df = make_df(
        spark, CARDS, base_card, base_card, base_card | {"card_type": "Debit"}
    )
    report_df = exposure.over_limit_months(transactions_df, cards_df)
    assert collect_sorted(report_df, "card_id", "times_limit") == [(1, Decimal("1.50"))]


def test_card_is_valid_through_end_of_expiry_month(spark):
    timestamps = datetime(2024, 2, 29, 23, 59), datetime(2024, 3, 1)
    purchases = (
        {"card_id": n, "txn_timestamp": ts} for n in (1, 2) for ts in timestamps
    )
    cards_df = make_df(spark, CARDS, {"expires": "02/2024"}, {"expires": "13/2020"})
    report_df = exposure.expired_card_use(
        make_df(spark, TRANSACTIONS, *purchases), cards_df
    )
    assert collect_sorted(report_df, "card_id", "valid_through", "purchases") == [
        (1, date(2024, 2, 29), 1)
    ]
