"""Tests for normalising raw transaction rows, with hand-computed expected results."""

import pytest

from cardrisk.operators import ingest
from cardrisk.schema import RAW_CARDS, RAW_TRANSACTIONS
from tests.support import make_df, collect_sorted, values

VALID_RAW_TRANSACTION = {
    "user_no": "0",
    "card_index": "0",
    "txn_year": "2025",
    "txn_month": "1",
    "txn_day": "15",
    "txn_time": "12:00",
    "amount": "$10",
    "merchant_name": "Shop",
    "mcc": "1",
    "is_fraud": "No",
}


@pytest.fixture
def lines(spark):
    return lambda *overrides: make_df(
        spark, RAW_TRANSACTIONS, *(VALID_RAW_TRANSACTION | row for row in overrides)
    )


@pytest.fixture
def cards(spark):
    """Two cards (IDs 2 and 3) sharing a (user, card index) key, and one with an unparsable user."""
    raw_cards = (
        {"user_no": user_no, "card_index": "0"} for user_no in ("0", " 0.0", "x")
    )
    return ingest.ingest_cards(make_df(spark, RAW_CARDS, *raw_cards))


def test_rejection_reason_is_first_failed_check(lines, cards):
    bad_label = {"is_fraud": "maybe"}
    zero_amount = bad_label | {"amount": "$0.004"}
    bad_amount = bad_label | {"amount": "void"}
    bad_time = bad_amount | {"txn_time": "24:00"}
    raw_df = lines(
        {}, bad_label, zero_amount, bad_amount, bad_time, bad_time | {"user_no": "x"}
    )
    assert collect_sorted(
        ingest.rejected_transactions(raw_df, cards), "row_no", "reason", "amount"
    ) == [
        (2, "bad_label", "$10"),
        (3, "zero_amount", "$0.004"),
        (4, "bad_amount", "void"),
        (5, "bad_time", "void"),
        (6, "unknown_card", "void"),
    ]


def test_duplicate_card_key_resolves_to_last_card(lines, cards):
    typed_df = ingest.type_lines(lines({}, {}))
    transactions_df = ingest.build_transactions(
        typed_df, cards, ingest.number_merchants(typed_df)
    )
    assert collect_sorted(
        transactions_df, "transaction_id", "card_id", "merchant_id"
    ) == [(2, 3, 1), (3, 3, 1)]


@pytest.mark.parametrize("read", [ingest.type_lines, ingest.merchant_lines])
def test_merchant_dedup_ignores_only_outer_whitespace_and_mcc_format(
    as_if_large, lines, read
):
    raw_df = lines(
        {"merchant_name": "Unknown Merchant"},
        {"merchant_name": "nan"},
        {"merchant_name": None},
        {"merchant_name": "\tShop ", "mcc": "1.9"},
        {},
        {"merchant_name": "shop"},
        {"zip": "1"},
        {"zip": "1.0"},
    )
    merchants_df = ingest.build_merchants(
        ingest.number_merchants(read(raw_df.repartition(3)))
    )
    assert values(
        merchants_df.orderBy("merchant_id"), "merchant_id", "merchant_name", "zip"
    ) == [
        (1, "Unknown Merchant", None),
        (2, "Unknown Merchant", None),
        (3, "Shop", None),
        (4, "shop", None),
        (5, "Shop", "1"),
        (6, "Shop", "1.0"),
    ]
