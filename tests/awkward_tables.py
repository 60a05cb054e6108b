"""Generate small random tables covering the edge cases that the schema allows.

The data has skewed keys, tied timestamps, timestamps on month and window boundaries, orphaned
foreign keys and arbitrary strings. All of it, including card numbers and corrupted text, is
synthetic test data.
"""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from cardrisk import schema
from tests.support import make_arrow_table

NBSP = "\xa0"
STATES = [
    "AV",
    "AV",
    "BX",
    "CY",
    "av",
    "AV ",
    "",
    "NA",
    "Italy",
    "ÖÜ",
    chr(0x1F600) * 2,
    None,
]
METHODS = [
    *schema.ENTRY_METHODS * 5,
    None,
    "",
    "chip transaction",
    "Swipe Transaction ",
]
AMOUNTS = ["10.00"] * 6 + [
    "-10.00",
    "-10.00",
    "25.50",
    "-3.33",
    "0",
    "0.01",
    "9999999999.99",
]
NAMES = ["Shop", " Shop\t", "shop", "", None, "nan"]
NAMES += ['The "Mill", Ltd', "a\\", "two\nlines", "c\r\nr"]
START_TIMES = [
    datetime(1969, 12, 31, 23, 30),
    datetime(2024, 2, 29, 23, 30),
    datetime(2024, 11, 30, 23),
    datetime(2025, 3, 9, 1, 30),
    datetime(2025, 6, 30, 23, 30),
    datetime(2025, 7, 31, 23, 30),
    datetime(2025, 8, 4, 1),
    datetime(2025, 11, 2, 0, 30),
]
TIME_STEPS = [timedelta(minutes=n) for n in (0, 0, 0, 5, 30, 30, 60, 1440)]


def write_tables(output_dir, rows_by_table):
    for table, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(table, rows), f"{output_dir}/{table.name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_rows(seed):
    rng = random.Random(seed)
    choice = rng.choice

    def make_rows(table, num_rows, make_row, ids=None):
        return [
            {table.key: key, **make_row()}
            for key in rng.sample(ids or range(num_rows + 3), num_rows)
        ]

    def skewed_key(max_key):
        return 1 if rng.random() < 0.35 else rng.randint(0, max_key)

    def maybe_edge_case(default, *edge_cases):
        return choice(edge_cases) if rng.random() < 0.06 else default

    def random_timestamp():
        return (
            choice(START_TIMES)
            + choice(TIME_STEPS)
            + choice(TIME_STEPS)
            + timedelta(microseconds=maybe_edge_case(0, 1, -1))
        )

    def make_transaction():
        return {
            "card_id": skewed_key(64),
            "merchant_id": skewed_key(94),
            "txn_timestamp": random_timestamp(),
            "amount": choice(AMOUNTS),
            "use_chip": choice(METHODS),
            "is_fraud": rng.random() < 0.15,
            "error_flag": rng.random() < 0.3,
        }

    def make_insert():
        row = {
            "transaction_id": choice(
                [900, rng.randint(-60, 1000), rng.randint(890, 930)]
            )
        }
        row |= make_transaction() | {"is_fraud": rng.random() < 0.5}
        return row | {maybe_edge_case("nothing", *row): None}

    def make_cardholder():
        return {
            "current_age": maybe_edge_case(40, None, 17, 18, 120, 121),
            "city": choice(NAMES),
            "state": choice(STATES),
            "latitude": maybe_edge_case("45.5", "90", "-90.000001", None),
            "longitude": maybe_edge_case("-100", "180", "180.000001", None),
            "yearly_income": choice(
                [None, "0", "-5", "0.01", "999999999999.99", *["30000"] * 15]
            ),
            "total_debt": maybe_edge_case("0", "-0.01", None),
            "fico_score": maybe_edge_case(700, 299, 300, 850, 851, None),
        }

    def make_card():
        return {
            "customer_id": skewed_key(44),
            "card_index": rng.randint(0, 9),
            "card_brand": "Plain",
            "card_type": maybe_edge_case(choice(schema.CARD_TYPES), "credit", "Debit "),
            "card_number_masked": maybe_edge_case("****0000", None, "*****0000"),
            "expires": maybe_edge_case(
                choice(["01/2030", "06/2025", "13/2020"]), None, "01/2030 "
            ),
            "has_chip": rng.random() < 0.8,
            "credit_limit": maybe_edge_case("100", None, "-1"),
        }

    def make_merchant():
        return {
            "merchant_name": choice(NAMES) or "",
            "merchant_state": choice(STATES),
            "mcc": maybe_edge_case(choice([1, 2, 3]), 0, 77),
        }

    def make_alert():
        status = choice(
            ["OPEN", "OPEN", "CONFIRMED", "DISMISSED", maybe_edge_case("OPEN", "open")]
        )
        review_ts = START_TIMES[3] + choice(TIME_STEPS)
        return {
            "transaction_id": maybe_edge_case(
                choice(fraud_ids), 5000, *range(20), *range(890, 930)
            ),
            "alert_status": status,
            "reviewed_by": maybe_edge_case(
                None if status == "OPEN" else "kim", None, "Kim", ""
            ),
            "reviewed_at": maybe_edge_case(
                None if status == "OPEN" else review_ts, None, random_timestamp()
            ),
            "created_at": random_timestamp(),
        }

    def make_command():
        return {
            "alert_id": maybe_edge_case(skewed_key(200), None),
            "reviewer": choice(["kim", "lee", "", " ", None, None]),
            "decision": choice(
                [*schema.DECISIONS * 3, "confirmed", "OPEN", "DISMISSED ", None]
            ),
            "command_ts": random_timestamp(),
        }

    def raw_integer(value):
        variants = (f"{value}.0", f"{NBSP}0{value}\n", f"+{value}0e-1", f"{value}.5")
        return maybe_edge_case(str(value), *variants, "x", "", None, "1e30", "٣", "-0")

    def raw_amount():
        edge_cases = (
            "-$8.42",
            "$-8.425",
            "$0.004",
            "$0.005",
            " 1e3 ",
            "($5)",
            "$1e12",
            "NaN",
            "",
            None,
        )
        return choice(["$1,234.56", "$7", choice(edge_cases)])

    def make_raw_user():
        text_fields = {name: choice(NAMES) for name in ("gender", "city", "zipcode")}
        return text_fields | {
            "current_age": choice(["34", "34.0", "34.5", "", None]),
            "state": choice(["AV", "NA", " ", "", None]),
            "latitude": choice(
                ["1.0000005", "-1.0000005", "1000", "Infinity", ".5", "5.", "."]
            ),
            "longitude": choice(["-1e2", "1d", "0x10", "1 0", None]),
            "yearly_income": choice(["$0", "$52,000.505", "much", None]),
            "total_debt": choice(["$1e13", "$ 5", None]),
            "fico_score": choice(["7e2", "3000000000", None]),
        }

    def make_raw_card(index):
        return {
            "user_no": choice([f"{index // 3}", f" {index // 3}.0"]),
            "card_index": str(index % 3),
            "card_brand": choice(["Plain", " ", "", None]),
            "card_type": choice([*schema.CARD_TYPES, "", None]),
            "card_number": choice(["0000111122223333", "12", "0000 1 ", "", None]),
            "expires": choice(["01/2030", "", None]),
            "has_chip": choice(["YES", " y ", "no", "1", None]),
            "credit_limit": choice(["$1,000", "none", None]),
        }

    def make_raw_transaction():
        return {
            "user_no": raw_integer(skewed_key(11)),
            "card_index": raw_integer(skewed_key(2)),
            "txn_year": maybe_edge_case("2025", "25", " 2025", "0999", "0000", None),
            "txn_month": maybe_edge_case("3", "03", "2", "13", "3.0", ""),
            "txn_day": maybe_edge_case("9", "30", "0", "9\n"),
            "txn_time": maybe_edge_case(
                "02:30", "2:3", "24:00", "23:60", "1:02:03", None
            ),
            "amount": raw_amount(),
            "use_chip": choice([*schema.ENTRY_METHODS, "", None]),
            "merchant_name": choice(NAMES),
            "merchant_city": maybe_edge_case("Town", *NAMES),
            "merchant_state": maybe_edge_case("AV", f"AV{NBSP}", "nan", None),
            "zip": maybe_edge_case("0123", "0123.0", None),
            "mcc": maybe_edge_case("2", " 2.7", "1", "77", "misc", "1e19", "", None),
            "errors": choice(["", None, " nan ", "NaN", "Bad PIN,"]),
            "is_fraud": choice(
                ["No", "n", " FALSE\t", "Yes", "true", maybe_edge_case("No", "1", None)]
            ),
        }

    transactions = make_rows(
        schema.TRANSACTIONS, 700, make_transaction, range(-50, 800)
    )
    fraud_ids = [row["transaction_id"] for row in transactions if row["is_fraud"]]
    fraud_ids += fraud_ids[:1] * 40
    inserts = make_rows(schema.FEED, 200, make_insert, range(-5, 100_000))
    descriptions = {
        0: "Void",
        1: "Dining",
        2: "Dining",
        3: "Fuel",
        9999: "Rest",
        10_000: "Beyond",
    }
    card_row_numbers = rng.sample(range(60), 30)
    return {
        schema.CATEGORIES: [
            {"mcc": k, "category_description": v} for k, v in descriptions.items()
        ],
        schema.CARDHOLDERS: make_rows(schema.CARDHOLDERS, 40, make_cardholder),
        schema.CARDS: make_rows(schema.CARDS, 60, make_card),
        schema.MERCHANTS: make_rows(schema.MERCHANTS, 90, make_merchant),
        schema.TRANSACTIONS: transactions,
        schema.ALERTS: make_rows(schema.ALERTS, 170, make_alert),
        schema.FEED: inserts + rng.choices(inserts, k=20) + inserts[:1] * 80,
        schema.COMMANDS: make_rows(schema.COMMANDS, 200, make_command),
        schema.RAW_USERS: make_rows(schema.RAW_USERS, 25, make_raw_user, range(25)),
        schema.RAW_CARDS: [
            {"row_no": n, **make_raw_card(index)}
            for index, n in enumerate(card_row_numbers)
        ],
        schema.RAW_TRANSACTIONS: make_rows(
            schema.RAW_TRANSACTIONS, 400, make_raw_transaction
        ),
    }
