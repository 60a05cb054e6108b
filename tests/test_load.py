"""Tests for loading a delivery into a store. All personal data and card numbers are synthetic."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardrisk import schema
from cardrisk.errors import MissingInputError, InputRejectedError
from cardrisk.jobs.load import (
    load_next_delivery,
    load_parsed,
    load_tables,
    parse_delivery,
    table_sizes,
)
from cardrisk.operators.sampling import SamplingConfig
from cardrisk.plans import investigation, reports
from cardrisk.sources.delivery import FILE_NAMES, Delivery
from cardrisk.sources.store import Store
from tests.support import (
    collect_multiset,
    make_df,
    collect_sorted,
    settings,
    make_store,
    values,
)

CARD_NUMBER = "0000987654321234"

USERS_CSV = """\
Person,Current Age,Gender,City,State,Zipcode,Latitude,Longitude,Yearly Income - Person,\
Total Debt,FICO Score
A,34,F,"Two
Lines",NA,00501,1.5,-2,"$52,000",$0,700
B,,,,,,,,,,
"""

CARDS_CSV = f"""\
User,CARD INDEX,Card Brand,Card Type,Card Number,Expires,CVV,Has Chip,Credit Limit
1,0,Plain,Debit,{CARD_NUMBER},01/2030,000,YES,$900
0,0,,,12,,000,,
"""

TRANSACTIONS_CSV = """\
User,Card,Year,Month,Day,Time,Amount,Use Chip,Merchant Name,Merchant City,Merchant State,Zip,MCC,\
Errors?,Is Fraud?
0,0,2025,3,9,02:30,$10.00,Chip Transaction,Shop,Town,AV,1,5411,,No
7,0,2025,3,9,03:00,$10.00,Chip Transaction,Only Rejected,Town,AV,1,,,No
1,0,2025,2,30,03:00,$10.00,Chip Transaction,Shop,Town,AV,1,5411,,Yes
1.0,0,2025,3,10,04:00,$-5.50,, Shop ,Town,AV,1,5411.0,Bad PIN,Yes
1,0,2025,3,11,05:00,$0.004,,nan,,,,1234,,No
"""

CSV_BY_TABLE = {
    schema.RAW_USERS: USERS_CSV,
    schema.RAW_CARDS: CARDS_CSV,
    schema.RAW_TRANSACTIONS: TRANSACTIONS_CSV,
}


def write_delivery(directory, files=CSV_BY_TABLE):
    directory.mkdir(exist_ok=True)
    for table, text in files.items():
        (directory / FILE_NAMES[table][0]).write_text(text)
    return str(directory)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def load(spark, store, tmp_path_factory):
    def run_load(files=CSV_BY_TABLE, sampling=None, reset=True):
        delivery = Delivery.find(
            spark, write_delivery(tmp_path_factory.mktemp("delivery"), files)
        )
        return load_parsed(
            store, parse_delivery(spark, delivery, sampling), reset=reset
        )

    return run_load


def test_load_populates_all_six_tables(spark, store, load, tmp_path):
    result = load()
    snapshot = store.snapshot()
    assert result.published and result.rejected == 3
    assert result.sizes == dict(table_sizes(snapshot).collect())
    assert collect_sorted(snapshot.transactions) == [
        (
            1,
            2,
            1,
            datetime(2025, 3, 9, 2, 30),
            Decimal(10),
            "Chip Transaction",
            False,
            False,
        ),
        (4, 1, 1, datetime(2025, 3, 10, 4), Decimal("-5.5"), None, True, True),
    ]
    assert collect_sorted(snapshot.alerts) == [
        (1, 4, "OPEN", None, None, datetime(2025, 3, 10, 4))
    ]
    assert collect_sorted(
        snapshot.merchants, "merchant_id", "merchant_name", "mcc"
    ) == [
        (1, "Shop", 5411),
        (2, "Only Rejected", 9999),
        (3, "Unknown Merchant", 1234),
    ]
    assert collect_sorted(snapshot.categories) == [
        (1234, "MCC 1234"),
        (5411, "Grocery Stores/Supermarkets"),
        (9999, "MCC 9999"),
    ]
    assert collect_sorted(snapshot.cards) == [
        (1, 1, 0, "Plain", "Debit", "****1234", "01/2030", True, Decimal(900)),
        (2, 0, 0, "Unknown", "Credit", "****12", None, False, None),
    ]
    assert collect_sorted(
        snapshot.cardholders, "customer_id", "city", "state", "zipcode"
    ) == [
        (0, "Two\nLines", "NA", "00501"),
        (1, None, None, None),
    ]


def test_full_card_number_is_never_persisted(spark, load, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("part-*.parquet"))
    load()
    new_files = {
        *checkpoint_dir.rglob("part-*.parquet"),
        *tmp_path.rglob("part-*.parquet"),
    } - existing_files
    assert len(new_files) > 6
    assert not any(
        CARD_NUMBER in str(pq.read_table(path).to_pylist()) for path in new_files
    )


def test_large_cards_file_is_read_in_parallel(spark, tmp_path):
    files = CSV_BY_TABLE | {
        schema.RAW_CARDS: CARDS_CSV + CARDS_CSV.partition("\n")[2] * 99
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        cards_df = Delivery.find(spark, write_delivery(tmp_path, files)).read_cards(
            spark
        )
    assert len(cards_df.inputFiles()) > 5
    assert values(cards_df.orderBy("row_no"), "card_number") == ["1234", "12"] * 100


def test_row_no_column_overrides_file_position_only_when_enabled(spark, tmp_path):
    users_csv = (
        USERS_CSV.replace("Person,", "Row No,", 1)
        .replace("\nA,", "\n7,")
        .replace("\nB,", "\n9,")
    )
    delivery = Delivery.find(
        spark, write_delivery(tmp_path, CSV_BY_TABLE | {schema.RAW_USERS: users_csv})
    )
    assert collect_sorted(delivery.read_users(spark), "row_no") == [0, 1]
    numbered_delivery = replace(delivery, numbered=frozenset([schema.RAW_USERS]))
    assert collect_sorted(numbered_delivery.read_users(spark), "row_no") == [7, 9]


@pytest.mark.parametrize(
    "report", [reports.monthly_state_report, investigation.recent_fraud]
)
def test_recent_reports_prune_partitions_immediately_after_load(
    spark, store, load, report
):
    load(
        CSV_BY_TABLE
        | {schema.RAW_TRANSACTIONS: TRANSACTIONS_CSV.replace("2025,3,9", "2023,3,9")}
    )

    def get_partitions_read(*since):
        files = report(spark, store.root, *since).inputFiles()
        dir_names = {Path(name).parent.name for name in files}
        return sorted(name for name in dir_names if name.startswith("txn_month"))

    assert (
        get_partitions_read()
        == get_partitions_read(datetime(2023, 4, 1))
        == ["txn_month=2025-03-01"]
    )
    assert len(get_partitions_read(datetime(2023, 3, 31, 12))) == 2
    assert report(spark, store.root, datetime(2026, 1, 1)).isEmpty()


def test_incremental_load_matches_full_load(spark, store, load, tmp_path):
    incremental_csv = (
        "0,0,2025,4,1,10:00,$1,,Unknown Merchant,,,,1234,,Yes\n"
        "0,0,2025,3,1,10:00,$2,,,,,,1234,,Yes\n"
        "0,0,2025,4,1,10:00,$3,,Shop,Town,AV,1,5411,,No\n"
        "9,9,2025,4,1,10:00,$4,,New,Town,AV,1,5812,,No\n"
    )

    def load_increment(lines):
        (tmp_path / "later.csv").write_text(
            TRANSACTIONS_CSV.splitlines(keepends=True)[0] + lines
        )
        return load_next_delivery(store, Delivery(str(tmp_path / "later.csv")))

    def collect_tables():
        return [
            collect_multiset(store.snapshot().read(table))
            for table in schema.STORED_TABLES
        ]

    load(CSV_BY_TABLE | {schema.RAW_TRANSACTIONS: TRANSACTIONS_CSV + incremental_csv})
    expected = collect_tables()
    load()
    assert not load_increment(
        incremental_csv.replace("New,Town,AV", "New,Town,Italy")
    ).published
    result = load_increment(incremental_csv)
    assert (
        result.sizes["card_transactions"],
        result.sizes["merchants"],
        result.rejected,
    ) == (3, 2, 1)
    assert collect_tables() == expected
    assert (
        set(load_increment(incremental_csv).sizes.values()) == {0}
        and store.version() == 3
    )


def test_rejected_reload_reports_rule_and_leaves_store_unchanged(store, load):
    load()
    tables_before = store.snapshot().tables
    result = load(
        CSV_BY_TABLE
        | {schema.RAW_TRANSACTIONS: TRANSACTIONS_CSV.replace(",AV,", ",Italy,", 1)}
    )
    assert result.refusals == {("merchants", "rule merchant_state"): 1}
    assert store.snapshot().tables == tables_before
    with pytest.raises(InputRejectedError, match="rule merchant_state of merchants"):
        result.raise_if_refused()


def test_keeps_source_customers_when_only_cards_file_is_missing(load):
    result = load(
        {
            table: CSV_BY_TABLE[table]
            for table in (schema.RAW_USERS, schema.RAW_TRANSACTIONS)
        }
    )
    assert collect_sorted(result.built.cardholders, "customer_id", "state") == [
        (0, "NA"),
        (1, None),
    ]
    assert collect_sorted(result.built.cards, "card_id", "customer_id") == [
        (1, 0),
        (2, 7),
        (3, 1),
    ]
    assert result.refusals == {("cards", "reference customer_id"): 1}


def test_loads_head_sample_without_errors_column(store, load):
    csv_without_errors_col = TRANSACTIONS_CSV.replace("Errors?", "Remarks")
    load(
        {schema.RAW_TRANSACTIONS: csv_without_errors_col},
        SamplingConfig(size=4, method="head"),
    )
    snapshot = store.snapshot()
    assert collect_sorted(snapshot.transactions, "transaction_id", "error_flag") == [
        (n, False) for n in (1, 2, 4)
    ]
    assert snapshot.merchants.count() == 2


def test_missing_column_error_includes_column_name(load):
    with pytest.raises(MissingInputError, match="no column amount"):
        load({schema.RAW_TRANSACTIONS: TRANSACTIONS_CSV.replace("Amount", "Sum")})


def test_load_without_reset_requires_existing_store(spark, store):
    with pytest.raises(MissingInputError, match="no store"):
        load_tables(store, {schema.CATEGORIES: make_df(spark, schema.CATEGORIES, {})})


def test_load_without_reset_checks_foreign_and_unique_keys_against_stored_rows(
    spark, tmp_path
):
    store = make_store(spark, tmp_path, [{"is_fraud": True}], [{"alert_id": 40}])

    def load_row(table, key):
        return load_tables(
            store, {table: make_df(spark, table, {table.key: key, "is_fraud": True})}
        )

    assert load_row(schema.TRANSACTIONS, 1).refusals == {
        ("card_transactions", "unique transaction_id"): 1
    }
    assert load_row(schema.TRANSACTIONS, 2).published
    assert collect_sorted(store.snapshot().alerts, "alert_id", "transaction_id") == [
        (40, 1),
        (41, 2),
    ]
    assert load_row(schema.CATEGORIES, 2).published


def test_reset_overwrites_all_tables(spark, tmp_path):
    store = make_store(spark, tmp_path, [{"is_fraud": True}] * 3, [{"alert_id": 40}])
    tables = {
        table: make_df(spark, table, {"is_fraud": True})
        for table in schema.LOADED_TABLES
    }
    assert load_tables(store, tables, reset=True).published
    assert set(values(table_sizes(store.snapshot()), "row_count")) == {1}
    assert values(store.snapshot().alerts, "alert_id") == [1]
