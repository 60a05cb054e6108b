"""Read and write deliveries: folders with a transactions file and optional users and cards files."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, right

from cardrisk.errors import MissingInputError
from cardrisk.schema import RAW_CARDS, RAW_TRANSACTIONS, RAW_USERS, TableSchema
from cardrisk.session import run_concurrently, get_shuffle_partitions
from cardrisk.sources.csv_files import scan_csv, write_csv
from cardrisk.sources.files import HadoopFileSystem, TempFolder
from cardrisk.sources.parcels import repartition_packed
from cardrisk.sources.positions import ORIGIN_COLS, assign_row_numbers
from cardrisk.sources.scratch import get_shared_folder
from cardrisk.sources.tables import require_columns

# File names used by the public synthetic card dataset, in order of preference.
FILE_NAMES = {
    RAW_USERS: ("sd254_users.csv",),
    RAW_CARDS: ("sd254_cards.csv",),
    RAW_TRANSACTIONS: (
        "credit_card_transactions-ibm_v2.csv",
        "card_transaction.v1.csv",
        "User0_credit_card_transactions.csv",
    ),
}

# Header-to-column mapping for headers where converting to snake_case is not enough.
HEADER_NAMES = {
    "Yearly Income - Person": "yearly_income",
    "User": "user_no",
    "Card": "card_index",
    "Year": "txn_year",
    "Month": "txn_month",
    "Day": "txn_day",
    "Time": "txn_time",
    "Errors?": "errors",
    "Is Fraud?": "is_fraud",
}

_OPTIONAL_COLUMNS = ("errors",)
_MIN_ROWS_PER_PARTITION = 10_000


@dataclass(frozen=True)
class Delivery:
    """Paths to a delivery's files, with None for a missing optional file.

    ``row_no`` is derived from each record's position in the file, except for tables listed in
    ``numbered``, whose files must provide that column.
    """

    transactions: str
    users: str | None = None
    cards: str | None = None
    numbered: frozenset[TableSchema] = frozenset()

    @classmethod
    def find(
        cls,
        spark: SparkSession,
        folder: str,
        transactions: str | None = None,
        users: str | None = None,
        cards: str | None = None,
    ) -> Delivery:
        """Locate each file by the given name, or by its default names if none is given."""
        fs = HadoopFileSystem(spark, folder)

        def find_first_existing(names: Sequence[str]) -> str | None:
            return next(filter(fs.exists, (fs.resolve(folder, n) for n in names)), None)

        candidates = [transactions] if transactions else FILE_NAMES[RAW_TRANSACTIONS]
        transactions_path = find_first_existing(candidates)
        if transactions_path is None:
            raise MissingInputError(
                f"{folder} has no transactions file: tried {', '.join(candidates)}"
            )
        return cls(
            transactions_path,
            find_first_existing([users] if users else FILE_NAMES[RAW_USERS]),
            find_first_existing([cards] if cards else FILE_NAMES[RAW_CARDS]),
        )

    def read_transactions(
        self,
        spark: SparkSession,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read raw transactions with ``row_no``. The optional ``transform`` must not drop rows."""
        return self._read(spark, self.transactions, RAW_TRANSACTIONS, transform)

    def read_users(self, spark: SparkSession) -> DataFrame | None:
        return self.users and self._read(spark, self.users, RAW_USERS)

    def read_cards(self, spark: SparkSession) -> DataFrame | None:
        """Read cards. Only a card number's last four characters are ever written in plaintext."""
        last_four = right("card_number", lit(4))
        return self.cards and self._read(
            spark,
            self.cards,
            RAW_CARDS,
            lambda df: df.withColumn("card_number", last_four),
        )

    def _read(
        self,
        spark: SparkSession,
        path: str,
        table: TableSchema,
        transform: Callable | None = None,
    ) -> DataFrame:
        df = scan_csv(spark, path, secret=table is RAW_CARDS)
        source_cols = [
            HEADER_NAMES.get(name, name.lower().replace(" ", "_"))
            for name in df.columns
        ]
        expected_cols = [
            name for name in table.columns if name != "row_no" or table in self.numbered
        ]
        df = df.toDF(*source_cols)
        require_columns(
            df, (name for name in expected_cols if name not in _OPTIONAL_COLUMNS), path
        )
        df = df.select(
            *(name for name in expected_cols if name in source_cols), *ORIGIN_COLS
        )
        records = assign_row_numbers(transform(df) if transform else df, "position")
        row_no = col("row_no" if table in self.numbered else "position").cast("bigint")
        return records.withColumn("row_no", row_no).drop("position")


@contextmanager
def as_delivery(raw_tables: Mapping[TableSchema, DataFrame]) -> Iterator[Delivery]:
    """Write raw tables as a temporary delivery, deleted on exit because it contains card numbers.

    ``row_no`` is written only if it has gaps. A table without it is written in its current order.
    """
    spark = raw_tables[RAW_TRANSACTIONS].sparkSession
    folder = TempFolder(spark, get_shared_folder(spark))
    try:
        writes = (
            partial(_write_file, *entry, folder.path) for entry in raw_tables.items()
        )
        numbered = compress(raw_tables, run_concurrently(spark, *writes))
        yield replace(Delivery.find(spark, folder.path), numbered=frozenset(numbered))
    finally:
        folder.remove()


def _write_file(table: TableSchema, raw: DataFrame, folder: str) -> bool:
    """Write one table as CSV and return whether the output includes ``row_no``."""
    if "row_no" in raw.columns:
        row_count, min_row_no, max_row_no = raw.agg(
            count("*"), F.min("row_no"), F.max("row_no")
        ).first()
        if (min_row_no, max_row_no) == (0, row_count - 1):
            num_partitions = min(
                get_shuffle_partitions(raw.sparkSession),
                math.ceil(row_count / _MIN_ROWS_PER_PARTITION),
            )
            partition_id = expr(
                f"int(row_no DIV {math.ceil(row_count / num_partitions)})"
            )
            repartitioned = (
                repartition_packed(raw, num_partitions, partition_id)
                if num_partitions > 1
                else raw.repartition(1)
            )
            raw = repartitioned.sortWithinPartitions("row_no").drop("row_no")
    write_csv(raw, f"{folder}/{FILE_NAMES[table][0]}", compressed=True)
    return "row_no" in raw.columns
