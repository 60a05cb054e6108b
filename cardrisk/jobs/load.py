"""Atomically load a delivery of CSV files, or typed tables, into a store.

Transactions are written directly to monthly partitions, sorted by card.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count_distinct, lit, struct, xxhash64

from cardrisk import schema
from cardrisk.errors import InputRejectedError
from cardrisk.functions.exact import coalesce_zero
from cardrisk.jobs.alerts import open_alerts
from cardrisk.jobs.months import RETIRED_IDS, append_by_month
from cardrisk.operators import ingest
from cardrisk.operators.joins import union_all
from cardrisk.operators.ordering import add_global_row_number
from cardrisk.operators.quality import (
    Tables,
    conform_to_schema,
    find_constraint_violations,
)
from cardrisk.operators.sampling import SamplingConfig
from cardrisk.session import run_concurrently
from cardrisk.sources.category_names import build_common_categories
from cardrisk.sources.delivery import Delivery
from cardrisk.sources.scratch import materialize
from cardrisk.sources.store import Draft, Snapshot, Store

log = logging.getLogger(__name__)

# State for incremental loads: the files already loaded, and the merchants that had no name.
DELIVERIES = schema.TableSchema(
    "deliveries", dict.fromkeys(["last_id", "lines", "checksum"], "bigint")
)
UNNAMED_MERCHANTS = schema.TableSchema("unnamed_merchants", {"merchant_id": "bigint"})


class ParsedDelivery(NamedTuple):
    """A delivery's typed transaction lines, cards and customers, with placeholders for missing files.

    Sampled lines are renumbered and keep their original file position in ``source_row_no``.
    """

    lines: DataFrame
    cards: DataFrame
    customers: DataFrame

    def preview(self) -> DataFrame:
        """Return a one-row dry-run summary of what a load would store and reject."""
        return ingest.preview_load(self.lines, self.cards, self.customers)


@dataclass(frozen=True)
class ValidationResult:
    """Constraint violations found in a load, which is published if and only if there are none.

    Attributes:
        refusals: Number of violating rows, keyed by table name and constraint.
        breaking_rows: Number of rows that violate any constraint, keyed by table name.
    """

    refusals: dict[tuple[str, str], int]
    breaking_rows: dict[str, int]

    @property
    def published(self) -> bool:
        return not self.refusals

    def raise_if_refused(self) -> None:
        if self.refusals:
            violations = ", ".join(
                f"{constraint} of {table}"
                for table, constraint in sorted(self.refusals)
            )
            raise InputRejectedError(f"the load breaks {violations}")


@dataclass(frozen=True)
class LoadResult(ValidationResult):
    """The result of loading a delivery.

    Attributes:
        built: The tables written by the load, visible to readers only if it was published.
        sizes: Row counts of those tables, keyed by table name.
        rejected: Number of invalid lines in the transactions file. These never fail a load.
    """

    built: Snapshot
    sizes: dict[str, int]
    rejected: int


def parse_delivery(
    spark: SparkSession, delivery: Delivery, sampling: SamplingConfig | None = None
) -> ParsedDelivery:
    """Read a delivery's files and cast their columns, in a single pass per file."""
    lines, raw_cards, raw_users = run_concurrently(
        spark,
        partial(_read_lines, spark, delivery, sampling),
        partial(delivery.read_cards, spark),
        partial(delivery.read_users, spark),
    )
    cards = (
        ingest.build_placeholder_cards(lines)
        if raw_cards is None
        else ingest.ingest_cards(raw_cards)
    )
    if raw_users is None:
        return ParsedDelivery(lines, cards, ingest.build_placeholder_customers(cards))
    return ParsedDelivery(lines, cards, ingest.ingest_customers(raw_users))


def load_parsed(
    store: Store,
    parsed: ParsedDelivery,
    categories: DataFrame | None = None,
    reset: bool = False,
) -> LoadResult:
    """Normalise a parsed delivery into the six tables, dropping invalid lines, and load them.

    ``categories`` maps category codes to descriptions and defaults to a list of common codes. The
    tables are written before validation so that they are computed only once. For ``reset``, see
    ``load_tables``.
    """
    merchant_ids, cards = run_concurrently(
        store.spark,
        partial(ingest.number_merchants, parsed.lines),
        partial(materialize, parsed.cards),
    )
    tables = {
        schema.CATEGORIES: _build_category_table(merchant_ids, categories),
        schema.CARDHOLDERS: parsed.customers,
        schema.CARDS: cards,
        schema.MERCHANTS: ingest.build_merchants(merchant_ids),
        schema.TRANSACTIONS: ingest.build_transactions(
            parsed.lines, cards, merchant_ids
        ),
    }
    with store.write_lock:
        return _load_built_tables(
            store.draft(reset),
            tables,
            merchant_ids,
            _build_delivery_record(parsed.lines),
        )


def load_next_delivery(
    store: Store, delivery: Delivery, categories: DataFrame | None = None
) -> LoadResult:
    """Atomically append another transactions file to a store, leaving existing rows unchanged.

    Lines reference the store's cards, and known merchants keep their ids. All other ids continue
    from the last one assigned, so the result matches loading both files as one. A file with the
    same lines as one already loaded is skipped.
    """
    lines = delivery.read_transactions(store.spark, ingest.type_lines)
    delivery_record = materialize(_build_delivery_record(lines))
    with store.write_lock:
        draft = store.draft()
        if (
            not draft.read(DELIVERIES)
            .join(delivery_record, ["lines", "checksum"])
            .isEmpty()
        ):
            log.info("%s is already loaded", delivery.transactions)
            row_counts = dict.fromkeys(
                (table.name for table in schema.STORED_TABLES), 0
            )
            return LoadResult({}, {}, draft.since(draft), row_counts, rejected=0)
        known_merchants, last_merchant_id, last_txn_id = run_concurrently(
            store.spark,
            partial(
                materialize,
                ingest.get_known_merchant_ids(
                    draft.merchants, draft.read(UNNAMED_MERCHANTS)
                ),
            ),
            partial(_max_id, draft.merchants.select("merchant_id")),
            partial(_last_transaction_id, draft),
        )
        new_merchants = ingest.assign_new_merchant_ids(
            lines, known_merchants, last_merchant_id + 1
        )
        lines = lines.withColumn("row_no", col("row_no") + last_txn_id)
        merchant_ids = known_merchants.unionByName(new_merchants)
        new_codes = new_merchants.join(draft.categories, "mcc", "left_anti")
        tables = {
            schema.CATEGORIES: _build_category_table(new_codes, categories),
            schema.MERCHANTS: ingest.build_merchants(new_merchants),
            schema.TRANSACTIONS: ingest.build_transactions(
                lines, draft.cards, merchant_ids
            ),
        }
        delivery_record = delivery_record.withColumn(
            "last_id", col("last_id") + last_txn_id
        )
        return _load_built_tables(draft, tables, new_merchants, delivery_record)


def load_tables(store: Store, tables: Tables, reset: bool = False) -> ValidationResult:
    """Validate typed tables and, if they pass, append them with an alert for each fraud row.

    With ``reset``, the tables overwrite or create the store. Without it, the store must exist.
    Either way, a rejected or interrupted load leaves the store unchanged.
    """
    incoming = {table: conform_to_schema(df, table) for table, df in tables.items()}
    with store.write_lock:
        draft = store.draft(reset)
        before = draft.copy()
        validation = _validate_tables(incoming, before)
        if validation.published:
            _write_tables(draft, incoming)
            _open_alerts_and_count(draft, before)
            draft.publish()
    return validation


def table_sizes(snapshot: Snapshot) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each of the six stored tables."""
    return union_all(
        snapshot.read(table).agg(
            lit(table.name).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in schema.STORED_TABLES
    )


def _read_lines(
    spark: SparkSession, delivery: Delivery, sampling: SamplingConfig | None
) -> DataFrame:
    if sampling is None:
        return delivery.read_transactions(spark, ingest.type_lines)
    sample = sampling.apply(delivery.read_transactions(spark))
    lines = ingest.type_lines(sample.withColumnRenamed("row_no", "source_row_no"))
    return add_global_row_number(lines, ["source_row_no"], "row_no", start=0)


def _build_category_table(
    merchant_ids: DataFrame, categories: DataFrame | None
) -> DataFrame:
    category_lookup = (
        build_common_categories(merchant_ids.sparkSession)
        if categories is None
        else categories
    )
    return ingest.build_categories(merchant_ids, category_lookup)


def _build_delivery_record(lines: DataFrame) -> DataFrame:
    """Aggregate the lines into a single ``DELIVERIES`` row."""
    return lines.agg(
        coalesce_zero(F.max("row_no") + 1).alias("last_id"),
        F.count("*").alias("lines"),
        coalesce_zero(bit_xor(xxhash64(*sorted(lines.columns)))).alias("checksum"),
    )


def _max_id(ids: DataFrame) -> int:
    return ids.agg(coalesce_zero(F.max(*ids.columns))).first()[0]


def _last_transaction_id(store: Snapshot) -> int:
    """Return the highest id stored, archived or assigned to a line, including rejected lines."""
    archived_ids = store.read(RETIRED_IDS).selectExpr(
        "id_block * 64 + length(bin(taken)) - 1"
    )
    stored_ids = store.transactions.select("transaction_id")
    return _max_id(
        store.read(DELIVERIES).select("last_id").union(stored_ids).union(archived_ids)
    )


def _load_built_tables(
    draft: Draft, tables: Tables, merchant_ids: DataFrame, delivery_record: DataFrame
) -> LoadResult:
    before = draft.copy()
    written_tables, written_record, _ = run_concurrently(
        draft.spark,
        partial(_write_tables, draft, tables),
        partial(draft.append, DELIVERIES, delivery_record),
        partial(
            draft.append, UNNAMED_MERCHANTS, ingest.unnamed_merchants(merchant_ids)
        ),
    )
    validation, row_counts, delivery_row = run_concurrently(
        draft.spark,
        partial(_validate_tables, written_tables, before),
        partial(_open_alerts_and_count, draft, before),
        written_record.first,
    )
    if validation.published:
        draft.publish()
    rejected_count = delivery_row.lines - row_counts[schema.TRANSACTIONS.name]
    log.info("rejected %d of %d lines", rejected_count, delivery_row.lines)
    return LoadResult(
        validation.refusals,
        validation.breaking_rows,
        draft.since(before),
        row_counts,
        rejected_count,
    )


def _write_tables(draft: Draft, tables: Tables) -> Tables:
    def write_table(table: schema.TableSchema, df: DataFrame) -> DataFrame:
        if table is schema.TRANSACTIONS:
            return append_by_month(draft, df)
        return draft.append(table, df)

    write_tasks = (partial(write_table, table, df) for table, df in tables.items())
    return dict(zip(tables, run_concurrently(draft.spark, *write_tasks)))


def _validate_tables(offered: Tables, before: Snapshot) -> ValidationResult:
    existing = {
        table: before.read(table)
        for table in schema.STORED_TABLES
        if before.folders(table) or table not in offered
    }
    grouping_sets = [["table_name"], ["table_name", "demand"]]
    counts = (
        find_constraint_violations(offered, existing)
        .groupingSets(grouping_sets, "table_name", "demand")
        .agg(count_distinct(struct("row_id")))
        .collect()
    )
    violations = {
        (name, constraint): count for name, constraint, count in counts if constraint
    }
    for (name, constraint), count in sorted(violations.items()):
        log.warning("load refused: %d rows of %s break %s", count, name, constraint)
    return ValidationResult(
        violations,
        {name: count for name, constraint, count in counts if not constraint},
    )


def _open_alerts_and_count(draft: Draft, before: Snapshot) -> dict[str, int]:
    open_alerts(draft, draft.since(before).transactions)
    row_counts = dict(table_sizes(draft.since(before)).collect())
    log.info(
        "built %s", ", ".join(f"{count} {name}" for name, count in row_counts.items())
    )
    return row_counts
