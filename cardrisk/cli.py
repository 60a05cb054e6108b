"""Run jobs from a shell or scheduler. Exits with status 1 if a job is rejected or a check fails."""

from __future__ import annotations

import argparse
import logging
import sys
import time
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardrisk import schema
from cardrisk.errors import CardRiskError, InputRejectedError
from cardrisk.functions.clock import timestamp_ntz_literal
from cardrisk.jobs import (
    alerts,
    append,
    audit,
    compact,
    lifecycle,
    live_views,
    load,
    months,
    publish,
    sharding,
)
from cardrisk.models import fraud_score
from cardrisk.operators import investigation
from cardrisk.operators.alerts import APPLIED, fill_default_reviewer
from cardrisk.operators.sampling import SamplingConfig
from cardrisk.plans.catalog import all_plans
from cardrisk.session import build_session
from cardrisk.sources.delivery import Delivery
from cardrisk.sources.store import Snapshot, Store
from cardrisk.sources.tables import table_path
from cardrisk.streaming import feeds
from cardrisk.streaming.inbox import read_inbox

Args = argparse.Namespace

_parser = argparse.ArgumentParser(prog="cardrisk", description=__doc__)
_parser.add_argument("--master", help="a Spark master, if spark-submit doesn't set one")
_parser.add_argument("--show", type=int, default=120, help="the most rows to print")
_commands = _parser.add_subparsers(required=True, metavar="command")


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cardrisk").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    except CardRiskError as error:
        print(f"cardrisk: {error}", file=sys.stderr)
        return 1
    return 0


def _register_command(name: str, *positional: str, **options: dict) -> Callable:
    """Register a function as a subcommand. The option ``a_b`` becomes the flag ``--a-b``."""

    def register(handler: Callable[[SparkSession, Args], None]) -> Callable:
        parser = _commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in positional:
            parser.add_argument(argument)
        for option, option_kwargs in options.items():
            parser.add_argument(f"--{option.replace('_', '-')}", **option_kwargs)
        parser.set_defaults(run=handler)
        return handler

    return register


def _flag_option(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


def _number(default: int | None, help_text: str) -> dict:
    return {"type": int, "default": default, "help": help_text}


_RESET_OPTION = _flag_option("replace the store, or start one; otherwise it must exist")
_CATEGORIES_OPTION = {"help": "a Parquet table that describes the category codes"}
_OUTPUT_OPTION = {
    "help": "write the result to this new Parquet folder instead of printing it"
}


@_register_command(
    "load",
    "folder",
    store={"help": "where to load; not needed for a dry run"},
    transactions={"help": "the transactions file's name"},
    users={"help": "the users file's name"},
    cards={"help": "the cards file's name"},
    categories=_CATEGORIES_OPTION,
    sample={
        "choices": ["bernoulli", "head"],
        "help": "load a sample of the transactions",
    },
    sample_size=_number(SamplingConfig.size, "the most lines in the sample"),
    seed=_number(SamplingConfig.seed, "the seed of a bernoulli sample"),
    estimated_lines=_number(
        SamplingConfig.estimated_lines, "about how many lines the file has"
    ),
    reset=_RESET_OPTION,
    dry_run=_flag_option("only report what would be stored and rejected"),
)
def _load(spark: SparkSession, args: Args) -> None:
    """Atomically load a folder of CSV files into a store."""
    if not (args.store or args.dry_run):
        raise InputRejectedError("name a --store, or ask for a --dry-run")
    delivery = Delivery.find(
        spark, args.folder, args.transactions, args.users, args.cards
    )
    sampling = SamplingConfig(
        args.sample_size, args.sample, args.seed, args.estimated_lines
    )
    parsed = load.parse_delivery(spark, delivery, sampling if args.sample else None)
    if args.dry_run:
        _write_or_show(parsed.preview(), args)
    else:
        categories_df = spark.read.parquet(args.categories) if args.categories else None
        load.load_parsed(
            Store(spark, args.store), parsed, categories_df, args.reset
        ).raise_if_refused()


@_register_command("add", "store", "file", categories=_CATEGORIES_OPTION)
def _add(spark: SparkSession, args: Args) -> None:
    """Atomically append an incremental CSV file of transactions to a loaded store."""
    categories_df = spark.read.parquet(args.categories) if args.categories else None
    delivery = Delivery.find(spark, ".", args.file)
    load.load_next_delivery(
        Store(spark, args.store), delivery, categories_df
    ).raise_if_refused()


@_register_command("import", "folder", "store", reset=_RESET_OPTION)
def _import(spark: SparkSession, args: Args) -> None:
    """Atomically load five typed Parquet tables into a store."""
    tables = {
        t: spark.read.parquet(table_path(args.folder, t)) for t in schema.LOADED_TABLES
    }
    load.load_tables(Store(spark, args.store), tables, args.reset).raise_if_refused()


@_register_command("append", "store", "feed")
def _append(spark: SparkSession, args: Args) -> None:
    """Insert a Parquet batch of new transactions, and count rejected rows by reason."""
    with Store(spark, args.store).commit() as draft:
        rejected_df = append.append_transactions(draft, spark.read.parquet(args.feed))
    _write_or_show(rejected_df.groupBy("outcome").count(), args)


@_register_command(
    "review",
    "store",
    "commands",
    form=_flag_option("sign commands without a name as the review form does"),
    strict=_flag_option("refuse blank names"),
)
def _review(spark: SparkSession, args: Args) -> None:
    """Apply a Parquet batch of review commands, and count their outcomes."""
    commands_df = spark.read.parquet(args.commands)
    with Store(spark, args.store).commit() as draft:
        prepared_df = fill_default_reviewer(commands_df) if args.form else commands_df
        outcomes_df = alerts.apply_reviews(draft, prepared_df, args.strict)
    _write_or_show(outcomes_df.groupBy("outcome").count(), args)


@_register_command("process", "store", "feed", "commands", output=_OUTPUT_OPTION)
def _process(spark: SparkSession, args: Args) -> None:
    """Insert a feed, apply review commands, and list all alerts. Rerun to resume."""
    inputs = (spark.read.parquet(path) for path in (args.feed, args.commands))
    _write_or_show(
        lifecycle.run_alert_lifecycle(Store(spark, args.store), *inputs), args
    )


@_register_command(
    "decide", "store", "alert_id", "decision", by={"default": "", "help": "who decides"}
)
def _decide(spark: SparkSession, args: Args) -> None:
    """Close one open alert now, as CONFIRMED or DISMISSED."""
    fields = (
        time.time_ns(),
        args.alert_id,
        args.by,
        args.decision,
        timestamp_ntz_literal(datetime.now()),
    )
    command_df = spark.range(1).select(*map(lit, fields)).toDF(*schema.COMMANDS.columns)
    with Store(spark, args.store).commit() as draft:
        outcome = (
            alerts.apply_reviews(draft, fill_default_reviewer(command_df))
            .first()
            .outcome
        )
    if outcome != APPLIED:
        raise InputRejectedError(f"alert {args.alert_id}: {outcome}")


@_register_command(
    "stream",
    "store",
    transactions={"help": "the folder where new transactions arrive"},
    reviews={"help": "the folder where review commands arrive"},
    seconds=_number(4, "the time between batches"),
    score=_flag_option(
        "also score each accepted transaction with the store's fraud model"
    ),
    once=_flag_option("take what has arrived, transactions first, and stop"),
)
def _stream(spark: SparkSession, args: Args) -> None:
    """Stream incoming Parquet files into a store, and keep its summary and dashboard up to date."""
    store, writers = Store(spark, args.store), []
    if args.transactions:
        feed_df = read_inbox(spark, args.transactions, schema.FEED)
        job = feeds.score_transactions if args.score else feeds.ingest_transactions
        writers.append(job(feed_df, store, [live_views.refresh_all]))
    if args.reviews:
        commands_df = read_inbox(spark, args.reviews, schema.COMMANDS)
        writers.append(
            feeds.ingest_reviews(commands_df, store, [live_views.refresh_dashboard])
        )
    if not writers:
        raise InputRejectedError(
            "name a folder of --transactions, of --reviews, or both"
        )
    for writer in writers:
        if args.once:
            writer.trigger(availableNow=True).start().awaitTermination()
        else:
            writer.trigger(processingTime=f"{args.seconds} seconds").start()
    if not args.once:
        spark.streams.awaitAnyTermination()


@_register_command(
    "dashboard",
    "store",
    refresh=_flag_option("bring it up to date first, as a stream would"),
)
def _dashboard(spark: SparkSession, args: Args) -> None:
    """Print the stored dashboard: KPIs, latest monthly summaries and the alert queue."""
    store = Store(spark, args.store)
    if args.refresh:
        with store.commit() as draft:
            live_views.refresh_all(draft)
    snapshot = store.snapshot()
    for panel in (live_views.KPIS, live_views.LATEST_SUMMARY, live_views.ALERT_QUEUE):
        _write_or_show(snapshot.read(panel), args)


@_register_command("validate", "store")
def _validate(spark: SparkSession, args: Args) -> None:
    """Run the validation suite."""
    results = audit.validate_store(Snapshot.open(spark, args.store)).collect()
    for result in results:
        print(f"{result.check_name}: {result.violations} violations")
    if not all(result.passed for result in results):
        raise InputRejectedError("the store is not sound")


@_register_command("repair", "store")
def _repair(spark: SparkSession, args: Args) -> None:
    """Quarantine invalid rows and open missing alerts."""
    with Store(spark, args.store).commit() as draft:
        actions_df = audit.quarantine_and_repair(draft)
    _write_or_show(actions_df.groupBy("table_name", "action").count(), args)


@_register_command("compact", "store")
def _compact(spark: SparkSession, args: Args) -> None:
    """Compact small folders, merge reviews into the alerts, and list unused folders."""
    store = Store(spark, args.store)
    with store.commit() as draft:
        compact.compact(draft)
    print(*store.unused_folders(), sep="\n")


@_register_command(
    "retire",
    "store",
    "archive",
    keep=_number(12, "the number of months that stay live"),
)
def _retire(spark: SparkSession, args: Args) -> None:
    """Move old month partitions and their alerts to an archive store."""
    live_store = Store(spark, args.store)
    archive_store = Store(spark, args.archive)
    archived_months = months.archive_old_months(live_store, archive_store, args.keep)
    print(f"archived {len(archived_months)} months")


@_register_command(
    "shard",
    "store",
    "folder",
    by={"choices": ["card", "customer"], "default": "card"},
    count=_number(None, "the number of shards"),
)
def _shard(spark: SparkSession, args: Args) -> None:
    """Copy the tables, bucketed by card or customer, overwriting any shards in the folder."""
    job = (
        sharding.colocate_by_card
        if args.by == "card"
        else sharding.colocate_by_customer
    )
    job(Snapshot.open(spark, args.store), args.folder, count=args.count)


@_register_command(
    "lookup",
    "shards",
    card={"type": int, "required": True},
    rows=_number(None, "only this many of the latest transactions"),
    output=_OUTPUT_OPTION,
)
def _lookup(spark: SparkSession, args: Args) -> None:
    """Show a card's history, owner and alerts, reading only its shard."""
    _write_or_show(
        sharding.ShardedTables(spark, args.shards).card_dossier(args.card, args.rows),
        args,
    )


@_register_command("expand", "store", "new_store", rows={"type": int, "required": True})
def _expand(spark: SparkSession, args: Args) -> None:
    """Clone a store and scale it to a target transaction count using shifted copies."""
    with Store.create(
        spark, args.new_store, Snapshot.open(spark, args.store)
    ).commit() as draft:
        append.expand_transactions(draft, args.rows)


@_register_command("publish", "store", "target")
def _publish(spark: SparkSession, args: Args) -> None:
    """Publish the eight standard reports and the JSON export of the monthly summary."""
    source = Snapshot.open(spark, args.store)
    target = Store(spark, args.target)
    _write_or_show(publish.publish_report_pack(source, target), args)
    publish.export_summary_json(source, target)
    for name, folders in sorted(target.snapshot().tables.items()):
        print(name, *folders)


@_register_command("train", "store")
def _train(spark: SparkSession, args: Args) -> None:
    """Train the fraud model on a store's transactions, and save it in the store."""
    with Store(spark, args.store).commit() as draft:
        fraud_score.train(draft, draft.transactions)


@_register_command("score", "store", "transactions", output=_OUTPUT_OPTION)
def _score(spark: SparkSession, args: Args) -> None:
    """Score a Parquet table of transactions with the store's fraud model."""
    snapshot = Store(spark, args.store).snapshot()
    _write_or_show(
        fraud_score.score(snapshot, spark.read.parquet(args.transactions)), args
    )


@_register_command(
    "history",
    "store",
    of={"choices": ["card", "merchant", "customer", "card-fraud"], "default": "card"},
    id={"type": int, "required": True},
    rows=_number(100, "how many of the latest transactions"),
    output=_OUTPUT_OPTION,
)
def _history(spark: SparkSession, args: Args) -> None:
    """Show the latest transactions of a card, merchant or customer, or a card's fraud report."""
    snapshot = Snapshot.open(spark, args.store)
    history_queries = {
        "card": partial(
            investigation.card_history, merchants=snapshot.merchants, card_id=args.id
        ),
        "merchant": partial(investigation.merchant_history, merchant_id=args.id),
        "customer": partial(
            investigation.customer_history, cards=snapshot.cards, customer_id=args.id
        ),
    }
    if args.of in history_queries:
        df = months.read_from_latest_months(
            snapshot, partial(history_queries[args.of], n=args.rows), args.rows
        )
    else:
        df = investigation.card_investigation(
            snapshot.transactions, snapshot.alerts, snapshot.merchants, args.id
        ).orderBy("fraud_no")
    _write_or_show(df, args)


@_register_command("plans")
def _plans(spark: SparkSession, args: Args) -> None:
    """List the predefined queries."""
    for name, plan in all_plans().items():
        print(f"{name:28} {plan.__doc__.splitlines()[0]}")


@_register_command(
    "run",
    "plan",
    "store",
    since={"type": datetime.fromisoformat, "help": "where a recent report starts"},
    rows=_number(None, "where a ranking ends"),
    output=_OUTPUT_OPTION,
)
def _run(spark: SparkSession, args: Args) -> None:
    """Run a predefined query over a store or a folder of Parquet tables."""
    plans = all_plans()
    if args.plan not in plans:
        raise InputRejectedError(
            f"there is no plan {args.plan}; see the command 'plans'"
        )
    plan_kwargs = {
        name: value
        for name in ("since", "rows")
        if (value := vars(args)[name]) is not None
    }
    if (
        unsupported := plan_kwargs.keys()
        - signature(plans[args.plan]).parameters.keys()
    ):
        raise InputRejectedError(f"{args.plan} takes no --{min(unsupported)}")
    _write_or_show(plans[args.plan](spark, args.store, **plan_kwargs), args)


@_register_command("sql", "store", "statement", output=_OUTPUT_OPTION)
def _sql(spark: SparkSession, args: Args) -> None:
    """Run Spark SQL over the six tables and the view monthly_fraud_summary."""
    snapshot = Snapshot.open(spark, args.store)
    snapshot.create_views()
    live_views.get_monthly_summary(snapshot).createOrReplaceTempView(
        "monthly_fraud_summary"
    )
    _write_or_show(spark.sql(args.statement), args)


def _write_or_show(df: DataFrame, args: Args) -> None:
    if getattr(args, "output", None):
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=60)
