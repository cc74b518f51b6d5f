"""Command-line interface, with one subcommand per scheduled or manually triggered job."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.functions.times import seconds_between
from tallygate.operators.validation import DEFAULT_LIMITS, Limits
from tallygate.plans import (
    branch_deliveries,
    bulk,
    loads,
    maintenance,
    publishing,
    split_files,
    synthesis,
)
from tallygate.plans.audit import Attempt, Run
from tallygate.plans.ingest import Policy, ingest_files, read_source
from tallygate.plans.recovery import recover_records
from tallygate.plans.replay import replay_quarantine
from tallygate.plans.rollback import roll_back
from tallygate.plans.warehouse import Warehouse
from tallygate.queries.catalogue import catalogue
from tallygate.schemas import ACCOUNTS, QUARANTINE_FIXES, TRANSACTIONS, Layout
from tallygate.session import build_session
from tallygate.sources import delimited
from tallygate.sources.database import Database
from tallygate.sources.manifest import (
    build_delivery_manifest,
    read_deliveries,
    require_sources,
)
from tallygate.sources.profiles import build_default_profiles
from tallygate.sources.workspace import materialize, temporary_results
from tallygate.streaming.landing import Landing
from tallygate.streaming.loading import ingest_new_csv_files

Command = Callable[[SparkSession, Namespace], None]


def synthesize(spark: SparkSession, options: Namespace) -> None:
    """Write synthetic accounts and transactions as source files."""
    today, seed = options.now.date(), options.seed
    accounts = synthesis.write_synthetic_accounts(
        spark, options.accounts, today, f"{options.out}/accounts", seed
    )
    profiles = build_default_profiles(spark)
    output_dir = f"{options.out}/transactions"
    ledger = synthesis.write_synthetic_transactions(
        accounts, profiles, options.months, today, output_dir, seed
    )
    print(
        f"{ledger.export.row_count} transactions, {ledger.mean_per_account} per account"
    )


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Run the daily ingestion on the transactions and accounts sources."""
    sources = (options.transactions, options.accounts)
    _print_load_summary(
        ingest_files(
            spark,
            *sources,
            options.warehouse,
            _build_run(options),
            _build_policy(options),
        )
    )


def ingest_deliveries(spark: SparkSession, options: Namespace) -> None:
    """Ingest one directory per branch, using each file's header, and count records by outcome."""
    errors_df = build_delivery_manifest(spark, options.deliveries).filter(
        "error IS NOT NULL"
    )
    for (error,) in errors_df.select("error").toLocalIterator():
        print(f"refused: {error}")
    lines_df = materialize(read_deliveries(spark, options.deliveries))
    outcomes_df = branch_deliveries.ingest_deliveries(
        Warehouse(spark, options.warehouse),
        lines_df,
        _build_run(options),
        _build_policy(options),
    )
    counts = sorted(outcomes_df.groupBy("outcome").count().collect())
    print(", ".join(f"{count} {outcome}" for outcome, count in counts))


def ingest_new(spark: SparkSession, options: Namespace) -> None:
    """Incrementally ingest the CSV files added to the landing zone since the last run."""
    landing = Landing(spark, options.landing)
    warehouse = Warehouse(spark, options.warehouse)
    ingest_new_csv_files(landing, warehouse, _build_policy(options))


def load(spark: SparkSession, options: Namespace) -> None:
    """Load transactions outside the daily run: bulk load, full refresh or late-row backfill."""
    warehouse = Warehouse(spark, options.warehouse)
    run = _build_run(options)
    require_sources(spark, options.transactions)
    feed_df = read_source(warehouse, run, TRANSACTIONS, options.transactions)
    if options.mode == "backfill":
        result = loads.backfill(
            warehouse.transactions, feed_df, run.now, _build_limits(options)
        )
    elif options.mode == "refresh":
        result = bulk.full_refresh(warehouse, feed_df, run)
    else:
        result = bulk.staged_load(warehouse, feed_df, run)
    print(f"{result.row_count} loaded")


def split(spark: SparkSession, options: Namespace) -> None:
    """Validate a transactions source and write good and bad rows to separate CSV directories."""
    feed_df = _feed(spark, options.transactions)
    counts = split_files.split_to_files(
        feed_df, options.out, options.now, _build_limits(options)
    )
    print(f"{counts.good} good, {counts.bad} bad")


def load_split(spark: SparkSession, options: Namespace) -> None:
    """Load the good files and quarantine the bad files written by `split`."""
    warehouse = Warehouse(spark, options.warehouse)
    _print_load_summary(
        split_files.load_split(
            warehouse, options.folder, _build_run(options), _build_limits(options)
        )
    )


def load_good(spark: SparkSession, options: Namespace) -> None:
    """Load only the good files written by `split`, without revalidating them."""
    table = Warehouse(spark, options.warehouse).transactions
    report = split_files.load_good_file(table, options.folder, options.now)
    print(f"{report.loaded} loaded, {report.skipped} skipped")


def load_bad(spark: SparkSession, options: Namespace) -> None:
    """Quarantine only the bad files written by `split`."""
    table = Warehouse(spark, options.warehouse).quarantine
    print(
        f"{split_files.load_bad_file(table, options.folder, _build_run(options))} quarantined"
    )


def load_database(spark: SparkSession, options: Namespace) -> None:
    """Run the daily ingestion directly into a relational database."""
    read_transactions = partial(_feed, spark, options.transactions)
    read_accounts = options.accounts_source and partial(
        _feed, spark, options.accounts_source, ACCOUNTS
    )
    target = _open_database(spark, options)
    run = _build_run(options)
    _print_load_summary(
        publishing.load_into_database(
            target, read_transactions, read_accounts, run, _build_limits(options)
        )
    )


def recover(spark: SparkSession, options: Namespace) -> None:
    """Count well-formed and malformed records per delivered file, and save the malformed ones."""
    warehouse = Warehouse(spark, options.warehouse)
    lines_df = read_deliveries(spark, options.deliveries)
    counts_df = recover_records(warehouse, lines_df, _build_run(options).run_id).counts
    for delivery, name, valid, malformed in counts_df.sort(
        "delivery", "file_name"
    ).toLocalIterator():
        print(f"{delivery}/{name}: {valid} sound, {malformed} malformed")


def rollback(spark: SparkSession, options: Namespace) -> None:
    """Roll back the transactions and quarantine entries written by the given runs."""
    result = roll_back(
        Warehouse(spark, options.warehouse), F.col("run_id").isin(options.numbers)
    )
    print(
        f"{result.transactions} transactions and {result.entries} quarantine entries withdrawn"
    )


def settle(spark: SparkSession, options: Namespace) -> None:
    """Update pending transactions with their final status from a transactions source."""
    table = Warehouse(spark, options.warehouse).transactions
    feed_df = _feed(spark, options.transactions)
    print(f"{maintenance.settle_pending(table, feed_df, options.now)} settled")


def replay(spark: SparkSession, options: Namespace) -> None:
    """Apply an optional CSV file of fixes and load quarantined rows that now pass validation."""
    fixes_df = (
        delimited.read_csv(spark, options.fixes, QUARANTINE_FIXES)
        if options.fixes
        else None
    )
    warehouse = Warehouse(spark, options.warehouse)
    result = replay_quarantine(
        warehouse, fixes_df, options.now, _build_limits(options), options.of_run
    )
    print(
        f"{result.loaded.count()} loaded, {result.still_failing.count()} still failing"
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the transactions table into monthly partitions and list unused directories."""
    table = Warehouse(spark, options.warehouse).transactions
    maintenance.compact(table)
    print(*table.unused_folders(), sep="\n")


def export(spark: SparkSession, options: Namespace) -> None:
    """Export the transactions as CSV, or as text for a database's bulk loader."""
    table = Warehouse(spark, options.warehouse).transactions
    df = table.between(options.first, options.last)
    if options.bulk_text:
        result = delimited.write_bulk_text(df.drop("line_id"), options.out)
    else:
        result = delimited.write_csv(df.select(*TRANSACTIONS.names), options.out)
    print(f"{result.row_count} rows in {result.path}")


def publish(spark: SparkSession, options: Namespace) -> None:
    """Sync the four warehouse tables to a relational database."""
    warehouse = Warehouse(spark, options.warehouse)
    counts = publishing.publish(
        warehouse, _open_database(spark, options), options.since
    )
    print(", ".join(f"{count} {name}" for name, count in counts.items()))


def runs(spark: SparkSession, options: Namespace) -> None:
    """Show the latest audit log entries with the duration of each run."""
    runs_df = Warehouse(spark, options.warehouse).runs.read()
    report_df = runs_df.withColumn(
        "seconds", seconds_between(runs_df.started_at, runs_df.completed_at)
    )
    report_df.orderBy("run_id", ascending=False).show(truncate=False)


def queries(_spark: SparkSession, _options: Namespace) -> None:
    """List the built-in queries and what each returns."""
    for name, query_fn in catalogue().items():
        print(f"{name}: {query_fn.__doc__.splitlines()[0]}")


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query on a data directory, and preview the result or save it as Parquet."""
    result_df = catalogue()[options.name](spark, options.data)
    if options.out:
        result_df.write.parquet(options.out)
    else:
        result_df.show(truncate=40)


def _feed(spark: SparkSession, path: str, layout: Layout = TRANSACTIONS) -> DataFrame:
    require_sources(spark, path)
    return delimited.read_feed_csv(spark, path, layout)


def _open_database(
    spark: SparkSession, options: Namespace
) -> publishing.DatabaseWarehouse:
    properties = (
        json.loads(options.connection.read_text()) if options.connection else {}
    )
    target = publishing.DatabaseWarehouse(
        Database(spark, options.url, properties), options.schema
    )
    if options.create:
        target.create()
    return target


def _print_load_summary(attempt: Attempt) -> None:
    print(
        f"{attempt.status}: {attempt.rows_ingested} loaded, {attempt.rows_skipped} skipped, "
        f"{attempt.rows_rejected} quarantined, {attempt.accounts_upserted} accounts upserted"
    )


def _build_run(options: Namespace) -> Run:
    return Run(options.run_id or f"manual__{options.now.isoformat()}", options.now)


def _build_limits(options: Namespace) -> Limits:
    return Limits(options.amount_limit, options.max_age_years)


def _build_policy(options: Namespace) -> Policy:
    return Policy(
        _build_limits(options),
        use_high_water_mark=not options.load_late_rows,
        require_known_account=options.require_known_account,
    )


_ARGUMENTS = {
    "warehouse": {"help": "the folder of the warehouse"},
    "transactions": {"help": "a CSV file, folder or glob"},
    "accounts": {"help": "a CSV file, folder or glob"},
    "deliveries": {"help": "a folder of <delivery>/transactions.csv and accounts.csv"},
    "landing": {"help": "a folder of <feed>/batch_date=<day>/ folders"},
    "out": {"help": "the folder to write to"},
    "folder": {"help": "the folder that `split` wrote to"},
    "url": {"help": "the database's JDBC URL"},
    "mode": {"choices": ["bulk", "refresh", "backfill"]},
    "name": {
        "choices": list(catalogue()),
        "metavar": "name",
        "help": "as `queries` lists it",
    },
    "data": {"help": "a folder of <table>.parquet"},
    "numbers": {
        "type": int,
        "nargs": "+",
        "help": "the run_id of each run, as `runs` shows it",
    },
    "--accounts-source": {"help": "a CSV file, folder or glob of accounts to upsert"},
    "--now": {
        "type": datetime.fromisoformat,
        "help": "the run time; by default the clock's",
    },
    "--run-id": {"help": "give an earlier run's id to retry it"},
    "--of-run": {"help": "replay only this run's entries"},
    "--fixes": {"help": "CSV with fix_id, entry_id, column_name and new_value"},
    "--out": {"help": "a new folder for the result, as Parquet"},
    "--amount-limit": {"type": int, "default": DEFAULT_LIMITS.amount},
    "--max-age-years": {"type": int, "default": DEFAULT_LIMITS.age_years},
    "--load-late-rows": {"action": "store_true", "help": "ignore the high-water mark"},
    "--require-known-account": {
        "action": "store_true",
        "help": "quarantine unknown accounts",
    },
    "--first": {
        "type": datetime.fromisoformat,
        "default": datetime.min,
        "help": "from this time",
    },
    "--last": {
        "type": datetime.fromisoformat,
        "default": datetime.max,
        "help": "up to this time",
    },
    "--bulk-text": {"action": "store_true", "help": "tab-separated, without a header"},
    "--connection": {
        "type": Path,
        "help": "a JSON file of JDBC properties, such as the password",
    },
    "--schema": {
        "default": publishing.DEFAULT_SCHEMA,
        "help": "the schema of the tables",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "help": "send only rows loaded from this time on",
    },
    "--create": {"action": "store_true", "help": "create absent tables first"},
    "--accounts": {"type": int, "default": 500},
    "--months": {"type": int, "default": 6},
    "--seed": {"type": int, "default": synthesis.DEFAULT_SEED},
}

_LIMIT_ARGS = "--amount-limit --max-age-years"
_POLICY_ARGS = f"{_LIMIT_ARGS} --load-late-rows --require-known-account"
_DATABASE_ARGS = "url --connection --schema --create"
_COMMANDS: dict[Command, str] = {
    synthesize: "out --accounts --months --seed --now",
    ingest: f"transactions accounts warehouse --now --run-id {_POLICY_ARGS}",
    ingest_deliveries: f"deliveries warehouse --now --run-id {_POLICY_ARGS}",
    ingest_new: f"landing warehouse {_POLICY_ARGS}",
    load: f"mode transactions warehouse --now --run-id {_LIMIT_ARGS}",
    split: f"transactions out --now {_LIMIT_ARGS}",
    load_split: f"folder warehouse --now --run-id {_LIMIT_ARGS}",
    load_good: "folder warehouse --now",
    load_bad: "folder warehouse --now --run-id",
    load_database: f"transactions {_DATABASE_ARGS} --accounts-source --now --run-id {_LIMIT_ARGS}",
    recover: "deliveries warehouse --run-id",
    rollback: "warehouse numbers",
    settle: "transactions warehouse --now",
    replay: f"warehouse --fixes --of-run --now {_LIMIT_ARGS}",
    compact: "warehouse",
    export: "warehouse out --bulk-text --first --last",
    publish: f"warehouse {_DATABASE_ARGS} --since",
    runs: "warehouse",
    queries: "",
    query: "name data --out",
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tallygate", description="Ingest and check bank transactions."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(
            command=command, now=datetime.now().replace(microsecond=0)
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Errors cause a non-zero exit code so the scheduler can retry the job."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallygate").setLevel(logging.INFO)
    spark = build_session()
    with temporary_results(spark):
        options.command(spark, options)
