"""Keep a card warehouse and its fraud report."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from cardwarden.fraud.rules import RuleSettings
from cardwarden.plans.catalog import PLANS
from cardwarden.schemas import LEDGER, Table
from cardwarden.session import build_session
from cardwarden.sources.extracts import Extracts
from cardwarden.warehouse.audit import AUDITED_TABLES, table_status
from cardwarden.warehouse.bootstrap import SeedError, adopt
from cardwarden.warehouse.daily import run_daily
from cardwarden.warehouse.loads import reload_transaction_day
from cardwarden.warehouse.seed_report import report_seed_length_violations
from cardwarden.warehouse.store import TableStore
from cardwarden.warehouse.views import register_sql_views


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cardwarden").setLevel(logging.INFO)
    try:
        options.action(options)
    except (FileNotFoundError, SeedError) as error:
        raise SystemExit(str(error)) from error


def _daily(options: Namespace) -> None:
    """Load the pending feed files and extend the fraud report."""
    spark = build_session()
    seed = Extracts(spark, options.seed, infer_schemas=True) if options.seed else None
    settings = RuleSettings(
        elapsed_gaps=options.elapsed_gaps, first_hop_only=not options.every_hop
    )
    run_time = options.run_time or datetime.now()
    print(f"Run time {run_time.isoformat()}")
    summary = run_daily(
        spark, options.landing, options.warehouse, run_time, seed, settings
    )
    print(
        f"{summary.loaded_files} files loaded, {summary.rejected_files} rejected, {summary.new_hits} new hits"
    )


def _reload(options: Namespace) -> None:
    """Replace one day's transactions by that day's files in the landing folder, and list the ids that changed."""
    diff = reload_transaction_day(
        _open_existing_store(options), options.landing, options.day, datetime.now()
    )
    _write_or_show(diff.filter("outcome != 'unchanged'"), options)


def _misfits(options: Namespace) -> None:
    """Store the seed values that are too long for their columns in the table seed_misfits, and sum them up."""
    spark = build_session()
    _write_or_show(
        report_seed_length_violations(
            TableStore(spark, options.warehouse), Extracts(spark, options.extracts)
        ),
        options,
    )


def _adopt(options: Namespace) -> None:
    """Take over the tables that an earlier system exported, without copying or checking them."""
    spark = build_session()
    extracts = Extracts(spark, options.extracts)
    available_tables = [
        table for table in (*AUDITED_TABLES, LEDGER) if extracts.holds(table)
    ]
    if not available_tables:
        raise SystemExit(f"No extracts in {options.extracts}")
    adopted_tables = adopt(
        TableStore(spark, options.warehouse), extracts, *available_tables
    )
    print(
        f"Adopted: {', '.join(table.name for table in adopted_tables) or 'nothing new'}"
    )


def _status(options: Namespace) -> None:
    """Show each table's size and last load time."""
    table_status(_open_existing_store(options)).orderBy("table_name").show(
        truncate=False
    )


def _table(options: Namespace) -> None:
    """Show or export a stored table."""
    store = _open_existing_store(options)
    _write_or_show(store.read(_get_stored_table(store, options.name)), options)


def _sql(options: Namespace) -> None:
    """Query the stored tables, and the view terminals_in_service, with Spark SQL."""
    store = _open_existing_store(options)
    register_sql_views(store)
    _write_or_show(store.spark.sql(options.statement), options)


def _compact(options: Namespace) -> None:
    """Rewrite a stored table into few, well-sized files."""
    store = _open_existing_store(options)
    store.compact(_get_stored_table(store, options.name))


def _unlisted(options: Namespace) -> None:
    """List the folders that no table uses any more."""
    for folder in _open_existing_store(options).unlisted_folders():
        print(folder)


def _plans(_: Namespace) -> None:
    """List the ready-made queries."""
    for name, plan in PLANS.items():
        print(f"{name:32}{plan.__doc__.splitlines()[0]}")


def _plan(options: Namespace) -> None:
    """Run a ready-made query on a folder of Parquet extracts."""
    _write_or_show(PLANS[options.name](build_session(), options.extracts), options)


def _open_existing_store(options: Namespace) -> TableStore:
    store = TableStore(build_session(), options.warehouse)
    if not store.tables():
        raise SystemExit(f"No warehouse at {store.root}")
    return store


def _get_stored_table(store: TableStore, name: str) -> Table:
    tables = store.tables()
    if name not in tables:
        raise SystemExit(
            f"No table {name}. The warehouse has: {', '.join(sorted(tables))}"
        )
    return tables[name]


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cardwarden", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    commands = {}
    for action in (
        _daily,
        _reload,
        _misfits,
        _adopt,
        _status,
        _table,
        _sql,
        _compact,
        _unlisted,
        _plans,
        _plan,
    ):
        commands[action] = subparsers.add_parser(
            action.__name__[1:], help=action.__doc__, description=action.__doc__
        )
        commands[action].set_defaults(action=action)

    for action in (
        _daily,
        _reload,
        _misfits,
        _adopt,
        _status,
        _table,
        _sql,
        _compact,
        _unlisted,
    ):
        commands[action].add_argument(
            "--warehouse", required=True, help="the warehouse's folder"
        )
    for action in (_misfits, _adopt, _plan):
        commands[action].add_argument(
            "--extracts", required=True, help="a folder of Parquet extracts"
        )
    for action in (_reload, _misfits, _table, _sql, _plan):
        commands[action].add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        commands[action].add_argument(
            "--output", help="write all rows to this new Parquet folder instead"
        )
    for action in (_table, _compact):
        commands[action].add_argument("name", help="the table's name")
    for action in (_daily, _reload):
        commands[action].add_argument(
            "--landing", required=True, help="the folder in which feed files arrive"
        )
    commands[_reload].add_argument(
        "day",
        type=date.fromisoformat,
        help="the date in the files' names, as YYYY-MM-DD",
    )
    commands[_sql].add_argument("statement")
    commands[_plan].add_argument("name", choices=PLANS, metavar="name")

    daily_parser = commands[_daily]
    daily_parser.add_argument(
        "--seed",
        help="a folder with extracts of clients, accounts and cards; needed once",
    )
    daily_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="default: now; repeat it to finish a failed run",
    )
    daily_parser.add_argument(
        "--elapsed-gaps",
        action="store_true",
        help="test true elapsed time between transactions",
    )
    daily_parser.add_argument(
        "--every-hop",
        action="store_true",
        help="report every city hop, not only a client's first",
    )
    return parser
