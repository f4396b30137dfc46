"""Daily warehouse load and fraud detection job."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from cardwarden import scratch
from cardwarden.concurrency import run_concurrently
from cardwarden.fraud.bank import BankData
from cardwarden.fraud.rules import DEFAULT_SETTINGS, RULES, RuleSettings, all_hits
from cardwarden.functions.columns import prepend_constants, union_all
from cardwarden.functions.times import moment
from cardwarden.schemas import (
    BLACKLIST,
    FRAUD_REPORT,
    LEDGER,
    TERMINALS,
    TRANSACTIONS,
    TableSource,
)
from cardwarden.sources.landing import list_files
from cardwarden.warehouse.bootstrap import bootstrap
from cardwarden.warehouse.loads import (
    BLACKLIST_LOADER,
    TERMINAL_LOADER,
    TRANSACTION_LOADER,
    build_landing_report,
    load_deliveries,
    load_landing_folder,
    read_pending,
)
from cardwarden.warehouse.report import append_new_hits
from cardwarden.warehouse.store import TableStore, TableView, WriteListener


@dataclass(frozen=True)
class RunSummary:
    """Counts for one ``run_daily`` call. After a restart, work completed before the failure is not counted again."""

    loaded_files: int
    rejected_files: int
    new_hits: int


def run_daily(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    run_time: datetime,
    seed: TableSource | None = None,
    settings: RuleSettings = DEFAULT_SETTINGS,
    on_write: WriteListener | None = None,
) -> RunSummary:
    """Bootstrap the warehouse, load pending files from ``landing`` and append new hits to the fraud report.

    ``seed`` supplies clients, accounts and cards, and is no longer read once they are stored. Rejected files do
    not fail the job. After a failure, call again with the same ``run_time`` to resume the run. Transactions are
    committed before any workbook is opened, so a failure in either load does not roll back the other.

    The rules scan the full history on every run, because a late-arriving transaction, a backdated blacklist
    entry or a relocated terminal can make an old transaction suspicious.
    """
    store = TableStore(spark, warehouse, on_write)
    with scratch.scope():
        files = list_files(spark, landing)
        read_transactions = partial(
            read_pending, store, landing, run_time, [TRANSACTION_LOADER], files
        )
        _, deliveries = run_concurrently(
            spark, [partial(bootstrap, store, seed, run_time), read_transactions]
        )
        load_results = load_deliveries(store, deliveries, run_time)
        load_results |= load_landing_folder(
            store, landing, run_time, [TERMINAL_LOADER, BLACKLIST_LOADER], files
        )
        new_hits = append_new_hits(
            store, all_hits(BankData.of(store), settings, details=False), run_time
        )
    return RunSummary(
        loaded_files=sum(result.loaded_files for result in load_results.values()),
        rejected_files=sum(result.rejected_files for result in load_results.values()),
        new_hits=new_hits.count(),
    )


def build_run_report(store: TableView, landing: str, run_time: datetime) -> DataFrame:
    """Summarize a run by ``kind``: status per landing ``file``, row count per ``table`` and new hits per ``rule``."""
    files = build_landing_report(store, landing, run_time).selectExpr(
        "file_name as name", "status", "data_rows as row_count"
    )
    table_counts = [
        prepend_constants(
            store.read(table).agg(count("*").alias("row_count")), name=table.name
        )
        for table in (TRANSACTIONS, TERMINALS, BLACKLIST, LEDGER, FRAUD_REPORT)
    ]
    new_hits = store.read(FRAUD_REPORT).filter(col("report_dt") == moment(run_time))
    hit_counts = new_hits.agg(
        *(
            count_if(col("event_code") == rule.code).alias(str(rule.code))
            for rule in RULES
        )
    )
    sections = {
        "file": files,
        "table": union_all(table_counts),
        "rule": hit_counts.unpivot([], None, "name", "row_count"),
    }
    report = union_all(
        prepend_constants(df, kind=kind) for kind, df in sections.items()
    )
    return report.select(moment(run_time).alias("run_ts"), "*")
