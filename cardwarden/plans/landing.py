"""Queries over the landing folder and load ledger: file contents, pending files and missing deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from cardwarden.analytics import feed_health
from cardwarden.feeds.delivery import data_rows
from cardwarden.plans.setting import restore_landing_folder, create_scratch_warehouse
from cardwarden.schemas import LANDING_FILES, LEDGER
from cardwarden.sources.extracts import Extracts
from cardwarden.sources.landing import (
    FeedFiles,
    classify_files,
    list_files,
    route_files,
    with_load_order,
)
from cardwarden.warehouse.audit import restore_audit
from cardwarden.warehouse.loads import (
    BLACKLIST_LOADER,
    TERMINAL_LOADER,
    TRANSACTION_LOADER,
    Loader,
)


def scan_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of every readable transaction file as raw strings."""
    return _scan(Extracts(spark, data_dir), TRANSACTION_LOADER)


def scan_terminals_xlsx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of every readable terminal workbook."""
    return _scan(Extracts(spark, data_dir), TERMINAL_LOADER)


def scan_blacklist_xlsx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passports and dates from every readable blacklist workbook."""
    return _scan(Extracts(spark, data_dir), BLACKLIST_LOADER).drop("bad_date")


def route_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing folder and return the feed and date of each file that matches a feed."""
    files = list_files(spark, restore_landing_folder(Extracts(spark, data_dir)))
    return route_files(files).filter(isnotnull("feed"))


def pending_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing file's feed, date and status, with the load order of pending files."""
    extracts = Extracts(spark, data_dir)
    return with_load_order(
        classify_files(extracts.read(LANDING_FILES), extracts.read(LEDGER))
    )


def count_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files loaded by each run, in total and by feed."""
    return feed_health.count_files_per_run(Extracts(spark, data_dir).read(LEDGER))


def load_audit_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the load audit from the ledger and return the freshness of each feed's target table after each run."""
    extracts = Extracts(spark, data_dir)
    freshness = feed_health.compute_freshness(extracts.read(LEDGER))
    restore_audit(create_scratch_warehouse(extracts), freshness)
    return freshness


def missing_feed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates for which a feed was never loaded."""
    return feed_health.find_missing_days(Extracts(spark, data_dir).read(LEDGER))


def _scan(extracts: Extracts, loader: Loader) -> DataFrame:
    return data_rows(
        loader.scan(
            FeedFiles(extracts.spark, restore_landing_folder(extracts), loader.feed)
        )
    )
