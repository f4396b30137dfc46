"""The fraud rules, their variants and the persisted fraud report."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardwarden.concurrency import run_concurrently
from cardwarden.feeds.delivery import Delivery
from cardwarden.fraud import probing, rules, travel
from cardwarden.fraud.bank import (
    BankData,
    materialize_card_owners,
    owner_links,
    join_owners,
)
from cardwarden.functions.times import gap, minute_part
from cardwarden.operators.joins import lookup_join, filter_new_rows
from cardwarden.plans.setting import REPORT_RUN_TS, create_scratch_warehouse
from cardwarden.schemas import BLACKLIST, FRAUD_REPORT, TERMINALS, TRANSACTIONS
from cardwarden.scratch import materialize
from cardwarden.sources.extracts import Extracts
from cardwarden.warehouse.loads import LOADERS, Loader
from cardwarden.warehouse.report import append_new_hits

_INTERIM_RUNS = (datetime(2024, 1, 15), datetime(2024, 2, 1))
_CLOSING_RUN = datetime(2024, 2, 22)


def fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five rules on all stored transactions, write the hits to an empty report and return it."""
    extracts = Extracts(spark, data_dir)
    warehouse = create_scratch_warehouse(extracts)
    append_new_hits(
        warehouse, rules.all_hits(BankData.of(extracts), details=False), REPORT_RUN_TS
    )
    return warehouse.read(FRAUD_REPORT)


def accumulate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report incrementally in three runs, each on the transactions delivered so far, and return it."""
    extracts = Extracts(spark, data_dir)
    warehouse = create_scratch_warehouse(extracts)
    bank = BankData.of(extracts)
    for run_ts in _INTERIM_RUNS:
        delivered = bank.transactions.filter(col("feed_date") < run_ts.date())
        append_new_hits(
            warehouse,
            rules.all_hits(replace(bank, transactions=delivered), details=False),
            run_ts,
        )
    append_new_hits(warehouse, rules.all_hits(bank, details=False), _CLOSING_RUN)
    return warehouse.read(FRAUD_REPORT)


def unreported_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the three feed loads and return the hits they would add to the report."""
    hits_before, hits_after = _hits_before_and_after_loads(Extracts(spark, data_dir))
    return filter_new_rows(hits_after, hits_before)


def outdated_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the three feed loads and return the hits they would invalidate, which the report still retains."""
    hits_before, hits_after = _hits_before_and_after_loads(Extracts(spark, data_dir))
    return filter_new_rows(hits_before, hits_after)


def union_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits of all five rules without writing them to the report."""
    return rules.to_report_rows(rules.all_hits(BankData.of(Extracts(spark, data_dir))))


def fraud_hits_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits of all five rules, measuring gaps as total elapsed time and including every city hop."""
    settings = rules.RuleSettings(elapsed_gaps=True, first_hop_only=False)
    return rules.to_report_rows(
        rules.all_hits(BankData.of(Extracts(spark, data_dir)), settings)
    )


def fraud_hit_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hit with its transaction, card, account and client details."""
    return rules.to_detail_rows(rules.all_hits(BankData.of(Extracts(spark, data_dir))))


def fraud_blacklisted_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions made on or after the date the owner's passport was blacklisted."""
    return _apply_document_rule(spark, data_dir, rules.BLACKLISTED_PASSPORT)


def fraud_expired_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions made on or after the expiry date of the owner's passport."""
    return _apply_document_rule(spark, data_dir, rules.EXPIRED_PASSPORT)


def fraud_expired_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions made on or after the expiry date of the account agreement."""
    return _apply_document_rule(spark, data_dir, rules.EXPIRED_ACCOUNT)


def fraud_city_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each client's first city change that meets the report's hour-based gap condition."""
    return rules.to_report_rows(
        rules.city_hop_hits(*_read_city_hop_inputs(spark, data_dir))
    )


def fraud_amount_probing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments and withdrawals that succeeded after three rejected attempts with decreasing amounts."""
    return rules.to_report_rows(
        rules.find_amount_probing_hits(*_read_transactions_and_owners(spark, data_dir))
    )


def city_hops_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every city change within one hour of elapsed time, using current terminal locations."""
    return travel.find_quick_hops(
        travel.build_visits(*_read_city_hop_inputs(spark, data_dir))
    )


def city_hops_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every city change within one hour of elapsed time, using point-in-time terminal locations."""
    return travel.find_quick_hops(
        travel.build_visits_as_of(*_read_city_hop_inputs(spark, data_dir))
    )


def amount_probing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete amount-probing runs of any length on cards with a known owner, using total elapsed time."""
    transactions, owners = _read_transactions_and_owners(spark, data_dir)
    return lookup_join(
        probing.find_probing_runs(transactions), owners, "card_num", "left_semi"
    )


def join_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its card's current account and client, dropping unmatched transactions."""
    return join_owners(*_read_transactions_and_owners(spark, data_dir)).select(
        *(column for column in TRANSACTIONS.columns if column != "feed_date"),
        "account_num",
        "account_valid_to",
        "client_id",
        "fio",
        "passport_num",
        "passport_valid_to",
        "phone",
    )


def next_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the timestamp and city of the next transaction for the same passport."""
    return travel.add_next_visit(
        travel.build_visits(*_read_city_hop_inputs(spark, data_dir))
    )


def previous_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the amount, timestamp and result of the previous three on the same card."""
    attempts = probing.add_previous_attempts(
        Extracts(spark, data_dir).read(TRANSACTIONS)
    )
    lag_columns = [column for column in attempts.columns if column.startswith("prev_")]
    gap_minute_part = minute_part(gap("prev_trans_date_1", "trans_date")).alias(
        "gap_minute_part"
    )
    return attempts.select(
        "trans_id", "card_num", "trans_date", *lag_columns, gap_minute_part
    )


def _hits_before_and_after_loads(extracts: Extracts) -> list[DataFrame]:
    def dry_run_load(loader: Loader) -> DataFrame:
        return materialize(
            loader.admit(
                Delivery.of_rows(extracts.read(loader.feed_rows)), extracts
            ).rows
        )

    new_transactions, history, blacklist_entries = run_concurrently(
        extracts.spark, [partial(dry_run_load, loader) for loader in LOADERS]
    )
    hits_per_run = rules.find_hits_before_and_after_load(
        BankData.of(extracts),
        new_transactions,
        history,
        BLACKLIST.conform(blacklist_entries),
        details=False,
    )
    return [rules.to_report_rows(hits) for hits in hits_per_run]


def _apply_document_rule(
    spark: SparkSession, data_dir: str, rule: rules.Rule
) -> DataFrame:
    extracts = Extracts(spark, data_dir)
    owners = owner_links(
        extracts,
        extracts.read(BLACKLIST) if rule is rules.BLACKLISTED_PASSPORT else None,
    )
    return rules.to_report_rows(
        rules.find_document_hits(extracts.read(TRANSACTIONS), owners, [rule])
    )


def _read_transactions_and_owners(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    extracts = Extracts(spark, data_dir)
    return extracts.read(TRANSACTIONS), materialize_card_owners(extracts)


def _read_city_hop_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return *_read_transactions_and_owners(spark, data_dir), Extracts(
        spark, data_dir
    ).read(TERMINALS)
