"""Test the physical plans of the fraud rules: scans, transaction shuffle counts and disallowed operators."""

import re
from datetime import datetime, timedelta
from decimal import Decimal
from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter

from cardwarden.fraud.bank import BankData
from cardwarden.fraud.rings import find_fraud_rings
from cardwarden.models.features import build_transaction_features
from cardwarden.operators.joins import prune_stored_ids
from cardwarden.operators.skew import HotKeys
from cardwarden.plans import loads, rules
from cardwarden.plans.catalog import PLANS, sql_statement
from cardwarden.schemas import TERMINALS, TRANSACTIONS
from cardwarden.scratch import materialize
from cardwarden.sources.extracts import Extracts
from tests.support.results import assert_same_rows, run_sql
from tests.support.tables import CURRENT_VERSION_FIELDS, InMemoryTableSource


@pytest.fixture
def explained(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def transaction_scans(text):
    return re.findall(r"Location: .*card_transactions.*\n(.*\n.*)", text)


def test_expired_passport_rule_reads_two_columns_without_shuffle(
    spark, sample_dir, explained
):
    plan = explained(rules.fraud_expired_passport(spark, sample_dir))
    (scan,) = transaction_scans(plan)
    assert "IsNotNull(trans_date)" in scan
    assert "ReadSchema: struct<trans_date:timestamp_ntz,card_num:string>" in scan
    assert not re.search(r"\) Exchange", plan)


@pytest.fixture
def plans_run_by(monkeypatch, explained):
    """Capture the plan of every DataFrame a job writes or collects, including probe queries and intermediate tables."""

    def capture_plans(job, spark, data_dir):
        plans = []
        df_class = type(spark.range(0))
        lock = Lock()
        for cls, action in (
            (DataFrameWriter, "parquet"),
            (df_class, "collect"),
            (df_class, "toArrow"),
        ):

            def wrapper(self, *args, original_action=getattr(cls, action), **kwargs):
                with lock:
                    plans.append(
                        explained(self if isinstance(self, df_class) else self._df)
                    )
                return original_action(self, *args, **kwargs)

            monkeypatch.setattr(cls, action, wrapper)
        job(spark, data_dir).collect()
        return plans

    return capture_plans


def test_fraud_report_without_broadcast_scans_transactions_three_times_and_shuffles_four_times(
    spark, configure, sample_dir, plans_run_by
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plans = plans_run_by(rules.fraud_report, spark, sample_dir)
    assert len(transaction_scans("".join(plans))) == 3
    assert not re.search(
        "Broadcast|Cartesian|Python|SinglePartition|rangepartitioning", "".join(plans)
    )
    sampling_plan, *rule_plans = filter(transaction_scans, plans)
    assert "pmod(hash(trans_id" in sampling_plan
    shuffles = re.findall(r"Arguments: hashpartitioning\((.*)", "".join(rule_plans))
    skew_safe_shuffles = [
        keys for keys in shuffles if "_salt" in keys or "_piece" in keys
    ]
    # Each of the three joins also shuffles its dimension.
    assert len(skew_safe_shuffles) == 4 + 3 and all(
        "terminal_id" in keys for keys in set(shuffles) - set(skew_safe_shuffles)
    )
    lag_windows = re.findall(
        r"lag\(.*?windowspecdefinition\((.*?)specifiedwindowframe", "".join(rule_plans)
    )
    assert lag_windows and all("_stretch" in window for window in lag_windows)


def test_transaction_load_parses_feed_once(spark, sample_dir, plans_run_by):
    plans = plans_run_by(loads.append_transactions, spark, sample_dir)
    assert len(re.findall("Location: .*transaction_feed", "".join(plans))) == 2
    assert sum("RLIKE" in plan for plan in plans) == 1


def test_prune_stored_ids_pushes_range_filter_down_to_fact_scan(
    spark, sample_dir, explained
):
    pruned_df = prune_stored_ids(
        Extracts(spark, sample_dir).read(TRANSACTIONS),
        spark.range(5, 10).toDF("trans_id"),
        "trans_id",
    )
    (scan,) = transaction_scans(explained(pruned_df))
    assert "GreaterThanOrEqual(trans_id,5), LessThanOrEqual(trans_id,9)" in scan


@pytest.fixture
def run_as_if_large(spark, configure, awkward_dir, plans_run_by):
    """Capture a job's plans with all tables above the broadcast threshold, checking rows against any reference SQL."""

    def run(name):
        configure({"spark.sql.autoBroadcastJoinThreshold": 1})

        def run_and_validate(spark, data_dir):
            df = PLANS[name](spark, data_dir)
            if reference_sql := sql_statement(name):
                assert_same_rows(df, run_sql(data_dir, reference_sql))
            return df

        return plans_run_by(run_and_validate, spark, awkward_dir)

    return run


def assert_terminal_column_not_shuffled(plans):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*trans_date#.*)",
        "".join(filter(transaction_scans, plans)),
    )
    assert shuffle_inputs and not [
        columns for columns in shuffle_inputs if "terminal#" in columns
    ]


def test_daily_job_prefilters_cards_and_does_not_shuffle_terminal_column(
    run_as_if_large,
):
    plans = run_as_if_large("warehouse_daily_run")
    assert_terminal_column_not_shuffled(plans)
    (card_window_plan,) = [
        plan for plan in filter(transaction_scans, plans) if "prev_amt_3" in plan
    ]
    assert "bit_or" in card_window_plan


def test_rules_scan_large_table_three_times_excluding_recent_feed_scans(
    run_as_if_large,
):
    scans = transaction_scans("".join(run_as_if_large("fraud_report")))
    assert len([scan for scan in scans if "GreaterThan(feed_date" not in scan]) == 3


def test_cumulative_report_does_not_shuffle_terminal_column(run_as_if_large):
    assert_terminal_column_not_shuffled(run_as_if_large("accumulate_report"))


def test_unreported_hits_does_not_shuffle_terminal_column(run_as_if_large):
    assert_terminal_column_not_shuffled(run_as_if_large("unreported_hits"))


def test_outdated_hits_does_not_shuffle_terminal_column(run_as_if_large):
    assert_terminal_column_not_shuffled(run_as_if_large("outdated_hits"))


@pytest.mark.parametrize("name", ["outdated_hits", "unreported_hits"])
def test_dry_run_shares_transaction_shuffle_between_pre_and_post_load_states(
    run_as_if_large, name
):
    (passport_window_plan,) = [
        plan
        for plan in filter(transaction_scans, run_as_if_large(name))
        if "prev_terminal_city" in plan
    ]
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*trans_date#.*)", passport_window_plan
    )
    assert len(shuffle_inputs) == 2 and not [
        columns for columns in shuffle_inputs if "loaded#" in columns
    ]


def test_feature_windows_are_split_only_for_hot_cards(spark, explained, monkeypatch):
    start = datetime(2024, 1, 1)
    cards = ["hot", "usual", None]
    transactions = [
        (
            n,
            start + timedelta(minutes=25 * (n // 2)),
            cards[n % 3],
            "PAYMENT",
            Decimal(n % 7),
        )
        for n in range(90)
    ]
    tables = {
        TRANSACTIONS: [
            (*txn, "REJECT" if txn[0] % 4 else None, "AAABC"[txn[0] % 5], start.date())
            for txn in transactions
        ],
        TERMINALS: [
            (key, "ATM", city, None, *CURRENT_VERSION_FIELDS)
            for key, city in (("A", "Тверь"), ("B", "Омск"))
        ],
    }
    bank = BankData.of(InMemoryTableSource(spark, tables))

    def build_features(*hot_keys):
        monkeypatch.setattr(
            HotKeys,
            "of",
            lambda df, column, row_id: HotKeys(column, dict.fromkeys(hot_keys, 2)),
        )
        return build_transaction_features(bank)

    features_df = build_features("hot")
    assert re.search(
        r"lag\(.*windowspecdefinition\(card_num#\d+, trans_date", explained(features_df)
    )
    assert features_df.count() == len(transactions)
    assert_same_rows(features_df, build_features("hot", "usual"))


def test_ring_detection_prefilters_transactions_without_changing_the_result(
    spark, configure, sample_dir, plans_run_by
):
    bank = BankData.of(Extracts(spark, sample_dir))
    hits_df = materialize(bank.transactions.filter("oper_result = 'REJECT'"))
    expected = find_fraud_rings(hits_df, bank.transactions, bank.owners).toArrow()
    configure({"spark.sql.autoBroadcastJoinThreshold": 1})

    def run_and_validate(spark, data_dir):
        rings_df = find_fraud_rings(hits_df, bank.transactions, bank.owners)
        assert_same_rows(rings_df, expected)
        return rings_df

    scan_plans = list(
        filter(transaction_scans, plans_run_by(run_and_validate, spark, sample_dir))
    )
    assert len(expected) and scan_plans and all("bit_or" in plan for plan in scan_plans)


def test_probing_stream_prefilters_stored_attempts_using_rejects(run_as_if_large):
    state_plans = [
        plan
        for plan in run_as_if_large("stream_amount_probing")
        if re.search("Location.*probing_att", plan)
    ]
    window_plans = [plan for plan in state_plans if "row_number" in plan]
    assert any("EqualTo(oper_result,REJECT)" in plan for plan in state_plans)
    assert window_plans and all("bit_or" in plan for plan in window_plans)


def test_terminal_change_impact_does_not_shuffle_terminal_column(run_as_if_large):
    assert_terminal_column_not_shuffled(run_as_if_large("terminal_change_impact"))


def test_falls_back_to_shuffle_join_when_terminals_exceed_memory_limit(
    run_as_if_large, monkeypatch
):
    monkeypatch.setattr("cardwarden.operators.skew._MAX_HASH_TABLE_BYTES", 100)
    window_plans = [
        plan
        for plan in filter(transaction_scans, run_as_if_large("terminal_change_impact"))
        if "lag(" in plan
    ]
    assert len(window_plans) == 2 and "Broadcast" not in "".join(window_plans)
