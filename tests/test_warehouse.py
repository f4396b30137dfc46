"""Test warehouse reruns, crash recovery and load auditing on synthetic data."""

from contextlib import nullcontext
from datetime import date, datetime

import pytest

from cardwarden import schemas
from cardwarden.fraud import bank
from cardwarden.functions.times import NEVER_LOADED, OPEN_END
from cardwarden.plans.setting import LOAD_RUN_TS
from cardwarden.plans.shared_sql import APPENDED, NEW_BLACKLIST_ENTRIES, merged_history
from cardwarden.schemas import (
    ACCOUNTS,
    BLACKLIST,
    CARDS,
    CLIENTS,
    FRAUD_REPORT,
    LEDGER,
    TERMINALS,
    TRANSACTIONS,
)
from cardwarden.sources.extracts import Extracts
from cardwarden.sources.landing import FeedFiles
from cardwarden.warehouse import loads
from cardwarden.warehouse.audit import read_audit, restore_audit
from cardwarden.warehouse.bootstrap import SeedError, adopt, bootstrap
from cardwarden.warehouse.daily import run_daily
from cardwarden.warehouse.report import append_new_hits
from cardwarden.warehouse.seed_report import report_seed_length_violations
from cardwarden.warehouse.store import TableStore
from cardwarden.warehouse.views import register_sql_views
from tests.support.files import build_text_file, workbook, write_files
from tests.support.results import as_rows, assert_same_rows, parametrize_plans, run_sql
from tests.support.tables import InMemoryTableSource, create_df, write_extracts

DAY = date(2024, 3, 1)
FIRST = datetime(2024, 3, 2, 2)
SECOND = datetime(2024, 3, 3, 2)
SEED = {
    CLIENTS: [{"client_id": "1"}],
    ACCOUNTS: [
        {"account_num": "a", "client": "1"},
        {"account_num": "b"},
        {"account_num": "orphan", "client": "2"},
    ],
    CARDS: [
        {"card_num": "x", "account_num": "a"},
        {"card_num": "y", "account_num": "orphan"},
    ],
}


class SimulatedCrash(Exception):
    pass


def get_last_updates(store):
    return {
        name: last_update
        for name, last_update in read_audit(store).collect()
        if last_update != NEVER_LOADED
    }


def lines(spark, *ids):
    rows = [
        dict(transaction_id=raw_id, file_name="f", feed_date=DAY, line_no=n)
        for n, raw_id in enumerate(ids, 1)
    ]
    return create_df(spark, schemas.TRANSACTION_FEED, rows)


def test_bootstrap_resumes_partial_seed_and_rejects_orphans(spark, store):
    def crash_on_cards(table):
        if table is CARDS:
            raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        bootstrap(
            TableStore(spark, store.root, crash_on_cards),
            InMemoryTableSource(spark, SEED),
            FIRST,
        )
    store.refresh()
    bootstrap(store, InMemoryTableSource(spark, SEED), SECOND)
    assert get_last_updates(store) == {
        "clients": FIRST,
        "accounts": FIRST,
        "cards": SECOND,
    }
    assert_same_rows(store.read(ACCOUNTS).select("account_num"), [("a",), ("b",)])
    assert_same_rows(store.read(CARDS).select("card_num"), [("x",)])


def test_seed_with_null_or_duplicate_keys_is_not_written(spark, store):
    with pytest.raises(
        SeedError, match="card_num is null in 1 rows; card_num is repeated in 2 rows"
    ):
        bootstrap(
            store,
            InMemoryTableSource(
                spark, SEED | {CARDS: [{}, {"card_num": "x"}, {"card_num": "x"}]}
            ),
            FIRST,
        )
    assert not store.was_written(CLIENTS)


def test_seed_rows_without_scd2_columns_become_current_versions(spark, store):
    class UnversionedSource(InMemoryTableSource):
        def read(self, table):
            return (
                super()
                .read(table)
                .drop("effective_from", "effective_to", "deleted_flg")
            )

    bootstrap(store, UnversionedSource(spark, SEED), FIRST)
    assert_same_rows(store.read(CARDS), [("x", "a", FIRST, OPEN_END, 0)])


def test_staging_overwrites_previous_batch(spark, store):
    loads.stage_lines(store, lines(spark, "1", "2"))
    loads.stage_lines(store, lines(spark, "3", "x"))
    assert_same_rows(
        store.read(schemas.STAGED_TRANSACTIONS).select("trans_id", "malformed"),
        [(3, False), (None, True)],
    )


def test_replayed_transaction_file_is_rejected_without_changing_loaded_data(
    spark, store
):
    results = [
        loads.load_rows(store, loads.TRANSACTION_LOADER, lines(spark, "1", "2"), run_ts)
        for run_ts in (FIRST, SECOND)
    ]
    assert [(result.loaded_files, result.rejected_files) for result in results] == [
        (1, 0),
        (0, 1),
    ]
    assert store.read(TRANSACTIONS).count() == 2
    assert_same_rows(store.read(LEDGER), [("f", FIRST)])
    assert get_last_updates(store) == {"transactions": FIRST}


def test_snapshot_replay_is_idempotent(spark, store):
    snapshot_rows = [
        ("T", "ATM", city, None, str(n), date(2024, 2, n))
        for n, city in enumerate(["Тверь", "Омск", "Омск"], 1)
    ]
    histories = []
    for run_ts in (FIRST, SECOND):
        loads.load_rows(
            store,
            loads.TERMINAL_LOADER,
            create_df(spark, schemas.TERMINAL_FEED, snapshot_rows),
            run_ts,
        )
        histories.append(store.read(TERMINALS).collect())
    assert len(histories[0]) == 2
    assert_same_rows(*histories)


def test_blacklist_load_without_new_entries_updates_audit(spark, store):
    for run_ts in (FIRST, SECOND):
        loads.load_rows(
            store,
            loads.BLACKLIST_LOADER,
            create_df(
                spark, schemas.BLACKLIST_FEED, [("p", run_ts.date(), str(run_ts), DAY)]
            ),
            run_ts,
        )
    assert_same_rows(store.read(BLACKLIST), [("p", FIRST.date())])
    assert get_last_updates(store) == {"blacklist": SECOND}


def test_rejected_file_is_retried_on_next_run_but_not_on_restart(
    spark, store, tmp_path
):
    header = ("passport", "date")
    files = {
        "passport_blacklist_29022024.xlsx": workbook(
            [header, ("p", None), ("p", None), ("q", None)]
        ),
        "passport_blacklist_01032024.xlsx": workbook([header, ("p", None)]),
    }
    landing_dir = write_files(tmp_path / "landing", files)
    results = [
        loads.load_landing_folder(store, landing_dir, run_ts)[BLACKLIST]
        for run_ts in (FIRST, FIRST, SECOND)
    ]
    assert [(result.loaded_files, result.rejected_files) for result in results] == [
        (1, 1),
        (0, 0),
        (1, 0),
    ]
    assert_same_rows(store.read(BLACKLIST), [("p", None), ("q", None)])


def test_restart_reruns_only_failed_load(spark, store, tmp_path, monkeypatch):
    files = {
        "transactions_01032024.txt": (build_text_file([("1",), ("2",)]), None),
        "transactions_01032024_no_id.txt": (
            build_text_file([(None, None, "x")]),
            "null_id",
        ),
        "transactions_01032024_twice.txt": (
            build_text_file([("3",), ("3",)]),
            "repeat",
        ),
        "transactions_01032024_empty.txt": (b"", "unreadable"),
        "terminals_01032024.xlsx": (
            workbook([schemas.TERMINAL_FIELDS, ("T", "ATM")]),
            None,
        ),
        "passport_blacklist_01032024.xlsx": (
            workbook([("passport", "date"), ("p", None)]),
            None,
        ),
    }
    landing_dir = write_files(
        tmp_path / "landing", {name: content for name, (content, _) in files.items()}
    )
    calls = []
    original_load = FeedFiles.load
    original_owner_links = bank.owner_links
    monkeypatch.setattr(
        FeedFiles,
        "load",
        lambda feed_files, *args, **kwargs: calls.append(feed_files.feed.name)
        or original_load(feed_files, *args, **kwargs),
    )
    monkeypatch.setattr(
        bank,
        "owner_links",
        lambda tables: calls.append("owners") or original_owner_links(tables),
    )

    def run_and_record_calls(failing_table):
        def crash(table):
            if table is failing_table:
                raise SimulatedCrash

        calls.clear()
        with pytest.raises(SimulatedCrash) if failing_table else nullcontext():
            run_daily(
                spark,
                landing_dir,
                store.root,
                FIRST,
                InMemoryTableSource(spark, SEED),
                on_write=crash,
            )
        return sorted(calls)

    assert run_and_record_calls(TRANSACTIONS) == ["transactions"]
    assert run_and_record_calls(TERMINALS) == ["blacklist", "terminals", "transactions"]
    assert run_and_record_calls(None) == ["blacklist", "owners", "terminals"]
    store.refresh()
    expected_reasons = [(name, reason) for name, (_, reason) in files.items()]
    assert_same_rows(
        store.read(schemas.FILE_VALIDATION_RESULTS).select("file_name", "reason"),
        expected_reasons,
    )
    assert_same_rows(
        store.read(LEDGER),
        [(name, FIRST) for name, reason in expected_reasons if not reason],
    )
    assert [
        store.read(table).count() for table in (TRANSACTIONS, TERMINALS, BLACKLIST)
    ] == [2, 1, 1]
    assert {last_update for _, last_update in read_audit(store).collect()} == {FIRST}


def test_loads_all_files_of_sparse_feed_in_partitioned_listing(store, tmp_path):
    files = {
        f"transactions_01032024_{n}.txt": build_text_file([(str(n),)])
        for n in range(40)
    }
    files |= {
        f"passport_blacklist_0{n}032024.xlsx": workbook(
            [("passport", "date"), (str(n),)]
        )
        for n in (1, 2)
    }
    names = sorted(
        files, key=lambda name: (name.startswith("passport_blacklist_02"), name)
    )
    files_df = create_df(
        store.spark, "file_name string, place int", zip(names, range(42))
    ).repartitionByRange(4, "place")
    results = loads.load_landing_folder(
        store, write_files(tmp_path / "landing", files), FIRST, files=files_df
    )
    assert [result.loaded_files for result in results.values()] == [40, 0, 2]


def test_rejected_snapshot_records_reason_per_workbook(store, tmp_path):
    def build_terminal_workbook(*rows):
        return workbook([schemas.TERMINAL_FIELDS, *rows])

    cases = {
        "terminals_01032024_a.xlsx": (
            build_terminal_workbook(("T1", "ATM")),
            "snapshot_rejected",
        ),
        "terminals_01032024_b.xlsx": (b"corrupted for the test", "unreadable"),
        "terminals_02032024_a.xlsx": (build_terminal_workbook(("T1", "ATM")), "repeat"),
        "terminals_02032024_b.xlsx": (build_terminal_workbook(("T1", "POS")), "repeat"),
        "terminals_02032024_c.xlsx": (
            build_terminal_workbook(("T2", "POS")),
            "snapshot_rejected",
        ),
        "terminals_02032024_d.xlsx": (build_terminal_workbook(("T3", "BOX")), "domain"),
        "terminals_03032024_a.xlsx": (build_terminal_workbook(("T1", "ATM")), None),
    }
    landing_dir = write_files(
        tmp_path / "landing", {name: content for name, (content, _) in cases.items()}
    )
    loads.load_landing_folder(store, landing_dir, FIRST)
    validation_df = store.read(schemas.FILE_VALIDATION_RESULTS).select(
        "file_name", "reason"
    )
    assert_same_rows(
        validation_df, [(name, reason) for name, (_, reason) in cases.items()]
    )


def test_day_reload_is_idempotent_and_preserves_other_days(spark, store, tmp_path):
    existing_rows = [
        dict(trans_id=n, terminal="T", feed_date=DAY if n else date(2024, 2, 29))
        for n in range(4)
    ]
    names = (
        "transactions_01032024.txt",
        "transactions_01032024_lost.txt",
        "terminals_01032024.xlsx",
        "notes",
    )
    extracts_dir = write_extracts(
        tmp_path,
        {TRANSACTIONS: existing_rows, LEDGER: [(name, FIRST) for name in names]},
    )
    adopt(store, Extracts(spark, extracts_dir), TRANSACTIONS, LEDGER)
    files = {
        names[0]: build_text_file([("1", *[None] * 5, "T"), ("2",), ("4",)]),
        "transactions_01032024_clash.txt": build_text_file([("0",)]),
        "transactions_02032024.txt": build_text_file([("5",)]),
    }
    landing_dir = write_files(tmp_path / "landing", files)

    first_run_outcomes = {1: "unchanged", 2: "changed", 3: "removed", 4: "added"}
    for expected in (first_run_outcomes, dict.fromkeys((1, 2, 4), "unchanged")):
        outcomes_df = loads.reload_transaction_day(store, landing_dir, DAY, SECOND)
        assert_same_rows(outcomes_df.select("trans_id", "outcome"), expected.items())
        assert_same_rows(store.read(TRANSACTIONS).select("trans_id"), zip([0, 1, 2, 4]))
        assert_same_rows(
            store.read(LEDGER),
            [(names[0], SECOND), (names[2], FIRST), (names[3], FIRST)],
        )
    assert get_last_updates(store) == {"transactions": SECOND}


def test_terminals_view_reflects_load_from_another_store_instance(spark, store):
    bootstrap(store, None, FIRST)
    register_sql_views(store)
    assert spark.sql("select * from terminals_in_service").collect() == []
    snapshot_df = create_df(
        spark, schemas.TERMINAL_FEED, [("T", "ATM", "Омск", None, "f", DAY)]
    )
    loads.load_rows(
        TableStore(spark, store.root), loads.TERMINAL_LOADER, snapshot_df, FIRST
    )
    assert_same_rows(
        spark.sql("select * from terminals_in_service"), [("T", "ATM", "Омск", None)]
    )


def test_seed_length_violations_are_reported_without_truncation(spark, store):
    clients = [
        {"client_id": "😀" * 8, "phone": "1" * 17},
        {"client_id": "12345678 ", "phone": "1" * 17},
    ]
    summary = report_seed_length_violations(
        store, InMemoryTableSource(spark, {CLIENTS: clients})
    ).collect()
    assert (
        len(summary) == 10
        and ("bank_cards", "card_num", 19, 0, None, 0, None) in summary
    )
    expected_summary = [
        ("client_id", 8, 2, 9, 1, "12345678 "),
        ("phone", 16, 2, 17, 2, "12345678 "),
    ]
    assert_same_rows((row[1:] for row in summary if row.bad_rows), expected_summary)
    expected_violations = [
        ("client_id", "12345678 ", "12345678 "),
        *(("phone", row["client_id"], row["phone"]) for row in clients),
    ]
    assert_same_rows(
        store.read(schemas.SEED_VIOLATIONS).select(
            "column_name", "row_key", "bad_value"
        ),
        expected_violations,
    )


def test_every_line_is_loaded_or_quarantined_once(spark, store):
    for run_ts in (FIRST, SECOND):
        loads.load_valid_lines(store, lines(spark, "1", "x", "01", None, "2"), run_ts)
    assert_same_rows(store.read(TRANSACTIONS).select("trans_id"), [(1,), (2,)])
    quarantined_df = store.read(schemas.QUARANTINE).select("transaction_id", "reason")
    assert_same_rows(
        quarantined_df, [("x", "type"), ("01", "repeat"), (None, "null_id")]
    )


def test_fraud_report_preserves_first_detection_timestamp(spark, store):
    existing_hit = {"event_code": 1}
    new_hit = {"event_code": 2}
    for hits, run_ts in (
        ([existing_hit, existing_hit], FIRST),
        ([existing_hit, existing_hit, existing_hit, new_hit], SECOND),
    ):
        append_new_hits(store, create_df(spark, FRAUD_REPORT, hits), run_ts)
    assert_same_rows(
        store.read(FRAUD_REPORT).select("event_code", "report_dt"),
        [(1, FIRST), (1, FIRST), (2, SECOND)],
    )
    assert get_last_updates(store) == {"fraud_report": SECOND}


def test_restore_audit_keeps_latest_load_per_table(spark, store):
    restore_audit(
        store,
        create_df(
            spark, schemas.LOAD_AUDIT, [("terminals", SECOND), ("terminals", FIRST)]
        ),
    )
    assert get_last_updates(store) == {"terminals": SECOND}


@parametrize_plans("audit_touch", on=["sample_dir"])
def test_loading_all_feeds_updates_audit_for_each_target_table(data_dir, result):
    row_counts = run_sql(
        data_dir,
        f"""with recursive {APPENDED}, {NEW_BLACKLIST_ENTRIES}, {merged_history()}
        select 'transactions', count(*) + (select count(*) from card_transactions) from appended
        union all select 'terminals', count(*) from merged_history
        union all select 'blacklist', count(*) from merged_blacklist""",
    )
    updated_rows = [row for row in as_rows(result) if row.last_update != NEVER_LOADED]
    assert_same_rows(
        updated_rows, [(*row_count.values(), LOAD_RUN_TS) for row_count in row_counts]
    )
