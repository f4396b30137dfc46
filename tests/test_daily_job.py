"""Compare the landing folder jobs with the sequential pure-Python reference loader."""

from collections import Counter
from datetime import datetime
from functools import cache
from tempfile import TemporaryDirectory

from cardwarden.plans import daily_sql, rules_sql
from cardwarden.plans.setting import LAST_STORED_DAY, LOAD_RUN_TS
from cardwarden.schemas import (
    ACCOUNTS,
    BLACKLIST,
    CARDS,
    CLIENTS,
    LATER_LANDING_FILES,
    LEDGER,
    TERMINALS,
    TRANSACTIONS,
)
from tests.support.plain_loader import ReferenceWarehouse, landing_files, route_file
from tests.support.results import as_rows, assert_same_rows, parametrize_plans, run_sql
from tests.support.tables import read_extract, write_extracts


@cache
def loaded(data_dir):
    return ReferenceWarehouse(
        data_dir, {card["card_num"] for card in read_extract(data_dir, CARDS)}
    )


def get_seeded_cards(data_dir):
    return {
        row["key_value"]
        for row in run_sql(data_dir, daily_sql.SEED_DIMENSIONS)
        if row["table_name"] == "cards"
    }


def get_expected_hits(reference, data_dir):
    tables = {
        table: read_extract(data_dir, table) for table in (CLIENTS, ACCOUNTS, CARDS)
    }
    tables |= {
        TRANSACTIONS: reference.stored + reference.appended,
        TERMINALS: reference.history,
        BLACKLIST: reference.blacklist.items(),
    }
    with TemporaryDirectory() as temp_dir:
        return run_sql(write_extracts(temp_dir, tables), rules_sql.UNION_RULE_HITS)


@cache
def seeded_loaded_and_reported(data_dir):
    reference = ReferenceWarehouse(data_dir, get_seeded_cards(data_dir))
    return reference, get_expected_hits(reference, data_dir)


@parametrize_plans("load_transaction_files")
def test_transaction_load_matches_reference(data_dir, result):
    assert_same_rows(result, loaded(data_dir).appended)


@parametrize_plans("stream_transaction_files")
def test_streaming_transaction_load_matches_reference(data_dir, result):
    assert_same_rows(result, loaded(data_dir).appended)


@parametrize_plans("load_terminal_workbooks")
def test_terminal_load_matches_reference(data_dir, result):
    history = [
        row | {"effective_to": row["effective_to"] and str(row["effective_to"])[:19]}
        for row in loaded(data_dir).history
    ]
    assert_same_rows(result, history)


@parametrize_plans("load_blacklist_workbooks")
def test_blacklist_load_matches_reference(data_dir, result):
    assert_same_rows(result, loaded(data_dir).blacklist.items())


@parametrize_plans("process_landing_folder", on=["awkward_dir"])
def test_file_statuses_match_reference(data_dir, result):
    assert_same_rows(result, loaded(data_dir).outcomes)


@parametrize_plans("rejected_feed_files", on=["sample_dir"])
def test_rejected_files_have_reasons(data_dir, result):
    rejected = as_rows(result)
    assert_same_rows(
        (row[:3] for row in rejected),
        (row[:3] for row in loaded(data_dir).outcomes if row[3] == "rejected"),
    )
    assert {row.reason for row in rejected} >= {
        "unreadable",
        "type",
        "repeat",
        "stored",
    }


@parametrize_plans("warehouse_daily_run")
def test_daily_fraud_report_matches_reference(data_dir, result):
    _, hits = seeded_loaded_and_reported(data_dir)
    assert_same_rows(result, [(*hit.values(), LOAD_RUN_TS) for hit in hits])


@parametrize_plans("resume_daily_run", on=["sample_dir"])
def test_resume_after_three_crashes_matches_uninterrupted_run(data_dir, result):
    reference, hits = seeded_loaded_and_reported(data_dir)
    ledger_timestamps = [row["run_ts"] for row in read_extract(data_dir, LEDGER)] + [
        LOAD_RUN_TS for row in reference.outcomes if row[3] == "loaded"
    ]
    dates_by_table = {
        "transactions": [row["feed_date"] for row in reference.stored]
        + [row[-1] for row in reference.appended],
        "terminals": [row["effective_from"].date() for row in reference.history],
        "blacklist": reference.blacklist.values(),
        "fraud_report": [hit["event_dt"].date() for hit in hits],
        "ledger": [run_ts.date() for run_ts in ledger_timestamps],
    }
    expected = [
        (table, day, count)
        for table, dates in dates_by_table.items()
        for day, count in Counter(dates).items()
    ]
    assert_same_rows(result, expected)


@parametrize_plans("second_daily_run")
def test_second_run_retries_rejected_files_without_duplicates(data_dir, result):
    first_run_ts = datetime(2024, 3, 1, 2)
    second_run_ts = datetime(2024, 3, 4, 2)
    files = landing_files(data_dir)
    first_run_files = {
        name: content
        for name, content in files.items()
        if not route_file(name)[1] or route_file(name)[1] < first_run_ts.date()
    }
    reference = ReferenceWarehouse(data_dir, get_seeded_cards(data_dir), {})
    report = []
    expected = []
    for run_ts, run_files in (
        (first_run_ts, first_run_files),
        (second_run_ts, files | landing_files(data_dir, LATER_LANDING_FILES)),
    ):
        reference.load(run_files)
        reported_hits = set(report)
        new_hits = [
            hit
            for hit in (
                tuple(row.values()) for row in get_expected_hits(reference, data_dir)
            )
            if hit not in reported_hits
        ]
        report += new_hits
        tables = {
            "transactions": reference.ids,
            "terminals": reference.history,
            "blacklist": reference.blacklist,
        }
        tables |= {"ledger": reference.ledger, "fraud_report": report}
        expected += [
            (run_ts, "file", name, status, row_count)
            for name, _, _, status, row_count in reference.outcomes
        ]
        expected += [
            (run_ts, "table", name, None, len(rows)) for name, rows in tables.items()
        ]
        expected += [
            (run_ts, "rule", str(code), None, sum(hit[4] == code for hit in new_hits))
            for code in range(1, 6)
        ]
    assert result.column_names == ["run_ts", "kind", "name", "status", "row_count"]
    assert_same_rows(result, expected)


@parametrize_plans("reload_feed_day")
def test_feed_day_reload_matches_reference_delete_and_reload(data_dir, result):
    reference = ReferenceWarehouse(
        data_dir, {card["card_num"] for card in read_extract(data_dir, CARDS)}, {}
    )
    old = {
        row["trans_id"]: tuple(row.values())
        for row in reference.stored
        if row["feed_date"] == LAST_STORED_DAY
    }
    reference.ids, reference.ledger = reference.ids - old.keys(), set()
    files = landing_files(data_dir)
    reference.load(
        {
            name: files[name]
            for name in files
            if route_file(name) == ("transactions", LAST_STORED_DAY)
        }
    )
    new = {row[0]: row for row in reference.appended}
    expected = [(key, "removed", old[key][4], None) for key in old.keys() - new.keys()]
    expected += [(key, "added", None, new[key][4]) for key in new.keys() - old.keys()]
    for key in old.keys() & new.keys():
        expected.append(
            (
                key,
                "unchanged" if old[key] == new[key] else "changed",
                old[key][4],
                new[key][4],
            )
        )
    assert new
    assert_same_rows(result, expected)


@parametrize_plans("terminals_in_service_view")
def test_terminals_in_service_view_reflects_load(data_dir, result):
    histories = {
        "before": read_extract(data_dir, TERMINALS),
        "after": loaded(data_dir).history,
    }
    expected = [
        (stage, *values)
        for stage, history in histories.items()
        for *values, start, end, deleted in map(dict.values, history)
        if deleted == 0 and end and start <= LOAD_RUN_TS <= end
    ]
    assert_same_rows(result, expected)
