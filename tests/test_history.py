from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from cardwarden.functions.times import OPEN_END
from cardwarden.operators.snapshots import SnapshotMerge
from cardwarden.operators.versions import repair_history, find_version_violations
from cardwarden.schemas import TERMINALS
from cardwarden.scratch import materialize
from cardwarden.sources.extracts import Extracts
from tests.support.results import assert_same_rows
from tests.support.tables import create_df

MERGE = SnapshotMerge("id", ["address"])
DAYS = [datetime(2024, 3, day) for day in range(1, 7)]
ABSENT = object()


def build_history(spark, merge, addresses):
    """Build the SCD2 history of a single key from its address in each daily snapshot."""
    snapshot_rows = [
        ("T", address, day)
        for address, day in zip(addresses, DAYS)
        if address is not ABSENT
    ]
    snapshots_df = create_df(
        spark, "id string, address string, snapshot_time timestamp_ntz", snapshot_rows
    )
    empty_history_df = create_df(
        spark,
        "id string, address string, effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg int",
        [],
    )
    return merge.apply(empty_history_df, snapshots_df, DAYS[: len(addresses)])


def version(address, start_day, end_day=None, deleted=0):
    return (
        "T",
        address,
        DAYS[start_day],
        DAYS[end_day] - timedelta(seconds=1) if end_day else OPEN_END,
        deleted,
    )


@pytest.mark.parametrize("snapshots_per_pass", [2, 64])
def test_merge_tracks_insert_update_delete_and_reinsert(spark, snapshots_per_pass):
    history_df = build_history(
        spark,
        replace(MERGE, snapshots_per_pass=snapshots_per_pass),
        ["A", "A", "B", ABSENT, "C"],
    )
    assert_same_rows(
        history_df,
        [
            version("A", 0, 2),
            version("B", 2, 3),
            version("B", 3, deleted=1),
            version("C", 4),
        ],
    )


def test_next_change_also_closes_open_tombstone(spark):
    history_df = build_history(spark, MERGE, ["A", ABSENT, "A", "B"])
    assert_same_rows(
        history_df,
        [
            version("A", 0, 1),
            version("A", 1, 3, deleted=1),
            version("A", 2, 3),
            version("B", 3),
        ],
    )


def test_snapshot_is_compared_with_stored_value_after_ignored_null(spark):
    assert_same_rows(
        build_history(spark, MERGE, ["A", None, "A", None, "B"]),
        [version("A", 0, 4), version("B", 4)],
    )


def test_merge_options_enable_null_safe_comparison_and_close_tombstones(spark):
    history_df = build_history(
        spark,
        replace(MERGE, null_safe=True, close_tombstones=True),
        ["A", None, ABSENT, None],
    )
    assert_same_rows(
        history_df,
        [
            version("A", 0, 1),
            version(None, 1, 2),
            version(None, 2, 3, deleted=1),
            version(None, 3),
        ],
    )


def test_repair_history_fixes_all_violations_and_is_idempotent(spark, awkward_dir):
    invalid_df = Extracts(spark, awkward_dir).read(TERMINALS)
    violations = {
        row.problem
        for row in find_version_violations(invalid_df, "terminal_id").collect()
    }
    assert violations == {
        "null_end",
        "inverted",
        "overlap",
        "gap",
        "not_open",
        "extra_current",
    }

    repaired_df = materialize(repair_history(invalid_df, "terminal_id"))
    assert find_version_violations(repaired_df, "terminal_id").isEmpty()
    assert_same_rows(repair_history(repaired_df, "terminal_id"), repaired_df)
