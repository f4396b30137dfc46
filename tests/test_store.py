from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from cardwarden import scratch
from cardwarden.concurrency import run_concurrently
from cardwarden.schemas import Table
from cardwarden.warehouse.store import TableStore
from tests.support.results import assert_same_rows
from tests.support.tables import create_df

NUMBERS = Table("numbers", {"n": "int"})
DAILY = Table("daily", {"day": "date", "n": "int"}, partition_by="day")
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))


def local(uri):
    return Path(uri.removeprefix("file:"))


def test_failed_transaction_commits_nothing(spark, store):
    with store.change() as txn:
        txn.append(NUMBERS, create_df(spark, NUMBERS, [(1,)]))
    with pytest.raises(ZeroDivisionError), store.change() as txn:
        txn.append(NUMBERS, create_df(spark, NUMBERS, [(2,)]))
        assert_same_rows(txn.read(NUMBERS), [(1,), (2,)])
        raise ZeroDivisionError
    assert_same_rows(TableStore(spark, store.root).read(NUMBERS), [(1,)])
    assert len(store.unlisted_folders()) == 1


def test_table_can_be_overwritten_by_query_on_itself(spark, store, tmp_path):
    create_df(spark, NUMBERS, [(1,)]).write.parquet(str(tmp_path / "outside"))
    with store.change() as txn:
        txn.attach(NUMBERS, str(tmp_path / "outside"))
        txn.attach(NUMBERS, str(tmp_path / "outside"))
    original_df = store.read(NUMBERS)
    with store.change() as txn:
        txn.replace(NUMBERS, original_df.selectExpr("n + 1 as n"))
    assert_same_rows(store.read(NUMBERS), [(2,)])
    assert_same_rows(original_df, [(1,)])


def test_partitions_are_overwritten_from_start_date(spark, store, capsys):
    with store.change() as txn:
        txn.append(
            DAILY,
            create_df(
                spark, DAILY, [(date.min, 0), (MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)]
            ),
        )
        txn.replace(DAILY, create_df(spark, DAILY, [(WEDNESDAY, 4)]), since=TUESDAY)
    assert_same_rows(store.read(DAILY), [(date.min, 0), (MONDAY, 1), (WEDNESDAY, 4)])
    assert_same_rows(store.read(DAILY, since=TUESDAY), [(WEDNESDAY, 4)])
    assert [local(folder).name for folder in store.unlisted_folders()] == [
        f"day={TUESDAY}",
        f"day={WEDNESDAY}",
    ]
    store.read(DAILY).filter(f"day = '{MONDAY}'").explain("formatted")
    assert "PartitionFilters: [isnotnull(day" in capsys.readouterr().out


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(spark, store):
    rows = [(MONDAY, 1), (MONDAY, 1), (TUESDAY, 2)]
    for row in rows:
        with store.change() as txn:
            txn.append(DAILY, create_df(spark, DAILY, [row]))
    store.compact(DAILY)
    assert_same_rows(store.read(DAILY), rows)
    assert len(store.read(DAILY).inputFiles()) == 2
    assert len(store.unlisted_folders()) == 3


def test_create_rejects_schema_change(store):
    with store.change() as txn:
        txn.create(NUMBERS)
    assert store.read(NUMBERS).dtypes == [("n", "int")]
    with pytest.raises(ValueError, match="another layout"), store.change() as txn:
        txn.create(Table("numbers", {"n": "string"}))


def test_stale_writer_is_rejected(spark, store):
    stale_store = TableStore(spark, store.root)
    with store.change() as txn:
        txn.create(NUMBERS)
    with pytest.raises(FileExistsError), stale_store.change() as txn:
        txn.create(DAILY)


def test_scope_removes_only_its_own_scratch_folders(spark):
    outer_folder = scratch.create_temp_folder(spark, "kept")
    with scratch.scope():
        scoped_folders = run_concurrently(
            spark, [lambda: scratch.create_temp_folder(spark, "brief")] * 2
        )
        assert all(local(folder).is_dir() for folder in scoped_folders)
    assert not any(local(folder).exists() for folder in scoped_folders)
    assert local(outer_folder).parent.samefile(local(scratch.get_scratch_root(spark)))


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        scratch.get_scratch_root(
            SimpleNamespace(sparkContext=sc, conf={"spark.checkpoint.dir": "hdfs:/x"})
        )
        == "hdfs:/x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=sc, conf={}))
