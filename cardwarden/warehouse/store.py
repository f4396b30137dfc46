"""Parquet table store with atomic multi-table commits.

Each write goes to a new folder, ``<root>/<table>/load=<id>``, using Spark's standard writer. A versioned JSON
manifest, written last, lists the folders that make up each table. A job that fails midway leaves only
unreferenced folders, so a restart sees the last committed state and cannot conflict with its own partial writes.
Files are never overwritten or deleted. Concurrent readers are supported, but only one writer at a time.
"""

from __future__ import annotations

import copy
import json
import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardwarden.folders import Folder
from cardwarden.functions.columns import union_all
from cardwarden.schemas import Table

log = logging.getLogger(__name__)

WriteListener = Callable[[Table], None]
# Session config key identifying the store whose tables are registered as temp views.
_REGISTERED_STORE_KEY = "spark.cardwarden.viewedStore"


class TableView:
    """A snapshot of the tables listed in one manifest."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        self.spark = spark
        self.root = root
        self.manifest = manifest

    def tables(self) -> dict[str, Table]:
        entries = self.manifest["tables"].items()
        return {
            name: Table(name, entry["columns"], entry["partition_by"])
            for name, entry in entries
        }

    def read(self, table: Table, since: date | None = None) -> DataFrame:
        """Read a table, optionally limited to partitions on or after ``since``."""
        dfs = [self.read_loaded(table, since)]
        for path in self._listed(table, "attached"):
            df = self.spark.read.schema(table.ddl).parquet(path)
            if dropped_partitions := self._listed(table, "withdrawn"):
                df = df.filter(
                    ~df[table.partition_by].isin(
                        *map(date.fromisoformat, dropped_partitions)
                    )
                )
            dfs.append(
                df if since is None else df.filter(df[table.partition_by] >= since)
            )
        return union_all(dfs)

    def read_loaded(self, table: Table, since: date | None = None) -> DataFrame:
        """Like ``read``, but return only data written to this store, excluding attached external data."""
        folders = [
            name
            for name in self._listed(table, "folders")
            if since is None or _day(name) >= since
        ]
        return self._read_folders(table, folders)

    def was_written(self, table: Table) -> bool:
        return bool(self._listed(table, "folders") or self._listed(table, "attached"))

    def last_batch(self, stream: str) -> int:
        """Return the ID of the stream's latest stored micro-batch, or -1 if there is none."""
        return self.manifest["batches"].get(stream, -1)

    def _listed(self, table: Table, key: str) -> list[str]:
        return self.manifest["tables"].get(table.name, {}).get(key, [])

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        base_path = f"{self.root}/{table.name}"
        reader = self.spark.read.schema(table.ddl).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{name}" for name in folders)).select(
            *table.columns
        )


class WriteTransaction(TableView):
    """An open transaction. It reads its own writes, which are invisible to other readers until it commits."""

    def __init__(self, before: TableView, on_write: WriteListener | None):
        super().__init__(before.spark, before.root, copy.deepcopy(before.manifest))
        self._on_write = on_write

    @contextmanager
    def change(self) -> Iterator[WriteTransaction]:
        """Let a job that expects a store reuse this transaction instead of committing its own."""
        yield self

    def create(self, table: Table) -> None:
        """Register an empty table with its schema if it does not exist."""
        self._entry(table)

    def attach(self, table: Table, path: str) -> None:
        """Attach external Parquet data to a table in place, without copying it."""
        attached = self._entry(table)["attached"]
        location = Folder(self.spark, path).location
        if location not in attached:
            attached.append(location)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append to a table and return the written rows."""
        new_folders = self._write(table, rows)
        self._entry(table)["folders"].extend(new_folders)
        return self._read_folders(table, new_folders)

    def replace(
        self, table: Table, rows: DataFrame, since: date | None = None
    ) -> DataFrame:
        """Replace the whole table, or only partitions on or after ``since``, and return the written rows."""
        entry = self._entry(table)
        if since is not None and entry["attached"]:
            raise ValueError(
                f"Attached data of {table.name} can only be replaced whole."
            )
        retained_folders = (
            []
            if since is None
            else [name for name in entry["folders"] if _day(name) < since]
        )
        new_folders = self._write(table, rows)
        entry.update(folders=retained_folders + new_folders, attached=[], withdrawn=[])
        return self._read_folders(table, new_folders)

    def withdraw(self, table: Table, partition_date: date) -> None:
        """Drop one partition from a table without rewriting the others."""
        entry = self._entry(table)
        entry["folders"] = [
            name for name in entry["folders"] if _day(name) != partition_date
        ]
        if entry["attached"]:
            entry["withdrawn"] = sorted(
                {*entry.get("withdrawn", []), partition_date.isoformat()}
            )

    def record_batch(self, stream: str, batch_id: int) -> None:
        self.manifest["batches"][stream] = batch_id

    def _entry(self, table: Table) -> dict:
        layout = {"columns": dict(table.columns), "partition_by": table.partition_by}
        entry = self.manifest["tables"].setdefault(
            table.name, {**layout, "folders": [], "attached": []}
        )
        if any(entry[key] != value for key, value in layout.items()):
            raise ValueError(f"Table {table.name} is stored with another layout.")
        return entry

    def _write(self, table: Table, rows: DataFrame) -> list[str]:
        load_folder = f"load={self.manifest['version'] + 1:08d}_{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{table.name}/{load_folder}"
        table.conform(rows).write.parquet(path, partitionBy=table.partition_by)
        log.debug("Wrote %s", path)
        if self._on_write:
            self._on_write(table)
        if table.partition_by is None:
            return [load_folder]
        subfolders = Folder(self.spark, path).folder_names()
        return [
            f"{load_folder}/{name}"
            for name in sorted(subfolders)
            if name.startswith(f"{table.partition_by}=")
        ]


class TableStore(TableView):
    """The latest committed state under ``location``. ``on_write`` is called after each write, before the commit."""

    def __init__(
        self, spark: SparkSession, location: str, on_write: WriteListener | None = None
    ):
        super().__init__(
            spark,
            Folder(spark, location).location,
            {"version": 0, "tables": {}, "batches": {}},
        )
        self._manifests = Folder(spark, f"{self.root}/_manifests")
        self._on_write = on_write
        file_names = self._manifests.file_names() if self._manifests.exists() else []
        if manifest_files := [name for name in file_names if name.endswith(".json")]:
            self.manifest = json.loads(self._manifests.read_text(max(manifest_files)))

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other processes or instances."""
        while self._manifests.holds(
            name := _manifest_name(self.manifest["version"] + 1)
        ):
            self.manifest = json.loads(self._manifests.read_text(name))
        self._update_views()

    def create_views(self) -> None:
        """Register every table as a temp view of the same name, for use in ``spark.sql``.

        The views update on each commit this session makes to the store. Other commits appear after ``refresh``.
        """
        self.spark.conf.set(_REGISTERED_STORE_KEY, self.root)
        self._update_views()

    @contextmanager
    def change(self) -> Iterator[WriteTransaction]:
        """Open a transaction that commits when the block exits. Nothing is committed if the block raises."""
        base_manifest = self.manifest
        change = WriteTransaction(self, self._on_write)
        yield change
        if change.manifest != base_manifest:
            manifest = {**change.manifest, "version": base_manifest["version"] + 1}
            self._manifests.publish_text(
                _manifest_name(manifest["version"]), json.dumps(manifest, indent=1)
            )
            self.manifest = manifest
            self._update_views()

    def compact(self, table: Table) -> None:
        """Rewrite a table to consolidate the folders left by many small loads."""
        partition_cols = [table.partition_by] if table.partition_by else []
        with self.change() as change:
            change.replace(table, change.read(table).hint("rebalance", *partition_cols))

    def unlisted_folders(self) -> list[str]:
        """Return orphaned folders, which hold only superseded or uncommitted rows, for a retention job to delete."""
        orphaned = []
        for name, entry in self.manifest["tables"].items():
            table_dir, referenced = Folder(self.spark, f"{self.root}/{name}"), set(
                entry["folders"]
            )
            partially_referenced = {
                folder.partition("/")[0] for folder in referenced
            } - referenced
            for load in table_dir.folder_names() if table_dir.exists() else []:
                folders = [load]
                if load in partially_referenced:
                    folders = [
                        f"{load}/{partition}"
                        for partition in Folder(
                            self.spark, f"{table_dir.location}/{load}"
                        ).folder_names()
                    ]
                orphaned += [
                    f"{table_dir.location}/{folder}"
                    for folder in folders
                    if folder not in referenced
                ]
        return sorted(orphaned)

    def _update_views(self) -> None:
        if self.spark.conf.get(_REGISTERED_STORE_KEY, None) == self.root:
            for name, table in self.tables().items():
                self.read(table).createOrReplaceTempView(name)


Writable = TableStore | WriteTransaction


def _manifest_name(version: int) -> str:
    return f"{version:08d}.json"


def _day(partition_folder: str) -> date:
    return date.fromisoformat(partition_folder.rpartition("=")[2])
