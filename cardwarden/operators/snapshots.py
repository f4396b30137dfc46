"""Build SCD Type 2 history from full snapshots of a dimension.

Snapshot rows contain the key, the attributes and ``snapshot_time``. A change record also has a
``change_type`` of ``new``, ``changed`` or ``deleted``; deletions keep the last known attributes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    explode,
    inline,
    lag,
    lit,
    map_from_entries,
    max_by,
    struct,
    try_element_at,
    when,
)

from cardwarden.functions.columns import first_matching_label, union_all
from cardwarden.functions.predicates import all_not_null, any_differs
from cardwarden.functions.times import OPEN_END, version_end_time, moment
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.versions import current_rows, is_open, latest_current_rows
from cardwarden.scratch import materialize


@dataclass(frozen=True)
class SnapshotMerge:
    """Merge snapshots of one dimension into its SCD Type 2 history.

    ``null_safe`` also detects changes to or from null. ``close_tombstones`` closes a key's tombstone when
    the key reappears. ``snapshots_per_pass`` limits how many snapshot records per key are collected into one row.
    Changes whose type is not in ``applied`` are skipped, so later snapshots are not compared against them.
    """

    key: str
    attributes: Sequence[str]
    null_safe: bool = False
    close_tombstones: bool = False
    snapshots_per_pass: int = 64
    applied: Sequence[str] = ("new", "changed", "deleted")

    def apply(
        self,
        history: DataFrame,
        snapshots: DataFrame,
        snapshot_times: Sequence[datetime | date],
    ) -> DataFrame:
        """Merge the snapshots taken at ``snapshot_times`` into the history. An empty snapshot deletes every key.

        Keys must be non-null and unique within each snapshot, and the snapshot times must be later than
        every existing ``effective_from``.
        """
        sorted_times = sorted(snapshot_times)
        for offset in range(0, len(sorted_times), self.snapshots_per_pass):
            if offset:
                history = materialize(history)
            changes = self.changes(
                history,
                snapshots,
                sorted_times[offset : offset + self.snapshots_per_pass],
            )
            history = self.apply_changes(history, materialize(changes))
        return history

    def changes(
        self,
        history: DataFrame,
        snapshots: DataFrame,
        snapshot_times: Sequence[datetime | date],
    ) -> DataFrame:
        """Compute the changes from applying the snapshots sequentially, using a single shuffle.

        Each record must be compared with the last *stored* version rather than the previous snapshot, so
        ``lag`` is not sufficient. Instead, each key's records are folded in time order with ``aggregate``.
        """
        timestamps = array(*map(moment, sorted(snapshot_times))).cast(
            "array<timestamp_ntz>"
        )
        incoming = snapshots.filter(
            array_contains(timestamps, col("snapshot_time"))
        ).select(self.key, struct("snapshot_time", self._values()).alias("listing"))
        current = current_rows(history).select(
            self.key, "effective_from", self._values().alias("stored")
        )
        per_key = (
            union_all([incoming, current])
            .groupBy(self.key)
            .agg(
                map_from_entries(collect_list("listing")).alias("listed"),
                max_by("stored", "effective_from").alias("stored"),
            )
        )

        def build_change(
            snapshot_time: Column, change_type: Column, values: Column
        ) -> Column:
            return struct(
                snapshot_time.alias("snapshot_time"),
                change_type.alias("change_type"),
                values.alias("values"),
            )

        def append_change(acc: Column, snapshot_time: Column) -> Column:
            last_change = element_at(acc, -1)
            snapshot_values = try_element_at("listed", snapshot_time)
            current_values = when(
                last_change["change_type"] != "deleted", last_change["values"]
            )
            change_type = self._change_type(current_values, snapshot_values)
            appended = concat(
                acc,
                array(
                    build_change(
                        snapshot_time,
                        change_type,
                        coalesce(snapshot_values, current_values),
                    )
                ),
            )
            return when(change_type.isin(*self.applied), appended).otherwise(acc)

        initial_state = array(
            build_change(lit(None).cast("timestamp_ntz"), lit("stored"), col("stored"))
        )
        return (
            per_key.select(
                self.key, inline(aggregate(timestamps, initial_state, append_change))
            )
            .filter(all_not_null("snapshot_time"))
            .select(self.key, "values.*", "snapshot_time", "change_type")
        )

    def apply_changes(self, history: DataFrame, changes: DataFrame) -> DataFrame:
        """Insert a version or tombstone for each change and close the open rows it supersedes."""
        new_versions = changes.select(
            self.key,
            *self.attributes,
            col("snapshot_time").alias("effective_from"),
            moment(OPEN_END).alias("effective_to"),
            (col("change_type") == "deleted").cast("int").alias("deleted_flg"),
        )
        return (
            self.with_superseding_time(history.unionByName(new_versions), changes)
            .withColumn(
                "effective_to",
                coalesce(version_end_time("superseded_at"), "effective_to"),
            )
            .drop("superseded_at")
        )

    def with_superseding_time(
        self, versions: DataFrame, changes: DataFrame
    ) -> DataFrame:
        """Add ``superseded_at`` to open rows: the time of the first subsequent change that closes them."""
        closing_changes = (
            changes
            if self.close_tombstones
            else changes.filter(col("change_type") != "new")
        )
        closing_times = closing_changes.select(
            self.key,
            col("snapshot_time").alias("superseded_at"),
            lag("snapshot_time")
            .over(Window.partitionBy(self.key).orderBy("snapshot_time"))
            .alias("_since"),
        )
        start = col("effective_from")
        prev_change_time = col("_since")
        is_superseded = (
            is_open()
            & (start < col("superseded_at"))
            & (prev_change_time.isNull() | (start >= prev_change_time))
        )
        return lookup_join(
            versions, closing_times, self.key, "left", is_superseded
        ).drop("_since")

    def preview(self, history: DataFrame, snapshots: DataFrame) -> DataFrame:
        """Diff each snapshot independently against the current rows, without validating it.

        Returns the key, ``snapshot_time``, ``change_type`` and the attributes as ``old`` and ``new`` structs.
        """
        current = latest_current_rows(history, self.key).select(
            self.key, self._values().alias("old")
        )
        keyed_rows = snapshots.filter(all_not_null(self.key))
        incoming = (
            keyed_rows.select(self.key, "snapshot_time", *self.attributes)
            .distinct()
            .select(self.key, "snapshot_time", self._values().alias("new"))
        )
        times_per_key = keyed_rows.groupBy(self.key).agg(
            collect_set("snapshot_time").alias("listed_at")
        )
        all_times = snapshots.agg(collect_set("snapshot_time")).scalar()
        deletions = (
            lookup_join(current, times_per_key, self.key, "left")
            .withColumn(
                "absent_at", array_except(all_times, coalesce("listed_at", array()))
            )
            .select(self.key, "old", explode("absent_at").alias("snapshot_time"))
        )
        return (
            union_all([lookup_join(incoming, current, self.key, "left"), deletions])
            .withColumn("change_type", self._change_type(col("old"), col("new")))
            .filter(all_not_null("change_type"))
        )

    def _values(self) -> Column:
        return struct(*self.attributes)

    def _change_type(self, current: Column, listed: Column) -> Column:
        has_changed = any_differs(
            ((current[name], listed[name]) for name in self.attributes), self.null_safe
        )
        return first_matching_label(
            {
                "new": current.isNull() & listed.isNotNull(),
                "deleted": current.isNotNull() & listed.isNull(),
                "changed": has_changed,
            }
        )
