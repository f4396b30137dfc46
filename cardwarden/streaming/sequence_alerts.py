"""Streaming alerts on transaction sequences, which late-arriving rows can create or retract."""

from __future__ import annotations

from collections.abc import Callable
from copy import deepcopy
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import DataStreamWriter

from cardwarden.fraud import probing, travel
from cardwarden.fraud.bank import join_owners, join_current_location
from cardwarden.functions.banking import TIME_ORDER
from cardwarden.functions.predicates import all_not_null
from cardwarden.functions.times import interval
from cardwarden.operators.joins import lookup_join, sifted
from cardwarden.operators.sequences import top_n_per_key
from cardwarden.schemas import Table
from cardwarden.scratch import materialize
from cardwarden.streaming.revisions import ChangelogTable
from cardwarden.streaming.sink import (
    partition_by_day,
    build_idempotent_writer,
    partition_day,
)
from cardwarden.warehouse.store import WriteTransaction, TableStore, TableView

_EVENT = {"trans_id": "bigint", "trans_date": "timestamp_ntz"}

HOP_ALERTS = ChangelogTable(
    "hop_alerts",
    {
        "trans_id": "bigint",
        "previous_trans_id": "bigint",
        "passport": "string",
        "event_dt": "timestamp_ntz",
        "from_city": "string",
        "to_city": "string",
        "gap_seconds": "bigint",
    },
    key="passport",
    time="event_dt",
)
PROBING_ALERTS = ChangelogTable(
    "probing_alerts",
    {
        "trans_id": "bigint",
        "card_num": "string",
        "client_id": "string",
        "event_dt": "timestamp_ntz",
        "amt": "decimal(16,2)",
    },
    key="card_num",
    time="event_dt",
)
_VISITS = Table(
    "hop_visits",
    {**_EVENT, "passport_num": "string", "terminal_city": "string", "day": "date"},
    "day",
)
_ATTEMPTS = Table(
    "probing_attempts",
    {
        **_EVENT,
        "card_num": "string",
        "oper_type": "string",
        "amt": "decimal(16,2)",
        "oper_result": "string",
        "day": "date",
    },
    partition_by="day",
)


@dataclass(frozen=True)
class IncrementalAlerts:
    """Incrementally maintains ``alerts`` as the result of running ``detect`` over all events received so far.

    ``detect`` may look back at most ``depth`` events per ``key``, and no further in time than ``lookback``, if set.
    A batch only affects its own keys, each from its earliest new event onward, so cost scales with those keys.
    Only the affected events and the ``depth`` preceding ones are shuffled and recomputed, and only changed alerts
    are written.

    ``shortlist`` is an optional pre-filter that drops all events for keys that cannot produce an alert. It needs
    each key's existing and new events together. Without it, only existing events are filtered, because new events
    are always affected.
    """

    events: Table
    alerts: ChangelogTable
    key: str
    depth: int
    detect: Callable[[DataFrame], DataFrame]
    lookback: timedelta | None = None
    shortlist: Callable[[DataFrame], DataFrame] | None = None

    def update(self, txn: WriteTransaction, batch: DataFrame) -> None:
        snapshot = TableView(txn.spark, txn.root, deepcopy(txn.manifest))
        valid_events = batch.filter(all_not_null(self.key, "trans_date"))
        new_events = txn.append(
            self.events, partition_by_day(valid_events, "trans_date")
        )
        key_bounds = materialize(
            new_events.groupBy(self.key).agg(F.min("trans_date").alias("earliest"))
        )
        earliest = col("earliest")
        lookback_day = (
            partition_day(earliest - interval(self.lookback))
            if self.lookback
            else lit(None)
        )
        min_batch_day, scan_start_day = key_bounds.agg(
            F.min(partition_day(earliest)), F.min(lookback_day)
        ).first()
        if min_batch_day is None:
            return

        if self.shortlist:
            stored = self.shortlist(
                sifted(txn.read(self.events, scan_start_day), key_bounds, self.key)
            )
            events = self._within_reach(stored, key_bounds)
        else:
            events = new_events.drop("day")
            if snapshot.was_written(self.events):
                stored = sifted(
                    snapshot.read(self.events, scan_start_day), key_bounds, self.key
                )
                events = events.unionByName(self._within_reach(stored, key_bounds))
        detected = self.detect(events)

        key_bounds = key_bounds.withColumnRenamed(self.key, self.alerts.key)
        in_range = col("event_dt") >= earliest
        existing = self.alerts.within(txn, key_bounds, min_batch_day, in_range)
        self.alerts.revise(
            txn,
            existing,
            lookup_join(detected, key_bounds, self.alerts.key, "left_semi", in_range),
        )

    def _within_reach(self, stored: DataFrame, key_bounds: DataFrame) -> DataFrame:
        """Return each key's ``stored`` events at or after its ``earliest`` time, plus the ``depth`` preceding ones."""
        events = lookup_join(stored, key_bounds, self.key, salt_by="trans_id")
        newest_first = [desc(column) for column in TIME_ORDER]
        is_affected = col("trans_date") >= col("earliest")
        preceding_events = top_n_per_key(
            events.filter(~is_affected), [self.key], newest_first, self.depth
        )
        return materialize(
            preceding_events.union(events.filter(is_affected)).drop("earliest", "day")
        )


def alert_on_city_hops(
    store: TableStore, transactions: DataFrame, owners: DataFrame, history: DataFrame
) -> DataStreamWriter:
    """Build a stream writer that maintains ``HOP_ALERTS`` with every change of city within an hour."""

    def detect(visits: DataFrame) -> DataFrame:
        return travel.find_quick_hops(travel.to_visit_timelines(visits))

    incremental_alerts = IncrementalAlerts(
        _VISITS, HOP_ALERTS, "passport_num", 1, detect, travel.HOP_LIMIT
    )

    def process_batch(txn: WriteTransaction, batch: DataFrame) -> None:
        incremental_alerts.update(
            txn, join_owners(join_current_location(batch, history), owners)
        )

    return build_idempotent_writer(transactions, store, HOP_ALERTS.name, process_batch)


def alert_on_amount_probing(
    store: TableStore, transactions: DataFrame, owners: DataFrame
) -> DataStreamWriter:
    """Build a stream writer that maintains ``PROBING_ALERTS`` using the report's amount-probing rule."""

    def detect(attempts: DataFrame) -> DataFrame:
        probes = probing.probed_successes(attempts).withColumnRenamed(
            "trans_date", "event_dt"
        )
        return lookup_join(probes, sifted(owners, probes, "card_num"), "card_num")

    incremental_alerts = IncrementalAlerts(
        _ATTEMPTS,
        PROBING_ALERTS,
        "card_num",
        probing.REJECTS,
        detect,
        shortlist=probing.of_suspect_cards,
    )
    return build_idempotent_writer(
        transactions, store, PROBING_ALERTS.name, incremental_alerts.update
    )
