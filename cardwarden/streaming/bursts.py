"""Activity burst detection: sessions per card and sliding-window reject counts per terminal."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, window
from pyspark.sql.streaming import DataStreamWriter

from cardwarden.functions.banking import sum_amount, rejected, is_successful_debit
from cardwarden.functions.predicates import all_not_null
from cardwarden.functions.times import to_date, interval, moment
from cardwarden.operators.windows import merge_sessions, aggregate_partial_sessions
from cardwarden.schemas import Table
from cardwarden.scratch import materialize
from cardwarden.streaming.revisions import ChangelogTable
from cardwarden.streaming.sink import (
    partition_by_day,
    earliest_day,
    build_idempotent_writer,
    partition_day,
)
from cardwarden.warehouse.store import WriteTransaction, TableStore

_COUNT_COLUMNS = {"transactions": "bigint", "rejects": "bigint"}

# Sessions are partitioned by end date; windows and slots by start date.
CARD_SESSIONS = ChangelogTable(
    "card_sessions",
    {
        "card_num": "string",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        **_COUNT_COLUMNS,
        "spent": "decimal(26,2)",
    },
    key="card_num",
    time="session_end",
)
REJECT_WINDOWS = Table(
    "reject_windows",
    {
        "terminal": "string",
        "window_start": "timestamp_ntz",
        **_COUNT_COLUMNS,
        "day": "date",
    },
    "day",
)
_SLOTS = Table(
    "reject_window_slots",
    {"terminal": "string", "slot": "timestamp_ntz", **_COUNT_COLUMNS, "day": "date"},
    "day",
)


def track_card_sessions(
    store: TableStore, transactions: DataFrame, pause: timedelta = timedelta(minutes=20)
) -> DataStreamWriter:
    """Incrementally update ``CARD_SESSIONS``. A late row may extend an existing session or merge two.

    The sessions are the only state: transactions are never stored or reread. Each batch re-merges only
    the sessions of its own cards that are near the time range of each card's new rows.
    """
    aggregates = {
        "transactions": count("*"),
        "rejects": count_if(rejected()),
        "spent": sum_amount(where=is_successful_debit()),
    }

    def process_batch(txn: WriteTransaction, batch: DataFrame) -> None:
        partial_sessions = materialize(
            aggregate_partial_sessions(
                batch, "card_num", "trans_date", pause, aggregates
            )
        )
        gap = interval(pause)
        if since := earliest_day(
            partial_sessions, partition_day(col("session_start") - gap)
        ):
            key_bounds = partial_sessions.groupBy("card_num").agg(
                (F.min("session_start") - gap).alias("earliest"),
                (F.max("session_end") + gap).alias("latest"),
            )
            overlaps = (col("session_end") >= col("earliest")) & (
                col("session_start") <= col("latest")
            )
            current_sessions = materialize(
                CARD_SESSIONS.within(txn, key_bounds, since, overlaps)
            )
            merged = merge_sessions(
                current_sessions.unionByName(partial_sessions),
                "card_num",
                pause,
                list(aggregates),
            )
            CARD_SESSIONS.revise(txn, current_sessions, merged)

    return build_idempotent_writer(
        transactions.filter(all_not_null("card_num", "trans_date")),
        store,
        CARD_SESSIONS.name,
        process_batch,
    )


def track_reject_windows(
    store: TableStore,
    transactions: DataFrame,
    slide: timedelta = timedelta(minutes=20),
    slides_per_window: int = 3,
    min_rejects: int = 3,
    max_days_late: int = 3,
) -> DataStreamWriter:
    """Maintain ``REJECT_WINDOWS``: the sliding windows in which a terminal has at least ``min_rejects`` rejects.

    Lateness is measured against each row's feed date, so it is independent of batch boundaries. Rows are
    pre-aggregated into tumbling slots of length ``slide``, which are then rolled up into the sliding windows.
    """
    slide_duration, window_duration = (
        f"{span.total_seconds()} seconds" for span in (slide, slide * slides_per_window)
    )
    is_on_time = datediff("feed_date", to_date("trans_date")) <= max_days_late

    def process_batch(txn: WriteTransaction, batch: DataFrame) -> None:
        slot_counts = batch.groupBy(
            "terminal", window("trans_date", slide_duration)["start"].alias("slot")
        ).agg(count("*").alias("transactions"), count_if(rejected()).alias("rejects"))
        new_slots = txn.append(_SLOTS, partition_by_day(slot_counts, "slot"))
        if since := earliest_day(
            new_slots,
            partition_day(col("slot") - interval(slide * (slides_per_window - 1))),
        ):
            windows = (
                txn.read(_SLOTS, since)
                .groupBy(
                    "terminal",
                    window("slot", window_duration, slide_duration)["start"].alias(
                        "window_start"
                    ),
                )
                .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
                .filter(
                    (col("rejects") >= min_rejects)
                    & (partition_day("window_start") >= to_date(moment(since)))
                )
            )
            txn.replace(
                REJECT_WINDOWS, partition_by_day(windows, "window_start"), since
            )

    valid_transactions = transactions.filter(
        all_not_null("terminal", "trans_date") & is_on_time
    )
    return build_idempotent_writer(
        valid_transactions, store, REJECT_WINDOWS.name, process_batch
    )
