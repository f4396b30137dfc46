"""Alerts on invalid documents. They are never retracted, so their tables are append-only."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cardwarden.fraud.bank import add_blacklist_date
from cardwarden.fraud.rules import find_blacklist_matches, find_document_hits
from cardwarden.functions.columns import union_all
from cardwarden.functions.predicates import all_not_null
from cardwarden.schemas import BLACKLIST, BLACKLIST_FEED, Table
from cardwarden.streaming.sink import (
    Clock,
    partition_by_day,
    earliest_day,
    build_idempotent_writer,
)
from cardwarden.warehouse.loads import BLACKLIST_LOADER, load_rows
from cardwarden.warehouse.store import WriteTransaction, TableStore

DOCUMENT_ALERTS = Table(
    "document_alerts",
    {
        "trans_id": "bigint",
        "event_code": "int",
        "event_dt": "timestamp_ntz",
        "passport": "string",
        "fio": "string",
        "phone": "string",
    },
)
BLACKLIST_ALERTS = Table(
    "blacklist_alerts",
    {
        "trans_id": "bigint",
        "event_dt": "timestamp_ntz",
        "client_id": "string",
        "passport": "string",
        "entry_dt": "date",
    },
)
_CARD_USES = Table(
    "blacklist_alerts_card_uses",
    {
        "trans_id": "bigint",
        "trans_date": "timestamp_ntz",
        "card_num": "string",
        "day": "date",
    },
    "day",
)


def alert_on_documents(
    store: TableStore, transactions: DataFrame, owners: DataFrame, listed: DataFrame
) -> DataStreamWriter:
    """Apply the three document rules, using a static blacklist, and append the hits to ``DOCUMENT_ALERTS``."""
    documents = add_blacklist_date(owners, listed)

    def process_batch(txn: WriteTransaction, batch: DataFrame) -> None:
        txn.append(DOCUMENT_ALERTS, find_document_hits(batch, documents))

    return build_idempotent_writer(
        transactions, store, DOCUMENT_ALERTS.name, process_batch
    )


def alert_on_blacklist(
    store: TableStore,
    transactions: DataFrame,
    listings: DataFrame,
    owners: DataFrame,
    clock: Clock = datetime.now,
) -> DataStreamWriter:
    """Load ``listings`` into the stored blacklist and append matches to ``BLACKLIST_ALERTS``.

    Each match is emitted once, when the later side of the join arrives: new transactions are joined to the
    full blacklist, and new entries to previously stored transactions on or after their entry date. Blacklist
    files must arrive complete and in order.
    """
    events = transactions.filter(all_not_null("card_num", "trans_date")).select(
        "trans_id", "trans_date", "card_num"
    )

    def build_alerts(card_events: DataFrame, entries: DataFrame) -> DataFrame:
        matches = find_blacklist_matches(card_events, owners, entries)
        return matches.withColumnsRenamed(
            {"trans_date": "event_dt", "passport_num": "passport"}
        )

    def process_batch(txn: WriteTransaction, batch: DataFrame) -> None:
        new_events = batch.filter(all_not_null("trans_id")).select(*events.columns)
        blacklist_batch = BLACKLIST_FEED.conform(
            batch.filter(all_not_null("file_name"))
        )
        new_entries = load_rows(txn, BLACKLIST_LOADER, blacklist_batch, clock()).written
        alerts = [build_alerts(new_events, txn.read(BLACKLIST))]
        if since := earliest_day(new_entries, "entry_dt"):
            alerts.append(build_alerts(txn.read(_CARD_USES, since), new_entries))
        txn.append(BLACKLIST_ALERTS, union_all(alerts))
        txn.append(_CARD_USES, partition_by_day(new_events, "trans_date"))

    return build_idempotent_writer(
        union_all([events, listings]), store, BLACKLIST_ALERTS.name, process_batch
    )
