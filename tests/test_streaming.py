"""Test late-arriving data, crash recovery and micro-batch replay on synthetic transactions."""

import os
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name

from cardwarden.concurrency import run_concurrently
from cardwarden.fraud import probing
from cardwarden.fraud.bank import materialize_card_owners
from cardwarden.plans import streams_sql
from cardwarden.schemas import BLACKLIST_FEED, TERMINALS, TRANSACTION_FEED, TRANSACTIONS
from cardwarden.sources.extracts import Extracts
from cardwarden.streaming import bursts, document_alerts, loads, sequence_alerts
from cardwarden.streaming.replay import run_available_now, replay_tables
from cardwarden.warehouse.store import TableStore
from tests.support.files import build_text_file, write_files
from tests.support.results import assert_same_rows, run_sql
from tests.support.tables import CURRENT_VERSION_FIELDS, create_df

START = datetime(2024, 1, 1)
MINUTES_PER_DAY = 1440


class StreamInputFolder:
    """Input directory for a Parquet streaming source."""

    def __init__(self, spark, folder, table):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.table = table
        self.stream = spark.readStream.schema(table.ddl).parquet(self.folder)

    def deliver(self, *rows):
        create_df(self.spark, self.table, rows).coalesce(1).write.mode(
            "append"
        ).parquet(self.folder)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path / "inbox", TRANSACTIONS)


@pytest.fixture
def owners(spark):
    return create_df(
        spark,
        "card_num string, client_id string, passport_num string",
        [("card", "client", "passport")],
    )


def timestamp_at(minute):
    return START + timedelta(minutes=minute)


def make_transaction(
    trans_id, minute, amount=1, result="SUCCESS", card="card", terminal="T"
):
    return (
        trans_id,
        timestamp_at(minute),
        card,
        "PAYMENT",
        Decimal(amount),
        result,
        terminal,
        START.date(),
    )


def test_probing_alert_spans_batches_and_late_rows_retract_and_restore_it(
    store, inbox, owners
):
    def process_batch(*rows):
        inbox.deliver(*rows)
        run_available_now(
            sequence_alerts.alert_on_amount_probing(store, inbox.stream, owners)
        )
        return [
            alert.trans_id
            for alert in sequence_alerts.PROBING_ALERTS.read(store).collect()
        ]

    assert (
        process_batch(
            make_transaction(1, 0, 900, "REJECT"),
            make_transaction(2, 10 * MINUTES_PER_DAY, 800, "REJECT"),
        )
        == []
    )
    assert process_batch(make_transaction(3, 20 * MINUTES_PER_DAY, 700, "REJECT")) == []
    assert process_batch(make_transaction(4, 30 * MINUTES_PER_DAY, 600)) == [4]
    assert process_batch(make_transaction(5, 5 * MINUTES_PER_DAY)) == []
    assert process_batch(make_transaction(6, 25 * MINUTES_PER_DAY, 650, "REJECT")) == [
        4
    ]


def test_late_row_merges_sessions_after_failed_batch_is_retried(spark, store, inbox):
    def crash(table):
        raise RuntimeError(f"crashed after writing {table.name}")

    inbox.deliver(
        make_transaction(1, MINUTES_PER_DAY - 30),
        make_transaction(2, MINUTES_PER_DAY + 10),
        make_transaction(3, 5 * MINUTES_PER_DAY),
    )
    run_available_now(bursts.track_card_sessions(store, inbox.stream))
    inbox.deliver(make_transaction(4, MINUTES_PER_DAY - 10, result="REJECT"))
    with pytest.raises(
        StreamingQueryException, match="crashed after writing card_sessions"
    ):
        run_available_now(
            bursts.track_card_sessions(
                TableStore(spark, store.root, crash), inbox.stream
            )
        )
    assert bursts.CARD_SESSIONS.read(TableStore(spark, store.root)).count() == 3

    run_available_now(bursts.track_card_sessions(store, inbox.stream))
    expected = [
        (
            "card",
            timestamp_at(MINUTES_PER_DAY - 30),
            timestamp_at(MINUTES_PER_DAY + 10),
            3,
            1,
            2,
        ),
        (
            "card",
            timestamp_at(5 * MINUTES_PER_DAY),
            timestamp_at(5 * MINUTES_PER_DAY),
            1,
            0,
            1,
        ),
    ]
    assert_same_rows(bursts.CARD_SESSIONS.read(store), expected)
    bursts.CARD_SESSIONS.compact(store)
    assert_same_rows(store.read(bursts.CARD_SESSIONS.log).drop("sign", "day"), expected)


def test_very_late_row_recomputes_and_rewrites_only_affected_card(
    spark, store, inbox, monkeypatch
):
    cards = [f"card {n}" for n in range(20)]
    detector_inputs = []
    original_detect = probing.probed_successes
    monkeypatch.setattr(
        probing,
        "probed_successes",
        lambda df: detector_inputs.append(df.collect()) or original_detect(df),
    )
    owners_df = create_df(spark, "card_num string, client_id string", zip(cards, cards))
    tables = sequence_alerts.PROBING_ALERTS, bursts.CARD_SESSIONS

    def process_batch(*rows):
        inbox.deliver(*rows)
        run_available_now(
            sequence_alerts.alert_on_amount_probing(store, inbox.stream, owners_df)
        )
        run_available_now(bursts.track_card_sessions(store, inbox.stream))
        changelogs = (
            store.read(table.log).select("card_num", "sign", input_file_name())
            for table in tables
        )
        return [set(log.collect()) for log in changelogs]

    attempts = list(enumerate(["REJECT"] * 3 + ["SUCCESS"]))
    probing_rows = [
        make_transaction(9 * n + k, k, 9 - k, result, card)
        for n, card in enumerate(cards)
        for k, result in attempts
    ]
    logs_before = process_batch(*probing_rows)
    logs_after = process_batch(
        make_transaction(-1, -54 * 365 * MINUTES_PER_DAY, card="card 7")
    )
    assert [len(log) for log in logs_before] == [20, 20]
    assert [row.card_num for row in detector_inputs[-1]] == ["card 7"] * 5
    assert logs_after[0] == logs_before[0]
    assert [row[:2] for row in logs_after[1] ^ logs_before[1]] == [("card 7", 1)]


def test_late_rows_create_and_retract_city_hop_alerts(spark, store, inbox, owners):
    terminal_cities = {"A": "Тверь", "B": "Омск", "N": None}
    terminals_df = create_df(
        spark,
        TERMINALS,
        [
            (terminal_id, "ATM", city, None, *CURRENT_VERSION_FIELDS)
            for terminal_id, city in terminal_cities.items()
        ],
    )

    def process_batch(*visits):
        inbox.deliver(
            *(
                make_transaction(trans_id, minute, terminal=terminal)
                for trans_id, minute, terminal in visits
            )
        )
        run_available_now(
            sequence_alerts.alert_on_city_hops(
                store, inbox.stream, owners, terminals_df
            )
        )
        return sorted(
            hop[:2] for hop in sequence_alerts.HOP_ALERTS.read(store).collect()
        )

    assert process_batch((1, MINUTES_PER_DAY - 30, "A")) == []
    assert process_batch(
        (2, MINUTES_PER_DAY + 30, "B"), (3, MINUTES_PER_DAY + 91, "A")
    ) == [(2, 1)]
    assert process_batch((4, MINUTES_PER_DAY, "N"), (5, MINUTES_PER_DAY + 60, "B")) == [
        (3, 5)
    ]


def test_city_hops_scan_only_prior_visits_and_ignore_invalid_or_duplicate_rows(
    spark, store, inbox, monkeypatch
):
    terminal_cities = {"A": "Тверь", "B": "Омск"}
    terminals_df = create_df(
        spark,
        TERMINALS,
        [
            (terminal_id, "ATM", city, None, *CURRENT_VERSION_FIELDS)
            for terminal_id, city in terminal_cities.items()
        ],
    )
    owners_df = create_df(
        spark,
        "card_num string, passport_num string",
        [("card", "passport"), ("nameless", None)],
    )
    scanned_ids = []
    original_filter = sequence_alerts.sifted

    def filter_spy(df, keys_df, key):
        scanned_ids.append(sorted(row.trans_id for row in df.collect()))
        return original_filter(df, keys_df, key)

    def process_batch(*rows):
        inbox.deliver(*rows)
        run_available_now(
            sequence_alerts.alert_on_city_hops(
                store, inbox.stream, owners_df, terminals_df
            )
        )
        return sorted(
            hop[:2] for hop in sequence_alerts.HOP_ALERTS.read(store).collect()
        )

    monkeypatch.setattr(sequence_alerts, "sifted", filter_spy)
    duplicate_row = make_transaction(2, 10, terminal="B")
    invalid_rows = [
        make_transaction(8, 5, card=card, terminal="B") for card in (None, "nameless")
    ]
    invalid_rows.append({"trans_id": 9, "card_num": "card", "terminal": "B"})
    assert process_batch(
        make_transaction(1, 0, terminal="A"),
        duplicate_row,
        duplicate_row,
        *invalid_rows,
    ) == [(2, 1)]
    assert process_batch(*invalid_rows) == process_batch() == [(2, 1)]
    assert process_batch(duplicate_row, make_transaction(3, 10, terminal="A")) == [
        (2, 1),
        (3, 2),
    ]
    assert scanned_ids == [[1, 2, 2]]


def test_micro_batch_replay_matches_batch_rules(spark, awkward_dir, tmp_path):
    extracts = Extracts(spark, awkward_dir)
    owners_df = materialize_card_owners(extracts)
    terminals_df = extracts.read(TERMINALS)

    def check_replay(table, reference_sql, job, **job_kwargs):
        store = TableStore(spark, str(tmp_path / table.name))
        replay_tables(
            partial(job, store, **job_kwargs), extracts.read(TRANSACTIONS), waves=10
        )
        assert_same_rows(table.read(store), run_sql(awkward_dir, reference_sql))

    hop_case = (
        sequence_alerts.HOP_ALERTS,
        streams_sql.STREAM_CITY_HOPS,
        sequence_alerts.alert_on_city_hops,
    )
    probing_case = (
        sequence_alerts.PROBING_ALERTS,
        streams_sql.STREAM_AMOUNT_PROBING,
        sequence_alerts.alert_on_amount_probing,
    )
    session_case = (
        bursts.CARD_SESSIONS,
        streams_sql.STREAM_CARD_SESSIONS,
        bursts.track_card_sessions,
    )
    checks = partial(
        check_replay, *hop_case, owners=owners_df, history=terminals_df
    ), partial(check_replay, *probing_case, owners=owners_df)
    run_concurrently(spark, [*checks, partial(check_replay, *session_case)])


def test_deduplication_keeps_earliest_delivery_with_out_of_order_and_replayed_batches(
    spark, store, tmp_path
):
    feed_source = StreamInputFolder(spark, tmp_path / "lines", TRANSACTION_FEED)
    job = partial(loads.keep_first_deliveries, store, feed_source.stream)
    for batch_id, day in enumerate((3, 1, 2)):
        feed_source.deliver(
            *(
                dict(
                    transaction_id=key,
                    feed_date=date(2024, 1, day),
                    file_name="f",
                    line_no=n,
                )
                for n, key in enumerate(("x", str(day)))
            )
        )
        run_available_now(job())
        if batch_id == 1:
            # Simulate a crash after the store commit but before Spark's checkpoint commit.
            Path(
                store.root.removeprefix("file:"), "_streams/first_deliveries/commits/1"
            ).unlink()
            Path(
                store.root.removeprefix("file:"),
                "_streams/first_deliveries/commits/.1.crc",
            ).unlink()
    stored_df = loads.first_deliveries(store).selectExpr(
        "transaction_id", "day(feed_date)", "deliveries"
    )
    assert_same_rows(stored_df, [("x", 1, 3), ("1", 1, 1), ("2", 2, 1), ("3", 3, 1)])


def test_new_file_with_old_modification_time_is_loaded(store, tmp_path):
    for trans_id, modified_at in ((1, datetime.now()), (2, START)):
        name = f"transactions_0{trans_id}012024.txt"
        landing_dir = write_files(
            tmp_path / "landing", {name: build_text_file([(str(trans_id),)])}
        )
        write_files(Path(landing_dir, "archived=1"), {name: b"an older copy"})
        os.utime(Path(landing_dir, name), (modified_at.timestamp(),) * 2)
        run_available_now(loads.watch_transaction_files(store, landing_dir))
    assert_same_rows(store.read(TRANSACTIONS).select("trans_id"), [(1,), (2,)])


def test_blacklist_alert_is_emitted_once_regardless_of_arrival_order(
    spark, store, inbox, owners, tmp_path
):
    blacklist_source = StreamInputFolder(spark, tmp_path / "lists", BLACKLIST_FEED)
    for trans_id, entry_day in ((1, None), (2, 2), (3, 1)):
        inbox.deliver(
            make_transaction(trans_id, MINUTES_PER_DAY),
            make_transaction(-trans_id, MINUTES_PER_DAY - 1),
        )
        if entry_day:
            blacklist_source.deliver(
                (
                    "passport",
                    date(2024, 1, entry_day),
                    f"list {trans_id}",
                    date(2024, 2, trans_id),
                )
            )
        run_available_now(
            document_alerts.alert_on_blacklist(
                store, inbox.stream, blacklist_source.stream, owners
            )
        )
    alerts_df = store.read(document_alerts.BLACKLIST_ALERTS).select(
        "trans_id", "entry_dt"
    )
    assert_same_rows(
        alerts_df, [(trans_id, date(2024, 1, 2)) for trans_id in (1, 2, 3)]
    )
