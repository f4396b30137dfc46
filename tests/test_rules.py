"""Test the fraud rules on hand-written cases. Each has its own synthetic client, with the case name as passport."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

import pytest

from cardwarden.fraud.bank import BankData
from cardwarden.fraud.rules import (
    RuleSettings,
    all_hits,
    find_hits_before_and_after_load,
)
from cardwarden.functions.times import OPEN_END
from cardwarden.operators.skew import hash_sample
from cardwarden.schemas import (
    ACCOUNTS,
    BLACKLIST,
    CARDS,
    CLIENTS,
    TERMINALS,
    TRANSACTIONS,
)
from tests.support.results import assert_same_rows
from tests.support.tables import CURRENT_VERSION_FIELDS, InMemoryTableSource, create_df

EXPIRY_DATE = date(2024, 3, 2)
MIDNIGHT = datetime(2024, 3, 2)


def make_transaction(
    seconds, terminal="tver", amt=1, result="SUCCESS", kind="PAYMENT", card=1
):
    return (
        MIDNIGHT + timedelta(seconds=seconds),
        card,
        kind,
        Decimal(amt),
        result,
        terminal,
    )


def hop(seconds):
    return [make_transaction(0), make_transaction(seconds, "omsk")]


def probe(
    gap_seconds=60,
    amounts=(900, 800, 700),
    rejected_kind="PAYMENT",
    **final_txn_overrides,
):
    rejects = [
        make_transaction(
            gap_seconds * n, amt=amount, result="REJECT", kind=rejected_kind
        )
        for n, amount in enumerate(amounts)
    ]
    return [
        *rejects,
        make_transaction(
            gap_seconds * len(amounts), **{"amt": 600, **final_txn_overrides}
        ),
    ]


# Case name -> (transactions, default hits, hits with elapsed_gaps=True and first_hop_only=False).
# Each hit is (event code, seconds since MIDNIGHT). None means the same hits as the default.
CASES = {
    "blacklisted": (
        [
            make_transaction(-1),
            make_transaction(0),
            make_transaction(0),
            make_transaction(9, result="REJECT"),
        ],
        [(1, 0), (1, 0), (1, 9)],
        None,
    ),
    "old passport": ([make_transaction(-1), make_transaction(0)], [(2, 0)], None),
    "old account": (
        [make_transaction(-1), make_transaction(0), make_transaction(5, card=2)],
        [(3, 0)],
        None,
    ),
    "blacklisted, old account": ([make_transaction(0)], [(1, 0), (3, 0)], None),
    "hop in an hour": (hop(3600), [(4, 3600)], None),
    "hop in 1:59:59": (hop(7199), [(4, 7199)], []),
    "hop in two hours": (hop(7200), [], None),
    "hop in 24:30:00": (hop(88200), [(4, 88200)], []),
    "hop there and back": (
        [*hop(10), make_transaction(20)],
        [(4, 10)],
        [(4, 10), (4, 20)],
    ),
    "hop between cards": (
        [make_transaction(0), make_transaction(10, "omsk", card=2)],
        [(4, 10)],
        None,
    ),
    "hop over a removed terminal": (
        [
            make_transaction(0),
            make_transaction(5, "gone"),
            make_transaction(10, "omsk"),
        ],
        [(4, 10)],
        None,
    ),
    "hop over a null city": (
        [
            make_transaction(0),
            make_transaction(5, "null"),
            make_transaction(10, "omsk"),
        ],
        [],
        None,
    ),
    "probe at 20:00": (probe(1200), [(5, 3600)], None),
    "probe at 20:59": (probe(1259), [(5, 3777)], []),
    "probe at 21:00": (probe(1260), [], None),
    "probe at 1:05:00": (probe(3900), [(5, 11700)], []),
    "probe in one second": (probe(0), [(5, 0)], None),
    "probe with two rejects": (probe(amounts=(900, 800)), [], None),
    "probe with four rejects": (probe(amounts=(990, 900, 800, 700)), [(5, 240)], None),
    "probe with equal amounts": (probe(amt=700), [], None),
    "probe ending in a deposit": (probe(kind="DEPOSIT"), [], None),
    "probe by deposits": (probe(rejected_kind="DEPOSIT"), [(5, 180)], None),
    "probe over two cards": (probe(card=2), [], None),
    "probe with a break": (
        [*probe(), make_transaction(90, kind="DEPOSIT", amt=750)],
        [],
        None,
    ),
}


@pytest.fixture(scope="module")
def hits(spark):
    def get_cutoff_date(keyword, name):
        return EXPIRY_DATE if keyword in name else None

    transactions = [
        (time, f"{name}/{card}", *rest)
        for name, (rows, *_) in CASES.items()
        for time, card, *rest in rows
    ]
    tables = {
        CLIENTS: [
            (
                name,
                "Иванов",
                None,
                None,
                None,
                name,
                get_cutoff_date("passport", name),
                None,
                *CURRENT_VERSION_FIELDS,
            )
            for name in CASES
        ],
        ACCOUNTS: [
            (f"{name}/{n}", expiry_date, name, *CURRENT_VERSION_FIELDS)
            for name in CASES
            for n, expiry_date in ((1, get_cutoff_date("account", name)), (2, None))
        ],
        CARDS: [
            (f"{name}/{n}", f"{name}/{n}", *CURRENT_VERSION_FIELDS)
            for name in CASES
            for n in (1, 2)
        ],
        BLACKLIST: [(name, get_cutoff_date("blacklisted", name)) for name in CASES],
        TERMINALS: [
            *(
                (key, "ATM", city, None, *CURRENT_VERSION_FIELDS)
                for key, city in (("tver", "Тверь"), ("omsk", "Омск"), ("null", None))
            ),
            ("gone", "ATM", "Орёл", None, MIDNIGHT, OPEN_END, 1),
        ],
        TRANSACTIONS: [(n, *row, EXPIRY_DATE) for n, row in enumerate(transactions)],
    }
    bank = BankData.of(InMemoryTableSource(spark, tables))
    hits_by_case = defaultdict(list)
    for strict in (False, True):
        for hit in all_hits(
            bank, RuleSettings(elapsed_gaps=strict, first_hop_only=not strict)
        ).collect():
            hits_by_case[hit.passport, strict].append(
                (hit.event_code, (hit.event_dt - MIDNIGHT).total_seconds())
            )
    return hits_by_case


@pytest.mark.parametrize("name", CASES)
def test_rules_produce_expected_hits(hits, name):
    _, expected_default, expected_strict = CASES[name]
    assert sorted(hits[name, False]) == expected_default
    assert sorted(hits[name, True]) == (
        expected_default if expected_strict is None else expected_strict
    )


@pytest.mark.parametrize(
    ("feed_date", "earlier_result"),
    [
        (EXPIRY_DATE, "REJECT"),
        (EXPIRY_DATE, "SUCCESS"),
        (date(2024, 2, 1), "REJECT"),
        (None, "REJECT"),
    ],
)
def test_prefilter_keeps_card_when_passport_expires_on_last_day(
    spark, configure, feed_date, earlier_result
):
    earlier_txn = (
        1,
        *make_transaction(-1, result=earlier_result, card="c"),
        date(2024, 3, 1),
    )
    latest_txn = 2, *make_transaction(0, card="c"), feed_date
    tables = {
        CLIENTS: [
            (
                "c",
                "Иванов",
                None,
                None,
                None,
                "passport",
                EXPIRY_DATE,
                None,
                *CURRENT_VERSION_FIELDS,
            )
        ],
        ACCOUNTS: [("c", None, "c", *CURRENT_VERSION_FIELDS)],
        CARDS: [("c", "c", *CURRENT_VERSION_FIELDS)],
        TRANSACTIONS: [
            earlier_txn,
            latest_txn,
            latest_txn,
            {"trans_id": 3, "card_num": "c"},
            {},
        ],
    }
    configure({"spark.sql.autoBroadcastJoinThreshold": 1})
    bank = BankData.of(InMemoryTableSource(spark, tables))
    assert hash_sample(bank.transactions, "trans_id").isEmpty()
    assert_same_rows(all_hits(bank).select("trans_id", "event_code"), [(2, 2), (2, 2)])


def test_hits_before_and_after_load_match_separate_runs_for_all_terminal_changes(spark):
    city_changes = list(product(["Тверь", "Омск", None, "absent"], repeat=2))
    old_terminals, new_terminals = (
        [
            (str(n), "ATM", cities[side], None, *CURRENT_VERSION_FIELDS)
            for n, cities in enumerate(city_changes)
            if cities[side] != "absent"
        ]
        for side in (0, 1)
    )
    rng = random.Random(3)
    passports = {"a": "shared", "b": "shared", "c": "listed", "d": None}
    transactions = [
        make_transaction(
            rng.randrange(-150_000, 150_000),
            str(rng.randrange(len(city_changes))),
            card=rng.choice("abcd"),
        )
        for _ in range(600)
    ]
    rows = [(n, *row, EXPIRY_DATE) for n, row in enumerate(transactions)]
    stored_rows = rows[:400]
    appended_rows = rows[400:]
    blacklist_rows = [("listed", EXPIRY_DATE)]
    owner_tables = {
        CLIENTS: [
            (key, key, None, None, None, passport, None, None, *CURRENT_VERSION_FIELDS)
            for key, passport in passports.items()
        ],
        ACCOUNTS: [(key, None, key, *CURRENT_VERSION_FIELDS) for key in passports],
        CARDS: [(key, key, *CURRENT_VERSION_FIELDS) for key in passports],
    }
    bank_before = BankData.of(
        InMemoryTableSource(
            spark, owner_tables | {TRANSACTIONS: stored_rows, TERMINALS: old_terminals}
        )
    )
    bank_after = BankData.of(
        InMemoryTableSource(
            spark,
            owner_tables
            | {TRANSACTIONS: rows, TERMINALS: new_terminals, BLACKLIST: blacklist_rows},
        )
    )
    settings = RuleSettings(first_hop_only=False)
    hit_dfs = find_hits_before_and_after_load(
        bank_before,
        create_df(spark, TRANSACTIONS, appended_rows),
        bank_after.terminals,
        bank_after.blacklist,
        settings,
    )
    for actual_df, bank in zip(hit_dfs, (bank_before, bank_after), strict=True):
        expected = all_hits(bank, settings).toArrow()
        assert len(expected) > 30
        assert_same_rows(actual_df, expected)
