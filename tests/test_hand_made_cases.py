"""Test catalog plans on small synthetic inputs against hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from cardwarden import schemas
from cardwarden.plans.catalog import PLANS
from tests.support.results import assert_same_rows
from tests.support.tables import CURRENT_VERSION_FIELDS, write_extracts

NOON = datetime(2024, 2, 1, 12)
DAYS = [date(2024, 2, day) for day in (22, 23, 24)]
BANK_TABLES = {
    schemas.CLIENTS: [
        ("1", "Иванов", "Иван", None, None, "p", None, None, *CURRENT_VERSION_FIELDS)
    ],
    schemas.ACCOUNTS: [("a", None, "1", *CURRENT_VERSION_FIELDS)],
    schemas.CARDS: [("card", "a", *CURRENT_VERSION_FIELDS)],
    schemas.TERMINALS: [
        ("A", "ATM", "Тверь", None, *CURRENT_VERSION_FIELDS),
        ("B", "ATM", "Омск", None, *CURRENT_VERSION_FIELDS),
    ],
    **dict.fromkeys(
        [schemas.BLACKLIST, schemas.BLACKLIST_FEED, schemas.TRANSACTION_FEED], ()
    ),
}


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(name, transactions=(), cities=None):
        snapshot_rows = [
            (terminal, "ATM", city, None, str(day), day)
            for terminal, daily_cities in (cities or {}).items()
            for city, day in zip(daily_cities, DAYS)
            if city
        ]
        tables = BANK_TABLES | {
            schemas.TRANSACTIONS: transactions,
            schemas.TERMINAL_FEED: snapshot_rows,
        }
        return PLANS[name](spark, write_extracts(tmp_path, tables))

    return run_plan


def make_transaction(trans_id, minute, amount=1, result="SUCCESS", terminal="A"):
    return (
        trans_id,
        NOON + timedelta(minutes=minute),
        "card",
        "PAYMENT",
        Decimal(amount),
        result,
        terminal,
        NOON.date(),
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "scd2_insert",
            [
                (*version, True, 0)
                for version in zip("ABCD", ("Тверь", "Омск", "Орёл", "Уфа"))
            ],
        ),
        (
            "scd2_update",
            [("A", "Тверь", True, 0), ("B", "Омск", False, 0), ("B", "Сочи", True, 0)],
        ),
        (
            "scd2_delete",
            [("A", "Тверь", False, 0), ("A", "Тверь", True, 1), ("B", "Омск", True, 0)],
        ),
    ],
)
def test_scd2_change_types_are_applied_independently(run, name, expected):
    deleted_then_reinserted = ("Тверь", None, "Тверь")
    updated = ("Омск", "Сочи", "Сочи")
    inserted_then_updated = ("Орёл", "Пермь", "Пермь")
    inserted_then_deleted = ("Уфа", None, None)
    history_df = run(
        name,
        cities=dict(
            zip(
                "ABCD",
                (
                    deleted_then_reinserted,
                    updated,
                    inserted_then_updated,
                    inserted_then_deleted,
                ),
            )
        ),
    )
    versions_df = history_df.selectExpr(
        "terminal_id", "terminal_city", "effective_to > '2999'", "deleted_flg"
    )
    assert_same_rows(versions_df, expected)


def test_probing_run_starts_where_amounts_begin_to_decrease(run):
    transactions = [
        make_transaction(n, 5 * n, amount, "REJECT")
        for n, amount in enumerate([50, 90, 80, 70, 60])
    ] + [make_transaction(5, 40, 50)]
    long_gap_txns = [
        make_transaction(10 + n, 200 + n, 9 - n, "REJECT") for n in range(3)
    ] + [make_transaction(13, 223, 1)]
    runs_df = run("amount_probing_runs", transactions + long_gap_txns)
    assert_same_rows(
        runs_df.select("trans_id", "rejects", "first_trans_id", "first_amt"),
        [(5, 4, 1, 90)],
    )


def test_terminal_relocation_marks_resolved_city_hop_as_outdated(run):
    outdated_df = run(
        "outdated_hits",
        [make_transaction(1, 0), make_transaction(2, 10, terminal="B")],
        {"A": ["Омск"], "B": ["Омск"]},
    )
    assert_same_rows(
        outdated_df.select("event_dt", "passport", "event_code"),
        [(NOON + timedelta(minutes=10), "p", 4)],
    )


def test_terminal_relocation_shifts_first_city_hop_to_later_transaction(run):
    transactions = [
        make_transaction(1, 0),
        make_transaction(2, 10, terminal="B"),
        make_transaction(3, 20, terminal="C"),
    ]
    impact_df = run(
        "terminal_change_impact",
        transactions,
        {"A": ["Омск"], "B": ["Омск"], "C": ["Уфа"]},
    )
    hop_times = NOON + timedelta(minutes=10), NOON + timedelta(minutes=20)
    assert_same_rows(impact_df, [("p", "Иванов Иван", None, "shifted", *hop_times)])


def test_only_identical_successful_charges_count_as_duplicates(run):
    transactions = [
        make_transaction(3, 0, 5),
        make_transaction(1, 0, 5),
        make_transaction(2, 0, 5),
        make_transaction(4, 0, 5, "REJECT"),
        make_transaction(5, 0, 6),
        make_transaction(6, 0, 5, terminal="B"),
    ]
    assert_same_rows(
        run("double_charges", transactions).select(
            "first_trans_id", "charges", "excess_amt"
        ),
        [(1, 3, 10)],
    )
