"""Synthetic data for a small bank, covering the edge cases that the jobs must handle.

The data is skewed: one card has a third of the transactions and one terminal has half of the versions. Timestamps
tie, differ by a microsecond or fall in a DST gap. The feeds contain deliberately corrupt data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from cardwarden import schemas
from cardwarden.fraud.identities import PLACEHOLDER_PHONE
from cardwarden.functions.times import OPEN_END
from tests.support.files import build_text_file, workbook
from tests.support.tables import CURRENT_VERSION_FIELDS

_ONE_MICROSECOND = 1e-6
_RETRY_GAPS = (
    0,
    30,
    30,
    600,
    600,
    1200,
    1200 + _ONE_MICROSECOND,
    1260 - _ONE_MICROSECOND,
    1260,
    3900,
    10 * 86400 + 60,
)
_GAPS = (
    0,
    _ONE_MICROSECOND,
    300,
    1200,
    1200 + _ONE_MICROSECOND,
    3600,
    3600 + _ONE_MICROSECOND,
    7200 - _ONE_MICROSECOND,
    7200,
    86400,
    86400 + _ONE_MICROSECOND,
    88200,
)
_CITIES = ("Тверь", "Тверь", "Омск", "омск", "", None)
_TERMINALS = [f"T{n}" for n in range(14)]
_CARDS = [f"card {n}" for n in range(70)] + [""]
_MAX_AMOUNT = Decimal("99999999999999.99")

_INVALID_FIELD_VALUES = {
    "transaction_id": (
        "",
        " 1",
        "+1",
        "1.0",
        "١٢",
        "9223372036854775808",
        None,
        "5",
        "0005",
    ),
    "transaction_date": (
        "",
        "2024-02-30 10:00:00",
        "0000-01-01 00:00:00",
        "2024-02-22T10:00:00",
        "2024-02-22 24:00:00",
    ),
    "amount": ("", "1,", ",5", "1e3", "1 000", "99999999999999,995", "NaN"),
    "card_num": ("unknown", "card 1 ", "x" * 2000),
    "oper_type": ("payment", "", "PAYMENT    "),
    "oper_result": ("OK",),
    "terminal": ("T12345", "😀" * 6),
}
_EDGE_CASE_FIELD_VALUES = {
    "transaction_id": ("-9223372036854775808", "0" * 30 + "77777"),
    "transaction_date": (
        "2024-03-10 02:30:00",
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
        None,
    ),
    "amount": ("1046,405", "-0.005", "99999999999999,994" + "9" * 40, "7", None),
    "card_num": (None,),
    "terminal": ("😀" * 5, 'a;"b', None),
}


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    transactions = _generate_transactions(rng)
    transaction_files = _generate_transaction_files(rng)
    terminal_snapshots = _generate_terminal_snapshots(rng)
    blacklists = _generate_blacklists(rng)
    return {
        **_generate_dimensions(rng),
        schemas.TRANSACTIONS: transactions,
        schemas.TERMINALS: _generate_terminal_history(rng),
        schemas.BLACKLIST: [(f"p{n}", _random_date(rng)) for n in (1, 5, 12, 30, 99)]
        + [("p2", None)],
        schemas.LEDGER: _generate_ledger(rng),
        schemas.FRAUD_LABELS: [
            (n, rng.choice((0, 0, 1, 2))) for n in range(0, len(transactions) + 50, 3)
        ],
        schemas.TRANSACTION_FEED: [
            (*line, name, day, n)
            for (day, name), rows in transaction_files.items()
            for n, line in enumerate(rows, 1)
        ],
        schemas.TERMINAL_FEED: [
            (*row, name, day)
            for (day, name), rows in terminal_snapshots.items()
            for row in rows
        ],
        schemas.BLACKLIST_FEED: [
            (*row, name, day)
            for (day, name), rows in blacklists.items()
            for row in rows
        ],
        schemas.LANDING_FILES: list(
            _generate_landing_files(
                rng, transaction_files, terminal_snapshots, blacklists
            ).items()
        ),
        schemas.LATER_LANDING_FILES: [
            (
                "transactions_01032024_empty.txt",
                build_text_file([("60020", "2024-03-01 11:00:00", "card 0")]),
            ),
            ("transactions_21022024.txt", build_text_file([("60021",)])),
            (
                "terminals_06032024_cut.xlsx",
                workbook([schemas.TERMINAL_FIELDS, ("T2", "ATM", "Тверь", "д. 1")]),
            ),
        ],
    }


def _random_date(rng):
    return date(2024, 1, 1) + timedelta(days=rng.randrange(52))


def _generate_dimensions(rng):
    def random_version_fields(n):
        inactive_versions = (
            (None, OPEN_END, 1),
            (CURRENT_VERSION_FIELDS[0], datetime(2024, 2, 22, 2), 0),
            (None, None, 0),
            (None, OPEN_END, None),
        )
        return (
            CURRENT_VERSION_FIELDS
            if n == 0 or rng.random() < 0.92
            else rng.choice(inactive_versions)
        )

    def random_expiry_date():
        return rng.choice(
            (
                None,
                _random_date(rng),
                date(2024, 2, 22),
                date(2024, 2, 23),
                date(2024, 3, 23),
                date(2024, 3, 24),
            )
        )

    clients = []
    for n in range(40):
        passport = rng.choice((f"p{n}", f"p{n}", f"p{n}", "p1", "", None))
        phone = rng.choice((f"f{n}", f"f{n}", "p1", "", PLACEHOLDER_PHONE, None))
        names = [
            rng.choice((name, name, f" {name}", "", None))
            for name in ("Иванов", "Иван", "Иванович")
        ]
        clients.append(
            (
                f"c{n}",
                *names,
                None,
                passport,
                random_expiry_date(),
                phone,
                *random_version_fields(n),
            )
        )
    # A long chain of clients, starting at a blacklisted passport and linked alternately by shared passports and phones.
    clients += [
        (
            f"я{n}",
            "Цепь",
            None,
            None,
            None,
            f"p{99 + (n + 1) // 2}",
            None,
            f"g{n // 2}",
            *CURRENT_VERSION_FIELDS,
        )
        for n in range(15)
    ]
    accounts = [
        (
            f"a{n}",
            random_expiry_date(),
            rng.choice([f"c{n % 40}"] * 15 + [None, "gone"]) if n else "c0",
            *random_version_fields(n),
        )
        for n in range(50)
    ]
    cards = [
        (
            card,
            rng.choice([f"a{n % 50}"] * 15 + [None, "gone"]) if n else "a0",
            *random_version_fields(n),
        )
        for n, card in enumerate(_CARDS)
    ]
    return {schemas.CLIENTS: clients, schemas.ACCOUNTS: accounts, schemas.CARDS: cards}


def _generate_transactions(rng):
    rows = []

    def add_transaction(card, event_time, amount, oper_result):
        oper_type = rng.choice(
            (
                "PAYMENT",
                "PAYMENT",
                "PAYMENT",
                "WITHDRAW",
                "WITHDRAW",
                "DEPOSIT",
                "payment",
                None,
            )
        )
        terminal = rng.choice([*_TERMINALS, *["T0"] * 8, "none", None])
        delay = timedelta(days=rng.choice([0] * 10 + [3, 4, 25, -30]))
        feed_date = (
            event_time.date() + delay
            if event_time and event_time.year == 2024
            else _random_date(rng)
        )
        rows.append(
            [event_time, card, oper_type, amount, oper_result, terminal, feed_date]
        )

    for _ in range(240):
        card = rng.choice(
            (_CARDS[0], rng.choice(_CARDS), rng.choice([*_CARDS[:9], "unknown", None]))
        )
        event_time = datetime(2024, 1, 1) + timedelta(
            days=rng.randrange(50), minutes=rng.choice((0, 20, 700, 1430))
        )
        is_amount_probing = rng.random() < 0.5
        for remaining in reversed(range(rng.randrange(3, 9))):
            if is_amount_probing and rng.random() < 0.94:
                add_transaction(
                    card,
                    event_time,
                    Decimal(100 * remaining),
                    "REJECT" if remaining else "SUCCESS",
                )
            else:
                amount = rng.choice(
                    (
                        Decimal(rng.randrange(-500, 90000)) / 100,
                        Decimal(300),
                        _MAX_AMOUNT,
                        None,
                    )
                )
                add_transaction(
                    card,
                    event_time,
                    amount,
                    rng.choice(
                        ("SUCCESS", "SUCCESS", "SUCCESS", "REJECT", "reject", None)
                    ),
                )
            event_time += timedelta(
                seconds=rng.choice(_RETRY_GAPS if is_amount_probing else _GAPS)
            )
    for event_time in (
        None,
        datetime(1969, 12, 31, 23, 50),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 3, 10),
    ):
        for _ in range(8):
            add_transaction(_CARDS[0], event_time, Decimal(1), "REJECT")
    rows += rows[::40]
    rng.shuffle(rows)
    return [(n, *row) for n, row in enumerate(rows)]


def _generate_terminal_history(rng):
    rows = []
    for terminal in _TERMINALS:
        seconds = (0, 0.5, 1.999999, 2, 1200, 86399, 86399.5)
        change_count = 60 if terminal == "T0" else rng.randrange(6)
        offsets = {
            timedelta(days=rng.randrange(0, 50, 2), seconds=rng.choice(seconds))
            for _ in range(change_count)
        }
        starts = [
            datetime(2023, 12, 1),
            *sorted(datetime(2024, 1, 1) + offset for offset in offsets),
        ]
        for start, next_start in zip(starts, [*starts[1:], None]):
            valid_end = (
                (next_start - timedelta(seconds=1)).replace(microsecond=0)
                if next_start
                else OPEN_END
            )
            invalid_ends = (
                OPEN_END,
                None,
                next_start,
                start - timedelta(seconds=1),
                start + timedelta(days=rng.randrange(20)),
            )
            end = (
                valid_end
                if rng.random() < (0.55 if next_start else 0.85)
                else rng.choice(invalid_ends)
            )
            attributes = (
                rng.choice(("ATM", "POS", None)),
                rng.choice(_CITIES),
                rng.choice(("д. 1", "д. 2", None)),
            )
            rows.append(
                (terminal, *attributes, start, end, rng.choice([0] * 8 + [1, None]))
            )
    return rows


def _generate_ledger(rng):
    patterns = (
        "transactions_{}.txt",
        "terminals_{}_7.xlsx",
        "passport_blacklist_{}.xlsx",
        "Transactions_{}.txt",
    )
    names = {
        rng.choice(patterns).format(f"{_random_date(rng):%d%m%Y}") for _ in range(40)
    }
    names |= {
        "transactions_31022024.txt",
        "terminals_01010000.xlsx",
        "transactions_.txt",
        "transactions_21022024.txt",
    }
    return [
        (
            name,
            datetime(2024, 1, 2, 2, 0, 0, 5) + timedelta(hours=11 * rng.randrange(30)),
        )
        for name in sorted(names)
    ]


def _generate_transaction_files(rng):
    def build_row(trans_id, **overrides):
        event_time = f"{_random_date(rng)} {rng.randrange(24):02}:30:00"
        values = (
            str(trans_id),
            event_time,
            rng.choice(_CARDS[:12]),
            "PAYMENT",
            "12,50",
            "SUCCESS",
            rng.choice(_TERMINALS),
        )
        return tuple(
            (dict(zip(schemas.TRANSACTION_FIELDS, values)) | overrides).values()
        )

    overrides = [
        {name: value}
        for fields in (_INVALID_FIELD_VALUES, _EDGE_CASE_FIELD_VALUES)
        for name, values in fields.items()
        for value in values
    ]
    contents = [
        [build_row(20000 + n), build_row(30000 + n, **override)]
        for n, override in enumerate(overrides)
    ]
    # Add corrected resends of invalid files, a duplicate ID within one file, and files with overlapping IDs.
    contents += [
        [build_row(20000)],
        [build_row(20001)],
        [build_row(40000), build_row("040000")],
    ]
    contents += [
        [build_row(trans_id) for trans_id in rng.sample(range(50000, 50022), 2)]
        for _ in range(20)
    ]
    days = [date(2024, 2, 28) + timedelta(days=rng.randrange(4)) for _ in contents]
    suffixes = [f"{rng.choice('aZяﬁ😀')}{n}" for n in range(len(contents))]
    return {
        (day, f"transactions_{day:%d%m%Y}_{suffix}.txt"): rows
        for day, suffix, rows in zip(days, suffixes, contents)
    }


def _generate_terminal_snapshots(rng):
    invalid_rows = {
        2: ("T1", "ATM", None, None),
        4: (None, "ATM", None, None),
        5: ("X", "atm", None, None),
        7: ("X", None, "я" * 129, None),
    }
    files = {}
    for n, day in enumerate(
        [date(2024, 1, 5), *(date(2024, 2, 24) + timedelta(days=n) for n in range(11))]
    ):
        rows = [
            (
                terminal,
                rng.choice(("ATM", None)),
                rng.choice(("Тверь", "Тверь", "Омск", None)),
                None,
            )
            for terminal in [*_TERMINALS, "N1", "N2"]
            if terminal == "T1" or rng.random() < 0.7
        ]
        files[day, f"terminals_{day:%d%m%Y}.xlsx"] = rows[::2]
        files[day, f"terminals_{day:%d%m%Y}_2.xlsx"] = rows[1::2] + (
            [invalid_rows[n]] if n in invalid_rows else []
        )
    return files


def _generate_blacklists(rng):
    files = {}
    for n in range(18):
        day = date(2024, 2, 27) + timedelta(days=rng.randrange(5))
        passports = rng.sample(
            [*(f"p{number}" for number in range(16)), None, "p3 ", "passport 1234"], 3
        )
        passports += passports[: rng.randrange(2)]
        rows = [
            (passport, rng.choice((_random_date(rng), date(2024, 2, 1), None)))
            for passport in passports
        ]
        files[day, f"passport_blacklist_{day:%d%m%Y}_{n}.xlsx"] = rows
    return files


def _generate_landing_files(rng, transaction_files, terminal_snapshots, blacklists):
    files = {}
    for (_, name), rows in transaction_files.items():
        column_order = rng.sample(range(8), 8)
        header, *reordered_rows = (
            [[*row, 'note; "x"'][index] for index in column_order]
            for row in [schemas.TRANSACTION_FIELDS, *rows]
        )
        content = build_text_file(
            reordered_rows,
            header,
            rng.choice(("\n", "\r\n", "\n\n")),
            quote_all=rng.random() < 0.3,
        )
        files[name] = rng.choice((b"", b"\xef\xbb\xbf")) + content
    for (_, name), rows in terminal_snapshots.items():
        files[name] = workbook(
            [row[::-1] for row in [schemas.TERMINAL_FIELDS, *rows]], rng.random() < 0.5
        )
    for (_, name), rows in blacklists.items():
        epoch = rng.choice((date(1899, 12, 30), date(1904, 1, 1)))
        cells = [
            (
                day and rng.choice((str(day), (day - epoch).days + 0.75)),
                "note",
                passport,
            )
            for passport, day in rows
        ]
        files[name] = workbook(
            [("date", "reason", "passport"), *cells],
            rng.random() < 0.5,
            epoch.year == 1904,
        )

    def build_valid_file(trans_id):
        return build_text_file(
            [
                (
                    str(trans_id),
                    "2024-03-01 10:00:00",
                    "card 0",
                    "PAYMENT",
                    "1,00",
                    "SUCCESS",
                    "T1",
                )
            ]
        )

    return files | {
        "transactions_21022024.txt": build_valid_file(60001),
        "transactions_30022024.txt": build_valid_file(60002),
        "transactions_01032024.txt.backup": build_valid_file(60003),
        "transactions_01032024 10:30+b%20[1]{x,y}*'#?.txt": build_valid_file(60004),
        "transactions_01032024_empty.txt": b"",
        "transactions_01032024_header.txt": build_text_file([]),
        "transactions_01032024_twice.txt": build_valid_file(60005)
        + build_valid_file(60006),
        "transactions_01032024_wide.txt": build_valid_file(60007).rstrip() + b";",
        "transactions_01032024_short.txt": build_text_file(
            [("60008", "2024-03-01 10:00:00")]
        ),
        "transactions_01032024_cp1251.txt": build_valid_file(60009).replace(
            b"T1", "Т1".encode("cp1251")
        ),
        "transactions_01032024_columns.txt": build_valid_file(60010).replace(
            b"amount", b"Amount"
        ),
        "terminals_06032024.xlsx": workbook(
            [schemas.TERMINAL_FIELDS, ("T1", "POS", "Омск", "д. 9")]
        ),
        "terminals_06032024_cut.xlsx": workbook([schemas.TERMINAL_FIELDS])[:400],
        "terminals_07032024.xlsx": workbook([(*schemas.TERMINAL_FIELDS, "note")]),
        "terminals_23022024.xlsx": workbook([schemas.TERMINAL_FIELDS]),
        "passport_blacklist_26022024.xlsx": workbook(
            [("passport", "date"), ("p20", "2024-02-01"), (None, "soon")]
        ),
        "passport_blacklist_26022024_empty.xlsx": b"",
        ".hidden": b"x",
        "_SUCCESS": b"",
    }
