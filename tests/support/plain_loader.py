"""Pure-Python reference loader that processes landing files sequentially in a single process."""

import csv
import io
import re
from collections import Counter
from contextlib import suppress
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from html import unescape
from itertools import groupby
from zipfile import BadZipFile, ZipFile

from cardwarden import schemas
from cardwarden.functions.times import OPEN_END
from tests.support.tables import read_extract

_FILE_NAME_PATTERNS = {
    "transactions": r"transactions_(.*)\.txt",
    "terminals": r"terminals_(.*)\.xlsx",
    "blacklist": r"passport_blacklist_(.*)\.xlsx",
}


class FileRejectedError(ValueError):
    pass


def require(condition):
    if not condition:
        raise FileRejectedError


def route_file(file_name):
    for feed, pattern in _FILE_NAME_PATTERNS.items():
        if match := re.fullmatch(pattern, file_name):
            try:
                require(re.match("[0-9]{8}", match[1]))
                return feed, datetime.strptime(match[1][:8], "%d%m%Y").date()
            except ValueError:
                return feed, None
    return None, None


def read_file(feed, content):
    """Return the file's data rows, or raise ``ValueError`` if it is unreadable."""
    if feed == "transactions":
        header, *lines = filter(
            None, csv.reader(io.StringIO(content.decode("utf-8-sig")), delimiter=";")
        )
        require(
            set(header) >= set(schemas.TRANSACTION_FIELDS)
            and all(len(line) <= len(header) for line in lines)
        )
        return [
            tuple(
                dict(zip(header, line)).get(name) or None
                for name in schemas.TRANSACTION_FIELDS
            )
            for line in lines
        ]
    epoch, (header, *rows) = _parse_sheet(content)
    required_columns = (
        schemas.TERMINAL_FIELDS if feed == "terminals" else ("passport", "date")
    )
    column_letters = {name: letter for letter, name in header.items()}
    require(
        set(column_letters) == set(required_columns)
        if feed == "terminals"
        else set(column_letters) >= set(required_columns)
    )
    projected_rows = [
        tuple(row.get(column_letters[name]) for name in required_columns)
        for row in rows
    ]
    converted_rows = [
        tuple(
            str(epoch + timedelta(int(v))) if isinstance(v, float) else v for v in row
        )
        for row in projected_rows
    ]
    return [row for row in converted_rows if any(row)]


def scan(feed, files):
    """Return the rows from all readable files in a feed, each prefixed with its source file name."""
    rows = []
    for file in files:
        with suppress(ValueError):
            require(route_file(file["file_name"])[0] == feed)
            rows += [
                (file["file_name"], *row) for row in read_file(feed, file["content"])
            ]
    return (
        [(name, passport, _parse_date_or_none(text)) for name, passport, text in rows]
        if feed == "blacklist"
        else rows
    )


def _parse_date_or_none(text):
    try:
        return date.fromisoformat(text or "")
    except ValueError:
        return None


def _parse_sheet(content):
    try:
        archive = ZipFile(io.BytesIO(content))
    except BadZipFile as error:
        raise FileRejectedError from error
    workbook_xml, rels_xml, shared_strings_xml = (
        archive.read(f"xl/{name}").decode()
        for name in ("workbook.xml", "_rels/workbook.xml.rels", "sharedStrings.xml")
    )
    rel_id = re.search('r:id="(.*?)"', workbook_xml)[1]
    sheet_xml = archive.read(
        "xl/" + re.search(f'Id="{rel_id}"[^>]*(worksheets/.*?)"', rels_xml)[1]
    ).decode()
    shared_strings = re.findall("<si>(.*?)</si>", shared_strings_xml, re.DOTALL)

    def parse_cell(attributes, body):
        text = unescape(re.sub("<.*?>", "", body))
        if 't="s"' in attributes:
            return parse_cell("inlineStr", shared_strings[int(text)])
        return (text or None) if "inlineStr" in attributes else float(text)

    cells = (
        re.findall('<c r="([A-Z]+)(.*?)>(.*?)</c>', row, re.DOTALL)
        for row in sheet_xml.split("<row")[1:]
    )
    epoch = date(1904, 1, 1) if 'date1904="1"' in workbook_xml else date(1899, 12, 30)
    return epoch, [
        {letter: parse_cell(attributes, body) for letter, attributes, body in row}
        for row in cells
    ]


def landing_files(data_dir, table=schemas.LANDING_FILES):
    return {row["file_name"]: row["content"] for row in read_extract(data_dir, table)}


class ReferenceWarehouse:
    """In-memory warehouse seeded from the extracts in ``data_dir``. Loads ``files`` (default: their landing files)."""

    def __init__(self, data_dir, known_cards, files=None):
        self.cards = known_cards
        self.stored = read_extract(data_dir, schemas.TRANSACTIONS)
        self.ids = {row["trans_id"] for row in self.stored}
        self.appended = []
        self.history = read_extract(data_dir, schemas.TERMINALS)
        self.blacklist = {
            row["passport_num"]: row["entry_dt"]
            for row in read_extract(data_dir, schemas.BLACKLIST)
        }
        self.ledger = {
            row["file_name"] for row in read_extract(data_dir, schemas.LEDGER)
        }
        self.load(landing_files(data_dir) if files is None else files)

    def load(self, files):
        """Process a landing folder's files in one run and record each file's status in ``outcomes``."""
        self.outcomes, pending = [], []
        for name, content in files.items():
            feed, feed_date = route_file(name)
            if feed_date and name not in self.ledger:
                pending.append((feed, feed_date, name, content))
            else:
                self.outcomes.append(
                    (
                        name,
                        feed,
                        feed_date,
                        "archived" if feed_date else "undated" if feed else "ignored",
                        None,
                    )
                )
        for (feed, feed_date, *_), batch in groupby(
            sorted(pending), lambda file: file[: 2 if file[0] == "terminals" else 3]
        ):
            self._load(
                feed, feed_date, {name: content for _, _, name, content in batch}
            )

    def _load(self, feed, feed_date, files):
        load_rows = {
            "transactions": self._append,
            "terminals": self._version,
            "blacklist": self._merge,
        }[feed]
        try:
            rows_by_file = {
                name: read_file(feed, content) for name, content in files.items()
            }
            load_rows(
                [row for rows in rows_by_file.values() for row in rows], feed_date
            )
            self.outcomes += [
                (name, feed, feed_date, "loaded", len(rows))
                for name, rows in rows_by_file.items()
            ]
            self.ledger |= rows_by_file.keys()
        except ValueError:
            self.outcomes += [
                (name, feed, feed_date, "rejected", None) for name in files
            ]

    def _append(self, raw_rows, feed_date):
        rows_by_id = {}
        for (
            trans_id,
            event_time,
            card,
            oper_type,
            amount,
            oper_result,
            terminal,
        ) in raw_rows:
            require(
                re.fullmatch("-?[0-9]+", trans_id or "")
                and -(2**63) <= int(trans_id) < 2**63
            )
            require(int(trans_id) not in rows_by_id and int(trans_id) not in self.ids)
            require(card is None or card in self.cards)
            require(
                oper_type in (None, "PAYMENT", "DEPOSIT", "WITHDRAW")
                and oper_result in (None, "SUCCESS", "REJECT")
            )
            require(len(terminal or "") <= 5)
            if event_time is not None:
                require(
                    re.fullmatch(
                        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", event_time, re.ASCII
                    )
                )
                event_time = datetime.strptime(event_time, "%Y-%m-%d %H:%M:%S")
            if amount is not None:
                require(re.fullmatch("-?[0-9]+([.,][0-9]+)?", amount))
                amount = Decimal(amount.replace(",", ".")).quantize(
                    Decimal("0.01"), ROUND_HALF_UP, Context(prec=9999)
                )
                require(abs(amount) < 10**14)
            rows_by_id[int(trans_id)] = (
                int(trans_id),
                event_time,
                card,
                oper_type,
                amount,
                oper_result,
                terminal,
                feed_date,
            )
        self.ids |= rows_by_id.keys()
        self.appended += rows_by_id.values()

    def _merge(self, rows, feed_date):
        entries = [
            (passport, text and date.fromisoformat(text)) for passport, text in rows
        ]
        require(all(len(passport or "") <= 11 for passport, _ in entries))
        new_entries = [
            entry
            for entry in entries
            if entry[0] is not None and entry[0] not in self.blacklist
        ]
        require(len(dict(new_entries)) == len(new_entries))
        self.blacklist.update(new_entries)

    def _version(self, rows, feed_date):
        snapshot_ts = datetime(feed_date.year, feed_date.month, feed_date.day)
        require(
            all(version["effective_from"] < snapshot_ts for version in self.history)
        )
        require(
            all(
                key is not None and count == 1
                for key, count in Counter(row[0] for row in rows).items()
            )
        )
        require(
            all(
                len(value or "") <= limit
                for row in rows
                for value, limit in zip(row, (5, 3, 128, 128))
            )
        )
        require(all(row[1] in (None, "ATM", "POS") for row in rows))

        snapshot = {row[0]: row for row in rows}
        current = {
            version["terminal_id"]: tuple(
                version[name] for name in schemas.TERMINAL_FIELDS
            )
            for version in sorted(
                self.history, key=lambda version: version["effective_from"]
            )
            if version["effective_to"] == OPEN_END and version["deleted_flg"] == 0
        }
        for key in snapshot.keys() | current.keys():
            new, old = snapshot.get(key), current.get(key)
            if (
                new
                and old
                and all(a == b or a is None or b is None for a, b in zip(new, old))
            ):
                continue
            for version in self.history if old else []:
                if (
                    version["terminal_id"] == key
                    and version["effective_to"] == OPEN_END
                ):
                    version["effective_to"] = snapshot_ts - timedelta(seconds=1)
            self.history.append(
                dict(
                    zip(
                        schemas.TERMINALS.columns,
                        (*(new or old), snapshot_ts, OPEN_END, int(not new)),
                    )
                )
            )
