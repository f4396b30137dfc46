"""End-to-end CLI tests, including two daily runs for a synthetic bank with one client."""

from datetime import datetime

import pytest

from cardwarden.cli import main
from cardwarden.plans.catalog import PLANS
from cardwarden.schemas import ACCOUNTS, BLACKLIST, CARDS, CLIENTS, TERMINAL_FIELDS
from tests.support.files import build_text_file, workbook, write_files
from tests.support.results import assert_same_rows
from tests.support.tables import CURRENT_VERSION_FIELDS, read_extract, write_extracts


def test_two_daily_runs(spark, tmp_path, capsys):
    tables = {
        CLIENTS: [
            (
                "1",
                "Иванов",
                "Иван",
                None,
                None,
                "0000 000001",
                None,
                None,
                *CURRENT_VERSION_FIELDS,
            )
        ],
        ACCOUNTS: [("a", None, "1", *CURRENT_VERSION_FIELDS)],
        CARDS: [("card", "a", *CURRENT_VERSION_FIELDS)],
    }
    first_day_files = {
        "transactions_29022024.txt": build_text_file(
            (
                str(n),
                f"2024-02-29 10:{n}0:00",
                "card",
                "PAYMENT",
                "1,5",
                "SUCCESS",
                f"T{n}",
            )
            for n in (1, 2)
        ),
        "terminals_29022024.xlsx": workbook(
            [TERMINAL_FIELDS, ("T1", "ATM", "Тверь"), ("T2", "POS", "Омск")]
        ),
    }
    second_day_files = {
        "passport_blacklist_01032024.xlsx": workbook(
            [("date", "passport"), ("2024-02-29", "0000 000001")]
        ),
        "transactions_01032024.txt": b"broken",
    }
    warehouse_arg = f"--warehouse={tmp_path}/warehouse"
    seed_arg = f"--seed={write_extracts(tmp_path, tables)}"

    main(
        [
            "daily",
            warehouse_arg,
            seed_arg,
            "--landing",
            write_files(tmp_path / "in", first_day_files),
            "--run-time=2024-03-01T02:00",
        ]
    )
    assert "2 files loaded, 0 rejected, 1 new hits" in capsys.readouterr().out
    main(
        [
            "daily",
            warehouse_arg,
            "--landing",
            write_files(tmp_path / "in", second_day_files),
            "--run-time=2024-03-02T02:00",
        ]
    )
    assert "1 files loaded, 1 rejected, 2 new hits" in capsys.readouterr().out

    main(["table", "fraud_report", warehouse_arg, f"--output={tmp_path}/report"])
    report_df = spark.read.parquet(f"{tmp_path}/report").selectExpr(
        "event_code", "minute(event_dt)", "fio", "report_dt"
    )
    expected = [
        (code, minute, "Иванов Иван", datetime(2024, 3, day, 2))
        for code, minute, day in [(4, 20, 1), (1, 10, 2), (1, 20, 2)]
    ]
    assert_same_rows(report_df, expected)

    main(["status", warehouse_arg])
    assert "|transactions|2        |2024-03-01 02:00:00|" in capsys.readouterr().out
    main(["sql", "select file_name, reason from file_verdicts", warehouse_arg])
    assert "|unreadable|" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="No table nothing"):
        main(["table", "nothing", warehouse_arg])
    with pytest.raises(SystemExit, match="No landing folder"):
        main(["daily", warehouse_arg, f"--landing={tmp_path}/nowhere"])


@pytest.mark.usefixtures("spark")
def test_adopt_and_compact_commands_are_idempotent(tmp_path, capsys):
    extracts_dir = write_extracts(tmp_path, {BLACKLIST: [("0000 000001", None)]})
    warehouse_arg = f"--warehouse={tmp_path}/warehouse"
    for command in (
        ["adopt", "--extracts", extracts_dir],
        ["compact", "blacklist"],
    ) * 2:
        main([*command, warehouse_arg])
    main(["unlisted", warehouse_arg])
    *messages, superseded_path = capsys.readouterr().out.splitlines()
    assert messages == ["Adopted: blacklist", "Adopted: nothing new"]
    assert "warehouse/blacklist/load=" in superseded_path
    assert read_extract(extracts_dir, BLACKLIST)


@pytest.mark.usefixtures("spark")
def test_lists_and_runs_plans(sample_dir, capsys):
    main(["plans"])
    assert len(capsys.readouterr().out.splitlines()) == len(PLANS)
    main(["plan", "missing_feed_days", "--extracts", sample_dir])
    assert "last_delivered" in capsys.readouterr().out
