"""Test the source readers on synthetic files, including deliberately corrupted ones."""

import random
from datetime import date

import pytest

from cardwarden.feeds import blacklist
from cardwarden.feeds.delivery import data_rows
from cardwarden.schemas import LANDING_FILES
from cardwarden.sources.delimited import read_delimited
from cardwarden.sources.landing import (
    BLACKLIST_FILES,
    Feed,
    FeedFiles,
    list_files,
    restore_files,
)
from cardwarden.sources.workbooks import read_workbooks
from tests.support import plain_loader
from tests.support.files import (
    build_raw_workbook,
    build_text_file,
    workbook,
    write_files,
)
from tests.support.results import assert_same_rows, parametrize_plans
from tests.support.tables import create_df, read_extract

CATCH_ALL_FEED = Feed("any", "", "")


def read_text(spark, tmp_path, files, names=None):
    return read_delimited(
        FeedFiles(spark, write_files(tmp_path, files), CATCH_ALL_FEED, names),
        ["a", "b"],
    )


def test_each_text_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "plain": b"a;b\n1;2\n1;2",
        "swapped": '\ufeff\r\n"b";x;a;a\r\n"я;""q""";;  ;9\r\n\r\n \t\r\n"";x"y\r\n'.encode(),
        "repeated header": b'a;b\n5"x;"6"y\na;b\n;\nc\rd\n',
        "header only": b"a;b",
    }
    expected = [
        *((name, True, "a", "b") for name in files),
        *[("plain", False, "1", "2")] * 2,
        ("swapped", False, "  ", 'я;"q"'),
        ("swapped", False, None, None),
        *(
            ("repeated header", False, *line)
            for line in [('5"x', '"6"y'), ("a", "b"), (None, None), ("c\rd", None)]
        ),
    ]
    assert_same_rows(read_text(spark, tmp_path, files), expected)


def test_random_fields_round_trip(spark, tmp_path):
    rng = random.Random(4)

    def generate_field():
        return (
            "".join(rng.choices('";; ,\\\t\x00я😀\u2028ab', k=rng.randrange(7))) or None
        )

    lines_by_file = {
        f"file {n}": [(generate_field(), generate_field()) for _ in range(60)]
        for n in range(12)
    }
    files = {
        name: build_text_file(
            lines, "ab", rng.choice(("\n", "\r\n")), quote_all=rng.random() < 0.5
        )
        for name, lines in lines_by_file.items()
    }
    expected = [
        (name, *line) for name, lines in lines_by_file.items() for line in lines
    ]
    assert_same_rows(data_rows(read_text(spark, tmp_path, files)), expected)


def test_unreadable_text_file_returns_no_rows(spark, tmp_path):
    files = {
        "empty": b"",
        "blank": b"\n\n",
        "not utf-8": b"a;b\n1;2\n\xff;3\n",
        "cut in a letter": b"a;b\n\xf0\r\n\xf0",
        "utf-16": "a;b\n1;2\n".encode("utf-16"),
        "too wide": b"a;b\n1;2\n1;2;\n",
        "no column": b"a;b \n1;2\n",
        "late header": b"1;2\na;b\n",
    }
    assert read_text(spark, tmp_path, files).isEmpty()


def test_large_text_file_is_split_across_partitions(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": 4096})
    lines = [(str(n), f'я;"{n}') for n in range(2000)]
    content = build_text_file(lines, "ab", "\r\n")
    df = data_rows(
        read_text(
            spark, tmp_path, {"large": content, "bad at the end": content + b"1;2;3"}
        )
    )
    assert df.selectExpr("spark_partition_id()").distinct().count() > 5
    assert_same_rows(df, [("large", *line) for line in lines])


def test_reads_only_requested_top_level_files(spark, tmp_path):
    write_files(tmp_path / "archived=1", {"one [1]": b"a;b\n0;0"})
    df = read_text(
        spark, tmp_path, {"one [1]": b"a;b\n1;1", "two": b"a;b\n2;2"}, names=["one [1]"]
    )
    assert_same_rows(data_rows(df), [("one [1]", "1", "1")])
    assert_same_rows(list_files(spark, str(tmp_path)), [("one [1]",), ("two",)])


def test_workbook_reader_preserves_cell_positions_and_text(spark, tmp_path):
    rows = [("b", "a"), (" <&> ", None), (None, None), ("", 12), (None, "я")]
    formatted = build_raw_workbook(
        '<row><c t="s"><v>0</v></c><c r="AB1" t="str"><f>"b"</f><v>b</v></c></row>'
        '<row><c t="s"><v>1</v></c><c r="B2"/><c r="AB2" t="inlineStr"><is><t>x_x000D__x005F_x0041_</t></is></c></row>',
        "<si><t>a</t></si><si><r><rPr><b/></rPr><t>bo</t></r><r><t>ld</t></r><rPh><t>hint</t></rPh></si>",
    )
    files = {
        "shared": workbook(rows),
        "inline": workbook(rows, shared_strings=False),
        "formatted": formatted,
    }
    cells_df = read_workbooks(
        FeedFiles(spark, write_files(tmp_path, files), CATCH_ALL_FEED),
        ["a", "b"],
        allow_others=False,
    )
    expected = [
        (name, *row)
        for name in ("shared", "inline")
        for row in [(None, " <&> "), ("12", None), ("я", None)]
    ]
    assert_same_rows(
        data_rows(cells_df).selectExpr("file_name", "a.text as a", "b.text as b"),
        [*expected, ("formatted", "bold", "x\r_x0041_")],
    )


def test_unreadable_workbook_returns_no_rows(spark, tmp_path):
    header = '<row><c t="str"><v>a</v></c></row>'
    files = {
        "cut off": workbook([["a"], ["1"]])[:-30],
        "text": b"a\n1\n",
        "no rows": workbook([]),
        "other column": workbook([["a", "b"], ["1", "2"]]),
        "column twice": workbook([["a", "a"]]),
        "broken midway": build_raw_workbook(header * 3 + "<row><c></row>"),
        "lost string": build_raw_workbook(header + '<row><c t="s"><v>4</v></c></row>'),
    }
    assert read_workbooks(
        FeedFiles(spark, write_files(tmp_path, files), CATCH_ALL_FEED),
        ["a"],
        allow_others=False,
    ).isEmpty()


def test_blacklist_dates_are_parsed_from_date_cells_or_iso_strings(spark, tmp_path):
    rows = [
        ("date", "note", "passport"),
        (43890, None, "a"),
        ("2024-03-01", None, "b"),
        ("43890", None, "c"),
        (None, "x", None),
        (None, None, "d"),
    ]
    landing_dir = write_files(
        tmp_path, {"passport_blacklist_1.xlsx": workbook(rows, counts_from_1904=True)}
    )
    entries_df = data_rows(
        blacklist.scan(FeedFiles(spark, landing_dir, BLACKLIST_FILES))
    ).drop("file_name")
    day = date(2024, 3, 1)
    assert_same_rows(
        entries_df,
        [("a", day, False), ("b", day, False), ("c", None, True), ("d", None, False)],
    )


def test_restore_files_preserves_bytes_and_rejects_path_traversal(spark, tmp_path):
    files = {"a b.gz": b"\x00\xff", "пусто": b"", ".hidden": b"x"}
    restore_files(create_df(spark, LANDING_FILES, files.items()), str(tmp_path))
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == files
    with pytest.raises(Exception, match="Not a plain file name"):
        restore_files(
            create_df(spark, LANDING_FILES, [("../escaped", b"")]), str(tmp_path)
        )


@parametrize_plans(
    "scan_transactions_csv", "scan_terminals_xlsx", "scan_blacklist_xlsx"
)
def test_scans_match_reference_loader(plan, data_dir, result):
    _, feed, _ = plan.split("_")
    assert_same_rows(
        result, plain_loader.scan(feed, read_extract(data_dir, LANDING_FILES))
    )


def test_small_files_are_read_in_few_tasks_without_changing_spark_conf(spark, tmp_path):
    files = {f"file {n}": b"line" for n in range(400)}
    sc = spark.sparkContext
    original_conf = spark.conf.getAll
    sc.setLocalProperty("spark.jobGroup.id", "small files")
    try:
        lines = (
            FeedFiles(spark, write_files(tmp_path, files), CATCH_ALL_FEED, list(files))
            .load("text")
            .collect()
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup("small files")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert sorted(line.file_name for line in lines) == sorted(files)
    assert 0 < sum(tracker.getStageInfo(stage).numTasks for stage in stages) < 20
    assert spark.conf.getAll == original_conf
