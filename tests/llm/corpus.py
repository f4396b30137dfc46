"""Small synthetic corpora for tests."""

import re

import pyarrow.parquet as pq

from tests.support.tables import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "cell",
    "piece",
    "node",
    "group",
    "count",
    "row",
    "label",
    "weight",
    "rows",
    "pos",
    "col",
    "a.b",
)

# Covers nulls in every column, blank and very long texts, duplicate text under different IDs and a duplicate row.
EDGE_CASE_ROWS = [
    (901, None, "a"),
    (902, "", None),
    (903, " \t\n\v\f\r", "a"),
    (None, "a row without an id", "b"),
    (None, None, None),
    (-904, "É😀 \u00a0\u2003x\x00y İ ß", "😀"),
    (905, " ".join(f"w{n * n % 50_021}" for n in range(150_000)), "b"),
    (906, "twice the same text", "b"),
    (907, "twice the same text", "a"),
    (908, "one row given twice", "a"),
    (908, "one row given twice", "a"),
]


def documents(spark, rows, clashing=False):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    df = create_df(spark, DOCUMENTS_SCHEMA, [(*row, "source")[:3] for row in rows])
    return (
        df.selectExpr("*", *(f"'kept' as `{name}`" for name in CONFLICTING_COLUMNS))
        if clashing
        else df
    )


def add_conflicting_columns(rows):
    return [
        (*(*row, "source")[:3], *["kept"] * len(CONFLICTING_COLUMNS)) for row in rows
    ]


def random_words(rng, count):
    return [
        "".join(rng.choices("abcdefghiklmnoprstuvé", k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_sample_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
