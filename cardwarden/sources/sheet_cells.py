"""Executor-side XLSX parsing: unzip a workbook and extract the cells of its first sheet.

This module is pickled by value for the executors, so it imports nothing else from the package.
"""

from __future__ import annotations

import io
import posixpath
import re
import zlib
from collections.abc import Iterator, Sequence
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse
from zipfile import BadZipFile, ZipFile

import pyarrow as pa

CELL_ROWS = pa.schema(
    [
        ("file_name", pa.string()),
        ("is_header", pa.bool_()),
        ("counts_from_1904", pa.bool_()),
        (
            "cells",
            pa.list_(pa.struct([("text", pa.string()), ("is_number", pa.bool_())])),
        ),
    ]
)

# Exceptions raised while unzipping or parsing a truncated, corrupt, encrypted or non-XLSX file.
_DAMAGE = (
    BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    ParseError,
    LookupError,
    ValueError,
)
# Characters that are invalid in XML are escaped as _xHHHH_.
_ESCAPE = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")
_ROWS_PER_BATCH = 50_000

Cell = tuple[str, bool]


def decode_workbooks(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str], allow_others: bool
) -> Iterator[pa.RecordBatch]:
    """Decode (``file_name``, ``content``) rows into ``CELL_ROWS`` batches, with cells in ``columns`` order."""
    for batch in batches:
        for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
            try:
                uses_1904_epoch, rows = _read_first_sheet(
                    ZipFile(io.BytesIO(content.as_py()))
                )
                table = _select_columns(rows, columns, allow_others)
            except _DAMAGE:
                continue
            num_rows = len(table)
            arrays = [
                [name] * num_rows,
                [i == 0 for i in range(num_rows)],
                [uses_1904_epoch] * num_rows,
                table,
            ]
            yield from pa.table(arrays, schema=CELL_ROWS).to_batches(_ROWS_PER_BATCH)


def _select_columns(
    rows: Iterator[dict[int, Cell]], columns: Sequence[str], allow_others: bool
) -> list[list[Cell | None]]:
    header = next(rows, {})
    index_by_name = {text: index for index, (text, _) in reversed(header.items())}
    if not index_by_name.keys() >= set(columns) or (
        not allow_others and len(header) != len(columns)
    ):
        return []
    projected_rows = (
        [row.get(index_by_name[column]) for column in columns] for row in rows
    )
    return [
        [header[index_by_name[column]] for column in columns],
        *filter(any, projected_rows),
    ]


def _read_first_sheet(archive: ZipFile) -> tuple[bool, Iterator[dict[int, Cell]]]:
    workbook_path = _read_relationships(archive, "", "Type")["officeDocument"]
    workbook = fromstring(archive.read(workbook_path))
    uses_1904_epoch = any(
        props.get("date1904") in ("1", "true")
        for props in workbook.iterfind("{*}workbookPr")
    )
    sheet_attrs = {
        _local_name(name): value
        for name, value in workbook.findall("{*}sheets/{*}sheet")[0].items()
    }
    strings_path = _read_relationships(archive, workbook_path, "Type").get(
        "sharedStrings"
    )
    strings = (
        [_extract_text(item) for item in _iter_elements(archive, strings_path, "si")]
        if strings_path
        else []
    )
    rows = _iter_elements(
        archive,
        _read_relationships(archive, workbook_path, "Id")[sheet_attrs["id"]],
        "row",
    )
    return uses_1904_epoch, (_parse_non_empty_cells(row, strings) for row in rows)


def _read_relationships(archive: ZipFile, part_path: str, by: str) -> dict[str, str]:
    """Return a part's relationship target paths, keyed by the last segment of the ``by`` attribute (Id or Type)."""
    folder, name = posixpath.split(part_path)
    relationships = fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    paths = {
        rel.attrib[by]: posixpath.join("/", folder, rel.attrib["Target"])
        for rel in relationships
    }
    return {
        key.rpartition("/")[2]: posixpath.normpath(path)[1:]
        for key, path in paths.items()
    }


def _iter_elements(archive: ZipFile, path: str, tag: str) -> Iterator[Element]:
    with archive.open(path) as stream:
        for _, element in iterparse(stream):
            if element.tag.endswith(tag) and _local_name(element.tag) == tag:
                yield element
                element.clear()


def _parse_non_empty_cells(
    row: Element, shared_strings: Sequence[str]
) -> dict[int, Cell]:
    cells, column_index = {}, 0
    for cell in row:
        explicit_index = 0
        for letter in cell.get("r", "").rstrip("0123456789"):
            explicit_index = explicit_index * 26 + ord(letter) - ord("A") + 1
        column_index = explicit_index or column_index + 1
        cell_type = cell.get("t", "n")
        children = {_local_name(child.tag): child for child in cell}
        text = (
            _extract_text(children["is"])
            if "is" in children
            else children["v"].text if "v" in children else None
        )
        if text and cell_type == "s":
            text = shared_strings[int(text)]
        if text:
            cells[column_index] = (text, cell_type == "n")
    return cells


def _extract_text(element: Element) -> str:
    """Return a string element's plain text or concatenated rich text runs, excluding phonetic hints."""
    nodes = (
        node
        for child in element
        if _local_name(child.tag) != "rPh"
        for node in child.iter()
    )
    text = "".join(node.text or "" for node in nodes if _local_name(node.tag) == "t")
    return (
        _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]
