"""Helpers for building delimited text and XLSX feed files as bytes."""

import io
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

from cardwarden.schemas import TRANSACTION_FIELDS

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def build_text_file(
    rows, header=TRANSACTION_FIELDS, line_terminator="\n", quote_all=False
):
    def format_field(value):
        text = value or ""
        return (
            '"' + text.replace('"', '""') + '"'
            if quote_all or ";" in text or '"' in text
            else text
        )

    return "".join(
        ";".join(map(format_field, row)) + line_terminator for row in (header, *rows)
    ).encode()


def workbook(rows, shared_strings=True, counts_from_1904=False):
    """Build an XLSX file from rows of strings, numbers and None. The first row is the header."""
    shared_items = []

    def build_cell(cell_ref, value):
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared_strings:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{text}</is></c>'
        shared_items.append(f"<si>{text}</si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_items) - 1}</v></c>'

    rows_xml = "".join(
        f'<row r="{n}">{"".join(build_cell(f"{letter}{n}", value) for letter, value in zip("ABCDEFGH", row))}</row>'
        for n, row in enumerate(rows, 1)
    )
    return build_raw_workbook(rows_xml, "".join(shared_items), counts_from_1904)


def build_raw_workbook(sheet_rows_xml, shared_strings_xml="", counts_from_1904=False):
    """Build an XLSX file from XML fragments. The first sheet is stored as sheet2.xml, after a notes sheet."""

    def build_relationships(*targets):
        items = (
            f'<Relationship Id="r{n}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(items)}</Relationships>'

    def build_sheet(rows_xml):
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": build_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><workbookPr date1904="{int(counts_from_1904)}"/><sheets>'
            '<sheet name="Data" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": build_sheet(
            '<row><c t="inlineStr"><is><t>notes</t></is></c></row>'
        ),
        "xl/worksheets/sheet2.xml": build_sheet(sheet_rows_xml),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def write_files(directory, files):
    directory.mkdir(exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(content)
    return str(directory)
