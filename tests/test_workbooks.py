"""Workbook decoding against workbooks built here with zipfile.

All workbook contents below are made up for the test.
"""

import datetime as dt
import io
import zipfile
from xml.sax.saxutils import escape

import pytest

from shopledger.sources import workbooks

HEADER = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]


def _col(i):
    return "ABCDEFGH"[i]


def _cell(ref, value, shared):
    """value: str -> shared string (or inline when prefixed 'inline:'),
    float/int -> number, ('date', serial) -> styled number, 'ERR' -> error."""
    if value is None:
        return ""
    if value == "EMPTY":
        return f'<c r="{ref}"/>'
    if value == "ERR":
        return f'<c r="{ref}" t="e"><v>#NUM!</v></c>'
    if isinstance(value, tuple):
        return f'<c r="{ref}" s="1"><v>{value[1]!r}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    if value.startswith("inline:"):
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value[7:])}</t></is></c>'
    if value not in shared:
        shared.append(value)
    return f'<c r="{ref}" t="s"><v>{shared.index(value)}</v></c>'


def build_workbook(rows, date1904=False, notes_sheet=False, rich_first=False):
    shared = []
    xml_rows = []
    for r, values in enumerate([HEADER] + rows, start=1):
        cells = "".join(_cell(f"{_col(i)}{r}", v, shared) for i, v in enumerate(values))
        xml_rows.append(f'<row r="{r}">{cells}</row>')
    sheet = (
        '<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
        f"<sheetData>{''.join(xml_rows)}</sheetData></worksheet>"
    )
    items = []
    for i, s in enumerate(shared):
        if rich_first and i == 0:
            items.append(f"<si><r><t>{escape(s[:3])}</t></r><r><t>{escape(s[3:])}</t></r></si>")
        else:
            items.append(f'<si><t xml:space="preserve">{escape(s)}</t></si>')
    sst = (
        '<?xml version="1.0" encoding="UTF-8"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
        + "".join(items)
        + "</sst>"
    )
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    sheets = '<sheet name="Lines" sheetId="1" r:id="rId1"/>'
    rels = '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>'
    if notes_sheet:
        sheets += '<sheet name="Notes" sheetId="2" r:id="rId2"/>'
        rels += '<Relationship Id="rId2" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet2.xml"/>'
    rels += '<Relationship Id="rId4" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/sharedStrings" Target="sharedStrings.xml"/>'
    wb = (
        '<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        f"{pr}<sheets>{sheets}</sheets></workbook>"
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(
            "_rels/.rels",
            '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        )
        z.writestr("xl/workbook.xml", wb)
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        if notes_sheet:
            z.writestr(
                "xl/worksheets/sheet2.xml",
                '<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                '<sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>Totals</t></is></c></row>'
                '<row r="2"><c r="A2"><v>5</v></c></row></sheetData></worksheet>',
            )
        z.writestr("xl/sharedStrings.xml", sst)
    return buf.getvalue()


# 2025-02-07 13:51:00 as a 1900-system serial, and the same time on the 1904 system
SERIAL_1900 = 45695.577083333334
SERIAL_1904 = SERIAL_1900 - 1462
EXPECTED_TS = dt.datetime(2025, 2, 7, 13, 51)

ROWS = [
    [8000000, "GFT0570", " ENAMEL CORAL DOOR SIGN ", 4, ("date", SERIAL_1900), 6.52, 100011.0, "Germany"],
    ["inline:8000000", 94613, "inline:MINI MAÑANA ½ MUG", 12, ("date", SERIAL_1900), "ERR", None, "inline:Germany"],
    ["C8000001", "SHIP", None, -1, None, 0.001, 10001.0, None],
    ["EMPTY"] * 8,
    [None] * 8,
]


def _decode(spark, files):
    df = spark.createDataFrame(files, "path string, content binary, length bigint")
    return workbooks.decode_workbook_files(df)


def test_decodes_text_numbers_dates_and_errors(spark):
    content = build_workbook(ROWS, notes_sheet=True, rich_first=True)
    decoded = _decode(spark, [("up/a.xlsx", content, len(content))])
    lines = workbooks.workbook_lines(decoded).collect()
    assert len(lines) == 4
    first, second, third, fourth = lines
    assert tuple(first)[:8] == ("8000000", "GFT0570", " ENAMEL CORAL DOOR SIGN ", 4, EXPECTED_TS, 6.52, 100011, "Germany")
    assert first.source_path == "up/a.xlsx"
    assert (second.invoice_no, second.stock_code, second.description) == ("8000000", "94613", "MINI MAÑANA ½ MUG")
    assert second.unit_price is None and second.customer_id is None and second.country == "Germany"
    assert (third.invoice_no, third.quantity, third.invoice_ts, third.unit_price) == ("C8000001", -1, None, 0.001)
    # a row of empty cells is a line of NULLs; the row with no cells is skipped
    assert all(v is None for v in tuple(fourth)[:8])
    assert workbooks.workbook_errors(decoded).count() == 0


def test_1904_date_system(spark):
    rows = [[1, "A", "B", 1, ("date", SERIAL_1904), 1.0, 5.0, "Ireland"]]
    content = build_workbook(rows, date1904=True)
    lines = workbooks.workbook_lines(_decode(spark, [("b.xlsx", content, len(content))])).collect()
    assert lines[0].invoice_ts == EXPECTED_TS


def test_damaged_and_header_only_files(spark):
    good = build_workbook(ROWS[:1])
    header_only = build_workbook([])
    damaged = good[: len(good) // 2]
    files = [("good.xlsx", good, len(good)), ("empty.xlsx", header_only, len(header_only)), ("bad.xlsx", damaged, len(damaged))]
    decoded = _decode(spark, files)
    per_file = {r.source_path: r["count"] for r in workbooks.workbook_lines(decoded).groupBy("source_path").count().collect()}
    assert per_file == {"good.xlsx": 1}
    errors = workbooks.workbook_errors(decoded).collect()
    assert [e.path for e in errors] == ["bad.xlsx"] and errors[0].reason
    report = {r.path: r for r in workbooks.validate_workbook_files(spark.createDataFrame(files, "path string, content binary, length bigint")).collect()}
    assert report["good.xlsx"].readable and report["good.xlsx"].data_rows == 1 and report["good.xlsx"].date_system == "1900"
    assert report["empty.xlsx"].readable and report["empty.xlsx"].data_rows == 0
    assert not report["bad.xlsx"].readable and report["bad.xlsx"].sheet_count is None
    assert report["bad.xlsx"].bytes == len(damaged)


@pytest.mark.parametrize(
    "value,text",
    [(8000000.0, "8000000"), (94613.0, "94613"), (2.5, "2.5"), (0.1, "0.1"), (-3.0, "-3")],
)
def test_number_text(value, text):
    assert workbooks.number_text(value) == text


def test_serial_rounding_to_second():
    assert workbooks.serial_to_datetime(SERIAL_1900, False) == EXPECTED_TS
    assert workbooks.serial_to_datetime(SERIAL_1904, True) == EXPECTED_TS
    # Excel serial 45658 is 2025-01-01; 0.4 s rounds down, 0.6 s up
    assert workbooks.serial_to_datetime(45658 + 0.4 / 86400, False) == dt.datetime(2025, 1, 1)
    assert workbooks.serial_to_datetime(45658 + 0.6 / 86400, False) == dt.datetime(2025, 1, 1, 0, 0, 1)


def test_stored_listing_matches_validation(spark, data_root):
    from shopledger.sources import tables

    files = tables.read_workbook_files(spark, f"{data_root}/sf0.001")
    report = workbooks.validate_workbook_files(files)
    decoded = workbooks.decode_workbook_files(files)
    per_file = {r.source_path: r["count"] for r in workbooks.workbook_lines(decoded).groupBy("source_path").count().collect()}
    for r in report.collect():
        if r.readable:
            assert per_file.get(r.path, 0) == r.data_rows
        else:
            assert r.path not in per_file


def test_read_workbooks_from_landing_folder(spark, scratch):
    import os

    folder = os.path.join(scratch, "landing", "u001")
    os.makedirs(folder)
    content = build_workbook(ROWS[:3])
    for name in ("a.xlsx", "b.xlsx"):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(content)
    with open(os.path.join(folder, "broken.xlsx"), "wb") as fh:
        fh.write(content[:50])
    lines = workbooks.read_workbooks(spark, os.path.join(scratch, "landing"))
    per_file = {os.path.basename(r.source_path): r["count"] for r in lines.groupBy("source_path").count().collect()}
    assert per_file == {"a.xlsx": 3, "b.xlsx": 3}
