"""Uploaded ``.xlsx`` workbooks as typed raw invoice lines.

Spark has no workbook source, so the files arrive as a binary-file listing
(``path``, ``content``, ...), from a landing folder (``binaryFile``) or a
stored listing table, and each file is decoded inside an executor task by
``mapInArrow``.  A workbook is a zip archive that cannot be split, so the
unit of parallelism is the file; the decoder streams the sheet XML row by
row, so a task holds one file's shared strings and one output chunk at a
time, never a whole sheet as objects.

Decoding rules:

* the first sheet in workbook order is read; other sheets are ignored;
* the sheet's first row is the header; every later row with at least one
  cell is a line; columns are taken by position A..H as InvoiceNo,
  StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID,
  Country;
* text cells (shared or inline) keep their text; a number in a text column
  becomes its shortest decimal form, whole numbers without '.0';
* date cells are serial day numbers on the file's 1900 or 1904 system,
  rounded to the nearest second;
* missing, empty and error cells (``#NUM!``) give NULL;
* a file that is not a readable workbook yields no lines and one error
  record with its path and the reason.
"""

from __future__ import annotations

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree.ElementTree import ParseError, iterparse

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.schema import RAW_COLUMNS, WORKBOOK_LINE_SCHEMA
from shopledger.sources.tables import read_landing_files

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Workbook header of the shop's line sheet, in column order A..H.
HEADER = ("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country")

QUANTITY_FIELD, DATE_FIELD, PRICE_FIELD, CUSTOMER_FIELD = 3, 4, 5, 6

EPOCH_1900 = datetime(1899, 12, 30)  # serial 61 and later (after the phantom 1900-02-29)
EPOCH_1900_EARLY = datetime(1899, 12, 31)  # serials 1..59
EPOCH_1904 = datetime(1904, 1, 1)

CHUNK_ROWS = 4096

DECODED_SCHEMA = T.StructType(
    WORKBOOK_LINE_SCHEMA.fields + [T.StructField("error", T.StringType(), True)]
)

VALIDATION_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("readable", T.BooleanType(), True),
        T.StructField("sheet_count", T.IntegerType(), True),
        T.StructField("data_rows", T.LongType(), True),
        T.StructField("date_system", T.StringType(), True),
        T.StructField("bytes", T.LongType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)

_ARROW_DECODED = pa.schema(
    [
        ("invoice_no", pa.string()),
        ("stock_code", pa.string()),
        ("description", pa.string()),
        ("quantity", pa.int32()),
        ("invoice_ts", pa.timestamp("us")),
        ("unit_price", pa.float64()),
        ("customer_id", pa.int64()),
        ("country", pa.string()),
        ("source_path", pa.string()),
        ("error", pa.string()),
    ]
)

_ARROW_VALIDATION = pa.schema(
    [
        ("path", pa.string()),
        ("readable", pa.bool_()),
        ("sheet_count", pa.int32()),
        ("data_rows", pa.int64()),
        ("date_system", pa.string()),
        ("bytes", pa.int64()),
        ("error", pa.string()),
    ]
)


class WorkbookError(Exception):
    """The content is not a readable workbook; the message is the reason."""


# ---------------------------------------------------------------------------
# Workbook structure


def _text_of(elem) -> str:
    """Concatenated text of the ``<t>`` runs of a string item, skipping
    phonetic runs."""
    parts = []
    for child in elem:
        tag = child.tag
        if tag == MAIN_NS + "t":
            parts.append(child.text or "")
        elif tag == MAIN_NS + "r":
            for t in child.iter(MAIN_NS + "t"):
                parts.append(t.text or "")
    return "".join(parts)


def _resolve(base_dir: str, target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join(base_dir, target))


def _relationships(zf: zipfile.ZipFile, rels_name: str, base_dir: str) -> dict[str, tuple[str, str]]:
    """Relationship id -> (type, resolved part name)."""
    if rels_name not in zf.namelist():
        return {}
    out = {}
    for _, el in iterparse(zf.open(rels_name)):
        if el.tag == PKG_REL_NS + "Relationship":
            out[el.get("Id")] = (el.get("Type", ""), _resolve(base_dir, el.get("Target", "")))
    return out


def _reason(error: Exception) -> str:
    return str(error) if isinstance(error, WorkbookError) else f"damaged workbook: {type(error).__name__}: {error}"


class Workbook:
    """The parts of one workbook needed to read its first sheet."""

    def __init__(self, content: bytes):
        try:
            self.zf = zipfile.ZipFile(io.BytesIO(content))
        except zipfile.BadZipFile as e:
            raise WorkbookError(f"not a zip archive: {e}") from None
        except Exception as e:
            raise WorkbookError(f"unreadable archive: {e}") from None
        try:
            self._read_structure()
        except WorkbookError:
            raise
        except (KeyError, ParseError, zipfile.BadZipFile, EOFError, OSError, ValueError) as e:
            raise WorkbookError(f"damaged workbook: {type(e).__name__}: {e}") from None

    def _read_structure(self) -> None:
        names = set(self.zf.namelist())
        root_rels = _relationships(self.zf, "_rels/.rels", "")
        wb_part = next((p for t, p in root_rels.values() if t.endswith("/officeDocument")), "xl/workbook.xml")
        if wb_part not in names:
            raise WorkbookError("no workbook part")
        wb_dir = posixpath.dirname(wb_part)
        self.date1904 = False
        sheet_ids = []
        for _, el in iterparse(self.zf.open(wb_part)):
            if el.tag == MAIN_NS + "workbookPr":
                self.date1904 = el.get("date1904", "0").lower() in ("1", "true")
            elif el.tag == MAIN_NS + "sheet":
                sheet_ids.append(el.get(REL_NS + "id"))
        self.sheet_count = len(sheet_ids)
        if not sheet_ids:
            raise WorkbookError("workbook lists no sheets")
        rels = _relationships(self.zf, posixpath.join(wb_dir, "_rels", posixpath.basename(wb_part) + ".rels"), wb_dir)
        first = rels.get(sheet_ids[0])
        if first is None or first[1] not in names:
            raise WorkbookError("first sheet part is missing")
        self.sheet_part = first[1]
        sst_part = next((p for t, p in rels.values() if t.endswith("/sharedStrings")), None)
        self.shared: list[str] = []
        if sst_part and sst_part in names:
            for _, el in iterparse(self.zf.open(sst_part)):
                if el.tag == MAIN_NS + "si":
                    self.shared.append(_text_of(el))
                    el.clear()

    def rows(self) -> Iterator[list]:
        """Data rows of the first sheet (header skipped), each a list of 8
        raw cell values: str, float, or None."""
        header_seen = False
        try:
            for _, el in iterparse(self.zf.open(self.sheet_part)):
                if el.tag != MAIN_NS + "row":
                    continue
                cells = el.findall(MAIN_NS + "c")
                if not header_seen:
                    header_seen = True
                    el.clear()
                    continue
                if not cells:
                    el.clear()
                    continue
                values: list = [None] * len(HEADER)
                pos = -1
                for c in cells:
                    pos = _column_index(c.get("r"), pos + 1)
                    if 0 <= pos < len(HEADER):
                        values[pos] = self._cell_value(c)
                el.clear()
                yield values
        except (ParseError, zipfile.BadZipFile, EOFError, OSError, KeyError) as e:
            raise WorkbookError(f"damaged sheet: {type(e).__name__}: {e}") from None

    def _cell_value(self, c):
        t = c.get("t", "n")
        if t == "inlineStr":
            is_el = c.find(MAIN_NS + "is")
            return _text_of(is_el) if is_el is not None else None
        v = c.find(MAIN_NS + "v")
        if v is None or v.text is None:
            return None
        if t == "s":
            i = int(v.text)
            return self.shared[i] if 0 <= i < len(self.shared) else None
        if t in ("str", "d"):
            return v.text
        if t == "e":
            return None
        if t == "b":
            return float(v.text.strip() == "1")
        try:
            return float(v.text)
        except ValueError:
            return None


_REF = re.compile(r"^([A-Z]+)")


def _column_index(ref: str | None, default: int) -> int:
    if not ref:
        return default
    m = _REF.match(ref)
    if not m:
        return default
    n = 0
    for ch in m.group(1):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


# ---------------------------------------------------------------------------
# Cell conversion


def number_text(x: float) -> str:
    """Shortest decimal form; whole numbers without '.0'."""
    if math.isfinite(x) and x.is_integer():
        return str(int(x))
    return repr(x)


def serial_to_datetime(serial: float, date1904: bool) -> datetime | None:
    """Serial day number to wall-clock time, rounded to the nearest second."""
    if not math.isfinite(serial):
        return None
    if date1904:
        base = EPOCH_1904
    else:
        base = EPOCH_1900 if serial >= 61 else EPOCH_1900_EARLY
    try:
        return base + timedelta(seconds=math.floor(serial * 86400.0 + 0.5))
    except OverflowError:
        return None


_TEXT_TIME_FORMATS = ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%dT%H:%M:%S")


def _as_text(v) -> str | None:
    if v is None:
        return None
    return number_text(v) if isinstance(v, float) else v


def _as_float(v) -> float | None:
    if v is None:
        return None
    if isinstance(v, float):
        return v if math.isfinite(v) else None
    try:
        f = float(v.strip())
    except ValueError:
        return None
    return f if math.isfinite(f) else None


def _as_whole(v, lo: int, hi: int) -> int | None:
    f = _as_float(v)
    if f is None or not f.is_integer() or not lo <= f <= hi:
        return None
    return int(f)


def _as_time(v, date1904: bool) -> datetime | None:
    if v is None:
        return None
    if isinstance(v, float):
        return serial_to_datetime(v, date1904)
    s = v.strip()
    for fmt in _TEXT_TIME_FORMATS:
        try:
            return datetime.strptime(s, fmt)
        except ValueError:
            continue
    return None


def convert_row(values: list, date1904: bool) -> tuple:
    """Eight raw cell values to the typed raw line fields."""
    return (
        _as_text(values[0]),
        _as_text(values[1]),
        _as_text(values[2]),
        _as_whole(values[QUANTITY_FIELD], -(2**31), 2**31 - 1),
        _as_time(values[DATE_FIELD], date1904),
        _as_float(values[PRICE_FIELD]),
        _as_whole(values[CUSTOMER_FIELD], -(2**63), 2**63 - 1),
        _as_text(values[7]),
    )


# ---------------------------------------------------------------------------
# Spark side


def _lines_batch(rows: list[tuple], path: str | None, error: str | None) -> pa.RecordBatch:
    cols = list(zip(*rows)) if rows else [[] for _ in RAW_COLUMNS]
    n = len(rows)
    arrays = [pa.array(list(col), type=_ARROW_DECODED.field(i).type) for i, col in enumerate(cols)]
    arrays.append(pa.array([path] * n, type=pa.string()))
    arrays.append(pa.array([error] * n, type=pa.string()))
    return pa.RecordBatch.from_arrays(arrays, schema=_ARROW_DECODED)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            content = contents[i].as_py()
            try:
                if content is None:
                    raise WorkbookError("no content")
                wb = Workbook(content)
                # The file's lines are held as compact Arrow batches until the
                # sheet has been read to its end, so a file damaged part way
                # yields no lines at all, only its error record.  A sheet holds
                # at most 1,048,576 rows, which bounds what is held.
                held: list[pa.RecordBatch] = []
                chunk: list[tuple] = []
                for values in wb.rows():
                    chunk.append(convert_row(values, wb.date1904))
                    if len(chunk) >= CHUNK_ROWS:
                        held.append(_lines_batch(chunk, path, None))
                        chunk = []
                if chunk:
                    held.append(_lines_batch(chunk, path, None))
                yield from held
            except Exception as e:  # damage can surface anywhere in the decoder; it must not stop the other files
                # an error row: line fields NULL, path and reason set
                yield _lines_batch([(None,) * len(RAW_COLUMNS)], path, _reason(e))


def _validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {k: [] for k in _ARROW_VALIDATION.names}
        paths = batch.column("path").to_pylist()
        lengths = batch.column("length").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            content = contents[i].as_py()
            try:
                if content is None:
                    raise WorkbookError("no content")
                wb = Workbook(content)
                n = sum(1 for _ in wb.rows())
                row = (path, True, wb.sheet_count, n, "1904" if wb.date1904 else "1900", lengths[i], None)
            except Exception as e:  # as in decoding
                row = (path, False, None, None, None, lengths[i], _reason(e))
            for k, v in zip(_ARROW_VALIDATION.names, row):
                out[k].append(v)
        yield pa.RecordBatch.from_pydict(out, schema=_ARROW_VALIDATION)


def decode_workbook_files(files: DataFrame) -> DataFrame:
    """Decode every file of a listing (``path``, ``content``) into lines plus
    one error row per unreadable file (``error`` set, line fields NULL).

    Works on batch and streaming listings alike.  A task's input is one scan
    split (at most ``spark.sql.files.maxPartitionBytes`` of file content, or
    one larger file), and a file's lines are held as Arrow batches of
    ``CHUNK_ROWS`` lines until its sheet is fully read; a sheet holds at most
    1,048,576 rows, so memory per task stays bounded.
    """
    return files.select("path", "content").mapInArrow(_decode_batches, DECODED_SCHEMA)


def workbook_lines(decoded: DataFrame) -> DataFrame:
    """The typed raw lines of :func:`decode_workbook_files`, with source_path."""
    return decoded.filter(F.col("error").isNull()).select(*WORKBOOK_LINE_SCHEMA.names)


def workbook_errors(decoded: DataFrame) -> DataFrame:
    """Unreadable files: path and reason."""
    return decoded.filter(F.col("error").isNotNull()).select(
        F.col("source_path").alias("path"), F.col("error").alias("reason")
    )


def validate_workbook_files(files: DataFrame) -> DataFrame:
    """Per file: readable, number of sheets, data rows of the first sheet,
    date system and size in bytes (the ``length`` column)."""
    listing = files.select("path", "content", F.col("length").cast("bigint").alias("length"))
    checked = listing.mapInArrow(_validate_batches, VALIDATION_SCHEMA)
    return checked.select("path", "readable", "sheet_count", "data_rows", "date_system", "bytes")


def read_workbooks(spark, landing_dir: str, glob: str = "*.xlsx") -> DataFrame:
    """Typed raw lines (with source_path) of every workbook in a landing
    folder, read recursively as a binary-file listing and decoded on the
    executors; unreadable files give no lines."""
    return workbook_lines(decode_workbook_files(read_landing_files(spark, landing_dir, glob)))
