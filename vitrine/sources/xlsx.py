"""Spreadsheet exports (.xlsx): first sheet, header row, every cell read as text.

Spark has no workbook source, so the folder is listed with the ``binaryFile`` source (one row per
file) and decoded by ``mapInArrow``: each task opens its workbooks with ``zipfile`` and parses the
first sheet piece by piece, emitting rows in bounded chunks. A workbook is a zip archive
and cannot be split, so the job scales with the number of files; it is meant to run once per
delivery, saving the result as Parquet for everything downstream.

Each output row records the workbook's file name (``src_file``) and the sheet row (``src_row``,
from 2; row 1 is the header). Columns are matched to the header by name, not position; empty or
absent cells are null. Numbers that the sheet shows as dates become ISO text, other numbers their digits.
"""

from __future__ import annotations

import posixpath
import re
import zipfile
from array import array
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from decimal import Context, InvalidOperation
from functools import cache
from typing import IO
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, iterparse, parse

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

_NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_NS_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL, _INLINE, _TEXT, _VALUE = (f"{_NS_MAIN}{tag}" for tag in ("c", "is", "t", "v"))
_COLUMN_LETTERS = re.compile("[A-Z]+")
_PLAIN_NUMBER = re.compile(r"-?[0-9]{1,20}\.[0-9]{1,20}")
CHUNK_ROWS = 5000
#: Bytes of XML that are parsed at a time.
PARSED_BYTES = 1 << 16
#: Significant digits of number cells.
SHOWN_DIGITS = 15
#: Built-in number formats that show a date, with or without a time.
DATE_FORMATS = {14, 15, 16, 17, 22}
#: What a number format shows literally or as a condition, and the codes of days and years.
_LITERAL = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]|[_*].')
_DATE_CODE = re.compile("[dy]", re.IGNORECASE)


@cache
def _column_index(letters: str) -> int | None:
    """The place of column ``letters`` from 0, or None if they name no column."""
    if not _COLUMN_LETTERS.fullmatch(letters):
        return None
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    with zf.open("xl/workbook.xml") as f:
        rid = None
        for _, el in iterparse(f):
            if el.tag == f"{_NS_MAIN}sheet":
                rid = el.get(f"{_NS_REL}id")
                break
    with zf.open("xl/_rels/workbook.xml.rels") as f:
        for _, el in iterparse(f):
            if el.tag == f"{_NS_PKG_REL}Relationship" and el.get("Id") == rid:
                target = el.get("Target")
                return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    raise ValueError("workbook has no sheet")


class Strings:
    """Texts by number, held as one run of UTF-8: a large sheet has millions, most of them short."""

    def __init__(self) -> None:
        self._text, self._ends = bytearray(), array("Q", [0])

    def append(self, text: str) -> None:
        self._text += text.encode("utf-8", "surrogatepass")
        self._ends.append(len(self._text))

    def __getitem__(self, i: int) -> str:
        return self._text[self._ends[i]:self._ends[i + 1]].decode("utf-8", "surrogatepass")


def _elements(f: IO[bytes], parent: str) -> Iterator[Element]:
    """Each element directly below ``parent`` once it is complete; what was read before is dropped from the tree.

    The tree grows without a Python call per element, as sheets have dozens of them in each row.
    """
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    found = None
    while xml := f.read(PARSED_BYTES):
        parser.feed(xml)
        if found is None:
            found = document.find(parent)
        if found is not None:
            complete = found[:-1]  # the last one may go on
            del found[:-1]
            yield from complete
    parser.close()
    if found is not None:
        yield from found


def _string_text(node: Element) -> str:
    """The text of a string, which may come in several pieces with formats of their own."""
    if len(node) == 1 and node[0].tag == _TEXT:
        return node[0].text or ""
    return "".join(t.text or "" for t in node.iter(_TEXT))


def _shared_strings(zf: zipfile.ZipFile) -> Strings:
    out = Strings()
    if "xl/sharedStrings.xml" in zf.namelist():
        with zf.open("xl/sharedStrings.xml") as f:
            for el in _elements(f, f"{_NS_MAIN}sst"):
                if el.tag == f"{_NS_MAIN}si":
                    out.append(_string_text(el))
    return out


def _date_styles(zf: zipfile.ZipFile) -> set[str]:
    """The cell styles, by number, that show a number as a date."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    with zf.open("xl/styles.xml") as f:
        root = parse(f).getroot()
    own = {int(el.get("numFmtId")): bool(_DATE_CODE.search(_LITERAL.sub("", el.get("formatCode", ""))))
           for el in root.iterfind(f"{_NS_MAIN}numFmts/{_NS_MAIN}numFmt")}
    formats = [int(el.get("numFmtId", 0)) for el in root.iterfind(f"{_NS_MAIN}cellXfs/{_NS_MAIN}xf")]
    return {str(i) for i, number in enumerate(formats) if own.get(number, number in DATE_FORMATS)}


def _day_zero(zf: zipfile.ZipFile) -> datetime:
    """The day that serial number 0 stands for; workbooks count from 1900 or from 1904."""
    with zf.open("xl/workbook.xml") as f:
        settings = parse(f).getroot().find(f"{_NS_MAIN}workbookPr")
    from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
    return datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)


def _date_text(serial: str, day_zero: datetime) -> str:
    """ISO text of a serial date, to the millisecond; a number beyond the calendar stays as it is."""
    try:
        day = day_zero + timedelta(milliseconds=round(float(serial) * 86_400_000))
    except (OverflowError, ValueError):
        return serial
    return day.isoformat(" ", "milliseconds" if day.microsecond else "seconds")


def _number_text(number: str) -> str:
    """A number as its sheet shows it: binary fractions are stored with 17 digits, of which 15 count.

    Whole numbers written in full stay as they are.
    """
    if len(number) <= SHOWN_DIGITS or number.lstrip("-").isdigit():
        return number
    if _PLAIN_NUMBER.fullmatch(number):
        shortest = repr(float(number))
        if len(shortest) <= SHOWN_DIGITS + 1 and "e" not in shortest:  # the same digits, found faster
            return shortest.removesuffix(".0")
    try:
        value = Context(prec=SHOWN_DIGITS).create_decimal(number)
    except InvalidOperation:
        return number
    return format(value.normalize(), "f") if abs(value.adjusted()) < 40 else number


def _cell_text(cell: Element, shared: Strings, date_styles: set[str], day_zero: datetime) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        node = cell.find(_INLINE)
        return None if node is None else _string_text(node)
    value = cell.findtext(_VALUE)
    if not value:
        return None
    if kind == "s":
        return shared[int(value)]
    if kind == "b":
        return "TRUE" if value == "1" else "FALSE"
    if kind in (None, "n"):
        return _date_text(value, day_zero) if cell.get("s", "0") in date_styles else _number_text(value)
    return value


def iter_sheet_rows(content: bytes | pa.Buffer) -> Iterator[tuple[int, dict[int, str]]]:
    """(sheet row number, {column index: text}) for each non-empty row of the first sheet."""
    with zipfile.ZipFile(pa.BufferReader(content)) as zf:
        shared, date_styles, day_zero = _shared_strings(zf), _date_styles(zf), _day_zero(zf)
        with zf.open(_first_sheet_path(zf)) as f:
            next_row = 1
            for el in _elements(f, f"{_NS_MAIN}worksheet/{_NS_MAIN}sheetData"):
                if el.tag != f"{_NS_MAIN}row":
                    continue
                row_no = int(el.get("r") or next_row)
                next_row = row_no + 1
                cells: dict[int, str] = {}
                pos = 0
                for cell in el:
                    if cell.tag != _CELL:
                        continue
                    if ref := cell.get("r"):
                        named = _column_index(ref.rstrip("0123456789"))
                        pos = pos if named is None else named
                    if text := _cell_text(cell, shared, date_styles, day_zero):
                        cells[pos] = text
                    pos += 1
                yield row_no, cells


def workbook_batches(name: str, content: bytes | pa.Buffer, columns: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Rows of one workbook in chunks, as text ``columns`` + src_file, src_row."""
    types = pa.schema([*((c, pa.string()) for c in columns), ("src_file", pa.string()), ("src_row", pa.int32())])

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types.types)], schema=types)

    places: list[int | None] | None = None
    rows: list[list] = []
    for row_no, cells in iter_sheet_rows(content):
        if places is None:
            header = {text: idx for idx, text in cells.items()}
            places = [header.get(c) for c in columns]
            continue
        rows.append([*map(cells.get, places), name, row_no])
        if len(rows) >= CHUNK_ROWS:
            yield batch()
            rows = []
    if rows:
        yield batch()


def decode_workbook(name: str, content: bytes | pa.Buffer, columns: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Rows of one workbook as chunks of a pandas frame with ``columns`` + src_file, src_row."""
    for batch in workbook_batches(name, content, columns):
        yield batch.to_pandas()


def workbook_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns]
                      + [StructField("src_file", StringType()), StructField("src_row", IntegerType())])


def read_workbooks(spark: SparkSession, path: str, columns: Sequence[str], glob: str = "*.xlsx") -> DataFrame:
    """All rows of the first sheet of every workbook under ``path`` as text columns ``columns``."""
    cols = list(columns)
    schema = workbook_schema(cols)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                name = posixpath.basename(file_path.as_py())
                yield from workbook_batches(name, content.as_buffer(), cols)  # read in place, not copied

    # The binaryFile source packs files into partitions of at most spark.sql.files.maxPartitionBytes
    # (a larger workbook gets a partition of its own), which bounds the archives one task holds.
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    return files.mapInArrow(decode, schema)
