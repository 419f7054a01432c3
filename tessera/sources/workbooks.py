"""Rows of spreadsheet workbooks (``.xlsx``), with columns found by name.

A sheet is read as a stream, cell by cell, so only its text table and one batch of rows are
held.  Cells come as text: dates as ``yyyy-MM-dd``, with a time if they have one, numbers as
they are stored.  Which numbers are dates is said by the formats of the workbook.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
#: Numbers of the built-in formats that show a date or a time.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
#: Parts of a format that are shown as they stand.
_LITERAL = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')
BATCH_ROWS = 5000


def _elements(archive: zipfile.ZipFile, name: str, tag: str) -> Iterator[ElementTree.Element]:
    """Elements of one kind, each forgotten once it was used."""
    if name not in archive.namelist():
        return
    with archive.open(name) as stream:
        parents = []
        for event, element in ElementTree.iterparse(stream, ("start", "end")):
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if element.tag == _MAIN + tag:
                yield element
                if parents:
                    parents[-1].remove(element)


def _text(element: ElementTree.Element) -> str:
    """Text of a cell or of an entry of the text table, without reading aids."""
    runs = [element, *element.findall(_MAIN + "r")]
    return "".join(t.text or "" for run in runs for t in run.findall(_MAIN + "t"))


def _date_styles(archive: zipfile.ZipFile) -> set[int]:
    """Positions of the cell styles that show dates."""
    if "xl/styles.xml" not in archive.namelist():
        return set()
    styles = ElementTree.fromstring(archive.read("xl/styles.xml"))
    own = {int(f.get("numFmtId")) for f in styles.iter(_MAIN + "numFmt")
           if re.search("[dmyhs]", _LITERAL.sub("", f.get("formatCode", "").lower()))}
    cells = styles.find(_MAIN + "cellXfs")
    return {i for i, style in enumerate(cells if cells is not None else ())
            if int(style.get("numFmtId", 0)) in own | _DATE_FORMATS}


def _moment(number: str, first_day: datetime) -> str:
    moment = first_day + timedelta(seconds=round(float(number) * 86400))
    return moment.strftime("%Y-%m-%d" if moment.time() == datetime.min.time() else "%Y-%m-%d %H:%M:%S")


def _column(reference: str) -> int:
    number = 0
    for letter in reference.rstrip("0123456789"):
        number = number * 26 + ord(letter) - 64
    return number - 1


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Number and cells, by column, of every row of the first sheet that holds a value."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        book = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        properties = book.find(_MAIN + "workbookPr")
        late = properties is not None and properties.get("date1904") in ("1", "true")
        first_day = datetime(1904, 1, 1) if late else datetime(1899, 12, 30)
        wanted = next(book.iter(_MAIN + "sheet")).get(_RELATION)
        targets = {r.get("Id"): r.get("Target")
                   for r in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))}
        texts = [_text(entry) for entry in _elements(archive, "xl/sharedStrings.xml", "si")]
        dates, number = _date_styles(archive), 0
        sheet = posixpath.normpath(posixpath.join("/xl", targets[wanted])).lstrip("/")
        for row in _elements(archive, sheet, "row"):
            number, at, cells = int(row.get("r", number + 1)), -1, {}
            for cell in row.iter(_MAIN + "c"):
                at = _column(cell.get("r")) if cell.get("r") else at + 1
                kind, value = cell.get("t", "n"), cell.findtext(_MAIN + "v")
                if kind == "inlineStr":
                    value = _text(cell.find(_MAIN + "is"))
                elif value is None or kind == "e":
                    continue
                elif kind == "s":
                    value = texts[int(value)]
                elif kind == "b":
                    value = "TRUE" if value == "1" else "FALSE"
                elif kind == "n" and int(cell.get("s", 0)) in dates:
                    value = _moment(value, first_day)
                if value:
                    cells[at] = value
            if cells:
                yield number, cells


def workbook_rows(files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows below the header of every workbook's first sheet: ``file_path, row_no`` and ``names``.

    ``files`` has ``path`` and ``content`` (bytes).  The first row with a value is the header;
    columns are found there by name, in any order, and those that a sheet lacks are NULL.
    ``row_no`` is the row's number in the sheet.
    """
    schema = pa.schema([("file_path", pa.string()), ("row_no", pa.int32()), ("cells", pa.list_(pa.string()))])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                places, found = None, []
                for number, cells in sheet_rows(content.as_py()):
                    if places is None:
                        header = {text: i for i, text in reversed(cells.items())}
                        places = [header.get(name) for name in names]
                        continue
                    found.append({"file_path": path.as_py(), "row_no": number, "cells": [cells.get(i) for i in places]})
                    if len(found) == BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found = []
                yield pa.RecordBatch.from_pylist(found, schema)

    cells = files.select("path", "content").mapInArrow(rows, "file_path string, row_no int, cells array<string>")
    return cells.select("file_path", "row_no", *[F.get("cells", F.lit(i)).alias(n) for i, n in enumerate(names)])
