"""The first HTML table of stored pages, as rows of cell texts or as named columns.

The page text is split into table rows by a small HTML parser from the Python
standard library, run per page inside ``mapInPandas`` tasks (Arrow batches);
pages without ``<table`` are filtered out natively before Python sees them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_SCHEMA = "page_id bigint, row_no int, cells array<string>"


#: Text, columns and rows of a cell; no rows means all that follow.
Cell = tuple[str, int, int]


def _span(value: str | None, most: int) -> int:
    """A span as browsers read it."""
    return min(int(value), most) if value and value.isascii() and value.isdigit() else 1


class _FirstTable(HTMLParser):
    """Collects the rows of the first table: text, width and height of each cell.

    Nested tables are skipped.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth = 0          # table nesting depth inside the first table
        self.done = False
        self.rows: list[list[Cell]] = []
        self.row: list[Cell] | None = None
        self.cell: list[str] | None = None
        self.span = (1, 1)

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            self.depth += 1
            return
        if self.depth != 1:
            return
        if tag == "tr":
            self._close_row()
            self.row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self.row is None:
                self.row = []
            self.cell, given = [], dict(attrs)
            self.span = _span(given.get("colspan"), 1000) or 1, _span(given.get("rowspan"), 65534)

    def handle_endtag(self, tag):
        if self.done:
            return
        if tag == "table":
            if self.depth == 1:
                self._close_row()
                self.done = True
            self.depth = max(0, self.depth - 1)
            return
        if self.depth != 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()

    def handle_data(self, data):
        if self.depth == 1 and self.cell is not None and not self.done:
            self.cell.append(data)

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            self.row.append(("".join(self.cell).strip(), *self.span))
        self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None:
            self.rows.append(self.row)
        self.row = None

    def close(self):
        super().close()
        if not self.done and self.depth >= 1:
            self._close_row()


def first_table(html: str) -> list[list[Cell]]:
    """Cells of the rows of the first table of one page."""
    parser = _FirstTable()
    parser.feed(html)
    parser.close()
    return parser.rows


def first_table_rows(html: str) -> list[list[str]]:
    """Cell texts of the rows of the first table of one page."""
    return [[text for text, _, _ in row] for row in first_table(html)]


def fill_spans(rows: list[list[Cell]]) -> Iterator[dict[int, str]]:
    """Texts by column of each row; a cell that spans several rows or columns fills them all."""
    open_cells: dict[int, tuple[str, int]] = {}  # by column: text, and rows still to fill
    for row in rows:
        line = {column: text for column, (text, _) in open_cells.items()}
        open_cells = {column: (text, left - 1) for column, (text, left) in open_cells.items() if left != 1}
        column = 0
        for text, width, height in row:
            while column in line:
                column += 1
            for place in range(column, column + width):
                line.setdefault(place, text)
                if height != 1:
                    open_cells.setdefault(place, (text, height - 1))
            column += width
        yield line


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = {"page_id": [], "row_no": [], "cells": []}
        for page_id, html in zip(batch["page_id"], batch["html"]):
            for i, cells in enumerate(first_table_rows(html or ""), 1):
                out["page_id"].append(page_id)
                out["row_no"].append(i)
                out["cells"].append(cells)
        yield pd.DataFrame(out)


def html_table_rows(pages: DataFrame) -> DataFrame:
    """One row per ``tr`` of each page's first table: (page_id, row_no, cells)."""
    candidates = pages.where(F.col("html").ilike("%<table%")).select("page_id", "html")
    if candidates.isEmpty():
        # no page has a table: skip starting Python workers altogether
        return pages.sparkSession.createDataFrame([], ROWS_SCHEMA)
    return candidates.mapInPandas(_rows, ROWS_SCHEMA)


def html_table_columns(pages: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows below the header of each page's first table: ``page_id, url, field_no`` and ``names``.

    The table's first row names its columns; those that it lacks are NULL, as are empty cells.
    Each run of white space in a text counts as one space.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for page_id, url, html in zip(batch["page_id"], batch["url"], batch["html"]):
                lines = [{i: " ".join(text.split()) for i, text in line.items()} for line in fill_spans(first_table(html))]
                header = {text: i for i, text in sorted(lines[0].items(), reverse=True)} if lines else {}
                out += [(page_id, url, n, [line.get(header.get(name)) or None for name in names])
                        for n, line in enumerate(lines[1:], 1)]
            yield pd.DataFrame(out, columns=["page_id", "url", "field_no", "cells"])

    found = (pages.where(F.col("html").ilike("%<table%")).select("page_id", "url", "html")
             .mapInPandas(rows, "page_id bigint, url string, field_no int, cells array<string>"))
    return found.select("page_id", "url", "field_no", *[F.get("cells", F.lit(i)).alias(n) for i, n in enumerate(names)])
