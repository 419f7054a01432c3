"""Workbooks and tables of web pages, on files and pages made up for the test."""

from __future__ import annotations

import io
import zipfile

import pytest

from tessera.plans import landing, pages
from tessera.sources.html import fill_spans, first_table
from tessera.sources.workbooks import sheet_rows, workbook_rows

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(sheet: str, texts: str = "", book: str = "", target: str = "worksheets/a.xml") -> bytes:
    """A workbook whose first sheet has the given rows; style 1 is a date, 2 a date and time, 3 metres."""
    files = {
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{OFFICE}">{book}<sheets><sheet name="x" r:id="i2"/>'
                           '<sheet name="y" r:id="i1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships><Relationship Id="i1" Target="worksheets/b.xml"/>'
                                      f'<Relationship Id="i2" Target="{target}"/></Relationships>',
        "xl/styles.xml": f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="yyyy\\-mm hh:mm"/>'
                         '<numFmt numFmtId="171" formatCode="0.0&quot; metres&quot;[Red]"/></numFmts><cellXfs>'
                         '<xf/><xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f"<sst {MAIN}>{texts}</sst>",
        "xl/worksheets/a.xml": f"<worksheet {MAIN}><sheetData>{sheet}</sheetData></worksheet>"}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in files.items():
            archive.writestr(name, text)
    return buffer.getvalue()


CELLS = ('<row r="2"><c r="B2" t="s"><v>0</v></c><c r="AA2" t="s"><v>1</v></c></row><row r="3"/>'
         '<row r="7"><c r="B7" s="1"><v>43816</v></c><c s="2"><v>43816.5</v></c><c s="3"><v>1.50</v></c>'
         '<c t="b"><v>1</v></c><c t="e"><v>#N/A</v></c><c t="inlineStr"><is><r><t>a</t></r><r><t>b</t></r></is></c>'
         '<c r="AA7" t="str"><f>A1</f><v>é</v></c></row><row><c r="A8"><v>7</v></c></row>')
TEXTS = "<si><t>Data</t></si><si><r><t>No</t></r><r><t>ta</t></r><rPh><t>aid</t></rPh></si>"


@pytest.mark.parametrize("target", ["worksheets/a.xml", "/xl/worksheets/a.xml"])
def test_cells_as_text(target):
    assert list(sheet_rows(workbook(CELLS, TEXTS, target=target))) == [
        (2, {1: "Data", 26: "Nota"}),
        (7, {1: "2019-12-17", 2: "2019-12-17 12:00:00", 3: "1.50", 4: "TRUE", 6: "ab", 26: "é"}), (8, {0: "7"})]


def test_dates_counted_from_1904():
    rows = list(sheet_rows(workbook('<row><c s="1"><v>1</v></c></row>', book='<workbookPr date1904="1"/>')))
    assert rows == [(1, {0: "1904-01-02"})]


def hours(order: list[str], rows: list[dict]) -> bytes:
    cell = '<c t="inlineStr"><is><t>{}</t></is></c>'
    lines = [dict(zip(order, order)), *rows]
    return workbook("".join("<row>" + "".join(cell.format(line.get(c, "")) for c in order) + "</row>" for line in lines))


def test_columns_are_found_by_name(spark):
    row = {"Colaborador": "C1", "Empresa": "E1", "Data": "2019-11-04", "Horas": "8"}
    files = [("in/plano/base/p/1.xlsx", hours(["Data", "Horas", "Colaborador", "Empresa"], [row, row])),
             ("in/real/base/p/2.xlsx", hours(["Empresa", "Colaborador", "Extra", "Horas", "Data"],
                                             [row | {"Horas": "4"}, {"Colaborador": "C2", "Horas": "x"}])),
             ("in/real/base/p/3.xlsx", workbook(""))]
    read = workbook_rows(spark.createDataFrame(files, "path string, content binary"), landing.HOURS_COLUMNS)
    assert [(r.row_no, r.Nota) for r in read.collect()] == [(2, None), (3, None), (2, None), (3, None)]
    found = landing.hours_plan_vs_actual(landing.with_file_lineage(read)).collect()
    rows = sorted((tuple(r) for r in found), key=lambda r: r[1] is None)
    assert [(c, str(m), *rest) for _, c, m, *rest in rows] == [
        ("E1", "2019-11-01", 16.0, 4.0, -12.0, 0.25, 1), (None, "None", 0.0, 0.0, 0.0, None, 1)]


def test_landed_workbooks(spark, sf_mid):
    found = landing.query_hours_plan_vs_actual(spark, sf_mid)
    assert found.where("month is not null and planned_hours + actual_hours > 0").count() > 0
    read = landing.query_read_excel_workbooks(spark, sf_mid)
    assert read.where("Data is not null and try_cast(Data as date) is null").count() == 0


MERGED = """<!-- <table><tr><td>no</td></tr></table> --><TABLE><tr><th rowspan=2>Campo<th colspan="2">Tipo</tr>
<tr><td>x</td><td>y</td></tr><tr><td rowspan="0">a  <b>b</b>&nbsp;c</td><td>1</td></tr><tr><td>2</td><td><table><tr>
<td>inner</td></tr></table></td></tr></TABLE><table><tr><td>second</td></tr></table>"""


def test_merged_cells_fill_their_places():
    lines = [[line.get(i) for i in range(3)] for line in fill_spans(first_table(MERGED))]
    assert lines == [["Campo", "Tipo", "Tipo"], ["Campo", "x", "y"], ["a  b\xa0c", "1", None], ["a  b\xa0c", "2", ""]]


def test_field_dictionary(spark, sf_mid):
    own = [(1, "u", MERGED), (2, "v", None), (3, "w", "<p>no table"), (4, "x", "<table></table>"),
           (5, "y", "<table><tr><td>Tamanho<td>Campo<tr><td>1.5<td><tr><td> 12 <td>f")]
    found = pages.field_dictionary(spark.createDataFrame(own, "page_id long, url string, html string")).collect()
    assert [tuple(r) for r in found] == [
        (1, 1, "u", "Campo", "x", None, None), (1, 2, "u", "a b c", "1", None, None), (1, 3, "u", "a b c", "2", None, None),
        (5, 1, "y", None, None, None, None), (5, 2, "y", "f", None, 12, None)]
    stored = pages.query_field_dictionary(spark, sf_mid)
    assert stored.where("campo is not null and tipo is not null and tamanho is not null").count() > 100
