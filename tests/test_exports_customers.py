from __future__ import annotations

import os

from tessera.plans import customers
from tessera.sinks.files import MISSING_FOLDER, MISSING_NAME, MISSING_SEPARATOR, write_single_csv
from tessera.sources.html import first_table_rows, html_table_rows
from tests.oracle import assert_matches


def test_customer_summary_matches_sql(spark, sf_mid):
    assert_matches(customers.query_customer_account_summary(spark, sf_mid), sf_mid,
                   customers.CUSTOMER_ACCOUNT_SUMMARY_SQL)


def test_single_csv_status_codes(spark, tmp_folder):
    df = spark.range(1)
    assert write_single_csv(df, None, "x.csv") == MISSING_FOLDER
    assert write_single_csv(df, tmp_folder, "") == MISSING_NAME
    assert write_single_csv(df, tmp_folder, "x.csv", "") == MISSING_SEPARATOR
    assert os.listdir(tmp_folder) == []


def test_single_csv_quotes_only_when_needed(spark, tmp_folder):
    # made-up values for the test: a separator, a quote and a line break inside fields
    df = spark.createDataFrame([("a;b", 'say "hi"', "plain", None), ("x\ny", "", "z", "w")],
                               "c1 string, c2 string, c3 string, c4 string")
    write_single_csv(df, tmp_folder, "t.csv", ";")
    text = open(os.path.join(tmp_folder, "t.csv"), encoding="utf-8").read()
    assert text.splitlines()[0] == "c1;c2;c3;c4"
    assert '"a;b";"say ""hi""";plain;' in text


def test_single_parquet_replaces_earlier_file(spark, sf_mid, tmp_folder):
    chart = spark.read.parquet(f"{sf_mid}/account_chart.parquet")
    from tessera.sinks.files import write_single_parquet
    write_single_parquet(chart.limit(1), tmp_folder, "chart.parquet")
    path = write_single_parquet(chart, tmp_folder, "chart.parquet")
    back = spark.read.parquet(path)
    assert back.schema == chart.schema
    assert back.exceptAll(chart).count() == 0 and chart.exceptAll(back).count() == 0
    assert sorted(os.listdir(tmp_folder)) == ["chart.parquet"]


def test_html_first_table_rules():
    # made-up page for the test: nested table, entities, inner tags and upper-case tags
    html = """<html><body><p>x</p><TABLE><tr><th> Name </th><th>Value</th></tr>
      <tr><td>A &amp; B</td><td><b>1</b>0</td></tr>
      <tr><td><table><tr><td>inner</td></tr></table>outer</td><td>2</td></tr></TABLE>
      <table><tr><td>second</td></tr></table></body></html>"""
    assert first_table_rows(html) == [["Name", "Value"], ["A & B", "10"], ["outer", "2"]]
    assert first_table_rows("<p>no table</p>") == []


def test_html_rows_on_pages(spark):
    pages = spark.createDataFrame([(1, "<table><tr><td>a</td></tr><tr><td>b</td><td>c</td></tr></table>"),
                                   (2, "<div>none</div>"), (3, None)], "page_id bigint, html string")
    got = sorted((r.page_id, r.row_no, r.cells) for r in html_table_rows(pages).collect())
    assert got == [(1, 1, ["a"]), (1, 2, ["b", "c"])]
