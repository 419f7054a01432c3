"""Jobs over landed files kept as rows, feed quarantine, credit positions and registry-wide masking."""

from __future__ import annotations

import base64
import datetime as dt
import io
import os
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.plans import contacts, ingestion, landing
from tessera.plans.medallion import medallion
from tessera.sources.feeds import FeedSpec, Field
from tessera.sources.files import delimited_rows, zipped_csv_rows
from tests.oracle import assert_matches


@pytest.mark.parametrize("query,sql", [
    (ingestion.query_customer_credit_position, ingestion.CUSTOMER_CREDIT_POSITION_SQL),
    (ingestion.query_feed_conversion_errors, ingestion.FEED_CONVERSION_ERRORS_SQL)])
def test_feed_jobs_match_expected_sql(spark, sf_mid, odd_dir, query, sql):
    for root in (sf_mid, odd_dir):
        assert_matches(query(spark, root), root, sql)


def archive(**members: str) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        for name, text in members.items():
            z.writestr(name.replace("_csv", ".CSV"), text)
    return buffer.getvalue()


def landed(spark, files: dict[str, bytes]):
    rows = [(path, dt.datetime(2020, 1, 1, i), base64.b64encode(content).decode())
            for i, (path, content) in enumerate(files.items())]
    return spark.createDataFrame(rows, "file_path string, landed_at timestamp, content string")


def test_inventory_counts_decoded_bytes(spark):
    files = landed(spark, {"a/SELLOUT/1.csv": b"12345", "a/sellout/teste.csv": b"1", "a/B.XLSX": b"", "a/c.Zip": b"1234"})
    found = {r["class"]: (r.n_files, r.n_bytes) for r in landing.landing_inventory(files).collect()}
    assert found == {"sellout": (1, 5), "other": (1, 1), "workbook": (1, 0), "archive": (1, 4)}


def test_warranties_load_only_behind_the_gate(spark):
    # made-up sales for the test: a number in words, a missing last field
    head = "H;H;H;H;H;H;H;H\n"
    good = archive(a_csv=head + "7;1;X;24/10/2019;;doze;10.5000;APP\n7;1;X;31/02/2019;;12;1,5\n", readme="no data")
    empty = archive(readme="no data")
    bad = archive(b_csv=head + ";1;X;24/10/2019;;1;10.5;APP\n")

    def load(**files):
        rows = landed(spark, {f"in/{name}.zip": content for name, content in files.items()})
        lines = landing.archived_lines(landing.file_contents(rows, "archive"))
        return ingestion.load_lines(lines, landing.WARRANTIES).collect()

    first, second = sorted(load(good=good, empty=empty), key=lambda r: r.origem or "")
    assert tuple(second) == (7, 1, "X", dt.date(2019, 10, 24), None, None, Decimal("10.5000"), "APP")
    assert tuple(first) == (7, 1, "X", None, None, 12, None, None)
    assert load(good=good, bad=bad) == []


def test_members_of_an_archive_are_read_apart(spark, tmp_folder):
    # made-up sales for the test: one text holds the separator, a quote and a line break
    head = "H;H;H;H;H;H;H;H\n"
    quoted = head + '7;1;"X; ""a""\nb";24/10/2019;;12;10.5;APP\n'
    long = head + "8;1;Y;24/10/2019;;12;10.5;APP\n" * 12_000
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr("a.csv", quoted, zipfile.ZIP_STORED)
        for i in range(6):
            z.writestr(f"{i}.csv", long, zipfile.ZIP_DEFLATED)
        z.writestr("empty.csv", "", zipfile.ZIP_DEFLATED)
    files = landed(spark, {"in/1.zip": buffer.getvalue()})
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, False)
    try:
        rows = zipped_csv_rows(landing.file_contents(files, "archive")).withColumn("task", F.spark_partition_id())
        members = rows.groupBy("member").agg(F.max("row_no").alias("n"), F.max("task").alias("task")).collect()
    finally:
        spark.conf.unset(setting)
    assert {r.member: r.n for r in members} == {"a.csv": 2} | {f"{i}.csv": 12_001 for i in range(6)}
    assert len({r.task for r in members}) > 1
    lines = landing.archived_lines(landing.file_contents(files, "archive"))
    loaded = ingestion.load_lines(lines, landing.WARRANTIES)
    assert loaded.count() == 72_001
    assert [r.desc_produto for r in loaded.where("sk_cliente = 7").collect()] == ['X; "a"\nb']


def test_callers_feed_goes_through_ingestion(spark, tmp_folder):
    feed = FeedSpec("stock_*.txt", "stock", (Field("item", "int"), Field("place")), ("item",))
    lines = spark.createDataFrame(
        [("in/Stock_1.TXT", 1, "H"), ("in/Stock_1.TXT", 2, "5;A"), ("in/stock_2.txt", 2, "x;B"),
         ("in/stocks.txt", 2, "6;C")], "file_name string, line_no bigint, line string")
    warehouse = os.path.join(tmp_folder, "tables")
    audit = ingestion.run_ingestion(lines, warehouse, os.path.join(tmp_folder, "audit"), registry={"stock": feed})
    assert {r.file_name: r.status for r in audit.collect()} == {
        "in/Stock_1.TXT": "OK", "in/stock_2.txt": "NOK", "in/stocks.txt": "NOK"}
    assert [tuple(r) for r in spark.read.parquet(os.path.join(warehouse, "stock")).collect()] == [(5, "A")]


def test_sellout_files_stack_by_name_in_their_own_charsets(spark, tmp_folder):
    names = landing.SELLOUT_COLUMNS
    one = ";".join(names) + "\n123;12345678901;1; 99 ;Óleo;08.10.2019;1.5\n"
    two = "Preço;Data Venda;Material Key;Descrição\n2.25;2019-12-02;;filtro “x”\n\n"
    files = landed(spark, {"sellout/1.csv": b"\xef\xbb\xbf" + one.encode(), "sellout/2.CSV": two.encode("cp1252"),
                           "sellout/3.csv": b""})
    rows = delimited_rows(landing.file_contents(files, "sellout"), names).drop("file_path")
    gold = medallion(rows, "gold", os.path.join(tmp_folder, "s"), types=landing.SELLOUT_TYPES)
    assert sorted(map(tuple, gold.collect()), key=lambda r: r[-1]) == [
        ("0" * 15 + "123", "2345678901", "01", "0" * 12 + "99", "OLEO", dt.date(2019, 10, 8), Decimal("1.500")),
        (None, None, None, None, "FILTRO “X”", dt.date(2019, 12, 2), Decimal("2.250"))]


def test_registered_tables_are_masked_and_reported(spark, tmp_folder):
    # made-up people and rules for the test
    people = spark.createDataFrame([("Ana", 1), ("", 2), (None, 3)], "name string, id int")
    rules = spark.createDataFrame(
        [("people", "name", "SIM"), ("people", "name", "SIM"), ("people", "Name", "SIM"), ("people", "id", "sim"),
         ("PEOPLE", "name", "SIM")], "tabela_de_origem string, coluna_de_origem string, campo_mascarado string")
    key = contacts.new_key()
    report = contacts.mask_registered_tables(rules, {"people": people}, tmp_folder, key)
    assert sorted(map(tuple, report.collect()), key=str) == sorted([
        ("people", "name", "MASKED", 3, 2), ("people", "Name", "NO COLUMN", 3, None),
        ("PEOPLE", "name", "NO TABLE", None, None)], key=str)
    stored = spark.read.parquet(os.path.join(tmp_folder, "people"))
    assert stored.where("name = 'Ana'").count() == 0
    plain = contacts.unmask_columns(stored, rules, "people", key)
    assert sorted(map(tuple, plain.collect()), key=lambda r: r[1]) == [("Ana", 1), ("", 2), (None, 3)]
