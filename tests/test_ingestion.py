from __future__ import annotations

import datetime as dt
import os

import pytest

from tessera.plans import ingestion
from tessera.sources import feeds
from tests.oracle import assert_matches

QUERIES = [
    (ingestion.query_ingest_invoices, ingestion.INGEST_INVOICES_SQL),
    (ingestion.query_ingest_payments, ingestion.INGEST_PAYMENTS_SQL),
    (ingestion.query_ingest_cardholders, ingestion.INGEST_CARDHOLDERS_SQL),
    (ingestion.query_ingest_insurance, ingestion.INGEST_INSURANCE_SQL),
    (ingestion.query_ingest_loans, ingestion.INGEST_LOANS_SQL),
    (ingestion.query_feed_null_gate, ingestion.FEED_NULL_GATE_SQL),
    (ingestion.query_feed_file_inventory, ingestion.FEED_FILE_INVENTORY_SQL),
    (ingestion.query_invoice_payment_summary, ingestion.INVOICE_PAYMENT_SUMMARY_SQL),
    (ingestion.query_invoice_aging, ingestion.INVOICE_AGING_SQL),
    (ingestion.query_payments_without_invoice, ingestion.PAYMENTS_WITHOUT_INVOICE_SQL),
    (ingestion.query_ragged_feed_union, ingestion.RAGGED_FEED_UNION_SQL),
]
IDS = [q.__name__ for q, _ in QUERIES]


@pytest.mark.parametrize("query,sql", QUERIES, ids=IDS)
def test_ingestion_matches_expected_sql(spark, sf_mid, query, sql):
    assert_matches(query(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("query,sql", QUERIES, ids=IDS)
def test_ingestion_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches(query(spark, odd_dir), odd_dir, sql)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_conversions_give_null_not_errors(spark):
    # made-up feed lines for the test: bad dates, decimal commas, short rows
    rows = [("in/feed_payments.txt", 1, "HEADER"),
            ("in/feed_payments.txt", 2, "31/02/2019;1;A0000000003;5;12,50;PRD;7\r"),
            ("in/feed_payments.txt", 3, "01/02/2019;2;A9;6;10.00"),
            ("in/feed_payments.txt", 4, "\r")]
    out = ingestion.ingest(_lines(spark, rows), feeds.PAYMENTS).orderBy("sk_cliente").collect()
    assert len(out) == 2
    assert out[0].dat_dia_pagto is None and out[0].val_pagto is None
    assert out[0].num_conta_cartao_credito == 3 and out[0].num_cpf == 7
    assert out[1].dat_dia_pagto == dt.date(2019, 2, 1) and out[1].num_cpf is None
    assert out[1].sk_produto_cartao_credito is None


def test_invoices_age_by_days_after_their_due_date(spark):
    # made-up invoices: customer, days overdue, outstanding amount
    rows = [(1, 0, "5"), (1, 1, "1"), (1, 30, "1"), (2, 30, "1"), (2, 30, "1"), (None, 31, "2"), (3, 181, "0"),
            (3, 181, "4"), (4, None, "6")]
    invoices = spark.createDataFrame(rows, "sk_cliente long, days int, amount string").selectExpr(
        "sk_cliente", "date_sub(date'2020-01-01', days) as dat_vencto_fatura_ccred",
        "cast(amount as decimal(25,2)) as outstanding")
    found = {r.bucket: (r.n_invoices, r.n_customers, int(r.outstanding), round(r.share, 9))
             for r in ingestion.invoice_aging(invoices).collect()}
    assert found == {"not due": (1, 1, 5, 0.25), "001-030": (3, 2, 3, 0.15), "031-060": (1, 0, 2, 0.1),
                     "181+": (1, 1, 4, 0.2), "no date": (1, 1, 6, 0.3)}


def test_gate_blocks_whole_feed(spark):
    rows = [("in/feed_loans.txt", 1, "H"), ("in/feed_loans.txt", 2, "1;01/01/2019;1;1;1.00;LOJA"),
            ("in/feed_loans.txt", 3, "x;01/01/2019;1;1;1.00;LOJA")]
    assert ingestion.ingest(_lines(spark, rows), feeds.LOANS).count() == 0


def test_run_ingestion_loads_passing_files_and_audits_all(spark, tmp_folder):
    rows = [("a/feed_loans.txt", 1, "H"), ("a/feed_loans.txt", 2, "1;01/01/2019;1;1;1.00;LOJA"),
            ("a/feed_insurance.txt", 1, "H"), ("a/feed_insurance.txt", 2, "1;;3;X;;;1.0;L"),
            ("a/feed_other.txt", 1, "H")]
    wh, audit_path = os.path.join(tmp_folder, "wh"), os.path.join(tmp_folder, "audit")
    audit = ingestion.run_ingestion(_lines(spark, rows), wh, audit_path)
    status = {r.file_name: (r.tabela, r.status) for r in audit.collect()}
    assert status == {"a/feed_loans.txt": ("loans", "OK"),
                      "a/feed_insurance.txt": ("insurance_tickets", "NOK"),
                      "a/feed_other.txt": (None, "NOK")}
    assert spark.read.parquet(os.path.join(wh, "loans")).count() == 1
    assert not os.path.exists(os.path.join(wh, "insurance_tickets"))
    ingestion.run_ingestion(_lines(spark, rows), wh, audit_path)
    assert spark.read.parquet(audit_path).count() == 6


def test_audit_time_is_local(spark):
    rows = [("a/feed_loans.txt", 1, "H")]
    run = dt.datetime(2020, 1, 1, 12, 0, 0)
    got = ingestion.audit_rows(_lines(spark, rows), run).first().data_processamento
    assert got == dt.datetime(2020, 1, 1, 9, 0, 0)


def test_cardholder_duplicates_match_sql(spark, sf_mid, odd_dir):
    for root in (sf_mid, odd_dir):
        assert_matches(ingestion.query_cardholder_duplicate_keys(spark, root), root,
                       ingestion.CARDHOLDER_DUPLICATE_KEYS_SQL)


def test_feed_load_gate_keeps_target_and_audits(spark, tmp_folder):
    good = [("a/feed_loans.txt", 1, "H"), ("a/feed_loans.txt", 2, "1;01/01/2019;1;1;1.00;LOJA"),
            ("b/feed_loans.txt", 1, "H"), ("b/feed_loans.txt", 2, "2;01/01/2019;1;1;2.00;APP")]
    bad = good + [("c/feed_loans.txt", 1, "H"), ("c/feed_loans.txt", 2, ";01/01/2019;1;1;2.00;APP")]
    target, audit = os.path.join(tmp_folder, "loans"), os.path.join(tmp_folder, "audit")
    assert ingestion.run_feed_load(_lines(spark, good), feeds.LOANS, target, audit)
    assert spark.read.parquet(target).count() == 2
    assert not ingestion.run_feed_load(_lines(spark, bad), feeds.LOANS, target, audit)
    assert spark.read.parquet(target).count() == 2
    log = spark.read.parquet(audit)
    assert log.count() == 5 and log.where("status = 'NOK'").count() == 3
