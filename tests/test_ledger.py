from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.plans import ledger
from tests.oracle import assert_matches, plan_text

LEDGER_QUERIES = [
    (ledger.query_valid_movements, ledger.VALID_MOVEMENTS_SQL),
    (ledger.query_valid_movements_account_match, ledger.VALID_MOVEMENTS_ACCOUNT_MATCH_SQL),
    (ledger.query_ledger_account_balances, ledger.LEDGER_ACCOUNT_BALANCES_SQL),
    (ledger.query_policy_load_totals, ledger.POLICY_LOAD_TOTALS_SQL),
]


@pytest.mark.parametrize("query,sql", LEDGER_QUERIES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_ledger_matches_expected_sql(spark, sf_mid, query, sql):
    assert_matches(query(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("query,sql", LEDGER_QUERIES[:2], ids=["contract", "account"])
def test_ledger_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches(query(spark, odd_dir), odd_dir, sql)


def _postings(spark, rows):
    cols = ["nr_prop", "nr_parc_prop", "nr_apol", "nr_cerf_segr", "cd_segd", "nr_cnta_cntb",
            "vl_lanc_cntb", "dat_ref_carga"]
    schema = ", ".join(f"{c} string" for c in cols[:6]) + ", vl_lanc_cntb decimal(17,2), dat_ref_carga string"
    return spark.createDataFrame(rows, schema)


def test_zero_sum_contract_is_removed_unless_key_is_null(spark):
    d = "2019-12-31"
    rows = [("P", "1", "A", "C", "S", "100001", Decimal("10.00"), d),
            ("P", "1", "A", "C", "S", "100001", Decimal("-10.00"), d),
            ("P", "1", "A", "C", "S", "100002", Decimal("5.00"), d),
            ("Q", "1", "A", "C", None, "100001", Decimal("10.00"), d),
            ("Q", "1", "A", "C", None, "100001", Decimal("-10.00"), d),
            ("R", "1", "A", "C", "S", "750000", Decimal("3.00"), d),
            ("R", "1", "A", "C", "S", "N/D", Decimal("3.00"), d),
            ("R", "1", "A", "C", "S", " 100003 ", Decimal("3.00"), d),
            ("R", "1", "A", "C", "S", "100003", Decimal("4.00"), "2019-11-30")]
    df = _postings(spark, rows)
    kept = ledger.valid_movements(df).collect()
    assert sorted((r.nr_prop, r.nr_cnta_cntb) for r in kept) == [
        ("Q", "100001"), ("Q", "100001"), ("R", " 100003 ")]
    by_account = ledger.valid_movements(df, match_account=True).collect()
    assert sorted((r.nr_prop, r.nr_cnta_cntb) for r in by_account) == [
        ("P", "100002"), ("Q", "100001"), ("Q", "100001"), ("R", " 100003 ")]


def test_sample_is_exact_reproducible_and_contained(spark, sf_mid):
    a = ledger.sample_postings(spark, sf_mid, n=500, seed=7)
    b = ledger.sample_postings(spark, sf_mid, n=500, seed=7)
    rows_a = sorted(map(tuple, a.collect()), key=repr)
    assert len(rows_a) == 500
    assert rows_a == sorted(map(tuple, b.collect()), key=repr)
    postings = spark.read.parquet(f"{sf_mid}/postings.parquet")
    extra = a.exceptAll(postings)
    assert extra.count() == 0


def test_sample_larger_than_table_returns_all(spark, sf_small):
    postings = spark.read.parquet(f"{sf_small}/postings.parquet")
    n = postings.count()
    assert ledger.sample_postings(spark, sf_small, n=n + 10, seed=1).count() == n


def test_latest_load_reaches_the_scan(spark, sf_mid):
    plan = plan_text(ledger.run_valid_movements(spark, sf_mid))
    assert "EqualTo(dat_ref_carga,2019-12-31)" in plan or "In(dat_ref_carga" in plan
    assert "BatchEvalPython" not in plan


ADDED = [(ledger.query_ledger_load_changes, ledger.LEDGER_LOAD_CHANGES_SQL),
         (ledger.query_posting_required_fields, ledger.POSTING_REQUIRED_FIELDS_SQL)]


@pytest.mark.parametrize("query,sql", ADDED, ids=["load_changes", "required_fields"])
def test_added_ledger_queries(spark, sf_mid, odd_dir, query, sql):
    assert_matches(query(spark, sf_mid), sf_mid, sql)
    assert_matches(query(spark, odd_dir), odd_dir, sql)


def test_load_changes_small(spark):
    rows = [("P", "1", "A", "C", "S", "100001", Decimal("1.00"), "2019-01-31"),
            ("P", "1", "A", "C", "S", "100001", Decimal("1.00"), "2019-02-28"),
            ("P", "1", "A", "C", "S", "100001", Decimal("1.00"), "2019-02-28"),
            ("Q", "1", "A", "C", "S", "100001", Decimal("2.00"), "2019-01-31")]
    df = _postings(spark, rows)
    for c in ledger.POSTING_IDENTITY:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    got = {str(r.load_date): (r.n_postings, r.n_added, r.n_removed) for r in ledger.load_changes(df).collect()}
    assert got == {"2019-01-31": (2, 2, 0), "2019-02-28": (2, 1, 1)}


def test_partitioned_ledger_prunes_to_latest_load(spark, sf_mid, tmp_folder):
    postings = spark.read.parquet(f"{sf_mid}/postings.parquet")
    root = os.path.join(tmp_folder, "warehouse")
    postings.write.partitionBy("dat_ref_carga").parquet(os.path.join(root, "postings.parquet"))
    stored = ledger.run_valid_movements(spark, root)
    plan = plan_text(stored)
    assert "PartitionFilters: [isnotnull(dat_ref_carga" in plan and "2019-12-31" in plan
    expected = ledger.query_valid_movements(spark, sf_mid).select(*stored.columns)
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


def test_jobs_run_over_catalog_views(spark, sf_small):
    for name in ("postings",):
        spark.read.parquet(f"{sf_small}/{name}.parquet").createOrReplaceTempView(name)
    from_views = ledger.query_valid_movements(spark, "catalog:")
    from_files = ledger.query_valid_movements(spark, sf_small)
    assert from_views.exceptAll(from_files).count() == 0 and from_files.exceptAll(from_views).count() == 0
