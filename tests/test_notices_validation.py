from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tessera.functions.fuzzy import similarity
from tessera.operators.quality import LoadDateMismatch, check_load_dates
from tessera.plans import medallion, procurement, validation
from tests.oracle import assert_matches

QUERIES = [
    (validation.query_account_chart_validation, validation.ACCOUNT_CHART_VALIDATION_SQL),
    (procurement.query_fold_entity_names, procurement.FOLD_ENTITY_NAMES_SQL),
    (procurement.query_procurement_ranking, procurement.PROCUREMENT_RANKING_SQL),
    (procurement.query_notice_column_profile, procurement.NOTICE_COLUMN_PROFILE_SQL),
    (medallion.query_medallion_notices, medallion.MEDALLION_NOTICES_SQL),
]
IDS = [q.__name__ for q, _ in QUERIES]


@pytest.mark.parametrize("query,sql", QUERIES, ids=IDS)
def test_matches_expected_sql(spark, sf_mid, query, sql):
    assert_matches(query(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("query,sql", QUERIES, ids=IDS)
def test_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches(query(spark, odd_dir), odd_dir, sql)


def test_load_date_check_matches_sql(spark, sf_mid, tmp_folder):
    out = validation.run_load_date_check(spark, sf_mid, os.path.join(tmp_folder, "status"), fail=False)
    assert_matches(out, sf_mid, validation.LOAD_DATE_CHECK_SQL)


def _lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for x in a:
        cur = [0]
        for j, y in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if x == y else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def _score(a: str, b: str) -> int:
    total = len(a) + len(b)
    return 0 if total == 0 else round(200 * _lcs(a, b) / total)


def test_similarity_matches_brute_force(spark):
    pairs = [("kitten", "sitting"), ("abc", "abd"), ("abc", "abe"), ("", ""), ("", "x"),
             ("Câmara Municipal", "CAMARA MUNICIPAL"), ("ação", "acao"), ("a b", "ab"), ("x", "x")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r.s for r in df.select(similarity("a", "b").alias("s")).collect()]
    assert got == [_score(a, b) for a, b in pairs]
    assert got[0] == 62 and got[1] == got[2] == 67


def test_entity_match_matches_brute_force(spark, sf_mid):
    notices = spark.read.parquet(f"{sf_mid}/notices.parquet")
    got = sorted(map(tuple, procurement.entity_name_match(notices).collect()))
    rows = notices.select("nif_entidade", "nome_entidade", "ano").collect()
    targets = {(r[0], r[1]) for r in rows if r[2] == "2020"}
    cands = {(r[0], r[1]) for r in rows if r[2] in ("2018", "2019")}
    expected = []
    for nif, t in targets:
        scored = [(c, _score(t, c)) for n, c in cands if n == nif]
        if scored:
            best = max(s for _, s in scored)
            expected += [(nif, t, c, s) for c, s in scored if s == best]
    assert got == sorted(expected)
    assert got


def test_load_dates_previous_and_first(spark):
    a, b = dt.date(2019, 1, 31), dt.date(2019, 2, 28)
    tables = [(n, spark.createDataFrame([(d,)], "d date"), F.col("d")) for n, d in
              (("t1", a), ("t2", b), ("t3", b))]
    prev = [r.status for r in check_load_dates(spark, tables).orderBy("seq").collect()]
    first = [r.status for r in check_load_dates(spark, tables, against="first").orderBy("seq").collect()]
    assert prev == ["OK", "NOK", "OK"] and first == ["OK", "NOK", "NOK"]


def test_load_date_job_fails_and_keeps_rows(spark, tmp_folder, monkeypatch):
    a, b = dt.date(2019, 1, 31), dt.date(2019, 2, 28)
    tables = [("t1", spark.createDataFrame([(a,)], "d date"), F.col("d")),
              ("t2", spark.createDataFrame([(b,)], "d date"), F.col("d"))]
    monkeypatch.setattr(validation, "load_date_tables", lambda s, r: tables)
    path = os.path.join(tmp_folder, "status")
    with pytest.raises(LoadDateMismatch):
        validation.run_load_date_check(spark, "unused", path)
    assert spark.read.parquet(path).count() == 2


def test_validation_history_keeps_last_success(spark, tmp_folder):
    chart = spark.createDataFrame([("1", "M"), ("2", "M")], "accountjdecode string, accountmodel string")
    good = spark.createDataFrame([("M",)], "costcenterarea string")
    bad = spark.createDataFrame([("X",)], "costcenterarea string")
    path = os.path.join(tmp_folder, "history")
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
    first = validation.run_account_validation(chart, good, path, t1).collect()
    assert {r.status_all for r in first} == {"OK"} and {r.last_validate for r in first} == {t1}
    second = validation.run_account_validation(chart, bad, path, t2).collect()
    assert {r.status_all for r in second} == {"NOK"}
    assert {r.last_validate for r in second} == {t1} and {r.try_validate for r in second} == {t2}
    assert spark.read.parquet(path).count() == 8


def test_medallion_layers_stored_and_gold_padding(spark, tmp_folder):
    src = spark.createDataFrame([("7", " 12345 ", "Ação", "27.02.2021")],
                                "`material key` string, ean string, `descrição` string, dt string")
    out = medallion.medallion(src, until="gold", store=tmp_folder,
                              key_widths={"MATERIAL_KEY": 3, "EAN": 3})
    row = out.first()
    assert out.columns == ["MATERIAL_KEY", "EAN_CODE", "DESCRICAO", "DT"]
    assert row.MATERIAL_KEY == "007" and row.EAN_CODE == "345" and row.DESCRICAO == "ACAO"
    assert row.DT == dt.date(2021, 2, 27)
    for layer in ("bronze", "silver", "gold"):
        assert os.path.isdir(os.path.join(tmp_folder, layer))


def test_normalisation_options(spark):
    df = spark.createDataFrame([("Ação", "Éx")], "`Nome Código` string, other string")
    low = medallion.normalize_column_names(df, case="lower")
    assert low.columns == ["nome_codigo", "other"]
    with pytest.raises(ValueError):
        medallion.normalize_column_names(spark.createDataFrame([(1, 2)], "`a b` int, a_b int"))
    vals = medallion.normalize_values(low, cols=["nome_codigo"], case="lower").first()
    assert tuple(vals) == ("acao", "Éx")
    twice = medallion.normalize_values(medallion.normalize_values(low))
    assert twice.first() == medallion.normalize_values(low).first()


def test_similarity_long_and_mixed_lengths(spark):
    import random
    rnd = random.Random(7)
    alphabet = "abcdeçã É"
    pairs = [("".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 90))),
              "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 90)))) for _ in range(150)]
    pairs += [("x" * 62, "x" * 63), ("x" * 63, "y" * 70), ("😀a", "a😀")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r.s for r in df.select(similarity("a", "b").alias("s")).collect()]
    assert got == [_score(a, b) for a, b in pairs]


def test_bit_parallel_scores_match_brute_force(spark):
    import random
    from tessera.functions.fuzzy import code_points, masks_of_points, score_of_points
    rnd = random.Random(11)
    alphabet = "abcdeçã É"
    pairs = [("".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 80))),
              "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 80)))) for _ in range(200)]
    df = (spark.createDataFrame(pairs, "a string, b string")
          .withColumn("pa", code_points("a")).withColumn("pb", code_points("b"))
          .withColumn("ma", masks_of_points(F.col("pa"))).withColumn("mb", masks_of_points(F.col("pb"))))
    got = [r.s for r in df.select(score_of_points(F.col("pa"), F.col("pb"), F.col("ma"), F.col("mb"))
                                  .alias("s")).collect()]
    assert got == [_score(a, b) for a, b in pairs]


def test_notices_by_cpv_matches_sql(spark, sf_mid, odd_dir):
    for root in (sf_mid, odd_dir):
        assert_matches(procurement.query_notices_by_cpv(spark, root), root, procurement.NOTICES_BY_CPV_SQL)
