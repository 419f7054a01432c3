from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions.dates import (minutes_between_times, parse_date_multi, period_bounds,
                                     shift_year_month, trimester_label)
from tessera.functions.sql import register_sql_functions
from tessera.operators.columns import cast_columns, classify, fill_defaults
from tessera.operators.joins import fuzzy_best_match, join_aggregates
from tessera.operators.quality import check_dates, duplicate_keys, null_counts
from tessera.operators.sets import ragged_union


def test_parse_date_multi(spark):
    df = spark.createDataFrame([("27.02.2021",), ("2021/02/27",), ("31/02/2021",), ("1/2/2021",),
                                ("2021-02/27",)], "s string")
    got = [r[0] for r in df.select(parse_date_multi("s")).collect()]
    assert got == [dt.date(2021, 2, 27), dt.date(2021, 2, 27), None, None, None]


def test_shift_year_month(spark):
    df = spark.createDataFrame([("202003",)], "s string")
    row = df.select(shift_year_month("s", 1), shift_year_month("s", 25), shift_year_month("s", -30)).first()
    assert tuple(row) == ("202004", "202204", "201709")


def test_minutes_wrap_midnight_and_invalid(spark):
    df = spark.createDataFrame([("23:50:00", "00:10:00"), ("25:61:00", "01:00:00"), ("", "x")],
                               "a string, b string")
    assert [r[0] for r in df.select(minutes_between_times("a", "b")).collect()] == [20.0, None, None]


def test_cast_columns_rules(spark):
    df = spark.createDataFrame([("1", "x")], "a string, b string")
    assert cast_columns(df, ["a", "b"], "int").first() == (1, None)
    with pytest.raises(ValueError):
        cast_columns(df, [], "int")
    with pytest.raises(ValueError):
        cast_columns(df, ["zz"], "int")


def test_fill_defaults(spark):
    df = spark.createDataFrame([(None, None, None)], "t string, n double, d date")
    row = fill_defaults(df, by_column={"d": dt.date(1900, 1, 1)}).first()
    assert tuple(row) == ("UNKNOWN", -1.0, dt.date(1900, 1, 1))


def test_classify_last_rule_wins(spark):
    df = spark.createDataFrame([(1,), (5,), (None,)], "x int")
    rule = classify([(F.col("x") > 0, "pos"), (F.col("x") > 3, "big")], "none")
    assert [r[0] for r in df.select(rule).collect()] == ["pos", "big", "none"]


def test_join_aggregates_defaults(spark):
    dim = spark.createDataFrame([("a",), ("b",)], "k string")
    fact = spark.createDataFrame([("a", 2.0), ("a", 3.0)], "k string, x double")
    out = {r.k: r.total for r in join_aggregates(dim, fact, ["k"], {"total": F.sum("x")}, {"total": 0.0}).collect()}
    assert out == {"a": 5.0, "b": 0.0}


def test_fuzzy_best_match_keeps_ties(spark):
    t = spark.createDataFrame([(1, "abc"), (2, "kitten")], "b int, n string")
    c = spark.createDataFrame([(1, "abd"), (1, "abe"), (2, "sitting"), (3, "abc")], "b int, m string")
    got = sorted(map(tuple, fuzzy_best_match(t, c, "n", "m", ["b"]).collect()))
    assert got == [(1, "abc", "abd", 67), (1, "abc", "abe", 67), (2, "kitten", "sitting", 62)]


def test_checks_share_one_pass(spark):
    df = spark.createDataFrame([("1", "23"), ("12", "3"), (None, "x"), ("1", "23")], "a string, b string")
    assert duplicate_keys(df, ["a", "b"]).count() == 1
    counts = {r.column_name: r.n_null for r in null_counts(df, ["a", "b"]).collect()}
    assert counts == {"a": 1, "b": 0}
    dates = spark.createDataFrame([("2021-02-27",), ("2021-02-30",), ("21-2-1",)], "d string")
    row = check_dates(dates, ["d"]).first()
    assert (row.too_short, row.not_digits, row.not_a_date, row.status) == (1, 0, 2, "NOK")


def test_ragged_union_order_and_types(spark):
    a = spark.createDataFrame([(1, "x")], "a int, b string")
    b = spark.createDataFrame([("y", "z")], "b string, c string")
    c = spark.createDataFrame([("t",)], "a string")
    out = ragged_union(a, b, c)
    assert out.columns == ["a", "b", "c"] and out.count() == 3
    assert dict(out.dtypes)["a"] == "string"


def test_sql_functions(spark):
    # the key below (sixteen 0x01 bytes) is made up for the test
    register_sql_functions(spark)
    row = spark.sql("SELECT strip_accents('Ação') AS a, parse_date_multi('27.02.2021') AS d, "
                    "decrypt_text(encrypt_text('x', unhex(repeat('01', 16))), unhex(repeat('01', 16))) AS r").first()
    assert tuple(row) == ("Acao", dt.date(2021, 2, 27), "x")


def test_period_bounds(spark):
    df = spark.createDataFrame([(dt.date(2019, 5, 17),)], "d date")
    b = period_bounds("d")
    row = df.select(*[v.alias(k) for k, v in b.items()], trimester_label("d").alias("t")).first()
    assert row.month_start == dt.date(2019, 5, 1) and row.quarter_end == dt.date(2019, 6, 30)
    assert row.cohort_start == dt.date(2018, 5, 1) and row.cohort_end == dt.date(2019, 4, 30)
    assert row.stamp == "20190517" and row.t == "2T"


def test_top_groups_and_best_per_group(spark):
    from tessera.operators.ranking import best_per_group, top_groups
    df = spark.createDataFrame([("a", 1, 5.0), ("a", 2, 5.0), ("b", 1, 7.0), ("c", 1, 1.0)],
                               "k string, i int, v double")
    top = [(r.rank, r.k, r.total) for r in top_groups(df, ["k"], F.col("v"), 2).orderBy("rank").collect()]
    assert top == [(1, "a", 10.0), (2, "b", 7.0)]
    best = sorted((r.k, r.i) for r in best_per_group(df, ["k"], "v").collect())
    assert best == [("a", 1), ("a", 2), ("b", 1), ("c", 1)]
