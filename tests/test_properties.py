"""Property checks of column functions against plain-Python implementations, on generated batches."""

from __future__ import annotations

import calendar
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.dates import (february_days, is_leap_year, minutes_between_times,
                                     parse_date_multi, shift_year_month)

FAST = settings(max_examples=5, deadline=None)


@FAST
@given(st.lists(st.tuples(st.integers(1900, 2100), st.integers(1, 12), st.integers(-400, 400)),
                min_size=1, max_size=60))
def test_shift_year_month(spark, cases):
    df = spark.createDataFrame([(f"{y:04d}{m:02d}", n) for y, m, n in cases], "ym string, n int")
    got = [r[0] for r in df.select(shift_year_month("ym", F.col("n"))).collect()]
    want = []
    for y, m, n in cases:
        k = y * 12 + (m - 1) + n
        want.append(f"{k // 12:04d}{k % 12 + 1:02d}")
    assert got == want


@FAST
@given(st.lists(st.integers(1, 9999), min_size=1, max_size=80))
def test_leap_years(spark, years):
    df = spark.createDataFrame([(y,) for y in years], "y int")
    got = [tuple(r) for r in df.select(is_leap_year("y"), february_days("y")).collect()]
    assert got == [(calendar.isleap(y), 29 if calendar.isleap(y) else 28) for y in years]


@FAST
@given(st.lists(st.tuples(st.integers(0, 86399), st.integers(0, 86399)), min_size=1, max_size=60))
def test_minutes_wrap(spark, pairs):
    def hms(s):
        return f"{s // 3600:02d}:{s % 3600 // 60:02d}:{s % 60:02d}"
    df = spark.createDataFrame([(hms(a), hms(b)) for a, b in pairs], "a string, b string")
    got = [r[0] for r in df.select(minutes_between_times("a", "b")).collect()]
    assert got == [((b - a) % 86400) / 60.0 for a, b in pairs]


@FAST
@given(st.lists(st.tuples(st.dates(dt.date(1000, 1, 1), dt.date(9999, 12, 31)),
                          st.sampled_from(["-", ".", "/"]), st.booleans()), min_size=1, max_size=60))
def test_parse_date_multi_round_trip(spark, cases):
    texts = [(d.strftime(f"%Y{s}%m{s}%d") if year_first else d.strftime(f"%d{s}%m{s}%Y"))
             for d, s, year_first in cases]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_date_multi("t")).collect()]
    assert got == [d for d, _, _ in cases]


@FAST
@given(st.lists(st.tuples(st.text(alphabet="abcçãÉ -", max_size=70), st.text(alphabet="abcçãÉ -", max_size=70)),
                min_size=1, max_size=40))
def test_similarity_is_symmetric_and_bounded(spark, pairs):
    from tessera.functions.fuzzy import similarity
    df = spark.createDataFrame(pairs, "a string, b string")
    rows = df.select(similarity("a", "b").alias("ab"), similarity("b", "a").alias("ba"),
                     similarity("a", "a").alias("aa"), "a").collect()
    for r in rows:
        assert r.ab == r.ba and 0 <= r.ab <= 100
        assert r.aa == (100 if r.a else 0)
