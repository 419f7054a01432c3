from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators.windows import days_since_previous
from tessera.plans.fleet import dashboards

MARTS = [dashboards.query_fleet_status, dashboards.query_fleet_balances, dashboards.query_fleet_capex,
         dashboards.query_fleet_opex, dashboards.query_cost_per_km, dashboards.query_fleet_utilization,
         dashboards.query_replacement_forecast]


@pytest.mark.parametrize("query", MARTS, ids=[q.__name__ for q in MARTS])
def test_mart_runs_and_is_not_empty(spark, sf_mid, query):
    df = query(spark, sf_mid)
    assert df.count() > 0


@pytest.mark.parametrize("query", MARTS, ids=[q.__name__ for q in MARTS])
def test_mart_runs_on_odd_rows(spark, odd_dir, query):
    query(spark, odd_dir).write.format("noop").mode("overwrite").save()


def test_opex_keeps_every_movement(spark, sf_mid):
    from tessera.plans.fleet.cleaning import read_clean_movements
    assert dashboards.query_fleet_opex(spark, sf_mid).count() == read_clean_movements(spark, sf_mid).count()


def test_status_counts_match_movements(spark, sf_mid):
    from tessera.plans.fleet.cleaning import read_clean_movements
    status = dashboards.query_fleet_status(spark, sf_mid)
    moves = read_clean_movements(spark, sf_mid)
    plate = status.where("number_abastecimentos > 0").select("via_plate", "number_abastecimentos").first()
    n = moves.where((F.col("mov_plate") == plate.via_plate)
                    & (F.col("mov_movement_type") == "ABASTECIMENTO")).count()
    assert n == plate.number_abastecimentos


def test_replacement_forecast_has_twelve_months_per_vehicle(spark, sf_mid):
    df = dashboards.query_replacement_forecast(spark, sf_mid)
    per = df.groupBy("via_plate").agg(F.count("*").alias("n"), F.min("months_ahead").alias("lo"),
                                      F.max("months_ahead").alias("hi"))
    assert per.where("n % 12 <> 0 OR lo <> 1 OR hi <> 12").count() == 0


def test_replacement_policy_overrides(spark):
    rows = [("A", "SERVIÇO", "GASÓLEO", 190000.0), ("B", "SERVIÇO", "GASÓLEO", 210000.0),
            ("C", "VUP", "ENERGIA ELÉCTRICA", 140000.0), ("D", "POOL CA", "GASÓLEO", 240000.0)]
    v = spark.createDataFrame(
        [(p, "OPERACIONAL", dt.date(2019, 12, 31), a, f, km, 3.0, "x", "y", "z", "w", "q", "f")
         for p, a, f, km in rows],
        "via_plate string, via_status string, snapshot_date date, via_attribution_raw string, "
        "via_fuel_raw string, via_total_kms double, years_old double, via_brand string, "
        "via_attribution string, via_category string, via_city string, via_company string, via_fuel string")
    out = {r.via_plate: r.above_km for r in dashboards.replacement_forecast(v, months=1).collect()}
    assert out == {"A": 0.0, "B": 1.0, "C": 0.0, "D": 0.0}


def test_financial_grid_size(spark, sf_small):
    df = dashboards.query_financial_scenarios(spark, sf_small)
    groups = df.select("company", "expense_type").distinct().count()
    assert df.count() == groups * 7 * 6 * 11 * 7 * 6


def test_days_since_previous_with_condition(spark):
    rows = [("A", dt.date(2019, 1, 1), "S", 1), ("A", dt.date(2019, 1, 5), "X", 2),
            ("A", dt.date(2019, 1, 11), "S", 3), ("A", dt.date(2019, 1, 11), "S", 4),
            ("A", None, "S", 5)]
    df = spark.createDataFrame(rows, "k string, d date, t string, o int")
    out = days_since_previous(df, "k", "d", ["o"], "gap", F.col("t") == "S")
    assert sorted((r.o, r.gap) for r in out.collect()) == [(1, -1), (2, -1), (3, 10), (4, 0), (5, -1)]


def test_many_gaps_match_single_passes(spark, sf_mid):
    from tessera.operators.windows import days_since_previous_many
    from tessera.plans.fleet.cleaning import read_clean_movements
    m = read_clean_movements(spark, sf_mid).select("mov_plate", "mov_movement_date", "mov_movement_time",
                                                   "mov_total_net_price", "mov_movement_type")
    order = ["mov_movement_time", "mov_total_net_price", "mov_movement_type"]
    sched = F.col("mov_movement_type") == "SCHEDULED"
    one = days_since_previous(days_since_previous(m, "mov_plate", "mov_movement_date", order, "g_all"),
                              "mov_plate", "mov_movement_date", order, "g_s", sched)
    many = days_since_previous_many(m, "mov_plate", "mov_movement_date", order,
                                    {"g_all": None, "g_s": sched})
    cols = ["mov_plate", "mov_movement_date", "mov_movement_type", "g_all", "g_s"]
    a, b = one.select(*cols), many.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
