from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans.fleet import cleaning, marts
from tests.oracle import assert_matches, plan_text

FLEET_QUERIES = [
    (cleaning.query_clean_movements, cleaning.CLEAN_MOVEMENTS_SQL),
    (cleaning.query_clean_vehicles, cleaning.CLEAN_VEHICLES_SQL),
    (marts.query_fleet_filters, marts.FLEET_FILTERS_SQL),
    (marts.query_movement_vehicle_attributes, marts.MOVEMENT_VEHICLE_ATTRIBUTES_SQL),
    (marts.query_fleet_entries_exits, marts.FLEET_ENTRIES_EXITS_SQL),
    (marts.query_fleet_growth, marts.FLEET_GROWTH_SQL),
    (marts.query_vehicles_per_employee, marts.VEHICLES_PER_EMPLOYEE_SQL),
    (marts.query_monthly_fleet_cost, marts.MONTHLY_FLEET_COST_SQL),
    (marts.query_plate_quarter_odometer, marts.PLATE_QUARTER_ODOMETER_SQL),
    (marts.query_vehicle_km_estimate, marts.VEHICLE_KM_ESTIMATE_SQL),
    (marts.query_toll_times, marts.TOLL_TIMES_SQL),
    (marts.query_top_toll_routes, marts.TOP_TOLL_ROUTES_SQL),
    (marts.query_refuel_intervals, marts.REFUEL_INTERVALS_SQL),
    (marts.query_vehicle_details, marts.VEHICLE_DETAILS_SQL),
    (marts.query_snapshot_duplicate_keys, marts.SNAPSHOT_DUPLICATE_KEYS_SQL),
    (marts.query_movement_unknown_plates, marts.MOVEMENT_UNKNOWN_PLATES_SQL),
    (marts.query_vehicle_required_fields, marts.VEHICLE_REQUIRED_FIELDS_SQL),
    (marts.query_registration_leap_years, marts.REGISTRATION_LEAP_YEARS_SQL),
    (marts.query_headcount_cohort_window, marts.HEADCOUNT_COHORT_WINDOW_SQL),
    (marts.query_movement_row_numbers, marts.MOVEMENT_ROW_NUMBERS_SQL),
]


@pytest.mark.parametrize("query,sql", FLEET_QUERIES, ids=[q.__name__ for q, _ in FLEET_QUERIES])
def test_fleet_matches_expected_sql(spark, sf_mid, query, sql):
    assert_matches(query(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("query,sql", FLEET_QUERIES, ids=[q.__name__ for q, _ in FLEET_QUERIES])
def test_fleet_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches(query(spark, odd_dir), odd_dir, sql)


def test_entries_exits_example(spark):
    d = [dt.date(2019, m, 28) for m in (1, 2, 3, 4)]
    rows = [("X", d[0], "OPERACIONAL"), ("X", d[2], "OPERACIONAL"), ("X", d[3], "VENDIDA")]
    rows += [("Y", day, "OPERACIONAL") for day in d]
    df = spark.createDataFrame(rows, "via_plate string, snapshot_date date, via_status string")
    out = {(r.via_plate, r.snapshot_date): r.change for r in marts.fleet_entries_exits(df).collect()}
    assert {k: v for k, v in out.items() if k[0] == "X"} == {("X", d[0]): 1, ("X", d[2]): 1, ("X", d[3]): -1}


def test_refuel_gaps_with_repeated_rows(spark):
    rows = [("A", dt.date(2019, 1, 1), "10:00:00", 5.0, 1.0),
            ("A", dt.date(2019, 1, 1), "10:00:00", 5.0, 1.0),
            ("A", dt.date(2019, 1, 1), None, 7.0, 1.0),
            ("A", dt.date(2019, 1, 4), "09:00:00", 5.0, None),
            ("B", dt.date(2019, 1, 2), "09:00:00", 5.0, 2.0)]
    df = spark.createDataFrame(rows, "mov_plate string, mov_movement_date date, mov_movement_time string, "
                                     "mov_total_net_price double, mov_quantity double")
    df = df.withColumn("mov_movement_type", F.lit("ABASTECIMENTO"))
    got = sorted(((r.mov_plate, str(r.mov_movement_date), r.mov_movement_time, r.days_since_previous)
                  for r in marts.refuel_intervals(df).collect()), key=lambda t: tuple(map(str, t)))
    assert got == sorted([("A", "2019-01-01", None, -1), ("A", "2019-01-01", "10:00:00", 0),
                          ("A", "2019-01-01", "10:00:00", 0), ("A", "2019-01-04", "09:00:00", 3),
                          ("B", "2019-01-02", "09:00:00", -1)], key=lambda t: tuple(map(str, t)))


def test_km_refit_recovers_known_coefficients(spark):
    import random
    rnd = random.Random(3)
    vehicles, moves = [], []
    a, b, c = 20.0, 0.0003, 0.004
    for i in range(40):
        cc, w = rnd.uniform(900, 2500), rnd.uniform(900, 2500)
        litres = [rnd.uniform(20, 60) for _ in range(4)]
        dist = sum(litres) * (a - b * cc - c * w)
        vehicles.append((f"P{i}", dt.date(2019, 12, 31), dt.datetime(2019, 12, 1), cc, w))
        kms = [10000.0, 10000.0 + dist / 2, 10000.0 + dist, 0.0]
        for q, k in zip(litres, kms):
            moves.append((f"P{i}", dt.date(2019, 12, 1), q, k, "ABASTECIMENTO"))
    v = spark.createDataFrame(vehicles, "via_plate string, snapshot_date date, via_modified timestamp, "
                                        "via_cc_voltage double, via_gross_weight double")
    m = spark.createDataFrame(moves, "mov_plate string, mov_movement_date date, mov_quantity double, "
                                     "mov_kms double, mov_movement_type string")
    row = marts.km_coefficient_refit(m, v).first()
    assert row.n_plates == 40
    assert abs(row.a - a) < 1e-6 and abs(row.b - b) < 1e-9 and abs(row.c - c) < 1e-9


def test_row_numbers_are_dense(spark, sf_mid):
    df = marts.query_movement_row_numbers(spark, sf_mid)
    stats = df.agg(F.min("row_no"), F.max("row_no"), F.count_distinct("row_no"), F.count("*")).first()
    assert stats[0] == 1 and stats[1] == stats[3] == stats[2]


def test_newest_row_is_an_aggregate_not_a_window(spark, sf_mid):
    plan = plan_text(marts.query_fleet_filters(spark, sf_mid))
    assert "Window" not in plan


def test_km_refit_matches_sql(spark, sf_mid):
    from tests.oracle import duck_rows
    got = marts.query_km_coefficient_refit(spark, sf_mid).first()
    _, rows = duck_rows(sf_mid, marts.KM_COEFFICIENT_REFIT_SQL)
    a, b, c, n = rows[0]
    assert got.n_plates == n
    for x, y in ((got.a, a), (got.b, b), (got.c, c)):
        assert abs(x - y) <= 1e-6 * max(1.0, abs(y))
