"""Fleet marts on a small made-up fleet, against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.plans.fleet import dashboards
from tessera.plans.fleet.cleaning import clean_movements, clean_vehicles
from tessera.sources.tables import read_table
from tessera.streaming.bot_events import edits_per_user

DAY = dt.date(2019, 11, 5)


@pytest.fixture(scope="module")
def fleet(spark, sf_small):
    """Two service cars and a pool car in November and December 2019."""
    register = read_table(spark, sf_small, "vehicle_snapshots").schema

    def snapshot(plate, month, status="OPERACIONAL", attribution="SERVIÇO", code="E2300", **more):
        row = dict.fromkeys(register.names) | {
            "via_plate": plate, "via_year": 2019, "via_month": month, "via_status": status, "via_category": "LIGEIRO",
            "via_fuel": "GASÓLEO", "via_attribution": attribution, "via_emp_prop": code, "via_city": "PORTO",
            "via_date_of_registration": dt.date(2017, 12, 31), "via_modified": dt.datetime(2020, 1, 1),
            "via_total_kms": 40000.0, "via_cc_voltage": 1500.0, "via_gross_weight": 2000.0} | more
        return tuple(row[c] for c in register.names)

    rows = [snapshot("AA-00-AA", 11), snapshot("AA-00-AA", 12), snapshot("BB-00-BB", 12, code="E9999"),
            snapshot("CC-00-CC", 11, attribution="POOL CA", code="E4210"),
            snapshot("CC-00-CC", 12, "VENDIDA", "POOL CA", "E4210", via_actual_selling_price=5000.0)]
    vehicles = clean_vehicles(spark.createDataFrame(rows, register))

    costs = read_table(spark, sf_small, "fleet_movements").schema

    def movement(plate, day, time, kind, **more):
        row = dict.fromkeys(costs.names) | {"mov_plate": plate, "mov_movement_date": day, "mov_movement_time": time,
                                            "mov_movement_type": kind} | more
        return tuple(row[c] for c in costs.names)

    rows = [movement("AA-00-AA", DAY, "08:00:00", "ABASTECIMENTO", mov_quantity=40.0, mov_total_net_price=60.0,
                     mov_kms=1000.0, mov_owner_company="Z", mov_cost_center="first"),
            movement("AA-00-AA", DAY, "19:00:00", "SERVIÇOS", mov_quantity=1.0, mov_total_net_price=100.0,
                     mov_kms=1500.0, mov_owner_company="A", mov_cost_center="last"),
            movement("AA-00-AA", dt.date(2019, 7, 1), "10:00:00", "ABASTECIMENTO", mov_quantity=10.0,
                     mov_total_net_price=15.0, mov_owner_company="M", mov_cost_center="July"),
            movement("CC-00-CC", DAY, "10:00:00", "ABASTECIMENTO", mov_quantity=30.0, mov_total_net_price=45.0)]
    return vehicles, clean_movements(spark.createDataFrame(rows, costs))


def test_company_names(fleet):
    found = {r.via_plate: r.via_company for r in fleet[0].collect()}
    assert found == {"AA-00-AA": "NORTEVIA GERAÇÃO", "BB-00-BB": None, "CC-00-CC": "TERMOSUL"}


def test_utilization(fleet):
    found = {str(r.date_quarter): r for r in dashboards.fleet_utilization(*fleet).collect()}
    assert sorted(found) == ["2019-09-30", "2019-12-31"]
    newest, older = found["2019-12-31"], found["2019-09-30"]
    assert (newest.mov_quantity, newest.voltage_liters, newest.gross_weight_liters) == (40.0, 60000.0, 80000.0)
    assert (newest.owner_company, newest.cost_center) == (older.owner_company, older.cost_center)
    assert newest.owner_company.startswith("A") and newest.cost_center.startswith("last")
    assert (newest.is_last_period, older.is_last_period, newest.trimester) == (True, False, "4T")
    assert newest.years_old == 2.0 and newest.key == "2019-12-31_AA-00-AA"


def test_status(spark, sf_small, fleet):
    found = dashboards.fleet_status(*fleet, read_table(spark, sf_small, "staff_roster")).collect()
    counts = sorted((r.via_plate, r.via_company, r.number_abastecimentos, r.liters_consumed) for r in found)
    assert counts[:2] == [("AA-00-AA", "NORTEVIA GERAÇÃO", 2, 50.0)] * 2
    assert [c[0] for c in counts[2:]] == ["BB-00-BB", "CC-00-CC"] and counts[3][2:] == (1, 30.0)


def test_balances_and_capex(fleet):
    balances = dashboards.fleet_balances(fleet[0])
    moved = sorted((r.via_plate, r.snapshot_date.month, r.changed_active - r.abs_changed_inactive, r.via_company)
                   for r in balances.where("changed_active <> 0 or changed_inactive <> 0").collect())
    assert moved == [("AA-00-AA", 11, 1.0, "NORTEVIA GERAÇÃO"), ("BB-00-BB", 12, 1.0, None),
                     ("CC-00-CC", 11, 1.0, "TERMOSUL"), ("CC-00-CC", 12, -1.0, "TERMOSUL")]
    sold = dashboards.fleet_capex(balances, fleet[0]).where("status = 'SOLD'").collect()
    assert [(r.via_plate, r.company, r.selling_value) for r in sold] == [("CC-00-CC", "TERMOSUL", 5000.0)]


def test_opex(fleet):
    found = {(r.mov_plate, str(r.mov_movement_date), r.mov_movement_time): r
             for r in dashboards.fleet_opex(*fleet).collect()}
    first, second = found["AA-00-AA", "2019-11-05", "08:00:00"], found["AA-00-AA", "2019-11-05", "19:00:00"]
    assert found["AA-00-AA", "2019-07-01", "10:00:00"].days_since_last_movement == -1
    assert (first.days_since_last_movement, second.days_since_last_movement) == (127, 0)
    assert (first.eur_liter, first.km_in_quarter, first.plate_quarter) == (1.5, 500.0, "AA-00-AA_2019Q4")
    assert second.reduced_mov_type == "MAINTENANCE"


def test_cost_per_km(fleet):
    found = {r.via_plate: r for r in dashboards.cost_per_km(*fleet).collect()}
    assert sorted(found) == ["AA-00-AA", "BB-00-BB"]
    car = found["AA-00-AA"]
    assert (car.via_company, car.number_repairs) == ("NORTEVIA GERAÇÃO", 1.0)
    assert car.cost_km_total == pytest.approx(175.0 / car.done_kms * 1000)
    assert car.cost_km_maintenance == pytest.approx(100.0 / car.done_kms * 1000)


def test_forecast_counts_active_vehicles(fleet):
    found = dashboards.replacement_forecast(fleet[0]).collect()
    assert len(found) == 24 and {r.company for r in found} == {"NORTEVIA GERAÇÃO", None}


def test_only_whole_lengths_add_bytes(spark):
    """The events are made up."""
    lengths = [("120.5", "100"), ("120.5", "100"), ("1.2e2", "100"), ("120.0", "110"), ('"9"', "1")]
    rows = [('{"user": "u", "server_name": "s", "length": {"new": %s, "old": %s}}' % pair,) for pair in lengths]
    row = edits_per_user(spark.createDataFrame(rows, "data string")).first()
    assert (row.edits, row.bytes_added) == (5, 30)
