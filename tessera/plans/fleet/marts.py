"""Per-plate and per-period fleet marts over the cleaned sources.

Design rules for scale:

* "Newest row per plate" is a ``max`` aggregate over a struct, never a sort of a
  plate's rows, so a plate with a very large share of rows is combined map-side.
* Table-wide scalars (latest date, window start) are scalar subqueries.
* Gaps between events are computed on aggregated (plate, day) rows, whose
  number per plate is bounded by the calendar, not by the plate's row count.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import (minutes_between_times, shift_year_month, trimester_label,
                                     year_month_text)
from tessera.functions.numeric import estimate_km
from tessera.operators.ranking import ranked_top
from tessera.operators.windows import global_row_number
from tessera.plans.fleet.cleaning import (
    CLEAN_MOVEMENTS_CTE, CLEAN_VEHICLES_CTE, LOCATION_SUFFIX, REFUEL, TOLL, is_active,
    newest_register_rows, read_clean_movements, read_clean_vehicles)
from tessera.sources.tables import read_table

FILTER_COLUMNS = ["via_status", "via_category", "via_fuel", "via_attribution", "via_cost_center",
                  "via_company", "via_classification", "via_city", "via_brand"]


def fleet_filters(vehicles: DataFrame) -> DataFrame:
    """One row per plate with its newest cleaned attributes (dashboard slicers)."""
    return newest_register_rows(vehicles, FILTER_COLUMNS)


def join_plates(movements: DataFrame, plates: DataFrame, how: str = "left",
                slots: int = 16) -> DataFrame:
    """Join movements to one row per plate with every plate's movements dealt to ``slots`` tasks.

    The slot comes from the movement's date and time, and each plate's row is repeated per
    slot, so a plate with a large share of the movements is not gathered in one task.
    """
    when = [c for c in ("mov_movement_date", "mov_movement_time", "mov_total_net_price")
            if c in movements.columns]
    dealt = movements.withColumn("_slot", F.pmod(F.hash(*when), F.lit(slots)))
    copies = plates.withColumn("_plate_slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    return dealt.join(copies, (dealt.mov_plate == copies.via_plate)
                      & (dealt["_slot"] == copies["_plate_slot"]), how).drop("_slot", "_plate_slot")


def movement_vehicle_attributes(movements: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Every cleaned movement with fuel, attribution and category of its plate's newest row."""
    attrs = newest_register_rows(vehicles, ["via_fuel", "via_attribution", "via_category"])
    moves = movements.select("mov_plate", "mov_movement_date", "mov_movement_type",
                             "mov_total_net_price")
    joined = join_plates(moves, attrs)
    return joined.select("mov_plate", "mov_movement_date", "mov_movement_type",
                         "mov_total_net_price", "via_fuel", "via_attribution", "via_category")


def plate_activity(vehicles: DataFrame) -> DataFrame:
    """(plate, snapshot_date, active): active if any of the plate's rows there is active."""
    return (vehicles.where(F.col("snapshot_date").isNotNull())
            .groupBy("via_plate", "snapshot_date")
            .agg(F.bool_or(is_active()).alias("active")))


def with_previous_activity(per_snapshot: DataFrame, active: str = "active",
                           out: str = "previous_active") -> DataFrame:
    """Add the plate's activity at the calendar's previous snapshot date.

    ``per_snapshot`` has one row per (via_plate, snapshot_date).  The calendar
    is its distinct snapshot dates; a plate without a row at the previous date
    (or a first date) counts as inactive there.  The window runs over a plate's
    snapshots (bounded by the calendar), and the calendar itself is broadcast.
    """
    calendar = (per_snapshot.select("snapshot_date").distinct()
                .withColumn("_prev_date", F.lag("snapshot_date").over(Window.orderBy("snapshot_date"))))
    by_plate = Window.partitionBy("via_plate").orderBy("snapshot_date")
    rows = (per_snapshot
            .withColumn("_lag_date", F.lag("snapshot_date").over(by_plate))
            .withColumn("_lag_active", F.lag(active).over(by_plate))
            # bounded: one row per distinct snapshot date (a month-end calendar)
            .join(F.broadcast(calendar), "snapshot_date"))
    previous = F.when(
        F.col("_prev_date").isNotNull() & (F.col("_lag_date") == F.col("_prev_date")),
        F.col("_lag_active")).otherwise(F.lit(False))
    return rows.withColumn(out, previous).drop("_prev_date", "_lag_date", "_lag_active")


def fleet_entries_exits(vehicles: DataFrame) -> DataFrame:
    """+1 when a plate becomes active, -1 when it stops, against the previous global snapshot.

    The previous state is the plate's activity at the calendar's previous
    snapshot date; a plate absent there counts as inactive.
    """
    rows = with_previous_activity(plate_activity(vehicles))
    prev_active = F.col("previous_active")
    change = (F.when(F.col("active") & ~prev_active, F.lit(1))
              .when(~F.col("active") & prev_active, F.lit(-1)))
    return (rows.withColumn("change", change.cast("int"))
            .where(F.col("change").isNotNull())
            .select("via_plate", "snapshot_date", "change"))


def active_plates_per_snapshot(vehicles: DataFrame) -> DataFrame:
    """Distinct active plates per snapshot date (0 when none is active)."""
    return (vehicles.where(F.col("snapshot_date").isNotNull())
            .groupBy("snapshot_date")
            .agg(F.count_distinct(F.when(is_active(), F.col("via_plate"))).alias("active_plates")))


def fleet_growth(vehicles: DataFrame, offset: int = 12) -> DataFrame:
    """Active plates per snapshot and the change against ``offset`` snapshots earlier.

    The window runs over one row per snapshot date, so its single partition
    holds at most a few hundred rows whatever the fleet size.
    """
    per_date = active_plates_per_snapshot(vehicles)
    base = F.lag("active_plates", offset).over(Window.orderBy("snapshot_date"))
    growth = F.when(base != 0, F.bround((F.col("active_plates") - base) / base, 2))
    return per_date.select("snapshot_date", "active_plates", growth.cast("double").alias("growth"))


def counted_headcount(roster: DataFrame) -> DataFrame:
    """Distinct counted employees ('Sim' exactly) per roster month."""
    return (roster.groupBy("cad_year", "cad_month")
            .agg(F.count_distinct(F.when(F.col("cad_headcount") == "Sim",
                                         F.col("cad_colaborador_num"))).alias("headcount")))


def vehicles_per_employee(raw_vehicles: DataFrame, roster: DataFrame) -> DataFrame:
    """Active plates per counted employee for every roster month."""
    heads = counted_headcount(roster)
    fleet = (raw_vehicles.where(is_active())
             .groupBy(F.col("via_year").alias("cad_year"), F.col("via_month").alias("cad_month"))
             .agg(F.count_distinct("via_plate").alias("active_vehicles")))
    joined = heads.join(fleet, ["cad_year", "cad_month"], "left")
    vehicles = F.coalesce(F.col("active_vehicles"), F.lit(0)).cast("bigint")
    ratio = F.when(F.col("headcount") != 0, F.bround(vehicles / F.col("headcount"), 2))
    return joined.select("cad_year", "cad_month", "headcount", vehicles.alias("active_vehicles"),
                         ratio.cast("double").alias("ratio"))


def monthly_fleet_cost(movements: DataFrame) -> DataFrame:
    """Spend, movement count and refuel litres per month, owner company and category."""
    litres = F.when(F.col("mov_movement_type") == REFUEL, F.col("mov_quantity"))
    return (movements.groupBy(F.trunc("mov_movement_date", "month").alias("month"),
                              "mov_owner_company", "mov_movement_category")
            .agg(F.count(F.lit(1)).alias("n_movements"),
                 F.coalesce(F.sum("mov_total_net_price"), F.lit(0.0)).alias("spend"),
                 F.coalesce(F.sum(litres), F.lit(0.0)).alias("litres")))


def plate_quarter_odometer(movements: DataFrame) -> DataFrame:
    """Odometer range per plate and calendar quarter (zero and NULL readings ignored)."""
    reading = F.when(F.col("mov_kms") != 0, F.col("mov_kms"))
    out = (movements.groupBy("mov_plate", F.year("mov_movement_date").alias("year"),
                             F.quarter("mov_movement_date").alias("quarter"))
           .agg(F.count(F.lit(1)).alias("n_movements"),
                F.min(reading).alias("km_min"), F.max(reading).alias("km_max")))
    return out.withColumn("km_range", F.col("km_max") - F.col("km_min"))


def trailing_year(movements: DataFrame, days: int = 365) -> DataFrame:
    """Movements dated on or after the greatest movement date minus ``days``."""
    start = movements.select(F.date_sub(F.max("mov_movement_date"), days)).scalar()
    return movements.where(F.col("mov_movement_date") >= start)


def vehicle_km_estimate(movements: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per registered plate: refuel litres of the trailing year and the km they imply."""
    window = trailing_year(movements).where(F.col("mov_movement_type") == REFUEL)
    litres = window.groupBy(F.col("mov_plate").alias("via_plate")).agg(
        F.sum("mov_quantity").alias("liters"))
    plates = newest_register_rows(vehicles, ["via_cc_voltage", "via_gross_weight"])
    joined = plates.join(litres, "via_plate", "left").withColumn(
        "liters", F.coalesce(F.col("liters"), F.lit(0.0)))
    done = estimate_km("liters", "via_cc_voltage", "via_gross_weight")
    return joined.select("via_plate", "liters", done.alias("done_kms"))


def km_refit_sample(movements: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per plate: odometer distance y, litres L, cc and weight for the coefficient refit."""
    window = trailing_year(movements).where(F.col("mov_movement_type") == REFUEL)
    reading = F.when(F.col("mov_kms") != 0, F.col("mov_kms"))
    per_plate = window.groupBy(F.col("mov_plate").alias("via_plate")).agg(
        F.count(reading).alias("_n"),
        (F.max(reading) - F.min(reading)).alias("y"),
        F.sum("mov_quantity").alias("L"))
    plates = (newest_register_rows(vehicles, ["via_cc_voltage", "via_gross_weight"])
              .where((F.col("via_cc_voltage") > 0) & (F.col("via_gross_weight") > 0)))
    return (per_plate.where(F.col("_n") >= 2)
            .join(plates, "via_plate")
            .select("via_plate", "y", "L", F.col("via_cc_voltage").alias("cc"),
                    F.col("via_gross_weight").alias("w")))


def km_coefficient_refit(movements: DataFrame, vehicles: DataFrame, min_plates: int = 3) -> DataFrame:
    """Least-squares refit of y = L * (a - b*cc - c*w) over the fleet's plates.

    The normal equations need only 3x3 + 3 sums, computed by one distributed
    aggregate; the driver solves the 3x3 system (after scaling the columns,
    which keeps the solve well conditioned).
    """
    sample = km_refit_sample(movements, vehicles).where(F.col("L").isNotNull())
    x = [F.col("L"), -F.col("L") * F.col("cc"), -F.col("L") * F.col("w")]
    sums = [F.count(F.lit(1)).alias("n")]
    for i in range(3):
        for j in range(i, 3):
            sums.append(F.sum(x[i] * x[j]).alias(f"xx{i}{j}"))
        sums.append(F.sum(x[i] * F.col("y")).alias(f"xy{i}"))
    row = sample.agg(*sums).first()
    n = int(row["n"] or 0)
    if n < min_plates:
        raise ValueError(f"the refit needs at least {min_plates} plates, found {n}")
    xtx = np.zeros((3, 3))
    for i in range(3):
        for j in range(i, 3):
            xtx[i, j] = xtx[j, i] = row[f"xx{i}{j}"]
    xty = np.array([row[f"xy{i}"] for i in range(3)], dtype=float)
    scale = np.sqrt(np.diag(xtx))
    scale[scale == 0] = 1.0
    solution = np.linalg.solve(xtx / np.outer(scale, scale), xty / scale) / scale
    a, b, c = (float(v) for v in solution)
    spark = movements.sparkSession
    return spark.createDataFrame([(a, b, c, n)], "a double, b double, c double, n_plates bigint")


def toll_times(movements: DataFrame) -> DataFrame:
    """Toll movements with minutes from entry to exit (wrapping midnight) and a route label."""
    tolls = movements.where(F.col("mov_movement_type") == TOLL)
    exit_col = F.col("mov_exit")
    exit_clean = F.when(exit_col.endswith(LOCATION_SUFFIX),
                        F.expr(f"substr(mov_exit, 1, char_length(mov_exit) - {len(LOCATION_SUFFIX)})")
                        ).otherwise(exit_col)
    return (tolls.withColumn("mov_exit", exit_clean)
            .withColumn("diff", minutes_between_times("mov_movement_time", "mov_exit_time"))
            .withColumn("entry_exit", F.concat(F.lit("De "), F.col("mov_movement_description"),
                                               F.lit(" para "), F.col("mov_exit")))
            .select("mov_plate", "mov_movement_date", "mov_movement_description", "mov_exit",
                    "mov_movement_time", "mov_exit_time", "diff", "entry_exit",
                    "mov_total_net_price"))


def top_toll_routes(movements: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest toll routes with trips, spend and average minutes."""
    routes = (toll_times(movements).groupBy("entry_exit")
              .agg(F.count(F.lit(1)).alias("trips"),
                   F.sum("mov_total_net_price").alias("spend"),
                   F.avg("diff").alias("avg_minutes")))
    top = ranked_top(routes, [F.col("trips").desc(), F.col("entry_exit").asc()], k)
    return top.select("rank", "entry_exit", "trips", "spend", "avg_minutes")


def refuel_intervals(movements: DataFrame) -> DataFrame:
    """Days since the same plate's previous refuel, for every refuel (repeats kept).

    Refuels are ordered per plate by date, time (NULL first), price and litres.
    Only the first refuel of a (plate, day) can be more than 0 days after its
    predecessor, so the work splits into:

    1. identical refuels collapsed with a count (a map-side aggregate);
    2. per (plate, day): the first refuel tuple, and the gap to the plate's
       previous refuel day (a window over at most one row per calendar day);
    3. each tuple expanded back to its count of rows, the first of the day
       carrying the gap and every other row 0.
    """
    cols = ["mov_plate", "mov_movement_date", "mov_movement_time", "mov_total_net_price",
            "mov_quantity"]
    refuels = movements.where(F.col("mov_movement_type") == REFUEL).select(*cols)
    tuples = refuels.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    order_key = F.struct("mov_movement_time", "mov_total_net_price", "mov_quantity")
    days = (tuples.groupBy("mov_plate", "mov_movement_date")
            .agg(F.min(order_key).alias("_first")))
    by_plate = Window.partitionBy("mov_plate").orderBy("mov_movement_date")
    prev = F.lag("mov_movement_date").over(by_plate)
    days = days.withColumn("_gap", F.when(prev.isNull(), F.lit(-1))
                           .otherwise(F.datediff("mov_movement_date", prev)))
    joined = tuples.join(days, ["mov_plate", "mov_movement_date"])
    is_first = order_key.eqNullSafe(F.col("_first"))
    gaps = F.when(is_first,
                  F.concat(F.array(F.col("_gap")), F.array_repeat(F.lit(0), (F.col("_n") - 1).cast("int"))))
    gaps = gaps.otherwise(F.array_repeat(F.lit(0), F.col("_n").cast("int")))
    exploded = joined.select(*cols, F.explode(gaps).alias("_days"))
    return exploded.select(*cols, F.col("_days").cast("int").alias("days_since_previous"))


VEHICLE_DETAIL_SOURCES = {
    "brand": "via_brand", "model": "via_model", "category": "via_category",
    "classification": "via_classification", "attribution": "via_attribution",
    "via_co2_emissions": "via_co2_emissions", "fuel": "via_fuel", "city": "via_city",
    "date_of_registration": "via_date_of_registration", "cost_center": "via_cost_center",
    "owner_company": "via_company", "cc_voltage": "via_cc_voltage",
    "gross_weight": "via_gross_weight", "status": "via_status", "years_old": "years_old",
}


def vehicle_details(movements: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Newest register data per plate joined to all its cleaned movements."""
    newest = newest_register_rows(vehicles, list(dict.fromkeys(VEHICLE_DETAIL_SOURCES.values())))
    maxima = vehicles.groupBy("via_plate").agg(
        F.max("via_acquisition_value").alias("acquisition_value"),
        F.max("via_total_kms").alias("total_kms"))
    plates = newest.join(maxima, "via_plate").select(
        "via_plate", *[F.col(src).alias(dst) for dst, src in VEHICLE_DETAIL_SOURCES.items()],
        "acquisition_value", "total_kms")
    moves = movements.select("mov_plate", "mov_movement_date", "mov_total_net_price",
                             "mov_quantity", "mov_movement_type")
    idle = plates.join(moves.select("mov_plate").distinct(), F.col("via_plate") == F.col("mov_plate"),
                       "left_anti")
    joined = join_plates(moves, plates, "inner").unionByName(idle, allowMissingColumns=True)
    km = F.when(F.col("mov_movement_type") == REFUEL,
                estimate_km("mov_quantity", "cc_voltage", "gross_weight", fallback=None)
                ).otherwise(F.lit(0.0))
    return joined.select(
        "via_plate", "brand", "model", "category", "classification", "attribution",
        "via_co2_emissions", "fuel", "city", "date_of_registration", "acquisition_value",
        "cost_center", "total_kms", "owner_company", "cc_voltage", "gross_weight", "status",
        "years_old", "mov_plate", "mov_movement_date", "mov_total_net_price", "mov_quantity",
        "mov_movement_type", trimester_label("mov_movement_date").alias("trimester"),
        km.alias("km_driven"),
        F.concat(F.col("category"), F.lit("_"), F.col("classification")).alias(
            "category_classification"))


def snapshot_duplicate_keys(raw_vehicles: DataFrame) -> DataFrame:
    """(plate, year, month) keys present on two or more register rows."""
    return (raw_vehicles.groupBy("via_plate", "via_year", "via_month")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def movement_unknown_plates(raw_movements: DataFrame, raw_vehicles: DataFrame) -> DataFrame:
    """Movement plates the register never lists, with their movement counts.

    Movements are counted per plate first (map-side), so the anti join sees
    one row per plate rather than every movement.
    """
    counts = (raw_movements.where(F.col("mov_plate").isNotNull())
              .groupBy("mov_plate").agg(F.count(F.lit(1)).alias("n_movements")))
    known = raw_vehicles.select(F.col("via_plate").alias("mov_plate")).distinct()
    return counts.join(known, "mov_plate", "left_anti")


def registration_leap_years(raw_vehicles: DataFrame) -> DataFrame:
    """Per registration year: leap flag, February's length and distinct plates registered."""
    from tessera.functions.dates import february_days
    years = (raw_vehicles.where(F.col("via_date_of_registration").isNotNull())
             .groupBy(F.year("via_date_of_registration").alias("year"))
             .agg(F.count_distinct("via_plate").alias("n_plates")))
    feb = february_days("year")
    return years.select("year", (feb == 29).alias("is_leap"), feb.alias("february_days"),
                        "n_plates")


def headcount_cohort_window(roster: DataFrame, months_back: int = 12) -> DataFrame:
    """Per roster month: the 12-month window ending the month before, with its headcount.

    Each counted (month, employee) pair is sent to the ``months_back`` later
    months whose window contains it (a fixed fan-out), then employees are
    counted distinctly per target month.
    """
    months = roster.select("cad_year", "cad_month").distinct().withColumn(
        "ym", year_month_text("cad_year", "cad_month"))
    counted = (roster.where(F.col("cad_headcount") == "Sim")
               .select(year_month_text("cad_year", "cad_month").alias("_src"),
                       "cad_colaborador_num").distinct())
    spread = counted.select(
        F.explode(F.transform(F.sequence(F.lit(1), F.lit(months_back)),
                              lambda k: shift_year_month(F.col("_src"), k))).alias("ym"),
        "cad_colaborador_num")
    heads = spread.groupBy("ym").agg(F.count_distinct("cad_colaborador_num").alias("headcount"))
    return (months.join(heads, "ym", "left")
            .select("ym", shift_year_month("ym", -months_back).alias("window_start"),
                    shift_year_month("ym", -1).alias("window_end"),
                    F.coalesce(F.col("headcount"), F.lit(0)).cast("bigint").alias("headcount")))


REQUIRED_VEHICLE_COLUMNS = ["via_plate", "via_status", "via_fuel", "via_attribution",
                            "via_date_of_registration", "via_total_kms"]


def movement_row_numbers(raw_movements: DataFrame) -> DataFrame:
    """All movements numbered 1..n in (date, plate, time, type, price) order, NULLs last."""
    cols = ["mov_movement_date", "mov_plate", "mov_movement_time", "mov_movement_type",
            "mov_total_net_price"]
    numbered = global_row_number(raw_movements.select(*cols),
                                 [F.col(c).asc_nulls_last() for c in cols], "row_no")
    return numbered.select("row_no", *cols)


# Jobs over a data folder ------------------------------------------------------

def query_fleet_filters(spark: SparkSession, root: str) -> DataFrame:
    """One row per plate with its newest cleaned attributes (dashboard slicers)."""
    return fleet_filters(read_clean_vehicles(spark, root))


def query_movement_vehicle_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned movement with its plate's newest fuel, attribution and category."""
    return movement_vehicle_attributes(read_clean_movements(spark, root),
                                       read_clean_vehicles(spark, root))


def query_fleet_entries_exits(spark: SparkSession, root: str) -> DataFrame:
    """+1 / -1 when a plate enters or leaves the active fleet, against the previous snapshot."""
    return fleet_entries_exits(read_clean_vehicles(spark, root))


def query_fleet_growth(spark: SparkSession, root: str) -> DataFrame:
    """Active plates per snapshot and the change against twelve snapshots earlier."""
    return fleet_growth(read_clean_vehicles(spark, root))


def query_vehicles_per_employee(spark: SparkSession, root: str) -> DataFrame:
    """Per roster month: counted headcount, active vehicles and vehicles per employee."""
    return vehicles_per_employee(read_table(spark, root, "vehicle_snapshots"),
                                 read_table(spark, root, "staff_roster"))


def query_monthly_fleet_cost(spark: SparkSession, root: str) -> DataFrame:
    """Spend, movement count and refuel litres per month, owner company and category."""
    return monthly_fleet_cost(read_clean_movements(spark, root))


def query_plate_quarter_odometer(spark: SparkSession, root: str) -> DataFrame:
    """Odometer range per plate and calendar quarter."""
    return plate_quarter_odometer(read_clean_movements(spark, root))


def query_vehicle_km_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Per plate: refuel litres of the trailing year and the km they imply."""
    return vehicle_km_estimate(read_clean_movements(spark, root), read_clean_vehicles(spark, root))


def query_km_coefficient_refit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares refit of the litres-to-km coefficients on the fleet's odometers."""
    return km_coefficient_refit(read_clean_movements(spark, root), read_clean_vehicles(spark, root))


def query_toll_times(spark: SparkSession, root: str) -> DataFrame:
    """Toll movements with minutes from entry to exit and a route label."""
    return toll_times(read_clean_movements(spark, root)).drop("mov_total_net_price")


def query_top_toll_routes(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest toll routes with trips, spend and average minutes."""
    return top_toll_routes(read_clean_movements(spark, root))


def query_refuel_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Days since the same plate's previous refuel, for every refuel."""
    return refuel_intervals(read_clean_movements(spark, root))


def query_vehicle_details(spark: SparkSession, root: str) -> DataFrame:
    """Newest register data per plate joined to all its cleaned movements."""
    return vehicle_details(read_clean_movements(spark, root), read_clean_vehicles(spark, root))


def query_snapshot_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Register keys (plate, year, month) present on more than one row."""
    return snapshot_duplicate_keys(read_table(spark, root, "vehicle_snapshots"))


def query_movement_unknown_plates(spark: SparkSession, root: str) -> DataFrame:
    """Movement plates the register never lists, with movement counts."""
    return movement_unknown_plates(read_table(spark, root, "fleet_movements"),
                                   read_table(spark, root, "vehicle_snapshots"))


def query_vehicle_required_fields(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the register's required columns, OK/NOK per column."""
    from tessera.operators.quality import null_counts
    return null_counts(read_table(spark, root, "vehicle_snapshots"), REQUIRED_VEHICLE_COLUMNS)


def query_registration_leap_years(spark: SparkSession, root: str) -> DataFrame:
    """Per registration year: leap flag, February's length and plates registered."""
    return registration_leap_years(read_table(spark, root, "vehicle_snapshots"))


def query_headcount_cohort_window(spark: SparkSession, root: str) -> DataFrame:
    """Per roster month: the twelve-month window before it and its counted headcount."""
    return headcount_cohort_window(read_table(spark, root, "staff_roster"))


def query_movement_row_numbers(spark: SparkSession, root: str) -> DataFrame:
    """All raw movements numbered 1..n in one global order."""
    return movement_row_numbers(read_table(spark, root, "fleet_movements"))


# Expected-result SQL (DuckDB) ------------------------------------------------------



_NEWEST_CTE = """
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY via_plate
                                 ORDER BY snapshot_date DESC, via_modified DESC NULLS LAST) AS rn
    FROM clean_vehicles) WHERE rn = 1
)"""
_BOTH = "WITH " + CLEAN_MOVEMENTS_CTE + "," + CLEAN_VEHICLES_CTE + "," + _NEWEST_CTE

FLEET_FILTERS_SQL = "WITH " + CLEAN_VEHICLES_CTE + "," + _NEWEST_CTE + """
SELECT via_plate, via_status, via_category, via_fuel, via_attribution, via_cost_center,
       via_company, via_classification, via_city, via_brand FROM newest
"""

MOVEMENT_VEHICLE_ATTRIBUTES_SQL = _BOTH + """
SELECT m.mov_plate, m.mov_movement_date, m.mov_movement_type, m.mov_total_net_price,
       n.via_fuel, n.via_attribution, n.via_category
FROM clean_movements m LEFT JOIN newest n ON n.via_plate = m.mov_plate
"""

FLEET_ENTRIES_EXITS_SQL = "WITH " + CLEAN_VEHICLES_CTE + """,
act AS (
  SELECT via_plate, snapshot_date,
         bool_or(coalesce(via_status IN ('OPERACIONAL', 'IMOB. POR ACIDENTE'), false)) AS active
  FROM clean_vehicles WHERE snapshot_date IS NOT NULL GROUP BY ALL),
cal AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
        FROM (SELECT DISTINCT snapshot_date FROM act)),
st AS (
  SELECT a.via_plate, a.snapshot_date, a.active, coalesce(p.active, false) AS prev_active
  FROM act a JOIN cal c ON c.snapshot_date = a.snapshot_date
  LEFT JOIN act p ON p.via_plate = a.via_plate AND p.snapshot_date = c.prev_date)
SELECT via_plate, snapshot_date,
       CAST(CASE WHEN active AND NOT prev_active THEN 1 ELSE -1 END AS INTEGER) AS change
FROM st WHERE active <> prev_active
"""

FLEET_GROWTH_SQL = "WITH " + CLEAN_VEHICLES_CTE + """,
d AS (
  SELECT snapshot_date,
         count(DISTINCT CASE WHEN via_status IN ('OPERACIONAL', 'IMOB. POR ACIDENTE')
                             THEN via_plate END)::BIGINT AS active_plates
  FROM clean_vehicles WHERE snapshot_date IS NOT NULL GROUP BY snapshot_date),
b AS (SELECT *, lag(active_plates, 12) OVER (ORDER BY snapshot_date) AS base FROM d)
SELECT snapshot_date, active_plates,
       CASE WHEN base <> 0 THEN round_even((active_plates - base) / base::DOUBLE, 2) END AS growth
FROM b
"""

VEHICLES_PER_EMPLOYEE_SQL = """
WITH h AS (
  SELECT cad_year, cad_month,
         count(DISTINCT CASE WHEN cad_headcount = 'Sim' THEN cad_colaborador_num END)::BIGINT AS headcount
  FROM staff_roster GROUP BY ALL),
v AS (
  SELECT via_year, via_month, count(DISTINCT via_plate)::BIGINT AS n
  FROM vehicle_snapshots WHERE via_status IN ('OPERACIONAL', 'IMOB. POR ACIDENTE') GROUP BY ALL)
SELECT h.cad_year, h.cad_month, h.headcount, coalesce(v.n, 0)::BIGINT AS active_vehicles,
       CASE WHEN h.headcount <> 0 THEN round_even(coalesce(v.n, 0) / h.headcount::DOUBLE, 2) END AS ratio
FROM h LEFT JOIN v ON v.via_year = h.cad_year AND v.via_month = h.cad_month
"""

MONTHLY_FLEET_COST_SQL = "WITH " + CLEAN_MOVEMENTS_CTE + """
SELECT date_trunc('month', mov_movement_date)::DATE AS month, mov_owner_company, mov_movement_category,
       count(*)::BIGINT AS n_movements,
       coalesce(sum(mov_total_net_price), 0)::DOUBLE AS spend,
       coalesce(sum(CASE WHEN mov_movement_type = 'ABASTECIMENTO' THEN mov_quantity END), 0)::DOUBLE AS litres
FROM clean_movements GROUP BY ALL
"""

PLATE_QUARTER_ODOMETER_SQL = "WITH " + CLEAN_MOVEMENTS_CTE + """
SELECT mov_plate, year(mov_movement_date)::INTEGER AS year, quarter(mov_movement_date)::INTEGER AS quarter,
       count(*)::BIGINT AS n_movements,
       min(CASE WHEN mov_kms <> 0 THEN mov_kms END) AS km_min,
       max(CASE WHEN mov_kms <> 0 THEN mov_kms END) AS km_max,
       max(CASE WHEN mov_kms <> 0 THEN mov_kms END) - min(CASE WHEN mov_kms <> 0 THEN mov_kms END) AS km_range
FROM clean_movements GROUP BY ALL
"""

VEHICLE_KM_ESTIMATE_SQL = _BOTH + """,
w AS (
  SELECT mov_plate, sum(mov_quantity) AS liters FROM clean_movements
  WHERE mov_movement_type = 'ABASTECIMENTO'
    AND mov_movement_date >= (SELECT max(mov_movement_date) FROM clean_movements) - INTERVAL 365 DAY
  GROUP BY mov_plate),
j AS (
  SELECT n.via_plate, coalesce(w.liters, 0)::DOUBLE AS liters, n.via_cc_voltage AS cc, n.via_gross_weight AS wt
  FROM newest n LEFT JOIN w ON w.mov_plate = n.via_plate)
SELECT via_plate, liters,
       CASE WHEN liters * (21.4111935 - 0.000215275095 * cc - 0.00403502335 * wt) <= 0 THEN liters * 13
            ELSE liters * (21.4111935 - 0.000215275095 * cc - 0.00403502335 * wt) END AS done_kms
FROM j
"""

_TOLLS_CTE = """
tolls AS (
  SELECT mov_plate, mov_movement_date, mov_movement_description,
         CASE WHEN suffix(mov_exit, ', Portugal') THEN mov_exit[1:length(mov_exit) - 10] ELSE mov_exit END AS mov_exit,
         mov_movement_time, mov_exit_time,
         CASE WHEN regexp_matches(mov_movement_time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
               AND regexp_matches(mov_exit_time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
              THEN (((epoch(CAST(mov_exit_time AS TIME)) - epoch(CAST(mov_movement_time AS TIME))) % 86400 + 86400) % 86400) / 60.0
         END AS diff,
         mov_total_net_price
  FROM clean_movements WHERE mov_movement_type = 'PORTAGEM')"""

TOLL_TIMES_SQL = "WITH " + CLEAN_MOVEMENTS_CTE + "," + _TOLLS_CTE + """
SELECT mov_plate, mov_movement_date, mov_movement_description, mov_exit, mov_movement_time,
       mov_exit_time, diff, 'De ' || mov_movement_description || ' para ' || mov_exit AS entry_exit
FROM tolls
"""

TOP_TOLL_ROUTES_SQL = "WITH " + CLEAN_MOVEMENTS_CTE + "," + _TOLLS_CTE + """,
r AS (
  SELECT 'De ' || mov_movement_description || ' para ' || mov_exit AS entry_exit,
         count(*)::BIGINT AS trips, sum(mov_total_net_price) AS spend, avg(diff) AS avg_minutes
  FROM tolls GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, entry_exit) AS INTEGER) AS rank,
       entry_exit, trips, spend, avg_minutes
FROM r ORDER BY trips DESC, entry_exit LIMIT 10
"""

REFUEL_INTERVALS_SQL = "WITH " + CLEAN_MOVEMENTS_CTE + """
SELECT mov_plate, mov_movement_date, mov_movement_time, mov_total_net_price, mov_quantity,
       CAST(coalesce(mov_movement_date - lag(mov_movement_date) OVER (
         PARTITION BY mov_plate ORDER BY mov_movement_date, mov_movement_time NULLS FIRST,
                                         mov_total_net_price NULLS FIRST, mov_quantity NULLS FIRST), -1) AS INTEGER)
         AS days_since_previous
FROM clean_movements WHERE mov_movement_type = 'ABASTECIMENTO'
"""

VEHICLE_DETAILS_SQL = _BOTH + """,
mx AS (SELECT via_plate, max(via_acquisition_value) AS acquisition_value, max(via_total_kms) AS total_kms
       FROM clean_vehicles GROUP BY via_plate)
SELECT n.via_plate, n.via_brand AS brand, n.via_model AS model, n.via_category AS category,
       n.via_classification AS classification, n.via_attribution AS attribution, n.via_co2_emissions,
       n.via_fuel AS fuel, n.via_city AS city, n.via_date_of_registration AS date_of_registration,
       mx.acquisition_value, n.via_cost_center AS cost_center, mx.total_kms,
       n.via_company AS owner_company, n.via_cc_voltage AS cc_voltage, n.via_gross_weight AS gross_weight,
       n.via_status AS status, n.years_old,
       m.mov_plate, m.mov_movement_date, m.mov_total_net_price, m.mov_quantity, m.mov_movement_type,
       quarter(m.mov_movement_date)::VARCHAR || 'T' AS trimester,
       CASE WHEN m.mov_movement_type = 'ABASTECIMENTO'
            THEN m.mov_quantity * (21.4111935 - 0.000215275095 * n.via_cc_voltage - 0.00403502335 * n.via_gross_weight)
            ELSE 0.0 END AS km_driven,
       n.via_category || '_' || n.via_classification AS category_classification
FROM newest n JOIN mx ON mx.via_plate = n.via_plate
LEFT JOIN clean_movements m ON m.mov_plate = n.via_plate
"""

SNAPSHOT_DUPLICATE_KEYS_SQL = """
SELECT via_plate, via_year, via_month, count(*)::BIGINT AS n
FROM vehicle_snapshots GROUP BY ALL HAVING count(*) > 1
"""

MOVEMENT_UNKNOWN_PLATES_SQL = """
SELECT mov_plate, count(*)::BIGINT AS n_movements FROM fleet_movements m
WHERE mov_plate IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM vehicle_snapshots v WHERE v.via_plate = m.mov_plate)
GROUP BY mov_plate
"""

VEHICLE_REQUIRED_FIELDS_SQL = """
SELECT column_name, n_null, CASE WHEN n_null = 0 THEN 'OK' ELSE 'NOK' END AS status FROM (
  SELECT 'via_plate' AS column_name, count(*) FILTER (WHERE via_plate IS NULL)::BIGINT AS n_null FROM vehicle_snapshots
  UNION ALL SELECT 'via_status', count(*) FILTER (WHERE via_status IS NULL) FROM vehicle_snapshots
  UNION ALL SELECT 'via_fuel', count(*) FILTER (WHERE via_fuel IS NULL) FROM vehicle_snapshots
  UNION ALL SELECT 'via_attribution', count(*) FILTER (WHERE via_attribution IS NULL) FROM vehicle_snapshots
  UNION ALL SELECT 'via_date_of_registration', count(*) FILTER (WHERE via_date_of_registration IS NULL) FROM vehicle_snapshots
  UNION ALL SELECT 'via_total_kms', count(*) FILTER (WHERE via_total_kms IS NULL) FROM vehicle_snapshots)
"""

REGISTRATION_LEAP_YEARS_SQL = """
SELECT year(via_date_of_registration)::INTEGER AS year,
       (year(via_date_of_registration) % 4 = 0 AND (year(via_date_of_registration) % 100 <> 0
        OR year(via_date_of_registration) % 400 = 0)) AS is_leap,
       CASE WHEN year(via_date_of_registration) % 4 = 0 AND (year(via_date_of_registration) % 100 <> 0
        OR year(via_date_of_registration) % 400 = 0) THEN 29 ELSE 28 END::INTEGER AS february_days,
       count(DISTINCT via_plate)::BIGINT AS n_plates
FROM vehicle_snapshots WHERE via_date_of_registration IS NOT NULL GROUP BY 1, 2, 3
"""

HEADCOUNT_COHORT_WINDOW_SQL = """
WITH m AS (
  SELECT DISTINCT cad_year, cad_month,
         strftime(make_date(cad_year, cad_month, 1), '%Y%m') AS ym,
         strftime(make_date(cad_year, cad_month, 1) - INTERVAL 12 MONTH, '%Y%m') AS window_start,
         strftime(make_date(cad_year, cad_month, 1) - INTERVAL 1 MONTH, '%Y%m') AS window_end
  FROM staff_roster),
c AS (SELECT DISTINCT strftime(make_date(cad_year, cad_month, 1), '%Y%m') AS ym, cad_colaborador_num
      FROM staff_roster WHERE cad_headcount = 'Sim')
SELECT m.ym, m.window_start, m.window_end,
       count(DISTINCT c.cad_colaborador_num)::BIGINT AS headcount
FROM m LEFT JOIN c ON c.ym BETWEEN m.window_start AND m.window_end
GROUP BY m.ym, m.window_start, m.window_end
"""

MOVEMENT_ROW_NUMBERS_SQL = """
SELECT row_number() OVER (ORDER BY mov_movement_date NULLS LAST, mov_plate NULLS LAST,
                                   mov_movement_time NULLS LAST, mov_movement_type NULLS LAST,
                                   mov_total_net_price NULLS LAST)::BIGINT AS row_no,
       mov_movement_date, mov_plate, mov_movement_time, mov_movement_type, mov_total_net_price
FROM fleet_movements
"""

KM_COEFFICIENT_REFIT_SQL = "WITH " + CLEAN_MOVEMENTS_CTE + "," + CLEAN_VEHICLES_CTE + "," + _NEWEST_CTE + """,
w AS (SELECT * FROM clean_movements WHERE mov_movement_type = 'ABASTECIMENTO'
        AND mov_movement_date >= (SELECT max(mov_movement_date) FROM clean_movements) - INTERVAL 365 DAY),
p AS (SELECT mov_plate, count(CASE WHEN mov_kms <> 0 THEN 1 END) AS n,
             max(CASE WHEN mov_kms <> 0 THEN mov_kms END) - min(CASE WHEN mov_kms <> 0 THEN mov_kms END) AS y,
             sum(mov_quantity) AS l
      FROM w GROUP BY mov_plate),
s AS (SELECT p.y, p.l AS x1, -p.l * n.via_cc_voltage AS x2, -p.l * n.via_gross_weight AS x3
      FROM p JOIN newest n ON n.via_plate = p.mov_plate
      WHERE p.n >= 2 AND p.l IS NOT NULL AND n.via_cc_voltage > 0 AND n.via_gross_weight > 0),
m AS (SELECT count(*) AS k, sum(x1*x1) AS a11, sum(x1*x2) AS a12, sum(x1*x3) AS a13, sum(x2*x2) AS a22,
             sum(x2*x3) AS a23, sum(x3*x3) AS a33, sum(x1*y) AS b1, sum(x2*y) AS b2, sum(x3*y) AS b3 FROM s),
d AS (SELECT *, a11*(a22*a33 - a23*a23) - a12*(a12*a33 - a23*a13) + a13*(a12*a23 - a22*a13) AS det FROM m)
SELECT (b1*(a22*a33 - a23*a23) - a12*(b2*a33 - a23*b3) + a13*(b2*a23 - a22*b3)) / det AS a,
       (a11*(b2*a33 - b3*a23) - b1*(a12*a33 - a23*a13) + a13*(a12*b3 - b2*a13)) / det AS b,
       (a11*(a22*b3 - a23*b2) - a12*(a12*b3 - b2*a13) + b1*(a12*a23 - a22*a13)) / det AS c,
       k::BIGINT AS n_plates
FROM d
"""
