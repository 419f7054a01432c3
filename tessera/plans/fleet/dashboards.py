"""Dashboard marts of the fleet: status, balances, capex, opex, cost per km,
utilization, replacement forecast and financial scenarios, plus their publication.

Every per-plate figure is a map-side aggregate of the movements joined once to
the register rows; gaps between events use :func:`days_since_previous_many`,
whose windows never span all events of a plate.  Rules that depend on the raw fuel
and attribution labels (electric km, replacement policy, electric share) read
the ``*_raw`` columns kept by the register cleaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import day_part, trimester_label, years_between
from tessera.functions.numeric import (
    DAYS, KMS, KMS_QUARTER, KMS_SERVICE, REPAIRS_QUARTER, REPAIRS_SERVICE, YEARS, YEARS_SERVICE,
    bucketize, estimate_km, finite_or, safe_ratio)
from tessera.functions.text import clean_description
from tessera.operators.windows import days_since_previous_many
from tessera.plans.fleet.cleaning import (
    COMBUSTION, ELECTRIC, REFUEL, SERVICE, TOLL, is_active, newest_register_rows,
    read_clean_movements, read_clean_vehicles)
from tessera.plans.fleet.marts import fleet_growth, join_plates, with_previous_activity
from tessera.sources.tables import read_table

MAINTENANCE = ("SCHEDULED", "NO SCHEDULED", "TIRES")
INSURANCE = "SEGUROS"
SELLING_STATUSES = ("ENTREGUE À LEILOEIRA", "IDENTIFICADA PARA DO", "IMOB. PARA VENDA", "VENDIDA")
#: Weekday labels of the dashboards, Monday first.
WEEKDAYS = ("1. Segunda-feira", "2. Terça-feira", "3. Quarta-feira", "4. Quinta-feira",
            "5. Sexta-feira", "6. Sábado", "7. Domingo")
NO_ENTRIES_UNTIL = "2018-02-01"
KM_LIMIT, AGE_LIMIT = 250000, 8
MISSING_DATE = "1900-01-01"


def _latest_year_flag(c: str, df: DataFrame) -> Column:
    start = df.select(F.trunc(F.max(c), "year")).scalar()
    return F.coalesce(F.col(c) >= start, F.lit(False)).cast("double")


def plate_movement_stats(movements: DataFrame) -> DataFrame:
    """All-time per-plate movement counts, refuel dates and litres (one map-side aggregate)."""
    t = F.col("mov_movement_type")
    refuel = t == REFUEL
    return movements.groupBy(F.col("mov_plate").alias("via_plate")).agg(
        F.count_if(refuel).alias("number_abastecimentos"),
        F.count_if(t == "SCHEDULED").alias("number_sch_maintenance"),
        F.count_if(t == "NO SCHEDULED").alias("number_nosch_maintenance"),
        F.count_if(t == "TIRES").alias("number_tires"),
        F.count_if(t == TOLL).alias("number_tolls"),
        F.min(F.when(refuel, F.col("mov_movement_date"))).alias("first_abastecimento"),
        F.max(F.when(refuel, F.col("mov_movement_date"))).alias("last_abastecimento"),
        F.sum(F.when(refuel, F.col("mov_quantity"))).alias("liters_consumed"))


def fleet_status(vehicles: DataFrame, movements: DataFrame, roster: DataFrame,
                 headcount_month: tuple[int, int] = (2019, 9),
                 colab_change: float = -0.01) -> DataFrame:
    """Every active snapshot row with buckets, electric split, per-plate counts and fleet ratios."""
    active = vehicles.where(is_active())
    stats = plate_movement_stats(movements)
    rows = active.join(stats, "via_plate", "left")
    missing = F.lit(MISSING_DATE).cast("date")
    first = F.coalesce(F.col("first_abastecimento"), missing)
    last = F.coalesce(F.col("last_abastecimento"), missing)
    heads = roster.where((F.col("cad_headcount") == "Sim") & (F.col("cad_year") == headcount_month[0])
                         & (F.col("cad_month") == headcount_month[1]))
    n_heads = heads.select(F.count_distinct("cad_colaborador_num")).scalar()
    n_last = active.select(F.count_if("is_last_snapshot")).scalar()
    growth = fleet_growth(vehicles).select(F.max_by("growth", "snapshot_date")).scalar()
    electric_raw = F.col("via_fuel_raw") == "ENERGIA ELÉCTRICA"
    counts = ["number_abastecimentos", "number_sch_maintenance", "number_nosch_maintenance",
              "number_tires", "number_tolls"]
    return rows.select(
        "snapshot_date", "is_last_snapshot", "via_plate",
        bucketize("via_total_kms", KMS).alias("km_bucket"),
        bucketize("years_old", YEARS).alias("age_bucket"), "via_total_kms",
        F.when(electric_raw, F.col("via_total_kms")).otherwise(F.lit(0.0)).alias("electric_km"),
        F.when(electric_raw, F.lit(0.0)).otherwise(F.col("via_total_kms")).alias("non_electric_km"),
        "via_co2_emissions", "via_brand", "via_city", "via_category", "via_fuel", "via_attribution",
        "via_company", "via_acquisition_value", "years_old",
        F.coalesce(F.col("number_abastecimentos"), F.lit(0)).alias("number_abastecimentos"),
        first.alias("first_abastecimento"), last.alias("last_abastecimento"),
        (F.datediff(last, first) + 1).alias("days_since_first_abastecimento"),
        F.coalesce(F.col("liters_consumed"), F.lit(0.0)).alias("liters_consumed"),
        F.when(F.col("via_fuel") == ELECTRIC, F.lit(100.0)).otherwise(F.lit(0.0)).alias("is_electric"),
        "via_status", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts[1:]],
        "via_cost_center", "trimester",
        F.when(n_heads != 0, F.bround(n_last / n_heads, 2)).alias("colabviatura"),
        growth.alias("increaseviaturas"), F.lit(colab_change).alias("increasecolab"))


def fleet_balances(vehicles: DataFrame) -> DataFrame:
    """Entries and exits per plate and snapshot, internal-sale flags, purchase and sale values."""
    attrs = ["via_status", "via_attribution", "via_brand", "via_city", "via_company",
             "via_category", "via_fuel", "via_date_of_registration", "via_cost_center",
             "trimester", "years_old"]
    per_snapshot = (vehicles.where(F.col("snapshot_date").isNotNull())
                    .groupBy("via_plate", "snapshot_date")
                    .agg(F.bool_or(is_active()).alias("is_active"),
                         F.max(F.struct(F.col("via_modified").alias("_m"), *attrs)).alias("_a")))
    rows = with_previous_activity(per_snapshot, active="is_active")
    per_plate = vehicles.groupBy("via_plate").agg(
        F.max(F.when(is_active(), F.col("snapshot_date"))).alias("last_active_date"),
        F.min(F.when(is_active(), F.col("snapshot_date"))).alias("first_active_date"),
        F.max("via_acquisition_value").alias("_acq"),
        F.max("via_actual_selling_price").alias("via_actual_selling_price"),
        F.max("via_total_kms").alias("km"))
    rows = rows.join(per_plate, "via_plate", "left")
    changed_inactive = F.when(~F.col("is_active") & F.col("previous_active"), -1.0).otherwise(0.0)
    changed_active = F.when(F.col("is_active") & ~F.col("previous_active")
                            & (F.col("snapshot_date") > F.lit(NO_ENTRIES_UNTIL).cast("date")),
                            1.0).otherwise(0.0)
    rows = rows.withColumns({"changed_inactive": changed_inactive, "changed_active": changed_active})
    internal = (((F.col("changed_inactive") != 0) & (F.col("snapshot_date") < F.col("last_active_date")))
                | ((F.col("changed_active") != 0) & (F.col("snapshot_date") > F.col("first_active_date"))))
    years = F.when(F.col("last_active_date").isNotNull(),
                   years_between("_a.via_date_of_registration", "last_active_date")
                   ).otherwise(F.col("_a.years_old"))
    out = rows.select(
        "snapshot_date", "via_plate", *[F.col(f"_a.{c}").alias(c) for c in attrs[:-1]],
        F.concat_ws("_", F.col("snapshot_date").cast("string"), F.col("via_plate")).alias("snapshot_plate"),
        "is_active", "previous_active", "changed_inactive", "changed_active",
        F.abs("changed_inactive").alias("abs_changed_inactive"), "last_active_date",
        "first_active_date", F.coalesce(internal, F.lit(False)).cast("int").alias("internal_sale"),
        (-F.col("_acq")).alias("via_acquisition_value"), F.abs("_acq").alias("abs_via_acquisition_value"),
        "via_actual_selling_price", "km", bucketize("km", KMS).alias("km_bucket"),
        years.alias("years_old"))
    return out.withColumns({"age_bucket": bucketize("years_old", YEARS),
                            "is_last_period": _latest_year_flag("snapshot_date", out)})


def fleet_capex(balances: DataFrame, vehicles: DataFrame) -> DataFrame:
    """External entries (BOUGHT) and exits (SOLD) with dates, ages, values and limit flags."""
    newest = newest_register_rows(vehicles, ["via_date_of_registration", "via_category", "via_fuel",
                                             "years_old", "via_attribution", "via_cost_center",
                                             "via_company"])
    per_plate = vehicles.groupBy("via_plate").agg(
        F.max("via_acquisition_value").alias("_acq"),
        F.max("via_actual_selling_price").alias("_sale"), F.max("via_total_kms").alias("km"),
        F.min(F.when(F.col("via_status").isin(*SELLING_STATUSES),
                     F.col("via_modified"))).alias("_first_selling"))
    external = balances.where(F.col("internal_sale") == 0)
    bought = external.where(F.col("changed_active") == 1).select(
        "via_plate", F.col("snapshot_date").alias("last_date"), F.lit("BOUGHT").alias("status"))
    sold = external.where(F.col("changed_inactive") == -1).select(
        "via_plate", F.col("snapshot_date").alias("last_date"), F.lit("SOLD").alias("status"))
    moves = bought.unionByName(sold).join(newest, "via_plate", "left").join(per_plate, "via_plate", "left")
    is_bought = F.col("status") == "BOUGHT"
    years = F.when(is_bought, F.col("years_old")).otherwise(
        years_between("via_date_of_registration", "last_date"))
    out = moves.select(
        "via_plate", "last_date",
        F.when(is_bought, F.col("via_date_of_registration"))
         .otherwise(F.to_date("_first_selling")).alias("first_date"),
        "via_category", "via_fuel", years.alias("years_old"), "via_attribution",
        F.when(is_bought, -F.col("_acq")).otherwise(F.lit(0.0)).alias("acquisition_value"),
        F.when(is_bought, F.lit(0.0)).otherwise(F.col("_sale")).alias("selling_value"),
        "km", "status", F.col("via_cost_center").alias("cost_center"),
        F.col("via_company").alias("company"))
    return out.select(
        "*", (F.col("km") < KM_LIMIT).cast("double").alias("below_250k"),
        (F.col("years_old") < AGE_LIMIT).cast("double").alias("below_8yrs"),
        is_bought.cast("int").alias("acquired"), (~is_bought).cast("int").alias("sold"),
        F.abs("acquisition_value").alias("abs_acquisition_value"),
        _latest_year_flag("last_date", out).alias("is_last_period"),
        trimester_label("last_date").alias("trimester"),
        bucketize("km", KMS).alias("km_bucket"), bucketize("years_old", YEARS).alias("age_bucket"))


#: Order of a plate's movements within a day: total up to identical rows, so that a task that
#: runs again assigns the same gaps.
MOVEMENT_ORDER = ["mov_movement_time", "mov_total_net_price", "mov_quantity", "mov_kms",
                  "mov_movement_type", "mov_supplier", "mov_movement_description", "mov_exit",
                  "mov_exit_time", "mov_owner_company", "mov_cost_center", "mov_category_of_vehicle",
                  "mov_status", "mov_accident_location"]


def fleet_opex(vehicles: DataFrame, movements: DataFrame) -> DataFrame:
    """Every cleaned movement with day gaps and buckets, vehicle attributes and unit costs."""
    df = days_since_previous_many(movements, "mov_plate", "mov_movement_date", MOVEMENT_ORDER, {
        "days_since_last_movement": None,
        "days_since_last_maintenance": F.col("mov_movement_type") == "SCHEDULED",
        "days_since_last_tires": F.col("mov_movement_type") == "TIRES"})
    attrs = newest_register_rows(vehicles, ["via_brand", "via_classification", "via_category",
                                            "via_fuel", "via_attribution", "via_city"])
    df = join_plates(df, attrs).drop("via_plate")
    plate_quarter = F.concat_ws("_", F.col("mov_plate"),
                                F.concat(F.year("mov_movement_date").cast("string"), F.lit("Q"),
                                         F.quarter("mov_movement_date").cast("string")))
    df = df.withColumn("plate_quarter", plate_quarter)
    reading = F.when(F.col("mov_kms") != 0, F.col("mov_kms"))
    km_q = (movements.groupBy(plate_quarter.alias("plate_quarter"))
            .agg((F.max(reading) - F.min(reading)).alias("km_in_quarter")))
    n_cars = movements.select(F.count_distinct("mov_plate")).scalar()
    df = df.join(km_q, "plate_quarter", "left")
    mtype = F.when(F.col("mov_movement_type") == "MULTA", F.lit("OUTROS CUSTOS")).otherwise(
        F.col("mov_movement_type"))
    return df.select(
        "mov_plate", "mov_movement_date", "mov_movement_time", mtype.alias("mov_movement_type"),
        "mov_kms", "mov_quantity", "mov_total_net_price", "mov_supplier", "mov_owner_company",
        clean_description("mov_movement_description").alias("mov_movement_description"),
        "mov_accident_location", "mov_exit", "mov_cost_center", "mov_category_of_vehicle",
        "mov_status", trimester_label("mov_movement_date").alias("trimester"),
        _latest_year_flag("mov_movement_date", movements).alias("is_last_period"),
        F.concat_ws("_", "mov_plate", F.col("mov_movement_date").cast("string")).alias("plate_date"),
        "days_since_last_movement", "days_since_last_maintenance", "days_since_last_tires",
        bucketize("days_since_last_maintenance", DAYS).alias("bucket_last_maintenance"),
        bucketize("days_since_last_tires", DAYS).alias("bucket_last_tires"),
        "via_brand", "via_classification", "via_category",
        F.coalesce(F.col("via_fuel"), F.lit(COMBUSTION)).alias("via_fuel"), "via_attribution",
        "via_city", F.coalesce(safe_ratio("mov_total_net_price", "mov_quantity"), F.lit(0.0)).alias("eur_liter"),
        F.when(mtype.isin(*MAINTENANCE), F.lit("MAINTENANCE")).otherwise(mtype).alias("reduced_mov_type"),
        day_part("mov_movement_time").alias("moment_of_day"),
        F.element_at(F.array(*[F.lit(w) for w in WEEKDAYS]),
                     F.weekday("mov_movement_date") + 1).alias("weekday"),
        "plate_quarter", "km_in_quarter",
        (safe_ratio("mov_total_net_price", "km_in_quarter") / F.lit(n_cars)).alias("eur_km_quarter"))


def service_fleet(vehicles: DataFrame) -> DataFrame:
    """Active light combustion service vehicles of the last snapshot."""
    last = vehicles.select(F.max("snapshot_date")).scalar()
    return vehicles.where((F.col("snapshot_date") == last) & is_active()
                          & (F.col("via_attribution") == SERVICE) & (F.col("via_category") == "LIGEIRO")
                          & (F.col("via_fuel") == COMBUSTION))


def cost_per_km(vehicles: DataFrame, movements: DataFrame, days: int = 365) -> DataFrame:
    """Estimated km, repairs and cost per 1,000 km by cost type over the trailing year."""
    start = movements.select(F.date_sub(F.max("mov_movement_date"), days)).scalar()
    recent = movements.where(F.col("mov_movement_date") >= start)
    t, price = F.col("mov_movement_type"), F.col("mov_total_net_price")
    per_plate = recent.groupBy(F.col("mov_plate").alias("via_plate")).agg(
        F.sum(F.when(t == REFUEL, F.col("mov_quantity"))).alias("liters"),
        F.sum(F.when(t.isin(*MAINTENANCE), F.col("mov_quantity"))).alias("number_repairs"),
        F.sum(F.when(t.isin(*MAINTENANCE), price)).alias("_maintenance"),
        F.sum(F.when(t == REFUEL, price)).alias("_fuel"),
        F.sum(F.when(t == INSURANCE, price)).alias("_insurance"),
        F.sum(F.when(t == TOLL, price)).alias("_tolls"), F.sum(price).alias("_total"))
    rows = service_fleet(vehicles).join(per_plate, "via_plate", "left")
    done = estimate_km("liters", "via_cc_voltage", "via_gross_weight")
    rows = rows.withColumn("done_kms", done)
    per_1000 = {f"cost_km_{name}": finite_or(safe_ratio(src, "done_kms") * 1000)
                for name, src in (("maintenance", "_maintenance"), ("abastecimento", "_fuel"),
                                  ("seguros", "_insurance"), ("portagem", "_tolls"),
                                  ("total", "_total"))}
    return rows.select(
        "via_plate", "via_status", "via_category", "via_company", "via_classification", "via_brand",
        "via_model", "via_fuel", "via_attribution", "via_total_kms", "via_date_of_registration",
        finite_or("done_kms").alias("done_kms"), "years_old",
        finite_or("number_repairs").alias("number_repairs"),
        *[v.alias(k) for k, v in per_1000.items()],
        bucketize("via_total_kms", KMS_SERVICE).alias("km_bucket"),
        bucketize("years_old", YEARS_SERVICE).alias("years_bucket"),
        bucketize(finite_or("number_repairs"), REPAIRS_SERVICE).alias("repairs_bucket"))


def fleet_utilization(vehicles: DataFrame, movements: DataFrame) -> DataFrame:
    """Per calendar quarter and plate with a refuel (light combustion service vehicles).

    The owner and cost centre are those of the plate's last movement of all.
    """
    attrs = newest_register_rows(vehicles, ["via_attribution", "via_category", "via_fuel", "via_city",
                                            "via_date_of_registration", "via_cc_voltage",
                                            "via_gross_weight"])
    eligible = attrs.where((F.col("via_attribution") == SERVICE) & (F.col("via_category") == "LIGEIRO")
                           & (F.col("via_fuel") == COMBUSTION))
    last = movements.groupBy(F.col("mov_plate").alias("via_plate")).agg(
        F.max(F.struct("mov_movement_date", *MOVEMENT_ORDER)).alias("_last"))
    quarter_end = F.last_day(F.add_months(F.trunc("mov_movement_date", "quarter"), 2))
    t = F.col("mov_movement_type")
    per_quarter = movements.groupBy(quarter_end.alias("date_quarter"), "mov_plate").agg(
        F.coalesce(F.sum(F.when(t == REFUEL, F.col("mov_quantity"))), F.lit(0.0)).alias("mov_quantity"),
        F.count_if(t == REFUEL).alias("_refuels"),
        F.count_if(t.isin(*MAINTENANCE)).alias("n_repairs"))
    rows = (per_quarter.where(F.col("_refuels") > 0)
            .join(eligible.join(last, "via_plate"), F.col("mov_plate") == F.col("via_plate")))
    latest = per_quarter.select(F.max("date_quarter")).scalar()
    rows = rows.withColumn("predicted_kms", estimate_km("mov_quantity", "via_cc_voltage",
                                                        "via_gross_weight"))
    return rows.select(
        "date_quarter", "mov_plate", "mov_quantity",
        (F.col("date_quarter") == latest).alias("is_last_period"),
        trimester_label("date_quarter").alias("trimester"),
        (F.col("via_cc_voltage") * F.col("mov_quantity")).alias("voltage_liters"),
        (F.col("via_gross_weight") * F.col("mov_quantity")).alias("gross_weight_liters"),
        "predicted_kms", F.col("via_city").alias("city"),
        F.col("via_date_of_registration").alias("date_registration"),
        years_between("via_date_of_registration", "date_quarter").alias("years_old"),
        F.col("_last.mov_owner_company").alias("owner_company"),
        F.col("_last.mov_cost_center").alias("cost_center"), F.col("via_category").alias("category"),
        F.concat_ws("_", F.col("date_quarter").cast("string"), "mov_plate").alias("key"),
        "n_repairs", bucketize("predicted_kms", KMS_QUARTER).alias("bins_km"),
        bucketize("n_repairs", REPAIRS_QUARTER).alias("bins_repairs"))


# Replacement policy: (raw attributions, raw fuels, km limit, age limit); the
# default limits apply to every other vehicle.
REPLACEMENT_POLICY = (
    (("SERVIÇO",), ("GASÓLEO", "GASOLINA"), 200000, 8),
    (("SERVIÇO",), ("ENERGIA ELÉCTRICA",), 160000, 8),
    (("VUP", "VUP/CA"), ("ENERGIA ELÉCTRICA", "PLUG-IN GASOLINA"), 150000, 4),
    (("VUP", "VUP/CA"), ("GASÓLEO", "GASOLINA", "HÍBRIDO GASOLINA", "HÍBRIDO GASÓLEO"), 150000, 5),
)


def current_active(vehicles: DataFrame) -> DataFrame:
    """Active rows at the latest snapshot date that has active rows."""
    active = vehicles.where(is_active())
    latest = active.select(F.max("snapshot_date")).scalar()
    return active.where(F.col("snapshot_date") == latest)


def replacement_forecast(vehicles: DataFrame, months: int = 12) -> DataFrame:
    """Current active vehicles over the next ``months`` months with replacement flags."""
    cur = current_active(vehicles).select(
        "via_plate", "via_brand", "via_attribution", "via_category", "via_city",
        F.col("via_company").alias("company"), "via_fuel", "via_total_kms", "years_old",
        "via_attribution_raw", "via_fuel_raw")
    cur = cur.withColumn("avg_km_per_year", F.when(F.col("years_old") > 0,
                                                   F.col("via_total_kms") / F.col("years_old")))
    ahead = cur.withColumn("months_ahead", F.explode(F.sequence(F.lit(1), F.lit(months))))
    ahead = ahead.withColumns({
        "kms_ahead": F.col("via_total_kms") + F.col("months_ahead") * F.col("avg_km_per_year") / 12,
        "years_ahead": F.col("years_old") + F.col("months_ahead") / 12.0})
    km_limit, age_limit = F.lit(KM_LIMIT), F.lit(AGE_LIMIT)
    for attributions, fuels, km, age in REPLACEMENT_POLICY:
        match = F.col("via_attribution_raw").isin(*attributions) & F.col("via_fuel_raw").isin(*fuels)
        km_limit = F.when(match, F.lit(km)).otherwise(km_limit)
        age_limit = F.when(match, F.lit(age)).otherwise(age_limit)
    return ahead.select(
        "via_plate", "via_brand", "via_attribution", "via_category", "via_city", "company",
        "via_fuel", "via_total_kms", "years_old", "avg_km_per_year", "months_ahead", "kms_ahead",
        "years_ahead", F.coalesce(F.col("kms_ahead") > km_limit, F.lit(False)).cast("double").alias("above_km"),
        F.coalesce(F.col("years_ahead") > age_limit, F.lit(False)).cast("double").alias("above_years"))


# Scenario axes of the financial projection.
SERVICE_GROWTH = (-10, -5, -2, 0, 2, 5, 10)
CARS_DISMISSED = (200, 0, -40)
CARS_PURCHASED = (400, 0, -40)
ELECTRIC_SHARE = (0, 30, 5)
NEW_CAR_PRICE = (10000, 15000, 1000)
USED_CAR_PRICE = 3000
ODOMETER_CEILING, ODOMETER_REPLACEMENT = 500000, 100000
ELECTRIC_RAW = ("ENERGIA ELÉCTRICA", "PLUG-IN GASOLINA")


def financial_scenarios(vehicles: DataFrame, movements: DataFrame, days: int = 365) -> DataFrame:
    """Per company and expense type, the five-axis grid of cost and capex scenarios."""
    # companies without a mapped name go by their code, vehicles without either together
    company = F.coalesce("via_company", "via_emp_prop", F.lit(""))
    current = current_active(vehicles).withColumn("via_company", company)
    start = movements.select(F.date_sub(F.max("mov_movement_date"), days)).scalar()
    recent = (movements.where(F.col("mov_movement_date") >= start)
              .join(current.select("via_plate", "via_company").distinct(),
                    F.col("mov_plate") == F.col("via_plate")))
    reading = F.when(F.coalesce(F.col("mov_kms"), F.lit(0.0)) != 0, F.col("mov_kms"))
    kms = recent.groupBy("via_plate").agg(F.min(reading).alias("_min"), F.max(reading).alias("_max"))
    capped = F.when(F.col("_max") > ODOMETER_CEILING, F.lit(float(ODOMETER_REPLACEMENT))).otherwise(F.col("_max"))
    driven = (current.join(kms, "via_plate")
              .withColumn("done_kms", capped - F.col("_min")).where(F.col("done_kms").isNotNull())
              .withColumn("is_electric", F.col("via_fuel_raw").isin(*ELECTRIC_RAW).cast("double")))
    fleet = current.groupBy("via_company").agg(F.count(F.lit(1)).alias("number_cars"))
    total_cars = current.select(F.count(F.lit(1))).scalar()
    usage = driven.groupBy("via_company").agg(F.sum("done_kms").alias("km_done"),
                                              F.avg("is_electric").alias("perc_electric"))
    spend = recent.groupBy("via_company", F.col("mov_movement_type").alias("expense_type")).agg(
        F.sum("mov_total_net_price").alias("_spend"))
    # the expense types are a short list of labels (bounded by the movement-type catalogue)
    types = [r[0] for r in recent.select("mov_movement_type").distinct().collect()]
    if not types:
        types = [None]
    base = (fleet.join(usage, "via_company", "left")
            .withColumn("expense_type", F.explode(F.array(*[F.lit(t).cast("string") for t in types])))
            .join(spend, ["via_company", "expense_type"], "left")
            .withColumn("share_in_fleet", F.col("number_cars") / total_cars)
            .withColumn("eur_km", finite_or(safe_ratio(F.coalesce(F.col("_spend"), F.lit(0.0)), F.col("km_done"))))
            .withColumn("km_done", F.coalesce(F.col("km_done"), F.lit(0.0)))
            .withColumn("perc_electric", F.coalesce(F.col("perc_electric"), F.lit(0.0))))
    grid = base.withColumn("serv_increase", F.explode(F.array(*[F.lit(v) for v in SERVICE_GROWTH])))
    for name, (lo, hi, step) in (("cars_dismissed", CARS_DISMISSED), ("cars_purchased", CARS_PURCHASED),
                                 ("perc_elect", ELECTRIC_SHARE), ("price_new_cars", NEW_CAR_PRICE)):
        grid = grid.withColumn(name, F.explode(F.sequence(F.lit(lo), F.lit(hi), F.lit(step))))
    ncars = F.col("number_cars") + F.col("cars_purchased") - F.col("cars_dismissed")
    grid = grid.withColumn("scenario_ncars", ncars).withColumn(
        "scenario_km_per_car", safe_ratio(F.col("km_done") * (F.col("serv_increase") / 100 + 1), ncars))
    eur = F.col("eur_km") * F.col("scenario_ncars") * F.col("scenario_km_per_car")
    eur = F.when(F.col("expense_type") == REFUEL, eur * (1 - F.col("perc_elect") / 200.0)).otherwise(eur)
    return grid.select(
        F.nullif("via_company", F.lit("")).alias("company"), "number_cars", "share_in_fleet", "km_done",
        "perc_electric", "expense_type", "eur_km", "serv_increase", "cars_dismissed",
        "cars_purchased", "perc_elect", "price_new_cars", "scenario_ncars", "scenario_km_per_car",
        eur.alias("scenario_eur"),
        (F.col("cars_purchased") * F.col("price_new_cars")).alias("capex_expense"),
        (F.col("cars_dismissed") * USED_CAR_PRICE).alias("capex_income"),
        (F.col("cars_purchased") * F.col("price_new_cars")
         - F.col("cars_dismissed") * USED_CAR_PRICE).alias("capex_balance"),
        ((F.col("cars_dismissed") - F.col("cars_purchased")) * F.col("price_new_cars")).alias("delta_capex"))


def _sources(spark: SparkSession, root: str):
    return read_clean_vehicles(spark, root), read_clean_movements(spark, root)


def query_fleet_status(spark: SparkSession, root: str) -> DataFrame:
    """Every active snapshot row with buckets, per-plate counts and fleet ratios."""
    v, m = _sources(spark, root)
    return fleet_status(v, m, read_table(spark, root, "staff_roster"))


def query_fleet_balances(spark: SparkSession, root: str) -> DataFrame:
    """Entries and exits per plate and snapshot with sale flags and values."""
    return fleet_balances(read_clean_vehicles(spark, root))


def query_fleet_capex(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles bought and sold, with dates, ages, values and limit flags."""
    v = read_clean_vehicles(spark, root)
    return fleet_capex(fleet_balances(v), v)


def query_fleet_opex(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned movement with day gaps, vehicle attributes and unit costs."""
    return fleet_opex(*_sources(spark, root))


def query_cost_per_km(spark: SparkSession, root: str) -> DataFrame:
    """Cost per 1,000 km by cost type for active light combustion service vehicles."""
    return cost_per_km(*_sources(spark, root))


def query_fleet_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter and plate with a refuel: litres, estimated km, age and repairs."""
    return fleet_utilization(*_sources(spark, root))


def query_replacement_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Current vehicles over the next twelve months with replacement flags."""
    return replacement_forecast(read_clean_vehicles(spark, root))


def query_financial_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Per company and expense type, the five-axis cost and capex scenario grid."""
    return financial_scenarios(*_sources(spark, root))


def all_marts(spark: SparkSession, root: str, store: str | None = None) -> dict[str, DataFrame]:
    """Every fleet mart over the three sources, by publication name.

    With ``store``, the two cleaned sources are written there once and every
    mart reads the stored copies (no mart repeats the cleaning, and a lost
    executor only re-reads stored files).
    """
    from tessera.plans.fleet import marts, reports
    from tessera.plans.fleet.cleaning import persist_cleaned
    v, m = _sources(spark, root)
    if store:
        v = persist_cleaned(v, f"{store.rstrip('/')}/clean_vehicles")
        m = persist_cleaned(m, f"{store.rstrip('/')}/clean_movements")
    roster = read_table(spark, root, "staff_roster")
    balances = fleet_balances(v)
    return {
        "filters": marts.fleet_filters(v),
        "fleet_status": fleet_status(v, m, roster),
        "fleet_balances": balances,
        "capex": fleet_capex(balances, v),
        "opex": fleet_opex(v, m),
        "toll_times": marts.toll_times(m).drop("mov_total_net_price"),
        "cost_calculator": cost_per_km(v, m),
        "electrification": reports.electrification_progress(v),
        "electrification_scenarios": reports.electrification_scenarios(v),
        "utilization": fleet_utilization(v, m),
        "replacement_forecast": replacement_forecast(v),
        "vehicle_details": marts.vehicle_details(m, v),
        "unit_cost": reports.unit_cost_report(v, m),
        "mileage": reports.mileage_histogram(v),
        "fuel": reports.fuel_report(v, m),
        "cost_categories": reports.cost_category_report(m),
    }


def query_fleet_marts_export(spark: SparkSession, root: str) -> DataFrame:
    """Refresh and publish every mart as locale CSV; return the publication manifest."""
    from tessera.plans.exports import publish_marts
    from tessera.session import scratch_path
    base = scratch_path(spark, "fleet-marts")
    return publish_marts(all_marts(spark, root, store=f"{base}/cleaned"), f"{base}/published")
