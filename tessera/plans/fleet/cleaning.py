"""Cleaning of the fleet sources: cost movements and the monthly vehicle register.

Both cleanings are narrow transformations (no shuffle): NULL filling, exact
label recoding through literal maps, and derived flags.  The marts build on the
cleaned DataFrames, which a job may persist once with :func:`persist_cleaned`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.dates import month_end, trimester_label, years_between
from tessera.session import scratch_path
from tessera.sources.tables import read_table

UNKNOWN = "UNKNOWN"
MOVEMENTS_FROM = "2018-01-01"
#: Movement text columns that keep their NULLs while the others are filled.
MOVEMENT_KEEP_NULL = ("mov_movement_time", "mov_exit_time", "mov_accident_id", "mov_scheduled")
LOCATION_SUFFIX = ", Portugal"

# Misspelt owner-company names and their corrected form.
COMPANY_SPELLING = {
    "NORTEVIA GERAÇAO": "NORTEVIA GERAÇÃO",
    "LUMEN SOLUÇOES": "LUMEN SOLUÇÕES",
    '"LUMEN INOVAÇÃO, SA"': "LUMEN INOVAÇÃO",
}
#: Sub-operations that mark a tyre movement.
TIRE_SUB_OPERATIONS = ("ECVAL", "PNE01", "PNE02", "PNE98")
#: Movement types that count as maintenance when there was no accident.
MAINTENANCE_TYPES = ("SERVIÇOS", "REQUISIÇÃO OFICINA", "TIRES", "IPO")

# Raw fuel labels and the fuel group each belongs to.
FUEL_GROUPS = {
    "GASÓLEO": "Combustão",
    "GASOLINA": "Combustão",
    "GASOLINA/GAS NATURAL": "Combustão",
    "GÁS PROPANO GARRAFA": "Combustão",
    "ENERGIA ELÉCTRICA": "Elétricos e Plug-Ins",
    "PLUG-IN GASOLINA": "Elétricos e Plug-Ins",
    "PLUG-IN GASÓLEO": "Elétricos e Plug-Ins",
    "HÍBRIDO GASOLINA": "Híbridos",
    "HÍBRIDO GASÓLEO": "Híbridos",
    "SEM COMBUSTÍVEL": "Sem Combustivel",
}
# Company codes of the register and the companies' names.
COMPANY_NAMES = {
    "E1100": "NORTEVIA ENERGIA",
    "E1200": "NORTEVIA REDES",
    "E2300": "NORTEVIA GERAÇÃO",
    "E2310": "NORTEVIA COMERCIAL",
    "E2450": "SERVIÇOS PARTILHADOS LUMEN",
    "E3100": "LUMEN SOLUÇÕES",
    "E3150": "FUNDAÇÃO LUMEN",
    "E4200": "LUMEN INOVAÇÃO",
    "E4210": "TERMOSUL",
    "E5500": "REDEGÁS DISTRIBUIÇÃO",
    "E6100": "LUMEN IMOBILIÁRIA",
    "E6120": "LABORATÓRIO CENTRAL",
}
# Raw attribution labels and the attribution group each belongs to.
ATTRIBUTION_GROUPS = {
    "SERVIÇO": "Viaturas de Serviço",
    "SERVIÇO PIQUETE": "Viaturas de Serviço",
    "VUP": "VUPs",
    "VUP/CA": "VUPs",
    "POOL GERAL": "POOL GERAL",
    "POOL VUP/VS": "POOL VUP/VS",
    "POOL CA": "POOL CA",
}
#: Register statuses of a vehicle in the active fleet.
ACTIVE_STATUSES = ("OPERACIONAL", "IMOB. POR ACIDENTE")
ELECTRIC = "Elétricos e Plug-Ins"
COMBUSTION = "Combustão"
SERVICE = "Viaturas de Serviço"
REFUEL = "ABASTECIMENTO"
TOLL = "PORTAGEM"
AS_OF = "2020-01-01"


def map_values(c: Column | str, mapping: Mapping[str, str], keep_unmatched: bool = False) -> Column:
    """Recode by an exact-match literal map; unmatched values become NULL or stay."""
    col = F.col(c) if isinstance(c, str) else c
    if not mapping:
        return col if keep_unmatched else F.lit(None).cast("string")
    literal = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    found = F.try_element_at(literal, col)
    return F.coalesce(found, col) if keep_unmatched else found


def is_active(status: Column | str = "via_status") -> Column:
    """True for the statuses of a vehicle in the active fleet (NULL is not active)."""
    col = F.col(status) if isinstance(status, str) else status
    return F.coalesce(col.isin(*ACTIVE_STATUSES), F.lit(False))


def clean_movements(raw: DataFrame) -> DataFrame:
    """Clean raw cost movements (one row per kept input row, repeats kept).

    Keeps movements dated on or after 2018-01-01, fills text gaps with
    ``UNKNOWN``, suffixes the two locations, fixes company spellings and
    derives the accident, scheduled and category flags and the reclassified
    movement type.
    """
    string_cols = [f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)]
    fills = {c: F.coalesce(F.col(c), F.lit(UNKNOWN))
             for c in string_cols if c not in MOVEMENT_KEEP_NULL}
    df = raw.where(F.col("mov_movement_date") >= F.lit(MOVEMENTS_FROM).cast("date")).withColumns(fills)
    accident_id = F.col("mov_accident_id")
    accident = accident_id.isNotNull() & (accident_id != "")
    scheduled = F.col("mov_scheduled").isNotNull() & (F.col("mov_scheduled") != "") & ~accident
    maintenance = F.col("mov_movement_type").isin(*MAINTENANCE_TYPES) & ~accident
    new_type = (F.when(F.col("mov_sub_operation").isin(*TIRE_SUB_OPERATIONS), F.lit("TIRES"))
                .when(accident, F.lit("SINISTRO"))
                .when(scheduled, F.lit("SCHEDULED"))
                .when(maintenance, F.lit("NO SCHEDULED"))
                .otherwise(F.col("mov_movement_type")))
    df = df.withColumns({
        "mov_accident_location": F.concat(F.col("mov_accident_location"), F.lit(LOCATION_SUFFIX)),
        "mov_exit": F.concat(F.col("mov_exit"), F.lit(LOCATION_SUFFIX)),
        "mov_owner_company": map_values("mov_owner_company", COMPANY_SPELLING, keep_unmatched=True),
        "mov_scheduled": F.when(scheduled, F.lit("Yes")).otherwise(F.lit("No")),
        "mov_accident": F.when(accident, F.lit("Yes")).otherwise(F.lit("No")),
        "mov_movement_category": F.when(maintenance, F.lit("MAINTENANCE"))
                                  .otherwise(F.lit("DIRECT_COST_USAGE")),
        "mov_movement_type": new_type,
    })
    return df.drop("mov_accident_id")


def clean_vehicles(raw: DataFrame, as_of: str = AS_OF,
                   company_names: Mapping[str, str] = COMPANY_NAMES) -> DataFrame:
    """Clean the monthly register (one row per input row).

    Text gaps become ``UNKNOWN``, numeric gaps -1; fuel and attribution are
    mapped to their groups (raw labels kept in ``*_raw``); the company name
    comes from ``company_names`` (code -> name).  Adds the month-end
    ``snapshot_date``, its trimester, the last-snapshot flag and the age in
    years at ``as_of``.
    """
    fills: dict[str, Column] = {}
    for f in raw.schema.fields:
        if isinstance(f.dataType, T.StringType):
            fills[f.name] = F.coalesce(F.col(f.name), F.lit(UNKNOWN))
        elif isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType)):
            fills[f.name] = F.coalesce(F.col(f.name), F.lit(-1).cast(f.dataType))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            fills[f.name] = F.coalesce(F.col(f.name), F.lit(-1.0).cast(f.dataType))
    df = raw.withColumns(fills)
    snapshot = month_end("via_year", "via_month")
    df = df.withColumns({
        "via_fuel_raw": F.col("via_fuel"),
        "via_attribution_raw": F.col("via_attribution"),
    }).withColumns({
        "via_fuel": map_values("via_fuel_raw", FUEL_GROUPS),
        "via_attribution": map_values("via_attribution_raw", ATTRIBUTION_GROUPS),
        "via_company": map_values("via_emp_prop", company_names),
        "snapshot_date": snapshot,
    })
    latest = raw.select(F.max(month_end("via_year", "via_month"))).scalar()
    return df.withColumns({
        "trimester": trimester_label("snapshot_date"),
        "is_last_snapshot": F.coalesce(F.col("snapshot_date") == latest, F.lit(False)),
        "years_old": years_between("via_date_of_registration", F.lit(as_of).cast("date")),
    })


def newest_register_rows(vehicles: DataFrame, cols: list[str]) -> DataFrame:
    """One row per plate with ``cols`` from its newest register row.

    Newest = greatest ``snapshot_date``, then greatest ``via_modified`` (NULL
    lowest).  Computed as a ``max`` aggregate over a struct, which combines
    map-side, so a plate with many rows never has to sit in one task as a whole.
    """
    # max over (order, values): ties on the order are broken by the values themselves,
    # so the choice is the same on every run
    key = F.struct(F.col("snapshot_date").alias("_o1"), F.col("via_modified").alias("_o2"),
                   *[F.col(c).alias(f"_v{i}") for i, c in enumerate(cols)])
    return (vehicles.groupBy("via_plate").agg(F.max(key).alias("_newest"))
            .select("via_plate", *[F.col(f"_newest._v{i}").alias(c) for i, c in enumerate(cols)]))


def current_rows(vehicles: DataFrame) -> DataFrame:
    """Active rows of the latest (year, month) that has any active row; repeats kept."""
    active = vehicles.where(is_active())
    latest = active.select(F.max(F.col("via_year") * 100 + F.col("via_month"))).scalar()
    return active.where(F.col("via_year") * 100 + F.col("via_month") == latest)


def persist_cleaned(df: DataFrame, path: str) -> DataFrame:
    """Store a cleaned source for the marts (replacing any earlier copy)."""
    from tessera.sinks.files import replace_path
    return replace_path(df, path)


def read_clean_movements(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned movements of the ``fleet_movements`` table in ``root``."""
    return clean_movements(read_table(spark, root, "fleet_movements"))


def read_clean_vehicles(spark: SparkSession, root: str, as_of: str = AS_OF,
                        company_names: Mapping[str, str] = COMPANY_NAMES) -> DataFrame:
    """Cleaned register of the ``vehicle_snapshots`` table in ``root``."""
    return clean_vehicles(read_table(spark, root, "vehicle_snapshots"), as_of, company_names)


def query_clean_movements(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned fleet movements, persisted in the shared folder for the marts."""
    return persist_cleaned(read_clean_movements(spark, root), scratch_path(spark, "clean-movements"))


def query_clean_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned monthly vehicle register, persisted in the shared folder for the marts."""
    return persist_cleaned(read_clean_vehicles(spark, root), scratch_path(spark, "clean-vehicles"))


# Expected-result SQL (DuckDB) for the cleanings; the marts' SQL builds on these.

CLEAN_MOVEMENTS_CTE = """
clean_movements AS (
  SELECT
    coalesce(mov_plate, 'UNKNOWN') AS mov_plate,
    mov_movement_date, mov_movement_time, mov_exit_time,
    CASE WHEN mov_sub_operation IN ('ECVAL','PNE01','PNE02','PNE98') THEN 'TIRES'
         WHEN coalesce(mov_accident_id, '') <> '' THEN 'SINISTRO'
         WHEN coalesce(mov_scheduled, '') <> '' THEN 'SCHEDULED'
         WHEN coalesce(mov_movement_type, 'UNKNOWN') IN ('SERVIÇOS','REQUISIÇÃO OFICINA','TIRES','IPO')
           THEN 'NO SCHEDULED'
         ELSE coalesce(mov_movement_type, 'UNKNOWN') END AS mov_movement_type,
    coalesce(mov_movement_description, 'UNKNOWN') AS mov_movement_description,
    coalesce(mov_category_of_vehicle, 'UNKNOWN') AS mov_category_of_vehicle,
    CASE coalesce(mov_owner_company, 'UNKNOWN')
      WHEN 'NORTEVIA GERAÇAO' THEN 'NORTEVIA GERAÇÃO'
      WHEN 'LUMEN SOLUÇOES' THEN 'LUMEN SOLUÇÕES'
      WHEN '"LUMEN INOVAÇÃO, SA"' THEN 'LUMEN INOVAÇÃO'
      ELSE coalesce(mov_owner_company, 'UNKNOWN') END AS mov_owner_company,
    coalesce(mov_fleet_manager, 'UNKNOWN') AS mov_fleet_manager,
    coalesce(mov_status, 'UNKNOWN') AS mov_status,
    coalesce(mov_odometer_unit, 'UNKNOWN') AS mov_odometer_unit,
    coalesce(mov_supplier, 'UNKNOWN') AS mov_supplier,
    coalesce(mov_operation, 'UNKNOWN') AS mov_operation,
    coalesce(mov_sub_operation, 'UNKNOWN') AS mov_sub_operation,
    coalesce(mov_exit, 'UNKNOWN') || ', Portugal' AS mov_exit,
    coalesce(mov_currency, 'UNKNOWN') AS mov_currency,
    coalesce(mov_accident_location, 'UNKNOWN') || ', Portugal' AS mov_accident_location,
    CASE WHEN coalesce(mov_scheduled, '') <> '' AND coalesce(mov_accident_id, '') = ''
         THEN 'Yes' ELSE 'No' END AS mov_scheduled,
    coalesce(mov_cost_center, 'UNKNOWN') AS mov_cost_center,
    mov_kms, mov_quantity, mov_total_net_price,
    CASE WHEN coalesce(mov_accident_id, '') <> '' THEN 'Yes' ELSE 'No' END AS mov_accident,
    CASE WHEN coalesce(mov_movement_type, 'UNKNOWN') IN ('SERVIÇOS','REQUISIÇÃO OFICINA','TIRES','IPO')
          AND coalesce(mov_accident_id, '') = '' THEN 'MAINTENANCE'
         ELSE 'DIRECT_COST_USAGE' END AS mov_movement_category
  FROM fleet_movements
  WHERE mov_movement_date >= DATE '2018-01-01'
)"""

CLEAN_VEHICLES_CTE = """
vehicles_filled AS (
  SELECT
    coalesce(via_plate, 'UNKNOWN') AS via_plate,
    coalesce(via_year, -1) AS via_year, coalesce(via_month, -1) AS via_month,
    coalesce(via_status, 'UNKNOWN') AS via_status,
    coalesce(via_category, 'UNKNOWN') AS via_category,
    coalesce(via_classification, 'UNKNOWN') AS via_classification,
    coalesce(via_brand, 'UNKNOWN') AS via_brand,
    coalesce(via_model, 'UNKNOWN') AS via_model,
    coalesce(via_fuel, 'UNKNOWN') AS via_fuel_raw,
    coalesce(via_attribution, 'UNKNOWN') AS via_attribution_raw,
    coalesce(via_emp_prop, 'UNKNOWN') AS via_emp_prop,
    coalesce(via_cost_center, 'UNKNOWN') AS via_cost_center,
    coalesce(via_city, 'UNKNOWN') AS via_city,
    via_date_of_registration, via_modified,
    coalesce(via_total_kms, -1) AS via_total_kms,
    coalesce(via_co2_emissions, -1) AS via_co2_emissions,
    coalesce(via_acquisition_value, -1) AS via_acquisition_value,
    coalesce(via_actual_selling_price, -1) AS via_actual_selling_price,
    coalesce(via_cc_voltage, -1) AS via_cc_voltage,
    coalesce(via_gross_weight, -1) AS via_gross_weight,
    last_day(make_date(via_year, via_month, 1)) AS snapshot_date
  FROM vehicle_snapshots
),
clean_vehicles AS (
  SELECT via_plate, via_year, via_month, via_status, via_category, via_classification,
    via_brand, via_model,
    CASE WHEN via_fuel_raw IN ('GASÓLEO','GASOLINA','GASOLINA/GAS NATURAL','GÁS PROPANO GARRAFA') THEN 'Combustão'
         WHEN via_fuel_raw IN ('ENERGIA ELÉCTRICA','PLUG-IN GASOLINA','PLUG-IN GASÓLEO') THEN 'Elétricos e Plug-Ins'
         WHEN via_fuel_raw IN ('HÍBRIDO GASOLINA','HÍBRIDO GASÓLEO') THEN 'Híbridos'
         WHEN via_fuel_raw = 'SEM COMBUSTÍVEL' THEN 'Sem Combustivel' END AS via_fuel,
    CASE WHEN via_attribution_raw IN ('SERVIÇO','SERVIÇO PIQUETE') THEN 'Viaturas de Serviço'
         WHEN via_attribution_raw IN ('VUP','VUP/CA') THEN 'VUPs'
         WHEN via_attribution_raw IN ('POOL GERAL','POOL VUP/VS','POOL CA') THEN via_attribution_raw
         END AS via_attribution,
    via_emp_prop, via_cost_center, via_city, via_date_of_registration, via_modified,
    via_total_kms, via_co2_emissions, via_acquisition_value, via_actual_selling_price,
    via_cc_voltage, via_gross_weight, via_fuel_raw, via_attribution_raw,
    CASE via_emp_prop
         WHEN 'E1100' THEN 'NORTEVIA ENERGIA'
         WHEN 'E1200' THEN 'NORTEVIA REDES'
         WHEN 'E2300' THEN 'NORTEVIA GERAÇÃO'
         WHEN 'E2310' THEN 'NORTEVIA COMERCIAL'
         WHEN 'E2450' THEN 'SERVIÇOS PARTILHADOS LUMEN'
         WHEN 'E3100' THEN 'LUMEN SOLUÇÕES'
         WHEN 'E3150' THEN 'FUNDAÇÃO LUMEN'
         WHEN 'E4200' THEN 'LUMEN INOVAÇÃO'
         WHEN 'E4210' THEN 'TERMOSUL'
         WHEN 'E5500' THEN 'REDEGÁS DISTRIBUIÇÃO'
         WHEN 'E6100' THEN 'LUMEN IMOBILIÁRIA'
         WHEN 'E6120' THEN 'LABORATÓRIO CENTRAL'
         END AS via_company, snapshot_date,
    quarter(snapshot_date)::VARCHAR || 'T' AS trimester,
    coalesce(snapshot_date = (SELECT max(snapshot_date) FROM vehicles_filled), false) AS is_last_snapshot,
    (DATE '2020-01-01' - via_date_of_registration) / 365.0 AS years_old
  FROM vehicles_filled
)"""

CLEAN_MOVEMENTS_SQL = "WITH " + CLEAN_MOVEMENTS_CTE + "\nSELECT * FROM clean_movements"
CLEAN_VEHICLES_SQL = "WITH " + CLEAN_VEHICLES_CTE + "\nSELECT * FROM clean_vehicles"
