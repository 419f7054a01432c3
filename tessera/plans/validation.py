"""Validation jobs: account-chart checks with history, and load-date consistency.

Each check is one aggregate over its table; the report has one row per check
(``dataset, check_no, check, status, n_failed, detail``) and the offending rows
of each check are available as separate DataFrames.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.dates import month_end
from tessera.operators.quality import (
    CheckResult, LoadDateMismatch, check_foreign_key, check_load_dates, check_not_null,
    check_unique, combine, validation_history_rows)
from tessera.plans.ledger import load_date
from tessera.sinks.files import append_path, path_exists
from tessera.sources.tables import read_table

DATASET = "account_chart"


def account_chart_checks(chart: DataFrame, centres: DataFrame) -> list[CheckResult]:
    """Code and model present; (code, model) unique; model known as a cost-centre area."""
    return [
        check_not_null(chart, DATASET, 1, "accountjdecode"),
        check_not_null(chart, DATASET, 2, "accountmodel"),
        check_unique(chart, DATASET, 3, ["accountjdecode", "accountmodel"]),
        check_foreign_key(chart, DATASET, 4, "accountmodel", centres, "costcenterarea"),
    ]


def account_chart_validation(chart: DataFrame, centres: DataFrame) -> DataFrame:
    """The four account-chart checks as one report (one row per check)."""
    return combine(account_chart_checks(chart, centres))


def store_offenders(chart: DataFrame, centres: DataFrame, folder: str) -> None:
    """Write the offending rows of every check to a dataset of its own, ``folder/check=<n>``."""
    for number, check in enumerate(account_chart_checks(chart, centres), 1):
        check.offenders.write.parquet(f"{folder}/check={number}")


def run_account_validation(chart: DataFrame, centres: DataFrame, history_path: str,
                           run_at: _dt.datetime | None = None) -> DataFrame:
    """Validate the chart and append one history row per check to ``history_path``."""
    spark = chart.sparkSession
    run_at = run_at or _dt.datetime.now(_dt.timezone.utc)
    history = spark.read.parquet(history_path) if path_exists(spark, history_path) else None
    rows = validation_history_rows(account_chart_validation(chart, centres), DATASET, run_at,
                                   history)
    collected = rows.collect()
    out = spark.createDataFrame(collected, rows.schema)
    append_path(out, history_path)
    return out


def load_date_tables(spark: SparkSession, root: str):
    """The ordered tables of the load-date check with each one's load-date expression."""
    return [
        ("postings", read_table(spark, root, "postings"), load_date("dat_ref_carga")),
        ("vehicle_snapshots", read_table(spark, root, "vehicle_snapshots"),
         month_end("via_year", "via_month")),
        ("staff_roster", read_table(spark, root, "staff_roster"),
         month_end("cad_year", "cad_month")),
    ]


def run_load_date_check(spark: SparkSession, root: str, status_path: str,
                        fail: bool = True) -> DataFrame:
    """Check the load dates, append the status rows, and raise when any is NOK."""
    report = check_load_dates(spark, load_date_tables(spark, root))
    rows = report.collect()
    out = spark.createDataFrame(rows, report.schema)
    append_path(out, status_path)
    if fail and any(r.status != "OK" for r in rows):
        bad = ", ".join(r.table_name for r in rows if r.status != "OK")
        raise LoadDateMismatch(f"load dates differ: {bad}")
    return out


def query_account_chart_validation(spark: SparkSession, root: str) -> DataFrame:
    """The four account-chart checks, one report row each.

    Offending rows and the validation history are stored in the shared folder.
    """
    from tessera.session import scratch_path
    chart, centres = read_table(spark, root, "account_chart"), read_table(spark, root, "cost_centres")
    store_offenders(chart, centres, scratch_path(spark, "chart-offenders"))
    run_account_validation(chart, centres, scratch_path(spark, "validation-history"))
    return account_chart_validation(chart, centres)


def query_validation_history(spark: SparkSession, root: str) -> DataFrame:
    """Validate the chart and append to a history kept in the shared checkpoint folder."""
    from tessera.session import scratch_path
    return run_account_validation(read_table(spark, root, "account_chart"),
                                  read_table(spark, root, "cost_centres"),
                                  scratch_path(spark, "validation-history"))


def query_load_date_check(spark: SparkSession, root: str) -> DataFrame:
    """Run the load-date check, storing the status rows in the shared checkpoint folder."""
    from tessera.session import scratch_path
    return run_load_date_check(spark, root, scratch_path(spark, "load-status"))


# Expected-result SQL (DuckDB) -------------------------------------------------------

ACCOUNT_CHART_VALIDATION_SQL = """
SELECT 'account_chart' AS dataset, check_no::INTEGER AS check_no, "check",
       CASE WHEN n_failed = 0 THEN 'OK' ELSE 'NOK' END AS status, n_failed::BIGINT AS n_failed,
       CASE check_no WHEN 1 THEN n_failed || ' rows with NULL accountjdecode'
                     WHEN 2 THEN n_failed || ' rows with NULL accountmodel'
                     WHEN 3 THEN n_failed || ' key values on more than one row'
                     ELSE n_failed || ' accountmodel values missing from the parent' END AS detail
FROM (
  SELECT 1 AS check_no, 'not_null:accountjdecode' AS "check",
         count(*) FILTER (WHERE accountjdecode IS NULL) AS n_failed FROM account_chart
  UNION ALL
  SELECT 2, 'not_null:accountmodel', count(*) FILTER (WHERE accountmodel IS NULL) FROM account_chart
  UNION ALL
  SELECT 3, 'unique:accountjdecode,accountmodel', count(*) FROM (
    SELECT accountjdecode, accountmodel FROM account_chart
    WHERE accountjdecode IS NOT NULL AND accountmodel IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1)
  UNION ALL
  SELECT 4, 'foreign_key:accountmodel', count(DISTINCT accountmodel) FROM account_chart
  WHERE accountmodel IS NOT NULL
    AND accountmodel NOT IN (SELECT costcenterarea FROM cost_centres WHERE costcenterarea IS NOT NULL))
"""

LOAD_DATE_CHECK_SQL = """
WITH l AS (
  SELECT 1 AS seq, 'postings' AS table_name, max(TRY_CAST(dat_ref_carga AS DATE)) AS latest_load FROM postings
  UNION ALL SELECT 2, 'vehicle_snapshots', max(last_day(make_date(via_year, via_month, 1))) FROM vehicle_snapshots
  UNION ALL SELECT 3, 'staff_roster', max(last_day(make_date(cad_year, cad_month, 1))) FROM staff_roster),
c AS (SELECT *, lag(latest_load) OVER (ORDER BY seq) AS compared_with FROM l)
SELECT seq::INTEGER AS seq, table_name, latest_load, compared_with,
       CASE WHEN seq = 1 THEN CASE WHEN latest_load IS NOT NULL THEN 'OK' ELSE 'NOK' END
            WHEN latest_load = compared_with THEN 'OK' ELSE 'NOK' END AS status
FROM c
"""
