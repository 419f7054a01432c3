"""Data-quality checks and column profiling.

Checks share one report schema::

    dataset string, check_no int, check string, status string, n_failed bigint, detail string

Every check over one table is a single aggregate pass (all columns at once),
and offending rows are returned as separate DataFrames, never collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import parse_date_multi

REPORT_SCHEMA = ("dataset string, check_no int, check string, status string, "
                 "n_failed bigint, detail string")
OK, NOK = "OK", "NOK"


def status_of(n_failed: Column) -> Column:
    """OK when the failure count is 0, else NOK."""
    return F.when(n_failed == 0, F.lit(OK)).otherwise(F.lit(NOK))


def _unpivot(row_structs: list[Column]) -> Column:
    return F.inline(F.array(*row_structs))


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: ``column_name, n_null, status`` (OK when no NULL), in one pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n_null"))
            for i, c in enumerate(cols)]
    out = agg.select(_unpivot(rows))
    return out.select("column_name", F.col("n_null").cast("bigint"),
                      status_of(F.col("n_null")).alias("status"))


def duplicate_keys(df: DataFrame, keys: Sequence[str], skip_nulls: bool = True) -> DataFrame:
    """Key tuples present on more than one row, with their row count ``n``."""
    src = df.dropna(subset=list(keys)) if skip_nulls else df
    return src.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def missing_parents(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Distinct non-NULL child values that no parent row carries (exact comparison)."""
    values = child.where(F.col(col).isNotNull()).select(col).distinct()
    parents = parent.select(F.col(parent_col).alias(col)).where(F.col(col).isNotNull()).distinct()
    return values.join(parents, col, "left_anti")


@dataclass(frozen=True)
class CheckResult:
    """A check's report row (lazy, one row) and its offending rows."""

    report: DataFrame
    offenders: DataFrame


def _report(dataset: str, check_no: int, check: str, n_failed: Column, detail: Column,
            source: DataFrame) -> DataFrame:
    return source.select(
        F.lit(dataset).alias("dataset"), F.lit(check_no).cast("int").alias("check_no"),
        F.lit(check).alias("check"), status_of(n_failed).alias("status"),
        n_failed.cast("bigint").alias("n_failed"), detail.alias("detail"))


def check_not_null(df: DataFrame, dataset: str, check_no: int, col: str) -> CheckResult:
    """Rows where ``col`` is NULL: report row and offending rows."""
    offenders = df.where(F.col(col).isNull())
    counted = df.agg(F.count_if(F.col(col).isNull()).alias("_n"))
    detail = F.format_string(f"%d rows with NULL {col}", F.col("_n"))
    return CheckResult(_report(dataset, check_no, f"not_null:{col}", F.col("_n"), detail, counted),
                       offenders)


def check_unique(df: DataFrame, dataset: str, check_no: int, keys: Sequence[str]) -> CheckResult:
    """Key tuples (no NULL member) on more than one row: report row and offending keys."""
    dups = duplicate_keys(df, keys)
    counted = dups.agg(F.count(F.lit(1)).alias("_n"))
    detail = F.format_string("%d key values on more than one row", F.col("_n"))
    return CheckResult(_report(dataset, check_no, "unique:" + ",".join(keys), F.col("_n"), detail,
                               counted), dups)


def check_foreign_key(df: DataFrame, dataset: str, check_no: int, col: str,
                      parent: DataFrame, parent_col: str) -> CheckResult:
    """Distinct values missing from the parent column: report row and the values."""
    missing = missing_parents(df, col, parent, parent_col)
    counted = missing.agg(F.count(F.lit(1)).alias("_n"))
    detail = F.format_string(f"%d {col} values missing from the parent", F.col("_n"))
    return CheckResult(_report(dataset, check_no, f"foreign_key:{col}", F.col("_n"), detail,
                               counted), missing)


def combine(results: Sequence[CheckResult]) -> DataFrame:
    """Stack the report rows of several checks."""
    out = results[0].report
    for r in results[1:]:
        out = out.unionByName(r.report)
    return out


# Column profiling and type inference ----------------------------------------

INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?$"


def _blank(c: Column) -> Column:
    return c.rlike(r"^\s*$")


def is_int32_text(c: Column) -> Column:
    """True for an optional sign and digits within the 32-bit integer range."""
    return c.rlike(INT_PATTERN) & c.try_cast("int").isNotNull()


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: non-NULL count, any comma, any dot, all-integer and all-date flags.

    ``all_integer``: every non-blank value, with ',' and '.' deleted, is a
    32-bit integer.  ``all_date``: every non-blank value is a ten-character
    year-first or day-first calendar date.  Both are false without non-blank
    values.  One aggregate pass covers all columns.
    """
    aggs, rows = [], []
    for i, name in enumerate(df.columns):
        c = F.col(name).cast("string")
        present = c.isNotNull() & ~_blank(c)
        stripped = F.translate(c, ",.", "")
        aggs += [F.count(c).alias(f"_v{i}"),
                 F.coalesce(F.bool_or(c.contains(",")), F.lit(False)).alias(f"_c{i}"),
                 F.coalesce(F.bool_or(c.contains(".")), F.lit(False)).alias(f"_d{i}"),
                 F.count_if(present).alias(f"_p{i}"),
                 F.count_if(present & is_int32_text(stripped)).alias(f"_i{i}"),
                 F.count_if(present & parse_date_multi(c).isNotNull()).alias(f"_t{i}")]
        rows.append(F.struct(
            F.lit(name).alias("column_name"), F.col(f"_v{i}").cast("bigint").alias("n_values"),
            F.col(f"_c{i}").alias("has_comma"), F.col(f"_d{i}").alias("has_dot"),
            ((F.col(f"_p{i}") > 0) & (F.col(f"_i{i}") == F.col(f"_p{i}"))).alias("all_integer"),
            ((F.col(f"_p{i}") > 0) & (F.col(f"_t{i}") == F.col(f"_p{i}"))).alias("all_date")))
    return df.agg(*aggs).select(_unpivot(rows))


def infer_types(df: DataFrame) -> dict[str, str]:
    """Choose DATE, INT, DECIMAL(15,3) or STRING per text column in one aggregate pass.

    Judged over non-NULL, non-blank values: DATE if all are calendar dates;
    else INT if all are 32-bit integers; else DECIMAL(15,3) if all are
    decimal numbers (thousands commas allowed) that fit and some has a dot;
    else STRING.  Only one small row (per-column counts) reaches the driver.
    """
    aggs = []
    for i, name in enumerate(df.columns):
        c = F.col(name).cast("string")
        present = c.isNotNull() & ~_blank(c)
        as_decimal = F.regexp_replace(c, ",", "").try_cast("decimal(15,3)")
        aggs += [F.count_if(present).alias(f"p{i}"),
                 F.count_if(present & parse_date_multi(c).isNotNull()).alias(f"t{i}"),
                 F.count_if(present & is_int32_text(c)).alias(f"i{i}"),
                 F.count_if(present & c.rlike(DECIMAL_PATTERN) & as_decimal.isNotNull()).alias(f"m{i}"),
                 F.count_if(present & c.contains(".")).alias(f"o{i}")]
    row = df.agg(*aggs).first()
    types = {}
    for i, name in enumerate(df.columns):
        p = row[f"p{i}"]
        if p == 0:
            types[name] = "string"
        elif row[f"t{i}"] == p:
            types[name] = "date"
        elif row[f"i{i}"] == p:
            types[name] = "int"
        elif row[f"m{i}"] == p and row[f"o{i}"] > 0:
            types[name] = "decimal(15,3)"
        else:
            types[name] = "string"
    return types


def cast_inferred(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Convert each column to its inferred type; blank values become NULL."""
    out = []
    for name in df.columns:
        c = F.col(name).cast("string")
        value = F.when(c.isNotNull() & ~_blank(c), c)
        kind = types.get(name, "string")
        if kind == "date":
            value = parse_date_multi(value)
        elif kind == "int":
            value = value.try_cast("int")
        elif kind.startswith("decimal"):
            value = F.regexp_replace(value, ",", "").try_cast(kind)
        out.append(value.alias(name))
    return df.select(*out)


def check_castable(df: DataFrame, cols: Sequence[str], to_type: str) -> DataFrame:
    """Per column: values (NULL included) that do not convert to ``to_type``."""
    agg = df.agg(*[F.count_if(F.col(c).try_cast(to_type).isNull()).alias(f"_n{i}")
                   for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n_failed"))
            for i, c in enumerate(cols)]
    out = agg.select(_unpivot(rows))
    return out.withColumn("status", status_of(F.col("n_failed")))


# Load-date consistency --------------------------------------------------------

def check_load_dates(spark: SparkSession, tables: Sequence[tuple[str, DataFrame, Column]],
                     against: str = "previous") -> DataFrame:
    """Compare each table's latest load date with the previous table's (or the first's).

    ``tables`` lists (name, DataFrame, load-date expression) in order.  Row 1
    is OK when it has a date; row n is OK when its date equals row n-1's
    (``against='previous'``) or row 1's (``against='first'``).
    """
    parts = [df.agg(F.max(expr).alias("latest_load"))
             .select(F.lit(i + 1).cast("int").alias("seq"), F.lit(name).alias("table_name"),
                     "latest_load")
             for i, (name, df, expr) in enumerate(tables)]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    order = Window.orderBy("seq")
    if against == "first":
        compared = F.first("latest_load").over(order.rowsBetween(Window.unboundedPreceding, 0))
        compared = F.when(F.col("seq") > 1, compared)
    else:
        compared = F.lag("latest_load").over(order)
    out = stacked.withColumn("compared_with", compared)
    ok = F.when(F.col("seq") == 1, F.col("latest_load").isNotNull()).otherwise(
        F.coalesce(F.col("latest_load") == F.col("compared_with"), F.lit(False)))
    return out.withColumn("status", F.when(ok, F.lit(OK)).otherwise(F.lit(NOK)))


class LoadDateMismatch(RuntimeError):
    """Raised when a load-date check has a failed row."""


def validation_history_rows(report: DataFrame, dataset: str, run_at,
                            history: DataFrame | None) -> DataFrame:
    """History rows for one validation run: per check, overall status and last full success."""
    overall = report.select(F.when(F.bool_or(F.col("status") == NOK), F.lit(NOK))
                            .otherwise(F.lit(OK))).scalar()
    run_ts = F.lit(run_at).cast("timestamp")
    if history is not None:
        previous = (history.where((F.col("sharepoint_list") == dataset) & (F.col("status_all") == OK))
                    .select(F.max("last_validate")).scalar())
    else:
        previous = F.lit(None).cast("timestamp")
    last = F.when(overall == OK, run_ts).otherwise(previous)
    return report.select(
        F.lit(dataset).alias("sharepoint_list"), F.col("status"), overall.alias("status_all"),
        F.col("check_no").cast("bigint").alias("validation_number"),
        F.col("check").alias("validation_descrip"), F.col("detail").alias("error_descr"),
        run_ts.alias("try_validate"), last.cast("timestamp").alias("last_validate"))


def check_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column, in one pass: values shorter than 10 characters, not digits-and-separators,
    and not a real calendar date (NULLs skipped); status OK when all three are 0."""
    aggs, rows = [], []
    for i, c in enumerate(cols):
        v = F.col(c).cast("string")
        present = v.isNotNull()
        aggs += [F.count_if(present & (F.length(v) < 10)).alias(f"_s{i}"),
                 F.count_if(present & ~v.rlike(r"^[0-9./-]+$")).alias(f"_d{i}"),
                 F.count_if(present & parse_date_multi(v).isNull()).alias(f"_c{i}")]
        rows.append(F.struct(F.lit(c).alias("column_name"), F.col(f"_s{i}").alias("too_short"),
                             F.col(f"_d{i}").alias("not_digits"), F.col(f"_c{i}").alias("not_a_date")))
    out = df.agg(*aggs).select(_unpivot(rows))
    return out.withColumn("status", status_of(F.col("not_a_date")))
