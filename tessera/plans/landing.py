"""Jobs over landed files that are kept as rows: path, landing time and base64 content.

Each file is decoded inside one task; files are independent, so the work spreads over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.ingestion import load_lines
from tessera.plans.medallion import medallion
from tessera.session import scratch_path
from tessera.sources.feeds import FeedSpec, Field
from tessera.sources.files import delimited_rows, path_class, with_file_lineage, zipped_csv_rows
from tessera.sources.tables import read_table
from tessera.sources.workbooks import workbook_rows

#: Classes of landed files: name, texts of which the path holds one, texts that it must not hold.
CLASSES = [("workbook", [".xls"], []), ("archive", [".zip"], []), ("sellout", ["sellout"], ["teste"])]

WARRANTIES = FeedSpec("*.csv", "warranties", (
    Field("sk_cliente", "bigint"), Field("sk_prod_financeiro", "bigint"), Field("desc_produto"),
    Field("dat_dia_garantia", "date"), Field("dat_dia_cancelamento", "date"),
    Field("qtd_meses_garantia", "int"), Field("val_venda_garantia", "decimal(16,4)"), Field("origem"),
), ("sk_cliente",))

SELLOUT_COLUMNS = ["Material Key", "Customer Key", "Distr Chan Key", "EAN", "Descrição", "Data Venda", "Preço"]
HOURS_COLUMNS = ["Colaborador", "Empresa", "Data", "Horas", "Nota"]

SELLOUT_TYPES = {"DATA_VENDA": "date", "PRECO": "decimal(15,3)"}


def file_contents(landed: DataFrame, kind: str) -> DataFrame:
    """``path`` and ``content`` (bytes) of the landed files of one class."""
    return (landed.where(path_class(F.col("file_path"), CLASSES) == kind)
            .select(F.col("file_path").alias("path"), F.unbase64("content").alias("content")))


def landing_inventory(landed: DataFrame, rules: list[tuple[str, list[str], list[str]]] = CLASSES) -> DataFrame:
    """Per class of landed files: their number, total size, and first and last landing time."""
    return landed.groupBy(path_class(F.col("file_path"), rules, "other").alias("class")).agg(
        F.count("*").alias("n_files"),
        F.coalesce(F.sum(F.length(F.unbase64("content")).cast("long")), F.lit(0)).alias("n_bytes"),
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))


def archived_lines(archives: DataFrame) -> DataFrame:
    """Lines of the delimited members of archives, as landed feed lines with their fields."""
    return zipped_csv_rows(archives).select(
        F.concat_ws("/", "archive", "member").alias("file_name"),
        F.col("row_no").cast("long").alias("line_no"), F.concat_ws(";", "fields").alias("line"), "fields")


def landed_hours(landed: DataFrame) -> DataFrame:
    """Rows of all landed workbooks of working hours, with the lineage that their paths tell."""
    return with_file_lineage(workbook_rows(file_contents(landed, "workbook"), HOURS_COLUMNS))


def hours_plan_vs_actual(hours: DataFrame) -> DataFrame:
    """Planned against actual hours per scenario, company and month.

    Missing hours add nothing; rows without a company or a date form groups of their own.
    """
    def total(kind: str) -> Column:
        hours_of = F.when(F.col("original_type") == kind, F.col("Horas").try_cast("double"))
        return F.coalesce(F.sum(hours_of), F.lit(0.0))

    month = F.trunc(F.left("Data", F.lit(10)).try_cast("date"), "month")
    return (hours.groupBy("scenario_comp", "Empresa", month.alias("month"))
            .agg(total("plano").alias("planned_hours"), total("real").alias("actual_hours"),
                 F.count_distinct("Colaborador").alias("employees"))
            .select("scenario_comp", "Empresa", "month", "planned_hours", "actual_hours",
                    (F.col("actual_hours") - F.col("planned_hours")).alias("difference"),
                    (F.col("actual_hours") / F.nullif("planned_hours", F.lit(0.0))).alias("ratio"), "employees"))


def query_read_zipped_csv(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the delimited members of all landed archives, with archive and member names."""
    return zipped_csv_rows(file_contents(read_table(spark, root, "landed_files"), "archive"))


def query_read_excel_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the first sheet of every landed workbook, with file lineage."""
    return landed_hours(read_table(spark, root, "landed_files"))


def query_hours_plan_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    """Planned against actual working hours from the landed workbooks."""
    return hours_plan_vs_actual(landed_hours(read_table(spark, root, "landed_files")))


def query_landing_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Number and size of the landed files per class."""
    return landing_inventory(read_table(spark, root, "landed_files"))


def query_ingest_warranties(spark: SparkSession, root: str, feed: FeedSpec = WARRANTIES) -> DataFrame:
    """Warranty sales from landed archives, loaded behind the required-key gate, with audit rows."""
    return load_lines(archived_lines(file_contents(read_table(spark, root, "landed_files"), "archive")), feed)


def query_sellout_gold(spark: SparkSession, root: str, until: str = "gold") -> DataFrame:
    """Landed sell-out files through bronze, silver and gold; each layer is stored."""
    files = file_contents(read_table(spark, root, "landed_files"), "sellout")
    return medallion(delimited_rows(files, SELLOUT_COLUMNS).drop("file_path"), until,
                     scratch_path(spark, "sellout"), types=SELLOUT_TYPES)
