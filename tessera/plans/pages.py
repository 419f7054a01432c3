"""Stored web pages: each page's first HTML table, as rows or as a dictionary of fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.html import html_table_columns, html_table_rows
from tessera.sources.tables import read_table


def query_html_table_rows(spark: SparkSession, root: str) -> DataFrame:
    """(page_id, row_no, cells) for the first table of every stored page."""
    return html_table_rows(read_table(spark, root, "pages"))


def field_dictionary(pages: DataFrame) -> DataFrame:
    """The documented fields of every page: name, type, length and note."""
    fields = html_table_columns(pages, ["Campo", "Tipo", "Tamanho", "Nota"])
    whole = F.when(F.col("Tamanho").rlike("^[+-]?[0-9]+$"), F.col("Tamanho").try_cast("int"))
    return fields.select("page_id", "field_no", "url", F.col("Campo").alias("campo"), F.col("Tipo").alias("tipo"),
                         whole.alias("tamanho"), F.col("Nota").alias("nota"))


def query_field_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """One dictionary of the table fields that the saved pages document."""
    return field_dictionary(read_table(spark, root, "field_pages"))
