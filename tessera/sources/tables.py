"""Access to the stored tables of one data folder or catalog database.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
A root of the form ``catalog:<database>`` (or just ``catalog:`` for the
current database) reads the tables from the session catalog instead, so every
job also runs over metastore tables or views.  Readers return lazy DataFrames,
so column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOG_PREFIX = "catalog:"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in the data folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the data folder (or catalog database) ``root``."""
    if root.startswith(CATALOG_PREFIX):
        database = root[len(CATALOG_PREFIX):].strip()
        return spark.table(f"{database}.{name}" if database else name)
    return spark.read.parquet(table_path(root, name))
