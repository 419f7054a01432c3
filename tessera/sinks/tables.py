"""Catalog table writers: replace, append (aligned by name) and clear."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DATED = re.compile(r"^[A-Za-z_][A-Za-z0-9_.]*$")


def dated_name(name: str, stamp: str) -> str:
    """Table name with a ``yyyyMMdd`` suffix, as used for dated copies."""
    if not re.fullmatch(r"\d{8}", stamp):
        raise ValueError(f"stamp must be yyyyMMdd, got {stamp!r}")
    return f"{name}_{stamp}"


def replace_table(df: DataFrame, name: str, path: str | None = None,
                  fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> None:
    """Replace a catalog table's data and schema with ``df``."""
    if not _DATED.match(name):
        raise ValueError(f"invalid table name {name!r}")
    writer = df.write.mode("overwrite").format(fmt).option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def append_table(df: DataFrame, name: str, fmt: str = "parquet",
                 partition_by: tuple[str, ...] = ()) -> None:
    """Create the table if absent, else append; columns align by name, omitted ones are NULL."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        target = spark.table(name).schema
        df = df.select(*[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields])
        df.write.insertInto(name)
        return
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def clear_table(spark: SparkSession, name: str, drop: bool = False) -> None:
    """Drop a table with its data, or truncate it, before a reload."""
    if not _DATED.match(name):
        raise ValueError(f"invalid table name {name!r}")
    if drop:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    elif spark.catalog.tableExists(name):
        spark.sql(f"TRUNCATE TABLE {name}")
