"""Relational databases through Spark's JDBC source and sink.

Reads are split into ``num_partitions`` range queries on a numeric or date
column, with the bounds taken from one ``min``/``max`` query, so a large table
is read by many tasks instead of one connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def bounds_query(table_or_query: str, column: str) -> str:
    """Subquery for the least and greatest ``column`` of a table or a ``(SELECT ...) alias``."""
    return f"(SELECT min({column}) AS lo, max({column}) AS hi FROM {table_or_query}) bounds"


def read_jdbc(spark: SparkSession, url: str, table_or_query: str,
              partition_column: str | None = None, num_partitions: int = 8,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table or a ``(SELECT ...) alias`` subquery, range-partitioned when a column is given."""
    props = dict(properties or {})
    if not partition_column:
        return spark.read.jdbc(url, table_or_query, properties=props)
    bounds = spark.read.jdbc(url, bounds_query(table_or_query, partition_column),
                             properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table_or_query, properties=props)
    return spark.read.jdbc(url, table_or_query, column=partition_column, lowerBound=bounds["lo"],
                           upperBound=bounds["hi"], numPartitions=num_partitions, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               batch_size: int = 1000, properties: dict[str, str] | None = None) -> None:
    """Insert the rows into a database table in batches, one connection per task."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode=mode, properties=props)
