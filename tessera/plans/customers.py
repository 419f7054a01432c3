"""Customer jobs: account summaries, and address cleaning with stored coordinate lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import clean_entity_name, clean_postcode
from tessera.sources.tables import read_table


def customer_account_summary(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per customer with accounts: names, sorted account ids, count, total and average balance.

    Accounts are aggregated per customer first (partial aggregation), then
    joined to the customers; customers without accounts drop out.
    """
    per_customer = accounts.groupBy("customerid").agg(
        F.sort_array(F.collect_list("accountid")).alias("accounts"),
        F.count(F.lit(1)).alias("numberAccounts"),
        F.sum("balance").alias("totalBalance"))
    joined = customers.join(per_customer, "customerid")
    return joined.select("customerid", "forename", "surname", "accounts", "numberAccounts",
                         "totalBalance",
                         (F.col("totalBalance") / F.col("numberAccounts")).alias("averageBalance"))


def tpch_customers(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Customers (id, forename, surname = nation name) and accounts (orders) of a folder."""
    nation = read_table(spark, root, "nation").select("n_nationkey", "n_name")
    customers = (read_table(spark, root, "customer")
                 .join(nation, F.col("c_nationkey") == F.col("n_nationkey"), "left")
                 .select(F.col("c_custkey").alias("customerid"), F.col("c_name").alias("forename"),
                         F.col("n_name").alias("surname")))
    accounts = read_table(spark, root, "orders").select(
        F.col("o_custkey").alias("customerid"), F.col("o_orderkey").alias("accountid"),
        F.col("o_totalprice").alias("balance"))
    return customers, accounts


def query_customer_account_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer with accounts: names, sorted accounts, count, total and average."""
    return customer_account_summary(*tpch_customers(spark, root))


def lookup_coordinates(responses: DataFrame) -> DataFrame:
    """One (key, longitude, latitude) per lookup key from stored JSON responses with status 200.

    Keys are compared with spaces removed; when a key has several successful
    responses, the coordinates of the greatest response text are kept, so the
    join below can never multiply customer rows.
    """
    body = F.try_parse_json(F.col("body"))
    ok = F.try_variant_get(body, "$.status", "int") == 200
    coords = responses.where(ok).select(
        F.regexp_replace(F.col("postcode"), " ", "").alias("_key"),
        F.try_variant_get(body, "$.result.longitude", "double").alias("LONGITUDE"),
        F.try_variant_get(body, "$.result.latitude", "double").alias("LATITUDE"),
        F.col("body"))
    best = F.max_by(F.struct("LONGITUDE", "LATITUDE"), F.col("body"))
    return coords.groupBy("_key").agg(best.alias("_c")).select(
        "_key", F.col("_c.LONGITUDE").alias("LONGITUDE"), F.col("_c.LATITUDE").alias("LATITUDE"))


def customer_addresses(customers: DataFrame, responses: DataFrame) -> DataFrame:
    """Cleaned POSTCODE, COMPANY_NAME, PHONE with LONGITUDE and LATITUDE (NULL when not found)."""
    cleaned = customers.select(
        clean_postcode(F.upper(F.col("POSTCODE"))).alias("POSTCODE"),
        clean_entity_name("COMPANY_NAME").alias("COMPANY_NAME"), F.col("PHONE"))
    keyed = cleaned.withColumn("_key", F.regexp_replace(F.col("POSTCODE"), " ", ""))
    return (keyed.join(lookup_coordinates(responses), "_key", "left")
            .select("POSTCODE", "COMPANY_NAME", "PHONE", "LONGITUDE", "LATITUDE"))


CUSTOMER_ACCOUNT_SUMMARY_SQL = """
SELECT c.c_custkey AS customerid, c.c_name AS forename, n.n_name AS surname,
       list_sort(list(o.o_orderkey)) AS accounts, count(*)::BIGINT AS numberAccounts,
       sum(o.o_totalprice) AS totalBalance, sum(o.o_totalprice) / count(*) AS averageBalance
FROM customer c LEFT JOIN nation n ON n.n_nationkey = c.c_nationkey
JOIN orders o ON o.o_custkey = c.c_custkey
GROUP BY c.c_custkey, c.c_name, n.n_name
"""
