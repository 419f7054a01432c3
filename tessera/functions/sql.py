"""Make the folding, date-parsing and masking expressions callable from Spark SQL.

They are registered as SQL functions whose body is a Spark expression
(``CREATE TEMPORARY FUNCTION ... RETURN ...``), so SQL users get the same
native, code-generated evaluation as the DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tessera.functions.text import ACCENTED, PLAIN

FUNCTIONS = {
    "strip_accents": ("s STRING", "STRING", f"translate(s, '{ACCENTED}', '{PLAIN}')"),
    "parse_date_multi": (
        "s STRING", "DATE",
        "CASE WHEN s RLIKE '^[0-9]{4}([-./])[0-9]{2}\\\\1[0-9]{2}$' "
        "THEN try_to_date(translate(s, './', '--'), 'yyyy-MM-dd') "
        "WHEN s RLIKE '^[0-9]{2}([-./])[0-9]{2}\\\\1[0-9]{4}$' "
        "THEN try_to_date(translate(s, './', '--'), 'dd-MM-yyyy') END"),
    "encrypt_text": ("s STRING, k BINARY", "STRING", "base64(aes_encrypt(s, k, 'GCM'))"),
    "decrypt_text": ("s STRING, k BINARY", "STRING",
                     "CAST(try_aes_decrypt(unbase64(s), k, 'GCM') AS STRING)"),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Register the functions for the session and return their names."""
    for name, (params, returns, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return list(FUNCTIONS)
