"""Contact data: type-2 history from change batches, and reversible column masking.

History: one version per (contact, effective date); the winning row of a
version is the latest loaded (then greatest batch file), chosen with a
``max`` aggregate over a struct.  Versions of a contact are chained with ``lead`` over the
contact's (few) versions.  Replaying a batch adds identical rows, which do not
change any winner, so the history is unchanged.

Masking: the registry names, per table, the columns to encrypt (flag ``SIM``).
Values are encrypted with Spark's AES-GCM (random IV, so equal values give
different ciphertexts) and stored as base64 text.  The key is handed to Spark
as the result of a one-row subquery, so it never appears in query plans,
logs or stored data.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sinks.files import replace_path
from tessera.sources.tables import read_table

HISTORY_KEY = "message_id"
EFFECTIVE = "date_of_birth"


#: What a version holds, in the order that decides between rows of one version: the latest
#: load, then the greatest batch file; rows still tied are equal by assumption, and the values
#: break such ties so every run picks the same row.
VERSION = ("loaded_at", "batch_file", "name", "email", "city")


def winning_versions(changes: DataFrame) -> DataFrame:
    """The winning row ``_v`` per (message_id, date_start)."""
    return (changes.where(F.col(EFFECTIVE).isNotNull())
            .groupBy(HISTORY_KEY, F.col(EFFECTIVE).alias("date_start"))
            .agg(F.max(F.struct(*VERSION)).alias("_v")))


def contact_history(changes: DataFrame) -> DataFrame:
    """Type-2 history: (message_id, name, email, city, date_start, date_end, is_active)."""
    versions = winning_versions(changes)
    nxt = F.lead("date_start").over(Window.partitionBy(HISTORY_KEY).orderBy("date_start"))
    return versions.select(
        HISTORY_KEY, F.col("_v.name").alias("name"), F.col("_v.email").alias("email"),
        F.col("_v.city").alias("city"), "date_start", nxt.alias("date_end")
    ).withColumn("is_active", F.col("date_end").isNull())


def rebuild_history(changes: DataFrame, target: str) -> DataFrame:
    """Write the history built from all change batches to a new location, then swap it in."""
    return replace_path(contact_history(changes), target)


class MissingMaskingRules(RuntimeError):
    """Raised when the registry has no rule for the table being masked."""


def flagged_columns(df: DataFrame, rules: DataFrame, table: str) -> list[str]:
    """Columns of ``df`` the registry flags (exact ``SIM``) for ``table``; unknown names ignored.

    Only the rule rows of one table reach the driver (bounded by its column
    count, not by data volume).
    """
    mine = rules.where(F.col("tabela_de_origem") == table)
    rows = mine.select("coluna_de_origem", "campo_mascarado").distinct().collect()
    if not rows:
        raise MissingMaskingRules(f"no masking rule for table {table!r}")
    wanted = {r.coluna_de_origem for r in rows if r.campo_mascarado == "SIM"}
    return [c for c in df.columns if c in wanted]


def _key_column(spark: SparkSession, key: bytes) -> Column:
    if len(key) not in (16, 24, 32):
        raise ValueError("the key must have 16, 24 or 32 bytes")
    holder = spark.createDataFrame([(bytearray(key),)], T.StructType([T.StructField("k", T.BinaryType())]))
    return holder.select("k").scalar()


def _as_text(df: DataFrame, c: str) -> Column:
    kind = df.schema[c].dataType
    if isinstance(kind, T.DateType):
        return F.date_format(F.col(c), "yyyy-MM-dd")
    return F.col(c).cast("string")


def mask_columns(df: DataFrame, rules: DataFrame, table: str, key: bytes) -> DataFrame:
    """Encrypt the flagged columns (as text) with AES-GCM; NULL stays NULL."""
    return encrypt_columns(df, flagged_columns(df, rules, table), key)


def encrypt_columns(df: DataFrame, cols: list[str], key: bytes) -> DataFrame:
    """Encrypt ``cols`` (as text) with AES-GCM; NULL stays NULL."""
    k = _key_column(df.sparkSession, key)
    enc = {c: F.base64(F.aes_encrypt(_as_text(df, c), k, F.lit("GCM"))) for c in cols}
    return df.withColumns(enc) if enc else df


def unmask_columns(df: DataFrame, rules: DataFrame, table: str, key: bytes) -> DataFrame:
    """Decrypt the flagged columns back to text; a wrong key gives NULL, never wrong text."""
    cols = flagged_columns(df, rules, table)
    k = _key_column(df.sparkSession, key)
    dec = {c: F.try_aes_decrypt(F.unbase64(F.col(c)), k, F.lit("GCM")).cast("string") for c in cols}
    return df.withColumns(dec) if dec else df


def mask_registered_tables(rules: DataFrame, tables: Mapping[str, DataFrame], target: str,
                           key: bytes) -> DataFrame:
    """Write a masked copy ``target/<table>`` of every table with flagged columns; report per column.

    The report has ``tabela_de_origem, coluna_de_origem, status, n_rows, n_masked``: ``MASKED``,
    ``NO COLUMN`` or ``NO TABLE``.  Only the registry's flagged rules and one row of counts per
    table reach the driver.
    """
    flagged = (rules.where(F.col("campo_mascarado") == "SIM")
               .select("tabela_de_origem", "coluna_de_origem").distinct().collect())
    report = []
    for table in sorted({r.tabela_de_origem for r in flagged}):
        wanted = sorted(r.coluna_de_origem for r in flagged if r.tabela_de_origem == table)
        if table not in tables:
            report += [(table, c, "NO TABLE", None, None) for c in wanted]
            continue
        df = tables[table]
        cols = [c for c in wanted if c in df.columns]
        if cols:
            df = replace_path(encrypt_columns(df, cols, key), f"{target.rstrip('/')}/{table}")
        n_rows, *n_masked = df.agg(F.count("*"), *[F.count(F.col(f"`{c}`")) for c in cols]).first()
        masked = dict(zip(cols, n_masked))
        report += [(table, c, "MASKED" if c in masked else "NO COLUMN", n_rows, masked.get(c)) for c in wanted]
    return rules.sparkSession.createDataFrame(
        report, "tabela_de_origem string, coluna_de_origem string, status string, n_rows long, n_masked long")


def new_key() -> bytes:
    """A fresh random 256-bit key."""
    return os.urandom(32)


def query_contact_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 contact history with validity ranges and active flags, stored before it is read."""
    from tessera.session import scratch_path
    return rebuild_history(read_table(spark, root, "contact_changes"), scratch_path(spark, "contact-history"))


def query_mask_contacts(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """The stored masked copy of the contacts.

    Pass a ``key`` to be able to unmask the copy; a fresh one is not kept anywhere.
    """
    from tessera.session import scratch_path
    masked = mask_columns(read_table(spark, root, "contact_changes"),
                          read_table(spark, root, "masking_rules"), "contact_changes", key or new_key())
    return replace_path(masked, scratch_path(spark, "masked-contacts"))


def query_unmask_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Mask the contacts with a fresh key, store the masked copy, and decrypt it back."""
    from tessera.session import scratch_path
    rules = read_table(spark, root, "masking_rules")
    key = new_key()
    masked = mask_columns(read_table(spark, root, "contact_changes"), rules, "contact_changes", key)
    stored = replace_path(masked, scratch_path(spark, "masked-contacts"))
    return unmask_columns(stored, rules, "contact_changes", key)


#: Tables that may hold personal data.
MASKABLE = ("contact_changes", "postings", "staff_roster", "fleet_movements", "vehicle_snapshots",
            "access_lines", "bot_events")


def query_mask_registered_tables(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """Mask every flagged table into a fresh folder; what was encrypted and what could not be.

    Pass a ``key`` to be able to unmask the copies; a fresh one is not kept anywhere.
    """
    from tessera.session import scratch_path
    tables = {name: read_table(spark, root, name) for name in MASKABLE}
    return mask_registered_tables(read_table(spark, root, "masking_rules"), tables,
                                  scratch_path(spark, "masked"), key or new_key())


# Expected-result SQL (DuckDB) -------------------------------------------------------

CONTACT_HISTORY_SQL = """
WITH w AS (
  SELECT message_id, date_of_birth AS date_start,
         arg_max(struct_pack(name := name, email := email, city := city), struct_pack(l := loaded_at, b := batch_file)) AS v
  FROM contact_changes WHERE date_of_birth IS NOT NULL GROUP BY 1, 2)
SELECT message_id, v.name AS name, v.email AS email, v.city AS city, date_start,
       lead(date_start) OVER (PARTITION BY message_id ORDER BY date_start) AS date_end,
       lead(date_start) OVER (PARTITION BY message_id ORDER BY date_start) IS NULL AS is_active
FROM w
"""

UNMASK_CONTACTS_SQL = """
SELECT message_id, name, email, strftime(date_of_birth, '%Y-%m-%d') AS date_of_birth, city,
       batch_file, loaded_at
FROM contact_changes
"""
