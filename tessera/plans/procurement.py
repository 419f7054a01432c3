"""Public procurement notices: name folding, rankings, fuzzy entity matching, profiling.

Entity matching compares spellings only within the same tax number (a blocking
key that is part of the rule, not a heuristic), on distinct spellings, with a
native similarity expression; the best candidates per target are kept with
ties by a rank over the (small) candidate set of each target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import fuzzy_best_match
from tessera.functions.text import ACCENTED, PLAIN, clean_entity_name, fold_lower, split_once
from tessera.operators.quality import profile_columns
from tessera.operators.ranking import ranked_top
from tessera.sources.tables import read_table

PRICE_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"


def fold_entity_names(notices: DataFrame) -> DataFrame:
    """Per distinct entity name: its folded matching form and its notice count."""
    return (notices.where(F.col("nome_entidade").isNotNull())
            .groupBy("nome_entidade").agg(F.count(F.lit(1)).alias("n_notices"))
            .select("nome_entidade", clean_entity_name("nome_entidade").alias("folded"),
                    "n_notices"))


def base_price(c: str = "preco_base"):
    """The base price when the whole text is a plain decimal number, else 0 (NULL too)."""
    text = F.col(c)
    value = F.when(text.rlike(PRICE_PATTERN), F.trim(text).try_cast("decimal(38,6)"))
    return F.coalesce(value, F.lit(0).cast("decimal(38,6)"))


def procurement_ranking(notices: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` entities (tax number, folded name) by total base price of distinct notices."""
    totals = (notices.distinct()
              .groupBy("nif_entidade", fold_lower("nome_entidade").alias("nome_folded"))
              .agg(F.sum(base_price()).alias("_total"))
              .withColumn("total_preco_base", F.round("_total", 2).cast("decimal(15,2)")))
    order = [F.col("total_preco_base").desc(), F.col("nif_entidade").asc(),
             F.col("nome_folded").asc()]
    return ranked_top(totals, order, k).select("rank", "nif_entidade", "nome_folded",
                                               "total_preco_base")


def entity_name_match(notices: DataFrame, target_year: str = "2020",
                      candidate_years: tuple[str, ...] = ("2018", "2019")) -> DataFrame:
    """For each (tax number, name) of ``target_year``: the most similar earlier spellings."""
    names = notices.select("nif_entidade", "nome_entidade", "ano")
    return fuzzy_best_match(names.where(F.col("ano") == target_year),
                            names.where(F.col("ano").isin(*candidate_years)),
                            "nome_entidade", "nome_entidade", ["nif_entidade"])


def customer_entity_match(customers: DataFrame, notices: DataFrame) -> DataFrame:
    """For each folded customer name: the most similar folded names of contracting entities."""
    return fuzzy_best_match(customers.select(clean_entity_name("company_name").alias("name")),
                            notices.select(clean_entity_name("nome_entidade").alias("name")), "name", "name")


def notices_by_cpv(notices: DataFrame) -> DataFrame:
    """Per CPV category code (text before the first ' - '): distinct notices and total base price."""
    code, _ = split_once(F.col("cpv_principal"), " - ")
    return (notices.distinct().withColumn("cpv_code", F.trim(code))
            .groupBy("cpv_code")
            .agg(F.count(F.lit(1)).alias("n_notices"),
                 F.round(F.sum(base_price()), 2).cast("decimal(20,2)").alias("total_preco_base")))


def query_notices_by_cpv(spark: SparkSession, root: str) -> DataFrame:
    """Distinct notices and total base price per CPV category code."""
    return notices_by_cpv(read_table(spark, root, "notices"))


def query_fold_entity_names(spark: SparkSession, root: str) -> DataFrame:
    """Per entity name: its folded matching form and notice count."""
    return fold_entity_names(read_table(spark, root, "notices"))


def query_procurement_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The five entities with the largest total base price."""
    return procurement_ranking(read_table(spark, root, "notices"))


def query_entity_name_match(spark: SparkSession, root: str) -> DataFrame:
    """For each latest-year entity spelling, the most similar earlier spellings."""
    return entity_name_match(read_table(spark, root, "notices"))


def query_customer_entity_match(spark: SparkSession, root: str) -> DataFrame:
    """For each customer name, the most similar contracting entities of all years."""
    return customer_entity_match(read_table(spark, root, "customer_list"), read_table(spark, root, "notices"))


def query_notice_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per notices column: commas, dots, integer-only and date-only facts."""
    return profile_columns(read_table(spark, root, "notices"))


# Expected-result SQL (DuckDB) -------------------------------------------------------

_LOWER_ACCENTED = ACCENTED[:26]
_UPPER_ACCENTED = ACCENTED[26:]

FOLD_ENTITY_NAMES_SQL = f"""
SELECT nome_entidade,
       replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
         translate(upper(nome_entidade), '{_UPPER_ACCENTED}{_LOWER_ACCENTED}', '{PLAIN[26:]}{PLAIN[:26]}'),
         '#', ''), '$', ''), '!', ''), '?', ''), '°', ''), '€', 'E'), '&', ' '), '’', ' '), '''', ' '), ':', ' ')
         AS folded,
       count(*)::BIGINT AS n_notices
FROM notices WHERE nome_entidade IS NOT NULL GROUP BY nome_entidade
"""

PROCUREMENT_RANKING_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM notices),
t AS (
  SELECT nif_entidade,
         translate(lower(nome_entidade), '{ACCENTED}', '{PLAIN}') AS nome_folded,
         CAST(round(sum(CASE WHEN regexp_matches(preco_base, '^\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*$')
                             THEN CAST(trim(preco_base) AS DECIMAL(38,6)) ELSE 0 END), 2) AS DECIMAL(15,2))
           AS total_preco_base
  FROM d GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY total_preco_base DESC, nif_entidade, nome_folded) AS INTEGER) AS rank,
       nif_entidade, nome_folded, total_preco_base
FROM t ORDER BY total_preco_base DESC, nif_entidade, nome_folded LIMIT 5
"""

_PROFILE_COLUMNS = ["num_anuncio", "dt_publicacao", "nif_entidade", "nome_entidade", "desc_anuncio",
                    "url_address", "num_dr", "num_serie", "tipo_acto", "tipo_contrato", "preco_base",
                    "cpv_principal", "modelo_anuncio", "ano"]


def _profile_sql(c: str) -> str:
    present = f"{c} IS NOT NULL AND NOT regexp_matches({c}, '^\\s*$')"
    stripped = f"replace(replace({c}, ',', ''), '.', '')"
    is_int = (f"(regexp_matches({stripped}, '^[+-]?[0-9]+$') "
              f"AND TRY_CAST({stripped} AS INTEGER) IS NOT NULL)")
    is_date = (f"(CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_STRPTIME({c}, '%Y-%m-%d') "
               f"WHEN regexp_matches({c}, '^[0-9]{{4}}\\.[0-9]{{2}}\\.[0-9]{{2}}$') THEN TRY_STRPTIME({c}, '%Y.%m.%d') "
               f"WHEN regexp_matches({c}, '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}$') THEN TRY_STRPTIME({c}, '%Y/%m/%d') "
               f"WHEN regexp_matches({c}, '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}$') THEN TRY_STRPTIME({c}, '%d-%m-%Y') "
               f"WHEN regexp_matches({c}, '^[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}$') THEN TRY_STRPTIME({c}, '%d.%m.%Y') "
               f"WHEN regexp_matches({c}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') THEN TRY_STRPTIME({c}, '%d/%m/%Y') "
               f"END IS NOT NULL)")
    return (f"SELECT '{c}' AS column_name, count({c})::BIGINT AS n_values, "
            f"coalesce(bool_or(contains({c}, ',')), false) AS has_comma, "
            f"coalesce(bool_or(contains({c}, '.')), false) AS has_dot, "
            f"(count(*) FILTER (WHERE {present}) > 0 AND "
            f"count(*) FILTER (WHERE {present} AND {is_int}) = count(*) FILTER (WHERE {present})) AS all_integer, "
            f"(count(*) FILTER (WHERE {present}) > 0 AND "
            f"count(*) FILTER (WHERE {present} AND {is_date}) = count(*) FILTER (WHERE {present})) AS all_date "
            f"FROM notices")


NOTICE_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(c) for c in _PROFILE_COLUMNS)

NOTICES_BY_CPV_SQL = """
SELECT trim(CASE WHEN cpv_principal IS NULL THEN NULL
                 WHEN strpos(cpv_principal, ' - ') > 0 THEN cpv_principal[1:strpos(cpv_principal, ' - ') - 1]
                 ELSE cpv_principal END) AS cpv_code,
       count(*)::BIGINT AS n_notices,
       CAST(round(sum(CASE WHEN regexp_matches(preco_base, '^\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*$')
                           THEN CAST(trim(preco_base) AS DECIMAL(38,6)) ELSE 0 END), 2) AS DECIMAL(20,2))
         AS total_preco_base
FROM (SELECT DISTINCT * FROM notices) GROUP BY 1
"""
