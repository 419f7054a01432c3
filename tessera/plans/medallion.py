"""Layered ingestion of one source: bronze (clean names), silver (clean, typed values), gold.

* bronze: column names upper-cased, spaces to ``_``, accents folded; values as landed.
* silver: values upper-cased and accent-folded, then each column converted to
  the type its values support (DATE, INT, DECIMAL(15,3) or STRING); blanks
  become NULL.  Type inference is one aggregate pass over all columns.
* gold: business keys zero-padded to their fixed width (rightmost characters kept).

Each layer can be stored (replacing the previous version) and the run can stop
at any layer.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import fold_lower, fold_upper
from tessera.operators.quality import cast_inferred, infer_types
from tessera.sinks.files import replace_path
from tessera.sources.tables import read_table

LAYERS = ("bronze", "silver", "gold")
# Business keys of the gold layer and their fixed widths.
KEY_WIDTHS = {"MATERIAL_KEY": 18, "CUSTOMER_KEY": 10, "DISTR_CHAN_KEY": 2, "EAN": 14}


def clean_name(name: str, case: str = "upper", fold: bool = True) -> str:
    """Upper (or lower) case, spaces to ``_``, accents folded unless ``fold`` is false."""
    from tessera.functions.text import ACCENTED, PLAIN
    out = (name.upper() if case == "upper" else name.lower()).replace(" ", "_")
    return out.translate(str.maketrans(ACCENTED, PLAIN)) if fold else out


def normalize_column_names(df: DataFrame, case: str = "upper", fold: bool = True) -> DataFrame:
    """Rename every column with :func:`clean_name` in one projection; names may not collide."""
    names = [clean_name(c, case, fold) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"normalised column names collide: {names}")
    return df.toDF(*names)


def normalize_values(df: DataFrame, cols: list[str] | None = None, case: str = "upper") -> DataFrame:
    """Fold case and accents of the given (default: all) text columns; others pass through."""
    text = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    chosen = text if cols is None else set(cols) & text
    fold = fold_upper if case == "upper" else fold_lower
    return df.select(*[fold(F.col(f"`{c}`")).alias(c) if c in chosen else F.col(f"`{c}`")
                       for c in df.columns])


def pad_keys(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Zero-pad keys and keep the rightmost ``width`` characters (EAN trimmed, renamed EAN_CODE)."""
    out = df
    for col, width in widths.items():
        if col not in df.columns:
            continue
        value = F.trim(F.col(col)) if col == "EAN" else F.col(col)
        padded = F.right(F.concat(F.lit("0" * width), value.cast("string")), F.lit(width))
        out = out.withColumn(col, padded)
    if "EAN" in out.columns and "EAN" in widths:
        out = out.withColumnRenamed("EAN", "EAN_CODE")
    return out


def medallion(source: DataFrame, until: str = "silver", store: str | None = None,
              key_widths: Mapping[str, int] | None = None,
              types: dict[str, str] | None = None) -> DataFrame:
    """Run the layers up to ``until`` and return that layer.

    With ``store``, each layer built replaces ``store/<layer>`` before the next
    one is built, and later layers read the stored version.  ``types`` states the types of
    columns that are not text; without it they are inferred from the values.
    """
    if until not in LAYERS:
        raise ValueError(f"until must be one of {LAYERS}, got {until!r}")
    bronze = normalize_column_names(source)
    if store:
        bronze = replace_path(bronze, f"{store.rstrip('/')}/bronze")
    if until == "bronze":
        return bronze
    folded = normalize_values(bronze)
    silver = cast_inferred(folded, infer_types(folded) if types is None else types)
    if store:
        silver = replace_path(silver, f"{store.rstrip('/')}/silver")
    if until == "silver":
        return silver
    gold = pad_keys(silver, key_widths or KEY_WIDTHS)
    if store:
        gold = replace_path(gold, f"{store.rstrip('/')}/gold")
    return gold


def query_medallion_notices(spark: SparkSession, root: str) -> DataFrame:
    """Notices through bronze and silver, each layer stored under the shared checkpoint folder."""
    from tessera.session import scratch_path
    return medallion(read_table(spark, root, "notices"), until="silver",
                     store=scratch_path(spark, "medallion-notices"))


def _silver_sql() -> str:
    from tessera.functions.text import ACCENTED, PLAIN
    cols = {"num_anuncio": "string", "dt_publicacao": "date", "nif_entidade": "int",
            "nome_entidade": "string", "desc_anuncio": "string", "url_address": "string",
            "num_dr": "int", "num_serie": "int", "tipo_acto": "string", "tipo_contrato": "string",
            "preco_base": "string", "cpv_principal": "string", "modelo_anuncio": "string",
            "ano": "int"}
    parts = []
    for c, kind in cols.items():
        v = (f"CASE WHEN regexp_matches(translate(upper({c}), '{ACCENTED}', '{PLAIN}'), '^\\s*$') "
             f"THEN NULL ELSE translate(upper({c}), '{ACCENTED}', '{PLAIN}') END")
        if kind == "int":
            v = f"CASE WHEN regexp_matches({v}, '^[+-]?[0-9]+$') THEN TRY_CAST({v} AS INTEGER) END"
        elif kind == "date":
            v = f"CAST(TRY_STRPTIME(replace(replace({v}, '.', '-'), '/', '-'), '%Y-%m-%d') AS DATE)"
        parts.append(f"{v} AS {c.upper()}")
    return "SELECT " + ",\n  ".join(parts) + "\nFROM notices"


MEDALLION_NOTICES_SQL = _silver_sql()
