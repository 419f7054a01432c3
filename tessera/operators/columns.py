"""Column-level operators: typed casts, default filling and ordered classification rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cast_columns(df: DataFrame, fields: Sequence[str], to_type: str) -> DataFrame:
    """Cast the listed columns with ``try_cast`` (failures become NULL) in one projection.

    An empty list or a column the DataFrame lacks is an error.
    """
    if not fields:
        raise ValueError("no column to cast")
    missing = [f for f in fields if f not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.withColumns({f: F.col(f).try_cast(to_type) for f in fields})


def fill_defaults(df: DataFrame, text: str | None = "UNKNOWN", number: float | None = -1,
                  by_column: Mapping[str, object] | None = None) -> DataFrame:
    """Fill NULLs: text columns with ``text``, numeric columns with ``number``, or per column.

    Dates and timestamps are left alone unless ``by_column`` names them.
    """
    by_column = dict(by_column or {})
    fills: dict[str, Column] = {}
    for f in df.schema.fields:
        if f.name in by_column:
            value = by_column[f.name]
        elif isinstance(f.dataType, T.StringType) and text is not None:
            value = text
        elif isinstance(f.dataType, T.NumericType) and number is not None:
            value = number
        else:
            continue
        fills[f.name] = F.coalesce(F.col(f.name), F.lit(value).cast(f.dataType))
    return df.withColumns(fills) if fills else df


def classify(rules: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """Ordered conditional overwrites: the *last* rule whose condition holds wins.

    Written as one ``CASE`` with the rules in reverse order, so it is a single
    expression instead of a chain of column rewrites.
    """
    out = None
    for cond, value in reversed(list(rules)):
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.when(F.coalesce(cond, F.lit(False)), v) if out is None else out.when(
            F.coalesce(cond, F.lit(False)), v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if out is None else out.otherwise(d)
