"""Set operations: unions by column name and positional distinct unions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ragged_union(*dfs: DataFrame) -> DataFrame:
    """Union by column name: columns in first-seen order, gaps NULL, duplicates kept.

    Columns whose types differ between inputs are unified by casting to text.
    """
    types: dict[str, object] = {}
    clash: set[str] = set()
    for df in dfs:
        for f in df.schema.fields:
            if f.name in types and types[f.name] != f.dataType:
                clash.add(f.name)
            types.setdefault(f.name, f.dataType)
    aligned = [df.select(*[F.col(c).cast("string").alias(c) if c in clash else F.col(c)
                           for c in df.columns]) for df in dfs]
    out = aligned[0]
    for df in aligned[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Positional SQL ``UNION``: rows of both inputs, each distinct row once."""
    return a.union(b).distinct()
