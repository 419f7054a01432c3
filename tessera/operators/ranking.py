"""Sorts, top-k and best-per-group selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked_top(df: DataFrame, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k (a distributed top-k, then k rows ranked)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_groups(df: DataFrame, keys: Sequence[str], measure: Column, k: int,
               name: str = "total") -> DataFrame:
    """The ``k`` groups with the largest ``measure`` sum, ties broken by the keys, ranked 1..k."""
    totals = df.groupBy(*keys).agg(F.sum(measure).alias(name))
    order = [F.col(name).desc(), *[F.col(c).asc() for c in keys]]
    return ranked_top(totals, order, k)


def best_per_group(df: DataFrame, keys: Sequence[str], score: str) -> DataFrame:
    """All rows that reach their group's maximum ``score`` (ties kept).

    The maxima come from an aggregate (combined map-side) joined back, so a
    large group is never sorted as a whole.
    """
    best = df.groupBy(*keys).agg(F.max(score).alias("_best"))
    return (df.join(best, list(keys)).where(F.col(score) == F.col("_best")).drop("_best"))
