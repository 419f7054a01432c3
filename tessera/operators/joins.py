"""Join patterns: per-key aggregates with defaults, and best fuzzy matches with ties."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.fuzzy import code_points, masks_of_points, score_of_points
from tessera.operators.matching import best_matches


def join_aggregates(dim: DataFrame, fact: DataFrame, on: Sequence[str],
                    measures: Mapping[str, Column], defaults: Mapping[str, object] | None = None
                    ) -> DataFrame:
    """Attach per-key fact aggregates to ``dim`` (left join), with defaults for keys without facts.

    The facts are aggregated first (map-side combine), so the join sees one
    row per key however the facts are skewed.
    """
    agg = fact.groupBy(*on).agg(*[expr.alias(name) for name, expr in measures.items()])
    out = dim.join(agg, list(on), "left")
    for name, value in (defaults or {}).items():
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    return out


def fuzzy_best_match(targets: DataFrame, candidates: DataFrame, target_col: str,
                     candidate_col: str, block_on: Sequence[str] = ()) -> DataFrame:
    """Best-scoring candidates per target, ties kept: (blocks..., target, candidate, score).

    Both sides are de-duplicated first, and only targets and candidates with
    equal blocking keys are compared (an equi-join, never a cross product), so
    the work is the sum over blocks of distinct spellings squared.  The
    character masks of the bit-parallel LCS are computed once per distinct
    spelling, before the join, so each pair is scored once, in one pass over one string.

    Without blocking keys every target is judged against every candidate, see
    :func:`tessera.operators.matching.best_matches`.
    """
    if not block_on:
        return best_matches(targets, candidates, target_col, candidate_col)
    t = (targets.select(*block_on, F.col(target_col).alias("target")).distinct()
         .withColumn("_pt", code_points("target")).withColumn("_mt", masks_of_points(F.col("_pt"))))
    c = (candidates.select(*block_on, F.col(candidate_col).alias("candidate")).distinct()
         .withColumn("_pc", code_points("candidate")).withColumn("_mc", masks_of_points(F.col("_pc"))))
    pairs = t.join(c, list(block_on))
    score = score_of_points(F.col("_pt"), F.col("_pc"), F.col("_mt"), F.col("_mc"))
    scored = pairs.select(*block_on, "target", "candidate", score.alias("score"))
    best = F.max("score").over(Window.partitionBy(*block_on, "target"))
    return (scored.withColumn("_best", best).where(F.col("score") == F.col("_best"))
            .select(*block_on, "target", "candidate", "score"))
