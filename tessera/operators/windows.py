"""Window-style operators that stay distributed.

``global_row_number`` numbers all rows 1..n in one total order without a
single-partition window: rows are range-partitioned and sorted, each task
numbers its own rows, and a per-task offset (one small row per partition) is
added.  The sorted, locally numbered data is checkpointed first so that the
counts and the numbers come from the same materialisation, also when a task is
re-run after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def global_row_number(df: DataFrame, order: Sequence[Column], out: str = "row_no",
                      partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1..n following ``order`` (a total order up to equal rows)."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    # rows equal in every sort key are interchangeable; a position-in-input tie-breaker
    # lets the range partitioner split even a very large group of such rows
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    full = [*order, F.col("_tie").asc()]
    ordered = keyed.repartitionByRange(n_parts, *full).sortWithinPartitions(*full).drop("_tie")
    local = (ordered.withColumn("_part", F.spark_partition_id())
             .withColumn("_mono", F.monotonically_increasing_id()))
    local = cut_lineage(local)
    # monotonically_increasing_id = (partition index << 33) + position in partition
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # bounded: one row per partition of the numbered data
    numbered = local.join(F.broadcast(offsets), "_part")
    value = F.coalesce(F.col("_offset"), F.lit(0)) + position + 1
    return numbered.withColumn(out, value.cast("bigint")).drop("_part", "_mono", "_offset")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   cols: Sequence[str]) -> DataFrame:
    """One row per key with ``cols`` from the row greatest in ``order``.

    A ``max`` over the struct (order..., cols...): combined map-side, and ties
    on the order are broken by the values, so the result is deterministic.
    """
    key = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                   *[F.col(c).alias(f"_v{i}") for i, c in enumerate(cols)])
    return (df.groupBy(*keys).agg(F.max(key).alias("_latest"))
            .select(*keys, *[F.col(f"_latest._v{i}").alias(c) for i, c in enumerate(cols)]))


def group_stats_on_rows(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Put a group's min, max and range of ``col`` on each of its rows (join of an aggregate)."""
    stats = df.groupBy(*keys).agg(F.min(col).alias(f"{col}_min"), F.max(col).alias(f"{col}_max"))
    return (df.join(stats, list(keys), "left")
            .withColumn(f"{col}_range", F.col(f"{col}_max") - F.col(f"{col}_min")))


def days_since_previous(df: DataFrame, key: str, date: str, order: Sequence[str], out: str,
                        where: Column | None = None) -> DataFrame:
    """Add ``out`` = days since the previous event of the same ``key`` (-1 for the first).

    Events are ordered by ``date`` then ``order``; only the first event of a
    (key, day) can be more than 0 days after its predecessor.  The gap is
    computed on one row per (key, day) with an event (a window over a key's
    *days*, bounded by the calendar however many events the key has) and
    left-joined back on (key, day).  The window that picks the day's first
    event is partitioned by (key, day, is-event), which the join's
    partitioning already satisfies, so the rows are shuffled once and no task
    ever holds all events of one key.  Repeated calls on the same key and date
    reuse that partitioning.  With ``where``, only matching rows are events;
    other rows, and rows without a date, get -1.
    """
    is_event = F.coalesce(where, F.lit(False)) if where is not None else F.lit(True)
    flagged = df.withColumn("_event", is_event & F.col(date).isNotNull())
    days = flagged.where("_event").select(key, date).distinct()
    prev = F.lag(date).over(Window.partitionBy(key).orderBy(date))
    days = days.withColumn("_gap", F.when(prev.isNull(), F.lit(-1)).otherwise(F.datediff(date, prev)))
    joined = flagged.join(days, [key, date], "left")
    first = F.row_number().over(Window.partitionBy(key, date, "_event").orderBy(*order)) == 1
    value = F.when(~F.col("_event"), F.lit(-1)).when(first, F.col("_gap")).otherwise(F.lit(0))
    return joined.withColumn(out, value.cast("int")).drop("_gap", "_event")


def days_since_previous_many(df: DataFrame, key: str, date: str, order: Sequence[str],
                             outputs: dict[str, Column | None]) -> DataFrame:
    """Several :func:`days_since_previous` columns, one per event condition, in one pass.

    One row per (key, day) carries a flag per condition; for each condition the
    previous flagged day is the last flagged day before it in a window over the
    key's days (``ignorenulls``), so all gaps come from one window pass and one
    join back on (key, day).
    """
    conds = {out: (F.coalesce(c, F.lit(False)) if c is not None else F.lit(True)) & F.col(date).isNotNull()
             for out, c in outputs.items()}
    flagged = df.withColumns({f"_e{i}": c for i, c in enumerate(conds.values())})
    names = list(conds)
    days = flagged.where(F.col(date).isNotNull()).groupBy(key, date).agg(
        *[F.bool_or(f"_e{i}").alias(f"_d{i}") for i in range(len(names))])
    before = Window.partitionBy(key).orderBy(date).rowsBetween(Window.unboundedPreceding, -1)
    gaps = {}
    for i in range(len(names)):
        prev = F.last(F.when(F.col(f"_d{i}"), F.col(date)), ignorenulls=True).over(before)
        gaps[f"_g{i}"] = F.when(prev.isNull(), F.lit(-1)).otherwise(F.datediff(date, prev))
    days = days.withColumns(gaps).drop(*[f"_d{i}" for i in range(len(names))])
    joined = flagged.join(days, [key, date], "left")
    outs = {}
    for i, name in enumerate(names):
        first = F.row_number().over(Window.partitionBy(key, date, f"_e{i}").orderBy(*order)) == 1
        outs[name] = (F.when(~F.col(f"_e{i}"), F.lit(-1)).when(first, F.col(f"_g{i}"))
                      .otherwise(F.lit(0)).cast("int"))
    return joined.withColumns(outs).drop(*[f"_e{i}" for i in range(len(names))],
                                          *[f"_g{i}" for i in range(len(names))])
