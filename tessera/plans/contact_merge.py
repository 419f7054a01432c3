"""Merging change batches into a stored contact history.

The history lies in buckets of contacts.  A merge reads only the stored pieces that hold a
contact of the batch and writes their successors beside them; all other files stay as they
are.  A new contact gets a piece of its own in its bucket, which the next change there takes
in.  The list of current pieces is written last, as one file, so a merge that fails leaves the
history as it was, and readers see either the old or the new one.  Replaced pieces are kept;
their removal is left to the storage's retention policy.

One merge runs at a time.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.contacts import HISTORY_KEY, VERSION, winning_versions
from tessera.session import scratch_path
from tessera.sinks.files import path_exists, write_single_parquet
from tessera.sources.tables import read_table

STORED = ("message_id long, date_start date, loaded_at timestamp, batch_file string, name string, "
          "email string, city string, date_end date, merge int, bucket int")
_CURRENT = "merge int, piece int, bucket int, buckets int, n_versions long"


class MergeCounts(NamedTuple):
    """What one merge changed, and the size of the history after it."""

    new_contacts: int
    added: int
    corrected: int
    re_ended: int
    n_versions: int


class _State(NamedTuple):
    merge: int
    buckets: int
    n_versions: int
    pieces: frozenset[tuple[int, int]]


def _state(spark: SparkSession, path: str, buckets: int = 0) -> _State:
    """The current pieces as (merge, bucket); the driver gets one small row for each."""
    if not path_exists(spark, f"{path}/current"):
        return _State(0, buckets, 0, frozenset())
    current = spark.read.schema(_CURRENT).parquet(f"{path}/current")
    rows = current.where(F.col("merge") == current.select(F.max("merge")).scalar()).collect()
    return _State(rows[0].merge, rows[0].buckets, rows[0].n_versions,
                  frozenset((r.piece, r.bucket) for r in rows if r.piece))


def _read(spark: SparkSession, path: str, pieces: frozenset[tuple[int, int]]) -> DataFrame:
    if not pieces:
        return spark.createDataFrame([], STORED)
    return (spark.read.schema(STORED).option("basePath", f"{path}/versions")
            .parquet(*[f"{path}/versions/merge={m}/bucket={b}" for m, b in sorted(pieces)]))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored history: (message_id, name, email, city, date_start, date_end, is_active)."""
    return _read(spark, path, _state(spark, path).pieces).select(
        "message_id", "name", "email", "city", "date_start", "date_end",
        F.col("date_end").isNull().alias("is_active"))


def merge_changes(changes: DataFrame, path: str, buckets: int = 64) -> MergeCounts:
    """Merge a batch of contact changes into the history below ``path``.

    ``buckets`` counts when the history is created; aim at some 256 MB in each.  Merging a
    batch again changes nothing.
    """
    spark = changes.sparkSession
    state = _state(spark, path, buckets)
    bucket = F.pmod(F.xxhash64(HISTORY_KEY), F.lit(state.buckets)).cast("int")
    batch = winning_versions(changes).withColumn("bucket", bucket)
    hit = {row.bucket for row in batch.select("bucket").distinct().collect()}
    near = frozenset(piece for piece in state.pieces if piece[1] in hit)
    touched = frozenset((row.merge, row.bucket) for row in _read(spark, path, near).join(
        batch.select(HISTORY_KEY).distinct(), HISTORY_KEY, "left_semi").select("merge", "bucket").distinct().collect())

    # One shuffle, by bucket, serves the grouping, the window and the write.
    before = F.struct("name", "email", "city", "date_end")
    old = _read(spark, path, touched).select(
        "bucket", HISTORY_KEY, "date_start", F.struct(*VERSION).alias("_v"), before.alias("_before"))
    new = batch.select("bucket", HISTORY_KEY, "date_start", "_v", F.lit(None).cast(old.schema["_before"].dataType)
                       .alias("_before"))
    merged = (old.unionByName(new).repartition("bucket").groupBy("bucket", HISTORY_KEY, "date_start")
              .agg(F.max("_v").alias("_v"), F.max("_before").alias("_before")))
    contact = Window.partitionBy("bucket", HISTORY_KEY)
    versions = merged.select(
        "bucket", HISTORY_KEY, "date_start", "_v.*", "_before",
        F.lead("date_start").over(contact.orderBy("date_start")).alias("date_end"),
        (F.row_number().over(contact.orderBy("date_start")) == 1).alias("_first"),
        F.max(F.col("_before").isNotNull()).over(contact).alias("_known"))

    was = F.col("_before").isNotNull()
    same = F.lit(True)
    for column in ("name", "email", "city"):
        same &= F.col(column).eqNullSafe(F.col(f"_before.{column}"))
    seen = Observation()
    counted = versions.observe(
        seen, F.count_if(F.col("_first") & ~F.col("_known")).alias("new_contacts"), F.count_if(~was).alias("added"),
        F.count_if(was & ~same).alias("corrected"),
        F.count_if(was & ~F.col("date_end").eqNullSafe(F.col("_before.date_end"))).alias("re_ended"))
    merge = state.merge + 1
    stored = f"{path}/versions/merge={merge}"
    # A failed merge may have left this folder; no list of pieces names it.
    counted.drop("_before", "_first", "_known").write.mode("overwrite").partitionBy("bucket").parquet(stored)
    counts = seen.get

    total = state.n_versions + counts["added"]
    pieces = (state.pieces - touched) | {(merge, b) for b in hit}
    rows = [(merge, m, b, state.buckets, total) for m, b in sorted(pieces)] or [(merge, None, None, state.buckets, 0)]
    write_single_parquet(spark.createDataFrame(rows, _CURRENT), f"{path}/current", f"{merge:08}.parquet")
    return MergeCounts(**counts, n_versions=total)


def merge_batches(changes: DataFrame, path: str, buckets: int = 64) -> DataFrame:
    """Merge all batches of ``changes`` in the order of their names; one row of counts for each."""
    names = [row.batch_file for row in changes.select("batch_file").distinct().orderBy("batch_file").collect()]
    rows = [(name, *merge_changes(changes.where(F.col("batch_file") == name), path, buckets)) for name in names]
    return changes.sparkSession.createDataFrame(
        rows, "batch_file string, " + ", ".join(f"{field} long" for field in MergeCounts._fields))


def query_contact_history_merge(spark: SparkSession, root: str) -> DataFrame:
    """What each change batch did to the stored contact history."""
    return merge_batches(read_table(spark, root, "contact_changes"), scratch_path(spark, "contacts"))


# Expected-result SQL (DuckDB): the full history after each batch, compared with the one before.

CONTACT_HISTORY_MERGE_SQL = """
WITH batches AS (
  SELECT batch_file AS b, lag(batch_file) OVER (ORDER BY batch_file) AS previous
  FROM (SELECT DISTINCT batch_file FROM contact_changes)),
w AS (
  SELECT b, message_id, date_of_birth AS date_start,
         arg_max(struct_pack(name := name, email := email, city := city),
                 struct_pack(l := loaded_at, f := batch_file)) AS v
  FROM batches JOIN contact_changes ON batch_file <= b
  WHERE date_of_birth IS NOT NULL GROUP BY ALL),
h AS (SELECT *, lead(date_start) OVER (PARTITION BY b, message_id ORDER BY date_start) AS date_end FROM w),
d AS (
  SELECT n.b, n.message_id, o.b IS NOT NULL AS was, n.v IS DISTINCT FROM o.v AS other,
         n.date_end IS DISTINCT FROM o.date_end AS ended,
         bool_or(o.b IS NOT NULL) OVER (PARTITION BY n.b, n.message_id) AS known
  FROM h n JOIN batches USING (b)
  LEFT JOIN h o ON o.b = previous AND o.message_id = n.message_id AND o.date_start = n.date_start)
SELECT b AS batch_file, count(DISTINCT message_id) FILTER (WHERE NOT known) AS new_contacts,
       count(message_id) FILTER (WHERE NOT was) AS added,
       count(message_id) FILTER (WHERE was AND other) AS corrected,
       count(message_id) FILTER (WHERE was AND ended) AS re_ended, count(message_id) AS n_versions
FROM batches LEFT JOIN d USING (b) GROUP BY b
"""
