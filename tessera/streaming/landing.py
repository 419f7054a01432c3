"""Continuous ingestion of feed files as they land in a folder.

The landing folder is read with Spark's file source in ``wholetext`` mode (one
row per file) and each file is split into numbered lines with ``posexplode``,
giving the same ``(file_name, line_no, line)`` rows as stored landed lines.
Every micro-batch then runs the declared ingestion (per-file gate, target
loads, audit rows) into ``batch=<id>`` sub-folders of the targets and of the
audit log.  The checkpoint records which files were processed, and a batch
that is re-run after a failure replaces its own sub-folders, so a stopped and
restarted ingestion stores every landed file exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def landed_lines(files: DataFrame) -> DataFrame:
    """(file_name, line_no, line) from whole-file rows (``value`` plus the file metadata).

    Lines are split on ``\\n``; a trailing carriage return stays on the line,
    as in the stored landed lines, and a final empty piece after the last
    newline is not a line.
    """
    text = F.col("value")
    body = F.when(text.endswith("\n"), F.expr("substr(value, 1, char_length(value) - 1)")).otherwise(text)
    exploded = files.select(F.col("_metadata.file_path").alias("file_name"),
                            F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"))
    return exploded.select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def landing_stream(spark: SparkSession, folder: str, pattern: str = "*.txt",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed files under ``folder`` as a stream of numbered lines."""
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("pathGlobFilter", pattern).option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return landed_lines(reader.load(folder).select("value", "_metadata"))


def start_feed_ingestion(spark: SparkSession, folder: str, warehouse: str, audit_path: str,
                         checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Ingest every file landing in ``folder``: gate, load and audit per micro-batch."""
    from tessera.plans.ingestion import run_ingestion

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            run_ingestion(batch, warehouse, audit_path, partition=f"batch={batch_id}")

    writer = (landing_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
              .writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
