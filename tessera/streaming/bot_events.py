"""Capture of bot edits from a feed of server-sent events, with Structured Streaming.

Events arrive as rows ``(event_seq, received_at, event, data)`` where ``data``
is the JSON payload.  The capture keeps ``message`` events whose payload is a
JSON object with ``bot`` equal to the JSON literal ``true``; malformed or
truncated JSON, ``{}``, a string ``"true"`` or a NULL ``bot`` are skipped, never
errors.  Payloads are parsed natively as VARIANT, which keeps the JSON type of
each member, so "a JSON boolean" or "a JSON string" is an exact test.

Exactly-once: the file source, the checkpoint and the file sink together make a
stopped and restarted capture produce every kept event exactly once.  The
aggregates keep their state in the checkpoint and rewrite their full result
after each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

EVENT_SCHEMA = "event_seq bigint, received_at timestamp, event string, data string"
INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def payload(c: str = "data") -> Column:
    """The payload as VARIANT; NULL when the text is not valid JSON."""
    return F.try_parse_json(F.col(c))


def _type(v: Column, path: str | None = None) -> Column:
    target = v if path is None else F.try_variant_get(v, path, "variant")
    return F.schema_of_variant(target)


def is_object(v: Column) -> Column:
    """True when the VARIANT holds a JSON object."""
    return F.coalesce(_type(v).startswith("OBJECT"), F.lit(False))


def member(v: Column, path: str, json_type: str) -> Column:
    """A member's value when its JSON type is ``json_type`` (string, boolean, integer, number)."""
    t = _type(v, path)
    if json_type == "string":
        return F.when(t == "STRING", F.try_variant_get(v, path, "string"))
    if json_type == "boolean":
        return F.when(t == "BOOLEAN", F.try_variant_get(v, path, "boolean"))
    if json_type == "integer":
        return F.when(t.isin(*INTEGRAL), F.try_variant_get(v, path, "bigint"))
    if json_type == "number":
        numeric = t.isin(*INTEGRAL, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
        return F.when(numeric, F.try_variant_get(v, path, "decimal(38,9)"))
    raise ValueError(json_type)


def is_bot_edit(event: Column, data: Column) -> Column:
    """``message`` events whose payload is a JSON object with ``bot`` = JSON ``true``."""
    v = F.try_parse_json(data)
    bot = member(v, "$.bot", "boolean")
    return F.coalesce((event == "message") & is_object(v) & bot, F.lit(False))


def captured(events: DataFrame) -> DataFrame:
    """Kept events with their whole payload text (works on batch and streaming input)."""
    return (events.where(is_bot_edit(F.col("event"), F.col("data")))
            .select("event_seq", "received_at", "data"))


def payload_fields(events: DataFrame) -> DataFrame:
    """Typed members of every parsable ``message`` payload (absent or mistyped -> NULL)."""
    v = payload("data")
    msgs = events.where((F.col("event") == "message") & is_object(v)).select("event_seq", v.alias("v"))
    p = F.col("v")
    namespace = member(p, "$.namespace", "integer")
    return msgs.select(
        "event_seq", member(p, "$.id", "integer").alias("id"),
        member(p, "$.type", "string").alias("type"),
        F.when(namespace.between(-2147483648, 2147483647), namespace.cast("int")).alias("namespace"),
        member(p, "$.title", "string").alias("title"), member(p, "$.user", "string").alias("user"),
        member(p, "$.bot", "boolean").alias("bot"),
        F.timestamp_seconds(member(p, "$.timestamp", "number")).alias("ts"),
        member(p, "$.server_name", "string").alias("server_name"),
        member(p, "$.length.old", "integer").alias("length_old"),
        member(p, "$.length.new", "integer").alias("length_new"),
        member(p, "$.comment", "string").alias("comment"))


def edits_per_user(kept: DataFrame) -> DataFrame:
    """Edits and bytes added per (user, server); works on batch and streaming input.

    Only whole lengths count, however they are written.
    """
    v = payload("data")
    new, old = (F.when(n == F.floor(n), n) for n in (member(v, f"$.length.{k}", "number") for k in ("new", "old")))
    delta = new - old
    keyed = kept.select(member(v, "$.user", "string").alias("user"),
                        member(v, "$.server_name", "string").alias("server_name"),
                        delta.alias("_delta"))
    return keyed.groupBy("user", "server_name").agg(
        F.count(F.lit(1)).alias("edits"),
        F.coalesce(F.sum("_delta"), F.lit(0)).cast("bigint").alias("bytes_added"))


def edits_per_hour(kept: DataFrame) -> DataFrame:
    """Edits and their redeliveries per server and UTC hour in which they were made.

    Deliveries with the same payload text are one edit.  The deliveries and the first delivery
    of each edit are counted in one aggregate, so both numbers always cover the same events.
    An edit may arrive or return at any time, so the digests of all edits stay in the state.
    """
    v = payload("data")
    made = F.unix_seconds(F.timestamp_seconds(member(v, "$.timestamp", "number")))
    deliveries = kept.select(
        F.sha2("data", 256).alias("edit"), F.timestamp_seconds(made - F.pmod(made, F.lit(3600))).alias("hour"),
        member(v, "$.server_name", "string").alias("server_name"))
    place = ["hour", "server_name"]
    counted = deliveries.select(*place, F.lit(0).alias("edits"), F.lit(1).alias("deliveries")).union(
        deliveries.dropDuplicates(["edit"]).select(*place, F.lit(1), F.lit(0)))
    return counted.groupBy(*place).agg(F.sum("edits").alias("edits"),
                                       (F.sum("deliveries") - F.sum("edits")).alias("redeliveries"))


def running_count(kept: DataFrame) -> DataFrame:
    """Number of kept events (works on batch and streaming input)."""
    return kept.groupBy().agg(F.count(F.lit(1)).alias("n"))


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed event files (Parquet) as a stream, oldest files first.

    ``path`` is a folder of landed files, or one stored file (then its folder
    is watched for that file name).
    """
    from tessera.sinks.files import is_directory
    reader = spark.readStream.schema(EVENT_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not is_directory(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_capture(stream: DataFrame, sink: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append kept payloads to a Parquet file sink; progress lives in ``checkpoint``."""
    writer = (captured(stream).writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def _overwrite_each_batch(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)
    return write


def start_aggregate(result: DataFrame, target: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Keep an aggregate's state in ``checkpoint`` and rewrite ``target`` after each batch."""
    writer = (result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_overwrite_each_batch(target)))
    return _trigger(writer, available_now).start()


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def capture_to(spark: SparkSession, source: str, base: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the capture over everything landed in ``source``; return the stored rows."""
    _run(start_capture(event_stream(spark, source, max_files_per_trigger), f"{base}/sink",
                       f"{base}/checkpoint"))
    return spark.read.schema("event_seq bigint, received_at timestamp, data string").parquet(
        f"{base}/sink")


AGGREGATES = {"count": running_count, "users": edits_per_user, "hours": edits_per_hour}


def aggregate_to(spark: SparkSession, source: str, base: str, kind: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Run one of ``AGGREGATES`` over everything landed in ``source``; return its stored result."""
    kept = captured(event_stream(spark, source, max_files_per_trigger))
    _run(start_aggregate(AGGREGATES[kind](kept), f"{base}/result", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/result")


def query_capture_bot_events(spark: SparkSession, root: str) -> DataFrame:
    """Run the capture over the stored events and return the captured payloads."""
    from tessera.session import scratch_path
    return capture_to(spark, f"{root.rstrip('/')}/bot_events.parquet", scratch_path(spark, "bot-capture"))


def query_running_bot_count(spark: SparkSession, root: str) -> DataFrame:
    """Run the running count over the stored events and return the final count."""
    from tessera.session import scratch_path
    return aggregate_to(spark, f"{root.rstrip('/')}/bot_events.parquet",
                        scratch_path(spark, "bot-count"), "count")


def query_bot_edits_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Run the per-user edit count over the stored events and return its final state."""
    from tessera.session import scratch_path
    return aggregate_to(spark, f"{root.rstrip('/')}/bot_events.parquet",
                        scratch_path(spark, "bot-users"), "users")


def query_hourly_bot_edits(spark: SparkSession, root: str) -> DataFrame:
    """Run the hourly edit count over the stored events and return its final state."""
    from tessera.session import scratch_path
    return aggregate_to(spark, f"{root.rstrip('/')}/bot_events.parquet",
                        scratch_path(spark, "bot-hours"), "hours")


def query_bot_payload_fields(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields of every parsable message payload."""
    return payload_fields(spark.read.parquet(f"{root.rstrip('/')}/bot_events.parquet"))


# Expected-result SQL (DuckDB) -------------------------------------------------------

_KEPT = """event = 'message' AND json_valid(data) AND json_type(data) = 'OBJECT'
  AND json_type(data, '$.bot') = 'BOOLEAN' AND CAST(json_extract(data, '$.bot') AS BOOLEAN)"""

CAPTURE_BOT_EVENTS_SQL = f"SELECT event_seq, received_at, data FROM bot_events WHERE {_KEPT}"

RUNNING_BOT_COUNT_SQL = f"SELECT count(*)::BIGINT AS n FROM bot_events WHERE {_KEPT}"


def _json_member(path: str, kind: str) -> str:
    t = f"json_type(data, '{path}')"
    if kind == "string":
        return f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(data, '{path}') END"
    if kind == "boolean":
        return f"CASE WHEN {t} = 'BOOLEAN' THEN CAST(json_extract(data, '{path}') AS BOOLEAN) END"
    if kind == "integer":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(data, '{path}') AS BIGINT) END"
    if kind == "whole":
        value = f"CAST(json_extract(data, '{path}') AS DOUBLE)"
        return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND {value} = floor({value}) "
                f"THEN CAST({value} AS BIGINT) END")
    return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN to_timestamp(CAST(json_extract(data, '{path}') AS DOUBLE)) END")


BOT_EDITS_PER_USER_SQL = f"""
SELECT {_json_member('$.user', 'string')} AS "user", {_json_member('$.server_name', 'string')} AS server_name,
       count(*)::BIGINT AS edits,
       coalesce(sum({_json_member('$.length.new', 'whole')} - {_json_member('$.length.old', 'whole')}), 0)::BIGINT
         AS bytes_added
FROM bot_events WHERE {_KEPT} GROUP BY 1, 2
"""

HOURLY_BOT_EDITS_SQL = f"""
SELECT date_trunc('hour', {_json_member('$.timestamp', 'number')}) AS hour,
       {_json_member('$.server_name', 'string')} AS server_name, count(DISTINCT data)::BIGINT AS edits,
       (count(*) - count(DISTINCT data))::BIGINT AS redeliveries
FROM bot_events WHERE {_KEPT} GROUP BY 1, 2
"""

BOT_PAYLOAD_FIELDS_SQL = f"""
SELECT event_seq, {_json_member('$.id', 'integer')} AS id, {_json_member('$.type', 'string')} AS type,
       CAST({_json_member('$.namespace', 'integer')} AS INTEGER) AS namespace,
       {_json_member('$.title', 'string')} AS title, {_json_member('$.user', 'string')} AS "user",
       {_json_member('$.bot', 'boolean')} AS bot, {_json_member('$.timestamp', 'number')} AS ts,
       {_json_member('$.server_name', 'string')} AS server_name,
       {_json_member('$.length.old', 'integer')} AS length_old,
       {_json_member('$.length.new', 'integer')} AS length_new,
       {_json_member('$.comment', 'string')} AS comment
FROM bot_events WHERE event = 'message' AND json_valid(data) AND json_type(data) = 'OBJECT'
"""
