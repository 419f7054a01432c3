from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import contacts, weblogs
from tessera.streaming import bot_events
from tests.oracle import assert_matches, plan_text

QUERIES = [
    (weblogs.query_parse_access_log, weblogs.PARSE_ACCESS_LOG_SQL),
    (weblogs.query_top_pages, weblogs.TOP_PAGES_SQL),
    (contacts.query_contact_history, contacts.CONTACT_HISTORY_SQL),
    (contacts.query_unmask_contacts, contacts.UNMASK_CONTACTS_SQL),
    (bot_events.query_bot_payload_fields, bot_events.BOT_PAYLOAD_FIELDS_SQL),
    (bot_events.query_capture_bot_events, bot_events.CAPTURE_BOT_EVENTS_SQL),
    (bot_events.query_running_bot_count, bot_events.RUNNING_BOT_COUNT_SQL),
    (bot_events.query_bot_edits_per_user, bot_events.BOT_EDITS_PER_USER_SQL),
    (bot_events.query_hourly_bot_edits, bot_events.HOURLY_BOT_EDITS_SQL),
    (weblogs.query_visit_sessions, weblogs.VISIT_SESSIONS_SQL),
]
IDS = [q.__name__ for q, _ in QUERIES]


@pytest.mark.parametrize("query,sql", QUERIES, ids=IDS)
def test_matches_expected_sql(spark, sf_mid, query, sql):
    assert_matches(query(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("query,sql", QUERIES, ids=IDS)
def test_on_odd_rows(spark, odd_dir, query, sql):
    assert_matches(query(spark, odd_dir), odd_dir, sql)


def test_distinct_visitors_within_tolerance(spark, sf_mid):
    parsed = weblogs.query_parse_access_log(spark, sf_mid)
    exact = {r.uri: (r.n, r.v) for r in parsed.groupBy("uri").agg(
        F.count("*").alias("n"), F.count_distinct("ip").alias("v")).collect()}
    approx = weblogs.query_distinct_visitors_approx(spark, sf_mid).collect()
    assert {r.uri for r in approx} == set(exact)
    for r in approx:
        n, v = exact[r.uri]
        assert r.requests == n and abs(r.visitors - v) <= 0.1 * v


def test_mask_round_trip_and_randomness(spark, sf_small):
    changes = spark.read.parquet(f"{sf_small}/contact_changes.parquet")
    rules = spark.read.parquet(f"{sf_small}/masking_rules.parquet")
    key = b"k" * 32  # made-up key for the test
    masked = contacts.mask_columns(changes, rules, "contact_changes", key)
    assert masked.columns == changes.columns
    assert dict(masked.dtypes)["date_of_birth"] == "string"
    assert dict(masked.dtypes)["city"] == "string"
    twice = contacts.mask_columns(changes.limit(1), rules, "contact_changes", key).union(
        contacts.mask_columns(changes.limit(1), rules, "contact_changes", key))
    names = [r.name for r in twice.collect()]
    assert names[0] != names[1]
    back = contacts.unmask_columns(masked, rules, "contact_changes", key)
    expected = changes.withColumn("date_of_birth", F.date_format("date_of_birth", "yyyy-MM-dd"))
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    wrong = contacts.unmask_columns(masked, rules, "contact_changes", b"x" * 32)
    assert wrong.where(F.col("name").isNotNull()).count() == 0


def test_key_stays_out_of_the_plan(spark, sf_small):
    changes = spark.read.parquet(f"{sf_small}/contact_changes.parquet")
    rules = spark.read.parquet(f"{sf_small}/masking_rules.parquet")
    key = b"SECRET-KEY-123456789012345678901"[:32]  # made-up key for the test
    masked = contacts.mask_columns(changes, rules, "contact_changes", key)
    masked.collect()
    text = plan_text(masked)
    assert "SECRET-KEY" not in text and "5345435245542d4b4559" not in text.lower()


def test_masking_stops_without_rules(spark, sf_small):
    changes = spark.read.parquet(f"{sf_small}/contact_changes.parquet")
    rules = spark.read.parquet(f"{sf_small}/masking_rules.parquet")
    with pytest.raises(contacts.MissingMaskingRules):
        contacts.mask_columns(changes, rules, "no_such_table", b"k" * 16)


def test_history_one_active_version_and_replay(spark, sf_mid):
    changes = spark.read.parquet(f"{sf_mid}/contact_changes.parquet")
    hist = contacts.contact_history(changes)
    active = hist.groupBy("message_id").agg(F.count_if("is_active").alias("a"))
    assert active.where("a <> 1").count() == 0
    replay = contacts.contact_history(changes.unionByName(changes.where(F.col("batch_file") == F.lit(
        changes.select("batch_file").first()[0]))))
    assert hist.exceptAll(replay).count() == 0 and replay.exceptAll(hist).count() == 0


def _events(spark):
    # made-up event payloads for the test: bot edits, non-bot, malformed and odd values
    rows = [(1, "message", '{"bot":true,"user":"a","length":{"old":1,"new":5}}'),
            (2, "message", '{"bot":false,"user":"b"}'),
            (3, "message", 'bad'),
            (4, "message", '{}'),
            (5, "message", '{"bot":"true"}'),
            (6, "ping", '{"bot":true}'),
            (7, "message", '{"bot":true,"user":7,"length":{"old":"x","new":5}}'),
            (8, "message", '{"bot":true,"user":"a","length":{"old":1,"new":5}}'),
            (9, "message", ''),
            (10, "message", '{"bot":null}')]
    ts = dt.datetime(2019, 12, 1)
    return spark.createDataFrame([(s, ts, e, d) for s, e, d in rows], bot_events.EVENT_SCHEMA)


def test_capture_keeps_only_bot_objects(spark):
    kept = [r.event_seq for r in bot_events.captured(_events(spark)).collect()]
    assert sorted(kept) == [1, 7, 8]
    users = {(r.user, r.server_name): (r.edits, r.bytes_added)
             for r in bot_events.edits_per_user(bot_events.captured(_events(spark))).collect()}
    assert users == {("a", None): (2, 8), (None, None): (1, 0)}


def test_capture_restart_adds_no_duplicates(spark, tmp_folder):
    src, base = os.path.join(tmp_folder, "landing"), os.path.join(tmp_folder, "capture")
    events = _events(spark)
    events.where("event_seq <= 4").coalesce(1).write.parquet(src, mode="append")
    first = bot_events.capture_to(spark, src, base, max_files_per_trigger=1).count()
    assert first == 1
    events.where("event_seq > 4").coalesce(1).write.parquet(src, mode="append")
    again = bot_events.capture_to(spark, src, base, max_files_per_trigger=1)
    assert sorted(r.event_seq for r in again.collect()) == [1, 7, 8]
    count = bot_events.aggregate_to(spark, src, os.path.join(tmp_folder, "count"), "count")
    assert count.first().n == 3


def test_hourly_edits_are_counted_once_across_restarts(spark, tmp_folder):
    # made-up events for the test: one edit delivered three times, in two runs, and one without a time
    hour = 1_575_158_400
    rows = [(1, f'{{"bot":true,"server_name":"a","timestamp":{hour + 3599}}}'),
            (2, f'{{"bot":true,"server_name":"a","timestamp":{hour + 3599}}}'), (3, '{"bot":true}'),
            (4, f'{{"bot":true,"server_name":"a","timestamp":{hour + 3599}}}'),
            (5, f'{{"bot":true,"server_name":"a","timestamp":{hour}}}'),
            (6, f'{{"bot":true,"server_name":"a","timestamp":{hour + 3600}}}')]
    received = dt.datetime(2020, 1, 1)
    events = spark.createDataFrame([(s, received, "message", d) for s, d in rows], bot_events.EVENT_SCHEMA)
    src, base = os.path.join(tmp_folder, "landing"), os.path.join(tmp_folder, "hours")
    for part in ("event_seq <= 3", "event_seq > 3"):
        events.where(part).coalesce(1).write.parquet(src, mode="append")
        result = bot_events.aggregate_to(spark, src, base, "hours")
    found = {(r.s, r.server_name): (r.edits, r.redeliveries)
             for r in result.withColumn("s", F.unix_seconds("hour")).collect()}
    assert found == {(hour, "a"): (2, 2), (hour + 3600, "a"): (1, 0), (None, None): (1, 0)}


def test_visits_end_after_more_than_the_gap(spark):
    # made-up requests: (seconds, page, status); exactly 30 minutes is still the same visit
    day = 86_400 * 18_000 - 600
    rows = [(0, "/b", 200), (0, "/a", 404), (1800, "/c", 200), (3601, "/d", 500), (3601, "/d", 200),
            (3601, "/c", 200), (None, "/x", 200)]
    parsed = spark.createDataFrame([("1.2.3.4", "agent", s if s is None else day + s, u, r) for s, u, r in rows],
                                   "ip string, agent string, s long, uri string, response int")
    visits = weblogs.visit_sessions(parsed.withColumn("ts", F.timestamp_seconds("s"))).orderBy("visit_no")
    assert [tuple(r) for r in visits.select("visit_no", F.unix_seconds("started") - day,
                                            F.unix_seconds("ended") - day, "n_requests", "n_pages", "n_errors",
                                            "entry_page", "exit_page").collect()] == [
        (1, None, None, 1, 1, 0, "/x", "/x"), (2, 0, 1800, 3, 3, 1, "/a", "/c"), (3, 3601, 3601, 3, 2, 1, "/c", "/c")]


def test_capture_stops_on_request(spark, tmp_folder):
    src, base = os.path.join(tmp_folder, "landing"), os.path.join(tmp_folder, "capture")
    _events(spark).coalesce(1).write.parquet(src)
    q = bot_events.start_capture(bot_events.event_stream(spark, src), f"{base}/sink",
                                 f"{base}/checkpoint", available_now=False)
    q.processAllAvailable()
    q.stop()
    assert not q.isActive
    assert spark.read.parquet(f"{base}/sink").count() == 3


def test_stop_mid_stream_then_resume_loses_and_repeats_nothing(spark, tmp_folder, sf_small):
    import time
    src, base = os.path.join(tmp_folder, "landing"), os.path.join(tmp_folder, "capture")
    events = spark.read.parquet(f"{sf_small}/bot_events.parquet")
    for lo in range(0, 400, 100):
        events.where((F.col("event_seq") >= lo) & (F.col("event_seq") < lo + 100)).coalesce(1) \
            .write.mode("append").parquet(src)
        time.sleep(0.05)
    q = bot_events.start_capture(bot_events.event_stream(spark, src, max_files_per_trigger=1),
                                 f"{base}/sink", f"{base}/checkpoint", available_now=False)
    deadline = time.time() + 120
    while (q.lastProgress is None or q.lastProgress["batchId"] < 0) and time.time() < deadline:
        time.sleep(0.2)
    q.stop()
    partial = spark.read.parquet(f"{base}/sink").count()
    final = bot_events.capture_to(spark, src, base, max_files_per_trigger=1)
    expected = bot_events.captured(spark.read.parquet(src))
    got = sorted(r.event_seq for r in final.collect())
    assert got == sorted(r.event_seq for r in expected.collect())
    assert len(got) == len(set(got)) and partial <= len(got)
    count = bot_events.aggregate_to(spark, src, os.path.join(tmp_folder, "count"), "count",
                                    max_files_per_trigger=1)
    assert count.first().n == len(got)


def test_daily_traffic_matches_sql(spark, sf_mid, odd_dir):
    for root in (sf_mid, odd_dir):
        assert_matches(weblogs.query_daily_traffic(spark, root), root, weblogs.DAILY_TRAFFIC_SQL)


def test_landing_folder_ingestion_exactly_once(spark, sf_small, tmp_folder):
    from tessera.plans.ingestion import feed_file_inventory
    from tessera.streaming.landing import start_feed_ingestion
    lines = spark.read.parquet(f"{sf_small}/feed_lines.parquet")
    landing = os.path.join(tmp_folder, "landing")
    files = [r.file_name for r in lines.select("file_name").distinct().collect()]
    for i, name in enumerate(sorted(files)):
        text = "\n".join(r.line for r in lines.where(F.col("file_name") == name).orderBy("line_no").collect())
        sub = os.path.join(landing, f"drop{i % 2}")
        os.makedirs(sub, exist_ok=True)
        with open(os.path.join(sub, name.rsplit("/", 1)[-1]), "w", encoding="utf-8") as fh:
            fh.write(text + "\n")
    wh, audit, ckpt = (os.path.join(tmp_folder, n) for n in ("wh", "audit", "ckpt"))
    for _ in range(2):  # a second run finds nothing new
        q = start_feed_ingestion(spark, landing, wh, audit, ckpt, max_files_per_trigger=2)
        q.awaitTermination()
        assert q.exception() is None
    log = spark.read.parquet(audit)
    assert log.count() == len(files)
    expected = {r.feed: r.target for r in feed_file_inventory(lines).collect()}
    got = {r.file_name.rsplit("/", 1)[-1]: r.tabela for r in log.collect()}
    assert got == expected
    loaded = spark.read.parquet(os.path.join(wh, "invoices"))
    stored = lines.where(F.col("file_name").endswith("feed_invoices.txt") & (F.col("line_no") > 1)
                         & (F.regexp_replace("line", "\r$", "") != "")).count()
    assert loaded.count() == stored
