"""Readers, writers and checks keep every value; jobs store what they return.  Rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tessera.operators.quality import check_unique
from tessera.plans import ingestion
from tessera.plans.fleet import dashboards, marts
from tessera.sinks.files import write_single_csv
from tessera.sinks.tables import append_table, clear_table
from tessera.sources.feeds import clean_line
from tessera.sources.files import read_csv_any_encoding, read_excel_files
from tessera.sources.jdbc import bounds_query
from tessera.streaming.bot_events import edits_per_user


def test_csv_keeps_outer_spaces(spark, tmp_folder):
    write_single_csv(spark.createDataFrame([("  a ", "b")], "x string, y string"), tmp_folder, "out.csv")
    with open(os.path.join(tmp_folder, "out.csv"), encoding="utf-8") as file:
        assert file.read() == "x;y\n  a ;b\n"


def test_files_with_other_column_orders_stack_by_name(spark, tmp_folder):
    for name, text in (("one.csv", "a;b\n1;2\n"), ("two.CSV", "b;a\n2;1\n")):
        with open(os.path.join(tmp_folder, name), "w", encoding="utf-8") as file:
            file.write(text)
    rows = read_csv_any_encoding(spark, tmp_folder).select("a", "b").collect()
    assert [tuple(r) for r in rows] == [("1", "2")] * 2


def test_other_workbook_types_raise(spark, tmp_folder):
    with open(os.path.join(tmp_folder, "old.XLS"), "w", encoding="utf-8") as file:
        file.write("made up, not a workbook")
    with pytest.raises(ValueError, match="old.XLS"):
        read_excel_files(spark, tmp_folder, ["a"])


def test_unique_check_takes_one_key(spark):
    rows = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    assert [tuple(r) for r in check_unique(rows, "t", 1, ["k"]).offenders.collect()] == [(1, 2)]


def test_appending_twice_to_a_partitioned_table(spark):
    name = "tessera_partitioned_rows"
    clear_table(spark, name, drop=True)
    for i in range(3):
        append_table(spark.createDataFrame([(i, "x")], "id int, part string"), name, partition_by=("part",))
    assert spark.table(name).count() == 3
    clear_table(spark, name, drop=True)


def test_bounds_query_keeps_one_alias():
    assert bounds_query("(SELECT 1 AS id) q", "id").count(" q)") == 1


def test_fractional_json_lengths_and_one_carriage_return(spark):
    data = '{"user": "u", "server_name": "s", "length": {"old": 100, "new": 120.0}}'
    kept = spark.createDataFrame([(data,)], "data string")
    assert edits_per_user(kept).first().bytes_added == 20
    assert spark.createDataFrame([("x\r\r",)], "line string").select(clean_line("line")).first()[0] == "x\r"


def test_failed_load_is_audited(spark, sf_small, tmp_folder, monkeypatch):
    real = ingestion.replace_path
    monkeypatch.setattr(ingestion, "replace_path",
                        lambda df, path: 1 / 0 if "warehouse" in path else real(df, path))
    audit = os.path.join(tmp_folder, "audit")
    lines = spark.read.parquet(f"{sf_small}/feed_lines.parquet")
    with pytest.raises(ZeroDivisionError):
        ingestion.run_ingestion(lines, os.path.join(tmp_folder, "warehouse"), audit)
    rows = spark.read.parquet(audit)
    assert rows.where("msg = 'load failed' and status = 'NOK'").count() > 0
    local = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(hours=3)
    stamp = rows.select(F.max(F.col("data_processamento").cast("string"))).first()[0]
    assert abs(dt.datetime.fromisoformat(stamp[:19]) - local) < dt.timedelta(minutes=5)


def test_scenarios_have_costs(spark, sf_small):
    rows = dashboards.query_financial_scenarios(spark, sf_small)
    totals = rows.agg(F.sum("eur_km"), F.sum("km_done"), F.count_if(F.col("company").isNull())).first()
    assert totals[0] > 0 and totals[1] > 0 and totals[2] == 0


def test_a_hot_plate_reaches_several_tasks(spark):
    moves = spark.range(4000).select(F.lit("AA-00-AA").alias("mov_plate"),
                                     F.expr("date_add(date'2019-01-01', cast(id % 300 as int))").alias("mov_movement_date"))
    plates = spark.createDataFrame([("AA-00-AA", "x"), ("BB-00-BB", "y")], "via_plate string, brand string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                             "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        joined = marts.join_plates(moves, plates)
        tasks = joined.groupBy(F.spark_partition_id()).count().collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(r["count"] for r in tasks) == 4000 and len(tasks) >= 4
