from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.operators.sampling import sample_rows
from tessera.sinks.files import append_path, replace_path
from tessera.sinks.tables import append_table, clear_table, dated_name, replace_table


def test_replace_path_swaps_in_new_version_and_keeps_previous(spark, tmp_folder):
    target = os.path.join(tmp_folder, "t")
    replace_path(spark.range(3), target)
    out = replace_path(spark.range(5).withColumn("x", F.lit(1)), target)
    assert out.count() == 5 and out.columns == ["id", "x"]
    names = os.listdir(tmp_folder)
    assert "t" in names and any(n.startswith(".t.previous-") for n in names)
    assert not any(".new-" in n for n in names)


def test_replace_path_can_read_what_it_replaces(spark, tmp_folder):
    target = os.path.join(tmp_folder, "t")
    replace_path(spark.range(4), target)
    again = replace_path(spark.read.parquet(target).withColumn("id", F.col("id") * 10), target)
    assert sorted(r.id for r in again.collect()) == [0, 10, 20, 30]


def test_append_path_aligns_by_name(spark, tmp_folder):
    target = os.path.join(tmp_folder, "log")
    append_path(spark.createDataFrame([(1, "a", "x")], "n int, s string, t string"), target)
    append_path(spark.createDataFrame([("b", 2)], "s string, n int"), target)
    rows = sorted(map(tuple, spark.read.parquet(target).select("n", "s", "t").collect()))
    assert rows == [(1, "a", "x"), (2, "b", None)]


def test_catalog_tables(spark):
    name = dated_name("tessera_tmp_table", "20200101")
    replace_table(spark.range(3), name)
    append_table(spark.range(2).withColumn("extra", F.lit(1)), name)
    assert spark.table(name).count() == 5
    clear_table(spark, name)
    assert spark.table(name).count() == 0
    clear_table(spark, name, drop=True)
    assert not spark.catalog.tableExists(name)


def test_sample_draws_copies_independently(spark):
    df = spark.createDataFrame([("same",)] * 3000 + [(f"r{i}",) for i in range(3000)], "v string")
    df = df.withColumn("pos", F.monotonically_increasing_id())
    ident = df.select("v", "pos")
    sample = sample_rows(ident, 1000, 5, [F.col("pos")])
    rows = sample.collect()
    assert len(rows) == 1000 and len({r.pos for r in rows}) == 1000
    same = sum(r.v == "same" for r in rows)
    assert 400 < same < 600
    again = sample_rows(ident, 1000, 5, [F.col("pos")])
    assert sorted(r.pos for r in again.collect()) == sorted(r.pos for r in rows)


def test_replaced_partition_keeps_dataset_clean(spark, tmp_folder):
    table = os.path.join(tmp_folder, "tbl")
    replace_path(spark.range(2), os.path.join(table, "batch=0"))
    replace_path(spark.range(3), os.path.join(table, "batch=1"))
    replace_path(spark.range(3), os.path.join(table, "batch=1"))
    back = spark.read.parquet(table)
    assert back.count() == 5 and sorted(r.batch for r in back.select("batch").distinct().collect()) == [0, 1]
