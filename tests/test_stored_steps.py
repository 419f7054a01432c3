"""The stored steps of the jobs: tables replaced in place, re-runs idempotent."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.plans import contacts, ledger
from tessera.plans.fleet import cleaning


def test_valid_movements_replace_their_table(spark, sf_small, tmp_folder):
    target = os.path.join(tmp_folder, "valid_movements")
    first = ledger.run_valid_movements(spark, sf_small, target).count()
    second = ledger.run_valid_movements(spark, sf_small, target).count()
    assert first == second == ledger.query_valid_movements(spark, sf_small).count()
    assert spark.read.parquet(target).count() == first


def test_history_rebuild_replay_changes_nothing(spark, sf_small, tmp_folder):
    changes = spark.read.parquet(f"{sf_small}/contact_changes.parquet")
    target = os.path.join(tmp_folder, "history")
    first = contacts.rebuild_history(changes, target)
    rows = sorted(map(tuple, first.collect()), key=repr)
    one_batch = changes.where(F.col("batch_file") == changes.select(F.min("batch_file")).first()[0])
    again = contacts.rebuild_history(changes.unionByName(one_batch), target)
    assert sorted(map(tuple, again.collect()), key=repr) == rows
    open_versions = again.groupBy("message_id").agg(F.count_if("is_active").alias("n"))
    assert open_versions.where("n <> 1").count() == 0


def test_cleaned_sources_persist_for_the_marts(spark, sf_small, tmp_folder):
    stored = cleaning.persist_cleaned(cleaning.read_clean_movements(spark, sf_small),
                                      os.path.join(tmp_folder, "clean_movements"))
    fresh = cleaning.read_clean_movements(spark, sf_small)
    assert [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in fresh.schema]
    assert stored.exceptAll(fresh).count() == 0 and fresh.exceptAll(stored).count() == 0
