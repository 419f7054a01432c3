"""Merging change batches against rebuilding the whole history."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from tessera.plans import contact_merge
from tessera.plans.contacts import contact_history
from tessera.sources.tables import read_table
from tests.oracle import assert_matches

SCHEMA = ("message_id long, name string, email string, date_of_birth date, city string, batch_file string, "
          "loaded_at timestamp")


def change(contact, name, day, batch, hour=0):
    return (contact, name, None, day and dt.date(2020, 1, day), "Porto", batch, dt.datetime(2020, 2, 1, hour))


def test_counts_match_full_histories(spark, sf_mid, odd_dir):
    for folder in (sf_mid, odd_dir):
        found = contact_merge.query_contact_history_merge(spark, folder)
        assert_matches(found, folder, contact_merge.CONTACT_HISTORY_MERGE_SQL)


def test_history_after_each_batch(spark, sf_mid, tmp_folder):
    changes = read_table(spark, sf_mid, "contact_changes")
    for name in sorted(r[0] for r in changes.select("batch_file").distinct().collect()):
        batch = changes.where(F.col("batch_file") == name)
        counts = contact_merge.merge_changes(batch, f"{tmp_folder}/h", buckets=8)
        merged, full = (sorted(map(str, df.collect())) for df in (
            contact_merge.read_history(spark, f"{tmp_folder}/h"),
            contact_history(changes.where(F.col("batch_file") <= name))))
        assert merged == full and len(full) == counts.n_versions
    again = contact_merge.merge_changes(batch, f"{tmp_folder}/h")
    assert again == (0, 0, 0, 0, counts.n_versions)


def test_what_a_batch_changes(spark, tmp_folder):
    """Contacts are made up."""
    path = f"{tmp_folder}/h"

    def merge(*rows):
        return contact_merge.merge_changes(spark.createDataFrame(rows, SCHEMA), path, buckets=4)

    assert merge(change(1, "Ana", 1, "b1"), change(1, "Ana", 9, "b1"), change(2, "Rui", 3, "b1")) == (2, 3, 0, 0, 3)
    assert merge(change(1, "Ana Sá", 1, "b2", 2), change(1, "Ana", 5, "b2", 2)) == (0, 1, 1, 1, 4)
    assert merge(change(1, "late", 1, "b0", 1)) == (0, 0, 0, 0, 4)
    assert merge(change(3, "no date", None, "b3")) == (0, 0, 0, 0, 4)
    assert merge(*[change(4, "Eva", 7, "b4")] * 3) == (1, 1, 0, 0, 5)
    names = {(r.message_id, r.date_start.day): r.name for r in contact_merge.read_history(spark, path).collect()}
    assert names == {(1, 1): "Ana Sá", (1, 5): "Ana", (1, 9): "Ana", (2, 3): "Rui", (4, 7): "Eva"}


def test_files_without_a_contact_of_the_batch_stay(spark, tmp_folder):
    path = f"{tmp_folder}/h"
    rows = [change(i, "A", 1, "b1") for i in range(40)]
    contact_merge.merge_changes(spark.createDataFrame(rows, SCHEMA), path, buckets=8)
    before = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/versions/**/*.parquet", recursive=True)}
    pieces = contact_merge._state(spark, path).pieces
    contact_merge.merge_changes(spark.createDataFrame([change(7, "B", 1, "b2", 3), change(99, "C", 1, "b2")], SCHEMA), path)
    assert {f: os.stat(f).st_mtime_ns for f in before} == before
    after = contact_merge._state(spark, path).pieces
    assert len(pieces - after) == 1  # only the piece of contact 7 was replaced


def test_empty_table(spark, tmp_folder):
    assert contact_merge.merge_batches(spark.createDataFrame([], SCHEMA), f"{tmp_folder}/h").collect() == []
    assert contact_merge.read_history(spark, f"{tmp_folder}/h").collect() == []
