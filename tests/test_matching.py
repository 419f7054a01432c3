"""Best matches without a common key, against scoring every pair."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from tessera.operators import matching
from tessera.operators.joins import fuzzy_best_match
from tessera.sources.tables import read_table


def common(a: str, b: str) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        before = row
        row = [0]
        for j, y in enumerate(b):
            row.append(before[j] + 1 if x == y else max(before[j + 1], row[j]))
    return row[-1]


def every_pair(targets: set[str], candidates: set[str]) -> list[tuple[str, str, int]]:
    out = []
    for t in targets:
        scored = [(t, c, round(200 * common(t, c) / (len(t) + len(c))) if t or c else 0) for c in candidates]
        best = max((s for *_, s in scored), default=None)
        out += [row for row in scored if row[2] == best]
    return sorted(out)


def names(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    parts = ["LDA", "SA", "CÂMARA ", "ESCOLA DE ", "PORTO", "漢", "𝒳", " ", "TEJO", "ABA", "OM"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 5))) for _ in range(n)]


def frame(spark, values, column):
    return spark.createDataFrame([(v,) for v in values], f"{column} string").repartition(3)


def test_same_as_every_pair(spark, monkeypatch):
    monkeypatch.setattr(matching, "TARGETS", 20)
    monkeypatch.setattr(matching, "CANDIDATES", 30)
    targets = names(1, 90) + ["", "kitten", "~" * 70, "no such letters: 0123"]
    candidates = names(2, 150) + ["sitting", "sitten", "", "~" * 300]
    found = fuzzy_best_match(frame(spark, targets + [None, ""], "t"), frame(spark, candidates + [None], "c"), "t", "c")
    assert sorted(map(tuple, found.collect())) == every_pair(set(targets), set(candidates))


def test_no_candidates_no_rows(spark):
    for targets, candidates in ((["a"], []), ([], ["a"]), ([], [])):
        assert matching.best_matches(frame(spark, targets, "t"), frame(spark, candidates, "c"), "t", "c").collect() == []


def test_few_pairs_are_scored(monkeypatch):
    candidates = sorted(set(names(4, 4000)))
    scored, real = [], matching.Pattern.common
    monkeypatch.setattr(matching.Pattern, "common", lambda self, other: scored.append(other) or real(self, other))
    list(matching.best_of_block(candidates[::40], [0] * len(candidates[::40]), candidates))
    assert len(scored) < 0.02 * len(candidates[::40]) * len(candidates)


def test_many_pairs_are_scored_at_once():
    targets = sorted(set(names(5, 60))) + ["", "~" * 64, "~" * 65, "𝒳" * 63 + "A"]
    candidates = sorted(set(names(6, 80))) + ["", "~" * 200, "A" + "𝒳" * 70]
    pairs = matching.NamePairs(targets, candidates)
    t, c = (x.ravel() for x in np.indices((len(targets), len(candidates))))
    assert pairs.common(t, c).tolist() == [common(targets[i], candidates[j]) for i, j in zip(t, c)]


def test_few_pairs_are_scored_at_once(monkeypatch):
    candidates = sorted(set(names(4, 4000)))
    scored, real = [], matching.NamePairs.common
    monkeypatch.setattr(matching.NamePairs, "common", lambda self, t, c: scored.append(len(t)) or real(self, t, c))
    list(matching.best_of_block(candidates[::40], [0] * len(candidates[::40]), candidates))
    assert 0 < sum(scored) < 0.02 * len(candidates[::40]) * len(candidates)


def test_blocks_are_compared_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(matching, "TARGETS", 20)
    monkeypatch.setattr(matching, "_compare", lambda batches: (
        pa.RecordBatch.from_arrays([pa.array([str(TaskContext.get().partitionId())]), pa.array([""]),
                                    pa.array([1], pa.int32())], ["target", "candidate", "score"])
        for batch in batches if len(batch)))
    found = matching.best_matches(frame(spark, names(1, 400), "t"), frame(spark, names(2, 50), "c"), "t", "c")
    assert len({row.target for row in found.collect()}) > 1
