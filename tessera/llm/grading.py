"""Graded quality of documents by ordinal regression.

Ratings have an order, so one set of weights over hashed words places a document on a scale,
and ordered thresholds cut the scale into grades: ``P(grade <= k) = sigmoid(cut[k] - score)``.
Each document gets its expected grade and the probability of each grade or better.

The model is fitted on a bounded sample of rated documents and applied to all.

Odd input: a null or empty text has no words and gets the prior of its empty features.
Repeated rows are graded one by one; null identifiers and further columns pass through, except
that columns named like the results are replaced.  An empty table gives no rows.  Without rated
documents every grade is equally likely.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import RangeHasher, TextBlock, split_tails, split_words, text_blocks
from tessera.sources.tables import read_table

#: Hashed features; the first ones are kept for the share of distinct words.
FEATURES = 1 << 20
_SHARES = 16


def features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of every text of a block: text number and feature number.

    Features are the words in lower case, the punctuation at their ends, and the share of
    distinct words in sixteenths.
    """
    words = split_words(block)
    if not len(words.start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    start, end = split_tails(block.data, words.start, words.end)
    hashes = RangeHasher(block.data, lower=True).ranges(start, end)
    doc = np.searchsorted(block.offsets, start, "right") - 1
    feature = _SHARES + (hashes % np.uint64(FEATURES - _SHARES)).astype(np.int64)
    pairs = np.sort(doc * FEATURES + feature)
    pairs = pairs[np.concatenate(([True], pairs[1:] != pairs[:-1]))]
    present = np.unique(doc)
    distinct = np.bincount(pairs // FEATURES, minlength=len(block))[present]
    share = (_SHARES - 1) * distinct // np.bincount(doc, minlength=len(block))[present]
    pairs = np.concatenate((pairs, present * FEATURES + share))
    return pairs // FEATURES, pairs % FEATURES


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass(frozen=True)
class OrdinalModel:
    """Weights per feature and increasing thresholds between the grades."""

    weights: np.ndarray
    cuts: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """Probability of grade 1, 2, ... or better, one column each."""
        return _sigmoid(scores[:, None] - self.cuts[None, :])


def fit_ordinal(doc: np.ndarray, feature: np.ndarray, grades: np.ndarray, n_grades: int,
                penalty: float = 1e-3, steps: int = 250, min_documents: int = 5) -> OrdinalModel:
    """Fit weights and thresholds by adaptive gradient steps on the ordinal likelihood.

    Features in fewer than ``min_documents`` documents keep weight zero.  Steps are scaled by
    the strongest feature's first gradient, so that features that hardly matter hardly move.
    """
    common = np.bincount(feature, minlength=FEATURES) >= min_documents
    kept = common[feature]
    doc, feature = doc[kept], feature[kept]
    n = len(grades)
    weights = np.zeros(FEATURES)
    share = np.array([(grades > k).mean() for k in range(n_grades - 1)]).clip(1e-3, 1 - 1e-3)
    cuts = np.sort(-np.log(share / (1 - share)))
    moment, cut_moment = None, np.full(n_grades - 1, 1e-8)
    rows = np.arange(n)
    for _ in range(steps):
        scores = np.bincount(doc, weights[feature], minlength=n)
        tail = np.column_stack((np.ones(n), _sigmoid(scores[:, None] - cuts), np.zeros(n)))
        slope = tail * (1 - tail)
        here = np.maximum(tail[rows, grades] - tail[rows, grades + 1], 1e-9)
        pull = (slope[rows, grades] - slope[rows, grades + 1]) / here / n
        gradient = np.bincount(feature, pull[doc], minlength=FEATURES) - penalty * weights
        moment = (np.square(gradient).max() + 1e-12 if moment is None else moment) + gradient ** 2
        weights += 0.3 * gradient / np.sqrt(moment)
        cut_gradient = np.zeros(n_grades + 1)
        np.add.at(cut_gradient, grades, -slope[rows, grades] / here / n)
        np.add.at(cut_gradient, grades + 1, slope[rows, grades + 1] / here / n)
        cut_moment += cut_gradient[1:-1] ** 2
        cuts = np.maximum.accumulate(cuts + 0.3 * cut_gradient[1:-1] / np.sqrt(cut_moment))
    return OrdinalModel(weights.astype(np.float32), cuts)


def learn_grades(rated: DataFrame, n_grades: int, sample: int = 12_000, **options) -> OrdinalModel:
    """Fit on at most ``sample`` rows of ``rated`` (``text`` and ``grade`` from 0), by hash."""
    hashed = F.arrow_udf(_feature_lists, "array<int>")
    rows = (rated.where("grade is not null and text is not null")
            .select("grade", "text", F.xxhash64("text").alias("order")).orderBy("order").limit(sample)
            .select("grade", hashed("text").alias("features")).toArrow())
    if not rows.num_rows:
        worse = np.arange(1, n_grades) / n_grades
        return OrdinalModel(np.zeros(FEATURES, np.float32), np.log(worse / (1 - worse)))
    lists = rows["features"].combine_chunks()
    doc = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    return fit_ordinal(doc, lists.values.to_numpy().astype(np.int64),
                       rows["grade"].to_numpy().astype(np.int64), n_grades, **options)


def _feature_lists(texts: pa.Array) -> pa.Array:
    parts = []
    for block in text_blocks(texts):
        doc, feature = features(block)
        order = np.argsort(doc, kind="stable")
        bounds = np.searchsorted(doc[order], np.arange(len(block) + 1))
        parts.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                              pa.array(feature[order], pa.int32())))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def grade_documents(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``at_least``: the probability of grade 1, 2, ... or
    better."""
    def grade(texts: pa.Array) -> pa.Array:
        rows = [np.zeros((0, len(model.cuts)))]
        for block in text_blocks(texts):
            doc, feature = features(block)
            rows.append(model.at_least(np.bincount(doc, model.weights[feature], minlength=len(block))))
        table = np.concatenate(rows)
        bounds = np.arange(len(table) + 1) * table.shape[1]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(table.ravel()))

    tails = F.arrow_udf(grade, "array<double>").asNondeterministic()
    total = F.aggregate("at_least", F.lit(0.0), lambda a, x: a + x)
    return docs.withColumn("at_least", tails("text")).withColumn("expected_grade", total)


def rated_sample(docs: DataFrame, ratings: DataFrame, sample: int = 12_000) -> DataFrame:
    """The documents of at most ``sample`` ratings (``doc_id, grade``), chosen by hash.

    Only the chosen identifiers travel, so the texts are read where they lie.
    """
    chosen = (ratings.where("grade is not null and doc_id is not null").groupBy("doc_id")
              .agg(F.min("grade").alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    return docs.join(F.broadcast(chosen), "doc_id")


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Grade of every document of a data folder: 0 toxic, 1 of low quality, 2 good.

    ``selected`` documents are more likely good than not.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    model = learn_grades(rated_sample(docs, labels.select("doc_id", grade.alias("grade"))), 3)
    return grade_documents(docs, model).select(
        "doc_id", "expected_grade", F.col("at_least")[0].alias("p_not_toxic"),
        F.col("at_least")[1].alias("p_good"), (F.col("at_least")[1] >= 0.5).alias("selected"))
