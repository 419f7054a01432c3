"""Quality rules combined by weak supervision.

Heuristic rules look at simple text measures and vote *good*, *bad* or abstain.  No rule
decides alone: expectation-maximisation over the votes of the whole corpus estimates how
each rule votes on good and on bad documents, and a document is kept when its posterior
probability of being good reaches a threshold.  The corpus enters the estimate only as
counts per vote pattern, of which there are at most three to the number of rules.

Odd input: a null or empty text has no words; it fails the minimum length and is not kept.
Repeated rows are measured one by one.  Null identifiers and further columns pass through.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import (RangeHasher, mix, per_text, repeated, shingle_hashes, split_words,
                               text_blocks)
from tessera.sources.tables import read_table

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_capitals")
SYMBOLS = b"#*$%&|<>"
GOOD, ABSTAIN, BAD = 1, 0, -1


def _measure_block(block) -> np.ndarray:
    data, bounds = block.data, block.offsets
    words = split_words(block)
    hasher = RangeHasher(data)
    out = np.zeros((len(MEASURES), len(block)), np.int64)
    out[0] = np.diff(words.first)
    # Code points of a range: its bytes without UTF-8 continuation bytes.
    points = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    out[1] = per_text(points[words.end] - points[words.start], words.first)
    out[2] = per_text(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), bounds)

    start = np.unique(np.concatenate((bounds[:-1], np.flatnonzero(data == 10) + 1)))
    start = start[start < len(data)]
    end = np.append(start[1:], len(data))
    end = end - (data[end - 1] == 10) if len(end) else end
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    doc = np.searchsorted(bounds, start, "right") - 1
    keys = mix(hasher.ranges(start, end) + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    out[5] = np.bincount(doc, minlength=len(block))
    _, first = np.unique(keys, return_index=True)
    out[3] = out[5] - np.bincount(doc[first], minlength=len(block))

    runs = shingle_hashes(hasher.ranges(words.start, words.end), 3)
    if len(runs):
        owner = words.doc[:len(runs)]
        at = np.flatnonzero(owner == words.doc[2:])
        twice = at[repeated(mix(runs[at] + owner[at].astype(np.uint64)
                                * np.uint64(0x9E3779B97F4A7C15)))]
        covered = np.zeros(len(words.start), bool)
        for i in range(3):
            covered[twice + i] = True
        out[4] = per_text(covered, words.first)
    out[6] = per_text((data >= 65) & (data <= 90), bounds)
    return out


def measure_texts(texts: pa.Array) -> pa.Array:
    """The :data:`MEASURES` of every text."""
    parts = [_measure_block(block) for block in text_blocks(texts)]
    table = np.concatenate(parts, axis=1) if parts else np.zeros((len(MEASURES), 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(row) for row in table], list(MEASURES))


def text_measures(text: Column) -> Column:
    """Struct column of the :data:`MEASURES`.

    Declared non-deterministic so that Spark computes it once and never repeats it in a
    filter that refers to it; its values do depend on the text alone.
    """
    kind = ", ".join(f"{name} long" for name in MEASURES)
    return F.arrow_udf(measure_texts, f"struct<{kind}>").asNondeterministic()(text)


@dataclass(frozen=True)
class Rule:
    """A ratio of two measures that votes bad from ``limit`` on and abstains below it."""

    name: str
    part: str
    whole: str
    limit: float

    def ratio(self, measures: Column) -> Column:
        return measures[self.part] / F.greatest(measures[self.whole], F.lit(1))


RULES = (
    Rule("symbols", "n_symbols", "word_chars", 0.05),
    Rule("capitals", "n_capitals", "word_chars", 0.5),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.4),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.4),
    Rule("word_length", "word_chars", "n_words", 15.0),
    Rule("fragments", "n_lines", "n_words", 0.5),
)


def rule_votes(measures: Column, rules: tuple[Rule, ...] = RULES,
               margin: float = 0.75) -> list[Column]:
    """One vote per rule, and a last one for ordinary prose.

    The last votes good when every ratio stays below ``margin`` times its limit.
    """
    ratios = [(rule.ratio(measures), rule.limit) for rule in rules]
    votes = [F.when(ratio >= limit, BAD).otherwise(ABSTAIN) for ratio, limit in ratios]
    ordinary = F.lit(True)
    for ratio, limit in ratios:
        ordinary = ordinary & (ratio < margin * limit)
    return [*votes, F.when(ordinary, GOOD).otherwise(ABSTAIN)]


@dataclass(frozen=True)
class VoteModel:
    """How often each rule votes bad, abstains or votes good on bad and on good documents."""

    prior_good: float
    given_bad: np.ndarray
    given_good: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of *good* for rows of votes."""
        column = np.arange(votes.shape[1])
        good = np.log(self.given_good[column, votes + 1]).sum(axis=1) + np.log(self.prior_good)
        bad = np.log(self.given_bad[column, votes + 1]).sum(axis=1) + np.log1p(-self.prior_good)
        return 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))


def fit_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> VoteModel:
    """Expectation-maximisation over vote patterns and their document counts.

    Starts from *bad* for every pattern with a bad vote.  Without documents the model
    knows nothing and gives each pattern one half.
    """
    good = np.where((votes == BAD).any(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        tables = []
        for weight in (counts * (1 - good), counts * good):
            seen = np.stack([((votes == v) * weight[:, None]).sum(axis=0)
                             for v in (BAD, ABSTAIN, GOOD)], axis=1)
            tables.append((seen + 0.1) / (weight.sum() + 0.3))
        prior = ((counts * good).sum() + 1) / (counts.sum() + 2)
        model = VoteModel(float(prior), tables[0], tables[1])
        updated = model.posterior(votes)
        if len(updated) == 0 or np.abs(updated - good).max() < 1e-9:
            break
        good = updated
    return model


def quality_posterior(docs: DataFrame, rules: tuple[Rule, ...] = RULES,
                      text: str = "text") -> tuple[Column, Column]:
    """Columns for ``docs``: its text measures, and a function of them for the posterior.

    Counts the vote patterns of all rows (one pass), fits the model on the counts and
    returns ``(measures, posterior)`` where ``posterior`` expects a column ``measures``.
    """
    cast = rule_votes(F.col("measures"), rules)
    names = [f"v{i}" for i in range(len(cast))]
    patterns = (docs.select(text_measures(F.col(text)).alias("measures"))
                .select(*[vote.alias(name) for vote, name in zip(cast, names)])
                .groupBy(*names).count().toPandas())
    votes = patterns[names].to_numpy(np.int64).reshape(-1, len(cast))
    model = fit_votes(votes, patterns["count"].to_numpy(np.float64))
    odds = F.lit(float(np.log(model.prior_good) - np.log1p(-model.prior_good)))
    weights = np.log(model.given_good) - np.log(model.given_bad)
    for vote, (bad, none, good) in zip(cast, weights.tolist()):
        odds = odds + F.when(vote == BAD, bad).when(vote == GOOD, good).otherwise(none)
    return text_measures(F.col(text)), 1 / (1 + F.exp(-odds))


def score_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 50,
                  max_repeat_percent: int = 50, threshold: float = 0.5) -> DataFrame:
    """Add ``measures``, ``base_failed``, ``quality`` (posterior) and ``kept`` to every row.

    ``base_failed`` marks texts with under ``min_words`` words or more than
    ``max_repeat_percent`` percent of words in repeated three-word windows; they are never
    kept.  Columns of these names in ``docs`` are replaced.
    """
    measures, posterior = quality_posterior(docs, rules)
    words, repeats = F.col("measures.n_words"), F.col("measures.n_repeat_words")
    return (docs.withColumn("measures", measures)
            .withColumn("base_failed",
                        (words < min_words) | (100 * repeats > max_repeat_percent * words))
            .withColumn("quality", posterior)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))


def keep_good(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that :func:`score_quality` keeps, with their own columns."""
    whole = docs.select("text", F.struct("*").alias("document"))
    return score_quality(whole, **options).where("kept").select("document.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document of a data folder."""
    scored = score_quality(read_table(spark, folder, "documents").select("doc_id", "text"))
    return scored.select("doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols",
                         "measures.n_dup_lines", "measures.n_repeat_words", "base_failed", "kept",
                         "quality")
