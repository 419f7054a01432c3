"""Most similar names between two lists that share no key.

Every target is judged against every candidate, but few pairs are compared letter by letter.
The letters that two names have in common, each as often as both have it, bound the length of
their common subsequence, and so their score.  A pair is scored only if its bound reaches the
best score that its target has so far.  Pairs are scored many at a time.

Both lists are cut into blocks of names of similar length.  A first pass meets each block of
targets with the candidates nearest in length, which gives every target a good score to beat;
the second pass takes all other blocks that could still reach it.  A task holds two blocks at a
time, whatever the length of the lists.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.windows import global_row_number
from tessera.session import cut_lineage

#: Names per block.
TARGETS, CANDIDATES = 500, 2000
#: Counters per name; letters that share one only loosen the bound.
COUNTERS = 64
#: How many candidates of the greatest bounds a target meets before the others are judged anew.
HOPEFUL = (8, 64)
#: Pairs scored at a time.
PAIRS = 1 << 15
_MATCH = "target string, candidate string, score int"


def letter_counts(names: list[str]) -> np.ndarray:
    """How often each name has the letters of each counter."""
    letters = np.frombuffer("".join(names).encode("utf-32-le"), np.uint32) % COUNTERS
    owner = np.repeat(np.arange(len(names)), [len(name) for name in names])
    flat = np.bincount(owner * COUNTERS + letters, minlength=len(names) * COUNTERS)
    return flat.reshape(len(names), COUNTERS).astype(np.int32)


def common_letters(mine: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """Number of letters that each name of one list has in common with each of the other."""
    out = np.zeros((len(mine), len(theirs)), np.float32)
    times = 1
    while (used := (mine >= times).any(0) & (theirs >= times).any(0)).any():
        out += (mine[:, used] >= times).astype(np.float32) @ (theirs[:, used] >= times).astype(np.float32).T
        times += 1
    return out


def scores(common: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Scores (0 to 100, half to even) for common letters and summed lengths."""
    return np.rint(200.0 * common / np.maximum(lengths, 1)).astype(np.int32)


class Pattern:
    """A name whose common subsequence with many others is wanted."""

    def __init__(self, name: str):
        self.full = (1 << len(name)) - 1
        self.places: dict[str, int] = defaultdict(int)
        for i, letter in enumerate(name):
            self.places[letter] |= 1 << i

    def common(self, other: str) -> int:
        """Length of the longest common subsequence: one bit is cleared for each of its letters."""
        row, places = self.full, self.places
        for letter in other:
            if letter in places:
                hit = row & places[letter]
                row = (row + hit | row - hit) & self.full
        return (self.full ^ row).bit_count()


class NamePairs:
    """Common subsequences of many pairs of a target and a candidate at once.

    As in :class:`Pattern`, with a 64-bit word per pair; longer targets are left to that class.
    """

    def __init__(self, targets: list[str], candidates: list[str]):
        self.targets, self.candidates = targets, candidates
        self.long = np.array([len(name) > 64 for name in targets])
        letters = np.frombuffer("".join(candidates).encode("utf-32-le"), np.uint32)
        alphabet, self.letters = np.unique(letters, return_inverse=True)
        self.sizes = np.array([len(name) for name in candidates])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.width = len(alphabet)
        number = {chr(letter): i for i, letter in enumerate(alphabet.tolist())}
        places = np.zeros((len(targets), self.width), np.uint64)
        for row, name in zip(places, targets):
            for i, letter in enumerate(name[:64]):
                if letter in number:
                    row[number[letter]] |= np.uint64(1 << i)
        self.places = places.ravel()

    def common(self, target: np.ndarray, candidate: np.ndarray) -> np.ndarray:
        """Length of the longest common subsequence of each pair, given by numbers."""
        out = np.zeros(len(target), np.int64)
        for i in np.flatnonzero(self.long[target]).tolist():
            out[i] = Pattern(self.targets[target[i]]).common(self.candidates[candidate[i]])
        short = np.flatnonzero(~self.long[target])
        for k in range(0, len(short), PAIRS):
            some = short[k:k + PAIRS]
            some = some[np.argsort(-self.sizes[candidate[some]], kind="stable")]
            sizes, at, places = self.sizes[candidate[some]], self.starts[candidate[some]], target[some] * self.width
            row = np.full(len(some), ~np.uint64(0))
            # The longest candidates come first, so those with another letter are a beginning.
            for step, n in enumerate(np.searchsorted(-sizes, -np.arange(sizes[0])).tolist()):
                left = row[:n]
                hit = left & self.places[places[:n] + self.letters[at[:n] + step]]
                row[:n] = left + hit | left - hit
            out[some] = np.bitwise_count(~row)
        return out


def best_of_block(targets: list[str], floors: list[int], candidates: list[str]) -> Iterator[tuple[str, str, int]]:
    """Per target: its best candidates with a score of at least its floor."""
    sizes, lengths = (np.array([len(name) for name in names]) for names in (candidates, targets))
    bounds = scores(common_letters(letter_counts(targets), letter_counts(candidates)), sizes + lengths[:, None])
    pairs, best, found = NamePairs(targets, candidates), np.array(floors, np.int32), []
    for most in (*HOPEFUL, len(candidates)):
        if most < len(candidates):
            candidate = np.argpartition(-bounds, most, axis=1)[:, :most].ravel()
            target = np.repeat(np.arange(len(targets)), most)
            hopeful = bounds[target, candidate] >= best[target]
            target, candidate = target[hopeful], candidate[hopeful]
        else:
            target, candidate = np.nonzero(bounds >= best[:, None])
        score = scores(pairs.common(target, candidate), sizes[candidate] + lengths[target])
        bounds[target, candidate] = -1
        np.maximum.at(best, target, score)
        found.append((target, candidate, score))
    target, candidate, score = (np.concatenate(column) for column in zip(*found))
    kept = score == best[target]
    for i, j, points in zip(*(column[kept].tolist() for column in (target, candidate, score))):
        yield targets[i], candidates[j], points


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            found = list(best_of_block(*(column[i].as_py() for column in batch.columns)))
            target, candidate, score = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(target, pa.string()), pa.array(candidate, pa.string()), pa.array(score, pa.int32())],
                ["target", "candidate", "score"])


def _blocks(names: DataFrame, column: str, size: int) -> DataFrame:
    """Distinct names in blocks ``(block, names, shortest, longest)``, by length."""
    distinct = names.select(F.col(column).alias("name")).where("name is not null").distinct()
    numbered = global_row_number(distinct, [F.length("name"), F.col("name")])
    return cut_lineage(numbered.groupBy(F.expr(f"(row_no - 1) div {size}").alias("block")).agg(
        F.sort_array(F.collect_list("name")).alias("names"),
        F.min(F.length("name")).alias("shortest"), F.max(F.length("name")).alias("longest")))


def _best_possible(a: str, b: str) -> Column:
    """Greatest score of any name of block ``a`` with any name of block ``b``, by their lengths."""
    low = F.greatest(f"{a}.shortest", f"{b}.shortest")
    high = F.least(f"{a}.longest", f"{b}.longest")
    ratio = 200.0 * high / (low + high)
    return F.when(high >= low, F.lit(100)).otherwise(F.bround(ratio, 0))


def best_matches(targets: DataFrame, candidates: DataFrame, target_col: str, candidate_col: str) -> DataFrame:
    """Per distinct target the candidates with its greatest score, ties kept: (target, candidate, score).

    Scores are those of :func:`tessera.functions.fuzzy.similarity`.  Null names take no part.
    """
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    theirs = _blocks(candidates, candidate_col, CANDIDATES)
    last = theirs.agg(F.max("block")).first()[0]
    ours = _blocks(targets, target_col, TARGETS)
    if last is None:
        return targets.sparkSession.createDataFrame([], _MATCH)

    meetings = (ours.drop("names").select(F.struct("*").alias("t"), F.explode(F.sequence(F.lit(0), F.lit(last))).alias("block"))
                .join(theirs.select("block", F.struct("shortest", "longest").alias("c")), "block"))
    distance = F.abs(F.col("t.shortest") + F.col("t.longest") - F.col("c.shortest") - F.col("c.longest"))
    home = meetings.groupBy(F.col("t.block").alias("ours")).agg(F.min_by("block", F.struct(distance, "block")).alias("home"))

    def compare(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
        """Matches of all pairs ``(ours, theirs)`` of blocks."""
        rows = (pairs.join(blocks.select(F.col("block").alias("ours"), "names", "floors"), "ours")
                .join(theirs.select(F.col("block").alias("theirs"), F.col("names").alias("others")), "theirs"))
        # Blocks are small but take long to compare, so they are dealt to tasks by number, not by size.
        return rows.select("names", "floors", "others").repartition(tasks).mapInArrow(_compare, _MATCH)

    unbeaten = ours.withColumn("floors", F.transform("names", lambda _: F.lit(0)))
    first = cut_lineage(compare(home.select("ours", F.col("home").alias("theirs")), unbeaten))
    to_beat = first.groupBy(F.col("target").alias("name")).agg(F.max("score").alias("floor"))
    floors = cut_lineage(
        ours.select("block", "shortest", "longest", F.explode("names").alias("name")).join(to_beat, "name")
        .groupBy("block", "shortest", "longest").agg(F.sort_array(F.collect_list(F.struct("name", "floor"))).alias("n"))
        .select("block", "shortest", "longest", "n.name", "n.floor")
        .toDF("block", "shortest", "longest", "names", "floors"))
    others = (meetings.select(F.col("t.block").alias("ours"), F.col("block").alias("theirs"), "t", "c")
              .join(home, "ours").where(F.col("theirs") != F.col("home"))
              .join(floors.select(F.col("block").alias("ours"), F.array_min("floors").alias("lowest")), "ours")
              .where(_best_possible("t", "c") >= F.col("lowest")))
    found = cut_lineage(first.unionByName(compare(others.select("ours", "theirs"), floors)))
    best = found.groupBy("target").agg(F.max("score").alias("score"))
    return found.join(best, ["target", "score"]).select("target", "candidate", "score")
