"""Similarity join of documents on their word n-grams, exact and without all pairs.

A document is the set of its shingles in one global order, that of their hashes.  Equal
sets form a class and are compared once.  The order is cut into more segments than two
similar sets can differ in elements, so they agree on one segment at least; classes that
share a segment come together.  There the ordered sets form a prefix tree: sets walk it
together, sharing the overlap of common beginnings, and leave out subtrees in which even
the remaining elements could not reach the threshold.

Odd input: a null or empty text, or one of white space, has an empty set and is linked with
nothing.  Equal rows are in one class.  Null identifiers are never the smallest of a
component.  Further columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.graph import connected_components
from tessera.llm.words import (RangeHasher, TextBlock, mix, shingle_hashes, signed, split_words,
                               text_blocks)
from tessera.session import scratch_path
from tessera.sources.tables import read_table

#: Segments gathered in a task before repeated ones are merged.
MERGED_SEGMENTS = 1_000_000
#: Elements of the sets of one neighbourhood in each of the two blocks that a task compares.
BLOCK_ELEMENTS = 1_250_000
#: Bytes that queries use at once on their walk through a prefix tree.
WALK_BYTES = 32 << 20
#: Room for the ranges of sizes in the lowest bits of a segment's hash.
SCHEMES = 1 << 12
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ordered distinct shingle hashes of every text, and the bounds of each text among them.

    A text with fewer than ``size`` words has its whole word sequence as one shingle.
    """
    words = split_words(block)
    hashes = RangeHasher(block.data, lower=True).ranges(words.start, words.end)
    runs = shingle_hashes(hashes, size)
    parts = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            ordered = np.sort(runs[a:b - size + 1])
            parts.append(ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))])
        else:
            parts.append(shingle_hashes(hashes[a:b], b - a) if b > a else hashes[:0])
    bounds = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int64)
    return np.concatenate([hashes[:0], *parts]), bounds


def set_classes(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash per set; equal sets share it."""
    sums = np.zeros(len(sets) + 1, np.uint64)
    np.cumsum(mix(sets), out=sums[1:])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64) * _ODD)


@dataclass(frozen=True)
class Segments:
    """How sets of each size are cut so that sets of Jaccard ``percent`` agree on a segment.

    Sizes fall into ranges so wide that similar sets are in the same or the next range.  A
    set is cut for its own range and for the next.

    There are ``spare + common`` more segments than needed.  Every set leaves out ``spare`` of
    its smallest, empty ones first, and then the ``common`` that most other sets have too.  Of
    the segments on which two similar sets agree, more than were left out, the rarest large one
    is left out by neither.  So sets do not meet for a single common element, nor for a passage
    that many texts have.
    """

    percent: int
    lowest: np.ndarray
    count: np.ndarray
    spare: np.ndarray
    common: np.ndarray

    @classmethod
    def of(cls, percent: int, largest: int = 1 << 32) -> Segments:
        lowest = [1, 2]
        while lowest[-1] <= largest:
            lowest.append(max(lowest[-1] + 1, (lowest[-1] - 1) * 100 // percent + 1))
        edges = np.array(lowest, np.int64)
        differ = (100 - percent) * 2 * (edges[1:] - 1) // (100 + percent)
        spare, common = 1 + (differ + 1) // 4, (differ + 1) // 3
        return cls(percent, edges[:-1], np.where(differ > 0, differ + 1 + spare + common, 0), spare, common)

    def cut(self, sets: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the segments of every set, and the number of the set.

        The lowest bits of a hash name the range of sizes that the set was cut for.
        """
        size = np.diff(bounds)
        found = []
        for step in (0, 1):
            scheme = np.searchsorted(self.lowest, size, "right") - 1 + step
            scheme = np.minimum(scheme, len(self.count) - 1)
            count, spare = np.where(size > 0, self.count[scheme], 0), self.spare[scheme]
            doc = np.repeat(np.arange(len(size)), size)
            used = count[doc] > 0
            values, doc = sets[used], doc[used]
            part = ((values >> np.uint64(32)) * count[doc].astype(np.uint64)) >> np.uint64(32)
            first = np.flatnonzero(np.concatenate(
                ([True], (doc[1:] != doc[:-1]) | (part[1:] != part[:-1])))) if len(doc) else doc
            sums = np.add.reduceat(mix(values), first) if len(first) else values[:0]
            owner, part, length = doc[first], part[first], np.diff(np.append(first, len(doc)))
            order = np.lexsort((part, length, owner))
            sums, owner, part = sums[order], owner[order], part[order]
            filled = np.bincount(owner, minlength=len(size))
            rank = np.arange(len(owner)) - (np.cumsum(filled) - filled)[owner]
            kept = rank >= (spare - (count - filled))[owner]
            bare = np.flatnonzero(count - filled > spare)
            missing = [np.setdiff1d(np.arange(count[i]), part[owner == i].astype(np.int64))[spare[i]:]
                       for i in bare.tolist()]
            sums, owner, part = sums[kept], owner[kept], part[kept]
            if missing:  # empty segments beyond the spare ones count like others
                empty = np.concatenate(missing)
                owner = np.append(owner, np.repeat(bare, [len(m) for m in missing]))
                part = np.append(part, empty.astype(np.uint64))
                sums = np.append(sums, np.zeros(len(empty), np.uint64))
            place = part * np.uint64(0x100000) + scheme[owner].astype(np.uint64)
            named = mix(sums + mix(place + _ODD)) & ~np.uint64(SCHEMES - 1)
            found.append((named | scheme[owner].astype(np.uint64), owner))
        return tuple(np.concatenate(column) for column in zip(*found))


def _describe(size: int):
    def describe(texts: pa.Array) -> pa.Array:
        classes, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for block in text_blocks(texts):
            sets, bounds = shingle_sets(block, size)
            classes.append(signed(set_classes(sets, bounds)))
            counts.append(np.diff(bounds))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(classes)),
                                           pa.array(np.concatenate(counts))], ["class", "n"])
    return describe


def _cut_texts(size: int, segments: Segments):
    """Segments of every text with its class, each once for the texts gathered in a task."""
    def merge(parts: list) -> pa.RecordBatch:
        segment, owner = (np.concatenate(column) for column in zip(*parts))
        order = np.lexsort((owner, segment))
        segment, owner = segment[order], owner[order]
        new = np.concatenate(([True], (segment[1:] != segment[:-1]) | (owner[1:] != owner[:-1])))
        return pa.RecordBatch.from_arrays([pa.array(signed(segment[new])), pa.array(signed(owner[new]))],
                                          ["segment", "class"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                sets, bounds = shingle_sets(block, size)
                hashes, owner = segments.cut(sets, bounds)
                parts.append((hashes, set_classes(sets, bounds)[owner]))
                held += len(hashes)
                if held > MERGED_SEGMENTS:
                    yield merge(parts)
                    parts, held = [], 0
        if held:
            yield merge(parts)
    return cut


def _neighbours(cut: DataFrame, segments: Segments) -> DataFrame:
    """Links ``(class, other)`` that connect all classes sharing a segment that counts.

    Every class leaves out its most common segments, see :class:`Segments`.
    """
    same = Window.partitionBy("segment")
    scheme = F.col("segment").bitwiseAND(SCHEMES - 1).cast("int")
    common = F.get(F.array(*[F.lit(int(n)) for n in segments.common]), scheme)
    shared = (cut.select("segment", "class", F.count("*").over(same).alias("times"),
                         F.min("class").over(same).alias("least"), F.max("class").over(same).alias("most"))
              .where("least != most").select("segment", "class", "times", scheme.alias("scheme")))
    rank = F.dense_rank().over(Window.partitionBy("class", "scheme").orderBy(F.desc("times"), "segment"))
    rare = shared.withColumn("rank", rank).where(F.col("rank") > common)
    return (rare.select("class", F.min("class").over(same).alias("other"))
            .where("class != other").distinct())


@dataclass(frozen=True)
class Level:
    """Nodes of a prefix tree at one distance from the root.

    Each node adds a segment of elements to its parent's path; ``length`` counts those that
    other sets have too, ``depth`` is the length of the whole path, ``least`` and ``most``
    bound the sizes of the sets below, and ``leaf`` is the number of the set that ends there,
    or -1.
    """

    parent: np.ndarray
    length: np.ndarray
    elements: np.ndarray
    depth: np.ndarray
    least: np.ndarray
    most: np.ndarray
    leaf: np.ndarray


class PrefixTree:
    """Ordered sets as a tree of shared beginnings.

    Sets are byte strings of big-endian 64-bit elements in ascending order, and sorted
    themselves, so that sets with a common beginning are neighbours.
    """

    def __init__(self, sets: list[bytes]):
        sets = [np.frombuffer(s, ">u8") for s in sets]
        self.sizes = sizes = np.array([len(s) for s in sets])
        shared = np.zeros(len(sets), np.int64)  # elements in common with the set before
        for i in range(1, len(sets)):
            n = min(sizes[i - 1], sizes[i])
            differ = sets[i - 1][:n] != sets[i][:n]
            shared[i] = differ.argmax() if differ.any() else n
        # Elements of a single set never overlap and need no number.
        _, flat, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        number = np.cumsum(count > 1) - 1
        self.universe = int(number[-1]) + 1
        flat = np.where(count[flat] > 1, number[flat], -1)
        self.bounds = np.concatenate(([0], np.cumsum(sizes)))
        self.flat = flat
        self.levels: list[Level] = []
        ranges = [(0, len(sets), 0, 0)]
        while ranges:
            nodes, elements, below = [], [], []
            for lo, hi, above, parent in ranges:
                depth = int(sizes[lo] if hi - lo == 1 else shared[lo + 1:hi].min())
                segment = flat[self.bounds[lo] + above:self.bounds[lo] + depth]
                elements.append(segment[segment >= 0])
                if hi - lo > 1:
                    cuts = [lo, *(np.flatnonzero(shared[lo + 1:hi] == depth) + lo + 1).tolist(), hi]
                    below += [(x, y, depth, len(nodes)) for x, y in zip(cuts[:-1], cuts[1:])]
                part = sizes[lo:hi]
                nodes.append((parent, len(elements[-1]), depth, part.min(), part.max(),
                              lo if hi - lo == 1 else -1))
            parent, length, *rest = np.array(nodes, np.int64).T
            self.levels.append(Level(parent, length, np.concatenate(elements), *rest))
            ranges = below

    def similar(self, queries: list[int], percent: int) -> np.ndarray:
        """Which sets (columns) have Jaccard similarity ``percent`` or more with sets ``queries``.

        All queries walk the tree together.  A node's overlap is its parent's and that of its
        own segment; a subtree is left when no query could reach the threshold there even if
        all remaining elements were shared.
        """
        out = np.zeros((len(queries), len(self.sizes)), bool)
        size = self.sizes[queries]
        member = np.zeros((self.universe, len(queries)), np.float32)
        for i, query in enumerate(queries):
            own = self.flat[self.bounds[query]:self.bounds[query + 1]]
            member[own[own >= 0], i] = 1
        overlap, alive = np.zeros((1, len(queries)), np.float32), np.ones(1, bool)
        for level in self.levels:
            here = alive[level.parent]
            length = np.where(here, level.length, 0)
            elements = level.elements[np.repeat(here, level.length)]
            overlap = overlap[level.parent] + _count_members(elements, length, member)
            rest = np.minimum(size - overlap, (level.most - level.depth)[:, None])
            reach = (100 + percent) * (overlap + rest) >= percent * (size + level.least[:, None])
            alive = here & reach.any(axis=1)
            ends = np.flatnonzero(alive & (level.leaf >= 0))
            out[:, level.leaf[ends]] = ((100 + percent) * overlap[ends].astype(np.int64)
                                        >= percent * (size + level.depth[ends][:, None])).T
        return out


def _count_members(elements: np.ndarray, length: np.ndarray, member: np.ndarray) -> np.ndarray:
    """How many elements of each segment each query has: segments by queries.

    ``member`` says which query has which element.  Dense segments are counted by matrix
    products over ranges of elements, sparse ones by adding up rows; the counts are the same.
    """
    out = np.zeros((len(length), member.shape[1]), np.float32)
    segment = np.repeat(np.arange(len(length)), length)
    if len(elements) * 50 > len(length) * len(member):
        width = max(64, WALK_BYTES // 4 // len(length))
        for a in range(0, len(member), width):
            inside = (elements >= a) & (elements < a + width)
            table = np.zeros((len(length), min(width, len(member) - a)), np.float32)
            table[segment[inside], elements[inside] - a] = 1
            out += table @ member[a:a + width]
    elif len(elements):
        filled = length > 0
        starts = (np.cumsum(length) - length)[filled]
        out[filled] = np.add.reduceat(member[elements], starts, axis=0)
    return out


def link_sets(sets: list[tuple[int, bytes, bool]], percent: int) -> list[tuple[int, int]]:
    """Links that connect the similar ones among ``sets``: ``(class, set, probes)``.

    Every set that ``probes`` is compared with all others.  Of the similar pairs only those
    that connect something new are returned.
    """
    sets = sorted(sets, key=lambda s: s[1])
    tree = PrefixTree([s[1] for s in sets])
    label = np.arange(len(sets))
    probes = [i for i, s in enumerate(sets) if s[2]]
    largest = max(len(level.elements) for level in tree.levels)
    step = max(1, min(512, WALK_BYTES // max(1, min(largest, 50 * len(sets)) + 4 * tree.universe)))
    links = []
    for k in range(0, len(probes), step):
        some = probes[k:k + step]
        for i, row in zip(some, tree.similar(some, percent)):
            near = np.flatnonzero(row & (label != label[i]))
            if len(near):
                labels, first = np.unique(label[near], return_index=True)
                links += [(sets[i][0], sets[j][0]) for j in near[first].tolist()]
                label[np.isin(label, labels)] = label[i]
    return links


def _compare(percent: int):
    """Link the sets of each group; the rows arrive ordered by group."""
    def links(rows: list[tuple]) -> pa.RecordBatch:
        found = link_sets(rows, percent)
        return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)],
                                          ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, rows = None, []
        for batch in batches:
            for key, *row in zip(*batch.columns):  # one set at a time leaves the batch
                key, *row = key.as_py(), *(value.as_py() for value in row)
                if key != group and rows:
                    yield links(rows)
                    rows = []
                group = key
                rows.append(tuple(row))
        if rows:
            yield links(rows)
    return compare


def _pack_sets(size: int):
    def pack(texts: pa.Array) -> pa.Array:
        out = []
        for block in text_blocks(texts):
            sets, bounds = shingle_sets(block, size)
            out += [sets[a:b].astype(">u8").tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        return pa.array(out, pa.binary())
    return pack


def similar_components(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """Per row of ``docs`` its ``doc_id``, ``key``, ``n_shingles`` and ``component_id``.

    Rows whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` or more
    are linked; ``component_id`` is the smallest identifier that links reach.
    """
    spark = docs.sparkSession

    def store(frame: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    docs = docs.select("doc_id", F.xxhash64(docs["doc_id"], docs["text"]).alias("key"), "text")
    described = F.arrow_udf(_describe(size), "struct<class: long, n: long>").asNondeterministic()
    rows = store(docs.select("doc_id", "key", described("text").alias("s"))
                 .select("doc_id", "key", "s.class", F.col("s.n").alias("n_shingles")), "sets")

    segments = Segments.of(percent)
    cut = docs.select("text").mapInArrow(_cut_texts(size, segments), "segment long, class long")
    near = store(_neighbours(cut, segments), "neighbours")
    areas = connected_components(near).withColumnsRenamed({"node": "class", "root": "area"})

    # One text per class goes to its neighbourhood; large ones are split into pairs of blocks.
    texts = (rows.groupBy("class").agg(F.min("key").alias("key"), F.max("n_shingles").alias("n"))
             .join(areas, "class"))
    blocks = texts.groupBy("area").agg(F.ceil(F.sum("n") / BLOCK_ELEMENTS).alias("blocks"))
    texts = (texts.join(blocks, "area")
             .withColumn("block", F.expr("pmod(xxhash64(class), blocks)"))
             .withColumnRenamed("key", "text_key"))
    pack = F.arrow_udf(_pack_sets(size), "binary").asNondeterministic()
    sets = (docs.dropDuplicates(["key"]).join(texts, F.col("key") == F.col("text_key"))
            .select("area", "blocks", "block", "class", pack("text").alias("set"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    group = F.xxhash64("area", F.least("block", "other"), F.greatest("block", "other"))
    links = store(sets.select(group.alias("group"), "class", "set", (F.col("block") >= F.col("other"))
                              .alias("probes"))
                  .repartition("group").sortWithinPartitions("group")
                  .mapInArrow(_compare(percent), "a long, b long"), "links")
    roots = connected_components(links).withColumnsRenamed({"node": "class", "root": "component"})

    placed = store(rows.join(roots, "class", "left").withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "class"))), "placed")
    least = placed.where("component is not null").groupBy("component").agg(
        F.min("doc_id").alias("component_id"))
    return (placed.join(least, "component", "left")
            .select("doc_id", "key", "n_shingles", F.coalesce("component_id", "doc_id")
                    .alias("component_id")))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` with the smallest identifier of their component.

    Of equal rows one stays.  Rows without words are linked with nothing and all stay.
    """
    found = similar_components(docs, **options)
    chosen = found.where("doc_id <=> component_id").select("key").distinct()
    whole = docs.dropDuplicates(["doc_id", "text"]).select(
        F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("document"))
    return whole.join(chosen, "key", "left_semi").select("document.*")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of similar documents in a data folder."""
    return similar_components(read_table(spark, folder, "documents")).drop("key")
