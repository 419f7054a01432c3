"""Benchmark passages in training documents, by counting shared character q-grams.

A passage of m characters that occurs with at most e edits shares at least
``m - q + 1 - q * e`` of its q-grams with the text, on diagonals at most e apart.  Shared
q-grams are counted in overlapping bands of diagonals, regions that reach this bound are
kept, and a banded alignment decides.  Characters are UTF-8 bytes; A-Z count as a-z.

The benchmark is read in blocks of bounded size, each compared with all documents.

Odd input: null and empty texts hold no passage; null, empty and very short benchmark
passages (under ``GRAM`` bytes) are never found.  Repeated rows are judged one by one, null
identifiers and further columns pass through.  An empty benchmark leaves every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import RangeHasher, TextBlock, text_blocks
from tessera.sources.tables import read_table

GRAM = 12
#: Bytes of benchmark text that are compared with the documents at once.
BENCHMARK_BYTES = 4 << 20
_TABLE_BITS = 22

LEAKS = "array<struct<item_id: long, start: long, end: long, edits: long>>"
_LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()),
                             ("edits", pa.int64())]))


def align(passage: np.ndarray, text: np.ndarray, anchored: bool = False) -> tuple[int, int]:
    """Fewest edits that turn ``passage`` into a part of ``text``, and the end of that part.

    The part starts within the first ``len(text) - len(passage) + 1`` places, or at 0 if
    ``anchored``; that many diagonals are the band.
    """
    width = len(text) - len(passage) + 1
    step = np.arange(width)
    cost = step.copy() if anchored else np.zeros(width, np.int64)
    for i, char in enumerate(passage):
        best = cost + (text[i:i + width] != char)
        best[:-1] = np.minimum(best[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(best - step) + step
    end = int(cost.argmin())
    return int(cost[end]), len(passage) + end


class PassageIndex:
    """The q-grams of a block of benchmark passages."""

    def __init__(self, passages: list[tuple[int, str]], edit_rate: float):
        self.names = [name for name, _ in passages]
        self.texts = [text.encode().lower() for _, text in passages]
        size = np.array([len(t) for t in self.texts])
        self.begin = np.cumsum(size) - size
        self.edits = np.maximum(0, np.minimum((size * edit_rate).astype(np.int64), size // GRAM - 1))
        self.needed = size - GRAM + 1 - GRAM * self.edits
        data = np.frombuffer(b"".join(self.texts), np.uint8)
        item = np.repeat(np.arange(len(size)), size)
        grams = RangeHasher(data).windows(GRAM) if len(data) >= GRAM else np.zeros(0, np.uint64)
        place = np.flatnonzero(item[:len(grams)] == item[GRAM - 1:])
        order = place[np.argsort(grams[place], kind="stable")]
        self.grams, self.place, self.item = grams[order], order, item[order]

    def _regions(self, block: TextBlock, table: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Text, passage and diagonal band that share enough q-grams."""
        if len(block.data) < GRAM:
            return
        grams = RangeHasher(block.data, lower=True).windows(GRAM)
        at = np.flatnonzero(table[grams >> np.uint64(64 - _TABLE_BITS)])
        low = np.searchsorted(self.grams, grams[at], "left")
        many = np.searchsorted(self.grams, grams[at], "right") - low
        ends = np.cumsum(many)
        if not len(ends) or not ends[-1]:
            return
        entry = np.arange(ends[-1]) + np.repeat(low - (ends - many), many)
        at = np.repeat(at, many)
        doc = np.searchsorted(block.offsets, at, "right") - 1
        inside = at + GRAM <= block.offsets[doc + 1]
        at, entry, doc = at[inside], entry[inside], doc[inside]
        item = self.item[entry]
        diagonal = at - (self.place[entry] - self.begin[item]) - block.offsets[doc]
        band = diagonal // (self.edits[item] + 1)
        keys = np.stack((np.tile(doc, 2), np.tile(item, 2), np.concatenate((band, band - 1))))
        keys = keys[:, np.lexsort(keys)]
        new = np.flatnonzero(np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(axis=0))))
        count = np.diff(np.append(new, keys.shape[1]))
        enough = new[count >= self.needed[keys[1, new]]]
        yield from zip(*keys[:, enough].tolist())

    def search(self, texts: pa.Array) -> pa.Array:
        """Every passage that each text holds, at its best place."""
        table = np.zeros(1 << _TABLE_BITS, bool)
        table[self.grams >> np.uint64(64 - _TABLE_BITS)] = True
        found: list[dict] = [{} for _ in range(len(texts))]
        for block in text_blocks(texts):
            for doc, item, band in self._regions(block, table):
                text = block.data[block.offsets[doc]:block.offsets[doc + 1]].tobytes().lower()
                leak = self._verify(text, item, band)
                best = found[block.first + doc]
                if leak and (item not in best or leak["edits"] < best[item]["edits"]):
                    best[item] = leak
        return pa.array([sorted(f.values(), key=lambda x: (x["start"], x["item_id"])) for f in found],
                        _LEAKS)

    def _verify(self, text: bytes, item: int, band: int) -> dict | None:
        passage, edits = self.texts[item], int(self.edits[item])
        first = max(0, band * (edits + 1) - edits)
        last = min(len(text), (band + 2) * (edits + 1) + len(passage) + edits)
        exact = text.find(passage, first, last)
        if exact >= 0:
            return {"item_id": self.names[item], "start": exact, "end": exact + len(passage), "edits": 0}
        # Zero bytes on both sides let the passage overhang the text at the cost of edits.
        after = max(edits, len(passage) - (last - first))
        region = np.frombuffer(bytes(edits) + text[first:last] + bytes(after), np.uint8)
        needle = np.frombuffer(passage, np.uint8)
        cost, end = align(needle, region)
        if cost > edits:
            return None
        back = np.concatenate((region[:end][::-1], np.zeros(len(needle) + edits, np.uint8)))
        _, length = align(needle[::-1], back[:len(needle) + edits], anchored=True)
        return {"item_id": self.names[item], "start": max(0, first - edits + end - length),
                "end": min(len(text), first - edits + end), "edits": cost}


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for name, text in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((name, text))
        size += len(text.encode())
        if size >= BENCHMARK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_leaks(text: Column, benchmark: DataFrame, edit_rate: float = 0.06) -> Column:
    """Array column of the passages of ``benchmark`` (``item_id``, ``text``) in ``text``.

    A passage may differ in up to ``edit_rate`` of its length; less where it is too short for
    the q-grams to tell.  ``start`` and ``end`` are byte positions.
    """
    parts = [F.arrow_udf(PassageIndex(block, edit_rate).search, LEAKS).asNondeterministic()(text)
             for block in _blocks(benchmark)]
    return F.concat(*parts) if parts else F.array().cast(LEAKS)


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` whose text holds no passage of ``benchmark``."""
    leaks = benchmark_leaks(docs["text"], benchmark, **options)
    return (docs.select(F.struct("*").alias("document"), leaks.alias("leaks"))
            .where(F.size("leaks") == 0).select("document.*"))


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage in a document of a data folder, with its place and edits."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    leaks = benchmark_leaks(F.col("text"), read_table(spark, folder, "benchmark"))
    return docs.select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.*")
