"""Packing tokenised documents into fixed-length training sequences.

Each partition keeps a fixed number of open windows.  A document fills whole sequences
first; its rest goes into the open window with the least room that still holds it.  When
none does, the fullest window is topped up with the head of the rest and emitted full.
Windows left open at the end of a partition are packed again together with those of other
partitions, and what remains is cut into sequences whose lengths are powers of two, which
need no padding.

Odd input: a null or empty text is a document of the separator alone.  Repeated rows are
packed one by one, null identifiers stay null, and further columns are ignored.  An empty
table gives no pieces.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.words import (HashTable, RangeHasher, TextBlock, split_tails, split_words,
                               text_blocks)
from tessera.session import scratch_path
from tessera.sources.tables import read_table

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")
#: Words whose token ids one task remembers; the memory is emptied when it is full.
WORD_MEMORY = 1 << 20
#: Words of plain letters that are encoded as one text.
JOINED_WORDS = 100
#: Partitions whose open windows are packed together at the end.
MERGED_PARTITIONS = 64
#: Latin and Cyrillic letters that stay single letters in lower case.
_LETTERS = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f\u0400-\u0481\u048a-\u052f]+")


class WordTokenizer:
    """Token ids of texts, for tokenizers that ignore case and split at white space.

    Such a tokenizer also splits between letters and punctuation.  Every distinct part of a
    word is encoded once and remembered by its hash.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self, words: int = 0) -> None:
        """Start an empty memory with room for ``words`` at least."""
        self.known = HashTable(max(words, WORD_MEMORY))
        self.begin = np.zeros(len(self.known.keys), np.int32)
        self.size = np.zeros(len(self.known.keys), np.int32)
        self.pool, self.used = np.zeros(1 << 16, np.uint32), 0

    def _codes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and how many each text has."""
        codes = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return (np.fromiter(chain.from_iterable(codes), np.uint32),
                np.fromiter(map(len, codes), np.int64, len(codes)))

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode and remember words by their hashes.

        Words of plain letters are encoded many at a time, as each of them ends with the
        only one of its ids that ends a word.  Where a tokenizer takes letters apart, there
        are more such ids than words, and the words are encoded one by one.
        """
        plain = np.fromiter((_LETTERS.fullmatch(w) is not None for w in words), bool, len(words))
        if plain.any() and self.ends_word.any():
            texts = list(compress(words, plain))
            ids, _ = self._codes([" ".join(texts[i:i + JOINED_WORDS])
                                  for i in range(0, len(texts), JOINED_WORDS)])
            sizes = np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)
            if len(sizes) == len(texts):
                self._remember(hashes[plain], ids, sizes)
                hashes, words = hashes[~plain], list(compress(words, ~plain))
        if words:
            self._remember(hashes, *self._codes(words))

    def _remember(self, hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        at = self.known.add(hashes)
        self.begin[at] = self.used + np.cumsum(sizes) - sizes
        self.size[at] = sizes
        if self.used + len(ids) > len(self.pool):
            pool = np.zeros(2 * (self.used + len(ids)), np.uint32)
            pool[:self.used] = self.pool[:self.used]
            self.pool = pool
        self.pool[self.used:self.used + len(ids)] = ids
        self.used += len(ids)

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block of texts, and the bounds of each text among them."""
        words = split_words(block)
        if not len(words.start):
            return np.zeros(0, np.uint32), np.zeros(len(block) + 1, np.int64)
        start, end = split_tails(block.data, words.start, words.end)
        hashes = RangeHasher(block.data, lower=True).ranges(start, end)
        angle = np.flatnonzero(block.data == 60)
        if len(angle):  # names of special tokens, which may hold "<", depend on case
            exact = np.searchsorted(angle, end) > np.searchsorted(angle, start)
            hashes[exact] = ~RangeHasher(block.data).ranges(start[exact], end[exact])
        hashes[hashes == 0] = 1
        at = self.known.find(hashes)
        new = np.flatnonzero(self.known.keys[at] != hashes)
        if len(new):
            distinct, example = np.unique(hashes[new], return_index=True)
            if self.known.count + len(distinct) > WORD_MEMORY or self.used > 8 * WORD_MEMORY:
                new = np.arange(len(hashes))
                distinct, example = np.unique(hashes, return_index=True)
                self._forget(len(distinct))
            raw, example = block.data.tobytes(), new[example]
            self._learn(distinct, [raw[s:e].decode("utf-8", "replace")
                                   for s, e in zip(start[example].tolist(), end[example].tolist())])
            at[new] = self.known.find(hashes[new])
        size = self.size[at]
        ends = np.cumsum(size, dtype=np.int64)
        ids = self.pool[np.arange(ends[-1]) + np.repeat(self.begin[at] - (ends - size), size)]
        return ids, np.concatenate(([0], ends))[np.searchsorted(start, block.offsets)]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this process; later tasks of a Python worker know its words already.

    Tasks already use all cores, so the tokenizer starts no threads of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(definition)


class Packer:
    """Places pieces of documents into at most ``width`` open windows of ``size`` tokens.

    A piece is ``(doc_id, start, doc_tokens, ids)``.  Full windows are handed to ``emit``.
    """

    def __init__(self, size: int, width: int, emit):
        self.size, self.width, self.emit = size, width, emit
        self.open: list[tuple[int, list]] = []

    def add(self, doc_id, start: int, doc_tokens: int, ids: np.ndarray) -> None:
        while len(ids) >= self.size:
            self.emit([(doc_id, start, doc_tokens, ids[:self.size])])
            start, ids = start + self.size, ids[self.size:]
        while len(ids):
            best = max(((used, i) for i, (used, _) in enumerate(self.open)
                        if used + len(ids) <= self.size), default=None)
            if best is not None:
                used, pieces = self.open.pop(best[1])
            elif len(self.open) < self.width:
                used, pieces = 0, []
            else:
                used, pieces = self.open.pop(max(range(len(self.open)),
                                                 key=lambda i: self.open[i][0]))
            part, ids = ids[:self.size - used], ids[self.size - used:]
            pieces.append((doc_id, start, doc_tokens, part))
            start += len(part)
            if used + len(part) == self.size:
                self.emit(pieces)
            else:
                self.open.append((used + len(part), pieces))


class _Rows:
    """Collects output rows of numbered sequences."""

    def __init__(self, first_id: int, with_ids: bool):
        self.next, self.with_ids, self.rows = first_id, with_ids, []

    def add(self, pieces: list, open_window: bool = False) -> None:
        offset = 0
        for doc_id, start, doc_tokens, ids in pieces:
            raw = np.ascontiguousarray(ids, dtype="<u4").tobytes()
            row = (doc_id, start, len(ids), zlib.crc32(raw), doc_tokens, self.next, offset)
            self.rows.append((*row, raw if open_window else None) if self.with_ids else row)
            offset += len(ids)
        self.next += 1

    def take(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[]] * len(schema)
        self.rows = []
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_SCHEMA = pa.schema([(part.split()[0], pa.int64()) for part in PIECES.split(", ")])


def pack_documents(docs: DataFrame, tokenizer: str, separator: int = 1, size: int = 2048,
                   open_windows: int = 16) -> DataFrame:
    """Pieces of the sequences that hold every document's ids, each followed by ``separator``.

    ``tokenizer`` is the definition (JSON text) of a tokenizer that splits at white space.
    ``size`` is a power of two.  Each row is one piece: ``start`` and ``length`` say which of
    the document's ids, ``sequence_id`` and ``offset`` where they lie.
    """
    spark = docs.sparkSession
    with_ids = _SCHEMA.append(pa.field("ids", pa.binary()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        rows = _Rows(TaskContext.get().partitionId() << 32, True)
        packer = Packer(size, open_windows, rows.add)
        for batch in batches:
            names = batch.column(0).to_pylist()
            for block in text_blocks(batch.column(1)):
                ids, bounds = encoder.encode(block)
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    packer.add(names[block.first + i], 0, b - a + 1,
                               np.append(ids[a:b], np.uint32(separator)))
                yield rows.take(with_ids)
        for _, pieces in packer.open:
            rows.add(pieces, open_window=True)
        yield rows.take(with_ids)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _Rows((1 << 62) + (TaskContext.get().partitionId() << 32), False)
        packer = Packer(size, open_windows, rows.add)
        for batch in batches:
            for doc_id, start, _, _, doc_tokens, _, _, raw in zip(*map(pa.Array.to_pylist, batch)):
                packer.add(doc_id, start, doc_tokens, np.frombuffer(raw, "<u4"))
            yield rows.take(_SCHEMA)
        rest = Packer(size, 1, rows.add)
        for _, pieces in packer.open:
            for piece in pieces:
                rest.add(*piece)
        used, pieces = rest.open[0] if rest.open else (0, [])
        for bit in reversed(range(used.bit_length())):
            if used >> bit & 1:
                last = Packer(1 << bit, 1, rows.add)
                while last.open or pieces:
                    doc_id, start, doc_tokens, ids = pieces.pop(0)
                    room = (1 << bit) - (last.open[0][0] if last.open else 0)
                    last.add(doc_id, start, doc_tokens, ids[:room])
                    if len(ids) > room:
                        pieces.insert(0, (doc_id, start + room, doc_tokens, ids[room:]))
                    if len(ids) >= room:
                        break
        yield rows.take(_SCHEMA)

    stored = scratch_path(spark, "packed")
    docs.select("doc_id", "text").mapInArrow(pack, f"{PIECES}, ids binary").write.parquet(stored)
    packed = spark.read.schema(f"{PIECES}, ids binary").parquet(stored)
    left = packed.where("ids is not null")
    group = F.expr(f"shiftright(sequence_id, 32) div {MERGED_PARTITIONS}")
    merged = (left.repartition(group).sortWithinPartitions("sequence_id", "offset")
              .mapInArrow(merge, PIECES))
    return packed.where("ids is null").drop("ids").unionByName(merged)


def read_definition(path: str) -> str:
    """Text of a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Sequences of at most 2,048 tokens over all documents of a data folder.

    The tokenizer file is read from ``tokenizer_dir``, by default the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), read_definition(path))
