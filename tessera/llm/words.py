"""Vectorised access to batches of texts inside Spark tasks.

Texts arrive as Arrow string arrays; their bytes are read in place.  Words are runs of
bytes other than the space and the control characters tab to carriage return, as in the
pattern ``[^\\x20\\x09-\\x0D]+``.  Equality of words, lines and windows is decided by
64-bit polynomial hashes of their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are processed together; bounds the memory of the numeric arrays.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(
    1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_CODES_LOWER = _BYTE_CODES[_LOWER]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, cached per process."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES + 4096), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class RangeHasher:
    """Hashes of arbitrary byte ranges of one buffer, from one running sum."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        codes = _BYTE_CODES_LOWER if lower else _BYTE_CODES
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * powers(_BASE, len(data)), out=self.sums[1:])
        self.inverse = powers(pow(_BASE, -1, 2**64), len(data) + 1)

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each range ``[start, end)``; equal bytes give equal hashes."""
        raw = (self.sums[end] - self.sums[start]) * self.inverse[start]
        return mix(raw + (end - start).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """Hash of the ``size`` bytes that start at each position."""
        raw = (self.sums[size:] - self.sums[:-size]) * self.inverse[:len(self.sums) - size]
        return mix(raw + np.uint64(size))


class HashTable:
    """Places for up to ``size`` distinct hashes other than 0, found for many at a time."""

    def __init__(self, size: int):
        self.keys = np.zeros(1 << (2 * size - 1).bit_length(), np.uint64)
        self.count = 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash, or the free one (key 0) where its search ends."""
        last = len(self.keys) - 1
        at = (hashes & np.uint64(last)).astype(np.int64)
        held = self.keys[at]
        rest = np.flatnonzero((held != hashes) & (held != 0))
        while len(rest):
            at[rest] = (at[rest] + 1) & last
            held = self.keys[at[rest]]
            rest = rest[(held != hashes[rest]) & (held != 0)]
        return at

    def add(self, hashes: np.ndarray) -> np.ndarray:
        """Give places to distinct new hashes."""
        at = self.find(hashes)
        self.keys[at] = hashes
        rest = np.flatnonzero(self.keys[at] != hashes)  # another one took the same place
        while len(rest):
            at[rest] = self.find(hashes[rest])
            self.keys[at[rest]] = hashes[rest]
            rest = rest[self.keys[at[rest]] != hashes[rest]]
        self.count += len(hashes)
        return at


@dataclass
class TextBlock:
    """Consecutive texts of a batch: ``data`` holds their bytes one after the other."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> str:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes().decode("utf-8", "replace")


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut an Arrow string array into blocks of whole texts of about ``limit`` bytes.

    A null text is empty.  A text longer than the limit forms a block of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        j = min(j, n)
        yield TextBlock(i, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        i = j


@dataclass
class Words:
    """Words of a block: byte ranges, the text of each, and the first word of each text."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    first: np.ndarray


def split_words(block: TextBlock) -> Words:
    """Word boundaries of every text of a block; no word spans two texts."""
    inside = np.zeros(len(block.data) + 2, bool)
    np.logical_not(_SPACE[block.data], out=inside[1:-1])
    edge = inside[1:] & ~inside[:-1]
    stop = inside[:-1] & ~inside[1:]
    cuts = block.offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]] if len(cuts) else cuts
    edge[cuts] = True
    stop[cuts] = True
    start, end = np.flatnonzero(edge), np.flatnonzero(stop)
    first = np.searchsorted(start, block.offsets)
    doc = np.repeat(np.arange(len(block)), np.diff(first))
    return Words(start, end, doc, first)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(0xC2B2AE3D27D4EB4F) + words[i:i + n]
    return mix(out)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window of ``width`` values."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def signed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as Spark's signed ``bigint``."""
    return values.view(np.int64)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Mask of the values that occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def per_text(counts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``counts`` between consecutive ``bounds``."""
    sums = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=sums[1:])
    return np.diff(sums[bounds])


#: ASCII punctuation that can end a word and is always a token of its own there.
_TAIL = np.isin(np.arange(256), np.frombuffer(b"!\"#$%&()*+,-./:;=?@[\\]^_`{|}~", np.uint8))
_ALNUM = np.isin(np.arange(256), np.frombuffer(
    b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))


def split_tails(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple:
    """Cut the punctuation off the ends of words, as parts of their own.

    Only after an ASCII letter or digit or an accented Latin letter; so no token can span
    the cut.
    """
    at = np.arange(len(data))
    core = np.maximum.accumulate(np.where(_TAIL[data], 0, at))[end - 1]
    before = data[np.maximum(core - 1, 0)]
    accented = (before == 0xC3) & (data[core] != 0x97) & (data[core] != 0xB7)
    cut = core[(core >= start) & (core < end - 1) & (_ALNUM[data[core]] | accented)] + 1
    return np.sort(np.concatenate((start, cut))), np.sort(np.concatenate((end, cut)))
