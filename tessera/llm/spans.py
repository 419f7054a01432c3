"""Marked ranges of texts: ``(kind, start, end)`` in code points, the end exclusive."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tessera.llm.words import text_blocks

Span = tuple[str, int, int]


def ordered(spans: list[Span], kinds: tuple[str, ...]) -> list[Span]:
    """Spans by start, then by the position of their kind in ``kinds``, then by end."""
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def span_text(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of every span, joined with commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered(spans, kinds))


def digest(text: str) -> str:
    """Lower-case hexadecimal SHA-256 of a text."""
    return hashlib.sha256(text.encode()).hexdigest()


def uncovered(found: list[Span], base: list[Span]) -> list[Span]:
    """The spans of ``found`` that touch no span of ``base``, which is in order of the starts."""
    starts = [b[1] for b in base]
    reach = list(accumulate((b[2] for b in base), max, initial=0))  # farthest end of the first spans
    return [s for s in found if reach[bisect_left(starts, s[2])] <= s[1]]


def texts_with(texts: pa.Array, marks: np.ndarray, run: int = 1) -> Iterator[str | None]:
    """Every text, or None where it has no ``run`` consecutive bytes of the set ``marks``.

    Lets a scan skip most texts without decoding them.  ``marks`` is a mask over byte values.
    """
    for block in text_blocks(texts):
        hit = marks[block.data]
        if run > 1:
            border = np.zeros(len(hit) + 1, bool)
            border[block.offsets] = True  # no run crosses from one text to the next
            first, last = hit.copy(), hit.copy()
            first[1:] &= ~hit[:-1] | border[1:-1]
            last[:-1] &= ~hit[1:] | border[1:-1]
            at = np.flatnonzero(first)
            at = at[np.flatnonzero(last) - at >= run - 1]
        else:
            at = np.flatnonzero(hit)
        some = np.searchsorted(at, block.offsets)
        for i, found in enumerate((np.diff(some) > 0).tolist()):
            yield block.text(i) if found else None


def byte_set(values: bytes) -> np.ndarray:
    """Mask over byte values."""
    return np.isin(np.arange(256), np.frombuffer(values, np.uint8))
