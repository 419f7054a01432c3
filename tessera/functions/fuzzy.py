"""String similarity as native Spark expressions.

``similarity(a, b)`` = round-half-even(200 * LCS(a, b) / (len(a) + len(b))),
with LCS the length of the longest common subsequence of Unicode code points.
Two empty strings score 0.  Example: ``kitten`` against ``sitting`` scores 62.

Two evaluation strategies, both JVM-side higher-order functions (no Python):

* bit-parallel LCS (Allison-Dix), used when the character masks of a side are
  precomputed (fuzzy matching builds them once per distinct spelling before
  the join) and that side has at most 62 code points:
  its positions fit in one 64-bit word.  With ``masks`` mapping each of its
  characters to the bit set of its positions, each character ``x`` of the
  other string updates ``V = ((V + U) | (V - U)) & all`` with
  ``U = V & masks[x]``; the LCS is the number of cleared bits.  That is
  O(len(other)) word operations per pair.
* the classic dynamic programme, row by row, for everything else.

The code-point arrays are bound once per row (as lambda variables or
precomputed columns) so that the loops index them instead of re-splitting the
strings at every step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_BITS = 62


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _let(values: dict[str, Column], body: Callable[[Column], Column]) -> Column:
    """Evaluate ``values`` once and pass them (as a struct) to ``body``."""
    bound = F.struct(*[v.alias(k) for k, v in values.items()])
    return F.get(F.transform(F.array(bound), body), 0)


def code_points(c: Column | str) -> Column:
    """The string as an array of its code points (each as a one-character string)."""
    return F.regexp_extract_all(_col(c), F.lit("(?s)."), 0)


def _pow2(n: Column) -> Column:
    return F.pow(F.lit(2.0), n).cast("bigint")


def masks_of_points(points: Column) -> Column:
    """Map from each character to the bit set of its positions; NULL past 62 characters."""
    def mask_of(ch: Column) -> Column:
        bits = F.transform(points, lambda c, i: F.when(c == ch, _pow2(i)).otherwise(F.lit(0).cast("bigint")))
        return F.aggregate(bits, F.lit(0).cast("bigint"), lambda acc, b: acc + b)

    entries = F.transform(F.array_distinct(points), lambda ch: F.struct(ch.alias("k"), mask_of(ch).alias("v")))
    return F.when(F.size(points) <= MAX_BITS, F.map_from_entries(entries))


def char_masks(c: Column | str) -> Column:
    """:func:`masks_of_points` of a string."""
    return _let({"p": code_points(c)}, lambda s: masks_of_points(s["p"]))


def _lcs_bits(xs: Column, masks: Column, m: Column) -> Column:
    full = _pow2(m) - 1

    def step(v: Column, x: Column) -> Column:
        u = v.bitwiseAND(F.coalesce(F.try_element_at(masks, x), F.lit(0).cast("bigint")))
        return (v + u).bitwiseOR(v - u).bitwiseAND(full)

    return m - F.bit_count(F.aggregate(xs, full, step))


def _lcs_rows(xs: Column, ys: Column) -> Column:
    m = F.size(ys)

    def row(prev: Column, x: Column) -> Column:
        # cur[0] = 0; cur[j] = prev[j-1] + 1 if x == y[j] else max(prev[j], cur[j-1])
        def cell(cur: Column, j: Column) -> Column:
            match = F.element_at(prev, j) + 1
            keep = F.greatest(F.element_at(prev, j + 1), F.element_at(cur, j))
            return F.concat(cur, F.array(F.when(x == F.element_at(ys, j), match).otherwise(keep)))
        return F.aggregate(F.sequence(F.lit(1), m), F.array(F.lit(0)), cell)

    last_row = F.aggregate(xs, F.array_repeat(F.lit(0), m + 1), row)
    return F.when(m == 0, F.lit(0)).otherwise(F.element_at(last_row, -1))


def lcs_of_points(xs: Column, ys: Column, masks_x: Column | None = None,
                  masks_y: Column | None = None) -> Column:
    """LCS of two code-point arrays.

    With precomputed masks (:func:`masks_of_points`) of either side, pairs
    where that side has at most 62 elements use the bit-parallel update; all
    other pairs use the dynamic programme.  Building masks costs about as much
    as one dynamic-programme pass, so they pay off only when a string meets
    many partners and its masks are computed once for all of them.
    """
    lx, ly = F.size(xs), F.size(ys)
    out = None
    if masks_y is not None:
        out = F.when(ly <= MAX_BITS, _lcs_bits(xs, masks_y, ly))
    if masks_x is not None:
        cond, value = lx <= MAX_BITS, _lcs_bits(ys, masks_x, lx)
        out = F.when(cond, value) if out is None else out.when(cond, value)
    rows = _lcs_rows(xs, ys)
    return rows if out is None else out.otherwise(rows)


def lcs_dynamic(a: Column | str, b: Column | str) -> Column:
    """LCS by the row-by-row dynamic programme (any lengths)."""
    return _let({"x": code_points(a), "y": code_points(b)}, lambda s: _lcs_rows(s["x"], s["y"]))


def lcs_length(a: Column | str, b: Column | str) -> Column:
    """LCS length of two strings."""
    return _let({"x": code_points(a), "y": code_points(b)}, lambda s: lcs_of_points(s["x"], s["y"]))


def score_of_points(xs: Column, ys: Column, masks_x: Column | None = None,
                    masks_y: Column | None = None) -> Column:
    """Similarity score of two code-point arrays."""
    total = F.size(xs) + F.size(ys)
    value = F.bround(F.lit(200.0) * lcs_of_points(xs, ys, masks_x, masks_y) / total, 0)
    return F.when(total == 0, F.lit(0)).otherwise(value.cast("int"))


def score(lcs: Column, a: Column | str, b: Column | str) -> Column:
    """Score from a known LCS length and the two strings."""
    total = F.char_length(_col(a)) + F.char_length(_col(b))
    value = F.bround(F.lit(200.0) * lcs / total, 0)
    return F.when(total == 0, F.lit(0)).otherwise(value.cast("int"))


def similarity(a: Column | str, b: Column | str) -> Column:
    """Similarity score 0-100 (integer) of two strings; case, accents and spaces matter."""
    return _let({"x": code_points(a), "y": code_points(b)}, lambda s: score_of_points(s["x"], s["y"]))
