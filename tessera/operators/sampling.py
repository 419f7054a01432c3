"""Exact-size, reproducible sampling without replacement (P16).

Each row gets a seeded 64-bit hash of an identity that does not change between
runs (for files: file name and row index).  The sample is the ``n`` rows with
the smallest keys.  Instead of sending every task's top ``n`` to one place, a
key threshold is chosen from the row count so that only a little more than
``n`` rows pass the filter; the final top-``n`` then runs over those.  If the
threshold happens to admit fewer than ``n`` rows it is widened and the filter
repeated, so the result is always exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOW = -(1 << 63)
_SPAN = 1 << 64


def sample_rows(df: DataFrame, n: int, seed: int, identity: Sequence[Column]) -> DataFrame:
    """The ``min(n, count)`` rows of ``df`` with the smallest seeded identity hash."""
    if n <= 0:
        return df.limit(0)
    cols = df.columns
    keyed = df.withColumn("_draw", F.xxhash64(F.lit(seed), *identity))
    total = keyed.count()
    if total <= n:
        return keyed.select(*cols)
    expected = n + 8 * math.sqrt(n) + 64
    fraction = min(1.0, expected / total)
    while True:
        threshold = _LOW + int(fraction * _SPAN)
        passed = keyed.where(F.col("_draw") < F.lit(threshold)) if fraction < 1.0 else keyed
        if fraction >= 1.0 or passed.count() >= n:
            return passed.orderBy("_draw", *cols).limit(n).select(*cols)
        fraction = min(1.0, fraction * 2)
