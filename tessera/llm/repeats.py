"""Exact repeated passages across a whole corpus, by suffix sorting.

A string of ``length`` bytes is a repeat when it also starts anywhere else.  Sorting every
suffix of a corpus would move many times its size, so suffixes are first brought together
by content: each such string is assigned to the rarest-looking ``gram`` bytes inside it (its
smallest hash), which equal strings share.  Neighbouring strings with one anchor form a run.
Runs whose whole text recurs are settled by counting.  The others are sorted, anchor by
anchor, as suffixes to the depth ``length``: in that order a suffix whose predecessor or
successor at a smaller position agrees to this depth has a previous factor that long.

Odd input: a null, empty or short text has no repeats.  Rows are told apart by identifier
and text together, so null and repeated identifiers are allowed; a repeated row repeats all
its text.  Further columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import RangeHasher, signed, sliding, text_blocks
from tessera.session import scratch_path
from tessera.sources.tables import read_table

#: Window starts that are hashed together.
CHUNK = 1 << 20
_PLACE = np.uint64((1 << 24) - 1)
#: Bytes of runs that are suffix-sorted together.
SORT_BYTES = 1 << 21
#: Anchors with more distinct runs than this are settled by counting single strings.
CROWD = 20_000

_RUN = "key long, cover long, row long, start long, n long"


def _runs(data: np.ndarray, bounds: np.ndarray, length: int, gram: int) -> tuple | None:
    """Runs of strings with one anchor: anchor hash, hash of the run's text, start and count."""
    n = len(data) - length + 1
    if n <= 0:
        return None
    hasher = RangeHasher(data)
    grams = hasher.windows(gram)
    ranked = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    anchor = (sliding(ranked, length - gram + 1, np.minimum) & _PLACE).astype(np.int64)
    edge = np.zeros(n + 1, np.int8)  # starts whose string would leave its text are invalid
    inner = bounds[1:-1]
    np.add.at(edge, np.maximum(inner - length + 1, 0)[inner - length + 1 < n], 1)
    np.add.at(edge, inner[inner < n], -1)
    valid = np.cumsum(edge[:n]) == 0
    new = valid.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~valid[:-1]
    last = valid.copy()
    last[:-1] &= (anchor[1:] != anchor[:-1]) | ~valid[1:]
    start, end = np.flatnonzero(new), np.flatnonzero(last)
    return grams[anchor[start]], hasher.ranges(start, end + length), start, end - start + 1


def _find_runs(length: int, gram: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for block in text_blocks(batch.column(1)):
                for a in range(0, len(block.data), CHUNK):
                    b = min(a + CHUNK + length - 1, len(block.data))
                    inside = block.offsets[(block.offsets > a) & (block.offsets < b)] - a
                    found = _runs(block.data[a:b], np.concatenate(([0], inside, [b - a])), length, gram)
                    if found is None:
                        continue
                    key, cover, start, n = found
                    doc = np.searchsorted(block.offsets, start + a, "right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(signed(key)), pa.array(signed(cover)),
                         pa.array(rows[block.first + doc]),
                         pa.array(start + a - block.offsets[doc]), pa.array(n)],
                        ["key", "cover", "row", "start", "n"])
    return find


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of every suffix by its first ``length`` bytes; equal beginnings share a rank.

    Doubles the sorted depth from 8 bytes on.  The data is taken to end in zero bytes.
    """
    n = len(data)
    padded = np.concatenate((data, np.zeros(length + 8, np.uint8)))
    packed = np.zeros(n, np.uint64)
    depth = min(8, length)
    for i in range(depth):
        packed = (packed << np.uint64(8)) | padded[i:i + n]
    while True:
        order = np.argsort(packed)
        ordered = packed[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.concatenate(([1], ordered[1:] != ordered[:-1])))
        if depth == length:
            return rank
        step = min(depth, length - depth)
        later = np.concatenate((rank[step:], np.zeros(step, np.uint64)))
        packed = (rank << np.uint64(32)) | later
        depth += step


def previous_factors(pieces: list[bytes], counts: np.ndarray, length: int,
                     both: bool) -> tuple[np.ndarray, np.ndarray]:
    """Piece and position of the strings that start in ``pieces`` and recur.

    ``pieces`` are in corpus order; the first ``counts[i]`` positions of piece ``i`` start a
    string.  A string recurs if it starts at a smaller position or, with ``both``, at any other.
    """
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    begin = np.cumsum(sizes) - sizes
    rank = suffix_ranks(np.frombuffer(b"".join(pieces), np.uint8), length)
    piece = np.repeat(np.arange(len(pieces)), counts)
    place = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    ranks = rank[begin[piece] + place]
    order = np.argsort(ranks, kind="stable")  # equal beginnings stay in corpus order
    same = ranks[order[1:]] == ranks[order[:-1]]
    found = np.zeros(len(ranks), bool)
    found[order[1:][same]] = True
    if both:
        found[order[:-1][same]] = True
    return piece[found], place[found]


def _compare(length: int, both: bool):
    """Suffix-sort runs, whole anchors at a time; the rows arrive ordered by anchor."""
    kind = pa.schema([("row", pa.int64()), ("start", pa.int64()), ("n", pa.int64())])

    def judge(rows: list[tuple]) -> pa.RecordBatch:
        rows = sorted(rows, key=lambda r: (r[1], r[2]))
        counts = np.array([r[3] for r in rows])
        piece, place = previous_factors([r[4] for r in rows], counts, length, both)
        first = np.flatnonzero(np.concatenate(
            ([True], (piece[1:] != piece[:-1]) | (place[1:] != place[:-1] + 1)))) if len(piece) else piece
        n = np.diff(np.append(first, len(piece)))
        row, start = (np.array([r[i] for r in rows])[piece[first]] for i in (1, 2))
        return pa.RecordBatch.from_arrays(
            [pa.array(row, pa.int64()), pa.array(start + place[first], pa.int64()),
             pa.array(n, pa.int64())], schema=kind)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, last = [], 0, None
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size >= SORT_BYTES and row[0] != last:
                    yield judge(rows)
                    rows, size = [], 0
                rows.append(row)
                size, last = size + len(row[4]), row[0]
        if rows:
            yield judge(rows)
    return compare


def repeated_strings(docs: DataFrame, length: int = 200, keep_first: bool = True,
                     gram: int = 64) -> DataFrame:
    """Where repeated strings start: ``row``, ``start`` and the number ``n`` of adjacent starts.

    ``docs`` has columns ``row`` (a key per text) and ``text``.  With ``keep_first`` only
    strings that also start earlier count, in the order of ``row`` and position; otherwise
    every string that also starts elsewhere does.
    """
    spark = docs.sparkSession

    def store(frame: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    docs = docs.select("row", "text")
    runs = store(docs.mapInArrow(_find_runs(length, gram), _RUN), "runs")
    shared = store(runs.groupBy("key").agg(F.count("*").alias("count"), F.min("cover").alias("low"),
                                           F.max("cover").alias("high"))
                   .where("count > 1").select("key", (F.col("low") != F.col("high")).alias("mixed")),
                   "shared-anchors")
    shared_runs = store(runs.join(shared, "key"), "shared-runs")
    covers = store(shared_runs.groupBy("key", "cover", "mixed").agg(
        F.count("*").alias("count"), F.min(F.struct("row", "start", "n")).alias("first")), "covers")

    # Runs whose whole text recurs.
    settled = (shared_runs.join(covers.where("count > 1").select("key", "cover", "first"),
                                ["key", "cover"]))
    if keep_first:
        settled = settled.where("row != first.row or start != first.start")

    # One run of each text where an anchor has several texts.
    crowds = covers.where("mixed").groupBy("key").count().where(F.col("count") > CROWD).select(
        "key", F.lit(True).alias("crowded"))
    mixed = (covers.where("mixed").join(crowds, "key", "left")
             .select("key", "first.*", F.col("crowded").isNotNull().alias("crowded")))
    wanted = mixed.groupBy("row").agg(F.collect_list(F.struct("key", "start", "n", "crowded")).alias("runs"))
    pieces = store(docs.dropDuplicates(["row"]).join(wanted, "row").mapInArrow(
        _cut_pieces(length), "key long, row long, start long, n long, piece binary"), "pieces")
    compared = (pieces.where("piece is not null").repartition("key").sortWithinPartitions("key")
                .mapInArrow(_compare(length, not keep_first), "row long, start long, n long"))
    single = pieces.where("piece is null")
    twice = (single.groupBy("key").agg(F.count("*").alias("count"), F.min(F.struct("row", "start"))
                                       .alias("first")).where("count > 1"))
    counted = single.join(twice, "key")
    if keep_first:
        counted = counted.where("row != first.row or start != first.start")
    columns = ["row", "start", "n"]
    return settled.select(columns).union(compared).union(counted.select(columns))


def _cut_pieces(length: int):
    """Texts of the wanted runs; for crowded anchors instead the hash of every single string."""
    kind = pa.schema([("key", pa.int64()), ("row", pa.int64()), ("start", pa.int64()),
                      ("n", pa.int64()), ("piece", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = {name: batch.column(name) for name in batch.schema.names}
            out: list[list] = [[], [], [], [], []]
            size = 0
            for row, text, runs in zip(table["row"], table["text"], table["runs"]):
                row, data = row.as_py(), memoryview(text.as_buffer())
                for run in runs.as_py():
                    start, n = run["start"], run["n"]
                    piece = bytes(data[start:start + n + length - 1])
                    if run["crowded"]:
                        keys = signed(RangeHasher(np.frombuffer(piece, np.uint8)).windows(length)).tolist()
                        found = [(k, row, start + i, 1, None) for i, k in enumerate(keys)]
                    else:
                        found = [(run["key"], row, start, n, piece)]
                    for column, values in zip(out, zip(*found)):
                        column.extend(values)
                    size += len(piece)
                if size > SORT_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(out, kind)],
                                                     schema=kind)
                    out, size = [[], [], [], [], []], 0
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(out, kind)], schema=kind)
    return cut


def _remove(length: int):
    def remove(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = []
        for text, runs in zip(texts, repeats.to_pylist()):
            data = (text.as_py() or "").encode()
            spans: list[list[int]] = []
            for start, n in sorted((r["start"], r["n"]) for r in runs or []):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], start + n + length - 1)
                else:
                    spans.append([start, start + n + length - 1])
            kept, last = [], 0
            for start, end in spans:
                kept.append(data[last:start])
                last = end
            rows.append({"n_bytes": len(data), "spans": spans, "kept": b"".join([*kept, data[last:]])})
        return pa.array(rows, _REMOVED)
    return remove


_REMOVED = pa.struct([("n_bytes", pa.int64()), ("spans", pa.list_(pa.list_(pa.int64()))),
                      ("kept", pa.binary())])


def remove_repeats(docs: DataFrame, length: int = 200, keep_first: bool = True) -> DataFrame:
    """``docs`` with a struct ``repeats``: ``n_bytes`` of the text, the removed byte ``spans``
    (``[start, end)``) and the ``kept`` bytes.

    Removes every byte that a repeated string of ``length`` bytes covers, except in its first
    occurrence if ``keep_first``.  Strings are judged on the input.  A cut may fall inside a
    multi-byte character.
    """
    row = F.xxhash64(docs["doc_id"], docs["text"])
    found = repeated_strings(docs.select(row.alias("row"), "text"), length, keep_first)
    found = (found.groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
             .withColumnRenamed("row", "repeat_row"))
    cut = F.arrow_udf(_remove(length), "struct<n_bytes: long, spans: array<array<long>>, kept: binary>")
    return (docs.join(found, row == found["repeat_row"], "left")
            .select(*[docs[c] for c in docs.columns if c != "repeats"],
                    cut.asNondeterministic()(docs["text"], found["runs"]).alias("repeats")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document of a data folder without any repeated 200 bytes."""
    docs = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"),
                          keep_first=False)
    removed = F.aggregate("repeats.spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return docs.select("doc_id", "repeats.n_bytes", removed.alias("n_removed"),
                       F.size("repeats.spans").cast("long").alias("n_spans"),
                       F.sha2("repeats.kept", 256).alias("kept_sha256"))
