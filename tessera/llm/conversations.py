"""Repair of damaged conversations with as few edits as possible.

A sound conversation is an optional system turn, then user and assistant in turn.  Per row
the repair keeps it, gives it another role or deletes it; empty turns may be inserted.  The
cheapest edits come from a Viterbi search over the last role.  Its surviving paths form a
tree: a node goes with its last child, and once all survivors descend from one child of the
root, the edits of that child are final and leave the memory.  Paths of equal cost are told
apart by all their open edits, the least in ASCII order first.

Rows are spread by conversation and turn, so a conversation of any length is shared by many
tasks.  Where one spans several partitions, each first reports the cheapest way from every
role to every other, sixteen costs; these are chained before the parts are repaired.

Odd input: a null role or text is empty.  Rows without a conversation form one, rows without
a turn come first, and rows of one turn are ordered by role and text.  A repeated row is a
duplicate to delete.  Further columns are ignored.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage, scratch_path

#: Cost of each edit, and of a truncated row that stays.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED = 5

# States: nothing yet, then after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
_KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
_NEXT = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_SPACE = " \t\n\x0b\f\r"

Moves = list[list[tuple[int, int, str]]]
REPAIRED = ("conv_id long, position long, turn long, role string, text string, fault string, "
            "edit string, new_role string")


def _inserted(state: int) -> Iterator[tuple[int, int, str]]:
    """Ways to insert up to two turns after ``state``: (new state, cost, edits)."""
    for n in range(3):
        yield state, n * COSTS["I"], "I" * n
        state = _NEXT[state]


def _moves(initial: str, fault: str | None) -> Moves:
    """Per state after a row: the cheapest edits from each state before it."""
    best: dict = {}
    for before in STATES:
        for state, cost, edits in _inserted(before):
            ways = [("D", state)]
            if fault not in ("blank", "duplicate"):
                ways.append(("R", _NEXT[state]))
                if state in _KEPT.get(initial, {}):
                    ways.append(("K", _KEPT[initial][state]))
            for edit, after in ways:
                extra = TRUNCATED if fault == "truncated" and edit != "D" else 0
                way = (cost + COSTS[edit] + extra, edits + edit)
                best[after, before] = min(best.get((after, before), way), way)
    return [[(q, *best[t, q]) for q in STATES if (t, q) in best] for t in STATES]


#: Closing edits per last state.
_END = {q: next((cost, edits) for s, cost, edits in _inserted(q) if s in (START, ASSISTANT)) for q in STATES}
#: What it costs at most to go on from the second state as one could from the first.
_GAPS = {(START, SYSTEM): 12, (START, USER): 7, (START, ASSISTANT): 2,
         (SYSTEM, START): 0, (SYSTEM, USER): 5, (SYSTEM, ASSISTANT): 0,
         (USER, START): 5, (USER, SYSTEM): 5, (USER, ASSISTANT): 5,
         (ASSISTANT, START): 0, (ASSISTANT, SYSTEM): 10, (ASSISTANT, USER): 5}
_FAULTS = (None, "blank", "duplicate", "truncated")
_MOVES = {(i, f): _moves(i, f) for i in ("s", "u", "a", "") for f in _FAULTS}


class _Node:
    __slots__ = ("parent", "children", "edits", "row")

    def __init__(self, parent: _Node | None, edits: str, row):
        self.parent, self.children, self.edits, self.row = parent, [], edits, row
        if parent:
            parent.children.append(self)


class Search:
    """Cheapest edits of one conversation, or of a part of it that follows the state ``entry``.

    A survivor is ``(cost, rank, node)``; the rank orders survivors by all their edits.
    """

    def __init__(self, entry: int = START):
        self.root = _Node(None, "", None)
        self.survivors: dict[int, tuple[int, int, _Node]] = {entry: (0, 0, self.root)}

    def add(self, initial: str, fault: str | None, row) -> Iterator[tuple[str, object]]:
        """Take the next row; yields the edits that became final, with their rows."""
        old = self.survivors
        found = []
        for after, ways in enumerate(_MOVES[initial if initial in _KEPT else "", fault]):
            options = [(old[q][0] + cost, old[q][1], edits, q) for q, cost, edits in ways if q in old]
            if options:
                cost, rank, edits, before = min(options)
                found.append((rank, edits, after, cost, before))
        # A path that costs more than another one mended to its state can't win any more.
        costs = {after: cost for _, _, after, cost, _ in found}
        found = sorted(f for f in found if all(
            f[3] <= cost + _GAPS.get((f[2], other), 0) for other, cost in costs.items()))
        self.survivors = {after: (cost, rank, _Node(old[before][2], edits, row))
                          for rank, (_, edits, after, cost, before) in enumerate(found)}
        for _, _, node in old.values():
            self._drop(node)
        while len(self.root.children) == 1 and self.root.children[0].children:
            yield self._advance()

    def _drop(self, node: _Node) -> None:
        while node.parent and not node.children:
            node.parent.children.remove(node)
            node = node.parent

    def _advance(self) -> tuple[str, object]:
        self.root = self.root.children[0]
        self.root.parent = None
        return self.root.edits, self.root.row

    def finish(self, leave: int | None = None) -> Iterator[tuple[str, object]]:
        """The remaining edits, up to the state ``leave``; by default to the end, closing it."""
        closing = ""
        if leave is None:
            leave = min(self.survivors, key=lambda q: (self.survivors[q][0] + _END[q][0], self.survivors[q][1]))
            closing = _END[leave][1]
        chosen = self.survivors[leave][2]
        for _, _, node in self.survivors.values():
            if node is not chosen:
                self._drop(node)
        while self.root.children:
            yield self._advance()
        if closing:
            yield closing, None


def chain(parts: list[dict[int, dict[int, tuple[int, int]]]]) -> list[tuple[int, int | None]]:
    """State before and after each part of a conversation, from the parts' costs.

    A part holds ``(cost, rank)`` by the states before and after it.  The last part has no
    state after it, as :meth:`Search.finish` closes the conversation there.
    """
    survivors, steps = {START: (0, 0)}, []
    for part in parts:
        found = []
        for after in STATES:
            options = [(cost + part[q][after][0], rank, q) for q, (cost, rank) in survivors.items()
                       if after in part[q]]
            if options:
                cost, rank, before = min(options)
                found.append((rank, part[before][after][1], after, cost, before))
        found.sort()
        survivors = {after: (cost, rank) for rank, (_, _, after, cost, _) in enumerate(found)}
        steps.append({after: before for _, _, after, _, before in found})
    state = min(survivors, key=lambda q: (survivors[q][0] + _END[q][0], survivors[q][1]))
    borders = [state]
    for step in reversed(steps):
        borders.append(step[borders[-1]])
    borders.reverse()
    return list(zip(borders[:-1], [*borders[1:-1], None]))


def with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with the first ``fault`` of each row, in the order of the
    conversations: blank, duplicate or truncated.

    The result is stored, so that its partitions stay the same however often they are read.
    """
    spark, path = turns.sparkSession, scratch_path(turns.sparkSession, "turns")
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    columns = ("conv_id long, turn long, role string, text string, place long")
    (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text)
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(path))
    rows = spark.read.schema(columns).parquet(path).withColumns({
        "_text": F.sha2("text", 256), "_end": F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))})
    order = ["conv_id", "turn", "role", F.left("text", F.lit(64)), "_text", "place"]
    place = F.struct("turn", "place")
    first = (rows.where("_end <> ''").groupBy(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), "_text")
             .agg(F.min(place).alias("_first"), F.count("*").alias("_n")).where("_n > 1")
             .withColumnRenamed("_text", "_same"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (
        F.col("_text") == F.col("_same"))
    fault = (F.when(F.col("_end") == "", "blank").when(place > F.col("_first"), "duplicate")
             .when(~F.col("_end").isin(".", "!", "?"), "truncated"))
    judged = rows.join(first, same, "left").withColumn("fault", fault)
    return cut_lineage(judged.repartitionByRange(*order).sortWithinPartitions(*order)
                       .select("conv_id", "turn", "role", "text", "fault"))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _borders(turns: DataFrame) -> dict[tuple[int | None, int], tuple[int, int | None]]:
    """States around the parts of conversations that span partitions, by conversation and partition.

    The driver gets the first and last conversation of every partition, and the costs of those
    that occur twice: at most two small rows per partition.
    """
    ends = turns.groupBy(F.spark_partition_id()).agg(
        F.min(F.struct("conv_id")).alias("first"), F.max(F.struct("conv_id")).alias("last")).collect()
    ids = [i for row in ends for i in {row["first"][0], row["last"][0]}]
    spanning = {i for i in ids if ids.count(i) > 1} if len(ids) < 1000 else _repeated(ids)
    if not spanning:
        return {}

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, found = TaskContext.get().partitionId(), []
        for conv, rows in groupby(_rows(batches), key=lambda row: row[0]):
            if conv in spanning:
                searches = [Search(entry) for entry in STATES]
                for _, role, fault in rows:
                    for search in searches:
                        for _ in search.add(role[:1], fault, None):
                            pass
                found += [(conv, part, entry, after, cost, rank) for entry, search in enumerate(searches)
                          for after, (cost, rank, _) in search.survivors.items()]
        names = ["conv_id", "part", "before", "after", "cost", "rank"]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] or
                                         [pa.array([], pa.int64())] * 6, names)

    costs: dict = {}
    for row in turns.select("conv_id", "role", "fault").mapInArrow(
            summarise, "conv_id long, part long, before long, after long, cost long, rank long").collect():
        part = costs.setdefault(row.conv_id, {}).setdefault(row.part, {q: {} for q in STATES})
        part[row.before][row.after] = (row.cost, row.rank)
    return {(conv, part): states for conv, parts in costs.items()
            for part, states in zip(sorted(parts), chain([parts[p] for p in sorted(parts)]))}


def _repeated(ids: list) -> set:
    seen: set = set()
    return {i for i in ids if i in seen or seen.add(i)}


def repair(turns: DataFrame) -> DataFrame:
    """Every row of :func:`with_faults` with its edit, and the inserted turns between them.

    ``edit`` is K(eep), R(erole), D(elete) or I(nsert); ``new_role`` is null for deleted rows.
    ``position`` orders the rows of a conversation.
    """
    borders = _borders(turns)
    schema = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string())
                        for c in REPAIRED.split(", ")])

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, out = TaskContext.get().partitionId(), []
        position = part << 40
        for conv, rows in groupby(_rows(batches), key=lambda row: row[0]):
            state, leave = borders.get((conv, part), (START, None))
            search = Search(state)

            def decided() -> Iterator[tuple[str, object]]:
                for row in rows:
                    yield from search.add(row[2][:1], row[4], row)
                yield from search.finish(leave)

            for edits, row in decided():
                for letter in edits:
                    position += 1
                    _, turn, role, text, fault = row if letter != "I" else (conv, None, None, "", None)
                    new_role = None
                    if letter == "K":
                        new_role, state = role, _KEPT[role[0]][state]
                    elif letter != "D":
                        state = _NEXT[state]
                        new_role = _ROLES[state]
                    out.append((conv, position, turn, role, text, fault, letter, new_role))
                if len(out) >= 1000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                    out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return turns.mapInArrow(edit, REPAIRED)


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def report(repaired: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired text, per conversation.

    A digest needs its text in order, so each conversation is read as one stream; only the
    letters of its edits stay in memory.
    """
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for conv, rows in groupby(_rows(batches), key=lambda row: row[0]):
            faults, digest, audit = dict.fromkeys(_FAULTS, 0), hashlib.sha256(), bytearray()
            first = last = before = None
            illegal = cost = turns = 0
            started = False
            for _, _, turn, role, text, fault, letter, new_role in rows:
                audit += letter.encode()
                cost += COSTS[letter] + TRUNCATED * (fault == "truncated" and letter != "D")
                faults[fault] += 1
                if letter != "I":
                    illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
                    before = role[:1]
                    if turn is not None and turn != last:
                        first, last, turns = turn if first is None else first, turn, turns + 1
                if new_role is not None:
                    digest.update(f"{chr(10) * started}{new_role}:{text}".encode())
                    started = True
            gaps = last - first + 1 - turns if turns else 0
            found.append((conv, gaps, *[faults[f] for f in _FAULTS[1:]], illegal, cost, audit.decode(), digest.hexdigest()))
        types = [pa.string() if c.endswith("string") else pa.int64() for c in REPORT.split(", ")]
        columns = list(zip(*found)) or [[]] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         [c.split()[0] for c in REPORT.split(", ")])

    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "position")
            .mapInArrow(summarise, REPORT))
