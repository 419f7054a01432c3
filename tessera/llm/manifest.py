"""Hash trees over a dataset: one digest that stands for every row, and a proof per row.

Every row is a leaf.  The leaves of one source, in order of their identifier, are hashed in
runs of three; the digests form the next level, and so on up to one digest per source.  The
sources' digests are hashed the same way up to the root.  A row's proof holds the other
digests of its runs: hashing them with the row's own leaf gives the root again, unless the
row was changed.

Levels are built with windows over blocks of 729 consecutive rows of a tree, so a source
may hold any share of all rows.  Only the topmost digest of each block goes on to the next
pass.  Within a block, the first row of every run carries the digest of the level, and the
rows of a level lie a fixed distance apart: ``lag`` and ``lead`` reach the siblings.

Odd input: a null value and an empty text have different leaves.  Rows without a source
form a tree of their own, rows without an identifier come first, and repeated rows are
leaves side by side.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.windows import global_row_number
from tessera.session import scratch_path

#: Digests hashed together.
RUN = 3
#: Levels built in one pass, and the rows of a block that they need.
LEVELS = 6
BLOCK = RUN ** LEVELS

_NO_PATH = "array<struct<before: string, after: string>>"


def row_digest(*values: Column | str) -> Column:
    """Digest of a row: each value is preceded by its length in bytes, and null is a dash."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*[F.coalesce(p, F.lit("-")) for p in parts]), 256)


def fold(leaf: Column | str, path: Column | str) -> Column:
    """Root that a leaf has under the siblings of ``path``."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(path: Column | str) -> Column:
    """Digest of all siblings of a path, from the leaf's run up, left to right."""
    siblings = F.transform(path, lambda level: F.concat(level["before"], level["after"]))
    return F.sha2(F.array_join(siblings, ""), 256)


def _store(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _hash_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """Add to every row of a block its siblings per level (``path``); its first row gets the
    digest of the block (``top``)."""
    rows = Window.partitionBy("tree", "block").orderBy("index")
    seen = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nodes = nodes.withColumn("top", F.col("node"))
    for level in range(levels):
        step = RUN ** level
        slot = F.expr(f"index div {step} % {RUN}")
        length = F.expr(f"ceil(size / {step}) - index div {step}") + slot  # of the run, if below three
        at_node, growing = F.col("index") % step == 0, F.col("size") > step

        def sibling(offset: int) -> Column:
            inside = (slot + offset >= 0) & (slot + offset < F.least(length, F.lit(RUN)))
            return F.when(inside, F.lead("top", offset * step).over(rows)).otherwise("")

        siblings = F.struct(F.concat(sibling(-2), sibling(-1)).alias("before"),
                            F.concat(sibling(1), sibling(2)).alias("after"))
        nodes = nodes.withColumn("_run", F.when(at_node & growing, siblings))
        parent = F.when(growing, F.sha2(F.concat("top", "_run.after"), 256)).otherwise(F.col("top"))
        nodes = nodes.withColumns({
            f"_path{level}": F.last("_run", ignorenulls=True).over(seen),
            "top": F.when(F.col("index") % (step * RUN) == 0, parent)})
    path = F.filter(F.array(*[f"_path{i}" for i in range(levels)]), lambda level: level.isNotNull())
    return nodes.withColumn("path", path).drop("_run", *[f"_path{i}" for i in range(levels)])


def _climb(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add the path of every node (``tree, index, size, node`` and more columns).

    ``finish`` gets one row per tree, with its digest as ``node``, and returns ``tree``,
    ``path`` and further columns for all nodes of the tree.
    """
    largest = nodes.agg(F.max("size")).first()[0]
    nodes = nodes.withColumn("block", F.expr(f"index div {BLOCK}"))
    if (largest or 0) <= 1:
        above = finish(nodes.select("tree", "node")).withColumn("block", F.lit(0).cast("long"))
        paths = nodes.withColumn("path", F.array().cast(_NO_PATH))
    else:
        paths = _hash_blocks(nodes, next(n for n in range(1, LEVELS + 1) if RUN ** n >= min(largest, BLOCK)))
        tops = paths.where(F.col("index") % BLOCK == 0).select(
            "tree", F.col("block").alias("index"), F.expr(f"ceil(size / {BLOCK})").alias("size"),
            F.col("top").alias("node"))
        above = _climb(_store(tops, "tree-level"), finish).drop("node", "size")
        above = above.withColumnRenamed("index", "block")
        paths = paths.drop("top")
    joined = paths.join(above.withColumnRenamed("path", "_above"), ["tree", "block"])
    return joined.withColumn("path", F.concat("path", "_above")).drop("_above", "block")


def hash_tree(leaves: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to every row of ``source, doc_id, leaf`` and more.

    ``path`` lists the siblings on the way to the root, see :func:`fold`.
    """
    order = [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf")]
    numbered = global_row_number(_store(leaves, "leaves"), order, out="_row")
    trees = numbered.groupBy(F.col("source").alias("_source")).agg(
        F.min("_row").alias("tree"), F.count("*").alias("size"))
    nodes = (numbered.join(trees, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumn("index", F.col("_row") - F.col("tree")).withColumn("node", F.col("leaf")))

    def join_sources(subroots: DataFrame) -> DataFrame:
        subroots = subroots.select(F.col("tree").alias("_source"), F.col("node").alias("subroot"))
        ranked = global_row_number(subroots, [F.col("_source")], out="_row")
        n = ranked.count()
        one = ranked.select("_source", "subroot", F.lit(0).alias("tree"), F.lit(n).cast("long").alias("size"),
                            (F.col("_row") - 1).alias("index"), F.col("subroot").alias("node"))
        root = _climb(one, lambda top: top.select(
            "tree", F.array().cast(_NO_PATH).alias("path"), F.col("node").alias("root")))
        return root.select(F.col("_source").alias("tree"), "subroot", "root", "path")

    return _climb(nodes, join_sources).drop("_row", "tree", "size", "index", "node")


def verify_documents(docs: DataFrame, received: str = "received") -> DataFrame:
    """Proof of every document, and whether the text ``received`` in its place still has it.

    ``docs`` holds ``doc_id, source, lang, n_chars, text`` and the column ``received``.
    """
    leaves = docs.select("doc_id", "source", row_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
                         row_digest("doc_id", "source", "lang", "n_chars", received).alias("received_leaf"))
    return hash_tree(leaves).select(
        "doc_id", "leaf", "subroot", "root", proof_digest("path").alias("proof_sha256"),
        fold("received_leaf", "path").alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
