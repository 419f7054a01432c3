"""Hash trees against a recursive version on small made-up documents."""

from __future__ import annotations

import hashlib

import pytest

from pyspark.sql import functions as F

from tessera.llm import manifest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Digest of a list of nodes, and the siblings of each per level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i - i % 3
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 3])))
        nodes = [sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        at = [i // 3 for i in at]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    sources: dict = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        ordered = sorted(sources[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5])))
        trees.append((ordered, *climb([leaf(*r[:5]) for r in ordered])))
    root, above = climb([subroot for _, subroot, _ in trees])
    out = []
    for (ordered, subroot, paths), top in zip(trees, above):
        for row, path in zip(ordered, paths):
            node = leaf(*row[:4], row[5])
            for before, after in path + top:
                node = sha(before, node, after)
            proof = sha(*[a + b for a, b in path + top])
            out.append((row[0], leaf(*row[:5]), subroot, root, proof, node, node == root))
    return sorted(out, key=repr)


def documents(sizes: dict) -> list[tuple]:
    rows = []
    for source, n in sizes.items():
        for i in range(n):
            text = [f"text {i}\nof é", "", None, "same"][i % 4]
            received = text.replace("\n", "") if text else text
            rows.append((i * 7 % (n + 1), source, "pt" if i % 5 else None, i, text, received))
    return rows + [(None, "b", None, None, None, None), (2, "b", "pt", 1, "twice", "twice"),
                   (2, "b", "pt", 1, "twice", "twice")]


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string"


@pytest.mark.parametrize("sizes", [
    {"a": 1, "b": 2, "c": 3, "é": 4, None: 10, "": 28},
    {"big": 2300, "b": 729, "c": 730},
])
def test_trees_match_recursion(spark, sizes):
    rows = documents(sizes)
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("tree", F.lit("clash")).repartition(5)
    found = manifest.verify_documents(docs).collect()
    assert sorted(map(tuple, found), key=repr) == expected(rows)


def test_one_leaf_is_the_root(spark):
    rows = [(1, "a", "pt", 4, "text", "text")]
    found = manifest.verify_documents(spark.createDataFrame(rows, SCHEMA)).first()
    assert found.leaf == found.subroot == found.root == leaf(*rows[0][:5])
    assert found.verified and found.proof_sha256 == sha()


def test_an_empty_table_has_no_rows(spark):
    assert manifest.verify_documents(spark.createDataFrame([], SCHEMA)).collect() == []
