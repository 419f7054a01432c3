"""Stored token ids: exact round trips on small made-up texts, and the layout of the files."""

from __future__ import annotations

import glob
import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tessera.llm import tokens
from tessera.llm.packing import read_definition
from tests.llm.test_corpus_operators import prose
from tests.oracle import plan_text

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ROWS = [(i * 37 % 101, prose(i, 5 + i)) for i in range(101)] + [
    (200, None), (201, ""), (202, " \n "), (203, prose(7, 60_000)), (204, "x" * 5000), (205, "É, 漢字 <|endoftext|>"),
    (7, "another text"), (8, prose(1, 6)), (None, "nobody's")]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    docs = spark.createDataFrame([(i, t, 5, 6) for i, t in ROWS], "doc_id long, text string, part long, ids long")
    path = str(tmp_path_factory.mktemp("tokens") / "ids")
    tokens.write_tokens(docs.repartition(4), path, read_definition(PATH))
    return path


def test_round_trip(spark, stored):
    tokenizer = Tokenizer.from_file(PATH)
    encode = lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    found = tokens.read_tokens(spark, stored).orderBy("start").collect()
    names = [r.doc_id for r in found]
    assert names == sorted(names, key=lambda i: -1 if i is None else i)
    assert sorted(((r.doc_id or -1, list(r.ids)) for r in found)) == sorted((i or -1, encode(t)) for i, t in ROWS)
    start = 0
    for row in found:
        assert (row.start, row.n_tokens) == (start, len(row.ids))
        start += len(row.ids)


def test_checksums_skip_what_lies_outside_a_slice(spark, stored):
    ids = pq.read_table(stored).column("ids").combine_chunks()
    expected = [zlib.crc32(np.array(x, "<u4").tobytes()) for x in ids.to_pylist()]
    assert tokens.checksums(ids).to_pylist() == expected
    assert tokens.checksums(ids[3:9]).to_pylist() == expected[3:9]


def test_files_are_encoded_and_indexed(spark, stored):
    for file in glob.glob(f"{stored}/*.parquet"):
        group = pq.ParquetFile(file).metadata.row_group(0)
        columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
        assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
        assert columns["ids.list.element"].has_dictionary_page
        assert all(c.has_column_index and c.has_offset_index for c in columns.values())


def test_only_the_asked_parts_are_read(spark, stored):
    some = tokens.read_tokens(spark, stored).where("doc_id = 203").select("doc_id", "start")
    assert some.count() == 1
    assert "EqualTo(doc_id,203)" in plan_text(some)
    assert "ids:array" not in plan_text(some)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    tokens.write_tokens(docs, str(tmp_path / "ids"), read_definition(PATH))
    assert tokens.read_tokens(spark, str(tmp_path / "ids")).collect() == []
