"""Token ids of documents as Parquet files that can be read in parts.

One row per document, in ascending order of ``doc_id`` over all files: the ids are a list
column with a dictionary, while identifiers, positions and counts are stored as differences
between neighbours.  Row groups are small and every page is listed in the file's index, so a
reader fetches only the pages of the documents and columns that it asks for.  Positions are
relative to the file's part; the parts' sizes come from the count column alone.

Odd input: a null or empty text is a document of the end id alone.  Rows without an
identifier come first, repeated rows are stored side by side, and further columns are
ignored.  An empty table gives an empty dataset.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.packing import read_definition, word_tokenizer
from tessera.llm.words import text_blocks
from tessera.session import scratch_path
from tessera.sources.tables import read_table

STORED = "doc_id long, part int, position long, n_tokens long, ids array<int>"
_IDS = "ids.list.element"
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("position", pa.int64()),
                     ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int32()))])


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int = 1,
                 row_group_bytes: int = 32 << 20, page_rows: int = 1000) -> None:
    """Encode all texts, each followed by the id ``end``, and write them below ``path``.

    ``tokenizer`` is the definition (JSON text) of a tokenizer that splits at white space.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, position = word_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                ids, bounds = encoder.encode(block)
                n = len(block)
                bounds = bounds + np.arange(n + 1)
                closed = np.full(bounds[-1], end, np.int32)
                inside = np.ones(len(closed), bool)
                inside[bounds[1:] - 1] = False
                closed[inside] = ids
                columns = [batch.column(0).slice(block.first, n), pa.array(np.full(n, part, np.int32)),
                           pa.array(position + bounds[:-1]), pa.array(np.diff(bounds)),
                           pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(closed))]
                position += int(bounds[-1])
                yield pa.RecordBatch.from_arrays(columns, schema=_SCHEMA)

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    (docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(encode, STORED).write
     .option("compression", "zstd").option("parquet.writer.version", "v2")
     .option("parquet.enable.dictionary", "false").option(f"parquet.enable.dictionary#{_IDS}", "true")
     .option("parquet.block.size", row_group_bytes).option("parquet.page.row.count.limit", page_rows)
     .parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Stored documents: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before.  Filters on ``doc_id`` skip row groups
    and pages, and columns that are not used are not read.
    """
    stored = spark.read.schema(STORED).parquet(path)
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    first = sizes.select("part", F.coalesce(before, F.lit(0)).alias("_first"))  # one row per file
    return stored.join(F.broadcast(first), "part").select(
        "doc_id", (F.col("_first") + F.col("position")).alias("start"), "n_tokens", "ids")


def checksums(ids: pa.Array) -> pa.Array:
    """CRC-32 of every list of ids, each as four bytes, lowest first."""
    ids = ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids
    values = np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<i4")
    bounds = ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.int64())


def stored_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents of a data folder, and sum them up from the files.

    The tokenizer file is read from ``tokenizer_dir``, by default the folder that the
    environment variable TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = scratch_path(spark, "token-ids")
    write_tokens(read_table(spark, folder, "documents"), path, read_definition(tokenizer))
    crc = F.arrow_udf(checksums, "long")
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", crc("ids").alias("ids_crc32"))
