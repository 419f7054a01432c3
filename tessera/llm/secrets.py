"""Secrets in texts: fixed patterns, and strings that look like known credentials.

Fixed patterns mark assignments to names such as ``password``, access keys and long
hexadecimal strings.  A probabilistic automaton inferred from labelled credentials then
scores every other dense string; those that fit the credentials' format as well as the
credentials themselves are marked too.

Odd input: a null or empty text has no spans.  Repeated rows get the same spans, null
identifiers stay null, and further columns are ignored.  An empty table gives no rows;
without labelled credentials only the fixed patterns count.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.automata import Automaton, infer_automaton
from tessera.llm.spans import Span, byte_set, digest, ordered, span_text, texts_with, uncovered
from tessera.session import scratch_path
from tessera.sources.tables import read_table

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "format")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: A dense string: 16 or more letters, digits and key signs, with letters and digits.
_DENSE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
_CLUES = byte_set(b"0123456789:=")
_DENSE_RUN = byte_set(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_=-")


def fixed_spans(text: str) -> tuple[list[Span], list[str]]:
    """Spans of the fixed patterns and the credentials in them."""
    found, credentials = [], []
    for match in _ASSIGN.finditer(text):
        if len(match[2]) >= 6:
            found.append(("assign", *match.span()))
            credentials.append(match[2])
    for match in _ACCESS.finditer(text):
        if len(match[0]) >= 20:
            found.append(("access", *match.span()))
            credentials.append(match[0])
    for match in _HEX.finditer(text):
        found.append(("hex", *match.span()))
        credentials.append(match[0])
    return ordered(found, KINDS), credentials


_SCAN_TYPE = pa.struct([
    *((f"n_{kind}", pa.int64()) for kind in BASE_KINDS), ("base", pa.string()),
    ("credentials", pa.list_(pa.string())),
    ("others", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()),
                                   ("value", pa.string())])))])
_SCAN_SQL = ("struct<" + ", ".join(f"n_{kind}: long" for kind in BASE_KINDS) + ", base: string, "
             "credentials: array<string>, others: array<struct<start: long, end: long, value: string>>>")


def scan_texts(texts: pa.Array) -> pa.Array:
    """Fixed spans, their credentials and all other dense strings of every text."""
    rows = []
    for text, dense in zip(texts_with(texts, _CLUES), texts_with(texts, _DENSE_RUN, run=16)):
        base, credentials = fixed_spans(text or dense or "")
        others = [("format", *m.span()) for m in _DENSE.finditer(dense or "")
                  if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])]
        rows.append({f"n_{kind}": sum(s[0] == kind for s in base) for kind in BASE_KINDS} | {
            "base": span_text(base, KINDS), "credentials": credentials,
            "others": [{"start": s, "end": e, "value": dense[s:e]}
                       for _, s, e in uncovered(others, base)]})
    return pa.array(rows, _SCAN_TYPE)


def symbols(value: str) -> list[str]:
    """A string in the alphabet of formats: kinds of letters, digits and single signs."""
    return ["9" if c.isdigit() else "h" if c in "abcdef" else "a" if c.islower()
            else "A" if c.isupper() else c for c in value]


def learn_format(credentials: DataFrame, sample: int = 400,
                 accepted: float = 0.95) -> tuple[Automaton, float] | None:
    """Automaton of labelled credentials (column ``value``) and the score that the share
    ``accepted`` of them reach; None without any.

    Fitted on at most ``sample`` distinct credentials, chosen by their hash.
    """
    rows = (credentials.distinct().orderBy(F.xxhash64("value"), "value").limit(sample).collect())
    examples = [symbols(row["value"]) for row in rows]
    if not examples:
        return None
    automaton = infer_automaton(examples)
    scores = [automaton.likelihood(example) for example in examples]
    return automaton, float(np.quantile(scores, 1 - accepted))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Per row of ``docs``: counts per fixed kind, their digest, and all spans.

    ``labelled`` holds known credentials in a column ``value``; by default those that the
    fixed patterns find in ``docs`` serve as labels.
    """
    spark = docs.sparkSession
    stored = scratch_path(spark, "secrets")
    scan = F.arrow_udf(scan_texts, _SCAN_SQL).asNondeterministic()
    docs.select("doc_id", scan("text").alias("found")).write.parquet(stored)
    scanned = spark.read.parquet(stored)
    if labelled is None:
        labelled = scanned.select(F.explode("found.credentials").alias("value"))
    model = learn_format(labelled.select("value").where("value is not null"))

    def judge(bases: pa.Array, others: pa.Array) -> pa.Array:
        rows = []
        for base, values in zip(bases.to_pylist(), others.to_pylist()):
            spans = [(k, int(s), int(e)) for k, s, e in (x.split(":") for x in base.split(",") if x)]
            if model:
                spans += [("format", v["start"], v["end"]) for v in values
                          if model[0].likelihood(symbols(v["value"])) >= model[1]]
            rows.append({"base_sha256": digest(base), "spans": span_text(spans, KINDS)})
        return pa.array(rows, pa.struct([("base_sha256", pa.string()), ("spans", pa.string())]))

    verdict = F.arrow_udf(judge, "struct<base_sha256: string, spans: string>").asNondeterministic()
    return (scanned.withColumn("d", verdict("found.base", "found.others"))
            .select("doc_id", *[f"found.n_{kind}" for kind in BASE_KINDS], "d.base_sha256", "d.spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document of a data folder."""
    return find_secrets(read_table(spark, folder, "documents"))
