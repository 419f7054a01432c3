"""Personal data: fixed patterns, and identifiers that their context gives away.

Fixed patterns mark e-mail addresses, IPv4 addresses, card numbers and phone numbers.
These seeds bootstrap the search for others: a word beside a seed, alone and together with
the shape of the value, is a lexical pattern; a pattern is as reliable as the values it
introduces, a value as credible as its best patterns.  Spark scores the graph of patterns
and values in a few rounds.  Values that reliable patterns introduce are marked too, whatever
their shape, and support further patterns in the next round.

Odd input: a null or empty text has no spans.  Repeated rows get the same spans, null
identifiers stay null, and further columns are ignored.  An empty table gives no rows.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.spans import (Span, byte_set, digest, ordered, span_text, texts_with, uncovered)
from tessera.session import cut_lineage, scratch_path
from tessera.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "context")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_CLUES = byte_set(b"0123456789@")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: A value without spaces that may identify a person: it holds digits or an at sign.
_VALUE = re.compile(r"[^\s,;:()\[\]{}<>\"'|]*[0-9@][^\s,;:()\[\]{}<>\"'|]*")
_WORD_BEFORE = re.compile(r"([^\s]{1,40})[\s]{1,3}\Z")
_WORD_AFTER = re.compile(r"[\s]{1,3}([^\s]{1,40})")


def _emails(text: str) -> list[Span]:
    """Matches of the address pattern, found from their at signs in linear time."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            last = domain.end()
            found.append(("email", start, last))
        at = text.find("@", max(at + 1, last))
    return found


def luhn(digits: str) -> bool:
    """Whether a digit string has a valid check digit."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def fixed_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, leftmost and without overlap within a kind."""
    found = _emails(text)
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 10 <= len(_DIGITS.findall(match[0])) <= 15:
            found.append(("phone", *match.span()))
    return ordered(found, KINDS)


def shape(value: str) -> str:
    """Runs of digits, letters and other signs of a value, without their lengths."""
    return re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "9", value))[:40]


def _context(text: str, start: int, end: int) -> dict:
    before = _WORD_BEFORE.search(text[max(0, start - 44):start])
    after = _WORD_AFTER.match(text, end)
    form = shape(text[start:end])
    words = (("<", before), (">", after))
    return {"start": start, "end": end,
            "patterns": [f"{side} {m[1].lower()}{rest}" for side, m in words if m
                         for rest in ("", " " + form)]}


def scan_texts(texts: pa.Array) -> pa.Array:
    """Fixed spans of every text, and its values with their lexical patterns."""
    rows = []
    for text in texts_with(texts, _CLUES):
        base = fixed_spans(text) if text else []
        counts = {f"n_{kind}": sum(s[0] == kind for s in base) for kind in BASE_KINDS}
        values = []
        if text:
            others = [("context", m.start(), m.start() + len(m[0].rstrip(".!?")))
                      for m in _VALUE.finditer(text)
                      if "@" in m[0] or len(_DIGITS.findall(m[0])) >= 6]
            values = [_context(text, *s[1:]) | {"seed": True} for s in base]
            values += [_context(text, *s[1:]) | {"seed": False} for s in uncovered(others, base)]
        rows.append(counts | {"base": span_text(base, KINDS), "values": values})
    return pa.array(rows, _SCAN_TYPE)


_SCAN_TYPE = pa.struct([*((f"n_{kind}", pa.int64()) for kind in BASE_KINDS), ("base", pa.string()),
                        ("values", pa.list_(pa.struct([
                            ("start", pa.int64()), ("end", pa.int64()),
                            ("patterns", pa.list_(pa.string())), ("seed", pa.bool_())])))])
_SCAN_SQL = ("struct<" + ", ".join(f"n_{kind}: long" for kind in BASE_KINDS) + ", base: string, "
             "values: array<struct<start: long, end: long, patterns: array<string>, seed: boolean>>>")


def text_key(docs: DataFrame) -> Column:
    """Key of a row by identifier and text; equal rows share it."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def context_values(scanned: DataFrame, rounds: int = 3, min_seeds: int = 5,
                   threshold: float = 0.8) -> DataFrame:
    """Values that reliable patterns introduce: ``key``, ``start`` and ``end``.

    ``scanned`` has columns ``key`` and ``found`` (see :func:`scan_texts`).  A pattern's score
    is the mean credibility of its values, shrunk towards zero as if it had one more worthless
    value; it counts once ``min_seeds`` values support it: seeds, which are fully credible, and
    values that reached the threshold in the round before.
    """
    values = scanned.select("key", F.explode("found.values").alias("v"))
    edges = cut_lineage(values.select("key", "v.start", "v.end", "v.seed",
                                      F.explode("v.patterns").alias("pattern")).distinct())
    known = edges.select("key", "start", "end", "pattern", "seed",
                         F.col("seed").cast("double").alias("credit"))
    for _ in range(rounds):
        scores = (known.groupBy("pattern")
                  .agg(F.sum("credit").alias("total"), F.count("*").alias("n"),
                       F.count_if(F.col("credit") >= threshold).alias("support"))
                  .where(F.col("support") >= min_seeds)
                  .select("pattern", (F.col("total") / (F.col("n") + 1)).alias("score")))
        credits = (edges.where(~F.col("seed")).join(scores, "pattern")
                   .groupBy("key", "start", "end").agg(F.max("score").alias("best")))
        credits = cut_lineage(credits)
        known = (edges.join(credits, ["key", "start", "end"], "left")
                 .select("key", "start", "end", "pattern", "seed",
                         F.when(F.col("seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0)))
                         .alias("credit")))
    return credits.where(F.col("best") >= threshold).select("key", "start", "end")


def find_personal_data(docs: DataFrame, **options) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``key``, the counts and text of the fixed spans
    (``found``) and the list of further values (``more``, null when there is none)."""
    spark = docs.sparkSession
    stored = scratch_path(spark, "personal-data")
    scan = F.arrow_udf(scan_texts, _SCAN_SQL).asNondeterministic()
    (docs.select("doc_id", text_key(docs).alias("key"), scan("text").alias("found"))
     .write.parquet(stored))
    scanned = spark.read.parquet(stored)
    more = (context_values(scanned, **options).groupBy("key")
            .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("more")))
    return scanned.join(more, "key", "left")


def redact(texts: pa.Array, more: pa.Array) -> pa.Array:
    """Texts with every marked range replaced by its kind in square brackets."""
    out = []
    for original, text, extra in zip(texts, texts_with(texts, _CLUES), more.to_pylist()):
        if text is None:
            out.append(original.as_py())
            continue
        spans = fixed_spans(text) + [("context", e["start"], e["end"]) for e in extra or []]
        parts, last = [], 0
        for kind, start, end in ordered(spans, KINDS):
            if start >= last:
                parts += [text[last:start], f"[{kind.upper()}]"]
            last = max(last, end)
        out.append("".join([*parts, text[last:]]))
    return pa.array(out, pa.string())


def redact_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with personal data replaced in ``text`` and, if present, ``n_chars`` renewed."""
    spark = docs.sparkSession
    found = find_personal_data(docs, **options).where("more is not null")
    stored = scratch_path(spark, "further-values")
    found.select("key", "more").dropDuplicates(["key"]).write.parquet(stored)
    more = spark.read.parquet(stored)
    clean = F.arrow_udf(redact, "string").asNondeterministic()
    key = text_key(docs)
    joined = docs.join(more, key == more["key"], "left")
    columns = [clean(docs["text"], more["more"]).alias("text") if c == "text" else docs[c]
               for c in docs.columns]
    out = joined.select(*columns)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def _digests(bases: pa.Array, more: pa.Array) -> pa.Array:
    rows = []
    for base, extra in zip(bases.to_pylist(), more.to_pylist()):
        spans = [(k, int(s), int(e)) for k, s, e in (x.split(":") for x in base.split(",") if x)]
        spans += [("context", e["start"], e["end"]) for e in extra or []]
        rows.append({"base_sha256": digest(base), "spans": span_text(spans, KINDS)})
    return pa.array(rows, pa.struct([("base_sha256", pa.string()), ("spans", pa.string())]))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and spans of the personal data in every document of a data folder."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    digests = F.arrow_udf(_digests, "struct<base_sha256: string, spans: string>").asNondeterministic()
    return (found.withColumn("d", digests("found.base", "more"))
            .select("doc_id", *[f"found.n_{kind}" for kind in BASE_KINDS], "d.base_sha256", "d.spans"))
