"""File sources that Spark has no reader for: workbooks, ZIP archives, mixed charsets.

All of them list files with Spark's ``binaryFile`` source and decode each file
inside a ``mapInPandas`` task (Arrow batches), so the decoding runs on the
executors and scales with the number of files.  Each workbook or archive must fit in
one task's memory; the members of an archive are read by different tasks.

Delimited text in a known charset goes straight to Spark's CSV reader.
"""

from __future__ import annotations

import csv
import io
import itertools
import re
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.workbooks import workbook_rows

MEMBER_ROWS_SCHEMA = "archive string, member string, row_no int, fields array<string>"


def read_delimited(spark: SparkSession, path: str, sep: str = ";", header: bool = True,
                   schema: str | None = None, encoding: str = "UTF-8") -> DataFrame:
    """Semicolon, pipe or comma files; every column text unless a schema is given."""
    reader = (spark.read.option("sep", sep).option("header", str(header).lower())
              .option("encoding", encoding).option("mode", "PERMISSIVE"))
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_locale_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """UTF-8, ``;`` separated, decimal-comma numbers (read as text, then converted)."""
    from pyspark.sql.types import _parse_datatype_string
    target = _parse_datatype_string(schema)
    text = read_delimited(spark, path, ";", True, ", ".join(f"`{f.name}` string" for f in target.fields))
    out = []
    for f in target.fields:
        c = F.col(f"`{f.name}`")
        if f.dataType.typeName() in ("double", "float", "decimal"):
            c = F.translate(F.regexp_replace(c, r"\.", ""), ",", ".")
        out.append(c.try_cast(f.dataType).alias(f.name))
    return text.select(*out)


def _list_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Files under ``root`` whose names match ``pattern``, letters in either case."""
    pattern = re.sub("[A-Za-z]", lambda m: f"[{m[0].lower()}{m[0].upper()}]", pattern)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).load(root))
    return files


# Workbooks ------------------------------------------------------------------

def list_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """``path`` and ``content`` of every workbook under ``root``.

    Takes ``.xlsx`` and ``.xlsm``; raises on workbooks of other types instead of skipping them.
    """
    other = _list_files(spark, root, "*.{xls,xlsb,ods}").select("path").first()
    if other:
        raise ValueError(f"unsupported workbook type: {other.path}")
    files = _list_files(spark, root, "*.xls{x,m}")
    if files.select("path").isEmpty():
        raise FileNotFoundError(f"no workbook under {root}")
    return files.select("path", "content")


def with_file_lineage(df: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Add ``filepath``, ``load_time`` and path segments -4, -3, -2 as lineage columns."""
    parts = F.split(F.col(path_col), "/")
    n = F.size(parts)
    return df.withColumns({
        "filepath": F.col(path_col), "load_time": F.current_timestamp(),
        "original_type": F.get(parts, n - 4), "scenario_comp": F.get(parts, n - 3),
        "ingestion_period": F.get(parts, n - 2)})


def read_excel_files(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """Stack the first sheets of all workbooks under ``root``, columns found by name, with file lineage."""
    return with_file_lineage(workbook_rows(list_workbooks(spark, root), names))


# ZIP archives -----------------------------------------------------------------

_MEMBER = "archive string, member string, packed binary, deflated boolean"


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """CSV members of archives, still packed, as their directories list them."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            content = memoryview(content)
            with zipfile.ZipFile(io.BytesIO(content)) as z:
                for entry in z.infolist():
                    if not entry.filename.lower().endswith(".csv"):
                        continue
                    deflated = entry.compress_type == zipfile.ZIP_DEFLATED and not entry.flag_bits & 1
                    if deflated:
                        # the entry's own header ends with its name and extra fields, of any length
                        head = entry.header_offset
                        sizes = [int.from_bytes(content[head + i:head + i + 2], "little") for i in (26, 28)]
                        start = head + 30 + sum(sizes)
                        packed = bytes(content[start:start + entry.compress_size])
                    else:
                        packed = z.read(entry)
                    yield pd.DataFrame({"archive": [path], "member": [entry.filename], "packed": [packed],
                                        "deflated": [deflated]})


class _Unpacked(io.RawIOBase):
    """The bytes of a packed member, unpacked as they are read."""

    def __init__(self, packed: bytes):
        self.rest, self.unpack = packed, zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.unpack.decompress(self.rest, len(buffer))
        self.rest = self.unpack.unconsumed_tail
        buffer[:len(data)] = data
        return len(data)


def _member_rows(sep: str, encoding: str):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, member, packed, deflated in batch.itertuples(index=False):
                stream = io.BufferedReader(_Unpacked(packed)) if deflated else io.BytesIO(packed)
                reader = csv.reader(io.TextIOWrapper(stream, encoding, newline=""), delimiter=sep)
                first = 1
                while fields := list(itertools.islice(reader, 5000)):
                    yield pd.DataFrame({"archive": archive, "member": member,
                                        "row_no": range(first, first + len(fields)), "fields": fields})
                    first += len(fields)
    return rows


def read_zipped_csv(spark: SparkSession, root: str, sep: str = ";",
                    encoding: str = "utf-8") -> DataFrame:
    """Rows of every CSV member of every ``.zip`` under ``root``: (archive, member, row_no, fields)."""
    return zipped_csv_rows(_list_files(spark, root, "*.zip"), sep, encoding)


def zipped_csv_rows(files: DataFrame, sep: str = ";", encoding: str = "utf-8") -> DataFrame:
    """Rows of every CSV member of archives given as ``path`` and ``content`` (bytes).

    The members of an archive are dealt to tasks while still packed, and each is unpacked and
    read as a stream.
    """
    members = files.select("path", "content").mapInPandas(_members, _MEMBER)
    return members.repartition("archive", "member").mapInPandas(_member_rows(sep, encoding), MEMBER_ROWS_SCHEMA)


# Charset detection -------------------------------------------------------------

def detect_charset(content: bytes) -> str:
    """UTF-8 when the bytes decode as UTF-8; UTF-16 with a byte-order mark; else a single-byte set.

    Bytes 0x80-0x9F only carry text in windows-1252, so their presence picks it
    over ISO-8859-1.
    """
    if content.startswith(b"\xef\xbb\xbf"):
        return "UTF-8"
    if content.startswith((b"\xff\xfe", b"\xfe\xff")):
        return "UTF-16"
    try:
        content.decode("utf-8")
        return "UTF-8"
    except UnicodeDecodeError:
        pass
    return "windows-1252" if any(0x80 <= b <= 0x9F for b in content) else "ISO-8859-1"


def _charsets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"path": batch["path"],
                            "charset": [detect_charset(bytes(c)) for c in batch["content"]],
                            "header": [_first_line(bytes(c)) for c in batch["content"]]})


def _first_line(content: bytes) -> str:
    """The header line of a delimited file, decoded, without a byte-order mark."""
    text = content[:1 << 16].decode(detect_charset(content).replace("UTF-8", "utf-8-sig"), "replace")
    return text.split("\n", 1)[0].rstrip("\r")


def file_charsets(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """(path, charset, header line) of every file under ``root``, detected on the executors."""
    files = _list_files(spark, root, pattern)
    return files.select("path", "content").mapInPandas(
        _charsets, "path string, charset string, header string")


def read_csv_any_encoding(spark: SparkSession, root: str, sep: str = ";", pattern: str = "*.csv",
                          override: dict[str, str] | None = None) -> DataFrame:
    """Read every delimited file under ``root`` with its own charset, stacked by column name.

    Only the (path, charset, header) list reaches the driver, one row per file; the
    files are then read by Spark's CSV reader, one read per charset and header, because one
    read takes all its columns from the first file.
    ``override`` maps a path to a charset when detection must be corrected.
    """
    groups: dict[tuple[str, str], list[str]] = {}
    for row in file_charsets(spark, root, pattern).collect():
        charset = (override or {}).get(row.path, row.charset)
        groups.setdefault((charset, row.header), []).append(row.path)
    if not groups:
        raise FileNotFoundError(f"no file under {root}")
    if any(charset == "windows-1252" for charset, _ in groups):
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    parts = []
    for (charset, _), paths in sorted(groups.items()):
        part = (spark.read.option("sep", sep).option("header", "true").option("encoding", charset)
                .option("multiLine", "true" if charset.startswith("UTF-16") else "false")
                .csv(paths).withColumn("source_file", F.col("_metadata.file_path"))
                .withColumn("charset", F.lit(charset)))
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def delimited_rows(files: DataFrame, names: list[str], sep: str = ";") -> DataFrame:
    """Rows of delimited files given as ``path`` and ``content`` (bytes), each in its own charset.

    Columns are found by name in each file's header, in any order; empty fields and columns
    that a file lacks are NULL.  One file is held at a time.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                charset = detect_charset(bytes(content)).replace("UTF-8", "utf-8-sig")
                reader = csv.reader(io.StringIO(bytes(content).decode(charset), newline=""), delimiter=sep)
                place = {name: i for i, name in enumerate(next(reader, []))}
                cells = [[(row[place[n]] or None) if place.get(n, len(row)) < len(row) else None
                          for n in names] for row in reader if row]
                if cells:
                    yield pd.DataFrame({"file_path": [path] * len(cells), "cells": cells})

    found = files.select("path", "content").mapInPandas(rows, "file_path string, cells array<string>")
    return found.select("file_path", *[F.col("cells")[i].alias(n) for i, n in enumerate(names)])


# File inventory ---------------------------------------------------------------

def file_inventory(spark: SparkSession, root: str,
                   rules: list[tuple[str, list[str], list[str]]] | None = None) -> DataFrame:
    """Recursive listing (path, size, modified, class); ``content`` is never read.

    ``rules`` are (class, include substrings, exclude substrings), matched
    case-insensitively on the path; the first matching rule wins.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "length", "modificationTime"))
    return files.withColumn("class", path_class(F.col("path"), rules or []))


def path_class(path: Column, rules: list[tuple[str, list[str], list[str]]],
               other: str | None = None) -> Column:
    """The class of the first rule that a path matches, as in :func:`file_inventory`, or ``other``."""
    klass = F.lit(other).cast("string")
    for name, include, exclude in reversed(rules):
        p = F.lower(path)
        cond = F.lit(True)
        if include:
            any_in = F.lit(False)
            for s in include:
                any_in = any_in | p.contains(s.lower())
            cond = cond & any_in
        for s in exclude:
            cond = cond & ~p.contains(s.lower())
        klass = F.when(cond, F.lit(name)).otherwise(klass)
    return klass
