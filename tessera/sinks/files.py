"""File and table writers.

Single-file exports (a named CSV or Parquet file) are written by one task to a
staging folder next to the target and then moved onto the target name with an
atomic overwriting rename (Hadoop ``FileContext``), so they work on any storage
Spark can write to.  The staging folder is created by the same call and removed
by it; nothing else is ever deleted.

Replacing a dataset writes the new version to a fresh sibling location first and
swaps it in only after the write succeeded, so a failed job never leaves a
half-written table behind and a job may read the table it replaces.  The
previous version is kept beside it as a hidden folder (``.<name>.previous-<id>``)
for rollback; its removal is left to the storage's retention policy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Status codes of the single-CSV export.
DONE, MISSING_FOLDER, MISSING_NAME, MISSING_SEPARATOR, OTHER_ERROR = 0, 1, 2, 3, 9


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a directory."""
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def _split(path: str) -> tuple[str, str]:
    stripped = path.rstrip("/")
    parent, sep, name = stripped.rpartition("/")
    return (parent if sep else "."), name


def _join(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def _single_part(spark: SparkSession, staging: str, suffix: str):
    fs, hpath, _ = _fs(spark, staging)
    parts = [st.getPath() for st in fs.listStatus(hpath)
             if st.getPath().getName().startswith("part-")
             and st.getPath().getName().endswith(suffix)]
    if len(parts) != 1:
        raise RuntimeError(f"expected one data file in {staging}, found {len(parts)}")
    return fs, parts[0]


def write_single_file(df: DataFrame, folder: str, name: str, fmt: str,
                      options: dict[str, str] | None = None) -> str:
    """Write ``df`` as exactly one file ``folder/name`` and return its path.

    The data passes through one task, so this is meant for exports whose size
    is bounded (reports, lookup tables), not for fact tables.
    """
    spark = df.sparkSession
    staging = _join(folder, f".staging-{uuid.uuid4().hex}")
    target = _join(folder, name)
    suffix = {"csv": ".csv", "parquet": ".parquet", "text": ".txt"}.get(fmt, "")
    writer = df.coalesce(1).write.mode("errorifexists").format(fmt)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(staging)
    fs, part = _single_part(spark, staging, suffix)
    _, target_path, jvm = _fs(spark, target)
    try:
        _rename_overwrite(spark, part, target_path)
    finally:
        fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
    return target


def _rename_overwrite(spark: SparkSession, src, dst) -> None:
    """Atomically move file ``src`` onto ``dst``, replacing an existing file there."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), conf)
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    opts = spark.sparkContext._gateway.new_array(rename, 1)
    opts[0] = rename.OVERWRITE
    fc.rename(src, dst, opts)
    # the local file system keeps a checksum file beside each data file; the one
    # that followed our freshly written file is ours and is not part of the export
    if dst.toUri().getScheme() in (None, "file"):
        crc = jvm.org.apache.hadoop.fs.Path(dst.getParent(), f".{dst.getName()}.crc")
        fs = crc.getFileSystem(conf)
        if fs.exists(crc):
            fs.delete(crc, False)


def write_single_csv(df: DataFrame, folder: str | None, name: str | None,
                     sep: str | None = ";") -> int:
    """Export ``df`` as one UTF-8 CSV file with a header; return a status code.

    1, 2 and 3 mean the folder, the name or the separator is missing (nothing
    is written); 0 means the file was written.  Values are quoted only when
    they contain the separator, a quote or a line break; NULL is an empty field.
    """
    if not folder:
        return MISSING_FOLDER
    if not name:
        return MISSING_NAME
    if not sep:
        return MISSING_SEPARATOR
    write_single_file(df, folder, name, "csv", {
        "header": "true", "sep": sep, "encoding": "UTF-8", "quote": '"',
        "escape": '"', "nullValue": "", "emptyValue": '""',
        "quoteAll": "false", "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    })
    return DONE


def write_single_parquet(df: DataFrame, folder: str, name: str) -> str:
    """Export ``df`` as one named Parquet file, replacing any earlier one."""
    return write_single_file(df, folder, name, "parquet")


def replace_path(df: DataFrame, path: str, fmt: str = "parquet",
                 partition_by: tuple[str, ...] = (),
                 options: dict[str, str] | None = None) -> DataFrame:
    """Replace the dataset at ``path`` with ``df`` and return the stored result.

    The new data goes to a fresh hidden sibling; only when it is complete is
    the old version moved aside (kept as ``.<name>.previous-<id>``) and the
    new one moved into place.
    """
    spark = df.sparkSession
    parent, name = _split(path)
    # hidden siblings (leading dot): Spark's file listing skips them, so neither the
    # staging copy nor the kept previous version is ever read as part of a dataset
    fresh = f"{parent}/.{name}.new-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(fresh)
    fs, target, jvm = _fs(spark, path)
    Path = jvm.org.apache.hadoop.fs.Path
    old = Path(f"{parent}/.{name}.previous-{uuid.uuid4().hex[:12]}")
    had_old = bool(fs.exists(target))
    if had_old and not fs.rename(target, old):
        raise RuntimeError(f"could not move the previous version of {path} aside")
    if not fs.rename(Path(fresh), target):
        if had_old:
            fs.rename(old, target)
        raise RuntimeError(f"could not move the new version into {path}")
    return spark.read.format(fmt).options(**(options or {})).load(path)


def append_path(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: tuple[str, ...] = ()) -> None:
    """Append ``df`` to the dataset at ``path``, aligning columns by name.

    Columns the stored dataset has and ``df`` lacks are added as NULL, so a
    caller may omit optional columns.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        stored = spark.read.format(fmt).load(path)
        from pyspark.sql import functions as F
        df = df.select(*[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in stored.schema.fields])
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
