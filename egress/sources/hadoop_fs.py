"""Folder operations on any Hadoop-compatible file system, from the driver.

Only metadata moves here (listing, renaming, creating folders); file bytes
are always read and written by executors.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool, int]]:
    """``(name, is_dir, length)`` of the entries directly below ``path``; empty if missing."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory()), int(s.getLen())) for s in fs.listStatus(p)]


def list_files_recursive(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """``(full path, length)`` of every file below ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        s = it.next()
        out.append((s.getPath().toString(), int(s.getLen())))
    return out


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    jvm = spark.sparkContext._jvm
    d = jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file; readers see it whole or not at all."""
    fs, p = _fs(spark, f"{path}.writing")
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename(spark, f"{path}.writing", path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (temporary write output)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme included)."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()
