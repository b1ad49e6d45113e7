"""A file store read as a listing, with every change recorded in a log.

The store's current state is its base listing (``path, modified_at,
content``, as ``binaryFile`` reads a folder) overlaid by a change log: each
commit writes a new numbered version folder of rows ``path, modified_at,
content, deleted``. A path's newest log row wins; a deleted row hides it.

Commits only ever add folders, so a job that fails midway leaves the store
as it was, and a retry starts from the last committed version. Nothing is
deleted in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from egress.session import store_list
from egress.sources import hadoop_fs

LISTING_COLUMNS = ["path", "modified_at", "content"]


class FileStore:
    def __init__(self, spark: SparkSession, base: DataFrame, log_dir: str):
        self.spark = spark
        self.base = base.select(*LISTING_COLUMNS)
        self.log_dir = log_dir.rstrip("/")
        self._newest: dict[int, DataFrame] = {}

    def versions(self) -> list[int]:
        names = [n for n, is_dir, _ in hadoop_fs.list_dir(self.spark, self.log_dir) if is_dir]
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("version="))

    def listing(self, of: Callable[[DataFrame], DataFrame] = lambda files: files) -> DataFrame:
        """The current files: base rows not overridden, plus each path's newest log row.

        ``of`` is applied where the files are read, before newer versions replace
        older ones: it can leave out files, and hash contents so that only digests
        move. It must keep all columns but ``content``.
        """
        versions = self.versions()
        if not versions:
            return of(self.base)
        log = self.spark.read.parquet(self.log_dir)
        if versions[-1] not in self._newest:
            newest = log.groupBy("path").agg(F.max("version").alias("version"))
            self._newest = {versions[-1]: store_list(newest, "store-versions")}
        newest = self._newest[versions[-1]]
        latest = of(log).join(newest, ["path", "version"]).where(~F.col("deleted")).drop("version", "deleted")
        # An outer join, as Spark would move an anti join below the hashing.
        kept = of(self.base).join(newest, "path", "left").where(F.col("version").isNull()).drop("version")
        return kept.unionByName(latest)

    def commit(self, changes: DataFrame) -> int:
        """Write ``changes`` (``path, modified_at, content, deleted``) as the next version."""
        v = (self.versions() or [0])[-1] + 1
        target = f"{self.log_dir}/version={v}"
        changes.select("path", "modified_at", "content", F.col("deleted").cast("boolean")).write.mode(
            "errorifexists"
        ).parquet(target)
        return v

    def read_version(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.log_dir}/version={version}")
