"""A stored snapshot of the unified source catalog, for later requests.

Each refresh writes a complete new snapshot folder (``tables``, ``columns``,
``keys``) numbered one above the last; readers take the newest complete one.
A refresh that fails midway leaves the previous snapshot in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from egress.sources import hadoop_fs

PARTS = ("tables", "columns", "keys")


class CatalogStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def snapshots(self) -> list[int]:
        done = []
        for name, is_dir, _ in hadoop_fs.list_dir(self.spark, self.path):
            if is_dir and name.startswith("snapshot="):
                n = int(name.split("=", 1)[1])
                if hadoop_fs.exists(self.spark, f"{self.path}/{name}/_COMPLETE"):
                    done.append(n)
        return sorted(done)

    def write(self, tables: DataFrame, columns: DataFrame, keys: DataFrame) -> int:
        existing = [int(n.split("=", 1)[1]) for n, d, _ in hadoop_fs.list_dir(self.spark, self.path) if d and n.startswith("snapshot=")]
        n = max(existing, default=0) + 1
        base = f"{self.path}/snapshot={n}"
        for name, df in zip(PARTS, (tables, columns, keys)):
            df.write.mode("errorifexists").parquet(f"{base}/{name}")
        hadoop_fs.mkdirs(self.spark, f"{base}/_COMPLETE")
        return n

    def read(self, part: str, snapshot: int | None = None) -> DataFrame:
        snaps = self.snapshots()
        if not snaps:
            raise FileNotFoundError(f"no catalog snapshot under {self.path}")
        n = snapshot if snapshot is not None else snaps[-1]
        return self.spark.read.parquet(f"{self.path}/snapshot={n}/{part}")
