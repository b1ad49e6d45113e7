"""The access registry: resources and grants, with appended rows kept apart.

The registry is read as its recorded rows plus every batch this library has
appended. Appends write a new numbered batch folder and never rewrite
existing rows, so registering twice, or retrying a failed registration,
adds nothing that is already there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from egress.sources import hadoop_fs

RESOURCES = (
    "resource_uid bigint, project_name string, resource_name string, description string, provider string, "
    "factory string, parameters string, created_at timestamp"
)
GRANTS = "grant_uid bigint, kind string, subject string, object string, permission string, granted_at timestamp"


class Registry:
    def __init__(self, spark: SparkSession, resources: DataFrame, grants: DataFrame, log_dir: str):
        self.spark = spark
        self._resources = resources
        self._grants = grants
        self.log_dir = log_dir.rstrip("/")

    def _batches(self, kind: str) -> list[int]:
        names = [n for n, is_dir, _ in hadoop_fs.list_dir(self.spark, f"{self.log_dir}/{kind}") if is_dir]
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch="))

    def _read(self, kind: str, base: DataFrame) -> DataFrame:
        if not self._batches(kind):
            return base
        added = self.spark.read.parquet(f"{self.log_dir}/{kind}").drop("batch")
        return base.unionByName(added.select(*base.columns))

    def resources(self) -> DataFrame:
        return self._read("resources", self._resources)

    def grants(self) -> DataFrame:
        return self._read("grants", self._grants)

    def _append(self, kind: str, rows: DataFrame, like: DataFrame) -> None:
        rows = rows.select(*[rows[c].cast(like.schema[c].dataType).alias(c) for c in like.columns])
        n = (self._batches(kind) or [0])[-1] + 1
        rows.write.mode("errorifexists").parquet(f"{self.log_dir}/{kind}/batch={n}")

    def append_resources(self, rows: DataFrame) -> None:
        self._append("resources", rows, self._resources)

    def append_grants(self, rows: DataFrame) -> None:
        self._append("grants", rows, self._grants)


def new_registry(spark: SparkSession, log_dir: str) -> Registry:
    """A registry that holds what was appended in ``log_dir`` and nothing else."""
    return Registry(spark, spark.createDataFrame([], RESOURCES), spark.createDataFrame([], GRANTS), log_dir)
