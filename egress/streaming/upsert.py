"""A keyed table that streaming micro-batches upsert into.

Each micro-batch writes its rows into a new folder
``rows/batch=<id>/attempt=<uuid>`` and the keys it decides into
``touched/batch=<id>/attempt=<uuid>``. Only attempts that committed (Spark
wrote their ``_SUCCESS`` marker) are read, and a batch whose keys were
already committed is skipped when the stream re-runs it after a restart.
The table's content is, per key, the rows of the newest batch that touched
the key. Every ``SNAPSHOT_EVERY`` batches that content is also written to
``snapshots/batch=<id>/attempt=<uuid>``; readers start from the newest snapshot,
so their work does not grow with the age of the stream. Snapshots can be sorted by
a column; who then asks for a few of its values reads only the parts of the
snapshot that lie between them. Nothing is rewritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from egress.sources import hadoop_fs


# Batches between two snapshots.
SNAPSHOT_EVERY = 20


class UpsertTable:
    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], sort_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.sort_by = sort_by

    def _committed(self, part: str) -> dict[int, str]:
        """``{batch id: committed attempt folder}`` of one part of the table."""
        out: dict[int, str] = {}
        for name, is_dir, _ in hadoop_fs.list_dir(self.spark, f"{self.path}/{part}"):
            if not (is_dir and name.startswith("batch=")):
                continue
            batch = int(name.split("=", 1)[1])
            for attempt, a_dir, _ in hadoop_fs.list_dir(self.spark, f"{self.path}/{part}/{name}"):
                folder = f"{self.path}/{part}/{name}/{attempt}"
                if a_dir and hadoop_fs.exists(self.spark, f"{folder}/_SUCCESS"):
                    out[batch] = folder
                    break
        return out

    def write_batch(self, rows: DataFrame, batch_id: int, touched: DataFrame | None = None) -> None:
        """Upsert ``rows`` for ``batch_id``.

        ``touched`` lists the keys this batch decides (default: the keys of
        ``rows``); a touched key without rows becomes empty.
        """
        if batch_id in self._committed("touched"):
            return
        attempt = uuid.uuid4().hex[:12]
        if batch_id not in self._committed("rows"):
            rows.write.mode("errorifexists").parquet(f"{self.path}/rows/batch={batch_id}/attempt={attempt}")
        keys = touched if touched is not None else rows.select(*self.key)
        keys.select(*self.key).distinct().write.mode("errorifexists").parquet(
            f"{self.path}/touched/batch={batch_id}/attempt={attempt}"
        )
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:
            content = self.current(rows.schema)
            content = content.orderBy(self.sort_by) if self.sort_by else content
            content.write.mode("errorifexists").parquet(f"{self.path}/snapshots/batch={batch_id}/attempt={attempt}")

    def current(self, schema: str | StructType, only: DataFrame | None = None) -> DataFrame:
        """The newest rows per key (``schema`` describes the row columns).

        ``only`` (a frame of some row columns) keeps just the rows matching
        it, before the newest rows are picked.
        """
        touched = self._committed("touched")
        rows = self._committed("rows")
        batches = sorted(b for b in touched if b in rows)
        empty = self.spark.createDataFrame([], schema)
        if not batches:
            return empty
        snapshots = self._committed("snapshots")
        if snapshots:
            # The snapshot stands for its batch and all before it.
            newest = max(snapshots)
            touched[newest] = rows[newest] = snapshots[newest]
            batches = [newest, *(b for b in batches if b > newest)]
        t = self.spark.read.schema(empty.select(*self.key).schema).parquet(*[touched[b] for b in batches]).withColumn(
            "batch", F.regexp_extract(F.input_file_name(), r"/batch=(\d+)/", 1).cast("int")
        )
        r = (
            self.spark.read.schema(schema)
            .parquet(*[rows[b] for b in batches])
            .withColumn("batch", F.regexp_extract(F.input_file_name(), r"/batch=(\d+)/", 1).cast("int"))
        )
        if only is not None:
            if self.sort_by in only.columns:
                low, high = only.agg(F.min(self.sort_by), F.max(self.sort_by)).first()
                r = r.where(F.col(self.sort_by).between(F.lit(low), F.lit(high)))
            r = r.join(only, only.columns, "left_semi")
            t = t.join(r.select(*self.key).distinct(), self.key, "left_semi")
        latest = t.groupBy(*self.key).agg(F.max("batch").alias("batch"))
        cond = [r[k].eqNullSafe(latest[k]) for k in self.key] + [r["batch"] == latest["batch"]]
        return r.join(latest, cond, "left_semi").drop("batch")
