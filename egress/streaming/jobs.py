"""Streaming jobs: load status, production manifest and request intake.

Each job reads its table as a file stream, keeps its state in Structured
Streaming's checkpoint, and upserts results by key into an
:class:`~egress.streaming.upsert.UpsertTable`. Stopping and restarting with
the same checkpoint and table neither loses nor repeats anything.

``run_*`` functions start a stream and return the query; the ``stream_*``
jobs process everything available once and return the table's content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from egress.functions.paths import RELEASE_FILE, parse_release_paths
from egress.operators import requests as rq
from egress.operators.loads import LOAD_GROUP
from egress.session import new_work_dir, store_list
from egress.sources.tables import read_table, table_path
from egress.streaming.upsert import UpsertTable

LOAD_STATUS_SCHEMA = (
    "project_name string, start_time string, dataset_name string, table_name string, "
    "last_status string, attempts bigint, last_started_at timestamp"
)
MANIFEST_SCHEMA = "root string, project string, start_time string, file_path string, hash_value string, total_bytes bigint"
VERSIONED_MANIFEST_SCHEMA = MANIFEST_SCHEMA + ", modified_at timestamp"
FINDINGS_SCHEMA = "request_id bigint, finding string, table_name string, column_name string"


def file_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving at ``path``: a folder, a glob, or one file of a folder."""
    reader = spark.readStream.schema(schema)
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[]{}"):
        # A single file is watched through a one-file glob; a plain file path
        # would be taken as the stream's base folder.
        path = path[: -len(".parquet")] + "[.]parquet"
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _start(stream: DataFrame, handler, checkpoint: str, once: bool, mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ---------------------------------------------------------------------------
# Load status


def run_load_status(jobs: DataFrame, table: UpsertTable, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Latest status per loaded table as job records arrive, in any order.

    The streaming aggregation keeps, per table, the job count and the
    greatest ``(started_at, job_uid)`` with its status; ``update`` mode emits
    only tables that changed, which are upserted.
    """
    latest = F.max(F.struct("started_at", "job_uid", "status"))
    agg = jobs.groupBy(*LOAD_GROUP).agg(latest.alias("_l"), F.count(F.lit(1)).alias("attempts")).select(
        *LOAD_GROUP,
        F.col("_l.status").alias("last_status"),
        "attempts",
        F.col("_l.started_at").alias("last_started_at"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id)

    return _start(agg, handle, checkpoint, once, mode="update")


def stream_load_status(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "load-status")
    schema = read_table(spark, folder, "load_jobs").schema
    table = UpsertTable(spark, f"{work}/table", LOAD_GROUP)
    q = run_load_status(file_stream(spark, table_path(folder, "load_jobs"), schema), table, f"{work}/checkpoint")
    q.awaitTermination()
    return table.current(LOAD_STATUS_SCHEMA)


# ---------------------------------------------------------------------------
# Production manifest


def run_production_manifest(files: DataFrame, table: UpsertTable, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Checksum production files as they land; a file seen before is not hashed again.

    The version with the newest ``modified_at`` stands, also when an older one
    arrives after it. What is new is found by names and times alone; contents
    are hashed where they are read.
    """
    production = parse_release_paths(files).where(F.col("zone") == "production")

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = table.current(VERSIONED_MANIFEST_SCHEMA).select(*RELEASE_FILE, F.col("modified_at").alias("_known"))
        arrived = batch.groupBy(*RELEASE_FILE).agg(F.max(F.struct("modified_at", "path")).alias("_f"))
        seen = F.coalesce(F.col("_f.modified_at") <= F.col("_known"), F.lit(False))
        fresh = arrived.join(known, RELEASE_FILE, "left").where(~seen).select("_f.path", "_f.modified_at")
        fresh = store_list(fresh.toDF("_path", "_at"), "new-files")
        new = batch.join(fresh, (F.col("path") == F.col("_path")) & F.col("modified_at").eqNullSafe(F.col("_at")), "left_semi")
        hashed = F.struct(F.sha2("content", 512).alias("hash_value"), F.length("content").cast("bigint").alias("total_bytes"))
        digests = new.select(*RELEASE_FILE, "modified_at", hashed.alias("_h"))
        rows = digests.groupBy(*RELEASE_FILE, "modified_at").agg(F.max("_h").alias("_h"))
        table.write_batch(rows.select(*RELEASE_FILE, "_h.*", "modified_at"), batch_id)

    return _start(production, handle, checkpoint, once)


def stream_production_manifest(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "manifest-stream")
    schema = read_table(spark, folder, "store_files").schema
    table = UpsertTable(spark, f"{work}/table", RELEASE_FILE)
    q = run_production_manifest(file_stream(spark, table_path(folder, "store_files"), schema), table, f"{work}/checkpoint")
    q.awaitTermination()
    return table.current(MANIFEST_SCHEMA)


# ---------------------------------------------------------------------------
# Request intake


def run_request_intake(
    lines: DataFrame, tables_index: DataFrame, columns_index: DataFrame, work: str, once: bool = True
) -> StreamingQuery:
    """Validate request lines as they arrive; findings are kept per request.

    Each batch appends its lines to an intake table, then re-validates every
    request the batch touched from all of that request's lines, so findings
    that need a whole request (such as a column at two positions) stay right
    when its lines arrive in several batches.
    """
    spark = lines.sparkSession
    intake = UpsertTable(spark, f"{work}/intake", ["line_id"], sort_by="request_id")
    findings = UpsertTable(spark, f"{work}/findings", ["request_id"])
    line_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in lines.schema.fields)

    def handle(batch: DataFrame, batch_id: int) -> None:
        intake.write_batch(batch, batch_id)
        touched = batch.select("request_id").distinct()
        all_lines = intake.current(line_schema, only=touched)
        found = rq.validate_all_requests(all_lines, tables_index, columns_index)
        findings.write_batch(found, batch_id, touched)

    return _start(lines, handle, f"{work}/checkpoint", once)


def stream_request_intake(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    work = work or new_work_dir(spark, "request-intake")
    lake = read_table(spark, folder, "lakehouse_tables")
    tables_index = rq.catalog_table_index(read_table(spark, folder, "source_tables"), lake)
    columns_index = rq.catalog_column_index(read_table(spark, folder, "source_columns"), lake)
    schema = read_table(spark, folder, "release_requests").schema
    q = run_request_intake(file_stream(spark, table_path(folder, "release_requests"), schema), tables_index, columns_index, work)
    q.awaitTermination()
    return UpsertTable(spark, f"{work}/findings", ["request_id"]).current(FINDINGS_SCHEMA)
