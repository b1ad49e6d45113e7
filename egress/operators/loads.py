"""The loader's job records: what each SQL package run loaded and what failed.

The latest job of a table is the one with the greatest start time, ties going
to the greatest job id. It is found with ``max_by`` over a struct, an
aggregate that combines partially on each executor, so a table retried many
times costs no more than one row per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from egress.functions import names as nm

LOAD_GROUP = ["project_name", "start_time", "dataset_name", "table_name"]


def sql_package_report(load_jobs: DataFrame) -> DataFrame:
    """Loaded tables per SQL release as ``schema.table``, once each, without bookkeeping tables."""
    done = load_jobs.where((F.col("status") == "completed") & ~nm.is_loader_table(F.col("table_name")))
    return done.groupBy(*LOAD_GROUP).agg(F.count(F.lit(1)).alias("jobs")).select(
        "project_name",
        "start_time",
        F.concat_ws(".", "dataset_name", "table_name").alias("table_name"),
        "jobs",
    )


def latest_load_status(load_jobs: DataFrame) -> DataFrame:
    """Per loaded table: the latest job's status, the number of attempts and its start."""
    latest = F.max(F.struct("started_at", "job_uid", "status"))
    return load_jobs.groupBy(*LOAD_GROUP).agg(latest.alias("_l"), F.count(F.lit(1)).alias("attempts")).select(
        *LOAD_GROUP,
        F.col("_l.status").alias("last_status"),
        "attempts",
        F.col("_l.started_at").alias("last_started_at"),
    )


def resume_failed_loads(load_jobs: DataFrame) -> DataFrame:
    """Tables whose latest load job did not complete, so a rerun reloads exactly those."""
    return latest_load_status(load_jobs).where(F.col("last_status") != "completed")


def load_durations(load_jobs: DataFrame) -> DataFrame:
    """Per loaded table: completed loads and how long the latest completed one took."""
    done = load_jobs.where((F.col("status") == "completed") & F.col("finished_at").isNotNull())
    latest = F.max(F.struct("started_at", "job_uid", "finished_at"))
    return done.groupBy(*LOAD_GROUP).agg(latest.alias("_l"), F.count(F.lit(1)).alias("completed_loads")).select(
        *LOAD_GROUP,
        "completed_loads",
        (F.unix_micros(F.col("_l.finished_at")) - F.unix_micros(F.col("_l.started_at"))).cast("double").alias("_us"),
    ).select(*LOAD_GROUP, "completed_loads", (F.col("_us") / F.lit(1_000_000.0)).alias("last_duration_seconds"))
