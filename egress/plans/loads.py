"""Load-job jobs: what SQL package runs loaded, and which tables to reload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from egress.operators import loads as ld
from egress.sources.tables import read_table


def sql_package_report(spark: SparkSession, folder: str) -> DataFrame:
    return ld.sql_package_report(read_table(spark, folder, "load_jobs"))


SQL_PACKAGE_REPORT_SQL = """
SELECT project_name, start_time, dataset_name || '.' || table_name AS table_name, count(*) AS jobs
FROM load_jobs
WHERE status = 'completed' AND NOT starts_with(table_name, '_dlt_')
GROUP BY project_name, start_time, dataset_name, table_name
"""


def resume_failed_loads(spark: SparkSession, folder: str) -> DataFrame:
    return ld.resume_failed_loads(read_table(spark, folder, "load_jobs"))


LATEST_LOAD_STATUS_SQL = """
SELECT project_name, start_time, dataset_name, table_name,
       arg_max(status, (started_at, job_uid)) AS last_status,
       count(*) AS attempts,
       max(started_at) AS last_started_at
FROM load_jobs
GROUP BY project_name, start_time, dataset_name, table_name
"""

RESUME_FAILED_LOADS_SQL = f"SELECT * FROM ({LATEST_LOAD_STATUS_SQL}) WHERE last_status <> 'completed'"


def load_durations(spark: SparkSession, folder: str) -> DataFrame:
    return ld.load_durations(read_table(spark, folder, "load_jobs"))


LOAD_DURATIONS_SQL = """
SELECT project_name, start_time, dataset_name, table_name, count(*) AS completed_loads,
       CAST(epoch_us(arg_max(finished_at, (started_at, job_uid))) - epoch_us(arg_max(started_at, (started_at, job_uid))) AS DOUBLE) / 1000000.0
         AS last_duration_seconds
FROM load_jobs WHERE status = 'completed' AND finished_at IS NOT NULL
GROUP BY project_name, start_time, dataset_name, table_name
"""
