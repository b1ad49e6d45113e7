"""Audit jobs over a folder's requests, released files, destination catalog and registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from egress.operators import audit, profile
from egress.operators.catalog import SYSTEM_SCHEMAS, catalog_base_tables
from egress.plans.deployment import DESTINATION_SERVER, RESEARCH_SCHEMA
from egress.sources.tables import read_table


def release_volume_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Storage that staged and published files take per root, project and month."""
    return audit.release_volume_by_month(read_table(spark, folder, "store_files", ["path", "modified_at", "content"]))


_FILES = r"""
WITH f AS (
  SELECT string_split(path, '/') AS part, modified_at, octet_length(content) AS bytes FROM store_files
)
"""

RELEASE_VOLUME_BY_MONTH_SQL = _FILES + """
SELECT part[3] AS root, part[5] AS project, CAST(date_trunc('month', modified_at AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) FILTER (part[4] = 'staging') AS staged_files,
       CAST(coalesce(sum(bytes) FILTER (part[4] = 'staging'), 0) AS BIGINT) AS staged_bytes,
       count(*) FILTER (part[4] = 'production') AS published_files,
       CAST(coalesce(sum(bytes) FILTER (part[4] = 'production'), 0) AS BIGINT) AS published_bytes
FROM f GROUP BY ALL
"""


def release_progress(spark: SparkSession, folder: str) -> DataFrame:
    """How far each requested release has got, so that operators see what is stuck."""
    return audit.release_progress(
        read_table(spark, folder, "release_requests"),
        read_table(spark, folder, "store_files", ["path"]),
        read_table(spark, folder, "source_tables"),
        read_table(spark, folder, "registry_resources"),
        DESTINATION_SERVER,
    )


RELEASE_PROGRESS_SQL = _FILES + f"""
, r AS (
  SELECT project_name, start_time, min(submitted_at) AS first_submitted, count(DISTINCT request_id) AS requests
  FROM release_requests GROUP BY ALL
), t AS (
  SELECT DISTINCT table_schema, table_name FROM source_tables
  WHERE server = '{DESTINATION_SERVER}' AND table_type = 'BASE TABLE'
    AND table_schema NOT IN ('information_schema', 'pg_catalog', 'pg_toast', 'cron')
    AND NOT starts_with(table_name, '_dlt_')
), n AS (
  SELECT r.*,
    (SELECT count(*) FROM f WHERE part[5] = r.project_name AND part[6] = r.start_time AND part[4] = 'staging') AS staged_files,
    (SELECT count(*) FROM f WHERE part[5] = r.project_name AND part[6] = r.start_time AND part[4] = 'production') AS published_files,
    (SELECT count(*) FROM t WHERE starts_with(lower(table_schema), lower(r.project_name || '_' || r.start_time || '_'))) AS loaded_tables,
    (SELECT count(*) FROM t WHERE starts_with(lower(table_schema), lower(r.project_name || '_' || r.start_time || '_'))
       AND (r.project_name, 'tre_postgresql_' || table_schema || '_' || table_name) IN (SELECT (project_name, resource_name) FROM registry_resources)
    ) AS registered_tables
  FROM r
)
SELECT *, CASE WHEN published_files + registered_tables = 0 AND staged_files + loaded_tables = 0 THEN 'requested'
               WHEN published_files + registered_tables = 0 THEN 'packaged'
               WHEN staged_files + loaded_tables = registered_tables THEN 'published' ELSE 'partly published' END AS stage
FROM n
"""


def audit_released_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns that released CSV files disclose although nobody asked for them."""
    return audit.audit_released_columns(
        read_table(spark, folder, "release_csvs", ["path", "content"]), read_table(spark, folder, "release_requests")
    )


def reidentification_risk(spark: SparkSession, folder: str) -> DataFrame:
    """How many people the attributes of each request on the research persons single out."""
    return audit.reidentification_risk(
        read_table(spark, folder, "release_requests"),
        read_table(spark, folder, "study_persons", audit.QUASI_IDENTIFIERS),
        RESEARCH_SCHEMA,
        "study_persons",
    )


def profile_research_data(spark: SparkSession, folder: str) -> DataFrame:
    """How complete and how varied each column of the research tables is, for approvers and researchers."""

    def of(table: str) -> DataFrame:
        return profile.profile_columns(read_table(spark, folder, table)).select(F.lit(table).alias("table_name"), "*")

    return of("study_records").unionByName(of("study_persons"))


def review_user_access(spark: SparkSession, folder: str) -> DataFrame:
    """Which released tables each user can read and through which group, for the tables' owners."""
    return audit.user_access(
        read_table(spark, folder, "registry_grants"),
        read_table(spark, folder, "registry_resources", ["project_name", "resource_name"]),
        catalog_base_tables(read_table(spark, folder, "source_tables"), DESTINATION_SERVER),
    )


REVIEW_USER_ACCESS_SQL = f"""
SELECT DISTINCT m.subject AS user_name, m.object AS group_name, r.project_name, r.resource_name,
  EXISTS (SELECT 1 FROM source_tables t
          WHERE t.server = '{DESTINATION_SERVER}' AND t.table_type = 'BASE TABLE'
            AND t.table_schema NOT IN ({", ".join(f"'{name}'" for name in SYSTEM_SCHEMAS)})
            AND 'tre_postgresql_' || t.table_schema || '_' || t.table_name = r.resource_name) AS table_exists
FROM registry_grants m
JOIN registry_grants d ON d.kind = 'datashield' AND d.permission = 'use' AND d.subject = m.object
JOIN registry_grants g ON g.kind = 'resources' AND g.permission = 'view' AND g.subject = m.object
JOIN registry_resources r ON r.project_name = g.object
WHERE m.kind = 'member' AND m.subject IS NOT NULL
"""
