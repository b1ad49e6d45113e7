"""SQL release jobs: find release tables, register them and grant access.

Registrations append to a registry kept in a work folder of the run, over
the registry tables read from the folder; a second registration against the
same registry adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from egress.operators import access as acc
from egress.plans.deployment import DESTINATION_SERVER
from egress.session import materialize, new_work_dir
from egress.sources.registry import Registry
from egress.sources.tables import read_table


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "release_requests")


def open_registry(spark: SparkSession, folder: str, log_dir: str | None = None) -> Registry:
    return Registry(
        spark,
        read_table(spark, folder, "registry_resources"),
        read_table(spark, folder, "registry_grants"),
        log_dir or new_work_dir(spark, "registry"),
    )


def _release_tables(spark: SparkSession, folder: str, requests: DataFrame | None = None) -> DataFrame:
    """Tables of the SQL releases that ``requests`` (default: all requests of the folder) publish."""
    return acc.release_tables(requests or _requests(spark, folder), read_table(spark, folder, "source_tables"), DESTINATION_SERVER)


def release_tables(spark: SparkSession, folder: str) -> DataFrame:
    return _release_tables(spark, folder)


RELEASE_TABLES_SQL = f"""
WITH rel AS (
  SELECT DISTINCT project_name, start_time FROM release_requests
  WHERE kind = 'publish' AND lower(destination_type) = 'postgresql'
), t AS (
  SELECT DISTINCT table_schema, table_name FROM source_tables
  WHERE server = '{DESTINATION_SERVER}' AND table_type = 'BASE TABLE'
    AND table_schema NOT IN ('information_schema', 'pg_catalog', 'pg_toast', 'cron')
    AND NOT starts_with(table_name, '_dlt_')
)
SELECT DISTINCT rel.project_name, rel.start_time, t.table_schema AS schema_name, t.table_name
FROM rel JOIN t
  ON starts_with(lower(t.table_schema), lower(rel.project_name) || '_' || lower(rel.start_time) || '_')
"""


def release_prefix_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return acc.release_prefix_collisions(
        _requests(spark, folder), read_table(spark, folder, "source_tables"), DESTINATION_SERVER
    )


RELEASE_PREFIX_COLLISIONS_SQL = f"""
WITH rel AS (
  SELECT DISTINCT project_name, start_time FROM release_requests
  WHERE kind = 'publish' AND lower(destination_type) = 'postgresql'
), s AS (SELECT DISTINCT table_schema FROM source_tables WHERE server = '{DESTINATION_SERVER}')
SELECT DISTINCT project_name, start_time, table_schema AS schema_name
FROM rel JOIN s ON starts_with(lower(table_schema), lower(project_name || '_' || start_time))
 AND NOT starts_with(lower(table_schema), lower(project_name || '_' || start_time) || '_')
"""


def register_release_resources(
    spark: SparkSession, folder: str, registry: Registry, requests: DataFrame | None = None
) -> DataFrame:
    """Report and append one resource per release table; returns the report, materialised."""
    report, new_rows = acc.register_resources(_release_tables(spark, folder, requests), registry.resources())
    report = materialize(spark, report)
    registry.append_resources(new_rows)
    return report


def register_resources(spark: SparkSession, folder: str, log_dir: str | None = None) -> DataFrame:
    return register_release_resources(spark, folder, open_registry(spark, folder, log_dir))


REGISTER_RESOURCES_SQL = RELEASE_TABLES_SQL.replace(
    "SELECT DISTINCT rel.project_name, rel.start_time, t.table_schema AS schema_name, t.table_name",
    "SELECT DISTINCT rel.project_name, t.table_schema AS schema_name, t.table_name, "
    "'tre_postgresql_' || t.table_schema || '_' || t.table_name AS resource_name, "
    "NOT EXISTS (SELECT 1 FROM registry_resources r WHERE r.project_name = rel.project_name "
    "AND r.resource_name = 'tre_postgresql_' || t.table_schema || '_' || t.table_name) AS is_new",
)


def grant_release_access(
    spark: SparkSession, folder: str, registry: Registry, requests: DataFrame | None = None
) -> DataFrame:
    """Plan and append the grants SQL releases still need; returns the planned rows."""
    projects = acc.sql_publish_releases(requests or _requests(spark, folder)).select("project_name")
    planned = materialize(spark, acc.plan_grants(projects, registry.grants()))
    registry.append_grants(acc.grant_rows(planned))
    return planned


def plan_grants(spark: SparkSession, folder: str, log_dir: str | None = None) -> DataFrame:
    return grant_release_access(spark, folder, open_registry(spark, folder, log_dir))


PLAN_GRANTS_SQL = """
WITH p AS (
  SELECT DISTINCT project_name AS p, project_name || '_group' AS g FROM release_requests
  WHERE kind = 'publish' AND lower(destination_type) = 'postgresql'
), wanted AS (
  SELECT 'project' AS kind, NULL::VARCHAR AS subject, p AS object, NULL::VARCHAR AS permission FROM p
  UNION SELECT 'group', NULL, g, NULL FROM p
  UNION SELECT 'member', 'dsuser_default', g, NULL FROM p
    WHERE NOT EXISTS (SELECT 1 FROM registry_grants x WHERE x.kind = 'group' AND x.object = p.g)
  UNION SELECT 'datashield', g, 'datashield', 'use' FROM p
  UNION SELECT 'resources', g, p, 'view' FROM p
)
SELECT * FROM wanted w WHERE NOT EXISTS (
  SELECT 1 FROM registry_grants x
  WHERE x.kind IS NOT DISTINCT FROM w.kind AND x.subject IS NOT DISTINCT FROM w.subject
    AND x.object IS NOT DISTINCT FROM w.object AND x.permission IS NOT DISTINCT FROM w.permission)
"""


def publish_report(spark: SparkSession, folder: str) -> DataFrame:
    tables = _release_tables(spark, folder)
    report, _ = acc.register_resources(tables, read_table(spark, folder, "registry_resources"))
    return acc.publish_report(tables, report)


PUBLISH_REPORT_SQL = RELEASE_TABLES_SQL.replace(
    "SELECT DISTINCT rel.project_name, rel.start_time, t.table_schema AS schema_name, t.table_name",
    "SELECT DISTINCT t.table_schema || '.' || t.table_name AS postgresql_table_name, "
    "'tre_postgresql_' || t.table_schema || '_' || t.table_name AS resource_name, "
    "rel.project_name, rel.project_name || '_group' AS group_name",
)


def audit_project_grants(spark: SparkSession, folder: str) -> DataFrame:
    return acc.audit_project_grants(
        _release_tables(spark, folder),
        read_table(spark, folder, "registry_resources"),
        read_table(spark, folder, "registry_grants"),
    )


def publish_sql_releases(
    spark: SparkSession, folder: str, registry: Registry, requests: DataFrame | None = None
) -> DataFrame:
    """Register the tables and grants of the SQL releases that ``requests`` publish; one row per project and table."""
    from pyspark.sql import functions as F

    from egress.functions import names as nm

    tables = _release_tables(spark, folder, requests)
    register_release_resources(spark, folder, registry, requests)
    grant_release_access(spark, folder, registry, requests)
    return tables.select(
        "project_name",
        "start_time",
        "schema_name",
        "table_name",
        nm.resource_name(F.col("schema_name"), F.col("table_name")).alias("resource_name"),
        nm.group_name(F.col("project_name")).alias("group_name"),
    )


def publish_sql_release(spark: SparkSession, folder: str, log_dir: str | None = None) -> DataFrame:
    return publish_sql_releases(spark, folder, open_registry(spark, folder, log_dir))


PUBLISH_SQL_RELEASE_SQL = RELEASE_TABLES_SQL.replace(
    "SELECT DISTINCT rel.project_name, rel.start_time, t.table_schema AS schema_name, t.table_name",
    "SELECT DISTINCT rel.project_name, rel.start_time, t.table_schema AS schema_name, t.table_name, "
    "'tre_postgresql_' || t.table_schema || '_' || t.table_name AS resource_name, "
    "rel.project_name || '_group' AS group_name",
)


AUDIT_PROJECT_GRANTS_SQL = RELEASE_TABLES_SQL.replace(
    "SELECT DISTINCT rel.project_name, rel.start_time, t.table_schema AS schema_name, t.table_name\n"
    "FROM rel JOIN t\n"
    "  ON starts_with(lower(t.table_schema), lower(rel.project_name) || '_' || lower(rel.start_time) || '_')\n",
    """, rt AS (
  SELECT DISTINCT rel.project_name, t.table_schema, t.table_name
  FROM rel JOIN t
    ON starts_with(lower(t.table_schema), lower(rel.project_name) || '_' || lower(rel.start_time) || '_')
), p AS (SELECT DISTINCT project_name, project_name || '_group' AS g FROM rt)
SELECT p.project_name,
  EXISTS (SELECT 1 FROM registry_grants x WHERE x.kind = 'project' AND x.object = p.project_name) AS has_project,
  EXISTS (SELECT 1 FROM registry_grants x WHERE x.kind = 'group' AND x.object = p.g) AS has_group,
  EXISTS (SELECT 1 FROM registry_grants x WHERE x.kind = 'member' AND x.object = p.g) AS has_member,
  EXISTS (SELECT 1 FROM registry_grants x WHERE x.kind = 'datashield' AND x.subject = p.g AND x.permission = 'use') AS has_use,
  EXISTS (SELECT 1 FROM registry_grants x WHERE x.kind = 'resources' AND x.subject = p.g
          AND x.object = p.project_name AND x.permission = 'view') AS has_view,
  (SELECT count(DISTINCT 'tre_postgresql_' || rt.table_schema || '_' || rt.table_name) FROM rt
    WHERE rt.project_name = p.project_name AND NOT EXISTS (
      SELECT 1 FROM registry_resources r WHERE r.project_name = p.project_name
        AND r.resource_name = 'tre_postgresql_' || rt.table_schema || '_' || rt.table_name)) AS missing_resources
FROM p
""",
)


def orphan_release_schemas(spark: SparkSession, folder: str) -> DataFrame:
    return acc.orphan_release_schemas(_requests(spark, folder), read_table(spark, folder, "source_tables"), DESTINATION_SERVER)


ORPHAN_RELEASE_SCHEMAS_SQL = f"""
WITH base AS (
  SELECT DISTINCT table_schema, table_name FROM source_tables
  WHERE server = '{DESTINATION_SERVER}' AND table_type = 'BASE TABLE'
    AND table_schema NOT IN ('information_schema', 'pg_catalog', 'pg_toast', 'cron')
), claimed AS (
  SELECT DISTINCT schema_name FROM ({RELEASE_TABLES_SQL})
)
SELECT table_schema AS schema_name, count(*) AS tables FROM base
WHERE table_schema NOT IN (SELECT schema_name FROM claimed)
GROUP BY table_schema
"""
