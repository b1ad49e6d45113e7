"""Audits of releases: progress, storage volume, disclosed columns and re-identification risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from egress.functions.paths import parse_release_paths
from egress.operators.access import destination_tables, wanted_resources

RELEASED = ["project_name", "start_time"]
# Attributes of a person that others may know, by name.
QUASI_IDENTIFIERS = ["age", "birth_year", "consent", "postcode", "sex"]

# A record's line break lies outside quotes; doubled quotes close and open a quoted part.
_FIRST_RECORD = r'\A([^"\n]*+(?:"[^"]*+"[^"\n]*+)*+(?:"[^"]*+)?)'
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
_CSV_PATH = r"(?s)\A([^/]+)/(.+?)(?:\.[0-9]{5})?\.csv\z"


def _zone_count(zone: str) -> Column:
    return F.count(F.when(F.col("zone") == zone, 1))


def utc_month(instant: Column) -> Column:
    """First day of an instant's month in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(instant) / 86_400).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "month")


def release_volume_by_month(listing: DataFrame) -> DataFrame:
    """Files and bytes per root, project and month of change, for each zone."""
    files = parse_release_paths(
        listing.select("path", utc_month(F.col("modified_at")).alias("month"), F.length("content").alias("bytes"))
    )
    size = lambda zone: F.coalesce(F.sum(F.when(F.col("zone") == zone, F.col("bytes"))), F.lit(0)).cast("bigint")
    return files.groupBy("root", "project", "month").agg(
        _zone_count("staging").alias("staged_files"),
        size("staging").alias("staged_bytes"),
        _zone_count("production").alias("published_files"),
        size("production").alias("published_bytes"),
    )


def release_progress(
    requests: DataFrame, listing: DataFrame, source_tables: DataFrame, resources: DataFrame, destination_server: str
) -> DataFrame:
    """How far each requested release has got, over files and SQL tables alike."""
    releases = requests.groupBy(*RELEASED).agg(
        F.min("submitted_at").alias("first_submitted"), F.countDistinct("request_id").alias("requests")
    )
    files = (
        parse_release_paths(listing.select("path"))
        .groupBy(F.col("project").alias("project_name"), "start_time")
        .agg(_zone_count("staging").alias("staged_files"), _zone_count("production").alias("published_files"))
    )
    loaded = destination_tables(releases.select(*RELEASED), source_tables, destination_server)
    names = wanted_resources(loaded, "start_time")
    known = resources.select("project_name", "resource_name").distinct().withColumn("known", F.lit(1))
    tables = (
        names.join(known, ["project_name", "resource_name"], "left")
        .groupBy(*RELEASED)
        .agg(F.count(F.lit(1)).alias("loaded_tables"), F.count("known").alias("registered_tables"))
    )
    counts = ["staged_files", "published_files", "loaded_tables", "registered_tables"]
    found = releases.join(files, RELEASED, "left").join(tables, RELEASED, "left").fillna(0, counts)
    done = F.col("published_files") + F.col("registered_tables")
    waiting = F.col("staged_files") + F.col("loaded_tables") - F.col("registered_tables")
    stage = (
        F.when((done == 0) & (waiting == 0), "requested")
        .when(done == 0, "packaged")
        .when(waiting == 0, "published")
        .otherwise("partly published")
    )
    return found.select(*RELEASED, "first_submitted", "requests", *counts, stage.alias("stage"))


def csv_header(content: Column) -> Column:
    """Column names in the first record of a CSV file's bytes, however long; none for an empty one."""
    record = F.regexp_replace(F.regexp_extract(content.cast("string"), _FIRST_RECORD, 1), r"\r\z", "")
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(1))
    plain = lambda f: F.when(
        f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.char_length(f) - 2), F.lit('""'), F.lit('"'))
    ).otherwise(f)
    return F.when(record != "", F.transform(fields, plain))


def audit_released_columns(files: DataFrame, requests: DataFrame) -> DataFrame:
    """Columns in the header of a staged or published CSV file that no package request of its release names."""
    headers = parse_release_paths(files.select("path", F.explode(csv_header(F.col("content"))).alias("column_name")))
    headers = headers.where(F.col("relative").rlike(_CSV_PATH)).select(
        "root",
        "zone",
        "project",
        "start_time",
        "file_path",
        "column_name",
        F.regexp_extract("relative", _CSV_PATH, 1).alias("schema_name"),
        F.regexp_extract("relative", _CSV_PATH, 2).alias("table_name"),
    )
    asked = requests.where("kind = 'package'").select(
        F.lower("destination_name").alias("root"),
        F.col("project_name").alias("project"),
        "start_time",
        "schema_name",
        "table_name",
        "column_name",
    )
    key = asked.columns
    return headers.join(asked.distinct(), key, "left_anti").select(
        "root", "zone", "project", "start_time", "file_path", "column_name"
    ).distinct()


def reidentification_risk(requests: DataFrame, persons: DataFrame, schema: str, table: str) -> DataFrame:
    """How many persons each package request's attributes single out.

    Persons are counted once per combination of all attributes; each set of
    attributes that some request names is then grouped from those counts.
    """
    column = F.col("column_name")
    asked = (
        requests.where((F.col("kind") == "package") & (F.col("schema_name") == schema) & (F.col("table_name") == table))
        .groupBy("request_id")
        .agg(F.sort_array(F.collect_set(F.when(column.isin(QUASI_IDENTIFIERS), column))).alias("attributes"))
    )
    # As grouping_id() has it: one bit per attribute, first one highest, set where it is left out.
    left_out = sum(
        F.when(F.array_contains("attributes", a), 0).otherwise(1 << bit)
        for bit, a in enumerate(reversed(QUASI_IDENTIFIERS))
    )
    sets = [r["attributes"] for r in asked.select("attributes").distinct().collect()]  # at most one per subset
    groups = (
        persons.groupBy(*QUASI_IDENTIFIERS)
        .agg(F.count(F.lit(1)).alias("persons"))
        .groupingSets([[F.col(a) for a in names] for names in sets] or [[]], *QUASI_IDENTIFIERS)
        .agg(F.grouping_id().alias("left_out"), F.sum("persons").alias("persons"))
    )
    figures = groups.groupBy("left_out").agg(
        F.sum("persons").alias("persons"),
        F.count(F.when(F.col("persons") == 1, 1)).alias("unique_persons"),
        F.min("persons").alias("smallest_group"),
    )
    return (
        asked.withColumn("left_out", left_out.cast("bigint"))
        .join(figures, "left_out", "left")
        .fillna(0, ["persons", "unique_persons"])
        .select("request_id", "attributes", "persons", "unique_persons", "smallest_group")
    )


def user_access(grants: DataFrame, resources: DataFrame, base_tables: DataFrame) -> DataFrame:
    """``user_name, group_name, project_name, resource_name, table_exists`` for every resource a user can read.

    A group opens a project to its members when it may use the data service and
    view the project's resources. Names are compared exactly.
    """
    members = grants.where("kind = 'member' and subject is not null").select(
        F.col("subject").alias("user_name"), F.col("object").alias("group_name")
    )
    using = grants.where("kind = 'datashield' and permission = 'use'").select(F.col("subject").alias("group_name"))
    viewing = grants.where("kind = 'resources' and permission = 'view'").select(
        F.col("subject").alias("group_name"), F.col("object").alias("project_name")
    )
    named = F.concat(F.lit("tre_postgresql_"), "schema_name", F.lit("_"), "table_name").alias("resource_name")
    tables = base_tables.select(named, F.lit(True).alias("table_exists")).distinct()
    return (
        members.distinct()
        .join(using, "group_name", "left_semi")
        .join(viewing.distinct(), "group_name")
        .join(resources.select("project_name", "resource_name").distinct(), "project_name")
        .join(tables, "resource_name", "left")
        .select("user_name", "group_name", "project_name", "resource_name", F.coalesce("table_exists", F.lit(False)).alias("table_exists"))
    )
