"""Package research data for several projects, each with its own pseudonyms for persons."""

from __future__ import annotations

import secrets
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from egress.operators.conform import ColumnPlan
from egress.operators.pseudonyms import pseudonymise
from egress.plans.deployment import RESEARCH_SCHEMA, RESEARCH_SERVER
from egress.plans.package import PackageRequest, TableRequest, check_columns, column_plans, package_release, release_dirs
from egress.plans.research import RESEARCH_RELEASE, folder_reader, research_catalog
from egress.session import materialize, new_work_dir
from egress.sinks.csv import read_csv
from egress.sources import hadoop_fs

PERSON_KEY, PERSON_REF = "person_key", "person_ref"
PROJECTS = ("Pr0demo", "Pr1demo")
TABLES = (
    TableRequest("study_records", (PERSON_KEY, "site_code", "recorded_at", "amount")),
    TableRequest("study_persons", (PERSON_KEY, "birth_year", "sex")),
)


def linkage_report(refs: DataFrame) -> DataFrame:
    """How persons link within a project and between projects, from one row per released row.

    ``refs`` has ``project_name, table_name, person_ref``. Rows of one person are
    counted before anything is compared, so a person with very many rows costs no more.
    """
    counted = refs.groupBy("project_name", "table_name", PERSON_REF).agg(F.count(F.lit(1)).alias("n"))
    place = F.struct("project_name", "table_name", "n")
    places = counted.groupBy(PERSON_REF).agg(F.collect_list(place).alias("places"))
    here, known = F.col("here"), F.col(PERSON_REF).isNotNull()
    linked = F.exists("places", lambda p: (p["project_name"] == here["project_name"]) & (p["table_name"] != here["table_name"]))
    shared = F.exists("places", lambda p: p["project_name"] != here["project_name"])
    return (
        places.select(PERSON_REF, "places", F.explode("places").alias("here"))
        .groupBy("here.project_name", "here.table_name")
        .agg(
            F.sum("here.n").alias("rows"),
            F.count_if(known).alias("persons"),
            F.sum(F.when(known & linked, here["n"]).otherwise(0)).alias("linked_rows"),
            F.count_if(known & shared).alias("shared_refs"),
        )
    )


def package_pseudonymised_research(
    spark: SparkSession,
    folder: str,
    project_secrets: Mapping[str, bytes] | None = None,
    release_root: str | None = None,
    tables: Sequence[TableRequest] = TABLES,
) -> DataFrame:
    """Stage the research tables as CSV for each project, with ``person_ref`` in place of ``person_key``.

    ``project_secrets`` names the projects and their secrets; the same secret gives
    the same pseudonyms in every run. By default two projects get new random secrets,
    which nobody keeps, so their pseudonyms match no other run. Secrets are written nowhere.

    Returns, per project and table, what the staged files hold: ``rows``; ``persons``;
    ``linked_rows``, whose person is also in the project's other tables; ``shared_refs``,
    pseudonyms that another project has too (always 0).
    """
    project_secrets = project_secrets or {project: secrets.token_bytes(32) for project in PROJECTS}
    root = hadoop_fs.qualify(spark, release_root or new_work_dir(spark, "pseudonymised"))
    plans = column_plans(research_catalog(spark, folder), RESEARCH_SERVER, RESEARCH_SCHEMA, tables)
    check_columns(plans, tables)
    plans = {table: {**columns, PERSON_REF: ColumnPlan(PERSON_REF, "string")} for table, columns in plans.items()}
    asked = {t.name: t.columns for t in tables}
    released = tuple(TableRequest(t.name, tuple(PERSON_REF if c == PERSON_KEY else c for c in t.columns)) for t in tables)
    source = folder_reader(spark, folder)

    refs = []
    for project, secret in project_secrets.items():

        def read(schema: str, table: str) -> DataFrame:
            return pseudonymise(source(schema, table).select(*asked[table]), PERSON_KEY, PERSON_REF, secret, project)

        request = PackageRequest(project, RESEARCH_RELEASE.start_time, RESEARCH_SCHEMA, released)
        outputs = f"{release_dirs(root, request, '')['staging']}/data/outputs"
        for staged in package_release(spark, request, read, None, RESEARCH_SERVER, root, plans=plans):
            schema = read(RESEARCH_SCHEMA, staged.table_name).schema
            files = reduce(DataFrame.unionAll, [read_csv(spark, f"{outputs}/{f}", schema).select(PERSON_REF) for f in staged.files])
            refs.append(files.select(F.lit(project).alias("project_name"), F.lit(staged.table_name).alias("table_name"), PERSON_REF))
    report = linkage_report(reduce(DataFrame.unionAll, refs))
    names = spark.createDataFrame([(p, t.name) for p in project_secrets for t in tables], "project_name string, table_name string")
    return materialize(spark, names.join(report, ["project_name", "table_name"], "left").fillna(0))
