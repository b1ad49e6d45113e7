"""Packaging: checked before writing, exact columns, lossless values, rerun replaces."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from egress.operators.conform import MissingColumnsError
from egress.plans import staging
from egress.plans.package import InvalidRequestError, PackageRequest, TableRequest
from egress.plans.research import RESEARCH_RELEASE, typed_research_table
from egress.sources.tables import read_table


def _root(spark):
    return staging._release_root(spark)


def test_uuid_lower_and_empty_text_kept(spark, odd):
    typed = typed_research_table(spark, odd, "study_records")
    src = read_table(spark, odd, "study_records")
    assert typed.where(F.col("record_uuid") != F.lower("record_uuid")).count() == 0
    assert typed.where(F.col("note") == "").count() == src.where(F.col("note") == "").count()


def test_unsafe_names_are_refused(spark, odd):
    # Made-up project name that tries to leave the staging folder.
    bad = PackageRequest("../Pr0demo", "20250105_120000", "research", (TableRequest("study_persons", ("person_key",)),))
    with pytest.raises(InvalidRequestError):
        staging._package(spark, odd, bad, _root(spark))


def test_rerun_replaces_and_drops_tables(spark, sf0001):
    df = staging.sink_replace(spark, sf0001)
    assert [tuple(r) for r in df.collect()] == [("data/outputs/research/study_persons.csv", "person_key")]


def test_unrequested_columns_never_reach_the_scan(spark, sf0001):
    typed = typed_research_table(spark, sf0001, "study_persons")
    plan = typed._jdf.queryExecution().executedPlan().toString()
    read_schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert read_schema == "struct<person_key:bigint,person_id:string,age:bigint>"
    for hidden in ("postcode", "birth_year", "sex", "consent", "updated_at"):
        assert hidden not in read_schema
