"""Releases with pseudonyms: what links, what does not, and where secrets may not appear."""

from __future__ import annotations

import hashlib
import hmac
import os

import pytest

from egress.operators.pseudonyms import pseudonymise
from egress.plans.pseudonymised import linkage_report, package_pseudonymised_research
from egress.sources.tables import read_table

# Secrets made up for these tests.
SECRETS = {"Pr0demo": b"first made-up secret", "Pr1demo": b"other made-up secret"}


def ref(project, key):
    message = f"{project}\0{key}".encode()
    return None if key is None else hmac.new(SECRETS[project], message, hashlib.sha256).hexdigest()


def test_secret_stays_out_of_plans_and_short_ones_are_refused(spark):
    df = pseudonymise(spark.range(5).toDF("k"), "k", "ref", SECRETS["Pr0demo"], "Pr0demo")
    plan = df._jdf.queryExecution().toString()
    assert "made-up" not in plan and SECRETS["Pr0demo"].hex() not in plan.lower()
    with pytest.raises(ValueError) as refused:
        pseudonymise(spark.range(5).toDF("k"), "k", "ref", b"too short", "Pr0demo")
    assert "too short" not in str(refused.value)


def test_projects_with_one_secret_share_no_pseudonym(spark):
    refs = [pseudonymise(spark.range(50).toDF("k"), "k", "ref", b"one made-up secret", p).collect() for p in ("a", "b")]
    assert len({r["ref"] for rows in refs for r in rows}) == 100


def test_shared_pseudonyms_would_be_counted(spark):
    rows = [("a", "t", "x"), ("a", "t", "x"), ("a", "u", "x"), ("b", "t", "x"), ("b", "t", None), ("a", "t", None), ("a", "t", "y")]
    report = linkage_report(spark.createDataFrame(rows, "project_name string, table_name string, person_ref string"))
    assert {tuple(r) for r in report.collect()} == {("a", "t", 4, 2, 2, 1), ("a", "u", 1, 1, 1, 1), ("b", "t", 2, 1, 0, 1)}
