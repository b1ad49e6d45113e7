"""Laws for jobs whose results are checked by brute force or by their stated bounds."""

from __future__ import annotations

import hashlib
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from egress.plans import research, staging
from egress.session import to_local_path
from tests.conftest import data_root

PATH = re.compile(r"(?s)^/+[^/]+/([^/]+)/(staging|production)/([^/]+)/([^/]+)/data/outputs/(.+)\Z")


def _store(folder):
    out = {}
    for f in pq.read_table(os.path.join(folder, "store_files.parquet")).to_pylist():
        m = PATH.match(f["path"])
        if m:
            root, zone, project, start, rel = m.groups()
            out.setdefault((root, project, start), {"staging": {}, "production": {}})[zone][rel] = f["content"]
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_row_size_estimate_within_ten_percent_of_written_rows(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    est = research.estimate_file_rotation(spark, folder).first()
    root = staging._release_root(spark)
    staging._package(spark, folder, research.RESEARCH_RELEASE, root)
    path = f"{staging.outputs_dir(root, research.RESEARCH_RELEASE)}/research/study_records.csv"
    with open(to_local_path(path), "rb") as f:
        data = f.read()
    header = data.index(b"\n") + 1
    rows = research.read_table(spark, folder, "study_records").count()
    true_mean = (len(data) - header) / rows
    assert abs(est["avg_row_bytes"] - true_mean) <= 0.1 * true_mean
    assert est["rows_per_file"] == math.floor(104857600 / est["avg_row_bytes"])


def test_key_estimates_within_five_percent(spark, sf001):
    for r in research.approx_key_uniqueness(spark, sf001).collect():
        key = research.KEYS[r["table_name"]][0]
        t = research.read_table(spark, sf001, r["table_name"], [key])
        exact = t.distinct().count()
        assert r["rows"] == t.count()
        assert abs(r["distinct_keys_est"] - exact) <= 0.05 * exact


def test_record_pieces_cover_all_rows(spark, sf001):
    pieces = sorted(research.plan_extract_ranges(spark, sf001).collect(), key=lambda p: p["piece"])
    rows = research.read_table(spark, sf001, "study_records").count()
    assert sum(p["rows"] for p in pieces) == rows
    assert pieces[-1]["upper"] is None and abs(len(pieces) - math.ceil(rows / 200_000)) <= 1


def test_rotated_report_counts_every_row(spark, sf001):
    rep = staging.sink_rotated(spark, sf001).collect()
    assert [r["relative_path"] for r in rep] == ["data/outputs/research/study_records.csv"]
    assert rep[0]["rows"] == research.read_table(spark, sf001, "study_records").count()
