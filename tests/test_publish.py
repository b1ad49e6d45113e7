"""Publishing every request equals handling them one by one in submission order."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest

from egress.plans import access, publish
from tests.conftest import data_root

SAFE = re.compile(r"[A-Za-z0-9_-]+\Z")
PATH = re.compile(r"(?s)^/+[^/]+/([^/]+)/(staging|production)/([^/]+)/([^/]+)/data/outputs/(.+)\Z")


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _first(lines, field):
    vals = [(ln["line_id"], ln[field]) for ln in lines if ln[field] is not None]
    return min(vals)[1] if vals else None


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_publish_dataset_brute_force(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    zones = {}
    for f in _rows(folder, "store_files"):
        m = PATH.match(f["path"])
        if m:
            root, zone, project, start, rel = m.groups()
            zones.setdefault((root, project, start), {"staging": set(), "production": set()})[zone].add(rel)
    sql_counts = {}
    for r in access.release_tables(spark, folder).collect():
        key = (r["project_name"], r["start_time"])
        sql_counts[key] = sql_counts.get(key, 0) + 1
    by_req = {}
    for ln in _rows(folder, "release_requests"):
        if ln["kind"] == "publish":
            by_req.setdefault(ln["request_id"], []).append(ln)
    heads = []
    for rid, lines in by_req.items():
        heads.append((_first(lines, "submitted_at"), rid, {f: _first(lines, f) for f in
                      ("project_name", "start_time", "destination_type", "destination_name")}))
    expected = {}
    for _, rid, h in sorted(heads, key=lambda x: (x[0], x[1])):
        dest = (h["destination_type"] or "").lower()
        if dest not in ("filestore", "postgresql"):
            expected[rid] = ("rejected", None, "unsupported destination")
        elif not (SAFE.match(h["project_name"] or "") and SAFE.match(h["start_time"] or "")):
            expected[rid] = ("rejected", None, "invalid name")
        elif dest == "postgresql":
            expected[rid] = ("sql", sql_counts.get((h["project_name"], h["start_time"]), 0), None)
        else:
            rel = ((h["destination_name"] or "").lower(), h["project_name"], h["start_time"])
            z = zones.get(rel)
            if not z or not z["staging"]:
                expected[rid] = ("files", None, "empty staging")
            else:
                z["production"] |= z["staging"]
                z["staging"] = set()
                expected[rid] = ("files", len(z["production"]), None)
    got = {r["request_id"]: (r["route"], r["items"], r["error"]) for r in publish.publish_dataset(spark, folder).collect()}
    assert got == expected


def test_refused_requests_gain_no_access_and_files_get_a_manifest(spark, tmp_path):
    """Made-up requests: one SQL release with an unsafe name, one accepted, and one file release."""
    folder = os.path.join(data_root(), "sf0.001")
    made = tmp_path / "tables"
    made.mkdir()
    for name in ("source_tables", "registry_resources", "registry_grants"):
        os.symlink(os.path.join(folder, f"{name}.parquet"), made / f"{name}.parquet")
    requests = spark.createDataFrame(
        [
            (1, 1, "publish", "Pr 0", "20250101_000000", "postgresql", None, 1),
            (2, 2, "publish", "Ok-0\n", "20250101_000000", "postgresql", None, 2),
            (3, 3, "publish", "Ok-1", "20250101_000000", "postgresql", None, 3),
            (4, 4, "publish", "Ok-2", "20250101_000000", "filestore", "CORE", 4),
        ],
        "line_id long, request_id long, kind string, project_name string, start_time string, "
        "destination_type string, destination_name string, submitted_at int",
    )
    requests.write.parquet(str(made / "release_requests.parquet"))
    base = "/mnt/core/{}/Ok-2/20250101_000000/data/outputs/research/{}"
    files = [(1, base.format("staging", "a\nb.csv"), b"a"), (2, base.format("production", "old.csv"), b"b")]
    spark.createDataFrame(files, "file_uid long, path string, content binary").selectExpr(
        "file_uid", "path", "timestamp'2025-01-01' AS modified_at", "content"
    ).write.parquet(str(made / "store_files.parquet"))
    registry, manifests = str(tmp_path / "registry"), str(tmp_path / "manifests")
    rows = {r["request_id"]: r for r in publish.publish_dataset(spark, str(made), registry, manifests).collect()}
    assert [rows[k]["error"] for k in (1, 2, 3, 4)] == ["invalid name", "invalid name", None, None]
    grants = access.open_registry(spark, str(made), registry).grants()
    assert {r["object"] for r in grants.where("object like 'Pr 0%' or object like 'Ok%'").collect()} <= {"Ok-1", "Ok-1_group"}
    names = {r["file_path"] for r in spark.read.parquet(manifests).collect()}
    assert names == {"data/outputs/research/a\nb.csv", "data/outputs/research/old.csv"} and rows[4]["items"] == 2
