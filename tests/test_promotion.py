"""File-store promotion: copy, verify, clear; retries and reruns are safe."""

from __future__ import annotations

import datetime as dt

import pytest

from egress.operators import files as fo
from egress.session import new_work_dir, store_list
from egress.sources.filestore import FileStore

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Made-up file tree: nested, empty, underscore-named and stray files, and a
# production file left by an earlier release.
FILES = [
    ("/mnt/core/staging/P1/20240101_000000/data/outputs/s/a.csv", b"id\n1\n"),
    ("/mnt/core/staging/P1/20240101_000000/data/outputs/s/deep/b.csv", b""),
    ("/mnt/core/staging/P1/20240101_000000/data/outputs/_x.csv", b"x"),
    ("/mnt/core/staging/P1/20240101_000000/data/outputs/notes.txt", b"n"),
    ("/mnt/core/production/P1/20240101_000000/data/outputs/old.csv", b"old"),
    ("/mnt/core/production/P2/20240102_000000/data/outputs/s/a.csv", b"same"),
    ("/mnt/core/staging/P2/20240102_000000/data/outputs/s/a.csv", b"same"),
    ("/mnt/core/staging/P2/20240102_000000/data/outputs/s/c.csv", b"new"),
    ("/mnt/north/production/P3/20240103_000000/data/outputs/z.csv", b"z"),
]


@pytest.fixture()
def store(spark):
    base = spark.createDataFrame([(p, T0, c) for p, c in FILES], "path string, modified_at timestamp, content binary")
    return FileStore(spark, base, new_work_dir(spark, "store-test"))


def _paths(df):
    return sorted(r["path"] for r in df.select("path").collect())


def test_diff_and_stale(spark, store):
    listing = store.listing()
    diff = {(r["project"], r["file_path"]): r["status"] for r in fo.diff_staging_production(listing).collect()}
    assert diff[("P2", "data/outputs/s/a.csv")] == "same"
    assert diff[("P1", "data/outputs/old.csv")] == "production_only"
    stale = [(r["project"], r["file_path"]) for r in fo.stale_production_files(listing).collect()]
    assert stale == [("P1", "data/outputs/old.csv")]


def test_only_digests_are_shuffled(spark, store):
    releases = store_list(fo.staged_releases(store.listing()), "test-releases")
    staging, production = (
        store.listing(lambda files, zone=zone: fo.with_digest(fo.files_of(files, zone, releases)))
        for zone in ("staging", "production")
    )
    exchanges = []

    def visit(node):
        if "ShuffleExchange" in node.getClass().getSimpleName():
            exchanges.append(node.output().mkString(","))
        for i in range(node.children().size()):
            visit(node.children().apply(i))

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        visit(fo.promotion_plan(staging, production)._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert any("hash_value" in e for e in exchanges)
    assert not any("content" in e for e in exchanges)
