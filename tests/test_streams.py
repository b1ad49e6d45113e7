"""Streams equal their batch jobs, with records split over files and a restart midway."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import Counter

import pyarrow.parquet as pq

from egress.operators import loads as ld
from egress.session import new_work_dir, to_local_path
from egress.sources.tables import read_table, table_path
from egress.streaming import jobs, upsert
from egress.streaming.upsert import UpsertTable
from tests.oracle import normalise


def _rows(df):
    return Counter(tuple(normalise(x) for x in r) for r in df.collect())


def _split(src: str, dest: str, parts: int, reverse: bool = True):
    """Write ``src`` as several files, later rows first, to arrive out of order."""
    import os

    table = pq.read_table(src)
    n = table.num_rows
    step = max(1, -(-n // parts))
    os.makedirs(dest, exist_ok=True)
    chunks = [table.slice(i, step) for i in range(0, n, step)]
    if reverse:
        chunks = chunks[::-1]
    for i, c in enumerate(chunks):
        pq.write_table(c, f"{dest}/part-{i:03d}.parquet")


def test_load_status_with_restart(spark, odd):
    work = to_local_path(new_work_dir(spark, "stream-test"))
    src = f"{work}/in"
    _split(table_path(odd, "load_jobs"), src, 4)
    schema = read_table(spark, odd, "load_jobs").schema
    table = UpsertTable(spark, f"{work}/table", ld.LOAD_GROUP)
    for _ in range(2):
        q = jobs.run_load_status(jobs.file_stream(spark, src, schema, files_per_trigger=1), table, f"{work}/cp")
        q.awaitTermination()
    got = table.current(jobs.LOAD_STATUS_SCHEMA)
    assert _rows(got) == _rows(ld.latest_load_status(read_table(spark, odd, "load_jobs")))


def test_readers_start_from_the_newest_snapshot(spark, monkeypatch):
    monkeypatch.setattr(upsert, "SNAPSHOT_EVERY", 3)
    schema = "k int, v int"
    table = UpsertTable(spark, new_work_dir(spark, "snapshots"), ["k"])
    for batch in range(5):
        rows = spark.createDataFrame([(batch % 2, batch), (10 + batch, batch)], schema)
        # Batch 4 also decides key 11, which thereby becomes empty.
        keys = spark.createDataFrame([(0,), (14,), (11,)], "k int") if batch == 4 else None
        table.write_batch(rows, batch, keys)
    got = table.current(schema)
    assert sorted(tuple(r) for r in got.collect()) == [(0, 4), (1, 3), (10, 0), (12, 2), (13, 3), (14, 4)]
    read = got.inputFiles()
    assert any("/snapshots/batch=2/" in f for f in read)
    assert not any(f"/batch={b}/" in f for f in read for b in (0, 1))


def test_readers_of_few_values_skip_the_rest_of_a_snapshot(spark, monkeypatch):
    monkeypatch.setattr(upsert, "SNAPSHOT_EVERY", 2)
    schema = "line int, request int"
    table = UpsertTable(spark, new_work_dir(spark, "sorted"), ["line"], sort_by="request")
    for batch in range(3):
        lines = spark.range(batch * 500, batch * 500 + 500).selectExpr("int(id) AS line", "int(id % 100) AS request")
        table.write_batch(lines, batch)
    for wanted in ([7, 9], [None], []):
        only = spark.createDataFrame([(w,) for w in wanted], "request int")
        got = table.current(schema, only=only)
        assert sorted(r["line"] for r in got.collect()) == [n for n in range(1_500) if n % 100 in wanted]
    plan = table.current(schema, only=spark.createDataFrame([(7,), (9,)], "request int"))._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(request,7), LessThanOrEqual(request,9)" in plan


def test_a_late_older_version_does_not_replace_a_newer_one(spark):
    work = to_local_path(new_work_dir(spark, "late-test"))
    schema = "path string, modified_at timestamp, content binary"
    path = "/mnt/core/production/P1/20240101_000000/data/outputs/a.csv"
    table = UpsertTable(spark, f"{work}/table", jobs.RELEASE_FILE)
    for day, content in ((2, b"newer"), (1, b"older"), (2, b"newer")):
        row = spark.createDataFrame([(path, dt.datetime(2024, 1, day), content)], schema)
        row.coalesce(1).write.mode("append").parquet(f"{work}/in")
        jobs.run_production_manifest(jobs.file_stream(spark, f"{work}/in", schema), table, f"{work}/cp").awaitTermination()
    assert [r["total_bytes"] for r in table.current(jobs.MANIFEST_SCHEMA).collect()] == [5]
    assert [r["hash_value"] for r in table.current(jobs.MANIFEST_SCHEMA).collect()] == [hashlib.sha512(b"newer").hexdigest()]
