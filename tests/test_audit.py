"""Audits against plain Python versions, on regular, odd and made-up tables."""

from __future__ import annotations

import csv
import io
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from egress.operators import audit
from egress.plans import audit as jobs
from egress.sources.tables import read_table


def test_csv_header_of_odd_records(spark):
    # Made-up files: quotes, commas and line breaks in names, blank names and a very long header.
    long = ",".join(f'"c""{i}"' for i in range(30_000))
    files = ["", "\n1\n", "a,b\r\n1,2", ",a,\n", '"x, y","line\nbreak","q""q",""\n"1"', "é", long + "\n1", '"one"']
    rows = spark.createDataFrame([(i, f.encode()) for i, f in enumerate(files)], "i int, content binary")
    got = {r["i"]: r["names"] or [] for r in rows.select("i", audit.csv_header(F.col("content")).alias("names")).collect()}
    for i, f in enumerate(files):
        assert got[i] == next(csv.reader(io.StringIO(f, newline="")), []), f[:40]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_released_columns(spark, folder, request):
    folder = request.getfixturevalue(folder)
    lines = read_table(spark, folder, "release_requests").where("kind = 'package'").collect()
    asked = {
        ((r.destination_name or "").lower(), r.project_name, r.start_time, r.schema_name, r.table_name, r.column_name)
        for r in lines
    }
    want = set()
    for r in read_table(spark, folder, "release_csvs").collect():
        _, _, root, zone, project, start, _, _, schema, name = r.path.split("/", 9)
        table = re.sub(r"(\.\d{5})?\.csv$", "", name)
        for c in next(csv.reader(io.StringIO(bytes(r.content).decode(), newline="")), []):
            if (root, project, start, schema, table, c) not in asked:
                want.add((root, zone, project, start, f"data/outputs/{schema}/{name}", c))
    got = [tuple(r) for r in jobs.audit_released_columns(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reidentification_risk(spark, folder, request):
    folder = request.getfixturevalue(folder)
    persons = read_table(spark, folder, "study_persons").collect()
    asked: dict[int, set] = {}
    for r in read_table(spark, folder, "release_requests").collect():
        if (r.kind, r.schema_name, r.table_name) == ("package", "research", "study_persons"):
            asked.setdefault(r.request_id, set()).update({r.column_name} & set(audit.QUASI_IDENTIFIERS))
    want = set()
    for request_id, names in asked.items():
        sizes = Counter(tuple(p[n] for n in sorted(names)) for p in persons).values()
        want.add((request_id, tuple(sorted(names)), len(persons), sum(s == 1 for s in sizes), min(sizes)))
    got = [(r[0], tuple(r[1]), *r[2:]) for r in jobs.reidentification_risk(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want and want


def test_reidentification_risk_without_persons(spark, sf001):
    nobody = read_table(spark, sf001, "study_persons").limit(0)
    found = audit.reidentification_risk(read_table(spark, sf001, "release_requests"), nobody, "research", "study_persons")
    assert {tuple(r)[2:] for r in found.collect()} == {(0, 0, None)}


def _same_value(v):
    """A value in a form that is equal for equal values only, NaN and signed zeros included."""
    if isinstance(v, float):
        return "nan" if v != v else v + 0.0
    return tuple(v) if isinstance(v, list) else v


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profile_matches_counting_values(spark, folder, request):
    import pyarrow.parquet as pq

    folder = request.getfixturevalue(folder)
    want = set()
    for table in ("study_records", "study_persons"):
        data = pq.read_table(f"{folder}/{table}.parquet")
        for name in data.column_names:
            values = data.column(name).to_pylist()
            counts = Counter(_same_value(v) for v in values if v is not None)
            single = sum(n == 1 for n in counts.values())
            want.add((table, name, len(values), values.count(None), len(counts), single, max(counts.values(), default=0)))
    assert {tuple(r) for r in jobs.profile_research_data(spark, folder).collect()} == want


def test_profile_of_odd_values(spark):
    from egress.operators.profile import profile_columns

    # Made-up values: signed zeros, NaN, lists with nulls, long texts, an empty table.
    rows = [(0.0, ["a", None], "x" * 90), (-0.0, ["a"], "x" * 90), (float("nan"), [], ""), (float("nan"), ["a", None], None)]
    df = spark.createDataFrame(rows, "d double, l array<string>, t string")
    got = {r["column_name"]: tuple(r)[1:] for r in profile_columns(df).collect()}
    assert got == {"d": (4, 0, 2, 0, 2), "l": (4, 0, 3, 2, 2), "t": (4, 1, 2, 1, 2)}
    assert {tuple(r)[1:] for r in profile_columns(df.limit(0)).collect()} == {(0,) * 5}
