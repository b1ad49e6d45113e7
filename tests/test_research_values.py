"""Research checks and typed outputs against values counted straight from the source files."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from egress.plans import research, staging
from egress.plans.deployment import RESEARCH_SERVER

TYPES = {
    "study_records": "record_id:bigint site_code:string recorded_at:timestamp recorded_local:timestamp_ntz amount:decimal(18,4) "
    "measure:double note:string tags:array<string> attributes:string blob:binary record_uuid:string flag:boolean unused:int",
    "study_persons": "person_key:bigint person_id:string age:bigint",
}
COLUMNS = {table: [c.split(":")[0] for c in types.split()] for table, types in TYPES.items()}


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet")


def test_not_null_columns_are_counted(spark, folder):
    declared = {
        (c["table_name"], c["column_name"])
        for c in _table(folder, "source_columns").to_pylist()
        if (c["server"], c["table_schema"], c["is_nullable"]) == (RESEARCH_SERVER, "research", "NO")
    }
    want = {(t, c, _table(folder, t).column(c).null_count) for t, names in COLUMNS.items() for c in names if (t, c) in declared}
    assert {tuple(r) for r in research.check_not_null(spark, folder).collect()} == want and want


def test_columns_without_values_keep_their_types(spark, folder):
    records = _table(folder, "study_records")
    want = {(*c.split(":"), records.column(c.split(":")[0]).null_count) for c in TYPES["study_records"].split()}
    assert {tuple(r) for r in research.keep_null_columns(spark, folder).collect()} == want
    assert ("unused", "int", records.num_rows) in want


def test_bundle_holds_every_row_with_its_types(spark, folder):
    want = {(f"research.{t}", _table(folder, t).num_rows, tuple(types.split())) for t, types in TYPES.items()}
    found = staging.sink_typed_bundle(spark, folder).collect()
    assert {(r["table_name"], r["rows"], tuple(r["column_types"])) for r in found} == want
