"""Refreshing a release of small made-up tables step by step."""

from __future__ import annotations

import pytest

from egress.operators.conform import ColumnPlan
from egress.plans.package import InvalidRequestError, PackageRequest, TableRequest
from egress.plans.refresh import Current, Follow, note_current, refresh_release
from egress.session import new_work_dir

PLANS = {t: {"k": ColumnPlan("k", "bigint"), "v": ColumnPlan("v", "string")} for t in ("log", "people", "fixed")}
REQUEST = PackageRequest("P", "1", "s", tuple(TableRequest(t, ("k", "v")) for t in PLANS))
FOLLOW = {"log": Follow("at"), "people": Follow("at", "k"), "fixed": Follow("at", "k")}


def reader(spark, tables):
    """Rows are ``(k, v, seconds since 1970)``."""
    frames = {t: spark.createDataFrame(rows, "k long, v string, s long").selectExpr("k", "v", "timestamp_seconds(s) AS at") for t, rows in tables.items()}
    return lambda schema, table: frames[table]


def test_table_released_without_its_key_is_refused(spark):
    root, request = new_work_dir(spark, "refresh-keyless"), PackageRequest("P", "1", "s", (TableRequest("people", ("v",)),))
    note_current(spark, root, request, {"people": Current(0, 0)})
    with pytest.raises(InvalidRequestError, match="without its key"):
        refresh_release(spark, root, request, reader(spark, {"people": []}), PLANS, FOLLOW)
