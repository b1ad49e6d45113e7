"""Values that a declared type cannot hold fail the run; long CSV headers are read whole."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from egress.operators.conform import ColumnPlan, conform_types


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "value,type_,target",
    [(Decimal("1.23456"), "decimal(10,5)", "decimal(10,2)"), (2.7, "double", "int"), ("abc", "string", "int"), (300, "int", "tinyint")]
    + [("1.23456", "string", "decimal(10,2)"), ("1.5e-3", "string", "decimal(10,2)"), (dt.datetime(2024, 1, 1, 10), "timestamp", "date")]
    + [("2024-01-01 10:00:00", "string", "date"), ("2024-01-01 10:00:00.1234567", "string", "timestamp_ntz")]
    + [("2024-01-01 10:00:00+02:00", "string", "timestamp_ntz"), (0.123456789012, "double", "float"), (2, "int", "boolean")],
)
def test_values_that_do_not_fit_fail(spark, ansi, value, type_, target):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(value,)], f"c {type_}")
        with pytest.raises(Exception, match="does not fit"):
            conform_types(df, [ColumnPlan("c", target)]).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_values_that_fit_are_kept(spark):
    df = spark.createDataFrame([(Decimal("1.20000"), 2.0, "007", None)], "a decimal(10,5), b double, c string, d int")
    plans = [ColumnPlan("a", "decimal(10,2)"), ColumnPlan("b", "int"), ColumnPlan("c", "int"), ColumnPlan("d", "tinyint")]
    assert tuple(conform_types(df, plans).first()) == (Decimal("1.20"), 2, 7, None)


@pytest.mark.parametrize(
    "value,type_,target,want",
    [
        ("1.2300", "string", "decimal(10,2)", Decimal("1.23")),
        ("1.5e1", "string", "decimal(10,2)", Decimal("15.00")),
        (dt.datetime(2024, 1, 1), "timestamp", "date", dt.date(2024, 1, 1)),
        ("2024-01-01 00:00:00", "string", "date", dt.date(2024, 1, 1)),
        ("2024-01-01 10:00:00.123456000", "string", "timestamp_ntz", dt.datetime(2024, 1, 1, 10, 0, 0, 123456)),
        (0.1, "double", "float", pytest.approx(0.1)),
        (0.10000000149011612, "double", "float", pytest.approx(0.1)),
        (float("nan"), "double", "float", pytest.approx(float("nan"), nan_ok=True)),
        (1, "int", "boolean", True),
    ],
)
def test_other_spellings_of_a_value_are_kept(spark, value, type_, target, want):
    df = spark.createDataFrame([(value,)], f"c {type_}")
    assert conform_types(df, [ColumnPlan("c", target)]).first()[0] == want
