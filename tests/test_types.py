"""The type plan: every table name resolves, per dialect, with decimal rules."""

from __future__ import annotations

import pytest

from egress.functions import types as ty


def resolve(spark, rows):
    columns = "dialect string, type_name string, type_text string, numeric_precision int, numeric_scale int, n int"
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], columns)
    out = ty.with_spark_type(df, out="t", default_flag="default").orderBy("n")
    return [(r["t"], r["default"]) for r in out.collect()]


def test_every_table_entry_resolves_to_its_target(spark):
    rows, want = [], []
    for key, target in ty.type_table().items():
        dialect, name = key.split("|", 1)
        if name.upper() in ty.DECIMAL_NAMES or (dialect == ty.LAKEHOUSE_DIALECT and name in ty.NESTED_LAKEHOUSE_TYPES):
            continue
        rows.append((dialect, name.lower(), None, None, None))
        want.append((target, False))
    assert resolve(spark, rows) == want


@pytest.mark.parametrize(
    "row,expected",
    [
        (("postgresql", "int4", "integer", None, None), "int"),
        (("mysql", "int4", "int4", None, None), "string"),
        (("mssql", "TIMESTAMP", "timestamp", None, None), "binary"),
        (("mysql", "timestamp", "timestamp", None, None), "timestamp"),
        (("postgresql", "timestamp", "timestamp", None, None), "timestamp_ntz"),
        (("postgresql", "_text", "text[]", None, None), "array<string>"),
        (("postgresql", "_int4", "integer[]", None, None), "array<int>"),
        (("sqlserver", "uniqueidentifier", None, None, None), "string"),
        (("postgresql", "numeric", "numeric(12,2)", 12, 2), "decimal(12,2)"),
        (("postgresql", "numeric", "numeric", None, None), "string"),
        (("mysql", "DECIMAL", "decimal(39,0)", 39, 0), "string"),
        (("databrickssql", "DECIMAL", "decimal(10, 2)", 10, 2), "decimal(10,2)"),
        (("databrickssql", "DECIMAL", "DECIMAL( 18 ,4 )", None, None), "decimal(18,4)"),
        (("databrickssql", "DECIMAL", "decimal(7)", None, None), "decimal(7,0)"),
        (("databrickssql", "DECIMAL", "decimal", 38, 6), "decimal(38,6)"),
        (("databrickssql", "DECIMAL", "decimal(5,6)", None, None), "string"),
        (("databrickssql", "MAP", "map<string, int>", None, None), "map<string,int>"),
        (("databrickssql", "ARRAY", "ARRAY<STRING>", None, None), "array<string>"),
        (("databrickssql", "STRUCT", "struct<lat:double,long:double>", None, None), "struct<lat:double,long:double>"),
        (("databrickssql", "STRUCT", "STRUCT<int: LONG, b: MAP<STRING, Real>>", None, None), "struct<int:bigint,b:map<string,float>>"),
        (("databrickssql", "STRUCT", "struct<a:int,b:string>", None, None), "struct<a:int,b:string>"),
        (("databrickssql", "ARRAY", "array<long>", None, None), "array<bigint>"),
        (("databrickssql", "LONG", "bigint", None, None), "bigint"),
        (("databrickssql", "VARIANT", "variant", None, None), "string"),
        (("mssql", "hierarchyid", None, None, None), "string"),
        (("postgresql", None, "custom", None, None), "string"),
        (("mssql", "money", "money", 19, 4), "decimal(21,4)"),
        (("mssql", "smallmoney", "smallmoney", 10, 4), "decimal(10,4)"),
        (("postgresql", "interval", "interval", None, None), "interval day to second"),
        (("postgresql", "timetz", "timetz", None, None), "string"),
        (("mysql", "year", "year(4)", None, None), "int"),
        (("mssql", "datetimeoffset", "datetimeoffset(7)", None, None), "timestamp"),
        (("postgresql", "jsonb", "jsonb", None, None), "string"),
        (("postgresql", "bytea", "bytea", None, None), "binary"),
    ],
)
def test_named_cases(spark, row, expected):
    assert resolve(spark, [row])[0][0] == expected


def test_nested_types_keep_field_names(spark):
    texts = {
        "STRUCT<my field: LONG, Int: array< string >>": "struct<my field:bigint,Int:array<string>>",
        "struct<a:int NOT NULL,b:interval DAY  TO SECOND>": "struct<a:int NOT NULL,b:interval day to second>",
        "MAP<STRING, DECIMAL(10, 2)>": "map<string,decimal(10,2)>",
        "array": "string",
    }
    rows = [("databrickssql", "STRUCT", text, None, None) for text in texts]
    assert [t for t, _ in resolve(spark, rows)] == list(texts.values())


def test_unmapped_names_are_flagged_but_rule_types_are_not(spark):
    rows = [
        ("mysql", "int4", None, None, None),
        ("databrickssql", "UnsupportedType", None, None, None),
        ("postgresql", "numeric", "numeric", None, None),
        ("postgresql", "_text", None, None, None),
        ("postgresql", "geometry", None, None, None),
        ("databrickssql", "ARRAY", "array<string>", None, None),
    ]
    assert [d for _, d in resolve(spark, rows)] == [True, True, False, False, False, False]


def test_mapped_targets_are_valid_spark_types(spark):
    from pyspark.sql import types as T

    for target in set(ty.type_table().values()):
        T._parse_datatype_string(target)
