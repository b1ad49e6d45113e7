"""Portable Spark types for source column types.

A source column's type name is looked up, upper-cased, in a table keyed by
dialect. Decimal and numeric types keep their declared precision and scale
when Spark can hold them. Names without an entry become ``string``.

Bulk resolution (a whole catalog) joins the fixed-size type table by
broadcast; ``spark_type`` resolves single columns inside an expression.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SQL_DIALECTS = ("postgresql", "mysql", "mssql")
LAKEHOUSE_DIALECT = "databrickssql"

# Type names every SQL dialect shares: dialect-specific names first, then the
# standard SQL names.
COMMON_SQL_TYPES = {
    "SMALLSERIAL": "smallint",
    "TINYINT": "int",
    "MEDIUMINT": "int",
    "YEAR": "int",
    "SERIAL": "int",
    "LONG": "bigint",
    "BIGSERIAL": "bigint",
    "OID": "bigint",
    "XID": "bigint",
    "CID": "bigint",
    "MONEY": "decimal(21,4)",
    "SMALLMONEY": "decimal(10,4)",
    "BOOL": "boolean",
    "BIT": "boolean",
    "TINYTEXT": "string",
    "MEDIUMTEXT": "string",
    "LONGTEXT": "string",
    "TEXT": "string",
    "NTEXT": "string",
    "XML": "string",
    "NAME": "string",
    "REGCLASS": "string",
    "TXID_SNAPSHOT": "string",
    "SQL_VARIANT": "string",
    "INET": "string",
    "CIDR": "string",
    "MACADDR": "string",
    "POINT": "string",
    "LINE": "string",
    "LSEG": "string",
    "BOX": "string",
    "PATH": "string",
    "POLYGON": "string",
    "CIRCLE": "string",
    "GEOGRAPHY": "string",
    "GEOMETRY": "string",
    "SET": "string",
    "ENUM": "string",
    "UUID": "string",
    "UNIQUEIDENTIFIER": "string",
    "TINYBLOB": "binary",
    "MEDIUMBLOB": "binary",
    "LONGBLOB": "binary",
    "BYTEA": "binary",
    "IMAGE": "binary",
    "ROWVERSION": "binary",
    "TIMESTAMPTZ": "timestamp",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "TIMESTAMP WITHOUT TIME ZONE": "timestamp_ntz",
    "DATETIME2": "timestamp_ntz",
    "SMALLDATETIME": "timestamp_ntz",
    "DATETIMEOFFSET": "timestamp",
    "TIME WITH TIME ZONE": "string",
    "TIME WITHOUT TIME ZONE": "string",
    "INTERVAL": "interval day to second",
    "JSONB": "string",
    "ARRAY": "array<string>",
    # standard SQL names
    "SMALLINT": "smallint",
    "INT": "int",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "REAL": "float",
    "FLOAT": "double",
    "DOUBLE": "double",
    "DOUBLE PRECISION": "double",
    "CHAR": "string",
    "CHARACTER": "string",
    "VARCHAR": "string",
    "CHARACTER VARYING": "string",
    "NCHAR": "string",
    "NVARCHAR": "string",
    "CLOB": "string",
    "JSON": "string",
    "BINARY": "binary",
    "VARBINARY": "binary",
    "BLOB": "binary",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DATETIME": "timestamp_ntz",
    "TIME": "string",
}

# Names whose meaning depends on the dialect, or that only one dialect uses.
DIALECT_TYPES = {
    "postgresql": {
        "TIMESTAMP": "timestamp_ntz",
        "INT2": "smallint",
        "INT4": "int",
        "INT8": "bigint",
        "FLOAT4": "float",
        "FLOAT8": "double",
    },
    "mysql": {
        "TIMESTAMP": "timestamp",
    },
    "mssql": {
        "TIMESTAMP": "binary",
    },
}

# Lakehouse catalog type names. ARRAY, MAP and STRUCT take their element
# types from the column's type text.
LAKEHOUSE_TYPES = {
    "BOOLEAN": "boolean",
    "BYTE": "tinyint",
    "TINYINT": "int",
    "SHORT": "smallint",
    "SMALLINT": "smallint",
    "INT": "int",
    "INTEGER": "int",
    "LONG": "bigint",
    "BIGINT": "bigint",
    "FLOAT": "float",
    "DOUBLE": "double",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
    "TIMESTAMP_NTZ": "timestamp_ntz",
    "STRING": "string",
    "CHAR": "string",
    "VARCHAR": "string",
    "BINARY": "binary",
    "INTERVAL": "interval day to second",
}

NESTED_LAKEHOUSE_TYPES = ("ARRAY", "MAP", "STRUCT")
DECIMAL_NAMES = ("DECIMAL", "NUMERIC")

def type_table() -> dict[str, str]:
    """The whole lookup keyed ``'<dialect>|<TYPE NAME>'``."""
    table: dict[str, str] = {}
    for dialect in SQL_DIALECTS:
        for name, target in COMMON_SQL_TYPES.items():
            table[f"{dialect}|{name}"] = target
        for name, target in DIALECT_TYPES.get(dialect, {}).items():
            table[f"{dialect}|{name}"] = target
    for name, target in LAKEHOUSE_TYPES.items():
        table[f"{LAKEHOUSE_DIALECT}|{name}"] = target
    return table


def _type_map_column() -> Column:
    items = type_table()
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in sorted(items.items())))


def normalise_dialect(dialect: Column) -> Column:
    """Lower-case a dialect name and read ``sqlserver`` as ``mssql``."""
    d = F.lower(dialect)
    return F.when(d == "sqlserver", F.lit("mssql")).otherwise(d)


_DECIMAL_TEXT = r"(?i)^\s*(?:decimal|numeric|dec)\s*\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\)\s*$"


def decimal_type(type_text: Column, precision: Column, scale: Column) -> Column:
    """``decimal(p,s)`` from ``name(p,s)``/``name(p)`` text or the catalog's numbers.

    Spaces around numbers and commas are allowed and case is ignored; a
    missing scale is 0. Precision must be 1..38 and scale 0..p, otherwise
    Spark cannot hold the values exactly and the result is ``string``.
    """
    has_text = F.coalesce(type_text.rlike(_DECIMAL_TEXT), F.lit(False))
    text_p = F.regexp_extract(type_text, _DECIMAL_TEXT, 1)
    text_s = F.regexp_extract(type_text, _DECIMAL_TEXT, 2)
    p = F.when(has_text, text_p.try_cast("int")).otherwise(precision.cast("int"))
    s = F.when(has_text, F.when(text_s == "", F.lit(0)).otherwise(text_s.try_cast("int"))).otherwise(
        F.coalesce(scale.cast("int"), F.lit(0))
    )
    ok = p.isNotNull() & (p >= 1) & (p <= 38) & (s >= 0) & (s <= p)
    return F.when(ok, F.format_string("decimal(%d,%d)", p, s)).otherwise(F.lit("string"))


# Words of nested type texts and the names Spark's simple strings give them.
NESTED_TYPE_WORDS = {
    "array": "array", "map": "map", "struct": "struct", "string": "string", "varchar": "varchar", "char": "char",
    "boolean": "boolean", "binary": "binary", "date": "date", "timestamp": "timestamp", "timestamp_ntz": "timestamp_ntz",
    "byte": "tinyint", "tinyint": "tinyint", "short": "smallint", "smallint": "smallint", "integer": "int", "int": "int",
    "long": "bigint", "bigint": "bigint", "real": "float", "float": "float", "double": "double",
    "decimal": "decimal", "numeric": "decimal", "dec": "decimal",
    r"interval\s+day\s+to\s+second": "interval day to second",
    r"interval\s+year\s+to\s+month": "interval year to month",
    "interval": "interval",
}


def nested_type_text(type_text: Column) -> Column:
    """Spark's simple string for a lakehouse array, map or struct type text.

    Only words in the place of a type are translated. Field names, which a colon
    follows, keep their case and inner spaces, and ``NOT NULL`` stays.
    """
    t = F.regexp_replace(F.trim(type_text), r"\s*([<>,:()])\s*", "$1")
    t = F.regexp_replace(t, r"(?i)\s+not\s+null(?=[,>])", " NOT NULL")
    for word, name in NESTED_TYPE_WORDS.items():
        t = F.regexp_replace(t, rf"(?i)(?<=[<,:]|^){word}(?=[<>,(]|$| NOT NULL)", name)
    return F.when(t.rlike(r"^(array|map|struct)<.*>$"), t).otherwise(F.lit("string"))


def type_table_frame(spark) -> DataFrame:
    """The type table as a small DataFrame: ``dialect, type_name, target`` (fixed size)."""
    rows = [tuple(k.split("|", 1)) + (v,) for k, v in sorted(type_table().items())]
    return spark.createDataFrame(rows, "_t_dialect string, _t_name string, _t_target string")


def with_spark_type(
    df: DataFrame,
    dialect: str = "dialect",
    type_name: str = "type_name",
    type_text: str = "type_text",
    precision: str = "numeric_precision",
    scale: str = "numeric_scale",
    out: str = "spark_type",
    default_flag: str | None = None,
) -> DataFrame:
    """Add the portable type of every row's column type, by a broadcast lookup join.

    The type table has a fixed size (a few hundred rows), so broadcasting it
    is safe at any catalog size; the catalog itself is never shuffled. With
    ``default_flag``, also add whether the name only resolved by the string
    default.
    """
    table = F.broadcast(type_table_frame(df.sparkSession))
    d = normalise_dialect(F.col(dialect))
    upper = F.upper(F.col(type_name))
    keyed = df.withColumns(
        {
            "_k_dialect": d,
            "_k_name": upper,
            "_k_elem": F.when((d == "postgresql") & upper.startswith("_"), F.substring(upper, F.lit(2), F.length(upper))),
        }
    )
    main = table.withColumnsRenamed({"_t_dialect": "_m_dialect", "_t_name": "_m_name", "_t_target": "_mapped"})
    elem = table.withColumnsRenamed({"_t_dialect": "_e_dialect", "_t_name": "_e_name", "_t_target": "_elem_mapped"})
    joined = keyed.join(
        main, (F.col("_k_dialect") == F.col("_m_dialect")) & (F.col("_k_name") == F.col("_m_name")), "left"
    ).join(elem, (F.col("_k_dialect") == F.col("_e_dialect")) & (F.col("_k_elem") == F.col("_e_name")), "left")
    decimal = upper.isin(*DECIMAL_NAMES)
    nested = (d == LAKEHOUSE_DIALECT) & upper.isin(*NESTED_LAKEHOUSE_TYPES)
    pg_array = F.col("_elem_mapped").isNotNull()
    target = (
        F.when(decimal, decimal_type(F.col(type_text), F.col(precision), F.col(scale)))
        .when(nested, nested_type_text(F.col(type_text)))
        .when(pg_array, F.concat(F.lit("array<"), F.col("_elem_mapped"), F.lit(">")))
        .otherwise(F.coalesce(F.col("_mapped"), F.lit("string")))
    )
    cols = {out: target}
    if default_flag:
        cols[default_flag] = ~F.coalesce(decimal | nested | pg_array, F.lit(False)) & F.col("_mapped").isNull()
    helpers = ["_k_dialect", "_k_name", "_k_elem", "_m_dialect", "_m_name", "_mapped", "_e_dialect", "_e_name", "_elem_mapped"]
    return joined.withColumns(cols).drop(*helpers)
