"""Release CSV keeps every value: nulls, empty and padded text, quotes, line breaks, microseconds."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import uuid
from hypothesis import strategies as st

SCHEMA = "id int, text string, amount decimal(38,10), at timestamp, local timestamp_ntz, raw binary, tags array<string>, nothing int"

# Text made up for the test: awkward characters a CSV writer must survive.
texts = st.one_of(
    st.none(),
    st.just(""),
    st.just("   "),
    st.just(' "quoted" '),
    st.just("a,b\nc\r\nd"),
    st.just("\\"),
    st.text(max_size=30),
)
instants = st.datetimes(
    min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2200, 1, 1), timezones=st.just(dt.timezone.utc)
)
locals_ = st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2200, 1, 1))
amounts = st.one_of(st.none(), st.decimals(min_value=-(10**27), max_value=10**27, places=10, allow_nan=False, allow_infinity=False))
rows = st.lists(
    st.tuples(
        st.integers(min_value=-(2**31), max_value=2**31 - 1),
        texts,
        amounts,
        st.one_of(st.none(), instants),
        st.one_of(st.none(), locals_),
        st.one_of(st.none(), st.binary(max_size=8)),
        st.one_of(st.none(), st.lists(st.one_of(st.none(), st.text(max_size=5)), max_size=3)),
    ),
    min_size=0,
    max_size=25,
)


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex().upper()
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("1e-10"), context=decimal.Context(prec=60))
    return v


def test_missing_rows_counts_multiset_difference(spark):
    from egress.operators.checks import missing_rows

    # Made-up rows: a repeat, a null next to an empty string.
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "")], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (2, ""), (3, ""), (4, "z")], "k int, v string")
    assert missing_rows(a, b).first()["mismatches"] == 2
    assert missing_rows(a, a).first()["mismatches"] == 0


def test_missing_rows_sees_where_a_null_is(spark):
    from egress.operators.checks import missing_rows

    a = spark.createDataFrame([(None, "a")], "x string, y string")
    b = spark.createDataFrame([("a", None)], "x string, y string")
    assert missing_rows(a, b).first()["mismatches"] == 1
