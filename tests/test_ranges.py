"""Key-range pieces cover every key once and hold about the target rows."""

from __future__ import annotations

import math

from egress.operators.ranges import plan_key_ranges


def test_pieces_against_brute_force(spark):
    # Made-up keys: gaps, a repeated key and a skewed block.
    keys = list(range(0, 3000, 3)) + [500] * 40 + list(range(10_000, 10_400))
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    pieces = sorted(plan_key_ranges(df, "k", 100).collect(), key=lambda r: r["piece"])
    assert [p["piece"] for p in pieces] == list(range(len(pieces)))
    assert pieces[0]["lower"] <= min(keys) and pieces[-1]["upper"] is None
    for a, b in zip(pieces, pieces[1:]):
        assert a["upper"] == b["lower"]
    for p in pieces:
        inside = [k for k in keys if k >= p["lower"] and (p["upper"] is None or k < p["upper"])]
        assert len(inside) == p["rows"]
    assert sum(p["rows"] for p in pieces) == len(keys)
    assert abs(len(pieces) - math.ceil(len(keys) / 100)) <= 1
    assert all(80 <= p["rows"] <= 140 for p in pieces[:-1])
