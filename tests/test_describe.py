"""Dataset documents equal a plain-Python description built from the same tables."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest


def _rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _first(lines, field):
    vals = [(ln["line_id"], ln[field]) for ln in lines if ln[field] is not None]
    return min(vals)[1] if vals else None


def _expected_sql(folder):
    reqs = _rows(folder, "release_requests")
    tables = _rows(folder, "source_tables")
    cols = _rows(folder, "source_columns")
    by_req = {}
    for r in reqs:
        by_req.setdefault(r["request_id"], []).append(r)
    out = {}
    for rid, lines in by_req.items():
        if lines[0]["kind"] != "validate":
            continue
        st = (_first(lines, "source_type") or "").lower()
        st = "mssql" if st == "sqlserver" else st
        if st not in ("postgresql", "mysql", "mssql"):
            continue
        server = _first(lines, "source_server")
        sel = {(ln["schema_name"], ln["table_name"], ln["column_name"]) for ln in lines}
        chosen_tables, chosen_cols = set(), set()
        for t in tables:
            for schema, tn, _cn in sel:
                if t["server"] == server and t["table_schema"] == schema and tn in (None, t["table_name"]):
                    chosen_tables.add((t["table_schema"], t["table_name"]))
        for c in cols:
            for schema, tn, cn in sel:
                if (c["server"] == server and c["table_schema"] == schema and tn in (None, c["table_name"])
                        and cn in (None, c["column_name"])):
                    chosen_cols.add((c["table_schema"], c["table_name"], c["column_name"]))
                    chosen_tables.add((c["table_schema"], c["table_name"]))
        docs = []
        for schema, tn in sorted(chosen_tables, key=lambda x: x[1]):
            tdesc = next((t["table_comment"] or "" for t in tables
                          if t["server"] == server and t["table_schema"] == schema and t["table_name"] == tn), "")
            ccols = sorted(
                (c for c in cols if c["server"] == server and (schema, tn, c["column_name"]) in chosen_cols
                 and c["table_schema"] == schema and c["table_name"] == tn),
                key=lambda c: (c["ordinal_position"], c["column_name"]),
            )
            docs.append((tn, tdesc, [
                (c["column_name"], c["column_comment"] or "",
                 c["udt_name"] if c["dialect"] == "postgresql" else c["data_type"]) for c in ccols
            ]))
        out[rid] = ("default_name", "", min(lines, key=lambda x: x["line_id"])["schema_name"], docs)
    return out


def _expected_lake(folder):
    reqs = _rows(folder, "release_requests")
    lake = _rows(folder, "lakehouse_tables")
    by_req = {}
    for r in reqs:
        by_req.setdefault(r["request_id"], []).append(r)
    out = {}
    for rid, lines in by_req.items():
        if lines[0]["kind"] != "validate" or (_first(lines, "source_type") or "").lower() != "databrickssql":
            continue
        catalog = _first(lines, "source_catalog")
        sel = {(ln["schema_name"], ln["table_name"], ln["column_name"]) for ln in lines}
        docs, comments = [], []
        for t in sorted(lake, key=lambda t: t["name"]):
            picks = [s for s in sel if t["catalog_name"] == catalog and t["schema_name"] == s[0] and s[1] in (None, t["name"])]
            if not picks:
                continue
            comments.append(t["schema_comment"])
            cols = [
                (c["name"], c["comment"] or "", c["type_name"])
                for c in (t["columns"] or [])
                if any(cn in (None, c["name"]) for _, _, cn in picks)
            ]
            docs.append((t["name"], t["comment"] or "", cols))
        comment = max([c for c in comments if c is not None], default="")
        out[rid] = ("default_name", comment, min(lines, key=lambda x: x["line_id"])["schema_name"], docs)
    return out


def test_patterns_match_whole_file_names(spark):
    from egress.operators.files import scan_stored_files

    names = ["a.csv", "a.csv\n", "b\n.csv", ".csv", "xa.csvx", "deep/er/a.csv"]
    listing = spark.createDataFrame([(f"/mnt/x/{n}", b"1") for n in names], "path string, content binary")
    found = {r["relative_path"] for r in scan_stored_files(listing, "/mnt/x", ["*.csv"]).collect()}
    assert found == {"a.csv", "b\n.csv", ".csv", "deep/er/a.csv"}
