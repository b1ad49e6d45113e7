"""Bring a published CSV release up to date with the rows that arrived or changed since.

Beside the releases, ``refreshed/<project>/<start_time>`` notes up to which time of the
source each table is current. A refresh reads only later rows from the source.
It builds the new release in a folder of its own, writes the note, and then
puts that folder in production's place. A refresh that was stopped before the
note changes nothing; one that was stopped after it is completed by the next call.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from egress.functions.paths import OUTPUTS
from egress.operators.conform import ColumnPlan, flat_encoding
from egress.plans.package import InvalidRequestError, PackageRequest, SourceReader, TableRequest, typed_table
from egress.plans.staging import table_of
from egress.session import materialize
from egress.sinks.csv import file_names, group_parts, read_csv, write_csv_table_counted
from egress.sources import hadoop_fs
from egress.sources.files import copy_files, file_digests, place_files

NOTE = "run string, tables array<struct<name: string, upto: bigint, rows: bigint>>"
REPORT = "table_name string, kept_rows bigint, added_rows bigint, replaced_rows bigint, total_rows bigint"


@dataclass(frozen=True)
class Follow:
    """How a released table follows its source.

    ``stamp`` is the time at which a row arrived or last changed, never null. With a ``key``, a
    changed row replaces the released one of the same key; without, rows are only added.
    """

    stamp: str
    key: str | None = None


@dataclass(frozen=True)
class Current:
    """A table holds ``rows`` rows: those of its source before ``upto``, in microseconds since 1970."""

    upto: int
    rows: int


class ReleaseNotes:
    """The notes of one release, newest last."""

    def __init__(self, spark: SparkSession, root: str, request: PackageRequest) -> None:
        self.spark, self.base = spark, hadoop_fs.qualify(spark, root).rstrip("/")
        self.release = f"{request.project}/{request.start_time}"
        self.folder, self.production = f"{self.base}/refreshed/{self.release}", f"{self.base}/production/{self.release}"

    def arriving(self, run: str) -> str:
        return f"{self.base}/arriving/{self.release}-{run}"

    def manifest(self, run: str) -> str:
        return f"{self.base}/arriving/manifests/{self.release}-{run}"

    def write(self, run: str, tables: Mapping[str, Current]) -> None:
        number = len(hadoop_fs.list_dir(self.spark, self.folder))
        note = {"run": run, "tables": [{"name": n, "upto": c.upto, "rows": c.rows} for n, c in tables.items()]}
        hadoop_fs.write_text(self.spark, f"{self.folder}/{number:08d}.json", json.dumps(note))

    def settle(self) -> dict[str, Current]:
        """What the release holds by its newest note, after completing the refresh that wrote it."""
        names = sorted(n for n, _, _ in hadoop_fs.list_dir(self.spark, self.folder) if n.endswith(".json"))
        if not names:
            raise LookupError(f"nothing notes up to when release {self.release} is current")
        note = self.spark.read.schema(NOTE).json(f"{self.folder}/{names[-1]}").first()
        run = note["run"]
        if hadoop_fs.exists(self.spark, self.arriving(run)):
            if hadoop_fs.exists(self.spark, self.production):
                hadoop_fs.rename(self.spark, self.production, f"{self.base}/superseded/{self.release}-refreshed-{run}")
            hadoop_fs.rename(self.spark, self.arriving(run), self.production)
        if hadoop_fs.exists(self.spark, self.manifest(run)):
            hadoop_fs.rename(self.spark, self.manifest(run), f"{self.base}/manifests/{self.release}-{run}")
        return {t["name"]: Current(t["upto"], t["rows"]) for t in note["tables"]}


def note_current(spark: SparkSession, root: str, request: PackageRequest, tables: Mapping[str, Current]) -> None:
    """Note what a release that was just published whole holds, so that it can be refreshed from there."""
    ReleaseNotes(spark, root, request).write(uuid.uuid4().hex[:12], tables)


def _instant(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def merge_changed(released: DataFrame, changed: DataFrame, key: str) -> tuple[DataFrame, int]:
    """``released`` with ``changed`` in place of the rows of the same key; also how many changed rows replace one."""
    held = released.select(key).distinct()
    replacing = changed.join(held, key, "left_semi").count()
    kept = released.join(changed.select(F.col(key).alias("_key")).distinct(), F.col(key) == F.col("_key"), "left_anti")
    return kept.unionByName(changed), replacing


def _copy_verified(spark: SparkSession, pairs: list[tuple[str, str]]) -> None:
    if not pairs:
        return
    tasks = min(4 * spark.sparkContext.defaultParallelism, len(pairs))
    copied = materialize(spark, copy_files(spark.createDataFrame(pairs, "path string, target_path string"), tasks))
    back = file_digests(copied.select(F.col("target_path").alias("path")), 512, tasks).select("path", F.col("hash_value").alias("back"))
    same = copied.join(back, F.col("path") == F.col("target_path")).where(F.col("back") == F.col("hash_value")).count()
    if same != len(pairs):
        raise RuntimeError("copied bytes differ from production; the release was left as it was")


def refresh_release(
    spark: SparkSession,
    root: str,
    request: PackageRequest,
    read: SourceReader,
    plans: Mapping[str, Mapping[str, ColumnPlan]],
    follow: Mapping[str, Follow],
) -> DataFrame:
    """Carry new and changed source rows over into a published CSV release; counts rows per table.

    ``plans`` holds the catalog facts of the requested columns, as for packaging.
    Afterwards the release is current up to its newest source row: the source must
    not give later rows an earlier ``stamp``. Files that need no change are copied, not
    extracted again; small new files are joined with their neighbours. The SHA-512
    manifest is renewed. Without new rows nothing is written. Between two renames the
    release is missing for a moment; it is never there in part.
    """
    notes, run = ReleaseNotes(spark, root, request), uuid.uuid4().hex[:12]
    current = notes.settle()
    tables = {t.name: t for t in request.merged_tables()}
    for name, table in tables.items():
        if follow[name].key and follow[name].key not in table.columns:
            raise InvalidRequestError(f"table {name} is released without its key {follow[name].key} and cannot be refreshed")

    def changed_rows(table: TableRequest, upto: int) -> DataFrame:
        stamp = F.col(follow[table.name].stamp)
        later = (stamp >= _instant(current[table.name].upto)) & (stamp < _instant(upto))
        return typed_table(lambda schema, name: read(schema, name).where(later), request.schema, table, plans[table.name])

    upto = {}
    for name in tables:
        stamp = F.col(follow[name].stamp)
        newest = read(request.schema, name).where(stamp >= _instant(current[name].upto)).agg(F.max(F.unix_micros(stamp))).first()[0]
        if newest is not None:
            upto[name] = newest + 1
    if not upto:
        return spark.createDataFrame([(n, current[n].rows, 0, 0, current[n].rows) for n in tables], REPORT)

    arriving, work = notes.arriving(run), f"{notes.base}/refreshing/{notes.release}-{run}"
    outputs = f"{OUTPUTS.rstrip('/')}/{request.schema}"
    files: dict[str, list[str]] = {}
    for path, _ in hadoop_fs.list_files_recursive(spark, notes.production):
        relative = path.removeprefix(f"{notes.production}/")
        files.setdefault(table_of(relative), []).append(relative)
    added_to = [n for n in upto if not follow[n].key]
    rebuilt = {f"{request.schema}/{n}" for n in upto}
    pairs = [(f"{notes.production}/{f}", f"{arriving}/{f}") for t, fs in files.items() if t not in rebuilt for f in fs]
    for name in added_to:
        earlier = sorted(files.get(f"{request.schema}/{name}", []))
        pairs += [(f"{notes.production}/{f}", f"{work}/{name}/0-{at:08d}.csv") for at, f in enumerate(earlier)]
    _copy_verified(spark, pairs)

    report = {n: (current[n].rows, 0, 0) for n in tables}
    for name in upto:
        changed = changed_rows(tables[name], upto[name])
        if follow[name].key:
            released = [f"{notes.production}/{f}" for f in files[f"{request.schema}/{name}"]]
            earlier = read_csv(spark, released, changed.schema)
            changed = materialize(spark, flat_encoding(changed))
            merged, replacing = merge_changed(earlier, changed, follow[name].key)
            _, total = write_csv_table_counted(merged, f"{arriving}/{outputs}", name)
            new = changed.count()
            report[name] = (total - new, new - replacing, replacing)
        else:
            _, new = write_csv_table_counted(changed, f"{work}/{name}", "1-new")
            parts = sorted(hadoop_fs.list_files_recursive(spark, f"{work}/{name}"))
            groups = group_parts([size for _, size in parts])
            targets = [f"{arriving}/{outputs}/{f}" for f in file_names(name, len(groups))]
            place_files(spark, [([parts[i][0] for i in group], target) for group, target in zip(groups, targets)])
            report[name] = (current[name].rows, new, 0)
    hadoop_fs.remove_own(spark, work)

    paths = [(path,) for path, _ in hadoop_fs.list_files_recursive(spark, arriving)]
    digests = file_digests(spark.createDataFrame(paths, "path string"), 512, min(len(paths), 4 * spark.sparkContext.defaultParallelism))
    relative = F.substring("path", len(arriving) + 2, 1 << 30)
    digests.select(relative.alias("file_path"), "hash_value", "total_bytes").write.parquet(notes.manifest(run))
    notes.write(run, {n: Current(upto.get(n, current[n].upto), sum(report[n])) for n in tables})
    notes.settle()
    return spark.createDataFrame([(n, *counts, sum(counts)) for n, counts in report.items()], REPORT)
