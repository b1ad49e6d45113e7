"""Session helpers: the shared work folder and session settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    The folder comes from ``spark.checkpoint.dir`` (or the context's
    checkpoint directory). On a local master with nothing configured a
    folder under the system temporary directory is used; on a cluster an
    unset value is an error, because executors cannot share a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder all executors share"
            )
        root = tempfile.mkdtemp(prefix="egress-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/egress/{label}-{uuid.uuid4().hex[:12]}"


def to_local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open the path."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def materialize(spark: SparkSession, df):
    """Write ``df`` to the checkpoint folder and return a frame reading it back.

    Cuts the lineage so later steps neither recompute it nor see changes a
    job makes afterwards to the tables it was computed from.
    """
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark context).

    Python functions that run inside tasks are imported there by module name;
    clusters where the package is not installed on every node get it as a zip
    through ``addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    fd, path = tempfile.mkstemp(prefix="egress-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(path)
    _SHIPPED.add(key)


def store_list(df, label: str):
    """Write a short list, such as names or paths, as Parquet and return a frame reading it back.

    Unlike a checkpoint, the files tell Spark how large the list is, so that it
    broadcasts the list by itself where ``spark.sql.autoBroadcastJoinThreshold`` allows.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
