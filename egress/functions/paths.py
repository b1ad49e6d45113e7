"""Release paths in a file store.

Files live at ``<mount>/<root>/<zone>/<project>/<start_time>/data/outputs/<relative>``
with zone ``staging`` or ``production``. A release is ``(root, project,
start_time)``; manifests key files by ``data/outputs/<relative>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTPUTS = "data/outputs/"
ZONES = ("staging", "production")
RELEASE = ["root", "project", "start_time"]
RELEASE_FILE = RELEASE + ["file_path"]

# /<mount>/<root>/<zone>/<project>/<start_time>/data/outputs/<relative>
_RELEASE_PATH = r"(?s)^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?/+[^/]+/([^/]+)/(staging|production)/([^/]+)/([^/]+)/data/outputs/(.+)\z"


def parse_release_paths(files: DataFrame, path_col: str = "path") -> DataFrame:
    """Add ``root, zone, project, start_time, relative, file_path``; drop other paths."""
    p = F.col(path_col)
    parsed = files.withColumns(
        {
            "root": F.regexp_extract(p, _RELEASE_PATH, 1),
            "zone": F.regexp_extract(p, _RELEASE_PATH, 2),
            "project": F.regexp_extract(p, _RELEASE_PATH, 3),
            "start_time": F.regexp_extract(p, _RELEASE_PATH, 4),
            "relative": F.regexp_extract(p, _RELEASE_PATH, 5),
        }
    )
    return parsed.where(F.col("zone") != "").withColumn("file_path", F.concat(F.lit(OUTPUTS), F.col("relative")))


def release_path(mount: Column, root: Column, zone: Column, project: Column, start_time: Column, relative: Column) -> Column:
    return F.concat_ws("/", mount, root, zone, project, start_time, F.lit("data/outputs"), relative)


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)\z", 1)
