"""Writing whole files from Spark tasks to a shared file system.

Files are written under a temporary name and moved into place, so a reader
never sees a partial file and a retried task simply replaces its own output.
"""

from __future__ import annotations

import uuid

from pyarrow import fs as pafs
from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` on the file system that Spark itself would use for it, as tasks can open it."""
    short = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    full = short.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(short)
    return full.toUri().getPath() if full.toUri().getScheme() == "file" else full.toString()


def _resolve(path: str):
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def put_file(path: str, data: bytes) -> None:
    filesystem, p = _resolve(path)
    parent = p.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    tmp = f"{parent}/.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(tmp) as out:
        out.write(data)
    filesystem.move(tmp, p)
