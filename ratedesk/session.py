"""Session helpers: the shared folder for checkpoints and job outputs."""

from __future__ import annotations

import io
import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Lineage cuts and job outputs (quarantines, exports, stream checkpoints) go
    under it, so they survive the loss of any executor. A local session that
    names no folder gets a temporary one, as its executors share this machine.
    """
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    if not folder:
        folder = spark.sparkContext._jsc.sc().getCheckpointDir()
        folder = folder.get() if folder.isDefined() else None
    if not folder and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        folder = tempfile.mkdtemp(prefix="ratedesk-")
        spark.conf.set(CHECKPOINT_CONF, folder)
    if not folder:
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder for this job")
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/ratedesk/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (never a local one)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as a table in the shared folder and read it back.

    Cuts lineage like a checkpoint, but computes the rows only once and keeps
    them as compressed columns, so later branches read just what they need.
    """
    folder = new_output_dir(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


_SHIPPED_CONF = "ratedesk.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Workers that run pandas UDFs or ``mapInPandas`` import the functions they
    execute from this package. The package is zipped into the shared folder,
    through Spark's own file systems, and added with ``addPyFile``, which
    distributes it to every executor.
    """
    sc = spark.sparkContext
    if spark.conf.get(_SHIPPED_CONF, None) == sc.applicationId:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.join("ratedesk", os.path.relpath(full, root)))
    target = sc._jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/ratedesk/package-{uuid.uuid4().hex[:12]}.zip")
    out = target.getFileSystem(sc._jsc.hadoopConfiguration()).create(target)
    try:
        out.write(buf.getvalue())
    finally:
        out.close()
    sc.addPyFile(target.toString())
    spark.conf.set(_SHIPPED_CONF, sc.applicationId)
