"""Writing a table as SQLite snapshot shards, one per Spark partition."""

from __future__ import annotations

import sqlite3

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ratedesk.session import ship_package
from ratedesk.sources.files import put_file, qualified


def write_sqlite_snapshots(df: DataFrame, folder: str, table: str) -> DataFrame:
    """Write each partition of ``df`` (string columns) as ``<folder>/part-NNNNN.sqlite``.

    Shards are named by partition, so a retried task replaces its own file.
    Returns the shard manifest ``(path, rows)``, written to ``<folder>/_manifest``.
    """
    folder = qualified(df.sparkSession, folder.rstrip("/"))
    ship_package(df.sparkSession)
    columns = df.columns

    def shard(batches):
        conn = sqlite3.connect(":memory:")
        quoted = ", ".join(f'"{c}" TEXT' for c in columns)
        conn.execute(f'CREATE TABLE "{table}" ({quoted})')
        n = 0
        for batch in batches:
            rows = [tuple(None if pd.isna(v) else v for v in rec) for rec in batch.itertuples(index=False)]
            conn.executemany(f'INSERT INTO "{table}" VALUES ({", ".join("?" for _ in columns)})', rows)
            n += len(rows)
        conn.commit()
        path = f"{folder}/part-{TaskContext.get().partitionId():05d}.sqlite"
        put_file(path, conn.serialize())
        conn.close()
        yield pd.DataFrame([{"path": path, "rows": n}])

    manifest = df.mapInPandas(shard, "path string, rows bigint")
    manifest.write.parquet(f"{folder}/_manifest")
    return df.sparkSession.read.parquet(f"{folder}/_manifest")
