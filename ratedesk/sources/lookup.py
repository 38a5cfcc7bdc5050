"""Loading the central port lookup from a database or its snapshot files.

A live database is read with Spark's JDBC source. Snapshot files (SQLite
database files, e.g. nightly copies) are read with ``binaryFile`` and opened
in memory inside the tasks with the standard library's ``sqlite3``, one file
per task, so a set of snapshot shards loads in parallel.
"""

from __future__ import annotations

import sqlite3

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ratedesk.session import ship_package

LOOKUP_SCHEMA = "port_name string, port_code string"


def _rows_of(table: str, columns: list[str]):
    def decode(batches):
        for batch in batches:
            for content in batch["content"]:
                conn = sqlite3.connect(":memory:")
                try:
                    conn.deserialize(bytes(content))
                    quoted = ", ".join(f'"{c}"' for c in columns)
                    rows = conn.execute(f'SELECT {quoted} FROM "{table}"').fetchall()
                finally:
                    conn.close()
                if rows:
                    yield pd.DataFrame(rows, columns=columns)

    return decode


def lookup_scan(
    spark: SparkSession,
    source: str,
    table: str = "ports",
    pattern: str = "*.sqlite",
    properties: dict | None = None,
) -> DataFrame:
    """The whole port lookup: ``source`` is a JDBC URL or a folder of snapshot files."""
    if source.startswith("jdbc:"):
        return spark.read.jdbc(source, table, properties=properties or {}).select("port_name", "port_code")
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(source)
    return files.select("content").mapInPandas(_rows_of(table, ["port_name", "port_code"]), LOOKUP_SCHEMA)
