"""Readers for the desk's stored tables.

Each reader takes the folder holding the tables and returns the whole table;
projections and filters applied later are pushed into the Parquet scan by
Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("rate_lines", "sheet_cells", "contract_headers", "port_lookup", "cell_patches")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def rate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rate_lines")


def sheet_cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sheet_cells")


def contract_headers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "contract_headers")


def port_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "port_lookup")


def cell_patches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cell_patches")
