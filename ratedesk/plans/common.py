"""Inputs shared by many jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratedesk.operators import cleaning
from ratedesk.operators.contracts import current_contracts
from ratedesk.sources import tables as T


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered rate rows, copies once, uncorrected and unfiltered."""
    return cleaning.distinct_rates(T.rate_lines(spark, folder))


def patched(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rate rows with manual corrections applied."""
    return cleaning.patched_rates(T.rate_lines(spark, folder), T.cell_patches(spark, folder))


def kept(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected rows passing the CY/CY-FAK-per-container filter, with ports."""
    return cleaning.kept_rates(T.rate_lines(spark, folder), T.cell_patches(spark, folder))


def current(spark: SparkSession, folder: str) -> DataFrame:
    """One current contract row per workbook."""
    return current_contracts(T.contract_headers(spark, folder))


def with_carrier(df: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Add the workbook's current carrier; null when it has no contract row."""
    return df.join(current(spark, folder).select("workbook_id", "carrier"), "workbook_id", "left")
