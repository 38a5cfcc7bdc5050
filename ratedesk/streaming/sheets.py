"""Extracting typed rate rows from workbook grids as they arrive.

A data row can only be read once its workbook's header row is known. Each
micro-batch records newly arrived headers, reads the data rows whose header
is known (from earlier batches or this one), and parks the others. Parked rows
are read in the batch that brings their workbook's header, which happens once
per workbook, so every row is emitted exactly once. Rows with unreadable dates
go to quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratedesk import schema as S
from ratedesk.sinks.commits import CommitLog
from ratedesk.sources import sheets as G
from ratedesk.streaming.runner import read_committed, run_available

HEADER_SCHEMA = "workbook_id bigint, _header array<string>"
WAITING_SCHEMA = "workbook_id bigint, sheet string, row_no bigint, cells array<string>"
TYPED_SCHEMA = (
    "workbook_id bigint, row_idx bigint, receipt string, load_port string, discharge_port string, "
    "delivery string, effective_date date, expiry_date date, service_mode string, commodity string, "
    "inclusive_surcharges string, charge string, rate_basis string, raw_20dry string, raw_40dry string, "
    "raw_40hdry string, raw_45hdry string, effective_text string, expiry_text string, reason string, "
    "quarantined boolean"
)


def _handle(spark: SparkSession):
    def handle(batch: DataFrame, log: CommitLog, unit: str) -> dict:
        grid = batch.select("workbook_id", "sheet", "row_no", "cells")
        rates = G.sheet_rows(grid, S.RATES_SHEET)
        new_headers = rates.filter(F.col("row_no") == S.HEADER_ROW).select(
            "workbook_id", F.col("cells").alias("_header")
        )
        known = read_committed(spark, log, "headers", HEADER_SCHEMA).unionByName(new_headers)
        parked = read_committed(spark, log, "waiting", WAITING_SCHEMA)
        released = parked.join(new_headers.select("workbook_id"), "workbook_id", "left_semi")
        arrived = G.data_rows(grid)
        ready = arrived.join(known.select("workbook_id"), "workbook_id", "left_semi").unionByName(released)
        waiting = arrived.join(known.select("workbook_id"), "workbook_id", "left_anti")
        typed = G.typed_rate_rows(G.named_rows(ready, G.header_positions(known))).withColumn(
            "quarantined", F.col("reason").isNotNull()
        )
        path = log.attempt_dir(unit)
        typed = typed.persist()
        try:
            typed.filter(~F.col("quarantined")).write.parquet(f"{path}/rows")
            typed.filter(F.col("quarantined")).write.parquet(f"{path}/quarantine")
        finally:
            typed.unpersist()
        new_headers.write.parquet(f"{path}/headers")
        waiting.write.parquet(f"{path}/waiting")
        return {
            "rows": f"{path}/rows",
            "quarantine": f"{path}/quarantine",
            "headers": f"{path}/headers",
            "waiting": f"{path}/waiting",
        }

    return handle


def sheet_cells_stream_extract(
    spark: SparkSession, source: str, store: str, files_per_batch: int | None = None
) -> DataFrame:
    """Run the extraction stream over what has arrived; return the typed rows emitted."""
    log = run_available(spark, source, S.SHEET_CELLS_DDL, store, _handle(spark), files_per_batch)
    return extracted_rows(spark, log)


def extracted_rows(spark: SparkSession, log: CommitLog) -> DataFrame:
    return read_committed(spark, log, "rows", TYPED_SCHEMA).select(*S.RATE_COLUMNS)


def quarantined_rows(spark: SparkSession, log: CommitLog) -> DataFrame:
    return read_committed(spark, log, "quarantine", TYPED_SCHEMA).drop("quarantined")
