"""Counting delivered rate lines per sheet and day as they stream in.

Each micro-batch adds its counts per (day, workbook): all rows received, and
rows whose pair arrives for the first time (not in an earlier batch, and the
earliest copy within this batch). Late rows are never dropped: there is no
watermark, and pairs already seen are kept as committed key folders that the
next batch anti-joins against. The result sums the committed increments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratedesk import schema as S
from ratedesk.sinks.commits import CommitLog
from ratedesk.streaming.runner import read_committed, run_available

KEY = ["workbook_id", "row_idx"]
KEY_SCHEMA = "workbook_id bigint, row_idx bigint"
COUNT_SCHEMA = "day date, workbook_id bigint, rows bigint, new_rows bigint"


def _handle(spark: SparkSession):
    def handle(batch: DataFrame, log: CommitLog, unit: str) -> dict:
        seen = read_committed(spark, log, "keys", KEY_SCHEMA)
        day = F.to_date("received_at")
        received = batch.groupBy(day.alias("day"), "workbook_id").agg(F.count(F.lit(1)).alias("rows"))
        first = batch.groupBy(*KEY).agg(F.min("received_at").alias("_first")).join(seen, KEY, "left_anti")
        fresh = first.groupBy(F.to_date("_first").alias("day"), "workbook_id").agg(
            F.count(F.lit(1)).alias("new_rows")
        )
        counts = received.join(fresh, ["day", "workbook_id"], "full").select(
            "day",
            "workbook_id",
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
            F.coalesce("new_rows", F.lit(0)).cast("long").alias("new_rows"),
        )
        path = log.attempt_dir(unit)
        counts.write.parquet(f"{path}/counts")
        first.select(*KEY).write.parquet(f"{path}/keys")
        return {"counts": f"{path}/counts", "keys": f"{path}/keys"}

    return handle


def daily_arrivals_stream(spark: SparkSession, source: str, store: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the arrivals stream over what has arrived; return counts per day and sheet."""
    log = run_available(spark, source, S.RATE_LINES_DDL, store, _handle(spark), files_per_batch)
    return arrivals_result(spark, log)


def arrivals_result(spark: SparkSession, log: CommitLog) -> DataFrame:
    counts = read_committed(spark, log, "counts", COUNT_SCHEMA)
    return counts.groupBy("day", "workbook_id").agg(
        F.sum("rows").cast("long").alias("rows"), F.sum("new_rows").cast("long").alias("new_rows")
    )
