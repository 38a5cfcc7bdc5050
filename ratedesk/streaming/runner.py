"""Running a file stream through a committed ``foreachBatch`` handler."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratedesk.sinks.commits import CommitLog


def batch_unit(batch_id: int) -> str:
    return f"batch-{batch_id:010d}"


def run_available(
    spark: SparkSession,
    source: str,
    schema: StructType | str,
    store: str,
    handle: Callable[[DataFrame, CommitLog, str], dict],
    files_per_batch: int | None = None,
) -> CommitLog:
    """Process every file now in ``source`` (a folder or glob), then stop.

    ``handle(batch, log, unit)`` writes the batch's outputs and returns the
    payload to commit. Re-running resumes from the checkpoint under ``store``.
    """
    log = CommitLog(spark, store)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        unit = batch_unit(batch_id)
        if log.is_committed(unit):
            return
        payload = handle(batch, log, unit)
        log.commit(unit, payload)

    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{store}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return log


def committed_paths(log: CommitLog, key: str) -> list[str]:
    """Paths recorded under ``key`` by every committed batch, in batch order."""
    done = log.committed()
    return [done[u][key] for u in sorted(done) if u.startswith("batch-") and done[u].get(key)]


def read_committed(spark: SparkSession, log: CommitLog, key: str, schema: StructType | str) -> DataFrame:
    paths = committed_paths(log, key)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
