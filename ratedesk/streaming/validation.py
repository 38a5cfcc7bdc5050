"""Validating rate lines as they are delivered.

Each micro-batch groups its rows by ``(workbook_id, row_idx)``, sets aside
pairs that earlier batches already routed, and checks the new pairs with the
same rules as the batch validation. Valid pairs go onward (one copy each) and
failing pairs to quarantine, by their first delivery's checks. A pair seen
again later only gains the ``redelivered`` mark, recorded separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratedesk import schema as S
from ratedesk.operators.validation import REDELIVERED, is_valid, row_reasons
from ratedesk.sinks.commits import CommitLog
from ratedesk.streaming.runner import read_committed, run_available

KEY = ["workbook_id", "row_idx"]
VERDICT_SCHEMA = (
    "workbook_id bigint, row_idx bigint, receipt string, load_port string, discharge_port string, "
    "delivery string, effective_date date, expiry_date date, service_mode string, commodity string, "
    "inclusive_surcharges string, charge string, rate_basis string, raw_20dry string, raw_40dry string, "
    "raw_40hdry string, raw_45hdry string, reasons array<string>, valid boolean"
)
KEY_SCHEMA = "workbook_id bigint, row_idx bigint"


def _handle(spark: SparkSession):
    def handle(batch: DataFrame, log: CommitLog, unit: str) -> dict:
        seen = _verdicts(spark, log).select(*KEY)
        pairs = batch.groupBy(*KEY).agg(
            F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in S.RATE_COLUMNS[2:]]
        )
        fresh = pairs.join(seen, KEY, "left_anti")
        verdicts = fresh.withColumn("reasons", row_reasons(F.col("copies"))).withColumn(
            "valid", is_valid(F.col("reasons"))
        )
        again = pairs.join(seen, KEY, "left_semi").select(*KEY)
        path = log.attempt_dir(unit)
        verdicts = verdicts.select(*S.RATE_COLUMNS, "reasons", "valid").persist()
        try:
            verdicts.filter(F.col("valid")).write.parquet(f"{path}/valid")
            verdicts.filter(~F.col("valid")).write.parquet(f"{path}/quarantine")
        finally:
            verdicts.unpersist()
        again.write.parquet(f"{path}/again")
        return {"valid": f"{path}/valid", "quarantine": f"{path}/quarantine", "again": f"{path}/again"}

    return handle


def validation_stream(spark: SparkSession, source: str, store: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the validation stream over what has arrived in ``source``; return the verdict per pair.

    Each committed batch folder under ``store`` holds ``valid`` (rows passed
    onward, one copy each) and ``quarantine`` (failing rows with reasons).
    """
    log = run_available(spark, source, S.RATE_LINES_DDL, store, _handle(spark), files_per_batch)
    return validation_result(spark, log)


def _verdicts(spark: SparkSession, log: CommitLog) -> DataFrame:
    return read_committed(spark, log, "valid", VERDICT_SCHEMA).unionByName(
        read_committed(spark, log, "quarantine", VERDICT_SCHEMA)
    )


def validation_result(spark: SparkSession, log: CommitLog) -> DataFrame:
    verdicts = _verdicts(spark, log)
    again = read_committed(spark, log, "again", KEY_SCHEMA).distinct().withColumn("_again", F.lit(True))
    marked = verdicts.join(again, KEY, "left")
    reasons = F.when(
        F.col("_again"), F.array_sort(F.array_distinct(F.array_union("reasons", F.array(F.lit(REDELIVERED)))))
    ).otherwise(F.col("reasons"))
    return marked.select(*KEY, reasons.alias("reasons"), "valid")
