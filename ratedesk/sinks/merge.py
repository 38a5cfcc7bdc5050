"""A stored table of corrected rate lines, kept current by merging deliveries.

Layout under the store root, all written once and never modified:

* ``rows/<unit>/attempt-*``: distinct rate rows first delivered in a batch;
* ``patches/<unit>/attempt-*``: corrections issued in a batch;
* ``table/<unit>/attempt-*``: the corrected table for the buckets the batch
  touched, partitioned by ``bucket``;
* ``_commits/<unit>``: marker naming the three folders and the buckets.

Rows are bucketed by a hash of ``workbook_id``. A batch rewrites only the
buckets its new rows and corrections fall into, recomputing them from every
row and correction stored for those buckets, so a correction applies whether
it arrives before its row or long after. The current table is, per bucket, the
output of the last committed batch that touched it. Re-delivered copies find
their pair already stored and change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratedesk import schema as S
from ratedesk.operators.cleaning import ROW_KEY, distinct_rates, patch_cells
from ratedesk.session import staged
from ratedesk.sinks.commits import CommitLog

ROWS_DDL = S.RATE_LINES_DDL.replace(", received_at timestamp_ntz", "") + ", bucket int"
PATCHES_DDL = S.CELL_PATCHES_DDL + ", bucket int"
TABLE_DDL = S.RATE_LINES_DDL.replace(", received_at timestamp_ntz", "") + ", bucket int"


class MergedRates:
    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.log = CommitLog(spark, root)
        self.buckets = buckets

    def _bucket(self):
        return F.pmod(F.xxhash64("workbook_id"), F.lit(self.buckets)).cast("int")

    def _stored(self, key: str, ddl: str, buckets: list[int] | None = None) -> DataFrame:
        done = self.log.committed()
        paths = [done[u][key] for u in sorted(done)]
        if not paths:
            return self.spark.createDataFrame([], ddl)
        df = self.spark.read.schema(ddl).parquet(*paths)
        return df if buckets is None else df.filter(F.col("bucket").isin(buckets))

    def committed_units(self) -> set[str]:
        return set(self.log.committed())

    def merge(self, unit: str, rate_lines: DataFrame, patches: DataFrame) -> None:
        """Merge one delivery (rows and corrections) as batch ``unit``; no-op if committed."""
        if self.log.is_committed(unit):
            return
        rows = distinct_rates(rate_lines).withColumn("bucket", self._bucket())
        fixes = patches.withColumn("bucket", self._bucket())
        touched = sorted(
            r[0] for r in rate_lines.select(self._bucket()).union(fixes.select("bucket")).distinct().collect()
        )
        path = self.log.attempt_dir(unit)
        known = self._stored("rows", ROWS_DDL, touched).select(*ROW_KEY)
        # Few rows come again: only their keys are compared with the stored ones, and whole rows stay in place.
        again = staged(rate_lines.select(*ROW_KEY).join(known, ROW_KEY, "left_semi").distinct(), "rows-again")
        rows.join(again, ROW_KEY, "left_anti").write.parquet(f"{path}/rows")
        fixes.write.parquet(f"{path}/patches")
        all_rows = self._stored("rows", ROWS_DDL, touched).unionByName(
            self.spark.read.schema(ROWS_DDL).parquet(f"{path}/rows")
        )
        all_fixes = self._stored("patches", PATCHES_DDL, touched).unionByName(
            self.spark.read.schema(PATCHES_DDL).parquet(f"{path}/patches")
        )
        table = patch_cells(all_rows.drop("bucket"), all_fixes.drop("bucket")).withColumn("bucket", self._bucket())
        table.write.partitionBy("bucket").parquet(f"{path}/table")
        self.log.commit(
            unit, {"rows": f"{path}/rows", "patches": f"{path}/patches", "table": f"{path}/table", "buckets": touched}
        )

    def table(self) -> DataFrame:
        """The current corrected table: per bucket, the last committed rewrite."""
        done = self.log.committed()
        latest: dict[int, str] = {}
        for u in sorted(done):
            for b in done[u]["buckets"]:
                latest[b] = f"{done[u]['table']}/bucket={b}"
        schema = TABLE_DDL.replace(", bucket int", "")
        paths = [p for _, p in sorted(latest.items()) if self.log.exists(p)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
