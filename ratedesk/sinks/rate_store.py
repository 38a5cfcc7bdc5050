"""A stored table of rates that is loaded sheet by sheet and never doubles.

Layout under the store root, all written once and never modified:

* ``load-<n>/attempt-*/rows``: the rows of the sheets that load ``n`` changed;
* ``load-<n>/attempt-*/sheets``: those sheets, with row counts and digests;
* ``_commits/load-<n>``: the marker that makes the load visible.

A sheet's current rows are those of the last load that changed it. A load whose
sheets all have the digests already stored commits nothing. A sheet that comes
back without rows is emptied; sheets that a load does not name stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratedesk.session import staged
from ratedesk.sinks.commits import CommitLog

SHEET = ["source", "workbook_id"]
SHEETS_DDL = "source string, workbook_id bigint, rows bigint, digest decimal(38,0), load int"


class RateStore:
    """``ddl`` gives the columns of the stored rows, ``source`` and ``workbook_id`` among them."""

    def __init__(self, spark: SparkSession, root: str, ddl: str):
        self.spark = spark
        self.log = CommitLog(spark, root)
        self.ddl = ddl

    def next_load(self) -> tuple[int, str]:
        """Number and folder of the load that would come next."""
        number = 1 + max((int(u.removeprefix("load-")) for u in self.log.committed()), default=0)
        return number, self.log.attempt_dir(f"load-{number:06d}")

    def _stored(self, part: str, ddl: str) -> DataFrame:
        paths = [f"{done['path']}/{part}" for _, done in sorted(self.log.committed().items())]
        return self.spark.read.schema(ddl).parquet(*paths) if paths else self.spark.createDataFrame([], ddl)

    def _current(self) -> DataFrame:
        last = F.max(F.struct("load", "rows", "digest")).alias("last")
        return self._stored("sheets", SHEETS_DDL).groupBy(*SHEET).agg(last).select(*SHEET, "last.*")

    def load(self, number: int, path: str, rows: DataFrame, sheets: DataFrame) -> bool:
        """Store ``rows`` as the whole content of ``sheets``; false if nothing changed."""
        rows = staged(rows, "loaded-rates")
        # Written as JSON, a null is told apart from the same value in another column.
        digest = F.sum(F.xxhash64(F.to_json(F.struct(*rows.columns))).cast("decimal(20,0)")).cast("decimal(38,0)")
        found = rows.groupBy(*SHEET).agg(F.count("*").alias("rows"), digest.alias("digest"))
        found = sheets.select(*SHEET).distinct().join(found, SHEET, "left")
        found = found.select(*SHEET, F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("digest", F.lit(0)).cast("decimal(38,0)").alias("digest"))
        known = self._current().select(*SHEET, F.col("rows").alias("_rows"), F.col("digest").alias("_digest"))
        same = F.col("rows").eqNullSafe(F.col("_rows")) & F.col("digest").eqNullSafe(F.col("_digest"))
        changed = found.join(known, SHEET, "left").filter(~same).select(*SHEET, "rows", "digest", F.lit(number).alias("load"))
        changed.write.parquet(f"{path}/sheets")
        changed = self.spark.read.schema(SHEETS_DDL).parquet(f"{path}/sheets")
        if changed.isEmpty():
            return False
        rows.join(changed, SHEET, "left_semi").withColumn("load", F.lit(number)).write.parquet(f"{path}/rows")
        self.log.commit(f"load-{number:06d}", {"path": path})
        return True

    def table(self) -> DataFrame:
        """The current rows of every sheet."""
        rows = self._stored("rows", f"{self.ddl}, load int")
        return rows.join(self._current().select(*SHEET, "load"), [*SHEET, "load"], "left_semi").drop("load")
