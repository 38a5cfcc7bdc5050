"""Alerts for base freight offers that undercut all earlier ones, as they arrive.

Each micro-batch is compared with at most two earlier offers for each port pair and
currency: the lowest of its latest instant, and the lowest before that. Both are
needed because a batch may end between two offers of one instant, which are not
compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratedesk import schema as S
from ratedesk.operators.cleaning import filter_rates, resolve_ports
from ratedesk.operators.prices import expand_prices
from ratedesk.sinks.commits import CommitLog
from ratedesk.streaming.runner import committed_paths, read_committed, run_available

PAIR = ["origin_code", "destination_code", "currency"]
OFFERS_DDL = (
    "workbook_id bigint, row_idx bigint, origin_code string, destination_code string, currency string, "
    "received_at timestamp_ntz, `40HC` double"
)
ALERTS_DDL = f"{OFFERS_DDL}, best_before double"


def base_offers(rates: DataFrame, ports: DataFrame) -> DataFrame:
    """Base freight offers with a currency and a high-cube price, once per pair of port codes."""
    rows = resolve_ports(filter_rates(rates).filter("charge = 'BAS'"))
    offers = expand_prices(rows, "spec", keep=["workbook_id", "row_idx", "received_at", "origin", "destination"])
    offers = offers.filter("currency is not null and `40HC` > 0")
    codes = ports.select("port_name", "port_code").dropna().distinct()
    for end in ("origin", "destination"):
        offers = offers.join(codes.withColumnsRenamed({"port_name": end, "port_code": f"{end}_code"}), end)
    return offers.select("workbook_id", "row_idx", *PAIR, "received_at", "40HC")


def undercuts(offers: DataFrame, earlier: DataFrame) -> DataFrame:
    """``offers`` that are below every offer of an earlier instant, with the lowest of these.

    ``earlier`` are offers of former batches; they are compared with, but not returned.
    """
    both = offers.withColumn("_new", F.lit(True)).unionByName(earlier.withColumn("_new", F.lit(False)))
    instant = F.unix_micros(F.col("received_at").cast("timestamp"))
    before = Window.partitionBy(*PAIR).orderBy("_instant").rangeBetween(Window.unboundedPreceding, -1)
    compared = both.withColumn("_instant", instant).withColumn("best_before", F.min("40HC").over(before))
    return compared.filter("_new and `40HC` < best_before").drop("_new", "_instant")


def lowest_offers(offers: DataFrame) -> DataFrame:
    """Per port pair and currency, the lowest offer of the latest instant and the lowest before it."""
    lows = offers.groupBy(*PAIR, "received_at").agg(F.min("40HC").alias("40HC"))
    latest = F.max("received_at").over(Window.partitionBy(*PAIR))
    lows = lows.withColumn("_latest", F.col("received_at") == latest)
    return lows.groupBy(*PAIR, "_latest").agg(F.max("received_at").alias("received_at"), F.min("40HC").alias("40HC")).drop("_latest")


def _handle(spark: SparkSession, ports: DataFrame):
    none = F.lit(None).cast("long")

    def handle(batch: DataFrame, log: CommitLog, unit: str) -> dict:
        path = log.attempt_dir(unit)
        base_offers(batch, ports).write.parquet(f"{path}/offers")
        offers = spark.read.schema(OFFERS_DDL).parquet(f"{path}/offers")
        known = committed_paths(log, "lowest")[-1:]
        earlier = spark.read.schema(OFFERS_DDL).parquet(*known) if known else spark.createDataFrame([], OFFERS_DDL)
        undercuts(offers, earlier).write.parquet(f"{path}/alerts")
        lowest = lowest_offers(offers.unionByName(earlier)).withColumns({"workbook_id": none, "row_idx": none})
        lowest.write.parquet(f"{path}/lowest")
        return {"alerts": f"{path}/alerts", "lowest": f"{path}/lowest"}

    return handle


def undercut_alerts_stream(spark: SparkSession, source: str, ports: DataFrame, store: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the alert stream over what has arrived in ``source``; return all alerts so far.

    Batches must come in order of ``received_at``; within a batch any order
    will do. A batch bounds what one port pair can bring to a task. Progress is kept
    in a checkpoint and in commit markers under ``store``, so that a restart neither
    loses nor repeats an alert. Copies of one instant give equal alerts, which count
    once; a copy delivered later is never below its original.
    """
    log = run_available(spark, source, S.RATE_LINES_DDL, store, _handle(spark, ports), files_per_batch)
    return read_committed(spark, log, "alerts", ALERTS_DDL).distinct()
