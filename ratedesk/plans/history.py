"""Jobs that keep stored tables current by merging deliveries in batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratedesk.operators.cleaning import filter_rates, patch_cells, resolve_ports
from ratedesk.operators.coded_rates import CODED_RATES_DDL, coded_rates
from ratedesk.operators.contracts import merge_contract_history
from ratedesk.plans.common import current, kept
from ratedesk.plans.sheets import sheet_rates_extract
from ratedesk.session import new_output_dir, staged
from ratedesk.sinks.commits import CommitLog
from ratedesk.sinks.rate_store import RateStore
from ratedesk.sources import sheets as G
from ratedesk.sources import tables as T

HISTORY_SCHEMA = (
    "workbook_id bigint, customer string, carrier string, contract_number string, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
)


def delivery_periods(df: DataFrame, column: str, period: str) -> list:
    """Distinct delivery periods (``date_trunc(period, column)``) of a table, in order.

    One small aggregate; the driver receives one date per period.
    """
    starts = df.select(F.to_date(F.date_trunc(period, column)).alias("d")).distinct().orderBy("d")
    return [r[0] for r in starts.collect()]


def contract_history(
    spark: SparkSession, folder: str, store: str | None = None, period: str = "year"
) -> DataFrame:
    """Dated history of each sheet's contract details, merged delivery by delivery.

    Contract rows are replayed in deliveries of one ``period`` of
    ``received_at`` each (``day``, ``month``, ``quarter``...).
    Each merge writes the new history into its own folder under ``store`` and
    commits it; a restarted run resumes after the last committed delivery.
    """
    headers = T.contract_headers(spark, folder)
    log = CommitLog(spark, store or new_output_dir(spark, "contract_history"))
    done = log.committed()
    history = None
    if done:
        last = max(done)
        history = spark.read.schema(HISTORY_SCHEMA).parquet(done[last]["path"])
    for start in delivery_periods(headers, "received_at", period):
        unit = start.isoformat()
        if unit in done:
            continue
        delivery = headers.filter(F.to_date(F.date_trunc(period, "received_at")) == F.lit(start))
        merged = merge_contract_history(history, delivery)
        path = log.attempt_dir(unit)
        merged.write.parquet(path)
        log.commit(unit, {"path": path})
        history = spark.read.schema(HISTORY_SCHEMA).parquet(path)
    if history is None:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return history


def patched_rates_merge(
    spark: SparkSession, folder: str, store: str | None = None, period: str = "year", buckets: int = 64
) -> DataFrame:
    """Corrected rate lines kept current by merging deliveries period by period.

    Rate lines are delivered by ``received_at`` and corrections by
    ``issued_at``; each period's delivery is merged into the stored table
    under ``store`` and committed. A restarted run skips committed periods.
    The returned table equals the corrections applied to everything delivered.
    """
    from ratedesk.sinks.merge import MergedRates

    rates = T.rate_lines(spark, folder)
    patches = T.cell_patches(spark, folder)
    merged = MergedRates(spark, store or new_output_dir(spark, "patched_rates_merge"), buckets)
    starts = sorted(
        set(delivery_periods(rates, "received_at", period)) | set(delivery_periods(patches, "issued_at", period))
    )
    done = merged.committed_units()
    for start in starts:
        unit = start.isoformat()
        if unit in done:
            continue
        merged.merge(
            unit,
            rates.filter(F.to_date(F.date_trunc(period, "received_at")) == F.lit(start)),
            patches.filter(F.to_date(F.date_trunc(period, "issued_at")) == F.lit(start)),
        )
    return merged.table()


def rate_store_load(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load the rates of split rows and of raw workbooks into one stored table; return the table.

    Rows are corrected, filtered and coded; split rows take contract and port
    codes from the central tables, workbook rows from their own workbook.
    Loading the same input into the same ``store`` again changes nothing. Each
    load's folder keeps workbook rows with unreadable dates, and the reason,
    under ``workbooks``.
    """
    rates = RateStore(spark, store or new_output_dir(spark, "rate_store"), CODED_RATES_DDL)
    number, path = rates.next_load()
    grid, fixes = T.sheet_cells(spark, folder), T.cell_patches(spark, folder)
    split = staged(kept(spark, folder), "kept-rates")
    read = resolve_ports(filter_rates(patch_cells(sheet_rates_extract(spark, folder, f"{path}/workbooks"), fixes)))
    rows = coded_rates("rows", split, T.port_lookup(spark, folder), current(spark, folder)).union(
        coded_rates("workbook", read, G.lookup_sheet_scan(grid), G.extract_preamble(grid))
    )
    named = lambda source, table: table.select(F.lit(source).alias("source"), "workbook_id")
    rates.load(number, path, rows, named("rows", T.rate_lines(spark, folder)).union(named("workbook", grid)))
    return rates.table()
