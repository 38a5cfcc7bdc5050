"""Jobs over delivered rate rows: filter, ports, corrections, delivery checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratedesk import schema as S
from ratedesk.functions.prices import stripped
from ratedesk.operators import cleaning
from ratedesk.plans.common import distinct_rows, kept, patched
from ratedesk.operators.validation import validate_rate_lines
from ratedesk.session import new_output_dir
from ratedesk.sinks.tables import read_route, write_split
from ratedesk.sources import tables as T

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()


def filter_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered rows (copies once) that are CY/CY, FAK and per container."""
    return cleaning.filter_rates(distinct_rows(spark, folder))


def resolve_ports(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered row's origin and destination port names."""
    return cleaning.resolve_ports(distinct_rows(spark, folder)).select(
        "workbook_id", "row_idx", "origin", "destination"
    )


def patch_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered rows with the latest correction of each cell applied."""
    return patched(spark, folder)


def charge_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Kept rows marked as origin or destination terminal handling."""
    return cleaning.charge_flags(kept(spark, folder)).select(
        "workbook_id", "row_idx", "charge", "has_ohc", "has_dhc"
    )


def ascii_upper(c):
    return F.translate(c, LOWER, UPPER)


def ascii_lower(c):
    return F.translate(c, UPPER, LOWER)


def charge_code_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Charge texts outside the glossary, with the glossary code they fold to."""
    rows = patched(spark, folder).filter(F.col("charge").isNotNull() & ~F.col("charge").isin(S.GLOSSARY))
    agg = rows.groupBy("charge").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("workbook_id").alias("workbooks")
    )
    folded = ascii_upper(stripped(F.col("charge")))
    return agg.select(
        "charge",
        "rows",
        F.col("workbooks").cast("long"),
        folded.alias("folded"),
        F.when(folded.isin(S.GLOSSARY), folded).alias("glossary_match"),
    )


def filter_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sheet: rows, rows failing each filter criterion, rows kept."""
    def fails(c: str, value: str):
        return F.sum(F.when(F.coalesce(F.col(c) == value, F.lit(False)), 0).otherwise(1)).cast("long")

    return patched(spark, folder).groupBy("workbook_id").agg(
        F.count(F.lit(1)).alias("rows"),
        fails("service_mode", S.SERVICE_MODE).alias("bad_service_mode"),
        fails("commodity", S.COMMODITY).alias("bad_commodity"),
        fails("rate_basis", S.RATE_BASIS).alias("bad_rate_basis"),
        F.sum(F.when(cleaning.passes_filter(), 1).otherwise(0)).cast("long").alias("kept"),
    )


def patch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What happened to every manual correction."""
    patches = T.cell_patches(spark, folder)
    cells = F.create_map(*[x for c in S.PATCHABLE_COLUMNS for x in (F.lit(c), F.col(c))])
    named = patches.select(*cleaning.ROW_KEY).distinct()  # few rows, so the others are left out in the scan
    rows = cleaning.distinct_rates(T.rate_lines(spark, folder).join(named, cleaning.ROW_KEY, "left_semi")).select(
        "workbook_id", "row_idx", cells.alias("_cells"), F.lit(True).alias("_exists")
    )
    same_cell = Window.partitionBy("workbook_id", "row_idx", "column_name")
    order = F.struct("issued_at", "patch_id")
    audited = patches.join(rows, ["workbook_id", "row_idx"], "left").withColumn(
        "_latest", F.max(order).over(same_cell)
    )
    status = (
        F.when(~F.col("column_name").isin(S.PATCHABLE_COLUMNS), F.lit("unknown_column"))
        .when(F.col("_exists").isNull(), F.lit("missing_row"))
        .when(F.col("_latest") != order, F.lit("superseded"))
        .otherwise(F.lit("applied"))
    )
    audited = audited.withColumn("status", status)
    return audited.select(
        "patch_id",
        "workbook_id",
        "row_idx",
        "column_name",
        "status",
        F.when(F.col("status").isin("applied", "superseded"), F.col("_cells")[F.col("column_name")]).alias(
            "old_value"
        ),
    )


DUPLICATE_KEY = [
    "workbook_id", "effective_date", "expiry_date", "receipt", "load_port", "discharge_port",
    "delivery", "service_mode", "commodity", "charge", "rate_basis",
]


def duplicate_rate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows repeated within a sheet, and how many price variants the repeats hold."""
    groups = distinct_rows(spark, folder).groupBy(*DUPLICATE_KEY).agg(
        F.min("row_idx").alias("first_row"),
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_list("row_idx")).alias("row_idxs"),
        F.size(F.collect_set(F.struct("raw_20dry", "raw_40dry", "raw_40hdry"))).cast("long").alias("price_variants"),
    )
    return groups.filter(F.col("rows") >= 2).select("workbook_id", "first_row", "rows", "row_idxs", "price_variants")


def late_deliveries(spark: SparkSession, folder: str, grace_hours: int = 24) -> DataFrame:
    """Per sheet: rows arriving well after its first delivery, re-deliveries, latest delay."""
    pairs = T.rate_lines(spark, folder).groupBy("workbook_id", "row_idx").agg(
        F.min("received_at").alias("_first"), F.max("received_at").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    sheets = pairs.groupBy("workbook_id").agg(
        F.min("_first").alias("first_received"), F.max("_last").alias("_latest")
    )
    late = F.col("_first") > F.col("first_received") + F.expr(f"INTERVAL {int(grace_hours)} HOURS")
    return (
        pairs.join(sheets, "workbook_id")
        .groupBy("workbook_id", "first_received", "_latest")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late_rows"),
            F.sum(F.when(F.col("_n") > 1, 1).otherwise(0)).cast("long").alias("redelivered_rows"),
        )
        .select(
            "workbook_id",
            "first_received",
            "rows",
            "late_rows",
            "redelivered_rows",
            F.timestamp_diff("SECOND", F.col("first_received"), F.col("_latest")).cast("long").alias(
                "max_delay_seconds"
            ),
        )
    )


def rate_lines_validate(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Check every delivered pair; route valid rows onward and failing rows to quarantine.

    One pass writes ``valid`` (one copy of each passing row) and
    ``quarantine`` (failing rows with their reasons) under ``output``; the
    returned verdicts are read back from what was written.
    """
    checked = validate_rate_lines(T.rate_lines(spark, folder))
    out = output or new_output_dir(spark, "rate_lines_validate")
    write_split(checked, out, F.col("valid"), "valid", "quarantine")
    valid = read_route(spark, out, checked, "valid")
    quarantine = read_route(spark, out, checked, "quarantine")
    return valid.unionByName(quarantine).select("workbook_id", "row_idx", "reasons", "valid")
