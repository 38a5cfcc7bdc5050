"""Import-report jobs and the checks built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratedesk import schema as S
from ratedesk.operators import lanes as L
from ratedesk.operators import report as R
from ratedesk.operators.cleaning import ROW_KEY, kept_rates
from ratedesk.operators.ports import lane_port_codes as attach_lane_codes
from ratedesk.operators.ports import unknown_port_names
from ratedesk.operators.prices import expand_prices
from ratedesk.operators.validation import validate_rate_lines
from ratedesk.plans.common import current, kept
from ratedesk.session import new_output_dir, staged
from ratedesk.sources import tables as T

def rate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The coded import report: workbook_id plus the 67 import columns."""
    return R.rate_report(kept(spark, folder), T.port_lookup(spark, folder), current(spark, folder))


def rate_report_spec(spark: SparkSession, folder: str) -> DataFrame:
    """The report meeting the written acceptance criteria."""
    return R.rate_report_spec(kept(spark, folder), T.port_lookup(spark, folder), current(spark, folder))


def rate_report_long(spark: SparkSession, folder: str) -> DataFrame:
    """The coded import report with one row per lane, port pair, charge and price."""
    return R.rate_report_long(kept(spark, folder), T.port_lookup(spark, folder), current(spark, folder))


def import_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """What manual cell corrections change in an import that was loaded without them.

    Rows of the long report that stand only in the import before the corrections
    are ``removed``, those only in the one after them ``added``. A lane's rows
    follow from the lane alone, so only lanes that hold a corrected row, before or
    after its correction, are built.
    """
    rates, fixes, ports = T.rate_lines(spark, folder), T.cell_patches(spark, folder), T.port_lookup(spark, folder)
    before, after = kept_rates(rates, fixes.filter(F.lit(False))), kept_rates(rates, fixes)
    corrected = fixes.filter(F.col("column_name").isin(S.PATCHABLE_COLUMNS)).select(*ROW_KEY).distinct()
    touched = [rows.join(corrected, ROW_KEY, "left_semi").select(*S.LANE) for rows in (before, after)]
    touched = staged(touched[0].union(touched[1]).distinct(), "corrected-lanes").withColumnsRenamed({c: f"_{c}" for c in S.LANE})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in S.LANE]
    report = lambda rows: R.rate_report_long(rows.join(touched, same, "left_semi"), ports, current(spark, folder))
    old, new = report(before), report(after)
    both = old.withColumn("change", F.lit("removed")).union(new.withColumn("change", F.lit("added")))
    changed = both.groupBy(*old.columns).agg(F.min("change").alias("change"), F.count(F.lit(1)).alias("_n"))
    return changed.filter("_n = 1").select("change", *old.columns)


def report_unpivot(spark: SparkSession, folder: str) -> DataFrame:
    """The spec report flattened to one row per lane, port pair and priced charge."""
    report = rate_report_spec(spark, folder)
    return R.report_unpivot(report, R.report_charges(report))


def report_unpivot_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per sheet, how many rows the strict report and its flattened form have."""
    k = kept(spark, folder)
    return R.unpivot_counts(k, T.port_lookup(spark, folder), R.priced_charges_of_rows(k))


def lane_port_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every lane with its origin and destination port codes, fan-out included."""
    lanes = kept(spark, folder).select(*S.LANE).distinct()
    return attach_lane_codes(lanes, T.port_lookup(spark, folder))


def base_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Strict BAS prices of kept rows with port codes."""
    rows = kept(spark, folder).filter(F.col("charge") == "BAS")
    priced = expand_prices(rows, "spec", keep=["workbook_id", "row_idx", *S.LANE[1:]])
    coded = attach_lane_codes(priced, T.port_lookup(spark, folder))
    return coded.select(
        "workbook_id", "row_idx", *S.LANE[1:], "origin_code", "destination_code", *S.MEASURES
    )


def _sizes(spark: SparkSession, folder: str, k: DataFrame | None = None) -> DataFrame:
    """Exact per-lane sizes of both reports (see ``report_sizes``)."""
    k = k if k is not None else kept(spark, folder)
    return R.report_sizes(k, T.port_lookup(spark, folder), R.priced_charges_of_rows(k))


def lane_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Lanes producing several coded report rows, with the factors that explain them.

    ``rows_out`` is the lane's exact coded report row count, computed from its
    charge and port multiplicities rather than by enumerating the rows, which
    for a lane with many repeated charges can run into trillions.
    """
    k = kept(spark, folder)
    ports = T.port_lookup(spark, folder)
    sizes = R.report_sizes(k, ports, [])
    return sizes.filter(F.coalesce(F.col("coded_rows") > 1, F.lit(True))).select(
        *S.LANE, F.col("coded_rows").alias("rows_out"), "charge_factor", "port_factor"
    )


def report_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per sheet: coded report rows and how many are exact repeats.

    Both counts are exact and come from per-lane multiplicities: repeats arise
    only inside a lane, from repeated price tuples and repeated lookup rows.
    """
    sizes = R.report_sizes(kept(spark, folder), T.port_lookup(spark, folder), [])
    return (
        sizes.groupBy("workbook_id")
        .agg(
            R.exact_sum("coded_rows").alias("coded_rows"),
            R.exact_sum("coded_distinct_rows").alias("distinct_rows"),
        )
        .withColumn("removed", F.col("coded_rows") - F.col("distinct_rows"))
    )


def workbook_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One quality line per rate sheet; report sizes are exact counts."""
    k = staged(kept(spark, folder), "kept-rates")
    ports = T.port_lookup(spark, folder)
    sizes = _sizes(spark, folder, k)
    per = [
        validate_rate_lines(T.rate_lines(spark, folder))
        .groupBy("workbook_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(~F.col("valid"), F.lit(1))).alias("invalid_rows"),
        ),
        k.groupBy("workbook_id").agg(F.count(F.lit(1)).alias("kept_rows")),
        sizes.groupBy("workbook_id").agg(
            F.count(F.lit(1)).alias("lanes"),
            R.exact_sum("coded_rows").alias("coded_rows"),
            R.exact_sum("spec_rows").alias("spec_rows"),
        ),
        unknown_port_names(k, ports).groupBy("workbook_id").agg(F.count(F.lit(1)).alias("unknown_names")),
        T.contract_headers(spark, folder).select("workbook_id").distinct().withColumn("has_contract", F.lit(True)),
    ]
    out = per[0]
    for t in per[1:]:
        out = out.join(t, "workbook_id", "left")
    counts = ["rows", "kept_rows", "lanes", "coded_rows", "spec_rows", "unknown_names", "invalid_rows"]
    no_lanes = F.col("lanes").isNull()  # a sheet without lanes has no report rows; a null size is one too large to state
    return out.select(
        "workbook_id",
        *[
            (F.when(no_lanes, F.lit(0)).otherwise(F.col(c)) if c in ("coded_rows", "spec_rows") else F.coalesce(c, F.lit(0))).cast("long").alias(c)
            for c in counts
        ],
        F.coalesce(F.col("has_contract"), F.lit(False)).alias("has_contract"),
    )


def report_export(spark: SparkSession, folder: str, output: str | None = None, groups: int = 4, layout: str = "wide") -> DataFrame:
    """Write the coded report as one CSV output per sheet; return the manifest.

    ``layout`` is ``wide`` (a row per lane, four columns per charge) or ``long``
    (a row per price), which stays in proportion to the sheet however often its
    lanes repeat a charge.
    ``output`` defaults to a fresh folder under the shared folder; pointing a
    rerun at the same ``output`` resumes a stopped export.
    """
    from ratedesk.sinks.export import export_report

    build = {"wide": R.rate_report, "long": R.rate_report_long}[layout]
    report = build(kept(spark, folder), T.port_lookup(spark, folder), current(spark, folder), keep_order=True)
    return export_report(report, output or new_output_dir(spark, "report_export"), groups=groups)
