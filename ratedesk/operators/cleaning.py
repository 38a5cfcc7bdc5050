"""Row-level preparation of rate lines: copies, corrections, filter, ports.

The canonical preparation of a delivery is ``kept_rates``: drop re-delivered
copies, apply the latest manual correction of each cell, keep CY/CY FAK
per-container rows and name each row's origin and destination.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratedesk import schema as S
from ratedesk.session import staged

ROW_KEY = ["workbook_id", "row_idx"]
RUN_LENGTH = 16


def repeated_keys(rate_lines: DataFrame) -> DataFrame:
    """Each (workbook_id, row_idx) that occurs more than once.

    The rows of a sheet are numbered one after another, so they are first counted in
    runs of ``RUN_LENGTH`` positions. A run with more rows than positions holds a
    repeat, and only the keys of such runs are counted one by one: no task keeps a
    counter for every row.
    """
    run = F.floor(F.col("row_idx") / RUN_LENGTH)
    place = F.expr(f"shiftleft(1, cast(pmod(row_idx, {RUN_LENGTH}) as int))")
    taken = F.coalesce(F.bit_count(F.bit_or(place)), F.lit(0))
    runs = rate_lines.groupBy(F.col("workbook_id").alias("_sheet"), run.alias("_run")).agg((F.count("*") > taken).alias("_repeats"))
    runs = staged(runs.filter("_repeats").drop("_repeats"), "runs-with-repeats")
    near = rate_lines.join(runs, F.col("workbook_id").eqNullSafe(F.col("_sheet")) & run.eqNullSafe(F.col("_run")), "left_semi")
    return near.groupBy(*ROW_KEY).count().filter("count > 1").drop("count")


def counted_rates(rate_lines: DataFrame) -> DataFrame:
    """One row per (workbook_id, row_idx) with ``copies``, its delivery count.

    Copies are equal in every column but ``received_at``. Few rows have any, so the
    keys are counted first, without the texts, and only rows whose key repeats are
    grouped on all other columns. All others pass as they are read: no task holds
    or shuffles whole rows for them.
    """
    repeated = staged(repeated_keys(rate_lines), "repeated-rows").withColumnsRenamed({c: f"_{c}" for c in ROW_KEY})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ROW_KEY]
    single = rate_lines.join(repeated, same, "left_anti").select(*S.RATE_COLUMNS, F.lit(1).cast("long").alias("copies"))
    several = rate_lines.join(repeated, same, "left_semi").groupBy(*S.RATE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return single.union(several)


def distinct_rates(rate_lines: DataFrame) -> DataFrame:
    """One row per (workbook_id, row_idx): re-delivered copies count once."""
    return counted_rates(rate_lines).select(*S.RATE_COLUMNS)


def latest_patches(patches: DataFrame) -> DataFrame:
    """Per row, the winning correction of every patchable cell.

    One column per patchable cell holds ``struct<issued_at, patch_id, new_value>``
    of its latest patch (ties: largest patch_id), or null when the cell has none.
    Patches naming other columns are dropped here.
    """
    valid = patches.filter(F.col("column_name").isin(S.PATCHABLE_COLUMNS))
    winners = [
        F.max(
            F.when(
                F.col("column_name") == c,
                F.struct("issued_at", "patch_id", "new_value"),
            )
        ).alias(c)
        for c in S.PATCHABLE_COLUMNS
    ]
    return valid.groupBy(*ROW_KEY).agg(*winners)


def patch_cells(rates: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply corrections to distinct rate rows; no row is added or removed.

    ``rates`` must already be distinct per row key. A winning patch replaces
    the cell even with null; patches of rows that do not exist find no partner
    in the left join and vanish. The winners are stored first: their size is then
    known, and the rates are not shuffled for a few corrections.
    """
    winners = staged(latest_patches(patches), "corrections")
    renamed = winners.select(*ROW_KEY, *[F.col(c).alias(f"_patch_{c}") for c in S.PATCHABLE_COLUMNS])
    joined = rates.join(renamed, ROW_KEY, "left")
    out = []
    for c in rates.columns:
        if c in S.PATCHABLE_COLUMNS:
            p = F.col(f"_patch_{c}")
            out.append(F.when(p.isNotNull(), p["new_value"]).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def passes_filter(
    service_mode: str = S.SERVICE_MODE,
    commodity: str = S.COMMODITY,
    rate_basis: str = S.RATE_BASIS,
) -> Column:
    """Exact, case- and space-sensitive test; a null cell does not pass.

    Plain comparisons, so that Parquet scans can apply them.
    """
    return (
        (F.col("service_mode") == service_mode)
        & (F.col("commodity") == commodity)
        & (F.col("rate_basis") == rate_basis)
    )


def filter_rates(df: DataFrame, **criteria: str) -> DataFrame:
    """Keep container-yard, freight-of-all-kinds, per-container rows."""
    return df.filter(passes_filter(**criteria))


def origin() -> Column:
    """Load port, else receipt; only null falls back."""
    return F.coalesce(F.col("load_port"), F.col("receipt"))


def destination() -> Column:
    """Discharge port, else delivery; only null falls back."""
    return F.coalesce(F.col("discharge_port"), F.col("delivery"))


def resolve_ports(df: DataFrame) -> DataFrame:
    """Add ``origin`` and ``destination`` port names."""
    return df.withColumn("origin", origin()).withColumn("destination", destination())


def charge_flags(df: DataFrame) -> DataFrame:
    """Add 0/1 ``has_ohc`` and ``has_dhc``: exact code match, null gives 0."""
    return df.withColumn(
        "has_ohc", F.when(F.col("charge") == S.OHC, 1).otherwise(0)
    ).withColumn("has_dhc", F.when(F.col("charge") == S.DHC, 1).otherwise(0))


def patched_rates(rate_lines: DataFrame, patches: DataFrame) -> DataFrame:
    """Distinct rate rows with corrections applied, before any filtering."""
    return patch_cells(distinct_rates(rate_lines), patches)


def kept_rates(rate_lines: DataFrame, patches: DataFrame) -> DataFrame:
    """Corrected rows that pass the filter, with origin and destination.

    Corrections touch few rows. All others are filtered in the scan, before any
    shuffle; a corrected row is filtered only after its cells are final, as a
    correction can bring it into the filter or take it out.
    """
    corrected = patches.filter(F.col("column_name").isin(S.PATCHABLE_COLUMNS)).select(*ROW_KEY).distinct()
    plain = distinct_rates(filter_rates(rate_lines).join(corrected, ROW_KEY, "left_anti"))
    fixed = filter_rates(patched_rates(rate_lines.join(corrected, ROW_KEY, "left_semi"), patches))
    return resolve_ports(plain.union(fixed))
