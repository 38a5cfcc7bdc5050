"""Positions within groups that stay balanced when one group is huge.

A plain ``row_number()`` over ``Window.partitionBy(group)`` sends a whole group
to one task. A single rate sheet may hold a large share of all rows, so
positions are computed in two levels instead: rows are numbered inside fixed
slices of the ordering key (each slice is bounded by ``slice_width``), and each
slice is shifted by the number of rows in the earlier slices of its group, which
comes from a small table of slice counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SLICE_WIDTH = 1 << 16


def position_in_group(
    df: DataFrame,
    group: list[str],
    order: str,
    out: str,
    slice_width: int = DEFAULT_SLICE_WIDTH,
) -> DataFrame:
    """Add ``out``: the 0-based rank of ``order`` (a long, distinct within each group).

    Group keys must be non-null. Slices hold ``order`` values of one
    ``slice_width`` range, so at most that many rows share a window partition.
    """
    sliced = df.withColumn("_slice", F.floor(F.col(order) / F.lit(slice_width)))
    counts = sliced.groupBy(*group, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_slice")
    offsets = counts.select(
        *group, "_slice", (F.sum("_n").over(before) - F.col("_n")).alias("_offset")
    )
    within = Window.partitionBy(*group, "_slice").orderBy(order)
    numbered = sliced.withColumn("_rn", F.row_number().over(within))
    return (
        numbered.join(offsets, [*group, "_slice"])
        .withColumn(out, (F.col("_offset") + F.col("_rn") - 1).cast("long"))
        .drop("_slice", "_rn", "_offset")
    )
