"""What each new version of a sheet changes against the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_sheets(sheets: DataFrame, series: list[str]) -> DataFrame:
    """``(workbook_id, prev_workbook_id)`` for every sheet that follows another of its series.

    Sheets stand in order of ``first_received``, then number.
    """
    in_order = Window.partitionBy(*series).orderBy("first_received", "workbook_id")
    return sheets.withColumn("prev_workbook_id", F.lag("workbook_id").over(in_order)).filter("prev_workbook_id is not null")


def entry_changes(entries: DataFrame, pairs: DataFrame, subject: list[str], values: list[str]) -> DataFrame:
    """Entries that only one sheet of a pair has, with the kind of ``change``.

    ``entries`` are distinct rows of ``workbook_id``, ``subject`` and ``values``;
    ``pairs`` name each sheet and the one before it. An entry is ``added`` or
    ``dropped`` if the other sheet says nothing on its subject, else
    ``new_price`` or ``old_price``. Nulls equal each other.
    """
    pair = ["workbook_id", "prev_workbook_id"]
    new = entries.join(pairs.select(*pair), "workbook_id").withColumn("_new", F.lit(1))
    old = entries.withColumnRenamed("workbook_id", "prev_workbook_id").join(pairs.select(*pair), "prev_workbook_id").withColumn("_new", F.lit(0))
    # One shuffle by subject serves both the comparison of entries and that of subjects.
    both = new.unionByName(old).repartition(*pair, *subject)
    sides = both.groupBy(*pair, *subject, *values).agg(F.max("_new").alias("in_new"), F.min("_new").alias("all_new"))
    on_subject = Window.partitionBy(*pair, *subject)
    sheets = F.max("in_new").over(on_subject) - F.min("all_new").over(on_subject) + 1
    changed = sides.withColumn("sheets", sheets).filter("in_new = all_new")
    kind = (
        F.when(F.col("sheets") == 1, F.when(F.col("in_new") == 1, "added").otherwise("dropped"))
        .when(F.col("in_new") == 1, "new_price")
        .otherwise("old_price")
    )
    return changed.select(*pair, kind.alias("change"), *subject, *values)
