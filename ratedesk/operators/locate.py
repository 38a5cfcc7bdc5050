"""Finding the rate table in a sheet whose layout is not known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratedesk import schema as S
from ratedesk.functions.dates import sheet_date

#: Header texts whose cells are dates, and those whose cells hold a price.
DATES, PRICES = ["Effective Date", "Expiry Date"], ["20DRY", "40DRY", "40HDRY", "45HDRY"]


def locate_rate_tables(grid: DataFrame, fewest: int = 8) -> DataFrame:
    """The rate table of each sheet that has one: its header row, columns, last row and missing headers.

    The header is the row with the most expected texts, whatever their case and
    outer spaces, and at least ``fewest``; the upper one of equals. Each row below
    counts for the table if a date or price column holds a date or a number, else
    against it. The table ends where this balance is highest, so that it spans
    gaps but not the notes below. Rows and columns count from 1; a table without
    data ends at its header.
    """
    sheet = ["workbook_id", "sheet"]
    expected = F.array(*[F.lit(h.lower()) for h in S.EXPECTED_HEADERS])
    folded = F.transform("cells", lambda c: F.lower(F.trim(c)))
    rows = grid.select(*sheet, "row_no", "cells", folded.alias("texts"))
    scored = rows.withColumn("found", F.size(F.array_intersect("texts", expected))).filter(F.col("found") >= fewest)
    top = F.max(F.struct("found", (-F.col("row_no")).alias("up"), "texts")).alias("top")
    headers = scored.groupBy(*sheet).agg(top).select(*sheet, (-F.col("top.up")).alias("header_row"), F.col("top.texts").alias("header"))
    places = F.filter(F.transform("header", lambda h, i: F.when(F.array_contains(expected, h), i + 1)), lambda i: i.isNotNull())
    missing = F.filter(F.array(*[F.lit(h) for h in S.EXPECTED_HEADERS]), lambda h: ~F.array_contains(F.filter("header", lambda t: t.isNotNull()), F.lower(h)))
    headers = headers.select(*sheet, "header_row", "header", F.array_min(places).alias("first_column"), F.array_max(places).alias("last_column"), missing.alias("missing"))

    def under(name: str):
        place = F.array_position("header", name.lower())
        return F.when(place > 0, F.try_element_at("cells", place.cast("int")))

    fits = [sheet_date(under(d)).isNotNull() for d in DATES] + [F.coalesce(under(p).rlike("[0-9]"), F.lit(False)) for p in PRICES]
    is_data = fits[0]
    for fit in fits[1:]:
        is_data = is_data | fit
    below = grid.join(headers.select(*sheet, "header_row", "header"), sheet).filter("row_no > header_row")
    below = below.select(*sheet, "row_no", F.when(is_data, 1).otherwise(-1).alias("vote"))
    balance = F.sum("vote").over(Window.partitionBy(*sheet).orderBy("row_no")).alias("balance")
    ends = below.select(*sheet, "row_no", balance).filter("balance > 0").groupBy(*sheet).agg(F.max(F.struct("balance", "row_no"))["row_no"].alias("end"))
    return headers.join(ends, sheet, "left").select(
        *sheet, "header_row", F.coalesce("end", "header_row").alias("last_row"), "first_column", "last_column", "missing"
    )
