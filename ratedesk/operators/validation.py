"""Basic checks of delivered rate lines, with reason codes for a quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratedesk import schema as S
from ratedesk.functions.prices import spec_price, stripped
from ratedesk.operators.cleaning import counted_rates

REDELIVERED = "redelivered"


def bad_price(c: str) -> Column:
    """A non-blank cell that strict rules read as neither amount nor currency; a zero is an amount."""
    p = spec_price(F.col(c))
    blank = F.coalesce(stripped(F.col(c)) == "", F.lit(True))
    return ~blank & p["amount"].isNull() & p["currency"].isNull() & ~p["zero"]


def row_reasons(copies: Column) -> Column:
    """Sorted codes of failed checks of one distinct row; ``copies`` is its delivery count."""
    checks = [
        F.when(copies > 1, F.lit(REDELIVERED)),
        F.when(F.col("charge").isNull(), F.lit("missing_charge")),
        F.when(F.col("charge").isNotNull() & ~F.col("charge").isin(S.GLOSSARY), F.lit("unknown_charge")),
        F.when(F.col("effective_date").isNull() | F.col("expiry_date").isNull(), F.lit("missing_date")),
        F.when(F.col("expiry_date") < F.col("effective_date"), F.lit("expiry_before_effective")),
        F.when(F.col("load_port").isNull() & F.col("receipt").isNull(), F.lit("no_origin")),
        F.when(F.col("discharge_port").isNull() & F.col("delivery").isNull(), F.lit("no_destination")),
        F.when(bad_price("raw_20dry") | bad_price("raw_40dry") | bad_price("raw_40hdry"), F.lit("bad_price")),
    ]
    return F.array_sort(F.filter(F.array(*checks), lambda r: r.isNotNull()))


def is_valid(reasons: Column) -> Column:
    """Valid when no check failed; a re-delivery alone does not block a row."""
    return F.size(F.filter(reasons, lambda r: r != F.lit(REDELIVERED))) == 0


def validate_rate_lines(rate_lines: DataFrame) -> DataFrame:
    """One row per (workbook_id, row_idx): its columns, copies, reasons and validity."""
    rows = counted_rates(rate_lines).select("workbook_id", "row_idx", "copies", *S.RATE_COLUMNS[2:])
    checked = rows.withColumn("reasons", row_reasons(F.col("copies")))
    return checked.withColumn("valid", is_valid(F.col("reasons")))
