"""Reading date cells of rate workbooks.

A workbook writes its dates in one of three notations: ISO ``yyyy-mm-dd``,
day-first ``dd/mm/yyyy``, or a spreadsheet serial (whole days after
1899-12-30).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DMY = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
SERIAL = r"^[0-9]+\z"
SERIAL_EPOCH = "1899-12-30"
LAST_SERIAL = 2_958_465  # 9999-12-31


def _iso(c: Column) -> Column:
    return F.when(c.rlike(ISO), F.try_to_date(c, "yyyy-MM-dd"))


def _dmy(c: Column) -> Column:
    return F.when(c.rlike(DMY), F.try_to_date(c, "dd/MM/yyyy"))


def _serial(c: Column) -> Column:
    days = F.when(c.rlike(SERIAL), F.regexp_replace(c, "^0+(?=[0-9])", "").try_cast("long"))
    return F.date_add(F.lit(SERIAL_EPOCH).cast("date"), F.when(days <= LAST_SERIAL, days.cast("int")))


def sheet_date(c: Column) -> Column:
    """The date a cell denotes in any of the three notations, else null."""
    return F.coalesce(_iso(c), _dmy(c), _serial(c))


def date_notation(c: Column) -> Column:
    """'iso', 'dmy', 'serial', 'other' (unreadable text) or 'null' for one cell."""
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(_iso(c).isNotNull(), F.lit("iso"))
        .when(_dmy(c).isNotNull(), F.lit("dmy"))
        .when(c.rlike(SERIAL), F.lit("serial"))
        .otherwise(F.lit("other"))
    )
