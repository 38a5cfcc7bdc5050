"""Column expressions for cleaning rate-sheet cells.

Every function here takes and returns ``pyspark.sql.Column`` objects built from
built-in Spark SQL functions, so they compile into whole-stage generated code and
never leave the JVM.
"""

from ratedesk.functions.prices import (
    coded_price,
    majority_currency_coded,
    majority_currency_spec,
    normalized_text,
    spec_price,
)
from ratedesk.functions.dates import sheet_date, date_notation

__all__ = [
    "coded_price",
    "majority_currency_coded",
    "normalized_text",
    "spec_price",
    "sheet_date",
    "date_notation",
]
