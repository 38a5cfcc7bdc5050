"""Contract-detail jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratedesk.operators import contracts as C
from ratedesk.sources import tables as T


def current_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Each sheet's one current customer, carrier and contract number."""
    return C.current_contracts(T.contract_headers(spark, folder))


def contract_amendments(spark: SparkSession, folder: str) -> DataFrame:
    """Sheets whose contract details were sent more than once."""
    return C.contract_amendments(T.contract_headers(spark, folder))
