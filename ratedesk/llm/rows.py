"""Decisions about single rows of a table, whatever their ids.

A row is known by its id and a hash of its text. Rows that share an id but not
their text are told apart, rows without an id take part, and rows equal in both
get the same decision. Whole rows travel as one value, so no column name can
clash with those used here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_mark(text_col: str) -> Column:
    return F.xxhash64(F.col(text_col))


def marked_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(row, id, mark)``: each row whole, with what it is known by."""
    return docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text_mark(text_col).alias("mark"))


def joined_rows(docs: DataFrame, decisions: DataFrame, how: str, id_col: str, text_col: str) -> DataFrame:
    """``marked_rows`` joined with a table that has ``id``, ``mark`` and further columns."""
    known = decisions.withColumnsRenamed({"id": "_id", "mark": "_mark"})
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark"))
    return marked_rows(docs, id_col, text_col).join(known, same, how)


def without_rows(docs: DataFrame, rejected: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` that are not in ``rejected`` (``id``, ``mark``), columns as they are."""
    return joined_rows(docs, rejected, "left_anti", id_col, text_col).select("row.*")
