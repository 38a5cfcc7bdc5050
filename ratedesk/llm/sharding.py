"""Shards of near-equal bytes whose files can be skipped by several columns at once.

Source, language and size are quantised into equal steps, their cell is placed on
a Hilbert curve, and the sorted rows are cut into runs of equal bytes. Cells that
are close on the curve are close in every dimension, so each shard covers a small
box of metadata and its minimum and maximum values let readers skip it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ratedesk.llm.ordering import running_totals
from ratedesk.llm.rows import joined_rows, text_mark
from ratedesk.session import ship_package, staged

SHARDS = 16
#: Steps per dimension as a power of two.
BITS = 6


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells`` (one column per dimension)."""
    x = cells.T.astype(np.int64).copy()
    for b in range(bits - 1, 0, -1):  # undo the rotations, from the coarsest step to the finest
        bit, low = 1 << b, (1 << b) - 1
        for row in x:
            swap = np.where(row & bit, 0, (x[0] ^ row) & low)
            x[0] ^= np.where(row & bit, low, swap)
            row ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << b), (1 << b) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for row in x:
            index = index << 1 | row >> b & 1
    return index


@F.pandas_udf(LongType())
def _curve(a: pd.Series, b: pd.Series, c: pd.Series) -> pd.Series:
    return pd.Series(hilbert_index(np.column_stack([a, b, c])))


def _quantised(rows: DataFrame, column: str) -> DataFrame:
    """Add ``_<column>``: the step of the column's sorted values, each step holding about as many bytes."""
    values = running_totals(rows.groupBy(column).agg(F.sum("size").alias("_bytes")), [F.col(column).asc_nulls_last()], "_bytes")
    total = values.agg(F.sum("_bytes")).first()[0] or 1
    step = F.floor(F.col("before_total") * (1 << BITS) / total).cast("long")
    steps = values.select(F.col(column).alias("_value"), step.alias(f"_{column}"))
    return rows.join(steps, F.col(column).eqNullSafe(F.col("_value"))).drop("_value")


def _assigned(docs: DataFrame, shards: int, id_col: str, text_col: str, source_col: str, lang_col: str) -> DataFrame:
    """What ``assign_shards`` returns, with ``id`` and ``mark`` of each row."""
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text_mark(text_col).alias("mark"), F.col(source_col).alias("source"), F.col(lang_col).alias("lang"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = staged(rows.withColumn("scale", F.floor(F.log2("size") * 4).cast("int")), "metadata")
    for column in ("source", "lang", "scale"):
        rows = _quantised(rows, column)
    placed = rows.select("id", "mark", "size", "text_crc32", _curve("_source", "_lang", "_scale").alias("curve"))
    placed = staged(running_totals(placed, [F.col("curve"), F.col("id"), F.col("mark")], "size"), "curve")
    total = placed.agg(F.sum("size")).first()[0] or 1
    middle = F.col("before_total") + F.col("size") / 2
    cut = placed.withColumn("shard", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int"))
    firsts = cut.groupBy("shard").agg(F.min("before_rows").alias("first"))
    return cut.join(firsts, "shard").select("id", "mark", "size", "text_crc32", "curve", "shard", (F.col("before_rows") - F.col("first")).alias("slot"))


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", lang_col: str = "lang") -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``curve``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus one, so empty and null texts weigh
    one. Shard sizes differ by no more than about one document. ``slot`` numbers
    the rows of a shard from 0 along the curve. Null metadata sorts last. Rows
    that repeat an id are documents like any other.
    """
    return _assigned(docs, shards, id_col, text_col, source_col, lang_col).drop("mark").withColumnRenamed("id", id_col)


def with_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", lang_col: str = "lang") -> DataFrame:
    """The documents with their ``shard`` (replacing a column of that name), ready to write by it.

    Rows equal in id and text go to one shard.
    """
    chosen = _assigned(docs, shards, id_col, text_col, source_col, lang_col).groupBy("id", "mark").agg(F.min("shard").alias("shard"))
    joined = joined_rows(docs, chosen, "inner", id_col, text_col)
    return joined.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() != "shard"], "shard")


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, source_col: str = "source", lang_col: str = "lang", **columns: str) -> None:
    """Write the documents under a new ``folder`` as one sub-folder per shard, sorted for skipping."""
    placed = with_shards(docs, shards, source_col=source_col, lang_col=lang_col, **columns)
    placed.repartitionByRange("shard", source_col, lang_col).sortWithinPartitions("shard", source_col, lang_col).write.partitionBy("shard").parquet(folder)
