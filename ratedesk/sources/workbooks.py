"""Scanning folders of binary workbooks into row grids.

``spark.read.format("binaryFile")`` lists and reads the files; each task
decodes its files with the cell-value codec of ``ratedesk.sources.xlsx`` in an
Arrow-batched ``mapInPandas``. Files are never split, so the work spreads over
files, and a file's rows stream out one sheet at a time.
"""

from __future__ import annotations

import os
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ratedesk.session import ship_package

from ratedesk.sources.xlsx import read_workbook

GRID_SCHEMA = "workbook_id bigint, path string, sheet string, row_no bigint, cells array<string>"
_ID = re.compile(r"^([0-9]+)\.xlsx$")


def _workbook_id(path: str):
    m = _ID.match(os.path.basename(path))
    return int(m.group(1)) if m else None


def _decode(batches):
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            wid = _workbook_id(path)
            rows = [(wid, path, sheet, row_no, cells) for sheet, row_no, cells in read_workbook(bytes(content))]
            if rows:
                yield pd.DataFrame(rows, columns=["workbook_id", "path", "sheet", "row_no", "cells"])


def workbook_scan(spark: SparkSession, folder: str, pattern: str = "*.xlsx", sheet: str | None = None) -> DataFrame:
    """Every row of every sheet of the workbooks in ``folder``.

    ``workbook_id`` comes from a numeric file name (``<id>.xlsx``), else null.
    Blank cells are null elements; row numbers are the sheet's own.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    grid = files.select("path", "content").mapInPandas(_decode, GRID_SCHEMA)
    return grid if sheet is None else grid.filter(grid.sheet == sheet)
