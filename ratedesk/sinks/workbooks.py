"""Writing row grids as one xlsx workbook per ``workbook_id``."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame

from ratedesk import schema as S
from ratedesk.session import ship_package
from ratedesk.sources.files import put_file, qualified
from ratedesk.sources.xlsx import write_workbook

SHEET_ORDER = [S.RATES_SHEET, S.LOOKUPS_SHEET, S.TEMPLATE_SHEET]
MANIFEST_SCHEMA = "workbook_id bigint, path string, sheets int, rows bigint"


def _sheet_rank(name: str):
    return (SHEET_ORDER.index(name) if name in SHEET_ORDER else len(SHEET_ORDER), name)


def write_workbooks(grid: DataFrame, folder: str) -> DataFrame:
    """Write ``grid`` (workbook_id, sheet, row_no, cells) as ``<folder>/<workbook_id>.xlsx``.

    One group per workbook; a workbook holds at most a sheet's 1,048,576 rows
    per sheet, which bounds the group. The manifest is written to
    ``<folder>/_manifest`` (that write runs the job) and returned.
    """
    folder = qualified(grid.sparkSession, folder.rstrip("/"))
    ship_package(grid.sparkSession)

    def one_workbook(pdf: pd.DataFrame) -> pd.DataFrame:
        wid = int(pdf["workbook_id"].iloc[0])
        sheets = []
        for name in sorted(pdf["sheet"].unique(), key=_sheet_rank):
            part = pdf[pdf["sheet"] == name].sort_values("row_no")
            rows = [(int(r), list(c) if c is not None else []) for r, c in zip(part["row_no"], part["cells"])]
            sheets.append((name, rows))
        path = f"{folder}/{wid}.xlsx"
        put_file(path, write_workbook(sheets))
        return pd.DataFrame([{"workbook_id": wid, "path": path, "sheets": len(sheets), "rows": len(pdf)}])

    manifest = grid.select("workbook_id", "sheet", "row_no", "cells").groupBy("workbook_id").applyInPandas(
        one_workbook, MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{folder}/_manifest")
    return grid.sparkSession.read.parquet(f"{folder}/_manifest")
