"""File round trips and restarts: exports, streams and merges resume without
loss or duplicates."""

from __future__ import annotations

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from ratedesk import schema as S
from ratedesk.sinks.snapshots import write_sqlite_snapshots
from ratedesk.sinks.workbooks import write_workbooks
from ratedesk.sources import tables as T
from ratedesk.sources.lookup import lookup_scan
from ratedesk.sources.workbooks import workbook_scan
from ratedesk.sources.xlsx import read_workbook, write_workbook
from ratedesk.streaming.validation import validation_stream
from tests.compare import diff, spark_rows


def test_xlsx_codec_round_trip():
    rows = [(1, ["Customer Name", "Acme"]), (6, [None, None]), (7, ["a & b", "<x>", " lead", "_x0041_", "tab\tin"])]
    data = write_workbook([(S.RATES_SHEET, rows), (S.LOOKUPS_SHEET, [(1, ["port_name", "port_code"])])])
    got = [(s, r, c) for s, r, c in read_workbook(data)]
    assert got == [(S.RATES_SHEET, r, c) for r, c in rows] + [(S.LOOKUPS_SHEET, 1, ["port_name", "port_code"])]


def test_reader_takes_shared_strings_and_numbers():
    # A hand-written workbook in the shape spreadsheet programs save: shared strings,
    # numeric cells, a boolean and a sparse row. Values are made up for the test.
    import io
    import zipfile

    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   f'<sheet name="Lookups" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId7" Type="x" Target="/xl/worksheets/sheet9.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t>port_name</t></si>'
                   '<si><r><t>Port </t></r><r><t>Alpha</t></r></si></sst>')
        z.writestr("xl/worksheets/sheet9.xml", f'<worksheet xmlns="{main}"><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
                   '<row r="3"><c r="B3" t="s"><v>1</v></c><c r="D3"><v>45000</v></c><c r="E3"><v>12.5</v></c>'
                   '<c r="F3" t="b"><v>1</v></c></row></sheetData></worksheet>')
    got = list(read_workbook(buf.getvalue()))
    assert got == [("Lookups", 1, ["port_name"]), ("Lookups", 3, [None, "Port Alpha", None, "45000", "12.5", "TRUE"])]


def test_workbook_files_round_trip(spark, tiny, scratch):
    grid = T.sheet_cells(spark, tiny).select("workbook_id", "sheet", "row_no", "cells")
    manifest = write_workbooks(grid, f"{scratch}/books")
    assert manifest.count() == grid.select("workbook_id").distinct().count()
    back = workbook_scan(spark, f"{scratch}/books").select("workbook_id", "sheet", "row_no", "cells")
    assert diff(spark_rows(back), spark_rows(grid)) is None


def test_lookup_snapshots_round_trip(spark, tiny, scratch):
    ports = T.port_lookup(spark, tiny)
    write_sqlite_snapshots(ports.repartition(3), f"{scratch}/snap", "ports")
    assert len(glob.glob(f"{scratch}/snap/*.sqlite")) == 3
    assert diff(spark_rows(lookup_scan(spark, f"{scratch}/snap")), spark_rows(ports)) is None


def _read_exports(root):
    out = {}
    for path in glob.glob(f"{root}/group-*/attempt-*/files/workbook_id=*/*.csv"):
        wid = path.split("workbook_id=")[1].split("/")[0]
        out.setdefault(wid, []).append(path)
    return out


def test_stream_restart_replays_nothing(spark, tiny, scratch):
    rates = T.rate_lines(spark, tiny)
    days = sorted(r[0] for r in rates.select(F.to_date("received_at")).distinct().collect())
    cut = days[len(days) // 2]
    rates.filter(F.to_date("received_at") <= cut).write.parquet(f"{scratch}/in/a")
    first = validation_stream(spark, f"{scratch}/in/*", f"{scratch}/store")
    n_first = first.count()
    again = validation_stream(spark, f"{scratch}/in/*", f"{scratch}/store")
    assert again.count() == n_first
    rates.filter(F.to_date("received_at") > cut).write.parquet(f"{scratch}/in/b")
    final = validation_stream(spark, f"{scratch}/in/*", f"{scratch}/store")
    from ratedesk.operators.validation import validate_rate_lines

    expected = validate_rate_lines(rates).select("workbook_id", "row_idx", "reasons", "valid")
    assert diff(spark_rows(final), spark_rows(expected)) is None
