"""Import reports from raw workbooks, their sizes, and corrections at the row filter."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from ratedesk import schema as S
from ratedesk.operators.cleaning import kept_rates
from ratedesk.plans import reports
from ratedesk.sources import tables as T

START, END = dt.date(2026, 1, 1), dt.date(2026, 6, 30)


def _rate(discharge, charge, *prices, start="2026-01-01", mode="CY/CY", included=None):
    prices = [*prices, None, None, None, None][:4]
    return [None, "Oslo", discharge, None, start, "2026-06-30", mode, "FAK", included, charge, "PER_CONTAINER", *prices]


@pytest.fixture(scope="module")
def workbooks(spark, tmp_path_factory):
    """Two small workbooks made up for the tests; the second one has faults and no rates."""
    template = ["Origin Port (code)", None, "LSS, currency", "LSS, 20DC", "BAS, currency", "BAS, 20DC", "BAS, 40DC", "BAS, 40HC", "Remarks", "BAS, currency"]
    rates = [
        _rate("Rotterdam", "BAS", "1200 USD", "2000 USD", "2100 USD", included="OHC"),
        _rate("Rotterdam", "BAS", "1300 USD", "2000 USD", "2100 USD"),
        _rate("Rotterdam", "BAS", "1300 USD", "2000 USD", "2100 USD"),
        _rate("Rotterdam", "LSS", "10 USD"),
        _rate("Rotterdam", "XYZ", "5 EUR"),
        _rate("Bergen", "BAS", "0 USD"),
        _rate("Bergen", "BAS", "7 USD", start="soon"),
        _rate("Bergen", "BAS", "7 USD", mode="CY/SD"),
    ]
    faulty = [h for h in S.EXPECTED_HEADERS if h != "45HDRY"] + ["Charge", "Note"]
    grid = {
        (1, S.RATES_SHEET): {1: ["Customer Name", "Acme"], 2: ["Carrier", "Blue, Line"], 3: ["Contract Number", "C-1"], 7: S.EXPECTED_HEADERS, **dict(enumerate(rates, 8))},
        (1, S.LOOKUPS_SHEET): {1: ["port_name", "port_code"], 2: ["Oslo", "NOOSL"], 3: ["Oslo", "NOOSX"], 4: ["Rotterdam", None], 5: ["Oslo", "NOOSL"]},
        (1, S.TEMPLATE_SHEET): {1: template},
        (2, S.RATES_SHEET): {1: ["customer name ", "Acme"], 2: ["Carrier", "A"], 3: ["Carrier", "B"], 7: faulty},
    }
    folder = str(tmp_path_factory.mktemp("books"))
    rows = [(book, sheet, n, cells, dt.datetime(2026, 1, 1)) for (book, sheet), table in grid.items() for n, cells in table.items()]
    spark.createDataFrame(rows, S.SHEET_CELLS_DDL).write.parquet(f"{folder}/sheet_cells.parquet")
    return folder


def test_counts_equal_the_reports_they_foretell(spark, tiny):
    got = {r["workbook_id"]: (r["report_rows"], r["unpivot_rows"]) for r in reports.report_unpivot_counts(spark, tiny).collect()}
    count = lambda df: {r[0]: r[1] for r in df.groupBy("workbook_id").count().collect()}
    wide, flat = count(reports.rate_report_spec(spark, tiny)), count(reports.report_unpivot(spark, tiny))
    assert got == {book: (n, flat.get(book, 0)) for book, n in wide.items()}


def test_corrections_move_rows_across_the_filter(spark):
    modes = ["CY/CY", "CY/CY", "CY/SD", "CY/SD", "CY/CY", None]
    rates = [{"workbook_id": 1, "row_idx": i, "service_mode": m, "commodity": "FAK", "rate_basis": "PER_CONTAINER"} for i, m in enumerate(modes)]
    rates = spark.createDataFrame([*rates, rates[0], rates[1]], S.RATE_LINES_DDL)
    at = dt.datetime(2026, 1, 1)
    fixes = [(1, 1, 1, "service_mode", "SD/SD", at), (2, 1, 2, "service_mode", "CY/CY", at), (3, 1, 4, "remarks", "x", at), (4, 1, 5, "charge", "BAS", at)]
    kept = kept_rates(rates, spark.createDataFrame(fixes, S.CELL_PATCHES_DDL))
    assert sorted(r["row_idx"] for r in kept.collect()) == [0, 2, 4]


def test_the_row_filter_reaches_the_scan(spark, tiny, capsys):
    reports.lane_port_codes(spark, tiny).explain("formatted")
    pushed = [line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line]
    assert any(all(f"EqualTo({c}," in line for c in ("service_mode", "commodity", "rate_basis")) for line in pushed)


def test_a_long_report_is_exported_whole(spark, tiny, scratch):
    manifest = {r["workbook_id"]: r["rows"] for r in reports.report_export(spark, tiny, f"{scratch}/out", layout="long").collect()}
    report = reports.rate_report_long(spark, tiny)
    assert manifest == {r["workbook_id"]: r["count"] for r in report.groupBy("workbook_id").count().collect()}
    for book in list(manifest)[:3]:
        lines = [line for path in sorted(glob.glob(f"{scratch}/out/group-*/attempt-*/files/workbook_id={book}/*.csv")) for line in open(path, encoding="utf-8")]
        assert lines[0].strip() == ",".join(report.columns[1:]) and len(lines) == manifest[book] + 1
