"""Names and fixed vocabularies of ocean-freight rate sheets.

Everything here is data about the domain, stated once: the rate-sheet header
texts and the column names they map to, the surcharge glossary, the charges that
get columns in the import report, and the report's own header.
"""

from __future__ import annotations

# Rate-table header texts of the 'Ocean Freight Rates' sheet, left to right as a
# carrier usually sends them, with the column name each one is read into.
HEADER_COLUMNS: dict[str, str] = {
    "Receipt": "receipt",
    "Load Port": "load_port",
    "Discharge Port": "discharge_port",
    "Delivery": "delivery",
    "Effective Date": "effective_date",
    "Expiry Date": "expiry_date",
    "Service Mode": "service_mode",
    "Commodity Name": "commodity",
    "Inclusive Surcharges": "inclusive_surcharges",
    "Charge": "charge",
    "Rate Basis": "rate_basis",
    "20DRY": "raw_20dry",
    "40DRY": "raw_40dry",
    "40HDRY": "raw_40hdry",
    "45HDRY": "raw_45hdry",
}
EXPECTED_HEADERS: list[str] = list(HEADER_COLUMNS)

# Columns of a typed rate row, in table order.
RATE_COLUMNS: list[str] = [
    "workbook_id", "row_idx", "receipt", "load_port", "discharge_port", "delivery",
    "effective_date", "expiry_date", "service_mode", "commodity", "inclusive_surcharges",
    "charge", "rate_basis", "raw_20dry", "raw_40dry", "raw_40hdry", "raw_45hdry",
]

# Text columns that a manual cell correction may overwrite.
PATCHABLE_COLUMNS: list[str] = [
    "receipt", "load_port", "discharge_port", "delivery", "service_mode", "commodity",
    "inclusive_surcharges", "charge", "rate_basis", "raw_20dry", "raw_40dry", "raw_40hdry",
    "raw_45hdry",
]

# Price-text columns and the equipment label each one carries.
PRICE_CELLS: dict[str, str] = {
    "raw_20dry": "20DRY",
    "raw_40dry": "40DRY",
    "raw_40hdry": "40HDRY",
    "raw_45hdry": "45HDRY",
}
# The three equipment types kept in reports, and their report names.
KEPT_EQUIPMENT: dict[str, str] = {"raw_20dry": "20DC", "raw_40dry": "40DC", "raw_40hdry": "40HC"}

# The row filter of the import: container yard at both ends, freight of all
# kinds, priced per container.
SERVICE_MODE = "CY/CY"
COMMODITY = "FAK"
RATE_BASIS = "PER_CONTAINER"

# Surcharge glossary: the 18 charge codes a rate sheet may carry, alphabetical.
GLOSSARY: list[str] = [
    "BAS", "CFD", "CFO", "DDF", "DHC", "DPA", "EBS", "ERS", "EXP",
    "IMP", "LSS", "ODF", "OHC", "OPA", "PAE", "PSS", "RHI", "SBF",
]

# Charges with columns in the import report, in report order.
TEMPLATE_CHARGES: list[str] = [
    "BAS", "CFD", "CFO", "DHC", "ERS", "EXP", "IMP", "LSS", "OHC", "PSS", "RHI", "EBS", "PAE", "SBF",
]

# Terminal handling: origin and destination charge codes.
OHC = "OHC"
DHC = "DHC"

# A lane: one validity period, port pair and commodity of one sheet.
LANE: list[str] = ["workbook_id", "effective_date", "expiry_date", "origin", "destination", "commodity"]

# Measures of one charge in the report, in column order.
MEASURES: list[str] = ["currency", "20DC", "40DC", "40HC"]

# Leading columns of the import report, in order.
REPORT_LEADING: list[str] = [
    "Rate - Valid from", "Rate - Valid to", "Origin Port (name)", "Origin Port (code)",
    "Destination Port (name)", "Destination Port (code)", "Customer", "Carrier",
    "Contract Number", "Commodity", "THC Used",
]

# Labels of the contract preamble above the rate table.
PREAMBLE_LABELS: dict[str, str] = {
    "Customer Name": "customer",
    "Carrier": "carrier",
    "Contract Number": "contract_number",
}

# Sheet names of a rate workbook.
RATES_SHEET = "Ocean Freight Rates"
LOOKUPS_SHEET = "Lookups"
TEMPLATE_SHEET = "Final Import"
HEADER_ROW = 7  # sheet row holding the rate-table header
FIRST_DATA_ROW = 8  # sheet row of row_idx 0
PREAMBLE_LAST_ROW = 5


def charge_columns(charge: str) -> list[str]:
    """Report column names of one charge: '<code>, currency', '<code>, 20DC', ..."""
    return [f"{charge}, {m}" for m in MEASURES]


def report_columns(charges: list[str] | None = None) -> list[str]:
    """The report header for the given charges (the 14 template charges by default)."""
    charges = TEMPLATE_CHARGES if charges is None else charges
    return REPORT_LEADING + [c for ch in charges for c in charge_columns(ch)]


REPORT_COLUMNS: list[str] = report_columns()  # the 67-column import header

# Stored table layouts, as Spark DDL.
RATE_LINES_DDL = (
    "workbook_id bigint, row_idx bigint, receipt string, load_port string, discharge_port string, "
    "delivery string, effective_date date, expiry_date date, service_mode string, commodity string, "
    "inclusive_surcharges string, charge string, rate_basis string, raw_20dry string, raw_40dry string, "
    "raw_40hdry string, raw_45hdry string, received_at timestamp_ntz"
)
SHEET_CELLS_DDL = "workbook_id bigint, sheet string, row_no bigint, cells array<string>, received_at timestamp_ntz"
CELL_PATCHES_DDL = (
    "patch_id bigint, workbook_id bigint, row_idx bigint, column_name string, new_value string, "
    "issued_at timestamp_ntz"
)
