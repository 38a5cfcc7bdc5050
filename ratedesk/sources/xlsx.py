"""Minimal Office Open XML spreadsheet codec for cell values.

Only what rate workbooks need: sheet names, shared and inline strings, numbers
and booleans, sparse cells, and the ``_xHHHH_`` escapes for characters XML
cannot carry. Styles, formulas and formatting are ignored. Used inside Spark
tasks, one workbook at a time.
"""

from __future__ import annotations

import io
import re
import zipfile
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL = "http://schemas.openxmlformats.org/package/2006/relationships"
_NS = {"m": MAIN}
_REF = re.compile(r"([A-Z]+)([0-9]+)")
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_INVALID = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f￾￿]|_(?=x[0-9A-Fa-f]{4}_)")


def column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def column_letters(index: int) -> str:
    out = ""
    index += 1
    while index:
        index, r = divmod(index - 1, 26)
        out = chr(65 + r) + out
    return out


def _decode(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _encode(text: str) -> str:
    return escape(_INVALID.sub(lambda m: f"_x{ord(m.group(0)):04X}_", text))


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{MAIN}}}t"))


def _number_text(v: str) -> str:
    """Render a stored number as a reader would show it: whole numbers without '.0'."""
    try:
        number = Decimal(v)
    except InvalidOperation:
        return v
    if number.is_finite() and number == number.to_integral_value():
        return str(int(number))
    return v


def read_workbook(data: bytes):
    """Yield ``(sheet_name, row_no, cells)`` for every row element of every sheet."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_decode(_text_of(si)) for si in root.findall("m:si", _NS)]
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels}
        book = ET.fromstring(z.read("xl/workbook.xml"))
        for sheet in book.find("m:sheets", _NS):
            target = targets[sheet.get(f"{{{REL}}}id")].lstrip("/")
            path = target if target.startswith("xl/") else f"xl/{target}"
            for row_no, cells in _read_sheet(z.read(path), shared):
                yield sheet.get("name"), row_no, cells


def _read_sheet(xml: bytes, shared: list[str]):
    root = ET.fromstring(xml)
    data = root.find("m:sheetData", _NS)
    if data is None:
        return
    for n, row in enumerate(data.findall("m:row", _NS), start=1):
        row_no = int(row.get("r") or n)
        values: dict[int, str | None] = {}
        for pos, c in enumerate(row.findall("m:c", _NS)):
            ref = c.get("r")
            col = column_index(_REF.match(ref).group(1)) if ref else pos
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                node = c.find("m:is", _NS)
                values[col] = None if node is None else _decode(_text_of(node))
            elif v is None or v.text is None:
                values[col] = None
            elif kind == "s":
                values[col] = shared[int(v.text)]
            elif kind in ("str", "e"):
                values[col] = _decode(v.text)
            elif kind == "b":
                values[col] = "TRUE" if v.text == "1" else "FALSE"
            else:
                values[col] = _number_text(v.text)
        width = max(values) + 1 if values else 0
        yield row_no, [values.get(i) for i in range(width)]


def write_workbook(sheets: list[tuple[str, list[tuple[int, list]]]]) -> bytes:
    """An xlsx file holding ``sheets``: ``[(name, [(row_no, cells), ...]), ...]``.

    Every cell is an inline string; a null cell is an empty cell element, so a
    row's length survives a round trip.
    """
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        overrides = "".join(
            f'<Override PartName="/xl/worksheets/sheet{i + 1}.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            for i in range(len(sheets))
        )
        z.writestr(
            "[Content_Types].xml",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            f"{overrides}</Types>",
        )
        z.writestr(
            "_rels/.rels",
            f'<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="{PKG_REL}">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
            'relationships/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        )
        sheet_list = "".join(
            f'<sheet name="{escape(name, {chr(34): "&quot;"})}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
            for i, (name, _) in enumerate(sheets)
        )
        z.writestr(
            "xl/workbook.xml",
            f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{MAIN}" xmlns:r="{REL}">'
            f"<sheets>{sheet_list}</sheets></workbook>",
        )
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
            f'relationships/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
            for i in range(len(sheets))
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="{PKG_REL}">{rels}</Relationships>',
        )
        for i, (_, rows) in enumerate(sheets):
            parts = [f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{MAIN}"><sheetData>']
            for row_no, cells in rows:
                parts.append(f'<row r="{row_no}">')
                for j, value in enumerate(cells):
                    ref = f"{column_letters(j)}{row_no}"
                    if value is None:
                        parts.append(f'<c r="{ref}"/>')
                    else:
                        parts.append(
                            f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_encode(value)}</t></is></c>'
                        )
                parts.append("</row>")
            parts.append("</sheetData></worksheet>")
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", "".join(parts))
    return buf.getvalue()
