"""Build small Office Open XML workbooks for tests (made-up content)."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _col(i: int) -> str:
    s = ""
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def cell(ref: str, value) -> str:
    """A cell: str -> shared string marker, ('inline', s), ('num', x), ('date', serial)."""
    if isinstance(value, tuple):
        kind, v = value
        if kind == "inline":
            return f'<c r="{ref}" t="inlineStr"><is><t>{escape(v)}</t></is></c>'
        if kind == "num":
            return f'<c r="{ref}"><v>{v}</v></c>'
        if kind == "date":
            return f'<c r="{ref}" s="1"><v>{v}</v></c>'
    raise ValueError(value)


def workbook(rows: list[list], second_sheet: bool = True) -> bytes:
    """Rows of cells; None leaves a cell out, str goes to the shared strings."""
    strings: list[str] = []
    sheet_rows = []
    for r, values in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(values, start=1):
            if v is None:
                continue
            ref = f"{_col(c)}{r}"
            if isinstance(v, str):
                strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                cells.append(cell(ref, v))
        sheet_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    sheet1 = f'<?xml version="1.0" encoding="UTF-8"?><worksheet {NS}><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>'
    sheet2 = f'<?xml version="1.0" encoding="UTF-8"?><worksheet {NS}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>CASE_NUMBER</t></is></c></row><row r="2"><c r="A2" t="inlineStr"><is><t>notes only</t></is></c></row></sheetData></worksheet>'
    sst = f'<?xml version="1.0" encoding="UTF-8"?><sst {NS}>' + "".join(
        f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings
    ) + "</sst>"
    sheets = '<sheet name="Disclosures" sheetId="1" r:id="rId1"/>' + ('<sheet name="Notes" sheetId="2" r:id="rId2"/>' if second_sheet else "")
    wb = f'<?xml version="1.0" encoding="UTF-8"?><workbook {NS} {RNS}><sheets>{sheets}</sheets></workbook>'
    rels = (
        '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/>'
        '<Relationship Id="rId3" Type="sharedStrings" Target="sharedStrings.xml"/>'
        '<Relationship Id="rId4" Type="styles" Target="styles.xml"/></Relationships>'
    )
    styles = (
        f'<?xml version="1.0" encoding="UTF-8"?><styleSheet {NS}><cellXfs count="2"><xf numFmtId="0"/>'
        '<xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>'
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/styles.xml", styles)
        z.writestr("xl/sharedStrings.xml", sst)
        z.writestr("xl/worksheets/sheet1.xml", sheet1)
        z.writestr("xl/worksheets/sheet2.xml", sheet2)
    return buf.getvalue()
