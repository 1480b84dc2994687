"""A minimal ``.xlsx`` writer for building test workbooks."""

from __future__ import annotations

import datetime as dt
import numbers
import zipfile
from xml.sax.saxutils import escape

_EPOCH = dt.datetime(1899, 12, 30)


def _col_letter(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _cell(ref: str, v) -> str:
    if v is None or (isinstance(v, float) and v != v) or str(v) == "NaT":
        return ""
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if type(v).__name__ in ("bool", "bool_"):
        return f'<c r="{ref}" t="b"><v>{int(v)}</v></c>'
    if isinstance(v, dt.datetime):
        serial = (v - _EPOCH) / dt.timedelta(days=1)
        return f'<c r="{ref}"><v>{serial!r}</v></c>'
    if isinstance(v, dt.date):
        return f'<c r="{ref}"><v>{(v - _EPOCH.date()).days}</v></c>'
    if isinstance(v, numbers.Number):
        return f'<c r="{ref}"><v>{v}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(str(v))}</t></is></c>'


def write_workbook(path: str, sheets: dict) -> None:
    """``sheets`` maps a sheet name to (columns, rows)."""
    names = list(sheets)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", (
            '<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/></Types>'))
        sheet_tags = "".join(
            f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names))
        z.writestr("xl/workbook.xml", (
            '<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            f"<sheets>{sheet_tags}</sheets></workbook>"))
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
            f'Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(names)))
        z.writestr("xl/_rels/workbook.xml.rels", (
            '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f"{rels}</Relationships>"))
        for i, n in enumerate(names):
            columns, rows = sheets[n]
            out = [f'<row r="1">' + "".join(_cell(f"{_col_letter(j)}1", c) for j, c in enumerate(columns)) + "</row>"]
            for r, row in enumerate(rows, start=2):
                out.append(f'<row r="{r}">' + "".join(_cell(f"{_col_letter(j)}{r}", v) for j, v in enumerate(row))
                           + "</row>")
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", (
                '<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                f"<sheetData>{''.join(out)}</sheetData></worksheet>"))
