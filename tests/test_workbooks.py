"""Workbooks built cell by cell: both date systems, kinds of strings, and headers in any order and case."""

import io
import zipfile
from datetime import datetime
from xml.sax.saxutils import escape, quoteattr

import pytest

from meterwatch import schemas
from meterwatch.sources import workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def workbook(sheets, date1904=False):
    """An XLSX file of sheets by name; headers are shared strings, other texts stand in their cells."""
    shared, out = [], io.BytesIO()

    def cell(value, column, row):
        place = f'r="{"ABCDEFG"[column]}{row}"'
        if value is None:
            return ""
        if isinstance(value, str) and row == 1:
            shared.append(value)
            return f'<c {place} t="s"><v>{len(shared) - 1}</v></c>'
        return f'<c {place} t="inlineStr"><is><t>{escape(value)}</t></is></c>' if isinstance(value, str) else f"<c {place}><v>{value}</v></c>"

    with zipfile.ZipFile(out, "w") as z:
        for i, rows in enumerate(sheets.values()):
            body = "".join(f'<row r="{r}">{"".join(cell(v, c, r) for c, v in enumerate(row))}</row>' for r, row in enumerate(rows, 1))
            z.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {MAIN}><sheetData>{body}</sheetData></worksheet>")
        names = "".join(f'<sheet name={quoteattr(n)} sheetId="{i + 1}" r:id="x{i}"/>' for i, n in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} {LINKS}><workbookPr date1904="{int(date1904)}"/><sheets>{names}</sheets></workbook>')
        links = "".join(f'<Relationship Id="x{i}" Target="worksheets/s{i}.xml"/>' for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{links}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{''.join(f'<si><t>{escape(s)}</t></si>' for s in shared)}</sst>")
    return out.getvalue()


@pytest.fixture(scope="module")
def files(spark):
    usual = ["Fecha", "Presion", "Temperatura", "Volumen"]
    contents = {
        "a.xlsx": workbook({"CL1": [usual, [45292.5, 1, 2.5, 3], ["2024-01-02 10:00:00", "n/a", None, -4]], "empty": []}),
        "b.xlsx": workbook({
            "CL2 ": [["Volumen", "Observacion", "Fecha", "Presion"], [7, "checked", 43830, 5]],
            "CL3": [[*usual, "observacion", "ts", "Cliente"], [43830.25, 1, 2, 3, "other", "x", "CL9"]],
        }, date1904=True),
    }
    rows = [(path, datetime(2024, 1, 3), len(c), bytearray(c)) for path, c in contents.items()]
    return spark.createDataFrame(rows, schemas.WORKBOOK_FILES)


def test_scan(files):
    assert sorted(map(tuple, workbooks.workbook_scan(files).collect())) == [
        ("a.xlsx", "CL1", 2, datetime(2024, 1, 1, 12), 1.0, 2.5, 3.0),
        ("a.xlsx", "CL1", 3, datetime(2024, 1, 2, 10), None, None, -4.0),
        ("b.xlsx", "CL2 ", 2, datetime(2024, 1, 1), 5.0, None, 7.0),
        ("b.xlsx", "CL3", 2, datetime(2024, 1, 1, 6), 1.0, 2.0, 3.0),
    ]


def test_other_headers(files):
    typed = workbooks.type_decoded(workbooks.decode_workbooks(files))
    every = workbooks.union_tagged(typed)
    assert every.columns[7:] == ["Observacion", "observacion_", "ts_"]
    found = {r["client"]: (r["Observacion"], r["observacion_"], r["ts_"]) for r in every.collect()}
    assert found == {"CL1": (None, None, None), "CL2 ": ("checked", None, None), "CL3": (None, "other", "x")}
    wanted = workbooks.union_tagged(typed, {"Observacion": "remark"})
    assert {r["client"]: r["remark"] for r in wanted.collect()} == {"CL1": None, "CL2 ": "checked", "CL3": None}
