"""Delivered XLSX workbooks decoded on executors into sheet rows.

An XLSX file is a zip of XML parts.  Each executor task decodes whole files from a binary-file
listing (``path``, ``content``) with ``zipfile`` and a streaming XML parser, and emits one row per
sheet row below the header, tagged with the sheet name, which is the client id.  Columns are
matched by exact header text in any order.  Time cells are either serial day numbers in the
workbook's date system (1900 or 1904) or text; the conversion to a wall-clock timestamp and the
typing of text happen afterwards in Spark expressions.  Parallelism is one task per file, so
many workbooks decode in parallel.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree.ElementTree import iterparse

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.functions.parsing import parse_timestamp
from meterwatch.session import ship_package

# Standard sheet headers and the reading columns they fill: time, pressure, temperature, volume.
HEADERS = {"Fecha": "ts", "Presion": "pressure", "Temperatura": "temperature", "Volumen": "volume"}

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")

DECODED_SCHEMA = (
    "path string, client string, sheet_row int, date1904 boolean, ts_num double, ts_text string, "
    "pressure double, temperature double, volume double, extras map<string,string>"
)


def _column_index(ref: str | None, fallback: int) -> int:
    if not ref:
        return fallback
    m = _CELL_REF.match(ref)
    if not m:
        return fallback
    idx = 0
    for ch in m.group(1):
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    with z.open("xl/sharedStrings.xml") as fh:
        for _ev, el in iterparse(fh):
            if el.tag == f"{_NS}si":
                out.append("".join(t.text or "" for t in el.iter(f"{_NS}t")))
                el.clear()
    return out


def _sheets(z: zipfile.ZipFile) -> tuple[list[tuple[str, str]], bool]:
    """(sheet name, part path) in workbook order, and whether the 1904 date system is used."""
    rels = {}
    with z.open("xl/_rels/workbook.xml.rels") as fh:
        for _ev, el in iterparse(fh):
            if el.tag == f"{_PKG_REL}Relationship":
                target = el.get("Target", "")
                target = target.lstrip("/") if target.startswith("/") else "xl/" + target
                rels[el.get("Id")] = target
    sheets, date1904 = [], False
    with z.open("xl/workbook.xml") as fh:
        for _ev, el in iterparse(fh):
            if el.tag == f"{_NS}workbookPr":
                date1904 = el.get("date1904", "0").lower() in ("1", "true")
            elif el.tag == f"{_NS}sheet":
                sheets.append((el.get("name"), rels.get(el.get(f"{_REL_NS}id"))))
    return sheets, date1904


def _cells(row_el, strings: list[str]) -> dict[int, tuple[str, object]]:
    """Cells of a row element as {column index: (kind, value)}; kind is 'num' or 'text'."""
    cells = {}
    for pos, c in enumerate(row_el.iter(f"{_NS}c")):
        col = _column_index(c.get("r"), pos)
        kind = c.get("t", "n")
        v = c.find(f"{_NS}v")
        if kind == "inlineStr":
            is_el = c.find(f"{_NS}is")
            text = "".join(t.text or "" for t in is_el.iter(f"{_NS}t")) if is_el is not None else ""
            cells[col] = ("text", text)
        elif kind == "s":
            cells[col] = ("text", strings[int(v.text)] if v is not None and v.text is not None else "")
        elif kind in ("str", "e"):
            cells[col] = ("text", v.text if v is not None and v.text is not None else "")
        elif kind == "b":
            cells[col] = ("text", v.text if v is not None else "")
        else:
            if v is None or v.text is None:
                cells[col] = ("blank", None)
            else:
                try:
                    cells[col] = ("num", float(v.text))
                except ValueError:
                    cells[col] = ("text", v.text)
    return cells


def decode_workbook(path: str, content: bytes) -> Iterator[dict]:
    """Rows of every sheet of one workbook, as dicts matching ``DECODED_SCHEMA``."""
    z = zipfile.ZipFile(io.BytesIO(content))
    strings = _shared_strings(z)
    sheets, date1904 = _sheets(z)
    for name, part in sheets:
        if part is None or part not in z.namelist():
            continue
        header: dict[int, str] | None = None
        with z.open(part) as fh:
            for _ev, el in iterparse(fh):
                if el.tag != f"{_NS}row":
                    continue
                r = int(el.get("r")) if el.get("r") else None
                cells = _cells(el, strings)
                el.clear()
                if r == 1 or header is None and r is None:
                    header = {i: str(v) if v is not None else "" for i, (k, v) in cells.items()}
                    continue
                if not cells:
                    continue
                header = header or {}
                out = {"path": path, "client": name, "sheet_row": r, "date1904": date1904,
                       "ts_num": None, "ts_text": None, "pressure": None, "temperature": None,
                       "volume": None, "extras": {}}
                for i, (kind, v) in cells.items():
                    h = header.get(i)
                    if h is None:
                        continue
                    target = HEADERS.get(h)
                    if target == "ts":
                        if kind == "num":
                            out["ts_num"] = v
                        elif kind == "text":
                            out["ts_text"] = v
                    elif target is not None:
                        out[target] = v if kind == "num" else None
                    elif kind != "blank":
                        out["extras"][h] = repr(v) if kind == "num" else v
                yield out


def _decode_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["path", "client", "sheet_row", "date1904", "ts_num", "ts_text", "pressure",
            "temperature", "volume", "extras"]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            chunk = []
            for row in decode_workbook(path, bytes(content)):
                chunk.append(row)
                if len(chunk) >= 20000:
                    yield pd.DataFrame(chunk, columns=cols)
                    chunk = []
            if chunk:
                yield pd.DataFrame(chunk, columns=cols)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decoded sheet rows of a binary-file listing, before typing (``DECODED_SCHEMA``)."""
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInPandas(_decode_partition, DECODED_SCHEMA)


def serial_to_timestamp(serial: str = "ts_num", date1904: str = "date1904"):
    """Wall-clock timestamp of a serial day number, rounded to the nearest second.

    Day 0 is 1899-12-30 in the 1900 system and 1904-01-01 in the 1904 system.
    """
    secs = F.round(F.col(serial) * 86400).cast("long")
    base1900 = F.lit("1899-12-30 00:00:00").cast("timestamp_ntz")
    base1904 = F.lit("1904-01-01 00:00:00").cast("timestamp_ntz")
    base = F.when(F.col(date1904), base1904).otherwise(base1900)
    return F.timestamp_add("SECOND", secs, base)


def type_decoded(decoded: DataFrame) -> DataFrame:
    """Typed sheet rows: a numeric time is a serial day, a text time parses as reading text."""
    ts = F.when(F.col("ts_num").isNotNull(), serial_to_timestamp()).otherwise(parse_timestamp("ts_text"))
    return decoded.withColumn("ts", ts.cast("timestamp_ntz"))


def workbook_scan(files: DataFrame) -> DataFrame:
    """Every sheet row of every workbook: path, client, sheet_row, ts and the three measures."""
    typed = type_decoded(decode_workbooks(files))
    return typed.select("path", "client", "sheet_row", "ts", "pressure", "temperature", "volume")


def union_tagged(decoded_typed: DataFrame, extras: dict[str, str] | None = None, client_headers: tuple[str, ...] = ("client", "cliente")) -> DataFrame:
    """Stack sheets by header: the standard columns plus one column for each other header text.

    Headers are matched by exact text; a sheet without a header gets NULL there; the sheet name
    replaces any client column of the sheet.  ``extras`` names the columns for the headers that are wanted.  By default
    all are, under their own text, with ``_`` added where that would differ from another column in case only.  The set of
    extra headers is small, so it is collected to name the columns.
    """
    base = ["path", "client", "sheet_row", "ts", "pressure", "temperature", "volume"]
    if extras is None:
        found = [r[0] for r in decoded_typed.select(F.explode(F.map_keys("extras"))).distinct().collect()]
        extras, taken = {}, {*base}
        for header in sorted(h for h in found if h.lower() not in client_headers):
            name = header
            while name.lower() in taken:
                name += "_"
            taken.add(name.lower())
            extras[header] = name
    return decoded_typed.select(*base, *[F.col("extras")[header].alias(name) for header, name in extras.items()])
