"""Engagement-report workbooks (``.xlsx``) read as Spark rows.

Every workbook is one record with its bytes, and Spark spreads the records over
tasks. Inside a task the first sheet is read with the standard library:
strings, numbers, booleans and dates become text cells keyed by the header
row. Typing is left to Spark expressions.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import sys
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewcube.functions.text import plain_number, strip

# Ship this module's code with each task, so that executors need no
# installed copy of the package to run the per-partition parsers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_REF = re.compile(r"([A-Z]+)\d+")
# Quoted text, bracketed colours and escaped letters of a number format.
_FORMAT_TEXT = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')

HEADER_ROW = 6
# Built-in number formats that show a date.
DATE_FORMATS = {14, 15, 16, 17, 22, *range(27, 32), 36, *range(50, 55), 57, 58}


def _part(book: zipfile.ZipFile, name: str) -> ET.Element | None:
    return ET.fromstring(book.read(name)) if name in book.namelist() else None


def _text(el: ET.Element) -> str:
    """Text of a plain or rich string, without its reading aids."""
    return "".join(t.text or "" for t in [*el.findall(f"{_MAIN}t"), *el.findall(f"{_MAIN}r/{_MAIN}t")])


def _date_styles(styles: ET.Element | None) -> set[int]:
    """Positions of the cell styles that show a number as a date."""
    if styles is None:
        return set()
    custom = {int(f.get("numFmtId")): _FORMAT_TEXT.sub("", f.get("formatCode", "")).lower() for f in styles.iter(f"{_MAIN}numFmt")}
    dates = DATE_FORMATS - custom.keys() | {i for i, code in custom.items() if "y" in code or "d" in code}
    return {i for i, xf in enumerate(styles.findall(f"{_MAIN}cellXfs/{_MAIN}xf")) if int(xf.get("numFmtId", 0)) in dates}


def _column(letters: str) -> int:
    number = 0
    for letter in letters:
        number = 26 * number + ord(letter) - 64
    return number


def first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Number and filled cells, by column, of each row of the first listed
    sheet. Rows and columns count from 1. Dates are ISO text."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        workbook = _part(book, "xl/workbook.xml")
        wanted = workbook.find(f"{_MAIN}sheets/{_MAIN}sheet").get(f"{_REL}id")
        targets = {r.get("Id"): r.get("Target") for r in _part(book, "xl/_rels/workbook.xml.rels")}
        sheet = _part(book, posixpath.join("/xl", targets[wanted])[1:])
        strings = _part(book, "xl/sharedStrings.xml")
        shared = [] if strings is None else [_text(s) for s in strings.findall(f"{_MAIN}si")]
        dates = _date_styles(_part(book, "xl/styles.xml"))
    settings = workbook.find(f"{_MAIN}workbookPr")
    late = settings is not None and settings.get("date1904") in ("1", "true")
    start = dt.datetime(1904, 1, 1) if late else dt.datetime(1899, 12, 30)

    def value(cell: ET.Element) -> str | None:
        kind, raw = cell.get("t", "n"), cell.findtext(f"{_MAIN}v")
        if kind == "inlineStr":
            return _text(cell.find(f"{_MAIN}is"))
        if raw is None or kind == "e":
            return None
        if kind == "s":
            return shared[int(raw)]
        if kind == "d":
            return raw[:10]
        if kind == "n" and int(cell.get("s", 0)) in dates:
            try:
                return (start + dt.timedelta(days=float(raw))).date().isoformat()
            except (OverflowError, ValueError):
                return None
        return format(Decimal(raw), "f") if kind == "n" and "E" in raw.upper() else raw

    number = 0
    for row in sheet.iter(f"{_MAIN}row"):
        number, column, cells = int(row.get("r", number + 1)), 0, {}
        for cell in row.findall(f"{_MAIN}c"):
            place = _REF.fullmatch(cell.get("r", ""))
            column = _column(place[1]) if place else column + 1
            if (text := value(cell)) is not None:
                cells[column] = text
        yield number, cells


def scan_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """``file_name`` and ``content`` of the workbooks in a folder."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "content")


def read_workbooks(files: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """``file_name``, ``row_number`` and ``cells`` (header to text) of every row
    below the header. If a header occurs twice, its first column counts. A file
    that is not a readable workbook yields no rows."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"], strict=True):
                try:
                    rows = dict(first_sheet_rows(bytes(content)))
                except Exception:  # damaged files fail in the archive, the XML or the references between parts
                    continue
                header = {}
                for column, text in sorted(rows.get(header_row, {}).items()):
                    header.setdefault(text.strip(), column)
                found = [(name, n, {h: cells.get(c) for h, c in header.items()}) for n, cells in rows.items() if n > header_row]
                yield pd.DataFrame(found, columns=["file_name", "row_number", "cells"])

    return files.select("file_name", "content").mapInPandas(parse, "file_name string, row_number int, cells map<string,string>")


def engagement_rows(rows: DataFrame) -> DataFrame:
    """Title, release date, hours viewed and views of each row with a title."""

    def number(header: str) -> Column:
        return plain_number(F.replace(F.col("cells")[header], F.lit(","), F.lit("")))

    day = strip(F.col("cells")["Release Date"])
    return rows.select(
        "file_name", "row_number",
        F.col("cells")["Title"].alias("title"),
        F.when(day.rlike(r"^\d{4}-\d{2}-\d{2}$"), day.try_cast("date")).alias("release_date"),
        number("Hours Viewed").alias("hours_viewed"),
        number("Views").alias("views"),
    ).where(strip(F.col("title")) != "")
