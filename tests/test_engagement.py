"""Engagement workbooks, built cell by cell, and their match with the catalogue."""

import datetime as dt
import io
import zipfile

from viewcube.plans.engagement import match_titles, run_engagement_truth_match
from viewcube.sources import workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _workbook(rows: str) -> bytes:
    """A made-up workbook whose first listed sheet is stored second."""
    parts = {
        "xl/workbook.xml": f'<workbook {NS} xmlns:r="{REL}"><sheets><sheet name="A" r:id="r2"/><sheet name="B" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="r1" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="r2" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet {NS}><numFmts><numFmt numFmtId="170" formatCode="yyyy\\-mm"/></numFmts>'
        '<cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="170"/></cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f"<sst {NS}><si><t>Title</t></si><si><r><t>Night </t></r><r><t>Run</t></r><rPh><t>x</t></rPh></si></sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {NS}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {NS}><sheetData>{rows}</sheetData></worksheet>",
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        for name, text in parts.items():
            book.writestr(name, text)
    return out.getvalue()


def _inline(ref: str, text: str) -> str:
    return f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'


HEADER = f'<row r="6">{_inline("B6", " Views ")}<c r="C6" t="s"><v>0</v></c>{_inline("D6", "Release Date")}{_inline("AA6", "Hours Viewed")}</row>'
SHEET = (
    f'<row r="2">{_inline("A2", "made up")}</row>{HEADER}'
    '<row r="7"><c r="B7"><v>1.5E3</v></c><c r="C7" t="s"><v>1</v></c><c r="D7" s="1"><v>45000.5</v></c>' + _inline("AA7", " 1,200.5 ") + "</row>"
    f'<row r="9">{_inline("B9", "n/a")}{_inline("C9", " 1917 ")}{_inline("D9", "2019-12-25")}</row>'
    f'<row r="10">{_inline("C10", "  ")}<c r="B10"><v>5</v></c></row>'
    '<row r="11"><c r="C11"><v>300</v></c><c r="D11"><v>45000</v></c></row>'
)


def _rows(spark):
    files = spark.createDataFrame([("a.xlsx", _workbook(SHEET)), ("bad.xlsx", b"no archive"), ("empty.xlsx", _workbook(""))], "file_name string, content binary")
    return workbooks.engagement_rows(workbooks.read_workbooks(files))


def test_cells_are_found_by_header_and_typed(spark):
    assert sorted(map(tuple, _rows(spark).collect())) == [
        ("a.xlsx", 7, "Night Run", dt.date(2023, 3, 15), 1200.5, 1500.0),
        ("a.xlsx", 9, " 1917 ", dt.date(2019, 12, 25), None, None),
        ("a.xlsx", 11, "300", None, None, None),
    ]


def test_titles_match_by_name_and_year(spark):
    titles = [("t1", "night  run", 2023), ("t1", "Night Run", 2023), ("t2", "1917", 2019), ("t3", "1917\t", 2019), ("t4", "300", 2006)]
    got = match_titles(_rows(spark), spark.createDataFrame(titles, "title_uid string, title string, start_year int"))
    assert {r.row_number: (r.title_uid, r.candidates, r.status) for r in got.collect()} == {
        7: ("t1", 1, "matched"), 9: (None, 2, "ambiguous"), 11: (None, 0, "unmatched"),
    }


def test_stored_reports_are_written_matched_and_set_aside(spark, small, tmp_path):
    out = run_engagement_truth_match(spark, small, str(tmp_path / "out"))
    truth, aside = spark.read.parquet(f"{out}/truth"), spark.read.parquet(f"{out}/set_aside")
    assert truth.count() > 0 and truth.where("title_uid is null").isEmpty()
    assert aside.where("title_uid is not null or candidates = 1").isEmpty()


def test_workbooks_are_read_from_a_folder(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(_workbook(SHEET))
    (tmp_path / "notes.txt").write_text("other")
    files = workbooks.scan_workbooks(spark, str(tmp_path))
    assert [r.file_name for r in files.collect()] == ["a.xlsx"]
    assert workbooks.read_workbooks(files).count() == 4
