"""Workbooks made for the test, with every way a cell can be written, and the given folder."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from tests.conftest import sf_dir
from voltmetrics.plans import events
from voltmetrics.sources.workbooks import workbook_table

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _workbook(rows: str, shared: str = "") -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{LINKS}"><sheets><sheet name="A" sheetId="1" '
                                         'r:id="r2"/><sheet name="B" sheetId="2" r:id="r1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="r1" Target="worksheets/sheet1.xml"/>'
                                                    '<Relationship Id="r2" Target="worksheets/sheet2.xml"/></Relationships>')
        book.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{shared}</sst>")
        book.writestr("xl/worksheets/sheet1.xml", f"<worksheet {MAIN}><sheetData/></worksheet>")
        book.writestr("xl/worksheets/sheet2.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
    return out.getvalue()


def test_cells_of_every_kind(spark):
    shared = "<si><t>DEBUT MOIS</t></si><si><r><t>SEG</t></r><r><t>MENT</t></r></si><si><t xml:space='preserve'> a </t></si>"
    rows = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
            '<c r="C1" t="inlineStr"><is><t>Energie</t></is></c></row>'
            '<row r="2"><c r="A2" s="1"><v>45658</v></c><c r="B2" t="s"><v>2</v></c><c r="C2"><v>1.5</v></c></row>'
            '<row r="3"/><row r="4"><c r="A4" s="1"/></row>'
            '<row r="5"><c r="C5"><v>2</v></c></row>')
    files = spark.createDataFrame([("a.xlsx", _workbook(rows, shared)), ("empty.xlsx", _workbook("")), ("null.xlsx", None)],
                                  "file_name string, content binary")
    found = workbook_table(files).select("file_name", "sheet_row", "debut_mois", "segment", "energie").sort("sheet_row")
    assert [tuple(r) for r in found.collect()] == [("a.xlsx", 2, dt.date(2025, 1, 1), " a ", 1.5),
                                                   ("a.xlsx", 5, None, None, 2.0)]


def test_a_file_that_is_no_workbook_is_named(spark):
    files = spark.createDataFrame([("broken.xlsx", b"text")], "file_name string, content binary")
    with pytest.raises(Exception, match="broken.xlsx"):
        workbook_table(files).collect()


def test_every_workbook_of_a_folder_gives_typed_rows(spark):
    rows = events.workbook_ingest(spark, sf_dir("sf0.01")).collect()
    names = {r.file_name for r in spark.read.parquet(f"{sf_dir('sf0.01')}/workbooks.parquet").select("file_name").collect()}
    assert {r.file_name for r in rows} == names
    energy = [r for r in rows if r.file_name.startswith("energie")]
    assert sum(r.date_mois is not None and r.depart is not None for r in energy) > 0.95 * len(energy)
    assert all(r.debut_mois or r.objectif_tmc for r in rows if r.file_name.startswith("objectifs"))
    assert any(r.segment for r in rows if r.file_name == "structures.xlsx")
