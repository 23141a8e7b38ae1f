"""Read spreadsheet workbooks (``.xlsx``), many files side by side.

A workbook is a ZIP archive of XML parts.  Only its first sheet is read: row 1
holds the headers, every later row with a value becomes one output row.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Day 0 of the serial numbers that stand for dates.
DAY_ZERO = "1899-12-30"

DATES, NUMBERS = ["date_mois", "debut_mois"], ["energie", "objectif_tmc"]
TEXTS = ["depart", "poste_source", "observation", "imputation", "groupement", "segment", "libelle"]


def _text(node: ElementTree.Element) -> str:
    """The text of a string, which may be cut into runs; pronunciation hints are no part of it."""
    parts = node.findall("{*}t") + node.findall("{*}r/{*}t")
    joined = "".join(part.text or "" for part in parts)
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda code: chr(int(code[1], 16)), joined)


def _first_sheet(book: zipfile.ZipFile) -> str:
    sheet = ElementTree.fromstring(book.read("xl/workbook.xml")).find("{*}sheets/{*}sheet")
    for link in ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels")):
        if link.get("Id") == sheet.get(_RELATION):
            return posixpath.join("/xl", link.get("Target")).lstrip("/")
    raise ValueError("the first sheet has no part in the workbook")


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict[str, str]]]:
    """``(row number, {column letters: value})`` of each row of the first sheet that holds a value."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            shared = [_text(item) for item in ElementTree.fromstring(book.read("xl/sharedStrings.xml"))]
        number = 0
        with book.open(_first_sheet(book)) as sheet:
            for _, row in ElementTree.iterparse(sheet):
                if not row.tag.endswith("}row"):
                    continue
                number, cells = int(row.get("r", number + 1)), {}
                for cell in row:
                    kind, value = cell.get("t"), cell.findtext("{*}v")
                    if kind == "inlineStr":
                        inline = cell.find("{*}is")
                        value = None if inline is None else _text(inline)
                    elif kind == "s" and value is not None:
                        value = shared[int(value)]
                    if value:
                        cells[cell.get("r").rstrip("0123456789")] = value
                row.clear()
                if cells:
                    yield number, cells


def _header(text: str) -> str:
    return re.sub(r"\s+", "_", text.strip().lower())


def workbook_cells(files: DataFrame) -> DataFrame:
    """``(file_name, sheet_row, cells)`` of all ``files(file_name, content)``.

    ``cells`` maps headers (lower case, spaces as underscores) to values as text.
    Blank cells are missing, blank rows are left out, repeated rows stay.  A file
    that is no workbook stops the run with its name.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.map_(pa.string(), pa.string())
        for batch in batches:
            for name, content in zip(*batch.columns):
                try:
                    rows = list(sheet_rows(content.as_py()))
                except (zipfile.BadZipFile, ElementTree.ParseError, KeyError, ValueError) as error:
                    raise ValueError(f"cannot read workbook {name}") from error
                headers = {}
                if rows and rows[0][0] == 1:
                    headers = {at: _header(text) for at, text in rows.pop(0)[1].items()}
                cells = [[(headers[at], value) for at, value in row.items() if at in headers] for _, row in rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py()] * len(rows), pa.string()), pa.array([n for n, _ in rows], pa.int32()),
                     pa.array(cells, kind)], ["file_name", "sheet_row", "cells"])

    # Small files often share one partition of the listing; each one is work of its own.
    return files.select("file_name", "content").where("content IS NOT NULL").repartition("file_name") \
        .mapInArrow(run, "file_name string, sheet_row int, cells map<string,string>")


def _date(text: Column) -> Column:
    """A date cell: a day number, or a date written as text."""
    days = F.floor(text.try_cast("double")).cast("int")
    return F.coalesce(F.date_add(F.lit(DAY_ZERO).cast("date"), days), text.try_cast("date"))


def workbook_table(files: DataFrame) -> DataFrame:
    """The rows of energy, objective and structure workbooks in one typed table.

    ``file_name`` and ``sheet_row`` tell where a row stands; columns that its
    workbook lacks are null.  Text keeps its padding.
    """
    def cell(name: str) -> Column:
        return F.col("cells")[name]

    return workbook_cells(files).select(
        "file_name", "sheet_row", *[_date(cell(c)).alias(c) for c in DATES],
        *[cell(c).try_cast("double").alias(c) for c in NUMBERS], *[cell(c).alias(c) for c in TEXTS])


def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, content)`` of every workbook in a folder."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    return found.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "content")
