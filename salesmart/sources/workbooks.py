"""Legacy ``.xlsx`` workbooks read in parallel, one task per file.

Spark has no spreadsheet source, so the files are listed with the ``binaryFile``
source and each workbook is unpacked inside its task (an .xlsx file is a zip of
XML parts).  Every cell comes back as text under the header row; binding to the
legacy layout is by position, as the uploaded sheets have a fixed column order.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import ship_package

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}

# The legacy workbook's columns, in sheet order.
LEGACY_COLUMNS = [
    "counterparty", "treaty", "application_no", "shipment_month", "kit_no", "equipment", "kit_drawing_number",
    "drawing_number_pf", "color", "quantity", "currency", "course", "kit_price", "discount",
    "discounted_package_price", "pf_cabins_quantity", "amount_of_realtion_pf_cabins", "amount_of_realtion_placer",
    "torg12_no", "torg12_date", "invoice_no", "invoice_date", "specification",
    "the_amount_of_realtion_in_purchase_prices", "pps_date",
]


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def sheet_rows(data: bytes, sheet: str) -> list[list[str | None]]:
    """Rows of one named sheet as lists of cell texts (None for empty cells)."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in ElementTree.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")))
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", NS)}
        rid = next(s.get(f"{{{NS['r']}}}id") for s in book.find("m:sheets", NS) if s.get("name") == sheet)
        target = targets[rid].lstrip("/")
        path = target if target.startswith("xl/") else "xl/" + target
        root = ElementTree.fromstring(z.read(path))
    rows = []
    for row in root.iter(f"{{{NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", NS):
            kind = c.get("t")
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{NS['m']}}}t"))
            else:
                v = c.find("m:v", NS)
                text = None if v is None else v.text
                if kind == "s" and text is not None:
                    text = shared[int(text)]
            cells[_column_index(c.get("r"))] = text
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def parse_workbooks(files: DataFrame, sheet: str, names: list[str] | None = None) -> DataFrame:
    """Workbooks held as rows (path, content): the named sheet's rows as text below its header.

    Columns are bound to ``names`` by position (default: the legacy layout); the
    source file is kept in ``source_file``.
    """
    names = LEGACY_COLUMNS if names is None else names
    schema = ", ".join(["source_file string"] + [f"{n} string" for n in names])
    ship_package(files.sparkSession)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                rows = sheet_rows(bytes(content), sheet)[1:]  # below the header row
                fixed = [(r + [None] * len(names))[: len(names)] for r in rows if any(x is not None for x in r)]
                out = pd.DataFrame(fixed, columns=names, dtype=object)
                out.insert(0, "source_file", file_path)
                yield out

    return files.select("path", "content").mapInPandas(parse, schema)


def read_workbooks(spark: SparkSession, path: str, sheet: str, names: list[str] | None = None) -> DataFrame:
    """Every ``.xlsx`` file under ``path``, read as ``parse_workbooks`` does."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true").load(path)
    # one file per task: workbooks are parsed in parallel
    n = max(1, files.select("path").count())
    return parse_workbooks(files.repartition(n, "path"), sheet, names)


def typed_legacy(rows: DataFrame) -> DataFrame:
    """Workbook text cast to the stored legacy layout."""
    decimals13 = ["kit_price", "discounted_package_price", "amount_of_realtion_pf_cabins", "amount_of_realtion_placer",
                  "the_amount_of_realtion_in_purchase_prices"]
    casts = {c: F.col(c).try_cast("decimal(13,3)") for c in decimals13}
    casts.update({"quantity": F.col("quantity").try_cast("decimal(6,3)"),
                  "discount": F.col("discount").try_cast("decimal(6,3)"),
                  "pf_cabins_quantity": F.col("pf_cabins_quantity").try_cast("bigint")})
    return rows.withColumns(casts).select(*LEGACY_COLUMNS)
