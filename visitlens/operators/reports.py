"""Annual report pages to unit rows: table cells when a page has them, else text lines.

Pages are split into lines with ``posexplode`` and parsed by one regular expression,
so a page of any size is handled inside one task without a Python parser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.text import clean_latest_report_name, clean_report_name, parse_report_number, trim_ws
from visitlens.operators.ranking import global_row_number

FIGURES = (
    "recreation_visits",
    "visitor_spending",
    "jobs_supported",
    "labor_income",
    "value_added",
    "economic_output",
)
# Figures printed in thousands of dollars.
THOUSANDS = ("visitor_spending", "labor_income", "value_added", "economic_output")

_NUM = r"\$?[0-9]+(?:,[0-9]{3})*"
LINE_PATTERN = r"^(.*?\S)" + (r"\s+(" + _NUM + ")") * 6 + "$"
HEADER_CELL = "Unit"

ROW_COLUMNS = ("doc_id", "year", "line_no", "raw_name") + FIGURES + ("from_cells",)


def _figures(texts: list[F.Column]) -> list[F.Column]:
    out = []
    for name, text in zip(FIGURES, texts):
        value = parse_report_number(text)
        out.append((value * 1000 if name in THOUSANDS else value).alias(name))
    return out


def cell_rows(pages: DataFrame, cells: DataFrame) -> DataFrame:
    """Unit rows of cell pages: every cell row whose first cell is neither blank nor the header."""
    first = trim_ws(F.try_element_at("cells", F.lit(1)))
    rows = cells.join(pages.select("doc_id", "report_year"), "doc_id").where(
        (first != "") & (first != HEADER_CELL)
    )
    texts = [F.try_element_at("cells", F.lit(i)) for i in range(2, 8)]
    return rows.select(
        "doc_id",
        F.col("report_year").alias("year"),
        F.col("row_no").alias("line_no"),
        first.alias("raw_name"),
        *_figures(texts),
        F.lit(True).alias("from_cells"),
    )


def text_rows(pages: DataFrame, cells: DataFrame) -> DataFrame:
    """Unit rows parsed from the text of pages that have no table cells."""
    text_pages = pages.join(cells.select("doc_id").distinct(), "doc_id", "left_anti")
    lines = text_pages.select(
        "doc_id", "report_year", F.posexplode(F.split("page_text", "\n")).alias("pos", "line")
    ).select("doc_id", "report_year", (F.col("pos") + 1).alias("line_no"), trim_ws("line").alias("line"))
    hits = lines.where(F.col("line").rlike(LINE_PATTERN))
    texts = [F.regexp_extract("line", LINE_PATTERN, i) for i in range(2, 8)]
    return hits.select(
        "doc_id",
        F.col("report_year").alias("year"),
        "line_no",
        trim_ws(F.regexp_extract("line", LINE_PATTERN, 1)).alias("raw_name"),
        *_figures(texts),
        F.lit(False).alias("from_cells"),
    )


def report_rows(pages: DataFrame, cells: DataFrame) -> DataFrame:
    """All unit rows of the report pages, one per accepted line or cell row."""
    return cell_rows(pages, cells).unionByName(text_rows(pages, cells)).select(*ROW_COLUMNS)


def row_positions(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Number the rows of each report year from 0 in reading order: by page, document and line."""
    placed = rows.select("doc_id", "line_no", "year", "raw_name").join(pages.select("doc_id", "page_no"), "doc_id")
    numbered = global_row_number(placed, [F.col(c) for c in ("year", "page_no", "doc_id", "line_no")], "n")
    first = numbered.groupBy("year").agg(F.min("n").alias("first"))
    position = (F.col("n") - F.col("first")).alias("position")
    return numbered.join(first, "year").select("doc_id", "line_no", "year", "page_no", position, "raw_name")


def page_status(pages: DataFrame, cells: DataFrame, rows: DataFrame) -> DataFrame:
    """Per page: how rows were obtained, how many, header and blank cell rows, ok or failed."""
    first = trim_ws(F.try_element_at("cells", F.lit(1)))
    per_cells = cells.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("cell_rows"),
        F.count(F.when(first == HEADER_CELL, 1)).alias("header_rows"),
        F.count(F.when(first == "", 1)).alias("blank_rows"),
    )
    per_rows = rows.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"))
    out = pages.select("doc_id", "report_year", "page_no").join(per_cells, "doc_id", "left").join(per_rows, "doc_id", "left")
    n = F.coalesce("rows", F.lit(0)).cast("bigint")
    return out.select(
        "doc_id",
        "report_year",
        "page_no",
        F.when(F.col("cell_rows").isNotNull(), "cells").otherwise("text").alias("method"),
        n.alias("rows"),
        F.coalesce("header_rows", F.lit(0)).cast("bigint").alias("header_rows"),
        F.coalesce("blank_rows", F.lit(0)).cast("bigint").alias("blank_rows"),
        F.when(n == 0, "failed").otherwise("ok").alias("status"),
    )


def name_clean(rows: DataFrame) -> DataFrame:
    """Distinct raw report names with their cleaned form."""
    return rows.select("raw_name").distinct().select("raw_name", clean_report_name("raw_name").alias("clean_name"))


def name_clean_profiles(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Each raw name cleaned by the rules for earlier reports and by those for the latest, and which forms are unit names."""
    names = registry.select(F.explode(F.array("unit_name", "former_name")).alias("name")).where("name IS NOT NULL").distinct()
    out = name_clean(rows).select(
        "raw_name", F.col("clean_name").alias("earlier_name"), clean_latest_report_name("raw_name").alias("latest_name")
    )
    for form in ("raw", "earlier", "latest"):
        known = names.select(F.col("name").alias(f"{form}_name"), F.lit(True).alias(f"{form}_known"))
        out = out.join(known, f"{form}_name", "left")
    flags = [F.coalesce(f"{form}_known", F.lit(False)).alias(f"{form}_known") for form in ("raw", "earlier", "latest")]
    return out.select("raw_name", "earlier_name", "latest_name", *flags)


def short_names(cleaned: DataFrame, min_length: int = 5) -> DataFrame:
    """Cleaned names shorter than ``min_length`` characters (empty ones included)."""
    return cleaned.where(F.length("clean_name") < min_length).select("raw_name", "clean_name")


# DuckDB statements of the same results over the raw tables, used as test references.
_NUM_SQL = r"\$?[0-9]+(?:,[0-9]{3})*"
_LINE_SQL = r"^(.*?\S)" + (r"\s+(" + _NUM_SQL + ")") * 6 + "$"


def _figures_sql(text_of) -> str:
    parts = []
    for i, f in enumerate(FIGURES):
        value = f"CAST(replace(replace(trim({text_of(i)}), '$', ''), ',', '') AS DOUBLE)"
        parts.append(f"{value}{' * 1000' if f in THOUSANDS else ''} AS {f}")
    return ", ".join(parts)


REPORT_ROWS_SQL = f"""
WITH cell_pages AS (SELECT DISTINCT doc_id FROM report_cells),
c AS (
  SELECT c.doc_id, p.report_year AS year, c.row_no AS line_no, trim(c.cells[1]) AS raw_name,
         {_figures_sql(lambda i: f"c.cells[{i + 2}]")}, TRUE AS from_cells
  FROM report_cells c JOIN report_pages p ON c.doc_id = p.doc_id
  WHERE trim(c.cells[1]) NOT IN ('', 'Unit')
), lines AS (
  SELECT doc_id, report_year, generate_subscripts(string_split(page_text, chr(10)), 1) AS line_no,
         trim(unnest(string_split(page_text, chr(10)))) AS line
  FROM report_pages WHERE doc_id NOT IN (SELECT doc_id FROM cell_pages)
), t AS (
  SELECT doc_id, report_year AS year, line_no, trim(regexp_extract(line, '{_LINE_SQL}', 1)) AS raw_name,
         {_figures_sql(lambda i: f"regexp_extract(line, '{_LINE_SQL}', {i + 2})")}, FALSE AS from_cells
  FROM lines WHERE regexp_full_match(line, '{_LINE_SQL}')
)
SELECT * FROM c UNION ALL SELECT * FROM t
"""

ROW_POSITIONS_SQL = f"""
SELECT doc_id, line_no, year, page_no, raw_name,
       row_number() OVER (PARTITION BY year ORDER BY page_no, doc_id, line_no) - 1 AS position
FROM ({REPORT_ROWS_SQL}) JOIN (SELECT doc_id, page_no FROM report_pages) USING (doc_id)
"""
