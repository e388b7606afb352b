"""Extract the scoring figures from HTML filings using Spark's built-in string functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.sources.figures import extract_candidate_rows, extract_first_figures

# Possessive quantifiers keep matching linear and avoid stack overflows on pages of any length.
_COMMENT = r"(?s)<!--.*?(?:-->|\z)"
_ATTRIBUTES = r"""(?:\s(?:[^<>=]++|=\s*+(?:"[^"<]*+"|'[^'<]*+')?+)*+)?+"""
_CLOSED_ROW = rf"(?i)<tr{_ATTRIBUTES}>((?:[^<]+|<(?!/?tr[\s>]))*+)</tr\s*+>"
_CELL = rf"(?i)<t[dh]{_ATTRIBUTES}>((?:[^<]+|<(?!/?t[dh][\s>]))*+)"
_TAG = rf"</?[A-Za-z][^\s<>]*+{_ATTRIBUTES}>"


def extract_html_figures(pages: DataFrame) -> DataFrame:
    """Return one row per filing with its eight scoring amounts, null where missing.

    Each amount comes from the second cell of the first closed table row whose first cell matches
    its label. Comments are ignored. Pages are parsed map-side, so no HTML is shuffled.
    """
    html_without_comments = F.regexp_replace("html", _COMMENT, "")
    cells = F.col("cells")
    rows = extract_candidate_rows(pages, html_without_comments, _CLOSED_ROW).withColumn(
        "cells", F.regexp_extract_all("row", F.lit(_CELL), 1)
    )
    label = F.when(F.size(cells) >= 2, _cell_text(cells[0]))
    return extract_first_figures(rows, label, _cell_text(cells[1]))


def _cell_text(cell: Column) -> Column:
    text = F.replace(F.regexp_replace(cell, _TAG, ""), F.lit("&nbsp;"), F.lit(" "))
    return F.trim(F.regexp_replace(text, r"[\s\u00a0]+", " "))
