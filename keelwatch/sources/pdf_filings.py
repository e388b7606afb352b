"""Extract the scoring figures from PDF filings.

Spark cannot parse PDFs, so Python UDFs extract page content streams and positioned text fragments.
Spark groups the fragments into rows and cells, then extracts figures as it does for HTML filings.

Supports generated filings with unrotated pages and standard 8-bit fonts, either uncompressed or
Flate-compressed. Scans, truncated or encrypted files and embedded font encodings give null amounts.
"""

import re
import sys
import zlib
from collections.abc import Iterator
from contextlib import suppress

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.operators.columns import with_pushdown_barrier
from keelwatch.sources.figures import (
    FILING_KEY,
    is_relevant_row,
    extract_candidate_rows,
    extract_first_figures,
)

# Pickle the helpers below by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FIRST_TWO_CELLS = r"(?md)^([^\t\n]*+\t[^\t\n]*+)"

# Indirect objects, and the references from the catalog through the page tree to content streams.
_OBJECT = re.compile(
    rb"(?s)\b(\d+) \d+ obj\b(.*?)(?:stream\r?\n(.*?)(?:endstream|\Z)|endobj|\Z)"
)
_ROOT = re.compile(rb"/Root\s+(\d+)")
_CHILDREN = re.compile(rb"/(?:Pages|Kids|Contents)\s*(\[[\d\sR]*\]|\d+\s+\d+\s+R)")
_REFERENCE = re.compile(rb"\b(\d+)\s+\d+\s+R")

# Content stream tokens (strings, numbers and operators), per ISO 32000-1, sections 7.3 and 9.4.
_TOKEN = re.compile(
    r"(?s)(\((?:[^()\\]|\\.|\([^()]*\))*\)|<[0-9A-Fa-f\s]*>)"
    r"|([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))"
    r"""|(/?[A-Za-z'"][\w*]*)"""
)
_ESCAPE = re.compile(r"(?s)\\(?:([0-7]{1,3})|([nrt])|\r?\n|(.))")

# Minimum gap between strings that counts as a word break, in thousandths of the font size.
_WORD_GAP = 200


def extract_pdf_figures(filings: DataFrame) -> DataFrame:
    """Return one row per filing with its eight scoring amounts, null where missing from ``pdf``.

    Each amount comes from the second cell of the first row whose first cell matches its label.
    """
    rows = extract_candidate_rows(
        _extract_filing_text(filings), F.col("text"), _FIRST_TWO_CELLS
    )
    cells = F.split("row", "\t")
    return extract_first_figures(rows, cells[0], cells[1])


def extract_text_rows(filings: DataFrame) -> DataFrame:
    """Return left-to-right ``cells`` per filing, ``file``, ``page`` stream and baseline ``y``.

    Identical files are deduplicated. A file or page without text yields one row with no cells.
    A page's fragments arrive in a single array, so its rows are built map-side.
    """
    streams_udf = F.udf(
        lambda pdf: list(_iter_page_content_streams(pdf or b"")),
        "array<binary>",
        useArrow=True,
    )
    fragments_udf = F.udf(
        _extract_text_fragments,
        "array<struct<y: double, x: double, text: string>>",
        useArrow=True,
    )
    key = (*FILING_KEY, "file")
    files = with_pushdown_barrier(filings.select(*FILING_KEY, "pdf"), file=F.md5("pdf"))
    pages = files.select(
        *key, F.posexplode_outer(streams_udf("pdf")).alias("page", "stream")
    )
    fragments_df = pages.select(
        *key, "page", _sort_by_reading_order(fragments_udf("stream")).alias("pieces")
    )
    lines = F.arrays_zip(
        F.array_distinct("pieces.y"), _group_into_lines(F.col("pieces"))
    )
    rows = fragments_df.select(*key, "page", F.inline(lines).alias("y", "line"))
    cells = F.when(F.col("y").isNotNull(), F.split("line", "\t")).otherwise(F.array())
    return rows.select(*key, "page", "y", cells.alias("cells")).distinct()


def _sort_by_reading_order(fragments: Column) -> Column:
    """Sort a page's fragments top to bottom, then left to right, then by drawing order."""

    def to_sort_key(fragment: Column, index: Column) -> Column:
        # Adding 0.0 normalizes -0.0 to 0.0, so both map to the same baseline.
        return F.struct(
            (fragment.y + 0.0).alias("y"),
            fragment.x,
            index,
            fragment.text.alias("text"),
        )

    return F.sort_array(F.transform(fragments, to_sort_key))


def _group_into_lines(fragments: Column) -> Column:
    """Build one tab-separated line per baseline. Fragments contain no tabs or line breaks."""

    def with_separator(fragment: Column, index: Column) -> Column:
        separator = (
            F.when(fragment.y == F.get(fragments, index - 1).y, "\t")
            .when(index > 0, "\n")
            .otherwise("")
        )
        return F.concat(separator, fragment.text)

    return F.split(F.array_join(F.transform(fragments, with_separator), ""), "\n")


def _extract_filing_text(filings: DataFrame) -> DataFrame:
    """Return each file's ``text``: the rows of all pages in order, with tab-separated cells.

    Only text relevant to the figures is shuffled. Other prose is dropped, and other table rows
    become two blank placeholder cells. ``collect_set`` deduplicates without an extra shuffle.
    """
    row_text = F.array_join("cells", "\t")
    pruned_text = F.when(is_relevant_row(F.get("cells", 0), row_text), row_text).when(
        F.size("cells") > 1, "\t"
    )
    rows = extract_text_rows(filings).withColumn("row", pruned_text)
    row = F.when(F.col("row").isNotNull(), F.struct("page", "y", "row"))
    text = F.array_join(F.sort_array(F.collect_set(row)).row, "\n")
    return rows.groupBy(*FILING_KEY, "file").agg(text.alias("text"))


def _extract_text_fragments(stream: bytes | None) -> list[tuple[float, float, str]]:
    content = stream or b""
    with suppress(zlib.error):
        content = zlib.decompress(content)
    fragments = _iter_positioned_text(content.decode("latin-1"))
    return [(y, x, " ".join(text.split())) for y, x, text in fragments]


def _iter_page_content_streams(pdf: bytes) -> Iterator[bytes]:
    """Yield content streams in page order. Unreferenced streams are skipped as drafts."""
    objects = {object_id: parts for object_id, *parts in _OBJECT.findall(pdf)}
    stack = _ROOT.findall(pdf)[-1:]
    while stack:
        dictionary, stream = objects.pop(stack.pop(), (b"", b""))
        stack += reversed(_REFERENCE.findall(b" ".join(_CHILDREN.findall(dictionary))))
        if stream:
            yield stream


def _compose_transform(
    outer: tuple, scale_x: float, scale_y: float, x: float, y: float
) -> tuple:
    """Compose a local scale and translation with the ``outer`` transform."""
    return (
        outer[0] * scale_x,
        outer[1] * scale_y,
        outer[2] + outer[0] * x,
        outer[3] + outer[1] * y,
    )


def _iter_positioned_text(content: str) -> Iterator[tuple[float, float, str]]:
    """Yield ``(y, x, text)`` for each text fragment on a page, with ``y`` increasing downward."""
    page_matrix = line_matrix = identity = (1.0, 1.0, 0.0, 0.0)
    matrix_stack = []
    leading = 0.0
    operands = []
    text = ""
    for string, number, operator in _TOKEN.findall(content):
        if string:
            text += _decode_pdf_string(string)
        elif number:
            operands.append(float(number))
            text += " " if operands[-1] <= -_WORD_GAP else ""
        else:
            match operator, operands:
                case "q", _:
                    matrix_stack.append(page_matrix)
                case "Q", _ if matrix_stack:
                    page_matrix = matrix_stack.pop()
                case "cm", [scale_x, _, _, scale_y, x, y]:
                    page_matrix = _compose_transform(
                        page_matrix, scale_x, scale_y, x, y
                    )
                case "BT", _:
                    line_matrix = identity
                case "Tm", [scale_x, _, _, scale_y, x, y]:
                    line_matrix = scale_x, scale_y, x, y
                case "TL", [distance]:
                    leading = distance
                case "Td" | "TD", [x, y]:
                    line_matrix = _compose_transform(line_matrix, 1, 1, x, y)
                    leading = -y if operator == "TD" else leading
                case "T*" | "'" | '"', _:
                    line_matrix = _compose_transform(line_matrix, 1, 1, 0, -leading)
            if operator in ("Tj", "TJ", "'", '"'):
                *_, x, y = _compose_transform(page_matrix, *line_matrix)
                yield round(-y, 0), x, text
            operands, text = [], ""


def _decode_pdf_string(string: str) -> str:
    if string.startswith("<"):
        digits = "".join(string[1:-1].split())
        return bytes.fromhex(digits + "0" * (len(digits) % 2)).decode("latin-1")
    return _ESCAPE.sub(_decode_escape, string[1:-1])


def _decode_escape(escape: re.Match) -> str:
    octal, whitespace, literal = escape.groups("")
    if octal:
        return chr(int(octal, 8))
    return " " if whitespace else literal
