"""DuckDB reference SQL for the queries in ``filings``."""

from keelwatch.plans import inputs_sql as sql
from keelwatch.schemas import SCORING_AMOUNTS, SCORING_FIELDS

EXPORT_REPORTS_CSV = (
    f"SELECT {sql.format_each('{0}', SCORING_FIELDS)} FROM {sql.CURRENT}"
)

_CSV_LINE = sql.format_each('("(?:[^"]|"")*"|[^",]*)', SCORING_FIELDS, ",")
_UNQUOTED = (
    """if(raw.{0} LIKE '"%', replace(raw.{0}[2:-2], '""', '"'), raw.{0}) AS {0}"""
)
_CSV_AMOUNT = r"""CASE WHEN regexp_full_match({0}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    AND isfinite(TRY_CAST({0} AS DOUBLE)) THEN {0}::DOUBLE END AS {0}"""

PUBLISH_CSV_REPORTS = f"""
    SELECT file_name, line_no, ticker, TRY_CAST(year AS INT) AS year,
        {sql.format_each(_CSV_AMOUNT, SCORING_AMOUNTS)}
    FROM (
        SELECT file_name, line_no, {sql.format_each(_UNQUOTED, SCORING_FIELDS)}
        FROM (
            SELECT DISTINCT *,
                regexp_extract(line_text, '^{_CSV_LINE}$', {list(SCORING_FIELDS)}) AS raw
            FROM report_csv_lines WHERE line_no <> 1)) fields
    WHERE ticker <> '' AND regexp_full_match(fields.year, '[0-9]{{1,4}}')"""

REJECTED_CSV_LINES = f"""
    SELECT DISTINCT file_name, line_no,
        CASE WHEN NOT regexp_full_match(line_text, '{_CSV_LINE}') THEN 'malformed'
            WHEN regexp_matches(line_text, '^("")?,') THEN 'no_ticker'
            ELSE 'bad_year' END AS reason,
        line_text
    FROM report_csv_lines ANTI JOIN ({PUBLISH_CSV_REPORTS}) USING (file_name, line_no)
    WHERE line_no <> 1"""

_FIGURE = r"""regexp_replace(
    list_filter(cells, lambda c: len(c) > 1 AND lower(c[1]) = replace('{0}', '_', ' '))[1][2],
    '[ ,$]', '', 'g') AS {0}"""
_HTML_AMOUNT = r"""CASE WHEN regexp_full_match({0}, '-?\d+(\.\d+)?') THEN ({0} || unit)::DOUBLE
    WHEN regexp_full_match({0}, '\(\d+(\.\d+)?\)') THEN -({0}[2:-2] || unit)::DOUBLE END AS {0}"""

PARSE_HTML_FILINGS = rf"""
    WITH pages AS (
        SELECT DISTINCT filing_id, ticker, year,
            regexp_replace(html, '(?s)<!--.*?(-->|$)', '', 'g') AS page
        FROM filing_pages),
    tables AS (
        SELECT *,
            CASE regexp_extract(lower(page), '\(in (thousands|millions)\)', 1)
                WHEN 'thousands' THEN 'e3' WHEN 'millions' THEN 'e6' ELSE '' END AS unit,
            list_transform(
                regexp_extract_all(page, '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1),
                lambda line: list_transform(
                    regexp_extract_all(line, '(?is)<t[dh]\b[^>]*>(.*?)</t[dh]\s*>', 1),
                    lambda cell: trim(regexp_replace(
                        regexp_replace(cell, '<[^>]*>', '', 'g'), '(\s|&nbsp;)+', ' ', 'g'))))
                AS cells
        FROM pages)
    SELECT filing_id, ticker, year, {sql.format_each(_HTML_AMOUNT, SCORING_AMOUNTS)}
    FROM (SELECT filing_id, ticker, year, unit, {sql.format_each(_FIGURE, SCORING_AMOUNTS)} FROM tables)"""

FILINGS_TO_LIVE_LEADERBOARD = sql.board(
    sql.filter_valid_keys(f"({PARSE_HTML_FILINGS})")
)
