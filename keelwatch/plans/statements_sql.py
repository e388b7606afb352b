"""DuckDB SQL equivalents of the queries in ``statements``."""

from keelwatch.operators.assembly import LINE_ITEMS
from keelwatch.plans import inputs_sql as sql

_LATEST_LINES = """(FROM statement_lines WHERE report_date IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY ticker, report_date, statement_type, line_item ORDER BY fetched_at DESC) = 1)"""

_INCOME_DATES = """(
    SELECT DISTINCT ticker, report_date, year(report_date)::INT AS year FROM statement_lines
    WHERE statement_type = 'income' AND report_date IS NOT NULL)"""

_PIVOTED = ", ".join(
    f"coalesce(any_value(value) FILTER (statement_type = '{statement_type}' AND line_item = '{item}'), 0)"
    f" AS {column}"
    for column, (statement_type, item) in LINE_ITEMS.items()
)

STATEMENT_PIVOT = f"""
    SELECT ticker, report_date, year(report_date)::INT AS year,
        {sql.format_each("if(isfinite({0}), {0}, NULL) AS {0}", LINE_ITEMS)}
    FROM (SELECT ticker, report_date, {_PIVOTED} FROM {_LATEST_LINES} GROUP BY ticker, report_date)"""

YEARLY_MEAN_CLOSE = f"SELECT * FROM {sql.YEARLY_CLOSES}"

REPORT_PRICE_LOOKUP = f"""
    SELECT r.ticker, r.report_date,
        CASE WHEN d.ticker IS NOT NULL THEN close WHEN y.ticker IS NOT NULL THEN mean_close
            ELSE 0 END AS close_price,
        CASE WHEN d.ticker IS NOT NULL THEN 'exact_day' WHEN y.ticker IS NOT NULL THEN 'year_mean'
            ELSE 'none' END AS price_source
    FROM {_INCOME_DATES} r
    LEFT JOIN {sql.DAILY_CLOSES} d ON d.ticker = r.ticker AND d.price_date = r.report_date
    LEFT JOIN {sql.YEARLY_CLOSES} y ON y.ticker = r.ticker AND y.year = r.year"""

UNIVERSE_COVERAGE = """
    WITH dates AS (
        SELECT ticker, statement_type, count(DISTINCT report_date) AS n
        FROM statement_lines GROUP BY ALL)
    SELECT ticker,
        CASE WHEN ticker NOT IN (SELECT ticker FROM companies) THEN 'outside_universe'
            WHEN i.n IS NULL AND b.n IS NULL THEN 'no_statements'
            WHEN i.n IS NULL THEN 'no_income'
            WHEN b.n IS NULL THEN 'no_balance_sheet' ELSE 'ready' END AS status,
        coalesce(i.n, 0) AS income_dates, coalesce(b.n, 0) AS balance_dates,
        coalesce(p.n, 0) AS price_days
    FROM (SELECT ticker FROM companies UNION SELECT ticker FROM statement_lines
        UNION SELECT ticker FROM daily_prices)
    LEFT JOIN (FROM dates WHERE statement_type = 'income') i USING (ticker)
    LEFT JOIN (FROM dates WHERE statement_type = 'balance_sheet') b USING (ticker)
    LEFT JOIN (SELECT ticker, count(DISTINCT price_date) AS n FROM daily_prices GROUP BY ALL) p
        USING (ticker)"""

MISSING_STATEMENT_ITEMS = f"""
    SELECT year, line_item, count(*) AS reports, count(*) FILTER (value IS NULL) AS defaulted,
        count(*) FILTER (NOT isfinite(value)) AS non_finite
    FROM (SELECT *, unnest({[statement_type for statement_type, _ in LINE_ITEMS.values()]}) AS statement_type,
        unnest({[item for _, item in LINE_ITEMS.values()]}) AS line_item FROM {_INCOME_DATES})
    LEFT JOIN {_LATEST_LINES} USING (ticker, report_date, statement_type, line_item)
    GROUP BY year, line_item"""

SKIPPED_COMPANIES = f"""
    SELECT ticker, status AS reason FROM ({UNIVERSE_COVERAGE})
    WHERE status NOT IN ('ready', 'outside_universe')
    UNION
    SELECT ticker, 'undated_statement' FROM statement_lines SEMI JOIN companies USING (ticker)
    WHERE report_date IS NULL"""

_ASSEMBLED = f"""(
    FROM ({STATEMENT_PIVOT}) JOIN ({REPORT_PRICE_LOOKUP}) USING (ticker, report_date)
    WHERE ticker IN (SELECT ticker FROM ({UNIVERSE_COVERAGE}) WHERE status = 'ready'))"""

PUBLISH_STATEMENT_REPORTS = f"""
    SELECT ticker, year, report_date::VARCHAR AS report_date, {sql.format_each("{0}")} FROM {_ASSEMBLED}"""

STATEMENTS_TO_LEADERBOARD = sql.board(_ASSEMBLED)

STATEMENTS_TO_TRAINING_SET = f"""
    SELECT ticker, report_date, year, close_price, {sql.RATIO_NAMES},
        next_year_price, yearly_return, label
    FROM {sql.labelled(sql.with_next_price(_ASSEMBLED, "report_date"))}"""
