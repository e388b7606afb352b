"""Shared DuckDB SQL fragments for the ``_sql`` modules.

The reference queries favour simplicity over scalability and use windows over entire groups.
They share no logic with the Spark code they validate.
"""

from collections.abc import Iterable

from keelwatch.schemas import AMOUNTS

RATIO_NAMES = (
    "current_ratio, net_profit_margin, roe, roa, debt_to_equity, debt_to_assets"
)


def format_each(
    template: str, names: Iterable[str] = AMOUNTS, separator: str = ", "
) -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def round_two_decimals(expr: str) -> str:
    """Build SQL to round a double's shortest decimal form to two places, half away from zero."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE"


def zone(score: str = "z_score", low: float = 1.81, high: float = 2.99) -> str:
    """Build SQL to classify a score into a health zone."""
    return f"""CASE WHEN {score} > {high} THEN 'Safe (Green)'
        WHEN {score} >= {low} THEN 'Grey (Caution)' ELSE 'Distress (Red)' END"""


def md5_prefix_int(expr: str) -> str:
    """Build SQL to convert the first eight hex digits of a string's MD5 hash to an integer."""
    return f"('0x' || substr(md5({expr}), 1, 8))::BIGINT"


def filter_valid_keys(reports: str) -> str:
    """Build SQL to select reports with a non-null ticker and year."""
    return f"(FROM {reports} WHERE ticker IS NOT NULL AND year IS NOT NULL)"


def latest_versions(reports: str, order_by: str) -> str:
    """Build SQL to select the latest report version per company and year."""
    return f"""(FROM {reports}
        QUALIFY row_number() OVER (PARTITION BY ticker, year ORDER BY {order_by} DESC) = 1)"""


def scored(reports: str) -> str:
    """Build SQL to add ``z_score`` and its components ``x1`` to ``x5``."""
    weighted_sum = "1.2e0 * x1 + 1.4e0 * x2 + 3.3e0 * x3 + 0.6e0 * x4 + x5"
    return f"""(SELECT *, {round_two_decimals(weighted_sum)} AS z_score FROM (
        SELECT *, (current_assets - current_liabilities) / nullif(total_assets, 0) AS x1,
            retained_earnings / nullif(total_assets, 0) AS x2,
            ebit / nullif(total_assets, 0) AS x3,
            market_cap / nullif(total_liabilities, 0) AS x4,
            total_revenue / nullif(total_assets, 0) AS x5
        FROM {reports}))"""


def with_ratios(reports: str) -> str:
    """Build SQL to fill null amounts with 0 and add the six financial ratios."""
    return f"""(SELECT *, current_assets / nullif(current_liabilities, 0) AS current_ratio,
            net_income / nullif(total_revenue, 0) AS net_profit_margin,
            net_income / nullif(stockholders_equity, 0) AS roe,
            net_income / nullif(total_assets, 0) AS roa,
            total_liabilities / nullif(stockholders_equity, 0) AS debt_to_equity,
            total_liabilities / nullif(total_assets, 0) AS debt_to_assets
        FROM (SELECT * REPLACE ({format_each("coalesce({0}, 0) AS {0}")}) FROM {reports}))"""


def with_next_price(reports: str, order_by: str) -> str:
    """Build SQL to extend ``with_ratios`` with the closing price of the ticker's next report."""
    return f"""(SELECT *,
            lead(close_price) OVER (PARTITION BY ticker ORDER BY {order_by}) AS next_year_price
        FROM {with_ratios(reports)})"""


def labelled(reports: str) -> str:
    """Build SQL to select and label valid examples from reports with ratios and a next price."""
    return f"""(SELECT *, (next_year_price - close_price) / close_price AS yearly_return,
            (yearly_return > 0.05e0)::INT::DOUBLE AS label
        FROM {reports}
        WHERE next_year_price IS NOT NULL AND report_date IS NOT NULL AND 0 NOT IN (
            close_price, current_liabilities, total_revenue, stockholders_equity, total_assets))"""


def benchmarked(scores: str, partition_by: str = "year") -> str:
    """Build SQL to add rounded group statistics and classifications to scored reports."""
    return f"""(SELECT *, {zone()} AS health_zone,
            if(z_score > avg_z, 'Outperforming', 'Underperforming') AS performance,
            if(abs(z_score - avg_z) > 2 * stddev_z, 'YES', 'No') AS is_anomaly
        FROM (
            SELECT *, sign(cents) * ((2 * abs(cents) + n) // (2 * n))::BIGINT / 100e0 AS avg_z
            FROM (
                SELECT *, count(z_score) OVER peers AS n,
                    sum(round(z_score * 100)::BIGINT) OVER peers AS cents,
                    coalesce(round(stddev_samp(z_score) OVER peers, 2), 0) AS stddev_z
                FROM {scores} WINDOW peers AS (PARTITION BY {partition_by}))))"""


def board(reports: str) -> str:
    """Build SQL for the yearly top-five leaderboard, including ties."""
    return f"""
        SELECT year,
            (rank() OVER (PARTITION BY year ORDER BY z_score DESC NULLS LAST))::INT AS rank,
            ticker, z_score, health_zone, performance, is_anomaly, avg_z AS yearly_avg_z
        FROM {benchmarked(scored(reports))} QUALIFY rank <= 5"""


_JSON_AMOUNT = """CASE WHEN json_type(message, '$.{0}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND isfinite(TRY_CAST(message ->> '$.{0}' AS DOUBLE))
    THEN (message ->> '$.{0}')::DOUBLE END AS {0}"""

DECODED = f"""(
    SELECT msg_offset, sent_at, value, message ->> '$.ticker' AS ticker,
        CASE WHEN json_type(message, '$.year') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(message ->> '$.year' AS INT) END AS year,
        message ->> '$.report_date' AS report_date, {format_each(_JSON_AMOUNT)}
    FROM (SELECT *, if(json_valid(value), value, NULL) AS message FROM report_messages))"""

TOPIC_REPORTS = filter_valid_keys(DECODED)
TOPIC_SCORES = scored(TOPIC_REPORTS)

ARCHIVE = f"(SELECT * REPLACE ({format_each('if(isfinite({0}), {0}, NULL) AS {0}')}) FROM annual_reports)"
VALID_ARCHIVE = filter_valid_keys(ARCHIVE)
CURRENT = latest_versions(VALID_ARCHIVE, "report_id")
CURRENT_SCORES = scored(CURRENT)
NON_NULL_SCORES = f"(FROM {CURRENT_SCORES} WHERE z_score IS NOT NULL)"
ARCHIVE_EXAMPLES = labelled(with_next_price(VALID_ARCHIVE, "year, report_id"))

DAILY_CLOSES = """(
    SELECT ticker, price_date, if(isfinite(close), close, NULL) AS close FROM daily_prices
    QUALIFY row_number() OVER (PARTITION BY ticker, price_date ORDER BY fetched_at DESC) = 1)"""

YEARLY_CLOSES = f"""(
    SELECT ticker, year(price_date)::INT AS year, count(*) AS trading_days,
        count(close) AS priced_days, avg(close) AS mean_close
    FROM {DAILY_CLOSES} GROUP BY ALL)"""
