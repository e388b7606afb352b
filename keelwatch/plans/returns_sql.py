"""DuckDB SQL equivalents of the queries in ``returns``."""

from keelwatch.plans import inputs_sql as sql

_PRICED = f"(FROM {sql.CURRENT} WHERE close_price > 0)"

SCORES_WITH_RETURNS = f"""
    SELECT * FROM {sql.CURRENT_SCORES} LEFT JOIN (
        SELECT a.ticker, a.year, (b.close_price - a.close_price) / a.close_price AS gain
        FROM {_PRICED} a JOIN {_PRICED} b ON a.ticker = b.ticker AND a.year::BIGINT + 1 = b.year
    ) USING (ticker, year)"""

ZONE_RETURN_BACKTEST = f"""
    SELECT year, {sql.zone()} AS health_zone, count(*) AS companies, avg(gain) AS mean_return,
        median(gain) AS median_return, avg((gain > 0.05e0)::INT) AS gain_share
    FROM ({SCORES_WITH_RETURNS}) WHERE z_score IS NOT NULL AND gain IS NOT NULL GROUP BY ALL"""

LEADERS_VERSUS_MARKET = f"""
    SELECT year, count(gain) FILTER (leads) AS leader_companies,
        avg(gain) FILTER (leads) AS leader_return, count(gain) AS market_companies,
        avg(gain) AS market_return, leader_return - market_return AS excess_return
    FROM (
        SELECT *, z_score IS NOT NULL
            AND rank() OVER (PARTITION BY year ORDER BY z_score DESC NULLS LAST) <= 5 AS leads
        FROM ({SCORES_WITH_RETURNS}))
    GROUP BY year HAVING count(gain) > 0"""

SCORE_DECILE_RETURNS = f"""
    SELECT year, decile, count(*) AS companies, min(z_score) AS min_z, max(z_score) AS max_z,
        avg(gain) AS mean_return
    FROM (
        SELECT s.year, z_score, b.mean_close / a.mean_close - 1 AS gain,
            (1 + 10 * (rank() OVER (peers ORDER BY z_score) - 1) // count(*) OVER peers)::INT
                AS decile
        FROM {sql.NON_NULL_SCORES} s
        JOIN {sql.YEARLY_CLOSES} a ON a.ticker = s.ticker AND a.year = s.year
        JOIN {sql.YEARLY_CLOSES} b ON b.ticker = s.ticker AND b.year - 1 = s.year
        WHERE a.mean_close > 0 AND b.mean_close > 0 WINDOW peers AS (PARTITION BY s.year))
    GROUP BY year, decile"""

_REVALUED = f"""(
    SELECT * REPLACE (
        CASE WHEN close_price > 0 THEN market_cap * (close / close_price) END AS market_cap)
    FROM (FROM {sql.DAILY_CLOSES} WHERE close > 0) JOIN {sql.CURRENT} USING (ticker)
    WHERE report_date <= price_date
    QUALIFY row_number() OVER (
        PARTITION BY ticker, price_date ORDER BY report_date DESC, year DESC) = 1)"""

DAILY_MARKET_SCORES = f"""
    SELECT ticker, price_date, year, report_date, market_cap AS market_value, z_score,
        {sql.zone()} AS health_zone
    FROM {sql.scored(_REVALUED)}"""
