"""DuckDB SQL equivalents of the queries in ``trends``."""

from keelwatch.plans import inputs_sql as sql

_YEAR_PAIRS = f"""{sql.NON_NULL_SCORES} a JOIN {sql.NON_NULL_SCORES} b
    ON a.ticker = b.ticker AND a.year::BIGINT + 1 = b.year"""

_TRANSITIONS = f"""(
    SELECT a.ticker, a.year, {sql.zone("a.z_score")} AS from_zone,
        {sql.zone("b.z_score")} AS to_zone
    FROM {_YEAR_PAIRS})"""

REPORTING_GAPS = f"""
    SELECT ticker, year AS year_before,
        lead(year) OVER (PARTITION BY ticker ORDER BY year) AS year_after,
        year_after::BIGINT - year - 1 AS missing_years
    FROM {sql.CURRENT} QUALIFY missing_years > 0"""

ZONE_TRANSITIONS = f"""
    SELECT year, from_zone, to_zone, count(*) AS companies,
        count(*) / sum(count(*)) OVER (PARTITION BY year, from_zone) AS share
    FROM {_TRANSITIONS} GROUP BY year, from_zone, to_zone"""

ZONE_OUTLOOK = f"""
    WITH RECURSIVE steps AS (
        SELECT sector, from_zone, to_zone,
            count(*) / sum(count(*)) OVER (PARTITION BY sector, from_zone) AS chance
        FROM {_TRANSITIONS} LEFT JOIN companies USING (ticker) GROUP BY sector, from_zone, to_zone),
    starts AS (
        SELECT sector, unnest(['Safe (Green)', 'Grey (Caution)']) AS from_zone
        FROM (SELECT DISTINCT sector FROM steps)),
    paths AS (
        SELECT *, from_zone AS reached, 0 AS length, 1e0 AS chance FROM starts
        UNION ALL
        SELECT p.sector, p.from_zone, s.to_zone, length + 1, p.chance * s.chance
        FROM paths p
        JOIN steps s ON p.sector IS NOT DISTINCT FROM s.sector AND reached = s.from_zone
        WHERE length < 5 AND reached <> 'Distress (Red)')
    SELECT sector, from_zone, horizon,
        coalesce(sum(chance) FILTER (reached = 'Distress (Red)' AND length <= horizon), 0)
            AS distress_chance
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS horizon FROM paths) GROUP BY ALL"""

DISTRESS_STREAKS = f"""
    SELECT s.*, if(k.year IS NULL, 'unknown', 'recovered') AS outcome
    FROM (
        SELECT ticker, min(year) AS first_year, max(year) AS last_year, count(*)::INT AS years,
            min(z_score) AS lowest_z
        FROM (
            SELECT *, year - row_number() OVER (PARTITION BY ticker ORDER BY year) AS run
            FROM {sql.NON_NULL_SCORES} WHERE z_score < 1.81)
        GROUP BY ticker, run) s
    LEFT JOIN {sql.NON_NULL_SCORES} k ON k.ticker = s.ticker AND k.year = last_year::BIGINT + 1"""

SCORE_CHANGE_DRIVERS = f"""
    SELECT ticker, year, z_score, previous_z, round(z_score - previous_z, 2) AS z_change,
        term AS driver, change AS driver_change
    FROM (
        SELECT b.ticker, b.year, b.z_score, a.z_score AS previous_z,
            unnest(['x1', 'x2', 'x3', 'x4', 'x5']) AS term,
            unnest([1.2e0 * b.x1 - 1.2e0 * a.x1, 1.4e0 * b.x2 - 1.4e0 * a.x2,
                3.3e0 * b.x3 - 3.3e0 * a.x3, 0.6e0 * b.x4 - 0.6e0 * a.x4, b.x5 - a.x5]) AS change
        FROM {_YEAR_PAIRS})
    QUALIFY row_number() OVER (PARTITION BY ticker, year ORDER BY abs(change) DESC, term) = 1"""

LEADERBOARD_TENURE = f"""
    SELECT ticker, sum(length)::INT AS years_on_board, min(first) AS first_year,
        max(last) AS last_year, min(best)::INT AS best_rank, max(length)::INT AS longest_run
    FROM (
        SELECT ticker, count(*) AS length, min(year) AS first, max(year) AS last, min(rank) AS best
        FROM (
            SELECT *, year - row_number() OVER (PARTITION BY ticker ORDER BY year) AS run
            FROM (
                SELECT ticker, year, rank() OVER (PARTITION BY year ORDER BY z_score DESC) AS rank
                FROM {sql.NON_NULL_SCORES} QUALIFY rank <= 5))
        GROUP BY ticker, run)
    GROUP BY ticker"""
