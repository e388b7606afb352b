"""DuckDB SQL equivalents of the queries in ``scores``."""

from keelwatch.plans import inputs_sql as sql

_BENCHMARKED = sql.benchmarked(sql.scored(sql.VALID_ARCHIVE))
_WITH_SECTOR = f"(FROM {sql.CURRENT_SCORES} LEFT JOIN companies USING (ticker))"

Z_SCORE_COMPONENTS = f"""
    SELECT report_id, ticker, year, current_assets - current_liabilities AS working_capital,
        x1, x2, x3, x4, x5, z_score, {sql.zone()} AS health_zone
    FROM {sql.scored(sql.ARCHIVE)}"""

_PRIVATE_FIRM_SCORE = (
    "0.717e0 * x1 + 0.847e0 * x2 + 3.107e0 * x3 + 0.42e0 * book + 0.998e0 * x5"
)
_SERVICE_FIRM_SCORE = "6.56e0 * x1 + 3.26e0 * x2 + 6.72e0 * x3 + 1.05e0 * book"

BOOK_VALUE_SCORES = f"""
    SELECT ticker, year, z_score, {sql.zone()} AS health_zone,
        {sql.round_two_decimals(_PRIVATE_FIRM_SCORE)} AS private_z,
        {sql.zone("private_z", 1.23, 2.9)} AS private_zone,
        {sql.round_two_decimals(_SERVICE_FIRM_SCORE)} AS service_z,
        {sql.zone("service_z", 1.1, 2.6)} AS service_zone
    FROM (
        SELECT *, stockholders_equity / nullif(total_liabilities, 0) AS book
        FROM {sql.CURRENT_SCORES})"""

YEAR_BENCHMARKS = f"""
    SELECT year, count(*) AS reports, count(z_score) AS scored, avg_z AS yearly_avg_z,
        stddev_z AS yearly_stddev, min(z_score) AS min_z, max(z_score) AS max_z
    FROM {_BENCHMARKED} GROUP BY ALL"""

BENCHMARKED_REPORTS = f"""
    SELECT report_id, ticker, year, z_score, avg_z AS yearly_avg_z, stddev_z AS yearly_stddev,
        performance, is_anomaly, health_zone
    FROM {_BENCHMARKED}"""

SECTOR_BENCHMARKED_REPORTS = f"""
    SELECT ticker, year, sector, z_score, avg_z AS sector_avg_z, stddev_z AS sector_stddev,
        performance, is_anomaly
    FROM {sql.benchmarked(_WITH_SECTOR, "sector, year")}"""

UNROUNDED_SCORE_ANOMALIES = f"""
    SELECT *, (z_score - mean_z) / stddev_z AS deviations
    FROM (
        SELECT ticker, year, z_score, avg(z_score) OVER peers AS mean_z,
            stddev_samp(z_score) OVER peers AS stddev_z
        FROM {sql.NON_NULL_SCORES} WINDOW peers AS (PARTITION BY year))
    WHERE stddev_z > 1e-9 AND abs(z_score - mean_z) > 2 * stddev_z"""

SIGMA_CLIPPED_BENCHMARKS = f"""
    WITH RECURSIVE survivors AS (
        SELECT year, z_score, 0 AS passes FROM {sql.NON_NULL_SCORES}
        UNION ALL
        SELECT year, z_score, passes + 1
        FROM (
            SELECT *, abs(z_score - avg(z_score) OVER peers)
                > 2 * stddev_samp(z_score) OVER peers + 1e-11 AS outlier
            FROM survivors WINDOW peers AS (PARTITION BY year))
        QUALIFY bool_or(outlier) OVER (PARTITION BY year) AND NOT outlier)
    SELECT year, max(count(*)) OVER (PARTITION BY year) AS scored, count(*) AS kept,
        passes AS rounds, avg(z_score) AS mean_z, coalesce(stddev_samp(z_score), 0) AS stddev_z,
        min(z_score) AS min_z, max(z_score) AS max_z
    FROM survivors GROUP BY year, passes
    QUALIFY passes = max(passes) OVER (PARTITION BY year)"""

ZONE_DISTRIBUTION = f"""
    SELECT year, health_zone, count(*) AS reports,
        count(*) / sum(count(*)) OVER (PARTITION BY year) AS share,
        count(*) FILTER (z_score IS NULL) AS unscored,
        count(*) FILTER (performance = 'Outperforming') AS outperforming,
        count(*) FILTER (is_anomaly = 'YES') AS anomalies
    FROM {_BENCHMARKED} GROUP BY year, health_zone"""

YEARLY_LEADERBOARD = sql.board(sql.VALID_ARCHIVE)

CURRENT_LEADERBOARD = sql.board(sql.CURRENT)

SECTOR_LEADERBOARD = f"""
    SELECT year, sector,
        (rank() OVER (PARTITION BY sector, year ORDER BY z_score DESC))::INT AS rank,
        ticker, z_score, {sql.zone()} AS health_zone
    FROM {_WITH_SECTOR} WHERE z_score IS NOT NULL QUALIFY rank <= 5"""

FULL_YEAR_RANKING = f"""
    SELECT year, ticker, z_score, rank() OVER (peers ORDER BY z_score DESC NULLS LAST) AS rank,
        count(*) OVER peers AS companies,
        (rank() OVER (peers ORDER BY z_score NULLS FIRST) - 1) / count(*) OVER peers AS share_below
    FROM {sql.CURRENT_SCORES} WINDOW peers AS (PARTITION BY year)"""

DISTRESS_WATCHLIST = f"""
    SELECT ticker, company_name, sector, year, z_score, rank() OVER (ORDER BY z_score) AS rank
    FROM (FROM {sql.CURRENT_SCORES} QUALIFY year = max(year) OVER (PARTITION BY ticker))
    JOIN companies USING (ticker) WHERE z_score < 1.81"""

_STRESSED_REPORTS = f"""(
    SELECT * EXCLUDE (x1, x2, x3, x4, x5, z_score)
        REPLACE (market_cap * (1 - fall_percent / 100e0) AS market_cap), {sql.zone()} AS was
    FROM (SELECT *, unnest([10, 25, 50]) AS fall_percent FROM {sql.NON_NULL_SCORES}))"""

ZONE_STRESS_TEST = f"""
    SELECT year, fall_percent, count(*) AS companies,
        count(*) FILTER (was <> becomes) AS zone_changes,
        count(*) FILTER (was = 'Distress (Red)') AS distressed_before,
        count(*) FILTER (becomes = 'Distress (Red)') AS distressed_after
    FROM (SELECT *, {sql.zone()} AS becomes FROM {sql.scored(_STRESSED_REPORTS)})
    GROUP BY year, fall_percent"""

INCONSISTENT_REPORTS = f"""
    SELECT ticker, year, report_id, z_score, rule
    FROM (
        SELECT *, current_assets > total_assets AS current_assets_above_total,
            current_liabilities > total_liabilities AS current_liabilities_above_total,
            abs(total_assets - total_liabilities - stockholders_equity) > abs(total_assets) * 0.1e0
                AS sides_do_not_balance,
            total_assets < 0 OR current_assets < 0 OR total_liabilities < 0 OR market_cap < 0
                AS negative_total
        FROM {sql.CURRENT_SCORES})
    UNPIVOT (broken FOR rule IN (current_assets_above_total, current_liabilities_above_total,
        sides_do_not_balance, negative_total))
    WHERE broken"""
