"""DuckDB SQL equivalents of the queries in ``ratios``."""

from itertools import combinations

from keelwatch.plans import inputs_sql as sql

FINANCIAL_RATIOS = f"""
    SELECT report_id, ticker, year, {sql.RATIO_NAMES},
        ebit / nullif(interest_expense, 0) AS interest_coverage
    FROM {sql.with_ratios(sql.ARCHIVE)}"""

CURRENT_RATIO_VALUES = f"""
    UNPIVOT (SELECT ticker, year, {sql.RATIO_NAMES} FROM {sql.with_ratios(sql.CURRENT)})
    ON {sql.RATIO_NAMES} INTO NAME ratio VALUE ratio_value"""

RATIO_OUTLIERS = f"""
    SELECT *, avg(ratio_value) OVER peers AS year_mean,
        stddev_samp(ratio_value) OVER peers AS year_stddev
    FROM ({CURRENT_RATIO_VALUES}) WINDOW peers AS (PARTITION BY year, ratio)
    QUALIFY abs(ratio_value - year_mean) > 2 * year_stddev
        AND min(ratio_value) OVER peers < max(ratio_value) OVER peers"""

RATIO_CORRELATIONS = f"WITH examples AS MATERIALIZED {sql.ARCHIVE_EXAMPLES}" + " UNION ALL".join(
    f"""
    SELECT '{first}' AS first_name, '{second}' AS second_name, count(*) AS examples,
        nullif(corr({first}, {second}), 'NaN'::DOUBLE) AS correlation FROM examples"""
    for first, second in combinations([*sql.RATIO_NAMES.split(", "), "label"], 2)
)
