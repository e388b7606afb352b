"""DuckDB reference SQL for the queries in ``examples``."""

from keelwatch.plans import inputs_sql as sql
from keelwatch.schemas import TRAINING_AMOUNTS

_TOPIC_WITH_NEXT = sql.with_next_price(sql.TOPIC_REPORTS, "year, msg_offset")

_CURRENT_WITH_NEXT = f"""(
    SELECT a.*, coalesce(b.close_price, 0) AS next_year_price
    FROM {sql.with_ratios(sql.CURRENT)} a
    JOIN {sql.CURRENT} b ON a.ticker = b.ticker AND a.year::BIGINT + 1 = b.year)"""

_SCALED = "coalesce({0} / nullif(stddev_samp({0}) OVER (), 0), 0) AS {0}"

BUILD_TRAINING_SET = f"""
    SELECT msg_offset, ticker, year, report_date, {sql.format_each("{0}", TRAINING_AMOUNTS)},
        {sql.RATIO_NAMES}, next_year_price, yearly_return, label
    FROM {sql.labelled(_TOPIC_WITH_NEXT)}"""

CONSECUTIVE_YEAR_LABELS = f"""
    SELECT ticker, year, {sql.RATIO_NAMES}, close_price, next_year_price, yearly_return, label
    FROM {sql.labelled(_CURRENT_WITH_NEXT)}"""

TRAINING_DROP_AUDIT = f"""
    SELECT year, outcome, count(*) AS messages
    FROM (
        SELECT year, 'quarantined' AS outcome
        FROM {sql.DECODED} WHERE ticker IS NULL OR year IS NULL
        UNION ALL
        SELECT year,
            CASE WHEN next_year_price IS NULL THEN 'no_next_report'
                WHEN report_date IS NULL THEN 'no_report_date'
                WHEN 0 IN (current_liabilities, total_revenue, stockholders_equity, total_assets)
                    THEN 'zero_divisor'
                WHEN close_price = 0 THEN 'zero_price'
                WHEN (next_year_price - close_price) / close_price > 0.05e0 THEN 'label_1'
                ELSE 'label_0' END
        FROM {_TOPIC_WITH_NEXT})
    GROUP BY year, outcome"""

STABLE_TRAIN_TEST_SPLIT = f"""
    SELECT report_id, ticker, year, label,
        ({sql.md5_prefix_int("ticker || '|' || year")} % 100)::INT AS bucket, bucket < 80 AS is_train
    FROM {sql.ARCHIVE_EXAMPLES}"""

SPLIT_COUNTS = f"""
    SELECT is_train, count(*) AS examples, sum(label)::BIGINT AS positives
    FROM ({STABLE_TRAIN_TEST_SPLIT}) GROUP BY is_train"""

SCALED_FEATURES = f"""
    SELECT report_id, ticker, year, {sql.format_each(_SCALED, sql.RATIO_NAMES.split(", "))}, label
    FROM {sql.ARCHIVE_EXAMPLES}"""
