"""DuckDB SQL equivalents of the queries in ``messages``."""

from keelwatch.plans import inputs_sql as sql

_AMOUNTS = sql.format_each("{0}")
_LATEST_TOPIC_REPORTS = sql.latest_versions(sql.TOPIC_REPORTS, "msg_offset")
_PARSED_DATE = r"""CASE WHEN regexp_full_match(report_date, '\d{4}-\d{2}-\d{2}')
    AND report_date >= '0001' THEN TRY_CAST(report_date AS DATE) END"""

DECODE_REPORTS = f"""
    SELECT msg_offset, ticker, year, report_date, {_PARSED_DATE} AS parsed_date, {_AMOUNTS}
    FROM {sql.DECODED}"""

QUARANTINE_MESSAGES = f"""
    SELECT msg_offset,
        CASE WHEN coalesce(ticker, report_date) IS NULL AND coalesce(year, {_AMOUNTS}) IS NULL
            THEN 'unreadable' WHEN ticker IS NULL THEN 'no_ticker' ELSE 'no_year' END AS reason,
        value
    FROM {sql.DECODED} WHERE ticker IS NULL OR year IS NULL"""

COMPACT_REPORT_LEDGER = f"""
    SELECT ticker, year, msg_offset, count(*) OVER report AS messages, report_date, {_AMOUNTS}
    FROM {sql.TOPIC_REPORTS} WINDOW report AS (PARTITION BY ticker, year)
    QUALIFY msg_offset = max(msg_offset) OVER report"""

UPSERT_REPORT_ARCHIVE = f"""
    SELECT ticker, year, if(report_id IS NULL, 'inserted', 'updated') AS action,
        {_PARSED_DATE} AS report_date, {_AMOUNTS}
    FROM {_LATEST_TOPIC_REPORTS}
    LEFT JOIN (SELECT ticker, year, report_id FROM {sql.CURRENT}) USING (ticker, year)
    UNION ALL
    SELECT ticker, year, 'kept', report_date, {_AMOUNTS}
    FROM {sql.CURRENT} ANTI JOIN {sql.TOPIC_REPORTS} USING (ticker, year)"""

MESSAGE_FIELD_COMPLETENESS = f"""
    SELECT year, field, count(*) AS messages, count(*) FILTER (amount IS NULL) AS null_values,
        count(*) FILTER (amount = 0) AS zero_values,
        count(DISTINCT ticker) FILTER (coalesce(amount, 0) = 0) AS companies_affected
    FROM {sql.TOPIC_REPORTS} UNPIVOT INCLUDE NULLS (amount FOR field IN ({_AMOUNTS}))
    GROUP BY year, field"""

ARCHIVE_TOPIC_RECONCILIATION = f"""
    SELECT ticker, year,
        CASE WHEN msg_offset IS NULL THEN 'archive_only' WHEN report_id IS NULL THEN 'topic_only'
            ELSE 'score_differs' END AS status,
        a.z_score AS archive_z, t.z_score AS topic_z
    FROM {sql.CURRENT_SCORES} a FULL JOIN {sql.scored(_LATEST_TOPIC_REPORTS)} t USING (ticker, year)
    WHERE msg_offset IS NULL OR report_id IS NULL OR a.z_score IS DISTINCT FROM t.z_score"""

RESTATEMENT_IMPACT = f"""
    SELECT *, {sql.zone("first_z")} AS first_zone, {sql.zone("last_z")} AS last_zone
    FROM (
        SELECT ticker, year, count(*) AS messages, count(DISTINCT [{_AMOUNTS}]) AS versions,
            first(z_score ORDER BY msg_offset) AS first_z,
            last(z_score ORDER BY msg_offset) AS last_z
        FROM {sql.TOPIC_SCORES} GROUP BY ticker, year)
    WHERE versions > 1"""

LEADERBOARD_HISTORY = f"""
    WITH sent AS (SELECT *, strftime(sent_at, '%Y-%m') AS month FROM {sql.TOPIC_SCORES})
    SELECT as_of_month, year,
        (rank() OVER (PARTITION BY as_of_month, year ORDER BY z_score DESC))::INT AS rank,
        ticker, z_score
    FROM (
        FROM sent JOIN (SELECT DISTINCT month AS as_of_month FROM sent) ON month <= as_of_month
        QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY as_of_month, ticker, year))
    WHERE z_score IS NOT NULL QUALIFY rank <= 5"""
