"""DuckDB SQL that reproduces the final results of the queries in ``streams``."""

from keelwatch.plans import inputs_sql as sql

_KNOWN = f"(FROM {sql.TOPIC_SCORES} WHERE z_score IS NOT NULL)"
_LAST_SENT = sql.latest_versions(sql.TOPIC_REPORTS, "msg_offset")
_REPORT = f"ticker, year, {sql.format_each('{0}')}"

LIVE_LEADERBOARD = sql.board(sql.TOPIC_REPORTS)

LIVE_LEADERBOARD_CORRECTIONS = sql.board(_LAST_SENT)

LIVE_LEADERBOARD_FROM_ARCHIVE = sql.board(
    f"""(SELECT {_REPORT} FROM {_LAST_SENT} UNION ALL
    SELECT {_REPORT} FROM {sql.CURRENT} ANTI JOIN {sql.TOPIC_REPORTS} USING (ticker, year))"""
)

STREAM_REPORT_LEDGER = f"""
    SELECT if(usable, 'ledger', 'quarantine') AS destination, if(usable, year, NULL) AS year,
        count(*) AS messages, count(DISTINCT ticker) AS companies,
        min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
    FROM (SELECT *, ticker IS NOT NULL AND year IS NOT NULL AS usable FROM {sql.DECODED})
    GROUP BY 1, 2"""

STREAM_SCORES = f"""
    SELECT msg_offset, ticker, year, z_score, {sql.zone()} AS health_zone FROM {sql.TOPIC_SCORES}"""

STREAM_SECTOR_BENCHMARKS = f"""
    SELECT sector, year, count(*) AS messages, count(z_score) AS scored, avg(z_score) AS avg_z,
        coalesce(stddev_samp(z_score), 0) AS stddev_z
    FROM {sql.TOPIC_SCORES} LEFT JOIN companies USING (ticker) GROUP BY sector, year"""

STREAM_ARRIVAL_ANOMALIES = f"""
    SELECT msg_offset, ticker, year, z_score, count(*) OVER so_far AS seen,
        avg(z_score) OVER so_far AS running_avg, stddev_samp(z_score) OVER so_far AS running_stddev
    FROM {_KNOWN} WINDOW so_far AS (PARTITION BY year ORDER BY msg_offset)
    QUALIFY running_stddev > 1e-9 AND abs(z_score - running_avg) > 2 * running_stddev"""

STREAM_BOARD_ENTRIES = f"""
    SELECT msg_offset, ticker, year, z_score,
        (1 + coalesce(len(list_filter(best, lambda z: z > z_score)), 0))::INT AS arrival_rank,
        list_max(best) AS previous_best
    FROM (
        SELECT *, max(z_score, 5) OVER (PARTITION BY year ORDER BY msg_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
        FROM {_KNOWN})
    WHERE arrival_rank <= 5"""

STREAM_ZONE_CHANGES = f"""
    SELECT *, {sql.zone("previous_z")} AS previous_zone, {sql.zone()} AS health_zone
    FROM (
        SELECT msg_offset, ticker, year,
            lag(z_score) OVER (PARTITION BY ticker, year ORDER BY msg_offset) AS previous_z, z_score
        FROM {_KNOWN})
    WHERE previous_z IS NOT NULL AND previous_zone <> health_zone"""

STREAM_DROP_RESENDS = f"""
    SELECT msg_offset, ticker, year,
        row_number() OVER (PARTITION BY ticker, year ORDER BY msg_offset) AS version
    FROM (
        FROM (SELECT *, struct_pack(report_date, {sql.format_each("{0}")}) AS figures FROM {sql.TOPIC_REPORTS})
        QUALIFY figures IS DISTINCT FROM
            lag(figures) OVER (PARTITION BY ticker, year ORDER BY msg_offset))"""

STREAM_DAILY_INTAKE = f"""
    SELECT sent_at::DATE AS sent_date, count(*) AS messages,
        count(*) FILTER (NOT usable) AS quarantined,
        count(*) FILTER (usable AND z_score IS NULL) AS unscored,
        count(z_score) FILTER (usable) AS scored
    FROM (
        SELECT *, ticker IS NOT NULL AND year IS NOT NULL AS usable FROM {sql.scored(sql.DECODED)})
    GROUP BY sent_date"""
