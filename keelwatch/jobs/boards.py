"""Compute and write the yearly leaderboard in one batch run."""

from pyspark.sql import DataFrame

from keelwatch.jobs.statements import assemble_statements
from keelwatch.operators.ranking import (
    LEADERBOARD_COLUMNS,
    LEADERBOARD_SIZE,
    sort_leaderboard,
    leaderboard,
)
from keelwatch.operators.reports import current_scores, scores
from keelwatch.session import materialize
from keelwatch.sources.tables import overwrite_table


def write_leaderboard(
    scores_df: DataFrame, destination: str, top: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Overwrite ``destination/board``, partitioned by year, and return it sorted by year and rank."""
    leaderboard_df = leaderboard(scores_df, top).hint("rebalance", "year")
    stored_df = overwrite_table(
        leaderboard_df, f"{destination}/board", partition_by=["year"]
    )
    return sort_leaderboard(stored_df).select(*LEADERBOARD_COLUMNS)


def write_archive_leaderboard(
    archive: DataFrame,
    destination: str,
    top: int = LEADERBOARD_SIZE,
    current_only: bool = False,
) -> DataFrame:
    """Write the archive's leaderboard, including all report versions unless ``current_only``."""
    if current_only:
        return write_leaderboard(
            materialize(current_scores(archive, "report_id")), destination, top
        )
    return write_leaderboard(scores(archive, "report_id"), destination, top)


def write_statement_leaderboard(
    universe: DataFrame,
    statement_lines: DataFrame,
    destination: str,
    top: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Write the leaderboard for the reports assembled from fetched statements."""
    reports = assemble_statements(universe, statement_lines, None, destination)
    return write_leaderboard(
        materialize(scores(reports, "report_date")), destination, top
    )
