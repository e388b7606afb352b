"""Run each streaming job over the topic, from the earliest offset to the latest."""

from pyspark.sql import DataFrame, SparkSession

from keelwatch.plans import inputs
from keelwatch.session import new_scratch_dir
from keelwatch.streaming.alerts import ArrivalAnomalies, BoardEntries, ZoneChanges
from keelwatch.streaming.intake import ReportLedger, ResendFilter
from keelwatch.streaming.leaderboards import CorrectedBoard, LiveBoard
from keelwatch.streaming.monitors import DailyIntake, SectorBenchmarks
from keelwatch.streaming.scoring import LiveScores


def live_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top five per year, with zone, benchmark and anomaly flag.

    Messages are not deduplicated.
    """
    return LiveBoard(spark, new_scratch_dir(spark)).catch_up(inputs.topic(data_dir))


def live_leaderboard_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top five per year, using only the latest message per company and year."""
    return CorrectedBoard(spark, new_scratch_dir(spark)).catch_up(
        inputs.topic(data_dir)
    )


def live_leaderboard_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top five per year, bootstrapping from the archive and upserting messages."""
    job = CorrectedBoard(
        spark, new_scratch_dir(spark), archive=inputs.archive(spark, data_dir)
    )
    return job.catch_up(inputs.topic(data_dir))


def stream_report_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each message exactly once to the ledger or quarantine, and return a summary of both."""
    return ReportLedger(spark, new_scratch_dir(spark)).catch_up(inputs.topic(data_dir))


def stream_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the Z-Score and health zone of each report as it arrives."""
    return LiveScores(spark, new_scratch_dir(spark)).catch_up(inputs.topic(data_dir))


def stream_sector_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the running mean and standard deviation of scores per sector and year."""
    companies = inputs.companies(spark, data_dir)
    job = SectorBenchmarks(spark, new_scratch_dir(spark), companies=companies)
    return job.catch_up(inputs.topic(data_dir))


def stream_arrival_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on scores more than two standard deviations from the yearly running mean on arrival."""
    return ArrivalAnomalies(spark, new_scratch_dir(spark)).catch_up(
        inputs.topic(data_dir)
    )


def stream_board_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on reports that rank in their year's top five on arrival."""
    return BoardEntries(spark, new_scratch_dir(spark)).catch_up(inputs.topic(data_dir))


def stream_zone_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on corrections that change the health zone of a company's report."""
    return ZoneChanges(spark, new_scratch_dir(spark)).catch_up(inputs.topic(data_dir))


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop consecutive duplicate reports and assign version numbers per company and year."""
    return ResendFilter(spark, new_scratch_dir(spark)).catch_up(inputs.topic(data_dir))


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined, unscored and scored messages by the date they were sent."""
    return DailyIntake(spark, new_scratch_dir(spark)).catch_up(inputs.topic(data_dir))
