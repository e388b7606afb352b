"""Batch queries that decode, clean, merge and audit messages from the report topic."""

from pyspark.sql import DataFrame, SparkSession

from keelwatch.analytics import feed
from keelwatch.jobs.intake import CompactedLedger, ReportArchive, route_messages
from keelwatch.jobs.publishing import publish_by_id
from keelwatch.plans import inputs
from keelwatch.schemas import AMOUNTS, COMPANY_YEAR, REPORT_FIELDS, SCORING_FIELDS
from keelwatch.session import new_scratch_dir
from keelwatch.sources.messages import decode, parse_iso_date
from keelwatch.sources.topics import FolderTopic, with_origin_columns


def decode_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages into typed report fields. Malformed input yields nulls instead of errors."""
    return decode(inputs.topic(data_dir).read(spark)).select(
        "msg_offset",
        *COMPANY_YEAR,
        "report_date",
        parse_iso_date("report_date").alias("parsed_date"),
        *AMOUNTS,
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid messages separately and return the quarantined ones with reasons."""
    routed = route_messages(inputs.topic(data_dir).read(spark), new_scratch_dir(spark))
    return routed.quarantine.select("msg_offset", "reason", "value")


def publish_archive_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive as messages and return each raw payload with its decoded fields."""
    topic = FolderTopic(new_scratch_dir(spark))
    publish_by_id(inputs.archive(spark, data_dir), "report_id", topic)
    published = with_origin_columns(topic.read(spark), "report_id bigint")
    return decode(published).select("report_id", "value", *REPORT_FIELDS)


def compact_report_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the topic into a table with the latest message per company and year."""
    ledger = CompactedLedger(spark, new_scratch_dir(spark))
    ledger.fold(inputs.topic(data_dir).read(spark))
    return ledger.read()


def upsert_report_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive's current reports, and merge the topic's into them."""
    archive = ReportArchive(spark, new_scratch_dir(spark))
    archive.load(inputs.archive(spark, data_dir))
    archive.merge(inputs.topic(data_dir).read(spark))
    return archive.read()


def message_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, zeros and affected companies per year and amount field."""
    return feed.compute_field_completeness(
        inputs.topic_reports(spark, data_dir, [*COMPANY_YEAR, *AMOUNTS])
    )


def archive_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-years missing from either the archive or the topic, or whose scores differ."""
    topic_reports = inputs.topic_reports(spark, data_dir, SCORING_FIELDS)
    return feed.reconcile_scores(inputs.archive(spark, data_dir), topic_reports)


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score and zone of the first and last message for each restated report."""
    return feed.find_restatements(
        inputs.topic_reports(spark, data_dir, [*COMPANY_YEAR, *AMOUNTS])
    )


def leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a month-end snapshot of the yearly top five for each month with messages."""
    return feed.build_leaderboard_history(
        inputs.topic_reports(spark, data_dir, SCORING_FIELDS)
    )
