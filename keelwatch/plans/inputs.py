"""Input datasets shared by multiple queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keelwatch.functions.ratios import FEATURES
from keelwatch.operators.labelling import label_by_next_report
from keelwatch.operators.reports import current_scores, has_report_key
from keelwatch.schemas import COMPANY_YEAR, TRAINING_AMOUNTS
from keelwatch.sources.messages import decode
from keelwatch.sources.tables import read_table, table_path
from keelwatch.sources.topics import FolderTopic

LABELLING_COLUMNS = ("report_id", *COMPANY_YEAR, "report_date", *TRAINING_AMOUNTS)


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all versions of the archived reports."""
    return read_table(spark, data_dir, "annual_reports")


def companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ticker universe with company names and sectors."""
    return read_table(spark, data_dir, "companies")


def statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all fetched financial statement line items."""
    return read_table(spark, data_dir, "statement_lines")


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all fetched daily closing prices."""
    return read_table(spark, data_dir, "daily_prices")


def topic(data_dir: str) -> FolderTopic:
    """Return the report message topic."""
    return FolderTopic(table_path(data_dir, "report_messages"))


def topic_reports(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> DataFrame:
    """Decode ``fields`` from the topic, keeping messages with a non-null ticker and year."""
    return decode(topic(data_dir).read(spark), fields).filter(has_report_key())


def archive_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score of the current archived report per company and year, including nulls."""
    return current_scores(archive(spark, data_dir), "report_id").drop("report_id")


def non_null_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-null ``archive_scores``, without falling back to older report versions."""
    return archive_scores(spark, data_dir).dropna(subset="z_score")


def archive_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training examples from the archive, each labelled by the company's next report."""
    reports = archive(spark, data_dir).select(*LABELLING_COLUMNS)
    examples = label_by_next_report(reports, "report_id")
    return examples.select("report_id", *COMPANY_YEAR, *FEATURES, "label")
