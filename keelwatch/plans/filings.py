"""Queries that ingest filings and CSV files into the clean dataset and publish to the topic."""

from pyspark.sql import DataFrame, SparkSession

from keelwatch.jobs import datasets
from keelwatch.jobs.chains import run_filings_pipeline
from keelwatch.jobs.publishing import publish_csv_lines
from keelwatch.plans import inputs
from keelwatch.schemas import SCORING_FIELDS
from keelwatch.session import new_scratch_dir
from keelwatch.sources.csv_reports import data_lines, parse_lines, get_rejected_lines
from keelwatch.sources.messages import decode
from keelwatch.sources.tables import read_table
from keelwatch.sources.topics import FolderTopic, with_origin_columns


def export_reports_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's current reports as the clean CSV dataset and read them back."""
    return datasets.export_archive(
        inputs.archive(spark, data_dir), new_scratch_dir(spark)
    )


def publish_csv_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid lines from the input CSV files and return the decoded messages."""
    scratch_dir = new_scratch_dir(spark)
    topic = FolderTopic(f"{scratch_dir}/messages")
    publish_csv_lines(
        read_table(spark, data_dir, "report_csv_lines"), topic, scratch_dir
    )
    published = with_origin_columns(
        topic.read(spark), "file_name string, line_no bigint"
    )
    return decode(published, SCORING_FIELDS).select(
        "file_name", "line_no", *SCORING_FIELDS
    )


def rejected_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid CSV lines with their rejection reasons so the producer can fix them."""
    return get_rejected_lines(
        parse_lines(data_lines(read_table(spark, data_dir, "report_csv_lines")))
    )


def parse_html_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract scoring fields from HTML filings, write them as CSV and read them back."""
    pages = read_table(spark, data_dir, "filing_pages")
    return datasets.store_html_filings(pages, new_scratch_dir(spark))


def parse_pdf_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract scoring fields from PDF filings, write them as CSV and read them back."""
    pdfs = read_table(spark, data_dir, "filing_pdfs")
    return datasets.store_pdf_filings(pdfs, new_scratch_dir(spark))


def filings_to_clean_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge HTML and PDF filings into a CSV dataset of the current report per company and year."""
    pages, pdfs = (
        read_table(spark, data_dir, name) for name in ("filing_pages", "filing_pdfs")
    )
    return datasets.ingest_filings(spark, new_scratch_dir(spark), pages, pdfs)


def filings_to_live_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from HTML filings via CSV and messages to the live top five."""
    scratch_dir = new_scratch_dir(spark)
    topic = FolderTopic(f"{scratch_dir}/messages")
    return run_filings_pipeline(
        read_table(spark, data_dir, "filing_pages"), topic, scratch_dir
    )
