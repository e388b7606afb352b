"""End-to-end pipelines. Each can be safely rerun, or resumed after any step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelwatch.jobs import training
from keelwatch.jobs.datasets import store_html_filings, read_filings_by_source
from keelwatch.jobs.publishing import publish_by_id, publish_statements
from keelwatch.operators.reports import latest
from keelwatch.schemas import COMPANY_YEAR, TRAINING_AMOUNTS
from keelwatch.sources.messages import decode
from keelwatch.sources.topics import Topic
from keelwatch.streaming.leaderboards import LiveBoard


def publish_filings(spark: SparkSession, dataset_path: str, topic: Topic) -> None:
    """Publish the filings stored under ``dataset_path``, skipping those already published."""
    for filings in read_filings_by_source(spark, dataset_path):
        publish_by_id(filings, "filing_id", topic)


def run_filings_pipeline(pages: DataFrame, topic: Topic, destination: str) -> DataFrame:
    """Store new HTML filings as CSV, publish them, and return the updated live leaderboard."""
    spark = pages.sparkSession
    store_html_filings(pages, destination)
    publish_filings(spark, destination, topic)
    return LiveBoard(spark, f"{destination}/live").catch_up(topic)


def run_training_pipeline(
    universe: DataFrame,
    statement_lines: DataFrame,
    prices: DataFrame,
    topic: Topic,
    destination: str,
) -> training.TrainingResult:
    """Publish the assembled reports, build the training table from the topic, and fit the model.

    Messages are deduplicated by ticker and report date, keeping the highest offset.
    """
    spark = universe.sparkSession
    publish_statements(universe, statement_lines, prices, topic, destination)

    fields = [*COMPANY_YEAR, "report_date", *TRAINING_AMOUNTS]
    decoded_df = decode(topic.read(spark), fields).select("msg_offset", *fields)
    parsed_df = decoded_df.withColumn(
        "report_date", F.col("report_date").try_cast("date")
    )
    parsed_df = parsed_df.dropna(subset=[*COMPANY_YEAR, "report_date"])
    reports = latest(parsed_df, ["ticker", "report_date"], "msg_offset")
    training.write_dated_examples(reports, destination)

    return training.train_classifier(
        spark, training.training_table_path(destination), destination
    )
