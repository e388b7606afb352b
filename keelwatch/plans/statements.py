"""Build reports, leaderboards and training sets from fetched statements and prices."""

from pyspark.sql import DataFrame, SparkSession

from keelwatch.analytics import quality
from keelwatch.functions.ratios import FEATURES
from keelwatch.jobs.boards import write_statement_leaderboard
from keelwatch.jobs.chains import run_training_pipeline
from keelwatch.jobs.publishing import publish_statements
from keelwatch.jobs.training import write_statement_training_set
from keelwatch.operators import assembly
from keelwatch.operators.labelling import OUTCOME_COLUMNS
from keelwatch.plans import inputs
from keelwatch.schemas import REPORT_FIELDS
from keelwatch.session import new_scratch_dir
from keelwatch.sources.messages import decode
from keelwatch.sources.topics import FolderTopic


def statement_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each line item's latest fetched value into one row per company and statement date."""
    return assembly.to_report_records(_load_pivoted_statements(spark, data_dir))


def yearly_mean_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's mean close per calendar year from deduplicated daily prices."""
    return assembly.yearly_closes(
        assembly.daily_closes(inputs.daily_prices(spark, data_dir))
    )


def report_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the close for each income statement date, falling back to the yearly mean, then 0."""
    dates = assembly.income_dates(inputs.statement_lines(spark, data_dir))
    return assembly.lookup_close_prices(dates, inputs.daily_prices(spark, data_dir))


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether reports can be assembled for each ticker in any source, and if not, why."""
    return quality.check_universe_coverage(*_load_sources(spark, data_dir))


def missing_statement_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing (defaulted to 0) and non-finite values per year and line item."""
    return quality.count_missing_items(inputs.statement_lines(spark, data_dir))


def skipped_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List companies in the universe that assembly skips, or whose undated lines it ignores."""
    universe_statements = assembly.join_universe_statements(
        inputs.companies(spark, data_dir), _load_pivoted_statements(spark, data_dir)
    )
    return assembly.get_skip_reasons(universe_statements)


def publish_statement_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble and publish the universe's reports, then read them back and decode them."""
    output_dir = new_scratch_dir(spark)
    topic = FolderTopic(f"{output_dir}/messages")
    publish_statements(*_load_sources(spark, data_dir), topic, output_dir)
    return decode(topic.read(spark)).select(*REPORT_FIELDS)


def statements_to_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble and score the universe's reports, and write the top five per year."""
    universe = inputs.companies(spark, data_dir)
    lines = inputs.statement_lines(spark, data_dir)
    return write_statement_leaderboard(universe, lines, new_scratch_dir(spark))


def statements_to_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the universe's reports, add prices and labels, and write a training table."""
    training_set = write_statement_training_set(
        *_load_sources(spark, data_dir), new_scratch_dir(spark)
    )
    return training_set.select(
        "ticker", "report_date", "year", "close_price", *FEATURES, *OUTCOME_COLUMNS
    )


def statements_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish statements, build a training table, fit a model and predict on the holdout set."""
    output_dir = new_scratch_dir(spark)
    topic = FolderTopic(f"{output_dir}/messages")
    result = run_training_pipeline(*_load_sources(spark, data_dir), topic, output_dir)
    join_keys = ["ticker", "report_date"]
    predictions = result.predictions.select(*join_keys, "prediction", "probability")
    if not result.metrics.first().train_rows:
        predictions = predictions.limit(0)
    examples = result.split.select(*join_keys, "year", "label", "is_train")
    return examples.join(predictions, join_keys, "left")


def _load_pivoted_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return assembly.pivot_statements(inputs.statement_lines(spark, data_dir))


def _load_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        inputs.companies(spark, data_dir),
        inputs.statement_lines(spark, data_dir),
        inputs.daily_prices(spark, data_dir),
    )
